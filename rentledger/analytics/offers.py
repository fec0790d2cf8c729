"""Rank a single day's offers to find the best value for renters and each unit's nearest comparables."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentledger.analytics.snapshots import deduplicate_unit_days, get_snapshot
from rentledger.functions.measures import (
    UNIT_KEYS,
    available_within,
    is_offer,
    rent_per_sqft,
)
from rentledger.operators.joins import salted_join
from rentledger.operators.ordered import OrderedGroups
from rentledger.sources.workspace import materialize

_ROOM_KEYS = ("beds", "baths")
_SIZE_KEYS = (*_ROOM_KEYS, "sqft")
_SIZE_BUCKET_KEYS = (*_ROOM_KEYS, "stretch")


def get_offers_for_day(history: DataFrame, as_of: date) -> DataFrame:
    """Return each unit's latest row on ``as_of``, provided it has a rent and a size above zero."""
    latest = deduplicate_unit_days(
        get_snapshot(history, as_of), *_SIZE_KEYS, "rent", "available_date"
    )
    return latest.where(is_offer()).drop("day", "retrieved")


def _top_n_per_group(
    df: DataFrame, n: int, keys: list[str], order: list[Column | str]
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked in ``place``. Spark also applies the limit before the shuffle."""
    ranked = df.withColumn(
        "place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(F.col("place") <= n)


def find_best_value_offers(history: DataFrame, as_of: date, n: int = 10) -> DataFrame:
    """Return the ``n`` soon-available offers with the lowest rent per square foot for each bedroom count."""
    available = (
        get_offers_for_day(history, as_of)
        .where(available_within(F.lit(as_of)))
        .withColumn("rent_per_sqft", rent_per_sqft())
    )
    return _top_n_per_group(available, n, ["beds"], ["rent_per_sqft", "id"]).select(
        "beds",
        "place",
        "id",
        *UNIT_KEYS,
        "sqft",
        "rent",
        "available_date",
        "rent_per_sqft",
    )


def find_comparables(history: DataFrame, as_of: date, n: int = 5) -> DataFrame:
    """Find each offer's ``n`` nearest neighbours by size in other buildings, with the same beds and baths.

    Ties are broken by lowest id. The result is exact, although each offer is compared with a bounded number of
    candidates. Sizes are sorted and split into buckets (the ``stretch`` column): a bucket is either one size
    offered by several buildings or a run of sizes exclusive to one building. For any given building, at least one
    of two adjacent buckets contains a competitor, so the nearest neighbours lie within ``2 * n`` buckets on either
    side, at the closer end of each bucket.
    """
    offers = materialize(get_offers_for_day(history, as_of).drop("available_date"))
    bucketed = materialize(
        salted_join(offers, _assign_size_buckets(offers), _SIZE_KEYS, ["id"])
    )

    def to_comparable(candidate: Column) -> Column:
        return F.struct(
            F.abs(candidate["sqft"] - F.col("sqft")).alias("sqft_gap"),
            *(
                candidate[name].alias(f"comp_{name}")
                for name in ("id", "apartment", "rent")
            ),
        )

    competitors = F.filter(
        "candidates", lambda candidate: candidate["apartment"] != F.col("apartment")
    )
    nearest = F.slice(F.sort_array(F.transform(competitors, to_comparable)), 1, n)
    return (
        salted_join(
            bucketed,
            _get_bucket_candidates(bucketed, n),
            _SIZE_BUCKET_KEYS,
            ["id"],
            salts=1,
        )
        .select(
            "id", *UNIT_KEYS, "rent", F.posexplode(nearest).alias("index", "comparable")
        )
        .select(
            "id",
            (F.col("index") + 1).alias("comp_rank"),
            *UNIT_KEYS,
            "rent",
            *(
                f"comparable.{name}"
                for name in ("comp_id", "comp_apartment", "comp_rent", "sqft_gap")
            ),
        )
    )


def _assign_size_buckets(offers: DataFrame) -> DataFrame:
    """Assign a bucket number (``stretch``) to each distinct size in ``offers``."""
    sole_building = F.when(F.min("apartment") == F.max("apartment"), F.min("apartment"))
    sizes = OrderedGroups.of(
        offers.groupBy(*_SIZE_KEYS).agg(sole_building.alias("owner")),
        _ROOM_KEYS,
        ["sqft"],
    )
    is_bucket_start = F.coalesce(F.col("owner") != F.col("smaller.owner"), F.lit(True))
    running_counts = (
        sizes.with_previous("smaller", ["owner"])
        .with_count_before("opened", where=is_bucket_start)
        .rows
    )
    return running_counts.select(
        *_SIZE_KEYS, (F.col("opened") + is_bucket_start.cast("int")).alias("stretch")
    )


def _get_bucket_candidates(bucketed: DataFrame, n: int) -> DataFrame:
    """Collect the nearest-neighbour candidates for the offers in each size bucket.

    Each bucket contributes its largest offers to higher buckets (``direction`` 1), its smallest to lower buckets
    (-1) and its lowest ids to itself (0). Keeping ``2 * n`` offers per direction, with at most ``n`` per building,
    is sufficient because ``n`` remain after excluding any one building.
    """

    def prune_candidates(offers: DataFrame) -> DataFrame:
        group_keys = [*_SIZE_BUCKET_KEYS, "direction"]
        nearest_first = [-F.col("direction") * F.col("sqft"), "id"]
        per_building = _top_n_per_group(
            offers, n, [*group_keys, "apartment"], nearest_first
        )
        return _top_n_per_group(per_building, 2 * n, group_keys, nearest_first)

    direction = F.col("direction")
    bucket = F.col("stretch")
    candidates = prune_candidates(
        bucketed.withColumn("direction", F.explode(F.lit([-1, 0, 1])))
    )
    replicated = candidates.withColumn(
        "stretch", F.explode(F.sequence(bucket + direction, bucket + direction * 2 * n))
    )
    offer = F.struct("id", "apartment", "sqft", "rent")
    return (
        prune_candidates(replicated.repartition(*_SIZE_BUCKET_KEYS))
        .groupBy(*_SIZE_BUCKET_KEYS)
        .agg(F.collect_list(offer).alias("candidates"))
    )
