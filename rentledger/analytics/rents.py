"""Rent statistics and trends. All rows with a known rent are included, even reruns, and all medians are exact."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentledger.analytics.snapshots import with_capture_day
from rentledger.functions.measures import known_rent, rent_per_sqft
from rentledger.operators.joins import salted_join
from rentledger.operators.levels import expand_grouping_sets
from rentledger.operators.medians import mean_and_median
from rentledger.operators.ordered import OrderedGroups
from rentledger.operators.spread import repartition_by_input_size
from rentledger.sources.workspace import materialize

MARKET_LEVELS = {"all": (), "apartment": ("apartment",), "beds": ("beds",)}
CUBE_LEVELS = {**MARKET_LEVELS, "apartment_beds": ("apartment", "beds")}
LEVEL_KEYS = ("level", "apartment", "beds")

COMMON_BEDS = (0, 1, 1.5, 2)
OUTLIER_FACTOR = 3
QUANTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def mean_rent(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the count of known rents (``priced``) and the ``mean_rent`` for each group."""
    return df.groupBy(*keys).agg(
        F.count(known_rent()).alias("priced"), F.avg(known_rent()).alias("mean_rent")
    )


def compute_rent_stats(
    df: DataFrame, keys: Sequence[str], weight_column: str | None = None
) -> DataFrame:
    """Compute the ``listings`` and ``priced`` counts, ``mean_rent`` and ``median_rent`` for each group.

    ``weight_column`` optionally names a column of frequency weights, passed to ``mean_and_median``.
    """
    renames = {
        "rows": "listings",
        "known": "priced",
        "mean": "mean_rent",
        "median": "median_rent",
    }
    return mean_and_median(df, keys, known_rent(), weight_column).withColumnsRenamed(
        renames
    )


def compute_rent_stats_by_level(
    history: DataFrame, levels: Mapping[str, Sequence[str]] = CUBE_LEVELS
) -> DataFrame:
    """Compute rent statistics per grouping level in one scan. The ``all`` level has a row even for empty input."""
    keys = list(dict.fromkeys(key for columns in levels.values() for key in columns))
    rent_counts = history.groupBy(*keys, known_rent().alias("rent")).agg(
        F.count("*").alias("copies")
    )
    placeholder = history.sparkSession.range(1).select(
        F.lit("all").alias("level"), F.lit(0).alias("copies")
    )
    expanded = expand_grouping_sets(rent_counts, levels).unionByName(
        placeholder, allowMissingColumns=True
    )
    return compute_rent_stats(
        expanded.where(F.col("level").isin(*levels)), ["level", *keys], "copies"
    )


def compute_daily_trend(history: DataFrame) -> DataFrame:
    """Compute daily mean and median rent overall, by building and by bed count, with the median 7 days earlier."""
    listings = with_capture_day(history)
    building_day_keys = ["apartment", "day"]
    rent_counts = listings.groupBy("beds", "day", "rent").agg(
        F.count("*").alias("copies")
    )
    market_stats = compute_rent_stats(
        expand_grouping_sets(rent_counts, {"all": (), "beds": ("beds",)}),
        ["level", "beds", "day"],
        "copies",
    )
    # Rents rarely repeat within a building and day, so pre-aggregating before the shuffle would only waste memory.
    building_stats = compute_rent_stats(
        repartition_by_input_size(listings, *building_day_keys), building_day_keys
    ).withColumn("level", F.lit("apartment"))
    stats = market_stats.unionByName(building_stats, allowMissingColumns=True)
    stats = stats.select(*LEVEL_KEYS, "day", "priced", "mean_rent", "median_rent")
    week_ago_window = (
        Window.partitionBy(*LEVEL_KEYS).orderBy(F.unix_date("day")).rangeBetween(-7, -7)
    )
    return stats.withColumn(
        "median_week_before", F.max("median_rent").over(week_ago_window)
    )


def compute_approx_quantiles(
    history: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate rent quantiles overall, by building and by bed count, in one pass using bounded-size sketches."""
    priced_listings = history.select(
        "apartment", "beds", known_rent().alias("rent")
    ).dropna()
    estimates = F.percentile_approx(
        "rent", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        expand_grouping_sets(priced_listings, MARKET_LEVELS)
        .groupBy(*LEVEL_KEYS)
        .agg(F.count("*").alias("priced"), estimates.alias("estimates"))
        .select(
            *LEVEL_KEYS,
            "priced",
            *(
                F.get("estimates", index).alias(name)
                for index, name in enumerate(QUANTILES)
            )
        )
    )


def fit_trend_lines(history: DataFrame, origin: date) -> DataFrame:
    """Fit a least-squares regression of rent on days since ``origin`` for each building and bed count.

    Slope and intercept are null unless there are rents on at least two distinct days. Slopes within
    floating-point tolerance of zero are set to 0.
    """
    points = with_capture_day(history).withColumn(
        "x", F.when(F.isnotnull("rent"), F.datediff("day", F.lit(origin)))
    )
    has_multiple_days = F.min("x") < F.max("x")
    slope = F.regr_slope("rent", "x")
    return points.groupBy("apartment", "beds").agg(
        F.count("rent").alias("points"),
        F.when(
            has_multiple_days, F.when(F.abs(slope) <= 1e-9, 0.0).otherwise(slope)
        ).alias("slope"),
        F.when(has_multiple_days, F.regr_intercept("rent", "x")).alias("intercept"),
    )


def find_outliers(history: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Return listings priced more than ``factor`` times above or below the median for their building and bed count."""
    keys = ["apartment", "beds"]
    median_rents = compute_rent_stats(history, keys).select(
        *keys, F.col("median_rent").alias("usual_rent")
    )
    rent, median = known_rent(), F.col("usual_rent")
    return (
        salted_join(history, median_rents, keys, ["id"])
        .withColumn(
            "kind",
            F.when(rent * factor < median, "low").when(rent > factor * median, "high"),
        )
        .where(F.isnotnull("kind"))
        .select(
            "id", "apartment", "unit", "beds", "rent", "retrieved", "usual_rent", "kind"
        )
    )


def mean_rent_per_sqft(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the non-null count and mean of row-level rent per square foot (not a ratio of sums) for each group."""
    ratio = rent_per_sqft()
    return df.groupBy(*keys).agg(
        F.count(ratio).alias("priced"), F.avg(ratio).alias("mean_rent_per_sqft")
    )


def compare_rents_to_market(history: DataFrame) -> DataFrame:
    """Compute each listing's rent per square foot relative to the market mean for its day and bed count."""
    listings = with_capture_day(history)
    keys = ["day", "beds"]
    market_means = mean_rent_per_sqft(listings, keys).select(
        *keys, F.col("mean_rent_per_sqft").alias("market_mean")
    )
    return salted_join(listings, market_means, keys, ["id"]).select(
        "id",
        "apartment",
        "unit",
        "beds",
        "day",
        rent_per_sqft().alias("rent_per_sqft"),
        "market_mean",
        F.try_divide(rent_per_sqft(), "market_mean").alias("relative_price"),
    )


def rank_by_rent_per_sqft(history: DataFrame) -> DataFrame:
    """Dense-rank buildings within each bed count by ascending mean rent per square foot, rounded to 9 decimals."""
    means = mean_rent_per_sqft(history, ["beds", "apartment"]).where(
        F.col("priced") > 0
    )
    means = materialize(means.withColumn("price", F.round("mean_rent_per_sqft", 9)))
    distinct_prices = OrderedGroups.of(
        means.select("beds", "price").distinct(), ["beds"], ["price"]
    )
    ranked = salted_join(
        means,
        distinct_prices.with_count_before("cheaper").rows,
        ["beds", "price"],
        ["apartment"],
        salts=1,
    )
    rank = (F.col("cheaper") + 1).cast("int")
    return ranked.select(
        "beds", "apartment", "priced", "mean_rent_per_sqft", rank.alias("price_rank")
    )
