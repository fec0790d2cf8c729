"""Test that the generic operators return exact results and keep partitions balanced under key skew."""

import random
import statistics
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from rentledger.analytics import queries
from rentledger.analytics.offers import find_comparables
from rentledger.analytics.sql import (
    COMPARABLE_UNITS_SQL,
    FILL_MISSING_RENTS_SQL,
    PSF_RANK_SQL,
    RENT_CUBE_SQL,
)
from rentledger.operators import medians
from rentledger.operators.clusters import k_means
from rentledger.operators.joins import salted_join
from rentledger.operators.latest import latest_per_key
from rentledger.operators.ordered import OrderedGroups
from rentledger.session import overridden
from rentledger.sources.history import read_history
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    append_source_file,
    make_listing,
)


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable auto-broadcast and partition coalescing so that small inputs are planned like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
    }
    with overridden(spark, settings):
        yield


def max_partition_share(df, partition_col=None):
    sizes = [
        size
        for _, size in df.groupBy(partition_col or F.spark_partition_id())
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "summarise", [medians.mean_and_median, medians.median_of_measure]
)
def test_medians_are_exact(spark, summarise):
    rng = random.Random(1)
    samplers = (
        lambda: None,
        lambda: 0.0,
        lambda: 2000.0,
        lambda: rng.uniform(1999, 2001),
        lambda: rng.gauss(0, 1e6),
    )
    groups = {
        str(size): [rng.choice(samplers)() for _ in range(size)]
        for size in range(1, 80)
    }
    groups |= {
        None: [1.0, 1e12],
        "unknown": [None, None],
        "dense": [rng.uniform(1, 1.001) for _ in range(500)],
    }
    rows = [
        (key, value, rng.randint(1, 3))
        for key, values in groups.items()
        for value in values
    ]

    expanded_groups = defaultdict(list)
    for key, value, copies in rows:
        expanded_groups[key] += [value] * copies
    expected = []
    for key, values in expanded_groups.items():
        non_null = [value for value in values if value is not None]
        stats = (
            (statistics.fmean(non_null), statistics.median(non_null))
            if non_null
            else (None, None)
        )
        expected.append((key, len(values), len(non_null), *stats))

    df = spark.createDataFrame(rows, "key string, value double, copies int")
    assert_same_rows(summarise(df, ["key"], F.col("value"), "copies"), expected)


def test_high_cardinality_median_uses_range_buckets(spark):
    result_df = medians.overall_median(spark.range(1_000_000), F.col("id") / 4)
    assert "_band" in result_df._jdf.queryExecution().analyzed().toString()
    assert result_df.first()["median"] == 999_999 / 8


def test_latest_per_key_takes_all_columns_from_latest_row(spark):
    rows = [("a", 1, 9, "old"), ("a", 2, 1, "tied"), ("a", 2, 2, None)]
    df = spark.createDataFrame(rows, "key string, time int, id int, x string")
    assert_same_rows(
        latest_per_key(df, ["key"], ["time", "id"], copies=F.count("*")),
        [("a", 2, 2, None, 3)],
    )


def test_salted_join_distributes_hot_key_and_matches_plain_join(spark, as_on_a_cluster):
    df = spark.range(8000).withColumn(
        "key", F.when(F.col("id") >= 100, 0).when(F.col("id") > 0, F.col("id"))
    )
    lookup_df = spark.range(50).select(
        F.col("id").alias("key"), (F.col("id") + 1).alias("value")
    )
    for how in ("inner", "left", "semi", "anti"):
        assert_same_rows(
            salted_join(df, lookup_df, ["key"], ["id"], how),
            df.join(lookup_df, "key", how),
        )
    assert max_partition_share(salted_join(df, lookup_df, ["key"], ["id"])) < 0.3


def test_salted_join_lets_aqe_split_skewed_join_with_aggregate(spark, as_on_a_cluster):
    df = spark.range(0, 200_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    # Spark measures skew in compressed bytes, so the rows need a payload besides the repeated key.
    df = df.withColumn("content", F.md5(F.col("id").cast("string")))
    counts_df = df.groupBy("key").count()
    thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }

    def uses_skew_join(joined_df):
        assert joined_df.toArrow().num_rows == 200_000
        return "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()

    with overridden(spark, thresholds):
        assert uses_skew_join(salted_join(df, counts_df, ["key"], ["key"], salts=1))
        assert not uses_skew_join(df.join(counts_df, "key"))


def test_ordered_groups_propagate_state_across_slices_of_hot_key(
    spark, as_on_a_cluster
):
    rows = [
        (
            "hot" if step % 10 else f"cold {step % 7}",
            step,
            step if step % 997 == 5 else None,
        )
        for step in range(4000)
    ]
    expected = []
    last_non_null = {}
    row_counts = defaultdict(int)
    for key, step, value in rows:
        expected.append((key, step, last_non_null.get(key), row_counts[key]))
        last_non_null[key] = last_non_null.get(key) if value is None else value
        row_counts[key] += 1

    groups = OrderedGroups.of(
        spark.createDataFrame(rows, "key string, step int, value int"),
        ["key"],
        ["step"],
    )
    result_df = (
        groups.with_previous("known", ["value"], F.isnotnull("value"))
        .with_count_before("seen")
        .rows
    )
    assert_same_rows(result_df.select("key", "step", "known.value", "seen"), expected)
    assert max_partition_share(groups.sliced, "_slice") < 0.15


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.fill_missing_rents, FILL_MISSING_RENTS_SQL),
        (queries.psf_rank, PSF_RANK_SQL),
        (queries.rent_cube, RENT_CUBE_SQL),
    ],
    ids=["fill", "rank", "cube"],
)
def test_queries_match_sql_without_auto_broadcast_or_coalescing(
    spark, odd_tables, as_on_a_cluster, query, statement
):
    assert_matches_sql(query(spark, odd_tables), odd_tables, statement)


def test_comparables_match_all_pairs_sql_under_building_skew(
    spark, inputs, as_on_a_cluster
):
    rng = random.Random(2)
    markets = ((0.99, 5000), (0.9, 300), (0.5, 400), (0.9, 3), (0.0, 40), (1.0, 10))
    rows = [
        make_listing(
            rng.getrandbits(50),
            apartment="Giant" if rng.random() < hot_key_share else rng.choice("ABC"),
            unit=f"{beds}-{i}",
            beds=float(beds),
            sqft=500 + rng.randrange(num_sizes) / 2,
        )
        for beds, (hot_key_share, num_sizes) in enumerate(markets)
        for i in range(400)
    ]
    append_source_file(inputs, "availabilities", rows)
    assert_matches_sql(
        find_comparables(read_history(spark, inputs), date(2025, 2, 28)),
        inputs,
        COMPARABLE_UNITS_SQL,
    )


def test_salted_join_distributes_null_keys_across_partitions(spark, as_on_a_cluster):
    df = spark.range(8000).withColumn("key", F.when(F.col("id") < 10, F.col("id")))
    joined_df = salted_join(
        df, spark.range(5).toDF("key"), ["key"], ["id"], "left", salts=1
    )
    assert joined_df.count() == 8000 and max_partition_share(joined_df) < 0.1


def test_k_means_is_independent_of_partitioning(spark, as_on_a_cluster):
    rng = random.Random(2)
    rows = [(key, [rng.gauss(9 * (key % 3), 1), rng.gauss(0, 1)]) for key in range(600)]
    points_df = spark.createDataFrame(rows, "key int, point array<double>")
    centroids = k_means(points_df.repartition(9).cache(), "key", 3)
    assert sorted(x for x, _ in centroids) == pytest.approx([0, 9, 18], abs=0.3)
    assert k_means(points_df.coalesce(1).cache(), "key", 3) == centroids
