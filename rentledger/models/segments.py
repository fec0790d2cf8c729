"""Market segments: buildings clustered by price level, unit size and days on market."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentledger.analytics.snapshots import with_capture_day
from rentledger.functions.measures import UNIT_KEYS, is_offer, rent_per_sqft
from rentledger.operators.clusters import k_means, nearest_centre
from rentledger.operators.medians import median_of_measure
from rentledger.sources.workspace import materialize

FEATURES = ("median_rent_per_sqft", "median_sqft", "mean_listed_days")


def compute_building_features(history: DataFrame) -> DataFrame:
    """Compute the three clustering features for each building from rows with a positive rent and size."""
    offers = with_capture_day(history.where(is_offer()))
    unpivoted = offers.select(
        "apartment",
        F.posexplode(F.array(rent_per_sqft(), "sqft")).alias("trait", "value"),
    )
    medians = (
        median_of_measure(unpivoted, ["apartment", "trait"], F.col("value"))
        .groupBy("apartment")
        .agg(
            *(
                F.max(F.when(F.col("trait") == i, F.col("median"))).alias(name)
                for i, name in enumerate(FEATURES[:2])
            )
        )
    )
    days_on_market = (
        offers.groupBy(*UNIT_KEYS)
        .agg(F.count_distinct("day").alias("listed_days"))
        .groupBy("apartment")
        .agg(F.avg("listed_days").alias("mean_listed_days"))
    )
    return medians.join(days_on_market, "apartment")


def assign_market_segments(history: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return each building's features and ``segment``, numbered by ascending rent per square foot.

    Segments are k-means clusters of the standardised log features, using the best of several initialisations.
    """
    features = materialize(compute_building_features(history))
    log_features = [F.log(name) for name in FEATURES]
    stat_exprs = (
        F.array(F.round(F.avg(column), 9), F.round(F.stddev_pop(column), 9))
        for column in log_features
    )
    stats = features.agg(*stat_exprs).first()
    if not any(stddev for _, stddev in stats):
        return features.withColumn("segment", F.lit(0))

    scaled = (
        (column - mean) / stddev if stddev else F.lit(0.0)
        for column, (mean, stddev) in zip(log_features, stats)
    )
    points = features.withColumn("point", F.array(*scaled))
    centres = sorted(k_means(points, "apartment", num_segments))
    return points.select(
        "apartment", *FEATURES, nearest_centre(centres).alias("segment")
    )
