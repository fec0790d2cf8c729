"""Joins between a large DataFrame with skewed join keys and a lookup table."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 8


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
    salts: int = SALTS,
) -> DataFrame:
    """Join ``df`` to ``lookup`` (inner, left, semi or anti), distributing each key across ``salts`` buckets.

    The salt is a hash of ``salt_columns``, so partitioning is deterministic across task retries. There is no
    broadcast hint: Spark broadcasts the lookup automatically if it is small enough. Rows with a null join key
    never match, so they are distributed across all partitions.

    Salting also forces a separate shuffle of the lookup. Adaptive query execution can split a skewed partition
    only if both sides come directly from a shuffle, which is not the case for a lookup that was just
    aggregated by the join keys. Use ``salts=1`` to get only this effect when the lookup is too large to replicate.
    """
    salt = F.pmod(F.hash(*salt_columns), F.lit(salts))
    if how in ("left", "anti"):
        salt = F.when(
            reduce(or_, map(F.isnull, keys)), F.hash(*salt_columns)
        ).otherwise(salt)
    salted_df = df.withColumn("_salt", salt)
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    )
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")
