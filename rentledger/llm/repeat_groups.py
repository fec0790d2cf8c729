"""Merge repeats found in short excerpts into full maximal repeats.

A long repeat is detected as a chain of overlapping groups whose occurrences have the same relative offsets. Each
chain is merged into one group. A more frequent repeat can break a chain, so each group is then extended over the
surrounding bytes shared by all its occurrences. The longest common prefix of a set of strings equals that of its
minimum and maximum, so even very large groups need only aggregations and salted joins.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentledger.operators.joins import salted_join
from rentledger.sources.workspace import materialize

_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_OCCURRENCE_KEYS = [*_DOCUMENT_KEYS, "start"]
_INITIAL_EXTENSION_BYTES = 64
_EXTENSION_GROWTH_FACTOR = 16


def extend_to_maximal_repeats(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Extend each group as far as all its occurrences match, and deduplicate the resulting groups.

    ``occurrences`` has ``group``, ``length``, ``doc_id``, ``text_hash`` and ``start``. ``texts`` has ``doc_id``,
    ``text_hash`` and the binary ``text``. The result adds each group's ``first`` occurrence.
    """
    occurrences = _merge_chained_groups(materialize(occurrences))
    max_bytes = _INITIAL_EXTENSION_BYTES
    completed = []
    while True:
        texts = materialize(
            texts.join(
                occurrences.select(_DOCUMENT_KEYS), _DOCUMENT_KEYS, "left_semi"
            ).distinct()
        )
        occurrences = _extend_groups(occurrences, texts, max_bytes)
        completed.append(occurrences.where(~F.col("goes_on")))
        if occurrences.where("goes_on").isEmpty():
            return _merge_chained_groups(
                reduce(lambda acc, df: acc.unionByName(df), completed)
            )
        occurrences = _merge_chained_groups(occurrences.where("goes_on"))
        max_bytes = max_bytes * _EXTENSION_GROWTH_FACTOR


def _merge_chained_groups(occurrences: DataFrame) -> DataFrame:
    """Return the occurrences of the first group in each chain, with the length of the whole chain."""
    occurrences = occurrences.select("group", "length", *_OCCURRENCE_KEYS)
    first_occurrences = occurrences.groupBy("group").agg(
        F.min(F.struct(*_OCCURRENCE_KEYS)).alias("first")
    )
    start = F.col("first.start")
    end = F.col("first.start") + F.col("length")
    groups = (
        salted_join(occurrences, first_occurrences, ["group"], _OCCURRENCE_KEYS)
        .groupBy("group", "first", "length")
        .agg(
            F.sum(
                F.xxhash64(*_DOCUMENT_KEYS, F.col("start") - start).cast(
                    "decimal(28, 0)"
                )
            ).alias("layout")
        )
    )
    # Groups with the same layout first occur in the same text, which bounds the window partition size.
    layout_window = Window.partitionBy("layout").orderBy(start, "group")
    is_chain_start = start > F.max(end).over(
        layout_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    chains = (
        groups.withColumn("opens", is_chain_start)
        .withColumn("chain", F.count_if("opens").over(layout_window))
        .groupBy("layout", "chain")
        .agg(
            F.min(F.struct("first", "group")).alias("head"),
            (F.max(end) - F.min(start)).alias("length"),
        )
        .select("head.*", "length")
    )
    return materialize(
        salted_join(occurrences.drop("length"), chains, ["group"], _OCCURRENCE_KEYS)
    )


def _extend_groups(
    occurrences: DataFrame, texts: DataFrame, max_bytes: int
) -> DataFrame:
    """Extend each group by up to ``max_bytes`` on each side, setting ``goes_on`` if either side hits the limit."""
    start, length, left, right = map(F.col, ("start", "length", "left", "right"))
    left_limit = F.least(start, F.lit(max_bytes))
    before = F.reverse(F.hex(F.substring("text", start - left_limit + 1, left_limit)))
    after = F.hex(F.substring("text", start + length + 1, F.lit(max_bytes)))
    aggs = (
        _common_prefix_length(before, max_bytes).alias("left"),
        _common_prefix_length(after, max_bytes).alias("right"),
    )
    extensions = occurrences.join(texts, _DOCUMENT_KEYS).groupBy("group").agg(*aggs)
    updates = {
        "start": start - left,
        "length": left + length + right,
        "goes_on": F.greatest(left, right) == max_bytes,
    }
    return materialize(
        salted_join(occurrences, extensions, ["group"], _OCCURRENCE_KEYS).withColumns(
            updates
        )
    )


def _common_prefix_length(hex_digits: Column, max_bytes: int) -> Column:
    """Return an aggregate expression that binary-searches for the longest common prefix length in bytes."""
    min_hex = F.min(hex_digits)
    max_hex = F.max(hex_digits)

    def extend_prefix(prefix_length: Column, step: Column) -> Column:
        n_digits = 2 * (prefix_length + step)
        is_match = (n_digits <= F.length(min_hex)) & (
            F.left(min_hex, n_digits) == F.left(max_hex, n_digits)
        )
        return F.when(is_match, prefix_length + step).otherwise(prefix_length)

    return F.aggregate(
        F.lit([2**bit for bit in reversed(range(max_bytes.bit_length()))]),
        F.lit(0),
        extend_prefix,
    )
