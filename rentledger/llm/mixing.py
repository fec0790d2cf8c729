"""Mix sources to target weights on a low-discrepancy schedule, using only DataFrame functions.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and split into blocks
with a fixed word count. Each source is assigned a subrange of the unit interval proportional to its block count.
Slot ``n`` goes to the source whose range contains the n-th van der Corput point, and a source's k-th slot gets its
k-th block. The target proportions therefore hold throughout the mix, not just overall.

The first ``2**m`` points are exactly the multiples of ``2**-m``, so each source gets exactly its number of blocks.
Points beyond the last range leave their slots empty.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentledger.llm.tables import WORD_PATTERN
from rentledger.operators.ordered import OrderedGroups
from rentledger.sources.workspace import materialize


def cycling_weights(weights: Sequence[float]) -> Callable[[Column, Column], Column]:
    """Return a weight function that assigns ``weights`` round-robin to sources sorted by name."""
    return lambda source, rank: F.array(*(F.lit(float(weight)) for weight in weights))[
        rank % len(weights)
    ]


@dataclass(frozen=True)
class Mix:
    """Result of mixing sources. ``pieces`` defines the output, in order of ``slot`` and ``offset``.

    A piece is ``length`` words of document ``doc_id``, beginning at word ``start``, in the given source ``epoch``.
    ``sources`` holds each source's ``source_size`` and ``target``, and ``placed`` has one row per input row.
    """

    sources: DataFrame
    placed: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``size``, ``source_size``, source ``target`` and words ``taken``."""
        words_taken = self.pieces.groupBy("row").agg(F.sum("length").alias("taken"))
        return self.placed.join(words_taken, "row", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the full rows of ``docs``, repeated once per occurrence in the mix.

        The document truncated at a source's target is included if at least half of it is used.
        """
        use_counts = (
            self.pieces.groupBy("row", "epoch", "size", "identity")
            .agg(F.sum("length").alias("taken"))
            .where(2 * F.col("taken") >= F.col("size"))
            .groupBy("identity")
            .agg(F.count("*").alias("uses"))
        )
        return (
            docs.select(_document_key(), F.struct("*").alias("columns"))
            .dropDuplicates(["identity"])
            .join(use_counts, "identity")
            .select("columns", F.explode(F.sequence(F.lit(1), "uses")))
            .select("columns.*")
        )


@dataclass(frozen=True)
class SourceMixer:
    """Samples and interleaves sources by weight.

    ``weight`` maps a source and its zero-based rank (code point order, nulls last) to a weight. The total budget is
    ``total_share`` times the corpus word count. Each target is capped at ``max_epochs`` times the source size, and
    the excess is redistributed by weight. Sources with a null or zero weight are excluded.

    Null is treated as a regular source. Null or blank texts have size 0 and are never sampled. Null and duplicate
    ids get no special handling. The result is deterministic for a given ``seed``, regardless of input partitioning.

    Window partitions hold only about the square root of the document or slot count, regardless of source size.
    Sources are also ranked and summed in slices, so they can have high cardinality, such as one per web host.
    """

    weight: Callable[[Column, Column], Column]
    total_share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    seed: int = 0

    def mix(self, docs: DataFrame) -> Mix:
        """Build the mix schedule for ``docs`` (``doc_id``, ``source``, ``text``) without shuffling the text column."""
        word_count = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast(
            "long"
        )
        # Wrap the source in a struct to make the join key null-safe.
        columns = [
            "doc_id",
            _document_key(),
            F.struct("source").alias("origin"),
            word_count.alias("size"),
        ]
        doc_sizes = materialize(
            docs.select(*columns, F.monotonically_increasing_id().alias("row"))
        )
        sources = materialize(self._sources(doc_sizes))
        totals = sources.agg(
            F.count("*"),
            F.zeroifnull(F.sum("documents")),
            F.zeroifnull(F.sum("blocks")),
        )
        num_sources, num_docs, num_blocks = totals.first()

        sort_key = F.shiftrightunsigned(F.xxhash64("identity", F.lit(self.seed)), 2)
        shuffled = doc_sizes.withColumns(
            {"draw": sort_key, "slice": _div(sort_key, 2**62 // (isqrt(num_docs) + 1))}
        )
        placed = materialize(
            _with_prefix_sum(shuffled, F.col("size"), ["draw", "row"], sources)
        )
        slots = _with_prefix_sum(
            _schedule_sources(sources, num_sources, num_blocks), F.lit(1), ["slot"]
        )
        slots = slots.select("origin", F.col("before").alias("block"), "slot")
        pieces = (
            self._blocks(placed)
            .join(slots, ["origin", "block"])
            .withColumn("source", F.col("origin.source"))
        )
        return Mix(
            sources.select("origin.source", "source_size", "target"),
            placed,
            pieces.drop("origin", "block"),
        )

    def _sources(self, doc_sizes: DataFrame) -> DataFrame:
        """Compute each source's target word count, block count and range start (``stretch``)."""
        totals = doc_sizes.groupBy("origin").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("documents")
        )
        source = F.col("origin.source")
        ranked = _order_sources(
            totals, unnamed=source.isNull(), name=source
        ).with_count_before("rank")

        weight = F.greatest(self.weight(source, F.col("rank").cast("int")), F.lit(0.0))
        limit = self.max_epochs * F.col("source_size")
        target = F.least(
            limit,
            weight
            * self._level(ranked.rows.withColumns({"weight": weight, "limit": limit})),
        )
        quota = F.round(target).cast("long")
        num_blocks = _div(quota + self.block_words - 1, self.block_words)
        return ranked.with_total_before("stretch", num_blocks).rows.select(
            *("origin", "source_size", "documents", "stretch"),
            target.alias("target"),
            quota.alias("quota"),
            num_blocks.alias("blocks"),
        )

    def _level(self, sources: DataFrame) -> float:
        """Compute the water-filling level: the words allocated per unit of weight, up to each source's ``limit``.

        Sources saturate in order of limit / weight. Each source gives a candidate level by assuming that all
        earlier sources are saturated, and the true level is the maximum candidate.
        """
        weight = F.col("weight")
        limit = F.when(F.col("weight") > 0, F.col("limit"))
        ordered = _order_sources(
            sources, full_at=F.try_divide(limit, weight), rank=F.col("rank")
        )
        words, weight_sum = ordered.rows.agg(
            F.zeroifnull(F.sum("source_size")), F.zeroifnull(F.sum(weight))
        ).first()
        prefix_sums = (
            ordered.with_total_before("words_before", limit)
            .with_total_before("weight_before", weight)
            .rows
        )
        level = F.try_divide(
            self.total_share * words - F.col("words_before"),
            weight_sum - F.col("weight_before"),
        )
        return prefix_sums.agg(F.zeroifnull(F.max(level))).first()[0]

    def _blocks(self, placed: DataFrame) -> DataFrame:
        """Split each source's documents into pieces at block boundaries, up to the source's quota."""
        doc_start = F.col("begin")
        doc_end = F.least(F.col("begin") + F.col("size"), "quota")
        block_start = F.col("block") * self.block_words
        piece_start = F.greatest(doc_start, block_start)
        return (
            placed.withColumn(
                "epoch", F.explode(F.sequence(F.lit(0), F.lit(self.max_epochs - 1)))
            )
            .withColumn(
                "begin", F.col("epoch") * F.col("source_size") + F.col("before")
            )
            .where(doc_start < doc_end)
            .withColumn(
                "block",
                F.explode(
                    F.sequence(
                        _div(doc_start, self.block_words),
                        _div(doc_end - 1, self.block_words),
                    )
                ),
            )
            .select(
                *("origin", "block", "row", "identity", "doc_id", "size", "epoch"),
                (piece_start - block_start).alias("offset"),
                (piece_start - doc_start).alias("start"),
                (F.least(doc_end, block_start + self.block_words) - piece_start).alias(
                    "length"
                ),
            )
        )


def van_der_corput(index: Column, bits: int) -> Column:
    """Return the van der Corput point at ``index``, in units of ``2**-bits``, by reversing the index's bits."""
    return sum(
        F.shiftleft(F.shiftright(index, bit).bitwiseAND(1), bits - 1 - bit)
        for bit in range(bits)
    )


def _schedule_sources(
    sources: DataFrame, num_sources: int, num_blocks: int
) -> DataFrame:
    """Return each filled ``slot`` and its source. Binning points and ranges turns the range join into an equi-join."""
    bits = max(num_blocks - 1, 1).bit_length()
    bin_width = max(min(isqrt(num_blocks), num_blocks // max(num_sources, 1)), 1)
    range_start = F.col("stretch")
    range_end = F.col("stretch") + F.col("blocks") - 1
    bins = F.explode(
        F.sequence(_div(range_start, bin_width), _div(range_end, bin_width))
    )
    return (
        sources.sparkSession.range(2**bits)
        .select(
            F.col("id").alias("slot"), van_der_corput(F.col("id"), bits).alias("point")
        )
        .withColumn("cell", _div(F.col("point"), bin_width))
        .join(sources.where("blocks > 0").withColumn("cell", bins), "cell")
        .where(F.col("point").between(range_start, range_end))
        .select("origin", "slot", F.shiftright("slot", bits // 2).alias("slice"))
    )


def _with_prefix_sum(
    df: DataFrame, value: Column, order: list[str], sources: DataFrame | None = None
) -> DataFrame:
    """Add ``before``: the exclusive prefix sum of ``value`` per source, ordered by ``slice`` and then ``order``.

    ``sources`` is joined to the slice totals instead of the individual rows to avoid a join on a hot key.
    """

    def prefix_sum(
        column: Column, partition_cols: list[str], order: list[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(F.sum(column).over(window))

    slices = df.groupBy("origin", "slice").agg(F.sum(value).alias("total"))
    slices = slices.select(
        "origin",
        "slice",
        prefix_sum(F.col("total"), ["origin"], ["slice"]).alias("carried"),
    )
    if sources is not None:
        slices = slices.join(
            sources.select("origin", "source_size", "target", "quota"), "origin"
        )
    joined = df.withColumn(
        "before", prefix_sum(value, ["origin", "slice"], order)
    ).join(slices, ["origin", "slice"])
    return joined.withColumn("before", F.col("before") + F.col("carried")).drop(
        "carried", "slice"
    )


def _order_sources(sources: DataFrame, **order: Column) -> OrderedGroups:
    return OrderedGroups.of(
        sources.withColumns({"mix": F.lit("all"), **order}), ["mix"], list(order)
    )


def _document_key() -> Column:
    return F.struct("doc_id", "source", F.xxhash64("text").alias("text")).alias(
        "identity"
    )


def _div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
