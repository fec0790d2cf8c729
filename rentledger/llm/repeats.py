"""Exact substring deduplication: find and remove repeated passages across a corpus using suffix arrays.

The suffix array of a whole corpus does not fit on one machine. However, all suffixes below a deep node of its LCP
interval tree share a prefix, so the tree can be partitioned into subtrees that are built independently:

1. Documents are hash-partitioned into blocks, and each block's texts are split into excerpts (see ``excerpts``).
2. Anchors are counted across all excerpts. An excerpt with a unique anchor contains no repeat and is filtered out.
3. The remaining excerpts are deduplicated per block and shuffled to their anchor's shard, where an enhanced suffix
   array finds the maximal repeats and all their occurrences (see ``suffix_array``).
4. The repeats are shuffled back, and each block applies them to all its copies of the excerpt.

The texts are shuffled once, and the shuffle output is reused in steps 1, 3 and 4.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rentledger.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    look_up,
    segment_ids,
    concat_ranges,
    run_starts,
    batch_slices,
    to_struct_array,
)
from rentledger.llm.excerpts import MAX_WINDOW_BYTES, MIN_WINDOW_BYTES, Excerpts
from rentledger.llm.parcels import ShuffleRecordCodec
from rentledger.llm.repeat_groups import extend_to_maximal_repeats
from rentledger.llm.suffix_array import find_maximal_repeats
from rentledger.llm.texts import estimate_block_count

_SHARED, _HOT = 1, 2
_EXCERPTS_PER_SUFFIX_ARRAY = 4096


class _RepeatOccurrences(NamedTuple):
    """Repeat occurrences in one block: row index, byte offset, length and the smallest id containing the repeat."""

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    first_doc_id: np.ndarray


@dataclass(frozen=True)
class RepeatedPassageDetector:
    """Finds all repeated passages of at least ``min_length`` UTF-8 bytes. Matches never cross document boundaries.

    Even a passage in a third of all documents sends only one record per block to its shard. An anchor with more than
    ``hot_variants`` additional contexts is a hot key, and its windows are distributed individually across all shards.
    Neither optimisation affects what is removed, nor do ``block_bytes``, ``fan_out`` or ``largest_bundle``
    (see ``ShuffleRecordCodec``).

    Null text is treated as empty. Rows with a null ``doc_id`` are excluded from matching and left intact. Rows that
    share a ``doc_id`` are all returned, and none is considered earlier than another.
    """

    min_length: int = 50
    block_bytes: int = 4 << 20
    hot_variants: int = 16_384
    fan_out: int = 2048
    largest_bundle: int = 8

    def __post_init__(self):
        if not MIN_WINDOW_BYTES <= self.min_length <= MAX_WINDOW_BYTES:
            raise ValueError(
                f"min_length must lie between {MIN_WINDOW_BYTES} and {MAX_WINDOW_BYTES}."
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return maximal repeats of unbounded length, with one row (``doc_id``, ``start``) per occurrence.

        ``first_doc_id``, ``first_start`` and ``length`` identify a group. Every repeated window is covered by a group
        with exactly the same occurrences. A longer repeat that is only a combination of more frequent ones may be
        omitted, because among near duplicates the number of such repeats is quadratic in the text length.
        """
        binary_docs = _cast_text_to_binary(docs).withColumn(
            "text_hash", F.xxhash64("text")
        )
        occurrences = self._places(binary_docs).select(
            F.unhex(F.md5("passage")).alias("group"),
            F.octet_length("passage").cast("long").alias("length"),
            *("doc_id", "text_hash", "start"),
        )
        first_cols = (
            F.col(f"first.{name}").alias(f"first_{name}")
            for name in ("doc_id", "start")
        )
        return extend_to_maximal_repeats(occurrences, binary_docs).select(
            *first_cols, "length", "doc_id", "start"
        )

    def occurrences(self, docs: DataFrame) -> DataFrame:
        """Return raw suffix array matches: every occurrence of each ``passage``, with the smallest id containing it.

        Matches are maximal within an excerpt, so a long repeat yields overlapping passages; ``groups`` merges them.
        """
        return self._places(_cast_text_to_binary(docs))

    def spans(self, docs: DataFrame) -> DataFrame:
        """Return each row's maximal byte ``spans`` duplicated from earlier documents, and the ``kept`` bytes."""

        def extract_spans(block: pa.Table, matches: _RepeatOccurrences) -> pa.Table:
            spans = _get_duplicate_spans(block, matches)
            retained = pa.array(
                [b"".join(parts) for parts in _iter_retained_segments(block, spans)],
                pa.binary(),
            )
            return pa.table(
                [block["doc_id"], spans, retained], ["doc_id", "spans", "kept"]
            )

        schema = "doc_id bigint, spans array<struct<start: bigint, length: bigint>>, kept binary"
        return self._search(_cast_text_to_binary(docs), extract_spans, schema)

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate spans, and any characters they split, from ``text``. Preserves all rows and columns."""

        def remove_spans(block: pa.Table, matches: _RepeatOccurrences) -> pa.Table:
            retained = _iter_retained_segments(
                block, _get_duplicate_spans(block, matches)
            )
            texts = pa.array(
                [
                    "".join(part.decode(errors="ignore") for part in parts)
                    for parts in retained
                ]
            )
            return pa.table(
                [block["others"], pc.if_else(block["text"].is_valid(), texts, None)],
                ["others", "text"],
            )

        binary_docs = _cast_text_to_binary(
            docs, F.struct("*").dropFields("text").alias("others")
        )
        result = self._search(
            binary_docs,
            remove_spans,
            StructType([binary_docs.schema["others"]]).add("text", "string"),
        )
        passthrough = F.col("others")
        return result.select(
            *(
                name if name == "text" else passthrough[name].alias(name)
                for name in docs.columns
            )
        )

    def _places(self, docs: DataFrame) -> DataFrame:
        """Return repeat occurrences with the integer key columns of their source rows."""
        key_cols = docs.drop("text").columns
        int_cols = ["first_doc_id", *key_cols, "start"]

        def to_table(block: pa.Table, matches: _RepeatOccurrences) -> pa.Table:
            data, lengths = flatten_bytes(block["text"].combine_chunks())
            byte_offsets = (np.cumsum(lengths) - lengths)[matches.row] + matches.start
            passage = to_binary_array(
                data[concat_ranges(byte_offsets, matches.length)], matches.length
            )
            columns = [
                passage,
                matches.first_doc_id,
                *block.select(key_cols).take(matches.row).columns,
                matches.start,
            ]
            return pa.table(columns, ["passage", *int_cols])

        return self._search(
            docs,
            to_table,
            ", ".join(["passage binary", *(f"{name} bigint" for name in int_cols)]),
        )

    def _search(
        self,
        docs: DataFrame,
        output_fn: Callable[[pa.Table, _RepeatOccurrences], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        search = _RepeatSearch(self, estimate_block_count(docs, self.block_bytes))
        block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(search.blocks))
        partitioned = docs.withColumn("block", block_id).withColumn(
            "bundle", F.expr(f"block div {search.repeats.bundle}")
        )

        def emit_anchors(texts: pa.Table) -> pa.Table:
            return search.anchors.pack(map(search.send_anchors, _blocks(texts)))

        def classify_anchors(packed_anchors: pa.Table) -> pa.Table:
            shards = _split_by_shard(search.anchors.unpack(packed_anchors))
            return search.verdicts.pack(map(search.judge, shards))

        def emit_excerpts(texts: pa.Table, packed_statuses: pa.Table) -> pa.Table:
            records = search.verdicts.unpack(packed_statuses)
            batches = (
                search.send_excerpts(block, _filter_records_for_block(block, records))
                for block in _blocks(texts)
            )
            return search.excerpts.pack(batches)

        def find_repeats(packed_excerpts: pa.Table) -> pa.Table:
            shards = _split_by_shard(search.excerpts.unpack(packed_excerpts))
            return search.repeats.pack(map(search.find, shards))

        def apply_repeats(texts: pa.Table, packed_repeats: pa.Table) -> pa.Table:
            records = search.repeats.unpack(packed_repeats)
            results = (
                output_fn(
                    block,
                    search.place(block, _filter_records_for_block(block, records)),
                )
                for block in _blocks(texts)
            )
            return pa.concat_tables(results)

        anchors = partitioned.groupBy("bundle").applyInArrow(
            emit_anchors, search.anchors.schema
        )
        anchor_statuses = anchors.groupBy("receiver").applyInArrow(
            classify_anchors, search.verdicts.schema
        )
        cogrouped = partitioned.groupBy("bundle").cogroup(
            anchor_statuses.groupBy("receiver")
        )
        excerpts = cogrouped.applyInArrow(emit_excerpts, search.excerpts.schema)
        repeats = excerpts.groupBy("receiver").applyInArrow(
            find_repeats, search.repeats.schema
        )
        return (
            partitioned.groupBy("bundle")
            .cogroup(repeats.groupBy("receiver"))
            .applyInArrow(apply_repeats, schema)
        )


class _RepeatSearch:
    """Per-block and per-shard search stages, with codecs for the four record types shuffled between them."""

    def __init__(self, settings: RepeatedPassageDetector, blocks: int):
        self.settings, self.blocks = settings, blocks
        self.width = 3 * settings.min_length // 2
        common_fields = [
            ("start", "<u4"),
            ("single", "?"),
            ("length", "<u2"),
            ("first_doc_id", "<i8"),
        ]
        routing = (settings.fan_out, settings.largest_bundle)
        self.anchors = ShuffleRecordCodec(
            [("key", "<u4"), ("variants", "<u4")], blocks // 4 + 1, *routing
        )
        self.verdicts = ShuffleRecordCodec(
            [("key", "<u4"), ("verdict", "u1")], blocks, *routing
        )
        self.excerpts = ShuffleRecordCodec(
            [*common_fields, ("doubled", "?"), ("bytes", f"V{self.width}")],
            blocks,
            *routing,
        )
        self.repeats = ShuffleRecordCodec(
            [*common_fields, ("offset", "u1")], blocks, *routing
        )

    def send_anchors(self, block: pa.Table) -> np.ndarray:
        """Emit each anchor in a block with its count of distinct excerpts."""
        excerpts = self._cut(block)
        first_idx = np.unique(excerpts.kinds(), return_index=True)[1]
        keys, counts = np.unique(
            self._short_keys(excerpts)[first_idx], return_counts=True
        )
        return self.anchors.records(
            keys >> 32,
            block["block"][0].as_py(),
            key=keys & 0xFFFFFFFF,
            variants=counts,
        )

    def judge(self, anchors: np.ndarray) -> np.ndarray:
        """Classify non-unique anchors as shared or hot, and emit each status to the source blocks."""
        key_idx = np.unique(anchors["key"], return_inverse=True)[1]
        variant_counts = np.bincount(key_idx, anchors["variants"])
        status = np.where(
            variant_counts - np.bincount(key_idx) > self.settings.hot_variants,
            _HOT,
            _SHARED,
        )[key_idx]
        is_shared = variant_counts[key_idx] > 1
        anchors, shard = anchors[is_shared], anchors["to"][0]
        return self.verdicts.records(
            anchors["sender"], shard, key=anchors["key"], verdict=status[is_shared]
        )

    def send_excerpts(self, block: pa.Table, statuses: np.ndarray) -> np.ndarray:
        """Emit the block's first copy of each excerpt whose anchor is not unique."""
        excerpts = self._cut(block)
        keys = statuses["sender"].astype(np.uint64) << 32 | statuses["key"]
        order = np.argsort(keys)
        local_keys, key_idx, counts = np.unique(
            self._short_keys(excerpts), return_inverse=True, return_counts=True
        )
        status = np.maximum(
            look_up(keys[order], statuses["verdict"][order], local_keys),
            _SHARED * (counts > 1),
        )[key_idx]
        excerpts = excerpts.where(status > 0).split(status[status > 0] == _HOT)

        _, first_idx, counts = np.unique(
            excerpts.kinds(), return_index=True, return_counts=True
        )
        excerpts = excerpts.where(np.sort(first_idx))
        counts = counts[np.argsort(first_idx)]
        return self.excerpts.records(
            excerpts.key % self.blocks,
            block["block"][0].as_py(),
            start=excerpts.start,
            single=excerpts.single,
            length=excerpts.length,
            first_doc_id=_ids(block)[excerpts.text_at(excerpts.start)],
            doubled=counts > 1,
            bytes=excerpts.padded(self.width).view(f"V{self.width}").ravel(),
        )

    def find(self, excerpts: np.ndarray) -> np.ndarray:
        """Find the maximal repeats in each of a shard's excerpts, with the smallest id containing each repeat."""
        lengths = excerpts["length"].astype(np.int64)
        padded = (
            np.ascontiguousarray(excerpts["bytes"])
            .view(np.uint8)
            .reshape(len(excerpts), self.width)
        )
        encoded = to_binary_array(
            padded[np.arange(self.width) < lengths[:, None]], lengths
        ).dictionary_encode()
        strings = encoded.dictionary
        codes = encoded.indices.to_numpy()
        excerpts = excerpts[np.lexsort((excerpts["first_doc_id"], codes))]
        counts = np.bincount(codes)
        first_idx = np.cumsum(counts) - counts
        is_duplicated = (counts > 1) | excerpts["doubled"][first_idx]
        first_doc_ids = excerpts["first_doc_id"][first_idx]

        batch_results = []
        for batch_idx in self._related(strings):
            matches = find_maximal_repeats(
                strings.take(batch_idx),
                is_duplicated[batch_idx],
                self.settings.min_length,
            )
            string_idx = batch_idx[matches.string]
            first_doc_id = np.minimum.reduceat(
                first_doc_ids[string_idx], np.flatnonzero(run_starts(matches.repeat))
            )
            batch_results.append(
                (
                    string_idx,
                    matches.offset,
                    matches.length,
                    first_doc_id[matches.repeat],
                )
            )
        string_idx, offset, length, first_doc_id = (
            np.concatenate(column) for column in zip(*batch_results)
        )

        excerpt_idx = concat_ranges(first_idx[string_idx], counts[string_idx])
        match_idx = segment_ids(counts[string_idx])
        return self.repeats.records(
            excerpts["sender"][excerpt_idx],
            excerpts["to"][0],
            start=excerpts["start"][excerpt_idx],
            single=excerpts["single"][excerpt_idx],
            offset=offset[match_idx],
            length=length[match_idx],
            first_doc_id=first_doc_id[match_idx],
        )

    def place(self, block: pa.Table, repeats: np.ndarray) -> _RepeatOccurrences:
        """Propagate the repeats found in a block's deduplicated excerpts to every copy in that block."""
        excerpts = self._cut(block)
        hot_keys = excerpts.key[
            np.searchsorted(
                excerpts.start, repeats["start"][repeats["single"]], "right"
            )
            - 1
        ]
        excerpts = excerpts.split(np.isin(excerpts.key, hot_keys))
        codes = excerpts.kinds()
        target_codes = codes[np.searchsorted(excerpts.start, repeats["start"])]
        order = np.argsort(codes)
        low = np.searchsorted(codes[order], target_codes)
        high = np.searchsorted(codes[order], target_codes, "right")
        repeats = repeats[segment_ids(high - low)]
        position = (
            excerpts.start[order[concat_ranges(low, high - low)]] + repeats["offset"]
        )
        row = excerpts.text_at(position)
        start = position - excerpts.text_borders[row]
        return _RepeatOccurrences(
            row,
            start,
            repeats["length"].astype(np.int64),
            repeats["first_doc_id"].copy(),
        )

    def _cut(self, block: pa.Table) -> Excerpts:
        texts = pc.if_else(block["doc_id"].is_valid(), block["text"], None).fill_null(
            b""
        )
        return Excerpts.of(texts.combine_chunks(), self.settings.min_length)

    def _short_keys(self, excerpts: Excerpts) -> np.ndarray:
        """Pack each anchor's counting shard and 32 hash bits into a key. Collisions only shuffle extra excerpts."""
        return (
            excerpts.key >> 32
        ) % self.anchors.destinations << 32 | excerpts.key & 0xFFFFFFFF

    def _related(self, strings: pa.Array) -> Iterator[np.ndarray]:
        """Yield string indices in bounded batches, keeping strings with the same anchor in the same batch."""
        excerpts = Excerpts.of(strings, self.settings.min_length)
        order = np.argsort(excerpts.key)
        starts = np.append(np.flatnonzero(run_starts(excerpts.key[order])), len(order))
        for batch in batch_slices(np.diff(starts), _EXCERPTS_PER_SUFFIX_ARRAY):
            yield order[starts[batch.start] : starts[batch.stop]]


def _cast_text_to_binary(docs: DataFrame, *extra_cols) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary"), *extra_cols
    )


def _blocks(bundle: pa.Table) -> Iterator[pa.Table]:
    """Yield each block, sorted because shuffle order is nondeterministic and every stage needs the same row order."""
    for block_id in bundle["block"].unique():
        yield bundle.filter(pc.equal(bundle["block"], block_id)).sort_by(
            [("doc_id", "ascending"), ("text", "ascending")]
        )


def _split_by_shard(records: np.ndarray) -> Iterator[np.ndarray]:
    return (records[records["to"] == shard] for shard in np.unique(records["to"]))


def _filter_records_for_block(block: pa.Table, records: np.ndarray) -> np.ndarray:
    return records[records["to"] == block["block"][0].as_py()]


def _ids(block: pa.Table) -> np.ndarray:
    return block["doc_id"].fill_null(0).to_numpy()


def _get_duplicate_spans(block: pa.Table, matches: _RepeatOccurrences) -> pa.ListArray:
    """Return each row's merged spans of passages that also occur in a document with a smaller id."""
    is_duplicate = matches.first_doc_id < _ids(block)[matches.row]
    # Pack the row index into the high bits so one running maximum merges the intervals of all rows.
    start = matches.row[is_duplicate] << 32 | matches.start[is_duplicate]
    order = np.argsort(start)
    start, max_end = start[order], np.maximum.accumulate(
        (start + matches.length[is_duplicate])[order]
    )
    is_span_start = start > np.append(-1, max_end)[:-1]
    start = start[is_span_start]
    end = max_end[np.roll(is_span_start, -1)]
    return to_list_array(
        to_struct_array(start=start & 0xFFFFFFFF, length=end - start),
        np.bincount(start >> 32, minlength=len(block)),
    )


def _iter_retained_segments(
    block: pa.Table, spans: pa.ListArray
) -> Iterator[list[bytes]]:
    for text, removed_spans in zip(
        block["text"].fill_null(b"").to_pylist(), spans.to_pylist()
    ):
        starts = [0, *(span["start"] + span["length"] for span in removed_spans)]
        yield [
            text[start:end]
            for start, end in zip(
                starts, [*(span["start"] for span in removed_spans), None]
            )
        ]
