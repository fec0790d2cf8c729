"""Pack related documents into training sequences using lexical retrieval.

Documents are sharded by shared terms (see ``circles``), and each shard builds a BM25 index with corpus-wide
statistics. Each context window starts with a seed document and is filled with the seed's highest-scoring unused
neighbours in the shard. A document that overflows is split, and its remainder seeds the next window, so only the
last window of a shard needs padding.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from rentledger.llm.arrays import (
    to_binary_array,
    segment_offsets,
    flatten_bytes,
    decode_varints,
    to_list_array,
    segment_ids,
    concat_ranges,
    ranks_in_runs,
    run_starts,
    segment_sums,
)
from rentledger.llm.bm25 import Bm25Index, rarity
from rentledger.llm.circles import assign_clusters
from rentledger.llm.texts import clean_text, estimate_row_bytes
from rentledger.llm.tokens import Encoder

PIECES_SCHEMA = (
    "doc_id bigint, copy bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "ids binary"
)
_CELLS = 4096


@dataclass(frozen=True)
class RetrievalPacker:
    """Packs documents into sequences, appending ``end_id`` to each. ``tokenizer`` comes from ``read_tokenizer``."""

    tokenizer: str
    window: int = 1024
    end_id: int = 0
    shard_bytes: int = 6 << 20

    def pieces(
        self, docs: DataFrame, together: Column | str | None = None
    ) -> DataFrame:
        """Return one row per document piece in a sequence, with its token ``ids`` as little-endian 32-bit integers.

        ``start`` is the piece's token offset in the document, and ``offset`` is its offset in the sequence. Documents
        with the same ``together`` value, such as a language or topic, are co-located so they can retrieve each other.
        Null is treated as a regular value. A value with many documents spans multiple shards.

        A null text is treated as empty and packs as just ``end_id``. Rows with a duplicate or null ``doc_id`` are all
        packed. Exact duplicates are numbered in ``copy`` and do not retrieve each other. Output is deterministic.
        """
        # Each worker loads a broadcast once, so all of its tasks share the encoder's chunk cache.
        encoder = docs.sparkSession.sparkContext.broadcast(Encoder(self.tokenizer))

        def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, shard_batches in groupby(
                _split_by_shard(batches), lambda batch: batch["shard"][0].as_py()
            ):
                yield self._pack_shard(
                    shard, pa.Table.from_batches(shard_batches), encoder.value
                )

        sharded = self._compact_shards(docs, together)
        return (
            sharded.repartition("shard")
            .sortWithinPartitions("shard", "doc_id", "text")
            .mapInArrow(pack, PIECES_SCHEMA)
        )

    def shards(
        self, docs: DataFrame, together: Column | str | None = None
    ) -> DataFrame:
        """Return each ``doc_id`` and ``text`` with its ``shard`` and the corpus statistics from ``assign_clusters``."""
        # Create the UDF locally: once used it holds a JVM object, so a module-level one would not pickle with the packer.
        decode_udf = F.arrow_udf(_decode_token_ids, ArrayType(LongType()))
        return self._compact_shards(docs, together).withColumn(
            "holders", decode_udf("holders")
        )

    def _compact_shards(
        self, docs: DataFrame, together: Column | str | None
    ) -> DataFrame:
        """Like ``shards``, but leave the document frequencies (``holders``) varint-encoded for the shuffle."""
        cell = F.lit(0) if together is None else F.pmod(F.hash(together), F.lit(_CELLS))
        df = docs.select(
            F.col("doc_id").cast("long"), clean_text().alias("text"), cell.alias("cell")
        )

        cells = (
            df.groupBy("cell")
            .agg(F.sum(estimate_row_bytes()).alias("size"))
            .toArrow()
            .sort_by("cell")
        )
        offsets = segment_offsets(cells["size"].to_numpy())
        layout = F.broadcast(
            docs.sparkSession.createDataFrame(
                cells.append_column("first", pa.array(offsets[:-1]))
            )
        )

        def get_partition(hash_value: Column) -> Column:
            # Cells occupy consecutive byte ranges, and the hash selects an offset within the row's cell.
            return F.floor(
                (F.col("first") + F.pmod(hash_value, F.col("size"))) / self.shard_bytes
            )

        key = F.xxhash64("doc_id", "text")
        partitioned = df.join(layout, "cell").select(
            get_partition(key).alias("block"), key.alias("key"), *df.columns
        )
        clustered = assign_clusters(
            partitioned, int(offsets[-1]) // self.shard_bytes + 1
        )
        # Salt clusters that exceed one shard, using one salt value per shard's worth of data.
        salt = F.pmod(
            F.xxhash64(key),
            F.ceil(F.col("members") * estimate_row_bytes() / self.shard_bytes),
        )
        shard = get_partition(F.xxhash64("circle", salt)).alias("shard")
        return clustered.join(layout, "cell").select(
            shard, "doc_id", "text", "holders", "documents", "words"
        )

    def _pack_shard(
        self, shard: int, docs: pa.Table, encoder: Encoder
    ) -> pa.RecordBatch:
        texts = docs["text"].combine_chunks()
        doc_ids = docs["doc_id"].combine_chunks()
        token_ids, token_counts = encoder.encode(texts)
        token_ids = np.insert(token_ids, np.cumsum(token_counts), self.end_id)
        sizes = token_counts + 1
        doc_keys = (
            column.dictionary_encode("encode").indices.to_numpy()
            for column in (doc_ids, texts)
        )
        copy_idx = ranks_in_runs(*doc_keys)

        num_docs = docs["documents"][0].as_py()
        num_words = docs["words"][0].as_py()
        order, offset = [], 0
        for indices in np.split(
            np.argsort(copy_idx, kind="stable"), np.cumsum(np.bincount(copy_idx))[:-1]
        ):
            doc_freqs = decode_varints(docs["holders"].take(indices).combine_chunks())
            bm25 = Bm25Index(
                texts.take(indices), rarity(doc_freqs, num_docs), num_words / num_docs
            )
            order.append(
                indices[
                    retrieval_order(sizes[indices], bm25.scores, self.window, offset)
                ]
            )
            offset = (offset + int(sizes[indices].sum())) % self.window
        order = np.concatenate(order)

        doc_offsets = segment_offsets(sizes[order])
        first_window = doc_offsets[:-1] // self.window
        window_counts = (doc_offsets[1:] - 1) // self.window - first_window + 1
        position = segment_ids(window_counts)
        sequence_idx = concat_ranges(first_window, window_counts)
        start_in_shard = np.maximum(doc_offsets[position], sequence_idx * self.window)
        length = (
            np.minimum(doc_offsets[position + 1], (sequence_idx + 1) * self.window)
            - start_in_shard
        )
        doc_idx = order[position]
        start_in_doc = start_in_shard - doc_offsets[position]
        columns = {
            "doc_id": doc_ids.take(doc_idx),
            "copy": copy_idx[doc_idx],
            "start": start_in_doc,
            "length": length,
            "doc_tokens": sizes[doc_idx],
            "sequence_id": shard << 32 | sequence_idx,
            "offset": start_in_shard - sequence_idx * self.window,
            "ids": to_binary_array(
                flatten_bytes(to_binary_array(token_ids, sizes).take(order))[0],
                4 * length,
            ),
        }
        return pa.record_batch(columns)


def retrieval_order(
    sizes: np.ndarray, scorer: Callable[[int], np.ndarray], window: int, offset: int = 0
) -> list[int]:
    """Return the packing order for documents of the given sizes, starting ``offset`` tokens into the first window.

    ``scorer`` scores every document against a seed. Ties and new seeds resolve to the lowest unused index.
    """
    sizes, used, order = sizes.tolist(), np.zeros(len(sizes), bool), []
    scores = None
    while len(order) < len(sizes):
        needs_seed = offset == 0 or not order
        if not needs_seed and scores is None:
            scores = np.where(used, -1.0, scorer(order[-1]))
        doc_idx = int(used.argmin() if needs_seed else scores.argmax())
        order.append(doc_idx)
        used[doc_idx] = True
        if needs_seed or offset + sizes[doc_idx] >= window:
            scores = None
        else:
            scores[doc_idx] = -1.0
        offset = (offset + sizes[doc_idx]) % window
    return order


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: its concatenated, unpadded ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    parts = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    return (
        pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def _decode_token_ids(varints: pa.Array) -> pa.Array:
    data, sizes = flatten_bytes(varints)
    return to_list_array(decode_varints(varints), segment_sums(data < 0x80, sizes))


def _split_by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = np.flatnonzero(run_starts(batch["shard"].to_numpy())).tolist()
        yield from (
            batch[start:end] for start, end in zip(starts, [*starts[1:], len(batch)])
        )
