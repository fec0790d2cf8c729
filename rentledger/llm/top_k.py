"""Exact top-k search by integer inner product, with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Vectors are grouped into blocks of adjacent ids. Each block stores the minimum and maximum of every component, which
give an upper bound on its vectors' scores. Each query scores blocks through their forward index in descending order
of upper bound, and stops once the bound falls below its k-th best score.

Each pair of vector shard and query batch is searched independently, so neither side is broadcast or collected.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentledger.llm.arrays import segment_ids, concat_ranges, ranks_in_runs, run_starts

_MAX_SQUARED_NORM = 2.0**62
_FLOAT64_EXACT_LIMIT = 2.0**52
_INT64_MIN = np.iinfo(np.int64).min


def quantise(vector: Column | str, scale: float) -> Column:
    """Quantise each component to ``floor(scale * x)``.

    Returns null if the vector is null, if any component is null or non-finite, or if the norm is so large that an
    inner product could overflow 64 bits.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    return F.when(
        squared_norm < _MAX_SQUARED_NORM, F.transform(scaled, lambda x: F.floor(x))
    )


@dataclass(frozen=True)
class TopKSearch:
    """Distributed top-k search. The size settings limit task memory and tune pruning without affecting the result."""

    k: int
    block_size: int = 32
    shard_size: int = 8192
    batch_size: int = 8192

    def search(self, vectors: DataFrame, queries: DataFrame) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top k vectors (all, if fewer).

        ``vectors`` requires ``vec_id`` and ``queries`` requires ``query_id``; both need an integer ``vector`` (see
        ``quantise``). Ties are broken by the smaller id, and matches on the query's own id are excluded. Rows with a
        null id or vector are dropped, and missing components are treated as zero. Duplicate vector rows are separate
        candidates; rows that share a ``query_id`` are ranked together after exact duplicates are removed.
        """
        vectors = vectors.select(
            F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>")
        ).dropna()
        queries = queries.select(
            F.col("query_id").cast("long"), F.col("vector").cast("array<bigint>")
        ).dropna()
        num_shards = vectors.count() // self.shard_size + 1
        num_batches = queries.count() // self.batch_size + 1

        block_id = F.expr(f"vec_id div {self.block_size}")
        vectors = vectors.withColumn(
            "shard", F.pmod(F.xxhash64(block_id), F.lit(num_shards))
        )
        queries = queries.distinct().withColumn(
            "batch", F.pmod(F.xxhash64("query_id"), F.lit(num_batches))
        )
        tiles = vectors.withColumn("batch", _explode_range(num_batches)).groupBy(
            "shard", "batch"
        )
        tiles = tiles.cogroup(
            queries.withColumn("shard", _explode_range(num_shards)).groupBy(
                "shard", "batch"
            )
        )
        candidates = tiles.applyInArrow(
            lambda v, q: self._search_tile(v, q),
            "query_id bigint, vec_id bigint, score bigint",
        )

        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(F.col("rank") <= self.k)

    def _search_tile(self, vectors: pa.Table, queries: pa.Table) -> pa.Table:
        vectors = vectors.sort_by("vec_id")
        query_ids = queries["query_id"].to_numpy()
        stacked = _to_dense_matrix(
            pa.chunked_array(
                vectors["vector"].chunks + queries["vector"].chunks,
                vectors["vector"].type,
            )
        )
        index = BlockMaxIndex(
            vectors["vec_id"].to_numpy(), stacked[: len(vectors)], self.block_size
        )
        query_idx, vec_ids, scores = index.top(
            stacked[len(vectors) :], query_ids, self.k
        )
        return pa.table(
            {"query_id": query_ids[query_idx], "vec_id": vec_ids, "score": scores}
        )


class BlockMaxIndex:
    """Block-max index over vectors sorted by id. ``visits`` counts the (query, block) pairs that were scored."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_size: int):
        self.ids = ids
        self.vectors = vectors
        self.block_size = block_size
        self.visits = 0
        block_starts = np.arange(0, len(ids), block_size)
        # Index each component and its negation as separate terms so that query weights are never negative.
        self.term_maxima = np.maximum.reduceat(
            np.hstack([vectors, -vectors]), block_starts
        ).astype(np.float64)

    def top(self, queries: np.ndarray, query_ids: np.ndarray, k: int) -> np.ndarray:
        """Return each query's top k matches, excluding its own id, as three rows: query index, vector id and score.

        Queries are processed together in rounds that double in size up to a cap, so a single matrix product scores
        a block for every query that needs it in that round.
        """
        upper_bounds = self._bounds(queries)
        block_order = np.argsort(-upper_bounds, axis=1, kind="stable")
        queries, vectors = _cast_to_fastest_exact_dtype(queries, self.vectors)
        top_k = np.zeros((3, 0), np.int64)
        kth_score, kth_id = np.full((2, len(queries)), _INT64_MIN)
        offset = 0
        while offset < block_order.shape[1]:
            round_blocks = block_order[:, offset : offset + min(offset + 1, 16)]
            active_queries, block_positions = np.nonzero(
                np.take_along_axis(upper_bounds, round_blocks, axis=1)
                >= kth_score[:, None]
            )
            if not len(active_queries):
                break
            candidates = [top_k]
            for block, block_queries in _group_by_key(
                round_blocks[active_queries, block_positions], active_queries
            ):
                block_slice = slice(
                    block * self.block_size, (block + 1) * self.block_size
                )
                block_scores = queries[block_queries] @ vectors[block_slice].T
                candidate_idx = np.flatnonzero(
                    block_scores
                    >= kth_score[block_queries, None].astype(block_scores.dtype)
                )
                query_idx, vector_idx = np.divmod(candidate_idx, block_scores.shape[1])
                query_idx = block_queries[query_idx]
                vec_ids = self.ids[block_slice][vector_idx]
                scores = block_scores.ravel()[candidate_idx].astype(np.int64)
                qualifies = (
                    (scores > kth_score[query_idx]) | (vec_ids < kth_id[query_idx])
                ) & (vec_ids != query_ids[query_idx])
                candidates.append(np.stack([query_idx, vec_ids, scores])[:, qualifies])
            top_k = np.hstack(candidates)
            top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
            rank = ranks_in_runs(top_k[0])
            filled_queries, new_kth_id, new_kth_score = top_k[:, rank == k - 1]
            kth_id[filled_queries], kth_score[filled_queries], top_k = (
                new_kth_id,
                new_kth_score,
                top_k[:, rank < k],
            )
            offset, self.visits = offset + round_blocks.shape[1], self.visits + len(
                active_queries
            )
        return top_k

    def _bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return score upper bounds per query and block: weighted sums of term maxima, padded for rounding error."""
        weights = np.maximum(np.hstack([queries, -queries]), 0).astype(np.float64)
        tolerance = 1e-9 * weights @ np.abs(self.term_maxima).max(axis=0, initial=0)
        return weights @ self.term_maxima.T + tolerance[:, None]


def _cast_to_fastest_exact_dtype(*matrices: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cast to float64, which multiplies much faster, if every partial sum is guaranteed to fit exactly in 53 bits."""
    float_matrices = tuple(matrix.astype(np.float64) for matrix in matrices)
    is_exact = all(
        np.square(matrix).sum(axis=1).max(initial=0) < _FLOAT64_EXACT_LIMIT
        for matrix in float_matrices
    )
    return float_matrices if is_exact else matrices


def _group_by_key(keys: np.ndarray, values: np.ndarray):
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(run_starts(keys[order]))
    return zip(
        keys[order][group_starts].tolist(), np.split(values[order], group_starts[1:])
    )


def _to_dense_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[segment_ids(lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().fill_null(0).to_numpy()
    )
    return matrix


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
