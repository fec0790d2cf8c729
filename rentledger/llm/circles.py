"""Cluster documents across a corpus by their most distinctive shared terms.

A term's cluster (``circle``) is the set of documents containing it, identified by the sum of their hashes. Terms from
a shared passage or rare topic map to the same cluster, so their BM25 impacts accumulate, while terms shared by chance
map to different clusters. Each document is assigned to the cluster with its highest total impact.

Every term of every document is counted. Counts are pre-aggregated per document block, summed per term bucket and
joined back to the blocks. This limits skew: even the most frequent term adds only one entry per block to its bucket.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rentledger.llm.arrays import (
    concat_segments,
    decode_varints,
    to_list_array,
    run_starts,
    segment_sums,
    encode_varints,
)
from rentledger.llm.bm25 import Postings, rarity

_TOTALS_SCHEMA = "block bigint, bucket bigint, documents bigint, words bigint, holders binary, circles array<int>"
_JOINED_SCHEMA = (
    "doc_id bigint, text string, cell int, circle bigint, members bigint, holders binary, documents bigint, "
    "words bigint"
)
_BLOCKS_PER_BUCKET = 8


def assign_clusters(df: DataFrame, blocks: int) -> DataFrame:
    """Return each ``doc_id``, ``text`` and ``cell`` with its cluster ID (``circle``) and cluster size (``members``).

    The input needs a ``key`` column (the hash of ID and text) and a ``block`` column with ``blocks`` possible values.
    Rows with the same key in a block count as one document. A document with no shared terms forms a singleton cluster.
    ``holders`` contains the varint-encoded document frequency of each term in the text's ``Postings``.
    ``documents`` and ``words`` are the corpus-wide document and word counts.
    """
    num_buckets = blocks // _BLOCKS_PER_BUCKET + 1
    counts_df = df.groupBy("block").applyInArrow(
        lambda block: _count_block_terms(block, num_buckets),
        f"{_TOTALS_SCHEMA}, terms array<bigint>",
    )
    totals_df = counts_df.groupBy("bucket").applyInArrow(
        _sum_bucket_counts, _TOTALS_SCHEMA
    )
    return (
        df.groupBy("block")
        .cogroup(totals_df.groupBy("block"))
        .applyInArrow(_join_term_totals, _JOINED_SCHEMA)
    )


def _count_block_terms(block: pa.Table, num_buckets: int) -> pa.Table:
    """Count a block's terms, one row per non-empty bucket. Bucket 0 is always emitted so it counts all documents."""
    keys, unique_idx = np.unique(block["key"].to_numpy(), return_index=True)
    postings = Postings.of(block["text"].take(unique_idx).combine_chunks())
    cluster_hashes = np.zeros(len(postings.hashes), np.int32)
    np.add.at(
        cluster_hashes, postings.term, (keys >> 32).astype(np.int32)[postings.document]
    )
    sizes = np.bincount(
        ((postings.hashes >> 32) * num_buckets >> 32).astype(np.int64), minlength=1
    )
    bucket_ids = np.union1d(0, np.flatnonzero(sizes))
    columns = {
        "block": pa.repeat(block["block"][0], len(bucket_ids)),
        "bucket": bucket_ids,
        "documents": np.full(len(bucket_ids), len(keys)),
        "words": np.full(len(bucket_ids), postings.lengths.sum()),
        "holders": concat_segments(
            encode_varints(np.bincount(postings.term)), sizes[bucket_ids]
        ),
        "circles": to_list_array(cluster_hashes, sizes[bucket_ids]),
        "terms": to_list_array(postings.hashes.view(np.int64), sizes[bucket_ids]),
    }
    return pa.table(columns)


def _sum_bucket_counts(counts: pa.Table) -> pa.Table:
    """Replace a bucket's partial counts with totals over all blocks. Only shared terms get a cluster hash."""
    terms, term_idx = np.unique(_flat(counts["terms"]), return_inverse=True)
    sizes = counts["terms"].combine_chunks().value_lengths().to_numpy()
    columns = {"block": counts["block"], "bucket": counts["bucket"]}
    for name in ("documents", "words"):
        columns[name] = np.full(len(counts), counts[name].to_numpy().sum())

    def sum_by_term(values: np.ndarray) -> np.ndarray:
        totals = np.zeros(len(terms), values.dtype)
        np.add.at(totals, term_idx, values)
        return totals[term_idx]

    doc_freqs = sum_by_term(decode_varints(counts["holders"].combine_chunks()))
    columns["holders"] = concat_segments(encode_varints(doc_freqs), sizes)
    columns["circles"] = to_list_array(
        sum_by_term(_flat(counts["circles"]))[doc_freqs > 1],
        segment_sums(doc_freqs > 1, sizes),
    )
    return pa.table(columns)


def _join_term_totals(block: pa.Table, totals: pa.Table) -> pa.Table:
    keys, unique_idx, inverse = np.unique(
        block["key"].to_numpy(), return_index=True, return_inverse=True
    )
    postings = Postings.of(block["text"].take(unique_idx).combine_chunks())
    # Buckets are hash ranges, so sorting by bucket aligns the totals with the block's terms.
    totals = totals.sort_by("bucket")
    num_docs = totals["documents"][0].as_py()
    num_words = totals["words"][0].as_py()
    doc_freqs = decode_varints(totals["holders"].combine_chunks())
    cluster_ids = doc_freqs << 32
    cluster_ids[doc_freqs > 1] |= _flat(totals["circles"]).view(np.uint32)
    cluster_ids, cluster_idx = np.unique(cluster_ids, return_inverse=True)
    cluster_sizes = np.zeros(len(cluster_ids), np.int64)
    cluster_sizes[cluster_idx] = doc_freqs

    impacts = postings.impacts(
        rarity(doc_freqs, num_docs)[postings.term], num_words / num_docs
    )
    shared_idx = np.flatnonzero((doc_freqs > 1)[postings.term])
    sorted_pairs = np.sort(cluster_idx[postings.term[shared_idx]] << 32 | shared_idx)
    cluster_idx = sorted_pairs >> 32
    shared_idx = sorted_pairs & 0xFFFFFFFF
    doc_idx = postings.document[shared_idx]
    starts = np.flatnonzero(run_starts(cluster_idx, doc_idx))
    cluster_idx = cluster_idx[starts]
    doc_idx = doc_idx[starts]
    scores = np.add.reduceat(impacts[shared_idx], starts)
    max_scores = np.zeros(len(keys))
    np.maximum.at(max_scores, doc_idx, scores)
    best_idx = np.flatnonzero(scores == max_scores[doc_idx])
    matched_docs, first_idx = np.unique(doc_idx[best_idx], return_index=True)
    assignments = keys.copy()
    member_counts = np.ones(len(keys), np.int64)
    assignments[matched_docs], member_counts[matched_docs] = (
        cluster_ids[cluster_idx[best_idx[first_idx]]],
        cluster_sizes[cluster_idx[best_idx[first_idx]]],
    )

    encoded_doc_freqs = concat_segments(
        encode_varints(doc_freqs).take(postings.term),
        np.bincount(postings.document, minlength=len(keys)),
    )
    columns = {
        **{name: block[name] for name in ("doc_id", "text", "cell")},
        "circle": assignments[inverse],
        "members": member_counts[inverse],
        "holders": encoded_doc_freqs.take(inverse),
        "documents": np.full(len(block), num_docs),
        "words": np.full(len(block), num_words),
    }
    return pa.table(columns)


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy()
