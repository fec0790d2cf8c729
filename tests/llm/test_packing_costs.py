"""Test compact encoding of shuffled counts, and that both BM25 summation paths for common terms give equal scores."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rentledger.llm import bm25
from rentledger.llm.arrays import concat_segments, decode_varints, encode_varints
from rentledger.llm.circles import assign_clusters
from tests.llm.corpora import documents, generate_text


@given(
    st.lists(st.integers(0, 2**63 - 1) | st.sampled_from([0, 127, 128, 16383, 16384]))
)
@settings(deadline=None, database=None)
def test_varint_round_trip(values):
    encoded = concat_segments(
        encode_varints(np.array(values, np.int64)), np.array([0, len(values), 0])
    )
    assert decode_varints(encoded).tolist() == values


def test_small_count_is_encoded_as_one_byte(spark):
    docs = documents(spark, ["elm oak", "elm", ""])
    keyed_df = docs.select(
        F.col("doc_id").alias("block"),
        F.xxhash64("doc_id").alias("key"),
        "doc_id",
        "text",
    )
    clustered_rows = (
        assign_clusters(keyed_df.withColumn("cell", F.lit(0)), blocks=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [sorted(memoryview(row.holders)) for row in clustered_rows] == [
        [1, 2],
        [2],
        [],
    ]


def test_matrix_product_scores_match_row_wise_sum(monkeypatch):
    texts = pa.array(
        [generate_text(seed % 50, 5 + seed % 50, "ba de fi") for seed in range(101)]
        + [""]
    )
    matmul_index = bm25.Bm25Index(texts)
    monkeypatch.setattr(bm25, "_MAX_SUMMED_ROWS", 0)
    row_wise_index = bm25.Bm25Index(texts)
    for seed in range(len(texts)):
        scores = matmul_index.scores(seed)
        assert scores.tolist() == row_wise_index.scores(seed).tolist()
        assert scores[0] == scores[50] == scores[100]
