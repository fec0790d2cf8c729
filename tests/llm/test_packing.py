"""Test token IDs against the tokenizer, BM25 scores against the formula, and lossless sequence packing."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rentledger.llm.bm25 import Bm25Index, rarity
from rentledger.llm.packing import RetrievalPacker, retrieval_order, assemble_sequences
from rentledger.llm.tokens import Encoder, read_tokenizer
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text

TOKENIZER_DEFINITION = read_tokenizer()
TOKENIZER = Tokenizer.from_str(TOKENIZER_DEFINITION)
ENCODER = Encoder(TOKENIZER_DEFINITION)
FRAGMENTS = [
    *"  \n\t\x1c\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}a'7!.,é語",
    "the",
    "'s",
    "a. ",
    "<|endoftext|>",
]


def encode_text(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join))
)
@settings(max_examples=500, deadline=None, database=None)
def test_chunked_encoding_matches_tokenizer(texts):
    ids, counts = ENCODER.encode(pa.array(texts, pa.string()))
    assert counts.tolist() == [len(encode_text(text)) for text in texts]
    assert ids.tolist() == [
        token_id for text in texts for token_id in encode_text(text)
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer("word_bpe_49k.json")


@pytest.mark.parametrize(("count", "syllables"), [(12, "a b"), (80, "a b c d e")])
def test_scores_match_bm25_formula(count, syllables):
    texts = [generate_text(seed, 5 + seed, syllables) for seed in range(count)] + [""]
    term_freqs = [Counter(text.rstrip(".").split()) for text in texts]
    mean_length = np.mean([tf.total() for tf in term_freqs])

    def score_term(term, tf):
        doc_freq = sum(term in doc_tf for doc_tf in term_freqs)
        idf = math.log(1 + (len(term_freqs) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * tf[term]
            * 2.2
            / (tf[term] + 1.2 * (0.25 + 0.75 * tf.total() / mean_length))
        )

    expected = [
        sum(score_term(term, tf) for term in term_freqs[0]) for tf in term_freqs[1:]
    ]
    assert Bm25Index(pa.array(texts)).scores(0)[1:] == pytest.approx(expected)
    expected_for_longest = [
        sum(score_term(term, tf) for term in term_freqs[-2]) for tf in term_freqs[:-2]
    ]
    assert Bm25Index(pa.array(texts)).scores(count - 1)[:-2] == pytest.approx(
        expected_for_longest
    )


def test_long_seed_document_matches_on_every_term():
    words = [f"word{i}" for i in range(300)]
    scores = Bm25Index(pa.array([" ".join(words), *words, "unrelated"])).scores(0)
    assert (
        scores[1] > 0 and scores[1:-1] == pytest.approx(scores[1]) and scores[-1] == 0
    )


def test_retrieval_order_ranks_by_score_and_seeds_next_window_with_overflow():
    scores = {0: [9, 1, 0, 5, 7, 0], 3: [9, 0, 8, 9, 9, 0], 1: [0] * 6}
    order = retrieval_order(
        np.array([4, 3, 8, 5, 3, 1]),
        lambda seed: np.array(scores[seed], float),
        window=10,
    )
    assert order == [0, 4, 3, 2, 1, 5]


def test_sequences_are_full_and_grouped_by_topic(spark):
    topics = ["ba de", "fi go", "hu ka", "le mi"]
    docs = documents(
        spark, [generate_text(seed, 12, topics[seed % 4]) for seed in range(400)]
    )
    packer = RetrievalPacker(TOKENIZER_DEFINITION, window=256, shard_bytes=110_000)
    packed = assemble_sequences(packer.pieces(docs)).collect()
    assert sum(len(row.ids) < 4 * 256 for row in packed) <= 2
    assert (
        np.mean([len({doc_id % 4 for doc_id in row.doc_ids}) == 1 for row in packed])
        > 0.85
    )
    assert sort_rows(
        assemble_sequences(packer.pieces(docs.repartition(5))).collect()
    ) == sort_rows(packed)


def test_related_documents_are_colocated_with_high_shard_count(spark):
    topics = [
        " ".join(f"subject{pair}{letter}" for letter in "abcdef") for pair in range(150)
    ]
    docs = documents(
        spark,
        [
            f"{generate_text(seed, 20, 'ba de fi go')} {topics[seed % 150]}"
            for seed in range(300)
        ],
    )
    pieces = (
        RetrievalPacker(TOKENIZER_DEFINITION, shard_bytes=8000).pieces(docs).collect()
    )
    shard_by_doc = {piece.doc_id: piece.sequence_id >> 32 for piece in pieces}
    assert len(set(shard_by_doc.values())) > 15
    assert all(shard_by_doc[pair] == shard_by_doc[pair + 150] for pair in range(150))


def test_shard_scores_match_global_scores(spark):
    texts = [generate_text(seed, 5 + seed % 30, "ba de fi") for seed in range(200)] + [
        ""
    ]
    global_index = Bm25Index(pa.array(texts))
    sharded = (
        RetrievalPacker(TOKENIZER_DEFINITION, shard_bytes=6000)
        .shards(documents(spark, texts))
        .toPandas()
    )
    for _, shard in sharded.groupby("shard"):
        seed = shard.iloc[0]
        idfs = rarity(np.concatenate(shard.holders.tolist()), seed.documents)
        shard_index = Bm25Index(
            pa.array(shard.text.tolist()), idfs, seed.words / seed.documents
        )
        assert shard_index.scores(0)[1:] == pytest.approx(
            global_index.scores(seed.doc_id)[shard.doc_id.to_numpy()[1:]]
        )


def test_oversized_topic_is_split_across_shards(spark):
    docs = documents(spark, [generate_text(0, 20)] * 400)
    sizes = (
        RetrievalPacker(TOKENIZER_DEFINITION, shard_bytes=20 * 512)
        .shards(docs)
        .groupBy("shard")
        .count()
        .toPandas()["count"]
    )
    assert sizes.sum() == 400 and sizes.max() <= 100


def test_packs_each_token_of_edge_case_rows_exactly_once(odd_docs, no_docs):
    packer = RetrievalPacker(TOKENIZER_DEFINITION, shard_bytes=100_000)
    sequence_lengths = defaultdict(int)
    reconstructed = []
    for piece in (
        packer.pieces(odd_docs, together="lang")
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        if piece.start == 0:
            reconstructed.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.offset, piece.start) == (
            sequence_lengths[piece.sequence_id],
            len(reconstructed[-1][2]),
        )
        reconstructed[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 1024
    expected = [
        (doc_id, len(encode_text(text)) + 1, [*encode_text(text), 0])
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert sort_rows(reconstructed) == sort_rows(expected)
    assert packer.pieces(no_docs).collect() == []
