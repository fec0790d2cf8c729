"""Test that packing has low per-word overhead and that its token IDs and terms match reference implementations."""

import json
import tracemalloc
from collections import Counter
from unittest.mock import Mock, patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rentledger.llm.bm25 import Postings
from rentledger.llm.texts import hash_strings
from rentledger.llm.tokens import Encoder, read_tokenizer

TOKENIZER_DEFINITION = read_tokenizer()


def assert_same_ids(tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, counts = Encoder(tokenizer.to_str()).encode(pa.array(texts))
    assert counts.tolist() == list(map(len, expected))
    assert ids.tolist() == [
        token_id for token_ids in expected for token_id in token_ids
    ]


def test_plain_words_skip_pre_tokenization():
    encoder = Encoder(TOKENIZER_DEFINITION)
    tokenizer = encoder._tokenizer
    spy = encoder._tokenizer = Mock(wraps=tokenizer, model=tokenizer.model)
    text = "Elm oak, größer дуб 語 birch.\n42 larch"
    assert (
        encoder.encode(pa.array([text]))[0].tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )
    assert sorted(
        "".join(call.args[0][0] for call in spy.encode_batch_fast.call_args_list)
    ) == sorted(",.\n42")


@pytest.mark.parametrize(
    "work", [Postings.of, Encoder(TOKENIZER_DEFINITION).encode], ids=["terms", "ids"]
)
def test_chunking_limits_peak_memory(work):
    texts = pa.array([f"the old oak and the tree {i} " * 100 for i in range(1500)])
    tracemalloc.start()
    try:
        work(texts)
        assert tracemalloc.get_traced_memory()[1] < 3 * texts.nbytes
    finally:
        tracemalloc.stop()


def test_encoding_matches_tokenizer_across_unicode_scripts():
    characters = [
        chr(code_point) for code_point in [*range(0xD800), *range(0xE000, 0x20000)]
    ]
    texts = [
        "".join(f" a{char}s" for char in characters[start : start + 500])
        for start in range(0, len(characters), 500)
    ]
    texts += [f"a\n\n{char}. {char}, a" for char in characters[:0x800]]
    assert_same_ids(Tokenizer.from_str(TOKENIZER_DEFINITION), texts)


def test_encoding_matches_tokenizer_for_line_breaks():
    separators = ["\n", "\n\n", "\n\n\n", " \n", "\n ", "\r\n", ".\n", ",\n\n"]
    fragments = ["", "elm", "'s", "7", "\xa0", "<b>", "<|endoftext|>"]
    assert_same_ids(
        Tokenizer.from_str(TOKENIZER_DEFINITION),
        [
            left + sep + right
            for left in fragments
            for sep in separators
            for right in fragments
        ],
    )


@pytest.mark.parametrize(
    ("added", "entry", "merges", "whole_words"),
    [
        ("lm", "", [], False),
        ("m\no", "", [], False),
        ("", "mÿ", [["m", "ÿ"]], False),
        ("", "Ġelmoak", [], True),
    ],
)
def test_encoding_matches_tokenizer_for_custom_vocabularies(
    added, entry, merges, whole_words
):
    definition = {**json.loads(TOKENIZER_DEFINITION), "added_tokens": []}
    model = definition["model"]
    model.update(merges=merges + model["merges"], ignore_merges=whole_words)
    if entry:
        model["vocab"][entry] = len(model["vocab"])
    tokenizer = Tokenizer.from_str(json.dumps(definition))
    tokenizer.add_tokens([added] if added else [])
    assert_same_ids(tokenizer, ["elm elmoak elm\noak", "oak elm"])


@given(
    st.lists(
        st.lists(
            st.sampled_from([*"  \n\t\r\x0b\x0c\x08\x0e\x1c\xa0aAé.,(", "elm", "Oak"])
        ).map("".join)
    )
)
@settings(max_examples=300, deadline=None, database=None)
def test_postings_match_per_document_term_frequencies(texts):
    with patch.multiple("rentledger.llm.chunks", _SLICE_BYTES=16, _SLICE_CHUNKS=4):
        postings = Postings.of(pa.array(["left out", *texts])[1:])
    terms = [
        [word.decode().lower().strip(".,(") for word in text.encode().split()]
        for text in texts
    ]
    term_freqs = [
        Counter(hash_strings(pa.array(doc_terms, pa.string())).tolist())
        for doc_terms in terms
    ]
    actual = zip(
        postings.document.tolist(),
        postings.hashes[postings.term].tolist(),
        postings.frequency.tolist(),
    )
    assert list(actual) == [
        (i, *term_count)
        for i, tf in enumerate(term_freqs)
        for term_count in sorted(tf.items())
    ]
    assert postings.hashes.tolist() == sorted(set().union(*term_freqs))
    assert postings.lengths.tolist() == list(map(len, terms))


def test_postings_handle_many_short_texts_with_distinct_terms():
    texts = pa.array([f"word{i}" for i in range(150_000)])
    postings = Postings.of(texts)
    assert np.array_equal(postings.document, np.arange(len(texts)))
    assert np.array_equal(postings.hashes[postings.term], hash_strings(texts))
