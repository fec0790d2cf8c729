"""Test maximal repeat detection and substring deduplication against brute-force implementations."""

import random
from collections import defaultdict
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rentledger.llm.excerpts import Excerpts
from rentledger.llm.parcels import ShuffleRecordCodec
from rentledger.llm.repeats import RepeatedPassageDetector
from rentledger.llm.suffix_array import find_maximal_repeats
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    sort_rows,
    generate_text,
)

short_byte_strings = st.lists(st.sampled_from(b"\x00a\xff"), max_size=14).map(bytes)


def deduplicate_brute_force(rows, min_length=50):
    """Yield the document ID, number of removed spans and remaining bytes for each row."""
    rows, first_doc_ids = [
        (doc_id, (text or "").encode()) for doc_id, text, *_ in rows
    ], {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - min_length + 1):
            first_doc_ids.setdefault(data[start : start + min_length], doc_id)
    for doc_id, data in rows:
        is_duplicate = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1 if doc_id is not None else 0):
            if first_doc_ids[data[start : start + min_length]] < doc_id:
                is_duplicate[start : start + min_length] = True
        n_spans = int((np.diff(is_duplicate.astype(int), prepend=0) == 1).sum())
        yield doc_id, n_spans, np.frombuffer(data, np.uint8)[~is_duplicate].tobytes()


def deduplicate_with_finder(finder, docs):
    return sort_rows(
        (row.doc_id, len(row.spans), bytes(row.kept))
        for row in finder.spans(docs).collect()
    )


@given(
    st.dictionaries(
        short_byte_strings.filter(len), st.booleans(), min_size=1, max_size=5
    ),
    st.integers(1, 4),
)
@settings(deadline=None, database=None)
def test_maximal_repeats_match_brute_force(is_duplicated, min_length):
    strings = list(is_duplicated)
    occurrences = defaultdict(list)
    for i, string in enumerate(strings):
        for start in range(len(string)):
            for end in range(start + min_length, len(string) + 1):
                for _ in range(1 + is_duplicated[string]):
                    context = (
                        string[start - 1] if start else object(),
                        string[end : end + 1] or object(),
                    )
                    occurrences[string[start:end]].append((i, start, *context))
    expected = [
        (len(passage), sorted({match[:2] for match in matches}))
        for passage, matches in occurrences.items()
        if all(len({match[side] for match in matches}) > 1 for side in (2, 3))
    ]
    groups = defaultdict(list)
    matches = find_maximal_repeats(
        pa.array(strings), np.array(list(is_duplicated.values())), min_length
    )
    for repeat, string, offset, length in zip(*matches):
        groups[repeat, length].append((string, offset))
    assert sorted(
        (length, sorted(group)) for (_, length), group in groups.items()
    ) == sorted(expected)


@given(
    st.lists(
        st.lists(short_byte_strings, max_size=5).map(lambda parts: b"".join(parts * 3))
    ),
    st.integers(16, 60),
)
@settings(deadline=None, database=None)
def test_each_window_is_in_one_excerpt_and_equal_windows_share_a_key(texts, length):
    excerpts = Excerpts.of(pa.array(texts, pa.binary()), length)
    data = b"".join(texts)
    keys = {}
    content_ids = {}
    seen = []
    for start, size, key, content_id in zip(
        excerpts.start, excerpts.length, excerpts.key, excerpts.kinds()
    ):
        assert (
            content_ids.setdefault(data[start : start + size], content_id) == content_id
        )
        for window_start in range(start, start + size - length + 1):
            assert (
                keys.setdefault(data[window_start : window_start + length], key) == key
            )
            seen.append(window_start)
    assert len(set(content_ids.values())) == len(content_ids)
    assert seen == [
        offset + i
        for offset, text in zip(excerpts.text_borders, texts)
        for i in range(len(text) - length + 1)
    ]


@pytest.mark.parametrize(
    "finder",
    [
        RepeatedPassageDetector(),
        RepeatedPassageDetector(min_length=17, block_bytes=30_000),
        RepeatedPassageDetector(block_bytes=4000, hot_variants=2, fan_out=4),
        RepeatedPassageDetector(
            block_bytes=4000, hot_variants=2, fan_out=4, largest_bundle=1
        ),
        RepeatedPassageDetector(block_bytes=1500, fan_out=4, largest_bundle=3),
    ],
)
def test_deduplication_matches_brute_force(spark, finder):
    rng = random.Random(0)
    shared_text = generate_text(0, 150, "é ñ ba 語 de")
    quotes = [shared_text[rng.randrange(30) : rng.randrange(40, 99)] for _ in range(60)]
    texts = [
        f"{generate_text(seed, 9)}{quote}{generate_text(100 + seed, 9)}"
        for seed, quote in enumerate(quotes)
    ]
    texts += (
        [replace_random_words(shared_text, seed, seed) for seed in range(20)]
        + [shared_text] * 5
        + [generate_text(99, 30) * 3]
    )
    texts += [
        "q" * 49,
        "q" * 49,
        "r" * 50,
        "r" * 50,
        "ab" * 200,
        "ba" * 30,
        "\x00" * 70,
        "\x00" * 55 + "z",
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    assert deduplicate_with_finder(finder, documents(spark, rows)) == sort_rows(
        deduplicate_brute_force(rows, finder.min_length)
    )


def test_shuffle_codec_round_trips_records_in_spark_readable_columns(spark):
    codec = ShuffleRecordCodec([("value", "<u2")], destinations=49, fan_out=48)
    destinations = np.arange(98) % 49
    packed = pa.concat_tables(
        codec.pack([codec.records(destinations, sender, value=np.arange(98))])
        for sender in range(49)
    )
    packed_df = spark.createDataFrame(packed, codec.schema)
    totals_df = (
        packed_df.select("receiver", F.explode("value").alias("value"))
        .groupBy("receiver")
        .sum("value")
    )
    assert dict(totals_df.collect()) == {
        receiver: 49 * (2 * receiver + 49) for receiver in range(49)
    }
    unpacked = codec.unpack(packed_df.where("receiver = 9").toArrow()).tolist()
    assert sorted(unpacked) == [
        (9, sender, value) for sender in range(49) for value in (9, 58)
    ]


@pytest.mark.parametrize(
    "destinations, bundle", [(1, 1), (10, 1), (11, 2), (37, 4), (80, 8)]
)
def test_shuffle_codec_groups_destinations_to_limit_fan_out(destinations, bundle):
    codec = ShuffleRecordCodec([], destinations, fan_out=10, largest_bundle=8)
    packed = codec.pack([codec.records(np.arange(destinations), 0)])
    assert len(packed) <= 10
    receivers = [row["receiver"] for row in packed.to_pylist() for _ in row["to"]]
    assert receivers == [destination // bundle for destination in range(destinations)]
    assert codec.unpack(packed)["to"].tolist() == list(range(destinations))


def test_group_lists_all_passage_occurrences(spark):
    passage = generate_text(1, 20)[:50]
    texts = [f"{'-' * i}{chr(65 + i)}{passage}{chr(65 + i)}" for i in range(12)]
    actual = (
        RepeatedPassageDetector(block_bytes=2000)
        .occurrences(documents(spark, texts))
        .collect()
    )
    assert sort_rows(actual) == sort_rows(
        (passage.encode(), 0, i, i + 1) for i in range(12)
    )


def test_groups_are_maximal_and_complete_and_cover_every_repeated_window(spark):
    # Frequent boilerplate interrupts two rare passages, in one case beyond the range of the first extension step.
    boilerplate = generate_text(1, 60, "é ñ ba 語 de")
    passage = generate_text(2, 80)
    texts = [
        f"{generate_text(10 + seed, 5)}{boilerplate}{generate_text(20 + seed, 5)}"
        for seed in range(5)
    ]
    texts += [
        f"{seed}{generate_text(3, 20)}{boilerplate}{generate_text(4, 20)}{seed}"
        for seed in range(2)
    ] + [f"{generate_text(5, 9)}{boilerplate}"] * 2
    texts += [replace_random_words(passage, seed, seed) for seed in range(6)] + [
        generate_text(6, 15) * 3,
        "ab" * 40,
        None,
        "",
    ]
    rows = [
        *enumerate(texts),
        (3, passage),
        (90, generate_text(7, 30)),
        (90, generate_text(7, 30)),
    ]
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]

    def find_occurrences(pattern):
        return [
            (doc_id, pos, data)
            for doc_id, data in encoded_rows
            for pos in range(len(data))
            if data.startswith(pattern, pos)
        ]

    def extend_matches(matches, length):
        left = len(commonprefix([data[:pos][::-1] for _, pos, data in matches]))
        right = len(commonprefix([data[pos + length :] for _, pos, data in matches]))
        return left + length + right, tuple(
            sorted((doc_id, pos - left) for doc_id, pos, _ in matches)
        )

    windows = defaultdict(list)
    groups = defaultdict(list)
    for doc_id, data in encoded_rows:
        for pos in range(len(data) - 49):
            windows[data[pos : pos + 50]].append((doc_id, pos, data))
    for row in (
        RepeatedPassageDetector(block_bytes=4000, hot_variants=3)
        .groups(documents(spark, [*rows, (None, passage)]))
        .collect()
    ):
        groups[row[:3]].append(row[3:])
    for (doc_id, start, length), matches in groups.items():
        passages = {
            data[start : start + length]
            for candidate_id, data in encoded_rows
            if candidate_id == doc_id
        }
        assert (length, tuple(sorted(matches))) in [
            extend_matches(find_occurrences(pattern), length) for pattern in passages
        ]
        assert min(matches) == (doc_id, start)
    actual = {
        (length, tuple(sorted(matches))) for (*_, length), matches in groups.items()
    }
    assert {
        extend_matches(matches, 50) for matches in windows.values() if len(matches) > 1
    } <= actual


def test_removal_splitting_multibyte_character_leaves_valid_utf8(spark):
    passage = generate_text(1, 20)
    deduplicated_df = RepeatedPassageDetector().remove(
        documents(spark, [f"ũ{passage}é", f"aé{passage}èb"])
    )
    assert deduplicated_df.where("doc_id = 1").first().text == "ab"


def test_parquet_input_is_shuffled_once(spark, output):
    documents(spark, [generate_text(1, 20)] * 2).write.parquet(output)
    deduplicated_df = RepeatedPassageDetector().remove(spark.read.parquet(output))
    deduplicated_df.collect()
    assert (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        == 2
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert deduplicate_with_finder(RepeatedPassageDetector(), odd_docs) == sort_rows(
        deduplicate_brute_force(EDGE_CASE_ROWS)
    )
    assert sort_rows(RepeatedPassageDetector().remove(odd_docs).collect()) == sort_rows(
        odd_docs.collect()
    )
    assert (
        RepeatedPassageDetector().remove(no_docs).collect()
        == RepeatedPassageDetector().groups(no_docs).collect()
        == []
    )
