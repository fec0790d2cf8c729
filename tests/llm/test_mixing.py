"""Test source mixing targets against iterative redistribution, and that the schedule is balanced and deterministic."""

from collections import Counter, defaultdict

import pytest

from rentledger.llm.mixing import SourceMixer, cycling_weights
from rentledger.session import overridden
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    split_words,
)

SOURCES = (
    ["big"] * 200 + ["Tiny"] * 2 + ["mid"] * 40 + ["é"] * 25 + ["zed"] * 30 + [None] * 9
)
ROWS = [
    (doc_id, generate_text(doc_id, 1 + doc_id % 37), None, source)
    for doc_id, source in enumerate(SOURCES)
]
MIXER = SourceMixer(cycling_weights((5, 2, 1)), block_words=16)


def compute_expected_targets(rows):
    sizes = defaultdict(int)
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sources)
    }, {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            w for s, w in weights.items() if s not in capped
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s in sources
            if s not in capped and scale * weights[s] > 3 * sizes[s]
        }
        if not newly_capped:
            return {
                source: capped.get(source, scale * weights[source])
                for source in sources
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def mix(spark):
    return MIXER.mix(documents(spark, ROWS))


def test_meets_source_targets_with_even_document_usage(mix):
    targets = compute_expected_targets(ROWS)
    source_words = Counter()
    for row in mix.usage().collect():
        source = SOURCES[row.doc_id]
        full_epochs = round(row.target) // row.source_size
        assert (row.size, row.target) == (
            1 + row.doc_id % 37,
            pytest.approx(targets[source]),
        )
        assert full_epochs * row.size <= row.taken <= min(full_epochs + 1, 3) * row.size
        source_words[source] += row.taken
    assert source_words == pytest.approx(targets, abs=0.5)


def test_every_prefix_matches_target_proportions(mix):
    targets = compute_expected_targets(ROWS)
    source_words = Counter()
    slot_words = Counter()
    for piece in mix.pieces.orderBy("slot", "offset").collect():
        assert piece.offset == slot_words[piece.slot]
        slot_words[piece.slot] += piece.length
        source_words[piece.source] += piece.length
        progress = source_words.total() / sum(targets.values())
        assert all(
            abs(source_words[source] - progress * target) < 4 * 16
            for source, target in targets.items()
        )
    assert sum(n_words != 16 for n_words in slot_words.values()) <= len(targets)


def test_mix_is_independent_of_partitioning_and_uses_no_python_udfs(
    spark, mix, tmp_path
):
    documents(spark, ROWS[::-1], partitions=7).write.parquet(str(tmp_path / "docs"))
    remixed_df = MIXER.mix(spark.read.parquet(str(tmp_path / "docs"))).pieces.drop(
        "row"
    )
    assert sort_rows(remixed_df.collect()) == sort_rows(
        mix.pieces.drop("row").collect()
    )
    assert "Python" not in remixed_df._jdf.queryExecution().executedPlan().toString()


def test_ranks_and_allocates_many_sources_across_partitions(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 1 + doc_id**2 % 61),
            None,
            f"host-{doc_id % 400}",
        )
        for doc_id in range(500)
    ] + ROWS
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        mix = MIXER.mix(documents(spark, rows))
    targets = compute_expected_targets(rows)
    assert {row.source: row.target for row in mix.sources.collect()} == pytest.approx(
        targets
    )
    assert dict(mix.pieces.groupBy("source").sum("length").collect()) == pytest.approx(
        targets, abs=0.5
    )
    assert mix.pieces.groupBy("slot", "offset").count().where("count > 1").isEmpty()


def test_redistributes_share_of_zero_weight_source(spark):
    rows = [
        (doc_id, generate_text(doc_id, 10), None, source)
        for doc_id, source in enumerate("abc")
    ]
    usage = SourceMixer(cycling_weights((0, 1, 2))).mix(documents(spark, rows)).usage()
    assert {row.doc_id: row.taken for row in usage.collect()} == {0: 0, 1: 10, 2: 20}


def test_document_repeat_counts_match_usage(spark, mix):
    expected = {
        row.doc_id: int(row.taken / row.size + 0.5) for row in mix.usage().collect()
    }
    assert Counter(
        row.doc_id for row in mix.documents(documents(spark, ROWS)).collect()
    ) == Counter(expected)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    mix = SourceMixer(cycling_weights((5, 2, 1))).mix(odd_docs)
    usage = mix.usage().collect()
    assert sort_rows(row[:2] for row in usage) == sort_rows(
        (r[0], len(split_words(r[1]))) for r in EDGE_CASE_ROWS
    )
    assert all(row.taken <= 3 * row.size for row in usage)
    assert {row.source: row.target for row in mix.sources.collect()} == pytest.approx(
        compute_expected_targets(EDGE_CASE_ROWS)
    )
    assert set() < set(mix.documents(odd_docs).collect()) < set(odd_docs.collect())
    assert MIXER.mix(no_docs).usage().collect() == []
