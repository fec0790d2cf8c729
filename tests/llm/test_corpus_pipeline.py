"""End-to-end tests that each corpus pipeline stage's output propagates to the next stage."""

import corpus_pipeline
from tests.llm.corpora import (
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)


def test_removes_toxic_and_duplicate_content_and_keeps_clean_documents(spark, tmp_path):
    passage = generate_text(-1, 60)
    folder = str(tmp_path)
    clean = {100 + seed: generate_text(seed + 100, 120) for seed in range(80)}
    # The insults are synthetic test data.
    toxic = {
        200 + seed: f"{generate_text(seed + 200, 120)} you stupid moron"
        for seed in range(30)
    }
    duplicates = {300: clean[100], 301: replace_random_words(clean[101], 0, 1)}
    overlapping = {
        400: f"{generate_text(400, 90)}A{passage}",
        401: f"{generate_text(401, 90)}B{passage}",
    }
    rows = [
        (doc_id, text, "aa", f"s{doc_id % 2}")
        for doc_id, text in (clean | toxic | duplicates | overlapping).items()
    ]
    docs = with_conflicting_columns(documents(spark, rows + EDGE_CASE_ROWS))
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [
        (doc_id, 1, int(doc_id in toxic)) for doc_id in clean | toxic if doc_id % 10
    ]
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        f"{folder}/labels.parquet"
    )

    results, input_columns = {}, docs.columns
    for stage_name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        stage(spark, docs, folder).write.parquet(f"{folder}/{stage_name}")
        docs = spark.read.parquet(f"{folder}/{stage_name}")
        results[stage_name] = docs.where("doc_id >= 100 AND doc_id < 500").collect()

    assert {row.doc_id for row in results["toxicity"]} == {
        *clean,
        *duplicates,
        *overlapping,
    }
    assert {row.doc_id for row in results["near_duplicates"]} == {*clean, *overlapping}
    expected_texts = clean | overlapping | {401: f"{generate_text(401, 90)}B"}
    assert {
        row.doc_id: (row.text, row.n_chars) for row in results["repeated_passages"]
    } == {doc_id: (text, len(text)) for doc_id, text in expected_texts.items()}
    assert len(results["source_mix"]) != len(expected_texts)
    packed_ids = [row[:1] for row in results["packing"] if row.start == 0]
    assert sort_rows(packed_ids) == sort_rows(row[:1] for row in results["source_mix"])


def test_empty_input_produces_empty_output(spark, tmp_path, no_docs, no_labels):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    no_labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
