"""Corpus table schemas, train/held-out splits and bounded sampling of classifier training data."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
"""Matches a word: a run of characters other than ASCII whitespace."""

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<double>",
}


def read_corpus_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{folder}/{table}.parquet")


def in_fold(fold: int, folds: int) -> Column:
    """Return whether a row is in the given fold. The split depends only on ``doc_id``; null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` (0 or 1) for the ``max_examples`` labelled ids with the lowest hashes.

    Rows with a null id or label are dropped, and conflicting labels resolve to 1. The sample is drawn from
    the labels alone and then broadcast, so no text is shuffled.
    """
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(label_col).cast("int").alias("label")
    )
    # Hashes are uniform, so this fraction keeps about twice the sample size, and only those rows need sorting.
    fraction = (2 * max_examples + 100) / max(valid_labels.count(), 1)
    id_hash = F.xxhash64("doc_id")
    sampled_labels = (
        valid_labels.where(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash)
        .limit(max_examples)
    )
    return docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")


def collect_examples(
    examples: DataFrame, features: Column, n_features: int, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the feature matrix and labels of up to ``max_examples`` rows in a deterministic order."""
    table = (
        examples.select(
            F.xxhash64("doc_id").alias("order"), "label", features.alias("features")
        )
        .orderBy("order", "features")
        .limit(max_examples)
        .toArrow()
    )
    values = table["features"].combine_chunks().flatten().to_numpy()
    return values.reshape(len(table), n_features), table["label"].to_numpy()
