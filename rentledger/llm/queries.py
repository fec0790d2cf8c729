"""Predefined jobs over a folder containing the ``documents``, ``labels`` and ``embeddings`` tables.

When a job returns ``held_out``, the flagged documents were excluded from training and can be used for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentledger.llm.language_id import LanguageIdentifier
from rentledger.llm.language_model import LanguageModel
from rentledger.llm.mixing import SourceMixer, cycling_weights
from rentledger.llm.near_duplicates import NearDuplicateDetector
from rentledger.llm.packing import RetrievalPacker
from rentledger.llm.quality_neighbours import NeighbourClassifier
from rentledger.llm.quality_rules import QualityRules
from rentledger.llm.repeats import RepeatedPassageDetector
from rentledger.llm.tables import in_fold, read_corpus_table
from rentledger.llm.tokens import read_tokenizer
from rentledger.llm.top_k import TopKSearch, quantise
from rentledger.llm.toxicity import ToxicityModel

DECISION_THRESHOLD = 0.7
"""Minimum classifier score for a positive prediction."""

SOURCE_WEIGHTS = (5, 2, 1)
"""Weights assigned round-robin to the sources, sorted by name."""


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by its smallest id."""
    return NearDuplicateDetector().classes(
        read_corpus_table(spark, folder, "documents")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a log-bilinear model of the corpus and a unigram baseline."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = in_fold(0, folds=10)
    model = LanguageModel.fit(docs.where(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's primary language and the language of each of its spans."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = in_fold(1, folds=3)
    prediction = LanguageIdentifier.fit(docs.where(~held_out)).identify("text")
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.spans",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Run an exact top-5 inner product search over quantised embeddings, using ids divisible by 50 as queries."""
    vectors = read_corpus_table(spark, folder, "embeddings").withColumn(
        "vector", quantise("embedding", 256)
    )
    queries = vectors.where(F.col("vec_id") % 50 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return TopKSearch(k=5).search(vectors, queries)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = in_fold(1, folds=3)
    model = ToxicityModel.fit(
        docs, read_corpus_table(spark, folder, "labels").where(~held_out)
    )
    return _predict_labels(docs, held_out, model.score("text"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    chunks = RetrievalPacker(read_tokenizer()).pieces(
        read_corpus_table(spark, folder, "documents"), together="lang"
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words used from each document when sources are mixed to their target weights."""
    return (
        SourceMixer(cycling_weights(SOURCE_WEIGHTS))
        .mix(read_corpus_table(spark, folder, "documents"))
        .usage()
    )


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the fixed and learned quality rules."""
    docs = read_corpus_table(spark, folder, "documents")
    return QualityRules.fit(docs, read_corpus_table(spark, folder, "labels")).judge(
        docs
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50+ bytes seen in an earlier document; return removal counts and a hash of the remainder."""
    deduplicated = RepeatedPassageDetector().spans(
        read_corpus_table(spark, folder, "documents")
    )
    removed_bytes = F.aggregate(
        "spans.length", F.lit(0).cast("long"), lambda total, length: total + length
    )
    return deduplicated.select(
        "doc_id",
        (F.octet_length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a k-nearest-neighbours classifier."""
    docs = read_corpus_table(spark, folder, "documents")
    held_out = in_fold(2, folds=4)
    model = NeighbourClassifier.fit(
        docs, read_corpus_table(spark, folder, "labels").where(~held_out)
    )
    return _predict_labels(docs, held_out, model.score("text"))


def _predict_labels(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= DECISION_THRESHOLD).cast("int")
    )
