"""Build training sequences from raw documents: toxicity filtering, deduplication, source mixing and packing.

Each stage takes the Spark session, the previous stage's output and the source table directory.
Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentledger.llm.mixing import SourceMixer, cycling_weights
from rentledger.llm.near_duplicates import NearDuplicateDetector
from rentledger.llm.packing import RetrievalPacker
from rentledger.llm.queries import DECISION_THRESHOLD, SOURCE_WEIGHTS
from rentledger.llm.repeats import RepeatedPassageDetector
from rentledger.llm.tables import read_corpus_table
from rentledger.llm.tokens import read_tokenizer
from rentledger.llm.toxicity import ToxicityModel
from rentledger.sources.workspace import new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in ``sf_dir``. Null and empty texts are kept."""
    model = ToxicityModel.fit(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "labels"),
    )
    return docs.where(model.score("text") < DECISION_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Null and empty texts form one cluster."""
    return NearDuplicateDetector().drop(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document and recompute ``n_chars``. No rows are dropped."""
    return (
        RepeatedPassageDetector()
        .remove(docs)
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times, preserving its id, to match the target source weights.

    Documents with no words are dropped.
    """
    return SourceMixer(cycling_weights(SOURCE_WEIGHTS)).mix(docs).documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences and return the chunks with their token ids and positions."""
    chunks = RetrievalPacker(read_tokenizer()).pieces(docs, together="lang")
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result as Parquet in the shared workspace."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    workspace = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{workspace}/{name}")
        docs = spark.read.parquet(f"{workspace}/{name}")
    return docs
