"""Checkpoints and scratch paths on shared storage, so intermediate results survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """This session's folder below ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="rentledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new scratch path."""
    return output or new_scratch_path(spark, "output")


def materialize(df: DataFrame) -> DataFrame:
    """Write a reliable checkpoint so that downstream steps can reuse the result without recomputing it."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
