"""Start streaming queries that update stored tables through ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rentledger.session import overridden


def start(
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, str], None],
    checkpoint_path: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``apply_batch`` with each micro-batch and a label that is stable across replays of that batch.

    With a ``trigger_interval`` such as ``"5 minutes"``, the query keeps running. Otherwise it stops after
    processing the available files, and the next run resumes from the checkpoint.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        # The query id is stored in the checkpoint, so a query with a new checkpoint does not reuse old labels.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # Stateful streams disable adaptive query execution, but the jobs run within the batch rely on it.
        with overridden(spark, {"spark.sql.adaptive.enabled": "true"}):
            apply_batch(batch_df, f"{query_id}-{batch_id}")

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint_path).start()
