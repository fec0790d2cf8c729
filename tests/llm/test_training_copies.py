"""Tests that the number of model replicas sent for averaging does not grow with the input partition count."""

from pyspark.sql import functions as F

from rentledger.llm import language_model


def test_small_partitions_share_one_replica_per_core(spark, monkeypatch):
    original_train_and_average = language_model._train_and_average
    replica_counts = []
    row_counts = []

    def spy_train_and_average(shard_df, *args):
        replica_counts.append(shard_df.rdd.getNumPartitions())
        row_counts.append(shard_df.count())
        return original_train_and_average(shard_df, *args)

    monkeypatch.setattr(language_model, "_train_and_average", spy_train_and_average)
    language_model.LanguageModel.fit(
        spark.range(200, numPartitions=12).select(F.hex("id").alias("text"))
    )
    assert replica_counts == [spark.sparkContext.defaultParallelism] * 2
    assert sum(row_counts) == 200


def test_replica_count_scales_with_tokens_per_vector():
    assert [
        language_model._copies(num_tokens, 1000, 4)
        for num_tokens in (10**3, 10**7, 10**8)
    ] == [4, 50, 500]
