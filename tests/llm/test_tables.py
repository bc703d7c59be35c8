"""Tests for repartitioning corpus tables to use all available cores."""

from pyspark.sql import functions as F

from tests.support import get_physical_plan, settings
from wardline.llm.tables import read_corpus_table, repartition_if_few_row_groups


def write_and_read_documents(spark, folder, files: int):
    df = spark.range(0, 4000, 1, files).withColumn(
        "text", F.sha1(F.col("id").cast("string"))
    )
    df.write.parquet(f"{folder}/documents.parquet")
    return read_corpus_table(spark, str(folder), "documents")


def test_single_row_group_with_many_splits_is_repartitioned_evenly(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    with settings(spark, {"files.openCostInBytes": 1}):
        df = write_and_read_documents(spark, tmp_path, files=1)
        assert df.rdd.getNumPartitions() >= cores
        partition_sizes = (
            repartition_if_few_row_groups(df)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert [size for _, size in partition_sizes] == [4000 // cores] * cores


def test_skips_shuffle_with_enough_row_groups(spark, tmp_path):
    df = write_and_read_documents(
        spark, tmp_path, files=spark.sparkContext.defaultParallelism
    )
    assert "Exchange" not in get_physical_plan(repartition_if_few_row_groups(df))
