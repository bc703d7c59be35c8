"""Tests that each CSV output file is small enough to be read by a single task."""

from tests.support import settings
from wardline.sources.delimited import read_delimited, write_delimited


def test_large_multiline_partition_is_read_back_by_multiple_tasks(spark, tmp_path):
    source_df = spark.range(260_000, numPartitions=1).selectExpr(
        "id", r"'two\nlines' AS note"
    )
    write_delimited(source_df, str(tmp_path), header=True)
    with settings(spark, {"files.maxPartitionBytes": "1m"}):
        loaded_df = read_delimited(
            spark, str(tmp_path), "id long, note string", True, multiline=True
        )
        result = loaded_df.selectExpr("*", "spark_partition_id() AS task").toPandas()
    assert result.task.value_counts().max() <= 250_000
    assert sorted(result.id) == list(range(260_000))
    assert set(result.note) == {"two\nlines"}
