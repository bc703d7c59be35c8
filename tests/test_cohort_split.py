"""Tests that events are written to cohort partitions without being buffered in memory."""

import re

from pyspark.sql import DataFrameWriter

from tests.support import (
    LARGE_SCALE_CONF,
    assert_matches_sql,
    get_physical_plan,
    settings,
)
from wardline.queries import cohorts


def test_cohort_split_avoids_sort_in_join_and_write(spark, odd_folder, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plans_and_write(writer, path, **options):
        if options.get("partitionBy"):
            df = writer._df
            df.limit(0).write.saveAsTable("split_events", partitionBy="cohort")
            df.createOrReplaceTempView("unsplit_events")
            explain_df = spark.sql(
                "EXPLAIN INSERT INTO split_events TABLE unsplit_events"
            )
            plans.append(explain_df.first()[0])
            df.collect()
            plans.append(get_physical_plan(df).split("== Initial Plan ==")[0])
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plans_and_write)
    with settings(spark, LARGE_SCALE_CONF):
        result_df = cohorts.split_events_by_cohort(spark, odd_folder)

    write_plan, join_plan = plans
    assert re.search(r"WriteFiles\W+(\w+)", write_plan)[1] != "Sort"
    assert "Sort" not in join_plan
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    assert_matches_sql(result_df, cohorts.SPLIT_EVENTS_BY_COHORT_SQL, odd_folder)
