"""Model calibration: compare predicted risk with observed mortality by descending risk group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators.sampling import kfold_assign

RISK_GROUPS = 10


def with_risk_groups(patients: DataFrame, num_groups: int = RISK_GROUPS) -> DataFrame:
    """Add ``risk_group``, a 1-based bucket by descending ``risk``; ``patient_id`` breaks ties."""
    with_sort_key = patients.withColumn(
        "_order", F.struct(-F.col("risk"), "patient_id")
    )
    bucketed = kfold_assign(with_sort_key, "_order", num_groups)
    return bucketed.select(*patients.columns, F.col("fold").alias("risk_group"))


def calibration_table(grouped_patients: DataFrame) -> DataFrame:
    """Summarize each group's size, deaths, risk and cumulative share of deaths (``captured``)."""
    patient_count = F.count("*")
    death_count = F.count_if(F.col("label") == 1)
    running_window = Window.orderBy("risk_group")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    captured = F.try_divide(
        F.sum("deaths").over(running_window), F.sum("deaths").over(full_window)
    )
    return (
        grouped_patients.groupBy("risk_group")
        .agg(
            patient_count.alias("patients"),
            death_count.alias("deaths"),
            F.min("risk").alias("min_risk"),
            F.avg("risk").alias("mean_risk"),
            (death_count / patient_count).alias("death_rate"),
        )
        .withColumn("captured", captured)
    )
