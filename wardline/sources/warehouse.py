"""Readers for a warehouse directory with one ``<name>.parquet`` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from wardline.schemas import WAREHOUSE_TABLES


def read_table(spark: SparkSession, warehouse_dir: str, name: str) -> DataFrame:
    """Read a warehouse table with its declared schema."""
    return spark.read.schema(WAREHOUSE_TABLES[name]).parquet(
        f"{warehouse_dir}/{name}.parquet"
    )


def read_hospital_tables(
    spark: SparkSession, warehouse_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the event and mortality tables."""
    return read_table(spark, warehouse_dir, "patient_events"), read_table(
        spark, warehouse_dir, "mortality"
    )


def read_clinic_exports(
    spark: SparkSession, warehouse_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the raw diagnoses, lab results and medication orders."""
    return (
        read_table(spark, warehouse_dir, "diagnoses"),
        read_table(spark, warehouse_dir, "lab_results"),
        read_table(spark, warehouse_dir, "medication_orders"),
    )
