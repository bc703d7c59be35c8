"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.workspace import materialize

MAX_BROADCAST_ROWS = 500_000
MAX_HOT_KEYS = 10_000
MIN_HOT_KEY_ROWS = 50_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it has at most ``max_rows`` rows.

    Larger inputs fall back to a shuffle join. The count triggers a job, so materialize ``df`` first.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def with_key_counts(lookup_df: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Return one row per key in ``df``, with its row count (``key_rows``) and lookup columns."""
    return (
        df.groupBy(key).agg(F.count("*").alias("key_rows")).join(lookup_df, key, "left")
    )


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    scatter_by: Sequence[str] = (),
    min_hot_rows: int = MIN_HOT_KEY_ROWS,
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df``, which has one row per key and its ``key_rows`` count.

    Lookup rows for hot keys are broadcast. The matching rows of ``df`` go through the shuffle join
    with a salted key, derived from the input partition and the ``scatter_by`` columns. Every other
    key has fewer than ``min_hot_rows`` rows or less than ``1 / MAX_HOT_KEYS`` of all rows.
    AQE skew join optimization is not a substitute: Spark skips it whenever a downstream aggregation
    could reuse the join's partitioning.
    """
    materialized_df = materialize(lookup_df.filter(F.col(key).isNotNull()))
    return skew_join_materialized(df, materialized_df, key, scatter_by, min_hot_rows)


def skew_join_materialized(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    scatter_by: Sequence[str] = (),
    min_hot_rows: int = MIN_HOT_KEY_ROWS,
) -> DataFrame:
    """Like ``skew_join``, for a lookup table that is already materialized and cheap to read twice."""
    lookup_columns = [
        name for name in lookup_df.columns if name not in (key, "key_rows")
    ]
    hot_df = (
        lookup_df.filter(F.col("key_rows") >= min_hot_rows)
        .orderBy(F.desc("key_rows"), key)
        .limit(MAX_HOT_KEYS)
        .select(key, F.struct(*lookup_columns).alias("_hot"))
    )
    cold_df = lookup_df.select(
        F.col(key).alias("_route"), F.struct(*lookup_columns).alias("_cold")
    )

    needs_salt = F.col("_hot").isNotNull() | F.col(key).isNull()
    salted_key = F.hash(F.spark_partition_id(), *scatter_by).cast(
        df.schema[key].dataType
    )
    lookup_values = F.when(needs_salt, F.col("_hot")).otherwise(F.col("_cold"))
    return (
        df.join(F.broadcast(hot_df), key, "left")
        .withColumn("_route", F.when(needs_salt, salted_key).otherwise(F.col(key)))
        .join(cold_df, "_route", "left")
        .select(
            *df.columns, *[lookup_values[name].alias(name) for name in lookup_columns]
        )
    )


def join_codes(
    df: DataFrame,
    codes_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_broadcast: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner- or left-join to a materialized table with one row per code, tolerating key skew.

    Small tables are broadcast; larger ones use ``skew_join``.
    """
    on = list(on)
    output_columns = [*df.columns, *codes_df.drop(*on).columns]
    if codes_df.count() <= max_broadcast:
        return df.join(F.broadcast(codes_df), on, how).select(*output_columns)
    join_key = F.to_json(F.struct(*on))
    keyed_df = df.withColumn("_code", join_key)
    lookup_df = (
        codes_df.dropna(subset=on)
        .withColumns({"_code": join_key, "_found": F.lit(True)})
        .drop(*on)
    )
    joined_df = skew_join(
        keyed_df, with_key_counts(lookup_df, keyed_df, "_code"), "_code"
    )
    return (joined_df if how == "left" else joined_df.filter("_found")).select(
        *output_columns
    )
