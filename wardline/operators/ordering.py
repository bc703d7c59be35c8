"""Row numbers and running totals over a total order, without a single-partition window.

Both operations range-partition the rows, aggregate each partition, and offset the values within a
partition by the totals of the preceding partitions. Spark picks range boundaries by sampling, so
the partitioned data is checkpointed before anything is derived from it.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.numeric import array_literal
from wardline.workspace import checkpoint

# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = 2**33 - 1


def sort_with_salt(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Sort globally, salting with the input partition ID so skewed keys can span partitions."""
    salted_df = df.withColumn("_origin", F.spark_partition_id())
    return salted_df.orderBy(*order_by, "_origin").drop("_origin")


def materialize_sorted(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Sort and checkpoint, so any filter or projection can be written as ordered files."""
    return checkpoint(sort_with_salt(df, order_by))


def with_row_numbers(
    df: DataFrame,
    order_by: Sequence[str | Column],
    output_col: str = "row_no",
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers beginning at ``start``.

    The result stays sorted across partitions, so writing it produces ordered files.
    """
    partitioned_df = checkpoint(
        sort_with_salt(df, order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK),
            }
        )
    )
    sizes = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=start
    )
    offset = F.get(array_literal(list(offsets), "bigint"), "_range")
    return partitioned_df.select(
        *df.columns, (offset + F.col("_position")).alias(output_col)
    )


def with_running_totals(
    df: DataFrame,
    order_by: Column,
    value_cols: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add per-group ``running_<name>`` and ``total_<name>`` for each column in ``value_cols``.

    ``order_by`` must be unique within a group.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*group_by, order_by).withColumns(
            {"_group": F.struct(F.lit(0), *group_by), "_range": F.spark_partition_id()}
        )
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy("_group", "_range")
        .agg(*[F.sum(name).alias(name) for name in value_cols])
        .select(
            "_group",
            "_range",
            *[
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in value_cols
            ],
            *[
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in value_cols
            ],
        )
    )
    running_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = [
        (F.zeroifnull(f"_before_{name}") + F.sum(name).over(running_window)).alias(
            f"running_{name}"
        )
        for name in value_cols
    ]
    return partitioned_df.join(offsets_df, ["_group", "_range"]).select(
        *df.columns, *running_totals, *[f"total_{name}" for name in value_cols]
    )
