"""Curriculum data mixing, with source weights that vary over training time from 0 to 1.

A schedule defines a source's weight at evenly spaced knots, with linear interpolation between
them. Its integral determines the source's share of the budget, and its cumulative integral gives
the number of words consumed from the source over time. Each source's documents are shuffled into
a stream that repeats as needed. A document's position is the time at which the cumulative word
count reaches its midpoint.

Schedules are passed as a DataFrame of ``source`` and ``weights``, so there is no limit on the
number of sources.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.tables import unwrap_row
from wardline.operators.ordering import with_row_numbers
from wardline.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Each source's cumulative sum is split into 2**SLICE_BITS slices, so that no single task has to
# process all of a large source.
SLICE_BITS = 12


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace. Returns 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")


def assign_schedules_round_robin(
    docs: DataFrame, cycle: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``cycle``'s schedules round-robin to sources sorted by code point, nulls last."""
    sources = docs.select("source").distinct()
    numbered = with_row_numbers(
        sources, [F.asc_nulls_last("source")], "number", start=0
    )
    schedules = F.array(
        *[F.lit([float(weight) for weight in weights]) for weights in cycle]
    )
    schedule_index = (F.col("number") % len(cycle)).cast("int")
    return numbered.select("source", F.get(schedules, schedule_index).alias("weights"))


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return the ``weights`` at two or more knots and their cumulative ``areas`` per ``stream``."""
    clipped = F.transform(
        F.max("weights"), lambda w: F.greatest(w.cast("double"), F.lit(0.0))
    )
    knots = schedules.groupBy(F.array("source").alias("stream")).agg(
        F.when(F.size(clipped) == 1, F.concat(clipped, clipped))
        .otherwise(clipped)
        .alias("weights")
    )
    weights = F.col("weights")
    num_intervals = F.size("weights") - 1

    def accumulate_area(areas: Column, knot: Column) -> Column:
        trapezoid = (
            (F.get(weights, knot - 1) + F.get(weights, knot)) / 2 / num_intervals
        )
        return F.array_append(areas, F.element_at(areas, -1) + trapezoid)

    areas = F.aggregate(
        F.sequence(F.lit(1), num_intervals), F.array(F.lit(0.0)), accumulate_area
    )
    return knots.filter(num_intervals > 0).withColumn("areas", areas)


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    weight = F.zeroifnull(F.element_at("areas", -1))
    cap = F.col("source_size") * float(max_epochs)
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * scale > cap
        total, num_capped, allocated, uncapped_weight = sources.agg(
            F.zeroifnull(F.sum("source_size")),
            F.count_if(is_capped),
            F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * scale))
        scale = (budget_share * total - allocated) / uncapped_weight
        prev_num_capped = num_capped


def _inverse_cdf(fraction: Column) -> Column:
    """Return the time at which a source reaches ``fraction`` (must be > 0) of its target."""
    weights = F.col("weights")
    areas = F.col("areas")
    num_intervals = F.size("weights") - 1
    target_area = fraction * F.element_at(areas, -1)
    knot = F.size(F.filter(areas, lambda area: area < target_area)) - 1
    remainder = (target_area - F.get(areas, knot)) * num_intervals
    left = F.get(weights, knot)
    right = F.get(weights, knot + 1)
    weight_at_target = F.sqrt(
        F.greatest(left * left + 2 * (right - left) * remainder, F.lit(0.0))
    )
    return (knot + 2 * remainder / (left + weight_at_target)) / num_intervals


def assign_positions(
    docs: DataFrame,
    schedules: DataFrame,
    size: Column | None = None,
    budget_share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and training ``positions`` to every row.

    The total budget is ``budget_share`` times the sum of ``size``, which defaults to the word
    count. Each source is capped at ``max_epochs`` times its own size. Documents are never split,
    so a source can miss its target by up to half a document. Documents within a source are ordered
    by a hash of ``doc_id`` and ``seed``, so the result is deterministic.

    A null source is treated as a regular source. Duplicate rows and rows with a null id are each
    counted. Rows of size 0 and sources without a schedule get no positions. Null or negative
    weights and sizes are treated as 0. Output columns overwrite input columns of the same name.
    """
    size = word_count(F.col("text")) if size is None else size
    rows = docs.select(
        F.struct("*").alias("row"),
        F.array("source").alias("stream"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
    ).withColumn("draw", F.xxhash64(F.lit(seed), "row.doc_id", "size"))
    rows = rows.withColumn("slice", F.shiftright("draw", 64 - SLICE_BITS))

    slices = materialize(
        rows.groupBy("stream", "slice").agg(F.sum("size").alias("slice_size"))
    )
    source_sizes = slices.groupBy("stream").agg(
        F.sum("slice_size").alias("source_size")
    )
    sources = materialize(
        source_sizes.join(_integrate_schedules(schedules), "stream", "left")
    )
    slice_end = F.sum("slice_size").over(Window.partitionBy("stream").orderBy("slice"))
    slices = slices.withColumn("slice_start", slice_end - F.col("slice_size")).join(
        _with_targets(sources, budget_share, max_epochs), "stream"
    )

    slice_window = Window.partitionBy("stream", "slice").orderBy("draw")
    end = F.sum("size").over(
        slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_midpoints = rows.join(slices, ["stream", "slice"]).withColumn(
        "middle", F.col("slice_start") + end - F.col("size") / 2
    )
    offsets = F.array(
        *[F.col("middle") + n * F.col("source_size") for n in range(max_epochs)]
    )
    in_budget = F.filter(
        offsets, lambda offset: (offset < F.col("target")) & (F.col("size") > 0)
    )
    outputs = {name: F.col(name) for name in ("size", "source_size", "target")}
    outputs["positions"] = F.transform(
        in_budget, lambda offset: _inverse_cdf(offset / F.col("target"))
    )
    return unwrap_row(with_midpoints, outputs)


def training_order(positioned_docs: DataFrame, keep_unused: bool = False) -> DataFrame:
    """Explode ``positions`` into a zero-based ``epoch`` and a ``position``, and sort globally.

    Rows are ordered by position, with ties broken by source and id. With ``keep_unused``, documents
    that were not sampled appear once at the end, with nulls in both columns.
    """
    explode_fn = F.posexplode_outer if keep_unused else F.posexplode
    wrapped = positioned_docs.select(F.struct("*").alias("row"))
    wrapped = wrapped.select(
        "row", explode_fn("row.positions").alias("epoch", "position")
    )
    rows = unwrap_row(wrapped, {name: F.col(name) for name in ("epoch", "position")})
    return rows.orderBy(F.asc_nulls_last("position"), "source", "doc_id")
