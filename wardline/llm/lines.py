"""Exact and near-duplicate line removal using a deletion-neighbourhood join in pure Spark SQL.

A variant of a line has one gap per allowed edit, and each gap deletes zero or one character. Its
key is a hash of the segments around the gaps. Two lines are within the edit distance threshold if
and only if they share a key (Bocek, Hunt and Stiller, 2007). All lines with the same key are within
the threshold of each other, so each is joined to a single earlier line rather than to all of them.

A line has about two variants per character, and almost none of them match another line. The last
gap is therefore narrowed iteratively: it starts as half of the line, and is split further only
while another line matches everything outside it. This pruning introduces no false negatives.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.tables import ROW_KEY, row_key, unwrap_row, join_on_row_key
from wardline.operators.joins import broadcast_if_small
from wardline.workspace import materialize, materialize_steps

NUM_SALT_BUCKETS = 1024
NARROWING_STEPS = 3


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with its corpus-wide sort key as ``place``."""
    lines = docs.select(*row_key(), F.split("text", "\n").alias("lines"))
    return (
        lines.select(*ROW_KEY, F.posexplode("lines").alias("line_no", "line"))
        .filter(F.col("line").rlike(r"\S"))
        .select(F.struct(*ROW_KEY, "line_no").alias("place"), "line")
    )


def _find_earlier_key_matches(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add the ``place`` of an ``earlier`` row with the same key, and whether the key is ``shared``.

    Keys are salted to handle skew. Rows are first compared within their salt bucket, then only the
    first row of each bucket is compared across buckets. Even a hot key covering a third of all
    lines is therefore distributed across the cluster.
    """
    salted_window = Window.partitionBy(*key_cols, "salt").orderBy("place")

    def match_within_bucket(salt: Column, input_df: DataFrame) -> DataFrame:
        return input_df.withColumn("salt", salt).withColumns(
            {
                "earlier": F.coalesce("earlier", F.lag("place").over(salted_window)),
                "shared": F.col("shared")
                | F.lead(F.lit(True), 1, False).over(salted_window),
            }
        )

    null_position = F.lit(None).cast(df.schema["place"].dataType)
    df = df.withColumns({"earlier": null_position, "shared": F.lit(False)})
    df = match_within_bucket(F.pmod(F.hash("place"), F.lit(NUM_SALT_BUCKETS)), df)
    df = match_within_bucket(
        F.when(F.col("earlier").isNull(), -1).otherwise(F.col("salt")), df
    )
    return df.withColumn("shared", F.col("shared") | F.col("earlier").isNotNull()).drop(
        "salt"
    )


def _initial_gap_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Generate variants with every gap fixed except the last, which may be anywhere in ``gap``.

    ``dropped`` indicates whether the last gap deletes a character.
    """
    gap, dropped = F.col("gap"), F.col("dropped")
    drop_counts = F.explode(F.sequence(F.lit(0), F.least(F.length(gap), F.lit(1))))
    variants = lines.withColumn("key", F.lit(0).cast("long")).withColumnRenamed(
        "line", "gap"
    )
    for _ in range(max_edits - 1):
        gap_offset = F.col("at")
        variants = (
            variants.withColumn("dropped", drop_counts)
            .withColumn("at", F.explode(F.sequence(F.lit(0), F.length(gap) - dropped)))
            .withColumn("key", F.xxhash64("key", F.left(gap, gap_offset)))
            .withColumn("gap", F.substr(gap, gap_offset + dropped + 1))
            .drop("at", "dropped")
        )
    variants = variants.withColumn("dropped", drop_counts)
    return variants.withColumn("key", F.xxhash64("key", F.length(gap) - dropped))


def _split_gap_ranges(variants: DataFrame, num_ranges: Column) -> DataFrame:
    """Split each gap's possible positions (``points``) into ranges, with one variant per range."""
    gap = F.col("gap")
    num_positions = F.col("points")
    width = F.col("width")
    start = F.col("start")
    end = F.least(start + width, num_positions) - 1 + F.col("dropped")
    return (
        variants.withColumn("points", F.length(gap) - F.col("dropped") + 1)
        .withColumn("width", F.ceil(num_positions / num_ranges).cast("int"))
        .withColumn("start", F.explode(F.sequence(F.lit(0), num_positions - 1, width)))
        .withColumn(
            "key", F.xxhash64("key", F.left(gap, start), F.substr(gap, end + 1))
        )
        .withColumn("gap", F.substr(gap, start + 1, end - start))
        .drop("points", "width", "start")
    )


def _near_duplicate_candidates(
    lines: DataFrame, exact_duplicates: DataFrame, max_edits: int
) -> DataFrame:
    """Return lines that match a different line outside one half, excluding ``exact_duplicates``.

    Only hashes are shuffled to find them.
    """
    variants = _initial_gap_variants(
        lines.withColumn("line_hash", F.xxhash64("line")), max_edits
    )
    half_variants = materialize(
        _split_gap_ranges(variants, F.lit(2)).select("place", "key", "line_hash")
    )
    shared_keys = materialize(
        half_variants.groupBy("key")
        .agg((F.min("line_hash") != F.max("line_hash")).alias("shared"))
        .filter("shared")
        .select("key")
    )
    candidate_positions = materialize(
        half_variants.join(broadcast_if_small(shared_keys), "key", "left_semi")
        .select("place")
        .distinct()
        .join(exact_duplicates, "place", "left_anti")
    )
    return lines.join(
        broadcast_if_small(candidate_positions), "place", "left_semi"
    ).distinct()


def _within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return whether the edit distance is at most ``max_edits``.

    Spark's ``levenshtein`` takes quadratic time even with a threshold, so long common prefixes and
    suffixes are trimmed first.
    """
    min_length = F.least(F.length(left), F.length(right))
    step = 16 * F.sqrt(min_length).cast("int")

    def common_affix_length(
        affix: Callable[[Column, Column], Column], limit: Column
    ) -> Column:
        lengths = F.sequence(F.lit(0), limit, step)
        return F.array_max(
            F.filter(lengths, lambda n: affix(left, n) == affix(right, n))
        )

    prefix_length = common_affix_length(F.left, min_length)
    suffix_length = common_affix_length(F.right, min_length - prefix_length)
    trimmed = [
        F.substr(F.left(line, F.length(line) - suffix_length), prefix_length + 1)
        for line in (left, right)
    ]
    return F.levenshtein(*trimmed, max_edits) >= 0


def _find_near_duplicates(
    lines: DataFrame, exact_duplicates: DataFrame, max_edits: int
) -> DataFrame:
    """Return the positions of near duplicates of earlier lines, excluding ``exact_duplicates``."""
    candidates = materialize(
        _near_duplicate_candidates(lines, exact_duplicates, max_edits)
    )
    variants = _initial_gap_variants(candidates, max_edits)
    for steps_left in range(NARROWING_STEPS, 0, -1):
        variants = _split_gap_ranges(variants, F.ceil(F.pow("points", 1 / steps_left)))
        variants = _find_earlier_key_matches(variants, ["key"]).filter("shared")

    pairs = (
        variants.filter(F.col("earlier") < F.col("place"))
        .select("place", "earlier")
        .distinct()
    )
    earlier_lines = candidates.select(
        F.col("place").alias("earlier"), F.col("line").alias("earlier_line")
    )
    pairs = pairs.join(candidates, "place").join(earlier_lines, "earlier")
    return pairs.filter(
        _within_edit_distance(F.col("line"), F.col("earlier_line"), max_edits)
    ).select("place")


def find_duplicate_lines(
    docs: DataFrame, max_edits: int, min_near_length: int
) -> DataFrame:
    """Return each affected row's ``ROW_KEY`` and 0-based duplicate line numbers as ``removed``."""
    lines = _explode_lines(docs)
    digests = lines.select("place", F.unhex(F.md5("line")).alias("digest"))
    duplicates = _find_earlier_key_matches(digests, ["digest"]).filter(
        F.col("earlier") < F.col("place")
    )
    duplicates = materialize(duplicates.select("place"))
    if max_edits:
        eligible_lines = lines.filter(F.length("line") >= min_near_length)
        duplicates = duplicates.union(
            _find_near_duplicates(eligible_lines, duplicates, max_edits)
        )
    removed = F.collect_set("line_no").alias("removed")
    return duplicates.select("place.*").groupBy(*ROW_KEY).agg(removed)


def dedup_lines(
    docs: DataFrame, max_edits: int = 1, min_near_length: int = 8
) -> DataFrame:
    """Remove duplicate lines from ``text`` and count them in ``lines_removed``, keeping all rows.

    Lines are split on line feeds and ordered by ``doc_id``, then by line number. A line is removed
    if any earlier line, retained or not, is identical, or if both have at least ``min_near_length``
    characters and are at most ``max_edits`` insertions, deletions or substitutions apart. Each edit
    beyond the first multiplies the cost by the line length.

    Blank lines and null texts are preserved, and a text with every line removed becomes empty.
    Null ids sort last, and texts that share an id are ordered by hash. Rows with the same id and
    text are treated as one document and get the same result. Other columns pass through, except
    for an existing ``lines_removed``, which is overwritten.
    """
    duplicate_lines = materialize_steps(
        docs.sparkSession,
        lambda: find_duplicate_lines(docs, max_edits, min_near_length),
    )
    lines, removed = F.col("lines"), F.col("removed")
    wrapped = join_on_row_key(docs, duplicate_lines).withColumn(
        "lines", F.when(removed.isNotNull(), F.split("row.text", "\n"))
    )
    retained_indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda i: F.get(lines, i)), "\n"
    )
    return unwrap_row(
        wrapped,
        {
            "text": F.when(removed.isNull(), F.col("row.text")).otherwise(deduped_text),
            "lines_removed": F.zeroifnull(F.array_size(removed)),
        },
    )
