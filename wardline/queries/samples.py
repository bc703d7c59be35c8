"""Queries for parsing SVMlight samples and splitting them into training and test sets."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import sparse
from wardline.operators import sampling
from wardline.queries.deliveries import DECIMAL_PATTERN_SQL
from wardline.sources.svmlight import parse_svmlight, filter_valid_samples
from wardline.sources.text import write_lines
from wardline.sources.warehouse import read_table
from wardline.workspace import (
    run_concurrently,
    materialize,
    create_scratch_dir,
    ensure_min_partitions,
)

SAMPLE_CTES = rf"""
tokenized AS (
    SELECT line_id, sample_set, regexp_extract_all(line_text, '[^ \t]+') AS tokens FROM sample_lines
),
written_pairs AS (
    SELECT line_id,
        try_cast(split_part(token, ':', 1) AS INT) AS idx,
        try_cast(split_part(token, ':', 2) AS DOUBLE) AS value,
        coalesce(regexp_full_match(token, '[0-9]+:{DECIMAL_PATTERN_SQL}')
            AND idx < 3190 AND isfinite(value), false) AS usable
    FROM (SELECT line_id, unnest(tokens[2:]) AS token FROM tokenized)
),
checked AS (
    SELECT line_id, sample_set, try_cast(tokens[1] AS DOUBLE) AS lead,
        coalesce(regexp_full_match(tokens[1], '{DECIMAL_PATTERN_SQL}') AND lead IN (0, 1), false)
        AND line_id NOT IN (
            SELECT line_id FROM written_pairs GROUP BY line_id
            HAVING NOT bool_and(usable) OR count(DISTINCT idx) < count(*)
        ) AS valid
    FROM tokenized
),
samples AS (SELECT line_id, sample_set, (lead = 1)::INT AS label FROM checked WHERE valid),
entries AS (SELECT line_id, idx, value FROM written_pairs SEMI JOIN samples USING (line_id))"""

# Deterministic uniform value in [0, 1) per row. Requires seed, stream and line_id columns.
_UNIFORM_HASH_SQL = (
    "('0x' || md5(concat_ws(':', seed, stream, line_id))[:13])::BIGINT / 2 ** 52"
)


def _load_parsed_lines(
    spark: SparkSession, folder: str, *sample_sets: str
) -> DataFrame:
    lines = read_table(spark, folder, "sample_lines")
    if sample_sets:
        lines = lines.filter(F.col("sample_set").isin(*sample_sets))
    return parse_svmlight(ensure_min_partitions(lines))


def samples(spark: SparkSession, folder: str, *sample_sets: str) -> DataFrame:
    """Load the valid samples from ``sample_sets``, or from all sets if none are given."""
    return filter_valid_samples(_load_parsed_lines(spark, folder, *sample_sets))


PARSE_SVMLIGHT_SAMPLES_SQL = f"""
WITH {SAMPLE_CTES},
lists AS (
    SELECT line_id, list(idx ORDER BY idx) AS indices, list(value ORDER BY idx) AS feature_values
    FROM entries GROUP BY line_id
)
SELECT line_id, sample_set, valid, if(valid, (lead = 1)::INT, NULL) AS label,
    if(valid, coalesce(indices, []), NULL) AS indices,
    if(valid, coalesce(feature_values, []), NULL) AS feature_values
FROM checked LEFT JOIN lists USING (line_id)
"""


def parse_svmlight_samples(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Parse each line into a label and feature arrays; flag and quarantine invalid lines."""
    parsed = _load_parsed_lines(spark, folder)
    parsed = materialize(
        parsed.withColumn("line_text", F.when(~parsed.valid, parsed.line_text))
    )
    parsed.filter(~F.col("valid")).select(
        "line_id", "sample_set", "line_text"
    ).write.parquet(
        f"{output or create_scratch_dir(spark)}/quarantine", mode="overwrite"
    )
    feature_cols = sparse.as_lists(F.col("features"))
    return parsed.select("line_id", "sample_set", "valid", "label", *feature_cols)


TRAIN_TEST_SPLIT_SQL = f"""
WITH {SAMPLE_CTES}
SELECT line_id, label, if({_UNIFORM_HASH_SQL} < 0.2, 'testing', 'training') AS split
FROM (SELECT *, 6505 AS seed, 0 AS stream FROM samples)
"""


def train_test_split(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Split valid lines into training and test sets and write each, unchanged, to its own folder."""
    output = output or create_scratch_dir(spark)
    lines = _load_parsed_lines(spark, folder).filter("valid")
    lines = materialize(
        sampling.train_test_split(
            lines.select("line_id", "label", "line_text"), "line_id"
        )
    )
    writers = [
        partial(
            write_lines,
            lines.filter(F.col("split") == split),
            "line_text",
            f"{output}/{split}",
        )
        for split in ("training", "testing")
    ]
    run_concurrently(spark, writers)
    return lines.drop("line_text")


ENSEMBLE_SUBSAMPLES_SQL = f"""
WITH {SAMPLE_CTES}
SELECT stream AS model_id, line_id, label
FROM (SELECT *, 6505 AS seed, unnest([1, 2, 3, 4, 5]) AS stream FROM samples)
WHERE sample_set = 'train' AND {_UNIFORM_HASH_SQL} < 0.4
"""


def ensemble_subsamples(spark: SparkSession, folder: str) -> DataFrame:
    """Subsample the training set for each of the five ensemble members."""
    subsamples = sampling.ensemble_sample(samples(spark, folder, "train"), "line_id")
    return subsamples.select("model_id", "line_id", "label")


KFOLD_ASSIGNMENT_SQL = f"""
WITH {SAMPLE_CTES}
SELECT line_id, row_number() OVER (ORDER BY line_id) AS row_no,
    ntile(5) OVER (ORDER BY line_id)::INT AS fold
FROM samples WHERE sample_set = 'train'
"""


def _load_training_line_ids(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(samples(spark, folder, "train").select("line_id"))


def kfold_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the training samples to five contiguous folds, ordered by ``line_id``."""
    return sampling.kfold_assign(_load_training_line_ids(spark, folder), "line_id")


SHUFFLE_SPLITS_SQL = f"""
WITH {SAMPLE_CTES}
SELECT stream AS trial, line_id,
    row_number() OVER (PARTITION BY stream ORDER BY {_UNIFORM_HASH_SQL}, line_id)
        <= (count(*) OVER (PARTITION BY stream) + 4) // 5 AS is_test
FROM (SELECT *, 545510477 AS seed, unnest([1, 2, 3, 4, 5]) AS stream FROM samples)
WHERE sample_set = 'train'
"""


def shuffle_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Generate five independent splits of the training set, each holding out 20% (rounded up)."""
    splits = sampling.shuffle_split(_load_training_line_ids(spark, folder), "line_id")
    return splits.select("trial", "line_id", "is_test")
