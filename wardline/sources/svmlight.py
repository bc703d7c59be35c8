"""Read and write sparse samples in SVMLight format: leading fields, then ``idx:value`` pairs.

A layout lists the leading fields. Spark's ``libsvm`` source is unsuitable: it rejects index 0 and
unsorted indices, does not support patient IDs, and fails the job on a single malformed line.

Output directories store their layout and width as metadata, so readers need not specify either.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import sparse
from wardline.functions.numeric import is_finite
from wardline.functions.parsing import DECIMAL_PATTERN, INTEGER_PATTERN, matches
from wardline.schemas import FEATURE_COUNT
from wardline.sources import files
from wardline.sources.text import read_lines, read_numbered_lines, write_lines
from wardline.workspace import materialize, ensure_min_partitions

log = logging.getLogger(__name__)

LABELLED_LAYOUT = ("label",)
PATIENT_LABEL_LAYOUT = ("patient_id", "label")
UNLABELLED_LAYOUT = ("patient_id",)

_FORMAT_FILE = "_format.json"
_LEADING_FIELDS = {
    "patient_id": (INTEGER_PATTERN, "bigint"),
    "label": (DECIMAL_PATTERN, "double"),
}


def parse_svmlight(
    lines: DataFrame,
    layout: Sequence[str] = LABELLED_LAYOUT,
    width: int = FEATURE_COUNT,
    index_base: int = 0,
) -> DataFrame:
    """Add ``valid``, the layout's fields and zero-based ``features`` to rows with ``line_text``.

    A line is valid if its label equals 0 or 1, its indices are distinct and within the width, and
    its values are finite. For invalid lines, the other added columns are null.
    """
    leading_pattern = " ++".join(_LEADING_FIELDS[name][0] for name in layout)
    line_pattern = rf" *+{leading_pattern}(?: ++[0-9]++:{DECIMAL_PATTERN})*+ *+"
    text = F.replace("line_text", F.lit("\t"), F.lit(" "))
    tokenized = lines.withColumn(
        "_tokens",
        F.when(matches(text, line_pattern), F.array_remove(F.split(text, " "), "")),
    )

    def parse_pair(token: Column) -> Column:
        idx = F.substring_index(token, ":", 1).try_cast("int") - index_base
        return sparse.entry(idx, F.substring_index(token, ":", -1))

    tokens = F.col("_tokens")
    leading_fields = [
        F.get(tokens, position).try_cast(_LEADING_FIELDS[name][1]).alias(name)
        for position, name in enumerate(layout)
    ]
    pairs = F.transform(F.slice(tokens, len(layout) + 1, F.size(tokens)), parse_pair)
    # The generator blocks predicate pushdown, so each line is parsed only once.
    parsed = tokenized.select(
        *lines.columns,
        F.inline(
            F.array(F.struct(*leading_fields, F.sort_array(pairs).alias("features")))
        ),
    )

    is_valid = F.forall(
        "features", lambda p: p.idx.between(0, width - 1) & is_finite(p.value)
    )
    is_valid &= F.size(F.array_distinct("features.idx")) == F.size("features")
    fields = {name: F.col(name) for name in (*layout, "features")}
    if "label" in layout:
        is_valid &= F.col("label").isin(0.0, 1.0)
        fields["label"] = (F.col("label") == 1).cast("int")
    if "patient_id" in layout:
        is_valid &= F.col("patient_id").isNotNull()
    return parsed.withColumn("valid", is_valid.eqNullSafe(True)).select(
        *lines.columns,
        "valid",
        *[F.when(F.col("valid"), field).alias(name) for name, field in fields.items()],
    )


def filter_valid_samples(parsed: DataFrame) -> DataFrame:
    """Return the valid rows from ``parse_svmlight``, without the raw text or validity flag."""
    return parsed.filter("valid").drop("valid", "line_text")


def log_skipped_lines(parsed: DataFrame, source: str) -> None:
    """Log the total and invalid row counts in the output of ``parse_svmlight``."""
    total_count, skipped_count = parsed.agg(
        F.count("*"), F.count_if(~F.col("valid"))
    ).first()
    level = logging.WARNING if skipped_count else logging.INFO
    log.log(
        level,
        "Skipped %d invalid sample lines of %d read in %s",
        skipped_count,
        total_count,
        source,
    )


def read_svmlight(
    spark: SparkSession,
    path: str,
    layout: Sequence[str] = LABELLED_LAYOUT,
    width: int = FEATURE_COUNT,
    index_base: int = 0,
    numbered: bool = False,
) -> DataFrame:
    """Read valid samples from a file or directory and log the read and skipped line counts.

    Each line is parsed once. With ``numbered``, each sample includes a ``line_id``, assigned
    across all files in name order.
    """

    def parse(lines: DataFrame) -> DataFrame:
        return parse_svmlight(lines, layout, width, index_base).drop("line_text")

    if numbered:
        lines = read_numbered_lines(spark, path, parse)
        parsed = lines.select("line_id", "valid", *layout, "features")
    else:
        parsed = materialize(parse(ensure_min_partitions(read_lines(spark, path))))
    log_skipped_lines(parsed, path)
    return filter_valid_samples(parsed)


@dataclass(frozen=True)
class SampleFiles:
    """An SVMLight file or directory, with its layout and feature vector width."""

    spark: SparkSession
    path: str
    layout: tuple[str, ...]
    width: int

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        width: int | None = None,
        with_ids: bool = False,
        labelled: bool = True,
    ) -> "SampleFiles":
        """Open a dataset, using the layout and width saved by ``write_svmlight`` if present.

        Without that metadata, the flags determine the leading fields and the width defaults to the
        size of the standard feature map. An explicit ``width`` always takes precedence.
        """
        metadata = files.read_json(spark, f"{path}/{_FORMAT_FILE}") or {}
        layout = (
            (PATIENT_LABEL_LAYOUT if with_ids else LABELLED_LAYOUT)
            if labelled
            else UNLABELLED_LAYOUT
        )
        if width is None:
            width = metadata.get("width", FEATURE_COUNT)
        return cls(spark, path, tuple(metadata.get("layout", layout)), width)

    def read(self, numbered: bool = False, min_width: int = 0) -> DataFrame:
        """Read valid samples. Set ``min_width`` to accept all feature indices of a wider model."""
        width = max(self.width, min_width)
        return read_svmlight(
            self.spark, self.path, self.layout, width, numbered=numbered
        )


def format_sample_line(*leading_fields: str | Column) -> Column:
    """Format a sample as leading fields and feature pairs, rounded half up to six decimals."""

    def format_pair(entry: Column) -> Column:
        return F.concat_ws(":", entry.idx, entry.value.cast("decimal(38, 6)"))

    return F.concat_ws(" ", *leading_fields, F.transform("features", format_pair))


def write_svmlight(
    samples: DataFrame,
    path: str,
    layout: Sequence[str] = LABELLED_LAYOUT,
    width: int | None = None,
) -> None:
    """Overwrite ``path`` with SVMLight files and format metadata, preserving row order.

    ``width`` defaults to the size of the standard feature map, increased to fit the largest index.
    """
    if width is None:
        max_idx = samples.agg(F.max(F.array_max("features.idx"))).first()[0]
        width = max(FEATURE_COUNT, (max_idx or 0) + 1)
    write_lines(samples, format_sample_line(*layout), path)
    metadata = {"layout": list(layout), "width": width}
    files.write_json(samples.sparkSession, f"{path}/{_FORMAT_FILE}", metadata)
