"""Clean, deduplicate, mix and tokenize a corpus of raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last return the ``documents`` schema. Extra columns are dropped, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import curriculum
from wardline.llm.jaccard import drop_near_duplicates
from wardline.llm.lines import dedup_lines
from wardline.llm.queries import (
    CURRICULUM,
    QUALITY_THRESHOLD,
    quality_score,
    with_token_ids,
)
from wardline.llm.tables import read_corpus_table
from wardline.workspace import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text scores below the quality threshold. Null is scored as empty."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return docs.filter(quality_score(docs, sf_dir) >= QUALITY_THRESHOLD)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line and drop documents left blank.

    ``n_chars`` is recomputed for modified text. Text that was already null or blank is unchanged.
    """
    is_modified = F.col("lines_removed") > 0
    return (
        dedup_lines(docs.select(*DOCUMENT_COLUMNS))
        .filter(~is_modified | F.col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
        )
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster and deduplicate identical rows."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, once per time sampled, excluding those with no words."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    positioned_df = curriculum.assign_positions(
        docs, curriculum.assign_schedules_round_robin(docs, CURRICULUM)
    )
    return curriculum.training_order(positioned_df).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids with digests of the ids and decoded text. Null text is treated as empty."""
    return with_token_ids(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", keep_one_near_copy),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
