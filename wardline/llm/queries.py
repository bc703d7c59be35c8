"""Queries that run each corpus operator on a full warehouse table with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import bpe, curriculum
from wardline.llm.jaccard import JaccardJoin
from wardline.llm.language import fit_language_model
from wardline.llm.licenses import LicenseScanner
from wardline.llm.lines import dedup_lines
from wardline.llm.mtree import MTreeIndex
from wardline.llm.permutation_index import PermutationIndex
from wardline.llm.quality import fit_quality_model
from wardline.llm.repeats import remove_repeats
from wardline.llm.tables import (
    fold,
    read_corpus_table,
    repartition_if_few_row_groups,
    text_or_empty,
)
from wardline.workspace import materialize

QUERY_ID_STRIDE = 50
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
QUALITY_THRESHOLD = 0.3

# Source weights at the start and end of training. They average 5, 2 and 1 and always sum to 8:
# the mix starts broad and shifts progressively toward the preferred sources.
CURRICULUM = ((4.0, 6.0), (2.5, 1.5), (1.5, 0.5))


def _read_texts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return repartition_if_few_row_groups(
        read_corpus_table(spark, warehouse_dir, "documents").select("doc_id", "text")
    )


def _select_query_vectors(embeddings: DataFrame) -> DataFrame:
    return embeddings.filter(F.col("vec_id") % QUERY_ID_STRIDE == 0)


def approximate_neighbours(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Find the approximate top 5 cosine neighbours of every 50th id with a permutation index."""
    embeddings = read_corpus_table(spark, warehouse_dir, "embeddings")
    return PermutationIndex.build(embeddings).search(_select_query_vectors(embeddings))


def top_inner_products(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Find the top 5 inner products for every 50th id, with vectors quantized to steps of 1/256."""
    embeddings = read_corpus_table(spark, warehouse_dir, "embeddings")
    return MTreeIndex.build(embeddings).search(_select_query_vectors(embeddings))


TOP_INNER_PRODUCTS_SQL = """
WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place,
           floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS value
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, sum(q.value * c.value)::BIGINT AS score
    FROM components q JOIN components c ON q.place = c.place AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
    GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def with_token_ids(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``ids``, ``n_tokens``, and digests of the token ids and decoded bytes.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    vocabulary = bpe.Vocabulary.read(path)
    return docs.select(
        "doc_id", bpe.encode(text_or_empty(), vocabulary).alias("ids")
    ).withColumns(
        {
            "n_tokens": F.size("ids").cast("long"),
            "ids_sha256": F.sha2(
                F.array_join(F.col("ids").cast("array<string>"), " "), 256
            ),
            "decoded_sha256": F.sha2(bpe.decode(F.col("ids"), vocabulary), 256),
        }
    )


def token_digests(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    return with_token_ids(_read_texts(spark, warehouse_dir)).drop("ids")


def predicted_languages(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` fold (25%) from training."""
    held_out = fold(4).eqNullSafe(2)
    model = fit_language_model(
        read_corpus_table(spark, warehouse_dir, "documents").filter(~held_out)
    )
    return (
        _read_texts(spark, warehouse_dir)
        .select(
            "doc_id",
            held_out.alias("held_out"),
            model.predict(text_or_empty()).alias("best"),
        )
        .select(
            "doc_id", "held_out", F.col("best.lang").alias("lang_pred"), "best.score"
        )
    )


def curriculum_mix(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return each document's sampled word count and training positions, ordered by first use."""
    docs = read_corpus_table(spark, warehouse_dir, "documents")
    word_count = curriculum.word_count(F.col("text"))
    doc_sizes = materialize(docs.select("doc_id", "source", word_count.alias("size")))
    schedules = curriculum.assign_schedules_round_robin(doc_sizes, CURRICULUM)
    positioned_docs = curriculum.assign_positions(doc_sizes, schedules, F.col("size"))
    return (
        curriculum.training_order(positioned_docs, keep_unused=True)
        .filter(F.zeroifnull("epoch") == 0)
        .withColumn("taken", F.col("size") * F.size("positions"))
        .select(
            "doc_id", "size", "source_size", "target", "taken", "source", "positions"
        )
    )


def repeated_passages(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Report each document's duplicate spans of 200+ bytes and a digest of the remaining bytes."""
    n_removed = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, s: acc + s.end - s.start
    )
    return remove_repeats(_read_texts(spark, warehouse_dir)).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "spans",
    )


def quality_score(docs: DataFrame, warehouse_dir: str) -> Column:
    """Fit a quality model on ``docs``, holding out fold 0 of 5, and return its ``text`` score."""
    labels = read_corpus_table(docs.sparkSession, warehouse_dir, "labels").filter(
        fold(5) != 0
    )
    labels = labels.select("doc_id", F.col("quality").alias("label"))
    return fit_quality_model(docs, labels).score(text_or_empty())


def quality_scores(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Score each document's quality, excluding the ``held_out`` fold (20%) from training."""
    score = quality_score(
        read_corpus_table(spark, warehouse_dir, "documents"), warehouse_dir
    )
    return (
        _read_texts(spark, warehouse_dir)
        .select("doc_id", fold(5).eqNullSafe(0).alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))
    )


def near_copy_components(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Find connected components of near-duplicates (80% Jaccard similarity on 5-word shingles)."""
    components = JaccardJoin().components(_read_texts(spark, warehouse_dir))
    return components.select("doc_id", "n_shingles", "component_id", "copy_of")


def license_notices(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document, sorted by name, and the match locations."""
    matches = LicenseScanner().matches(text_or_empty())
    license_names = F.array_sort(F.array_distinct("matches.license"))
    return (
        _read_texts(spark, warehouse_dir)
        .select("doc_id", matches.alias("matches"))
        .select("doc_id", license_names.alias("licenses"), "matches")
    )


def deduplicated_lines(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 1 of an earlier line."""
    return dedup_lines(
        read_corpus_table(spark, warehouse_dir, "documents").select("doc_id", "text")
    )
