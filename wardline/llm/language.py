"""Language identification with string kernels.

The similarity of two texts is the fraction of byte n-grams, of all lengths up to ``max_gram``,
that occur in both: the normalised blended-spectrum presence kernel (Ionescu, Popescu and Cahill,
2014). One-vs-rest kernel ridge regression is fitted using the Nystroem approximation over a small
set of landmark texts. Executors aggregate the normal equations and score texts by matrix
multiplication.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.batches import flatten_bytes, list_array, slice_by_bytes
from wardline.llm.tables import text_or_empty
from wardline.workspace import materialize, scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

# N-grams are hashed to 2**NGRAM_HASH_BITS feature columns, in batches of BATCH_ROWS texts.
NGRAM_HASH_BITS = 15
BATCH_ROWS = 128
NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
LETTER_PATTERN = r"\p{L}"


def ngram_presence(texts: pa.Array, max_gram: int) -> Iterator[np.ndarray]:
    """Yield Boolean matrices with one row per lowercased text, marking its hashed byte n-grams."""
    for part in slice_by_bytes(texts, texts):
        for start in range(0, len(part), BATCH_ROWS):
            data, offsets = flatten_bytes(
                pc.utf8_lower(part[start : start + BATCH_ROWS])
            )
            num_texts = len(offsets) - 1
            lengths = np.diff(offsets)
            # N-grams that cross a text boundary are written to an extra row that is discarded.
            present = np.zeros((num_texts + 1) << NGRAM_HASH_BITS, bool)
            rows = np.repeat(np.arange(num_texts) << NGRAM_HASH_BITS, lengths)
            hashes = np.ones(len(data), np.uint32)
            for shift in range(min(max_gram, len(data))):
                hashes = (
                    hashes[: len(data) - shift] + data[shift:]
                ) * NGRAM_HASH_MULTIPLIER
                present[
                    rows[: len(hashes)] + (hashes >> np.uint32(32 - NGRAM_HASH_BITS))
                ] = True
                rows[offsets[1:][lengths > shift] - shift - 1] = (
                    num_texts << NGRAM_HASH_BITS
                )
            yield present.reshape(num_texts + 1, -1)[:num_texts]


def ngram_bitmaps(texts: pa.Array, max_gram: int) -> pa.Array:
    """Encode each text's n-grams as a fixed-size packed bitmap of ``2**NGRAM_HASH_BITS`` bits."""
    packed = (
        np.packbits(present, axis=1) for present in ngram_presence(texts, max_gram)
    )
    return pa.array([row.tobytes() for rows in packed for row in rows], pa.binary())


def _norms(packed: np.ndarray) -> np.ndarray:
    bit_counts = np.bitwise_count(packed).sum(axis=1, keepdims=True, dtype=np.int32)
    return np.sqrt(np.maximum(bit_counts, 1)).astype(np.float32)


@dataclass(frozen=True)
class Landmarks:
    """Landmark features: packed ``bits`` over the n-gram ``columns`` present in any landmark."""

    max_gram: int
    columns: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, bitmaps: pa.Array, max_gram: int) -> "Landmarks":
        """Build landmarks from the ``ngram_bitmaps`` of the landmark texts."""
        present = np.unpackbits(flatten_bytes(bitmaps)[0]).reshape(
            -1, 1 << NGRAM_HASH_BITS
        )
        columns = np.flatnonzero(present.any(axis=0))
        return cls(max_gram, columns, np.packbits(present[:, columns], axis=1))

    def matrix(self) -> np.ndarray:
        """Return the landmark feature matrix with L2-normalised rows."""
        return np.unpackbits(self.bits, axis=1, count=len(self.columns)) / _norms(
            self.bits
        )

    def products(self, texts: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Multiply the texts' L2-normalised feature vectors by ``weights``.

        Passing ``matrix().T`` returns the kernel matrix between the texts and the landmarks.
        """
        parts = [
            present.take(self.columns, axis=1).astype(weights.dtype)
            @ weights
            / _norms(np.packbits(present, axis=1))
            for present in ngram_presence(texts, self.max_gram)
        ]
        return np.vstack([np.zeros((0, weights.shape[1])), *parts])


@dataclass(frozen=True)
class LanguageModel:
    """A kernel ridge model. ``coefficients`` has a row per landmark and a column per language."""

    languages: list[str]
    landmarks: Landmarks
    coefficients: np.ndarray

    def predict(self, text: Column) -> Column:
        """Predict the language of each text as a struct of ``lang`` and ``score``.

        Each row is scored independently on its full text. The score is the top language's
        regression output, clipped to [0, 1]. Ties are broken by language name. Texts that are null
        or have no letters get ``und`` with score 0, as do all texts if the model has no languages.
        """
        unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
        if not self.languages:
            return unknown
        landmarks = self.landmarks
        labels = pa.array(self.languages)
        # Reassociate (texts x landmarks) x coefficients to precompute the right-hand product.
        weights = landmarks.matrix().T @ self.coefficients

        @F.arrow_udf("struct<lang: string, score: double>")
        def predict_language(texts: pa.Array) -> pa.Array:
            scores = landmarks.products(texts, weights).round(9)
            predictions = [
                labels.take(scores.argmax(axis=1)),
                scores.max(axis=1).clip(0, 1),
            ]
            return pa.StructArray.from_arrays(predictions, ["lang", "score"])

        return F.when(text.rlike(LETTER_PATTERN), predict_language(text)).otherwise(
            unknown
        )


def _training_sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """Sample up to ``per_language`` distinct texts per language, numbered from 1 in ``draw``."""
    counts = dict(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    entries = [
        F.lit(x) for lang, count in counts.items() for x in (lang, per_language / count)
    ]
    fraction = F.create_map(*entries).cast("map<string, double>")[F.col("lang")]
    lang_window = Window.partitionBy("lang").orderBy(F.xxhash64("text"))
    return (
        labelled.filter(
            F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**40)) < fraction * 2**40
        )
        .select("lang", text_or_empty().alias("text"))
        .filter(F.col("text").rlike(LETTER_PATTERN))
        .distinct()
        .withColumn("draw", F.row_number().over(lang_window))
        .filter(F.col("draw") <= per_language)
    )


def _collect_landmarks(landmark_docs: DataFrame, max_gram: int) -> Landmarks:
    """Collect the landmarks to the driver as fixed-size bitmaps rather than full texts."""

    @F.arrow_udf("binary")
    def to_bitmap(texts: pa.Array) -> pa.Array:
        return ngram_bitmaps(texts, max_gram)

    table = landmark_docs.select(
        "lang", "draw", to_bitmap("text").alias("bitmap")
    ).toArrow()
    table = table.sort_by([("lang", "ascending"), ("draw", "ascending")])
    return Landmarks.of(table["bitmap"].combine_chunks(), max_gram)


def _normal_equations(
    sample: DataFrame, landmarks: Landmarks, languages: list[str]
) -> np.ndarray:
    """Compute ``K'[K Y]`` for the sample-by-landmark kernel matrix K and one-hot labels Y."""

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        basis = landmarks.matrix().T
        for batch in batches:
            kernel = landmarks.products(batch["text"], basis)
            targets = np.eye(len(languages))[
                pc.index_in(batch["lang"], pa.array(languages))
            ]
            sums = kernel.T @ np.hstack([kernel, targets])
            rows = list_array(sums.ravel(), np.arange(len(sums) + 1) * sums.shape[1])
            yield pa.record_batch({"row": np.arange(len(sums)), "sums": rows})

    entries = (
        sample.mapInArrow(sum_products, "row long, sums array<double>")
        .select("row", F.posexplode("sums").alias("column", "value"))
        .groupBy("row", "column")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    num_landmarks = len(landmarks.bits)
    sums = np.zeros((num_landmarks, num_landmarks + len(languages)))
    sums[entries["row"].to_numpy(), entries["column"].to_numpy()] = entries[
        "value"
    ].to_numpy()
    return sums


def fit_language_model(
    docs: DataFrame,
    per_language: int = 2000,
    landmark_count: int = 384,
    max_gram: int = 3,
    ridge: float = 0.05,
) -> LanguageModel:
    """Fit a language classifier on ``text`` and ``lang``. ``doc_id`` is only used for sampling.

    Training uses a hash-based sample of at most ``per_language`` distinct texts per language. The
    ``landmark_count`` landmarks are split evenly across languages. Rows with a null language or
    no letters are ignored.
    """
    labelled = docs.select("doc_id", "text", F.col("lang").cast("string")).dropna(
        subset="lang"
    )
    with scratch_scope(docs.sparkSession):
        sample = materialize(_training_sample(labelled, per_language))
        languages = sorted(
            row.lang for row in sample.filter("draw = 1").select("lang").collect()
        )
        landmark_docs = sample.filter(
            F.col("draw") <= max(1, landmark_count // max(1, len(languages)))
        )
        landmarks = _collect_landmarks(landmark_docs, max_gram)
        sums = _normal_equations(sample, landmarks, languages)

    basis = landmarks.matrix()
    penalty = ridge * (basis @ basis.T) + 1e-4 * np.eye(len(basis))
    coefficients = np.linalg.solve(
        sums[:, : len(basis)] + penalty, sums[:, len(basis) :]
    )
    return LanguageModel(languages, landmarks, coefficients)
