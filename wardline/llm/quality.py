"""A quality classifier using attention-based multiple-instance learning.

A document is a bag of passages, and only the bag has a label. A small dense layer encodes each
passage's features, gated attention weights the encodings, and a logistic head scores their
weighted mean (Ilse, Tomczak and Welling, 2018). All three components are trained jointly.
"""

from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.batches import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slice_by_bytes,
)
from wardline.llm.passages import FEATURE_COUNT, passage_features
from wardline.llm.tables import text_or_empty
from wardline.operators.joins import broadcast_if_small
from wardline.workspace import materialize, scratch_scope

ENCODING_SIZE = 32
ATTENTION_SIZE = 16
BAGS_PER_BATCH = 64
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-3
# Added to each feature's standard deviation so that scaling does not over-amplify rare features.
MIN_STDDEV = 0.1

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def initial_weights(rng: np.random.Generator) -> Weights:
    """Initialize small random weights and a zero head, so every initial score is 0.5."""

    def init_layer(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    return {
        "encoder": init_layer(FEATURE_COUNT, ENCODING_SIZE),
        "encoder_bias": np.zeros(ENCODING_SIZE),
        "content": init_layer(ENCODING_SIZE, ATTENTION_SIZE),
        "gate": init_layer(ENCODING_SIZE, ATTENTION_SIZE),
        "attention": init_layer(ATTENTION_SIZE),
        "head": np.zeros(ENCODING_SIZE),
        "head_bias": np.zeros(1),
    }


def forward(
    weights: Weights, features: np.ndarray, sizes: np.ndarray
) -> SimpleNamespace:
    """Compute activations for consecutive bags. ``sizes`` holds their non-zero passage counts."""
    starts = lengths_to_offsets(sizes)[:-1]
    bag_idx = parent_indices(sizes)
    encoded = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = _sigmoid(encoded @ weights["gate"])
    logits = (content * gate) @ weights["attention"]
    attention = np.exp(logits - np.maximum.reduceat(logits, starts)[bag_idx])
    attention /= np.add.reduceat(attention, starts)[bag_idx]
    pooled = np.add.reduceat(attention[:, None] * encoded, starts)
    score = _sigmoid(pooled @ weights["head"] + weights["head_bias"])
    return SimpleNamespace(
        encoded=encoded,
        content=content,
        gate=gate,
        attention=attention,
        pooled=pooled,
        score=score,
    )


def gradients(
    weights: Weights, features: np.ndarray, sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean log loss over the bags."""
    net = forward(weights, features, sizes)
    bag_idx = parent_indices(sizes)
    error = (net.score - labels) / len(labels)
    d_pooled = np.outer(error, weights["head"])[bag_idx]
    d_logits = net.attention * (d_pooled * (net.encoded - net.pooled[bag_idx])).sum(
        axis=1
    )
    d_gated = np.outer(d_logits, weights["attention"])
    d_content = d_gated * net.gate * (1 - net.content**2)
    d_gate = d_gated * net.content * net.gate * (1 - net.gate)
    d_encoded = net.attention[:, None] * d_pooled
    d_encoded += d_content @ weights["content"].T + d_gate @ weights["gate"].T
    d_encoded *= 1 - net.encoded**2
    return {
        "encoder": features.T @ d_encoded,
        "encoder_bias": d_encoded.sum(axis=0),
        "content": net.encoded.T @ d_content,
        "gate": net.encoded.T @ d_gate,
        "attention": (net.content * net.gate).T @ d_logits,
        "head": net.pooled.T @ error,
        "head_bias": error.sum(keepdims=True),
    }


def train_bags(
    features: np.ndarray, sizes: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> Weights:
    """Train with Adam on random mini-batches, then fold feature scaling into the encoder."""
    rng = np.random.default_rng(seed)
    weights = initial_weights(rng)
    if not len(labels):
        return weights
    mean = features.mean(axis=0)
    stddev = features.std(axis=0) + MIN_STDDEV
    starts = lengths_to_offsets(sizes)
    moments = {name: np.zeros((2, *value.shape)) for name, value in weights.items()}
    for step in range(1, steps + 1):
        batch_idx = rng.integers(len(labels), size=BAGS_PER_BATCH)
        scaled = (
            features[concat_ranges(starts[batch_idx], sizes[batch_idx])] - mean
        ) / stddev
        lr = LEARNING_RATE * (1 - (step - 1) / steps)
        lr *= np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for name, grad in gradients(
            weights, scaled, sizes[batch_idx], labels[batch_idx]
        ).items():
            grad = grad + WEIGHT_DECAY * weights[name] * (name in ("encoder", "head"))
            first_moment, second_moment = moments[name]
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights[name] -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
    weights["encoder"] /= stddev[:, None]
    weights["encoder_bias"] -= mean @ weights["encoder"]
    return weights


@dataclass(frozen=True)
class QualityModel:
    weights: Weights

    def score(self, text: Column) -> Column:
        """Return the probability of label 1 for each full text, independently of other rows.

        Null and empty texts are treated as a bag of one empty passage, so they get the same score.
        """
        weights = self.weights

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            scores = [
                forward(weights, *passage_features(t)).score
                for t in slice_by_bytes(texts, texts)
            ]
            return pa.array(np.concatenate([np.zeros(0), *scores]).round(9))

        return quality_score(text)


def _pack_bag_features(texts: pa.Array) -> pa.Array:
    """Quantize each text's features, which lie in [0, 1], to one byte per value."""
    features, sizes = passage_features(texts)
    packed = np.rint(255 * features.ravel()).astype(np.uint8)
    return binary_array(packed, lengths_to_offsets(sizes) * FEATURE_COUNT)


def _sample_labelled_bags(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Hash-sample up to ``max_documents`` documents as ``draw``, ``label`` and ``features``."""

    @F.arrow_udf("binary")
    def bag_features(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_pack_bag_features(chunk) for chunk in slice_by_bytes(texts, texts)]
        )

    sampled_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_documents)
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return (
        docs.select("doc_id", "text")
        .join(broadcast_if_small(materialize(sampled_labels)), "doc_id")
        .repartition(parallelism, "draw")
        .groupBy("draw", "label")
        .agg(F.max("text").alias("text"))
        .select("draw", "label", bag_features(text_or_empty()).alias("features"))
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 6000,
    max_passages: int = 60_000,
    steps: int = 600,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the ``text`` of documents whose ``doc_id`` has a ``label`` of 0 or 1.

    Training runs on the driver, on a hash-based sample of at most ``max_documents`` whole
    documents, skipping any that would push the total over ``max_passages``. Other label values,
    null ids and labels with no matching document are ignored. Rows are deduplicated by id, using
    the mean label and the lexicographically greatest text. With no labels, every text scores 0.5.
    """
    with scratch_scope(docs.sparkSession):
        bags = materialize(_sample_labelled_bags(docs, labels, max_documents))
        remaining_bytes, excluded_hashes = max_passages * FEATURE_COUNT, []
        for id_hash, num_bytes in sorted(
            bags.select("draw", F.length("features")).collect()
        ):
            if num_bytes <= remaining_bytes:
                remaining_bytes -= num_bytes
            else:
                excluded_hashes.append(str(id_hash))
        if excluded_hashes:
            bags = bags.filter(f"draw NOT IN ({', '.join(excluded_hashes)})")
        sample = bags.toArrow().sort_by("draw")
    packed, offsets = flatten_bytes(sample["features"].combine_chunks())
    features = packed.reshape(-1, FEATURE_COUNT) / np.float32(255)
    sizes = np.diff(offsets) // FEATURE_COUNT
    return QualityModel(
        train_bags(features, sizes, sample["label"].to_numpy(), steps, seed)
    )
