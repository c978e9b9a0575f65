"""Sparse multinomial logistic regression on hashed TF-IDF terms, with calibrated probabilities.

Document frequencies are computed over all texts. The weights are fitted on a bounded sample with FTRL-Proximal
(McMahan et al., 2013), whose L1 penalty keeps most of them at zero. Part of the sample is held out for
temperature scaling (Guo et al., 2017).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from cartlake.llm.batches import iter_slices, sum_over_batches, sanitize_text
from cartlake.llm.ragged import Ragged, find_run_starts
from cartlake.llm.tables import workspace
from cartlake.scratch import materialize

FEATURE_BITS = 18
NUM_FEATURES = 2**FEATURE_BITS
MAX_LABELS = 512

# Maps a slice of texts to one or more ragged arrays of per-text terms, as unsigned 32-bit hashes.
TermExtractor = Callable[[pa.Array], Sequence[Ragged]]

# The feature indices and values of one text.
SparseVector = tuple[np.ndarray, np.ndarray]

_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.02, 20, 121)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and FTRL hyperparameters."""

    sample_texts: int = 6000
    """Maximum number of distinct, untruncated texts to sample. Labels with enough examples get equal shares."""

    sample_bytes: int = 2**25
    """Maximum expected size of the sampled text in bytes, enforced by downsampling."""

    epochs: int = 2
    learning_rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.01


@dataclass(frozen=True)
class Vectorizer:
    """Converts texts to L2-normalized TF-IDF vectors with sublinear (logarithmic) term frequencies."""

    terms: TermExtractor
    inverse_frequencies: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, extract_terms: TermExtractor) -> Vectorizer:
        def count_doc_frequencies(batch: pa.RecordBatch) -> np.ndarray:
            distinct_features = (
                _count_terms(extract_terms(batch["text"][row_slice]))[0].values
                for row_slice in iter_slices(batch["text"])
            )
            return np.append(
                sum(
                    np.bincount(features, minlength=NUM_FEATURES)
                    for features in distinct_features
                ),
                len(batch),
            )

        counts = sum_over_batches(
            docs.select(sanitize_text().alias("text")),
            count_doc_frequencies,
            (NUM_FEATURES + 1,),
        )
        doc_frequencies = counts[:-1]
        num_docs = counts[-1]
        return cls(
            extract_terms,
            1 + np.log((1 + num_docs) / (1 + doc_frequencies), dtype=np.float32),
        )

    def transform(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Return the feature indices and TF-IDF values for each text in a slice."""
        features, counts = _count_terms(self.terms(texts))
        values = (1 + np.log(counts, dtype=np.float32)) * self.inverse_frequencies[
            features.values
        ]
        return features, values / np.repeat(
            np.sqrt(features.sums(values**2), dtype=np.float32), features.sizes
        )


@dataclass(frozen=True)
class TextClassifier:
    """A fitted model. ``slots`` maps each feature to its column in ``weights``, or to -1 if all its weights are zero."""

    labels: list[str]
    vectorizer: Vectorizer
    slots: np.ndarray
    weights: np.ndarray
    temperature: float
    log_priors: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return the label probabilities for each text in a slice."""
        features, values = self.vectorizer.transform(texts)
        slots = self.slots[features.values]
        active_slots = Ragged(slots, features.bounds).where(slots >= 0)
        values = values[slots >= 0]
        logits = np.zeros((len(texts), len(self.labels)))
        for label_id, weights in enumerate(self.weights):
            logits[:, label_id] = active_slots.sums(
                weights[active_slots.values] * values
            )
        return softmax(logits / self.temperature + self.log_priors)


def fit_classifier(
    examples: DataFrame,
    label_col: str,
    extract_terms: TermExtractor,
    config: TrainingConfig = TrainingConfig(),
) -> TextClassifier:
    """Fit a model predicting ``label_col`` from ``text``. Unlabelled rows are dropped; if none remain, it has no labels."""
    labelled_df = examples.select(
        col(label_col).cast("string").alias("label"), sanitize_text().alias("text")
    ).dropna()
    return _fit(
        labelled_df, count("*"), Vectorizer.fit(labelled_df, extract_terms), config
    )


def fit_classifier_by_id(
    docs: DataFrame,
    labels_df: DataFrame,
    label_col: str,
    extract_terms: TermExtractor,
    config: TrainingConfig = TrainingConfig(),
) -> TextClassifier:
    """Like ``fit_classifier``, but with labels for a subset of documents in a separate table keyed by ``doc_id``.

    The label table is sampled first and the sampled ids are broadcast, so the join does not shuffle any text.
    """
    doc_labels = (
        labels_df.select("doc_id", col(label_col).cast("string").alias("label"))
        .dropna()
        .distinct()
    )
    label_counts = (
        doc_labels.groupBy("label").agg(count("*").alias("size")).limit(MAX_LABELS + 1)
    )
    approx_rank_in_label = _hash_to_uniform("doc_id", "label") * col("size")
    sampled_labels = (
        doc_labels.join(broadcast(label_counts), "label")
        .orderBy(approx_rank_in_label)
        .limit(config.sample_texts)
    )
    examples = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    with workspace(docs.sparkSession) as scratch_dir:
        return _fit(
            materialize(examples, scratch_dir),
            F.max("size"),
            Vectorizer.fit(docs, extract_terms),
            config,
        )


def _fit(
    labelled_df: DataFrame,
    label_count_expr: Column,
    vectorizer: Vectorizer,
    config: TrainingConfig,
) -> TextClassifier:
    """Train and calibrate a model. ``label_count_expr`` aggregates the number of documents a label's rows represent."""
    label_stats_df = labelled_df.groupBy("label").agg(
        count("*").alias("texts"),
        F.sum(octet_length("text")).alias("bytes"),
        label_count_expr.alias("size"),
    )
    label_stats = sorted(label_stats_df.limit(MAX_LABELS + 1).collect())
    if len(label_stats) > MAX_LABELS:
        raise ValueError(f"There are more than {MAX_LABELS} different labels")
    labels = [row.label for row in label_stats]
    label_counts = np.array([row.size for row in label_stats])

    texts, label_ids = _sample_examples(labelled_df, label_stats, config)
    observed_features, vectors = _vectorize_compact(vectorizer, texts)
    is_holdout = np.zeros(len(label_ids), bool)
    for label_id in range(len(labels)):
        is_holdout[
            np.flatnonzero(label_ids == label_id)[
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
        ] = True
    train_examples = [
        (vectors[row], label_ids[row]) for row in np.flatnonzero(~is_holdout)
    ]
    weights = fit_ftrl(train_examples, (len(observed_features), len(labels)), config)
    holdout_logits = np.array(
        [
            vectors[row][1] @ weights[vectors[row][0]]
            for row in np.flatnonzero(is_holdout)
        ]
    )

    is_active = weights.any(axis=1)
    slots = np.full(NUM_FEATURES, -1, np.int32)
    slots[observed_features[is_active]] = np.arange(is_active.sum())
    # Sampling balances the classes, so correct the priors to match the label distribution of the full dataset.
    log_priors = np.log(
        label_counts / np.maximum(np.bincount(label_ids, minlength=len(labels)), 1)
    )
    temperature = calibrate_temperature(holdout_logits, label_ids[is_holdout])
    return TextClassifier(
        labels, vectorizer, slots, weights[is_active].T.copy(), temperature, log_priors
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_ftrl(
    examples: Sequence[tuple[SparseVector, int]],
    shape: tuple[int, int],
    config: TrainingConfig,
) -> np.ndarray:
    """Fit feature-by-label weights. Each step minimizes the cumulative linearized loss plus the elastic-net penalty."""

    def solve_weights(z: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -config.l1, config.l1)
        return -soft_thresholded / (
            (config.smoothing + grad_norms) / config.learning_rate + config.l2
        )

    all_z = np.zeros(shape, np.float32)
    all_grad_norms = np.zeros(shape, np.float32)
    for (features, values), label_id in [*examples] * config.epochs:
        z, grad_norms = all_z.take(features, axis=0), all_grad_norms.take(
            features, axis=0
        )
        weights = solve_weights(z, grad_norms)
        errors = softmax(values @ weights)
        errors[label_id] -= 1
        gradients = np.outer(values, errors)
        all_grad_norms[features] = updated_norms = np.sqrt(grad_norms**2 + gradients**2)
        all_z[features] = (
            z
            + gradients
            - (updated_norms - grad_norms) / config.learning_rate * weights
        )
    return solve_weights(all_z, all_grad_norms)


def calibrate_temperature(logits: np.ndarray, label_ids: np.ndarray) -> float:
    """Return the temperature that minimizes log loss, or 1 if there are no examples.

    Label smoothing of ``1 / (n + 2)`` keeps the logits of a perfectly accurate model from being scaled up without bound.
    """
    if not len(label_ids):
        return 1.0
    smoothing = 1 / (len(label_ids) + 2)
    targets = (1 - smoothing) * np.eye(logits.shape[1])[
        label_ids
    ] + smoothing / logits.shape[1]
    return float(
        min(
            _TEMPERATURES,
            key=lambda t: -(targets * np.log(softmax(logits / t) + 1e-30)).sum(),
        )
    )


def _count_terms(terms: Sequence[Ragged]) -> tuple[Ragged, np.ndarray]:
    """Return each text's distinct features and their counts. Within a slice, row and feature indices pack into 32 bits."""
    row_keys = np.arange(len(terms[0]) + 1, dtype=np.uint32) << FEATURE_BITS
    keys = np.concatenate(
        [
            np.repeat(row_keys[:-1], hashes.sizes) | hashes.values >> 32 - FEATURE_BITS
            for hashes in terms
        ]
    )
    keys.sort()
    run_starts = find_run_starts(keys)
    distinct_keys = keys[run_starts]
    features = (distinct_keys & NUM_FEATURES - 1).astype(np.intp)
    return Ragged(features, np.searchsorted(distinct_keys, row_keys)), np.diff(
        run_starts, append=len(keys)
    )


def _hash_to_uniform(*columns: str) -> Column:
    return pmod(xxhash64(*columns), lit(2**52)) / 2**52


def _sample_examples(
    labelled_df: DataFrame, label_stats: list[Row], config: TrainingConfig
) -> tuple[pa.Array, np.ndarray]:
    """Return sampled texts in pseudorandom order with their label indices. Sampling depends only on text and label."""
    fractions = [
        min(
            1.0,
            min(
                config.sample_texts / row.texts, config.sample_bytes / max(row.bytes, 1)
            )
            / len(label_stats),
        )
        for row in label_stats
    ]
    label_id = (
        array_position(
            lit([row.label for row in label_stats]).cast("array<string>"), col("label")
        )
        - 1
    )
    sample_key = (
        _hash_to_uniform("text", "label")
        / lit(fractions).cast("array<double>")[label_id]
    )
    sampled_df = (
        labelled_df.select("text", label_id.alias("answer"), sample_key.alias("draw"))
        .where("draw < 1")
        .distinct()
    )
    sample = sampled_df.orderBy("draw").limit(config.sample_texts).toArrow()
    return sample["text"].combine_chunks(), sample["answer"].to_numpy()


def _vectorize_compact(
    vectorizer: Vectorizer, texts: pa.Array
) -> tuple[np.ndarray, list[SparseVector]]:
    """Return the features observed in ``texts`` and each text's sparse vector, reindexed to that feature list."""
    transformed_slices = [
        vectorizer.transform(texts[row_slice]) for row_slice in iter_slices(texts)
    ]
    is_observed = np.zeros(NUM_FEATURES, bool)
    for features, _ in transformed_slices:
        is_observed[features.values] = True
    compact_indices = np.cumsum(is_observed, dtype=np.int32) - 1
    vectors = []
    for features, values in transformed_slices:
        split_points = features.bounds[1:-1]
        vectors += zip(
            np.split(compact_indices[features.values], split_points),
            np.split(values, split_points),
        )
    return np.flatnonzero(is_observed), vectors
