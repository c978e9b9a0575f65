"""Compute sampling rates that rebalance a corpus to target proportions of sources and inferred domains.

A classifier predicts each document's domain probabilities, and the document's tokens are attributed to the domains in
those proportions. All of its tokens are attributed to its source. Projected gradient descent then fits one rate per
document, between 0 and a maximum, so that the expected token totals match the targets in the least-squares sense.

Per-source targets and step history live in a Spark table; only the domain terms are collected to the driver. Each
step joins that table to the documents and aggregates their tokens by source. A document's rate is determined by its
probabilities and the short step history, so tasks recompute it instead of rewriting a table of rates.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from cartlake.llm.batches import apply_text_udf, sum_over_batches
from cartlake.llm.classifier import TextClassifier, TrainingConfig, fit_classifier_by_id
from cartlake.llm.ragged import Ragged
from cartlake.llm.tables import workspace
from cartlake.llm.words import hash_whitespace_tokens
from cartlake.operators.joins import null_safe_lookup
from cartlake.scratch import materialize, materialize_with_metrics, temporary_folder

log = logging.getLogger(__name__)

# Only a few words in a large vocabulary are predictive of a domain, so L1 regularization keeps the model sparse.
DOMAIN_TRAINING_CONFIG = TrainingConfig(epochs=4, learning_rate=10, l1=0.2)

# Keeps steps finite when two domains, or a domain and a source, are nearly collinear. For sources it is scaled by
# token count, so that small sources converge as fast as large ones.
_RIDGE = 1e-5

_SOURCES_PER_TASK = 10_000


@dataclass(frozen=True)
class MixtureTargets:
    """Target composition of the mixture. Weights are normalized to sum to 1 over the domains or sources present."""

    domains: Mapping[str, float]
    """Weight per classifier label. Omitted labels get zero weight."""

    sources: Mapping[str | None, float] | None = None
    """Weight per source. The ``None`` key covers null and unlisted sources."""

    source_exponent: float = 0.5
    """If ``sources`` is unset, weight each source by its token count to this power: 1 is proportional, 0 uniform."""

    size: float = 1.0
    """Target token count, as a multiple of the corpus token count."""

    max_rate: float = 4.0
    tolerance: float = 1e-3
    """Allowed error, as a fraction of the mixture for a domain and as a fraction of its own target for a source."""

    max_steps: int = 100


@dataclass(frozen=True)
class _OptimizerState:
    """State of the accelerated projected gradient descent. Each step holds the preconditioned residual per domain.

    Source state is a separate table with one row per ``source``: token count (``tokens``), token-weighted mean
    posteriors (``centre``), target mean rate (``wanted``), residual (``excess``), residual with momentum (``ahead``)
    and step history (``steps``).
    """

    targets: MixtureTargets
    domains: int
    steps: tuple[np.ndarray, ...] = ()

    @property
    def first_rate(self) -> float:
        return float(min(self.targets.size, self.targets.max_rate))

    def rate(self) -> Column:
        """Return the sampling rate column for documents joined to the source table."""

        def replay_steps(
            posteriors: pa.Array, centroids: pa.Array, source_steps: pa.Array
        ) -> pa.Array:
            centered_posteriors = _arrow_to_matrix(
                posteriors, self.domains
            ) - _arrow_to_matrix(centroids, self.domains)
            rates = lookahead = np.full(len(centered_posteriors), self.first_rate)
            for i, (domain_step, source_step) in enumerate(
                zip(self.steps, _arrow_to_matrix(source_steps, len(self.steps)).T)
            ):
                projected = np.clip(
                    lookahead - centered_posteriors @ domain_step - source_step,
                    0,
                    self.targets.max_rate,
                )
                rates, lookahead = projected, projected + _momentum(i) * (
                    projected - rates
                )
            return pa.array(rates)

        return arrow_udf(replay_steps, "double").asNondeterministic()(
            "posteriors", "centre", "steps"
        )

    def token_overlaps(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the token-weighted domain Gram matrix, minus the part explained by the sources."""
        posteriors, centroids = (
            _arrow_to_matrix(batch[name], self.domains)
            for name in ("posteriors", "centre")
        )
        return (batch["n_tokens"].to_numpy() * (posteriors - centroids).T) @ posteriors


def word_terms(texts: pa.Array) -> list[Ragged]:
    """Extract hashed word features, keeping punctuation because it is a strong domain signal."""
    words = hash_whitespace_tokens(texts)
    return [Ragged(words.values.astype(np.uint32), words.bounds)]


def fit_domain_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = DOMAIN_TRAINING_CONFIG
) -> TextClassifier:
    """Train a domain classifier on the ``docs`` whose ``doc_id`` has a ``domain`` in ``labels``."""
    return fit_classifier_by_id(docs, labels, "domain", word_terms, config)


def compute_mixing_rates(
    docs: DataFrame, model: TextClassifier, targets: MixtureTargets, seed: int = 0
) -> DataFrame:
    """Add ``n_tokens`` (word count), domain ``posteriors``, the fitted ``rate`` and sampled ``copies`` to ``docs``.

    These four columns replace existing columns of the same name. ``copies`` is the rate stochastically rounded using
    a hash of ``seed``, ``doc_id`` and the text, so reruns are deterministic and different texts with null or duplicate
    ids are still sampled independently.

    Null and empty texts have no tokens and do not affect the fit. Duplicate rows are all counted and get identical
    results. Empty input returns empty output. If the model has no labels, only sources are rebalanced. Infeasible
    targets are approximated as closely as possible and a warning is logged.
    """

    def compute_features(texts: pa.Array) -> list[tuple]:
        return list(
            zip(
                hash_whitespace_tokens(texts).sizes.tolist(),
                model.posteriors(texts).tolist(),
            )
        )

    features = apply_text_udf(
        compute_features, "text", "struct<n_tokens: long, posteriors: array<double>>"
    ).alias("description")
    uniform_draw = (
        pmod(xxhash64(lit(seed), "doc_id", "text"), lit(2**32)) / 2**32
    ).alias("draw")
    nested_df = docs.select(
        struct("*").alias("doc"),
        _target_source(targets).alias("source"),
        uniform_draw,
        features,
    )
    features_df = materialize(
        nested_df.select("doc", "source", "draw", "description.*")
    )
    with workspace(docs.sparkSession) as scratch_dir:
        state, sources = _fit_mixture(
            materialize(features_df.drop("doc"), scratch_dir),
            model.labels,
            targets,
            scratch_dir,
        )

    new_columns = {
        "n_tokens": col("n_tokens"),
        "posteriors": map_from_arrays(
            lit(model.labels).cast("array<string>"), "posteriors"
        ),
        "rate": col("rate"),
        "copies": floor(col("rate") + col("draw")),
    }
    passthrough_columns = [
        col("doc")[name].alias(name)
        for name in docs.columns
        if name.lower() not in new_columns
    ]
    rates_df = _join_sources(features_df, sources).withColumn("rate", state.rate())
    return rates_df.select(
        *passthrough_columns,
        *[column.alias(name) for name, column in new_columns.items()],
    )


def sample_mixture(rates_df: DataFrame) -> DataFrame:
    """Repeat each row from ``compute_mixing_rates`` ``copies`` times, adding a 1-based ``copy`` index."""
    return rates_df.where("copies > 0").withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )


def _momentum(step_number: int) -> float:
    return step_number / (step_number + 3)


def _arrow_to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), width)


def _domain_array_sql(template: str, num_domains: int) -> str:
    """Build a Spark SQL array by substituting each domain index for ``{0}`` in ``template``."""
    return f"CAST(array({', '.join(map(template.format, range(num_domains)))}) AS array<double>)"


def _join_sources(docs: DataFrame, sources: DataFrame) -> DataFrame:
    return null_safe_lookup(docs, sources, "source", spread_by="draw")


def _target_source(targets: MixtureTargets) -> Column:
    """Return the source key whose target a document counts towards."""
    source = col("source").cast("string")
    if targets.sources is None:
        return source
    return when(
        source.isin([name for name in targets.sources if name is not None]), source
    )


def _source_weight(targets: MixtureTargets, total_tokens: int) -> Column:
    if targets.sources is None:
        return (col("tokens") / total_tokens) ** targets.source_exponent
    if any(weight < 0 for weight in targets.sources.values()):
        raise ValueError("A target weight is negative")
    weights = {
        name: float(weight)
        for name, weight in targets.sources.items()
        if name is not None
    }
    weight_map = map_from_arrays(
        lit([*weights]).cast("array<string>"),
        lit([*weights.values()]).cast("array<double>"),
    )
    return coalesce(
        try_element_at(weight_map, "source"), lit(float(targets.sources.get(None, 0)))
    )


def _normalize_target_shares(
    weights: Sequence[float], current_shares: np.ndarray
) -> np.ndarray:
    """Normalize weights to sum to 1 over entries with tokens. Fall back to ``current_shares`` if those are all zero."""
    if any(weight < 0 for weight in weights):
        raise ValueError("A target weight is negative")
    masked_weights = np.where(current_shares > 0, weights, 0.0)
    return (
        masked_weights / masked_weights.sum()
        if masked_weights.any()
        else current_shares
    )


def _initialize_sources(
    docs: DataFrame, state: _OptimizerState, scratch_dir: str
) -> tuple[DataFrame, Row]:
    """Build the initial source table and its metrics. If all weights are zero, keep the current shares."""
    centroid_sql = f"coalesce(try_divide(sum(n_tokens * posteriors[{{0}}]), sum(n_tokens) * {1 + _RIDGE}D), 0)"
    source_stats = docs.groupBy("source").agg(
        F.sum("n_tokens").alias("tokens"),
        expr(_domain_array_sql(centroid_sql, state.domains)).alias("centre"),
    )
    sources, corpus_stats = materialize_with_metrics(
        source_stats, scratch_dir, tokens="coalesce(sum(tokens), 0)", sources="count(*)"
    )
    weight = when(
        col("tokens") > 0, _source_weight(state.targets, max(corpus_stats.tokens, 1))
    )
    total_weight = sources.agg(F.sum(weight)).first()[0]
    scale_factor = (
        try_divide(weight / total_weight * corpus_stats.tokens, "tokens")
        if total_weight
        else lit(1.0)
    )
    target_rate = when(col("tokens") > 0, state.targets.size * scale_factor).otherwise(
        state.first_rate
    )
    residual = state.first_rate - target_rate
    columns = {
        "wanted": target_rate,
        "excess": residual,
        "ahead": residual,
        "steps": array().cast("array<double>"),
    }
    return materialize_with_metrics(
        sources.withColumns(columns).coalesce(
            corpus_stats.sources // _SOURCES_PER_TASK + 1
        ),
        scratch_dir,
        sources="count(*)",
        tokens="coalesce(sum(tokens), 0)",
        domain_tokens=_domain_array_sql(
            f"sum(tokens * centre[{{0}}]) * {1 + _RIDGE}D", state.domains
        ),
        **_source_metrics_sql(state),
    )


def _relative_rate_sql(rate_delta: str, state: _OptimizerState) -> str:
    """Build SQL for ``abs(rate_delta)`` relative to a source's target rate, or the initial rate if the target is 0."""
    return f"abs({rate_delta}) / IF(wanted > 0, wanted, {state.first_rate or 1.0}D)"


def _source_metrics_sql(state: _OptimizerState) -> dict[str, str]:
    """Build SQL aggregates for the largest relative error, its source, and the sources' excess tokens by domain."""
    return {
        "miss": f"max({_relative_rate_sql('excess', state)})",
        "worst": f"max_by(source, {_relative_rate_sql('excess', state)})",
        "surplus": _domain_array_sql(
            "sum(tokens * excess * centre[{0}])", state.domains
        ),
    }


def _update_sources(
    docs: DataFrame,
    sources: DataFrame,
    state: _OptimizerState,
    num_partitions: int,
    scratch_dir: str,
) -> tuple[DataFrame, Row]:
    """Apply the latest step in ``state`` and return the updated source table and its metrics."""
    steps = array_append("steps", col("ahead") / (1 + _RIDGE))
    source_totals = (
        _join_sources(docs, sources)
        .withColumn("steps", steps)
        .withColumn("kept", col("n_tokens") * state.rate())
        .groupBy(col("source").alias("name"))
        .agg(
            F.sum("kept").alias("kept"),
            expr(_domain_array_sql("sum(kept * posteriors[{0}])", state.domains)).alias(
                "by_domain"
            ),
        )
    )
    new_residual = expr("coalesce(try_divide(kept, tokens) - wanted, 0)")
    delta = new_residual - col("excess")
    lookahead = new_residual + _momentum(len(state.steps) - 1) * delta
    updated_sources = (
        source_totals.join(sources.drop("by_domain"), expr("name <=> source"))
        .withColumns(
            {
                "steps": steps,
                "excess": new_residual,
                "ahead": lookahead,
                "change": delta,
            }
        )
        .drop("name", "kept")
    )
    exceeds_tolerance = (
        f"{_relative_rate_sql('excess', state)} > {float(state.targets.tolerance)}D"
    )
    return materialize_with_metrics(
        updated_sources.coalesce(num_partitions),
        scratch_dir,
        domain_tokens=_domain_array_sql("sum(by_domain[{0}])", state.domains),
        movement=f"max(IF({exceeds_tolerance}, {_relative_rate_sql('change', state)}, 0))",
        **_source_metrics_sql(state),
    )


def _fit_mixture(
    docs: DataFrame, domains: list[str], targets: MixtureTargets, scratch_dir: str
) -> tuple[_OptimizerState, DataFrame]:
    """Run gradient descent until all shares are within tolerance, progress stalls or ``max_steps`` is reached.

    The returned source table remains valid after ``scratch_dir`` is deleted.

    The least-squares loss is weighted by the inverse Gram matrix of the memberships. This makes 1 the largest stable
    step size for all shares, regardless of source size or domain overlap. Sources are disjoint, so each is eliminated
    independently and only a domain-by-domain matrix (the Schur complement) is inverted.
    """
    state = _OptimizerState(targets, len(domains))
    sources, corpus_stats = _initialize_sources(docs, state, scratch_dir)
    if not corpus_stats.tokens:
        return state, materialize(sources)
    current_shares = np.array(corpus_stats.domain_tokens) / corpus_stats.tokens
    target_shares = targets.size * _normalize_target_shares(
        [targets.domains.get(domain, 0) for domain in domains], current_shares
    )
    docs_with_centroids = _join_sources(docs, sources).select(
        "n_tokens", "posteriors", "centre"
    )
    schur_complement = sum_over_batches(
        docs_with_centroids, state.token_overlaps, (len(domains), len(domains))
    )
    preconditioner = np.linalg.inv(
        schur_complement / corpus_stats.tokens + _RIDGE * np.eye(len(domains))
    )

    residual = state.first_rate * current_shares - target_shares
    reduced_residual = lookahead = (
        residual - np.array(corpus_stats.surplus) / corpus_stats.tokens
    )
    metrics, is_progressing = corpus_stats, True
    tolerance = targets.tolerance * targets.size
    num_partitions = corpus_stats.sources // _SOURCES_PER_TASK + 1
    with ExitStack() as cleanup_stack:
        while is_progressing and len(state.steps) < targets.max_steps:
            if (
                np.abs(residual) <= tolerance
            ).all() and metrics.miss <= targets.tolerance:
                break
            momentum = _momentum(len(state.steps))
            state = replace(state, steps=(*state.steps, preconditioner @ lookahead))
            # Delete the previous step's table only after the new one is written.
            with cleanup_stack.pop_all():
                step_dir = cleanup_stack.enter_context(
                    temporary_folder(docs.sparkSession)
                )
                sources, metrics = _update_sources(
                    docs, sources, state, num_partitions, step_dir
                )
            new_residual = (
                np.array(metrics.domain_tokens) / corpus_stats.tokens - target_shares
            )
            is_progressing = (
                np.abs(new_residual - residual) > tolerance / 100
            ).any() or metrics.movement > targets.tolerance / 100
            new_reduced = new_residual - np.array(metrics.surplus) / corpus_stats.tokens
            residual, reduced_residual, lookahead = (
                new_residual,
                new_reduced,
                new_reduced + momentum * (new_reduced - reduced_residual),
            )
        sources = materialize(sources)
    if (np.abs(residual) > tolerance).any():
        worst_index = np.abs(residual).argmax()
        log.warning(
            "The share of %r misses its target by %+.4f",
            domains[worst_index],
            residual[worst_index],
        )
    if metrics.miss > targets.tolerance:
        log.warning(
            "The source %r misses its target by %.2f%% of it",
            metrics.worst,
            100 * metrics.miss,
        )
    return state, sources
