"""Document scoring with a byte-level PPM model of the corpus and an add-one smoothed unigram word model as a baseline.

Both models are tables mapping a key (a PPM event or a word hash) to its log probability. They are fit on all training
text without pruning, and a document's score is the sum over its keys. A bounded number of the most frequent keys are
looked up map-side. The remaining keys are resolved with a join, which therefore has no hot keys.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    log10,
    log2,
    monotonically_increasing_id,
)

from cartlake.llm import ppm
from cartlake.llm.batches import SLICE_BYTES, map_texts, sanitize_text
from cartlake.llm.ragged import Ragged
from cartlake.llm.tables import workspace
from cartlake.llm.words import hash_whitespace_tokens
from cartlake.scratch import materialize, materialize_with_metrics

ORDER = 4
MAX_CACHED_KEYS = 2**19

_END_TOKEN = 0

_SUBTOTAL_SCHEMA = """
    doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double,
    rare_words array<long>, rare_events array<long>
"""


@dataclass(frozen=True)
class _FrequentKeyCache:
    """Lookup table of a model's frequent keys. The arrays end with a zero sentinel for cache misses (index -1)."""

    keys: pd.Index
    log_probabilities: np.ndarray
    is_known: np.ndarray

    @classmethod
    def of(cls, model: DataFrame, capacity: int) -> _FrequentKeyCache:
        """Build a cache using the lowest power-of-two frequency threshold that selects at most ``capacity`` keys."""
        magnitude = floor(log2("occurrences")).alias("magnitude")
        histogram = sorted(model.groupBy(magnitude).count().collect(), reverse=True)
        cumulative_counts = accumulate(n_keys for _, n_keys in histogram)
        cutoff = next(
            (
                row.magnitude
                for row, n_keys in zip(histogram, cumulative_counts)
                if n_keys > capacity
            ),
            -1,
        )
        keys, log_probs, counts = (
            model.where(magnitude > cutoff)
            .select("key", "log_probability", "count")
            .toArrow()
        )
        return cls(
            pd.Index(keys.to_numpy()),
            np.append(log_probs.to_numpy(), 0),
            np.append(counts.to_numpy(), 0) > 0,
        )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = ORDER,
    max_cached_keys: int = MAX_CACHED_KEYS,
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score every row.

    Returns ``doc_id``, ``held_out``, and:

    - ``score``: the log10 probability of the ASCII-lowercased text under PPM with ``order`` context bytes.
    - ``n_tokens``: the word count (split on ASCII whitespace) plus an end token; ``n_known`` of these occur in training.
    - ``base_score``: the tokens' log10 probability under the add-one model fit on ``train_tokens`` training tokens.

    Null text is treated as empty and has only the end token. Each row is counted and scored independently, regardless
    of null or duplicate ids. With no training rows, the byte distribution is uniform. Other columns are ignored, and
    empty input produces empty output.
    ``max_cached_keys`` limits the number of keys per model sent to every task. It does not affect the result.
    """
    if not 0 <= order <= ppm.MAX_ORDER:
        raise ValueError(f"order must be from 0 to {ppm.MAX_ORDER}")
    texts = docs.select(
        col("doc_id").cast("long"),
        held_out.eqNullSafe(True).alias("held_out"),
        sanitize_text().alias("text"),
    )
    with workspace(docs.sparkSession) as scratch_dir:
        word_model, ppm_model, train_tokens = _fit_models(texts, order, scratch_dir)
        caches = {
            "words": _FrequentKeyCache.of(word_model, max_cached_keys),
            "events": _FrequentKeyCache.of(ppm_model, max_cached_keys),
        }
        subtotals = map_texts(
            texts, partial(_compute_subtotals, order=order, **caches), _SUBTOTAL_SCHEMA
        )
        subtotals = materialize(
            subtotals.withColumn("row", monotonically_increasing_id()), scratch_dir
        )

        def aggregate_rare_keys(
            keys_col: str, model: DataFrame, *agg_exprs: str
        ) -> DataFrame:
            joined = subtotals.selectExpr("row", f"explode({keys_col}) AS key").join(
                model, "key"
            )
            return joined.groupBy("row").agg(*map(expr, agg_exprs))

        rare_words = aggregate_rare_keys(
            "rare_words",
            word_model,
            "count_if(count > 0) AS rare_known",
            "sum(log_probability) AS rare_base",
        )
        rare_events = aggregate_rare_keys(
            "rare_events", ppm_model, "sum(log_probability) AS rare_score"
        )
        scores = subtotals.join(rare_words, "row", "left").join(
            rare_events, "row", "left"
        )
        return materialize(
            scores.selectExpr(
                "doc_id",
                "held_out",
                "n_tokens",
                "n_known + coalesce(rare_known, 0) AS n_known",
                f"{train_tokens}L AS train_tokens",
                "base_score + coalesce(rare_base, 0) AS base_score",
                "score + coalesce(rare_score, 0) AS score",
            )
        )


def _fit_models(
    texts: DataFrame, order: int, scratch_dir: str
) -> tuple[DataFrame, DataFrame, int]:
    """Return the word model, the PPM model and the training token count. Each model covers all its keys in the corpus."""
    schema = "is_word boolean, key long, count long, occurrences long"
    partial_counts = map_texts(
        texts.drop("doc_id"),
        partial(_count_keys, order=order),
        schema,
        slice_bytes=4 * SLICE_BYTES,
    )
    key_counts, train_metrics = materialize_with_metrics(
        partial_counts.groupBy("is_word", "key").agg(
            F.sum("count").alias("count"), F.sum("occurrences").alias("occurrences")
        ),
        scratch_dir,
        tokens="coalesce(sum(IF(is_word, count, 0)), 0)",
        vocabulary="count_if(is_word AND count > 0)",
    )
    smoothed_log_prob = log10(
        (col("count") + 1) / float(train_metrics.tokens + train_metrics.vocabulary + 1)
    )
    ppm_model = materialize(
        ppm.with_log_probability(key_counts.where("NOT is_word"), order), scratch_dir
    )
    return (
        key_counts.where("is_word").withColumn("log_probability", smoothed_log_prob),
        ppm_model,
        train_metrics.tokens,
    )


def _tokenize(texts: pa.Array) -> Ragged:
    words = hash_whitespace_tokens(texts)
    return Ragged.of_sizes(
        np.insert(words.values, words.bounds[1:], _END_TOKEN), words.sizes + 1
    )


def _count_keys(docs: pa.RecordBatch, order: int) -> list:
    """Compute partial counts per key for a batch, both over its training texts and over all its texts."""
    partial_counts = []
    for held_out in (False, True):
        texts = docs["text"].filter(pc.equal(docs["held_out"], held_out))
        for is_word, keys in (
            (True, _tokenize(texts)),
            (False, ppm.events(texts, order)),
        ):
            distinct_keys, occurrences = np.unique(keys.values, return_counts=True)
            partial_counts.append(
                [
                    np.full(len(distinct_keys), is_word),
                    distinct_keys,
                    occurrences * (not held_out),
                    occurrences,
                ]
            )
    return [np.concatenate(column) for column in zip(*partial_counts)]


def _compute_subtotals(
    docs: pa.RecordBatch,
    order: int,
    words: _FrequentKeyCache,
    events: _FrequentKeyCache,
) -> list:
    """Return each document's partial sums over cached keys, along with its uncached keys."""
    tokens = _tokenize(docs["text"])
    event_keys = ppm.events(docs["text"], order)
    word_indices = words.keys.get_indexer(tokens.values)
    event_indices = events.keys.get_indexer(event_keys.values)
    return [
        docs["doc_id"],
        docs["held_out"],
        tokens.sizes,
        tokens.sums(words.is_known[word_indices]),
        tokens.sums(words.log_probabilities[word_indices]),
        event_keys.sums(events.log_probabilities[event_indices]),
        tokens.where(word_indices < 0).to_arrow(),
        event_keys.where(event_indices < 0).to_arrow(),
    ]
