"""Detect personal data (PII) using weak supervision, without labeled examples.

The first pass extracts candidate spans, applies the labeling functions, and counts the distinct candidate encodings.
Expectation-maximization estimates each labeler's accuracy from those counts, which turns the votes into soft labels.
A span classifier is trained on these using the votes and each span's kind and shape, so it can also score spans on
which all labelers abstain. The second pass applies it. Raw text is never shuffled or passed to the model.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from cartlake.llm.batches import map_texts, sanitize_text
from cartlake.llm.pii_candidates import KINDS, Candidate, candidates, extract_digits
from cartlake.llm.pii_labelers import Labeler, build_default_labelers
from cartlake.llm.spans import Span, sort_spans, redact_text
from cartlake.llm.weak_supervision import (
    estimate_accuracies,
    fit_logistic,
    sigmoid,
    compute_vote_posteriors,
)

# A shape encodes the digit count, in buckets of four, and the presence of each of these punctuation marks.
_DIGIT_STEPS, _MARKS = 5, "-(."
_NUM_SHAPES = _DIGIT_STEPS * 2 ** len(_MARKS)


@dataclass(frozen=True)
class PersonalDataScanner:
    """Returns a text's PII spans in reading order. Use with ``spans.find_spans`` or ``redact_personal_data``.

    Base (rule-validated) spans are always returned, even if they overlap. Other candidates that score above 0.5 are
    added in descending score order, unless they overlap an already selected span. Empty text has no spans.
    """

    labelers: Sequence[Labeler]
    accuracies: np.ndarray
    weights: np.ndarray

    def __call__(self, text: str) -> list[Span]:
        matches = list(candidates(text))
        if not matches:
            return []
        encodings = np.array(
            [_encode_candidate(candidate, self.labelers) for candidate in matches]
        )
        scores = sigmoid(_log_odds(encodings, self.weights)).tolist()
        spans, covered_mask = [], bytearray(len(text))
        for candidate, score in sorted(
            zip(matches, scores), key=lambda pair: (not pair[0].base, -pair[1])
        ):
            kind, _, start, end, is_base = candidate
            if is_base or score > 0.5 and covered_mask.find(1, start, end) < 0:
                spans.append(Span(kind, start, end, is_base, score))
                covered_mask[start:end] = b"\1" * (end - start)
        return sort_spans(spans, KINDS)


def fit_scanner(
    docs: DataFrame, labelers: Sequence[Labeler] = build_default_labelers()
) -> PersonalDataScanner:
    """Train a scanner on all candidates in the ``text`` column of ``docs``; other columns are ignored.

    Null and empty texts contribute nothing, and duplicate rows are all counted. If the corpus has no candidates, as
    with an empty table, the scanner returns only base spans. At most one row per combination of kind, shape and
    votes is collected to the driver.
    """

    def encode_batch(batch: pa.RecordBatch) -> list:
        return [
            [
                _encode_candidate(candidate, labelers)
                for text in batch["text"].to_pylist()
                for candidate in candidates(text)
            ]
        ]

    encoded_df = map_texts(
        docs.select(sanitize_text().alias("text")),
        encode_batch,
        "description array<tinyint>",
    )
    encoding_counts = sorted(encoded_df.groupBy("description").count().collect())
    encodings = np.array([encoding for encoding, _ in encoding_counts], int).reshape(
        -1, 2 + len(labelers)
    )
    votes = encodings[:, 2:]
    counts = np.array([count for _, count in encoding_counts], float)

    accuracies = estimate_accuracies(
        votes, counts, np.array([labeler.assumed_accuracy for labeler in labelers])
    )
    features = _log_odds(
        encodings, np.eye(len(KINDS) * (1 + _NUM_SHAPES) + len(labelers))
    )
    weights = fit_logistic(
        features, compute_vote_posteriors(votes, accuracies), counts * votes.any(axis=1)
    )
    return PersonalDataScanner(labelers, accuracies, weights)


def redact_personal_data(docs: DataFrame, scanner: PersonalDataScanner) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder tag, preserving nulls, all rows and other columns."""
    return docs.withColumn("text", when(col("text").isNotNull(), redact_text(scanner)))


def _encode_candidate(candidate: Candidate, labelers: Sequence[Labeler]) -> list[int]:
    """Encode a candidate as its kind index, shape index and labeler votes."""
    punctuation_mask = sum(
        2**bit for bit, mark in enumerate(_MARKS) if mark in candidate.value
    )
    shape = punctuation_mask * _DIGIT_STEPS + min(
        len(extract_digits(candidate.value)) // 4, _DIGIT_STEPS - 1
    )
    return [
        KINDS.index(candidate.kind),
        shape,
        *(labeler.vote(candidate) for labeler in labelers),
    ]


def _log_odds(encodings: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute log-odds as the sum of the kind weight, the per-kind shape weight and the weighted votes.

    Passing an identity matrix as ``weights`` returns the feature vectors of the encodings.
    """
    kind_weights, shape_weights, vote_weights = np.split(
        weights, [len(KINDS), len(KINDS) * (1 + _NUM_SHAPES)]
    )
    kinds = encodings[:, 0]
    shapes = encodings[:, 1]
    votes = encodings[:, 2:]
    return (
        kind_weights[kinds]
        + shape_weights[kinds * _NUM_SHAPES + shapes]
        + votes @ vote_weights
    )
