"""Language identification using a character n-gram classifier trained on labelled documents."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cartlake.llm.batches import apply_text_udf
from cartlake.llm.classifier import TextClassifier, TrainingConfig, fit_classifier
from cartlake.llm.ragged import Ragged
from cartlake.llm.words import to_padded_bytes

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3

# The prediction must be more likely than not. A higher threshold also drops valid documents that quote another language.
MIN_CONFIDENCE = 0.5

# Lookup table for letters and combining marks. Unicode has no letters beyond its first four planes.
_IS_LETTER = np.array(
    [unicodedata.category(chr(code))[0] in "LM" for code in range(0x40000)]
)

# 2**32 divided by the golden ratio, made odd.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def character_ngrams(texts: pa.Array) -> list[Ragged]:
    """Return hashed n-grams of each length up to ``MAX_NGRAM_LENGTH``, lowercased and with non-letters replaced by spaces."""
    lowercased = pc.utf8_lower(texts)
    padding = b" " * (MAX_NGRAM_LENGTH - 1)
    padded_bytes = (
        to_padded_bytes(lowercased, padding, padding).values.tobytes() + padding
    )
    code_points = np.frombuffer(padded_bytes.decode().encode("utf-32-le"), np.uint32)
    code_points = np.where(
        _IS_LETTER.take(code_points, mode="clip"), code_points, ord(" ")
    )
    sizes = pc.utf8_length(lowercased).to_numpy() + 2 * len(padding)
    hashes = np.zeros(len(code_points) - len(padding), np.uint32)
    ngrams_by_length = []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            hashes + code_points[offset : offset + len(hashes)]
        ) * _HASH_MULTIPLIER
        ngrams_by_length.append(Ragged.of_sizes(hashes, sizes))
    return ngrams_by_length


def fit_language_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> TextClassifier:
    """Fit a classifier that predicts ``lang`` from ``text``, ignoring rows with a null language or no letters."""
    return fit_classifier(
        labelled_df.where(_has_letter()), "lang", character_ngrams, config
    )


def detect_language(model: TextClassifier, text: Column | str = "text") -> Column:
    """Return a struct with the full text's most likely language (``lang_pred``) and its probability (``score``).

    The result is ``und`` with a score of 0 if the text is null or has no letters, or if the model had no training data.
    Ties go to the language that sorts first. Predictions depend only on the text, so identical texts get the same result.
    """

    def predict(texts: pa.Array) -> list[tuple[str, float]]:
        has_letter_flags = pc.match_substring_regex(texts, r"\pL").to_pylist()
        return [
            (
                (model.labels[probs.argmax()], probs.max())
                if has_letter and model.labels
                else (UNDETERMINED, 0.0)
            )
            for has_letter, probs in zip(has_letter_flags, model.posteriors(texts))
        ]

    return apply_text_udf(predict, text, "struct<lang_pred: string, score: double>")


def filter_by_language_confidence(
    docs: DataFrame, model: TextClassifier, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return the unmodified rows of ``docs`` whose ``detect_language`` score exceeds ``min_confidence``.

    A model with no training data cannot score texts, so in that case only rows with no letters are dropped.
    """
    return docs.where(
        detect_language(model)["score"] > min_confidence
        if model.labels
        else _has_letter()
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")
