"""Detect exact and fuzzy matches of benchmark items in training text using seed-and-align search.

Candidate passages are joined to items on word trigrams, then verified with Smith-Waterman alignment. Alignment is
skipped only when an upper bound on a passage's score rules out a match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, xxhash64

from cartlake.llm.batches import sanitize_text
from cartlake.llm.ragged import Ragged
from cartlake.llm.seeds import MAX_BROADCAST_WORDS, find_candidate_passages
from cartlake.llm.tables import workspace
from cartlake.scratch import materialize

MATCH, MISMATCH, GAP = 2, -1, -1

_MATCH_SCHEMA = "doc_id long, text_hash long, item_id long, score int, similarity double, end_word int"


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for accepting an alignment as a match. Lengths are in matching words; an edit costs half a word."""

    share: float = 0.5
    """Fraction of an item that must match, clamped between ``chance_words`` and ``always_words``."""

    always_words: int = 13
    """Match length that is always sufficient, regardless of item length."""

    chance_words: int = 8
    """Minimum match length, unless the entire item matches."""

    shortest_item: int = 5
    """Minimum item length. Shorter items occur by chance and are ignored."""

    stock_words: int = 8
    """Overrides a lower ``chance_words`` when no rare trigram is shared, as with common phrases."""

    def least_scores(
        self, item_lengths: np.ndarray, has_rare_trigram: np.ndarray | bool = True
    ) -> np.ndarray:
        min_words = np.clip(
            self.share * item_lengths, self.chance_words, self.always_words
        )
        min_words = np.minimum(
            item_lengths,
            np.where(
                has_rare_trigram, min_words, np.maximum(min_words, self.stock_words)
            ),
        )
        return np.where(item_lengths >= self.shortest_item, MATCH * min_words, np.inf)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchCriteria = MatchCriteria(),
    max_rare_frequency: float = 1e-6,
    broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Return one row per match of a ``benchmark`` item (``item_id``, ``text``) in a document.

    The output columns are ``doc_id``, ``text_hash`` (distinguishes texts that share an id), ``item_id``, the alignment
    ``score``, ``similarity`` (the score relative to an exact match) and ``end_word`` (the word offset in the document
    where the alignment ends). Matching ignores case and punctuation. Null and empty texts match nothing, null ids are
    preserved, matches from duplicate rows are deduplicated, other columns are ignored, and empty input yields no rows.

    Every shared trigram is a seed, so a match is found no matter how often it occurs. Rarity only matters if ``rule``
    accepts matches shorter than its ``stock_words``. A trigram is rare if its relative corpus frequency is at most
    ``max_rare_frequency``, or if it is barely more frequent than five nearby trigrams in its item. Benchmarks of up to
    ``broadcast_words`` words are broadcast, and larger ones use a shuffle join. Both strategies give the same result.
    """
    texts_df = docs.select(
        col("doc_id").cast("long"),
        _text_hash().alias("text_hash"),
        sanitize_text().alias("text"),
    )
    with workspace(docs.sparkSession) as scratch_dir:
        candidates_df = find_candidate_passages(
            texts_df, benchmark, max_rare_frequency, broadcast_words, scratch_dir
        )
        return materialize(
            candidates_df.mapInArrow(
                partial(_copies, rule=rule), _MATCH_SCHEMA
            ).distinct()
        )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, number of matched items and best match.

    Matches are ranked by highest similarity, then highest score, then lowest ``item_id``. Each row is evaluated on its
    own text, even if its id is null or duplicated. Other edge cases are handled as in ``find_benchmark_matches``.
    """
    doc_matches_df = (
        _find_matches_with_row_key(docs, benchmark, rule)
        .groupBy("copying")
        .agg(
            expr("count(DISTINCT struct(item_id)) AS n_items"),
            expr(
                "min_by(struct(item_id, score, similarity), struct(-similarity, -score, item_id)) AS closest"
            ),
        )
    )
    return (
        docs.select("doc_id", _row_key().alias("copying"))
        .join(doc_matches_df, "copying", "left")
        .selectExpr(
            "doc_id",
            "closest IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "closest.item_id",
            "coalesce(closest.score, 0) AS score",
            "coalesce(closest.similarity, 0D) AS similarity",
        )
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``contamination_report`` flags as contaminated, keeping all columns."""
    contaminated_keys = materialize(
        _find_matches_with_row_key(docs, benchmark, rule).select("copying").distinct()
    )
    return docs.join(
        contaminated_keys, _row_key() == contaminated_keys["copying"], "anti"
    )


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Return the score of the best local alignment of two word sequences and its end offset in ``passage``.

    Each matrix row is vectorized: with a linear gap penalty, gaps along the row reduce to a running maximum.
    """
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros_like(gap_penalties)
    best_scores = np.zeros_like(gap_penalties)
    for word in item:
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
        )
        row = np.maximum.accumulate(np.maximum(row, 0) - gap_penalties) + gap_penalties
        np.maximum(best_scores, row, out=best_scores)
    return int(best_scores.max()), int(best_scores.argmax())


def compute_score_upper_bounds(items: Ragged, passages: Ragged) -> np.ndarray:
    """Return an upper bound on the ``smith_waterman`` score of each item-passage pair. Passages must be non-empty.

    The bound is the passage's maximum subarray score, counting any word that occurs in the item as a match.
    """
    item_rows, passage_rows = (
        np.repeat(np.arange(len(ragged)), ragged.sizes) for ragged in (items, passages)
    )
    in_item = pc.is_in(
        pa.array(passages.values ^ passage_rows), pa.array(items.values ^ item_rows)
    )
    word_scores = np.where(
        in_item.to_numpy(zero_copy_only=False), MATCH, max(MISMATCH, GAP)
    )
    # Offset each row below all earlier prefix sums so that the running minimum resets at row boundaries.
    prefix_sums = np.cumsum(word_scores) - passage_rows * MATCH * len(word_scores)
    return np.maximum.reduceat(
        prefix_sums - np.minimum.accumulate(prefix_sums - word_scores),
        passages.bounds[:-1],
    ).clip(0)


def _text_hash() -> Column:
    return xxhash64(col("text").cast("string"))


def _row_key() -> Column:
    """Build a null-safe join key: a struct of the document id and text hash."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), _text_hash().alias("text_hash")
    )


def _find_matches_with_row_key(
    docs: DataFrame, benchmark: DataFrame, rule: MatchCriteria
) -> DataFrame:
    return find_benchmark_matches(docs, benchmark, rule).withColumn(
        "copying", struct("doc_id", "text_hash")
    )


def _copies(
    batches: Iterator[pa.RecordBatch], rule: MatchCriteria
) -> Iterator[pa.RecordBatch]:
    """Align candidate passages with their items and yield those that meet the score threshold."""
    for batch in batches:
        item_segments = Ragged.from_arrow(batch["part"])
        passages = Ragged.from_arrow(batch["passage"])
        item_lengths = batch["item_words"].to_numpy()
        min_scores = rule.least_scores(
            item_lengths, batch["rare"].to_numpy(zero_copy_only=False)
        )
        scores, end_offsets = np.zeros((2, len(batch)), np.int32)
        for row in np.flatnonzero(
            compute_score_upper_bounds(item_segments, passages) >= min_scores
        ):
            scores[row], end_offsets[row] = smith_waterman(
                item_segments[row], passages[row]
            )
        alignments = {
            **{key: batch[key] for key in ("doc_id", "text_hash", "item_id")},
            "score": scores,
            "similarity": scores / (MATCH * item_lengths),
            "end_word": end_offsets + batch["start"].to_numpy().astype(np.int32),
        }
        yield pa.record_batch(alignments).filter(scores >= min_scores)
