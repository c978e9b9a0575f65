"""Join corpus passages to the benchmark items with which they share word trigrams.

The first scan counts how often each benchmark trigram occurs in the corpus. Every trigram that occurs becomes a *seed*,
and rare seeds are flagged. The second scan joins the documents to the seeds. Nearby hits for the same item and document
form a *run*, which defines a passage of the document and a part of the item. A document's runs therefore do not depend
on how often other documents repeat its words.

A benchmark under the size threshold is broadcast as the build side of a hash join, so no text is shuffled. A larger
benchmark uses a shuffle join, prefiltered with a Bloom filter. Both strategies return the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    lag,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from cartlake.llm.batches import map_texts, iter_slices, sanitize_text
from cartlake.llm.ragged import Ragged, concat_ranges, find_run_starts
from cartlake.llm.sieve import BloomFilter
from cartlake.llm.words import hash_alphanumeric_tokens, ngrams
from cartlake.operators.joins import lookup
from cartlake.scratch import materialize, materialize_with_metrics

SEED_WORDS = 3
MAX_BROADCAST_WORDS = 2**20

# Of any six trigrams within 32 words in an item, the least frequent is flagged as rare, since that many matches
# together are unlikely to be a common phrase.
_INTACT_TRIGRAMS, _NEARBY_WORDS = 6, 32

# A trigram with at most this many occurrences is rare regardless of corpus size.
_RARE_COUNT = 10

# Maximum gap in words between hits in a run. Also the padding around the outermost seeds in an item's part.
_MAX_HIT_GAP = 64

# A phrase shared by many items produces a hit per item, so each slice of texts is processed in chunks.
_HITS_AT_ONCE, _WORDS_AT_ONCE = 2**18, 2**19

_PASSAGE_SCHEMA = """
    doc_id long, text_hash long, item_id long, item_words long, rare boolean,
    start long, part array<long>, passage array<long>
"""


def find_candidate_passages(
    texts: DataFrame,
    benchmark: DataFrame,
    rare_fraction: float,
    max_broadcast_words: int,
    scratch_dir: str,
) -> DataFrame:
    """Return one row per run in ``texts`` (``doc_id``, ``text_hash``, ``text``).

    Each row has the two keys, ``item_id``, the item's length as ``item_words``, the word hashes of its ``part`` and
    of the ``passage``, the passage's word offset as ``start``, and whether any seed is ``rare``.
    The result reads from intermediate tables in ``scratch_dir``.
    """
    item_texts = benchmark.select(
        col("item_id").cast("long"), sanitize_text().alias("text")
    )
    hashed = map_texts(
        item_texts, _hash_items, "item_id long, words array<long>, trigrams array<long>"
    )
    numbered = hashed.where("size(trigrams) > 0").withColumn(
        "item", monotonically_increasing_id()
    )
    items, metrics = materialize_with_metrics(
        numbered, scratch_dir, words="coalesce(sum(size(words)), 0)"
    )
    seeds = _select_seeds(texts, items, metrics.words, rare_fraction, scratch_dir)
    if metrics.words <= max_broadcast_words:
        schema = to_arrow_schema(DataType.fromDDL(_PASSAGE_SCHEMA))
        return texts.mapInArrow(
            partial(_SeedTable.of(items, seeds).passages, schema=schema),
            _PASSAGE_SCHEMA,
        )
    runs = materialize(
        _find_runs_with_shuffle(
            texts, seeds, BloomFilter.of(seeds, "trigram", metrics.words), scratch_dir
        ),
        scratch_dir,
    )
    return _extract_passages_with_shuffle(texts, items, runs)


def _hash_items(items: pa.RecordBatch) -> list:
    words = hash_alphanumeric_tokens(items["text"])
    return [items["item_id"], words.to_arrow(), ngrams(words, SEED_WORDS).to_arrow()]


def _count_trigrams(docs: pa.RecordBatch, sieve: BloomFilter) -> list:
    """Count each trigram in a slice that passes the Bloom filter. All others are counted under a null trigram."""
    trigrams = ngrams(hash_alphanumeric_tokens(docs["text"]), SEED_WORDS).values
    candidates, counts = np.unique(
        trigrams[sieve.passing(trigrams)], return_counts=True
    )
    rejected_count = len(trigrams) - counts.sum()
    return [
        pa.concat_arrays([pa.array(candidates), pa.nulls(1, pa.int64())]),
        np.append(counts, rejected_count),
    ]


def _select_seeds(
    texts: DataFrame,
    items: DataFrame,
    num_words: int,
    rare_fraction: float,
    scratch_dir: str,
) -> DataFrame:
    """Return one seed per ``trigram`` and ``item``, with its ``first`` and ``last`` position and a ``rare`` flag."""
    item_trigrams = items.selectExpr(
        "item", "posexplode(trigrams) AS (position, trigram)"
    )
    count_batch = partial(
        _count_trigrams, sieve=BloomFilter.of(item_trigrams, "trigram", num_words)
    )
    partial_counts = map_texts(
        texts.select("text"), count_batch, "trigram long, count long"
    )
    counts, metrics = materialize_with_metrics(
        partial_counts.groupBy("trigram").agg(F.sum("count").alias("count")),
        scratch_dir,
        trigrams="coalesce(sum(count), 0)",
    )
    with_counts = lookup(item_trigrams, counts, "trigram", spread_by="item").fillna(
        {"count": 0}
    )
    nearby_window = (
        Window.partitionBy("item")
        .orderBy("position")
        .rowsBetween(-_NEARBY_WORDS, _NEARBY_WORDS)
    )
    peer_count_sql = f"size(filter(nearby, other -> other >= count - {int(_RARE_COUNT + rare_fraction * metrics.trigrams)}))"
    seeds = (
        with_counts.withColumn("nearby", collect_list("count").over(nearby_window))
        .where("count > 0")
        .withColumn(
            "rare", expr(f"{peer_count_sql} >= least(size(nearby), {_INTACT_TRIGRAMS})")
        )
        .groupBy("trigram", "item")
        .agg(
            F.min("position").alias("first"),
            F.max("position").alias("last"),
            F.max("rare").alias("rare"),
        )
    )
    return materialize(seeds, scratch_dir)


@dataclass(frozen=True)
class _SeedTable:
    """A small benchmark's items, with an inverted index from seed to (item, first position, last position, rare)."""

    item_ids: pa.Array
    items: Ragged
    trigrams: pd.Index
    places: Ragged

    @classmethod
    def of(cls, items: DataFrame, seeds: DataFrame) -> _SeedTable:
        item_keys, item_ids, words = items.select("item", "item_id", "words").toArrow()
        trigrams, seed_item_keys, *seed_fields = (
            column.to_numpy() for column in seeds.toArrow().sort_by("trigram")
        )
        postings = np.column_stack(
            [pd.Index(item_keys.to_numpy()).get_indexer(seed_item_keys), *seed_fields]
        )
        starts = find_run_starts(trigrams)
        return cls(
            item_ids.combine_chunks(),
            Ragged.from_arrow(words.combine_chunks()),
            pd.Index(trigrams[starts]),
            Ragged(postings, np.append(starts, len(postings))),
        )

    def passages(
        self, batches: Iterator[pa.RecordBatch], schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        for docs in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            words = hash_alphanumeric_tokens(docs["text"])
            for runs in map(
                _group_hits_into_runs, self._hits(ngrams(words, SEED_WORDS))
            ):
                _, _, doc_first, doc_last, item_first, item_last, _ = runs.T
                max_words = (
                    doc_last
                    - doc_first
                    + item_last
                    - item_first
                    + 2 * SEED_WORDS
                    + 6 * _MAX_HIT_GAP
                )
                for chunk in np.split(
                    runs, find_run_starts(np.cumsum(max_words) // _WORDS_AT_ONCE)[1:]
                ):
                    yield pa.record_batch(
                        self._excerpts(docs, words, chunk), schema=schema
                    )

    def _excerpts(self, docs: pa.RecordBatch, words: Ragged, runs: np.ndarray) -> list:
        rows, items, doc_first, doc_last, item_first, item_last, rare = runs.T
        parts = self.items.excerpts(
            items,
            np.maximum(item_first - _MAX_HIT_GAP, 0),
            item_last + SEED_WORDS + _MAX_HIT_GAP,
        )
        margins = 2 * np.minimum(parts.sizes, _MAX_HIT_GAP)
        starts = np.maximum(doc_first - margins, 0)
        passages = words.excerpts(rows, starts, doc_last + SEED_WORDS + margins)
        keys = docs.select(["doc_id", "text_hash"]).take(rows).columns
        item_ids = self.item_ids.take(items)
        item_words = self.items.sizes[items]
        return [
            *keys,
            item_ids,
            item_words,
            rare > 0,
            starts,
            parts.to_arrow(),
            passages.to_arrow(),
        ]

    def _hits(self, trigrams: Ragged) -> Iterator[np.ndarray]:
        """Yield (document, item, position, first, last, rare) rows in chunks that never split a document."""
        seed_indices = self.trigrams.get_indexer(trigrams.values)
        hit_indices = np.flatnonzero(seed_indices >= 0)
        posting_starts = self.places.bounds[seed_indices[hit_indices]]
        counts = self.places.bounds[seed_indices[hit_indices] + 1] - posting_starts
        rows = trigrams.rows_at(hit_indices)
        hit_locations = np.column_stack([rows, hit_indices - trigrams.bounds[rows]])
        hits_before_doc = (np.cumsum(counts) - counts)[np.searchsorted(rows, rows)]
        for start, end in pairwise(
            [*find_run_starts(hits_before_doc // _HITS_AT_ONCE), len(hit_indices)]
        ):
            postings = self.places.values[
                concat_ranges(posting_starts[start:end], counts[start:end])
            ]
            doc_indices, positions = np.repeat(
                hit_locations[start:end], counts[start:end], axis=0
            ).T
            yield np.column_stack(
                [doc_indices, postings[:, 0], positions, postings[:, 1:]]
            )


def _group_hits_into_runs(hits: np.ndarray) -> np.ndarray:
    """Return each run's document and item, its first and last hit position in each, and whether any hit is rare."""
    hits = hits[np.lexsort([hits[:, 2], hits[:, 1], hits[:, 0]])]
    deltas = np.diff(hits[:, :3], axis=0, prepend=-1)
    run_starts = np.flatnonzero(
        deltas[:, :2].any(axis=1) | (deltas[:, 2] > _MAX_HIT_GAP)
    )
    rows, items, doc_first, item_first, _, _ = np.minimum.reduceat(hits, run_starts).T
    _, _, doc_last, _, item_last, rare = np.maximum.reduceat(hits, run_starts).T
    return np.column_stack(
        [rows, items, doc_first, doc_last, item_first, item_last, rare]
    )


def _with_join_key(texts: DataFrame) -> DataFrame:
    """Add a non-null join key that avoids skew from both duplicate texts and duplicate ids."""
    return texts.withColumn("row", xxhash64("doc_id", "text_hash"))


def _find_runs_with_shuffle(
    texts: DataFrame, seeds: DataFrame, sieve: BloomFilter, scratch_dir: str
) -> DataFrame:
    def find_candidate_hits(docs: pa.RecordBatch) -> list:
        trigrams = ngrams(hash_alphanumeric_tokens(docs["text"]), SEED_WORDS)
        indices = sieve.passing(trigrams.values)
        rows = trigrams.rows_at(indices)
        return [
            docs["row"].take(rows),
            indices - trigrams.bounds[rows],
            trigrams.values[indices],
        ]

    candidates = map_texts(
        _with_join_key(texts),
        find_candidate_hits,
        "row long, position long, trigram long",
    )
    hits = lookup(
        materialize(candidates.distinct(), scratch_dir),
        seeds,
        "trigram",
        spread_by="row",
        how="inner",
    )
    position_window = Window.partitionBy("row", "item").orderBy("position")
    return (
        hits.withColumn(
            "opens",
            col("position") - lag("position").over(position_window) > _MAX_HIT_GAP,
        )
        .withColumn("run", count_if("opens").over(position_window))
        .groupBy("row", "item", "run")
        .agg(
            F.min("position").alias("opening"),
            F.max("position").alias("closing"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max("rare").alias("rare"),
        )
    )


def _extract_passages_with_shuffle(
    texts: DataFrame, items: DataFrame, runs: DataFrame
) -> DataFrame:
    def tokenize_docs(docs: pa.RecordBatch) -> list:
        return [
            docs["row"],
            docs["doc_id"],
            docs["text_hash"],
            hash_alphanumeric_tokens(docs["text"]).to_arrow(),
        ]

    def slice_sql(start: str, end: str) -> str:
        return f"slice(words, int({start} + 1), int({end} - {start}))"

    part_sql = slice_sql(
        f"greatest(first - {_MAX_HIT_GAP}, 0)", f"last + {SEED_WORDS + _MAX_HIT_GAP}"
    )
    margin_sql = f"2 * least(size(part), {_MAX_HIT_GAP})"
    parts = (
        lookup(runs, items.drop("trigrams"), "item", spread_by="row", how="inner")
        .withColumn("part", expr(part_sql))
        .selectExpr(
            "row",
            "item_id",
            "bigint(size(words)) AS item_words",
            "rare",
            "part",
            f"greatest(opening - {margin_sql}, 0) AS start",
            f"closing + {SEED_WORDS} + {margin_sql} AS end",
        )
    )
    matched_docs = _with_join_key(texts).join(
        runs.select("row").distinct(), "row", "semi"
    )
    words = map_texts(
        matched_docs,
        tokenize_docs,
        "row long, doc_id long, text_hash long, words array<long>",
    )
    return words.join(parts, "row").selectExpr(
        "doc_id",
        "text_hash",
        "item_id",
        "item_words",
        "rare",
        "start",
        "part",
        f"{slice_sql('start', 'end')} AS passage",
    )
