"""Cluster near-duplicate documents using banded locality-sensitive hashing (LSH) on HyperMinHash shingle sketches.

No stage materializes all pairs in an LSH bucket:

1. Documents with identical word shingle sets are deduplicated.
2. Buckets with the same minimum document id are merged into a candidate group (the ``circle`` column). Any two
   documents that share a band also share a candidate group.
3. Each candidate group is split into blocks of bounded size. A task takes a pair of blocks (a ``tile``), prefilters
   the pairs that share a band by their sketches, verifies them on the full sets, and emits only edges that merge two
   components.
4. The first pass compares each block only with the next, which takes linear time and connects large clusters of near
   duplicates. The second pass compares documents outside their candidate group's largest component (flagged
   ``stray``) with all blocks, so that no edge is missed.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    row_number,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh3_64_digest, xxh3_128_hexdigest

from cartlake.llm import hyperminhash
from cartlake.llm.batches import map_groups, map_texts, sanitize_text
from cartlake.llm.ragged import Ragged, concat_ranges, matrix_to_arrow, find_run_starts
from cartlake.llm.tables import workspace
from cartlake.llm.words import ngrams, hash_whitespace_tokens
from cartlake.operators.components import connected_components
from cartlake.operators.joins import lookup
from cartlake.scratch import materialize, materialize_with_metrics

BLOCK_SHINGLES = 200_000

# Fixed per-document overhead when sizing blocks. Bounds the number of pairs in a tile of short texts.
_DOCUMENT_SHINGLES = 1000

# Skip exact verification when a pair's estimate is more than this many standard errors below the threshold.
_PREFILTER_STANDARD_ERRORS = 6

# In a ring of at most this many blocks, all blocks are adjacent, so the first pass covers every pair.
_COMPLETE_RING = 3


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    Texts are tokenized on ASCII whitespace, with A to Z lowercased. A text with fewer words forms a single shingle.
    """

    percent: int = 80
    shingle_words: int = 5

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = hash_whitespace_tokens(texts)
        shingles = ngrams(words, self.shingle_words)
        sets = []
        for row, size in enumerate(words.sizes):
            is_short = 0 < size < self.shingle_words
            hashes = (
                np.frombuffer(xxh3_64_digest(words[row]), np.int64)
                if is_short
                else np.sort(shingles[row])
            )
            sets.append(hashes[find_run_starts(hashes)])
        return Ragged.of_sizes(np.concatenate(sets), [len(hashes) for hashes in sets])

    def summaries(self, batch: pa.RecordBatch) -> list:
        """Return each document's id, shingle count, shingle set digest and LSH band keys."""
        sets = self.shingle_sets(batch["text"])
        bands = hyperminhash.compute_band_keys(
            hyperminhash.compute_sketches(sets),
            hyperminhash.choose_band_width(self.percent / 100),
        )
        digests = [xxh3_128_hexdigest(sets[row]) for row in range(len(sets))]
        return [batch["doc_id"], sets.sizes, digests, matrix_to_arrow(bands)]

    def shingle_rows(self, batch: pa.RecordBatch) -> list:
        """Explode each document into one (document id, shingle) row per distinct shingle."""
        sets = self.shingle_sets(batch["text"])
        return [np.repeat(batch["doc_id"].to_numpy(), sets.sizes), sets.values]

    def spanning_links(self, batch: pa.RecordBatch) -> list:
        """Link each ``node`` to the lowest node reachable within its tile. ``batch`` must contain complete tiles."""
        comparator = _DocumentComparator(self.shingle_sets(batch["text"]), self.percent)
        nodes = batch["node"].to_numpy()
        roots = nodes.copy()
        for start, end in pairwise(
            [*find_run_starts(batch["tile"].to_numpy()), len(nodes)]
        ):
            tile_roots = roots[start:end]
            for row in range(start + 1, end):
                unlinked_rows = start + np.flatnonzero(roots[start:row] != roots[row])
                candidates = comparator.likeliest_first(row, unlinked_rows)
                chunk_size = 1
                while len(candidates):
                    matched_roots = roots[
                        [row, *comparator.confirmed(row, candidates[:chunk_size])]
                    ]
                    if len(matched_roots) > 1:
                        tile_roots[np.isin(tile_roots, matched_roots)] = (
                            matched_roots.min()
                        )
                    candidates = candidates[chunk_size:][
                        roots[candidates[chunk_size:]] != roots[row]
                    ]
                    chunk_size *= 8
        return [nodes[nodes != roots], roots[nodes != roots]]


class _DocumentComparator:
    """Compares a task's documents by sketch and by full shingle set. Documents are identified by row index."""

    def __init__(self, sets: Ragged, percent: int) -> None:
        self.percent, self.sizes = percent, sets.sizes
        self.registers = hyperminhash.compute_sketches(sets)
        self.shares = hyperminhash.leading_zero_probabilities(self.sizes)
        self.bands = hyperminhash.compute_band_keys(
            self.registers, hyperminhash.choose_band_width(percent / 100)
        )
        self.sets = Ragged(pd.factorize(sets.values)[0], sets.bounds)
        self.marked_by = np.full(len(sets.values), -1, np.int32)

    def likeliest_first(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` that share a band with ``row`` and pass the sketch prefilter, best match first."""
        band_matches = candidates[
            (self.bands[candidates] == self.bands[row]).any(axis=1)
        ]
        estimates, bucket_counts = hyperminhash.estimate_jaccard(
            self.registers, self.shares, row, band_matches
        )
        threshold = self.percent / 100
        passes_prefilter = (
            estimates
            >= threshold
            - _PREFILTER_STANDARD_ERRORS
            * np.sqrt(threshold * (1 - threshold) / bucket_counts)
        )
        return band_matches[passes_prefilter][np.argsort(-estimates[passes_prefilter])]

    def confirmed(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` whose exact Jaccard similarity with ``row`` meets the threshold."""
        self.marked_by[self.sets[row]] = row
        sizes = self.sizes[candidates]
        candidate_sets = Ragged.of_sizes(
            self.sets.values[concat_ranges(self.sets.bounds[candidates], sizes)], sizes
        )
        intersection_sizes = candidate_sets.sums(
            self.marked_by[candidate_sets.values] == row
        )
        return candidates[
            100 * intersection_sizes
            >= self.percent * (self.sizes[row] + sizes - intersection_sizes)
        ]


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the connected component's minimum id) and ``kept`` per row.

    A row is kept if its id equals its component id. Rows with no words, null text or a null id match nothing and are
    kept. Rows that share an id form one node with the union of their edges. Other columns are ignored, and empty input
    returns empty output. The false negative rate is about one in a million at exactly the threshold, and far lower
    for more similar pairs.

    ``block_shingles`` bounds the data held by each task and does not affect the result.
    """
    if not 0 < config.percent <= 100 or config.shingle_words < 1:
        raise ValueError(
            f"{config} needs a percentage from 1 to 100 and at least one word"
        )
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    with workspace(docs.sparkSession) as scratch_dir:
        schema = "doc_id long, n_shingles long, digest string, bands array<long>"
        signatures = materialize(
            map_texts(texts, config.summaries, schema), scratch_dir
        )
        distinct_docs, duplicate_edges = _deduplicate_shingle_sets(
            signatures.where("n_shingles > 0 AND doc_id IS NOT NULL"), scratch_dir
        )
        candidate_groups = _build_candidate_groups(distinct_docs, scratch_dir)
        # This is the only shuffle of all texts. Candidate groups grow with the corpus, so use a shuffle hash join.
        candidate_texts = materialize(
            texts.join(candidate_groups.hint("shuffle_hash"), "doc_id", "semi"),
            scratch_dir,
        )
        components = _ComponentBuilder(
            candidate_texts, config, block_shingles, scratch_dir
        ).components(candidate_groups, duplicate_edges)
        clustered_docs = _with_component(
            signatures.select("doc_id", "n_shingles"), components
        )
        return materialize(
            clustered_docs.selectExpr(
                "* EXCEPT (node)", "node AS component_id", "doc_id <=> node AS kept"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicate_groups`` keeps, with all their columns.

    Rows with the same id and text are deduplicated, keeping the one that sorts first by its other columns.
    """
    duplicate_ids = (
        find_near_duplicate_groups(docs, config).where("NOT kept").select("doc_id")
    )
    retained_docs = docs.select(
        col("doc_id").cast("long"), struct("*").alias("row")
    ).join(duplicate_ids, "doc_id", "anti")
    dedup_window = Window.partitionBy("doc_id", xxhash64("row.text")).orderBy(
        to_json(col("row").dropFields("text"))
    )
    return (
        retained_docs.withColumn("repeat", row_number().over(dedup_window))
        .where("repeat = 1")
        .select("row.*")
    )


def _with_component(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Add each document's component id as ``node``, defaulting to its own id."""
    joined = docs.join(components.toDF("doc_id", "node"), "doc_id", "left")
    return joined.withColumn("node", coalesce("node", "doc_id"))


def _deduplicate_shingle_sets(
    signatures: DataFrame, scratch_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the canonical (lowest id) document per shingle set, and an edge to it from each document with that set."""
    first_per_digest = signatures.groupBy("digest").agg(
        expr("min_by(struct(doc_id, n_shingles, bands), doc_id) AS first")
    )
    distinct_docs = materialize(
        first_per_digest.select("digest", "first.*"), scratch_dir
    )
    canonical_ids = distinct_docs.selectExpr("digest", "doc_id AS lower")
    return distinct_docs, lookup(
        signatures, canonical_ids, "digest", spread_by="doc_id"
    ).selectExpr("doc_id AS node", "lower")


def _build_candidate_groups(docs: DataFrame, scratch_dir: str) -> DataFrame:
    """Return one row per candidate group (``circle``) and member. Documents that share no bucket are omitted."""
    doc_bands = docs.selectExpr("doc_id", "n_shingles", "explode(bands) AS band")
    buckets = doc_bands.groupBy("band").agg(
        F.min("doc_id").alias("circle"), count("*").alias("size")
    )
    shared_buckets = materialize(buckets.where("size > 1").drop("size"), scratch_dir)
    return materialize(
        lookup(doc_bands, shared_buckets, "band", spread_by="doc_id", how="inner")
        .drop("band")
        .distinct(),
        scratch_dir,
    )


@dataclass(frozen=True)
class _ComponentBuilder:
    """Builds connected components from candidate groups. ``texts`` holds only documents in a candidate group."""

    texts: DataFrame
    likeness: SimilarityConfig
    block_shingles: int
    folder: str

    def components(
        self, candidate_groups: DataFrame, known_edges: DataFrame
    ) -> DataFrame:
        members, max_blocks = self._in_blocks(
            candidate_groups.selectExpr("*", "doc_id AS node", "true AS stray")
        )
        ring_tiles_sql = "array_distinct(array(block, (block + 1) % blocks))"
        ring_edges = self._links(members, f"IF(blocks = 2, array(0), {ring_tiles_sql})")
        components = connected_components(
            ring_edges.union(known_edges), "node", "lower"
        )
        if max_blocks <= _COMPLETE_RING:
            return components
        large_groups = members.where(f"blocks > {_COMPLETE_RING}").select(
            "circle", "doc_id", "n_shingles"
        )
        missed_edges, metrics = materialize_with_metrics(
            self._links_of_strays(large_groups, components),
            self.folder,
            links="count(*)",
        )
        return (
            connected_components(missed_edges.union(components), "node", "lower")
            if metrics.links
            else components
        )

    def _in_blocks(self, members: DataFrame) -> tuple[DataFrame, int]:
        """Add each member's ``block`` and its group's block count (``blocks``); also return the maximum block count.

        A group's first ``stray_blocks`` blocks hold the members flagged ``stray``; the remaining blocks hold the rest.
        """

        def block_count_sql(condition: str) -> str:
            weight_sql = (
                f"least(n_shingles + {_DOCUMENT_SHINGLES}, {self.block_shingles})"
            )
            return f"int(ceil(sum(IF({condition}, {weight_sql}, 0)) / {self.block_shingles}))"

        block_counts = members.groupBy("circle").agg(
            expr(f"{block_count_sql('stray')} AS stray_blocks"),
            expr(
                f"{block_count_sql('stray')} + {block_count_sql('NOT stray')} AS blocks"
            ),
        )
        block_counts, metrics = materialize_with_metrics(
            block_counts.where("stray_blocks > 0"), self.folder, most="max(blocks)"
        )
        hash_sql = "hash(circle, doc_id)"
        block_sql = f"IF(stray, pmod({hash_sql}, stray_blocks), stray_blocks + pmod({hash_sql}, blocks - stray_blocks))"
        block_assignments = lookup(
            members, block_counts, "circle", spread_by="doc_id", how="inner"
        ).withColumn("block", expr(block_sql))
        return block_assignments, metrics.most or 0

    def _links(self, members: DataFrame, tiles_sql: str) -> DataFrame:
        """Replicate each member's text to its group's tiles in the array ``tiles_sql`` and find edges per tile."""
        tile_assignments = members.selectExpr(
            "doc_id",
            "node",
            f"transform({tiles_sql}, tile -> xxhash64(circle, tile)) AS tiles",
        )
        tile_texts = tile_assignments.join(self.texts, "doc_id").selectExpr(
            "explode(tiles) AS tile", "node", "text"
        )
        return map_groups(
            tile_texts, "tile", self.likeness.spanning_links, "node long, lower long"
        ).distinct()

    def _links_of_strays(
        self, large_groups: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Find edges between components that the adjacent-block pass missed in large candidate groups."""
        members = materialize(
            _with_component(self._without_loners(large_groups), components), self.folder
        )
        component_sizes = members.groupBy("circle", "node").count()
        largest_components = materialize(
            component_sizes.groupBy("circle").agg(
                expr("max_by(node, count) AS largest")
            ),
            self.folder,
        )
        flagged_members = lookup(
            members, largest_components, "circle", spread_by="doc_id"
        ).withColumn("stray", expr("node != largest"))
        block_assignments, _ = self._in_blocks(
            materialize(flagged_members, self.folder)
        )
        paired_blocks_sql = "sequence(0, IF(stray, blocks, stray_blocks) - 1)"
        return self._links(
            block_assignments,
            f"transform({paired_blocks_sql}, other -> sort_array(array(block, other)))",
        )

    def _without_loners(self, members: DataFrame) -> DataFrame:
        """Prune documents with too many unshared shingles to match even the smallest member of their group.

        Pages that share only boilerplate fill large buckets without being similar. This removes them in linear time.
        """
        members = materialize(members, self.folder)
        texts = self.texts.join(members, "doc_id", "semi")
        shingles = map_texts(
            texts, self.likeness.shingle_rows, "doc_id long, shingle long"
        )
        doc_frequencies = shingles.groupBy("shingle").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("owners")
        )
        duplicate_ids = texts.groupBy("doc_id").count().where("count > 1")
        unshared_counts = (
            doc_frequencies.where("owners = 1")
            .groupBy("doc_id")
            .agg(count("*").alias("private"))
        )
        unshared_counts = unshared_counts.join(duplicate_ids, "doc_id", "anti")
        min_sizes = materialize(
            members.groupBy("circle").agg(F.min("n_shingles").alias("smallest")),
            self.folder,
        )
        member_stats = lookup(members, min_sizes, "circle", spread_by="doc_id").join(
            unshared_counts, "doc_id", "left"
        )
        max_intersection = "(n_shingles - private)"
        min_union = "greatest(n_shingles, smallest + private)"
        cannot_match = (
            f"100 * {max_intersection} < {self.likeness.percent} * {min_union}"
        )
        return member_stats.where(f"({cannot_match}) IS NOT TRUE").select(
            members.columns
        )
