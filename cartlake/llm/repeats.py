"""Exact substring deduplication across a corpus, using a sparse suffix array built per bucket.

A *window* is a substring of the minimum match length. Its *anchor* is its minimizer position (the one with the lowest
hash), and its *core* is the fixed-length substring starting there. Both depend only on the window's bytes, so equal
windows have equal cores, and only suffixes that start at anchors need sorting: about one in 150. A *piece* is the
text spanned by all windows that share an anchor.

1. Shuffle pieces as hashes and deduplicate them, keeping an occurrence count for each distinct piece.
2. Join distinct pieces whose core occurs at least twice back to their text, and bucket them by core.
3. Run a deep-shallow suffix sort on each bucket, forwards and backwards from the core. A window is repeated if the
   pieces that match in both directions, over its full length, have a combined occurrence count of at least two.
4. Split any bucket too large for one task by reprocessing its pieces recursively with a longer core.
   Once the core spans the whole window, each bucket contains a single distinct piece.
5. Join the result for each distinct piece back to all of its occurrences.

Repeated word passages are found with the same algorithm, after replacing each word with a fixed-width hash.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    first,
    length,
    lit,
    sort_array,
    struct,
)
from xxhash import xxh3_64_intdigest

from cartlake.llm.batches import map_groups, map_texts
from cartlake.llm.ragged import find_run_starts
from cartlake.llm.suffix_sort import common_prefix_length, deep_shallow_argsort
from cartlake.llm.tables import workspace
from cartlake.llm.words import (
    GOLDEN_RATIO_64,
    pack_bytes,
    hash_whitespace_tokens,
    to_padded_bytes,
)
from cartlake.operators.joins import lookup
from cartlake.scratch import materialize, materialize_with_metrics

MIN_BYTES = 400
PIECES_PER_BUCKET = 1000

_WINDOWS_PER_BLOCK = 2**15

# Word hash width. Close to the average word length, so hashed text is about the same size as the original.
_WORD_HASH_BYTES = 5

# Each recursion level divides the number of window bytes outside the core by this factor.
_NARROWING = 20

# Non-null key that distinguishes different texts even when their ids are null or duplicated.
_ROW_KEY = ["id_hash", "text_hash"]
_BLOCK_KEY = [*_ROW_KEY, "offset"]
_RANGE_SCHEMA = "id_hash long, text_hash long, offset long, start int, end int"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_pieces: int = PIECES_PER_BUCKET,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs elsewhere in the corpus.

    All occurrences are removed, including the first; they may overlap or be in the same document. Returns one row per
    input row, with ``doc_id``, ``n_bytes``, ``removed`` (maximal byte ranges, end exclusive) and ``kept`` (the remaining
    UTF-8 bytes; a removal may split a character). Null text is treated as empty. Rows are compared by text only,
    regardless of null or duplicate ids, so duplicate rows count as repeats. Other columns are ignored, and empty input
    produces empty output.

    ``bucket_pieces`` limits the number of suffixes that one task sorts together. It does not affect the result.

    A duplicate passage with many short words or different line breaks may contain no repeat of length ``min_bytes``.
    Set ``passage_words`` to report these in a ``passages`` column: the maximal ranges of input words, end exclusive,
    covered by word n-grams of that length that also occur elsewhere. This does not affect what is removed. Words are
    split on ASCII whitespace, ASCII-lowercased and compared by 40-bit hash.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    if passage_words is not None and passage_words < 1:
        raise ValueError("passage_words must be at least 1")
    texts = docs.selectExpr(
        "doc_id", "binary(coalesce(string(text), '')) AS text"
    ).selectExpr("*", "xxhash64(doc_id) AS id_hash", "xxhash64(text) AS text_hash")
    runs_by_column = {
        "removed": _find_repeated_runs(texts, min_bytes, 1, bucket_pieces)
    }
    if passage_words is not None:
        decoded_texts = texts.selectExpr(*_ROW_KEY, "string(text) AS text")
        hashed_texts = map_texts(
            decoded_texts,
            _encode_word_hashes,
            "id_hash long, text_hash long, text binary",
        )
        runs_by_column["passages"] = _find_repeated_runs(
            hashed_texts, passage_words, _WORD_HASH_BYTES, bucket_pieces
        )
    for name, runs in runs_by_column.items():
        texts = (
            texts.join(runs, _ROW_KEY, "left")
            .withColumn(name, expr("coalesce(runs, array())"))
            .drop("runs")
        )
    retained_segments_sql = """zip_with(
        array_prepend(removed.end, 0), array_append(removed.start, length(text)),
        (start, end) -> string(substring(text, start + 1, end - start))
    )"""
    return texts.selectExpr(
        "doc_id",
        "bigint(length(text)) AS n_bytes",
        "removed",
        f"binary(array_join({retained_segments_sql}, '')) AS kept",
        *(["passages"] if "passages" in runs_by_column else []),
    )


def _find_repeated_runs(
    texts: DataFrame, min_symbols: int, symbol_bytes: int, bucket_pieces: int
) -> DataFrame:
    """Find each row's maximal ``runs`` covered by repeats of ``min_symbols`` symbols, each ``symbol_bytes`` wide."""
    window = min_symbols * symbol_bytes
    blocks = (
        texts.where(length("text") >= window)
        .selectExpr(
            "*",
            f"explode(sequence(0L, length(text) - {window}, {_WINDOWS_PER_BLOCK})) AS offset",
        )
        .selectExpr(
            *_BLOCK_KEY,
            f"substring(text, int(offset) + 1, {_WINDOWS_PER_BLOCK + window - 1}) AS text",
        )
        .selectExpr("*", "1L AS copies")
    )
    with workspace(texts.sparkSession) as scratch_dir:
        ranges = _find_repeated_ranges(
            blocks, window, max(1, window // 4), bucket_pieces, scratch_dir
        )
        return materialize(_merge_ranges(ranges, symbol_bytes))


def _find_repeated_ranges(
    blocks: DataFrame, window: int, core: int, bucket_pieces: int, scratch_dir: str
) -> DataFrame:
    """Return possibly overlapping ranges of ``blocks`` whose union covers exactly the repeated windows."""
    schema = f"{_RANGE_SCHEMA}, anchor int, core long, digest long, copies long"
    pieces = materialize(
        map_texts(
            blocks, partial(_split_into_pieces, window=window, core=core), schema
        ),
        scratch_dir,
    )
    members, max_bucket_size = _get_bucket_members(pieces, blocks, scratch_dir)

    is_oversized = (col("bucket_size") > bucket_pieces) & lit(core < window)
    find_bucket_repeats = partial(_find_repeated_windows, window=window, core=core)
    ranges = map_groups(
        members.where(~is_oversized), "core", find_bucket_repeats, _RANGE_SCHEMA
    )
    if max_bucket_size > bucket_pieces and core < window:
        oversized_buckets = members.where(is_oversized).select(blocks.columns)
        longer_core = window - (window - core) // _NARROWING
        ranges = ranges.union(
            _find_repeated_ranges(
                oversized_buckets, window, longer_core, bucket_pieces, scratch_dir
            )
        )

    # Every window in a piece contains its core, so the repeated windows form one contiguous range.
    piece_ranges = ranges.groupBy(
        col("id_hash").alias("own_core"), col("text_hash").alias("digest")
    ).agg(
        expr("int(min(offset + start)) AS first"),
        expr("int(max(offset + end)) AS last"),
    )
    repeated_pieces = lookup(
        pieces,
        materialize(piece_ranges, scratch_dir),
        "digest",
        spread_by="id_hash",
        how="inner",
    )
    return repeated_pieces.where("core = own_core").selectExpr(
        *_BLOCK_KEY, "start + first AS start", "start + last AS end"
    )


def _get_bucket_members(
    pieces: DataFrame, blocks: DataFrame, scratch_dir: str
) -> tuple[DataFrame, int]:
    """Return distinct pieces with a repeated core, as blocks keyed by core and digest, and the maximum bucket size."""
    representative_cols = [
        first(name).alias(name) for name in [*_BLOCK_KEY, "start", "end", "anchor"]
    ]
    distinct_pieces = materialize(
        pieces.groupBy("core", "digest").agg(
            F.sum("copies").alias("copies"), *representative_cols
        ),
        scratch_dir,
    )
    bucket_sizes = distinct_pieces.groupBy("core").agg(
        count("*").alias("bucket_size"), F.sum("copies").alias("suffixes")
    )
    buckets, metrics = materialize_with_metrics(
        bucket_sizes.where("suffixes > 1"), scratch_dir, largest="max(bucket_size)"
    )
    candidates = lookup(
        distinct_pieces, buckets, "core", spread_by="digest", how="inner"
    )
    members = candidates.join(blocks.drop("copies"), _BLOCK_KEY).selectExpr(
        "core AS id_hash",
        "digest AS text_hash",
        "0L AS offset",
        "substring(text, start + 1, end - start) AS text",
        "anchor - start AS anchor",
        "core",
        "copies",
        "bucket_size",
    )
    return materialize(members, scratch_dir), metrics.largest or 0


def _merge_ranges(ranges: DataFrame, symbol_bytes: int) -> DataFrame:
    """Convert byte ranges to symbol offsets and merge them into maximal runs per row."""
    # Trim partially matched symbols first; otherwise two ranges that extend into the same symbol could be merged.
    symbol_ranges = ranges.selectExpr(
        *_ROW_KEY,
        f"int((offset + start + {symbol_bytes - 1}) div {symbol_bytes}) AS start",
        f"int((offset + end) div {symbol_bytes}) AS end",
    ).distinct()
    window_spec = Window.partitionBy(*_ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_ids = symbol_ranges.withColumn(
        "opens", col("start") > prev_max_end
    ).withColumn("run", count_if("opens").over(window_spec))
    runs = with_run_ids.groupBy(*_ROW_KEY, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return runs.groupBy(*_ROW_KEY).agg(
        sort_array(collect_list(struct("start", "end"))).alias("runs")
    )


def _encode_word_hashes(texts: pa.RecordBatch) -> list:
    """Replace each row's text with its concatenated word hashes."""
    word_hashes = hash_whitespace_tokens(texts["text"])
    data = (
        word_hashes.values.view(np.uint8).reshape(-1, 8)[:, :_WORD_HASH_BYTES].tobytes()
    )
    hashed_texts = [
        data[start:end]
        for start, end in pairwise((word_hashes.bounds * _WORD_HASH_BYTES).tolist())
    ]
    return [*texts.select(_ROW_KEY).columns, hashed_texts]


def _find_minimizers(data: np.ndarray, n_candidates: int, core: int) -> np.ndarray:
    """Return the leftmost position of the minimum hash in each sliding window of ``n_candidates`` positions."""
    minimizers = pack_bytes(data, core) * GOLDEN_RATIO_64 >> 32 << 32 | np.arange(
        len(data), dtype=np.uint64
    )
    covered = 1
    while covered < n_candidates:
        step = min(covered, n_candidates - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step
    return minimizers.astype(np.uint32)


def _split_into_pieces(blocks: pa.RecordBatch, window: int, core: int) -> list:
    """Split blocks at least one window long into pieces, each with its offsets, core hash and text hash."""
    text = to_padded_bytes(blocks["text"])
    window_anchors = _find_minimizers(text.values, window - core + 1, core)
    split_points = np.unique(
        np.concatenate(
            [find_run_starts(window_anchors), text.bounds, text.bounds[1:] - window + 1]
        )
    )
    starts, ends = split_points[:-1], split_points[1:] + window - 1
    within_block = ends <= text.bounds[text.rows_at(starts) + 1]
    starts, ends = starts[within_block], ends[within_block]
    anchors = window_anchors[starts].astype(np.int64)
    data = text.values.tobytes()

    def hash_ranges(
        range_starts: np.ndarray, range_ends: np.ndarray, seed: int
    ) -> np.ndarray:
        hashes = [
            xxh3_64_intdigest(data[start:end], seed)
            for start, end in zip(range_starts.tolist(), range_ends.tolist())
        ]
        return np.array(hashes, np.uint64).view(np.int64)

    core_hashes = hash_ranges(anchors, anchors + core, 0)
    digests = hash_ranges(starts, ends, 1)

    # Periodic text repeats the same piece every few bytes. Keeping two copies per window length preserves coverage.
    same_as_previous = (digests[1:] == digests[:-1]) & (
        starts[1:] // window == starts[:-1] // window
    )
    keep_mask = np.ones(len(starts), bool)
    keep_mask[1:-1] = ~(same_as_previous[:-1] & same_as_previous[1:])
    rows = text.rows_at(starts[keep_mask])
    relative_offsets = [
        positions[keep_mask] - text.bounds[rows]
        for positions in (starts, ends, anchors)
    ]
    *block_key_cols, copies = blocks.select([*_BLOCK_KEY, "copies"]).take(rows).columns
    return [
        *block_key_cols,
        *relative_offsets,
        core_hashes[keep_mask],
        digests[keep_mask],
        copies,
    ]


def _compute_prefix_classes(
    suffixes: list[bytes], prefix_lengths: np.ndarray
) -> np.ndarray:
    """Assign equivalence class ids per prefix length: suffixes share an id iff they share a prefix of that length."""
    order = deep_shallow_argsort(suffixes)
    lcp = np.array(
        [
            0,
            *(
                common_prefix_length(suffixes[prev], suffixes[curr])
                for prev, curr in pairwise(order)
            ),
        ]
    )
    return np.cumsum(lcp < prefix_lengths[:, None], axis=1, dtype=np.int64).take(
        np.argsort(order), axis=1
    )


def _find_repeated_windows(pieces: pa.RecordBatch, window: int, core: int) -> list:
    """Return the range of each piece covered by repeated windows. The batch must contain complete buckets."""
    texts = pieces["text"].to_pylist()
    anchors = pieces["anchor"].to_numpy()
    anchor_offsets = np.arange(window - core + 1)
    forward_classes = _compute_prefix_classes(
        [text[anchor:] for text, anchor in zip(texts, anchors)], window - anchor_offsets
    )
    backward_classes = _compute_prefix_classes(
        [text[: anchor + core][::-1] for text, anchor in zip(texts, anchors)],
        core + anchor_offsets,
    )

    # Row ``i`` represents the windows that start ``i`` bytes before their anchor.
    bits = len(texts).bit_length()
    sorted_keys = np.sort(
        (forward_classes << bits | backward_classes) << bits | np.arange(len(texts)),
        axis=1,
    )
    equals_next = sorted_keys[:, :-1] >> bits == sorted_keys[:, 1:] >> bits
    has_duplicate = np.pad(equals_next, [(0, 0), (1, 0)]) | np.pad(
        equals_next, [(0, 0), (0, 1)]
    )
    is_repeated = np.empty_like(has_duplicate)
    np.put_along_axis(is_repeated, sorted_keys & (2**bits - 1), has_duplicate, axis=1)
    window_starts = anchors - anchor_offsets[:, None]
    is_in_piece = (window_starts >= 0) & (
        window_starts + window <= [len(text) for text in texts]
    )
    is_repeated |= is_in_piece & (pieces["copies"].to_numpy() > 1)

    match_indices = np.flatnonzero(is_repeated.any(axis=0))
    max_offsets = anchor_offsets[-1] - is_repeated[::-1, match_indices].argmax(axis=0)
    min_offsets = is_repeated[:, match_indices].argmax(axis=0)
    starts = anchors[match_indices] - max_offsets
    ends = anchors[match_indices] - min_offsets + window
    return [*pieces.select(_BLOCK_KEY).take(match_indices).columns, starts, ends]
