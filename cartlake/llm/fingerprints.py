"""Text fingerprints based on content-defined chunking, using a gear hash with normalized chunking (Xia et al., 2016).

A chunk boundary depends only on the bytes just before it, so an insertion or deletion changes only the surrounding
chunks. A fingerprint is the sorted set of a text's chunks, each packed into one integer: a 56-bit digest and an
8-bit length. Fingerprints and containment are both computed row by row, without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    array_size,
    lit,
    lower,
    lpad,
    transform,
    try_divide,
    when,
)
from xxhash import xxh3_64_intdigest

from cartlake.llm.batches import apply_text_udf
from cartlake.llm.ragged import Ragged
from cartlake.llm.words import mix64, to_padded_bytes

SHORTEST_CHUNK = 16
NORMAL_CHUNK = 48
LONGEST_CHUNK = 255

# The rolling hash has a 16-byte window, so it never reaches past the start of even the shortest chunk.
_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)

# Boundaries are unlikely before the normal size and likely after it, which narrows the chunk size distribution.
_STRICT_LIMIT = 2**16 // 64
_LENIENT_LIMIT = 2**16 // 16

_LENGTH_MASK = 0xFF


def fingerprint(text: Column | str) -> Column:
    """Compute a deterministic ``array<bigint>`` fingerprint of a full UTF-8 text. Null or empty text has no chunks."""
    return apply_text_udf(_compute_fingerprints, text, "array<bigint>")


def containment(query: Column | str, reference: Column | str) -> Column:
    """Return the fraction (0 to 1) of the ``query`` fingerprint's bytes that are in chunks shared with ``reference``.

    An empty fingerprint is contained only in another empty fingerprint. Null input returns null.
    """

    def sum_chunk_bytes(chunks: Column | str) -> Column:
        return aggregate(
            chunks,
            lit(0).cast("long"),
            lambda acc, chunk: acc + chunk.bitwiseAND(_LENGTH_MASK),
        )

    fraction = try_divide(
        sum_chunk_bytes(array_intersect(query, reference)), sum_chunk_bytes(query)
    )
    return when(
        array_size(query) == 0, (array_size(reference) == 0).cast("double")
    ).otherwise(fraction)


def fingerprint_to_hex(chunks: Column | str) -> Column:
    """Format a fingerprint as lowercase hex, with 16 digits per chunk."""
    return lower(
        array_join(transform(chunks, lambda chunk: lpad(F.hex(chunk), 16, "0")), "")
    )


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[byte]`` at every byte. Each pass doubles the window size."""
    hashes = _GEAR_TABLE.take(data)
    for window_size in (1, 2, 4, 8):
        hashes[window_size:] += hashes[:-window_size] << window_size
    return hashes


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    text_bytes = to_padded_bytes(texts)
    hashes = compute_gear_hashes(text_bytes.values)
    data = text_bytes.values.tobytes()
    find_strict = (hashes < _STRICT_LIMIT).tobytes().find
    find_lenient = (hashes < _LENIENT_LIMIT).tobytes().find
    values, sizes, start = [], [], 0
    for text_end in text_bytes.bounds[1:].tolist():
        chunks = set()
        while start < text_end:
            boundary = (
                find_strict(1, start + SHORTEST_CHUNK - 1, start + NORMAL_CHUNK) + 1
                or find_lenient(1, start + NORMAL_CHUNK, start + LONGEST_CHUNK) + 1
                or start + LONGEST_CHUNK
            )
            end = min(boundary, text_end)
            chunks.add(xxh3_64_intdigest(data[start:end]) & ~_LENGTH_MASK | end - start)
            start = end
        values += sorted(chunks)
        sizes.append(len(chunks))
    return Ragged.of_sizes(np.array(values, np.uint64).view(np.int64), sizes).to_arrow()
