"""Split a slice of texts into bytes, words and word n-grams. Words and n-grams are represented by 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from cartlake.llm.ragged import Ragged

# 2**64 divided by the golden ratio: an odd multiplier that spreads any input over the high bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_WORD_THRESHOLD = 32

_IS_WORD_BYTE = np.array([code > 127 or chr(code).isalnum() for code in range(256)])

# Matches a character from a script written without spaces, or non-ASCII punctuation.
_UNSPACED_OR_PUNCTUATION = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\pL\pM\pN\x00-\x7F]"
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every output bit depends on all input bits."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def to_padded_bytes(texts: pa.Array, before: bytes = b"", after: bytes = b"") -> Ragged:
    """Return the bytes of each text, padded with ``before`` and ``after``. Texts must not be null."""
    paddings = [
        pa.scalar(padding, pa.large_binary()) for padding in (before, after, b"")
    ]
    padded = pc.binary_join_element_wise(
        paddings[0], texts.cast(pa.large_binary()), *paddings[1:]
    )
    _, offsets, data = padded.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(padded) + 1)
    return Ragged(np.frombuffer(data or b"", np.uint8, bounds[-1]), bounds)


def pack_bytes(
    data: np.ndarray, count: int | np.ndarray, offsets: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Pack the ``count`` bytes (at most 8) starting at each offset into a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return (
        np.ndarray(len(data), "<u8", padded, strides=(1,))[offsets]
        & _LOW_BYTE_MASKS[np.minimum(count, 8)]
    )


def hash_whitespace_tokens(texts: pa.Array) -> Ragged:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each token."""
    text = to_padded_bytes(pc.ascii_lower(texts), after=b" ")
    return _hash_tokens(
        text, (text.values != 0x20) & ((text.values < 0x09) | (text.values > 0x0D))
    )


def hash_alphanumeric_tokens(texts: pa.Array) -> Ragged:
    """Hash each lowercased run of letters and digits. In scripts without spaces, each character is a token."""
    text = to_padded_bytes(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNSPACED_OR_PUNCTUATION, r" \1 "
        ),
        after=b" ",
    )
    return _hash_tokens(text, _IS_WORD_BYTE.take(text.values))


def ngrams(words: Ragged, size: int) -> Ragged:
    """Return the hash of every n-gram of ``size`` words in each text, in order."""
    padded = np.concatenate([words.values.view(np.uint64), np.zeros(size, np.uint64)])
    hashes = np.zeros(len(words.values), np.uint64)
    for offset in range(size):
        hashes = hashes * GOLDEN_RATIO_64 + padded[offset : offset + len(hashes)]
    return Ragged(mix64(hashes).view(np.int64), words.bounds).without_last(size - 1)


def _hash_tokens(text: Ragged, token_mask: np.ndarray) -> Ragged:
    """Hash tokens in vectorized passes of eight bytes. The few very long tokens are hashed individually."""
    boundaries = np.flatnonzero(np.diff(token_mask, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    hashes = mix64(
        pack_bytes(text.values, lengths, starts)
        + lengths.view(np.uint64) * GOLDEN_RATIO_64
    )
    remaining = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_THRESHOLD, 8):
        next_bytes = pack_bytes(
            text.values, lengths[remaining] - offset, starts[remaining] + offset
        )
        hashes[remaining] = mix64(hashes[remaining] ^ next_bytes)
        remaining = remaining[lengths[remaining] > offset + 8]
    for index in remaining:
        hashes[index] = xxh3_64_intdigest(
            text.values[starts[index] : starts[index] + lengths[index]]
        )
    return Ragged(hashes.view(np.int64), np.searchsorted(starts, text.bounds))
