"""Find and redact the text spans detected by the PII and secret scanners."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from cartlake.llm.batches import apply_text_udf


class Span(NamedTuple):
    """A code point range from ``start`` to ``end`` (exclusive). ``base`` spans come from a fixed rule, not a model."""

    kind: str
    start: int
    end: int
    base: bool = True
    score: float = 1.0


Scanner = Callable[[str], list[Span]]

_SPANS_TYPE = (
    "array<struct<kind: string, start: int, end: int, base: boolean, score: double>>"
)


def sort_spans(spans: Iterable[Span], kinds: Sequence[str]) -> list[Span]:
    """Sort spans by start, then by the order of ``kinds``, then by end."""
    return sorted(
        spans, key=lambda span: (span.start, kinds.index(span.kind), span.end)
    )


def find_spans(scanner: Scanner, text: Column | str = "text") -> Column:
    """Return an array of the spans that ``scanner`` detects in the full text. Null text yields no spans."""

    def scan(texts: pa.Array) -> list[list[Span]]:
        return [scanner(value) for value in texts.to_pylist()]

    return apply_text_udf(scan, text, _SPANS_TYPE)


def redact_text(scanner: Scanner, text: Column | str = "text") -> Column:
    """Replace each detected span with a tag such as ``<EMAIL>``. Overlapping spans merge under the first span's tag."""

    def redact(value: str) -> str:
        parts, cursor = [], 0
        for span in scanner(value):
            if span.start >= cursor:
                parts += [value[cursor : span.start], f"<{span.kind.upper()}>"]
            cursor = max(cursor, span.end)
        return "".join([*parts, value[cursor:]])

    return apply_text_udf(
        lambda texts: [redact(value) for value in texts.to_pylist()], text, "string"
    )
