"""A character-by-character reference CSV parser for verifying Spark's results."""

from __future__ import annotations

from cartlake.functions.csv_sql import NULL_MARKERS


def read_records(text: str) -> list[list[str]] | None:
    """Parse CSV text into records, including the header. Return ``None`` if it is malformed."""
    text, pos = text.removeprefix("\ufeff"), 0
    records: list[list[str]] = []

    def get_newline_length() -> int:
        return (
            1
            if text.startswith("\n", pos)
            else 2 if text.startswith("\r\n", pos) else 0
        )

    def is_field_end() -> bool:
        return pos == len(text) or text[pos] == "," or get_newline_length() > 0

    while pos < len(text):
        if get_newline_length():
            pos += get_newline_length()
            continue
        records.append([])
        while True:
            field = ""
            if text.startswith('"', pos):
                pos += 1
                while not text.startswith('"', pos) or text.startswith('""', pos):
                    if pos == len(text):
                        return None
                    field += text[pos]
                    pos += 2 if text[pos] == '"' else 1
                pos += 1
                if not is_field_end():
                    return None
            while not is_field_end():
                field += text[pos]
                pos += 1
            records[-1].append(field)
            if not text.startswith(",", pos):
                break
            pos += 1
    return records if records and max(map(len, records)) == len(records[0]) else None


def get_padded_rows(records: list[list[str]]) -> list[tuple[str | None, ...]]:
    """Return the data rows padded to the header width, with missing fields and null markers as ``None``."""
    padded = (record + [""] * (len(records[0]) - len(record)) for record in records[1:])
    return [
        tuple(None if field in NULL_MARKERS else field for field in record)
        for record in padded
    ]
