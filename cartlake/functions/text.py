"""String helpers for SQL quoting, trimming, column name normalization and label concatenation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The 29 Unicode whitespace characters; the highest code point is the ideographic space (U+3000).
WHITESPACE = "".join(filter(str.isspace, map(chr, range(ord("\u3000") + 1))))

LABEL_SEPARATOR = ", "


def quoted(name: str) -> str:
    """Quote a name or path as a Spark SQL identifier, so dots in file headers aren't parsed as nested fields."""
    return "`" + name.replace("`", "``") + "`"


def text_sql(value: str | None) -> str:
    """Quote a value as a Spark SQL string literal."""
    return (
        "string(NULL)"
        if value is None
        else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def unconditional_trim_sql(text: str) -> str:
    """Strip leading and trailing Unicode whitespace. The built-in ``trim`` strips only U+0020."""
    return f"btrim({text}, '{WHITESPACE}')"


def trim_whitespace_sql(text: str) -> str:
    """Apply ``unconditional_trim_sql`` unless the string starts and ends with visible ASCII characters.

    Nearly all values take this fast path, and checking two bytes costs a tenth as much as ``btrim``.
    """
    last_byte = f"substring(binary({text}), -1)"
    is_trimmed = f"{text} >= '!' AND {text} < '~' AND {last_byte} > X'20' AND {last_byte} < X'7F'"
    return f"IF({is_trimmed}, {text}, {unconditional_trim_sql(text)})"


def trim_whitespace(name: str) -> Column:
    """Strip leading and trailing whitespace from a column."""
    return expr(trim_whitespace_sql(name))


def normalize_name(name: str) -> str:
    """Trim and lowercase a column name, replacing each space and hyphen with an underscore."""
    return name.strip().lower().translate(str.maketrans(" -", "__"))


def normalize_name_sql(name: str) -> str:
    """Build the SQL equivalent of ``normalize_name``, for names stored as column values."""
    return f"translate(lower({unconditional_trim_sql(name)}), ' -', '__')"


def concat_distinct_labels(label: str) -> Column:
    """Aggregate: concatenate distinct non-null labels in code point order; empty string if there are none."""
    return expr(
        f"array_join(sort_array(collect_set(string({label}))), '{LABEL_SEPARATOR}')"
    )


def concat_matching_labels(conditions: Mapping[str, str]) -> Column:
    """Concatenate the labels whose SQL condition is true, in the given order; empty string if none match."""
    label_args = "".join(
        f", IF({condition}, {text_sql(label)}, NULL)"
        for label, condition in conditions.items()
    )
    return expr(f"concat_ws('{LABEL_SEPARATOR}'{label_args})")
