"""Spark SQL expressions for parsing the CSV dialect used by the exports.

Fields are comma-delimited, and records end with LF or CRLF. A field that starts with a double quote may contain
commas, line breaks and doubled quotes. Backslash is not an escape character. ``from_csv`` can't replace
these expressions: it requires one schema for all rows and doesn't distinguish malformed from valid input.
"""

from __future__ import annotations

from cartlake.functions.text import text_sql

# Strings that spreadsheets and DataFrame libraries write for missing values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Quantifiers are possessive, so matching takes linear time and constant stack space for input of any length.
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_PLAIN_FIELD = r'(?!")(?:[^,\r\n]++|\r(?!\n))*+'
_FIELD = f"(?:{_QUOTED_FIELD}|{_PLAIN_FIELD})"
ANY_LINE_END = r"\r?\n"

_INTEGER = r"\A *+[+-]?+\d++ *+\z"
_DECIMAL = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_BOOLEAN = r"(?i)\A(?:true|false)\z"

# Bit flags for the types a value can be parsed as, narrowest type first.
_TYPE_BITS = {"bigint": 1, "double": 2, "boolean": 4}


def _record_pattern(
    line_end: str = ANY_LINE_END, extra_fields_quantifier: str = "*"
) -> str:
    return rf"(?:\A\uFEFF)?+(?:{line_end})*+(?!\z)({_FIELD}(?:,{_FIELD}){extra_fields_quantifier}+)(?={line_end}|\z)"


def records(content: str) -> str:
    """Split file content into records, header first, skipping the byte-order mark and empty lines."""
    return rf"regexp_extract_all({content}, r'\G{_record_pattern()}', 1)"


def first_record_sql(content: str) -> str:
    """Extract the header record from file content."""
    return rf"regexp_extract({content}, r'\A{_record_pattern()}', 1)"


def _regex_fields_sql(record: str) -> str:
    return rf"regexp_extract_all({record} || ',', r'\G({_FIELD}),', 1)"


def field_count_sql(record: str) -> str:
    return f"size({_regex_fields_sql(record)})"


def raw_fields_sql(record: str) -> str:
    """Split a record into fields, preserving quotes so callers can unquote only the fields they use."""
    return f"""IF(contains({record}, '"'), {_regex_fields_sql(record)}, split({record}, ','))"""


def unquote_sql(field: str) -> str:
    inner = f"substring({field}, 2, length({field}) - 2)"
    return f"""IF(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""


def fields(record: str) -> str:
    """Split a record into fields and unquote each one."""
    return f"transform({raw_fields_sql(record)}, field -> {unquote_sql('field')})"


def is_well_formed_sql(
    content: str, max_fields: str | int, line_end: str = ANY_LINE_END
) -> str:
    """Check that a file has a header, valid quoting and no record with more than ``max_fields`` fields."""
    record_pattern = _record_pattern(line_end, "{0,%d}")
    return rf"{content} RLIKE format_string(r'\A(?:{record_pattern})++(?:{line_end})*+\z', {max_fields} - 1)"


def is_complete_record_sql(text: str) -> str:
    """Check that a string, given without its trailing LF, is exactly one record with no unclosed quotes."""
    return rf"({text}) RLIKE r'\A{_FIELD}(?:,{_FIELD})*+\r?\z'"


def is_standalone_record_sql(line: str, num_fields: int) -> str:
    """Check that a line has exactly ``num_fields`` fields and can't close a quote opened on an earlier line."""
    closing_quote_pattern = r'(?:[^"]++|"")*+"(?:,|\r?\z)'
    return rf"{line} RLIKE r'\A(?!{closing_quote_pattern}|\r?\z){_FIELD}(?:,{_FIELD}){{{num_fields - 1}}}+\r?\z'"


def null_if_missing_sql(field: str) -> str:
    """Replace the field with null if it is one of ``NULL_MARKERS``."""
    is_short = f"octet_length({field}) <= {max(map(len, NULL_MARKERS))}"
    return f"IF({is_short} AND {field} IN ({', '.join(map(text_sql, NULL_MARKERS))}), NULL, {field})"


def parse_integer_sql(field: str) -> str:
    """Parse the field as a 64-bit integer, allowing surrounding spaces; invalid values become null.

    The regex also filters out most invalid values before the cast, where each would incur the cost of an exception.
    """
    return f"IF({field} RLIKE r'{_INTEGER}', try_cast({field} AS bigint), NULL)"


def parse_number_sql(field: str) -> str:
    """Parse the field as a double with optional sign, decimal point and exponent; invalid values become null."""
    return f"IF({field} RLIKE r'{_DECIMAL}', try_cast({field} AS double), NULL)"


def inferred_type(value: str) -> str:
    """Aggregate: infer the narrowest type that fits a column's non-null values, or ``double`` if there are none."""
    integer_bit, double_bit, boolean_bit = _TYPE_BITS.values()
    type_mask = f"""
        CASE WHEN {value} RLIKE r'{_DECIMAL}' THEN IF({parse_integer_sql(value)} IS NULL, {double_bit}, {integer_bit | double_bit})
             WHEN octet_length({value}) <= 5 AND {value} RLIKE r'{_BOOLEAN}' THEN {boolean_bit}
             WHEN {value} IS NOT NULL THEN 0 END
    """
    common_type_mask = f"coalesce(bit_and({type_mask}), {double_bit})"
    when_clauses = " ".join(
        f"WHEN ({common_type_mask} & {bit}) > 0 THEN '{name}'"
        for name, bit in _TYPE_BITS.items()
    )
    return f"CASE {when_clauses} ELSE 'string' END"
