"""Independent DuckDB statements of what the jobs return, for checking a result against an export.

A job's statement is ``sql/<function name>.sql`` in its own package, and reads the export's tables as views.
It may also select by name from the statements beside it and from any other in the library; those are put
in front of it as common table expressions. The ones in ``cartlake/sql`` restate the cleaning rules, with
the ``$`` constants below.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path
from string import Template

from cartlake.functions.csv_sql import NULL_MARKERS

# Code points of the white space that is trimmed.
_WHITESPACE_CODE_POINTS = [
    *range(0x09, 0x0E),
    *range(0x1C, 0x21),
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
]
_WHITESPACE_CODE_POINTS += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

_CONSTANTS = {
    "padding": "("
    + " || ".join(f"chr({code})" for code in _WHITESPACE_CODE_POINTS)
    + ")",
    "time_form": r"'^([1-9]\d{3}|0[1-9]\d\d|00[1-9]\d|000[1-9])-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$'",
    "missing_markers": str(NULL_MARKERS),
}
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def build_check_sql(job: Callable) -> str | None:
    """The complete statement for a job, or ``None`` if it has none."""
    own = Path(inspect.getfile(job)).with_name("sql") / f"{job.__name__}.sql"
    if not own.exists():
        return None
    known = {
        path.stem: path
        for path in [
            *Path(__file__).parent.glob("**/sql/*.sql"),
            *own.parent.glob("*.sql"),
        ]
    }
    needed: dict[str, str] = {}

    def load(path: Path) -> str:
        text = path.read_text(encoding="utf-8")
        for name in _TABLE_REFERENCE_PATTERN.findall(text):
            if name in known and name not in needed:
                needed[name] = load(known[name])
        return Template(text).safe_substitute(_CONSTANTS)

    statement = load(own)
    shared = ",\n".join(f"{name} AS (\n{body})" for name, body in needed.items())
    return f"WITH {shared}\nSELECT * FROM (\n{statement})" if shared else statement
