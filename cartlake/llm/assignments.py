"""Language-agnostic lexer that extracts assignments from source code and configuration text.

The lexer scans for assignment operators, then parses the name backwards and the value forwards. Prose contains
few of these operators, so it is very cheap to scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import regex


class Term(NamedTuple):
    """A string literal with its quotes stripped, or an unquoted token."""

    text: str
    start: int
    quoted: bool


class Assignment(NamedTuple):
    """A name and the terms that are concatenated to form its value."""

    name: str
    terms: list[Term]


# Matches  =  :  :=  =>  (unless part of a comparison, scope operator or URL), a #define, or a text-only XML element.
_OPERATOR_PATTERN = re.compile(
    r"""[:=\#<](?:
        (?<=[:=]) (?<![=!<>:].) (?:(?<=:)=|(?<==)>)? (?![=:]|//)
        | (?<=\#) define [ \t]+ (?P<macro>\w+)
        | (?<=<) (?P<element>[\w.-]+) > (?P<content>[^<>]*) </ (?P=element) >
    )""",
    re.VERBOSE,
)
_TARGET_PATTERN = regex.compile(
    r"""(?r)(?P<name>[\w.-]++)["']?\]?(?:\[\]|[ \t]+string)?[ \t]*+(?P<appends>[+.])?\??"""
)

# Optional prefix between the operator and the value: a type annotation, or a config lookup that defaults to the value.
_VALUE_PREFIX_PATTERN = regex.compile(
    r"""(?:(?<=:)[ \t]*[\w.&|<>\[\] ]{1,40}? =(?!=))?[ \t]*(?:[\w.]{1,60}\(["'][\w.]{1,100}["'],[ \t]*)?"""
)
_TERM_PATTERN = regex.compile(
    r"""
    [bfruBFRU@$]{0,2} (?: (?P<quote>"{3}|'{3}|`) (?P<string>(?s:.*?)) (?P=quote)
                        | (?P<quote>["']) (?P<string>(?:\\.|(?!(?P=quote)).)*+) (?P=quote) )
    | (?P<bare>(?:\$\{\w+\}|[^\s"'`,;&()\[\]{}<>])++) (?![(\[])
    """,
    regex.VERBOSE,
)
_CONCATENATION_PATTERN = regex.compile(
    r"""[ \t]*+(?:\+|\.\.?|\|\||or\b)\s*+|[ \t]*+(?=["'])"""
)


def find_assignments(
    text: str, start: int = 0, end: int | None = None
) -> Iterator[Assignment]:
    """Yield the assignments in ``text[start:end]`` in order, including any inside strings (e.g. connection strings)."""
    end = len(text) if end is None else end
    setting_name = None
    while operator_match := _OPERATOR_PATTERN.search(text, start, end):
        if operator_match["element"]:
            yield Assignment(
                operator_match["element"],
                [
                    Term(
                        operator_match["content"], operator_match.start("content"), True
                    )
                ],
            )
            start = operator_match.start("content")
            continue
        target = (
            None
            if operator_match["macro"]
            else _TARGET_PATTERN.match(text, 0, operator_match.start())
        )
        name = operator_match["macro"] or target and target["name"]
        if not name:
            start = operator_match.end()
            continue
        terms, start = _parse_terms(
            text,
            _VALUE_PREFIX_PATTERN.match(text, operator_match.end(), end).end(),
            end,
        )
        previous_value = (
            [Term(name, target.start("name"), False)]
            if target and target["appends"]
            else []
        )
        # Key/value configs give the setting's name in a separate assignment: key="password" value="...".
        yield Assignment(
            setting_name if setting_name and name.lower() == "value" else name,
            previous_value + terms,
        )
        setting_name = (
            terms[0].text if terms and name.lower() in ("key", "name") else None
        )
        for term in terms:
            if term.quoted:
                yield from find_assignments(
                    text, term.start, term.start + len(term.text)
                )


def _parse_terms(text: str, start: int, end: int) -> tuple[list[Term], int]:
    """Parse the value at ``start`` and return its terms and the end offset of the last one."""
    terms, position = [], start
    while term_match := _TERM_PATTERN.match(text, position, end):
        group = "string" if term_match["quote"] else "bare"
        start = term_match.end()
        terms.append(
            Term(term_match[group], term_match.start(group), group == "string")
        )
        if not (concat_match := _CONCATENATION_PATTERN.match(text, start, end)):
            break
        position = concat_match.end()
    return terms, start
