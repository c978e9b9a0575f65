"""Extract candidate PII spans from text. The patterns favor recall; labelers and a classifier filter the matches.

Every pattern runs in linear time, even on a line of a million digits or letters.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id", "birth_date", "address", "person")


class Candidate(NamedTuple):
    """A pattern match in ``text``. A ``base`` candidate passed a fixed validation rule and is always treated as PII."""

    kind: str
    text: str
    start: int
    end: int
    base: bool

    @property
    def value(self) -> str:
        return self.text[self.start : self.end]

    def before(self, num_chars: int) -> str:
        return self.text[max(0, self.start - num_chars) : self.start]

    def after(self, num_chars: int) -> str:
        return self.text[self.end : self.end + num_chars]


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def is_ipv4(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


def is_card_number(value: str) -> bool:
    """Return whether ``value`` has 12 to 19 digits and passes the Luhn check."""
    digits = extract_digits(value)
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
    )
    return (
        12 <= len(digits) <= 19
        and sum(term // 10 + term % 10 for term in weighted_digits) % 10 == 0
    )


def is_phone_length(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15


class _Pattern(NamedTuple):
    kind: str
    expression: regex.Pattern
    base_rule: Callable[[str], bool] | None = None


_LOCAL = "[A-Za-z0-9._%+-]"
_HOST = "[A-Za-z0-9-]"
_CAPITALIZED = r"\p{Lu}\p{Ll}{1,24}+"

_AT_SIGN_PATTERNS = [
    _Pattern(
        "email",
        regex.compile(rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_HOST}++(?:\.{_HOST}++)++"),
        bool,
    ),
]
_OBFUSCATED_EMAIL_PATTERNS = [
    _Pattern(
        "email",
        regex.compile(
            rf"(?<!{_LOCAL}){_LOCAL}++ ?[\[(]at[\])] ?{_HOST}++(?:(?:\.| ?[\[(]dot[\])] ?){_HOST}++)++"
        ),
    ),
]
_DIGIT_PATTERNS = [
    _Pattern("ip", regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), is_ipv4),
    _Pattern("card", regex.compile(r"[0-9](?:[ -]?[0-9]){11,}+"), is_card_number),
    _Pattern("phone", regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), is_phone_length),
    _Pattern(
        "ip",
        regex.compile(r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){3,7}(?![\w:])"),
    ),
    _Pattern(
        "phone",
        regex.compile(
            r"(?:\([0-9]{2,4}\) ?|\b[0-9]{2,4}[ ./-])[0-9]{3,4}[ .-][0-9]{4}\b"
        ),
    ),
    _Pattern(
        "iban",
        regex.compile(
            r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
        ),
    ),
    _Pattern("national_id", regex.compile(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b")),
    _Pattern(
        "birth_date",
        regex.compile(
            r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b"
        ),
    ),
    _Pattern("address", regex.compile(rf"\b[0-9]{{1,5}}(?: {_CAPITALIZED}){{2,4}}\b")),
]

# Prefilter: patterns run only on lines that contain their required trigger, which skips most lines.
_PATTERNS_BY_TRIGGER = [
    (re.compile("@"), _AT_SIGN_PATTERNS),
    (re.compile(r"[\[(]at"), _OBFUSCATED_EMAIL_PATTERNS),
    (re.compile("[0-9]"), _DIGIT_PATTERNS),
]

# Match the second word with a lookahead so that it can also start the next pair.
_FULL_NAME_PATTERN = regex.compile(rf"{_CAPITALIZED}(?=( {_CAPITALIZED})\b)")


def candidates(text: str) -> Iterator[Candidate]:
    """Yield the leftmost, non-overlapping matches of each pattern. Matches never cross line boundaries."""
    for trigger, patterns in _PATTERNS_BY_TRIGGER:
        line_end = 0
        while hit := trigger.search(text, line_end):
            line_start = text.rfind("\n", 0, hit.start()) + 1
            line_end = text.find("\n", hit.start()) + 1 or len(text)
            for kind, expression, base_rule in patterns:
                for match in expression.finditer(text, line_start, line_end):
                    yield Candidate(
                        kind,
                        text,
                        *match.span(),
                        base_rule is not None and base_rule(match[0]),
                    )
    for match in _FULL_NAME_PATTERN.finditer(text):
        yield Candidate("person", text, match.start(), match.end(1), False)
