"""Credential detection in text, using regex rules and constant propagation.

Passwords have no fixed format, so the variable name is a stronger signal than the value itself. Constants are
propagated through a text's assignments, and each literal is scored by the sensitivity of the name it flows into.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from cartlake.llm.assignments import Term, find_assignments
from cartlake.llm.spans import Span, sort_spans, find_spans

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "literal")
MIN_SCORE = 0.5

# Base kind -> (pattern, minimum length of the last capture group, or of the whole match if there are no groups).
_BASE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 20),
    "hex": (r"[0-9a-f]{24,}", 24),
}

# (pattern, sensitivity) pairs, matched against names normalized to lowercase, space-separated words. First match wins.
_SENSITIVITY_RULES = [
    (r"\b(public|example|sample|dummy|fake)\b", 0.0),
    (
        r"\b(url|uri|path|file|dir|name|id|type|length|size|count|field|label|prompt|header|pattern|policy|ttl)$",
        0.0,
    ),
    (r"pass(word|wd|phrase)|\b(pwd|pass|secrets?|credentials?)\b", 1.0),
    (
        r"(api|access|private|secret|signing|encryption|master|license) ?key|(auth|access|refresh|api) ?token",
        1.0,
    ),
    (r"\b(token|auth|authorization|bearer|cookie|dsn)\b", 0.8),
    (r"\b(key|salt)$", 0.55),
]

_SHORTEST_SECRET, _AMPLE_LENGTH = 6, 24
_PLACEHOLDER_PATTERN = re.compile(
    r"(?i)change_?me|example|placeholder|redacted|your[_ -]|xxxx|\*\*\*|^<.*>$"
)
_VARIABLE_PATTERN = re.compile(r"[$@]?[A-Za-z_.]+")
_INTERPOLATION_PATTERN = re.compile(
    r"[$#]?\{\{? ?([\w.]+) ?\}\}?|%\((\w+)\)s|(?<!\w)\$([A-Za-z_]\w*)"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(eq=False)
class _Constant:
    """A folded value: its literals, the earlier constants it references, and the features used to score it."""

    literals: list[Term] = field(default_factory=list)
    parts: list[_Constant] = field(default_factory=list)
    length: int = 0
    characters: frozenset[str] = frozenset()

    def plausibility(self) -> float:
        """Score how secret-like the value is, from 0 to 1. Length and more character classes raise it; prose lowers it."""
        if self.length < _SHORTEST_SECRET or len(self.characters) < 4:
            return 0.0
        char_classes = {
            (char.islower(), char.isupper(), char.isdigit())
            for char in self.characters - {" "}
        }
        is_sentence = " " in self.characters and not any(
            map(str.isdigit, self.characters)
        )
        return (0.4 + 0.075 * len(char_classes) + 0.3 * self.length / _AMPLE_LENGTH) * (
            0.65 if is_sentence else 1
        )


def with_secrets(docs: DataFrame) -> DataFrame:
    """Add or replace a ``secrets`` column containing the spans that ``find_secrets`` detects in ``text``.

    Rows are scanned independently, with no shuffle. Null or empty text yields no spans. Other columns and
    duplicate rows are preserved, and empty input produces empty output.
    """
    return docs.withColumn("secrets", find_spans(find_secrets))


def find_secrets(text: str) -> list[Span]:
    """Return a span covering each full base rule match, and a ``literal`` span for each literal in a sensitive value."""
    base_spans = [
        Span(kind, *match.span())
        for kind, (pattern, min_length) in _BASE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[match.re.groups]) >= min_length
    ]
    return sort_spans([*base_spans, *_find_sensitive_literals(text)], KINDS)


def score_name_sensitivity(name: str) -> float:
    """Score from 0 to 1 how likely a variable or setting with this name is to hold a secret."""
    normalized_name = " ".join(_NAME_WORD_PATTERN.findall(name)).lower()
    return next(
        (
            weight
            for pattern, weight in _SENSITIVITY_RULES
            if re.search(pattern, normalized_name)
        ),
        0.0,
    )


def _find_sensitive_literals(text: str) -> Iterator[Span]:
    constants: dict[str, _Constant] = {}
    reported: set[_Constant] = set()
    for name, terms in find_assignments(text):
        value = constants[_strip_qualifier(name)] = _fold_constants(terms, constants)
        score = score_name_sensitivity(name) * value.plausibility()
        stack = [value] if score >= MIN_SCORE else []
        while stack:
            if (constant := stack.pop()) not in reported:
                reported.add(constant)
                stack += constant.parts
                for term in constant.literals:
                    yield Span(
                        "literal", term.start, term.start + len(term.text), False, score
                    )


def _strip_qualifier(name: str) -> str:
    return name.rpartition(".")[2].lstrip("$@")


def _fold_constants(terms: list[Term], constants: dict[str, _Constant]) -> _Constant:
    """Fold terms into a single constant, ignoring placeholders and unresolved variables."""
    value = _Constant()
    for term in terms:
        referenced_names = [
            "".join(groups) for groups in _INTERPOLATION_PATTERN.findall(term.text)
        ]
        literal_text = _INTERPOLATION_PATTERN.sub("", term.text)
        operands = [] if term.quoted else term.text.strip("+").split("+")
        if operands and all(
            _strip_qualifier(operand) in constants
            or _VARIABLE_PATTERN.fullmatch(operand)
            for operand in operands
        ):
            referenced_names, literal_text = operands, ""
        value.parts += [
            constants[name]
            for name in map(_strip_qualifier, referenced_names)
            if name in constants
        ]
        if any(map(str.isalnum, literal_text)) and not _PLACEHOLDER_PATTERN.search(
            literal_text
        ):
            value.literals.append(term)
            value.length += len(literal_text)
            value.characters |= set(literal_text)
    value.length = min(
        value.length + sum(part.length for part in value.parts), _AMPLE_LENGTH
    )
    value.characters = value.characters.union(
        *(part.characters for part in value.parts)
    )
    return value
