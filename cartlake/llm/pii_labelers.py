"""Heuristic labeling functions that vote on whether a candidate is PII: 1 for yes, -1 for no, 0 to abstain."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from cartlake.llm.pii_candidates import (
    Candidate,
    extract_digits,
    is_card_number,
    is_ipv4,
    is_phone_length,
)

_CONTEXT_CHARACTERS = 40


class Labeler(NamedTuple):
    """A labeling function and its prior accuracy, which is re-estimated from the corpus."""

    vote: Callable[[Candidate], int]
    assumed_accuracy: float


def _to_word_set(text: str) -> frozenset[str]:
    return frozenset(re.findall(r"\w+", text.lower()))


def _to_vote(is_pii: bool) -> int:
    return 1 if is_pii else -1


# Keywords that typically precede each kind of PII, in English, German, French and Spanish.
_CONTEXT_KEYWORDS = {
    "email": _to_word_set("email mail contact write reach courriel correo"),
    "ip": _to_word_set("ip ipv6 client host login server"),
    "card": _to_word_set(
        "card visa mastercard amex credit debit kreditkarte carte tarjeta"
    ),
    "phone": _to_word_set(
        "phone tel telephone mobile cell call fax telefon handy téléphone portable teléfono móvil"
    ),
    "iban": _to_word_set("iban account transfer konto compte cuenta"),
    "national_id": _to_word_set("ssn social security taxpayer"),
    "birth_date": _to_word_set(
        "born birth birthday dob geboren geburtsdatum né née naissance nacido nacida nacimiento"
    ),
    "address": _to_word_set(
        "address lives live living resides ship deliver adresse wohnt habite dirección vive"
    ),
    "person": _to_word_set(
        "name dear signed regards sincerely contact patient customer mr mrs ms dr nom nombre"
    ),
}

# Keywords that typically precede a non-personal identifier.
_NEGATIVE_CONTEXT_KEYWORDS = _to_word_set(
    "version release build section chapter figure isbn issn sku part serial invoice order tracking"
)

# Kinds whose format alone produces many false positives.
_KINDS_REQUIRING_CONTEXT = ("card", "birth_date", "person")

_HONORIFIC_PATTERN = re.compile(r"\b(?:Mr|Mrs|Ms|Mx|Dr|Prof|Herr|Frau|Mme|Sr|Sra)\.? $")
_VALID_SSN_PATTERN = re.compile(r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}")


@dataclass(frozen=True)
class Gazetteer:
    """Lowercase lookup lists of known names. Defaults cover only a few common ones; use fuller lists in production."""

    given_names: frozenset[str] = _to_word_set(
        """alice ana anna antonio barbara carlos carmen charles claire daniel david elizabeth emily emma françois hans
        isabel james jane jean jennifer john jorge josé joseph juan julia karen klaus laura linda lucas luis manuel
        maria marie mary maría michael monika nathalie patricia paul peter pierre richard robert sabine sarah sophie
        stefan susan thomas william"""
    )
    family_names: frozenset[str] = _to_word_set(
        """anderson becker bernard brown davis doe dubois durand fernández fischer garcia garcía gonzález hernández
        jackson johnson jones lee leroy lópez martin martinez martínez meyer miller moore moreau müller petit pérez
        rodriguez rodríguez schmidt schneider smith sánchez taylor wagner weber williams wilson"""
    )
    impersonal_names: frozenset[str] = _to_word_set(
        """association bank city college company council county department foundation general inc institute
        international license national new north public republic south states street the united university"""
    )
    street_types: frozenset[str] = _to_word_set(
        "avenue ave boulevard blvd court drive lane place road rd street st way"
    )
    top_level_domains: frozenset[str] = _to_word_set(
        "at au br ca ch co com de edu es eu fr gov io it mx net nl org uk us"
    )
    card_prefixes: tuple[str, ...] = (
        "34",
        "35",
        "37",
        "4",
        "51",
        "52",
        "53",
        "54",
        "55",
        "6011",
        "62",
        "65",
    )
    calling_codes: tuple[str, ...] = (
        "+1",
        "+31",
        "+33",
        "+34",
        "+39",
        "+41",
        "+43",
        "+44",
        "+49",
        "+52",
        "+55",
        "+91",
    )

    def known_start(self, candidate: Candidate) -> int:
        """Vote on whether the candidate starts with a known given name, card issuer prefix or country calling code."""
        match candidate.kind:
            case "person":
                return int(candidate.value.split()[0].lower() in self.given_names)
            case "card":
                return _to_vote(candidate.value.startswith(self.card_prefixes))
            case "phone":
                return int(candidate.value.startswith(self.calling_codes))
        return 0

    def known_end(self, candidate: Candidate) -> int:
        """Vote on whether the candidate has a known family name, street type or TLD, rejecting organization names."""
        last_word = re.split(r"\W", candidate.value)[-1].lower()
        match candidate.kind:
            case "person":
                return (
                    -1
                    if _to_word_set(candidate.value) & self.impersonal_names
                    else int(last_word in self.family_names)
                )
            case "address":
                return _to_vote(bool(_to_word_set(candidate.value) & self.street_types))
            case "email":
                return int(last_word in self.top_level_domains)
        return 0


def strict_form(candidate: Candidate) -> int:
    """Vote on whether the candidate passes strict format validation for its kind, including checksums."""
    value = candidate.value
    match candidate.kind:
        case "email":
            return _to_vote(re.split(r"\W", value)[-1].isalpha())
        case "ip":
            return _to_vote(_is_ipv6(value) if ":" in value else is_ipv4(value))
        case "card":
            return _to_vote(is_card_number(value))
        case "phone" if value.startswith(("+", "(")):
            return _to_vote(is_phone_length(value))
        case "iban":
            return _to_vote(_is_iban(value.replace(" ", "")))
        case "national_id":
            return _to_vote(bool(_VALID_SSN_PATTERN.fullmatch(value)))
        case "person":
            return int(
                bool(_HONORIFIC_PATTERN.search(candidate.before(_CONTEXT_CHARACTERS)))
            )
    return 0


def filler_or_fragment(candidate: Candidate) -> int:
    """Vote against placeholders made of one repeated digit and partial matches within a longer word or number."""
    is_placeholder = (
        candidate.kind not in ("email", "address")
        and len(set(extract_digits(candidate.value))) == 1
    )
    is_partial_match = re.search(r"(\w|\d[ .-])\Z", candidate.before(2)) or re.match(
        r"\w|[.-]\d", candidate.after(2)
    )
    return -1 if is_placeholder or is_partial_match else 0


def announced(candidate: Candidate) -> int:
    """Vote based on the positive or negative context keywords that precede the candidate."""
    context = _to_word_set(candidate.before(_CONTEXT_CHARACTERS))
    return (
        1
        if context & _CONTEXT_KEYWORDS[candidate.kind]
        else -1 if context & _NEGATIVE_CONTEXT_KEYWORDS else 0
    )


def unannounced(candidate: Candidate) -> int:
    """Vote against card number, birth date and name candidates with no preceding positive context keyword."""
    return (
        -1
        if candidate.kind in _KINDS_REQUIRING_CONTEXT and announced(candidate) < 1
        else 0
    )


def build_default_labelers(gazetteer: Gazetteer = Gazetteer()) -> tuple[Labeler, ...]:
    """Return the default labelers: two pattern-based, two gazetteer-based and two context-based."""
    return (
        Labeler(strict_form, 0.95),
        Labeler(filler_or_fragment, 0.9),
        Labeler(gazetteer.known_start, 0.8),
        Labeler(gazetteer.known_end, 0.9),
        Labeler(announced, 0.85),
        Labeler(unannounced, 0.7),
    )


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _is_iban(value: str) -> bool:
    return (
        int("".join(str(int(character, 36)) for character in value[4:] + value[:4]))
        % 97
        == 1
    )
