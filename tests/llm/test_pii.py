"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm.pii import fit_scanner, redact_personal_data
from cartlake.llm.pii_candidates import candidates
from cartlake.llm.spans import find_spans
from cartlake.llm.weak_supervision import estimate_accuracies, compute_vote_posteriors
from tests.llm import brute_force
from tests.llm.support import make_corpus, generate_text, table, with_clashing_columns

PII_CASES = {
    "Write to jo.doe@mail.example.com today": ("email", "jo.doe@mail.example.com"),
    "Mail jo [at] example [dot] org please": ("email", "jo [at] example [dot] org"),
    "seen from 203.0.113.9 twice": ("ip", "203.0.113.9"),
    "client 2001:db8:85a3::8a2e:370:7334 left": ("ip", "2001:db8:85a3::8a2e:370:7334"),
    "paid with 4111 1111 1111 1111.": ("card", "4111 1111 1111 1111"),
    "or +1 (202) 555-0143 at night": ("phone", "+1 (202) 555-0143"),
    "Call 202-555-0178 now": ("phone", "202-555-0178"),
    "to DE89 3704 0044 0532 0130 00 soon": ("iban", "DE89 3704 0044 0532 0130 00"),
    "SSN 219-09-9999 on file": ("national_id", "219-09-9999"),
    "was born on 12.03.1985 here": ("birth_date", "12.03.1985"),
    "lives at 12 Maple Street now": ("address", "12 Maple Street"),
    "Ask Maria Schmidt about it": ("person", "Maria Schmidt"),
    "said Dr. Quilla Vantor then": ("person", "Quilla Vantor"),
}
NON_PII_TEXTS = [
    "This work is licensed under the GNU General Public License, version 3.",
    "The release of 2018-03-12 fixed it",
    "tracking 4111111111111112 and 9807915762804490",
    "order 123-456-7890 has shipped",
    "version 300.1.2.4 of Blue Mountain",
    "The 12 Angry Men",
    generate_text(1, 500),
]
FRAGMENTS = [*"aZ@.- +(_\né01", "25", "256", "1.2", "4111", "1111", "x@y.z"]


@pytest.fixture(scope="module")
def scanner(spark):
    return fit_scanner(
        with_clashing_columns(
            make_corpus(spark, [*PII_CASES, *NON_PII_TEXTS, None, ""] * 3)
        )
    )


@pytest.mark.parametrize("text", PII_CASES)
def test_detects_pii(scanner, text):
    assert [(span.kind, text[span.start : span.end]) for span in scanner(text)] == [
        PII_CASES[text]
    ]


@pytest.mark.parametrize("text", NON_PII_TEXTS, ids=lambda text: text[:20])
def test_no_false_positives_on_non_pii_text(scanner, text):
    assert scanner(text) == []


@pytest.mark.parametrize("announced_by, kinds", [("call", ["phone"]), ("order", [])])
def test_span_without_votes_is_classified_from_spans_with_same_shape(
    spark, announced_by, kinds
):
    scanner = fit_scanner(
        make_corpus(
            spark, [f"{announced_by} 202-555-01{suffix}" for suffix in range(10, 40)]
        )
    )
    assert [span.kind for span in scanner("try 202-555-0199 instead")] == kinds


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=40).map("".join))
def test_base_spans_match_brute_force(scanner, text):
    assert [
        span[:3] for span in scanner(text) if span.base
    ] == brute_force.personal_data_spans(text)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "1.", "a@", "+1", "(", "Aa", "a[at]", "abcd:"]
)
def test_scans_adversarial_input_in_linear_time(unit):
    start_time = time.process_time()
    list(candidates("@ 1 [at] " + unit * 100_000))
    assert time.process_time() - start_time < 10


def test_weak_supervision_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    true_accuracies = np.array([0.95, 0.8, 0.62, 0.6])
    labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < true_accuracies, labels, -labels) * (
        rng.random((50_000, 4)) < 0.8
    )
    estimated_accuracies = estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True), np.full(4, 0.7)
    )
    assert estimated_accuracies == pytest.approx(true_accuracies, abs=0.03)
    weighted_preds = np.sign(compute_vote_posteriors(votes, estimated_accuracies) - 0.5)
    majority_preds = np.sign(votes.sum(axis=1) + 0.1)
    assert (weighted_preds == labels[:, 0]).mean() > (
        majority_preds == labels[:, 0]
    ).mean() + 0.03


def test_redaction_handles_edge_case_rows(spark, scanner):
    long_text = generate_text(1, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "🙂 4111111111111111@x.org!"),
        (None, f"{long_text} 203.0.113.9"),
        (2, ""),
    ]
    docs = with_clashing_columns(table(spark, rows))
    redacted = redact_personal_data(docs, scanner)
    assert redacted.columns == docs.columns
    assert [row.text for row in redacted.sort("doc_id").collect()] == [
        f"{long_text} <IP>",
        None,
        "",
        "",
        "🙂 <EMAIL>!",
    ]
    (overlapping_spans,) = docs.where("doc_id = 3").select(find_spans(scanner)).first()
    assert [span[:3] for span in overlapping_spans] == [
        ("email", 2, 24),
        ("card", 2, 18),
    ]


def test_scanner_fitted_on_empty_corpus_returns_base_spans(spark):
    assert [
        span.kind
        for span in fit_scanner(make_corpus(spark, []))("Maria Schmidt 203.0.113.9")
    ] == ["ip"]
