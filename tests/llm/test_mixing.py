from collections import Counter

import pyarrow as pa
import pytest

from cartlake.llm.mixing import (
    MixtureTargets,
    sample_mixture,
    fit_domain_model,
    compute_mixing_rates,
)
from tests.llm.support import generate_text, table, with_clashing_columns

# Synthetic domains with disjoint vocabularies.
SYLLABLES = {"law": "ba ke lo", "news": "sto twi zen", "code": "fa gu mi"}
DOMAINS = ["law"] * 6 + ["news"] * 3 + ["code"] * 2


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["hot", "hot", "hot", "small", "tiny", "small", None]
    rows = [
        (n, generate_text(n, 30 + n % 50, SYLLABLES[DOMAINS[n % 11]]), sources[n % 7])
        for n in range(2000)
    ]
    return with_clashing_columns(
        table(spark, [*rows, (2000, None, "hot"), (None, "", None)], source=pa.string())
    )


@pytest.fixture(scope="module")
def model(spark, docs):
    labels = [(doc_id, DOMAINS[doc_id % 11]) for doc_id in range(400)] + [
        (1, "law"),
        (500, None),
        (None, "law"),
    ]
    return fit_domain_model(
        docs, spark.createDataFrame(labels, "doc_id long, domain string")
    )


def shares(rows, key_fn, weight_fn):
    totals = Counter()
    for row in rows:
        if row.n_tokens:
            totals[key_fn(row)] += row.n_tokens * weight_fn(row)
    return {
        key: total / sum(row.n_tokens for row in rows) for key, total in totals.items()
    }


def test_true_domain_and_source_shares_match_targets(docs, model):
    targets = MixtureTargets(
        {"law": 2, "news": 4, "code": 4, "absent": 9},
        {"hot": 1, "small": 2, None: 1},
        size=0.8,
    )
    rates_df = compute_mixing_rates(docs, model, targets)
    rows = rates_df.collect()
    assert len(rows) == 2002 and all(
        0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rows
    )
    expected = {
        domain: shares(rows, bool, lambda row: row.rate * row.posteriors[domain])[True]
        for domain in SYLLABLES
    }
    assert expected == pytest.approx(
        {"law": 0.16, "news": 0.32, "code": 0.32}, abs=0.001
    )
    by_true_domain = shares(
        rows, lambda row: DOMAINS[row.doc_id % 11], lambda row: row.copies
    )
    assert by_true_domain == pytest.approx(expected, abs=0.03)
    by_source = shares(
        rows,
        lambda row: row.source if row.source in targets.sources else None,
        lambda row: row.rate,
    )
    assert by_source == pytest.approx({"hot": 0.2, "small": 0.4, None: 0.2}, abs=0.001)
    sample_counts = Counter(
        (row.doc_id, row.copy) for row in sample_mixture(rates_df).collect()
    )
    assert sample_counts == Counter(
        (row.doc_id, copy + 1) for row in rows for copy in range(row.copies)
    )


def test_infeasible_target_is_approximated_within_rate_bounds(docs, model, caplog):
    rows = compute_mixing_rates(
        docs, model, MixtureTargets({"code": 1}, source_exponent=1, max_rate=2)
    ).collect()
    by_true_domain = shares(
        rows, lambda row: DOMAINS[row.doc_id % 11], lambda row: row.rate
    )
    assert by_true_domain == pytest.approx(
        {"code": 4 / 11, "law": 0, "news": 0}, abs=0.02
    )
    assert "misses its target" in caplog.text


def test_mixes_only_by_source_without_domain_labels(spark, docs):
    empty_model = fit_domain_model(
        docs, spark.createDataFrame([], "doc_id long, domain string")
    )
    rows = compute_mixing_rates(
        docs, empty_model, MixtureTargets({}, source_exponent=0)
    ).collect()
    by_source = shares(rows, lambda row: row.source, lambda row: row.rate)
    assert list(by_source.values()) == pytest.approx([0.25] * 4, abs=0.001)


def test_preserves_shares_of_many_equal_sized_sources(spark, model):
    corpus = table(
        spark,
        [(n, generate_text(n, 20), f"host{n % 1000}") for n in range(2000)],
        source=pa.string(),
    )
    rows = compute_mixing_rates(corpus, model, MixtureTargets({})).collect()
    by_source = shares(rows, lambda row: row.source, lambda row: row.rate)
    assert list(by_source.values()) == pytest.approx([0.001] * 1000, rel=0.001)


@pytest.mark.parametrize("by_shuffle", [False, True])
def test_each_long_tail_source_matches_its_target(spark, model, request, by_shuffle):
    if by_shuffle:
        request.getfixturevalue("like_a_cluster")
    sources = [*(f"host{n}" for n in range(1000)), *["hot"] * 500, None]
    doc_specs = [
        (source, 20 + n % 40, syllables)
        for n, source in enumerate(sources)
        for syllables in SYLLABLES.values()
    ]
    rows = [
        (n, generate_text(n, size, syllables), source)
        for n, (source, size, syllables) in enumerate(doc_specs)
    ]
    targets = MixtureTargets({"law": 0.4, "news": 0.3, "code": 0.3})
    rate_rows = compute_mixing_rates(
        table(spark, rows, source=pa.string()), model, targets
    ).collect()
    sqrt_shares = {
        source: share**0.5
        for source, share in shares(
            rate_rows, lambda row: row.source, lambda row: 1
        ).items()
    }
    expected = {
        source: sqrt_share / sum(sqrt_shares.values())
        for source, sqrt_share in sqrt_shares.items()
    }
    assert shares(
        rate_rows, lambda row: row.source, lambda row: row.rate
    ) == pytest.approx(expected, rel=0.001)
    by_domain = {
        domain: shares(rate_rows, bool, lambda row: row.rate * row.posteriors[domain])[
            True
        ]
        for domain in SYLLABLES
    }
    assert by_domain == pytest.approx(targets.domains, abs=0.001)


def test_rows_with_null_ids_are_sampled_independently(spark, model):
    null_id_docs = table(
        spark,
        [(None, generate_text(seed, 20), "a") for seed in range(1000)],
        source=pa.string(),
    )
    assert (
        440
        < sample_mixture(
            compute_mixing_rates(null_id_docs, model, MixtureTargets({}, size=0.5))
        ).count()
        < 560
    )


def test_handles_long_duplicate_and_null_texts(spark, model):
    rows = [(1, generate_text(1, 200_000), "a"), (2, "ba ke", "a"), (2, "ba ke", "a")]
    rate_rows = (
        compute_mixing_rates(
            table(spark, rows, source=pa.string()), model, MixtureTargets({})
        )
        .sort("doc_id")
        .collect()
    )
    assert rate_rows[0].n_tokens == 200_000 and rate_rows[1] == rate_rows[2]
    null_text_docs = table(spark, [(1, None, None)], source=pa.string())
    assert (
        compute_mixing_rates(null_text_docs, model, MixtureTargets({"law": 1}))
        .first()
        .rate
        == 1
    )
