"""End-to-end tests of the corpus queries and pipeline on full tables."""

import hashlib
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cartlake.llm import queries
from cartlake.llm.__main__ import main
from cartlake.llm.tables import read_table
from cartlake.scratch import materialize
from tests.llm import brute_force, support
from tests.support import assert_rows

TABLES = ("documents", "benchmark", "labels")


@pytest.fixture(scope="module")
def tiny_export(data_folder):
    return str(data_folder / "sf0.001")


def column(export_dir, name="text", table="documents"):
    arrow_table = pq.read_table(f"{export_dir}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[name].to_pylist()))


def find_contaminated_docs(export_dir, texts):
    """Return the IDs of documents that contain a full benchmark item as a contiguous word sequence."""

    def normalize(text):
        return " ".join(["", *re.findall(r"\w+", text.lower()), ""])

    items = [normalize(item) for item in column(export_dir, table="benchmark").values()]
    return {
        doc_id
        for doc_id, normalized in zip(texts, map(normalize, texts.values()))
        if any(item in normalized for item in items)
    }


def test_repeated_text(spark, tiny_export):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force.repeats(
            column(tiny_export).items(), 400
        )
    ]
    assert_rows(queries.repeated_text(spark, tiny_export), expected)


def test_removes_duplicate_passage_and_preserves_unique_text(spark, tmp_path):
    passage = support.generate_text(1, 200)[:400]
    unique_text = support.generate_text(2, 200) + " ação 🙂"
    texts = [f"<{passage}é one", f"[{passage}è two", unique_text, None]
    support.make_corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.text_without_repeats(spark, str(tmp_path))
    assert result_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "text",
    ]

    # Both accented letters share a leading UTF-8 byte, which is removed along with the passage.
    remaining = ["<\ufffd one", "[\ufffd two", unique_text, ""]
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
            remaining[doc_id],
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force.repeats(
            enumerate(texts), 400
        )
    ]
    assert_rows(result_df, expected)


def test_near_duplicates(spark, small_export):
    expected = brute_force.near_duplicate_groups(column(small_export).items(), 85)
    assert_rows(queries.near_duplicates(spark, small_export), expected)


def test_language_model_scores(spark, tiny_export):
    expected = brute_force.scores(
        column(tiny_export).items(),
        lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2,
        4,
    )
    assert_rows(queries.language_model_scores(spark, tiny_export), expected)


@pytest.mark.parametrize(
    "query, base_spans",
    [
        (queries.personal_data, brute_force.personal_data_spans),
        (queries.secrets, brute_force.secret_spans),
    ],
)
def test_span_reports(spark, small_export, query, base_spans):
    texts = column(small_export)
    rows = query(spark, small_export).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected_spans = base_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in expected_spans]
        counts = Counter(
            {
                name[2:]: count
                for name, count in row.asDict().items()
                if name.startswith("n_")
            }
        )
        assert counts == Counter(kind for kind, _, _ in expected_spans)
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(serialized_spans)


def test_benchmark_contamination(spark, small_export):
    flagged = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, small_export).collect()
        if row.contaminated
    }
    verbatim = find_contaminated_docs(small_export, column(small_export))
    assert verbatim and verbatim <= flagged and len(flagged) <= 1.1 * len(verbatim)


def test_held_out_languages(spark, small_export):
    true_langs = column(small_export, "lang")
    held_out = [
        row for row in queries.languages(spark, small_export).collect() if row.held_out
    ]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in true_langs if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    accuracy = sum(row.lang_pred == true_langs[row.doc_id] for row in held_out) / len(
        held_out
    )
    assert accuracy > 0.98 and sum(row.score for row in held_out) / len(
        held_out
    ) == pytest.approx(accuracy, abs=0.03)


def test_mixture_rates(spark, small_export):
    rows = queries.mixture_rates(spark, small_export).collect()
    for domain, share in queries.TRAINING_MIX.domains.items():
        tokens = sum(row.rate * row.n_tokens * row[f"p_{domain}"] for row in rows)
        assert tokens / sum(row.n_tokens for row in rows) == pytest.approx(
            share, abs=0.002
        )


def test_pipeline_stage_outputs(spark, small_export):
    docs = read_table(spark, small_export, "documents")
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, small_export))
        stage_outputs.append({row.doc_id: row.text for row in docs.collect()})
    identified, deduplicated, decontaminated, redacted, mixed = stage_outputs
    assert len(identified) > 0.98 * len(column(small_export))
    assert set(deduplicated) == {
        row[0]
        for row in brute_force.near_duplicate_groups(identified.items(), 80)
        if row[3]
    }
    assert not find_contaminated_docs(small_export, decontaminated) and len(
        deduplicated
    ) - len(decontaminated) <= 1.1 * len(
        find_contaminated_docs(small_export, deduplicated)
    )
    for doc_id, text in decontaminated.items():
        assert (redacted[doc_id] != text) == bool(brute_force.personal_data_spans(text))
        assert not brute_force.personal_data_spans(redacted[doc_id])
    assert (
        mixed.items() < redacted.items()
        and docs.where("n_chars != length(text)").isEmpty()
    )
    end_to_end_df = corpus_pipeline.run(spark, small_export)
    assert_rows(
        end_to_end_df.select("doc_id", "copy"), docs.select("doc_id", "copy").collect()
    )


def test_pipeline_handles_nulls_duplicates_and_extra_columns(
    spark, tiny_export, tmp_path, like_a_cluster
):
    for table in TABLES:
        df = read_table(spark, tiny_export, table)
        null_injection_exprs = [
            f"IF(pmod(hash(*, '{name}'), 10) = 0, NULL, {name}) AS {name}"
            for name in df.columns
        ]
        dirty_df = df.selectExpr(
            *null_injection_exprs, "1 AS score", "2 AS rate", "3 AS row", "4 AS domain"
        )
        dirty_df.union(dirty_df).write.parquet(str(tmp_path / f"{table}.parquet"))
    mixed = (
        corpus_pipeline.run(spark, str(tmp_path)).where("doc_id IS NOT NULL").collect()
    )
    assert len(mixed) == len({(row.doc_id, row.copy) for row in mixed}) > 50
    assert all(
        row.text and (row.score, row.row, row.domain) == (1, 3, 4) for row in mixed
    )


def test_unlabelled_corpus_keeps_texts_with_letters(spark, tiny_export):
    texts = [None, "", "12 + 34", "some words", "some words"]
    docs = support.with_clashing_columns(support.make_corpus(spark, texts)).selectExpr(
        "*", "string(NULL) AS lang"
    )
    filtered_df = corpus_pipeline.identify_languages(spark, docs, tiny_export)
    assert filtered_df.columns == docs.columns and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == [3, 4]


@pytest.mark.parametrize("query", [*queries.JOBS, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tiny_export, tmp_path, query):
    for table in TABLES:
        pq.write_table(
            pq.read_table(f"{tiny_export}/{table}.parquet")[:0],
            tmp_path / f"{table}.parquet",
        )
    assert query(spark, str(tmp_path)).collect() == []


def test_cli_writes_output(spark, tiny_export, tmp_path):
    main(["secrets", "--data", tiny_export, "--output", str(tmp_path / "found")])
    assert spark.read.parquet(str(tmp_path / "found")).count() == len(
        column(tiny_export)
    )
