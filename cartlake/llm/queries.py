"""Jobs that run each operator with production settings on a directory of ``documents``, ``benchmark`` and ``labels``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, try_element_at

from cartlake.llm import pii_candidates, secret_scan
from cartlake.llm.classifier import TextClassifier
from cartlake.llm.decontamination import contamination_report
from cartlake.llm.language_id import fit_language_model, detect_language
from cartlake.llm.mixing import MixtureTargets, fit_domain_model, compute_mixing_rates
from cartlake.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from cartlake.llm.pii import fit_scanner
from cartlake.llm.repeats import remove_repeats
from cartlake.llm.scoring import score_documents
from cartlake.llm.spans import find_spans
from cartlake.llm.tables import is_held_out, read_table

# Mostly clean prose, with enough of the other domains for a model to recognize them. Sources are weighted by sqrt(size).
TRAINING_MIX = MixtureTargets(
    domains={"clean": 0.9, "low_quality": 0.07, "toxic": 0.03}
)

# More than 50 consecutive matching words count as a duplicate, regardless of byte length.
PASSAGE_WORDS = 51

_REMOVAL_REPORT_COLUMNS = (
    "doc_id",
    "n_bytes",
    "n_bytes - length(kept) AS n_removed",
    "bigint(size(removed)) AS n_spans",
    "sha2(kept, 256) AS kept_sha256",
    "make_valid_utf8(string(kept)) AS text",
)


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's coverage by duplicate substrings of 400+ bytes, and a digest of the remaining bytes."""
    return text_without_repeats(spark, data_dir).drop("text")


def text_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``repeated_text`` plus the deduplicated text. Characters split by a removal become U+FFFD."""
    return remove_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        *_REMOVAL_REPORT_COLUMNS
    )


def repeats_and_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``text_without_repeats`` plus each document's coverage by duplicate passages of over 50 words."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), passage_words=PASSAGE_WORDS
    ).selectExpr(
        *_REMOVAL_REPORT_COLUMNS,
        "aggregate(passages, 0L, (words, passage) -> words + passage.end - passage.start) AS n_repeated_words",
        "bigint(size(passages)) AS n_passages",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report each document's closest match."""
    return contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document."""
    docs = read_table(spark, data_dir, "documents")
    return _build_span_report(
        docs.select("doc_id", find_spans(fit_scanner(docs))), pii_candidates.BASE_KINDS
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under models trained on six sevenths of the corpus."""
    return score_documents(
        read_table(spark, data_dir, "documents"), is_held_out(folds=7, fold=2)
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(folds=4, fold=2)
    predicted = detect_language(fit_language_model(docs.where(~held_out))).alias(
        "predicted"
    )
    return docs.select("doc_id", held_out.alias("held_out"), predicted).select(
        "doc_id", "held_out", "predicted.*"
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans in each document."""
    scanned = secret_scan.with_secrets(read_table(spark, data_dir, "documents"))
    return _build_span_report(
        scanned.select("doc_id", "secrets"), secret_scan.BASE_KINDS
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a shingle similarity threshold of 85%."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's domain probabilities and its sampling rate in the training mix."""
    rates = compute_mixing_rates(
        read_table(spark, data_dir, "documents"),
        fit_quality_model(spark, data_dir),
        TRAINING_MIX,
    )
    probability_cols = [
        try_element_at("posteriors", lit(domain)).alias(f"p_{domain}")
        for domain in TRAINING_MIX.domains
    ]
    return rates.select(
        "doc_id", "source", "n_tokens", *probability_cols, "rate", "copies"
    )


def fit_quality_model(spark: SparkSession, data_dir: str) -> TextClassifier:
    """Train a classifier for the ``TRAINING_MIX`` domains. The toxic label takes precedence over quality."""
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id",
        """CASE
            WHEN toxic = 1 THEN 'toxic'
            WHEN toxic = 0 AND quality = 0 THEN 'low_quality'
            WHEN toxic = 0 AND quality = 1 THEN 'clean'
        END AS domain""",
    )
    return fit_domain_model(read_table(spark, data_dir, "documents"), labels)


def _build_span_report(doc_spans: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Summarize (id, spans) rows as base span counts by kind, a digest of the base spans, and all spans serialized."""

    def serialize_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return (
        doc_spans.toDF("doc_id", "found")
        .selectExpr("*", "filter(found, span -> span.base) AS base")
        .selectExpr(
            "doc_id",
            *[
                f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
                for kind in base_kinds
            ],
            f"sha2({serialize_spans_sql('base')}, 256) AS base_sha256",
            f"{serialize_spans_sql('found')} AS spans",
        )
    )


JOBS = (
    repeated_text,
    text_without_repeats,
    repeats_and_passages,
    benchmark_contamination,
    personal_data,
    language_model_scores,
    languages,
    secrets,
    near_duplicates,
    mixture_rates,
)
