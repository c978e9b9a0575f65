"""Build a training mix from raw documents: filter by language, deduplicate, decontaminate, redact PII, and resample.

Each stage takes the SparkSession, the previous stage's output DataFrame, and the directory of the corpus tables.
Stages never truncate text, empty input yields empty output, and extra columns are preserved unless the final stage
overwrites them.
Run it with ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cartlake.llm.decontamination import decontaminate
from cartlake.llm.language_id import fit_language_model, filter_by_language_confidence
from cartlake.llm.mixing import sample_mixture, compute_mixing_rates
from cartlake.llm.near_duplicates import drop_near_duplicates
from cartlake.llm.pii import fit_scanner, redact_personal_data
from cartlake.llm.queries import TRAINING_MIX, fit_quality_model
from cartlake.llm.tables import read_table, workspace
from cartlake.scratch import materialize
from cartlake.session import build_session


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the corpus's labelled languages.

    Rows whose text is null, empty or has no letters are dropped. Rows with a null ``lang`` and duplicate rows are
    classified like any other. If ``lang`` is null in every row, all documents containing a letter are kept.
    """
    return filter_by_language_confidence(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster.

    Rows with no words or a null ID are never treated as duplicates. Rows with the same ID and text are deduplicated.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item.

    Each row's text is checked independently, regardless of its ID. Rows with null or empty text are kept, and no rows
    are dropped if the benchmark is empty.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. All rows are kept; null text remains null."""
    return redact_personal_data(docs, fit_scanner(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target token shares for sources and quality domains.

    Sets ``n_tokens``, ``rate``, ``copies`` and ``copy``. A null source is treated as its own source, null or empty
    text has zero tokens, and duplicate rows get the same sampling outcome.
    """
    return sample_mixture(
        compute_mixing_rates(docs, fit_quality_model(spark, sf_dir), TRAINING_MIX)
    ).drop("posteriors")


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_copies),
    ("pii_redaction", redact),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = STAGES
    with workspace(spark) as scratch_dir:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir), scratch_dir)
        return materialize(last_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data",
        help="folder with documents.parquet, benchmark.parquet and labels.parquet",
    )
    parser.add_argument("output", help="new folder for the training mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
