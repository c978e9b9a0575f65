"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# The operators' internal and output column names, added as extra input columns to test for name collisions.
CLASHING_NAMES = """
    id_hash offset start end anchor core digest kept removed n_bytes node band circle tile n_shingles component_id score
    item_id key count row held_out label answer draw rate copies n_tokens posteriors doc description secrets repeat
""".split()


def generate_text(
    seed: int,
    num_words: int,
    syllables: str = "ba ke lo mi nu pra sto twi zen dor fa gu",
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, replacements: int) -> str:
    """Replace randomly chosen words with unique tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def table(
    spark: SparkSession, rows: Iterable[tuple], **extra_columns: pa.DataType
) -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id``, ``text`` and any extra columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), **extra_columns})
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts))


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "*", *[f"'extra' AS {name}" for name in CLASHING_NAMES], "'extra' AS `with.dot`"
    )
