import numpy as np
from pyspark.sql.functions import col
from xxhash import xxh3_64_intdigest

from cartlake.llm import fingerprints
from cartlake.llm.fingerprints import (
    containment,
    fingerprint,
    fingerprint_to_hex,
    compute_gear_hashes,
)
from tests.llm.support import make_corpus, generate_text, with_clashing_columns

GEAR_TABLE = [
    int(compute_gear_hashes(np.array([byte], np.uint8))[0]) for byte in range(256)
]


def reference_chunks(data):
    """Yield content-defined chunks using the standard bytewise loop, resetting the rolling hash for each chunk."""
    start = rolling_hash = 0
    for end, byte in enumerate(data, 1):
        rolling_hash = ((rolling_hash << 1) + GEAR_TABLE[byte]) % 2**16
        size = end - start
        zero_bits = 6 if size <= fingerprints.NORMAL_CHUNK else 4
        is_boundary = (
            size >= fingerprints.SHORTEST_CHUNK and rolling_hash >> 16 - zero_bits == 0
        )
        if is_boundary or size == fingerprints.LONGEST_CHUNK or end == len(data):
            yield data[start:end]
            start, rolling_hash = end, 0


def likeness(spark, pairs):
    df = spark.createDataFrame(pairs, "part string, whole string").select(
        fingerprint("part"), fingerprint("whole")
    )
    return [
        row[0]
        for row in df.toDF("part", "whole")
        .select(containment("part", "whole"))
        .collect()
    ]


def test_fingerprints_match_reference_chunking(spark):
    texts = [
        None,
        "",
        "a",
        "é" * 5000,
        generate_text(1, 300),
        generate_text(1, 300),
        generate_text(2, 200_000),
    ]
    docs = with_clashing_columns(make_corpus(spark, texts)).withColumn(
        "chunks", fingerprint("text")
    )
    for row in docs.select(
        "doc_id", fingerprint_to_hex(col("chunks")).alias("printed")
    ).collect():
        chunks = set(reference_chunks((texts[row.doc_id] or "").encode()))
        assert row.printed == "".join(
            sorted(
                f"{xxh3_64_intdigest(chunk) >> 8:014x}{len(chunk):02x}"
                for chunk in chunks
            )
        )


def test_containment_is_shift_resistant_and_length_weighted(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 3000)
    shifted, subset, superset, unrelated = likeness(
        spark,
        [
            (text, "x" + text),
            (text, other_text + text),
            (other_text + text, text),
            (text, other_text),
        ],
    )
    assert (
        shifted > 0.98 and subset > 0.98 and 0.47 < superset < 0.53 and unrelated == 0
    )


def test_containment_of_empty_texts(spark):
    assert likeness(spark, [(None, ""), ("", "a"), ("a", ""), ("a", "a")]) == [
        1,
        0,
        0,
        1,
    ]


def test_handles_empty_dataframe_and_non_string_null_column(spark):
    assert make_corpus(spark, []).select(fingerprint("text")).collect() == []
    assert spark.sql("SELECT int(NULL) AS text").select(
        fingerprint("text")
    ).first() == ([],)
