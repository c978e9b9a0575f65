import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from cartlake.llm import ppm
from cartlake.llm.scoring import score_documents
from tests.llm import brute_force
from tests.llm.support import make_corpus, generate_text, table, with_clashing_columns
from tests.support import assert_rows


@pytest.mark.parametrize(
    "order, cached_keys", [(0, 2**19), (4, 2**19), (4, 100), (6, 0)]
)
def test_scores_match_reference_trie_regardless_of_cache_size(
    spark, order, cached_keys
):
    texts = [
        None,
        "",
        "Ünseen bytes 🙂\0",
        " \t",
        "A a\nB",
        generate_text(1, 100_000),
        *[generate_text(seed, 60) for seed in range(20)],
    ]
    rows = [*enumerate(texts), (7, texts[7]), (None, "no id")]
    docs = with_clashing_columns(table(spark, rows))
    scores = score_documents(docs, col("doc_id") % 4 == 2, order, cached_keys)
    assert_rows(
        scores,
        brute_force.scores(
            rows, lambda doc_id: doc_id is not None and doc_id % 4 == 2, order
        ),
    )


def test_next_byte_probabilities_sum_to_one_for_each_context(spark):
    counts = Counter(
        context + bytes([byte])
        for context, byte in brute_force.steps(generate_text(1, 500), 3)
    )
    contexts = [b"pra", b"xra", b"xyz", b"a b"]
    ngrams = {
        *counts,
        *(
            context + bytes([byte])
            for context in contexts
            for byte in range(ppm.ALPHABET_SIZE)
        ),
    }
    rows = [(int.from_bytes(ngram, "little"), counts[ngram]) for ngram in ngrams]
    counts_df = spark.createDataFrame(rows, "key long, count long")
    totals = Counter()
    for row in ppm.with_log_probability(counts_df, 3).collect():
        totals[row.key.to_bytes(4, "little")[:3]] += 10**row.log_probability
    assert [totals[context] for context in contexts] == pytest.approx([1] * 4)


def test_byte_distribution_is_uniform_without_training_rows(spark):
    assert_rows(
        score_documents(make_corpus(spark, ["ab"]), lit(True)),
        [(0, True, 2, 0, 0, 0.0, -3 * math.log10(256))],
    )
