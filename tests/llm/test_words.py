import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm.batches import SLICE_BYTES, map_groups, iter_slices
from cartlake.llm.words import hash_alphanumeric_tokens, ngrams, hash_whitespace_tokens

TEXTS = st.lists(
    st.text("aAbÉé \t\n\x0b\0\x1c\xa0", max_size=60)
    | st.text("ab", min_size=30, max_size=50),
    max_size=6,
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_token_hashes_match_iff_tokens_match(texts):
    hashed = hash_whitespace_tokens(pa.array(["cut off", *texts])[1:])
    expected = [
        re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower()) for text in texts
    ]
    assert hashed.sizes.tolist() == [len(tokens) for tokens in expected]
    tokens = sum(expected, [])
    hashes = hashed.values.tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_ngrams_respect_text_boundaries_and_token_order():
    bigrams = ngrams(hash_whitespace_tokens(pa.array(["a b a", "", "b", "a b"])), 2)
    assert bigrams.sizes.tolist() == [2, 0, 0, 1]
    assert bigrams[0][0] == bigrams[3][0] != bigrams[0][1]


def test_alphanumeric_tokens_ignore_case_and_punctuation_and_split_unspaced_scripts():
    hashes = hash_alphanumeric_tokens(
        pa.array(["«Élan», the—END!! 你好", "élan the end 你 好"])
    )
    assert len(hashes[0]) == 5 and hashes[0].tolist() == hashes[1].tolist()


def test_slices_cover_all_rows_and_are_bounded():
    texts = pa.array([""] * 20_000 + ["x" * 300_000] * 10)
    slices = list(iter_slices(texts))
    assert [
        row for row_slice in slices for row in range(row_slice.start, row_slice.stop)
    ] == list(range(len(texts)))
    assert max(row_slice.stop - row_slice.start for row_slice in slices) <= 4096
    assert (
        max(sum(map(len, texts[row_slice].to_pylist())) for row_slice in slices)
        <= SLICE_BYTES + 300_000
    )


def test_map_groups_does_not_split_groups_across_batches_or_slices(spark):
    df = spark.range(30_000).selectExpr(
        "IF(id < 15000, 0, id % 7) AS key", "repeat('x', 100) AS text"
    )
    counts_df = map_groups(
        df,
        "key",
        lambda batch: batch["key"].value_counts().flatten(),
        "key long, count long",
    )
    assert sorted(counts_df.collect()) == sorted(df.groupBy("key").count().collect())
