import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm.batches import SLICE_BYTES
from cartlake.llm.repeats import remove_repeats
from cartlake.llm.suffix_sort import deep_shallow_argsort
from tests.llm import brute_force
from tests.llm.support import make_corpus, generate_text, table, with_clashing_columns


def assert_matches_brute_force(docs, rows, min_bytes, **options):
    results = remove_repeats(docs, min_bytes, **options).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in results
    ]
    assert Counter(actual) == Counter(brute_force.repeats(rows, min_bytes))


def assert_passages_match_brute_force(docs, rows, min_words, **options):
    results = remove_repeats(docs, passage_words=min_words, **options).collect()
    passages = [(row.doc_id, tuple(map(tuple, row.passages))) for row in results]
    assert Counter(passages) == Counter(brute_force.passages(rows, min_words))
    removals = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in results
    ]
    assert Counter(removals) == Counter(brute_force.repeats(rows, 400))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([0, 15, 16, 17, 40]), st.text("ab\0", max_size=12))
    )
)
def test_deep_shallow_argsort_orders_bytes_lexicographically(suffix_specs):
    suffixes = [
        b"a" * prefix_length + tail.encode() for prefix_length, tail in suffix_specs
    ]
    order = deep_shallow_argsort(suffixes)
    assert sorted(order) == list(range(len(suffixes)))
    assert [suffixes[index] for index in order] == sorted(suffixes)


def test_handles_edge_case_rows_and_exact_threshold(spark):
    passage = generate_text(1, 200)
    long_text = generate_text(2, 20_000)
    rows = [
        (1, f"<{passage[:400]}>"),
        (2, f"[{passage[:400]}]"),
        (3, f"<{passage[500:899]}>"),
        (4, f"[{passage[500:899]}]"),
        (5, None),
        (6, ""),
        (7, "é" * 201),
        (8, "x" * 400),
        (9, "start " + "abc" * 40_000 + " end"),
        (10, long_text + long_text[32_000:34_000]),
        (11, generate_text(3, 100)),
        (11, generate_text(3, 100)),
        (12, generate_text(4, 100) + generate_text(5, 100)),
        (12, generate_text(6, 100)),
        (None, "ü" + generate_text(5, 100)),
        (None, generate_text(7, 100)),
    ]
    assert_matches_brute_force(with_clashing_columns(table(spark, rows)), rows, 400)


def test_matches_do_not_cross_document_boundaries(spark):
    passage = generate_text(1, 200)[:600]
    docs = make_corpus(
        spark,
        [
            generate_text(2, 80) + passage[:300],
            passage[300:] + generate_text(3, 80),
            passage,
        ],
    )
    assert (
        remove_repeats(docs.coalesce(1).sort("doc_id"))
        .where("size(removed) > 0")
        .isEmpty()
    )


@pytest.mark.parametrize("size, bucket_pieces", [(3, 1000), (14, 1000), (60, 3)])
def test_deduplicates_overlapping_excerpts_with_and_without_bucket_splits(
    spark, like_a_cluster, size, bucket_pieces
):
    rng = random.Random(size)
    source = "".join(rng.choices("ab", k=600))

    def sample_excerpt():
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(1, 2 * size)] + rng.choice("abcdé")

    rows = [
        (doc_id, "".join(sample_excerpt() for _ in range(rng.randint(0, 4))))
        for doc_id in range(60)
    ]
    assert_matches_brute_force(
        table(spark, rows), rows, size, bucket_pieces=bucket_pieces
    )


def test_deduplicates_passage_shared_by_all_documents_using_small_buckets(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 70)} {generate_text(-1000, 66)} {generate_text(500 + doc_id, 70)}",
        )
        for doc_id in range(150)
    ]
    assert_matches_brute_force(table(spark, rows), rows, 400, bucket_pieces=10)


def test_min_bytes_must_be_positive(spark):
    with pytest.raises(ValueError, match="min_bytes"):
        remove_repeats(make_corpus(spark, []), 0)


def test_passage_detection_handles_edge_case_rows_and_exact_threshold(spark):
    words = generate_text(1, 200).split()
    long_text = generate_text(2, 8000)
    rows = [
        (1, " ".join(["one", *words[:51], "two"])),
        (2, "\r\n\t".join(["three", *words[:51], "four"]).upper()),
        (3, " ".join(["five", *words[100:150], "six"])),
        (4, " ".join(["seven", *words[100:150], "eight"])),
        (5, None),
        (6, " \n "),
        (7, "é " * 52),
        (8, "x " * 51),
        (9, "start " + "a b c " * 9000 + "middle " + "d " * 9000 + "end"),
        (10, " ".join([long_text, *long_text.split()[6520:6580]])),
        (11, generate_text(3, 100)),
        (11, generate_text(3, 100)),
        (12, f"{generate_text(4, 100)} {generate_text(5, 51)}"),
        (12, generate_text(6, 100)),
        (None, f"ü {generate_text(5, 51)}"),
        (None, generate_text(7, 100)),
    ]
    assert_passages_match_brute_force(
        with_clashing_columns(table(spark, rows)), rows, 51
    )


def test_passages_exclude_variable_words_in_templated_text(spark, like_a_cluster):
    rows = [
        (
            doc_id,
            f"a{doc_id} {generate_text(1, 51)} b{doc_id} {generate_text(2, 51)} c{doc_id}",
        )
        for doc_id in range(600)
    ]
    assert_passages_match_brute_force(table(spark, rows), rows, 51, bucket_pieces=10)


def test_finds_passages_in_every_slice_of_large_batch(spark):
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 600)} {generate_text(1000 + doc_id % 150, 55)}",
        )
        for doc_id in range(300)
    ]
    assert sum(len(text) for _, text in rows) > SLICE_BYTES
    results = remove_repeats(table(spark, rows).coalesce(1), passage_words=51).collect()
    assert {row.doc_id: tuple(map(tuple, row.passages)) for row in results} == dict(
        brute_force.passages(rows, 51)
    )


def test_passage_words_must_be_positive(spark):
    with pytest.raises(ValueError, match="passage_words"):
        remove_repeats(make_corpus(spark, []), passage_words=0)
