from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    MatchCriteria,
    contamination_report,
    decontaminate,
    find_benchmark_matches,
    compute_score_upper_bounds,
    smith_waterman,
)
from cartlake.llm.ragged import Ragged
from cartlake.llm.sieve import BloomFilter
from cartlake.llm.words import hash_alphanumeric_tokens
from tests.llm.support import (
    make_corpus,
    replace_random_words,
    generate_text,
    table,
    with_clashing_columns,
)

BENCHMARK_ITEMS = [generate_text(100 + i, 40) for i in range(5)]
WORDS = st.lists(st.integers(0, 3), max_size=12)


def benchmark(spark, texts):
    return make_corpus(spark, texts).withColumnRenamed("doc_id", "item_id")


def embed_in_document(passage, seed):
    return f"{generate_text(seed, 150)} {passage} {generate_text(1000 + seed, 150)}"


@settings(deadline=None, database=None)
@given(WORDS, WORDS)
def test_smith_waterman_matches_naive_implementation(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_token in enumerate(item):
        for j, passage_token in enumerate(passage):
            diagonal = scores[i, j] + (
                MATCH if item_token == passage_token else MISMATCH
            )
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
            )
    assert smith_waterman(np.array(item), np.array(passage))[0] == scores.max()


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(WORDS, WORDS.filter(len)), min_size=1, max_size=5))
def test_alignment_score_never_exceeds_upper_bound(pairs):
    items, passages = (
        Ragged.of_sizes(np.array(sum(side, []), int) << 8, list(map(len, side)))
        for side in zip(*pairs)
    )
    for i, bound in enumerate(compute_score_upper_bounds(items, passages)):
        assert (
            smith_waterman(items[i], passages[i])[0]
            <= bound
            <= MATCH * np.isin(passages[i], items[i]).sum()
        )


def test_flags_only_verbatim_edited_and_partial_copies(spark):
    words = BENCHMARK_ITEMS[3].split()
    texts = [
        embed_in_document(BENCHMARK_ITEMS[0], 1),
        embed_in_document(BENCHMARK_ITEMS[1].upper().replace(" ", "!! "), 2),
        embed_in_document(
            replace_random_words(BENCHMARK_ITEMS[2], seed=3, replacements=10), 3
        ),
        embed_in_document(
            " ".join(
                word if i % 5 else f"really quite {word}"
                for i, word in enumerate(words)
            ),
            4,
        ),
        embed_in_document(" ".join(BENCHMARK_ITEMS[4].split()[20:33]), 5),
        embed_in_document(" ".join(words[:7]), 6),
        embed_in_document(" ".join(reversed(words)), 7),
        generate_text(8, 3000),
    ]
    report = sorted(
        contamination_report(
            make_corpus(spark, texts), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
    )
    assert [row.item_id for row in report] == [0, 1, 2, 3, 4, None, None, None]
    assert [row.contaminated for row in report] == [True] * 5 + [False] * 3
    assert (
        report[0].similarity == report[1].similarity == 1 > report[2].similarity > 0.5
    )


def test_finds_edited_copy_with_high_document_frequency(spark):
    edited_item = " ".join(
        word if i % 4 else "other" for i, word in enumerate(BENCHMARK_ITEMS[0].split())
    )
    texts = [
        embed_in_document(edited_item if seed % 3 == 0 else "", 2000 + seed)
        for seed in range(300)
    ]
    assert (
        find_benchmark_matches(
            make_corpus(spark, texts), benchmark(spark, BENCHMARK_ITEMS)
        ).count()
        == 100
    )


@pytest.mark.parametrize("broadcast_words", [0, 2**20])
def test_finds_frequent_copies_with_few_intact_trigrams(spark, broadcast_words):
    # These synthetic edits leave four, five and one intact trigrams, respectively.
    edits = [(15, {3, 7, 11}), (20, {3, 7, 11, 15, 19}), (15, {3, 6, 9, 12})]
    items = [generate_text(300 + i, size) for i, (size, _) in enumerate(edits)]
    edited_items = [
        " ".join(
            "other" if i in edit_positions else word
            for i, word in enumerate(item.split())
        )
        for item, (_, edit_positions) in zip(items, edits)
    ]
    docs = make_corpus(
        spark,
        [embed_in_document(edited_items[seed % 3], 2000 + seed) for seed in range(300)],
    )
    matches = find_benchmark_matches(
        docs, benchmark(spark, items), broadcast_words=broadcast_words
    ).collect()
    expected = [(doc_id, doc_id % 3, [21, 26, 18][doc_id % 3]) for doc_id in range(300)]
    assert sorted((row.doc_id, row.item_id, row.score) for row in matches) == expected


def test_finds_copies_when_all_items_share_a_prefix(spark):
    items = [
        f"which of the following {generate_text(5000 + i, 20)}" for i in range(500)
    ]
    texts = [
        f"{generate_text(seed, 20)} {'which of the following' if seed % 7 else items[seed]}"
        for seed in range(300)
    ]
    matches = find_benchmark_matches(
        make_corpus(spark, texts).coalesce(1), benchmark(spark, items)
    ).collect()
    assert sorted((row.doc_id, row.item_id) for row in matches) == [
        (doc_id, doc_id) for doc_id in range(0, 300, 7)
    ]


def test_common_phrase_is_not_used_as_alignment_seed(spark):
    texts = [
        embed_in_document("which of the following", 2000 + seed) for seed in range(50)
    ]
    items = benchmark(spark, [f"which of the following {BENCHMARK_ITEMS[0]}"])
    lenient_criteria = MatchCriteria(0, 1, 1)
    assert find_benchmark_matches(
        make_corpus(spark, texts), items, lenient_criteria
    ).isEmpty()
    assert (
        find_benchmark_matches(
            make_corpus(spark, texts[:5]), items, lenient_criteria
        ).count()
        == 5
    )


def test_seeded_alignment_has_high_recall_against_full_alignment(spark):
    items = [generate_text(100 + i, 15 + i) for i in range(40)]
    edited_items = [
        replace_random_words(item, seed, len(item.split()) * (seed % 7) // 16)
        for seed, item in enumerate(items * 5)
    ]
    texts = [
        embed_in_document(edited_item, 2000 + seed)
        for seed, edited_item in enumerate(edited_items)
    ]
    item_tokens = hash_alphanumeric_tokens(pa.array(items * 5))
    doc_tokens = hash_alphanumeric_tokens(pa.array(texts))
    min_scores = MatchCriteria().least_scores(item_tokens.sizes)
    expected = {
        i
        for i in range(200)
        if smith_waterman(item_tokens[i], doc_tokens[i])[0] >= min_scores[i]
    }
    actual = {
        row.doc_id
        for row in find_benchmark_matches(
            make_corpus(spark, texts), benchmark(spark, items)
        ).collect()
    }
    assert actual <= expected and len(actual) >= 0.99 * len(expected) > 150


@pytest.mark.parametrize("broadcast_words", [100, 2**20])
def test_finds_matches_above_and_below_broadcast_threshold(spark, broadcast_words):
    matches = find_benchmark_matches(
        make_corpus(spark, BENCHMARK_ITEMS),
        benchmark(spark, BENCHMARK_ITEMS),
        broadcast_words=broadcast_words,
    )
    expected = [(i, i, 80, 1.0, 40) for i in range(5)]
    assert sorted(map(tuple, matches.drop("text_hash").collect())) == expected


def test_broadcast_and_shuffle_joins_produce_same_alignments(spark, like_a_cluster):
    long_item = generate_text(9, 900)
    texts = [
        embed_in_document(
            replace_random_words(BENCHMARK_ITEMS[seed % 5], seed, seed % 12),
            2000 + seed,
        )
        for seed in range(60)
    ]
    texts += [
        None,
        "",
        f"{BENCHMARK_ITEMS[1]} {generate_text(7, 300)} {BENCHMARK_ITEMS[1]}",
        embed_in_document(replace_random_words(long_item, 1, 200), 8),
        long_item[:999],
    ]
    docs = table(
        spark,
        [
            *enumerate(texts),
            (None, BENCHMARK_ITEMS[0]),
            (None, BENCHMARK_ITEMS[2]),
            *[(3, BENCHMARK_ITEMS[4])] * 30,
        ],
    )
    items = benchmark(
        spark, [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[0], None, "two words", long_item]
    )
    lenient_criteria = MatchCriteria(0, 1, 1)
    broadcast_matches = Counter(
        find_benchmark_matches(docs, items, lenient_criteria).collect()
    )
    shuffle_matches = Counter(
        find_benchmark_matches(
            docs, items, lenient_criteria, broadcast_words=0
        ).collect()
    )
    assert shuffle_matches == broadcast_matches and len(broadcast_matches) > len(texts)


def test_keeps_clean_document_sharing_id_with_contaminated_document(spark):
    clean_rows = [(None, generate_text(1, 60)), (7, generate_text(2, 60)), (7, None)]
    docs = table(
        spark, [*clean_rows, (None, BENCHMARK_ITEMS[0]), (7, BENCHMARK_ITEMS[1])]
    )
    items = benchmark(spark, BENCHMARK_ITEMS)
    clean_docs = decontaminate(
        docs.selectExpr("*", "0 AS copying", "0 AS text_hash"), items
    )
    assert Counter(row[:2] for row in clean_docs.collect()) == Counter(clean_rows)
    assert contamination_report(docs, items).where("contaminated").count() == 2


@pytest.mark.parametrize("expected, most_strangers", [(5000, 100), (10, 100_000)])
def test_bloom_filter_has_no_false_negatives_even_over_capacity(
    spark, expected, most_strangers
):
    members, non_members = np.split(
        np.random.default_rng(1).integers(-(2**63), 2**63, 105_000), [5000]
    )
    bloom_filter = BloomFilter.of(
        spark.createDataFrame(pa.table({"value": members})), "value", expected
    )
    assert (
        bloom_filter.passing(members).tolist() == list(range(5000))
        and len(bloom_filter.passing(non_members)) <= most_strangers
    )


def test_handles_edge_case_rows(spark):
    long_item = generate_text(9, 2000)
    rows = [
        (1, None),
        (2, ""),
        (3, BENCHMARK_ITEMS[0]),
        (3, BENCHMARK_ITEMS[0]),
        (None, BENCHMARK_ITEMS[0]),
        (4, "yes it is"),
        (4, "yes it is"),
    ]
    rows.append((5, f"{generate_text(10, 200_000)} {long_item}"))
    docs = with_clashing_columns(table(spark, rows))
    items = benchmark(
        spark,
        [None, "", BENCHMARK_ITEMS[0], BENCHMARK_ITEMS[0], "yes it is", long_item],
    )
    report = (
        contamination_report(docs, items)
        .select("doc_id", "n_items", "item_id", "similarity")
        .sort("doc_id")
    )
    assert list(map(tuple, report.where("contaminated").collect())) == [
        (None, 2, 2, 1.0),
        (3, 2, 2, 1.0),
        (3, 2, 2, 1.0),
        (5, 1, 5, 1.0),
    ]
    clean_docs = decontaminate(docs, items)
    assert clean_docs.columns == docs.columns and sorted(
        row.doc_id for row in clean_docs.collect()
    ) == [1, 2, 4, 4]


@pytest.mark.parametrize("items", [[], [None, "two words"]])
def test_keeps_all_documents_when_benchmark_has_no_usable_items(spark, items):
    assert decontaminate(
        make_corpus(spark, BENCHMARK_ITEMS), benchmark(spark, items)
    ).count() == len(BENCHMARK_ITEMS)
