import random
from collections import Counter

import numpy as np
import pytest

from cartlake.llm import hyperminhash
from cartlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from cartlake.llm.ragged import Ragged
from tests.llm import brute_force
from tests.llm.support import (
    make_corpus,
    replace_random_words,
    generate_text,
    table,
    with_clashing_columns,
)


def assert_matches_brute_force(docs, rows, threshold_percent, **options):
    groups = find_near_duplicate_groups(
        docs, SimilarityConfig(threshold_percent), **options
    )
    assert Counter(map(tuple, groups.collect())) == brute_force.near_duplicate_groups(
        rows, threshold_percent
    )


def make_sketch_pairs(set_size, intersection_size, pairs):
    hashes = np.random.default_rng(set_size).integers(
        -(2**63), 2**63, (pairs, 2 * set_size - intersection_size)
    )
    hash_sets = np.sort(np.stack([hashes[:, :set_size], hashes[:, -set_size:]], axis=1))
    return hyperminhash.compute_sketches(
        Ragged.of_sizes(hash_sets.ravel(), [set_size] * 2 * pairs)
    )


@pytest.mark.parametrize(
    "size, common, tolerance", [(9, 8, 0.01), (900, 800, 0.005), (2000, 0, 0.0001)]
)
def test_corrected_jaccard_estimate_is_unbiased(size, common, tolerance):
    registers = make_sketch_pairs(size, common, pairs=1000)
    probabilities = hyperminhash.leading_zero_probabilities(
        np.full(len(registers), size)
    )
    estimates = [
        hyperminhash.estimate_jaccard(registers, probabilities, i, [i + 1])[0]
        for i in range(0, 2000, 2)
    ]
    assert np.mean(estimates) == pytest.approx(
        common / (2 * size - common), abs=tolerance
    )


@pytest.mark.parametrize(
    "size, common, least, most", [(9, 8, 1, 1), (270, 240, 1, 1), (10, 1, 0, 0.01)]
)
def test_lsh_bands_collide_at_threshold_but_rarely_for_one_shared_shingle(
    size, common, least, most
):
    band_keys = hyperminhash.compute_band_keys(
        make_sketch_pairs(size, common, pairs=3000), hyperminhash.choose_band_width(0.8)
    )
    assert least <= (band_keys[::2] == band_keys[1::2]).any(axis=1).mean() <= most


def test_handles_edge_case_rows_transitive_matches_and_exact_threshold(spark):
    words = [f"w{i}" for i in range(400)]
    long_text = generate_text(1, 150_000)
    texts = [
        None,
        "",
        " \t\n",
        "",
        "One two",
        "one\tTWO ",
        "two one",
        "É",
        "é",
        long_text,
        replace_random_words(long_text, 1, 900),
    ]
    texts += [
        " ".join(words[:24]),
        " ".join(words[:21]),
        " ".join(words[30:55]),
        " ".join(words[30:51]),
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(290, 100, -7)]
    rows = [
        *enumerate(texts),
        (90, generate_text(2, 50)),
        (90, generate_text(2, 50)),
        (None, generate_text(2, 50)),
        (91, "É"),
        (91, "é"),
    ]
    assert_matches_brute_force(with_clashing_columns(table(spark, rows)), rows, 85)


@pytest.mark.parametrize("block_shingles", [4000, 200_000])
def test_matches_brute_force_with_many_pairs_near_threshold(
    spark, like_a_cluster, block_shingles
):
    rng = random.Random(5)
    template = generate_text(1, 120)
    texts = [
        replace_random_words(template, seed, rng.randint(1, 4)) for seed in range(120)
    ]
    texts += [
        replace_random_words(rng.choice(texts), 200 + seed, 1) for seed in range(40)
    ]
    texts += [f"{template} {generate_text(300 + seed, 40)}" for seed in range(40)] + [
        generate_text(2, 30)
    ] * 100
    rng.shuffle(texts)
    assert_matches_brute_force(
        make_corpus(spark, texts),
        list(enumerate(texts)),
        85,
        block_shingles=block_shingles,
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 200)
    rows = [
        (3, text),
        (1, replace_random_words(text, 1, 2)),
        (2, text),
        (4, "alone"),
        (4, "alone"),
        (5, None),
        (6, None),
    ]
    docs = with_clashing_columns(table(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and sorted(
        row.doc_id for row in deduplicated.collect()
    ) == [1, 4, 5, 6]
