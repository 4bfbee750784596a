"""Tests for HyperMinHash sketches and near-duplicate clustering."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from dialtally.llm import frames, hyperminhash, queries, queries_sql
from dialtally.llm.exact_shingles import ShingleSets
from dialtally.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from dialtally.llm.private_shingles import RANGE_SHINGLES, count_private_shingles
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    LONG_TEXT_WORDS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def extract_shingles(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))} - {()}


def reference_near_dedup(rows, threshold_percent):
    shingles = {doc_id: extract_shingles(text) for doc_id, text in rows}
    components = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        intersection = shingles[left] & shingles[right]
        union = shingles[left] | shingles[right]
        if intersection and 100 * len(intersection) >= threshold_percent * len(union):
            low, high = sorted([components[left], components[right]])
            components = {
                key: low if label == high else label
                for key, label in components.items()
            }
    return [
        (key, len(shingles[key]), components[key], key == components[key])
        for key in shingles
    ]


def edited(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def generate_random_hashes(size, seed):
    return np.random.default_rng(seed).integers(0, 2**64, size, np.uint64)


def estimate_similarity(left, right):
    registers = [
        hyperminhash.compute_registers(np.sort(hashes)) for hashes in (left, right)
    ]
    sizes = np.array([len(right)])
    return hyperminhash.estimate_jaccard(
        registers[0], len(left), registers[1][None], sizes
    )[0][0]


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    min_hash = 7 << 56 | 0b0001_1000000001 << 42
    registers = hyperminhash.compute_registers(
        np.array([min_hash, min_hash + 2**55], np.uint64)
    )
    assert registers[7] == 3 << 10 | 0b1000000001
    assert set(np.delete(registers, 7)) == {registers[7] | hyperminhash.DENSIFIED_FLAG}


@pytest.mark.parametrize("size", [30, 300, 30_000])
def test_jaccard_estimates_are_unbiased(size):
    hash_sets = [generate_random_hashes(size, seed) for seed in range(60)]
    estimates = [
        estimate_similarity(hashes[size // 10 :], hashes[: -size // 10])
        for hashes in hash_sets
    ]
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)


@pytest.mark.parametrize("size", [20, 100, 1000])
def test_pairs_at_threshold_share_an_lsh_band(size):
    width = hyperminhash.band_width(0.85, 1e-5)
    hash_sets = [generate_random_hashes(size, seed) for seed in range(3000)]
    full, subset = (
        np.array(
            [
                hyperminhash.compute_registers(np.sort(hashes[:end]))
                for hashes in hash_sets
            ]
        )
        for end in (size, size * 85 // 100)
    )
    band_matches = hyperminhash.band_codes(full, width) == hyperminhash.band_codes(
        subset, width
    )
    assert band_matches.any(axis=1).all()


def test_expected_collisions_match_observed_mean_for_disjoint_sets():
    sketches = np.array(
        [
            hyperminhash.compute_registers(np.sort(generate_random_hashes(3000, n)))
            for n in range(300)
        ]
    )
    actual = np.mean(
        [np.count_nonzero(left == right) for left, right in combinations(sketches, 2)]
    )
    [expected] = hyperminhash.expected_collisions(3000, np.array([3000]))
    assert actual == pytest.approx(expected, rel=0.1)


@pytest.mark.parametrize(
    "texts",
    [
        [None, " "],
        [
            "a b",
            "A\tB ",
            None,
            "b a",
            "a",
            "a b c",
            "a b c d e",
            "",
            "x " * 4,
            "x " * 9,
            "É",
            "é",
        ],
        [edited(generate_text(0, 60), seed % 4, seed) for seed in range(12)],
    ],
    ids=["blank", "short", "edited"],
)
def test_shingle_overlaps_match_python_sets(texts):
    shingle_sets = ShingleSets(pa.array(texts), 5)
    reference_sets = list(map(extract_shingles, texts))
    for row, left in enumerate(reference_sets):
        actual = zip(*shingle_sets.overlaps(row, np.arange(len(texts))))
        assert list(actual) == [
            (len(left & right), len(left | right)) for right in reference_sets
        ]


@pytest.mark.parametrize(
    ("block_shingles", "broadcast"), [(250_000, True), (2_000, True), (2_000, False)]
)
def test_groups_match_brute_force_pairwise_comparison(
    spark, request, monkeypatch, block_shingles, broadcast
):
    if not broadcast:
        request.getfixturevalue("cluster_like")
        monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    variants = [edited(generate_text(0, 150), seed % 5, seed) for seed in range(100)]
    derived_variants = [
        edited(text, 1, 500 + n) for n, text in enumerate(variants[:40])
    ]
    shared_prefix_texts = [
        f"{generate_text(1, 100)} {generate_text(n, 8 + n % 20)}" for n in range(10, 50)
    ]
    edit_chain = [generate_text(2, 120)]
    for seed in range(12):
        edit_chain.append(edited(edit_chain[-1], 1, seed))
    short_texts = [
        "a b",
        "A\tB ",
        "b a",
        "É",
        "é",
        "a b c d e",
        "a b c d e f",
        "x x x x x",
        "x " * 9,
    ]
    texts = variants + derived_variants + shared_prefix_texts + edit_chain + short_texts
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    actual = near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(0.85), block_shingles
    )
    assert_same_rows(actual, reference_near_dedup(rows, 85))


@pytest.mark.parametrize("most_shingles", [9, 3 * RANGE_SHINGLES])
def test_counts_shingles_unique_to_each_text(spark, most_shingles):
    rows = [(0, "a b c d"), (1, "A b x"), (2, "c d"), (3, "y y y y")]
    texts_df = spark.createDataFrame(rows, "node long, text string")
    assert_same_rows(
        count_private_shingles(texts_df, 2, most_shingles), [(0, 1), (1, 1), (3, 1)]
    )


def test_similarity_threshold_is_inclusive(spark):
    words_a = generate_text(1, 104).split()
    words_b = generate_text(2, 104).split()
    rows = enumerate(
        " ".join(words) for words in (words_a, words_a[:89], words_b, words_b[:88])
    )
    actual = near_duplicate_groups(documents(spark, rows), SimilarityConfig(0.85))
    assert_same_rows(
        actual.select("n_shingles", "component_id"),
        [(100, 0), (85, 0), (100, 2), (84, 3)],
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(9, LONG_TEXT_WORDS)
    shared_prefix_text = (
        f"{long_text[: len(long_text) // 2]} {generate_text(1, LONG_TEXT_WORDS // 2)}"
    )
    extra_rows = [
        (20, edited(long_text, 100, 0)),
        (21, shared_prefix_text),
        (22, generate_text(8, 20)),
        (0, generate_text(7, 30)),
    ]
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS + extra_rows))
    duplicate_rows = [(20, 9, False), (None, 22, False), (6, 0, False)]
    retained_ids = [0, 1, 2, 3, 4, 5, 5, 6, 9, 10, 21, 22]
    actual = near_duplicate_groups(docs_df).drop("n_shingles")
    assert_same_rows(
        actual, duplicate_rows + [(doc_id, doc_id, True) for doc_id in retained_ids]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        set(retained_ids)
    )


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    rows = queries.near_duplicates(spark, sample_dir).collect()
    assert_matches_sql(rows, queries_sql.NEAR_DUPLICATES, sample_dir)
