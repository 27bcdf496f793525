"""Test the Jaccard join against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from dealvault.llm import jaccard_join
from dealvault.llm.jaccard_join import (
    choose_size_boundary,
    drop_near_duplicates,
    compute_prefixes,
    similar_groups,
    find_similar_pairs,
)
from dealvault.llm.shingles import SimilaritySettings
from dealvault.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    lower,
    generate_zipf_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.results import to_multiset


def shingles(text, width):
    words = split_words(lower(text))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_pairs(texts, similarity):
    shingle_sets = [shingles(text, similarity.words) for text in texts]
    pairs = combinations((entry for entry in enumerate(shingle_sets) if entry[1]), 2)
    return shingle_sets, [
        (a, b)
        for (a, x), (b, y) in pairs
        if 100 * len(x & y) >= similarity.percent * len(x | y)
    ]


def brute_force_groups(texts, similarity):
    shingle_sets, pairs = brute_force_pairs(texts, similarity)
    groups = list(range(len(texts)))
    for a, b in pairs:
        low, high = sorted((groups[a], groups[b]))
        groups = [low if group == high else group for group in groups]
    return Counter(zip(range(len(texts)), map(len, shingle_sets), groups))


def make_near_duplicate_texts():
    """Generate clusters near the threshold, an edit chain, shared boilerplate and short small-vocabulary texts."""
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_zipf_text(rng, rng.randrange(1, 12), vocabulary=4)
            for _ in range(120)
        ),
    ]
    for num_words in (12, 30, 70, 200):
        original = generate_zipf_text(rng, num_words)
        texts += [
            edited(rng, original, rng.randrange(num_words // 30 + 2)) for _ in range(30)
        ]
        texts += [
            " ".join(original.split()[: num_words - num_dropped])
            for num_dropped in range(8)
        ]
    chain = generate_zipf_text(rng, 150)
    boilerplate = generate_zipf_text(rng, 80)
    for _ in range(25):
        texts += [
            chain := edited(rng, chain, 2),
            f"{boilerplate} {generate_zipf_text(rng, rng.randrange(30))}",
        ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("words", "percent", "boundary"), [(4, 85, None), (5, 80, 60), (1, 100, None)]
)
def test_groups_match_brute_force_connected_components(spark, words, percent, boundary):
    texts = make_near_duplicate_texts()
    similarity = SimilaritySettings(words, percent)
    assert to_multiset(
        similar_groups(documents(spark, texts), similarity, boundary)
    ) == brute_force_groups(texts, similarity)


def test_tiling_and_shuffle_joins_do_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_MEMBERS", 3)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    texts = make_near_duplicate_texts()
    assert to_multiset(similar_groups(documents(spark, texts))) == brute_force_groups(
        texts, SimilaritySettings()
    )


@pytest.mark.parametrize(
    ("words", "percent", "boundary"),
    [(4, 85, 1), (4, 85, 27), (4, 85, 999), (2, 50, 8)],
)
def test_finds_all_pairs_for_any_size_boundary(spark, words, percent, boundary):
    texts = make_near_duplicate_texts()
    similarity = SimilaritySettings(words, percent)
    pairs, membership = find_similar_pairs(
        documents(spark, texts), similarity, boundary
    )
    shingle_sets, expected = brute_force_pairs(texts, similarity)
    set_ids = {
        doc_id: shingle_sets.index(shingle_set)
        for doc_id, shingle_set in enumerate(shingle_sets)
        if shingle_set
    }
    assert to_multiset(membership) == Counter(set_ids.items())
    assert to_multiset(pairs.drop("jaccard")) == Counter(
        pair for pair in expected if pair == tuple(map(set_ids.get, pair))
    )


def test_similarity_threshold_is_exact(spark):
    words = [f"w{i}" for i in range(103)]
    texts = [" ".join(words), " ".join(words[:88]), " ".join(words[-87:])]
    assert to_multiset(
        similar_groups(documents(spark, texts), SimilaritySettings(4, 85))
    ) == Counter([(0, 100, 0), (1, 85, 0), (2, 84, 2)])


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    original_verify = jaccard_join._verified
    candidate_counts = []

    def count_then_verify(pairs, *args):
        candidate_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_then_verify)
    rng = Random(1)
    original = generate_zipf_text(rng, 200)
    texts = [f"{edited(rng, original, 1)} page{i}" for i in range(1500)]
    assert to_multiset(
        similar_groups(documents(spark, texts)).select("component_id")
    ) == {(0,): 1500}
    assert sum(candidate_counts) < 10 * len(texts)


def test_inverted_index_excludes_templated_pages_below_threshold(spark):
    template = (
        "transform(sequence(1, 100), n -> if(n <= 88, -n, id * 100 + n)) AS shingles"
    )
    shingle_sets = spark.range(3000).selectExpr(
        "id AS set_id", template, "100L AS size", "array_repeat(0L, 8) AS bitmap"
    )
    assert jaccard_join._build_inverted_index(
        shingle_sets, SimilaritySettings(4, 85), None
    ).isEmpty()


def test_size_boundary_favours_subsets_for_common_shingles_unless_correlated(spark):
    def compute_boundary(shingle_expr):
        array_expr = f"array_distinct(transform(sequence(1, 30), n -> {shingle_expr})) AS shingles"
        shingle_sets = spark.range(6000).selectExpr(
            "id AS set_id", array_expr, "size(shingles) AS size", "0 AS bitmap"
        )
        return choose_size_boundary(
            compute_prefixes(shingle_sets, SimilaritySettings()), SimilaritySettings()
        )

    assert (
        compute_boundary("if(n = 1, -id, n)")
        <= 20
        < compute_boundary("pmod(xxhash64(id, n), 100)")
    )


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = Random(2)
    long_text = generate_zipf_text(rng, 100_000)
    text_a = generate_zipf_text(rng, 50)
    text_b = generate_zipf_text(rng, 50)
    texts = [
        long_text,
        long_text,
        edited(rng, long_text, 500),
        text_a,
        text_b,
        text_b + " end",
        text_a,
        None,
        None,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[1, 1, 2, 3, 3, 4, None, 5, 6]),
        "size",
        "component_id",
        "set_id",
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [
        (1, long_text),
        (3, max(text_a, text_b)),
        (None, text_a),
        (5, None),
        (6, None),
    ]
    assert to_multiset(deduplicated.select("doc_id", "text")) == Counter(expected)
