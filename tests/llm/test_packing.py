"""Test the cutting-stock solver against brute force, and packed sequences against source token IDs."""

from collections import Counter, defaultdict
from itertools import combinations, product
from random import Random

import numpy as np
import pytest

from dealvault.llm.cutting_stock import (
    OPTIMALITY_GAP,
    find_best_patterns,
    solve_cutting_stock,
    build_size_classes,
    solve_lp_relaxation,
)
from dealvault.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from dealvault.llm.queries import TOKENIZER
from dealvault.operators import joins, sequences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_zipf_text,
    collect_rows,
    with_conflicting_columns,
)


def make_packing_problem(seed, capacity=30):
    rng = np.random.default_rng(seed)
    sizes = np.sort(rng.choice(np.arange(5, capacity + 1), 3, replace=False))
    patterns = np.array(
        [
            pattern
            for pattern in product(range(7), repeat=3)
            if 0 < sizes @ pattern <= capacity
        ]
    )
    return sizes, rng.integers(1, 50, 3), patterns


def assert_gapless(pieces, capacity):
    """Assert contiguous pieces and sequence IDs with no overflow, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@pytest.mark.parametrize("seed", range(20))
def test_knapsack_finds_best_pattern_for_each_size(seed):
    sizes, _, patterns = make_packing_problem(seed)
    prices = np.random.default_rng(seed).uniform(-0.2, 1, 3)
    for item, pattern in enumerate(find_best_patterns(sizes, prices, 30)):
        assert pattern[item] and sizes @ pattern <= 30
        assert pattern @ prices == pytest.approx(
            (patterns[patterns[:, item] > 0] @ prices).max()
        )


@pytest.mark.parametrize("seed", range(20))
def test_column_generation_matches_brute_force_optimum(seed):
    sizes, demand, patterns = make_packing_problem(seed)
    bases = (np.array(basis).T for basis in combinations(patterns, 3))
    solutions = (
        np.linalg.solve(basis, demand)
        for basis in bases
        if abs(np.linalg.det(basis)) > 0.5
    )
    optimum = min(
        pattern_counts.sum()
        for pattern_counts in solutions
        if pattern_counts.min() > -1e-9
    )
    basis, pattern_counts = solve_lp_relaxation(sizes, demand, 30)
    assert pattern_counts @ basis == pytest.approx(demand)
    assert pattern_counts.sum() == pytest.approx(optimum, rel=OPTIMALITY_GAP)


def test_plan_beats_first_fit_decreasing_worst_case():
    # First-fit decreasing needs 11,000 sequences for this input.
    sizes = np.array([23, 26, 27, 51])
    demand = np.array([12_000, 6000, 6000, 6000])
    assert sum(copies for _, copies in solve_cutting_stock(sizes, demand, 100)) == 9000


@pytest.mark.parametrize("scale", [1, 10**7])
def test_plan_meets_demand_exactly_with_low_padding(scale):
    sampled_lengths = (
        np.random.default_rng(0).lognormal(6.5, 1, 20_000).astype(np.int64) % 4096 + 1
    )
    lengths, counts = np.unique(sampled_lengths, return_counts=True)
    sizes, demand = build_size_classes(lengths, counts * scale, 384)
    plan = solve_cutting_stock(sizes, demand, 4096)
    assert sum(pattern * copies for pattern, copies in plan).tolist() == demand.tolist()
    assert max(pattern @ sizes for pattern, _ in plan) <= 4096
    assert (
        sum(copies for _, copies in plan) * 4096 < 1.01 * sampled_lengths.sum() * scale
    )


def test_sequences_contain_every_token_exactly_once(spark, plain_ids):
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(generate_zipf_text(rng, rng.randrange(60)) for _ in range(150)),
    ]
    doc_ids, texts = [*range(len(texts)), -1, -1, None], [*texts, "b", "b", "c"]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_ids), "start", "length", "ids"
    )
    packed_df = pack_pieces(chunk_documents(docs, TOKENIZER, end_id=2, capacity=64), 64)
    pieces = collect_rows(packed_df)
    assembled = collect_by_id(
        assemble_sequences(packed_df, 64, pad_id=7), "sequence_id"
    )
    assert (
        assert_gapless(pieces, 64) <= sum(piece["length"] for piece in pieces) / 64 + 2
    )

    sequence_tokens = {
        sequence_id: np.frombuffer(row["ids"], "<u4").tolist()
        for sequence_id, row in assembled.items()
    }
    actual = Counter(
        (
            piece["doc_id"],
            piece["start"],
            *sequence_tokens[piece["sequence_id"]][piece["offset"] :][
                : piece["length"]
            ],
        )
        for piece in pieces
    )
    encoded = [(doc_id, [*plain_ids(text), 2]) for doc_id, text in zip(doc_ids, texts)]
    expected = (
        (doc_id, start, *tokens[start : start + 64])
        for doc_id, tokens in encoded
        for start in range(0, len(tokens), 64)
    )
    assert actual == Counter(expected)


def test_pads_sequences_unless_length_is_power_of_two(spark):
    packed_df = spark.range(3, 5).selectExpr(
        "id AS sequence_id",
        "0 AS offset",
        "id AS length",
        "unhex(repeat('FF000000', int(id))) AS ids",
    )
    assembled = collect_by_id(assemble_sequences(packed_df, 8, pad_id=7), "sequence_id")
    actual = [
        np.frombuffer(assembled[length]["ids"], "<u4").tolist() for length in (3, 4)
    ]
    assert actual == [[255] * 3 + [7] * 5, [255] * 4]


def test_skewed_piece_length_is_ranked_in_slices(spark, monkeypatch):
    monkeypatch.setattr(sequences, "UNSLICED_ROWS", 5)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    length_expr = "if(id % 3 = 0, 90, id * id % 499 + 1) AS length"
    unpacked_df = spark.range(6000).selectExpr(
        "id AS doc_id", "0 AS start", length_expr
    )
    pieces = collect_rows(
        pack_pieces(
            with_conflicting_columns(unpacked_df, "size", "rank", "offset"),
            512,
            max_sizes=100,
        )
    )
    assert sorted(piece["doc_id"] for piece in pieces) == list(range(6000))
    histogram = np.unique([piece["length"] for piece in pieces], return_counts=True)
    _, optimal_counts = solve_lp_relaxation(*build_size_classes(*histogram, 100), 512)
    assert assert_gapless(pieces, 512) <= optimal_counts.sum() + 2


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(
            spark.range(8, 10).selectExpr("id AS doc_id", "0 AS start", "id AS length"),
            8,
        )
