"""Solve sequence packing as a cutting-stock problem (Gilmore and Gomory, 1961).

The solver works on a histogram of lengths, so its cost depends on the sequence length rather than
the corpus size. A *pattern* is the number of items of each size packed into one sequence.
"""

import numpy as np

CuttingPlan = list[tuple[np.ndarray, int]]

TOLERANCE = 1e-9
# Column generation stops once the solution is provably within this relative gap of the LP optimum.
OPTIMALITY_GAP = 1e-3
# Every basis is a feasible packing, so hitting this limit can only result in extra padding.
MAX_PRICING_ITERATIONS = 500
ROUND_UP_THRESHOLD = 0.25


def build_size_classes(
    lengths: np.ndarray, counts: np.ndarray, max_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bucket ascending lengths into at most ``max_classes`` size classes and return their sizes and demand.

    Items are rounded up to the next size. The class whose removal adds the least padding is merged first.
    """
    sizes, demand = lengths.copy(), counts.copy()
    while len(sizes) > max_classes:
        merge_index = np.argmin(demand[:-1] * np.diff(sizes))
        demand[merge_index + 1] += demand[merge_index]
        sizes = np.delete(sizes, merge_index)
        demand = np.delete(demand, merge_index)
    return sizes, demand


def solve_cutting_stock(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> CuttingPlan:
    """Return (pattern, sequence count) pairs that satisfy the demand exactly.

    The LP solution is rounded down, then rounded up where the remaining demand allows, largest
    fractional part first. The few leftover items are packed with first-fit decreasing.
    """
    if not len(sizes):
        return []
    patterns, pattern_counts = solve_lp_relaxation(sizes, demand, capacity)
    remaining, plan = demand.copy(), []

    def add_to_plan(pattern: np.ndarray, max_copies: int) -> None:
        if copies := int(
            min(max_copies, (remaining[pattern > 0] // pattern[pattern > 0]).min())
        ):
            remaining[:] -= copies * pattern
            plan.append((pattern, copies))

    integer_parts, fractional_parts = np.divmod(pattern_counts + TOLERANCE, 1)
    for pattern, count in zip(patterns, integer_parts):
        add_to_plan(pattern, count)
    for index in np.argsort(-fractional_parts, kind="stable")[
        : np.count_nonzero(fractional_parts > ROUND_UP_THRESHOLD)
    ]:
        add_to_plan(patterns[index], 1)
    while remaining.any():
        add_to_plan(_first_fit(sizes, remaining, capacity), remaining.sum())
    return plan


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns and fractional counts that meet the demand with the fewest sequences.

    Uses the revised simplex method with one basis pattern per size. The dual values price the sizes,
    and a pattern enters the basis if its value exceeds its cost of one sequence. Candidates come from
    the knapsack subproblem. Greedy patterns are always included, which avoids most pricing iterations.
    """
    basis = np.diag(capacity // sizes)
    greedy_patterns = _build_greedy_patterns(sizes, demand, capacity)
    lower_bound = sizes @ demand / capacity
    for _ in range(MAX_PRICING_ITERATIONS):
        basis_inverse = np.linalg.inv(basis.T)
        pattern_counts = np.maximum(basis_inverse @ demand, 0)
        duals = basis_inverse.sum(axis=0)
        candidates = np.vstack(
            [find_best_patterns(sizes, duals, capacity), greedy_patterns], dtype=float
        )
        # Scaling the duals so that no pattern's value exceeds 1 makes them dual feasible (Farley, 1990).
        lower_bound = max(lower_bound, duals @ demand / (candidates @ duals).max())
        if pattern_counts.sum() <= lower_bound * (1 + OPTIMALITY_GAP):
            break
        norms = np.linalg.norm(candidates, axis=1)
        for _ in sizes:
            gains = (candidates @ duals - 1) / norms
            if gains.max() <= TOLERANCE:
                break
            pattern = candidates[gains.argmax()]
            leaving_row = _pivot(basis_inverse, pattern_counts, pattern)
            duals -= (pattern @ duals - 1) * basis_inverse[leaving_row]
            basis[leaving_row] = pattern
    return basis, pattern_counts


def find_best_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size, using a single unbounded-knapsack table."""
    best_value = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    for item, (size, price) in enumerate(zip(sizes.tolist(), prices.tolist())):
        # Binary splitting: bundles of 1, 2, 4, ... copies cover any count. Skip sizes dominated by smaller ones.
        while size <= capacity and price > best_value[size]:
            candidate_value = best_value[:-size] + price
            last_added[size:][candidate_value > best_value[size:]] = item
            np.maximum(best_value[size:], candidate_value, out=best_value[size:])
            size, price = 2 * size, 2 * price
    patterns = np.eye(len(sizes), dtype=np.int64)
    free_capacity = capacity - sizes
    while len(unfilled := np.flatnonzero(last_added[free_capacity] >= 0)):
        items = last_added[free_capacity[unfilled]]
        patterns[unfilled, items] += 1
        free_capacity[unfilled] -= sizes[items]
    return patterns


def _build_greedy_patterns(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[np.ndarray]:
    """Build first-fit patterns, applying each (possibly fractionally) until one of its sizes is exhausted."""
    remaining, patterns = demand.astype(float), []
    while (rounded_demand := np.ceil(remaining - TOLERANCE * demand).clip(0)).any():
        pattern = _first_fit(sizes, rounded_demand, capacity)
        remaining -= (remaining[pattern > 0] / pattern[pattern > 0]).min() * pattern
        patterns.append(pattern)
    return patterns


def _pivot(
    basis_inverse: np.ndarray, pattern_counts: np.ndarray, pattern: np.ndarray
) -> int:
    """Perform an in-place simplex pivot with ``pattern`` entering the basis, and return the leaving row."""
    nonzero_indices = np.flatnonzero(pattern)
    direction = basis_inverse[:, nonzero_indices] @ pattern[nonzero_indices]
    eligible_rows = np.flatnonzero(direction > 1e-6)
    # Break ratio-test ties by the largest pivot element to keep the basis well conditioned.
    leaving_row = eligible_rows[
        np.argmin(
            (pattern_counts[eligible_rows] + TOLERANCE) / direction[eligible_rows]
        )
    ]
    pivot_row = basis_inverse[leaving_row] / direction[leaving_row]
    step_size = pattern_counts[leaving_row] / direction[leaving_row]
    basis_inverse -= np.outer(direction, pivot_row)
    np.maximum(pattern_counts - step_size * direction, 0, out=pattern_counts)
    basis_inverse[leaving_row], pattern_counts[leaving_row] = pivot_row, step_size
    return leaving_row


def _first_fit(sizes: np.ndarray, demand: np.ndarray, free_capacity: int) -> np.ndarray:
    pattern = np.zeros(len(sizes), np.int64)
    for item in np.flatnonzero(demand)[::-1]:
        pattern[item] = min(demand[item], free_capacity // sizes[item])
        free_capacity -= pattern[item] * sizes[item]
    return pattern
