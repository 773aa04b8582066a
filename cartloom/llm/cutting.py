"""Solve the cutting-stock problem for a length histogram using column generation (Gilmore and Gomory, 1961).

A pattern specifies how many pieces of each length are packed into one sequence. The linear program chooses how often
to use each pattern so that all pieces fit in the fewest sequences. Its size depends only on the sequence length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

Pattern = dict[int, int]

PATTERNS_PER_PRICING = 96
TOLERANCE = 1e-7


def plan_patterns(
    histogram: Mapping[int, int],
    capacity: int,
    optimality_gap: float = 1e-4,
    max_iterations: int = 100,
) -> list[tuple[Pattern, int]]:
    """Return patterns and their usage counts, covering exactly the pieces in ``histogram``.

    The LP relaxation is solved to within ``optimality_gap`` or one sequence of its optimum, or until
    ``max_iterations`` pricing rounds have run; every intermediate solution is feasible. Usage counts are
    rounded down, and the few remaining pieces are packed by best fit.
    """
    remaining, plan = Counter(histogram), []

    def add_pattern(pattern: Pattern, max_repeats: float) -> None:
        repeats = int(
            min(
                max_repeats,
                *(remaining[length] // count for length, count in pattern.items()),
            )
        )
        if repeats:
            plan.append((pattern, repeats))
            remaining.subtract(
                {length: count * repeats for length, count in pattern.items()}
            )

    for pattern, usage in solve_relaxation(
        histogram, capacity, optimality_gap, max_iterations
    ):
        add_pattern(pattern, usage + 0.01)
    while remaining := +remaining:
        add_pattern(_best_fit_pattern(remaining, capacity), np.inf)
    return plan


def solve_relaxation(
    histogram: Mapping[int, int],
    capacity: int,
    optimality_gap: float,
    max_iterations: int,
) -> list[tuple[Pattern, float]]:
    """Compute fractional pattern usage with the revised simplex method and column generation."""
    if not histogram:
        return []
    lengths = np.array(sorted(histogram, reverse=True))
    # Perturb the demand so that no two lengths are exhausted at once, which avoids degenerate pivots.
    demand = np.array([histogram[length] for length in lengths], float)
    demand += np.random.default_rng(0).uniform(1e-5, 1e-4, len(lengths))
    basis = np.array(list(_first_fit_basis(lengths, demand, capacity)))
    inverse = np.linalg.inv(basis.T)
    usage = np.maximum(inverse @ demand, 0)
    lower_bound = lengths @ demand / capacity

    for _ in range(max_iterations):
        dual_prices = inverse.sum(axis=0)
        candidates = _price_patterns(lengths, dual_prices, capacity)
        values = candidates @ dual_prices
        # Scaling the dual prices so that no pattern's value exceeds 1 gives a lower bound (Farley, 1990).
        lower_bound = max(lower_bound, dual_prices @ demand / values.max())
        if (
            usage.sum() - lower_bound <= max(optimality_gap * lower_bound, 1)
            or values.max() <= 1 + TOLERANCE
        ):
            break
        _pivot_into_basis(basis, inverse, usage, candidates, values)

    patterns = [
        {int(lengths[i]): int(row[i]) for i in np.flatnonzero(row)} for row in basis
    ]
    return sorted(zip(patterns, usage.tolist()), key=lambda pair: -pair[1])


def _first_fit_basis(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[np.ndarray]:
    """Yield an initial basis by first-fit decreasing, using each pattern until one of its lengths is exhausted."""
    remaining = demand.copy()
    is_active = np.ones(len(lengths), bool)
    for _ in lengths:
        pattern = np.zeros(len(lengths))
        free_space = capacity
        while (eligible := np.flatnonzero(is_active & (lengths <= free_space))).size:
            pattern[eligible[0]], free_space = divmod(free_space, lengths[eligible[0]])
        nonzero = np.flatnonzero(pattern)
        limiting = nonzero[np.argmin(remaining[nonzero] / pattern[nonzero])]
        remaining -= pattern * (remaining[limiting] / pattern[limiting])
        is_active[limiting] = False
        yield pattern


def _price_patterns(
    lengths: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value patterns. A single unbounded knapsack finds the best pattern containing each length."""
    price_by_length = np.zeros(capacity + 1)
    price_by_length[lengths] = np.maximum(dual_prices, 0)
    # Break ties in favour of patterns with fewer pieces to keep the basis sparse.
    net_prices = price_by_length - TOLERANCE / capacity
    best_value = np.zeros(capacity + 1)
    last_cut = [0] * (capacity + 1)
    for free_space in range(1, capacity + 1):
        values = net_prices[free_space:0:-1] + best_value[:free_space]
        remainder = int(values.argmax())
        best_value[free_space], last_cut[free_space] = (
            values[remainder],
            free_space - remainder,
        )

    top_lengths = lengths[
        np.argsort(-(price_by_length[lengths] + best_value[capacity - lengths]))[
            :PATTERNS_PER_PRICING
        ]
    ]
    patterns = np.zeros((len(top_lengths), capacity + 1))
    for pattern, cut in zip(patterns, top_lengths):
        free_space = capacity
        while free_space:
            pattern[cut] += price_by_length[cut] > 0
            free_space -= cut
            cut = last_cut[free_space]
    return patterns[:, lengths]


def _pivot_into_basis(
    basis: np.ndarray,
    inverse: np.ndarray,
    usage: np.ndarray,
    candidates: np.ndarray,
    values: np.ndarray,
) -> None:
    """Pivot in candidates with negative reduced cost, updating ``basis``, ``inverse`` and ``usage`` in place.

    Each pivot is a rank-one update of the inverse. The updates are accumulated and applied together at the end.
    """
    columns, rows = np.zeros((2, len(candidates), len(usage)))
    for pivot in range(len(candidates)):
        if values.max() <= 1 + TOLERANCE:
            break
        entering = candidates[values.argmax()]
        nonzero = np.flatnonzero(entering)
        direction = (
            inverse[:, nonzero] @ entering[nonzero]
            - (rows[:pivot, nonzero] @ entering[nonzero]) @ columns[:pivot]
        )
        decreasing = np.flatnonzero(direction > TOLERANCE)
        leaving = decreasing[np.argmin(usage[decreasing] / direction[decreasing])]
        rows[pivot] = (
            inverse[leaving] - columns[:pivot, leaving] @ rows[:pivot]
        ) / direction[leaving]
        columns[pivot] = direction
        columns[pivot, leaving] -= 1
        np.maximum(
            usage - usage[leaving] / direction[leaving] * columns[pivot], 0, out=usage
        )
        basis[leaving] = entering
        values = values - (values.max() - 1) * (candidates @ rows[pivot])
    inverse -= columns.T @ rows


def _best_fit_pattern(remaining: Mapping[int, int], capacity: int) -> Pattern:
    """Pack the longest piece, then fill the free space using a bitset subset sum, preferring longer pieces."""
    longest = max(remaining)
    free_space = capacity - longest
    capacity_mask = (2 << free_space) - 1
    reachable = 1
    steps = []
    for length in sorted(remaining, reverse=True):
        for _ in range(
            min(remaining[length] - (length == longest), free_space // length)
        ):
            steps.append((length, reachable))
            reachable |= (reachable << length) & capacity_mask
        if reachable >> free_space:
            break
    pattern = Counter([longest])
    target_sum = reachable.bit_length() - 1
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> target_sum & 1:
            pattern[length] += 1
            target_sum -= length
    return dict(pattern)
