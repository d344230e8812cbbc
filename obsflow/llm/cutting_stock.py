"""Solve the cutting-stock problem for a length histogram by column generation (Gilmore and Gomory, 1961).

A pattern is a multiset of lengths that fit into one sequence. The linear program chooses how often to
use each pattern, so that all pieces are placed in the fewest sequences. There are too many patterns to
enumerate, so the simplex method runs on those found so far, and a knapsack over its dual prices finds
better ones.

A piece may also be left out of the patterns and split at sequence boundaries. This costs its share of a
sequence plus a penalty, so patterns with more than ``max_padding`` are never optimal, and leaving every
piece out is a feasible initial solution. Runtime depends only on the capacity, not on the number of pieces.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterator, Mapping

import numpy as np

Pattern = tuple[int, ...]

_TOLERANCE = 1e-9
_TAILING_COLUMNS = 500


def knapsack_values(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the optimal unbounded knapsack value for each size up to ``capacity``. ``lengths`` must be ascending."""
    best_values = np.zeros(capacity + 1)
    for size, num_fitting in enumerate(
        np.searchsorted(lengths, np.arange(capacity + 1), "right").tolist()
    ):
        best_values[size] = (
            best_values[size - lengths[:num_fitting]] + prices[:num_fitting]
        ).max(initial=0)
    return best_values


class _RestrictedMaster:
    """The restricted master problem, stored as a revised simplex basis."""

    def __init__(
        self, lengths: np.ndarray, demand: np.ndarray, capacity: int, max_padding: float
    ) -> None:
        self.lengths = lengths
        self.demand = demand
        self.capacity = capacity
        self.leave_out_costs = lengths / capacity / (1 - max_padding)
        # Perturb the demands to keep the simplex method from cycling.
        self.amounts = demand + 1e-6 * np.random.default_rng(0).uniform(
            0.5, 1, len(demand)
        )
        self.costs, self.prices = (
            self.leave_out_costs.copy(),
            self.leave_out_costs.copy(),
        )
        self.inverse = np.eye(len(demand))
        self.patterns: list[list[int] | None] = [None] * len(demand)
        self.lower_bound = demand @ lengths / capacity

    def generate_columns(self) -> Iterator[float]:
        """Pivot improving columns into the basis until none remain, yielding the objective value after each."""
        pivoted = True
        while pivoted:
            pivoted = False
            while (excess := self.prices - self.leave_out_costs).max() > _TOLERANCE:
                item = int(excess.argmax())
                yield self._enter([item], self.leave_out_costs[item], None)
            best_values = knapsack_values(self.lengths, self.prices, self.capacity)
            # Scaling the prices to be dual feasible gives a lower bound on the optimum (Farley, 1990).
            self.lower_bound = max(
                self.lower_bound, self.demand @ self.prices / max(best_values[-1], 1)
            )
            gains = self.prices + best_values[self.capacity - self.lengths] - 1
            min_gain = max(gains.max() / 2, _TOLERANCE)
            for item in np.flatnonzero(gains > min_gain)[::-1].tolist():
                while (
                    self.prices[pattern := self._fill_up(item, best_values)].sum() - 1
                    > min_gain
                ):
                    pivoted = True
                    yield self._enter(pattern, 1.0, pattern)

    def _fill_up(self, item: int, best_values: np.ndarray) -> list[int]:
        """Build a pattern starting from ``item`` by backtracking through the knapsack table.

        Ties go to a piece that exactly fills the remaining capacity, then to the largest amount times length.
        """
        pattern = [item]
        remaining = self.capacity - self.lengths[item]
        while num_fitting := np.searchsorted(self.lengths, remaining, "right"):
            lengths = self.lengths[:num_fitting]
            totals = best_values[remaining - lengths] + self.prices[:num_fitting]
            if totals.max() <= 0:
                break
            priority = np.where(
                lengths == remaining, np.inf, self.amounts[:num_fitting] * lengths
            )
            pattern.append(
                int(
                    np.where(
                        totals > totals.max() - _TOLERANCE / self.capacity, priority, -1
                    ).argmax()
                )
            )
            remaining -= self.lengths[pattern[-1]]
        return pattern

    def _enter(
        self, column: list[int], cost: float, pattern: list[int] | None
    ) -> float:
        direction = self.inverse[:, column].sum(axis=1)
        candidate_rows = np.flatnonzero(direction > 1e-7)
        row = candidate_rows[
            (self.amounts[candidate_rows] / direction[candidate_rows]).argmin()
        ]
        step = self.amounts[row] / direction[row]
        pivot_row = self.inverse[row] / direction[row]
        for i in np.flatnonzero(np.abs(direction) > 1e-12).tolist():
            self.inverse[i] -= direction[i] * pivot_row
        self.amounts = np.maximum(self.amounts - step * direction, 0)
        self.prices -= (self.prices[column].sum() - cost) * pivot_row
        self.amounts[row], self.inverse[row], self.costs[row], self.patterns[row] = (
            step,
            pivot_row,
            cost,
            pattern,
        )
        return self.costs @ self.amounts


def solve_lp_relaxation(
    histogram: Mapping[int, int], capacity: int, max_padding: float, gap: float = 3e-4
) -> dict[Pattern, float]:
    """Solve the LP relaxation and return the fractional count of each pattern.

    Stop when the cost is within a relative ``gap`` of the lower bound, or has improved by less than that
    over the last ``_TAILING_COLUMNS`` columns. The solution is feasible in either case.
    """
    lengths = np.array(
        sorted(length for length, count in histogram.items() if count), np.int64
    )
    if not len(lengths):
        return {}
    master = _RestrictedMaster(
        lengths,
        np.array([histogram[size] for size in lengths.tolist()], float),
        capacity,
        max_padding,
    )
    recent_costs = deque([np.inf], _TAILING_COLUMNS)
    for cost in master.generate_columns():
        if min(cost - master.lower_bound, recent_costs[0] - cost) <= gap * cost:
            break
        recent_costs.append(cost)
    basis_patterns = [
        (items, amount)
        for items, amount in zip(master.patterns, master.amounts.tolist())
        if items
    ]
    return {
        tuple(sorted(lengths[items].tolist(), reverse=True)): amount
        for items, amount in basis_patterns
    }


def solve_cutting_stock(
    histogram: Mapping[int, int], capacity: int, max_padding: float
) -> dict[Pattern, int]:
    """Round the result of ``solve_lp_relaxation`` to integer pattern counts.

    Round all counts down, then round up in order of largest fractional part while pieces remain.
    """
    lp_solution = solve_lp_relaxation(histogram, capacity, max_padding)
    rounded_down = [(pattern, int(amount)) for pattern, amount in lp_solution.items()]
    rounded_up = [
        (pattern, 1)
        for pattern in sorted(
            lp_solution, key=lambda pattern: -(lp_solution[pattern] % 1)
        )
    ]
    remaining, plan = Counter(histogram), Counter()
    for pattern, target_count in rounded_down + rounded_up:
        required = Counter(pattern)
        num_sequences = min(
            target_count,
            *(remaining[length] // count for length, count in required.items()),
        )
        remaining.subtract(
            {length: num_sequences * count for length, count in required.items()}
        )
        plan[pattern] += num_sequences
    return dict(sorted((+plan).items(), reverse=True))
