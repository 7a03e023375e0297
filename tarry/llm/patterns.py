"""Convert a length histogram into packing patterns with repeat counts (Krell et al., 2021).

The cost depends only on the sequence capacity, not on the number of pieces.
"""

from collections import Counter

import numpy as np

# A layout maps each length to its piece count within one sequence. A plan pairs each layout with a sequence count.
PackingLayout = dict[int, int]
PackingPlan = list[tuple[PackingLayout, int]]


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Enumerate the combinations of up to three observed lengths that fill a sequence exactly.

    Each column is one pattern, and 0 marks an unused slot.
    """
    capacity = len(histogram) - 1
    shortest, middle = np.triu_indices(capacity // 2 + 1)
    patterns = np.stack((shortest, middle, capacity - shortest - middle))[
        :, shortest + 2 * middle <= capacity
    ]
    is_available = np.append(True, histogram[1:] > 0)
    return np.ascontiguousarray(patterns[:, is_available[patterns].all(axis=0)])


class _ActiveSet:
    """The active patterns and the inverse of their Gram matrix, maintained with rank-one updates."""

    def __init__(self, patterns: np.ndarray, capacity: int) -> None:
        self._patterns = patterns
        self._inverse = np.zeros((capacity + 1, capacity + 1))
        self.members = np.empty(0, np.int64)

    def coverage(self, pattern_indices: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the length histogram produced by repeating the given patterns ``counts`` times."""
        histogram = np.bincount(
            self._patterns[:, pattern_indices].ravel(),
            np.tile(counts, 3),
            len(self._inverse),
        )
        histogram[0] = 0
        return histogram

    def solve(self, target: np.ndarray) -> np.ndarray:
        """Fit the active patterns' counts to ``target`` by unconstrained least squares; counts may be negative."""
        size = len(self.members)
        return self._inverse[:size, :size] @ target[
            self._patterns[:, self.members]
        ].sum(axis=0)

    def add(self, pattern_index: int) -> bool:
        """Add a pattern if it is linearly independent of the active set, and return whether it was added."""
        size = len(self.members)
        column = self.coverage(np.array([pattern_index]), np.ones(1))
        coefficients = self.solve(column)
        schur_complement = column @ (column - self.coverage(self.members, coefficients))
        if schur_complement < 1e-7:
            return False
        update_vector = np.append(coefficients, -1)
        self._inverse[size, :] = self._inverse[:, size] = 0
        self._inverse[: size + 1, : size + 1] += np.outer(
            update_vector, update_vector / schur_complement
        )
        self.members = np.append(self.members, pattern_index)
        return True

    def remove(self, index: int) -> None:
        """Remove the member at ``index``, replacing it with the last member."""
        last = len(self.members) - 1
        inverse = self._inverse[: last + 1, : last + 1]
        inverse -= np.outer(inverse[index], inverse[index] / inverse[index, index])
        inverse[index, :] = inverse[last, :]
        inverse[:, index] = inverse[:, last]
        self.members[index] = self.members[last]
        self.members = self.members[:last]


def fit_repeat_counts(
    patterns: np.ndarray, histogram: np.ndarray, tolerance: float
) -> np.ndarray:
    """Fit repeat counts to the histogram by non-negative least squares (Lawson and Hanson, 1974).

    Converges when no pattern's residual, summed over its lengths, exceeds ``tolerance`` pieces. There are at most
    as many non-zero counts as lengths, so the rounding error is small.
    """
    target = np.append(0.0, histogram[1:])
    active_set = _ActiveSet(patterns, len(target) - 1)
    counts = np.empty(0)
    for _ in range(5 * len(target) if patterns.size else 0):
        pattern_residuals = (
            (target - active_set.coverage(active_set.members, counts))
            .take(patterns)
            .sum(axis=0)
        )
        if pattern_residuals.max() <= tolerance or not active_set.add(
            int(pattern_residuals.argmax())
        ):
            break
        counts = np.append(counts, 0)
        while (solution := active_set.solve(target)).min(initial=0) < 0:
            negative_indices = np.flatnonzero(solution < 0)
            step_sizes = counts[negative_indices] / (
                counts[negative_indices] - solution[negative_indices]
            )
            counts = counts + step_sizes.min() * (solution - counts)
            blocking_index = negative_indices[step_sizes.argmin()]
            active_set.remove(blocking_index)
            counts[blocking_index] = counts[-1]
            counts = counts[:-1]
        counts = solution
    return np.bincount(active_set.members, counts, patterns.shape[1])


def best_fit(histogram: np.ndarray) -> PackingPlan:
    """Run best-fit decreasing bin packing, processing sequences with identical layouts as a group."""
    capacity = len(histogram) - 1
    groups_by_space: list[PackingPlan] = [[] for _ in range(capacity + 1)]
    groups_by_space[capacity].append(({}, int(histogram.sum())))
    for length in range(capacity, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            free_space = next(
                space for space in range(length, capacity + 1) if groups_by_space[space]
            )
            layout, num_sequences = groups_by_space[free_space].pop()
            pieces_per_sequence = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // pieces_per_sequence)
            groups_by_space[free_space - pieces_per_sequence * length].append(
                ({**layout, length: pieces_per_sequence}, num_filled)
            )
            if num_filled < num_sequences:
                groups_by_space[free_space].append((layout, num_sequences - num_filled))
            remaining -= pieces_per_sequence * num_filled
    return [group for groups in groups_by_space[:capacity] for group in groups]


def _round_to_plan(
    patterns: np.ndarray, repeat_counts: np.ndarray, histogram: np.ndarray
) -> PackingPlan:
    """Apply patterns in order with rounded counts, capped by the available pieces, then pack the rest by best fit."""
    plan, remaining = [], histogram.copy()
    for lengths, count in zip(patterns.T.tolist(), repeat_counts.tolist()):
        layout = Counter(length for length in lengths if length)
        num_sequences = min(
            round(count),
            *(
                int(remaining[length]) // pieces_per_sequence
                for length, pieces_per_sequence in layout.items()
            ),
        )
        if num_sequences:
            plan.append((dict(layout), num_sequences))
            remaining[list(layout)] -= num_sequences * np.array(list(layout.values()))
    return plan + best_fit(remaining)


def plan_packing(histogram: np.ndarray, roundings: int = 5) -> PackingPlan:
    """Build a packing plan with exactly ``histogram[n]`` slots for each length ``n >= 1``.

    Patterns of one or two pieces never worsen the plan. Three-piece patterns can consume short pieces needed to fill
    gaps in the remainder, so ``roundings`` progressively smaller subsets of them are tried, and the plan with the
    fewest sequences is returned.
    """
    patterns = enumerate_full_patterns(histogram)
    repeat_counts = fit_repeat_counts(
        patterns, histogram, tolerance=max(0.5, 0.01 * histogram[:-1].mean())
    )
    active_indices = np.flatnonzero(repeat_counts)
    is_triple = patterns[0, active_indices] > 0
    active_indices = active_indices[
        np.lexsort(
            (-repeat_counts[active_indices], -patterns[2, active_indices], is_triple)
        )
    ]
    cutoffs = np.linspace(
        len(active_indices), np.count_nonzero(~is_triple), roundings
    ).astype(int)
    plans = (
        _round_to_plan(
            patterns[:, active_indices[:cutoff]],
            repeat_counts[active_indices[:cutoff]],
            histogram,
        )
        for cutoff in cutoffs
    )
    return min(plans, key=lambda plan: sum(num_sequences for _, num_sequences in plan))
