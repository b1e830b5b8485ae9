"""Ordered threshold rules, learned by sequential covering with reduced-error pruning (Cohen, 1995)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from tableferry.functions.sql import literal

Statistics = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}"

    def holds(self, statistics: Statistics) -> np.ndarray:
        return (statistics[self.statistic] > self.threshold) == self.above


@dataclass(frozen=True)
class RejectionRule:
    """A conjunction of conditions, with its coverage count and precision on examples that no earlier rule covers."""

    conditions: tuple[Condition, ...]
    covered: int
    precision: float

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_match_expr(rules: Sequence[RejectionRule]) -> str:
    """Build a SQL CASE expression over the statistics that returns the text of the first matching rule, or null."""
    branches = " ".join(f"WHEN {rule} THEN {literal(str(rule))}" for rule in rules)
    return f"CASE {branches} END" if rules else "CAST(NULL AS STRING)"


def learn_decision_list(
    statistics: Statistics, labels: np.ndarray, min_precision: float
) -> list[RejectionRule]:
    """Learn rules sequentially, each on the examples not yet covered. Positive ``labels`` mark examples to reject.

    Each rule is grown on two thirds of each class, then pruned on the held-out third to the prefix that covers the most
    positives in excess of the ``min_precision`` rate. Learning stops at the first rule that does not exceed that rate.
    """
    rules, remaining = [], np.ones(len(labels), bool)
    while (remaining & labels).any():
        held_out = remaining & (
            np.where(
                labels, np.cumsum(remaining & labels), np.cumsum(remaining & ~labels)
            )
            % 3
            == 0
        )
        conditions = _grow_rule(statistics, labels, remaining & ~held_out)
        prefixes = [
            tuple(conditions[:length]) for length in range(1, len(conditions) + 1)
        ]
        scores = [
            (labels[_coverage_mask(prefix, statistics, held_out)] - min_precision).sum()
            for prefix in prefixes
        ]
        if max(scores, default=0) <= 0:
            break
        pruned = prefixes[np.argmax(scores)]
        covered = _coverage_mask(pruned, statistics, remaining)
        if labels[covered].mean() < min_precision:
            break
        rules.append(
            RejectionRule(pruned, int(covered.sum()), float(labels[covered].mean()))
        )
        remaining &= ~covered
    return rules


def _coverage_mask(
    conditions: Sequence[Condition], statistics: Statistics, subset_mask: np.ndarray
) -> np.ndarray:
    return np.logical_and.reduce(
        [subset_mask, *(condition.holds(statistics) for condition in conditions)]
    )


def _grow_rule(
    statistics: Statistics, labels: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    """Greedily add conditions by information gain until only positives are covered or no split has a positive gain."""
    conditions = []
    while 0 < labels[covered].sum() < covered.sum():
        splits = [
            split
            for name, column in statistics.items()
            for split in _find_best_splits(name, column[covered], labels[covered])
        ]
        gain, condition = max(splits, key=lambda split: split[0], default=(0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(statistics)
    return conditions


def _find_best_splits(
    statistic: str, column: np.ndarray, labels: np.ndarray
) -> list[tuple[float, Condition]]:
    """Return the best ``<=`` and ``>`` conditions for one statistic, with their information gains."""
    unique_values, value_indices = np.unique(column, return_inverse=True)
    if len(unique_values) < 2:
        return []
    n_below = np.bincount(value_indices).cumsum()[:-1]
    n_positive_below = np.bincount(value_indices, labels).cumsum()[:-1]
    splits = []
    for above, n_covered, n_positive in (
        (False, n_below, n_positive_below),
        (True, len(labels) - n_below, labels.sum() - n_positive_below),
    ):
        gains = n_positive * np.log2(
            np.maximum(n_positive, 1) / n_covered / labels.mean()
        )
        best = gains.argmax()
        splits.append(
            (
                gains[best],
                Condition(
                    statistic,
                    above,
                    _round_number_between(*unique_values[best : best + 2]),
                ),
            )
        )
    return splits


def _round_number_between(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle third of the interval, or ``low`` if none."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 16))
    candidates = (
        number
        for number in rounded
        if abs(number - midpoint) <= (high - low) / 6 and number < high
    )
    return next(candidates, float(low))
