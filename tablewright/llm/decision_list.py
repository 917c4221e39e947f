"""Ordered threshold rules, learned by sequential covering and applied as one ``CASE`` expression.

Each rule is grown on two thirds of the examples not covered by earlier rules, and pruned on the
remaining third. See Cohen, "Fast Effective Rule Induction" (1995).
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Values = TypeVar("Values", Column, np.ndarray)
Features = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Values]) -> Values:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of threshold conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Mapping[str, Values]) -> Values:
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Return the first matching rule as a string, or null if no rule matches."""
    case_expr = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(
    features: Features, target: np.ndarray, min_support: int = 3
) -> list[Rule]:
    """Learn rules that predict where ``target`` is true. Examples must already be shuffled.

    Learning stops at the first rule that has fewer than ``min_support`` true positives, or whose
    precision on the held-out pruning set is 50% or less.
    """
    rules, remaining = [], np.ones(len(target), bool)
    while (remaining & target).any():
        prune_mask = np.zeros_like(remaining)
        for class_mask in (target, ~target):
            prune_mask[np.flatnonzero(remaining & class_mask)[2::3]] = True
        conditions = _grow_rule(features, target, remaining & ~prune_mask)
        if not conditions:
            break
        candidates = [
            Rule(conditions[:length]) for length in range(1, len(conditions) + 1)
        ]
        margins = [
            _coverage_margin(rule.holds(features) & prune_mask, target)
            for rule in candidates
        ]
        rule = candidates[np.argmax(margins)]
        covered = rule.holds(features) & remaining
        if max(margins) <= 0 or (covered & target).sum() < min_support:
            break
        rules.append(rule)
        remaining &= ~covered
    return rules


def _coverage_margin(covered: np.ndarray, target: np.ndarray) -> int:
    return int((covered & target).sum() - (covered & ~target).sum())


def _grow_rule(
    features: Features, target: np.ndarray, covered: np.ndarray
) -> tuple[Condition, ...]:
    """Greedily add the highest-gain condition until no negatives are covered or no split helps."""
    conditions = []
    while (covered & ~target).any():
        splits = [
            _find_best_split(name, above, values[covered], target[covered])
            for name, values in features.items()
            for above in (True, False)
        ]
        gain, _, condition = max(splits, key=lambda split: split[:2])
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(features)
    return tuple(conditions)


def _find_best_split(
    name: str, above: bool, values: np.ndarray, target: np.ndarray
) -> tuple[float, float, Condition | None]:
    """Return the best threshold's FOIL gain, the standardised gap around it, and its condition."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2 or not target.any():
        return 0.0, 0.0, None
    n_positive = np.bincount(inverse, target).cumsum()[:-1]
    n_covered = np.bincount(inverse).cumsum()[:-1]
    if above:
        n_positive = target.sum() - n_positive
        n_covered = len(target) - n_covered
    gains = n_positive * np.log2(np.maximum(n_positive, 1) / n_covered / target.mean())
    best = gains.argmax()
    low, high = unique_values[best : best + 2].tolist()
    return (
        gains[best],
        (high - low) / values.std(),
        Condition(name, above, _choose_threshold(low, high)),
    )


def _choose_threshold(low: float, high: float) -> float:
    """Pick a threshold with few significant digits in the middle half of ``[low, high)``."""
    midpoint = (low + high) / 2
    tolerance = (high - low) / 4
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in rounded
            if value < high and abs(value - midpoint) <= tolerance
        ),
        low,
    )
