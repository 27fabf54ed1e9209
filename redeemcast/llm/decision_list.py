"""Decision lists of threshold rules, learned by sequential covering.

Each rule is grown on two thirds of the examples by FOIL gain and pruned on the remaining third
(Fürnkranz and Widmer, "Incremental Reduced Error Pruning", 1994). Each added condition takes one
Spark aggregation, which returns a histogram of each feature.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import and_, itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redeemcast.session import materialize

# Histogram bins have a relative width of about 3% for magnitudes down to 0.001.
_BINS_PER_LOG_UNIT = 32
_BIN_RESOLUTION = 1e-3
_COUNT_PREDICATES = {
    "grow_hits": "positive AND NOT pruning",
    "grow_misses": "NOT positive AND NOT pruning",
    "prune_hits": "positive AND pruning",
    "prune_misses": "NOT positive AND pruning",
}


@dataclass(frozen=True)
class Condition:
    """A predicate of the form `feature > threshold` or `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Column) -> Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions.

    `hits` and `misses` count the positive and negative examples covered by this rule and by no
    earlier one.
    """

    conditions: tuple[Condition, ...]
    hits: int = 0
    misses: int = 0

    def holds(self, features: Column) -> Column:
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules for the positive class. Examples that match no rule are negative."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Column) -> Column:
        """Build a CASE expression over a struct that gives the first matching rule's text, or null."""
        case_expr = F.when(F.lit(False), F.lit(""))
        for rule in self.rules:
            case_expr = case_expr.when(rule.holds(features), str(rule))
        return case_expr


@dataclass(frozen=True)
class StoppingCriteria:
    """Limits that determine when to stop adding conditions and rules.

    Attributes:
        max_rules: maximum number of rules, to keep the list human-readable.
        max_conditions: maximum number of conditions per rule.
        min_hits: minimum number of positive examples a rule must cover in the growing set.
        min_precision: minimum precision of a rule, both on the pruning set and on all examples it
            covers. Learning stops at the first rule that falls below it.
    """

    max_rules: int = 16
    max_conditions: int = 4
    min_hits: int = 2
    min_precision: float = 0.7


def learn_decision_list(
    examples: DataFrame, criteria: StoppingCriteria = StoppingCriteria()
) -> DecisionList:
    """Learn a decision list from `features` (a struct of finite numbers) and `positive` (boolean).

    The result does not depend on row order. It is empty if there are no positive examples.
    """
    in_pruning_set = F.pmod(F.xxhash64("features"), F.lit(3)) == 0
    examples = materialize(
        examples.select("features", "positive", in_pruning_set.alias("pruning"))
    )
    rules: list[Rule] = []
    while len(rules) < criteria.max_rules:
        rule = _prune_rule(_grow_rule(examples, criteria), criteria)
        if rule is None:
            break
        rules.append(rule)
        examples = examples.filter(~rule.holds(F.col("features")))
    return DecisionList(tuple(rules))


@dataclass(frozen=True)
class _CandidateSplit:
    """A candidate condition, the counts of the examples it covers, and the scores used to rank it."""

    condition: Condition
    tally: Counter
    gain: float
    margin: float


def _grow_rule(
    examples: DataFrame, criteria: StoppingCriteria
) -> list[_CandidateSplit]:
    """Greedily add conditions by gain until no negatives remain, breaking ties by widest margin."""
    splits: list[_CandidateSplit] = []
    while len(splits) < criteria.max_conditions and (
        not splits or splits[-1].tally["grow_misses"]
    ):
        candidates = [
            split
            for split in _iter_candidate_splits(examples)
            if split.gain > 0 and split.tally["grow_hits"] >= criteria.min_hits
        ]
        if not candidates:
            break
        splits.append(max(candidates, key=lambda split: (split.gain, split.margin)))
        examples = examples.filter(splits[-1].condition.holds(F.col("features")))
    return splits


def _prune_rule(
    splits: Sequence[_CandidateSplit], criteria: StoppingCriteria
) -> Rule | None:
    """Return the shortest prefix of a grown rule that scores best on the pruning set.

    Only prefixes that meet `min_precision` qualify. Return None if there are none.
    """

    def score_prefix(length: int) -> int:
        counts = splits[length - 1].tally
        return counts["prune_hits"] - counts["prune_misses"]

    def meets_min_precision(hits: int, misses: int) -> bool:
        return hits >= criteria.min_precision * (hits + misses)

    for length in sorted(range(1, len(splits) + 1), key=score_prefix, reverse=True):
        counts = splits[length - 1].tally
        hits = counts["grow_hits"] + counts["prune_hits"]
        misses = counts["grow_misses"] + counts["prune_misses"]
        if meets_min_precision(hits, misses) and meets_min_precision(
            counts["prune_hits"], counts["prune_misses"]
        ):
            return Rule(
                tuple(split.condition for split in splits[:length]), hits, misses
            )
    return None


def _iter_candidate_splits(examples: DataFrame) -> Iterator[_CandidateSplit]:
    """Yield a `>` and a `<=` split between each pair of consecutive non-empty bins of a feature."""
    for feature, rows in groupby(_compute_histograms(examples), itemgetter("feature")):
        bins = [
            (row, Counter({name: row[name] for name in _COUNT_PREDICATES}))
            for row in rows
        ]
        total_counts = sum((counts for _, counts in bins), Counter())
        below_counts = Counter()
        for (lower_bin, counts), (upper_bin, _) in pairwise(bins):
            below_counts = below_counts + counts
            low, high = lower_bin.greatest, upper_bin.least
            threshold = _choose_round_threshold(low, high)
            margin = (high - low) / (abs(high) + abs(low))
            for above, covered in (
                (True, total_counts - below_counts),
                (False, below_counts),
            ):
                yield _CandidateSplit(
                    Condition(feature, above, threshold),
                    covered,
                    _foil_gain(total_counts, covered),
                    margin,
                )


def _compute_histograms(examples: DataFrame) -> list:
    """Collect one row per feature and non-empty bin. Logarithmic bins keep the result bounded."""
    feature_names = examples.schema["features"].dataType.names
    features = F.col("features")
    feature_structs = (
        F.struct(
            F.lit(name).alias("feature"), features[name].cast("double").alias("value")
        )
        for name in feature_names
    )
    magnitude = F.ceil(_BINS_PER_LOG_UNIT * F.log1p(F.abs("value") / _BIN_RESOLUTION))
    histograms = (
        examples.select("positive", "pruning", F.inline(F.array(*feature_structs)))
        .groupBy("feature", (F.signum("value") * magnitude).alias("bin"))
        .agg(
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
            *(
                F.count_if(F.expr(predicate)).alias(name)
                for name, predicate in _COUNT_PREDICATES.items()
            ),
        )
    )
    return sorted(histograms.collect())


def _foil_gain(before: Counter, after: Counter) -> float:
    def precision(counts: Counter) -> float:
        return counts["grow_hits"] / (counts["grow_hits"] + counts["grow_misses"])

    hits = after["grow_hits"]
    return hits * math.log2(precision(after) / precision(before)) if hits else 0.0


def _choose_round_threshold(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of the interval."""
    midpoint = (low + high) / 2
    tolerance = (high - low) / 4
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= tolerance and value < high
        ),
        low,
    )
