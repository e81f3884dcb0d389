"""Quality filtering with two fixed rules, followed by a decision list learned from labelled documents.

The list is learned by sequential covering, as in RIPPER (Cohen, 1995). A rule is grown one threshold at a time by
information gain on two thirds of the examples and pruned on the remaining third. The examples it covers are then
removed, and the next rule is learned from the rest. Finally, redundant rules are dropped. Each step is one Spark
aggregation over all examples, and the result is a single human-readable, editable CASE expression.
"""

import math
from bisect import bisect
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, pairwise
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from matchloom.llm.documents import get_consistent_labels
from matchloom.llm.steps import checkpoint_and_release_shuffle
from matchloom.llm.text_statistics import STATISTICS
from matchloom.operators.joins import lookup_join

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Features available to rules. Each is a ratio of two statistics, so rules generalize to texts of any length.
FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "punctuation_per_word": ("n_punctuation", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}

# Candidate thresholds lie between log-scale bins about 2% wide, so a feature has at most about 1,500 bins.
_BINS_PER_LOG_UNIT = 48
_SMALLEST_BIN = 1e-4
_MARGIN_BINS = 6
_FALSE_REJECTION_COST = 10
_PRUNING_FOLDS = 3


def _feature_column(name: str) -> Column:
    return F.coalesce(F.try_divide(*FEATURES[name]), F.lit(0.0))


@dataclass(frozen=True)
class Threshold:
    """A predicate on one feature: `feature >= value` if `at_least`, otherwise `feature < value`."""

    feature: str
    at_least: bool
    value: float

    @property
    def condition(self) -> Column:
        """The predicate as an expression over the statistics columns."""
        return (
            _feature_column(self.feature) >= self.value
            if self.at_least
            else _feature_column(self.feature) < self.value
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.value:g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds that rejects documents satisfying all of them."""

    thresholds: tuple[Threshold, ...]

    @property
    def condition(self) -> Column:
        """Whether the rule covers a row of statistics."""
        return reduce(
            and_, (threshold.condition for threshold in self.thresholds), F.lit(True)
        )

    def first(self, count: int) -> "Rule":
        """Return a rule with the first `count` thresholds, omitting any superseded by a later, tighter one."""
        return Rule(
            tuple(
                {(t.feature, t.at_least): t for t in self.thresholds[:count]}.values()
            )
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.thresholds))


def _find_best_threshold(
    feature: str, histogram: list[Row], cautious: bool
) -> tuple[float, Threshold | None]:
    """Return the highest information gain and its threshold, placed midway between consecutive non-empty bins.

    If `cautious`, false positives cost more and also include good examples within a margin of the threshold.
    """
    margin, cost = (_MARGIN_BINS, _FALSE_REJECTION_COST) if cautious else (0, 1)
    bins = [row.band for row in histogram]
    bad_below, good_below = (
        [0, *accumulate(row[name] for row in histogram)] for name in ("bad", "good")
    )
    n_bad = bad_below[-1]
    n_good = good_below[-1]
    best = (0.0, None)
    for index, (lower, upper) in enumerate(pairwise(bins), start=1):
        gap_bounds = (
            math.exp(edge / _BINS_PER_LOG_UNIT) - _SMALLEST_BIN
            for edge in (lower + 1, upper)
        )
        value = float(f"{sum(gap_bounds) / 2:.3g}")
        midpoint = (lower + upper) / 2
        counts_by_direction = {
            False: (bad_below[index], good_below[bisect(bins, midpoint + margin)]),
            True: (
                n_bad - bad_below[index],
                n_good - good_below[bisect(bins, midpoint - margin)],
            ),
        }
        for at_least, (true_pos, false_pos) in counts_by_direction.items():
            gain = true_pos and true_pos * math.log(
                true_pos * (n_bad + n_good) / ((true_pos + cost * false_pos) * n_bad)
            )
            if gain > best[0]:
                best = gain, Threshold(feature, at_least, value)
    return best


def _grow_rule(examples: DataFrame) -> Rule:
    """Greedily add thresholds until the rule covers only bad examples or no threshold has positive gain.

    Features are ranked by `cautious` gain, since one that barely separates the examples would reject unseen good
    documents. Ties go to the first feature in `FEATURES`, then to its lowest threshold.
    """
    names, rule = list(FEATURES), Rule(())
    bins = F.array(
        *(
            F.floor(F.log(_feature_column(name) + _SMALLEST_BIN) * _BINS_PER_LOG_UNIT)
            for name in names
        )
    )
    counts = F.count_if("is_bad").alias("bad"), F.count_if(~F.col("is_bad")).alias(
        "good"
    )
    while True:
        binned = examples.filter(rule.condition).select(
            "is_bad", F.posexplode(bins).alias("feature", "band")
        )
        bin_counts = sorted(binned.groupBy("feature", "band").agg(*counts).collect())
        histograms = {
            name: [row for row in bin_counts if row.feature == index]
            for index, name in enumerate(names)
        }
        best_splits = {
            name: _find_best_threshold(name, histograms[name], cautious=False)
            for name in names
        }
        cautious_gains = {
            name: _find_best_threshold(name, histograms[name], cautious=True)[0]
            for name in names
        }
        _, threshold = best_splits[
            max(names, key=lambda name: (cautious_gains[name], best_splits[name][0]))
        ]
        if threshold is None or threshold in rule.thresholds:
            return rule
        rule = Rule((*rule.thresholds, threshold))


def _prune_rule(
    grown_rule: Rule, examples: DataFrame, min_precision: float, min_covered: float
) -> Rule | None:
    """Return the rule prefix that scores best on the pruning set, among those with enough precision and coverage."""
    rules = [
        grown_rule.first(count) for count in range(1, len(grown_rule.thresholds) + 1)
    ]
    if not rules:
        return None
    is_bad = F.col("is_bad")
    is_pruning = F.col("is_pruning")
    subsets = (F.lit(True), is_bad, is_pruning, is_pruning & is_bad)
    counts = examples.agg(
        *(
            F.array(*(F.count_if(rule.condition & subset) for subset in subsets))
            for rule in rules
        )
    )
    scores = {
        rule: (n_holdout_bad + 1) / (n_holdout + 2)
        for rule, (n_covered, n_bad, n_holdout, n_holdout_bad) in zip(
            rules, counts.first()
        )
        if n_bad >= max(min_covered, min_precision * n_covered)
        and 2 * n_holdout_bad >= n_holdout
    }
    return max(scores, key=scores.get, default=None)


def _drop_redundant_rules(
    rules: list[Rule], examples: DataFrame, min_covered: float
) -> list[Rule]:
    """Drop, in order, rules that reject under `min_covered` bad examples missed by the fixed and remaining rules."""
    retained_rules = list(rules)
    for rule in rules:
        other_rules = [other for other in retained_rules if other != rule]
        if (
            apply_rules(examples, other_rules)
            .filter(rule.condition)
            .filter("is_bad AND kept")
            .count()
            < min_covered
        ):
            retained_rules = other_rules
    return retained_rules


def learn_rules(
    statistics: DataFrame,
    labels: DataFrame,
    min_precision: float = 0.9,
    min_coverage: float = 0.001,
) -> list[Rule]:
    """Learn an ordered list of rules that reject the documents whose `quality` in `labels` is 0.

    `statistics` comes from `with_statistics`. All labelled documents with at least `MIN_WORDS` words are examples.
    A rule must reach `min_precision` and correctly reject at least two examples and at least a `min_coverage`
    fraction of all examples. Rules are added until one fails these criteria, and rule length is limited only by
    pruning. Null and conflicting labels are ignored. Returns an empty list if there are no bad examples.
    """
    eligible_docs = statistics.filter(F.col("n_words") >= MIN_WORDS).select(
        F.col("doc_id").cast("long"), *STATISTICS
    )
    labelled = lookup_join(
        eligible_docs, get_consistent_labels(labels, "quality"), ["doc_id"], "inner"
    )
    # Split on a hash of the statistics so that duplicates never leak between the growing and pruning sets.
    is_pruning = F.pmod(F.xxhash64(*STATISTICS), F.lit(_PRUNING_FOLDS)) == 0
    examples = labelled.select(
        *STATISTICS,
        (F.col("label") == 0).alias("is_bad"),
        is_pruning.alias("is_pruning"),
    )
    examples = checkpoint_and_release_shuffle(examples)
    min_covered = max(2, min_coverage * examples.count())

    rules, uncovered = [], examples
    while rule := _prune_rule(
        _grow_rule(uncovered.filter(~F.col("is_pruning"))),
        uncovered,
        min_precision,
        min_covered,
    ):
        rules.append(rule)
        uncovered = uncovered.filter(~rule.condition)
    return _drop_redundant_rules(rules, examples, min_covered)


def apply_rules(statistics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate the rules on each row from `with_statistics`, without a shuffle. Adds:

    - `base_failed`: the text has under `MIN_WORDS` words, or over `MAX_REPEAT_PERCENT` percent of them are repeats
    - `rejected_by`: a description of the first fixed or learned rule that rejects the row, or null
    - `kept`: no rule rejects the row

    Null and empty texts fail the length check. Duplicate rows get the same result, existing columns with these
    names are replaced, and empty input produces empty output.
    """
    too_short = F.col("n_words") < MIN_WORDS
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    rejection_reason = F.when(too_short, f"n_words < {MIN_WORDS}")
    rejection_reason = rejection_reason.when(
        too_repetitive, f"repeated_word_share > {MAX_REPEAT_PERCENT / 100:g}"
    )
    for rule in rules:
        rejection_reason = rejection_reason.when(rule.condition, str(rule))
    return statistics.withColumns(
        {
            "base_failed": too_short | too_repetitive,
            "rejected_by": rejection_reason,
            "kept": rejection_reason.isNull(),
        }
    )
