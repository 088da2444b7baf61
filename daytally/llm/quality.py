"""Quality filters with statistically calibrated cutoffs (Learn then Test; Angelopoulos et al., 2021).

A quarter of the labelled documents is used to propose a cutoff for each rule. This defines a sequence of settings,
from rejecting nothing to the proposed cutoffs. The remaining labelled documents form the holdout set: each stratum
moves to stricter settings while the exact binomial upper bound on its false rejection rate stays within the limit.
Fixed-sequence testing needs no multiple-testing correction across steps; Bonferroni correction is used across strata.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    least,
    lit,
    nvl2,
    posexplode,
    size,
    struct,
    when,
)

from daytally.llm import binomial
from daytally.llm.sampling import MAX_CLASSES, uniform

STEPS = 32
PROPOSAL_FRACTION = 0.25
BASE_FAILED_SQL = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


class Rule(NamedTuple):
    """A SQL expression for a ratio of signals (higher is worse) and the search range for its cutoff."""

    name: str
    ratio: str
    lenient: float
    strict: float


RULES = (
    Rule("symbols_per_word", "try_divide(n_symbols, n_words)", 2.0, 0.02),
    Rule("punctuation_share", "try_divide(n_punctuation, word_chars)", 0.6, 0.08),
    Rule("digit_share", "try_divide(n_digits, word_chars)", 0.8, 0.15),
    Rule("capital_words_share", "try_divide(n_upper_words, n_words)", 0.9, 0.1),
    Rule("duplicate_lines_per_word", "try_divide(n_dup_lines, n_words)", 0.5, 0.03),
    Rule("repeated_words_share", "try_divide(n_repeat_words, n_words)", 0.8, 0.25),
    Rule("long_words", "try_divide(word_chars, n_words)", 30.0, 7.0),
    Rule("short_words", "try_divide(n_words, word_chars)", 0.8, 0.3),
)


class Setting(NamedTuple):
    """A step in the cutoff sequence and its holdout statistics. Step 0 disables all cutoffs."""

    step: int
    good_documents: int
    false_rejections: int
    risk_bound: float


@dataclass(frozen=True)
class Thresholds:
    """The certified setting for each stratum, with a ``pooled`` fallback for strata that have too few labels."""

    stratum: str
    rules: tuple[Rule, ...]
    by_stratum: dict[str | None, Setting]
    pooled: Setting

    def cutoffs(self, stratum: str | None) -> dict[str, float]:
        """Return each rule's cutoff for the stratum. Documents with a ratio above the cutoff are rejected."""
        step = self.by_stratum.get(stratum, self.pooled).step
        return {
            rule.name: float(_path(rule)[step - 1]) if step else math.inf
            for rule in self.rules
        }


def calibrate(
    signals_df: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    alpha: float = 0.1,
    rules: Sequence[Rule] = RULES,
) -> Thresholds:
    """Calibrate cutoffs on all documents in ``signals_df`` whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

    With probability ``1 - alpha``, at most ``max_false_rejection`` of the good documents that pass the base rules are
    rejected, simultaneously in every stratum with its own setting and across all documents under the pooled setting.
    Null is a regular stratum. If no setting can be certified, no cutoff applies. Only counts are sent to the driver.
    """
    doc_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("good"))
    )
    ratios = struct(*(expr(rule.ratio).alias(rule.name) for rule in rules)).alias(
        "ratios"
    )
    passing = signals_df.filter(f"NOT ({BASE_FAILED_SQL})").select(
        "doc_id", col(stratum).alias("stratum"), ratios
    )
    labelled = passing.join(doc_labels, "doc_id")
    in_proposal_set = uniform("doc_id") < PROPOSAL_FRACTION
    proposed = _propose_cutoffs(labelled.filter(in_proposal_set), rules)

    step = least(
        lit(STEPS + 1),
        *(_first_rejecting_step(rule, col("ratios")[rule.name]) for rule in proposed),
    )
    holdout_counts = _build_histograms(
        labelled.filter(~in_proposal_set).select("stratum", "good", step)
    )
    # Minimum number of good documents needed to certify a setting, even with zero false rejections.
    min_good_docs = math.log(alpha / (len(holdout_counts) + 1)) / math.log1p(
        -max_false_rejection
    )
    eligible_strata = {
        name: counts
        for name, counts in holdout_counts.items()
        if counts[1].sum() >= min_good_docs
    }
    stratum_alpha = alpha / (len(eligible_strata) + 1)
    return Thresholds(
        stratum,
        proposed,
        {
            name: certify_setting(counts, max_false_rejection, stratum_alpha)
            for name, counts in eligible_strata.items()
        },
        certify_setting(
            sum(holdout_counts.values(), _empty_histogram()),
            max_false_rejection,
            stratum_alpha,
        ),
    )


def certify_setting(
    counts: np.ndarray, max_false_rejection: float, alpha: float
) -> Setting:
    """Return the strictest setting within the risk limit, given ``counts[label, step]`` by first rejecting step."""
    false_rejections = np.cumsum(counts[1]).tolist()
    n_good = int(counts[1].sum())
    setting = Setting(0, n_good, 0, 0.0)
    for step in range(1, STEPS + 1):
        bound = binomial.upper_bound(false_rejections[step], n_good, alpha)
        if bound > max_false_rejection:
            break
        setting = Setting(step, n_good, false_rejections[step], bound)
    return setting


def apply_quality_rules(signals_df: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` and ``kept`` columns, computed from each row's quality signals.

    A text fails the base rules if it has fewer than 50 words (including null and empty texts) or over half of its words
    are in repeated trigrams. A document is kept if it passes the base rules and no ratio strictly exceeds its cutoff.
    """
    step = lit(thresholds.pooled.step)
    for stratum_step in {setting.step for setting in thresholds.by_stratum.values()} - {
        thresholds.pooled.step
    }:
        strata = [
            name
            for name, setting in thresholds.by_stratum.items()
            if setting.step == stratum_step
        ]
        in_strata = col(thresholds.stratum).isin(
            [name for name in strata if name is not None]
        )
        step = when(
            nvl2(thresholds.stratum, in_strata, lit(None in strata)), stratum_step
        ).otherwise(step)
    failed = (
        when(_first_rejecting_step(rule, expr(rule.ratio)) <= step, rule.name)
        for rule in thresholds.rules
    )
    rule_cols = {
        "base_failed": expr(BASE_FAILED_SQL),
        "failed_rules": array_compact(array(*failed)),
    }
    return signals_df.withColumns(rule_cols).withColumn(
        "kept", expr("NOT base_failed AND size(failed_rules) = 0")
    )


def _path(rule: Rule) -> np.ndarray:
    return np.geomspace(rule.lenient, rule.strict, STEPS)


def _first_rejecting_step(rule: Rule, ratio: Column) -> Column:
    """Return the first step that rejects ``ratio``, from 1 (above the lenient cutoff) to ``STEPS + 1`` (none does)."""
    cutoffs = expr(
        f"array({', '.join(f'{cutoff!r}D' for cutoff in _path(rule).tolist())})"
    )
    return (
        when(
            ratio > rule.strict, size(F.filter(cutoffs, lambda cutoff: cutoff >= ratio))
        ).otherwise(STEPS)
        + 1
    )


def _propose_cutoffs(labelled: DataFrame, rules: Sequence[Rule]) -> tuple[Rule, ...]:
    """Return the rules with ``strict`` set to the median of the cutoffs that minimize classification errors."""
    steps = array(
        *(_first_rejecting_step(rule, col("ratios")[rule.name]) for rule in rules)
    )
    histograms = _build_histograms(
        labelled.select("good", posexplode(steps)).select("pos", "good", "col")
    )
    proposed = []
    for i, rule in enumerate(rules):
        bad_counts, good_counts = histograms[i]
        net_errors = np.cumsum(good_counts - bad_counts)[1 : STEPS + 1]
        best_indices = np.flatnonzero(net_errors == net_errors.min())
        proposed.append(
            rule._replace(
                strict=float(_path(rule)[best_indices[len(best_indices) // 2]])
            )
        )
    return tuple(proposed)


def _build_histograms(df: DataFrame) -> dict:
    """Aggregate ``(group, label, step)`` rows into a label-by-step histogram for each group."""
    max_cells = MAX_CLASSES * _empty_histogram().size
    cells = (
        df.toDF("name", "label", "step")
        .groupBy("name", "label", "step")
        .count()
        .take(max_cells + 1)
    )
    histograms = defaultdict(_empty_histogram)
    for name, label, step, count in cells:
        histograms[name][label, step] = count
    if len(histograms) > MAX_CLASSES:
        raise ValueError(f"There are more than {MAX_CLASSES} strata.")
    return histograms


def _empty_histogram() -> np.ndarray:
    return np.zeros((2, STEPS + 2), np.int64)
