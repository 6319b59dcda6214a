"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees are boosted on a bounded sample of labelled documents. Every path
from a root is a rule, a conjunction of bounds on statistics. A logistic
regression with an L1 penalty keeps the few rules that matter, and those become
one column expression, so that documents are scored without leaving the engine.

A null or empty text has zero for every statistic and gets the score that the
rules give to that.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meetpulse.llm.common import UPPER, WHITE_SPACE, bounded_sample, words_of


def text_statistics(docs: DataFrame, text: str, *kept: Column) -> DataFrame:
    """``kept`` columns and the statistics that rules are made of, as ``s_`` columns."""
    value = F.coalesce(F.col(text), F.lit(""))
    without = lambda characters: F.length(F.translate("text", characters, ""))
    chars, words = F.greatest(F.length("text"), F.lit(1)), F.greatest(F.size("words"), F.lit(1))
    share = lambda characters: (F.length("text") - without(characters)) / chars
    statistics = F.struct(
        F.size("words").cast("double").alias("s_words"),
        (without(WHITE_SPACE) / words).alias("s_word_length"),
        (F.size(F.array_distinct("words")) / words).alias("s_distinct_words"),
        (F.size(F.array_distinct("lines")) / F.size("lines")).alias("s_distinct_lines"),
        share(UPPER).alias("s_upper"),
        share("0123456789").alias("s_digits"),
        share(".,;:").alias("s_stops"),
        share("!?").alias("s_exclaimed"),
        share("#*$%&|<>{}[]=_\\/~^+").alias("s_symbols"),
        share(WHITE_SPACE).alias("s_space"))
    # The one-row generator keeps a filter on a score above the statistics. Pushed below
    # them, it would compute a statistic again for each rule that reads it.
    return (docs.select(*kept, value.alias("text"), words_of(value).alias("words"),
                        F.split(value, "\n", -1).alias("lines"))
            .select(*docs.select(*kept).columns, F.inline(F.array(statistics))))


STATISTICS = ["s_words", "s_word_length", "s_distinct_words", "s_distinct_lines", "s_upper",
              "s_digits", "s_stops", "s_exclaimed", "s_symbols", "s_space"]

#: A bound on one statistic: (number of the statistic, whether it must exceed, threshold).
Bound = tuple[int, bool, float]


@dataclass
class RuleModel:
    """An intercept and the weight of each rule, in log odds."""

    intercept: float
    rules: list[tuple[tuple[Bound, ...], float]]

    def score(self) -> Column:
        """Probability of label 1 as an expression over the ``s_`` columns."""
        terms = [F.lit(self.intercept)]
        for bounds, weight in self.rules:
            holds = F.lit(True)
            for statistic, above, threshold in bounds:
                column = F.col(STATISTICS[statistic])
                holds = holds & (column > threshold if above else column <= threshold)
            terms.append(F.when(holds, weight).otherwise(0.0))
        odds = F.aggregate(F.array(*terms), F.lit(0.0), lambda a, b: a + b)
        return 1 / (1 + F.exp(-odds))


def _sigmoid(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _grow(binned: np.ndarray, cuts: list[np.ndarray], gradient: np.ndarray, rows: np.ndarray,
          path: tuple[Bound, ...], depth: int, least: int, found: list) -> np.ndarray:
    """Split where the gradient's squared sums gain most; returns each row's step."""
    step = np.full(len(gradient), 0.0)
    mean = gradient[rows].mean()
    if path:
        found.append(path)
    best = (1e-9, None)
    if depth and len(rows) >= 2 * least:
        for j, cut in enumerate(cuts):
            if not len(cut):
                continue
            size = np.bincount(binned[rows, j], minlength=len(cut) + 1).cumsum()[:-1]
            total = np.bincount(binned[rows, j], gradient[rows], len(cut) + 1).cumsum()[:-1]
            rest, other = len(rows) - size, gradient[rows].sum() - total
            gain = np.where((size >= least) & (rest >= least),
                            total ** 2 / np.maximum(size, 1) + other ** 2 / np.maximum(rest, 1), 0)
            gain = gain - mean ** 2 * len(rows)
            k = int(gain.argmax())
            if gain[k] > best[0]:
                best = (gain[k], (j, k))
    if best[1] is None:
        step[rows] = mean
        return step
    j, k = best[1]
    low = binned[rows, j] <= k
    for side, above in ((rows[low], False), (rows[~low], True)):
        step += _grow(binned, cuts, gradient, side, (*path, (j, above, float(cuts[j][k]))),
                      depth - 1, least, found)
    return step


def _tree_rules(values: np.ndarray, labels: np.ndarray, trees: int, depth: int,
                least: int, rate: float) -> list[tuple[Bound, ...]]:
    """The distinct paths of boosted trees, each grown on another half of the rows."""
    cuts = [np.unique(np.quantile(column, np.linspace(0.01, 0.99, 50))) for column in values.T]
    binned = np.stack([np.searchsorted(cut, column, side="left")
                       for cut, column in zip(cuts, values.T)], axis=1)
    random, odds, found = np.random.default_rng(7), np.zeros(len(labels)), []
    for _ in range(trees):
        gradient = labels - _sigmoid(odds)
        rows = np.flatnonzero(random.random(len(labels)) < 0.5)
        if len(rows):
            odds += rate * 4 * _grow(binned, cuts, gradient, rows, (), depth, least, found)
    return list(dict.fromkeys(found))


def _lasso(rules: np.ndarray, labels: np.ndarray, penalty: float, steps: int = 600
           ) -> tuple[float, np.ndarray]:
    """Logistic regression with an L1 penalty, by accelerated proximal steps."""
    weights, intercept = np.zeros(rules.shape[1]), 0.0
    ahead, ahead_intercept, t = weights, intercept, 1.0
    size = 4 * len(labels) / max(np.linalg.norm(
        np.column_stack((rules, np.ones(len(labels)))), 2) ** 2, 1e-9)
    for _ in range(steps):
        error = (_sigmoid(rules @ ahead + ahead_intercept) - labels) / len(labels)
        moved = ahead - size * (rules.T @ error)
        new = np.sign(moved) * np.maximum(np.abs(moved) - size * penalty, 0)
        new_intercept = ahead_intercept - size * error.sum()
        t, last = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        ahead = new + (last - 1) / t * (new - weights)
        ahead_intercept = new_intercept + (last - 1) / t * (new_intercept - intercept)
        weights, intercept = new, new_intercept
    return float(intercept), weights


def train_rule_model(labelled: DataFrame, text: str = "text", label: str = "label",
                     max_sample: int = 8000, trees: int = 30, depth: int = 3,
                     penalty: float = 1e-3) -> RuleModel:
    """Learn from rows with a 0/1 label; ``max_sample`` bounds the rows that fit the rules.

    Without any labelled row, every document scores one half; with one label
    only, the intercept alone tells it.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(
        F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(label).alias("label"))
    sample = bounded_sample(rows, rows.count(), max_sample, "text")
    # The label comes last; only statistics reach the driver, not texts.
    table = np.array(text_statistics(sample, "text", F.col("label")).select(
        *STATISTICS, "label").collect(), dtype=float).reshape(-1, len(STATISTICS) + 1)
    values, labels = table[:, :-1], table[:, -1]
    if not len(labels):
        return RuleModel(0.0, [])
    rules = _tree_rules(values, labels, trees, depth, max(5, len(labels) // 500), 0.3)
    holds = np.ones((len(labels), len(rules)))
    for r, bounds in enumerate(rules):
        for statistic, above, threshold in bounds:
            holds[:, r] *= (values[:, statistic] > threshold) == above
    intercept, weights = _lasso(holds, labels, penalty)
    return RuleModel(intercept, [(rule, float(w)) for rule, w in zip(rules, weights)
                                 if abs(w) > 1e-6])
