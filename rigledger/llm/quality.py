"""A text-quality score from a sparse ensemble of rules over text statistics."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigledger.sources.storage import stored

MAX_LABELLED = 20_000
TREES = 20
DEPTH = 3
SEED = 5

STATISTICS = [
    "length",
    "upper",
    "digits",
    "marks",
    "blanks",
    "lines",
    "word_length",
    "distinct_words",
    "repeated_words",
    "distinct_lines",
]

# A rule holds where every statistic lies on its side of the threshold.
Condition = tuple[str, str, float]
Rule = tuple[Condition, ...]

_UPPER, _DIGITS = slice(65, 91), slice(48, 58)
_MARKS = [b for b in range(33, 127) if not chr(b).isalnum()]


def text_statistics(text: str | None) -> tuple[float, ...]:
    """``STATISTICS`` of a whole text; those of a null text are those of an empty one."""
    data = (text or "").encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size, words, lines = max(len(data), 1), data.split(), data.split(b"\n")
    n = max(len(words), 1)
    return (
        float(np.log1p(len(data))),
        counts[_UPPER].sum() / size,
        counts[_DIGITS].sum() / size,
        counts[_MARKS].sum() / size,
        counts[32] / size,
        counts[10] / size,
        sum(map(len, words)) / n,
        len(set(words)) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        len(set(lines)) / len(lines),
    )


def statistics_of(text: Column) -> Column:
    @F.pandas_udf(", ".join(f"{name} double" for name in STATISTICS))
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_statistics(t) for t in texts], columns=STATISTICS)

    return measure(text)


def tree_rules(tree: str) -> set[Rule]:
    """The rules from the root to every inner and last node of a fitted tree's text form."""
    rules, path = set(), []
    for line in tree.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            indent, feature, side, threshold = found.groups()
            while path and path[-1][0] >= len(indent):
                path.pop()
            path.append((len(indent), (STATISTICS[int(feature)], side, float(threshold))))
            rules.add(tuple(sorted({condition for _, condition in path})))
    return rules


def holds(rule: Rule, statistics: str) -> Column:
    """1 where the rule holds for the struct column ``statistics``, else 0."""
    sides = [F.col(f"{statistics}.{n}") <= t if side == "<=" else F.col(f"{statistics}.{n}") > t for n, side, t in rule]
    both = sides[0]
    for side in sides[1:]:
        both &= side
    return F.when(both, 1.0).otherwise(0.0)


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules and the log-odds of a text for which none holds."""

    weights: dict[Rule, float]
    intercept: float

    def score(self, statistics: str) -> Column:
        """The probability of good quality, as one expression of Spark's own functions."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.lit(weight) * holds(rule, statistics)
        return 1 / (1 + F.exp(-total))


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> RuleModel:
    """Learn from ``labels`` (``doc_id``, ``quality`` 1 or 0) of documents in ``docs``.

    Trees propose rules, and a logistic fit with a lasso penalty keeps few of them.  At most
    ``max_labelled`` labels are used, those with the smallest hash of their ``doc_id``.  Labels
    other than 0 and 1 are ignored.  With labels of one kind or none the score is their smoothed share.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    picked = stored(known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_labelled))
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")  # at most max_labelled rows
    rows = stored(rows.select(F.col("quality").cast("double").alias("label"), statistics_of(F.col("text")).alias("s")))
    n, good = rows.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, n):
        return RuleModel({}, float(np.log((good + 1) / (n - good + 1))))
    features = array_to_vector(F.array(*(F.col(f"s.{name}") for name in STATISTICS)))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED).fit(rows.select("label", features.alias("features")))
    rules = sorted(set().union(*(tree_rules(tree.toDebugString) for tree in forest.trees)))
    if not rules:
        return RuleModel({}, float(np.log((good + 1) / (n - good + 1))))
    held = array_to_vector(F.array(*(holds(rule, "s") for rule in rules)))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=0.002, maxIter=40, standardization=False)
    fitted = lasso.fit(stored(rows.select("label", held.alias("features"))))
    weights = {rule: float(w) for rule, w in zip(rules, fitted.coefficients.toArray(), strict=True) if w}
    return RuleModel(weights, float(fitted.intercept))


def score_quality(docs: DataFrame, model: RuleModel) -> DataFrame:
    """(row, score): every row of ``docs`` whole, and its score from 0 to 1.

    Only the whole ``text`` decides; null and empty texts get the same score.  Repeated rows
    stay, and columns of any name stay in ``row``.
    """
    measured = docs.select(F.struct("*").alias("row"), statistics_of(F.col("text")).alias("s"))
    return measured.select("row", model.score("s").alias("score"))
