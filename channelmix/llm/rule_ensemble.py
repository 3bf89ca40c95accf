"""A quality classifier made of sparse rules.

Shallow trees are grown on text statistics, and every path from a root to an
inner node or leaf becomes a rule: a conjunction of thresholds. A logistic
regression with a lasso penalty weighs the rules and drops most of them. What is
left compiles into one Spark column expression, so scoring needs no model
object and runs in generated code.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmix.llm.staging import stage

#: A condition: statistic, whether it must be at most the threshold, threshold.
Condition = tuple[str, bool, float]


def statistics() -> dict[str, Column]:
    """Length-free statistics over the columns of ``text_signals.signals``."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("n_chars", F.lit(1))
    return {
        "log_words": F.log1p("n_words"),
        "word_length": F.col("word_chars") / words,
        "symbols": F.col("n_symbols") / chars,
        "repeated_words": F.col("n_repeat_words") / words,
        "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "distinct_words": F.col("n_distinct_words") / words,
        "upper": F.col("n_upper") / chars,
        "digits": F.col("n_digits") / chars,
        "marks": F.col("n_marks") / words,
        "bars": F.col("n_bars") / words,
        "line_words": F.log1p(F.col("n_words") / F.greatest("n_lines", F.lit(1))),
        "wide": F.col("n_wide") / chars,
    }


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; a text's log-odds are the bias plus its rules' weights."""

    bias: float
    rules: tuple[tuple[float, tuple[Condition, ...]], ...]

    def score(self) -> Column:
        """The probability of label 1, over columns named as the statistics."""
        odds = sum((F.when(holds(rule), weight).otherwise(0.0) for weight, rule in self.rules), F.lit(self.bias))
        return 1 / (1 + F.exp(-odds))


def holds(rule: tuple[Condition, ...]) -> Column:
    """Whether every condition of a rule is met."""
    met = F.lit(True)
    for name, below, threshold in rule:
        met = met & (F.col(name) <= threshold if below else F.col(name) > threshold)
    return met


def tree_rules(description: str, names: list[str]) -> set[tuple[Condition, ...]]:
    """Every path of the trees in a forest's printed form, as a rule."""
    rules, path = set(), []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)", line)
        if found:
            depth = len(found[1])
            path = [(d, c) for d, c in path if d < depth]
            path.append((depth, (names[int(found[2])], found[3] == "<=", float(found[4]))))
            rules.add(tuple(c for _, c in path))
        elif "Tree" in line:
            path = []
    return rules


def fit_rules(
    labelled: DataFrame, label: str, trees: int = 16, depth: int = 3, penalty: float = 0.002, seed: int = 7
) -> RuleModel:
    """Fit on rows holding the statistics and a 0/1 ``label``; rows with a null
    label are left out. With fewer than two classes the model has no
    rules and scores the only class (0.5 without any row)."""
    names = list(statistics())
    rows = stage(labelled.where(F.col(label).isNotNull()).select(F.col(label).cast("double").alias("label"), *names))
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        only = next(iter(counts), None)
        return RuleModel({None: 0.0, 0.0: -10.0}.get(only, 10.0), ())
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird")
    rules = sorted(tree_rules(forest.fit(vectors).toDebugString, names))
    if not rules:
        return RuleModel(math.log(counts[1.0] / counts[0.0]), ())
    met = rows.select("label", *[holds(rule).cast("double").alias(f"r{i}") for i, rule in enumerate(rules)])
    matrix = stage(VectorAssembler(inputCols=met.columns[1:], outputCol="features").transform(met).select("label", "features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(matrix)
    weights = lasso.coefficients.toArray().tolist()
    return RuleModel(float(lasso.intercept), tuple((w, r) for w, r in zip(weights, rules) if abs(w) > 1e-6))
