"""Document quality from a sparse ensemble of rules that runs as one column expression.

Statistics of a text (shares of symbols, capitals, distinct words and so on) are plain column
expressions. Small trees are grown over them on a labelled sample; every path in a tree is a rule,
a conjunction of bounds on statistics. A logistic model with an L1 penalty then weighs the rules
and drops most of them. What is left compiles into a Spark expression, so scoring needs no Python.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylink.llm.common import stored
from citylink.operators.lookup import compute_once

#: Training reads about this many labelled documents at most.
SAMPLE_ROWS = 16_000
TREES, DEPTH = 20, 3
PENALTY = 0.002
STATISTICS = ("length", "word_length", "distinct_words", "symbols", "marks", "capitals", "digits", "line_words")

_CONDITION = re.compile(r"^( *)(If|Else) \(feature (\d+) (<=|>) (\S+)\)$")


def text_statistics(text: Column) -> Column:
    """Statistics of a text as an array of doubles, in the order of ``STATISTICS``."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1)).cast("double")
    words = F.split(text, " ")
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / chars
    return F.array(
        F.log1p(F.length(text).cast("double")),
        chars / F.size(words),
        F.size(F.array_distinct(words)) / F.size(words).cast("double"),
        share(r"[#$%&*+<=>@\\^_`{|}~\[\]]"),
        share("[!?]"),
        share(r"[A-ZÀ-ÞА-Я]"),
        share("[0-9]"),
        F.size(words) / (F.regexp_count(text, F.lit("\n")) + 1.0),
    )


#: A rule: bounds ``(statistic, "<=" or ">", value)`` that all hold.
Rule = tuple[tuple[int, str, float], ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Rules with their weights; the score is the logistic function of the weights that apply."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, statistics: Column) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(holds(rule, statistics), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def holds(rule: Rule, statistics: Column) -> Column:
    """Whether all bounds of a rule hold."""
    found = F.lit(True)
    for at, side, bound in rule:
        value = statistics[at]
        found = found & (value <= F.lit(bound) if side == "<=" else value > F.lit(bound))
    return found


def rules_of(tree: str) -> set[Rule]:
    """Rules of all nodes below the root of a tree, given as Spark ML prints it."""
    rules, path = set(), []
    for line in tree.splitlines():
        if found := _CONDITION.match(line):
            indent, _, at, side, bound = found.groups()
            path = [step for step in path if step[0] < len(indent)] + [(len(indent), int(at), side, float(bound))]
            tightest: dict[tuple[int, str], float] = {}
            for _, at_, side_, bound_ in path:
                pick = min if side_ == "<=" else max
                tightest[at_, side_] = pick(bound_, tightest.get((at_, side_), bound_))
            rules.add(tuple(sorted((a, s, b) for (a, s), b in tightest.items())))
    return rules


def fit(labelled: DataFrame, label_col: str = "quality", text_col: str = "text") -> RuleEnsemble:
    """Fit the ensemble on a bounded set of labelled documents (label 1: good).

    With examples of one kind only, or none, there are no rules and every text gets the same
    score: near 1, near 0, or one half.
    """
    measured = labelled.select(text_statistics(F.col(text_col)).alias("s"), F.col(label_col).cast("double").alias("label"))
    sample = (stored(measured.where("label in (0, 1)"), "quality-sample").coalesce(4)
              .withColumn("features", array_to_vector("s")).cache())
    kinds = dict(sample.groupBy("label").count().collect())
    if len(kinds) < 2:
        return RuleEnsemble({0.0: -3.0, 1.0: 3.0}.get(next(iter(kinds), None), 0.0), {})
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, maxBins=64, seed=7, featureSubsetStrategy="onethird").fit(sample)
    rules = sorted(set().union(*(rules_of(tree.toDebugString) for tree in forest.trees)))

    def apply(batches):
        for batch in batches:
            table = np.array(batch.column(0).to_pylist()).reshape(batch.num_rows, len(STATISTICS))
            found = np.ones((batch.num_rows, len(rules)))
            for k, rule in enumerate(rules):
                for at, side, bound in rule:
                    found[:, k] *= table[:, at] <= bound if side == "<=" else table[:, at] > bound
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.list_(pa.float64())), batch.column(1)], names=["r", "label"])

    applied = (sample.select("s", "label").mapInArrow(apply, "r array<double>, label double")
               .select("label", array_to_vector("r").alias("features")).cache())
    model = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=25, tol=1e-4).fit(applied)
    applied.unpersist()
    sample.unpersist()
    return RuleEnsemble(float(model.intercept), {r: float(w) for r, w in zip(rules, model.coefficients) if abs(w) > 1e-6})


def with_quality(docs: DataFrame, model: RuleEnsemble, text_col: str = "text", score_col: str = "quality_score") -> DataFrame:
    """``docs`` with the score of every text, 0 to 1. A null text scores like an empty one."""
    measured = compute_once(docs, __statistics=text_statistics(F.col(text_col)))
    return measured.withColumn(score_col, model.score(F.col("__statistics"))).drop("__statistics")
