"""Text quality by a sparse ensemble of rules over text statistics.

Shallow trees are grown on the statistics of labelled texts.  Every path from
a root to a node is a rule: a conjunction of bounds on a few statistics.  A
lasso-penalised logistic regression weighs the rules and drops most of them.
What is left is compiled to a Spark column, so a score is a sum of readable
conditions.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.columns import column_function
from vaultline.llm.linear import fit_logistic
from vaultline.session import stored

STATISTICS = ("words", "word_length", "upper_share", "digit_share", "sign_share", "stress_share", "repeated_lines",
              "repeated_sentences", "distinct_words", "top_word_share", "words_per_line", "longest_word")
UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
STRESS = b"!?"
SIGNS = b"#$%&*+/<=>@[\\]^_`{|}~"


def _statistics(text: bytes) -> tuple[float, ...]:
    words = text.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    size = len(text)
    lines = [x for x in text.split(b"\n") if x.strip()]
    sentences = [x for x in text.split(b".") if x.strip()]
    counts = Counter(words)
    share = lambda chars: (size - len(text.translate(None, chars))) / size
    return (len(words), (size - len(words) + 1) / len(words), share(UPPER), share(DIGITS), share(SIGNS), share(STRESS),
            1 - len(set(lines)) / len(lines), 1 - len(set(sentences)) / max(1, len(sentences)),
            len(counts) / len(words), max(counts.values()) / len(words), len(words) / len(lines), max(map(len, counts)))


def text_statistics():
    """A Spark function from text to a struct of ``STATISTICS``; all are 0 for NULL and blank texts."""
    def run(texts: pa.Array) -> pa.Array:
        rows = [_statistics(t or b"") for t in texts.cast(pa.binary()).to_pylist()]
        columns = np.array(rows, float).reshape(-1, len(STATISTICS)).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=list(STATISTICS))
    return column_function(run, ", ".join(f"{s} double" for s in STATISTICS))


Condition = tuple[str, bool, float]  # statistic, whether it is above the bound, bound


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules: a text's log-odds are the intercept plus the weights of the rules it meets."""

    rules: tuple[tuple[float, tuple[Condition, ...]], ...]
    intercept: float

    def score(self, statistics: str) -> Column:
        """The probability of label 1 as a column over the struct column named ``statistics``."""
        def holds(c: Condition) -> Column:
            value = F.col(f"{statistics}.{c[0]}")
            return value > c[2] if c[1] else value <= c[2]
        odds = F.lit(self.intercept)
        for weight, rule in self.rules:
            odds = odds + F.when(reduce(Column.__and__, map(holds, rule)), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def tree_rules(description: str) -> list[tuple[Condition, ...]]:
    """Every path from a root to a node in the printed form of a tree ensemble, without repeats."""
    path: list[Condition] = []
    found: dict[tuple[Condition, ...], None] = {}
    for line in description.splitlines():
        m = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if m:
            depth = len(m[1])
            path = [c for c in path if c[0] < depth]
            path.append((depth, (STATISTICS[int(m[2])], m[3] == ">", float(m[4]))))
            found[tuple(sorted(c[1] for c in path))] = None
        elif line.strip().startswith("Tree"):
            path = []
    return list(found)


def _rule_matrix(rules: list[tuple[Condition, ...]], rows: pd.DataFrame) -> np.ndarray:
    holds = lambda c: (rows[c[0]] > c[2]) if c[1] else (rows[c[0]] <= c[2])
    return np.column_stack([reduce(np.logical_and, map(holds, rule)) for rule in rules]).astype(np.float32)


def fit_rules(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, trees: int = 24, depth: int = 3,
              lasso: float = 0.001) -> RuleModel:
    """Learn a model from ``labels`` (doc_id, label 0 or 1) of ``docs``.

    At most ``max_rows`` labelled rows are used, the same ones in every run.
    Labels other than 0 and 1 are ignored.  If only one label occurs, no rule
    is learned and every text gets this label's probability; without any
    label it is one half.
    """
    chosen = (labels.where(F.col("label").isin(0, 1)).select("doc_id", F.col("label").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                  .select("label", text_statistics()("text").alias("s")).select("label", "s.*"), "quality")
    sample = rows.toPandas()
    y = sample["label"].to_numpy()
    if not 0 < y.sum() < len(y):
        return RuleModel((), 0.0 if not len(y) else 40.0 if y[0] else -40.0)
    points = rows.select("label", array_to_vector(F.array(*STATISTICS)).alias("features")).coalesce(8)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, minInstancesPerNode=5).fit(points)
    rules = tree_rules(forest.toDebugString)
    if not rules:
        return RuleModel((), float(np.log(y.mean() / (1 - y.mean()))))
    weights, intercept = fit_logistic(_rule_matrix(rules, sample), y, l1=lasso)
    return RuleModel(tuple((float(w), r) for w, r in zip(weights, rules) if w), intercept)


def score_quality(docs: DataFrame, model: RuleModel) -> DataFrame:
    """``docs`` with columns ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5); others stay."""
    scored = docs.withColumn("_statistics", text_statistics()("text"))
    return (scored.withColumn("score", model.score("_statistics")).drop("_statistics")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: a fixed third, by the checksum of its id."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def fit_quality(docs: DataFrame, labels: DataFrame) -> RuleModel:
    """The model learned from the ``quality`` labels outside the held-out third."""
    return fit_rules(docs, labels.where(~is_held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label")))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents predicted to have quality label 1, all columns unchanged."""
    scored = docs.withColumn("_statistics", text_statistics()("text"))
    return scored.where(fit_quality(docs, labels).score("_statistics") >= 0.5).drop("_statistics")
