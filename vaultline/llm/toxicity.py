"""Toxicity categories predicted by a chain of linear classifiers.

The categories are predicted one after another.  Each has a logistic model
over the telling words of a text and over the probabilities of the categories
before it.  In training these earlier probabilities come from models that
have not seen the text (out of fold), so that later models learn to trust
them no more than they deserve.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.columns import column_function
from vaultline.llm.linear import fit_logistic, sigmoid
from vaultline.session import stored

FOLDS = 3
STEM_LENGTHS = (4, 5, 6)
# ASCII letters become lower case, other ASCII characters blanks.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms(text: bytes) -> set[bytes]:
    """The distinct words of a text, and their first letters as stems marked by a star."""
    words = set(text.translate(LETTERS).split())
    return words.union(*({w[:n] + b"*" for w in words if len(w) > n} for n in STEM_LENGTHS))


def _text_terms():
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(terms(t or b"")) for t in texts.cast(pa.binary()).to_pylist()], pa.list_(pa.binary()))
    return column_function(run, "array<binary>")


@dataclass(frozen=True)
class ChainModel:
    """One linear model per category, over the terms and the probabilities of earlier categories."""

    categories: tuple[str, ...]
    terms: dict[bytes, int]
    weights: np.ndarray  # terms x categories
    links: np.ndarray  # earlier category x category
    intercepts: np.ndarray

    def predict(self, text: bytes) -> np.ndarray:
        found = [self.terms[t] for t in self.terms.keys() & terms(text)]
        odds = self.weights[found].sum(axis=0) + self.intercepts
        out = np.zeros(len(self.categories))
        for k in range(len(out)):
            out[k] = sigmoid(odds[k] + out[:k] @ self.links[:k, k])
        return out

    def probabilities(self):
        """A Spark function from text to a struct with each category's probability; NULL counts as empty."""
        def run(texts: pa.Array) -> pa.Array:
            rows = np.array([self.predict(t or b"") for t in texts.cast(pa.binary()).to_pylist()])
            columns = rows.reshape(-1, len(self.categories)).T
            return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=list(self.categories))
        return column_function(run, ", ".join(f"`{c}` double" for c in self.categories))


def telling_terms(rows: DataFrame, category: str, count: int, least_texts: int = 3) -> list[bytes]:
    """The terms whose share of texts differs most between the two labels, in standard errors."""
    total = F.sum(F.lit(1.0)).alias("n"), F.sum(category).alias("n1")
    n, n1 = rows.agg(*total).first()
    if not n or not 0 < n1 < n:
        return []
    per_term = (rows.select(F.explode("terms").alias("term"), category).groupBy("term").agg(*total)
                .where(F.col("n") >= least_texts))
    expected = F.col("n") * (n1 / n)
    surprise = F.abs(F.col("n1") - expected) / F.sqrt(expected * (1 - n1 / n) + 0.5)
    return [bytes(r.term) for r in per_term.orderBy(surprise.desc(), "term").limit(count).select("term").collect()]


def fit_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str], max_rows: int = 8_000,
              max_terms: int = 300) -> ChainModel:
    """Learn a chain from ``labels``: doc_id and a 0 or 1 column per category.

    At most ``max_rows`` labelled texts are used, the same ones in every run;
    rows with a NULL label are left out.  ``max_terms`` is the number of
    telling terms taken for each category.  Without usable labels every
    probability is one half.
    """
    wanted = labels.select("doc_id", *[F.col(c).cast("double").alias(c) for c in categories]).dropna()
    chosen = wanted.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                  .select(*categories, F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).alias("fold"),
                          _text_terms()("text").alias("terms")), "toxicity")
    picked = dict.fromkeys(t for c in categories for t in telling_terms(rows, c, max_terms))
    index = {t: i for i, t in enumerate(picked)}
    known = F.array(*map(F.lit, [bytearray(t) for t in index])) if index else F.array().cast("array<binary>")
    sample = rows.select(*categories, "fold", F.array_intersect("terms", known).alias("terms")).toPandas()
    x = np.zeros((len(sample), len(index)), np.float32)
    for i, found in enumerate(sample["terms"]):
        x[i, [index[bytes(t)] for t in found]] = 1
    fold = sample["fold"].to_numpy()
    weights, links = np.zeros((len(index), len(categories))), np.zeros((len(categories), len(categories)))
    intercepts = np.zeros(len(categories))
    earlier = np.zeros((len(sample), 0), np.float32)
    for k, category in enumerate(categories):
        y, full = sample[category].to_numpy(), np.hstack([x, earlier])
        w, intercepts[k] = fit_logistic(full, y, l2=1e-4)
        weights[:, k], links[:k, k] = w[:len(index)], w[len(index):]
        unseen = np.zeros((len(sample), 1), np.float32)
        for f in range(FOLDS) if k + 1 < len(categories) else ():
            w, b = fit_logistic(full[fold != f], y[fold != f], l2=1e-4)
            unseen[fold == f, 0] = sigmoid(full[fold == f] @ w + b)
        earlier = np.hstack([earlier, unseen])
    return ChainModel(tuple(categories), index, weights, links, intercepts)


def score_toxicity(docs: DataFrame, model: ChainModel) -> DataFrame:
    """Per document ``score``, the first category's probability, ``predicted`` (1 from 0.5), and all categories.

    Every row of ``docs`` gives a row; NULL and empty texts are scored as
    texts without words.
    """
    return (docs.select("doc_id", model.probabilities()("text").alias("p"))
            .select("doc_id", F.col(f"p.`{model.categories[0]}`").alias("score"), "p")
            .select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "p.*"))
