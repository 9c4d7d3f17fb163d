"""How the sources of a language differ in the words that they use.

Each (language, source) group gives every word kept for its language a share per billion, smoothed so that unseen
words have one too.  Two groups are compared pair by pair: their sorted (term id, count) arrays are merged by
searching the shorter one in the longer, and words in both, in one, or in neither are each priced once.  A large
vocabulary is cut into blocks of term ids, so that no task holds a group's whole array.

NULL text, language or source count as empty text.  Every group that occurs is reported, also without any word.
Repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.session import stored

BILLION = 1_000_000_000
BLOCK_TERMS = 1 << 16
#: Distinct words that a task remembers before it hands its counts on.
HELD_TERMS = 200_000
#: Everything in ASCII but letters parts words; all other characters belong to them.
NO_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
GROUP = ["lang", "source"]


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences (``n``) and documents (``docs``) per ``lang``, ``source`` and ``term``.

    Each group also has a row without a term, whose ``docs`` counts all of its documents.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences, documents = {}, {}

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), seen in documents.items():
                terms, n = list(seen), occurrences[lang, source]
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), pa.array(terms, pa.binary()).cast(pa.string()),
                     pa.array([n[t] for t in terms], pa.int64()), pa.array(list(seen.values()), pa.int64())],
                    ["lang", "source", "term", "n", "docs"])
            occurrences.clear()
            documents.clear()

        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                words = text.as_buffer().to_pybytes().lower().translate(NO_LETTERS).split()
                occurrences.setdefault((lang, source), Counter()).update(words)
                documents.setdefault((lang, source), Counter()).update({None, *words})
            if sum(map(len, documents.values())) > HELD_TERMS:
                yield from counted()
        yield from counted()

    text = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*GROUP, "text")])
    parts = text.mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return parts.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: str, total: str, terms: str) -> Column:
    """A word's smoothed share per billion, in exact arithmetic."""
    return F.expr(f"1 + (cast({count} + 2 as decimal(20, 0)) * {BILLION}) div ({total} + 2 * {terms})")


def _shares(counts: np.ndarray, divisor: int) -> np.ndarray:
    """As ``share``, for many counts; beyond 64 bits in Python's numbers."""
    fits = (int(counts.max(initial=0)) + 2) * BILLION < 1 << 63
    return (1 + (counts.astype(np.int64 if fits else object) + 2) * BILLION // divisor).astype(np.int64)


def _gap(p, q):
    return (p - q) * (p - q) // (p + q)


def merge_prices(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], a_divisor: int,
                 b_divisor: int) -> tuple[int, int]:
    """The number of words in either of two sorted (ids, counts), and the sum of their gaps."""
    if len(a[0]) > len(b[0]):
        a, b, a_divisor, b_divisor = b, a, b_divisor, a_divisor
    at = np.searchsorted(b[0], a[0])
    both = np.zeros(len(a[0]), bool)
    inside = at < len(b[0])
    both[inside] = b[0][at[inside]] == a[0][inside]
    p, q = _shares(a[1], a_divisor), _shares(b[1], b_divisor)
    only_b = np.ones(len(b[0]), bool)
    only_b[at[both]] = False
    unseen = np.zeros(1, np.int64)
    value = (_gap(p[both], q[at[both]]).sum() + _gap(p[~both], _shares(unseen, b_divisor)).sum()
             + _gap(_shares(unseen, a_divisor), q[only_b]).sum())
    return len(a[0]) + int(only_b.sum()), int(value)


def _merge_pair(left: pa.Table, right: pa.Table) -> pa.Table:
    """One pair's block: ``left`` and ``right`` hold a row each, or none where a group has no word of the block."""
    about = (left if left.num_rows else right).slice(0, 1).to_pylist()[0]
    sides = [(np.array(t["ids"][0].as_py(), np.int64), np.array(t["counts"][0].as_py(), np.int64)) if t.num_rows
             else (np.zeros(0, np.int64),) * 2 for t in (left, right)]
    words, value = merge_prices(*sides, about["total"] + 2 * about["terms"], about["other_total"] + 2 * about["terms"])
    row = {k: [about[k]] for k in ("lang", "source", "other")} | {"words": [words], "value": [value]}
    return pa.table(row)


def _pair_values(own: DataFrame, groups: DataFrame) -> DataFrame:
    """``value`` of every unordered pair of a language's sources: ``source`` comes before ``other``."""
    second = groups.select("lang", F.col("source").alias("other"), F.col("total").alias("other_total"))
    pairs = groups.join(second, "lang").where("source < other").select("lang", "source", "other", "total", "other_total", "terms")
    arrays = (own.groupBy(*GROUP, "block").agg(F.array_sort(F.collect_list(F.struct("id", "n"))).alias("w"))
              .select(*GROUP, "block", F.col("w.id").alias("ids"), F.col("w.n").alias("counts")))
    key = ["lang", "source", "other", "block"]
    left = pairs.join(arrays, GROUP)
    right = pairs.join(arrays.withColumnRenamed("source", "other"), ["lang", "other"]).select(*left.columns)
    merged = (left.groupBy(*key).cogroup(right.toDF(*right.columns).groupBy(*key))
              .applyInArrow(_merge_pair, "lang string, source string, other string, words long, value long"))
    seen = merged.groupBy("lang", "source", "other").agg(F.sum("words").alias("words"), F.sum("value").alias("value"))
    p, q = share("0", "total", "terms"), share("0", "other_total", "terms")
    absent = F.when(F.col("terms") > 0, (F.col("terms") - F.coalesce("words", F.lit(0))) * _div(p, q)).otherwise(0)
    return pairs.join(seen, ["lang", "source", "other"], "left").select(
        "lang", "source", "other", (F.coalesce("value", F.lit(0)) + absent).alias("value"))


def _div(p: Column, q: Column) -> Column:
    """``_gap`` as a Spark expression."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_divergence(docs: DataFrame, least_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Compare the sources of each language by words found in at least ``least_docs`` of its documents.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1; largest value first, ties by
    item).  Part ``pair``: how far each other source of the language lies from this one.  Part ``term``: the
    ``top_terms`` words that set this source apart from its language as a whole.
    """
    counts = stored(count_terms(docs), "term-counts")
    kept = stored(counts.where("term is not null").groupBy("lang", "term")
                  .agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
                  .drop("docs"), "kept-terms")
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    blocks = (langs.agg(F.max("terms")).first()[0] or 0) // BLOCK_TERMS + 1
    ids = kept.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int")).withColumn(
        "id", F.row_number().over(Window.partitionBy("lang", "block").orderBy("term")))
    own = stored(counts.drop("docs").join(ids, ["lang", "term"]), "source-terms")
    totals = own.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    groups = stored(counts.where("term is null").select(*GROUP).join(langs, "lang", "left").join(totals, GROUP, "left")
                    .na.fill(0, ["terms", "lang_total", "total"]), "source-groups")

    pair = _pair_values(own, groups)
    both_ways = pair.select("lang", F.explode(F.array(
        F.struct("source", F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("source").alias("item"))
    )).alias("s"), "value").select("lang", "s.*", F.lit("pair").alias("part"), "value")
    p, q = share("n", "total", "terms"), share("lang_n", "lang_total", "terms")
    telling = (own.join(groups, GROUP).where(p > q)
               .select(*GROUP, F.col("term").alias("item"), F.lit("term").alias("part"), _div(p, q).alias("value")))
    rank = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")).alias("rank")
    columns = [*GROUP, "part", "item", "value"]
    return (both_ways.select(*columns, rank)
            .unionByName(telling.select(*columns, rank).where(F.col("rank") <= top_terms)))
