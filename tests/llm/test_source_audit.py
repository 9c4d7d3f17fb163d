import random

import duckdb
import numpy as np

from vaultline.llm import source_audit
from vaultline.llm.queries import source_divergence_report
from vaultline.llm.source_audit import merge_prices, source_divergence
from vaultline.llm.sql import load

COLUMNS = ["lang", "source", "part", "item", "value", "rank"]


def by_sql(table):
    con = duckdb.connect()
    con.register("documents", table)
    return sorted(con.execute(load("source_divergence")).fetchall())


def test_report_equals_sql(spark, monkeypatch):
    rng = random.Random(4)
    words = [*"the of And zeta ÉCOLE école naïve 中文 x1y don't".split(), *[a + b for a in "bcdfg" for b in "aeiou"]]
    rows = [(i, " ".join(rng.choices(words[s:], k=rng.randrange(30))), rng.choice(["en", "de", None]), f"s{s}", 5)
            for i in range(400) for s in [rng.randrange(4)]]
    rows += [(400, None, "en", None, 5), (401, "", "fr", "s1", 5), (402, "rare " * 3000, "fr", "s2", 5), (403, "1 2 3", "en", "S9", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n long")
    want = by_sql(docs.toArrow())
    assert sorted(map(tuple, source_divergence(docs).select(COLUMNS).collect())) == want
    # Many small blocks of terms, and counts handed on early, give the same.
    monkeypatch.setattr(source_audit, "BLOCK_TERMS", 5)
    assert sorted(map(tuple, source_divergence(docs.repartition(7)).select(COLUMNS).collect())) == want
    assert source_divergence(docs.limit(0)).collect() == []


def test_report_of_all_documents(spark, sf0001):
    want = by_sql(duckdb.read_parquet(f"{sf0001}/documents.parquet").to_arrow_table())
    assert sorted(map(tuple, source_divergence_report(spark, sf0001).collect())) == want


def test_counts_beyond_64_bits():
    a, b = (np.array([1, 3]), np.array([10**12, 5])), (np.array([3, 4, 9]), np.array([7, 10**11, 1]))
    size_a, size_b = 2 * 10**12, 10**11 + 90
    share = lambda side, size, i: 1 + 10**9 * (dict(zip(*map(np.ndarray.tolist, side))).get(i, 0) + 2) // size
    gaps = [(p - q) ** 2 // (p + q) for i in (1, 3, 4, 9) for p, q in [(share(a, size_a, i), share(b, size_b, i))]]
    assert merge_prices(a, b, size_a, size_b) == merge_prices(b, a, size_b, size_a) == (4, sum(gaps))
