import re

import numpy as np
import pytest

from vaultline.llm.mixing import mix_report, mixed_documents, permuted, shard_counts, source_targets

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make(spark):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(400):
        source = ["a", "b", "hot", None, "Z", "é"][int(rng.choice(6, p=[.1, .05, .6, .1, .1, .05]))]
        text = " \n".join(f"w{i}.{j}" for j in range(int(rng.integers(0, 300))))
        rows.append((i, text if i % 50 else None, "x", source, len(text)))
    rows.append((1000, " ".join(f"long.{j}" for j in range(20_000)), "x", "hot", 0))
    rows.append((1001, "three little words", "x", "tiny", 0))
    return rows, spark.createDataFrame(rows, SCHEMA)


def count(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def test_index_permutation():
    for n in (1, 2, 3, 17, 64, 1000):
        assert sorted(permuted(np.arange(n), n, 5)) == list(range(n))
    assert list(permuted(np.arange(1000), 1000, 5)) != list(permuted(np.arange(1000), 1000, 6))


def test_targets_stop_at_twice_the_source():
    got = source_targets({"a": 100, "b": 1000, None: 900})
    assert got == {"a": 200, "b": 1000, None: 1800}
    assert source_targets({"a": 800, "b": 1200, None: 1000}) == {"a": 1600, "b": pytest.approx(2900 / 3),
                                                                None: pytest.approx(5800 / 3)}
    assert source_targets({}) == {} and source_targets({"a": 0}) == {"a": 0}


def test_shards_hold_every_slot():
    slots = np.array([5000, 0, 100, 20_000])
    counts = np.array(list(shard_counts(slots, 1000, 1)))
    assert (counts.sum(axis=0) == slots).all()
    assert (counts[:-1].sum(axis=1) == 1000).all()
    assert abs(counts[:-1, 0] - 200).max() < 80  # the last shard holds what is left


def test_report(spark):
    rows, df = make(spark)
    got = {r.doc_id: r for r in mix_report(df).collect()}
    assert got == {r.doc_id: r for r in mix_report(df.repartition(7)).collect()}
    sizes, taken = {}, {}
    for doc_id, text, _, source, _ in rows:
        assert got[doc_id].size == count(text)
        assert 0 <= got[doc_id].taken <= 2 * got[doc_id].size
        sizes[source] = sizes.get(source, 0) + count(text)
        taken[source] = taken.get(source, 0) + got[doc_id].taken
    targets = source_targets(sizes)
    for doc_id, _, _, source, _ in rows:
        assert got[doc_id].source_size == sizes[source]
        assert got[doc_id].target == pytest.approx(targets[source])
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)


def test_documents_hold_the_words_taken(spark):
    rows, df = make(spark)
    taken = {r.doc_id: r.taken for r in mix_report(df).collect()}
    texts = {r[0]: r[1] for r in rows}
    got = {}
    for r in mixed_documents(df).collect():
        got[r.doc_id] = got.get(r.doc_id, 0) + count(r.text)
        assert r.n_chars == len(r.text)
        if count(r.text) == count(texts[r.doc_id]):
            assert r.text == texts[r.doc_id]
        words = iter(texts[r.doc_id].split())
        assert all(w in words for w in r.text.split())
    assert got == {i: n for i, n in taken.items() if n}


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert mix_report(df).count() == 0 and mixed_documents(df).count() == 0
