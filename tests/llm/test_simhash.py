import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from vaultline.llm.simhash import candidate_keys, drop_near_copies, fingerprint_links, simhash_groups

SCHEMA = "doc_id long, text string, key string, print int"


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows):
    prints = {i: plain_fingerprint(t) for i, t in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[b] < group[a]:
                    group[a], changed = group[b], True
    return {i: (f"{prints[i]:016x}", group[i]) for i in prints}


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3, 4])
def test_near_fingerprints_share_a_key(max_bits):
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    for _ in range(4):
        near = prints.copy()
        for _ in range(max_bits):
            near ^= np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64)
        keys = [{}, {}]
        for side, values in zip(keys, (prints, near)):
            for row, key in zip(*candidate_keys(values, max_bits)):
                side.setdefault(row, set()).add(key)
        assert all(keys[0][i] & keys[1][i] for i in range(300))


def test_keys_are_never_broadcast(spark, capsys):
    prints = spark.range(8).toDF("print")
    links = fingerprint_links(prints, 2)
    links.explain()
    assert "BroadcastExchange" not in capsys.readouterr().out
    assert links.count() == 24


def test_groups_match_pairwise_comparison(spark):
    base = " ".join(f"word{i % 37}x{i}" for i in range(400))
    rows = [(i, base + " Tail" * (i % 3)) for i in range(5, 12)]
    rows += [(20, None), (21, ""), (22, " \t\n"), (30, "One"), (31, "one"), (32, "one two"), (33, "ONE two three"),
             (40, "long " * 30_000), (41, "é ü same"), (42, "é ü same"), (1, base.replace("x9 ", "y9 "))]
    rows += [(100 + i, " ".join(f"w{(i * 7919 + j * j) % 50}" for j in range(4))) for i in range(150)]
    df = spark.createDataFrame([(i, t, "k", 1) for i, t in rows], SCHEMA)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(df).collect()}
    assert got == plain_groups(rows)


def test_one_document_of_each_group_stays(spark):
    df = spark.createDataFrame([(3, "a b c d", "k", 1), (2, "A b c d", None, 2), (9, "other words here now", "z", 3)],
                               SCHEMA)
    assert sorted(drop_near_copies(df).collect()) == [(2, "A b c d", None, 2), (9, "other words here now", "z", 3)]


def test_empty_table(spark):
    assert simhash_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_no_table_that_grows_with_the_texts_is_broadcast(spark, capsys):
    docs = spark.createDataFrame([(1, "one two three four"), (2, "one two three four"), (3, "five")], "doc_id long, text string")
    groups = simhash_groups(docs)
    assert sorted((r.doc_id, r.component_id) for r in groups.collect()) == [(1, 1), (2, 1), (3, 3)]
    capsys.readouterr()
    groups.explain()
    assert "Broadcast" not in capsys.readouterr().out
