import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from vaultline.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "record_id long, url string, fetched timestamp, status int, headers map<string,string>, body string, page string"


@pytest.mark.parametrize("url, want", [
    ("HTTP://www.Example.org:80/a/?b=2&a=1&utm_source=x#top", "example.org/a?a=1&b=2"),
    ("https://example.org", "example.org"), ("http://m.example.org/A/?", "m.example.org/A"),
    ("ftp://me@example.org:8080/x", "example.org:8080/x"), ("", ""), (None, None)])
def test_canonical_url(spark, url, want):
    df = spark.createDataFrame([(url,)], "url string")
    assert df.select(canonical_url(F.col("url"))).first()[0] == want


def test_latest_earlier_response_is_found(spark):
    rng = random.Random(6)
    start, rows = datetime(2024, 1, 1), []
    for i in range(600):
        page = "hot" if i % 3 else f"p{i % 11}"
        fetched = start + timedelta(minutes=rng.randrange(4000) // 5 * 5)
        status = rng.choice([200, 304, 304, 404])
        tag = {"ETag": f'"{rng.randrange(2)}"'} if rng.random() < 0.7 else {}
        rows.append((i, f"http://a.org/{page}", fetched, status, tag, f"body {i}" if status == 200 else None, "x"))
    want = {}
    for i, url, fetched, status, headers, _, _ in rows:
        if status == 304:
            full = [r for r in rows if r[3] == 200 and r[1] == url and r[2] < fetched]
            if not full:
                want[i] = ("missing", None, None)
                continue
            source = max(full, key=lambda r: (r[2], r[0]))
            tags = headers.get("ETag"), source[4].get("ETag")
            changed = None not in tags and tags[0] != tags[1]
            want[i] = ("changed", None, None) if changed else ("resolved", source[0], source[5])
    got = resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.record_id: (r.outcome, r.source_id, r.body) for r in got} == want and len(got) == len(want)


def test_headers_and_odd_rows(spark):
    at = datetime(2024, 1, 1)
    rows = [(1, "http://a.org/x", at, 200, {"Content-Length": "9", "Age": "1", "age": "2", "ETag": 'W/"v"'}, "text", None),
            (2, "https://www.a.org/x/", at + timedelta(days=40), 304,
             {"content-length": "0", "AGE": "7", "etag": '"v"', "Date": "now"}, None, None),
            (3, None, at, 304, None, None, None), (4, "http://a.org/x", None, 304, {}, None, None),
            (5, "http://a.org/x", at, 304, None, None, None), (6, None, None, None, None, None, None)]
    got = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[2].headers == {"content-length": "9", "age": "7", "etag": '"v"', "date": "now"} and got[2].body == "text"
    assert {i: r.outcome for i, r in got.items()} == {2: "resolved", 3: "missing", 4: "missing", 5: "missing"}
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0
