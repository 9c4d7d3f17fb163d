"""Resolving "not modified" records of a web archive.

A crawler that is told "304 Not Modified" stores a record without a body.
It stands for the latest full response of the same page before it.  That
response is found by an as-of join on the canonical URL, the validators of
both are compared, and the headers that a 304 may change are merged into the
stored ones.

Bodies stay out of the search.  The time line of a page is cut into hours:
each hour finds the responses within it, and a page's hours, one row each,
pass the latest one on.  A page that is fetched all the time is thus spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers of a 304 that describe the connection or the missing body, not the stored response.
NOT_UPDATED = ("connection", "keep-alive", "proxy-authenticate", "proxy-authentication-info", "proxy-authorization",
               "te", "trailer", "transfer-encoding", "upgrade", "content-encoding", "content-length", "content-range",
               "content-type")
URL_PARTS = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def canonical_url(url: Column) -> Column:
    """Host in lower case without www. and standard port, path without last slash, sorted parameters.

    Scheme, user and fragment are dropped, so are empty and utm_ parameters.
    """
    part = lambda n: F.regexp_extract(url, URL_PARTS, n)
    host = F.regexp_replace(F.lower(part(1)), r"^www\.|:(80|443)?$", "")
    kept = F.filter(F.split(part(3), "&"), lambda p: (p != "") & ~F.startswith(F.lower(p), F.lit("utm_")))
    query = F.array_join(F.array_sort(kept), "&")
    return F.concat(host, F.regexp_replace(part(2), "/+$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _named(headers: Column) -> Column:
    """Headers with names in lower case; of repeated names the last one counts."""
    entries = F.map_entries(headers)
    name = lambda e: F.lower(F.trim(e["key"]))
    last = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda x: name(x) == name(e)))
    return F.coalesce(F.map_from_entries(F.transform(last, lambda e: F.struct(name(e), e["value"]))),
                      F.create_map().cast("map<string,string>"))


def _merged(stored: Column, update: Column) -> Column:
    allowed = F.map_filter(update, lambda k, v: ~k.isin(*NOT_UPDATED))
    return F.map_concat(F.map_filter(stored, lambda k, v: ~F.map_contains_key(allowed, k)), allowed)


def _latest_responses(rows: DataFrame) -> DataFrame:
    """Each revisit with ``source``, the latest full response of its page before it."""
    response = F.when(F.col("status") == 200, F.struct("at", "record_id", "etag", "modified"))
    timed = (rows.where("page is not null and at is not null").withColumn("response", response)
             .withColumn("hour", F.floor(F.col("at") / 3_600_000_000)))
    earlier = Window.partitionBy("page", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    within = timed.withColumn("source", F.max("response").over(earlier)).where("status = 304")
    hours = timed.groupBy("page", "hour").agg(F.max("response").alias("last"))
    before = Window.partitionBy("page").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("page", "hour", F.max("last").over(before).alias("carried"))
    return (within.join(carried, ["page", "hour"])
            .select("record_id", "etag", "modified", F.coalesce("source", "carried").alias("source")))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give every 304 record the response it stands for.

    ``records`` has record_id, url, fetched (timestamp), status, headers (map)
    and body.  Each record with status 304 gives a row with ``outcome``:
    ``resolved``; ``changed`` if a validator (ETag, else Last-Modified) that
    both have differs; ``missing`` if there is no earlier response with status
    200.  Only resolved rows have ``source_id``, merged ``headers`` and the
    ``body``.  A NULL url or time finds nothing; at equal times the larger
    record_id is the later one.
    """
    tag = F.regexp_replace(F.col("names")["etag"], r"^\s*W/", "")
    rows = (records.select("record_id", canonical_url(F.col("url")).alias("page"), F.unix_micros("fetched").alias("at"),
                           "status", _named(F.col("headers")).alias("names"))
            .select("record_id", "page", "at", "status", tag.alias("etag"), F.col("names")["last-modified"].alias("modified")))
    source = F.col("source")
    differs = F.coalesce(F.col("etag") != source["etag"], F.col("modified") != source["modified"], F.lit(False))
    found = _latest_responses(rows).select(
        "record_id", F.when(source.isNull(), "missing").when(differs, "changed").otherwise("resolved").alias("outcome"),
        F.when(~differs, source["record_id"]).alias("source_id"))
    revisits = records.where("status = 304").select("record_id", "url", "fetched", F.col("headers").alias("update"))
    full = records.where("status = 200").select(F.col("record_id").alias("source_id"), F.col("headers").alias("stored"), "body")
    return (revisits.join(found, "record_id", "left").join(full, "source_id", "left")
            .select("record_id", "url", "fetched", F.coalesce("outcome", F.lit("missing")).alias("outcome"), "source_id",
                    F.when(F.col("source_id").isNotNull(), _merged(_named(F.col("stored")), _named(F.col("update"))))
                    .alias("headers"), "body"))
