"""Resolving "not modified" revisits in web archives.

A crawler that meets an unchanged page stores a revisit record without a body. This
operator gives each revisit the latest earlier full response of the same canonical URL,
checks that the two agree, and returns the revisit as a full response: the stored
headers, updated by those that a "not modified" answer may change, and the stored body.

The as-of join is a running window over the captures of a URL, without their bodies. As
one URL may hold a large part of all captures, the window runs within a day of a URL;
the last response of each earlier day comes from a table with one row per URL and day.

``status`` is ``resolved``, ``no_response`` (nothing stored earlier) or
``validator_mismatch`` (entity tags, or without them modification dates, differ). Only
resolved revisits carry headers and a body. At equal times a response counts as earlier
than a revisit, and of responses the one with the largest record id. Records without a
URL or a time stay unresolved; repeated rows are returned as often as they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that describe the stored body; a "not modified" answer never replaces them.
BODY_HEADERS = ("content-encoding", "content-length", "content-md5", "content-range", "content-type", "digest",
                "trailer", "transfer-encoding")
#: Headers about one connection; they belong to neither result.
CONNECTION_HEADERS = ("connection", "keep-alive", "proxy-authenticate", "proxy-connection", "te", "upgrade")
TRACKING = r"(utm_[a-z]+|ref|fbclid|gclid|sessionid)"


def canonical_url(url: Column) -> Column:
    """Host in lower case, without default port, fragment, tracking parameters and "www."; parameters sorted.

    Addresses without ``://``, such as ``dns:`` records, stay as they are.
    """
    bare = F.regexp_replace(F.trim(url), "#.*$", "")
    site = F.lower(F.regexp_extract(bare, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*", 0))
    site = F.regexp_replace(F.regexp_replace(site, r"^(http://.*):80$", "$1"), r"^(https://.*):443$", "$1")
    path = F.regexp_extract(bare, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*([^?]*)", 1)
    query = F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~p.rlike(f"(?i)^{TRACKING}="))
    page = F.concat(F.regexp_replace(site, r"^https?://(www\.)?", ""), F.when(path == "", "/").otherwise(path),
                    F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(query), "&"))).otherwise(""))
    return F.when(site == "", F.trim(url)).otherwise(page)


def _header(headers: Column, name: str) -> Column:
    return F.get(F.map_values(F.map_filter(headers, lambda key, _: F.lower(key) == name)), F.lit(0))


def merged_headers(stored: Column, revisit: Column) -> Column:
    """The stored headers, with those replaced or added that the revisit may change; names in lower case."""
    def entries(headers: Column, without: tuple[str, ...]) -> Column:
        lowered = F.transform(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))),
                              lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
        return F.filter(lowered, lambda e: ~e["key"].isin(*without))

    new = entries(revisit, (*BODY_HEADERS, *CONNECTION_HEADERS))
    names = F.transform(new, lambda e: e["key"])
    both = F.concat(F.filter(entries(stored, CONNECTION_HEADERS), lambda e: ~F.array_contains(names, e["key"])), new)
    # Of headers that differ in case only, the first one stays.
    distinct = F.aggregate(both, F.array().cast("array<struct<key:string,value:string>>"), lambda seen, e: F.when(
        F.exists(seen, lambda s: s["key"] == e["key"]), seen).otherwise(F.concat(seen, F.array(e))))
    return F.map_from_entries(distinct)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """(record_id, url, captured_at, status, response_id, headers, body) for each revisit.

    ``records`` holds record_id, record_type ("response" or "revisit"), url, captured_at
    (timestamp), headers (map) and body; other columns are ignored. Ids may be missing or repeated:
    records are told apart by all their columns but the body.
    """
    records = records.withColumn("name", F.concat_ws(":", "record_id", F.xxhash64("record_id", "record_type", "url", "captured_at", F.to_json("headers"))))
    captures = records.filter(F.col("record_type").isin("response", "revisit")).select(
        canonical_url(F.col("url")).alias("page"), F.to_date("captured_at").alias("day"), "captured_at", "record_id", "record_type", "name",
        F.regexp_replace(_header(F.col("headers"), "etag"), "^W/", "").alias("etag"), _header(F.col("headers"), "last-modified").alias("modified")).filter("page IS NOT NULL AND day IS NOT NULL")
    response = F.when(F.col("record_type") == "response", F.struct("captured_at", "record_id", "etag", "modified", "name"))
    in_time = Window.partitionBy("page", "day").orderBy("captured_at", "record_type", "record_id")
    days = captures.groupBy("page", "day").agg(F.max(response).alias("last"))
    earlier = days.withColumn("before", F.last("last", ignorenulls=True).over(
        Window.partitionBy("page").orderBy("day").rowsBetween(Window.unboundedPreceding, -1))).select("page", "day", "before")
    revisits = (captures.withColumn("same_day", F.last(response, ignorenulls=True).over(in_time))
                .filter("record_type = 'revisit'").join(earlier, ["page", "day"], "left")
                .withColumn("found", F.coalesce("same_day", "before")))
    agree = F.when(F.col("etag").isNotNull() & F.col("found.etag").isNotNull(), F.col("etag") == F.col("found.etag")).when(
        F.col("modified").isNotNull() & F.col("found.modified").isNotNull(), F.col("modified") == F.col("found.modified")).otherwise(True)
    judged = revisits.select("name", F.when(F.col("found").isNull(), "no_response").when(agree, "resolved")
                             .otherwise("validator_mismatch").alias("status"), F.col("found.record_id").alias("response_id"),
                             F.col("found.name").alias("response_name")).distinct()
    stored = (records.filter("record_type = 'response'").select(F.col("name").alias("response_name"), F.col("headers").alias("stored"), "body")
              .dropDuplicates(["response_name"]))
    resolved = F.col("status") == "resolved"
    return (records.filter("record_type = 'revisit'").select("name", "record_id", "url", "captured_at", "headers")
            .join(judged, "name", "left")
            .join(stored, "response_name", "left")
            .select("record_id", "url", "captured_at", F.coalesce("status", F.lit("no_response")).alias("status"), "response_id",
                    F.when(resolved, merged_headers(F.col("stored"), F.col("headers"))).alias("headers"), F.when(resolved, F.col("body")).alias("body")))
