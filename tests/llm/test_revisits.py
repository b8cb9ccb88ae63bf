"""Revisit records against the latest earlier response, looked up one by one."""

from __future__ import annotations

import datetime as dt
import random

from wardrobe.llm import revisits

SCHEMA = "record_id long, record_type string, url string, captured_at timestamp, headers map<string,string>, body string"
NOON = dt.datetime(2024, 3, 1, 12)


def resolved(spark, records):
    return {r.record_id: r for r in revisits.resolve_revisits(spark.createDataFrame(records, SCHEMA).selectExpr("*", "1 AS page", "2 AS day")).collect()}


def test_headers_and_status(spark):
    found = resolved(spark, [
        (1, "response", "http://Example.org:80/a?b=2&a=1#top", NOON, {"ETag": '"x"', "Content-Type": "text/html", "Cache-Control": "no-cache"}, "body"),
        (2, "revisit", "https://www.example.org/a?a=1&b=2&utm_source=mail", NOON + dt.timedelta(days=3),
         {"etag": 'W/"x"', "Content-Length": "0", "cache-control": "max-age=60", "Connection": "close"}, None),
        (3, "revisit", "http://example.org/a?a=1&b=2", NOON, {"ETag": '"y"'}, None),
        (4, "revisit", "http://example.org/a?a=1&b=2", NOON - dt.timedelta(seconds=1), None, None),
        (5, "revisit", None, NOON, None, None), (6, "revisit", "http://example.org/a?a=1&b=2", None, None, None),
        (7, "request", "http://example.org/a", NOON, None, None)])
    assert {i: (r.status, r.response_id, r.body) for i, r in found.items()} == {
        2: ("resolved", 1, "body"), 3: ("validator_mismatch", 1, None), 4: ("no_response", None, None),
        5: ("no_response", None, None), 6: ("no_response", None, None)}
    assert found[2].headers == {"content-type": "text/html", "etag": 'W/"x"', "cache-control": "max-age=60"}


def test_latest_earlier_response(spark):
    draw = random.Random(2)
    records = [(i, draw.choice(["response", "revisit"]), f"http://example.org/{draw.choice('aaab')}", NOON + dt.timedelta(hours=draw.randrange(90)), {}, f"body {i}")
               for i in range(300)]
    wanted = {}
    for i, kind, url, at, _, _ in records:
        if kind == "revisit":
            earlier = [(r[3], r[0]) for r in records if r[1] == "response" and r[2] == url and r[3] <= at]
            wanted[i] = max(earlier)[1] if earlier else None
    assert {i: r.response_id for i, r in resolved(spark, records).items()} == wanted


def test_addresses_without_a_host_and_shared_ids(spark):
    later = NOON + dt.timedelta(hours=1)
    records = [(1, "response", "dns:one.example", NOON, {}, "192.0.2.1"), (1, "response", "urn:x:two", NOON, {}, "two"),
               (9, "revisit", "dns:one.example", later, {}, None), (9, "revisit", "urn:x:two", later, {}, None), (9, "revisit", "urn:x:two", later, {}, None),
               (None, "revisit", "urn:x:two", later, {}, None), (None, "revisit", "dns:two.example", later, {}, None)]
    found = revisits.resolve_revisits(spark.createDataFrame(records, SCHEMA)).collect()
    assert sorted(((r.record_id or 0), r.url, r.body) for r in found) == [
        (0, "dns:two.example", None), (0, "urn:x:two", "two"), (9, "dns:one.example", "192.0.2.1"), (9, "urn:x:two", "two"), (9, "urn:x:two", "two")]


def test_empty_table(spark):
    assert resolved(spark, []) == {}
