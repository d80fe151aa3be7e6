"""Revisit resolution on a small crawl made up for the test."""

from __future__ import annotations

import datetime as dt

from complaintlens.llm.revisits import canonical_url, resolve

SCHEMA = "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, body string, outcome string"


def at(minutes):
    return dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minutes)


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [
        (1, "http://A.example/x?b=2&a=1", at(0), 200, {"ETag": '"v1"', "Content-Length": "3", "Date": "d1"}, "one"),
        (2, "https://a.example:443/x?a=1&b=2#top", at(5), 304, {"etag": 'W/"v1"', "date": "d2", "Content-Length": "0"}, None),
        (3, "http://a.example/x?a=1&b=2", at(300), 200, {"ETag": '"v2"', "Last-Modified": "m"}, "two"),
        (4, "http://a.example/x?a=1&b=2", at(300), 304, {"ETag": '"v1"'}, None),
        (5, "http://a.example/x?a=1&b=2", at(900), 304, {"ETag": '"v1"'}, None),
        (6, "http://a.example/x?a=1&b=2", at(901), 304, {"Last-Modified": "m"}, None),
        (7, "http://a.example/x?a=1&b=2", at(902), 304, {}, None),
        (8, "http://b.example", at(3), 304, {"ETag": "x"}, None),
        (9, None, at(3), 304, None, None),
        (10, "http://b.example", None, 304, None, None),
        (11, "http://b.example", at(1), 404, None, "gone"),
        (12, None, None, None, None, None),
        (2, "https://a.example:443/x?a=1&b=2#top", at(5), 304, {"etag": 'W/"v1"', "date": "d2", "Content-Length": "0"}, None),
    ]
    records = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    got = sorted(resolve(records).collect(), key=lambda r: r.record_id)
    assert [(r.record_id, r.outcome, r.refers_to, r.body) for r in got] == [
        (1, "full", None, "one"),
        (2, "resolved", 1, "one"),
        (2, "resolved", 1, "one"),
        (3, "full", None, "two"),
        (4, "resolved", 1, "one"),
        (5, "changed", 3, None),
        (6, "resolved", 3, "two"),
        (7, "changed", 3, None),
        (8, "missing", None, None),
        (9, "missing", None, None),
        (10, "missing", None, None),
        (11, "other", None, "gone"),
        (12, "other", None, None),
    ]
    assert got[1].headers == {"Content-Length": "3", "etag": 'W/"v1"', "date": "d2"}
    assert resolve(records.limit(0)).count() == 0


def test_canonical_urls(spark):
    urls = ["HTTP://WWW.X.org:80", "x.org/A?b&a#f", " https://x.org/?", None]
    df = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "i int, url string")
    assert [r.u for r in df.select("i", canonical_url(df.url).alias("u")).orderBy("i").collect()] == ["www.x.org/", "x.org/A?a&b", "x.org/", None]


def test_a_response_without_id_is_not_referred_to(spark):
    rows = [(1, "http://a.example", at(0), 200, {"ETag": "v"}, "one", None), (None, "http://a.example", at(5), 200, {"ETag": "v"}, "two", None), (3, "http://a.example", at(9), 304, {"ETag": "v"}, None, None)]
    rows += [(None, "http://b.example", at(5), 200, {"ETag": "v"}, "two", None), (4, "http://b.example", at(9), 304, {"ETag": "v"}, None, None)]
    got = {r.record_id: (r.outcome, r.refers_to, r.body) for r in resolve(spark.createDataFrame(rows, SCHEMA)).collect() if r.record_id}
    assert got == {1: ("full", None, "one"), 3: ("resolved", 1, "one"), 4: ("missing", None, None)}
