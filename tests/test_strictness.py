"""Edge cases of parsing and counting on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from complaintlens.functions.json_records import parse_document
from complaintlens.operators.changes import parse_changes
from complaintlens.operators.reports import distinct_count_with_null, filter_range_product
from complaintlens.schema import CHANGE_SCHEMA


def test_only_a_single_json_document_is_accepted(spark):
    # Texts made up for the test; most are deliberately malformed.
    good = ['{"a":1}', ' {"a":[1,0]} \n', "[]", '{"a":1,"b":"]0"}']
    bad = ['{"a":1}{"b":2}', '{"a":1} junk }', '{"a":1},{"b":2}', '{"a":1},0', '{"a":1}]', '{"a":1}],0', '{"a":', "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)], "i int, t string")
    got = {r.i for r in df.where(parse_document(F.col("t")).isNotNull()).collect()}
    assert got == set(range(len(good)))


def test_a_commit_time_out_of_range_is_quarantined(spark):
    value = '{"op":"d","ts_ms":1700000000000000000,"after":null}'
    rows = [{"kafka_partition": 0, "kafka_offset": 1, "key": "1", "value": value, "kafka_ts": dt.datetime(2024, 1, 1)}]
    df = spark.createDataFrame([tuple(rows[0].get(f.name) for f in CHANGE_SCHEMA)], CHANGE_SCHEMA)
    assert [r.reason for r in parse_changes(df).collect()] == ["bad_shape"]


def test_counts_and_filters_at_their_limits(spark):
    empty = spark.createDataFrame([], "company string")
    assert distinct_count_with_null(empty).first().companies == 0
    df = spark.createDataFrame([("Credit card", "2024-03-01T12:00:00-05:00"), ("Credit card", "2024-03-02")], "product string, date_received string")
    assert filter_range_product(df, hi="2024-03-01T00:00:00").count() == 1
