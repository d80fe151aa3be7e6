"""Erasing narratives: which complaints are concerned, and which files of the store change."""

from __future__ import annotations

import datetime as dt
import glob
import json

from complaintlens.operators import erasure
from complaintlens.schema import CHANGE_SCHEMA, STORED_COLUMNS, STORED_SCHEMA


def test_the_last_valid_change_decides_on_withdrawal(spark):
    # Messages made up for the test.
    def message(offset, key, ts_ms, consent=None, op="u"):
        value = json.dumps({"op": op, "ts_ms": ts_ms, "after": None if op == "d" else {"consumer_consent_provided": consent}})
        return (0, offset, key, value, dt.datetime(2023, 1, 1))

    gone = erasure.WITHDRAWN
    rows = [
        message(0, "withdrawn", 5, gone),
        message(1, "withdrawn", 4, "Consent provided"),
        message(2, "given again", 5, gone),
        message(3, "given again", 6, "Consent provided"),
        message(4, "deleted", 5, op="d"),
        message(5, "restored", 5, op="d"),
        message(6, "restored", 5),
        message(7, "other type", 5, [gone]),
        message(8, "invalid", "5", gone),
        (0, 9, "withdrawn", None, dt.datetime(2024, 1, 1)),
    ]
    assert {r.id for r in erasure.withdrawn_ids(spark.createDataFrame(rows, CHANGE_SCHEMA)).collect()} == {"withdrawn", "deleted"}


def test_only_batches_with_such_narratives_are_written_anew(spark, scratch_dir):
    rows = [
        ("1", "text", True, 10),
        (" 1 ", "text", None, 10),
        ("2", "text", True, 10),
        (None, "text", True, 10),
        ("", "text", True, 10),
        ("1", None, False, 20),
        ("2", "text", True, 20),
        ("1", None, True, 30),
    ]
    names = ["complaint_id", "complaint_what_happened", "has_narrative", "batch_id"]
    stored = spark.createDataFrame([tuple(dict(zip(names, r)).get(c) for c in STORED_COLUMNS) for r in rows], STORED_SCHEMA)
    store = f"{scratch_dir}/store"
    stored.write.partitionBy("batch_id").parquet(store)
    files = {b: set(glob.glob(f"{store}/batch_id={b}/*.parquet")) for b in (10, 20, 30)}
    ids = spark.createDataFrame([("1",), ("1",), ("",), ("9",)], "id string")

    assert erasure.erase_narratives(spark, store, ids) == [10, 30]
    left = spark.read.schema(STORED_SCHEMA).parquet(store).select(*names).collect()
    erased = [(i, None, False, b) if (i or "").strip() == "1" else (i, t, h, b) for i, t, h, b in rows]
    assert sorted(map(tuple, left), key=str) == sorted(erased, key=str)
    after = {b: set(glob.glob(f"{store}/batch_id={b}/*.parquet")) for b in files}
    assert after[20] == files[20] and not after[10] & files[10] and not after[30] & files[30]

    assert erasure.erase_narratives(spark, store, ids) == []
    assert {b: set(glob.glob(f"{store}/batch_id={b}/*.parquet")) for b in files} == after
