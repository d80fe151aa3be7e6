"""CSV exchange: exact round trips of awkward texts, and damaged records set aside."""

from __future__ import annotations

import os

import pytest

from complaintlens.schema import STORED_COLUMNS, STORED_SCHEMA
from complaintlens.sources import exchange

TEXTS = [None, "", " ", " padded\t", 'say "no"', '"', '""', "\\", 'a\\"b', "a,b", "one\ntwo", "one\r\ntwo", "\r", "\n", "#note", "café ", "null", "'", "x" * 100_000]


@pytest.mark.parametrize("records_per_file", [3, 1000])
def test_texts_survive_the_round_trip(spark, scratch_dir, records_per_file):
    rows = [tuple({"complaint_what_happened": t, "company": t, "zip_code": t, "has_narrative": (None, True, False)[i % 3], "batch_id": i - 5}.get(c) for c in STORED_COLUMNS) for i, t in enumerate(TEXTS)]
    exchange.export_csv(spark.createDataFrame(rows * 2, STORED_SCHEMA).coalesce(2), f"{scratch_dir}/csv", records_per_file)
    exchange.import_csv(spark, f"{scratch_dir}/csv", f"{scratch_dir}/imported")
    assert sorted(map(tuple, exchange.imported(spark, f"{scratch_dir}/imported").collect()), key=str) == sorted(rows * 2, key=str)
    assert exchange.rejects(spark, f"{scratch_dir}/imported").count() == 0


def test_an_empty_store_stays_empty(spark, scratch_dir):
    exchange.export_csv(spark.createDataFrame([], STORED_SCHEMA), f"{scratch_dir}/csv")
    exchange.import_csv(spark, f"{scratch_dir}/csv", f"{scratch_dir}/imported")
    assert exchange.imported(spark, f"{scratch_dir}/imported").count() == 0


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_damaged_records_land_in_the_reject_table(spark, scratch_dir, line_end):
    # Records made up for this test, most of them damaged on purpose.
    def record(has_narrative="true", batch_id="19236", text='"two\nlines"'):
        return ",".join({"has_narrative": has_narrative, "batch_id": batch_id, "complaint_what_happened": text}.get(c, "") for c in STORED_COLUMNS)

    damaged = {
        "one field": "fields",
        record() + ",": "fields",
        record().replace(",true", ""): "fields",
        record(batch_id=""): "batch_id",
        record(batch_id="19236.0"): "batch_id",
        record(batch_id=" 19236"): "batch_id",
        record(batch_id="99999999999"): "batch_id",
        record(has_narrative="TRUE"): "has_narrative",
        record(has_narrative='""'): "has_narrative",
    }
    os.makedirs(f"{scratch_dir}/csv")
    with open(f"{scratch_dir}/csv/part.csv", "w", newline="") as f:
        f.write("".join(r + line_end for r in [",".join(STORED_COLUMNS), record(), *damaged, record(has_narrative="")]))
    exchange.import_csv(spark, f"{scratch_dir}/csv", f"{scratch_dir}/imported")
    good = exchange.imported(spark, f"{scratch_dir}/imported").collect()
    assert sorted((r.complaint_what_happened, str(r.has_narrative), r.batch_id) for r in good) == [("two\nlines", "None", 19236), ("two\nlines", "True", 19236)]
    assert {r.raw: r.reason for r in exchange.rejects(spark, f"{scratch_dir}/imported").collect()} == damaged
