"""The paging API source with a made-up in-process API standing in for the server."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from complaintlens.operators import ingest
from complaintlens.sources import api
from complaintlens.streaming.polling import answers, current_complaints, run_polling

TOTAL = 2500


def paged_api(options: dict):
    """Made up for the test: serves TOTAL records, fails with 404 or a network error on request."""
    mode = options.get("mode", "ok")

    def get(params: dict):
        for k in ("frm", "size", "date_received_min", "date_received_max", "product"):
            assert k in params
        if mode == "404":
            return 404, "no such page"
        if mode == "network":
            raise ConnectionError("connection reset")
        frm, size = int(params["frm"]), int(params["size"])
        n = max(0, min(size, TOTAL - frm))
        hits = [{"_source": {"complaint_id": str(frm + i), "product": params["product"]}} for i in range(n)]
        return 200, json.dumps({"hits": {"hits": hits}})

    return get


def _fetch(spark, **kw):
    return api.fetch_pages(spark, transport="tests.test_api:paged_api", start="2021-01-01", end="2021-01-30", size=1000, **kw)


def test_pages_until_short_page(spark):
    rows = _fetch(spark).orderBy("frm").collect()
    assert [r["frm"] for r in rows] == [0, 1000, 2000]
    assert all(r["status"] == 200 and r["batch_id"] == 18628 for r in rows)
    assert ingest.ingest_records(_fetch(spark)).count() == TOTAL


def test_one_window_per_partition(spark):
    df = api.fetch_pages(spark, transport="tests.test_api:paged_api", start="2022-09-01", end="2024-03-01", size=1000)
    assert df.rdd.getNumPartitions() == 19
    assert df.select("batch_id").distinct().count() == 19


def test_failures_are_landed_rows(spark):
    r404 = _fetch(spark, mode="404").collect()
    assert [(r["status"], r["body"]) for r in r404] == [(404, "no such page")]
    assert ingest.ingest_errors(_fetch(spark, mode="404")).first()["message"] == "API request failed: no such page"
    net = _fetch(spark, mode="network")
    assert net.first()["network_error"] == "connection reset"
    assert ingest.ingest_errors(net).select("message").first()[0] == "Network request failed: connection reset"
    assert _fetch(spark, mode="network", retries=2).where(F.col("status").isNull()).count() == 3


def test_parallelism_caps_the_tasks_not_the_windows(spark):
    df = api.fetch_pages(
        spark, transport="tests.test_api:paged_api", start="2022-09-01", end="2024-03-01", size=1000, parallelism=4
    )
    assert df.rdd.getNumPartitions() == 4
    assert df.select("batch_id").distinct().count() == 19
    assert df.count() == 19 * 3


def test_reversed_range_fetches_nothing(spark):
    df = api.fetch_pages(spark, transport="tests.test_api:paged_api", start="2024-01-01", end="2023-01-01", size=1000)
    assert df.count() == 0


def test_a_polling_stream_asks_again_with_each_poll(spark, scratch_dir):
    options = {"transport": "tests.test_api:paged_api", "start": "2021-01-01", "end": "2021-01-30", "size": 1000, "first_poll": 0}
    for polls in (1, 1, 2, 5):
        run_polling(spark, scratch_dir, parts=4, polls=polls, **options)
    landed = answers(spark, scratch_dir)
    # The third run made poll 2; the last one made up for polls 3 to 5 with a single one.
    assert landed.count() == landed.select("request_id").distinct().count() == 9
    current = current_complaints(spark, scratch_dir)
    assert current.count() == TOTAL and current.where("seen_at > first_seen_at").count() == TOTAL
