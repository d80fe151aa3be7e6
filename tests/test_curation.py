"""Cleaning, repair, profile and search jobs against their SQL statements, and edge cases on built rows."""

from __future__ import annotations

import pytest

from complaintlens.operators import curation, search
from complaintlens.plans import curation as plans
from complaintlens.plans import ingest
from complaintlens.schema import STORED_SCHEMA
from tests.conftest import assert_matches_sql, sf_dir

CASES = [
    (plans.curated_complaints, plans.CURATED_SQL),
    (plans.dashboard_extract, plans.DASHBOARD_SQL),
    (plans.repair_store_batches, plans.REPAIRED_STORE_SQL),
    (plans.csv_exchange, plans.STORED_ROWS_SQL),
    (plans.column_profile, plans.COLUMN_PROFILE_SQL),
    (plans.narrative_search, plans.NARRATIVE_SEARCH_SQL),
    (plans.emerging_terms, plans.EMERGING_TERMS_SQL),
    (ingest.reload_diff, ingest.RELOAD_DIFF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_job_matches_sql(spark, job, sql, sf):
    d = sf_dir(sf)
    assert_matches_sql(job(spark, d), sql, d)


def _stored(spark, *rows):
    names = STORED_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple({"batch_id": 19236, **r}.get(c) for c in names) for r in rows], STORED_SCHEMA)


def test_curated_rows_take_the_common_spelling_and_clean_codes(spark):
    rows = _stored(
        spark,
        {"complaint_id": " 1", "company": "ACME  Bank", "state": " tx", "zip_code": "94110-1234", "date_received": "2023-01-02T12:00:00-05:00"},
        {"complaint_id": "1 ", "company": "Acme Bank", "batch_id": 19266, "state": "TEX", "zip_code": "94110\n"},
        {"complaint_id": "2", "company": "Acme Bank"},
        {"complaint_id": "  "},
        {"company": "ACME  Bank"},
        {"company": "ACME  Bank"},
    )
    got = {r.complaint_id: (r.company, r.state, r.zip5, r.batch_id) for r in curation.curated_complaints(rows).collect()}
    assert got == {"1": ("ACME  Bank", None, None, 19266), "2": ("ACME  Bank", None, None, 19236)}


def test_repairing_twice_changes_nothing(spark):
    row = {"complaint_id": "1", "date_received": "2022-10-05T12:00:00"}
    once = curation.repaired_store(_stored(spark, row, {**row, "batch_id": 19266}, {"date_received": "junk"}))
    assert sorted(r.batch_id for r in once.collect()) == [19236, 19266]
    assert sorted(map(str, curation.repaired_store(once).collect())) == sorted(map(str, once.collect()))


def test_empty_store(spark):
    none = _stored(spark).limit(0)
    profile = curation.column_profile(none).collect()
    assert len(profile) == 20 and all(r.rows == r.top_count == 0 and r.top_value is None for r in profile)
    assert search.narrative_search(none, "refund").count() == 0
    assert search.emerging_terms(none).count() == 0


def test_search_without_words_finds_nothing(spark):
    assert search.narrative_search(_stored(spark, {"complaint_what_happened": "a refund"}), "?!").count() == 0
