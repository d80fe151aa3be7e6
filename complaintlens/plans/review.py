"""Review jobs: near-copied narratives, groups of copies and a per-issue review sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlens.operators import sampling, similarity
from complaintlens.operators.reports import text_has_content
from complaintlens.sources.tables import complaints as _complaints
from complaintlens.sources.tables import spread


def complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored complaints, spread over the cores for per-row text work."""
    return spread(_complaints(spark, data_dir))


def near_duplicate_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.near_duplicate_pairs(complaints(spark, data_dir), min_similarity=0.6)


def duplicate_narrative_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.duplicate_groups(complaints(spark, data_dir), threshold=0.8)


def stratified_review_sample(spark: SparkSession, data_dir: str, k: int = 20, seed: int = 42) -> DataFrame:
    rows = complaints(spark, data_dir).where(text_has_content(F.col("complaint_what_happened")))
    return sampling.stratified_sample(rows, "issue", k, seed)
