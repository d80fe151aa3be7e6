"""From raw documents to packed training sequences: filter, fold copies, cut repeats, drop benchmark texts, pack.

Each stage takes the documents that the one before kept, written as a table in
between, so a lost executor never repeats an earlier stage. Nothing else that a
stage stored is kept.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from complaintlens.llm.decontamination import without_benchmark
from complaintlens.llm.jaccard_join import one_of_each_group
from complaintlens.llm.packing import default_tokenizer, pack, pieces_of
from complaintlens.llm.passages import cut_texts
from complaintlens.llm.quality_rules import keep_good
from complaintlens.llm.work import stored_alone
from complaintlens.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are neither short, repetitive nor unusual for their language and source."""
    return keep_good(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar documents."""
    return one_of_each_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that earlier ones contain."""
    return cut_texts(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without text of the benchmark."""
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack(pieces_of(docs, default_tokenizer()))


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("repeated passages", repeated_passages),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored_alone(partial(stage, spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
