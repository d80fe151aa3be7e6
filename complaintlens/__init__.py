"""Spark jobs for consumer-complaint records.

Load complaint pages landed from a search API into partitioned Parquet,
validate and profile the stored batches, report frequency tables and
trends, apply a change feed, and classify narratives with TF-IDF features.
"""

__version__ = "0.1.0"
