"""Full-text search over narratives, and words whose use is rising."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from complaintlens.functions.dates import received_day
from complaintlens.operators.text import TEXT, text_or_empty


def narrative_search(df: DataFrame, query: str, k: int = 100) -> DataFrame:
    """The ``k`` narratives most relevant to ``query`` by BM25, with the complaints that carry them.

    Each distinct text is one document. Texts are told apart by their SHA-256
    digest, so only those with a query word are shuffled. NULL texts and texts
    without words are no documents; a query without words finds nothing.
    """
    spark = df.sparkSession
    found = F.regexp_extract_all(F.lower(F.lit(query)), F.lit(r"([\p{L}\p{Nd}]+)"))
    terms = sorted(set(spark.range(1).select(found).first()[0]))
    words = df.where(F.col(TEXT).isNotNull()).select(F.col(TEXT).alias("narrative"), F.regexp_extract_all(F.lower(TEXT), F.lit(r"([\p{L}\p{Nd}]+)")).alias("w"))
    uses = F.transform(F.array(*map(F.lit, terms)).cast("array<string>"), lambda t: F.size(F.filter("w", lambda word: word == t)))
    counted = words.select("narrative", F.size("w").alias("length"), uses.alias("uses")).where(F.col("length") > 0)
    matching = F.when(F.exists("uses", lambda n: n > 0), F.col("narrative"))
    documents = counted.groupBy(F.sha2("narrative", 256).alias("digest")).agg(
        F.first("length").alias("length"), F.first("uses").alias("uses"), F.first(matching).alias("narrative")
    )
    corpus = documents.agg(
        F.count(F.lit(1)).alias("n"), F.avg("length").alias("mean"), *[F.count_if(F.col("uses")[i] > 0).alias(f"with_{i}") for i in range(len(terms))]
    ).first()
    score = F.lit(0.0)
    for i in range(len(terms)):
        n, uses_here = corpus[f"with_{i}"], F.col("uses")[i]
        weight = F.log(F.lit(1 + (corpus["n"] - n + 0.5) / (n + 0.5)))
        score = score + weight * uses_here / (uses_here + 1.2 * (0.25 + 0.75 * F.col("length") / F.lit(corpus["mean"])))
    scored = documents.where(F.col("narrative").isNotNull()).select("narrative", F.round(score, 6).alias("score")).where(F.col("score") > 0)
    best = (F.col("score").desc(), F.col("narrative"))
    top = scored.orderBy(*best).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*best)))
    carriers = df.select(F.col(TEXT).alias("narrative"), "complaint_id").join(top, "narrative")
    return carriers.groupBy("rank", "score", "narrative").agg(F.sort_array(F.collect_set("complaint_id")).alias("complaint_ids"))


def emerging_terms(df: DataFrame, k: int = 20) -> DataFrame:
    """Per month, the ``k`` words whose share of narratives rose most significantly since the month before.

    The score is that of a test of two proportions. Months that follow a month
    without narratives have nothing to compare with and are left out.
    """
    month = F.trunc(received_day("date_received"), "month")
    rows = df.where("has_narrative").select(month.alias("month"), text_or_empty().alias("text")).where(F.col("month").isNotNull())
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))
    used = rows.select("month", F.explode(words).alias("word")).groupBy("month", "word").agg(F.count(F.lit(1)).alias("c"))
    sizes = rows.groupBy("month").agg(F.count(F.lit(1)).alias("n"))
    # A month's figures are looked up by the month after it.
    pairs = used.select("month", "word", "c", F.lit(0).cast("long").alias("d")).union(
        used.select(F.add_months("month", 1), "word", F.lit(0).cast("long"), "c")
    ).groupBy("month", "word").agg(F.sum("c").alias("c"), F.sum("d").alias("d")).where(F.col("c") > 0)
    before = sizes.select(F.add_months("month", 1).alias("month"), F.col("n").alias("m"))
    joined = pairs.join(sizes.join(before, "month"), "month")
    share, previous, both = F.col("c") / F.col("n"), F.col("d") / F.col("m"), (F.col("c") + F.col("d")) / (F.col("n") + F.col("m"))
    score = (share - previous) / F.sqrt(both * (1 - both) * (1 / F.col("n") + 1 / F.col("m")))
    rising = joined.where(F.col("c") + F.col("d") < F.col("n") + F.col("m")).select(
        "month", "word", share.alias("share"), previous.alias("previous_share"), F.round(score, 6).alias("score")
    )
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.col("score").desc(), "word"))
    ranked = rising.where(F.col("score") > 0).withColumn("rank", rank)
    return ranked.where(F.col("rank") <= k).select("month", "rank", "word", "share", "previous_share", "score")
