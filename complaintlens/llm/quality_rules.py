"""Rule-based quality filter whose limits adapt to each language and source.

Every document gets word, symbol, line and repetition counts. Mergeable
quantile sketches of the derived rates, one per language and source and one per
language, say what is usual there; a document far outside of either is rejected.
A source that is small or full of junk can't set its limits alone that way. Two
fixed base rules catch
texts that are too short or mostly repetition whatever their source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlens.llm.exchange import join_few
from complaintlens.llm.work import stored, stored_alone
from complaintlens.sources.tables import read_table

BLANKS = " \t\n\x0b\f\r"
WINDOW = 8

#: Rates that are compared with the usual range, and the least distance from that range that can reject a
#: document: where nearly all documents have the same value, small differences mean nothing.
RATES = {"symbols_per_word": 0.25, "chars_per_word": 2.5, "dup_line_share": 0.3, "repeat_share": 0.2}


def _pairs(runs: Column, step: int) -> Column:
    """Hashes of runs twice as long: each run with the one ``step`` words later. The last ``step`` entries have no partner."""
    return F.zip_with(runs, F.slice(runs, step + 1, F.size(runs)), lambda a, b: F.xxhash64(a, b))


def _has_repeats(hashes: Column) -> Column:
    return F.size(F.array_distinct(hashes)) < F.size(hashes)


def _repeated_words(counted: DataFrame) -> DataFrame:
    """Replace ``windows``, the hashes of a text's windows in order, by n_repeat_words.

    Sorting (hash, place) brings equal windows together. The places of those
    with an equal neighbour are sorted again; each covers ``WINDOW`` words,
    less what the next one covers too. Every step is a column of its own, so
    each text is sorted once.
    """
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = F.zip_with("placed", F.slice("placed", 2, F.size("placed")), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    places = F.sort_array(F.array_distinct(F.flatten(F.filter(twice, lambda x: x.isNotNull()))))
    steps = F.zip_with("places", F.slice("places", 2, F.size("places")), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    return (
        counted.withColumn("placed", F.when(_has_repeats(F.col("windows")), placed))
        .drop("windows")
        .withColumn("places", F.when(F.col("placed").isNotNull(), places))
        .drop("placed")
        .withColumn("n_repeat_words", F.when(F.col("places").isNotNull(), F.aggregate(steps, F.lit(0), lambda total, step: total + step)).otherwise(0))
        .drop("places")
    )


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``document`` (a struct of all input columns) and the counts of its text.

    Words are runs of characters other than blanks, tabs and line ends.
    n_words, word_chars (characters in words), n_symbols (``#*$%&|<>``),
    n_lines (lines with a word), n_dup_lines (those that equal an earlier one) and
    n_repeat_words (words in runs of eight that occur twice or more). A null
    or blank text has zeros.
    """
    trimmed = docs.select(F.struct("*").alias("document"), F.trim(F.coalesce(F.col(text), F.lit("")), F.lit(BLANKS)).alias("t"))
    words = trimmed.select("document", "t", F.when(F.col("t") == "", F.array().cast("array<string>")).otherwise(F.split("t", "[ \\t-\\r]+")).alias("w"))
    lines = F.filter(F.split(F.coalesce(F.col(f"document.{text}"), F.lit("")), "\n"), lambda x: F.trim(x, F.lit(BLANKS)) != "")
    n = F.size("w")
    counted = words.select(
        "document",
        n.alias("n_words"),
        F.char_length(F.array_join("w", "")).alias("word_chars"),
        (F.char_length("t") - F.char_length(F.regexp_replace("t", "[#*$%&|<>]+", ""))).alias("n_symbols"),
        lines.alias("lines"),
        F.slice(_pairs(_pairs(F.col("w"), 1), 2), 1, F.greatest(n - 3, F.lit(0))).alias("fours"),
    )
    # Only a text that repeats four words in a row can repeat eight.
    eights = F.slice(_pairs(F.col("fours"), 4), 1, F.greatest(F.size("fours") - 4, F.lit(0)))
    return _repeated_words(counted.withColumn("windows", F.when(_has_repeats(F.col("fours")), eights)).drop("fours")).select(
        "document",
        F.col("n_words").cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.col("n_repeat_words").cast("long").alias("n_repeat_words"),
    )


def base_failed() -> Column:
    """Fewer than 20 words, or over 30 % of them in repeated runs."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def with_rates(counted: DataFrame) -> DataFrame:
    words = F.greatest("n_words", F.lit(1))
    return counted.select(
        "*",
        (F.col("n_symbols") / words).alias("symbols_per_word"),
        (F.col("word_chars") / words).alias("chars_per_word"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("dup_line_share"),
        (F.col("n_repeat_words") / words).alias("repeat_share"),
    )


def usual_ranges(rated: DataFrame, groups: list[str], spread: float = 4.0, sketch_size: int = 400) -> DataFrame:
    """The lowest and highest accepted value of each rate per group, from quantile sketches.

    The accepted range reaches ``spread`` times the distance between the
    quartiles beyond them, and at least the rate's own least distance.
    Sketches are merged from partial ones, so a group may hold any share of
    the rows. Documents that fail the base rules don't shape the limits.
    """
    sketches = rated.where(~base_failed()).groupBy(*groups).agg(*[F.kll_sketch_agg_double(r, F.lit(sketch_size)).alias(r) for r in RATES])

    def at(rate: str, q: float) -> Column:
        return F.kll_sketch_get_quantile_double(rate, F.lit(q))

    limits = []
    for rate, least in RATES.items():
        room = F.greatest(spread * (at(rate, 0.75) - at(rate, 0.25)), F.lit(least))
        limits += [(at(rate, 0.25) - room).alias(f"{rate}_low"), (at(rate, 0.75) + room).alias(f"{rate}_high")]
    return sketches.select(*groups, *limits)


def judge(counted: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Add base_failed and kept to documents with statistics.

    Null languages and sources form groups of their own. A document is kept
    if it passes the base rules and all its rates lie in the range of its
    language and source and in that of its whole language.
    """
    rated = with_rates(counted).withColumns({"group_lang": F.col(f"document.{lang}"), "group_source": F.col(f"document.{source}")})
    of_source = usual_ranges(rated, ["group_lang", "group_source"]).withColumnsRenamed({"group_lang": "l", "group_source": "s"})
    of_lang = usual_ranges(rated, ["group_lang"])
    narrower = [F.greatest(of_source[f"{rate}_low"], of_lang[f"{rate}_low"]).alias(f"{rate}_low") for rate in RATES]
    narrower += [F.least(of_source[f"{rate}_high"], of_lang[f"{rate}_high"]).alias(f"{rate}_high") for rate in RATES]
    ranges = stored(of_source.join(of_lang, F.col("l").eqNullSafe(F.col("group_lang"))).select("l", "s", *narrower), "quality-ranges")
    inside = F.lit(True)
    for rate in RATES:
        inside = inside & F.coalesce(F.col(rate).between(F.col(f"{rate}_low"), F.col(f"{rate}_high")), F.lit(False))
    joined = rated.join(ranges, F.col("group_lang").eqNullSafe(F.col("l")) & F.col("group_source").eqNullSafe(F.col("s")), "left")
    return joined.select(*counted.columns, base_failed().alias("base_failed"), (~base_failed() & inside).alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, unchanged.

    Texts are not stored with their counts. Text, language and source decide
    the verdict, so the rejected ones are listed and their documents left out.
    """
    key = F.struct(F.xxhash64("document.text").alias("h"), F.col("document.lang").alias("lang"), F.col("document.source").alias("source"))

    def rejected() -> DataFrame:
        counted = stored(with_statistics(docs).withColumn("document", key), "quality-counts")
        return judge(counted).where("NOT kept").select("document.h", F.col("document.lang").alias("l"), F.col("document.source").alias("s")).distinct()

    few = stored_alone(rejected, "rejected-texts")
    rows = docs.select(F.struct("*").alias("document"), F.xxhash64("text").alias("text_hash"), "lang", "source")
    same = (F.col("text_hash") == F.col("h")) & F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s"))
    return join_few(rows, few, same, F.xxhash64("text_hash", "lang", "source"), F.xxhash64("h", "l", "s")).where("h IS NULL").select("document.*")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read_table(spark, data_dir, "documents")
    counted = with_statistics(docs).withColumn("document", F.struct("document.doc_id", "document.lang", "document.source"))
    return judge(stored(counted, "quality-counts")).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "document.lang", "document.source"
    )
