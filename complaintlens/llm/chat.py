"""Training texts from logged conversations, without the snapshots of unfinished ones.

Chat services often log a conversation again after every turn, so most logged
conversations are the beginning of a longer one. Every beginning of every
conversation gets a rolling hash of its turns; a conversation whose whole hash
is the beginning of a longer one is dropped, and what is left is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from complaintlens.llm.work import stored
from complaintlens.sources.tables import read_table


def turn_hashes() -> list[Column]:
    """Two hashes of a turn's role and text; a hash skips nulls, so whether each is null is hashed with them."""
    said = F.struct(F.col("role").isNull(), "role", F.col("text").isNull(), "text")
    return [F.xxhash64(F.lit(1), said).alias("x"), F.xxhash64(F.lit(2), said).alias("y")]


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """conv_id, length and two hashes (a, b) of every beginning of every conversation, and ``whole`` for its full length.

    Turns are in order of ``turn``, null last, and equal rows are one turn. The
    hash of a beginning is the exclusive or of the hashes of its turns with
    their places, so each follows from the one before; together the two have
    128 bits.
    """
    narrow = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", *turn_hashes())
    conversation = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "x", "y")
    so_far = conversation.rowsBetween(Window.unboundedPreceding, 0)
    placed = narrow.repartition("conv_id").distinct().withColumn("length", F.row_number().over(conversation))
    return placed.select(
        "conv_id",
        "length",
        F.bit_xor(F.xxhash64("length", "x", "y")).over(so_far).alias("a"),
        F.bit_xor(F.xxhash64("y", "length", "x")).over(so_far).alias("b"),
        F.lead("length").over(conversation).isNull().alias("whole"),
    )


def longest_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, n_turns and copies of the conversations that are not the beginning of a longer one.

    Equal conversations are kept once, under their lowest id; ``copies`` counts them.
    """
    hashes = stored(prefix_hashes(turns), "turn-prefixes")
    key = ["length", "a", "b"]
    whole = hashes.where("whole").groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"))
    longer = hashes.where("NOT whole").select(*key).distinct()
    return whole.join(longer, key, "left_anti").select("conv_id", F.col("length").alias("n_turns"), "copies")


def render(role: Column, text: Column) -> Column:
    """One turn in the ChatML layout; markers inside a text are broken up, so that it can't start a turn of its own."""
    plain = F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit("<|im_start|>"), F.coalesce(role, F.lit("unknown")), F.lit("\n"), plain, F.lit("<|im_end|>\n"))


def chat_texts(turns: DataFrame) -> DataFrame:
    """conv_id, n_turns, copies and the rendered text of every longest conversation.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    Turns without a conv_id belong to no conversation. Only the turns of
    conversations that stay are gathered.
    """
    kept = stored(longest_conversations(turns.select("conv_id", "turn", "role", "text")), "longest-conversations")
    said = F.struct(F.col("turn").isNull(), "turn", *turn_hashes(), render(F.col("role"), F.col("text")).alias("said"))
    own = turns.select("conv_id", said.alias("said")).join(kept, "conv_id")
    texts = own.groupBy("conv_id", "n_turns", "copies").agg(F.sort_array(F.collect_set("said")).alias("said"))
    return texts.select("conv_id", "n_turns", "copies", F.array_join("said.said", "").alias("text"))


def render_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training texts of all logged conversations, snapshots of longer ones left out."""
    return chat_texts(read_table(spark, data_dir, "conversations"))
