"""Chat logs to training texts, without the snapshots that later ones repeat.

Chat systems often log the whole conversation after every reply, so most logged
conversations are the beginning of a longer one. Each prefix of a conversation gets
a rolling hash. A conversation whose full hash is a proper prefix of another is
dropped by an anti-join, equal ones count once, and only the rest is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.frames import source

#: Turns are summed and put in order in rows that each hold a stretch of so many turn numbers.
TURNS_PER_ROW = 1_000
#: A text of more characters continues in a further part, as one value cannot hold any length.
CHARS_PER_PART = 1 << 26


def _hash(seed: int) -> Column:
    """Hash of a turn; null and absent values differ from empty ones."""
    parts = [F.lit(seed), F.col("turn"), F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    return F.xxhash64(*parts).cast("decimal(38,0)")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The ids (conv_id) of conversations that no longer one repeats from its start.

    Of equal conversations the smallest id stays. Snapshots of one conversation
    number its turns alike. Rows that repeat exactly count once, turns without a
    number come last, and rows without a conversation id belong to none.

    Prefix hashes are running sums of turn hashes, taken within stretches of turns
    and then over the stretches, so one endless conversation is spread over tasks.
    """
    stretch = F.coalesce(F.floor(F.col("turn") / TURNS_PER_ROW), F.lit(2**62)).cast("long")
    rows = turns.where("conv_id is not null").select("conv_id", "turn", stretch.alias("stretch"), _hash(1).alias("a"), _hash(2).alias("b")).distinct()
    sums = rows.groupBy("conv_id", "stretch").agg(F.sum("a").alias("sum_a"), F.sum("b").alias("sum_b"), F.count("*").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("conv_id", "stretch", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("sum_a", "sum_b", "n")))
    # Turns with the same number stand or fall together: the running sums include all of them.
    so_far = Window.partitionBy("conv_id", "stretch").orderBy(F.col("turn").asc_nulls_last())
    prefixes = rows.join(before, ["conv_id", "stretch"]).select(
        (F.sum("a").over(so_far) + F.col("sum_a_before")).cast("decimal(38,0)").alias("a"),
        (F.sum("b").over(so_far) + F.col("sum_b_before")).cast("decimal(38,0)").alias("b"),
        (F.count("*").over(so_far) + F.col("n_before")).alias("n"),
        "conv_id",
    )
    whole = sums.groupBy("conv_id").agg(F.sum("sum_a").cast("decimal(38,0)").alias("a"), F.sum("sum_b").cast("decimal(38,0)").alias("b"), F.sum("n").alias("n"))
    longer = prefixes.join(whole.select(F.col("conv_id").alias("of"), F.col("n").alias("length")), F.col("conv_id") == F.col("of"))
    proper = longer.where("n < length").select("a", "b", "n").distinct()
    return whole.groupBy("a", "b", "n").agg(F.min("conv_id").alias("conv_id")).join(proper, ["a", "b", "n"], "left_anti").select("conv_id")


def render(turns: DataFrame, part_chars: int = CHARS_PER_PART) -> DataFrame:
    """(conv_id, part, n_turns, text): each conversation's turns between role markers.

    Turns without a number come last. A null role is written as ``unknown`` and a
    null text as nothing. Each conversation is one text that ends with ``<|end|>``.
    Only one of more than ``part_chars`` characters continues in further parts,
    which make up its text in the order of ``part``; the last of them has the end.
    """
    stretch = F.coalesce(F.floor(F.col("turn") / TURNS_PER_ROW), F.lit(2**62)).cast("long")
    turn = F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id", stretch.alias("stretch")).agg(F.sort_array(F.collect_set(turn)).alias("turns"))
    marked = F.transform("turns", lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("\n")))
    pieces = grouped.select("conv_id", "stretch", F.size("turns").alias("n"), F.array_join(marked, "").alias("text"))

    in_order = Window.partitionBy("conv_id").orderBy("stretch")
    before = F.coalesce(F.sum(F.length("text")).over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = pieces.select("*", F.floor(before / part_chars).alias("part"), F.lead("stretch").over(in_order).isNull().alias("last"))
    parts = placed.groupBy("conv_id", "part").agg(
        F.sum("n").cast("int").alias("n_turns"),
        F.sort_array(F.collect_list(F.struct("stretch", "text"))).alias("pieces"),
        F.max("last").alias("last"),
    )
    end = F.when(F.col("last"), "<|end|>").otherwise("")
    return parts.select("conv_id", "part", "n_turns", F.concat(F.array_join(F.col("pieces.text"), ""), end).alias("text"))


def training_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation that is not the beginning or a copy of another, as one text."""
    turns = source(spark, folder, "conversations")
    return render(turns.join(maximal_conversations(turns), "conv_id", "left_semi"))
