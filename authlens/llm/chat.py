"""Chat logs: collapse cumulative snapshots, then render whole conversations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authlens.llm.frames import stored

# Marks around each rendered turn. They are removed from turn texts, so no text can forge a turn.
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _prefix_hashes(turns: DataFrame) -> DataFrame:
    """Per turn, its place and two hashes of the conversation up to and including it.

    A prefix's hash is the exclusive-or of hashes keyed by place, so it rolls
    forward by one turn at a time.
    """
    in_order = Window.partitionBy("conv").orderBy("turn", "role", "text_hash", "check_hash")
    rolling = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (turns.withColumn("place", F.row_number().over(in_order))
            .select("conv", "place",
                    F.bit_xor(F.xxhash64("place", "role", "text_hash")).over(rolling).alias("prefix"),
                    F.bit_xor(F.xxhash64("check_hash", "role", "place")).over(rolling).alias("check"),
                    F.count("*").over(Window.partitionBy("conv")).alias("turns")))


def maximal_conversations(log: DataFrame, conv: str = "conv_id", turn: str = "turn",
                          role: str = "role", text: str = "text") -> DataFrame:
    """Conversations that no longer one starts with: (conv, n_turns, n_snapshots).

    A service that logs the whole conversation after each reply leaves every
    conversation once per reply. Each such snapshot is a prefix of the next and
    goes. Of equal conversations the one with the smallest id stays, and
    ``n_snapshots`` counts how many there were. Repeated rows of a turn count once.
    """
    turns = log.select(F.col(conv).alias("conv"), F.col(turn).alias("turn"), F.col(role).alias("role"),
                       F.xxhash64(F.col(text), F.col(text).isNull()).alias("text_hash"),
                       F.hash(F.reverse(text), F.length(text)).cast("long").alias("check_hash")).distinct()
    prefixes = stored(_prefix_hashes(turns), "turn-prefixes")
    key = ["place", "prefix", "check"]
    whole = (prefixes.where("place = turns").groupBy(*key)
             .agg(F.min("conv").alias("conv"), F.count("*").alias("n_snapshots")))
    continued = prefixes.where("place < turns").select(*key).distinct()
    return whole.join(continued, key, "left_anti").select("conv", F.col("place").alias("n_turns"), "n_snapshots")


def _rendered(role: Column, text: Column) -> Column:
    clean = [F.replace(F.replace(F.coalesce(c, F.lit("")), F.lit(TURN_START)), F.lit(TURN_END)) for c in (role, text)]
    return F.concat(F.lit(TURN_START), clean[0], F.lit("\n"), clean[1], F.lit(TURN_END), F.lit("\n"))


def chat_texts(log: DataFrame, conv: str = "conv_id", turn: str = "turn",
               role: str = "role", text: str = "text") -> DataFrame:
    """Maximal conversations as training texts: (conv_id, n_turns, n_snapshots, text).

    Turns come in order of ``turn`` (nulls first), ties by role and text; null
    roles and texts render as empty. Rows with a null conversation id form one
    conversation. Extra columns are ignored. One task holds the turns of one
    conversation, never those of several that share turns.
    """
    kept = maximal_conversations(log, conv, turn, role, text)
    turns = log.select(F.col(conv).alias("id"), F.col(turn).alias("turn"), F.col(role).alias("role"),
                       F.col(text).alias("text"))
    chosen = turns.join(kept, turns["id"].eqNullSafe(kept["conv"]))
    parts = F.array_sort(F.array_distinct(F.collect_list(F.struct(
        "turn", "role", F.xxhash64("text", F.col("text").isNull()).alias("tie"), "text"))))
    return (chosen.groupBy("id", "n_turns", "n_snapshots").agg(parts.alias("parts"))
            .select(F.col("id").alias(conv), F.col("n_turns").cast("long").alias("n_turns"), "n_snapshots",
                    F.array_join(F.transform("parts", lambda t: _rendered(t["role"], t["text"])), "").alias("text")))
