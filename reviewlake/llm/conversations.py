"""Render logged conversations as training text, without their earlier snapshots.

A chat log often holds the same conversation several times, saved again after
each turn. Every turn gets a hash of all turns up to it. A conversation whose
last hash occurs inside a longer one is a snapshot of that one and goes; of
equal conversations the one with the smallest id stays.

Turns are ordered by number, then role and text; rows that repeat a turn
exactly count once. A null role is rendered as ``unknown``, a null text as an
empty one. Rows without a conversation id belong to no conversation and go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Adds ``position`` (from 1) and ``prefix``, a 128-bit hash of the conversation up to that turn.

    Each turn is hashed with its position, and the exclusive or of those hashes
    runs along the conversation, so a turn costs the same however long it is."""
    rows = (
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"),
                     F.coalesce("text", F.lit("")).alias("text"))
        .filter("conv_id is not null")
        # All later steps work within a conversation, so texts are moved once, here.
        .repartition("conv_id")
        .distinct()
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = [F.bit_xor(F.xxhash64(F.lit(seed), "position", "role", "text")).over(so_far) for seed in (1, 2)]
    return rows.withColumn("position", F.row_number().over(order)).withColumn("prefix", F.struct(*parts))


def maximal(hashed: DataFrame) -> DataFrame:
    """(conv_id, n_turns, n_equal) of the conversations that no longer one starts with."""
    whole = hashed.groupBy("conv_id").agg(F.max(F.struct("position", "prefix")).alias("whole"))
    one_each = whole.groupBy("whole").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_equal"))
    after = Window.partitionBy("conv_id").orderBy("position")
    inner = (
        hashed.withColumn("goes_on", F.lead("position").over(after).isNotNull())
        .filter("goes_on")
        .select(F.struct("position", "prefix").alias("whole"))
        .distinct()
    )
    return one_each.join(inner, "whole", "left_anti").select(
        "conv_id", F.col("whole.position").cast("long").alias("n_turns"), "n_equal"
    )


def rendered(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, n_equal, text) of every maximal conversation, one marked block per turn."""
    hashed = prefix_hashes(turns)
    block = F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("<|end|>\n"))
    texts = (
        hashed.join(maximal(hashed), "conv_id")
        .groupBy("conv_id", "n_turns", "n_equal")
        .agg(F.sort_array(F.collect_list(F.struct("position", block.alias("block")))).alias("blocks"))
    )
    return texts.select("conv_id", "n_turns", "n_equal", F.array_join("blocks.block", "").alias("text"))
