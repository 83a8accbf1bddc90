"""One training dialogue for every speaker of a conversation.

A conversation of several parties teaches as many roles as it has speakers.
For each, the dialogue is written out with that speaker as the assistant and
the others as users with their names; the mask marks what the assistant says,
which is what a model should learn from that copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>"


def rotate_perspectives(turns: DataFrame, part_turns: int = 64, narrator: str = "system") -> DataFrame:
    """Render every conversation once for each of its speakers.

    ``turns``: conv_id, turn, role (the speaker) and text.  Returns conv_id,
    perspective, part, n_turns, text and mask, the spans (start, end in code
    points, end exclusive) of the assistant's words with their end mark.

    A dialogue comes in parts of ``part_turns`` turn numbers, so that no row
    grows with the conversation; parts in order, joined, are the whole
    dialogue, and turns without a number come in part -1.  ``narrator`` turns are instructions, not a speaker.
    Turns with the same number are ordered by role and text.  A null role is
    the speaker "unknown"; a null text is empty.  A repeated row is a repeated turn.
    Conversations where only the narrator speaks give no row.
    """
    said = turns.select(
        "conv_id", F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-1)).alias("part"), "turn",
        F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    speakers = said.where(F.col("role") != narrator).select(F.col("conv_id").alias("_conv"), F.col("role").alias("perspective")).distinct()
    parts = said.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    each = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("_conv")))
    me = F.col("perspective")

    def head(t: Column) -> Column:
        who = F.when(t["role"] == me, F.lit("assistant")).when(t["role"] == narrator, F.lit(narrator)).otherwise(
            F.concat(F.lit("user name="), t["role"]))
        return F.concat(F.lit(BEGIN), who, F.lit("\n"))

    pieces = F.transform("turns", lambda t: F.struct(
        head(t).alias("head"), F.concat(t["text"], F.lit(END)).alias("body"), (t["role"] == me).alias("mine")))

    def place(state: Column, p: Column) -> Column:
        start = state["at"] + F.length(p["head"])
        end = start + F.length(p["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(p["mine"], F.concat(state["mask"], span)).otherwise(state["mask"]).alias("mask"))

    none = F.array().cast("array<struct<start:int,end:int>>")
    written = each.withColumn("_pieces", pieces)
    return written.select(
        "conv_id", "perspective", "part", F.size("_pieces").alias("n_turns"),
        F.array_join(F.transform("_pieces", lambda p: F.concat(p["head"], p["body"], F.lit("\n"))), "").alias("text"),
        F.aggregate("_pieces", F.struct(F.lit(0).alias("at"), none.alias("mask")), place, lambda s: s["mask"]).alias("mask"))
