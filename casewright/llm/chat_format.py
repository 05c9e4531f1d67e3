"""Multi-party dialogues rendered once from each participant's point of view.

A dialogue of three speakers holds three examples: each speaker in turn is
the assistant, the others are named users, and only what the assistant says
is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewright.sources.tables import read_table

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM, UNKNOWN = "system", "unknown"


def _spans(messages: Column) -> Column:
    """The [start, end) code points of each trained content in the joined messages."""
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(so_far: Column, m: Column) -> Column:
        start = so_far["at"] + F.length(m["header"])
        end = start + F.length(m["content"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + len(END) + 1).alias("at"),
                        F.when(m["train"], F.concat(so_far["spans"], span)).otherwise(so_far["spans"]).alias("spans"))

    return F.aggregate(messages, state, step, lambda s: s["spans"])


def rotate_perspectives(turns: DataFrame, part_turns: int = 64) -> DataFrame:
    """One row per participant and part of a dialogue.

    Reads `conv_id`, `turn`, `role` (the speaker) and `text` and returns only
    its own columns.  Long dialogues are rendered in parts of `part_turns`
    turn numbers, so no task gathers a whole one; `part` numbers them from 0.
    A later part begins with the system messages of the parts before it, each
    different text once, so its replies keep the instructions they followed.
    A turn that was stored twice counts once.  Turns at the same number are
    ordered by speaker, then text.  A null speaker is `unknown`, a null text
    is empty.  `system` messages stay system messages and nobody's own words;
    a dialogue of system messages alone has no participant and no row.  Turns
    without a conversation or a number cannot be placed in a dialogue; each
    of them is a dialogue of its own text.

    Returns conv_id, part, participant, messages (role, name, content,
    train), text (all messages with their markers) and train_spans (code
    points of `text` that the loss covers).
    """
    placed = F.col("conv_id").isNotNull() & F.col("turn").isNotNull()
    turns = turns.select(
        "conv_id", "turn", F.coalesce(F.col("role"), F.lit(UNKNOWN)).alias("speaker"),
        F.coalesce(F.col("text"), F.lit("")).alias("content"))
    turns = turns.withColumns({
        "part": F.when(placed, F.floor(F.col("turn") / part_turns)).otherwise(F.lit(0)),
        "_alone": F.when(~placed, F.xxhash64("turn", "speaker", "content")).otherwise(F.lit(0))}).distinct()
    key = [F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("_conv"), "_alone"]
    speakers = (turns.filter(F.col("speaker") != SYSTEM).select(*key, F.col("speaker").alias("participant"))
                .distinct())
    parts = turns.groupBy(*key, "conv_id", "part").agg(F.sort_array(F.collect_list(
        F.struct("turn", "speaker", "content"))).alias("turns"))
    told = turns.filter(F.col("speaker") == SYSTEM).groupBy(*key, "speaker", "content").agg(F.min("turn").alias("turn"))
    told = told.groupBy("_conv", "_alone").agg(F.sort_array(F.collect_list(
        F.struct("turn", "speaker", "content"))).alias("_told"))
    before = F.filter("_told", lambda t: t["turn"] < F.col("part") * part_turns)
    parts = parts.join(told, ["_conv", "_alone"], "left").withColumn(
        "turns", F.when(F.size(before) > 0, F.concat(before, "turns")).otherwise(F.col("turns"))).drop("_told")
    seen = parts.join(speakers, ["_conv", "_alone"])
    me = F.col("participant")

    def message(t: Column) -> Column:
        role = (F.when(t["speaker"] == SYSTEM, SYSTEM).when(t["speaker"] == me, "assistant").otherwise("user"))
        name = F.when(role == "user", t["speaker"])
        header = F.concat(F.lit(START), role, F.coalesce(F.concat(F.lit(" name="), name), F.lit("")), F.lit("\n"))
        return F.struct(role.alias("role"), name.alias("name"), t["content"].alias("content"),
                        (role == "assistant").alias("train"), header.alias("header"))

    seen = seen.withColumn("_messages", F.transform("turns", message))
    text = F.array_join(F.transform("_messages", lambda m: F.concat(
        m["header"], m["content"], F.lit(END + "\n"))), "")
    return seen.select("conv_id", "part", "participant",
                       F.transform("_messages", lambda m: m.dropFields("header")).alias("messages"),
                       text.alias("text"), _spans(F.col("_messages")).alias("train_spans"))


def run_rotate_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored conversation from every participant's point of view."""
    return rotate_perspectives(read_table(spark, tables_dir, "conversations"))
