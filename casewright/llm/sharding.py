"""Shard assignment by jump consistent hashing.

A row's shard follows from its key and the number of shards alone, so there
is no ring table to keep.  Appending a shard moves a key only into the new
shard, and only the fraction 1/(n+1) of the keys that it has to hold.

Slots number the rows of a shard from 0 without gaps.  A shard may hold any
number of rows, so no task ever sees a whole one: rows are numbered inside
hashed cells, and each cell starts where the cells before it end.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewright.sources.tables import read_table

#: A walk over n shards takes about ln n jumps; past this many it stays where it is.
MAX_JUMPS = 64


def jump_shard(keys: list[str], n_shards: int) -> Column:
    """The shard (0 to n_shards - 1) of a row with these key columns.

    The walk starts in shard 0.  From shard b it jumps to
    floor((b + 1) / r) with r uniform in (0, 1], drawn from the key and the
    number of jumps so far, and it ends when a jump leaves the shards.
    Null keys count as a key of their own.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")

    def jump(at: Column, step: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(*keys, step), 33) + 1
        there = F.floor((at["next"] + 1) * F.lit(2.0 ** 31) / draw)
        return F.when(at["next"] < n_shards, F.struct(at["next"].alias("shard"), there.alias("next"))).otherwise(at)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    steps = F.sequence(F.lit(0), F.lit(min(n_shards, MAX_JUMPS) - 1))
    return F.aggregate(steps, start, jump, lambda at: at["shard"].cast("int"))


def number_slots(rows: DataFrame, shard: str, key: str, ties: list[str], n_rows: int, n_shards: int) -> DataFrame:
    """Add `slot`: 0, 1, 2 ... in each shard, in any order of the rows.

    `rows` should be narrow, since it is shuffled once.  The number of cells
    of a shard is near the root of its rows, so both a cell and the list of
    cells stay small.
    """
    cells = max(1, math.ceil(math.sqrt(n_rows / n_shards) / 8))
    rows = rows.withColumn("_cell", F.pmod(F.xxhash64(key, F.lit("cell")), F.lit(cells)).cast("int"))
    before = Window.partitionBy(shard).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(shard, "_cell").agg(F.count("*").alias("_n"))
              .withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    inside = Window.partitionBy(shard, "_cell").orderBy(key, *ties)
    return (rows.withColumn("_at", F.row_number().over(inside) - 1)
            .join(starts, [shard, "_cell"])
            .withColumn("slot", F.col("_start") + F.col("_at"))
            .drop("_cell", "_start", "_at"))


def shard_documents(docs: DataFrame, n_shards: int) -> DataFrame:
    """One row per document with its shard, slot and the shard it would have with one more.

    Reads `doc_id` and `text` and returns only its own columns, so other
    columns may have any name.  A null text has no bytes and the checksum of
    an empty one; documents without an id share a shard; repeated rows each
    get a slot.  `size` counts the text's UTF-8 bytes and eight for the id.
    """
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard(["doc_id"], n_shards).alias("shard"),
        jump_shard(["doc_id"], n_shards + 1).alias("grown_shard"))
    return (number_slots(rows, "shard", "doc_id", ["size", "text_crc32"], docs.count(), n_shards)
            .select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), "grown_shard"))


def run_shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents over 24 shards."""
    return shard_documents(read_table(spark, tables_dir, "documents"), n_shards=24)
