"""Stored tables: only touched partitions are rewritten, and a broken-off run is finished."""

import os

from pyspark.sql import functions as F

from casewright.operators import stored_table
from casewright.operators.merge import merge_latest, with_order
from casewright.operators.stored_table import merge_into_table

SCHEMA = "CSN string, Rank int, name string, CSR int"


def rows(spark, items):
    return with_order(spark.createDataFrame(items, SCHEMA), "CSR")


def files(path):
    return {f"{os.path.basename(folder)}/{n}" for folder, _, names in os.walk(path) for n in names if n.endswith(".parquet")}


def test_new_rows_rewrite_only_their_partitions(spark, scratch_dir):
    path = os.path.join(scratch_dir, "table")
    first = rows(spark, [(f"c{i}", 1, "old", 1) for i in range(200)])
    merge_into_table(first, path, ["CSN", "Rank"], ["CSR"], partitions=8)
    before = files(path)
    new = rows(spark, [("c7", 1, "new", 2), ("c7", 2, "more", 2)])
    got = merge_into_table(new, path, ["CSN", "Rank"], ["CSR"], partitions=8)
    want = merge_latest(first, new, ["CSN", "Rank"], ["CSR"])
    assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))
    part = F.pmod(F.xxhash64(F.lit("c7")), F.lit(8))
    touched = f"part={new.select(part).first()[0]}/"
    assert {f for f in before - files(path)} == {f for f in before if f.startswith(touched)}
    assert not os.path.exists(path + "_changes")
    # The same rows again, and none at all, change nothing.
    for again in (new, new.limit(0)):
        got = merge_into_table(again, path, ["CSN", "Rank"], ["CSR"], partitions=8)
        assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))


def test_next_run_finishes_a_broken_off_one(spark, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, "table")
    merge_into_table(rows(spark, [("a", 1, "old", 1), ("b", 1, "old", 1)]), path, ["CSN"], partitions=1)
    replace = stored_table._replace

    def dies(merged, target):
        # As if the run died after the partition's old files were gone.
        replace(merged.where("CSN = 'none'").unionByName(merged.limit(1)), target)
        raise RuntimeError("died")

    monkeypatch.setattr(stored_table, "_replace", dies)
    try:
        merge_into_table(rows(spark, [("a", 1, "new", 2)]), path, ["CSN"], partitions=1)
    except RuntimeError:
        pass
    monkeypatch.setattr(stored_table, "_replace", replace)
    assert spark.read.parquet(path).count() == 1
    got = merge_into_table(rows(spark, [("c", 1, "new", 3)]), path, ["CSN"], partitions=1)
    assert {(r.CSN, r.name) for r in got.collect()} == {("a", "new"), ("b", "old"), ("c", "new")}
