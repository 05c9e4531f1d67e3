"""Upserts into tables that already hold rows, with made-up cases."""

import datetime as dt
import os

from casewright.plans import  wide_feed

DAY = dt.date(2025, 1, 2)
SOURCE = "Client string, CSN string, MRN string, DOS date, LName string, FName string, Facility string, SourceFile string"


def test_protected_upsert_keeps_every_case_and_the_staff_columns(spark):
    empty = wide_feed.empty_legacy_table(spark)
    row = {"CSN": "C0", "Client": "T", "MRN": "E1", "DOS": DAY, "LName": "OLD", "FName": "A", "Notes": "call back"}
    other = {"CSN": "C9", "Client": "T", "MRN": "E9", "DOS": DAY, "LName": "STAYS", "FName": "B", "Notes": "mine"}
    target = spark.createDataFrame([tuple(r.get(c) for c in empty.columns) for r in (row, other)], empty.schema)
    source = spark.createDataFrame([("T", "C1", "E1", DAY, "NEW", "A", "F", "x"), ("T", "C2", "E1", DAY, "TWO", "A", "F", "x"),
                                    ("T", "C3", None, DAY, "THREE", "C", "F", "x")], SOURCE)
    got = wide_feed.upsert_protected(target, source).collect()
    assert sorted((r.LName, r.Notes) for r in got) == [
        ("NEW", "call back"), ("STAYS", "mine"), ("THREE", None), ("TWO", None)]
