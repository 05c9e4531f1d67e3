"""Whole feed runs and the provider-name chain: reruns are harmless, bad files are set aside whole."""

import datetime as dt
import os

from pyspark.sql import functions as F

from casewright.plans import feed_runs, resolve
from casewright.sources.tables import Tables, read_table


def _summary(df):
    return {r.output: (r.rows, r.cases) for r in df.collect()}


def test_xml_run_twice_loads_each_file_once(spark, data_root, scratch_dir):
    odd = os.path.join(data_root, "odd")
    t = Tables(spark, odd)
    empty_ledger = t.file_ledger.limit(0)
    first = _summary(feed_runs.xml_feed_ingest(spark, t.xml_cases, empty_ledger, t.name_crosswalk, scratch_dir))
    n_files = t.xml_cases.count()
    assert first["ledger"][0] + first["quarantine"][0] == n_files
    assert first["quarantine"][0] >= 1
    # Re-sent versions of a case collapse to one encounter row.
    assert first["encounter"][0] == first["encounter"][1]
    second = _summary(feed_runs.xml_feed_ingest(spark, t.xml_cases, empty_ledger, t.name_crosswalk, scratch_dir))
    # Only the quarantined file is retried; tables are unchanged.
    assert second["ledger"][0] == 0
    assert second["quarantine"][0] == first["quarantine"][0]
    for table in ("encounter", "provider", "codes"):
        assert second[table] == first[table]


def test_wide_file_with_an_unknown_state_is_quarantined_whole(spark, data_root, scratch_dir):
    odd = os.path.join(data_root, "odd")
    t = Tables(spark, odd)
    rows = read_table(spark, odd, "wide_rows")
    one = rows.where(F.col("STATE") != "").limit(2).collect()
    # Made-up file: two copies of real rows moved into a new file, one with a misspelt state.
    path = "/landing/HALV/wide/ENC_HALV_20990101_00.txt"
    made_rows = []
    for i, r in enumerate(one, 1):
        d = r.asDict()
        d.update(source_file=path, row_in_file=i, file_modified=dt.datetime(2025, 6, 1))
        if i == 1:
            d["STATE"] = "Wash."
        made_rows.append(d)
    made = spark.createDataFrame(made_rows, rows.schema)
    out = _summary(feed_runs.wide_feed_ingest(spark, made, t.file_ledger.limit(0), t.name_crosswalk, t.facilities,
                                              scratch_dir))
    assert out["quarantine"][0] == 1
    assert out["ledger"][0] == 0
    assert out["encounter"][0] == 0


def test_resolution_fills_providers_from_the_resolved_crosswalk(spark, data_root, scratch_dir):
    t = Tables(spark, os.path.join(data_root, "odd"))
    before = resolve.feed_provider_rows(t.wide_rows, t.xml_cases, t.report_texts)
    after = resolve.provider_name_resolution(t, scratch_dir)
    assert after.count() == before.count()
    # Rows that had an NPI keep it; no row loses a name it had.
    kept = after.join(before.select("Feed", "CSN", "SourceFile", "Rank", "TypeProvider", "RawNameProvider",
                                    F.col("NPIProvider").alias("npi0"), F.col("LNameProvider").alias("ln0")),
                      ["Feed", "CSN", "SourceFile", "Rank", "TypeProvider", "RawNameProvider"])
    assert kept.where("npi0 is not null and NPIProvider <=> npi0 = false").count() == 0
    assert kept.where("ln0 is not null and LNameProvider is null").count() == 0
    assert after.where("NPIProvider is not null").count() >= before.where("NPIProvider is not null").count()
