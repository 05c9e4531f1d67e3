"""Streaming jobs: results equal the batch rule, restarts add nothing, deferred files come back."""

import os
from collections import Counter

from pyspark.sql import functions as F

from casewright.sources.tables import read_table
from casewright.streaming import ingest


def _split_into(df, folder, parts, key_cols):
    """Write `df` as `parts` separate Parquet folders under `folder`, routed by a hash of `key_cols`."""
    bucket = F.pmod(F.xxhash64(*key_cols), F.lit(parts))
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part{i}")
        df.where(bucket == i).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_files(spark, src_folder, dst_folder):
    """Copy one written folder's data files into the stream's input folder."""
    os.makedirs(dst_folder, exist_ok=True)
    for name in os.listdir(src_folder):
        if name.endswith(".parquet"):
            with open(os.path.join(src_folder, name), "rb") as fin, \
                    open(os.path.join(dst_folder, os.path.basename(src_folder) + "-" + name), "wb") as fout:
                fout.write(fin.read())


def test_file_discovery_is_exactly_once_and_keeps_deferred_files(spark, data_root, scratch_dir):
    odd = os.path.join(data_root, "odd")
    landing = read_table(spark, odd, "landing_files")
    ledger = read_table(spark, odd, "file_ledger")
    staged = _split_into(landing, os.path.join(scratch_dir, "staged"), 3, ["file_path"])
    inbox = os.path.join(scratch_dir, "inbox")
    work = os.path.join(scratch_dir, "work")
    for p in staged[:2]:
        _move_files(spark, p, inbox)

    # First run on an earlier day: files of that day and later are deferred.
    first = ingest.discover_files(spark, inbox, ledger, work, as_of="2025-06-20 00:00:00", max_files_per_trigger=1)
    assert first.where("modified >= timestamp_ntz'2025-06-20 00:00:00'").count() == 0
    n_first = first.count()

    # Restart with one more listing file and a later run day.
    _move_files(spark, staged[2], inbox)
    final = Counter(tuple(r) for r in ingest.discover_files(spark, inbox, ledger, work, as_of="2025-07-01 00:00:00",
                                                            max_files_per_trigger=1).collect())
    # A second restart with nothing new changes nothing.
    again = Counter(tuple(r) for r in ingest.discover_files(spark, inbox, ledger, work,
                                                            as_of="2025-07-01 00:00:00").collect())

    known = {r.k for r in ledger.where("stage = 'download'").select(F.lower("filename").alias("k")).collect()}
    want = Counter()
    for r in landing.collect():
        name = r.file_path.rsplit("/", 1)[-1]
        low = name.lower()
        junk = low.endswith((".log", ".tmp", "thumbs.db")) or low.startswith("~$")
        if not junk and str(r.modified) < "2025-07-01" and low not in known:
            want[(r.file_path, name, r.feed, r.modified)] += 1
    assert final == want
    assert again == want
    assert n_first < len(want)
    led = spark.read.parquet(os.path.join(work, "ledger"))
    assert led.select(F.lower("filename")).distinct().count() == len({k[1].lower() for k in want})
    assert led.where("weekday is null or stage != 'download'").count() == 0


def test_stream_upsert_reaches_the_batch_state_and_survives_restarts(spark, data_root, scratch_dir):
    odd = os.path.join(data_root, "odd")
    rows = read_table(spark, odd, "wide_rows")
    # Route rows by row, so later copies of a case may arrive before earlier ones.
    staged = _split_into(rows, os.path.join(scratch_dir, "staged"), 3, ["source_file", "row_in_file"])
    inbox = os.path.join(scratch_dir, "inbox")
    work = os.path.join(scratch_dir, "work")
    _move_files(spark, staged[2], inbox)
    _move_files(spark, staged[0], inbox)
    ingest.stream_encounters(spark, inbox, work, max_files_per_trigger=1)
    _move_files(spark, staged[1], inbox)
    final_df = ingest.stream_encounters(spark, inbox, work, max_files_per_trigger=1)
    assert final_df.columns == ingest.ENCOUNTER_STATE_COLUMNS
    final = Counter(tuple(r) for r in final_df.collect())
    again = Counter(tuple(r) for r in ingest.stream_encounters(spark, inbox, work).collect())

    want = Counter(tuple(r) for r in ingest.encounter_state(rows).collect())
    assert final == want
    assert again == want
    assert len({k[0] for k in final}) == sum(final.values())


def test_merging_the_same_rows_again_changes_nothing(spark, data_root):
    rows = ingest.encounter_rows(read_table(spark, os.path.join(data_root, "odd"), "wide_rows"))
    once = ingest.merge_encounters(None, rows)
    twice = ingest.merge_encounters(once, rows)
    assert Counter(tuple(r) for r in ingest.encounter_view(once).collect()) == \
        Counter(tuple(r) for r in ingest.encounter_view(twice).collect())


def test_batch_state_rule_on_made_up_rows(spark):
    # Made-up rows: one case sent twice (the later file corrects the name), one exact repeat.
    cols = "source_file string, file_modified timestamp_ntz, row_in_file int, ANES_ENC_CSN_ID string, " \
           "PAT_MRN_ID string, PAT_LAST_NAME string, PAT_FIRST_NAME string, AN_DATE string, LOC_NAME string, " \
           "ANESTHESIA_TYPE string"
    import datetime as dt
    t1, t2 = dt.datetime(2025, 1, 2, 8), dt.datetime(2025, 1, 5, 8)
    data = [("/landing/HALV/wide/a.txt", t1, 1, "001", "NA", " Doe ", "Jo", "1/2/2025", " Main ", "GA"),
            ("/landing/HALV/wide/a.txt", t1, 1, "001", "NA", " Doe ", "Jo", "1/2/2025", " Main ", "GA"),
            ("/landing/HALV/wide/b.txt", t2, 1, "001", "E1", "Dough", "Jo", "1/2/2025", "Main", "MAC"),
            ("/landing/HALV/wide/a.txt", t1, 2, "002", "", "Roe", "Al", "13/40/2025", "East", "")]
    got = {r.CSN: r for r in ingest.encounter_state(spark.createDataFrame(data, cols)).collect()}
    a = got["HALVWIDE001"]
    assert (a.MRN, a.LName, a.AnesthesiaType, a.LastFile, a.Versions) == ("E1", "Dough", "MAC",
                                                                         "/landing/HALV/wide/b.txt", 2)
    assert a.CSR == t1
    b = got["HALVWIDE002"]
    assert (b.MRN, b.DOS, b.Versions) == (None, None, 1)
