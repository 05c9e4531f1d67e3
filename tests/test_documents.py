"""Billing packets and folder listings."""

import datetime as dt
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq

from casewright.plans import documents
from casewright.sources.tables import Tables


def test_packet_manifest_matches_a_python_build(spark, sf01):
    got = {(r.Client, r.DOS, r.MRN, r.LName if r.MRN is None else None, r.FName if r.MRN is None else None):
           list(r.Files) for r in documents.run_packet_manifest(spark, sf01).collect()}
    landing = pq.read_table(os.path.join(sf01, "landing_files.parquet")).to_pylist()
    ev = pq.read_table(os.path.join(sf01, "evidence_rows.parquet")).to_pylist()
    cases = defaultdict(set)
    for r in ev:
        client = r["source_file"].split("/")[2]
        mrn = (r["mrn"] or "").strip() or None
        name = r["source_file"].rsplit("/", 1)[-1]
        if r["source_kind"] == "schedule":
            try:
                day = dt.datetime.strptime(r["service_date"].strip(), "%Y%m%d").date()
            except ValueError:
                continue
            last, _, rest = (r["patient_name"] or "").partition(",")
            first = (rest.split() or [None])[0]
            kind = 1
        else:
            if "Date 2025.07.01" in name or "Date 2025.06.30" in name:
                continue
            try:
                day = dt.datetime.strptime(r["service_date"].strip(), "%m/%d/%Y").date()
            except ValueError:
                continue
            last, first, kind = r["last_name"] or "", (r["first_name"] or "").strip() or None, 2
        last = last.strip().upper() or None
        first = first.upper() if first else None
        key = (client, day, mrn, None if mrn else last, None if mrn else first)
        cases[key].add((kind, r["source_file"]))
    for f in landing:
        if f["feed"] != "report":
            continue
        m = re.match(documents.REPORT_NAME, f["file_path"].rsplit("/", 1)[-1])
        if not m:
            continue
        client = f["file_path"].split("/")[2]
        day = dt.datetime.strptime(m.group(1), "%Y.%m.%d").date()
        for key in ((client, day, m.group(2), None, None),
                    (client, day, None, m.group(3).strip().upper(), m.group(4).strip().upper())):
            if key in cases:
                cases[key].add((0, f["file_path"]))
    want = {k: [p for _, p in sorted(v)] for k, v in cases.items()}
    assert got == want
    assert any(p.endswith(".pdf") for files in want.values() for p in files)


def test_listings_flatten_to_rows(spark):
    # Made-up listing responses, one of them not JSON.
    rows = [("/a", '{"Children": [{"Id": "1", "Name": "x.pdf"}, {"Id": "2", "Name": "y.pdf"}]}'),
            ("/b", '{"Children": []}'), ("/c", "not json")]
    got = sorted(tuple(r) for r in documents.flatten_json_listings(
        spark.createDataFrame(rows, "folder string, body string")).collect())
    assert got == [("/a", "1", "x.pdf"), ("/a", "2", "y.pdf")]


def test_stored_workbooks_give_their_slip_lines(spark, sf01):
    t = Tables(spark, sf01)
    rows = documents.run_scan_workbooks(spark, sf01).collect()
    assert {r.source_file for r in rows} == {r.file_path for r in t.slip_workbooks.select("file_path").collect()}
    damaged = {r.source_file for r in rows if r.row_in_file is None}
    got = {(r.source_file, r["Last Name"].strip(), r["First Name"].strip()) for r in rows if r.row_in_file is not None}
    want = {(r.source_file, (r.last_name or "").strip(), (r.first_name or "").strip())
            for r in t.evidence_rows.where("source_kind = 'slip'").collect() if r.source_file not in damaged}
    assert got == want


def test_stored_listings_give_each_child_once(spark, sf01):
    rows = documents.run_flatten_json_listings(spark, sf01).collect()
    assert rows and len({(r.folder, r.Id) for r in rows}) == len(rows) and all(r.Name for r in rows)
