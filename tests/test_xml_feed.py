"""XML feed extractors checked against a plain ElementTree reading of the same files."""

import base64
import datetime as dt
import os
import re
import xml.etree.ElementTree as ET
from collections import Counter

import pyarrow.parquet as pq
import pytest

from casewright.plans import xml_feed as X


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def docs(odd_dir):
    """(file_path, modified, root element or None) for every case file."""
    out = []
    for r in pq.read_table(os.path.join(odd_dir, "xml_cases.parquet")).to_pylist():
        try:
            root = ET.fromstring(r["xml"])
        except ET.ParseError:
            root = None
        out.append((r["file_path"], r["modified"], root))
    return out


def _good(docs):
    for path, modified, root in docs:
        if root is not None and (root.findtext("case/case-info/case-id") or "").strip():
            yield path, modified, root.find("case/case-info")


def _csn(path, ci):
    return path.split("/")[2] + ci.findtext("case-id")


def test_quarantine_sets_aside_unparsable_files(spark, odd_dir, docs):
    got = {r.file_path: r.ok for r in X.run_xml_quarantine(spark, odd_dir).collect()}
    want = {p: root is not None and bool((root.findtext("case/case-info/case-id") or "").strip())
            for p, _, root in docs}
    assert got == want
    assert not all(want.values())


def test_key_values_and_milestones(spark, odd_dir, docs):
    kv = {r.SourceFile: r.asDict() for r in X.run_pivot_key_values(spark, odd_dir).collect()}
    ms = {r.SourceFile: r.asDict() for r in X.run_pivot_milestones(spark, odd_dir).collect()}
    n = 0
    for path, _, ci in _good(docs):
        want = {}
        for d in ci.iter("demographics-and-insurance-datum"):
            v = d.find("value")
            want[d.findtext("key")] = "" if v is None else (v.text or "")
        for k in X.KNOWN_KEYS:
            assert kv[path][k] == want.get(k), (path, k)
        events = {}
        for e in ci.iter("key-event"):
            events[e.findtext("sysid")] = e.findtext("performed-at")
        for sysid, col in [("anesthesia_start", "AnesthesiaStart"), ("induction", "InductionDT"),
                           ("anesthesia_stop", "AnesthesiaStop")]:
            got = ms[path][col]
            text = events.get(sysid)
            assert (got.strftime("%Y-%m-%dT%H:%M:%S") if got else None) == (text[:19] if text else None)
        n += 1
    assert n == len(kv) == len(ms)


def test_encounters_match_the_documents(spark, odd_dir, docs):
    rows = {r.SourceFile: r for r in X.run_xml_encounters(spark, odd_dir).collect()}
    for path, modified, ci in _good(docs):
        r = rows[path]
        assert r.CSN == _csn(path, ci)
        assert r.MRN == ci.findtext("patient/patient-number")
        assert r.Emergency == (1 if ci.findtext("emergency") == "Yes" else 0)
        types = ci.findall("anesthetic-types/anesthetic-type")
        assert r.AnesthesiaType == (types[0].findtext("sysid") if types else None)
        pos = [g for g in ci.iter("group") if g.get("sys-label") == "Position"]
        names = [c.findtext("name") for c in pos[0].iter("associated-code")] if pos else []
        assert r.SurgeryLocation1 == (names[0] if names else None)
        assert r.SurgeryLocation2 == (names[1] if len(names) > 1 else None)
        phone = None
        for d in ci.iter("demographics-and-insurance-datum"):
            if d.findtext("key") == "phone":
                phone = d.findtext("value") or ""
        digits = re.sub(r"[^0-9]", "", phone) if phone is not None else None
        assert r.HomePhone == (digits or None)


def test_keyword_flags_scan_every_value_element(spark, odd_dir, docs):
    rows = {r.SourceFile: r for r in X.run_keyword_flags(spark, odd_dir).collect()}
    for path, _, ci in _good(docs):
        firsts = [(v.text or "").split("\n")[0] for v in ci.iter("value")]
        pain = any(re.search(r"Post-op +Pain +Mgmt", t) for t in firsts)
        req = any(re.match(r".*surg. +request", t) for t in firsts)
        assert (rows[path].PainBlock, rows[path].SurgeonRequestedBlock) == (int(pain), int(req)), path


def test_diagnoses_follow_the_code_pattern(spark, odd_dir, docs):
    got = {}
    for r in X.run_xml_diagnoses(spark, odd_dir).collect():
        got.setdefault(r.SourceFile, []).append((r.Rank, r.Code, r.Description))
    want = {}
    for path, _, ci in _good(docs):
        text = ci.findtext("scheduled-diagnosis") or ""
        if not text:
            continue
        rows, start = [], 0
        for k, m in enumerate(re.finditer(X.DX_CODE, text, re.S), 1):
            pre = re.sub(r"^\)", "", text[start:m.start()]).strip()
            rows.append((k, m.group(0), re.sub(r"\($", "", pre).strip()))
            start = m.end()
        want[path] = rows or [(1, "", text)]
    assert {k: sorted(v) for k, v in got.items()} == want


def test_attachments_decode_in_document_order(spark, odd_dir, docs):
    got = {(r.SourceFile, r.Seq): (r.Kind, bytes(r.Content)) for r in X.run_extract_attachments(spark, odd_dir).collect()}
    want = {}
    for path, _, ci in _good(docs):
        for i, fc in enumerate(ci.iter("file-contents"), 1):
            b = base64.b64decode("".join((fc.text or "").split()))
            want[(path, i)] = ("pdf" if b.startswith(b"%PDF") else "image", b)
    assert got == want


def test_attachments_skip_cases_already_written(spark, odd_dir):
    xml = spark.read.parquet(os.path.join(odd_dir, "xml_cases.parquet"))
    all_rows = X.extract_attachments(xml)
    one = all_rows.select("CSN").limit(1)
    done = one.collect()[0].CSN
    rest = X.extract_attachments(xml, existing_csns=one)
    assert rest.where(f"CSN = '{done}'").count() == 0
    assert rest.count() == all_rows.where(f"CSN != '{done}'").count()


def test_rounding_upsert_equals_sequential_model_and_is_idempotent(spark, odd_dir, docs):
    state = {}
    for path, modified, ci in sorted(_good(docs), key=lambda d: (d[1], d[0])):
        pt = ci.find("patient")
        for enc in ci.iter("postop-rounding-encounter"):
            sec = enc.find("section")
            label = sec.get("sys-label") if sec is not None else None
            when = (enc.findtext("encountered-at") or "")[:19].replace("T", " ")
            u = enc.find("updater/user")
            state[(_csn(path, ci), label, when)] = (pt.findtext("patient-number"), u.findtext("last-name"), path)
    got = X.run_upsert_rounding_visits(spark, odd_dir)
    assert got.columns[:3] == ["CSN", "SectionSysLabel", "EncounterDOS"]
    rows = {(r.CSN, r.SectionSysLabel, str(r.EncounterDOS)): (r.MRN, r.LNameProvider, r.Filename)
            for r in got.collect()}
    assert rows == state
    xml = spark.read.parquet(os.path.join(odd_dir, "xml_cases.parquet"))
    once = X.upsert_rounding_visits(xml)
    twice = X.upsert_rounding_visits(xml, once)
    assert Counter(map(tuple, once.drop("_order").collect())) == Counter(map(tuple, twice.drop("_order").collect()))


def test_scoreboard_counts_strictly_inside_the_window(spark, odd_dir):
    rows = {r.client: r.visits for r in X.run_followup_scoreboard(spark, odd_dir).collect()}
    assert None in rows
    assert rows[None] == sum(v for k, v in rows.items() if k is not None)
    assert set(k for k in rows if k is not None) >= {"HALV", "KORM", "DUNE", "ASTR", "MIRL", "ORBA"}


def test_history_codes_start_with_a_digit_skip_no_and_rank_consecutively(spark, odd_dir, docs):
    got = {}
    for r in X.run_xml_history(spark, odd_dir).collect():
        got.setdefault(r.SourceFile, []).append((r.Rank, r.Code, r.Value))
    want = {}
    for path, _, ci in _good(docs):
        seen, rows = [], []
        mh = ci.find("medical-history-items")
        for a in (mh.findall("associated-code") if mh is not None else []):
            item = (a.findtext("code"), a.findtext("name"), a.findtext("value"))
            if not (item[0] or "")[:1].isdigit() or item in seen:
                continue
            seen.append(item)
            if item[2] != "No":
                rows.append((len(rows) + 1, item[0], None if item[2] is None else item[2].replace("\n", " ")))
        if rows:
            want[path] = rows
    assert {k: sorted(v) for k, v in got.items()} == want


def test_followup_joins_four_answers_with_defaults(spark, odd_dir, docs):
    got = {r.SourceFile: r.Description for r in X.run_xml_followup(spark, odd_dir).collect()}
    want = {}
    for path, _, ci in _good(docs):
        f = ci.find("followup")
        if f is None or f.get("sys-label") != X.FOLLOWUP_LABEL:
            continue
        answers = {}
        for it in f.findall("item"):
            answers.setdefault(it.get("sys-label"), it.findtext("value"))
        want[path] = "|".join(f"{label}:{answers.get(label) or default}" for label, default in X.FOLLOWUP_QUESTIONS)
    assert got == want


def test_providers_cover_assignments_first_surgeon_and_responsible(spark, odd_dir, docs):
    got = {}
    for r in X.run_xml_providers(spark, odd_dir).collect():
        got.setdefault(r.SourceFile, []).append((r.TypeProvider, r.Rank, r.RawNameProvider))
    want = {}
    for path, _, ci in _good(docs):
        rows = []
        for i, a in enumerate(ci.findall("assignments/assignment"), 1):
            u = a.find("assignee/user")
            rows.append(("Anesthetist", i, f"{u.findtext('last-name')}, {u.findtext('first-name')}"))
        s = ci.find("surgeons/surgeon")
        if s is not None:
            rows.append(("Surgeon", 1, f"{s.findtext('last-name')}, {s.findtext('first-name')}"))
        u = ci.find("provider/user")
        if u is not None:
            rows.append(("Responsible Provider", 1, f"{u.findtext('last-name')}, {u.findtext('first-name')}"))
        if rows:
            want[path] = rows
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}


def test_cpt_rows_follow_document_order(spark, odd_dir, docs):
    got = {}
    for r in X.run_xml_procedure_codes(spark, odd_dir).where("Type = 'CPT'").collect():
        got.setdefault(r.SourceFile, []).append((r.Rank, r.Code))
    want = {}
    for path, _, ci in _good(docs):
        rows = [(i, c.get("code")) for i, c in enumerate(ci.iter("cpt"), 1)]
        if rows:
            want[path] = rows
    assert {k: sorted(v) for k, v in got.items()} == want


def test_scoreboard_matches_a_python_tally(spark, odd_dir):
    import datetime as dt

    visits = X.run_upsert_rounding_visits(spark, odd_dir).collect()
    clients = {r["org_alias"] for r in pq.read_table(os.path.join(odd_dir, "facilities.parquet")).to_pylist()}
    lo, hi = dt.datetime(2019, 1, 1), dt.datetime(2025, 7, 1)
    want = {c: 0 for c in clients}
    for v in visits:
        if v.EncounterDOS is not None and lo < v.EncounterDOS < hi:
            c = v.Filename.split("/")[2]
            want[c] = want.get(c, 0) + 1
    want[None] = sum(want.values())
    got = {r.client: r.visits for r in X.run_followup_scoreboard(spark, odd_dir).collect()}
    assert got == want


def test_reject_reasons_of_made_up_files(spark):
    case = "<root><case><case-info><case-id>7</case-id></case-info></case></root>"
    files = {"good": case, "comment": f"<?xml version='1.0'?>\n{case}\n<!-- end -->\n", "junk": case + "<junk>",
             "second": case + "<other></other>", "cut": case[:40], "none": "<root><case></case></root>", "empty": "", "null": None}
    rows = spark.createDataFrame([(f"/in/T/{k}.xml", dt.datetime(2025, 1, 1), v) for k, v in files.items()],
                                 "file_path string, modified timestamp_ntz, xml string")
    got = {r.file_path.split("/")[-1][:-4]: r.reason for r in X.xml_quarantine(rows).collect()}
    assert got == {"good": None, "comment": None, "junk": "malformed", "second": "malformed", "cut": "malformed",
                   "none": "no case id", "empty": "malformed", "null": "malformed"}


def test_values_and_visits_are_found_at_any_depth(spark):
    # Made-up case: both stand deeper than usual, beside an empty value and ones in a comment.
    visit = ("<postop-rounding-encounter id='1'><encountered-at>2025-06-02T08:30:00-05:00</encountered-at><updater><user>"
             "<last-name>O&apos;Day</last-name></user></updater><section sys-label='Pain'/></postop-rounding-encounter>")
    text = ("<root><case><case-info><case-id>7</case-id><a><value /><b><value>Post-op  Pain Mgmt &amp; more</value></b></a>"
            f"<!-- <value>surg. request</value> {visit} --><visits><day>{visit}</day></visits></case-info></case></root>")
    rows = spark.createDataFrame([("/in/T/7.xml", dt.datetime(2025, 6, 3), text), ("/in/T/8.xml", dt.datetime(2025, 6, 3), "<value>")],
                                 "file_path string, modified timestamp_ntz, xml string")
    assert [tuple(r) for r in X.keyword_flags(rows).collect()] == [("/in/T/7.xml", "T7", 1, 0, 0)]
    found = [(r.CSN, r.EncounterDOS, r.LNameProvider, r.SectionSysLabel) for r in X.xml_rounding_visits(rows).collect()]
    assert found == [("T7", dt.datetime(2025, 6, 2, 8, 30), "O'Day", "Pain")]


def test_codes_answers_and_attachments_are_found_at_any_depth(spark):
    # Made-up case: a block inside another of the same element name, codes and attachments in unusual places.
    code = "<associated-code><code>{}</code><name>{}</name></associated-code>"
    text = ("<root><case><case-info><case-id>7</case-id><x><cpts><cpt code='01967'><name>a</name><description>b</description></cpt></cpts></x>"
            "<cpts><cpt code='00840'><name>c</name></cpt></cpts><plan><group sys-label='Block'><group><value>left</value>"
            + code.format(1, "one") + "</group>" + code.format(2, "two") + "</group><step sys-label='Block'/></plan>"
            "<step sys-label='Ultrasound Guided'><code>76942</code></step>"
            "<calls><call sys-label='Post-Nerve Catheter Phone Follow Up'/></calls><a sys-label='Comments'><b><value>fine</value></b></a>"
            "<attachment><file-contents>JVBERg==</file-contents><file-contents/></attachment><d><e><file-contents>\nAAEC\n</file-contents></e></d>"
            "<value>\nPost-op Pain Mgmt</value></case-info></case></root>")
    rows = spark.createDataFrame([("/in/T/7.xml", dt.datetime(2025, 6, 3), text), ("/in/T/8.xml", dt.datetime(2025, 6, 3), "<a>")],
                                 "file_path string, modified timestamp_ntz, xml string")
    assert {tuple(r)[2:] for r in X.xml_procedure_codes(rows).collect()} == {
        ("CPT", 1, "01967", "a b", None), ("CPT", 2, "00840", "c", None), ("Block", 1, "1", "one", "left"),
        ("Event", 1, "2", "two", None), ("Technique", 1, "76942", "Ultrasound Guided", None)}
    assert [r.Description for r in X.xml_followup(rows).collect()] == [
        "Pain Increased after Catheter Removal:No Data|Sensory and Motor Returned to Normal:No Data|"
        "Would the Patient Want a Nerve Catheter Again:No Data|Comments:fine"]
    assert [(r.Seq, r.Kind, bytes(r.Content)) for r in X.extract_attachments(rows).orderBy("Seq").collect()] == [
        (1, "pdf", b"%PDF"), (2, "image", b""), (3, "image", b"\0\1\2")]
    assert [r.PainBlock for r in X.keyword_flags(rows).collect()] == [0]


def test_verdicts_are_stored_and_only_accepted_files_enter_the_ledger(spark, odd_dir):
    checked = X.run_xml_quarantine(spark, odd_dir)
    root = spark.conf.get("spark.checkpoint.dir") + "/casewright/xml_quarantine/*"
    rejected = {r.file_path for r in spark.read.parquet(f"{root}/quarantine").collect()}
    assert rejected == {r.file_path for r in checked.where("not ok").collect()}
    recorded = {r.filename for r in spark.read.parquet(f"{root}/ledger").collect()}
    accepted = {r.file_path.split("/")[-1] for r in checked.where("ok").collect()}
    assert recorded and recorded <= accepted


def python_steps(rows):
    """The steps of a plan that run in Python, each once."""
    return re.findall(r"\b(?:BatchEvalPython|ArrowEvalPython|MapInArrow)\b", rows._jdf.queryExecution().sparkPlan().toString())


def test_codes_are_read_from_few_files_at_a_time(spark, odd_dir):
    assert python_steps(X.run_xml_procedure_codes(spark, odd_dir)) == ["BatchEvalPython"]


def test_followups_are_read_from_few_files_at_a_time(spark, odd_dir):
    assert python_steps(X.run_xml_followup(spark, odd_dir)) == ["BatchEvalPython"]
