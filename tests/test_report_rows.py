"""Report encounter fields checked against a line-by-line Python reading of the same reports."""

import datetime as dt
import os
import re

import pyarrow.parquet as pq

from casewright.plans import report_feed as R

COLS = ["CSN", "MRN", "Facility", "Room", "LName", "FName", "MName", "Sex", "DOB", "PatientClass", "ASAScore", "DOS",
        "AnesthesiaType", "PainBlock", "SurgeonRequestedBlock", "Emergency"]


def label(lines, lab):
    """Text after `lab` on the first line containing it."""
    for line in lines:
        if lab in line:
            return line.split(lab, 1)[1].strip() or None
    return None


def after(lines, text):
    """The line after the first line equal to `text` (trimmed)."""
    for i, line in enumerate(lines):
        if line.strip() == text:
            return lines[i + 1] if i + 1 < len(lines) else None
    return None


def mdy(x):
    try:
        return dt.datetime.strptime(x.strip(), "%m/%d/%Y").date()
    except (AttributeError, ValueError):
        return None


def expected(r):
    lines = [line for line in r["raw"].split("\r\n") if not line.rstrip().endswith("(continued)")]
    raw = "\r\n".join(lines)
    client = r["file_path"].split("/")[2]
    m = re.search(r"Contact Serial#:[ \t]*(\S*)", raw)
    csn = client + "REPORT" + (m.group(1) if m else "")
    mrn = label(lines, "MRN:")
    mrn = mrn.split()[0] if mrn and mrn.split() else None
    loc = label(lines, "Location:")
    fac = loc.rsplit("/", 1)[-1].strip() if loc is not None else None
    room = (loc.split("/", 1)[0].strip() or None) if loc and "/" in loc else None
    name = after(lines, "Patient Name")
    ln = fn = mn = None
    if name is not None:
        head, comma, rest = name.partition(",")
        ln = head.strip() or None
        w = rest.split() if comma else []
        fn = w[0] if w else None
        mn = " ".join(w[1:]) or None
    sex = after(lines, "Sex")
    sex = (sex.strip() or None) if sex is not None else None
    pc = re.search(r"Patient Class:[ \t]*(.*?)[ \t]*Unit", raw)
    pc = (pc.group(1).strip() or None) if pc else None
    kind = after(lines, "Final Anesthesia Type")
    kind = (kind.strip() or None) if kind is not None else None
    pain = [line for line in lines if "post-op pain" in line]
    return (csn, mrn, fac, room, ln, fn, mn, sex, mdy(after(lines, "DOB")), pc, label(lines, "ASA status:"),
            mdy(label(lines, "Encounter Date:")), kind, int(bool(pain)),
            int(any("surgeon's request" in line for line in pain)), int("Emergent" in raw))


def test_encounter_fields_match_a_line_by_line_reading(spark, data_root):
    odd = os.path.join(data_root, "odd")
    want = {r["file_path"]: expected(r) for r in pq.read_table(os.path.join(odd, "report_texts.parquet")).to_pylist()}
    got = {x.SourceFile: tuple(x[c] for c in COLS) for x in R.run_report_encounters(spark, odd).collect()}
    assert got == want


HEADINGS = ["Other Medical History", "Revision History", "Date Time Event", "Staff", "Final Anesthesia Type",
            "Procedure [Code]", "Case Summary", "Plan Summary"]


def _section(lines, start, ends):
    idx = [i for i, line in enumerate(lines) if line.strip() == start]
    if not idx:
        return []
    out = []
    for line in lines[idx[0] + 1:]:
        if line.strip() in ends:
            break
        out.append(line)
    return out


def _lines(r):
    return [line for line in r["raw"].split("\r\n") if not line.rstrip().endswith("(continued)")]


def test_diagnoses_and_procedures_match_a_line_by_line_reading(spark, data_root):
    odd = os.path.join(data_root, "odd")
    docs = pq.read_table(os.path.join(odd, "report_texts.parquet")).to_pylist()
    want_dx, want_px = {}, {}
    for r in docs:
        lines = _lines(r)
        if "No diagnosis recorded" not in r["raw"]:
            seen, rows = set(), []
            for line in _section(lines, "Diagnosis [Codes]", HEADINGS):
                m = re.search(r"\[([^\]]*)\]", line)
                if not m:
                    continue
                desc = line.split("[", 1)[0].strip()
                for code in (c.strip() for c in m.group(1).split(",")):
                    if code and (code, desc) not in seen:
                        seen.add((code, desc))
                        rows.append((len(rows) + 1, code, desc))
            if rows:
                want_dx[r["file_path"]] = rows
        text = " ".join(_section(lines, "Procedure [Code]", ["Diagnosis [Codes]"]))
        pieces = text.split("]")
        items = [p + "]" if i < len(pieces) - 1 else p for i, p in enumerate(pieces)]
        rows = []
        for item in (t for t in items if t.strip()):
            code = None
            if "[" in item:
                code = re.search(r"\[([^\]]*)\]?", item).group(1).strip() or None
            desc = re.sub(r"\s+", " ", item.split("[", 1)[0] if "[" in item else item).strip()
            rows.append((len(rows) + 1, code, desc))
        if rows:
            want_px[r["file_path"]] = rows
    got_dx, got_px = {}, {}
    for x in R.run_report_diagnoses(spark, odd).collect():
        got_dx.setdefault(x.SourceFile, []).append((x.Rank, x.Code, x.Description))
    for x in R.run_report_procedures(spark, odd).collect():
        got_px.setdefault(x.SourceFile, []).append((x.Rank, x.Code, x.Description))
    assert {k: sorted(v) for k, v in got_dx.items()} == want_dx
    assert {k: sorted(v) for k, v in got_px.items()} == want_px


EVENT = re.compile(r"^\s*(?:(\d{1,2}/\d{1,2}/\d{4})\s+)?(\d{4})\s+(.*?)\s*$")
LAST_EVENTS = ("Transfer of Care & Report Given", "Baby Delivered")


def _events(r):
    """(Seq, EventTime, Label) of a report's event lines, the last seen date carried forward."""
    if "No anesthesia events file" in r["raw"]:
        return []
    lines = _lines(r)
    starts = [i for i, line in enumerate(lines) if line.strip() == "Date Time Event"]
    if not starts:
        return []
    body = []
    for line in lines[starts[0] + 1:]:
        body.append(line)
        m = EVENT.match(line)
        if line.strip() in LAST_EVENTS or (m and m.group(3) in LAST_EVENTS):
            break
    out, day = [], None
    for line in body:
        m = EVENT.match(line)
        if not m:
            continue
        if m.group(1):
            day = dt.datetime.strptime(m.group(1), "%m/%d/%Y").date()
        h, mi = int(m.group(2)[:2]), int(m.group(2)[2:])
        when = dt.datetime(day.year, day.month, day.day, h, mi) if day and h < 24 and mi < 60 else None
        out.append((len(out) + 1, when, m.group(3).strip()))
    return out


def test_event_dates_and_history_match_a_line_by_line_reading(spark, data_root):
    odd = os.path.join(data_root, "odd")
    docs = pq.read_table(os.path.join(odd, "report_texts.parquet")).to_pylist()
    want_ev = {r["file_path"]: _events(r) for r in docs}
    want_ev = {k: v for k, v in want_ev.items() if v}
    got_ev = {}
    for x in R.run_carry_event_dates(spark, odd).collect():
        got_ev.setdefault(x.SourceFile, []).append((x.Seq, x.EventTime, x.Label))
    assert {k: sorted(v) for k, v in got_ev.items()} == want_ev
    want_hx = {}
    for r in docs:
        body = _section(_lines(r), "Other Medical History", [h for h in HEADINGS if h != "Other Medical History"])
        rows = [(i, line) for i, line in enumerate((x.strip() for x in body if x.strip()), 1)]
        if rows:
            want_hx[r["file_path"]] = rows
    got_hx = {}
    for x in R.run_report_history(spark, odd).collect():
        got_hx.setdefault(x.SourceFile, []).append((x.Rank, x.Description))
    assert {k: sorted(v) for k, v in got_hx.items()} == want_hx


STAFF = re.compile(r"^\s*([^,]+),\s*([^,]+),\s*(.+?)\s+(\d{4})(?:\s+(\d{4}))?\s+\S\s*$")
STOP_LABELS = ("Anesthesia Stop", "Transfer of Care & Report Given", "Stop Data Collection")


def _clock(day, hhmm):
    h, m = int(hhmm[:2]), int(hhmm[2:])
    return dt.datetime(day.year, day.month, day.day, h, m) if h < 24 and m < 60 else None


def _shifts(r):
    """(Rank, StartTime, StopTime) rolled from the service day as the shift rule says."""
    if "No responsible staff documented" in r["raw"]:
        return []
    lines = _lines(r)
    starts = [i for i, line in enumerate(lines) if line.strip() == "Staff"]
    dos = mdy(label(lines, "Encounter Date:"))
    if not starts or dos is None:
        return []
    stops = [t for _, t, lab in _events(r) if lab in STOP_LABELS and t is not None]
    case_stop = stops[-1] if stops else None
    anchor = dt.datetime(dos.year, dos.month, dos.day)
    out = []
    for line in lines[starts[0] + 3:]:
        m = STAFF.match(line)
        if not m:
            break
        day = anchor.date()
        start = _clock(day, m.group(4))
        stop = _clock(day, m.group(5)) if m.group(5) else None
        one = dt.timedelta(days=1)
        if stop is not None and start is not None and stop < start:
            stop += one
        if start is not None and start < anchor:
            start += one
            stop = stop + one if stop is not None else None
        if m.group(5) is None:
            stop, nxt = case_stop, start
        else:
            nxt = stop
        out.append((len(out) + 1, start, stop))
        anchor = nxt if nxt is not None else anchor
    return out


def test_shift_times_match_the_rolling_rule(spark, data_root):
    odd = os.path.join(data_root, "odd")
    docs = pq.read_table(os.path.join(odd, "report_texts.parquet")).to_pylist()
    want = {r["file_path"]: _shifts(r) for r in docs}
    want = {k: v for k, v in want.items() if v}
    got = {}
    for x in R.run_roll_shift_times(spark, odd).collect():
        got.setdefault(x.SourceFile, []).append((x.Rank, x.StartTime, x.StopTime))
    assert {k: sorted(v) for k, v in got.items()} == want


def test_providers_match_a_line_by_line_reading(spark, data_root):
    odd = os.path.join(data_root, "odd")
    docs = pq.read_table(os.path.join(odd, "report_texts.parquet")).to_pylist()
    want = {}
    for r in docs:
        lines = _lines(r)
        rows = []
        shifts = {rank: (start, stop) for rank, start, stop in _shifts(r)}
        starts = [i for i, line in enumerate(lines) if line.strip() == "Staff"]
        if starts and "No responsible staff documented" not in r["raw"]:
            for rank, line in enumerate(lines[starts[0] + 3:], 1):
                m = STAFF.match(line)
                if not m:
                    break
                last, first = m.group(1).strip(), m.group(2).strip()
                start, stop = shifts.get(rank, (None, None))
                rows.append(("Anesthetist", rank, f"{last}, {first}", last, first, m.group(3).strip(), start, stop))
        for kind, lab in (("Surgeon", "Surgeon:"), ("Responsible Provider", "Responsible Provider:")):
            text = label(lines, lab)
            if text is not None:
                parts = text.split(",")
                last = parts[0].strip()
                first = parts[1].strip() if len(parts) > 1 and parts[1].strip() else None
                raw = f"{last}, {first}" if first else last
                rows.append((kind, 1, raw, last, first, None, None, None))
        if rows:
            want[r["file_path"]] = sorted(rows, key=str)
    got = {}
    for x in R.run_report_providers(spark, odd).collect():
        got.setdefault(x.SourceFile, []).append((x.TypeProvider, x.Rank, x.RawNameProvider, x.LNameProvider,
                                                 x.FNameProvider, x.Role, x.StartTime, x.StopTime))
    assert {k: sorted(v, key=str) for k, v in got.items()} == want


def test_addresses_and_phones_match_a_line_by_line_reading(spark, data_root):
    odd = os.path.join(data_root, "odd")
    docs = pq.read_table(os.path.join(odd, "report_texts.parquet")).to_pylist()
    want_addr, want_ph = {}, {}
    for r in docs:
        lines = _lines(r)
        block = _section(lines, "Address", ["Phone"])
        street = block[0].strip() or None if block else None
        text = ""
        for line in block[1:]:
            line = line.strip()
            text = text + line if text.endswith("-") else (text + " " + line if text else line)
        tokens = text.split()
        zip_ = tokens[-1] if tokens and re.fullmatch(r"\d{5}(-\d{4})?", tokens[-1]) else None
        rest = tokens[:-1] if zip_ else tokens
        state = rest[-1] if zip_ and rest else None
        city = " ".join(rest[:-1] if state else rest).strip() or None
        want_addr[r["file_path"]] = (street, city, state, zip_)
        phones = _section(lines, "Phone", ["Case Summary"])

        def pick(tag):
            for line in phones:
                if tag in line:
                    return re.sub(r"[^0-9]", "", line.replace(tag, "")) or None
            return None
        want_ph[("report", r["file_path"])] = (pick("(Home)"), pick("(Mobile)"))
    got_addr = {x.SourceFile: (x.Street, x.City, x.State, x.Zip)
                for x in R.run_standardize_addresses(spark, odd).collect()}
    assert got_addr == want_addr
    got_ph = {(x.Source, x.SourceKey): (x.HomePhone, x.MobilePhone)
              for x in R.run_standardize_phones(spark, odd).collect() if x.Source == "report"}
    assert got_ph == want_ph
