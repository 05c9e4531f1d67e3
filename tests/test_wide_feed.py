"""Wide-feed extractors checked against a row-by-row Python reading of the same rows."""

import datetime as dt
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from casewright.plans import wide_feed as W


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def rows(odd_dir):
    return pq.read_table(os.path.join(odd_dir, "wide_rows.parquet")).to_pylist()


def blank(x):
    return x is None or x.strip() in ("", "NA", "N/A", "NULL")


def v(x):
    return None if blank(x) else x.strip()


def csn(r):
    return r["source_file"].split("/")[2] + "WIDE" + r["ANES_ENC_CSN_ID"]


def pdate(x):
    x = v(x)
    for f in ("%Y-%m-%d %H:%M:%S", "%m/%d/%Y", "%Y%m%d", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(x, f).date()
        except (TypeError, ValueError):
            pass
    return None


def pts(x):
    try:
        return dt.datetime.strptime(v(x), "%Y-%m-%d %H:%M:%S")
    except (TypeError, ValueError):
        return None


def split_name(x):
    """Last name before the first comma, first name = first word after it."""
    x = v(x)
    if x is None:
        return None, None
    if "," not in x:
        return x.strip() or None, None
    last, rest = x.split(",", 1)
    w = rest.split()
    return (last.strip() or None), (w[0] if w else None)


def rule(x):
    """Last name before the first comma; the words after it without a final one-letter word."""
    x = v(x)
    if x is None:
        return None, None
    last, _, rest = x.partition(",")
    words = rest.replace(",", " ").split()
    if words and len(words[-1]) == 1:
        words = words[:-1]
    return (last.strip() or None), (" ".join(words) or None)


def test_insurance_match_a_row_by_row_reading(spark, odd_dir, rows):
    want = Counter()
    for r in rows:
        for n in (1, 2, 3):
            p = f"INS{n}_"
            if blank(r[p + "CARRIER_NAME"]):
                continue
            ln, fn = split_name(r[p+"SUBSCRIBER_NAME"])
            want[(csn(r), r["source_file"], n, v(r[p+"CARRIER_NAME"]), v(r[p+"BENEFIT_PLAN_NAME"]), v(r[p+"POLICY_GROUP_NO"]),
                  v(r[p+"POLICY_PATIENT_RELATIONSHIP"]), v(r[p+"SUBSCR_NUM"]), ln, fn, pdate(r[p+"SUBSCRIBER_DATE_OF_BIRTH"]))] += 1
    got = Counter(tuple(x) for x in W.run_wide_insurance(spark, odd_dir).collect())
    assert got == want


def test_providers_match_a_row_by_row_reading(spark, odd_dir, rows):
    want = Counter()
    for r in rows:
        c = csn(r)
        for n in range(1, 5):
            nm = r[f"ANES_STAFF{n}_NAME"]
            if blank(nm):
                continue
            ln, fn = rule(nm)
            want[(c, r["source_file"], n, "Anesthetist", nm, ln, fn, v(r[f"ANES_STAFF{n}_NPI"]), pts(r[f"ANES_STAFF{n}_START"]), pts(r[f"ANES_STAFF{n}_END"]))] += 1
        s = r["LOG_SURGEON_NAME"]
        if s is not None and "," in s and s.split(",", 1)[1].split():
            ln, fn = rule(s)
            want[(c, r["source_file"], 1, "Surgeon", s, ln, fn, v(r["LOG_SURGEON_NPI"]), None, None)] += 1
        want[(c, r["source_file"], 1, "Referring Provider", s, None, None, None, None, None)] += 1
    got = Counter(tuple(x) for x in W.run_wide_providers(spark, odd_dir).collect())
    assert got == want


def test_codes_match_a_row_by_row_reading(spark, odd_dir, rows):
    want = Counter()
    for r in rows:
        c, sf = csn(r), r["source_file"]
        if not blank(r["BILLING_CPT_PRIMARY_SECONDARY"]):
            want[(c, sf, "CPT", 1, r["BILLING_CPT_PRIMARY_SECONDARY"].strip(), None)] += 1
        pre = r["LOG_PREOP_DX"] or ""
        k = 0
        for part in pre.split(";"):
            for m in re.finditer(r"\[([^\]]*)\]", part):
                k += 1
                desc = part[:m.start()].strip() or None
                want[(c, sf, "PreDX", k, m.group(1).strip(), desc)] += 1
        if not blank(r["LOG_PREOP_DX_ICD10"]):
            items = [x.strip() for x in (r["LOG_POSTOP_DX_ICD10"] or "").split(",")]
            items = [x for x in items if x]
            for i, x in enumerate(items, 1):
                want[(c, sf, "ICD10", i, x, v(r["LOG_PREOP_DX"]))] += 1
        for n in range(1, 5):
            if not blank(r[f"BILLING_POSTOP_DIAG{n}"]):
                want[(c, sf, "PostDX", n, r[f"BILLING_POSTOP_DIAG{n}"].strip(), v(r[f"BILLING_POSTOP_DIAG_NAME{n}"]))] += 1
            if not blank(r[f"MEDICAL_HX_DX{n}"]):
                want[(c, sf, "HX", n, r[f"MEDICAL_HX_DX{n}"].strip(), v(r[f"MEDICAL_HX_DX_NAME{n}"]))] += 1
    got = Counter(tuple(x) for x in W.run_wide_codes(spark, odd_dir).collect())
    assert got == want


def _plan_id(client, parts):
    text = "".join(p or "" for p in parts).upper()
    product = 1
    for ch in text:
        if "A" <= ch <= "Z":
            product *= ord(ch) - 64
        elif "0" <= ch <= "9":
            product *= int(ch) + 1
    return client + str(product)[:8]


def test_plan_ids_match_exact_integer_products(spark, odd_dir, rows):
    want = Counter()
    for r in rows:
        for n in (1, 2, 3):
            p = f"INS{n}_"
            if blank(r[p + "CARRIER_NAME"]):
                continue
            zip5 = v(r[p + "CARRIER_ZIP_CODE"])
            parts = [v(r[p + "CARRIER_NAME"]), v(r[p + "BENEFIT_PLAN_NAME"]), v(r[p + "CARRIER_STREET1"]),
                     v(r[p + "CARRIER_CITY"]), v(r[p + "CARRIER_STATE"]), zip5[:5] if zip5 else None, "WIDE"]
            want[(csn(r), r["source_file"], n, _plan_id(r["source_file"].split("/")[2], parts))] += 1
    got = Counter(tuple(x) for x in W.run_assign_plan_ids(spark, odd_dir).collect())
    assert got == want
    # The rule's own example: payor A, plan b, address 1, location X, client T.
    assert _plan_id("T", ["A", "b", "1", "X"]) == "T96"


def test_encounter_upsert_equals_applying_rows_in_file_order(spark, odd_dir):
    from casewright.sources.tables import read_table

    wide = read_table(spark, odd_dir, "wide_rows")
    src = W.wide_encounter_rows(wide).where("_state_ok").collect()
    cols = W.UPSERT_ENCOUNTER_COLUMNS
    state = {}
    for r in sorted(src, key=lambda x: (x.CSR, x.SourceFile, x._row)):
        cur = state.get(r.CSN)
        row = {c: r[c] for c in cols}
        if cur is not None:
            row["CSR"] = cur["CSR"]
        state[r.CSN] = row
    want = Counter(tuple(v[c] for c in cols) for v in state.values())
    got = Counter(tuple(x) for x in W.run_upsert_encounters(spark, odd_dir).collect())
    assert got == want


def _styles(raw):
    text = raw.strip()
    if "," not in text:
        return {s: (text, None, None) for s in "abcd"}
    last, rest = text.split(",", 1)
    w = rest.split()
    first = w[0] if w else None
    out = {"a": (first, " ".join(w[1:]) or None), "b": (first, w[1] if len(w) > 1 else None),
           "c": ((" ".join(w[:-1]), w[-1]) if len(w) > 1 else (first, None)),
           "d": (" ".join(w[:-1] if w and len(w[-1]) == 1 else w) or None, None)}
    return {s: (last.strip(), f, m) for s, (f, m) in out.items()}


def test_name_styles_match_the_split_rules(spark, odd_dir, rows):
    names = set()
    for r in rows:
        for c in ["GUARANTOR_NAME"] + [f"INS{n}_SUBSCRIBER_NAME" for n in (1, 2, 3)]:
            if not blank(r[c]):
                names.add(r[c])
    want = {(raw, s): vals for raw in names for s, vals in _styles(raw).items()}
    got = {(x.Raw, x.Style): (x.Last, x.First, x.Middle) for x in W.run_standardize_names(spark, odd_dir).collect()}
    assert got == want
    assert _styles("Doe, Ann Marie K") == {"a": ("Doe", "Ann", "Marie K"), "b": ("Doe", "Ann", "Marie"),
                                          "c": ("Doe", "Ann Marie", "K"), "d": ("Doe", "Ann Marie", None)}


def _parse_any(text):
    t = text.strip()
    forms = [(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:?\d{2}|Z)?", lambda s: s[:10], "%Y-%m-%d"),
             (r"\d{1,2}/\d{1,2}/\d{4}", lambda s: s, "%m/%d/%Y"),
             (r"\d{8}", lambda s: s, "%Y%m%d"),
             (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", lambda s: s, "%Y-%m-%d %H:%M:%S")]
    for pattern, cut, fmt in forms:
        if re.fullmatch(pattern, t):
            try:
                return dt.datetime.strptime(cut(t), fmt).date()
            except ValueError:
                continue
    return None


def test_dates_parse_in_the_first_form_that_fits(spark, odd_dir, rows):
    ev = pq.read_table(os.path.join(odd_dir, "evidence_rows.parquet")).to_pylist()
    texts = {r[c] for r in ev for c in ("service_date", "dob")} | {r[c] for r in rows for c in ("AN_DATE", "BIRTH_DATE")}
    want = {}
    for t in texts:
        if t is None:
            continue
        d = _parse_any(t)
        want[t] = (d, d.strftime("%Y%m%d") if d else None, d.strftime("%m/%d/%Y") if d else None)
    got = {x.Raw: (x.Parsed, x.Ymd, x.Mdy) for x in W.run_standardize_dates(spark, odd_dir).collect()
           if x.Raw is not None}
    assert got == want


def test_conformed_text_is_cleaned_and_cut_to_width(spark, odd_dir):
    widths = {"LName": 50, "FName": 50, "Zip": 10, "State": 2}
    cols = ["CSN", "SourceFile", "LName", "FName", "Zip", "State", "PrimaryProcedure"]

    def clean(c, x):
        return None if x is None else x.replace("|", "").replace("^", " ").strip()[:widths.get(c, 255)]

    src = W.run_wide_encounters(spark, odd_dir).select(*cols).collect()
    want = Counter(tuple(clean(c, r[c]) for c in cols) for r in src)
    got = Counter(tuple(x) for x in W.run_conform_to_schema(spark, odd_dir).collect())
    assert got == want
    assert any(len(r.PrimaryProcedure or "") > 50 for r in src)
