"""Report feed: encounter, guarantor, insurance, provider and code tables from converted reports.

Fields are found by their labels and by anchor lines; every extractor
works on a report's own line array, so the whole feed is row-local and
scales with the number of reports.  Client is the second segment of the
path and the case number is client + `REPORT` + the Contact Serial#.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewright.functions.common import digits_only, empty_to_null
from casewright.functions.dates import hhmm_on, parse_mdy
from casewright.functions.names import first_word_after_comma, last_name, rest_after_comma, words
from casewright.operators.merge import ORDER, merge_latest, with_order
from casewright.sources.report_text import first_index, is_line, line_after, report_base, report_pages, section, starts
from casewright.sources.tables import Tables

HEADINGS = ["Other Medical History", "Revision History", "Date Time Event", "Staff", "Final Anesthesia Type",
            "Procedure [Code]", "Case Summary", "Plan Summary", "Diagnosis [Codes]"]
EVENT_LINE = r"^\s*(?:(\d{1,2}/\d{1,2}/\d{4})\s+)?(\d{4})\s+(.*?)\s*$"
STAFF_LINE = r"^\s*([^,]+),\s*([^,]+),\s*(.+?)\s+(\d{4})(?:\s+(\d{4}))?\s+\S\s*$"
CODE_ROW = "struct<CSN:string,SourceFile:string,Type:string,Rank:int,Code:string,Description:string>"


def _label(lines: Column, label: str) -> Column:
    """Text after `label` on the first line containing it, trimmed."""
    esc = label.replace("[", r"\[").replace("]", r"\]")
    line = F.get(F.filter(lines, lambda l: l.contains(label)), 0)
    return empty_to_null(F.trim(F.regexp_extract(line, esc + r"[ \t]*(.*)$", 1)))


def _dos(lines: Column) -> Column:
    return parse_mdy(_label(lines, "Encounter Date:"))


# ---------------------------------------------------------------- events

def event_lines(b: DataFrame) -> Column:
    """Array of (Seq, date text, HHmm, Label) for the event section of each report."""
    lines = F.col("lines")
    start = first_index(lines, is_line("Date Time Event"))
    stop = first_index(lines, lambda l: F.trim(l).isin("Transfer of Care & Report Given", "Baby Delivered")
                       | F.trim(l).rlike(r"^(\d{1,2}/\d{1,2}/\d{4}\s+)?\d{4}\s+(Transfer of Care & Report Given|Baby Delivered)$"),
                       start)
    body = F.when(start.isNull() | F.col("raw").contains("No anesthesia events file"), F.array().cast("array<string>")
                  ).otherwise(F.slice(lines, start + 1, F.coalesce(stop, F.size(lines) + 1) - start))
    ev = F.filter(body, lambda l: l.rlike(EVENT_LINE))
    return F.transform(ev, lambda l, i: F.struct(
        (i + 1).alias("Seq"), F.regexp_extract(l, EVENT_LINE, 1).alias("d"),
        F.regexp_extract(l, EVENT_LINE, 2).alias("t"), F.regexp_extract(l, EVENT_LINE, 3).alias("Label")))


def carried_events(b: DataFrame) -> Column:
    """Events with the last seen date carried forward, as (Seq, EventTime, Label)."""
    init = F.struct(F.array().cast("array<struct<Seq:int,EventTime:timestamp_ntz,Label:string>>").alias("out"),
                    F.lit(None).cast("date").alias("day"))

    def step(acc, e):
        day = F.coalesce(F.when(e["d"] != "", F.try_to_date(e["d"], "M/d/yyyy")), acc["day"])
        row = F.struct(e["Seq"].cast("int").alias("Seq"), hhmm_on(day, e["t"]).alias("EventTime"),
                       F.trim(e["Label"]).alias("Label"))
        return F.struct(F.concat(acc["out"], F.array(row)).alias("out"), day.alias("day"))

    return F.aggregate(event_lines(b), init, step, lambda acc: acc["out"])


def _last_event(ev: Column, labels) -> Column:
    hits = F.filter(ev, lambda e: e["Label"].isin(*labels) & e["EventTime"].isNotNull())
    return F.try_element_at(hits, F.lit(-1))["EventTime"]


def carry_event_dates(report_texts: DataFrame) -> DataFrame:
    b = report_base(report_texts)
    return (b.select("SourceFile", F.explode(carried_events(b)).alias("e"))
            .select("SourceFile", F.col("e.Seq").alias("Seq"), F.col("e.EventTime").alias("EventTime"),
                    F.col("e.Label").alias("Label")))


# ---------------------------------------------------------------- staff

def staff_lines(b: DataFrame) -> Column:
    """Staff lines as (Rank, last, first, role, start HHmm, stop HHmm)."""
    lines = F.col("lines")
    s = first_index(lines, is_line("Staff"))
    first = s + 3
    bad = first_index(lines, lambda l: ~l.rlike(STAFF_LINE), first - 1)
    n = F.coalesce(bad, F.size(lines) + 1) - first
    body = F.when(s.isNull() | F.col("raw").contains("No responsible staff documented"),
                  F.array().cast("array<string>")).otherwise(F.slice(lines, first, F.greatest(n, F.lit(0))))
    return F.transform(body, lambda l, i: F.struct(
        (i + 1).alias("Rank"), F.trim(F.regexp_extract(l, STAFF_LINE, 1)).alias("last"),
        F.trim(F.regexp_extract(l, STAFF_LINE, 2)).alias("first"), F.trim(F.regexp_extract(l, STAFF_LINE, 3)).alias("role"),
        F.regexp_extract(l, STAFF_LINE, 4).alias("t0"), empty_to_null(F.regexp_extract(l, STAFF_LINE, 5)).alias("t1")))


def rolled_shifts(staff: Column, dos: Column, case_stop: Column) -> Column:
    """Date each shift from an anchor that starts at DOS 00:00 and moves to each shift's end.

    A stop before its start gains a day; a start before the anchor moves
    both by a day; a missing stop takes the case's stop, and the next anchor
    is then the shift's start.
    """
    one_day = F.expr("INTERVAL 1 DAY")
    init = F.struct(F.array().cast("array<struct<Rank:int,StartTime:timestamp_ntz,StopTime:timestamp_ntz>>").alias("out"),
                    F.to_timestamp_ntz(F.date_format(dos, "yyyy-MM-dd")).alias("anchor"))

    def step(acc, s):
        day = F.to_date(acc["anchor"])
        start = hhmm_on(day, s["t0"])
        stop0 = hhmm_on(day, s["t1"])
        stop1 = F.when(stop0 < start, stop0 + one_day).otherwise(stop0)
        late = start < acc["anchor"]
        start2 = F.when(late, start + one_day).otherwise(start)
        stop2 = F.when(late, stop1 + one_day).otherwise(stop1)
        stop3 = F.when(s["t1"].isNull(), case_stop).otherwise(stop2)
        nxt = F.when(s["t1"].isNull(), start2).otherwise(stop2)
        row = F.struct(s["Rank"].cast("int").alias("Rank"), start2.alias("StartTime"), stop3.alias("StopTime"))
        return F.struct(F.concat(acc["out"], F.array(row)).alias("out"), F.coalesce(nxt, acc["anchor"]).alias("anchor"))

    return F.aggregate(staff, init, step, lambda acc: acc["out"])


STOP_LABELS = ["Anesthesia Stop", "Transfer of Care & Report Given", "Stop Data Collection"]


def _staged_staff(b: DataFrame) -> DataFrame:
    """Reports with the staff lines and the case stop computed once."""
    s1 = b.select("*", staff_lines(b).alias("_staff"), carried_events(b).alias("_ev"))
    s2 = s1.select("*", _last_event(F.col("_ev"), STOP_LABELS).alias("_stop"))
    return s2.select("*", rolled_shifts(F.col("_staff"), _dos(F.col("lines")), F.col("_stop")).alias("_shifts"))


def roll_shift_times(report_texts: DataFrame) -> DataFrame:
    b = _staged_staff(report_base(report_texts))
    return (b.select("SourceFile", F.explode("_shifts").alias("s"))
            .select("SourceFile", F.col("s.Rank").alias("Rank"), F.col("s.StartTime").alias("StartTime"),
                    F.col("s.StopTime").alias("StopTime")))


PROVIDER_COLUMNS = ["CSN", "SourceFile", "Rank", "TypeProvider", "RawNameProvider", "LNameProvider",
                    "FNameProvider", "Role", "StartTime", "StopTime"]


def report_providers(report_texts: DataFrame) -> DataFrame:
    b = _staged_staff(report_base(report_texts))
    staff = F.col("_staff")
    shifts = F.col("_shifts")
    anes = F.transform(F.arrays_zip(staff.alias("s"), shifts.alias("t")), lambda z: F.struct(
        z["s"]["Rank"].cast("int").alias("Rank"), F.lit("Anesthetist").alias("TypeProvider"),
        F.concat(z["s"]["last"], F.lit(", "), z["s"]["first"]).alias("RawNameProvider"),
        z["s"]["last"].alias("LNameProvider"), z["s"]["first"].alias("FNameProvider"), z["s"]["role"].alias("Role"),
        z["t"]["StartTime"].alias("StartTime"), z["t"]["StopTime"].alias("StopTime")))

    def labelled(kind, label):
        text = _label(F.col("lines"), label)
        parts = F.split(text, ",")
        ln = F.trim(F.get(parts, 0))
        fn = empty_to_null(F.trim(F.get(parts, 1)))
        none = F.lit(None)
        return F.when(text.isNotNull(), F.array(F.struct(
            F.lit(1).alias("Rank"), F.lit(kind).alias("TypeProvider"),
            F.concat_ws(", ", ln, fn).alias("RawNameProvider"), ln.alias("LNameProvider"), fn.alias("FNameProvider"),
            none.cast("string").alias("Role"), none.cast("timestamp_ntz").alias("StartTime"),
            none.cast("timestamp_ntz").alias("StopTime")))).otherwise(F.array())

    allp = F.concat(anes, labelled("Surgeon", "Surgeon:"), labelled("Responsible Provider", "Responsible Provider:"))
    return b.select("CSN", "SourceFile", F.explode(allp).alias("p")).select("CSN", "SourceFile", "p.*")


# ---------------------------------------------------------------- codes

def _codes(kind: str, items: Column) -> Column:
    """(code, description) items to ranked code structs."""
    return F.transform(items, lambda x, i: F.struct(F.lit(kind).alias("Type"), (i + 1).cast("int").alias("Rank"),
                                                     x["Code"].alias("Code"), x["Description"].alias("Description")))


def procedure_items(lines: Column) -> Column:
    body = section(lines, is_line("Procedure [Code]"), [is_line("Diagnosis [Codes]")])
    text = F.array_join(body, " ")
    pieces = F.split(text, r"\]")
    items = F.transform(pieces, lambda p, i: F.when(i < F.size(pieces) - 1, F.concat(p, F.lit("]"))).otherwise(p))
    items = F.filter(items, lambda t: F.trim(t) != "")

    def one(t):
        has = t.contains("[")
        code = F.when(has, empty_to_null(F.trim(F.regexp_extract(t, r"\[([^\]]*)\]?", 1))))
        desc = F.when(has, F.substring_index(t, "[", 1)).otherwise(t)
        return F.struct(code.alias("Code"), F.trim(F.regexp_replace(desc, r"\s+", " ")).alias("Description"))

    return F.transform(items, one)


def report_procedures(report_texts: DataFrame) -> DataFrame:
    b = report_base(report_texts)
    return (b.select("CSN", "SourceFile", F.explode(_codes("CPT", procedure_items(F.col("lines")))).alias("c"))
            .select("CSN", "SourceFile", "c.*"))


def report_diagnoses(report_texts: DataFrame) -> DataFrame:
    b = report_base(report_texts)
    ends = [is_line(h) for h in HEADINGS if h != "Diagnosis [Codes]"]
    body = section(F.col("lines"), is_line("Diagnosis [Codes]"), ends)
    body = F.when(F.col("raw").contains("No diagnosis recorded"), F.array().cast("array<string>")).otherwise(body)
    per_line = F.transform(F.filter(body, lambda l: l.contains("[")), lambda l: F.transform(
        F.filter(F.transform(F.split(F.regexp_extract(l, r"\[([^\]]*)\]", 1), ","), lambda c: F.trim(c)),
                 lambda c: c != ""),
        lambda c: F.struct(c.alias("Code"), F.trim(F.substring_index(l, "[", 1)).alias("Description"))))
    items = F.array_distinct(F.flatten(per_line))
    return (b.select("CSN", "SourceFile", F.explode(_codes("DX", items)).alias("c"))
            .select("CSN", "SourceFile", "c.*"))


def report_history(report_texts: DataFrame) -> DataFrame:
    b = report_base(report_texts)
    ends = [is_line(h) for h in HEADINGS if h != "Other Medical History"]
    body = section(F.col("lines"), is_line("Other Medical History"), ends)
    items = F.transform(F.filter(F.transform(body, lambda l: F.trim(l)), lambda l: l != ""),
                        lambda l: F.struct(F.lit(None).cast("string").alias("Code"), l.alias("Description")))
    return (b.select("CSN", "SourceFile", F.explode(_codes("HX", items)).alias("c"))
            .select("CSN", "SourceFile", "c.*"))


# ---------------------------------------------------------------- encounters

ENCOUNTER_COLUMNS = ["CSN", "Client", "SourceFile", "CSR", "MRN", "Facility", "Room", "LName", "FName", "MName",
                     "Sex", "DOB", "PatientClass", "ASAScore", "DOS", "PrimaryProcedure", "AnesthesiaType",
                     "AnesthesiaStart", "InductionDT", "EpiduralToCSectionDT", "AnesthesiaStop", "PainBlock",
                     "SurgeonRequestedBlock", "Emergency"]


def report_encounters(report_texts: DataFrame) -> DataFrame:
    b = report_base(report_texts)
    lines = F.col("lines")
    # Values read more than once are computed in their own step, so each
    # report's lines are scanned once per field rather than once per use.
    staged = b.select("*", carried_events(b).alias("_ev"), procedure_items(lines).alias("_proc"),
                      F.filter(lines, lambda l: l.contains("post-op pain")).alias("_pain"),
                      _label(lines, "Location:").alias("_loc"),
                      line_after(lines, is_line("Patient Name")).alias("_name"))
    staged = staged.select("*", words(rest_after_comma(F.col("_name"))).alias("_w"))
    loc, name, w = F.col("_loc"), F.col("_name"), F.col("_w")
    ev = F.col("_ev")
    pain_lines = F.col("_pain")
    return staged.select(
        "CSN", "Client", "SourceFile", "CSR",
        empty_to_null(F.regexp_extract(_label(lines, "MRN:"), r"^(\S*)", 1)).alias("MRN"),
        F.trim(F.substring_index(loc, "/", -1)).alias("Facility"),
        F.when(loc.contains("/"), empty_to_null(F.trim(F.substring_index(loc, "/", 1)))).alias("Room"),
        empty_to_null(last_name(name)).alias("LName"),
        F.get(w, 0).alias("FName"),
        empty_to_null(F.array_join(F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))), " ")).alias("MName"),
        empty_to_null(F.trim(line_after(lines, is_line("Sex")))).alias("Sex"),
        parse_mdy(line_after(lines, is_line("DOB"))).alias("DOB"),
        empty_to_null(F.trim(F.regexp_extract(F.col("raw"), r"Patient Class:[ \t]*(.*?)[ \t]*Unit", 1))).alias("PatientClass"),
        _label(lines, "ASA status:").alias("ASAScore"),
        _dos(lines).alias("DOS"),
        F.get(F.col("_proc"), 0)["Description"].alias("PrimaryProcedure"),
        empty_to_null(F.trim(line_after(lines, is_line("Final Anesthesia Type")))).alias("AnesthesiaType"),
        _last_event(ev, ["Anesthesia Start"]).alias("AnesthesiaStart"),
        _last_event(ev, ["Induction"]).alias("InductionDT"),
        _last_event(ev, ["Epidural to C-Section"]).alias("EpiduralToCSectionDT"),
        _last_event(ev, STOP_LABELS).alias("AnesthesiaStop"),
        F.when(F.size(pain_lines) > 0, 1).otherwise(0).alias("PainBlock"),
        F.when(F.exists(pain_lines, lambda l: l.contains("surgeon's request")), 1).otherwise(0).alias("SurgeonRequestedBlock"),
        F.when(F.col("raw").contains("Emergent"), 1).otherwise(0).alias("Emergency"),
    )


def latest_report_encounters(report_texts: DataFrame) -> DataFrame:
    """One row per CSN: the latest report version by (modified, path)."""
    e = with_order(report_encounters(report_texts), "CSR", "SourceFile")
    return merge_latest(None, e, ["CSN"]).select(*ENCOUNTER_COLUMNS)


# ---------------------------------------------------------------- guarantor, address, phones

def _split_two(line: Column, second_label: str) -> tuple[Column, Column]:
    """For 'A: x    B: y' lines: (x, y)."""
    first = F.trim(F.regexp_extract(line, r"^[^:]*:\s*(.*?)\s*" + second_label + r"\s*:", 1))
    second = F.trim(F.regexp_extract(line, second_label + r"\s*:\s*(.*)$", 1))
    return empty_to_null(first), empty_to_null(second)


CITY_STATE_ZIP = r"^\s*(.*?),?\s+([A-Za-z]{2})\s+(\d{5}(?:-\d{4})?)\s*$"


def report_guarantors(report_texts: DataFrame) -> DataFrame:
    b = report_base(report_texts)
    lines = F.col("lines")
    g = first_index(lines, starts("Guarantor:"))
    gl = F.get(lines, g - 1)
    al = F.get(lines, g)
    csz = F.get(lines, g + 1)
    rl = F.get(lines, g + 2)
    emp = F.get(F.filter(lines, lambda l: F.trim(l).startswith("Employer:")), 0)
    name, dob = _split_two(gl, "DOB")
    addr, sex = _split_two(al, "Sex")
    rel, phone = _split_two(rl, "Primary Phone")
    employer, _ = _split_two(emp, "Status")
    return b.where(g.isNotNull()).select(
        "CSN", "SourceFile",
        empty_to_null(last_name(name)).alias("GuarantorLName"), first_word_after_comma(name).alias("GuarantorFName"),
        parse_mdy(dob).alias("GuarantorDOB"), addr.alias("GuarantorAddress"), sex.alias("GuarantorSex"),
        empty_to_null(F.regexp_extract(csz, CITY_STATE_ZIP, 1)).alias("GuarantorCity"),
        empty_to_null(F.regexp_extract(csz, CITY_STATE_ZIP, 2)).alias("GuarantorState"),
        empty_to_null(F.regexp_extract(csz, CITY_STATE_ZIP, 3)).alias("GuarantorZip"),
        rel.alias("GuarantorRelationship"), digits_only(phone).alias("GuarantorHomePhone"),
        employer.alias("GuarantorEmployer"))


def read_city_state_zip(lines: Column) -> tuple[Column, Column, Column]:
    """City, state and zip read from the right of wrapped address lines."""
    joined = F.array_join(lines, "\u0001")
    text = F.trim(F.regexp_replace(F.regexp_replace(joined, "-\u0001", "-"), "\u0001", " "))
    toks = F.filter(F.split(text, r"\s+"), lambda t: t != "")
    n = F.size(toks)
    last = F.try_element_at(toks, F.lit(-1))
    has_zip = (n > 0) & last.rlike(r"^\d{5}(-\d{4})?$")
    zip_ = F.when(has_zip, last)
    rest = F.when(has_zip, F.slice(toks, 1, F.greatest(n - 1, F.lit(0)))).otherwise(toks)
    m = F.size(rest)
    st_tok = F.try_element_at(rest, F.lit(-1))
    has_state = (m > 0) & st_tok.rlike(r"^[A-Za-z]{2}$")
    state = F.when(has_state, st_tok)
    city_toks = F.when(has_state, F.slice(rest, 1, F.greatest(m - 1, F.lit(0)))).otherwise(rest)
    city = empty_to_null(F.regexp_replace(F.array_join(city_toks, " "), ",$", ""))
    return city, state, zip_


def standardize_addresses(report_texts: DataFrame) -> DataFrame:
    b = report_base(report_texts)
    block = section(F.col("lines"), is_line("Address"), [is_line("Phone")])
    city, state, zip_ = read_city_state_zip(F.slice(block, 2, F.greatest(F.size(block) - 1, F.lit(0))))
    return b.select("SourceFile", empty_to_null(F.trim(F.get(block, 0))).alias("Street"),
                    city.alias("City"), state.alias("State"), zip_.alias("Zip"))


def report_phones(report_texts: DataFrame) -> DataFrame:
    b = report_base(report_texts)
    block = section(F.col("lines"), is_line("Phone"), [is_line("Case Summary")])

    def pick(tag):
        return digits_only(F.regexp_replace(F.get(F.filter(block, lambda l: l.contains(tag)), 0), r"\(" + tag[1:-1] + r"\)", ""))

    return b.select(F.lit("report").alias("Source"), F.col("SourceFile").alias("SourceKey"),
                    pick("(Home)").alias("HomePhone"), pick("(Mobile)").alias("MobilePhone"))


def standardize_phones(report_texts: DataFrame, wide_rows: DataFrame) -> DataFrame:
    wide = wide_rows.select(F.lit("wide").alias("Source"),
                            F.concat(F.col("source_file"), F.lit("#"), F.col("row_in_file").cast("string")).alias("SourceKey"),
                            digits_only(F.col("HOME_PHONE")).alias("HomePhone"),
                            digits_only(F.col("MOBILE_PHONE")).alias("MobilePhone"))
    return report_phones(report_texts).unionByName(wide)


# ---------------------------------------------------------------- insurance

def report_insurance(report_texts: DataFrame) -> DataFrame:
    """One row per coverage block of the table text; none when there is no active coverage.

    A block is the payor line (cells split on two or more spaces), address
    lines, the subscriber header and line, and a `Relationship:` line.  A
    third payor cell is the group number and is also appended to the plan
    name; the first two blocks otherwise take the header group number unless
    it is N/A.
    """
    b = report_base(report_texts)
    tl = F.split(F.col("table_text"), "\r\n", -1)
    body = section(tl, starts("Employer/Plan Group"),
                   [starts("Payor Plan Insurance Group"), starts("Anesthesia Record ID")])
    header_group = F.trim(F.regexp_extract(F.col("table_text"), r"Employer/Plan Group\s+([^\r\n]*)", 1))
    text = F.array_join(body, "\n")
    pattern = r"(?s)(.*?)\n?Relationship:[ \t]*([^\n]*)(?:\n|$)"
    blocks = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), 1).alias("body"),
                          F.regexp_extract_all(text, F.lit(pattern), 2).alias("rel"))
    blocks = F.when(F.col("table_text").contains("Patient has no active insurance coverage"),
                    F.array()).otherwise(blocks)
    x = b.select("CSN", "SourceFile", header_group.alias("_hg"), F.posexplode(blocks).alias("_pos", "blk"))
    bl = F.filter(F.split(F.col("blk.body"), "\n"), lambda l: F.trim(l) != "")
    cells = F.split(F.trim(F.get(bl, 0)), r"\s{2,}")
    hdr = first_index(bl, lambda l: F.trim(l).startswith("Subscriber Name"))
    addr_lines = F.slice(bl, 2, F.greatest(F.coalesce(hdr, F.size(bl) + 1) - 2, F.lit(0)))
    city, state, zip_ = read_city_state_zip(F.slice(addr_lines, F.greatest(F.size(addr_lines), F.lit(1)), 1))
    street = empty_to_null(F.array_join(F.slice(addr_lines, 1, F.greatest(F.size(addr_lines) - 1, F.lit(0))), " "))
    sub = F.split(F.trim(F.get(bl, hdr)), r"\s{2,}")
    sub_name = F.get(sub, 0)
    third = empty_to_null(F.trim(F.get(cells, 2)))
    plan = empty_to_null(F.trim(F.get(cells, 1)))
    rank = F.col("_pos") + 1
    group = F.coalesce(third, F.when((rank <= 2) & (F.upper(F.col("_hg")) != "N/A"), empty_to_null(F.col("_hg"))))
    sw = words(rest_after_comma(sub_name))
    return x.select(
        "CSN", "SourceFile", rank.cast("int").alias("Rank"),
        empty_to_null(F.trim(F.get(cells, 0))).alias("PayorName"),
        F.when(third.isNotNull(), F.concat_ws(" ", plan, third)).otherwise(plan).alias("PlanName"),
        group.alias("GroupNumber"), street.alias("PayorAddress"), city.alias("PayorCity"),
        state.alias("PayorState"), zip_.alias("PayorZip"),
        empty_to_null(last_name(sub_name)).alias("SubscriberLName"), F.get(sw, 0).alias("SubscriberFName"),
        empty_to_null(F.array_join(F.slice(sw, 2, F.greatest(F.size(sw) - 1, F.lit(0))), " ")).alias("SubscriberMName"),
        parse_mdy(F.get(sub, 1)).alias("SubscriberDOB"),
        empty_to_null(F.trim(F.get(sub, 2))).alias("SubscriberNumber"),
        empty_to_null(F.trim(F.col("blk.rel"))).alias("RelationshipToPatient"))


# ---------------------------------------------------------------- runners

def _rt(spark, tables_dir):
    return Tables(spark, tables_dir).report_texts


def run_report_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_pages(_rt(spark, tables_dir))


def run_report_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_encounters(_rt(spark, tables_dir))


def run_report_guarantors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_guarantors(_rt(spark, tables_dir))


def run_report_insurance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_insurance(_rt(spark, tables_dir))


def run_report_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_providers(_rt(spark, tables_dir)).select(*PROVIDER_COLUMNS)


def run_report_procedures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_procedures(_rt(spark, tables_dir))


def run_report_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_diagnoses(_rt(spark, tables_dir))


def run_report_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_history(_rt(spark, tables_dir))


def run_carry_event_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return carry_event_dates(_rt(spark, tables_dir))


def run_roll_shift_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roll_shift_times(_rt(spark, tables_dir))


def run_standardize_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standardize_addresses(_rt(spark, tables_dir))


def run_standardize_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return standardize_phones(t.report_texts, t.wide_rows)
