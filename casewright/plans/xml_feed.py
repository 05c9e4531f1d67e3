"""XML case feed: encounters, providers, codes, follow-ups, rounding visits and attachments.

Documents are parsed once into a struct per file (see sources.xml_cases)
and every extractor is a projection or an `explode` of that struct, so the
feed is row-local.  Client is the second segment of the file path and the
case number is client + case-id.  Times are wall-clock: any UTC offset in
the text is ignored.  Re-sent versions of a case are separate files and
give their own rows; the merges keep the latest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewright import DEFAULT_AS_OF
from casewright.functions.common import as_of_ts, basename, digits_only, empty_to_null, path_segment
from casewright.functions.dates import parse_ts
from casewright.operators.merge import merge_latest, with_order
from casewright.plans.files import ledger_rows
from casewright.sources.outputs import store_aside
from casewright.sources.tables import Tables
from casewright.sources.xml_cases import ATTACHMENTS, VALUES, VISITS, good_cases, parse_cases


class _CaseInfo:
    """Lazy reference to fields of the parsed case-info struct column `c`."""

    def __getitem__(self, name: str) -> Column:
        return F.col("c")[name]


C = _CaseInfo()
KNOWN_KEYS = ["phone", "pt_address_1", "pt_address_2", "pt_city", "pt_state_territory", "pt_postal_code",
              "pt_marital_status", "gt_last_name", "gt_first_name", "gt_middle_name", "gt_date_of_birth",
              "gt_gender", "gt_relationship_to_patient", "gt_employer_name"]


def _pairs() -> Column:
    return F.coalesce(C["demographics-and-insurance-data"]["demographics-and-insurance-datum"], F.array())


def key_value(key: str) -> Column:
    """Value of the last pair with `key`; '' when that pair has no value; null when the key is absent."""
    last = F.try_element_at(F.filter(_pairs(), lambda p: p["key"] == key), F.lit(-1))
    return F.when(last.isNotNull(), F.coalesce(last["value"], F.lit("")))


def _events() -> Column:
    return F.coalesce(C["events"]["key-events"]["key-event"], F.array())


def milestone(sysid: str) -> Column:
    last = F.try_element_at(F.filter(_events(), lambda e: e["sysid"] == sysid), F.lit(-1))
    return parse_ts(last["performed-at"])


def _groups() -> Column:
    sections = F.coalesce(C["case-items"]["section"], F.array())
    return F.flatten(F.transform(sections, lambda s: F.coalesce(s["group"], F.array())))


def _group_codes(g: Column) -> Column:
    """All associated codes under a group, in case-item order (direct codes, then value-set codes)."""
    items = F.coalesce(g["case-item"], F.array())
    per_item = F.transform(items, lambda it: F.concat(
        F.coalesce(it["associated-code"], F.array()),
        F.flatten(F.transform(F.coalesce(it["associated-value-sets"]["associated-value-set"], F.array()),
                              lambda vs: F.coalesce(vs["associated-codes"]["associated-code"], F.array())))))
    return F.flatten(per_item)


def _labelled(label: str) -> Column:
    return F.filter(_groups(), lambda g: g["_sys-label"] == label)


XML_ENCOUNTER_COLUMNS = ["CSN", "Client", "SourceFile", "CSR", "MRN", "LName", "FName", "MName", "DOB", "Email",
                         "Sex", "HomePhone", "Address", "City", "State", "Zip", "GuarantorLName", "GuarantorFName",
                         "AnesthesiaStart", "InductionDT", "AnesthesiaStop", "AnesthesiaType", "Room", "Facility",
                         "PrimaryProcedure", "ASAScore", "PatientClass", "SurgeryLocation1", "SurgeryLocation2",
                         "Emergency"]


def xml_encounter_rows(xml_cases: DataFrame) -> DataFrame:
    """Encounter columns plus DOS (the scheduled day) for downstream reports."""
    b = good_cases(xml_cases)
    pt = C["patient"]
    position = F.get(_labelled("Position"), 0)
    pos_codes = _group_codes(position)
    return b.select(
        "CSN", "Client", "SourceFile", F.col("modified").alias("CSR"),
        pt["patient-number"].alias("MRN"), pt["last-name"].alias("LName"), pt["first-name"].alias("FName"),
        pt["middle-name"].alias("MName"), F.try_to_date(pt["date-of-birth"], "yyyy-MM-dd").alias("DOB"),
        pt["email"].alias("Email"), C["sex"].alias("Sex"), digits_only(key_value("phone")).alias("HomePhone"),
        key_value("pt_address_1").alias("Address"), key_value("pt_city").alias("City"),
        key_value("pt_state_territory").alias("State"), key_value("pt_postal_code").alias("Zip"),
        key_value("gt_last_name").alias("GuarantorLName"), key_value("gt_first_name").alias("GuarantorFName"),
        milestone("anesthesia_start").alias("AnesthesiaStart"), milestone("induction").alias("InductionDT"),
        milestone("anesthesia_stop").alias("AnesthesiaStop"),
        F.get(C["anesthetic-types"]["anesthetic-type"], 0)["sysid"].alias("AnesthesiaType"),
        C["operating-room"]["sysid"].alias("Room"), C["operating-room"]["location"]["name"].alias("Facility"),
        C["scheduled-procedure"].alias("PrimaryProcedure"), C["asa-classification"]["class"].alias("ASAScore"),
        C["in-out-status"].alias("PatientClass"),
        F.get(pos_codes, 0)["name"].alias("SurgeryLocation1"), F.get(pos_codes, 1)["name"].alias("SurgeryLocation2"),
        F.when(C["emergency"] == "Yes", 1).otherwise(0).alias("Emergency"),
        F.to_date(parse_ts(C["scheduled-at"])).alias("DOS"))


def xml_encounters(xml_cases: DataFrame) -> DataFrame:
    return xml_encounter_rows(xml_cases).select(*XML_ENCOUNTER_COLUMNS)


def xml_quarantine(xml_cases: DataFrame) -> DataFrame:
    return parse_cases(xml_cases).select(F.col("SourceFile").alias("file_path"), "modified", "ok", "reason")


def pivot_key_values(xml_cases: DataFrame) -> DataFrame:
    return good_cases(xml_cases).select("SourceFile", *[key_value(k).alias(k) for k in KNOWN_KEYS])


def pivot_milestones(xml_cases: DataFrame) -> DataFrame:
    return good_cases(xml_cases).select(
        "SourceFile", "CSN", milestone("anesthesia_start").alias("AnesthesiaStart"),
        milestone("induction").alias("InductionDT"), milestone("anesthesia_stop").alias("AnesthesiaStop"))


def keyword_flags(xml_cases: DataFrame) -> DataFrame:
    """Pain-block, surgeon-requested-block and emergency flags per case file."""
    first_lines = F.transform(F.coalesce("found", F.array()), lambda v: F.substring_index(v, "\n", 1))
    pain = F.exists(first_lines, lambda l: l.rlike("Post-op +Pain +Mgmt"))
    request = F.exists(first_lines, lambda l: l.rlike("^.*surg. +request"))
    return good_cases(xml_cases, anywhere=VALUES).select(
        "SourceFile", "CSN", F.when(pain, 1).otherwise(0).alias("PainBlock"),
        F.when(request, 1).otherwise(0).alias("SurgeonRequestedBlock"),
        F.when(C["emergency"] == "Yes", 1).otherwise(0).alias("Emergency"))


PROVIDER_COLUMNS = ["CSN", "SourceFile", "Rank", "TypeProvider", "RawNameProvider", "LNameProvider",
                    "FNameProvider", "NPIProvider", "StartTime", "StopTime"]


def _person(rank, kind, user, npi, start, stop) -> Column:
    ln, fn = user["last-name"], user["first-name"]
    return F.struct(rank.cast("int").alias("Rank"), F.lit(kind).alias("TypeProvider"),
                    F.concat_ws(", ", ln, fn).alias("RawNameProvider"), ln.alias("LNameProvider"),
                    fn.alias("FNameProvider"), empty_to_null(F.trim(npi)).alias("NPIProvider"),
                    start.alias("StartTime"), stop.alias("StopTime"))


def xml_providers(xml_cases: DataFrame) -> DataFrame:
    none_ts = F.lit(None).cast("timestamp_ntz")
    assigns = F.coalesce(C["assignments"]["assignment"], F.array())
    anes = F.transform(assigns, lambda a, i: _person(
        i + 1, "Anesthetist", a["assignee"]["user"], a["assignee"]["user"]["national-provider-id"],
        parse_ts(a["start-time"]), parse_ts(a["end-time"])))
    surgeon = F.get(C["surgeons"]["surgeon"], 0)
    surg = F.when(surgeon.isNotNull(), F.array(_person(F.lit(1), "Surgeon", surgeon, F.lit(None).cast("string"),
                                                       none_ts, none_ts))).otherwise(F.array())
    user = C["provider"]["user"]
    resp = F.when(user.isNotNull(), F.array(_person(F.lit(1), "Responsible Provider", user,
                                                    user["national-provider-id"], none_ts, none_ts))).otherwise(F.array())
    return (good_cases(xml_cases).select("CSN", "SourceFile", "Client", F.explode(F.concat(anes, surg, resp)).alias("p"))
            .select("CSN", "SourceFile", "Client", "p.*"))


CODE_COLUMNS = ["CSN", "SourceFile", "Type", "Rank", "Code", "Description", "Value"]


def _code(kind, rank, code, desc, value=None) -> Column:
    return F.struct(F.lit(kind).alias("Type"), rank.cast("int").alias("Rank"), code.cast("string").alias("Code"),
                    desc.cast("string").alias("Description"),
                    (value if value is not None else F.lit(None)).cast("string").alias("Value"))


def _elements(label: str) -> Column:
    """The labelled elements of a case, at any depth."""
    return F.filter(F.coalesce("coded.labelled", F.array()), lambda e: e["label"] == label)


def xml_procedure_codes(xml_cases: DataFrame) -> DataFrame:
    """CPT, Block, Event and Technique rows; an incomplete block gives no Block row but uses up its rank."""
    cpt_rows = F.transform(F.coalesce("coded.cpts", F.array()), lambda c, i: _code(
        "CPT", i + 1, c["code"], F.concat_ws(" ", c["name"], c["description"])))
    blocks = _elements("Block")
    whole = lambda e: (e["code"] != "") & (F.get(e["codes"], 0)["name"] != "") & (e["value"] != "")
    block_rows = F.transform(blocks, lambda e, i: F.when(
        whole(e), _code("Block", i + 1, e["code"], F.get(e["codes"], 0)["name"], e["value"])))
    event_rows = F.transform(blocks, lambda e, i: F.when(
        F.size(e["codes"]) > 1, _code("Event", i + 1, F.get(e["codes"], 1)["code"], F.get(e["codes"], 1)["name"])))
    guided = F.transform(F.slice(_elements("Ultrasound Guided"), 1, 1), lambda e: _code(
        "Technique", F.lit(1), e["code"], F.lit("Ultrasound Guided")))
    rows = F.filter(F.concat(cpt_rows, block_rows, event_rows, guided), lambda x: x.isNotNull())
    return (good_cases(xml_cases, coded=True).select("CSN", "SourceFile", F.explode(rows).alias("x"))
            .select("CSN", "SourceFile", "x.*"))


DX_CODE = r"[A-Z][0-9]+.[^ )A-Z]+"


def xml_diagnoses(xml_cases: DataFrame) -> DataFrame:
    """Codes found in the scheduled-diagnosis text, each described by the text before it."""
    text = C["scheduled-diagnosis"]
    pat = r"(?s)(.*?)(" + DX_CODE + ")"
    found = F.arrays_zip(F.regexp_extract_all(text, F.lit(pat), 1).alias("pre"),
                         F.regexp_extract_all(text, F.lit(pat), 2).alias("code"))

    def describe(pre):
        d = F.trim(F.regexp_replace(pre, r"^\)", ""))
        return F.trim(F.regexp_replace(d, r"\($", ""))

    rows = F.transform(found, lambda x, i: F.struct(F.lit("DX").alias("Type"), (i + 1).cast("int").alias("Rank"),
                                                     x["code"].alias("Code"), describe(x["pre"]).alias("Description")))
    none = F.array(F.struct(F.lit("DX").alias("Type"), F.lit(1).alias("Rank"), F.lit("").alias("Code"),
                            text.alias("Description")))
    allr = F.when(F.coalesce(text, F.lit("")) == "", F.array()).when(F.size(found) == 0, none).otherwise(rows)
    return (good_cases(xml_cases).select("CSN", "SourceFile", F.explode(allr).alias("x"))
            .select("CSN", "SourceFile", "x.*"))


def xml_history(xml_cases: DataFrame) -> DataFrame:
    items = F.coalesce(C["medical-history-items"]["associated-code"], F.array())
    digits = F.filter(items, lambda a: a["code"].rlike("^[0-9]"))
    kept = F.filter(F.array_distinct(F.transform(digits, lambda a: F.struct(a["code"].alias("code"),
                                                                           a["name"].alias("name"),
                                                                           a["value"].alias("value")))),
                    lambda a: ~F.coalesce(a["value"] == "No", F.lit(False)))
    rows = F.transform(kept, lambda a, i: F.struct(
        F.lit("HX").alias("Type"), (i + 1).cast("int").alias("Rank"), a["code"].alias("Code"),
        a["name"].alias("Description"), F.regexp_replace(a["value"], r"\r?\n", " ").alias("Value")))
    return (good_cases(xml_cases).select("CSN", "SourceFile", F.explode(rows).alias("x"))
            .select("CSN", "SourceFile", "x.*"))


# The follow-up questions, in output order, with the answer used when none is recorded.
FOLLOWUP_LABEL = "Post-Nerve Catheter Phone Follow Up"
FOLLOWUP_QUESTIONS = [("Pain Increased after Catheter Removal", "No Data"),
                      ("Sensory and Motor Returned to Normal", "No Data"),
                      ("Would the Patient Want a Nerve Catheter Again", "No Data"),
                      ("Comments", "None")]


def xml_followup(xml_cases: DataFrame) -> DataFrame:
    """The four answers of each case with a follow-up, each the first value under the first element of its label."""
    answers = [F.concat(F.lit(label + ":"), F.coalesce(empty_to_null(F.get(_elements(label), 0)["value"]), F.lit(default)))
               for label, default in FOLLOWUP_QUESTIONS]
    return (good_cases(xml_cases, coded=True).where(F.size(_elements(FOLLOWUP_LABEL)) > 0)
            .select("CSN", "SourceFile", F.lit("Qgenda").alias("Type"), F.lit(1).alias("Rank"),
                    F.concat_ws("|", *answers).alias("Description")))


ROUNDING_COLUMNS = ["CSN", "MRN", "LName", "FName", "EncounterDOS", "LNameProvider", "FNameProvider", "NPI",
                    "SectionSysLabel", "Filename"]


def xml_rounding_visits(xml_cases: DataFrame, with_order_cols: bool = False) -> DataFrame:
    b = good_cases(xml_cases, anywhere=VISITS)
    v = b.select("CSN", "SourceFile", "modified", C["patient"].alias("pt"),
                 F.posexplode("found").alias("_pos", "r"))
    u = F.col("r.updater.user")
    out = v.select("CSN", F.col("pt.`patient-number`").alias("MRN"), F.col("pt.`last-name`").alias("LName"),
                   F.col("pt.`first-name`").alias("FName"), parse_ts(F.col("r.`encountered-at`")).alias("EncounterDOS"),
                   u["last-name"].alias("LNameProvider"), u["first-name"].alias("FNameProvider"),
                   empty_to_null(F.trim(u["national-provider-id"])).alias("NPI"),
                   F.get(F.col("r.section"), 0)["_sys-label"].alias("SectionSysLabel"),
                   F.col("SourceFile").alias("Filename"), "modified", "_pos")
    return out if with_order_cols else out.select(*ROUNDING_COLUMNS)


def upsert_rounding_visits(xml_cases: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """One row per (CSN, section, visit time), null section equal to null; the latest file wins."""
    v = with_order(xml_rounding_visits(xml_cases, True), "modified", "Filename", "_pos").drop("modified", "_pos")
    return merge_latest(state, v, ["CSN", "SectionSysLabel", "EncounterDOS"])


def followup_scoreboard(visits: DataFrame, facilities: DataFrame, start="2019-01-01", end=DEFAULT_AS_OF) -> DataFrame:
    """Visits per client strictly between start and end, zeros included, plus a grand total (client null)."""
    lo, hi = as_of_ts(start), as_of_ts(end)
    inw = visits.where((F.col("EncounterDOS") > lo) & (F.col("EncounterDOS") < hi))
    per = inw.groupBy(path_segment(F.col("Filename"), 2).alias("client")).agg(F.count(F.lit(1)).alias("n"))
    clients = facilities.select(F.col("org_alias").alias("client")).distinct()
    j = clients.join(per, "client", "left").select("client", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    return j.rollup("client").agg(F.sum("n").cast("bigint").alias("visits")).select("client", "visits")


def extract_attachments(xml_cases: DataFrame, existing_csns: DataFrame | None = None) -> DataFrame:
    """Decoded attachments at any depth, numbered in document order and classed as pdf or image."""
    b = good_cases(xml_cases, anywhere=ATTACHMENTS)
    if existing_csns is not None:
        b = b.join(existing_csns.select("CSN").distinct(), "CSN", "left_anti")
    a = b.select("SourceFile", "CSN", F.posexplode("found").alias("_pos", "_b64"))
    content = F.try_to_binary(F.regexp_replace("_b64", r"\s", ""), F.lit("base64"))
    return a.select("SourceFile", "CSN", (F.col("_pos") + 1).cast("int").alias("Seq"),
                    F.when(F.hex(F.substring(content, 1, 4)) == "25504446", "pdf").otherwise("image").alias("Kind"),
                    content.alias("Content"))


def _x(spark, tables_dir):
    return Tables(spark, tables_dir).xml_cases


def run_xml_quarantine(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every case file with its verdict.  Rejects are stored as the run's quarantine, accepted files get ledger rows."""
    t = Tables(spark, tables_dir)
    checked = store_aside(xml_quarantine(t.xml_cases), "xml_quarantine", "checked")
    store_aside(checked.where("not ok"), "xml_quarantine", "quarantine")
    accepted = checked.where("ok").select(basename(F.col("file_path")).alias("basename"), F.lit("xml").alias("feed"))
    store_aside(ledger_rows(accepted, t.file_ledger, as_of, stage="validate"), "xml_quarantine", "ledger")
    return checked


def run_xml_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return xml_encounters(_x(spark, tables_dir))


def run_pivot_key_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pivot_key_values(_x(spark, tables_dir))


def run_pivot_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pivot_milestones(_x(spark, tables_dir))


def run_keyword_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyword_flags(_x(spark, tables_dir))


def run_xml_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return xml_providers(_x(spark, tables_dir)).select(*PROVIDER_COLUMNS)


def run_xml_procedure_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return xml_procedure_codes(_x(spark, tables_dir))


def run_xml_diagnoses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return xml_diagnoses(_x(spark, tables_dir))


def run_xml_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return xml_history(_x(spark, tables_dir))


def run_xml_followup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return xml_followup(_x(spark, tables_dir))


def run_xml_rounding_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return xml_rounding_visits(_x(spark, tables_dir))


ROUNDING_STATE_COLUMNS = ["CSN", "SectionSysLabel", "EncounterDOS", "MRN", "LName", "FName", "LNameProvider",
                          "FNameProvider", "NPI", "Filename"]


def run_upsert_rounding_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert_rounding_visits(_x(spark, tables_dir)).select(*ROUNDING_STATE_COLUMNS)


def run_followup_scoreboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return followup_scoreboard(upsert_rounding_visits(t.xml_cases), t.facilities)


def run_extract_attachments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_attachments(_x(spark, tables_dir))
