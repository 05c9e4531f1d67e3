"""Wide delimited encounter feed: one text row per case, many repeated groups.

Each data line of a hospital's pipe-delimited file carries a whole case:
patient, guarantor, up to three insurance groups, up to four anesthesia
staff slots, the surgeon and several code lists.  The jobs here turn those
rows into the normalized encounter, insurance, provider and code tables.
Every transformation is a row-local projection or an `inline` unpivot, so
the feed scales with no shuffle until the keyed merges.

Cells `''`, `NA`, `N/A` and `NULL` count as blank.  The client is the second
segment of the file path and the case number (CSN) is client + `WIDE` +
the source case id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewright.functions.common import blank_to_null, is_blank, norm_key, path_segment, stable_id
from casewright.functions.dates import parse_any_date, parse_mdy, parse_ts
from casewright.functions.names import first_names_without_initial, first_word_after_comma, last_name, split_styles
from casewright.functions.plan_id import plan_id
from casewright.functions.states import state_code
from casewright.operators.merge import ORDER, merge_latest, with_order
from casewright.sources.delimited import blank_missing_tokens
from casewright.sources.outputs import store_aside
from casewright.sources.tables import Tables

FEED = "WIDE"
INSURANCE_GROUPS = 3
STAFF_SLOTS = 4
CODE_SLOTS = 4


def client_of(path: Column) -> Column:
    return path_segment(path, 2)


def wide_csn(df_path: str = "source_file", id_col: str = "ANES_ENC_CSN_ID") -> Column:
    return F.concat(client_of(F.col(df_path)), F.lit(FEED), F.col(id_col))


def v(c: str) -> Column:
    """A cell with blanks as null, trimmed."""
    return blank_to_null(F.col(c))


def _dob(c: str) -> Column:
    return F.coalesce(F.to_date(parse_ts(v(c))), parse_any_date(v(c)))


# ---------------------------------------------------------------- encounters

def wide_encounter_rows(rows: DataFrame) -> DataFrame:
    """All encounter columns plus the state check (`_state_raw`, `_state_ok`)."""
    state_raw = v("STATE")
    code = state_code(state_raw)
    return rows.select(
        wide_csn().alias("CSN"),
        client_of(F.col("source_file")).alias("Client"),
        F.col("source_file").alias("SourceFile"),
        F.col("file_modified").alias("CSR"),
        v("PAT_MRN_ID").alias("MRN"),
        v("PAT_LAST_NAME").alias("LName"),
        v("PAT_FIRST_NAME").alias("FName"),
        v("PAT_MIDDLE_NAME").alias("MName"),
        _dob("BIRTH_DATE").alias("DOB"),
        v("Sex").alias("Sex"),
        code.alias("State"),
        v("ZIP").alias("Zip"),
        parse_mdy(v("AN_DATE")).alias("DOS"),
        parse_ts(v("ANESTHESIA_START_DTTM")).alias("AnesthesiaStart"),
        parse_ts(v("ANESTHESIA_STOP_DTTM")).alias("AnesthesiaStop"),
        v("ANESTHESIA_TYPE").alias("AnesthesiaType"),
        v("PRIMARY_PROCEDURE").alias("PrimaryProcedure"),
        v("LOC_NAME").alias("Facility"),
        v("ASA_SCORE").alias("ASAScore"),
        v("ADT_PAT_CLASS").alias("PatientClass"),
        blank_to_null(last_name(v("GUARANTOR_NAME"))).alias("GuarantorLName"),
        first_word_after_comma(v("GUARANTOR_NAME")).alias("GuarantorFName"),
        F.col("row_in_file").alias("_row"),
        F.col("STATE").alias("_state_raw"),
        (state_raw.isNull() | code.isNotNull()).alias("_state_ok"),
    )


ENCOUNTER_COLUMNS = ["CSN", "Client", "SourceFile", "CSR", "MRN", "LName", "FName", "MName", "DOB", "Sex",
                     "State", "Zip", "DOS", "AnesthesiaStart", "AnesthesiaStop", "AnesthesiaType",
                     "PrimaryProcedure", "Facility", "ASAScore", "PatientClass", "GuarantorLName",
                     "GuarantorFName"]


def wide_encounters(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(encounters, quarantine): rows with an unknown state name are set aside with file and reason."""
    e = wide_encounter_rows(rows)
    good = e.where("_state_ok").select(*ENCOUNTER_COLUMNS)
    bad = e.where(~F.col("_state_ok")).select(
        F.col("SourceFile").alias("source_file"), F.col("_row").alias("row_in_file"), "CSN",
        F.concat(F.lit("unknown state name: "), F.col("_state_raw")).alias("reason"))
    return good, bad


# ---------------------------------------------------------------- insurance

def _insurance_group(n: int) -> Column:
    p = f"INS{n}_"
    return F.when(~is_blank(F.col(p + "CARRIER_NAME")), F.struct(
        F.lit(n).alias("Rank"),
        v(p + "CARRIER_NAME").alias("PayorName"),
        v(p + "BENEFIT_PLAN_NAME").alias("PlanName"),
        v(p + "POLICY_GROUP_NO").alias("GroupNumber"),
        v(p + "POLICY_PATIENT_RELATIONSHIP").alias("RelationshipToPatient"),
        v(p + "SUBSCR_NUM").alias("SubscriberNumber"),
        blank_to_null(last_name(v(p + "SUBSCRIBER_NAME"))).alias("SubscriberLName"),
        first_word_after_comma(v(p + "SUBSCRIBER_NAME")).alias("SubscriberFName"),
        _dob(p + "SUBSCRIBER_DATE_OF_BIRTH").alias("SubscriberDOB"),
        v(p + "CARRIER_STREET1").alias("PayorAddress"),
        v(p + "CARRIER_CITY").alias("PayorCity"),
        v(p + "CARRIER_STATE").alias("PayorState"),
        v(p + "CARRIER_ZIP_CODE").alias("PayorZip"),
    ))


INSURANCE_COLUMNS = ["CSN", "SourceFile", "Rank", "PayorName", "PlanName", "GroupNumber", "RelationshipToPatient",
                     "SubscriberNumber", "SubscriberLName", "SubscriberFName", "SubscriberDOB"]


def wide_insurance_full(rows: DataFrame) -> DataFrame:
    """Insurance rows with payor address fields and file order columns."""
    groups = F.filter(F.array(*[_insurance_group(n) for n in range(1, INSURANCE_GROUPS + 1)]),
                      lambda g: g.isNotNull())
    return (rows.select(wide_csn().alias("CSN"), client_of(F.col("source_file")).alias("Client"),
                        F.col("source_file").alias("SourceFile"), "file_modified", "row_in_file",
                        F.explode(groups).alias("g"))
            .select("CSN", "Client", "SourceFile", "file_modified", "row_in_file", "g.*"))


def wide_insurance(rows: DataFrame) -> DataFrame:
    return wide_insurance_full(rows).select(*INSURANCE_COLUMNS)


# ---------------------------------------------------------------- providers

PROVIDER_COLUMNS = ["CSN", "SourceFile", "Rank", "TypeProvider", "RawNameProvider", "LNameProvider",
                    "FNameProvider", "NPIProvider", "StartTime", "StopTime"]


def _provider(rank, kind, raw, lname, fname, npi, start, stop) -> Column:
    return F.struct(F.lit(rank).alias("Rank"), F.lit(kind).alias("TypeProvider"),
                    raw.alias("RawNameProvider"), lname.cast("string").alias("LNameProvider"),
                    fname.cast("string").alias("FNameProvider"), npi.cast("string").alias("NPIProvider"),
                    start.cast("timestamp_ntz").alias("StartTime"), stop.cast("timestamp_ntz").alias("StopTime"))


def wide_providers(rows: DataFrame) -> DataFrame:
    """Staff slots, the surgeon (when the name has a first name) and the referring provider."""
    none = F.lit(None)
    items = []
    for n in range(1, STAFF_SLOTS + 1):
        p = f"ANES_STAFF{n}_"
        name = F.col(p + "NAME")
        items.append(F.when(~is_blank(name), _provider(
            n, "Anesthetist", name, blank_to_null(last_name(v(p + "NAME"))), first_names_without_initial(v(p + "NAME")),
            v(p + "NPI"), parse_ts(v(p + "START")), parse_ts(v(p + "END")))))
    surgeon = F.col("LOG_SURGEON_NAME")
    has_first = F.coalesce(first_word_after_comma(surgeon).isNotNull(), F.lit(False)) & ~is_blank(surgeon)
    items.append(F.when(has_first, _provider(
        1, "Surgeon", surgeon, blank_to_null(last_name(surgeon)), first_names_without_initial(surgeon),
        v("LOG_SURGEON_NPI"), none, none)))
    items.append(_provider(1, "Referring Provider", surgeon, none, none, none, none, none))
    arr = F.filter(F.array(*items), lambda x: x.isNotNull())
    return (rows.select(wide_csn().alias("CSN"), F.col("source_file").alias("SourceFile"),
                        "file_modified", "row_in_file", client_of(F.col("source_file")).alias("Client"),
                        F.explode(arr).alias("p"))
            .select("CSN", "SourceFile", "file_modified", "row_in_file", "Client", "p.*"))


# ---------------------------------------------------------------- codes

CODE_COLUMNS = ["CSN", "SourceFile", "Type", "Rank", "Code", "Description"]


def _code(kind: str, rank: Column, code: Column, desc: Column) -> Column:
    return F.struct(F.lit(kind).alias("Type"), rank.cast("int").alias("Rank"),
                    F.trim(code).alias("Code"), blank_to_null(desc).alias("Description"))


def wide_codes(rows: DataFrame) -> DataFrame:
    """CPT, pre-op, ICD10, post-op and history code rows of each wide row."""
    cpt = F.when(~is_blank(F.col("BILLING_CPT_PRIMARY_SECONDARY")),
                 F.array(_code("CPT", F.lit(1), F.col("BILLING_CPT_PRIMARY_SECONDARY"), F.lit(None).cast("string")))
                 ).otherwise(F.array().cast("array<struct<Type:string,Rank:int,Code:string,Description:string>>"))
    pre = F.coalesce(F.col("LOG_PREOP_DX"), F.lit(""))
    pattern = r"([^;\[\]]*)\[([^\]]*)\]"
    pre_items = F.arrays_zip(F.regexp_extract_all(pre, F.lit(pattern), 1).alias("d"),
                             F.regexp_extract_all(pre, F.lit(pattern), 2).alias("c"))
    predx = F.transform(pre_items, lambda x, i: _code("PreDX", i + 1, x["c"], F.trim(x["d"])))
    icd_items = F.split(F.coalesce(F.col("LOG_POSTOP_DX_ICD10"), F.lit("")), ",")
    icd = F.when(~is_blank(F.col("LOG_PREOP_DX_ICD10")),
                 F.filter(F.transform(icd_items, lambda x, i: F.when(~is_blank(x), _code(
                     "ICD10", i + 1, x, F.trim(F.col("LOG_PREOP_DX"))))), lambda s: s.isNotNull())
                 ).otherwise(F.array().cast("array<struct<Type:string,Rank:int,Code:string,Description:string>>"))
    post = F.filter(F.array(*[F.when(~is_blank(F.col(f"BILLING_POSTOP_DIAG{n}")), _code(
        "PostDX", F.lit(n), F.col(f"BILLING_POSTOP_DIAG{n}"), F.trim(F.col(f"BILLING_POSTOP_DIAG_NAME{n}"))))
        for n in range(1, CODE_SLOTS + 1)]), lambda s: s.isNotNull())
    hx = F.filter(F.array(*[F.when(~is_blank(F.col(f"MEDICAL_HX_DX{n}")), _code(
        "HX", F.lit(n), F.col(f"MEDICAL_HX_DX{n}"), F.trim(F.col(f"MEDICAL_HX_DX_NAME{n}"))))
        for n in range(1, CODE_SLOTS + 1)]), lambda s: s.isNotNull())
    allc = F.concat(cpt, predx, icd, post, hx)
    return (rows.select(wide_csn().alias("CSN"), F.col("source_file").alias("SourceFile"),
                        "file_modified", "row_in_file", F.explode(allc).alias("c"))
            .select("CSN", "SourceFile", "file_modified", "row_in_file", "c.*"))


# ---------------------------------------------------------------- standardization jobs

def scan_delimited(rows: DataFrame) -> DataFrame:
    """Missing-value tokens blanked; key columns plus the count of changed cells."""
    b = blank_missing_tokens(rows)
    return b.select("source_file", "row_in_file", "ANES_ENC_CSN_ID", "PAT_MRN_ID", "blanked")


def recode_values(rows: DataFrame) -> DataFrame:
    """State names to codes per (file, raw name); unknown names mark the file for quarantine."""
    d = rows.select("source_file", F.col("STATE").alias("Raw")).distinct()
    code = state_code(F.col("Raw"))
    blank = is_blank(F.col("Raw"))
    return d.select("source_file", "Raw", F.when(~blank, code).alias("Code"), (blank | code.isNotNull()).alias("ok"))


def quarantined_files(rows: DataFrame) -> DataFrame:
    """Files carrying an unknown state name, with the reason."""
    r = recode_values(rows).where(~F.col("ok"))
    return (r.groupBy("source_file")
            .agg(F.concat(F.lit("unknown state name: "), F.array_join(F.sort_array(F.collect_set("Raw")), ", "))
                 .alias("reason")))


def standardize_names(rows: DataFrame) -> DataFrame:
    """Each distinct guarantor or subscriber name split in the four styles."""
    cols = ["GUARANTOR_NAME"] + [f"INS{n}_SUBSCRIBER_NAME" for n in range(1, INSURANCE_GROUPS + 1)]
    raw = (rows.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("Raw"))
           .where(~is_blank(F.col("Raw"))).distinct())
    styles = split_styles(F.col("Raw"))
    arr = F.array(*[F.struct(F.lit(k).alias("Style"), f.alias("First"), m.alias("Middle"))
                    for k, (f, m) in styles.items()])
    return (raw.select("Raw", last_name(F.col("Raw")).alias("Last"), F.explode(arr).alias("s"))
            .select("Raw", "s.Style", "Last", "s.First", "s.Middle"))


def standardize_dates(evidence_rows: DataFrame, wide_rows: DataFrame) -> DataFrame:
    """Each distinct date text parsed by the first matching feed format."""
    texts = (evidence_rows.select(F.explode(F.array("service_date", "dob")).alias("Raw"))
             .unionByName(wide_rows.select(F.explode(F.array("AN_DATE", "BIRTH_DATE")).alias("Raw")))
             .where(F.col("Raw").isNotNull()).distinct())
    d = parse_any_date(F.col("Raw"))
    return texts.select("Raw", d.alias("Parsed"), F.date_format(d, "yyyyMMdd").alias("Ymd"),
                        F.date_format(d, "MM/dd/yyyy").alias("Mdy"))


NAME_COLUMNS = ("LName", "FName", "MName", "GuarantorLName", "GuarantorFName")


def conform_to_schema(df: DataFrame, widths: dict[str, int] | None = None, default_width: int = 255) -> DataFrame:
    """Trim, drop pipes, turn carets into spaces and cut each text column to its width."""
    w = {**{c: 50 for c in NAME_COLUMNS}, "Zip": 10, "State": 2, **(widths or {})}
    out = {}
    for f in df.schema.fields:
        if f.dataType.simpleString() == "string":
            c = F.trim(F.regexp_replace(F.regexp_replace(F.col(f.name), r"\|", ""), r"\^", " "))
            out[f.name] = F.substring(c, 1, w.get(f.name, default_width))
    return df.withColumns(out)


def assign_plan_ids(rows: DataFrame, location: str = FEED) -> DataFrame:
    """Plan id of each insurance row from payor, plan, address and location."""
    ins = wide_insurance_full(rows)
    pid = plan_id(F.col("Client"), F.col("PayorName"), F.col("PlanName"), F.col("PayorAddress"),
                  F.col("PayorCity"), F.col("PayorState"), F.substring(F.col("PayorZip"), 1, 5), F.lit(location))
    return ins.select("CSN", "SourceFile", "Rank", pid.alias("PlanID"))


def apply_crosswalk(encounters: DataFrame, facilities: DataFrame) -> DataFrame:
    """Facility names to the facility table's spelling (per client); unmapped names kept."""
    fac = (facilities.groupBy(F.col("org_alias").alias("_client"), norm_key("facility_name").alias("_fkey"))
           .agg(F.min_by(F.struct("facility_name", "facility_id"), "facility_id").alias("_f")))
    j = encounters.join(fac, (encounters["Client"] == fac["_client"])
                        & (norm_key(encounters["Facility"]) == fac["_fkey"]), "left")
    return j.select("CSN", "SourceFile", "Client",
                    F.coalesce(F.col("_f.facility_name"), F.col("Facility")).alias("Facility"),
                    F.col("_f.facility_id").alias("FacilityID"))


# ---------------------------------------------------------------- merges

def _ordered(df: DataFrame, file_modified="CSR", source="SourceFile", row="_row") -> DataFrame:
    return with_order(df, file_modified, source, row)


def upsert_encounters_state(rows: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Merged encounter table (with `_order`): latest row per CSN, first CSR kept."""
    e = wide_encounter_rows(rows).where("_state_ok")
    e = with_order(e, "CSR", "SourceFile", "_row").select(*ENCOUNTER_COLUMNS, ORDER)
    return merge_latest(state, e, ["CSN"], first_cols=["CSR"])


UPSERT_ENCOUNTER_COLUMNS = ["CSN", "Client", "SourceFile", "CSR", "MRN", "LName", "FName", "DOS", "Facility",
                            "AnesthesiaType", "AnesthesiaStart", "AnesthesiaStop"]


def upsert_encounters(rows: DataFrame) -> DataFrame:
    return upsert_encounters_state(rows).select(*UPSERT_ENCOUNTER_COLUMNS)


CHILD_KEYS = {
    "insurance": ["CSN", "Rank"],
    "provider": ["CSN", "Rank", "RawNameProvider", "TypeProvider"],
    "codes": ["CSN", "Rank", "Type"],
}


def child_rows(rows: DataFrame) -> dict[str, DataFrame]:
    ins = wide_insurance_full(rows).select(*INSURANCE_COLUMNS, "file_modified", "row_in_file")
    prov = wide_providers(rows).select(*PROVIDER_COLUMNS, "file_modified", "row_in_file")
    codes = wide_codes(rows).select(*CODE_COLUMNS, "file_modified", "row_in_file")
    return {"insurance": ins, "provider": prov, "codes": codes}


def upsert_children_state(rows: DataFrame, states: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """One merged table per kind; keys missing from a later copy of a case are kept."""
    out = {}
    for kind, df in child_rows(rows).items():
        src = with_order(df, "file_modified", "SourceFile", "row_in_file").drop("file_modified", "row_in_file")
        out[kind] = merge_latest((states or {}).get(kind), src, CHILD_KEYS[kind])
    return out


def children_summary(states: dict[str, DataFrame]) -> DataFrame:
    none = F.lit(None).cast("string")
    return (states["insurance"].select(F.lit("insurance").alias("kind"), "CSN", "Rank", none.alias("Type"),
                                       F.col("PayorName").alias("Name"), "SourceFile")
            .unionByName(states["provider"].select(F.lit("provider").alias("kind"), "CSN", "Rank",
                                                   F.col("TypeProvider").alias("Type"),
                                                   F.col("RawNameProvider").alias("Name"), "SourceFile"))
            .unionByName(states["codes"].select(F.lit("codes").alias("kind"), "CSN", "Rank", "Type",
                                                F.col("Code").alias("Name"), "SourceFile")))


def attach_parent_id(encounters: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """Each child row with its encounter's stable id (null when the case has no encounter)."""
    ids = encounters.select("CSN", stable_id(F.col("CSN")).alias("EncounterID"))
    kids = None
    for kind, df in children.items():
        k = df.select(F.lit(kind).alias("kind"), "CSN", F.col("Rank").cast("int").alias("Rank"))
        kids = k if kids is None else kids.unionByName(k)
    return kids.join(ids, "CSN", "left").select("kind", "CSN", "Rank", "EncounterID")


LEGACY_COLUMNS = ["CSN", "Client", "MRN", "DOS", "LName", "FName", "Facility", "Status", "Notes", "Assignee",
                  "Dismissed", "BilledFlag", "Filename"]
LEGACY_UPDATED = ["CSN", "MRN", "DOS", "LName", "FName", "Facility"]


def empty_legacy_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "CSN string, Client string, MRN string, DOS date, LName string, FName string, "
                                     "Facility string, Status string, Notes string, Assignee string, "
                                     "Dismissed int, BilledFlag int, Filename string")


def upsert_protected(target: DataFrame, encounters: DataFrame, location: str | None = None) -> DataFrame:
    """Upsert into the legacy flat table, never touching its workflow columns.

    A source row matches on (Client, CSN), else on (Client, MRN, DOS) when
    its MRN is known; with `location`, only source rows whose file path
contains it take part.  A target row matched by several source rows
    takes the one with the lowest CSN; the others are cases of their own and
    are inserted like unmatched ones.
    """
    src = encounters
    if location:
        src = src.where(F.col("SourceFile").contains(location))
    src = src.select(*[F.col(c).alias(f"s_{c}") for c in ["Client", "CSN", "MRN", "DOS", "LName", "FName",
                                                           "Facility"]])
    known = target.select(F.col("Client").alias("s_Client"), F.col("CSN").alias("s_CSN")).distinct()
    listed, rest = (src.join(known, ["s_Client", "s_CSN"], how) for how in ("left_semi", "left_anti"))
    row = F.struct(*src.columns)
    by_csn = listed.groupBy(F.col("s_Client").alias("Client"), F.col("s_CSN").alias("CSN")).agg(
        F.min_by(row, row).alias("_csn"))
    by_mrn = rest.where("s_MRN is not null").groupBy(
        F.col("s_Client").alias("Client"), F.col("s_MRN").alias("MRN"), F.col("s_DOS").alias("DOS")).agg(
        F.min_by(row, F.col("s_CSN")).alias("_mrn"))
    hit = (target.join(by_csn, ["Client", "CSN"], "left").join(by_mrn, ["Client", "MRN", "DOS"], "left")
           .withColumn("s", F.coalesce("_csn", "_mrn")))
    upd = hit.select(*[F.when(F.col("s").isNotNull(), F.col(f"s.s_{c}")).otherwise(F.col(c)).alias(c)
                       if c in LEGACY_UPDATED else F.col(c) for c in target.columns])
    used = hit.where("s is not null").select("s.s_Client", "s.s_CSN").distinct()
    new = src.join(used, ["s_Client", "s_CSN"], "left_anti")
    none = F.lit(None)
    ins = new.select(F.col("s_CSN").alias("CSN"), F.col("s_Client").alias("Client"), F.col("s_MRN").alias("MRN"),
                     F.col("s_DOS").alias("DOS"), F.col("s_LName").alias("LName"), F.col("s_FName").alias("FName"),
                     F.col("s_Facility").alias("Facility"), none.cast("string").alias("Status"),
                     none.cast("string").alias("Notes"), none.cast("string").alias("Assignee"),
                     none.cast("int").alias("Dismissed"), none.cast("int").alias("BilledFlag"),
                     none.cast("string").alias("Filename"))
    return upd.unionByName(ins)


# ---------------------------------------------------------------- runners

def _rows(spark, tables_dir):
    return Tables(spark, tables_dir).wide_rows


def run_wide_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encounter rows; those with an unknown state name are stored as the run's quarantine."""
    encounters, rejected = wide_encounters(_rows(spark, tables_dir))
    store_aside(rejected, "wide_encounters", "quarantine")
    return encounters


def run_wide_insurance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wide_insurance(_rows(spark, tables_dir))


def run_wide_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wide_providers(_rows(spark, tables_dir)).select(*PROVIDER_COLUMNS)


def run_wide_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wide_codes(_rows(spark, tables_dir)).select(*CODE_COLUMNS)


def run_scan_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_delimited(_rows(spark, tables_dir))


def run_recode_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State codes per file; files with an unknown state name are stored as the run's quarantine."""
    rows = _rows(spark, tables_dir)
    store_aside(quarantined_files(rows), "recode_values", "quarantine")
    return recode_values(rows)


def run_standardize_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standardize_names(_rows(spark, tables_dir))


def run_standardize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return standardize_dates(t.evidence_rows, t.wide_rows)


def run_conform_to_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = wide_encounters(_rows(spark, tables_dir))[0]
    return conform_to_schema(e).select("CSN", "SourceFile", "LName", "FName", "Zip", "State", "PrimaryProcedure")


def run_assign_plan_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assign_plan_ids(_rows(spark, tables_dir))


def run_apply_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return apply_crosswalk(wide_encounters(t.wide_rows)[0], t.facilities)


def run_upsert_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert_encounters(_rows(spark, tables_dir))


def run_upsert_children(spark: SparkSession, tables_dir: str) -> DataFrame:
    from casewright.operators.versioned import publish
    from casewright.session import new_work_dir
    work = new_work_dir(spark, "upsert_children")
    states = upsert_children_state(_rows(spark, tables_dir))
    stored = {k: publish(df, f"{work}/{k}", 1) for k, df in states.items()}
    return children_summary(stored)


def run_attach_parent_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _rows(spark, tables_dir)
    kids = {"insurance": wide_insurance(rows), "provider": wide_providers(rows), "codes": wide_codes(rows)}
    return attach_parent_id(upsert_encounters(rows), kids)


def run_upsert_protected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert_protected(empty_legacy_table(spark), upsert_encounters(_rows(spark, tables_dir)))
