"""Outbound claims feed, patient-experience survey extract and billing-code helpers.

The claims feed is the weekly file sent to a claims partner: one row per
primary claim printed in the last seven days, with its patient, subscriber
and payer fields and up to twelve distinct CPT and twelve distinct diagnosis
codes in first-seen order.  The code lists are built per claim *before* they
meet the claim scalars, so the plan never multiplies CPT rows by diagnosis
rows; all code work is co-partitioned on the claim number, so the ranking
window and the slot pivot reuse one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewright import DEFAULT_AS_OF
from casewright.functions.common import as_of_date, as_of_ts
from casewright.session import new_work_dir
from casewright.sources.outputs import store_aside, write_delimited
from casewright.sources.tables import Tables

CODE_SLOTS = 12


def _org_facility_ids(facilities: DataFrame, org_alias: str, facility_ids=None) -> DataFrame:
    f = facilities.where(F.upper("org_alias") == org_alias.upper())
    if facility_ids:
        f = f.where(F.col("facility_id").isin(list(facility_ids)))
    return f


def claims_scope(incidents: DataFrame, facilities: DataFrame, as_of=DEFAULT_AS_OF,
                 org_alias: str = "DUNE", facility_ids=None) -> DataFrame:
    """Primary claims of one organization printed since midnight seven days before as_of."""
    start = F.to_timestamp_ntz(F.date_format(F.date_sub(as_of_date(as_of), 7), "yyyy-MM-dd"))
    fac = _org_facility_ids(facilities, org_alias, facility_ids).select("facility_id")
    inc = incidents.where(F.col("claim_number").isNotNull() & (F.col("coverage_rank") == 1)
                          & (F.col("printed_dt") >= start) & (F.col("printed_dt") < as_of_ts(as_of)))
    return inc.join(fac, "facility_id", "left_semi").select(
        "incident_id", "claim_number", "facility_id", "printed_dt")


def claims_join(incidents: DataFrame, billing_codes: DataFrame, facilities: DataFrame,
                as_of=DEFAULT_AS_OF, org_alias: str = "DUNE", facility_ids=None) -> DataFrame:
    """Scoped claims joined to their CPT lines and diagnoses (inner joins).

    One row per claim, CPT row and diagnosis row; the pairs are bounded by the
    codes of a single claim.  The feed builder does not use this shape.
    """
    scope = claims_scope(incidents, facilities, as_of, org_alias, facility_ids)
    inc = incidents.select("incident_id", "payer_name", "patient_last", "subscriber_id")
    base = scope.join(inc, "incident_id")
    cpt = billing_codes.where(F.col("kind") == "CPT").select(
        "incident_id", F.col("seq").alias("cpt_seq"), F.col("code").alias("cpt"))
    dx = billing_codes.where(F.col("kind") == "DX").select(
        "incident_id", F.col("seq").alias("dx_seq"), F.upper(F.trim("code")).alias("dx"))
    return (base.join(cpt, "incident_id").join(dx, "incident_id")
            .select("claim_number", "cpt_seq", "cpt", "dx_seq", "dx", "payer_name",
                    "patient_last", "subscriber_id"))


def _mdy(c):
    return F.date_format(c, "MM/dd/yyyy")


def _ranked_codes(codes: DataFrame) -> DataFrame:
    """Distinct codes per (claim, kind) ranked by their lowest seq.

    `codes` must hold claim_number, kind, code, seq and be partitioned by
    claim_number; the aggregation and the window then need no new shuffle.
    """
    first = codes.groupBy("claim_number", "kind", "code").agg(F.min("seq").alias("seq"))
    w = Window.partitionBy("claim_number", "kind").orderBy("seq", "code")
    return first.withColumn("slot", F.row_number().over(w))


def claims_feed(incidents: DataFrame, billing_codes: DataFrame, facilities: DataFrame,
                as_of=DEFAULT_AS_OF, org_alias: str = "DUNE", facility_ids=None
                ) -> tuple[DataFrame, DataFrame]:
    """The 39 named columns of the claims feed, and the claims whose codes overflow.

    Returns (feed, overflow).  `overflow` lists claim_number, kind and the
    number of distinct codes for every claim with more than twelve of a kind;
    the thirteenth and later codes are left out of the feed.
    """
    scope = claims_scope(incidents, facilities, as_of, org_alias, facility_ids)
    claims = scope.select("incident_id", "claim_number")
    codes = (billing_codes.join(claims, "incident_id")
             .select("claim_number", "kind", "seq", "service_from", "service_to",
                     F.when(F.col("kind") == "DX", F.upper(F.trim("code"))).otherwise(F.col("code")).alias("code"))
             .repartition("claim_number"))
    ranked = _ranked_codes(codes)
    slot_cols = []
    for kind, prefix in (("CPT", "cpt"), ("DX", "diagnostic")):
        for k in range(1, CODE_SLOTS + 1):
            slot_cols.append(F.max(F.when((F.col("kind") == kind) & (F.col("slot") == k), F.col("code")))
                             .alias(f"{prefix}{k:02d}"))
    slots = ranked.groupBy("claim_number").agg(*slot_cols)
    dates = (codes.where(F.col("kind") == "CPT").groupBy("claim_number")
             .agg(F.min("service_from").alias("_from"), F.max("service_to").alias("_to")))
    overflow = (ranked.groupBy("claim_number", "kind").agg(F.max("slot").alias("distinct_codes"))
                .where(F.col("distinct_codes") > CODE_SLOTS))
    head = (incidents.join(claims, ["incident_id", "claim_number"], "left_semi")
            .groupBy("claim_number")
            .agg(F.min_by(F.struct(*[c for c in incidents.columns if c != "claim_number"]),
                          F.col("incident_id")).alias("i")))
    out = (head.join(dates, "claim_number", "left").join(slots, "claim_number", "left")
           .select(
               F.col("claim_number").alias("claimid"),
               F.col("i.rendering_npi").alias("renderingphynpi"),
               _mdy(F.col("_from")).alias("servicefromdate"),
               _mdy(F.col("_to")).alias("servicetodate"),
               F.col("i.payer_name").alias("payername"),
               F.col("i.place_of_service").alias("placeofservice"),
               F.col("i.subscriber_id").alias("subscriberid"),
               F.col("i.subscriber_last").alias("subscriberlastname"),
               F.col("i.subscriber_first").alias("subscriberfirstname"),
               F.col("i.subscriber_gender").alias("subscribergender"),
               _mdy(F.col("i.subscriber_dob")).alias("subscriberdob"),
               F.col("i.patient_last").alias("patientlastname"),
               F.col("i.patient_first").alias("patientfirstname"),
               F.col("i.patient_gender").alias("patientgender"),
               _mdy(F.col("i.patient_dob")).alias("patientdob"),
               *[F.col(f"cpt{k:02d}") for k in range(1, CODE_SLOTS + 1)],
               *[F.col(f"diagnostic{k:02d}") for k in range(1, CODE_SLOTS + 1)]))
    out = out.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in out.columns])
    return out, overflow


# Position of each named field in the 69-column outbound layout (1-based);
# every other position is an empty column named colNN.
FEED_POSITIONS = {
    1: "claimid", 3: "renderingphynpi", 6: "servicefromdate", 7: "servicetodate", 8: "payername",
    9: "placeofservice", 10: "subscriberid", 11: "subscriberlastname", 12: "subscriberfirstname",
    14: "subscribergender", 15: "subscriberdob", 22: "patientlastname", 23: "patientfirstname",
    25: "patientgender", 26: "patientdob",
    **{33 + k: f"diagnostic{k:02d}" for k in range(1, 13)},
    **{44 + 2 * k: f"cpt{k:02d}" for k in range(1, 13)},
}
FEED_WIDTH = 69


def feed_layout(feed: DataFrame) -> DataFrame:
    """Arrange the named feed columns into the 69 positional columns."""
    cols = []
    for pos in range(1, FEED_WIDTH + 1):
        name = FEED_POSITIONS.get(pos)
        cols.append(F.col(name) if name else F.lit("").alias(f"col{pos:02d}"))
    return feed.select(*cols)


def write_claims_feed(feed: DataFrame, out_dir: str, as_of=DEFAULT_AS_OF, prefix: str = "claims") -> str:
    """Write the pipe-delimited feed with a header into `<out_dir>/<prefix>_<yyyyMMdd>`."""
    return write_delimited(feed_layout(feed), out_dir, prefix, as_of, files=1)


def survey_extract(incidents: DataFrame, billing_codes: DataFrame, facilities: DataFrame,
                   provider_roster: DataFrame, as_of=DEFAULT_AS_OF, org_alias: str = "HALV",
                   facility_ids=None) -> DataFrame:
    """Recent billed cases at the chosen facilities, one row per suitable CPT code."""
    d = as_of_date(as_of)
    fac = _org_facility_ids(facilities, org_alias, facility_ids).select("facility_id", "facility_name")
    inc = (incidents.where((F.col("coverage_rank").isNull() | (F.col("coverage_rank") == 1))
                           & F.to_date("printed_dt").between(F.date_sub(d, 7), F.date_sub(d, 1)))
           .join(fac, "facility_id"))
    cpt = (billing_codes.where((F.col("kind") == "CPT") & F.col("code").isNotNull()
                               & (F.col("code") != "90870") & ~F.col("code").rlike("(?i)[FGT|]"))
           .select("incident_id", F.col("code").alias("cpt_code")).distinct())
    npi = (provider_roster.where(F.col("npi").isNotNull()).groupBy("npi")
           .agg(F.min_by(F.struct("first_name", "last_name"), "provider_id").alias("p")))
    return (inc.join(cpt, "incident_id")
            .join(npi, inc["rendering_npi"] == npi["npi"], "left")
            .select(F.col("incident_id").alias("case_number"), F.col("claim_number").alias("account_num"),
                    F.col("service_dt").alias("date_of_service"), "patient_first", "patient_last",
                    "patient_dob", F.col("rendering_npi").alias("provider_npi"),
                    F.col("p.first_name").alias("provider_first"), F.col("p.last_name").alias("provider_last"),
                    F.col("facility_name").alias("facility"), "cpt_code"))


def code_ranks(billing_codes: DataFrame) -> DataFrame:
    """Distinct billing codes numbered 1.. within (incident, kind) by seq."""
    d = billing_codes.repartition("incident_id").dropDuplicates()
    w = Window.partitionBy("incident_id", "kind").orderBy("seq")
    return d.select("incident_id", "kind", "seq", "code", F.row_number().over(w).alias("Rank"))


def distinct_rows(billing_codes: DataFrame) -> DataFrame:
    """Each distinct billing-code row once (nulls compare equal)."""
    return billing_codes.select("incident_id", "seq", "kind", "code", "service_from", "service_to").distinct()


def run_claims_scope(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return claims_scope(t.incidents, t.facilities, as_of)


def run_claims_join(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return claims_join(t.incidents, t.billing_codes, t.facilities, as_of)


def run_claims_feed_extract(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The claims feed, also written as its outbound file, with claims that have too many codes listed beside it."""
    t = Tables(spark, tables_dir)
    feed, overflow = claims_feed(t.incidents, t.billing_codes, t.facilities, as_of)
    feed = store_aside(feed, "claims_feed", "feed")
    write_claims_feed(feed, new_work_dir(spark, "claims_feed"), as_of)
    store_aside(overflow, "claims_feed", "overflow")
    return feed


def run_survey_extract(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return survey_extract(t.incidents, t.billing_codes, t.facilities, t.provider_roster, as_of)


def run_code_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return code_ranks(Tables(spark, tables_dir).billing_codes)


def run_distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_rows(Tables(spark, tables_dir).billing_codes)


# Reference SQL (DuckDB) for the default parameters.
CLAIMS_SCOPE_SQL = """
SELECT i.incident_id, i.claim_number, i.facility_id, i.printed_dt
FROM incidents i JOIN facilities f ON f.facility_id = i.facility_id AND upper(f.org_alias) = 'DUNE'
WHERE i.claim_number IS NOT NULL AND i.coverage_rank = 1
  AND i.printed_dt >= TIMESTAMP '2025-06-24 00:00:00' AND i.printed_dt < TIMESTAMP '2025-07-01 00:00:00'
"""

CLAIMS_JOIN_SQL = """
WITH s AS (""" + CLAIMS_SCOPE_SQL + """)
SELECT s.claim_number, c.seq AS cpt_seq, c.code AS cpt, d.seq AS dx_seq, upper(trim(d.code)) AS dx,
       i.payer_name, i.patient_last, i.subscriber_id
FROM s JOIN incidents i ON i.incident_id = s.incident_id
JOIN billing_codes c ON c.incident_id = s.incident_id AND c.kind = 'CPT'
JOIN billing_codes d ON d.incident_id = s.incident_id AND d.kind = 'DX'
"""

_SLOTS = ", ".join(
    [f"coalesce(max(CASE WHEN kind = 'CPT' AND slot = {k} THEN code END), '') AS cpt{k:02d}" for k in range(1, 13)]
    + [f"coalesce(max(CASE WHEN kind = 'DX' AND slot = {k} THEN code END), '') AS diagnostic{k:02d}" for k in range(1, 13)])
_SLOT_NAMES = ", ".join([f"coalesce(sl.cpt{k:02d}, '')" for k in range(1, 13)]
                        + [f"coalesce(sl.diagnostic{k:02d}, '')" for k in range(1, 13)])

CLAIMS_FEED_EXTRACT_SQL = """
WITH s AS (""" + CLAIMS_SCOPE_SQL + """),
c AS (
  SELECT s.claim_number, b.kind, CASE WHEN b.kind = 'DX' THEN upper(trim(b.code)) ELSE b.code END AS code,
         min(b.seq) AS seq
  FROM s JOIN billing_codes b ON b.incident_id = s.incident_id GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY claim_number, kind ORDER BY seq, code) AS slot FROM c),
sl AS (SELECT claim_number, """ + _SLOTS + """ FROM r GROUP BY claim_number),
dt AS (
  SELECT s.claim_number, min(b.service_from) AS f, max(b.service_to) AS t
  FROM s JOIN billing_codes b ON b.incident_id = s.incident_id AND b.kind = 'CPT' GROUP BY 1)
SELECT s.claim_number, coalesce(i.rendering_npi, ''), coalesce(strftime(dt.f, '%m/%d/%Y'), ''),
       coalesce(strftime(dt.t, '%m/%d/%Y'), ''), coalesce(i.payer_name, ''), coalesce(i.place_of_service, ''),
       coalesce(i.subscriber_id, ''), coalesce(i.subscriber_last, ''), coalesce(i.subscriber_first, ''),
       coalesce(i.subscriber_gender, ''), coalesce(strftime(i.subscriber_dob, '%m/%d/%Y'), ''),
       coalesce(i.patient_last, ''), coalesce(i.patient_first, ''), coalesce(i.patient_gender, ''),
       coalesce(strftime(i.patient_dob, '%m/%d/%Y'), ''),
       """ + _SLOT_NAMES + """
FROM s JOIN incidents i ON i.incident_id = s.incident_id
LEFT JOIN dt ON dt.claim_number = s.claim_number
LEFT JOIN sl ON sl.claim_number = s.claim_number
"""

SURVEY_EXTRACT_SQL = """
WITH p AS (SELECT npi, arg_min(first_name, provider_id) AS pf, arg_min(last_name, provider_id) AS pl
           FROM provider_roster WHERE npi IS NOT NULL GROUP BY npi),
c AS (SELECT DISTINCT incident_id, code FROM billing_codes
      WHERE kind = 'CPT' AND code IS NOT NULL AND code <> '90870' AND NOT regexp_matches(code, '[FGTfgt|]'))
SELECT i.incident_id, i.claim_number, i.service_dt, i.patient_first, i.patient_last, i.patient_dob,
       i.rendering_npi, p.pf, p.pl, f.facility_name, c.code
FROM incidents i
JOIN facilities f ON f.facility_id = i.facility_id AND upper(f.org_alias) = 'HALV'
JOIN c ON c.incident_id = i.incident_id
LEFT JOIN p ON p.npi = i.rendering_npi
WHERE (i.coverage_rank = 1 OR i.coverage_rank IS NULL)
  AND CAST(i.printed_dt AS DATE) BETWEEN DATE '2025-06-24' AND DATE '2025-06-30'
"""

CODE_RANKS_SQL = """
SELECT incident_id, kind, seq, code, row_number() OVER (PARTITION BY incident_id, kind ORDER BY seq) AS Rank
FROM (SELECT DISTINCT * FROM billing_codes)
"""

DISTINCT_ROWS_SQL = "SELECT DISTINCT incident_id, seq, kind, code, service_from, service_to FROM billing_codes"
