"""Delivered cases against billing: what was never keyed, and which codes differ."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewright.functions.common import empty_to_null
from casewright.plans import report_feed, wide_feed, xml_feed
from casewright.plans.feeds import latest_copies
from casewright.sources.tables import Tables

PATIENT_DAY = ["Client", "MRN", "DOS"]


def _mrn(column: str = "MRN"):
    return empty_to_null(F.upper(F.trim(column)))


def billed_days(incidents: DataFrame, facilities: DataFrame) -> DataFrame:
    """Each incident and coverage rank with Client, MRN and DOS; incidents of unknown facilities are left out."""
    return incidents.join(facilities.select("facility_id", F.col("org_alias").alias("Client")), "facility_id").select(
        "incident_id", "coverage_rank", "Client", _mrn("mrn").alias("MRN"), F.to_date("service_dt").alias("DOS"))


def billing_gap_report(cases: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per client and month: delivered cases, those keyed, open or without an MRN, and incidents nobody delivered.

    `cases` has one row per case with Client, MRN and DOS; `incidents` has the
    columns of `billed_days`, of which the primary coverage counts.  A case and
    an incident match by all three; a missing part never matches.
    """
    cases = cases.select("Client", _mrn().alias("MRN"), "DOS", F.lit(1).alias("case"))
    incidents = incidents.where("coverage_rank is null or coverage_rank = 1").select(*PATIENT_DAY, F.lit(0).alias("case"))

    def matched(rows: DataFrame, other: DataFrame) -> DataFrame:
        return rows.join(other.select(*PATIENT_DAY).distinct().withColumn("hit", F.lit(True)), PATIENT_DAY, "left")

    rows = matched(cases, incidents).unionByName(matched(incidents, cases))
    case, hit, known = F.col("case") == 1, F.col("hit").isNotNull(), F.col("MRN").isNotNull()
    return rows.groupBy("Client", F.date_format("DOS", "yyyy-MM").alias("Month")).agg(
        F.count_if(case).alias("delivered"), F.count_if(case & hit).alias("keyed"), F.count_if(case & known & ~hit).alias("open"),
        F.count_if(case & ~known).alias("no_mrn"), F.count_if(~case & ~hit).alias("undelivered"))


def charge_capture_audit(cases: DataFrame, case_codes: DataFrame, incidents: DataFrame, billing_codes: DataFrame) -> DataFrame:
    """Every procedure code of a patient day that both sides know, and which side has it.

    `cases` has CSN, Client, MRN and DOS, `case_codes` CSN and Code, and
    `incidents` the columns of `billed_days`.
    """
    cases = cases.select("CSN", "Client", _mrn().alias("MRN"), "DOS").na.drop(subset=PATIENT_DAY)
    incidents = incidents.select("incident_id", *PATIENT_DAY).na.drop(subset=PATIENT_DAY).distinct()
    billed = billing_codes.where("kind = 'CPT'").select("incident_id", F.col("code").alias("Code"))
    code = empty_to_null(F.upper(F.trim("Code"))).alias("Code")
    sides = [cases.join(case_codes, "CSN").select(*PATIENT_DAY, code, F.lit(True).alias("delivered"), F.lit(False).alias("billed")),
             incidents.join(billed, "incident_id").select(*PATIENT_DAY, code, F.lit(False).alias("delivered"), F.lit(True).alias("billed"))]
    both = cases.select(*PATIENT_DAY).distinct().join(incidents.select(*PATIENT_DAY).distinct(), PATIENT_DAY)
    return sides[0].unionByName(sides[1]).where("Code is not null").groupBy(*PATIENT_DAY, "Code").agg(
        F.max("delivered").alias("delivered"), F.max("billed").alias("billed")).join(both, PATIENT_DAY, "left_semi")


def delivered_codes(tables: Tables, latest: DataFrame) -> DataFrame:
    """CSN and Code of the procedures in each case's latest copy."""
    wide = wide_feed.child_rows(tables.wide_rows)["codes"]
    feeds = [wide.withColumn("Code", F.explode(F.split("Code", ","))), xml_feed.xml_procedure_codes(tables.xml_cases),
             report_feed.report_procedures(tables.report_texts)]
    rows = reduce(DataFrame.unionByName, (df.where("Type = 'CPT'").select(
        "CSN", "SourceFile", (F.col("row_in_file") if "row_in_file" in df.columns else F.lit(0)).cast("int").alias("row_in_file"), "Code")
        for df in feeds))
    return rows.join(latest, ["CSN", "SourceFile", "row_in_file"], "left_semi").select("CSN", "Code")


def run_billing_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return billing_gap_report(latest_copies(t, PATIENT_DAY), billed_days(t.incidents, t.facilities))


def run_charge_capture_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    latest = latest_copies(t, PATIENT_DAY)
    return charge_capture_audit(latest, delivered_codes(t, latest), billed_days(t.incidents, t.facilities), t.billing_codes)
