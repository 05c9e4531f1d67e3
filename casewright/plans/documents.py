"""Billing packets and folder listings: which document files belong to which case.

A billing packet is the set of files a biller attaches to a case: the
hospital's converted case reports, then the schedule and billing-slip files
that list the case.  Report files are named `yyyy.MM.dd MRN LAST, FIRST
id.pdf`, so the case key can be read from the name and the files joined to
the expected cases by equality (service day and MRN, or service day and
name when the MRN is blank), never by a pattern match over all pairs.

The file-sharing service answers folder listings as JSON documents
(`{"Children": [{"Id": ..., "Name": ...}, ...]}`); `flatten_json_listings`
turns stored responses into rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewright import DEFAULT_AS_OF
from casewright.functions.common import basename, path_segment
from casewright.plans.reconcile import schedule_evidence, slip_evidence
from casewright.sources.tables import Tables
from casewright.sources.workbooks import parse_workbooks

# Report document names: service day, MRN, "LAST, FIRST", source case id, optional " (n)" for re-sends.
REPORT_NAME = r"^(\d{4}\.\d{2}\.\d{2}) (\S+) ([^,]+), (.+) (\d+)(?: \(\d+\))?\.pdf$"


def hospital_documents(landing: DataFrame, feed: str = "report") -> DataFrame:
    """Report files with the case key read from their names (files not named by the rule are left out)."""
    name = basename(F.col("file_path"))
    ok = name.rlike(REPORT_NAME)
    return landing.where((F.col("feed") == feed) & ok).select(
        path_segment(F.col("file_path"), 2).alias("Client"),
        F.to_date(F.regexp_extract(name, REPORT_NAME, 1), "yyyy.MM.dd").alias("DOS"),
        F.regexp_extract(name, REPORT_NAME, 2).alias("MRN"),
        F.upper(F.trim(F.regexp_extract(name, REPORT_NAME, 3))).alias("LName"),
        F.upper(F.trim(F.regexp_extract(name, REPORT_NAME, 4))).alias("FName"),
        "file_path")


def expected_cases(evidence_rows: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Schedule and settled slip lines as (case key, evidence file, kind)."""
    cols = ["Client", "DOS", "MRN", "LName", "FName"]
    sched = schedule_evidence(evidence_rows).select(*cols, F.col("Schedule").alias("file_path"),
                                                    F.lit(1).alias("kind"))
    slips = slip_evidence(evidence_rows, as_of).select(*cols, F.col("BillingSlip").alias("file_path"),
                                                       F.lit(2).alias("kind"))
    return sched.unionByName(slips).where(F.col("DOS").isNotNull())


def packet_manifest(landing: DataFrame, evidence_rows: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per expected case: its hospital report files (by path), then its schedule and slip files, in order.

    A case is (client, service day, MRN), or (client, service day, last and
    first name) when the MRN is blank.
    """
    ev = expected_cases(evidence_rows, as_of)
    docs = hospital_documents(landing)
    by_mrn = ev.where(F.col("MRN").isNotNull()).select("Client", "DOS", "MRN", "LName", "FName").distinct()
    by_name = ev.where(F.col("MRN").isNull()).select("Client", "DOS", "MRN", "LName", "FName").distinct()
    hosp = (by_mrn.join(docs.select("Client", "DOS", "MRN", "file_path"), ["Client", "DOS", "MRN"])
            .unionByName(by_name.join(docs.select("Client", "DOS", "LName", "FName", "file_path"),
                                      ["Client", "DOS", "LName", "FName"]))
            .select("Client", "DOS", "MRN", "LName", "FName", "file_path", F.lit(0).alias("kind")))
    files = hosp.unionByName(ev.select("Client", "DOS", "MRN", "LName", "FName", "file_path", "kind"))
    # Name columns identify the case only when the MRN is blank.
    key_l = F.when(F.col("MRN").isNull(), F.col("LName"))
    key_f = F.when(F.col("MRN").isNull(), F.col("FName"))
    per = (files.withColumn("_l", key_l).withColumn("_f", key_f)
           .groupBy("Client", "DOS", "MRN", "_l", "_f", "kind", "file_path")
           .agg(F.max("LName").alias("LName"), F.max("FName").alias("FName")))
    out = per.groupBy("Client", "DOS", "MRN", "_l", "_f").agg(
        F.max("LName").alias("LName"), F.max("FName").alias("FName"),
        F.transform(F.array_sort(F.collect_list(F.struct("kind", "file_path"))), lambda x: x["file_path"]).alias("Files"),
        F.count_if(F.col("kind") == 0).alias("HospitalFiles"),
        F.count_if(F.col("kind") > 0).alias("EvidenceFiles"))
    return out.select("Client", "DOS", "MRN", "LName", "FName", "Files", "HospitalFiles", "EvidenceFiles")


LISTING_SCHEMA = "Children ARRAY<STRUCT<Id: STRING, Name: STRING>>"


def flatten_json_listings(responses: DataFrame, body_col: str = "body") -> DataFrame:
    """(folder, Id, Name) rows from stored listing responses; a response that is not JSON gives no rows."""
    parsed = F.from_json(F.col(body_col), LISTING_SCHEMA)
    return (responses.select("folder", F.inline_outer(F.coalesce(parsed["Children"], F.array())))
            .where(F.col("Id").isNotNull() | F.col("Name").isNotNull()))


def latest_listings(listings: DataFrame) -> DataFrame:
    """(folder, page, body): the last successful response for each page; failed requests hold no children."""
    good = F.get_json_object("response", "$.Children").isNotNull()
    return listings.where(good).groupBy("folder", "page").agg(F.max_by("response", "fetched_at").alias("body"))


def run_flatten_json_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_json_listings(latest_listings(Tables(spark, tables_dir).folder_listings))


def run_scan_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = Tables(spark, tables_dir).slip_workbooks
    return parse_workbooks(files.select(F.col("file_path").alias("path"), "content"))


def run_packet_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return packet_manifest(t.landing_files, t.evidence_rows)
