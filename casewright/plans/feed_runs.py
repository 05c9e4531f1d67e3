"""Whole feed runs: new files in, normalized tables upserted, rejects set aside, ledger updated.

One run of a feed does, in order:

1. take the feed's files whose basename has no `load` row in the ledger;
2. extract the normalized tables from those files only;
3. set aside whole files that fail validation (quarantine), so a bad file
   never half-loads and, being kept out of the ledger, is retried next run;
4. copy resolved provider names and NPIs from the name crosswalk;
5. merge every table into its stored state by key (latest file wins per
   key, the first receipt date is kept), rewriting only the partitions that
   the new files touch (see operators.stored_table);
6. append ledger rows for the files that loaded.

Tables are merged before the ledger is written, so a run that dies midway
leaves the ledger without the files and the next run redoes them; the keyed
merge makes redoing a file harmless.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewright import DEFAULT_AS_OF
from casewright.functions.common import as_of_date, basename, norm_key, path_segment
from casewright.operators.merge import with_order
from casewright.operators.stored_table import merge_into_table
from casewright.operators.versioned import current_version, record_version
from casewright.plans import report_feed, wide_feed, xml_feed
from casewright.plans.resolve import enrich_by_raw_name
from casewright.sources.report_text import report_base
from casewright.sources.tables import Tables
from casewright.sources.xml_cases import parse_cases

# Merge keys of the normalized tables.
TABLE_KEYS = {
    "encounter": ["CSN"],
    "guarantor": ["CSN"],
    "insurance": ["CSN", "Rank"],
    "provider": ["CSN", "Rank", "RawNameProvider", "TypeProvider"],
    "codes": ["CSN", "Type", "Rank"],
}
FIRST_COLUMNS = {"encounter": ["CSR"]}


def new_files(files: DataFrame, ledger: DataFrame, stage: str = "load") -> DataFrame:
    """Files (SourceFile, modified) whose basename has no ledger row of `stage`, compared case-insensitively."""
    seen = ledger.where(F.col("stage") == stage).select(F.lower("filename").alias("_k")).distinct()
    return (files.withColumn("_k", F.lower(basename(F.col("SourceFile"))))
            .join(seen, "_k", "left_anti").drop("_k"))


def ledger_with_runs(spark: SparkSession, ledger: DataFrame, work_dir: str) -> DataFrame:
    """The given ledger plus the rows earlier runs in `work_dir` appended."""
    try:
        runs = spark.read.parquet(f"{work_dir}/ledger")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return ledger
        raise
    return ledger.select("filename", "stage").unionByName(runs.select("filename", "stage"))


def _ordered(df: DataFrame, files: DataFrame, row_col: str | None = None) -> DataFrame:
    """Attach the apply order (file modified time, path, row) from the per-file table."""
    j = df.join(files.select("SourceFile", F.col("modified").alias("_m")), "SourceFile")
    row = F.col(row_col) if row_col else F.lit(0)
    out = with_order(j, F.col("_m").alias("m"), F.col("SourceFile").alias("f"), row.alias("r")).drop("_m")
    return out.drop(row_col) if row_col else out


def _provider_shape(df: DataFrame) -> DataFrame:
    """Provider rows with the Client and NPIProvider columns the crosswalk lookup needs."""
    if "Client" not in df.columns:
        df = df.withColumn("Client", path_segment(F.col("SourceFile"), 2))
    if "NPIProvider" not in df.columns:
        df = df.withColumn("NPIProvider", F.lit(None).cast("string"))
    return df


def load_tables(tables: dict[str, DataFrame], files: DataFrame, rejects: DataFrame, crosswalk: DataFrame,
                state_dir: str, row_cols: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Merge the good files' rows of each table into its stored state."""
    good_files = files.join(rejects.select("SourceFile").distinct(), "SourceFile", "left_anti")
    out = {}
    for name, df in tables.items():
        rows = df.join(good_files.select("SourceFile"), "SourceFile", "left_semi")
        if name == "provider":
            rows = enrich_by_raw_name(_provider_shape(rows), crosswalk)
        rows = _ordered(rows, good_files, (row_cols or {}).get(name))
        out[name] = merge_into_table(rows, f"{state_dir}/{name}", TABLE_KEYS[name], FIRST_COLUMNS.get(name, ()))
    return out


def record_run(spark: SparkSession, files: DataFrame, rejects: DataFrame, work_dir: str, feed: str, version: int,
               as_of=DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Write the quarantine and the new `load` ledger rows of this run; return both as stored."""
    q = rejects.groupBy("SourceFile").agg(F.min("reason").alias("reason"))
    q = q.select("SourceFile", "reason", F.lit(version).alias("run"))
    q.write.mode("overwrite").parquet(f"{work_dir}/quarantine/run={version}")
    d = as_of_date(as_of)
    loaded = files.join(q.select("SourceFile"), "SourceFile", "left_anti")
    led = (loaded.groupBy(F.lower(basename(F.col("SourceFile"))).alias("_k"))
           .agg(F.min(basename(F.col("SourceFile"))).alias("filename"))
           .select("filename", d.alias("processed_on"), F.weekday(d).alias("weekday"), F.lit(feed).alias("feed"),
                   F.lit("load").alias("stage")))
    led.write.mode("overwrite").parquet(f"{work_dir}/ledger/run={version}")
    return (spark.read.parquet(f"{work_dir}/quarantine/run={version}"),
            spark.read.parquet(f"{work_dir}/ledger/run={version}"))


def run_summary(spark: SparkSession, feed: str, files: DataFrame, stored: dict[str, DataFrame],
                quarantine: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per output: table states with their row and case counts, the quarantine and the ledger."""
    parts = [df.agg(F.lit(name).alias("output"), F.count(F.lit(1)).alias("rows"),
                    F.count_distinct("CSN").alias("cases")) for name, df in stored.items()]
    parts.append(quarantine.agg(F.lit("quarantine").alias("output"), F.count(F.lit(1)).alias("rows"),
                                F.lit(None).cast("bigint").alias("cases")))
    parts.append(ledger.agg(F.lit("ledger").alias("output"), F.count(F.lit(1)).alias("rows"),
                            F.lit(None).cast("bigint").alias("cases")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(feed).alias("feed"), "output", "rows", "cases")


def file_status(spark: SparkSession, files: DataFrame, rejects: DataFrame, run_dir: str) -> DataFrame:
    """The run's files with their reject reason (null when good), written once and read back.

    Every table of the run joins to this small stored table instead of
    re-running the validation that produced it.
    """
    reasons = rejects.groupBy("SourceFile").agg(F.min("reason").alias("reason"))
    files.join(reasons, "SourceFile", "left").write.mode("overwrite").parquet(f"{run_dir}/files")
    return spark.read.parquet(f"{run_dir}/files")


def _feed_run(spark: SparkSession, feed: str, status: DataFrame, tables: dict[str, DataFrame],
              crosswalk: DataFrame, work_dir: str, version: int, as_of, row_cols=None) -> DataFrame:
    files = status.select("SourceFile", "modified")
    rejects = status.where(F.col("reason").isNotNull()).select("SourceFile", "reason")
    stored = load_tables(tables, files, rejects, crosswalk, f"{work_dir}/tables", row_cols)
    quarantine, ledger = record_run(spark, files, rejects, work_dir, feed, version, as_of)
    record_version(spark, f"{work_dir}/runs", version)
    return run_summary(spark, feed, files, stored, quarantine, ledger)


def _start(spark: SparkSession, work_dir: str) -> tuple[int, str]:
    version = (current_version(spark, f"{work_dir}/runs") or 0) + 1
    return version, f"{work_dir}/runs/run={version}"


# ---------------------------------------------------------------- the three feeds

def standard_facility(encounters: DataFrame, facilities: DataFrame) -> DataFrame:
    """Facility names in the facility table's spelling for the encounter's client; unknown names kept.

    The facility table is a fixed reference list (one row per facility), so
    Spark broadcasts it under its size check and the encounters never shuffle.
    """
    fac = (facilities.groupBy(F.col("org_alias").alias("_c"), norm_key("facility_name").alias("_k"))
           .agg(F.min_by("facility_name", "facility_id").alias("_name")))
    j = encounters.join(fac, (F.col("Client") == F.col("_c")) & (norm_key("Facility") == F.col("_k")), "left")
    return j.withColumn("Facility", F.coalesce("_name", "Facility")).drop("_c", "_k", "_name")


def wide_feed_ingest(spark: SparkSession, wide_rows: DataFrame, ledger: DataFrame, crosswalk: DataFrame,
                     facilities: DataFrame, work_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """A wide-feed run.  A file with a row whose state name is unknown is quarantined whole."""
    files = new_files(wide_rows.groupBy(F.col("source_file").alias("SourceFile"))
                      .agg(F.max("file_modified").alias("modified")), ledger_with_runs(spark, ledger, work_dir))
    rows = wide_rows.join(files.select(F.col("SourceFile").alias("source_file")), "source_file", "left_semi")
    version, run_dir = _start(spark, work_dir)
    bad = wide_feed.wide_encounters(rows)[1]
    status = file_status(spark, files, bad.select(F.col("source_file").alias("SourceFile"), "reason"), run_dir)
    e = standard_facility(wide_feed.wide_encounter_rows(rows).where("_state_ok"), facilities)
    tables = {"encounter": e.select(*wide_feed.ENCOUNTER_COLUMNS, "_row"),
              **{k: df.drop("file_modified") for k, df in wide_feed.child_rows(rows).items()}}
    row_cols = {"encounter": "_row", "insurance": "row_in_file", "provider": "row_in_file", "codes": "row_in_file"}
    return _feed_run(spark, "wide", status, tables, crosswalk, work_dir, version, as_of, row_cols)


def xml_feed_ingest(spark: SparkSession, xml_cases: DataFrame, ledger: DataFrame, crosswalk: DataFrame,
                    work_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """An XML-feed run.  Malformed documents and cases without a case id are quarantined."""
    files = new_files(xml_cases.select(F.col("file_path").alias("SourceFile"), "modified"),
                      ledger_with_runs(spark, ledger, work_dir))
    docs = xml_cases.join(files.select(F.col("SourceFile").alias("file_path")), "file_path", "left_semi")
    version, run_dir = _start(spark, work_dir)
    # Parse each new document once; every extractor reads the stored structs.
    parse_cases(docs, coded=True).write.mode("overwrite").parquet(f"{run_dir}/parsed")
    parsed = spark.read.parquet(f"{run_dir}/parsed")
    status = file_status(spark, files, parsed.where("not ok").select("SourceFile", "reason"), run_dir)
    codes = (xml_feed.xml_procedure_codes(parsed)
             .unionByName(xml_feed.xml_diagnoses(parsed), allowMissingColumns=True)
             .unionByName(xml_feed.xml_history(parsed), allowMissingColumns=True)
             .unionByName(xml_feed.xml_followup(parsed), allowMissingColumns=True))
    tables = {"encounter": xml_feed.xml_encounters(parsed), "provider": xml_feed.xml_providers(parsed),
              "codes": codes}
    return _feed_run(spark, "xml", status, tables, crosswalk, work_dir, version, as_of)


def report_feed_ingest(spark: SparkSession, report_texts: DataFrame, ledger: DataFrame, crosswalk: DataFrame,
                       work_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """A report-feed run.  A report without a serial number, a service date or an MRN is quarantined."""
    files = new_files(report_texts.select(F.col("file_path").alias("SourceFile"), "modified"),
                      ledger_with_runs(spark, ledger, work_dir))
    texts = report_texts.join(files.select(F.col("SourceFile").alias("file_path")), "file_path", "left_semi")
    version, run_dir = _start(spark, work_dir)
    # Clean and split each new report once; every extractor reads the stored lines.
    report_base(texts).write.mode("overwrite").parquet(f"{run_dir}/reports")
    texts = spark.read.parquet(f"{run_dir}/reports")
    enc = report_feed.report_encounters(texts)
    reason = (F.when(F.col("CSN") == F.concat(F.col("Client"), F.lit("REPORT")), "no contact serial number")
              .when(F.col("DOS").isNull(), "no encounter date")
              .when(F.col("MRN").isNull(), "no MRN"))
    status = file_status(spark, files, enc.select("SourceFile", reason.alias("reason")).where("reason is not null"),
                         run_dir)
    codes = (report_feed.report_procedures(texts)
             .unionByName(report_feed.report_diagnoses(texts), allowMissingColumns=True)
             .unionByName(report_feed.report_history(texts), allowMissingColumns=True))
    tables = {"encounter": enc, "guarantor": report_feed.report_guarantors(texts),
              "insurance": report_feed.report_insurance(texts),
              "provider": report_feed.report_providers(texts).select(*report_feed.PROVIDER_COLUMNS), "codes": codes}
    return _feed_run(spark, "report", status, tables, crosswalk, work_dir, version, as_of)


def _work(spark: SparkSession, job: str) -> str:
    from casewright.session import new_work_dir
    return new_work_dir(spark, job)


def run_wide_feed_ingest(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return wide_feed_ingest(spark, t.wide_rows, t.file_ledger, t.name_crosswalk, t.facilities,
                            _work(spark, "wide_feed_ingest"), as_of)


def run_xml_feed_ingest(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return xml_feed_ingest(spark, t.xml_cases, t.file_ledger, t.name_crosswalk, _work(spark, "xml_feed_ingest"), as_of)


def run_report_feed_ingest(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return report_feed_ingest(spark, t.report_texts, t.file_ledger, t.name_crosswalk,
                              _work(spark, "report_feed_ingest"), as_of)

