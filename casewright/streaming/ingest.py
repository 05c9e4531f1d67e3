"""Structured Streaming ingestion: landing-file discovery and the live encounter table.

Both jobs read their input table as a file stream with a checkpoint and do
their work in `foreachBatch`.  Every micro-batch writes its output into its
own partition (`part=<id>`) with overwrite, so a batch that is retried after
a failure replaces its earlier, partial attempt and the outcome is
exactly-once even though the sink is plain Parquet.

Landing-file discovery (`discover_files`)
    A listing row is offered once it is eligible (not a log, thumbnail, lock
    or temp file), settled (modified before the run day) and new (its
    basename is not in the ledger that the run started from).  Spark's keyed
    stream state remembers every path, so each is taken once and a
    micro-batch reads nothing that earlier ones wrote.  Files that are still
    being written when the stream sees them would be lost behind the
    checkpoint, so they are set aside as `pending`, and each run ends by
    offering those that have settled since.  The ledger of offered files is
    written in the same partition scheme.

Live encounter table (`stream_encounters`)
    Wide-feed rows are merged per case by a streaming aggregation in update
    mode (see `encounter_state` for the rule): the state store holds one row
    per case, each micro-batch touches only the cases it carries, and the
    updated rows are appended to a change table, one partition per batch.
    No watermark is used: a corrected copy of a case may arrive at any time
    and must still win.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewright import DEFAULT_AS_OF
from casewright.functions.common import as_of_date, basename, blank_to_null, path_segment
from casewright.functions.dates import parse_mdy
from casewright.plans.files import never_data
from casewright.sources.tables import read_table, stream_source_path

OFFER_COLUMNS = ["file_path", "basename", "feed", "modified"]


def _read_parts(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


class FileDiscovery:
    """State folders of one discovery pipeline under `work_dir`."""

    def __init__(self, spark: SparkSession, work_dir: str, base_ledger: DataFrame, as_of=DEFAULT_AS_OF):
        self.spark = spark
        self.work_dir = work_dir.rstrip("/")
        self.base_ledger = base_ledger
        self.as_of = as_of

    def path(self, name: str) -> str:
        return f"{self.work_dir}/{name}"

    def ledger_names(self) -> DataFrame:
        """Lower-cased basenames that the ledger held when the run started."""
        return (self.base_ledger.where(F.col("stage") == "download")
                .select(F.lower("filename").alias("_k")).distinct())

    def offer(self, files: DataFrame, part: str) -> None:
        """Write the settled ones of `files` and their ledger rows as partition `part`."""
        d = as_of_date(self.as_of)
        settled = files.where(F.col("modified") < F.to_timestamp_ntz(F.date_format(d, "yyyy-MM-dd")))
        settled.write.mode("overwrite").parquet(f"{self.path('offered')}/part={part}")
        offered = self.spark.read.schema(settled.schema).parquet(f"{self.path('offered')}/part={part}")
        ledger = (offered.groupBy(F.lower("basename").alias("_k"), "feed").agg(F.min("basename").alias("filename"))
                  .select("filename", d.alias("processed_on"), F.weekday(d).alias("weekday"), "feed",
                          F.lit("download").alias("stage")))
        ledger.write.mode("overwrite").parquet(f"{self.path('ledger')}/part={part}")

    def process(self, listing: DataFrame, part: str) -> None:
        """Offer the settled new files of a micro-batch, whose paths no earlier one had, and set the others aside.

        Judging newness against the starting ledger keeps the result
        independent of how the stream is cut into micro-batches.
        """
        new = listing.withColumn("_k", F.lower("basename")).join(self.ledger_names(), "_k", "left_anti").drop("_k")
        midnight = F.to_timestamp_ntz(F.date_format(as_of_date(self.as_of), "yyyy-MM-dd"))
        new.where(F.col("modified").isNull() | (F.col("modified") >= midnight)).write.mode("overwrite").parquet(
            f"{self.path('pending')}/part={part}")
        self.offer(new, part)

    def catch_up(self) -> None:
        """Offer the files set aside by any run that have settled since.

        Its partition is named after the next stream batch, so a repeated
        catch-up before new data arrives replaces the previous one.
        """
        pending = _read_parts(self.spark, self.path("pending"))
        if pending is None:
            return
        last = pending.agg(F.max(F.substring("part", 2, 12).cast("long"))).first()[0]
        part = f"c{-1 if last is None else last:012d}"
        earlier = _read_parts(self.spark, f"{self.path('offered')}/part=c*")
        if earlier is not None:
            earlier = earlier.where(~F.input_file_name().contains(f"/part={part}/")).select("file_path")
            pending = pending.join(earlier, "file_path", "left_anti")
        self.offer(pending.select(*OFFER_COLUMNS), part)

    def offered(self) -> DataFrame:
        df = _read_parts(self.spark, self.path("offered"))
        if df is None:
            return self.spark.createDataFrame([], "file_path string, basename string, feed string, "
                                                  "modified timestamp_ntz")
        return df.select(*OFFER_COLUMNS)

    def ledger(self) -> DataFrame | None:
        return _read_parts(self.spark, self.path("ledger"))


def discover_files(spark: SparkSession, landing_path: str, base_ledger: DataFrame, work_dir: str,
                   as_of=DEFAULT_AS_OF, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run discovery over every listing file not yet seen by the checkpoint; return all offered files.

    Runs with `availableNow`, so one call processes what has landed and
    stops; calling again later continues from the checkpoint.
    """
    disc = FileDiscovery(spark, work_dir, base_ledger, as_of)
    schema = spark.read.parquet(landing_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        disc.process(batch, f"s{batch_id:012d}")

    b = basename(F.col("file_path"))
    listing = reader.parquet(stream_source_path(spark, landing_path)).where(~never_data(b)).select(
        "file_path", b.alias("basename"), "feed", F.col("modified").cast("timestamp_ntz").alias("modified"))
    q = (listing.dropDuplicates(["file_path"]).writeStream.foreachBatch(on_batch)
         .option("checkpointLocation", disc.path("_checkpoint")).trigger(availableNow=True).start())
    q.awaitTermination()
    disc.catch_up()
    return disc.offered()


# ---------------------------------------------------------------- encounter table

ENCOUNTER_STATE_COLUMNS = ["CSN", "Client", "MRN", "LName", "FName", "DOS", "Facility", "AnesthesiaType", "CSR",
                           "LastFile", "Versions"]
_LATEST = ["Client", "MRN", "LName", "FName", "DOS", "Facility", "AnesthesiaType", "LastFile"]


def encounter_rows(wide_rows: DataFrame) -> DataFrame:
    """Per wide row: the case key, the tracked columns, the apply order and the file."""
    client = path_segment(F.col("source_file"), 2)
    csn = F.concat(client, F.upper(path_segment(F.col("source_file"), 3)), F.col("ANES_ENC_CSN_ID"))
    modified = F.col("file_modified").cast("timestamp_ntz")
    return wide_rows.select(
        csn.alias("CSN"), client.alias("Client"), blank_to_null(F.col("PAT_MRN_ID")).alias("MRN"),
        F.trim("PAT_LAST_NAME").alias("LName"), F.trim("PAT_FIRST_NAME").alias("FName"),
        parse_mdy(F.col("AN_DATE")).alias("DOS"), F.trim("LOC_NAME").alias("Facility"),
        F.col("ANESTHESIA_TYPE").alias("AnesthesiaType"), F.col("source_file").alias("LastFile"),
        modified.alias("CSR"), F.array(F.col("source_file")).alias("_files"),
        F.struct(modified.alias("m"), F.col("source_file").alias("f"), F.col("row_in_file").alias("r")).alias("_order"))


def merge_encounters(state: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Merge encounter rows (as from `encounter_rows`) into a stored state of the same shape.

    For each CSN the row with the greatest order gives every tracked column,
    CSR is the earliest file time and `_files` the distinct files seen.
    Re-applying rows already merged leaves the state unchanged.
    """
    allr = rows if state is None else state.unionByName(rows)
    latest = F.max_by(F.struct(*[F.col(c) for c in _LATEST]), F.col("_order"))
    # collect_set keeps one entry per distinct file list in each task's partial
    # aggregate, so a case delivered in many copies stays small before the shuffle.
    files = F.array_sort(F.array_distinct(F.flatten(F.collect_set("_files"))))
    out = allr.groupBy("CSN").agg(latest.alias("_l"), F.min("CSR").alias("CSR"), files.alias("_files"),
                                  F.max("_order").alias("_order"))
    return out.select("CSN", *[F.col(f"_l.{c}").alias(c) for c in _LATEST], "CSR", "_files", "_order")


def encounter_view(state: DataFrame) -> DataFrame:
    return state.select(*[F.size("_files").cast("int").alias("Versions") if c == "Versions" else F.col(c)
                          for c in ENCOUNTER_STATE_COLUMNS])


def encounter_state(wide_rows: DataFrame) -> DataFrame:
    """The batch result the stream must reach: one current row per case."""
    return encounter_view(merge_encounters(None, encounter_rows(wide_rows)))


def stream_encounters(spark: SparkSession, wide_path: str, work_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge every wide-row file not yet seen by the checkpoint into the stored encounter table.

    The merge is a streaming aggregation on CSN in update mode: Spark keeps
    one state row per case in its state store and each micro-batch touches
    only the cases it carries.  The updated case rows of each batch are
    written to their own partition of the change table; the current table is
    the latest change of each case.
    """
    work = work_dir.rstrip("/")
    changes = f"{work}/encounter_changes"
    schema = spark.read.parquet(wide_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = encounter_rows(reader.parquet(stream_source_path(spark, wide_path)))
    latest = F.max_by(F.struct(*[F.col(c) for c in _LATEST]), F.col("_order"))
    merged = rows.groupBy("CSN").agg(latest.alias("_l"), F.min("CSR").alias("CSR"),
                                     F.collect_set("LastFile").alias("_files"), F.max("_order").alias("_order"))
    merged = merged.select("CSN", *[F.col(f"_l.{c}").alias(c) for c in _LATEST], "CSR",
                           F.array_sort("_files").alias("_files"), "_order")

    def on_batch(updates: DataFrame, batch_id: int) -> None:
        updates.write.mode("overwrite").parquet(f"{changes}/batch={batch_id}")

    q = (merged.writeStream.outputMode("update").foreachBatch(on_batch)
         .option("checkpointLocation", f"{work}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return current_encounters(spark, changes, schema)


def current_encounters(spark: SparkSession, changes_dir: str, schema=None) -> DataFrame:
    """The latest change of each case: the stored encounter table."""
    try:
        ch = spark.read.parquet(changes_dir)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return encounter_state(spark.createDataFrame([], schema))
        raise
    cols = [c for c in ch.columns if c not in ("CSN", "batch")]
    cur = ch.groupBy("CSN").agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("batch")).alias("_c"))
    return encounter_view(cur.select("CSN", *[F.col(f"_c.{c}").alias(c) for c in cols]))


def run_incremental_file_ingest(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    from casewright.session import new_work_dir
    root = tables_dir.rstrip("/")
    return discover_files(spark, f"{root}/landing_files.parquet", read_table(spark, root, "file_ledger"),
                          new_work_dir(spark, "incremental_file_ingest"), as_of)


def run_incremental_encounter_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    from casewright.session import new_work_dir
    return stream_encounters(spark, f"{tables_dir.rstrip('/')}/wide_rows.parquet",
                             new_work_dir(spark, "incremental_encounter_upsert"))


# Reference SQL (DuckDB) for the final results of both streams.
INCREMENTAL_FILE_INGEST_SQL = """
WITH f AS (SELECT file_path, regexp_extract(file_path, '[^/]*$') AS basename, feed, modified FROM landing_files)
SELECT file_path, basename, feed, modified FROM f
WHERE NOT (lower(basename) LIKE '%.log' OR lower(basename) LIKE '%.tmp' OR lower(basename) LIKE '%thumbs.db'
           OR starts_with(lower(basename), '~$'))
  AND modified < TIMESTAMP '2025-07-01 00:00:00'
  AND lower(basename) NOT IN (SELECT lower(filename) FROM file_ledger WHERE stage = 'download')
"""

INCREMENTAL_ENCOUNTER_UPSERT_SQL = """
WITH r AS (
  SELECT split_part(source_file, '/', 3) || upper(split_part(source_file, '/', 4)) || ANES_ENC_CSN_ID AS CSN,
         split_part(source_file, '/', 3) AS Client,
         CASE WHEN PAT_MRN_ID IS NULL OR trim(PAT_MRN_ID) IN ('', 'NA', 'N/A', 'NULL') THEN NULL
              ELSE trim(PAT_MRN_ID) END AS MRN,
         trim(PAT_LAST_NAME) AS LName, trim(PAT_FIRST_NAME) AS FName,
         CASE WHEN regexp_matches(AN_DATE, '^\\s*\\d{1,2}/\\d{1,2}/\\d{4}\\s*$')
              THEN try_strptime(trim(AN_DATE), '%m/%d/%Y')::DATE END AS DOS,
         trim(LOC_NAME) AS Facility, ANESTHESIA_TYPE AS AnesthesiaType,
         file_modified, source_file, row_in_file
  FROM wide_rows),
ranked AS (SELECT *, row_number() OVER (PARTITION BY CSN ORDER BY file_modified DESC, source_file DESC,
                                                            row_in_file DESC) AS rn FROM r),
agg AS (SELECT CSN, min(file_modified) AS CSR, count(DISTINCT source_file)::INT AS Versions FROM r GROUP BY CSN)
SELECT x.CSN, x.Client, x.MRN, x.LName, x.FName, x.DOS, x.Facility, x.AnesthesiaType, a.CSR,
       x.source_file AS LastFile, a.Versions
FROM ranked x JOIN agg a ON x.CSN = a.CSN WHERE x.rn = 1
"""
