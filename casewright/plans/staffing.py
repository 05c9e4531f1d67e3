"""Who staffed the delivered cases: workload per month, and cases covered at the same time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewright.functions.common import blank_to_null, norm_key, path_segment
from casewright.plans import report_feed, wide_feed, xml_feed
from casewright.plans.feeds import latest_copies
from casewright.sources.tables import Tables

STAFF = ["CSN", "Rank", "RawNameProvider", "NPIProvider", "StartTime", "StopTime"]


def with_npi(rows: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """`rows` (Client, RawNameProvider, NPIProvider) with NPI: their own, else the lowest that the crosswalk has for the name."""
    known = crosswalk.where(F.trim("npi") != "").groupBy(F.col("client").alias("_c"), norm_key("raw_name").alias("_k")).agg(
        F.min(F.trim("npi")).alias("_npi"))
    own = blank_to_null("NPIProvider")
    return rows.join(known, own.isNull() & (F.col("Client") == F.col("_c")) & (norm_key("RawNameProvider") == F.col("_k")), "left").withColumn(
        "NPI", F.coalesce(own, "_npi")).drop("_c", "_k", "_npi", "NPIProvider")


def staffing(tables: Tables) -> DataFrame:
    """Anesthetist rows of each case's latest copy, with its Client and DOS; exact repeats count once."""
    feeds = [wide_feed.wide_providers(tables.wide_rows), xml_feed.xml_providers(tables.xml_cases),
             report_feed.report_providers(tables.report_texts)]
    rows = reduce(DataFrame.unionByName, (df.where("TypeProvider = 'Anesthetist'").select(
        "SourceFile", (F.col("row_in_file") if "row_in_file" in df.columns else F.lit(0)).cast("int").alias("row_in_file"),
        *(F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in STAFF)) for df in feeds))
    latest = latest_copies(tables, ["Client", "DOS"], with_rejected=True)
    return with_npi(rows.join(latest, ["CSN", "SourceFile", "row_in_file"]).select("Client", "DOS", *STAFF).distinct(), tables.name_crosswalk)


def provider_workload(staff: DataFrame, visits: DataFrame) -> DataFrame:
    """Cases staffed, whole anesthesia minutes and rounding visits per client, month and provider.

    `staff` has Client, DOS, CSN, RawNameProvider, NPI, StartTime and StopTime;
    `visits` has Client, EncounterDOS, RawNameProvider and NPI.  Providers
    without an NPI go by their name.
    """
    minutes = F.when(F.col("StopTime") >= F.col("StartTime"), F.timestamp_diff("MINUTE", "StartTime", "StopTime")).otherwise(0)
    name = F.when(F.col("NPI").isNull(), F.upper(F.trim("RawNameProvider"))).alias("Name")
    month = lambda day: F.date_format(day, "yyyy-MM").alias("Month")
    rows = staff.select("Client", month("DOS"), "NPI", name, "CSN", minutes.alias("minutes"), F.lit(0).alias("visit")).unionByName(
        visits.select("Client", month("EncounterDOS"), "NPI", name, F.lit(None).cast("string").alias("CSN"),
                      F.lit(0).cast("long").alias("minutes"), F.lit(1).alias("visit")))
    return rows.groupBy("Client", "Month", "NPI", "Name").agg(
        F.count_distinct("CSN").alias("cases"), F.sum("minutes").alias("minutes"), F.sum("visit").alias("visits"))


def staff_concurrency(staff: DataFrame) -> DataFrame:
    """Per provider and day: cases covered, the most at one instant, and whole minutes with two or more.

    `staff` has NPI, CSN, StartTime and StopTime; a case is covered up to, but
    not including, its stop.  Shifts are cut at midnight, and a provider's rows
    of one case are joined where they overlap.  Then the number of open cases is
    carried along the starts and stops of the day, so cases are never paired.
    """
    day = F.col("Day").cast("timestamp_ntz")
    shifts = staff.where("NPI is not null and StopTime > StartTime").select(
        "NPI", "CSN", "StartTime", "StopTime", F.explode(F.sequence(F.to_date("StartTime"), F.to_date("StopTime"))).alias("Day"))
    shifts = shifts.select("NPI", "CSN", "Day", F.greatest("StartTime", day).alias("start"),
                           F.least("StopTime", day + F.expr("INTERVAL 1 DAY")).alias("stop")).where("stop > start")
    of_case = Window.partitionBy("NPI", "Day", "CSN").orderBy("start", "stop")
    before = F.max("stop").over(of_case.rowsBetween(Window.unboundedPreceding, -1))
    runs = shifts.withColumn("_new", F.coalesce((F.col("start") > before).cast("int"), F.lit(1))).withColumn(
        "_run", F.sum("_new").over(of_case.rowsBetween(Window.unboundedPreceding, 0)))
    runs = runs.groupBy("NPI", "Day", "CSN", "_run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    changes = runs.select("NPI", "Day", "CSN", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("stop").alias("at"), F.lit(-1).alias("change")))))
    changes = changes.groupBy("NPI", "Day", "at").agg(F.sum("change").alias("change"), F.collect_set("CSN").alias("_cases"))
    of_day = Window.partitionBy("NPI", "Day").orderBy("at")
    steps = changes.select("NPI", "Day", "_cases", F.sum("change").over(of_day).alias("open"),
                           F.timestamp_diff("MICROSECOND", "at", F.lead("at").over(of_day)).alias("lasts"))
    return steps.groupBy("NPI", "Day").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("_cases")))).cast("long").alias("cases"), F.max("open").alias("peak"),
        F.floor(F.sum(F.when(F.col("open") > 1, F.col("lasts")).otherwise(0)) / 60_000_000).alias("shared_minutes"))


def run_provider_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    visits = xml_feed.upsert_rounding_visits(t.xml_cases).select(
        path_segment("Filename", 2).alias("Client"), "EncounterDOS", F.concat("LNameProvider", F.lit(", "), "FNameProvider").alias("RawNameProvider"),
        F.col("NPI").alias("NPIProvider"))
    return provider_workload(staffing(t), with_npi(visits, t.name_crosswalk))


def run_staff_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staff_concurrency(staffing(Tables(spark, tables_dir)))
