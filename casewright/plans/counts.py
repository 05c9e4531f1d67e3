"""Batch versus keyed case counts.

Hospitals report how many cases they batched per facility and day
(`batch_log`); the billing system holds the incidents that were keyed.  The
comparison shows, for each facility and service day in a window around the
run date, both numbers side by side so that missing work stands out.

Both sides are aggregated before they are joined, so the join works on one
row per facility and day however many incidents or batches there are.  The
facility dimension is tiny and is broadcast by Spark's size-checked join
selection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewright import DEFAULT_AS_OF
from casewright.functions.common import as_of_date, as_of_ts, norm_key
from casewright.sources.tables import Tables


def _window(c, as_of, back_days: int = 45, fwd_days: int = 1):
    t = as_of_ts(as_of)
    return c.between(t - F.expr(f"INTERVAL {back_days} DAYS"), t + F.expr(f"INTERVAL {fwd_days} DAYS"))


def _primary_incidents(incidents: DataFrame, as_of) -> DataFrame:
    return incidents.where((F.col("coverage_rank").isNull() | (F.col("coverage_rank") == 1))
                           & _window(F.col("service_dt"), as_of))


def batch_counts(batch_log: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sum of batched cases per client, facility (case-insensitive) and day."""
    b = batch_log.where(_window(F.col("dosdt"), as_of))
    return (b.groupBy(F.upper(F.trim("client")).alias("client"),
                      norm_key("facility").alias("_fkey"),
                      F.to_date("dosdt").alias("dos"))
            .agg(F.min(F.trim("facility")).alias("facility"),
                 F.sum(F.col("casecnt").cast("bigint")).alias("cases"))
            .select("client", "facility", "dos", "cases"))


def keyed_counts(incidents: DataFrame, facilities: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Incidents keyed per organization, facility and service day."""
    per_fac = (_primary_incidents(incidents, as_of)
               .groupBy("facility_id", F.to_date("service_dt").alias("dos"))
               .agg(F.count(F.lit(1)).alias("cases")))
    return (per_fac.join(facilities.select("facility_id", "facility_name", "org_alias"), "facility_id")
            .groupBy(F.col("org_alias").alias("client"), F.col("facility_name").alias("facility"), "dos")
            .agg(F.sum("cases").alias("cases")))


def batch_vs_keyed_counts(batch_log: DataFrame, incidents: DataFrame, facilities: DataFrame,
                          as_of=DEFAULT_AS_OF, by_client: bool = False) -> DataFrame:
    """Full outer comparison of batched and keyed counts per facility and day.

    The facility name (trimmed, case-insensitive) and the day form the key;
    with `by_client` the client joins the key, which keeps clients that
    share a facility name apart.
    """
    b = batch_log.where(_window(F.col("dosdt"), as_of))
    bkeys = [norm_key("facility").alias("_fkey"), F.to_date("dosdt").alias("_dos")]
    if by_client:
        bkeys.append(F.upper(F.trim("client")).alias("_client"))
    batched = (b.groupBy(*bkeys)
               .agg(F.min(F.trim("facility")).alias("_bname"),
                    F.sum(F.col("casecnt").cast("bigint")).alias("_batched")))
    per_fac = (_primary_incidents(incidents, as_of)
               .groupBy("facility_id", F.to_date("service_dt").alias("_dos"))
               .agg(F.count(F.lit(1)).alias("_n")))
    kkeys = [norm_key("facility_name").alias("_fkey"), "_dos"]
    if by_client:
        kkeys.append(F.upper(F.col("org_alias")).alias("_client"))
    keyed = (per_fac.join(facilities.select("facility_id", "facility_name", "org_alias"), "facility_id")
             .groupBy(*kkeys)
             .agg(F.min("facility_name").alias("_kname"), F.sum("_n").alias("_keyed")))
    on = ["_fkey", "_dos"] + (["_client"] if by_client else [])
    j = batched.join(keyed, on, "full")
    return j.select(
        F.coalesce("_kname", "_bname").alias("facility"),
        F.date_format("_dos", "MM/dd/yyyy").alias("dos"),
        F.coalesce(F.col("_batched").cast("string"), F.lit("0")).alias("batched"),
        F.coalesce(F.col("_keyed").cast("string"), F.lit("0")).alias("keyed"),
    )


def resolve_client_facility(batch_log: DataFrame, incidents: DataFrame, facilities: DataFrame,
                            as_of=DEFAULT_AS_OF) -> DataFrame:
    """Batched and keyed counts per facility and day under the organizations they belong to.

    The two counts meet by facility name and day only.  Each pair is listed
    for the organization that batched it and the one that keyed it, as long
    as that organization has a facility of the name; other pairs are left out.
    """
    place = [norm_key("facility").alias("_fkey"), "dos"]
    batched = batch_counts(batch_log, as_of).select(*place, norm_key("client").alias("_by"), F.col("cases").alias("_batched"))
    keyed = keyed_counts(incidents, facilities, as_of).select(
        *place, norm_key("client").alias("_in"), F.col("cases").alias("_keyed"))
    pairs = batched.join(keyed, ["_fkey", "dos"], "full").withColumn(
        "_org", F.explode(F.array_distinct(F.array_compact(F.array("_by", "_in")))))
    assigned = facilities.select(norm_key("org_alias").alias("_org"), norm_key("facility_name").alias("_fkey"),
                                 F.col("org_alias").alias("client"), F.col("facility_name").alias("facility"))

    def text(count: str):
        return F.coalesce(F.col(count), F.lit(0)).cast("string")

    return pairs.join(assigned, ["_org", "_fkey"]).select(
        "client", "facility", F.date_format("dos", "MM/dd/yyyy").alias("dos"), text("_keyed").alias("keyed"),
        text("_batched").alias("batched")).distinct()


def daily_totals(batch_log: DataFrame, incidents: DataFrame, facilities: DataFrame,
                 as_of=DEFAULT_AS_OF, days: int = 46) -> DataFrame:
    """Keyed and batched totals per day for the `days` days ending at as_of.

    Rows come at three levels: per client and facility, per client, and
    overall; days without cases show zero.  The facility grid is built per
    facility with `sequence`, so no cross join is needed, and one rollup
    aggregation produces all three levels.
    """
    end = as_of_date(as_of)
    start = F.date_sub(end, days - 1)
    b = (batch_log.where(_window(F.col("dosdt"), as_of))
         .select(F.upper(F.trim("client")).alias("client"), norm_key("facility").alias("fkey"),
                 F.trim("facility").alias("fname"), F.to_date("dosdt").alias("dos"),
                 F.col("casecnt").cast("bigint").alias("batched"), F.lit(0).cast("bigint").alias("keyed")))
    k_per = (_primary_incidents(incidents, as_of)
             .groupBy("facility_id", F.to_date("service_dt").alias("dos"))
             .agg(F.count(F.lit(1)).alias("keyed")))
    k = (k_per.join(facilities.select("facility_id", "facility_name", "org_alias"), "facility_id")
         .select(F.upper("org_alias").alias("client"), norm_key("facility_name").alias("fkey"),
                 F.col("facility_name").alias("fname"), "dos",
                 F.lit(0).cast("bigint").alias("batched"), F.col("keyed").cast("bigint")))
    both = b.unionByName(k).where(F.col("dos").between(start, end))
    per_day = both.groupBy("client", "fkey", "dos").agg(F.sum("batched").alias("batched"),
                                                        F.sum("keyed").alias("keyed"))
    grid = (both.groupBy("client", "fkey").agg(F.min("fname").alias("facility"))
            .select("client", "fkey", "facility", F.explode(F.sequence(start, end)).alias("dos")))
    filled = (grid.join(per_day, ["client", "fkey", "dos"], "left")
              .select("client", "fkey", "facility", "dos",
                      F.coalesce("batched", F.lit(0).cast("bigint")).alias("batched"),
                      F.coalesce("keyed", F.lit(0).cast("bigint")).alias("keyed")))
    rolled = (filled.rollup("dos", "client", "fkey")
              .agg(F.min("facility").alias("facility"), F.sum("batched").alias("batched"),
                   F.sum("keyed").alias("keyed"), F.grouping_id().alias("_g")))
    level = (F.when(F.col("_g") == 0, "facility").when(F.col("_g") == 1, "client")
             .when(F.col("_g") == 3, "all"))
    return (rolled.where(F.col("_g").isin(0, 1, 3))
            .select(level.alias("level"),
                    F.when(F.col("_g") <= 1, F.col("client")).alias("client"),
                    F.when(F.col("_g") == 0, F.col("facility")).alias("facility"),
                    "dos", "batched", "keyed"))


def run_batch_counts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return batch_counts(Tables(spark, tables_dir).batch_log, as_of)


def run_keyed_counts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return keyed_counts(t.incidents, t.facilities, as_of)


def run_batch_vs_keyed_counts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return batch_vs_keyed_counts(t.batch_log, t.incidents, t.facilities, as_of)


def run_resolve_client_facility(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return resolve_client_facility(t.batch_log, t.incidents, t.facilities, as_of)


def run_daily_totals(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return daily_totals(t.batch_log, t.incidents, t.facilities, as_of)


# Reference SQL (DuckDB) for the default run date, used to test the jobs.
BATCH_COUNTS_SQL = """
SELECT upper(trim(client)) AS client, min(trim(facility)) AS facility, CAST(dosdt AS DATE) AS dos,
       CAST(sum(casecnt) AS BIGINT) AS cases
FROM batch_log
WHERE dosdt BETWEEN TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 45 DAY AND TIMESTAMP '2025-07-01 00:00:00' + INTERVAL 1 DAY
GROUP BY upper(trim(client)), lower(trim(facility)), CAST(dosdt AS DATE)
"""

KEYED_COUNTS_SQL = """
SELECT f.org_alias AS client, f.facility_name AS facility, CAST(i.service_dt AS DATE) AS dos,
       count(*) AS cases
FROM incidents i JOIN facilities f ON f.facility_id = i.facility_id
WHERE (i.coverage_rank = 1 OR i.coverage_rank IS NULL)
  AND i.service_dt BETWEEN TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 45 DAY AND TIMESTAMP '2025-07-01 00:00:00' + INTERVAL 1 DAY
GROUP BY 1, 2, 3
"""

BATCH_VS_KEYED_COUNTS_SQL = """
WITH b AS (
  SELECT lower(trim(facility)) AS fkey, CAST(dosdt AS DATE) AS dos, min(trim(facility)) AS bname, sum(casecnt) AS n
  FROM batch_log
  WHERE dosdt BETWEEN TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 45 DAY AND TIMESTAMP '2025-07-01 00:00:00' + INTERVAL 1 DAY
  GROUP BY 1, 2),
k AS (
  SELECT lower(trim(f.facility_name)) AS fkey, CAST(i.service_dt AS DATE) AS dos, min(f.facility_name) AS kname, count(*) AS n
  FROM incidents i JOIN facilities f ON f.facility_id = i.facility_id
  WHERE (i.coverage_rank = 1 OR i.coverage_rank IS NULL)
    AND i.service_dt BETWEEN TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 45 DAY AND TIMESTAMP '2025-07-01 00:00:00' + INTERVAL 1 DAY
  GROUP BY 1, 2)
SELECT coalesce(k.kname, b.bname) AS facility,
       strftime(coalesce(k.dos, b.dos), '%m/%d/%Y') AS dos,
       coalesce(CAST(b.n AS VARCHAR), '0') AS batched,
       coalesce(CAST(k.n AS VARCHAR), '0') AS keyed
FROM b FULL OUTER JOIN k ON b.fkey = k.fkey AND b.dos = k.dos
"""

RESOLVE_CLIENT_FACILITY_SQL = """
WITH b AS (""" + BATCH_COUNTS_SQL + """), k AS (""" + KEYED_COUNTS_SQL + """),
p AS (
  SELECT b.client AS by_client, k.client AS in_client, coalesce(b.dos, k.dos) AS dos,
         lower(trim(coalesce(b.facility, k.facility))) AS fkey, coalesce(k.cases, 0) AS keyed, coalesce(b.cases, 0) AS batched
  FROM b FULL JOIN k ON lower(trim(b.facility)) = lower(trim(k.facility)) AND b.dos = k.dos)
SELECT DISTINCT f.org_alias, f.facility_name, strftime(p.dos, '%m/%d/%Y'), CAST(keyed AS VARCHAR), CAST(batched AS VARCHAR)
FROM p JOIN facilities f ON lower(trim(f.facility_name)) = p.fkey
  AND (upper(trim(f.org_alias)) = upper(trim(p.by_client)) OR upper(trim(f.org_alias)) = upper(trim(p.in_client)))
"""

DAILY_TOTALS_SQL = """
WITH b AS (
  SELECT upper(trim(client)) AS client, lower(trim(facility)) AS fkey, trim(facility) AS fname,
         CAST(dosdt AS DATE) AS dos, CAST(casecnt AS BIGINT) AS batched, CAST(0 AS BIGINT) AS keyed
  FROM batch_log
  WHERE dosdt BETWEEN TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 45 DAY AND TIMESTAMP '2025-07-01 00:00:00' + INTERVAL 1 DAY),
k AS (
  SELECT upper(f.org_alias) AS client, lower(trim(f.facility_name)) AS fkey, f.facility_name AS fname,
         CAST(i.service_dt AS DATE) AS dos, CAST(0 AS BIGINT) AS batched, CAST(1 AS BIGINT) AS keyed
  FROM incidents i JOIN facilities f ON f.facility_id = i.facility_id
  WHERE (i.coverage_rank = 1 OR i.coverage_rank IS NULL)
    AND i.service_dt BETWEEN TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 45 DAY AND TIMESTAMP '2025-07-01 00:00:00' + INTERVAL 1 DAY),
u AS (SELECT * FROM b UNION ALL SELECT * FROM k),
w AS (SELECT * FROM u WHERE dos BETWEEN DATE '2025-07-01' - INTERVAL 45 DAY AND DATE '2025-07-01'),
facs AS (SELECT client, fkey, min(fname) AS facility FROM w GROUP BY 1, 2),
days AS (SELECT CAST(d AS DATE) AS dos FROM range(DATE '2025-07-01' - INTERVAL 45 DAY, DATE '2025-07-01' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
grid AS (
  SELECT f.client, f.fkey, f.facility, d.dos,
         coalesce((SELECT sum(batched) FROM w WHERE w.client = f.client AND w.fkey = f.fkey AND w.dos = d.dos), 0) AS batched,
         coalesce((SELECT sum(keyed) FROM w WHERE w.client = f.client AND w.fkey = f.fkey AND w.dos = d.dos), 0) AS keyed
  FROM facs f, days d)
SELECT 'facility' AS level, client, facility, dos, CAST(batched AS BIGINT) AS batched, CAST(keyed AS BIGINT) AS keyed FROM grid
UNION ALL
SELECT 'client', client, NULL, dos, CAST(sum(batched) AS BIGINT), CAST(sum(keyed) AS BIGINT) FROM grid GROUP BY client, dos
UNION ALL
SELECT 'all', NULL, NULL, dos, CAST(sum(batched) AS BIGINT), CAST(sum(keyed) AS BIGINT) FROM grid GROUP BY dos
"""
