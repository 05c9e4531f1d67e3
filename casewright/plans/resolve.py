"""Provider-name resolution against the provider directory.

Feeds type provider names freely ("SMITH-JONES, ANN MD", "Ann Smith Jones").
The name crosswalk maps each raw name seen for a client to a fixed name and
an NPI.  The chain collects new raw names, resolves open ones by finding a
directory provider whose first and last names both occur in the raw name,
backfills NPIs, makes names consistent per NPI, seeds referring surgeons by
NPI and finally copies resolved names onto provider rows.

The directory and the crosswalk are small reference tables; the joins
against them are broadcast by Spark's size-checked join selection, so the
growing side (provider rows, raw names) is never shuffled for them.  Name
matching compares distinct open names with those providers of their client
whose last names start somewhere in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewright.functions.common import norm_key, path_segment
from casewright.sources.tables import Tables

CROSSWALK_COLUMNS = ["client", "raw_name", "fixed_name", "last_name", "first_name", "npi"]


def provider_directory(provider_roster: DataFrame, facilities: DataFrame) -> DataFrame:
    """Employed staff and referring surgeons of every organization that has a facility (bag union)."""
    orgs = facilities.select("org_alias").distinct()
    r = provider_roster.join(orgs, "org_alias", "left_semi")
    cols = [F.col("org_alias").alias("Alias"), F.col("last_name").alias("LastName"),
            F.col("first_name").alias("FirstName"), F.col("npi").alias("NPI"), F.col("kind").alias("Kind")]
    return (r.where(F.col("kind") == "employed").select(*cols)
            .unionByName(r.where(F.col("kind") == "referring").select(*cols)))


def feed_raw_names(provider_rows: DataFrame) -> DataFrame:
    """Distinct (RawName, Client) of provider rows; names trimmed, blanks dropped."""
    return (provider_rows.select(F.trim("RawNameProvider").alias("RawName"), F.col("Client"))
            .where(F.col("RawName").isNotNull() & (F.col("RawName") != "")).distinct())


def wide_raw_names(wide_rows: DataFrame) -> DataFrame:
    cols = [f"ANES_STAFF{n}_NAME" for n in range(1, 5)] + ["LOG_SURGEON_NAME"]
    return (wide_rows.select(path_segment(F.col("source_file"), 2).alias("Client"),
                             F.explode(F.array(*[F.col(c) for c in cols])).alias("RawNameProvider"))
            .transform(feed_raw_names))


def unknown_provider_names(raw_names: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Raw names the crosswalk does not hold at all (trimmed, case-insensitive, same client)."""
    known = crosswalk.select(F.col("client").alias("Client"), norm_key("raw_name").alias("_k")).distinct()
    return (raw_names.withColumn("_k", norm_key("RawName"))
            .join(known, ["Client", "_k"], "left_anti").select("Client", "RawName"))


# Characters of a last name by which raw names are looked up.
START = 3


def _match_text(c):
    return F.upper(F.regexp_replace(c, "-", " "))


def fuzzy_provider_match(crosswalk: DataFrame, provider_roster: DataFrame) -> DataFrame:
    """Resolve open crosswalk rows by a directory provider of the same client.

    A provider matches when the raw name (upper-cased, hyphens as spaces)
    contains the first name followed later by the last name, or the last
    name followed later by the first.  The longest full name wins, then the
    lowest NPI, then the lowest provider id.  Only providers whose last name
    starts somewhere in the raw name are compared: raw names are indexed by
    their pieces of up to START characters.
    """
    open_rows = (crosswalk.where(F.col("fixed_name").isNull())
                 .select(F.col("client").alias("Client"), F.col("raw_name").alias("RawName")).distinct()
                 .withColumn("_t", _match_text(F.col("RawName"))))
    cand = provider_roster.select(F.col("org_alias").alias("Client"), "provider_id", "npi", "first_name",
                                  "last_name", _match_text(F.col("first_name")).alias("_f"),
                                  _match_text(F.col("last_name")).alias("_l"))
    pieces = [F.expr(f"transform(sequence(1, length(_t)), at -> substring(_t, at, {n}))") for n in range(1, START + 1)]
    indexed = open_rows.where("_t <> ''").withColumn("_start", F.explode(F.array_distinct(F.concat(*pieces))))
    j = indexed.join(cand.withColumn("_start", F.substring("_l", 1, START)), ["Client", "_start"])
    follows = F.expr("(instr(_t, _f) > 0 AND locate(_l, _t, instr(_t, _f) + length(_f)) > 0) OR "
                     "(instr(_t, _l) > 0 AND locate(_f, _t, instr(_t, _l) + length(_l)) > 0)")
    m = j.where((F.length("_f") > 0) & (F.length("_l") > 0) & follows)
    rank = F.struct((-(F.length("first_name") + F.length("last_name"))).alias("a"),
                    F.col("npi").isNull().alias("b"), F.col("npi").alias("c"), F.col("provider_id").alias("d"))
    best = m.groupBy("Client", "RawName").agg(
        F.min_by(F.struct("first_name", "last_name", "npi"), rank).alias("w"))
    return best.select("Client", "RawName",
                       F.concat_ws(" ", F.col("w.first_name"), F.col("w.last_name")).alias("FixedName"),
                       F.col("w.last_name").alias("LName"), F.col("w.first_name").alias("FName"),
                       F.col("w.npi").alias("NPI"))


def backfill_crosswalk_npi(crosswalk: DataFrame, provider_roster: DataFrame) -> DataFrame:
    """Fill null NPIs where the fixed name is a directory provider's "First Last" in the same client."""
    d = (provider_roster.where(F.col("npi").isNotNull())
         .groupBy(F.col("org_alias").alias("_c"),
                  F.concat(F.trim("first_name"), F.lit(" "), F.trim("last_name")).alias("_n"))
         .agg(F.min_by("npi", "provider_id").alias("_npi")))
    j = crosswalk.join(d, (F.col("npi").isNull()) & (F.col("client") == F.col("_c"))
                       & (F.trim(F.col("fixed_name")) == F.col("_n")), "left")
    return j.select(*[F.coalesce("npi", "_npi").alias("npi") if c == "npi" else F.col(c) for c in CROSSWALK_COLUMNS])


def _same_npi():
    """Rows of one client and NPI; rows without an NPI never change and are spread by raw name."""
    return Window.partitionBy("client", "npi", F.when(F.col("npi").isNull(), F.col("raw_name")))


def canonical_name_by_npi(crosswalk: DataFrame) -> DataFrame:
    """Every row of a (client, NPI) gets the group's smallest fixed name; a null name blocks the change."""
    w = _same_npi()
    has_null = F.max(F.col("fixed_name").isNull().cast("int")).over(w) == 1
    canon = F.when(F.col("npi").isNotNull() & ~has_null, F.min("fixed_name").over(w))
    fixed = F.when(canon.isNotNull() & F.col("fixed_name").isNotNull(), canon).otherwise(F.col("fixed_name"))
    return crosswalk.select(*[fixed.alias(c) if c == "fixed_name" else F.col(c) for c in CROSSWALK_COLUMNS])


def fill_names_by_npi(crosswalk: DataFrame) -> DataFrame:
    """Fill both names by (client, NPI) where the last name is missing."""
    w = _same_npi()
    best = F.min(F.when(F.col("last_name").isNotNull(), F.struct("last_name", "first_name"))).over(w)
    need = F.col("last_name").isNull() & F.col("npi").isNotNull() & best.isNotNull()
    return crosswalk.select(*[
        F.when(need, best["last_name"]).otherwise(F.col("last_name")).alias(c) if c == "last_name" else
        F.when(need, best["first_name"]).otherwise(F.col("first_name")).alias(c) if c == "first_name" else
        F.col(c) for c in CROSSWALK_COLUMNS])


def seed_crosswalk(provider_roster: DataFrame, crosswalk: DataFrame, facilities: DataFrame) -> DataFrame:
    """Referring providers whose NPI the crosswalk lacks (crosswalk nulls do not block)."""
    orgs = facilities.select("org_alias").distinct()
    held = crosswalk.where(F.col("npi").isNotNull()).select("npi").distinct()
    cand = (provider_roster.where((F.col("kind") == "referring") & F.col("npi").isNotNull())
            .join(orgs, "org_alias", "left_semi").join(held, "npi", "left_anti"))
    one = cand.groupBy("org_alias", "npi").agg(F.min_by(F.struct("last_name", "first_name"), "provider_id").alias("p"))
    return one.select(F.col("org_alias").alias("Client"),
                      F.upper(F.concat(F.col("p.last_name"), F.lit(", "), F.col("p.first_name"))).alias("RawName"),
                      F.concat(F.col("p.first_name"), F.lit(" "), F.col("p.last_name")).alias("FixedName"),
                      F.col("p.last_name").alias("LName"), F.col("p.first_name").alias("FName"),
                      F.col("npi").alias("NPI"))


ENRICH_COLUMNS = ["CSN", "Rank", "TypeProvider", "RawNameProvider", "LNameProvider", "FNameProvider", "NPIProvider"]


def enrich_by_raw_name(providers: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Copy names and NPI from the crosswalk onto provider rows without an NPI (lowest NPI wins)."""
    cw = (crosswalk.where(F.col("npi").isNotNull())
          .groupBy(F.col("client").alias("_c"), norm_key("raw_name").alias("_k"))
          .agg(F.min_by(F.struct("last_name", "first_name", "npi"), "npi").alias("_x")))
    no_npi = F.col("NPIProvider").isNull() | (F.trim("NPIProvider") == "")
    j = providers.join(cw, no_npi & (F.col("Client") == F.col("_c")) & (norm_key("RawNameProvider") == F.col("_k")),
                       "left")
    hit = F.col("_x").isNotNull()
    out = {"LNameProvider": F.when(hit, F.col("_x.last_name")).otherwise(F.col("LNameProvider")),
           "FNameProvider": F.when(hit, F.col("_x.first_name")).otherwise(F.col("FNameProvider")),
           "NPIProvider": F.when(hit, F.col("_x.npi")).otherwise(F.col("NPIProvider"))}
    keep = [c for c in providers.columns if c not in out]
    return j.select(*keep, *[e.alias(c) for c, e in out.items()])


def resolve_crosswalk(crosswalk: DataFrame, provider_roster: DataFrame, facilities: DataFrame,
                      raw_names: DataFrame) -> DataFrame:
    """The whole chain over the crosswalk: add unknown names, resolve, backfill, canonicalize, seed."""
    none = F.lit(None).cast("string")
    new = unknown_provider_names(raw_names, crosswalk).select(
        F.col("Client").alias("client"), F.col("RawName").alias("raw_name"), none.alias("fixed_name"),
        none.alias("last_name"), none.alias("first_name"), none.alias("npi"))
    cw = crosswalk.select(*CROSSWALK_COLUMNS).unionByName(new)
    m = fuzzy_provider_match(cw, provider_roster)
    cw = (cw.join(m.select(F.col("Client").alias("client"), F.col("RawName").alias("raw_name"),
                           F.col("FixedName").alias("_fn"), F.col("LName").alias("_ln"),
                           F.col("FName").alias("_f"), F.col("NPI").alias("_npi")), ["client", "raw_name"], "left")
          .select("client", "raw_name",
                  *[F.when(F.col("fixed_name").isNull() & F.col("_fn").isNotNull(), F.col(n)).otherwise(F.col(c)).alias(c)
                    for c, n in (("fixed_name", "_fn"), ("last_name", "_ln"), ("first_name", "_f"), ("npi", "_npi"))]))
    cw = fill_names_by_npi(canonical_name_by_npi(backfill_crosswalk_npi(cw, provider_roster)))
    seeds = seed_crosswalk(provider_roster, cw, facilities).select(
        F.col("Client").alias("client"), F.col("RawName").alias("raw_name"), F.col("FixedName").alias("fixed_name"),
        F.col("LName").alias("last_name"), F.col("FName").alias("first_name"), F.col("NPI").alias("npi"))
    return cw.unionByName(seeds)


def fill_provider_names_by_npi(providers: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Provider rows with no last name take the crosswalk's smallest (last, first) name of their client and NPI."""
    cw = (crosswalk.where(F.col("npi").isNotNull() & F.col("last_name").isNotNull())
          .groupBy(F.col("client").alias("_c"), F.col("npi").alias("_n"))
          .agg(F.min(F.struct("last_name", "first_name")).alias("_x")))
    need = F.col("LNameProvider").isNull() & F.col("NPIProvider").isNotNull()
    j = providers.join(cw, need & (F.col("Client") == F.col("_c")) & (F.col("NPIProvider") == F.col("_n")), "left")
    hit = F.col("_x").isNotNull()
    return j.select(*[F.when(hit, F.col("_x.last_name")).otherwise(F.col(c)).alias(c) if c == "LNameProvider" else
                      F.when(hit, F.col("_x.first_name")).otherwise(F.col(c)).alias(c) if c == "FNameProvider" else
                      F.col(c) for c in providers.columns])


RESOLVED_PROVIDER_COLUMNS = ["Feed", "Client", "CSN", "SourceFile", "Rank", "TypeProvider", "RawNameProvider",
                             "LNameProvider", "FNameProvider", "NPIProvider"]


def feed_provider_rows(wide_rows: DataFrame, xml_cases: DataFrame, report_texts: DataFrame) -> DataFrame:
    """Provider rows of all three feeds in one shape."""
    from casewright.plans import report_feed, wide_feed, xml_feed

    def shape(df, feed):
        if "Client" not in df.columns:
            df = df.withColumn("Client", path_segment(F.col("SourceFile"), 2))
        if "NPIProvider" not in df.columns:
            df = df.withColumn("NPIProvider", F.lit(None).cast("string"))
        return df.select(F.lit(feed).alias("Feed"), *RESOLVED_PROVIDER_COLUMNS[1:])

    return (shape(wide_feed.wide_providers(wide_rows), "wide")
            .unionByName(shape(xml_feed.xml_providers(xml_cases), "xml"))
            .unionByName(shape(report_feed.report_providers(report_texts), "report")))


def provider_name_resolution(tables: Tables, work_dir: str) -> DataFrame:
    """The whole chain: collect raw names of every feed, resolve the crosswalk, then fix the provider rows.

    The feeds' provider rows and the resolved crosswalk are each written once
    and read back, so the documents are parsed once and the provider rows are
    enriched from a stored table rather than from the whole chain's plan.
    """
    from casewright.operators.versioned import publish
    providers = publish(feed_provider_rows(tables.wide_rows, tables.xml_cases, tables.report_texts),
                        f"{work_dir}/feed_providers", 1)
    raw = feed_raw_names(providers)
    cw = resolve_crosswalk(tables.name_crosswalk, tables.provider_roster, tables.facilities, raw)
    stored = publish(cw, f"{work_dir}/name_crosswalk", 1)
    return fill_provider_names_by_npi(enrich_by_raw_name(providers, stored), stored).select(*RESOLVED_PROVIDER_COLUMNS)


def run_provider_name_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    from casewright.session import new_work_dir
    return provider_name_resolution(Tables(spark, tables_dir), new_work_dir(spark, "provider_name_resolution"))


def run_provider_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return provider_directory(t.provider_roster, t.facilities)


def run_unknown_provider_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return unknown_provider_names(wide_raw_names(t.wide_rows), t.name_crosswalk)


def run_fuzzy_provider_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fuzzy_provider_match(t.name_crosswalk, t.provider_roster)


def run_backfill_crosswalk_npi(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return backfill_crosswalk_npi(t.name_crosswalk, t.provider_roster)


def run_canonical_name_by_npi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return canonical_name_by_npi(Tables(spark, tables_dir).name_crosswalk)


def run_fill_names_by_npi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_names_by_npi(canonical_name_by_npi(Tables(spark, tables_dir).name_crosswalk))


def run_seed_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return seed_crosswalk(t.provider_roster, t.name_crosswalk, t.facilities)


def run_enrich_by_raw_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    from casewright.plans.wide_feed import wide_providers
    t = Tables(spark, tables_dir)
    return enrich_by_raw_name(wide_providers(t.wide_rows), t.name_crosswalk).select(*ENRICH_COLUMNS)


# Reference SQL (DuckDB).
PROVIDER_DIRECTORY_SQL = """
SELECT org_alias AS Alias, last_name AS LastName, first_name AS FirstName, npi AS NPI, kind AS Kind
FROM provider_roster WHERE org_alias IN (SELECT org_alias FROM facilities) AND kind IN ('employed', 'referring')
"""

UNKNOWN_PROVIDER_NAMES_SQL = """
WITH raw AS (
  SELECT DISTINCT split_part(source_file, '/', 3) AS Client, trim(n) AS RawName
  FROM (SELECT source_file, unnest([ANES_STAFF1_NAME, ANES_STAFF2_NAME, ANES_STAFF3_NAME, ANES_STAFF4_NAME,
                                    LOG_SURGEON_NAME]) AS n FROM wide_rows)
  WHERE n IS NOT NULL AND trim(n) <> '')
SELECT Client, RawName FROM raw r
WHERE NOT EXISTS (SELECT 1 FROM name_crosswalk c
                  WHERE c.client = r.Client AND lower(trim(c.raw_name)) = lower(r.RawName))
"""

FUZZY_PROVIDER_MATCH_SQL = """
WITH o AS (SELECT DISTINCT client, raw_name, upper(replace(raw_name, '-', ' ')) AS t
           FROM name_crosswalk WHERE fixed_name IS NULL),
c AS (SELECT org_alias, provider_id, npi, first_name, last_name,
             upper(replace(first_name, '-', ' ')) AS f, upper(replace(last_name, '-', ' ')) AS l FROM provider_roster),
m AS (
  SELECT o.client, o.raw_name, c.*,
         row_number() OVER (PARTITION BY o.client, o.raw_name
                            ORDER BY length(c.first_name) + length(c.last_name) DESC, c.npi NULLS LAST, c.provider_id) AS rn
  FROM o JOIN c ON c.org_alias = o.client
  WHERE length(c.f) > 0 AND length(c.l) > 0 AND (
        (strpos(o.t, c.f) > 0 AND strpos(substr(o.t, strpos(o.t, c.f) + length(c.f)), c.l) > 0)
     OR (strpos(o.t, c.l) > 0 AND strpos(substr(o.t, strpos(o.t, c.l) + length(c.l)), c.f) > 0)))
SELECT client, raw_name, first_name || ' ' || last_name, last_name, first_name, npi FROM m WHERE rn = 1
"""

BACKFILL_CROSSWALK_NPI_SQL = """
WITH d AS (SELECT org_alias, trim(first_name) || ' ' || trim(last_name) AS n, arg_min(npi, provider_id) AS npi
           FROM provider_roster WHERE npi IS NOT NULL GROUP BY 1, 2)
SELECT x.client, x.raw_name, x.fixed_name, x.last_name, x.first_name, coalesce(x.npi, d.npi)
FROM name_crosswalk x LEFT JOIN d ON x.npi IS NULL AND d.org_alias = x.client AND d.n = trim(x.fixed_name)
"""

CANONICAL_NAME_BY_NPI_SQL = """
WITH g AS (SELECT client, npi, bool_or(fixed_name IS NULL) AS has_null, min(fixed_name) AS canon
           FROM name_crosswalk WHERE npi IS NOT NULL GROUP BY 1, 2)
SELECT x.client, x.raw_name,
       CASE WHEN g.canon IS NOT NULL AND NOT g.has_null AND x.fixed_name IS NOT NULL THEN g.canon ELSE x.fixed_name END,
       x.last_name, x.first_name, x.npi
FROM name_crosswalk x LEFT JOIN g ON g.client = x.client AND g.npi = x.npi
"""

FILL_NAMES_BY_NPI_SQL = """
WITH g AS (SELECT client, npi, bool_or(fixed_name IS NULL) AS has_null, min(fixed_name) AS canon
           FROM name_crosswalk WHERE npi IS NOT NULL GROUP BY 1, 2),
c AS (
  SELECT x.client AS client, x.raw_name AS raw_name,
         CASE WHEN g.canon IS NOT NULL AND NOT g.has_null AND x.fixed_name IS NOT NULL THEN g.canon
              ELSE x.fixed_name END AS fixed_name,
         x.last_name AS last_name, x.first_name AS first_name, x.npi AS npi
  FROM name_crosswalk x LEFT JOIN g ON g.client = x.client AND g.npi = x.npi),
b AS (SELECT client, npi, min((last_name, first_name)) AS best FROM c WHERE last_name IS NOT NULL AND npi IS NOT NULL
      GROUP BY 1, 2)
SELECT c.client, c.raw_name, c.fixed_name,
       CASE WHEN c.last_name IS NULL AND b.best IS NOT NULL THEN b.best[1] ELSE c.last_name END,
       CASE WHEN c.last_name IS NULL AND b.best IS NOT NULL THEN b.best[2] ELSE c.first_name END,
       c.npi
FROM c LEFT JOIN b ON b.client = c.client AND b.npi = c.npi
"""

SEED_CROSSWALK_SQL = """
SELECT org_alias, upper(arg_min(last_name || ', ' || first_name, provider_id)),
       arg_min(first_name || ' ' || last_name, provider_id), arg_min(last_name, provider_id),
       arg_min(first_name, provider_id), npi
FROM provider_roster
WHERE kind = 'referring' AND npi IS NOT NULL AND org_alias IN (SELECT org_alias FROM facilities)
  AND npi NOT IN (SELECT npi FROM name_crosswalk WHERE npi IS NOT NULL)
GROUP BY org_alias, npi
"""
