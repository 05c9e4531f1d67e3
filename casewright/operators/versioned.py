"""Versioned Parquet tables: each state is written whole, then published.

Plain Parquet has no MERGE, and a job must never read and overwrite the
same files.  A table is therefore a folder of versions
`<table>/version=<n>/` plus a publication log `<table>/_published/`; a
version becomes current only after all of its files are written, so a job
that dies midway leaves the previous state in place.  Writing the same
version again (a retried micro-batch) replaces that version only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _log(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/_published"


def published_versions(spark: SparkSession, table_dir: str) -> list[int]:
    try:
        rows = spark.read.parquet(_log(table_dir)).select("version").distinct().collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return []
        raise
    return sorted(r.version for r in rows)


def current_version(spark: SparkSession, table_dir: str, before: int | None = None) -> int | None:
    versions = [v for v in published_versions(spark, table_dir) if before is None or v < before]
    return versions[-1] if versions else None


def read_version(spark: SparkSession, table_dir: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{table_dir.rstrip('/')}/version={version}")


def read_current(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame | None:
    v = current_version(spark, table_dir, before)
    return None if v is None else read_version(spark, table_dir, v)


def publish(df: DataFrame, table_dir: str, version: int) -> DataFrame:
    """Write `df` as `version`, record it as published and return the stored rows."""
    spark = df.sparkSession
    path = f"{table_dir.rstrip('/')}/version={version}"
    df.write.mode("overwrite").parquet(path)
    record_version(spark, table_dir, version)
    return spark.read.parquet(path)


def record_version(spark: SparkSession, table_dir: str, version: int) -> None:
    """Make `version` the current one."""
    spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("published_at")) \
        .write.mode("append").parquet(_log(table_dir))
