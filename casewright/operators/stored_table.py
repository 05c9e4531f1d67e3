"""Stored tables whose rows are merged by key, rewriting only what new rows touch.

A table is partitioned by a hash of its first key column.  New rows are merged
with the stored rows of their own partitions, and Spark's dynamic partition
overwrite replaces just those.  The merged partitions are written aside first:
a job never overwrites what it reads, and a run that dies while it replaces
partitions is finished from there by the next one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewright.operators.merge import merge_latest

#: Partitions of a new table.  Each is written by one task, so a table should have one per GB or so.
PARTITIONS = 32
PART = "part"


def _file_system(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def _exists(spark: SparkSession, path: str) -> bool:
    files, jpath = _file_system(spark, path)
    return files.exists(jpath)


def _replace(merged: DataFrame, path: str) -> None:
    """Overwrite the partitions that `merged` has rows of, and no others."""
    merged.repartition(PART).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(path)


def merge_into_table(rows: DataFrame, path: str, keys: Sequence[str], first_cols: Sequence[str] = (),
                     partitions: int = PARTITIONS) -> DataFrame:
    """Merge `rows` (see `merge_latest`) into the table at `path` and return the stored table.

    The table is made if it is missing, and must always be given the same keys
    and number of partitions.  Merging the same rows again changes nothing.
    """
    spark = rows.sparkSession
    rows = rows.withColumn(PART, F.pmod(F.xxhash64(keys[0]), F.lit(partitions)).cast("int"))
    keys = [*keys, PART]
    changed = merge_latest(None, rows, keys, first_cols=first_cols)
    schema = changed.schema
    stored = spark.read.schema(schema)
    if not _exists(spark, path):
        _replace(changed, path)
        return stored.parquet(path).drop(PART)
    aside = f"{path}_changes"
    if _exists(spark, f"{aside}/merged/_SUCCESS"):
        _replace(stored.parquet(f"{aside}/merged"), path)
    changed.write.mode("overwrite").parquet(f"{aside}/new")
    new = stored.parquet(f"{aside}/new")
    touched = [r[0] for r in new.select(PART).distinct().collect()]  # at most `partitions` numbers
    merged = merge_latest(stored.parquet(path).where(F.col(PART).isin(touched)), new, keys, first_cols=first_cols)
    merged.write.mode("overwrite").parquet(f"{aside}/merged")
    _replace(stored.parquet(f"{aside}/merged"), path)
    files, jpath = _file_system(spark, aside)
    files.delete(jpath, True)  # written by this call
    return stored.parquet(path).drop(PART)
