"""Parquet table access.

Each input table is one Parquet dataset `<root>/<name>.parquet`.  Naive
timestamps are read as `timestamp_ntz` so that wall-clock values never move
with the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    ltz = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampType)]
    if ltz:
        df = df.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ltz})
    return df


class Tables:
    """Lazy accessor: `Tables(spark, root).incidents` reads `incidents.parquet`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for `path`.

    The file source watches folders.  A table stored as a single Parquet
    file is watched through a glob that matches only that file.
    """
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        p = path.rstrip("/")
        return f"{p[:-1]}[{p[-1]}]"
    return path
