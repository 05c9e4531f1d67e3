"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from casewright.session import new_work_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write `df` as Parquet under the shared checkpoint folder and read it back.

    The written table cuts the lineage: a lost executor costs a re-read of
    its files, not a second run of everything above them.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
