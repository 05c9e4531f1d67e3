"""Delimited text: reading feed files as text cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Cell texts that pandas-style readers treat as missing; the feeds turn them into ''.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "NaN", "nan", "null", "None", "#N/A")


def blank_missing_tokens(df: DataFrame, keep=("source_file",), tokens=MISSING_TOKENS) -> DataFrame:
    """Replace missing-value tokens (exact, untrimmed) by '' in every string column.

    Adds `blanked`, the number of cells changed in the row.  Other values are
    kept byte for byte, so identifiers keep their leading zeros.
    """
    strs = [f.name for f in df.schema.fields
            if f.dataType.simpleString() == "string" and f.name not in keep]
    changed = [F.when(F.col(c).isin(*tokens) & (F.col(c) != ""), 1).otherwise(0) for c in strs]
    blanked = sum(changed[1:], changed[0]) if changed else F.lit(0)
    out = df.withColumn("blanked", blanked.cast("int"))
    return out.withColumns({c: F.when(F.col(c).isin(*tokens), F.lit("")).otherwise(F.col(c)) for c in strs})


def read_delimited(spark: SparkSession, paths, sep: str = "|", encoding: str = "UTF-8") -> DataFrame:
    """Read delimited files with a header as all-text columns, missing cells as ''.

    Files are read per distinct header so that columns bind by name, then
    stacked with `unionByName`; `source_file` records each row's file.
    """
    if isinstance(paths, str):
        paths = [paths]
    heads = {}
    for p in paths:
        head = spark.read.text(p).limit(1).collect()
        heads.setdefault(head[0][0] if head else "", []).append(p)
    frames = []
    for files in heads.values():
        df = (spark.read.option("header", "true").option("sep", sep).option("encoding", encoding)
              .option("inferSchema", "false").option("escape", '"').csv(files)
              .withColumn("source_file", F.col("_metadata.file_path")))
        frames.append(df)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return blank_missing_tokens(out.fillna(""))


def null_safe(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))
