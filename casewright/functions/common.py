"""Small column helpers used across the jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that the feeds use for "no value".
BLANK_TOKENS = ("", "NA", "N/A", "NULL")


def as_of_ts(as_of) -> Column:
    """A `timestamp_ntz` literal for a run time given as text or datetime."""
    if isinstance(as_of, Column):
        return as_of.cast("timestamp_ntz")
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(as_of, _dt.date):
        as_of = as_of.strftime("%Y-%m-%d 00:00:00")
    return F.lit(str(as_of)).cast("timestamp_ntz")


def as_of_date(as_of) -> Column:
    return F.to_date(as_of_ts(as_of))


def path_segment(path: Column | str, n: int) -> Column:
    """The n-th segment (1-based) of a '/'-separated path with a leading '/'."""
    parts = F.split(F.col(path) if isinstance(path, str) else path, "/")
    return F.get(parts, n)


def basename(path: Column | str) -> Column:
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)


def norm_key(c: Column | str) -> Column:
    """Comparison key for text compared trimmed and case-insensitively."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))


def blank_to_null(c: Column | str, tokens=BLANK_TOKENS, trim: bool = True) -> Column:
    """Null for missing-value tokens (compared after trimming), else the (trimmed) text."""
    c = F.col(c) if isinstance(c, str) else c
    t = F.trim(c) if trim else c
    return F.when(c.isNull() | F.trim(c).isin(*tokens), F.lit(None).cast("string")).otherwise(t)


def is_blank(c: Column | str, tokens=BLANK_TOKENS) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | F.trim(c).isin(*tokens)


def empty_to_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def digits_only(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return empty_to_null(F.regexp_replace(c, r"[^0-9]", ""))


def stable_id(*cols: Column | str) -> Column:
    """A stable signed 64-bit identifier derived only from the given key columns."""
    return F.xxhash64(*cols)
