"""Date and time parsing for the feed formats; invalid texts give null, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def parse_ts(c) -> Column:
    """`yyyy-MM-dd HH:mm:ss` or ISO `yyyy-MM-ddTHH:mm:ss[offset]` as wall-clock timestamp_ntz.

    Any offset is ignored, so the local time written in the file is kept.
    """
    c = _col(c)
    ok = c.rlike(r"^\s*\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}")
    return F.when(ok, F.regexp_replace(F.substring(F.trim(c), 1, 19), "T", " ").try_cast("timestamp_ntz"))


def parse_mdy(c) -> Column:
    """`M/d/yyyy` as a date."""
    c = _col(c)
    return F.when(c.rlike(r"^\s*\d{1,2}/\d{1,2}/\d{4}\s*$"), F.try_to_date(F.trim(c), "M/d/yyyy"))


def parse_ymd(c) -> Column:
    """`yyyyMMdd` as a date."""
    c = _col(c)
    return F.when(c.rlike(r"^\s*\d{8}\s*$"), F.try_to_date(F.trim(c), "yyyyMMdd"))


def parse_any_date(c) -> Column:
    """First of ISO timestamp, M/d/yyyy, yyyyMMdd and yyyy-MM-dd HH:mm:ss that parses."""
    c = _col(c)
    iso = F.when(c.rlike(r"^\s*\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:?\d{2}|Z)?\s*$"),
                 F.to_date(parse_ts(c)))
    plain = F.when(c.rlike(r"^\s*\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\s*$"), F.to_date(parse_ts(c)))
    return F.coalesce(iso, parse_mdy(c), parse_ymd(c), plain)


def hhmm_on(day: Column, hhmm: Column) -> Column:
    """Timestamp of clock text `HHmm` on a date (null when the text is not a valid time)."""
    h = F.substring(hhmm, 1, 2).try_cast("int")
    m = F.substring(hhmm, 3, 2).try_cast("int")
    ok = hhmm.rlike(r"^\d{4}$") & (h < 24) & (m < 60)
    return F.when(ok & day.isNotNull(),
                  F.to_timestamp_ntz(F.date_format(day, "yyyy-MM-dd")) + F.make_dt_interval(F.lit(0), h, m))
