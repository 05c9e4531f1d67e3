"""Converted report text: pairing renderings and addressing sections by anchor lines.

Each report row carries `raw` (the running report text) and `table_text`
(the coverage table), with CRLF line ends.  Page headers that end in
`(continued)` repeat inside `raw` and are removed first.  A report's lines
are kept as one array per row, and sections are found with higher-order
functions over that array, so a report is parsed inside its own row and
the feed needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewright.functions.common import path_segment

CRLF = "\r\n"


def report_pages(report_texts: DataFrame) -> DataFrame:
    """Each report with repeated page-header lines (ending `(continued)`) removed from `raw`."""
    lines = F.split(F.col("raw"), CRLF, -1)
    kept = F.filter(lines, lambda l: ~F.rtrim(l).endswith("(continued)"))
    return report_texts.select("file_path", "modified", F.array_join(kept, CRLF).alias("raw"), "table_text")


def report_base(report_texts: DataFrame) -> DataFrame:
    """Cleaned reports with SourceFile, Client, CSN, CSR and the `lines` array.

    Input that already has the `lines` column (a stored base) is returned as it is.
    """
    if "lines" in report_texts.columns:
        return report_texts
    p = report_pages(report_texts)
    client = path_segment(F.col("file_path"), 2)
    serial = F.regexp_extract(F.col("raw"), r"Contact Serial#:[ \t]*([^\s]*)", 1)
    return p.select(F.col("file_path").alias("SourceFile"), "modified", "raw", "table_text",
                    client.alias("Client"), F.concat(client, F.lit("REPORT"), serial).alias("CSN"),
                    F.col("modified").alias("CSR"), F.split(F.col("raw"), CRLF, -1).alias("lines"))


def first_index(lines: Column, pred, after: Column | None = None) -> Column:
    """1-based index of the first line satisfying `pred` (after position `after`), or null.

    With `after`, only the lines behind it are searched, and `after` stays
    outside the per-line function, so it is evaluated once per report rather
    than once per line.
    """
    if after is None:
        return F.array_min(F.transform(lines, lambda l, i: F.when(pred(l), i + 1)))
    rest = F.slice(lines, after + 1, F.greatest(F.size(lines) - after, F.lit(1)))
    return after + F.array_min(F.transform(rest, lambda l, i: F.when(pred(l), i + 1)))


def is_line(text: str):
    return lambda l: F.trim(l) == text


def starts(text: str):
    return lambda l: F.trim(l).startswith(text)


def section(lines: Column, start_pred, end_preds) -> Column:
    """Lines after the first `start_pred` line up to (not including) the first end line after it.

    With no end line the section runs to the end; with no start line it is empty.
    """
    s = first_index(lines, start_pred)
    ends = [first_index(lines, p, s) for p in end_preds]
    first_end = ends[0] if len(ends) == 1 else F.least(*ends)
    e = F.coalesce(first_end, F.size(lines) + 1) if ends else F.size(lines) + 1
    return F.when(s.isNull(), F.array().cast("array<string>")).otherwise(
        F.slice(lines, s + 1, F.greatest(e - s - 1, F.lit(0))))


def line_after(lines: Column, pred) -> Column:
    i = first_index(lines, pred)
    return F.when(i.isNotNull(), F.get(lines, i))
