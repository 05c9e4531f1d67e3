"""Billing-slip workbooks (.xlsx): the first sheet's first five columns as text.

Billing staff upload slips as spreadsheet workbooks.  The folder is read as
binary files, so Spark lists and splits the files across tasks, and each
task opens its workbooks with `zipfile` and reads the sheet XML (shared
strings, inline strings, numbers and date serials) inside `mapInPandas`.
This is the only place the library runs Python per file: no Spark reader
understands the workbook format.  Blank cells become ''.
"""

from __future__ import annotations

import datetime as _dt
import io
import re
import zipfile
import zlib
import xml.etree.ElementTree as ET

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The parser runs in Python workers; ship this module's code with the task
# so that workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLIP_COLUMNS = ["Date of Service", "Medical Record Number", "Last Name", "First Name", "Facility"]
WORKBOOK_SCHEMA = ("source_file string, row_in_file int, " +
                   ", ".join(f"`{c}` string" for c in SLIP_COLUMNS))

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
# Built-in number formats that show dates.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_EPOCH = _dt.datetime(1899, 12, 30)


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", _NS)
    rid = first.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("p:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else "xl/" + target
    raise ValueError("first sheet not found")


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    st = ET.fromstring(z.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")) for f in st.findall("m:numFmts/m:numFmt", _NS)
              if re.search(r"[dy]", re.sub(r'"[^"]*"|\[[^\]]*\]', "", f.get("formatCode", "")), re.I)}
    xfs = st.findall("m:cellXfs/m:xf", _NS)
    return {i for i, xf in enumerate(xfs) if int(xf.get("numFmtId", "0")) in _DATE_FORMAT_IDS | custom}


def _number_text(v: str, is_date: bool) -> str:
    x = float(v)
    if is_date:
        return str(_EPOCH + _dt.timedelta(days=x))
    return str(int(x)) if x.is_integer() else v


def read_workbook(content: bytes, ncols: int = 5) -> list[list[str]]:
    """Rows of the first sheet, first `ncols` columns as text, header row included."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        dates = _date_styles(z)
        sheet = ET.fromstring(z.read(_first_sheet_path(z)))
    rows = []
    for row in sheet.findall("m:sheetData/m:row", _NS):
        vals = [""] * ncols
        for i, c in enumerate(row.findall("m:c", _NS)):
            j = _col_index(c.get("r")) if c.get("r") else i
            if j >= ncols:
                continue
            t = c.get("t", "n")
            v = c.find("m:v", _NS)
            if t == "inlineStr":
                text = "".join(x.text or "" for x in c.iter(f"{{{_NS['m']}}}t"))
            elif v is None or v.text is None:
                text = ""
            elif t == "s":
                text = shared[int(v.text)]
            elif t == "n":
                text = _number_text(v.text, int(c.get("s", "0")) in dates)
            elif t == "b":
                text = "True" if v.text == "1" else "False"
            else:
                text = v.text
            vals[j] = text
        rows.append(vals)
    return rows


def _parse_batches(batches):
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                rows = read_workbook(bytes(content), len(SLIP_COLUMNS))
            except (zipfile.BadZipFile, KeyError, ET.ParseError, TypeError, EOFError, zlib.error):
                out.append([path, None, *[None] * len(SLIP_COLUMNS)])
                continue
            for n, vals in enumerate(rows[1:], 1):
                if any(v != "" for v in vals):
                    out.append([path, n, *vals])
        table = pd.DataFrame(out, columns=["source_file", "row_in_file", *SLIP_COLUMNS])
        yield table.astype({"row_in_file": "Int32"})


def parse_workbooks(files: DataFrame) -> DataFrame:
    """One row of text cells per non-empty data row of the workbooks in (path, content).

    A file that is no readable workbook gives one row without a row number,
    so that it can be asked for again.
    """
    return files.select("path", "content").mapInPandas(_parse_batches, WORKBOOK_SCHEMA)


def scan_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Every `.xlsx` under `folder` (recursively): one row per non-empty data row, text cells."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(folder).select("path", "content")
             .where(~F.substring_index("path", "/", -1).startswith("~$")))
    return parse_workbooks(files)
