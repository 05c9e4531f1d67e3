"""XML case files parsed with a declared schema.

Each case file is one XML document `<root><case><case-info>...`.  The
document text is parsed in the JVM by `from_xml` against the schema below,
and malformed documents come back as corrupt records instead of failing the
job.  All leaves are read as text; times are cut to their wall-clock part later.

A schema fixes where elements stand.  Elements of a known name are also found
at any depth, by their tags.  Elements that only their label tells apart, and
billing codes, may stand anywhere too; `with_coded` reads those.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewright.functions.common import path_segment

_USER = "STRUCT<`last-name`: STRING, `first-name`: STRING, `national-provider-id`: STRING>"
_CODE = "STRUCT<code: STRING, name: STRING, value: STRING>"
_CASE_ITEM = ("STRUCT<value: STRING, `associated-code`: ARRAY<" + _CODE + ">, "
              "`associated-value-sets`: STRUCT<`associated-value-set`: ARRAY<STRUCT<`associated-codes`: "
              "STRUCT<`associated-code`: ARRAY<" + _CODE + ">>>>>>")

_CASE_INFO = (
    "STRUCT<"
    "`case-id`: STRING, sex: STRING, `scheduled-at`: STRING, `in-out-status`: STRING, "
    "`scheduled-procedure`: STRING, `scheduled-diagnosis`: STRING, emergency: STRING, "
    "`asa-classification`: STRUCT<class: STRING>, "
    "patient: STRUCT<`patient-number`: STRING, `last-name`: STRING, `first-name`: STRING, "
    "`middle-name`: STRING, `date-of-birth`: STRING, email: STRING>, "
    "`demographics-and-insurance-data`: STRUCT<`demographics-and-insurance-datum`: "
    "ARRAY<STRUCT<key: STRING, value: STRING>>>, "
    "events: STRUCT<`key-events`: STRUCT<`key-event`: ARRAY<STRUCT<sysid: STRING, `performed-at`: STRING>>>>, "
    "`anesthetic-types`: STRUCT<`anesthetic-type`: ARRAY<STRUCT<sysid: STRING>>>, "
    "`operating-room`: STRUCT<sysid: STRING, location: STRUCT<name: STRING>>, "
    "`case-items`: STRUCT<section: ARRAY<STRUCT<group: ARRAY<STRUCT<`_sys-label`: STRING, "
    "`case-item`: ARRAY<" + _CASE_ITEM + ">>>>>>, "
    "assignments: STRUCT<assignment: ARRAY<STRUCT<`start-time`: STRING, `end-time`: STRING, "
    "assignee: STRUCT<user: " + _USER + ">>>>, "
    "surgeons: STRUCT<surgeon: ARRAY<STRUCT<`last-name`: STRING, `first-name`: STRING>>>, "
    "provider: STRUCT<user: " + _USER + ">, "
    "`medical-history-items`: STRUCT<`associated-code`: ARRAY<" + _CODE + ">>>")
DOCUMENT = f"case STRUCT<`case-info`: {_CASE_INFO}>, _corrupt_record STRING"
# Elements that are read wherever they stand in a document, each with the schema of one.
VISITS = ("postop-rounding-encounter", "STRUCT<`encountered-at`: STRING, updater: STRUCT<user: " + _USER + ">, "
          "section: ARRAY<STRUCT<`_sys-label`: STRING>>>")
VALUES = ("value", "STRING")
ATTACHMENTS = ("file-contents", "STRING")
# What `with_coded` adds: labelled elements with their first value and codes, and billing codes.
_CODED = ("struct<labelled: array<struct<label: string, value: string, code: string, codes: array<struct<code: string, name: string>>>>, "
          "cpts: array<struct<code: string, name: string, description: string>>>")


def read_coded(text: str | None) -> dict | None:
    """Labelled elements and billing codes of a document, in order; none for one that doesn't parse."""
    try:
        info = ET.fromstring(text or "").find("case/case-info")
    except ET.ParseError:
        return None
    if info is None:
        return None
    labelled = [{"label": e.get("sys-label"), "value": e.findtext(".//value"), "code": e.findtext(".//code"),
                 "codes": [{"code": c.findtext("code"), "name": c.findtext("name")} for c in e.iter("associated-code")]}
                for e in info.iterfind(".//*[@sys-label]")]
    cpts = [{"code": c.get("code"), "name": c.findtext("name"), "description": c.findtext("description")}
            for c in info.iterfind(".//cpts/cpt")]
    return {"labelled": labelled, "cpts": cpts}


def with_coded(xml_cases: DataFrame) -> DataFrame:
    """The case files with the column `coded` (see `read_coded`).

    A row-wise function gets a hundred texts at a time, an Arrow one up to
    10,000, which are gigabytes where the files hold attachments.
    """
    # Not deterministic, so that each document is parsed once however often `coded` is used.
    coded = F.udf(read_coded, _CODED, useArrow=False).asNondeterministic()
    return xml_cases.select("file_path", "modified", "xml", coded("xml").alias("coded"))


def _anywhere(body: Column, element: str, schema: str) -> Column:
    """All elements of a name at any depth, in document order; elements inside one of the same name are part of it.

    Texts keep their outer white space, and closed tags without content count as empty texts.
    """
    is_text = schema == "STRING"
    closed = rf"<{element}(?:\s[^>]*)?/>|" if is_text else ""
    found = F.regexp_extract_all(F.regexp_replace(body, r"(?s)<!--.*?-->", ""),
                                 F.lit(rf"(?s)({closed}<{element}(?:\s[^>]*)?(?<!/)>.*?</{element}\s*>)"), 1)
    listed = F.concat(F.lit("<found>"), F.array_join(found, ""), F.lit("</found>"))
    elements = F.from_xml(listed, f"`{element}` ARRAY<{schema}>", {"ignoreSurroundingSpaces": str(not is_text).lower()})[element]
    return F.transform(elements, lambda e: F.coalesce(e, F.lit(""))) if is_text else elements


def parse_cases(xml_cases: DataFrame, anywhere: tuple[str, str] | None = None, coded: bool = False) -> DataFrame:
    """SourceFile, modified, Client, CSN, `c` (the case-info struct), ok and reason per file.

    A file is rejected as `malformed` when it does not parse or when anything
    but comments follows the root element, and as `no case id` when it is
    well-formed and has no case-id.  `anywhere` (VISITS, VALUES or ATTACHMENTS)
    adds the array `found` of those elements at any depth, and `coded` the column
    of `with_coded`.  Input that is already parsed (it has the `c` and `ok`
    columns) is returned as it is.
    """
    if not anywhere and "c" in xml_cases.columns and "ok" in xml_cases.columns:
        return xml_cases
    if coded:
        xml_cases = with_coded(xml_cases)
    body = F.regexp_replace(F.col("xml"), r"^\s*<\?xml[^>]*\?>", "")
    parsed = F.from_xml(body, DOCUMENT,
                        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    root = F.regexp_extract(body, r"(?s)^(?:\s|<!--.*?-->|<![^>]*>)*<([\w:.-]+)", 1)
    ending = F.regexp_extract(F.substring_index(body, "</", -1), r"(?s)^([\w:.-]+)\s*>(?:\s|<!--.*?-->|<\?.*?\?>)*$", 1)
    # Filters on the parsed columns do not cross the generator, so each document is parsed once.
    found = [_anywhere(body, *anywhere).alias("found")] if anywhere else []
    more = ["coded"] if coded else []
    p = xml_cases.select(F.col("file_path").alias("SourceFile"), "modified", *more, F.explode(F.array(
        F.struct(parsed.alias("p"), (root == ending).alias("closed"), *found))).alias("_x"))
    found = ["_x.found"] if anywhere else []
    p = p.select("SourceFile", "modified", *more, F.col("_x.p").alias("_p"),
                 F.coalesce("_x.closed", F.lit(False)).alias("_closed"), *found)
    c = F.col("_p.case.`case-info`")
    malformed = F.col("_p").isNull() | F.col("_p._corrupt_record").isNotNull() | ~F.col("_closed")
    no_id = F.coalesce(F.trim(c["case-id"]), F.lit("")) == ""
    client = path_segment(F.col("SourceFile"), 2)
    return p.select(
        "SourceFile", "modified", client.alias("Client"),
        F.concat(client, c["case-id"]).alias("CSN"), c.alias("c"),
        (~malformed & ~no_id).alias("ok"),
        F.when(malformed, "malformed").when(no_id, "no case id").alias("reason"), *more, *(["found"] if anywhere else []))


def good_cases(xml_cases: DataFrame, anywhere: tuple[str, str] | None = None, coded: bool = False) -> DataFrame:
    return parse_cases(xml_cases, anywhere, coded).where("ok")
