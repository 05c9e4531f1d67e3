"""Delivered cases against billing.  All cases are made up for the tests."""

import datetime as dt

from casewright.plans.billing_checks import billed_days, billing_gap_report, charge_capture_audit

DAY, NEXT = dt.date(2025, 3, 31), dt.date(2025, 4, 1)
CASE = "CSN string, Client string, MRN string, DOS date"


def incidents(spark):
    rows = [(1, None, 10, "m1 ", DAY), (2, 1, 10, "M2", DAY), (2, 2, 10, "M2", DAY), (3, 1, 10, None, NEXT), (4, 1, 99, "M1", DAY),
            (5, 2, 10, "M9", DAY), (6, 1, 10, "M1", DAY)]
    facilities = spark.createDataFrame([(10, "K")], "facility_id long, org_alias string")
    rows = spark.createDataFrame(rows, "incident_id long, coverage_rank int, facility_id long, mrn string, service_dt date")
    return billed_days(rows.withColumn("service_dt", rows.service_dt.cast("timestamp_ntz")), facilities)


def test_gaps_by_month(spark):
    cases = spark.createDataFrame([("a", "K", "M1", DAY), ("b", "K", "M1", DAY), ("c", "K", " ", DAY), ("d", "K", "M3", DAY),
                                   ("e", "K", "M1", None), ("f", "H", "M1", DAY)], CASE)
    assert {tuple(r) for r in billing_gap_report(cases, incidents(spark)).collect()} == {
        ("K", "2025-03", 4, 2, 1, 1, 1), ("K", "2025-04", 0, 0, 0, 0, 1), ("K", None, 1, 0, 1, 0, 0), ("H", "2025-03", 1, 0, 1, 0, 0)}


def test_codes_of_days_that_both_sides_know(spark):
    cases = spark.createDataFrame([("a", "K", "m1", DAY), ("b", "K", "M2", DAY), ("c", "K", "M3", DAY), ("d", "K", None, DAY)], CASE)
    delivered = spark.createDataFrame([("a", " 0196a"), ("a", "76942"), ("a", ""), ("c", "1"), ("d", "1")], "CSN string, Code string")
    billed = spark.createDataFrame([(1, "CPT", "0196A"), (1, "DX", "Z"), (2, "CPT", "5"), (2, "CPT", "5"), (3, "CPT", "6")],
                                   "incident_id long, kind string, code string")
    assert {tuple(r) for r in charge_capture_audit(cases, delivered, incidents(spark), billed).collect()} == {
        ("K", "M1", DAY, "0196A", True, True), ("K", "M1", DAY, "76942", True, False), ("K", "M2", DAY, "5", False, True)}
