"""Workload and concurrency of anesthesia staff.  All shifts are made up for the tests."""

import datetime as dt
import os

from casewright.plans.staffing import provider_workload, run_staff_concurrency, staff_concurrency, staffing, with_npi
from casewright.sources.tables import Tables

SHIFT = "NPI string, CSN string, StartTime timestamp_ntz, StopTime timestamp_ntz"
DAY = dt.date(2025, 3, 1)


def at(text, day=1):
    return dt.datetime(2025, 3, day, *map(int, text.split(":")))


def test_cases_at_the_same_time(spark):
    rows = [("back", "a", at("8:00"), at("9:00")), ("back", "b", at("9:00"), at("10:00")),
            ("nested", "a", at("8:00"), at("12:00")), ("nested", "b", at("9:00"), at("10:00:30")), ("nested", "c", at("9:30"), at("9:45")),
            ("same", "a", at("8:00"), at("9:00")), ("same", "a", at("8:30"), at("10:00")), ("same", "a", at("8:30"), at("10:00")),
            ("night", "a", at("23:00"), at("1:00", 2)), ("night", "b", at("23:30"), at("0:00", 2)), ("night", "c", at("0:15", 2), at("0:20", 2)),
            (None, "a", at("8:00"), at("9:00")), ("none", "a", at("9:00"), at("9:00")), ("none", "b", None, at("9:00"))]
    got = {tuple(r) for r in staff_concurrency(spark.createDataFrame(rows, SHIFT)).collect()}
    assert got == {("back", DAY, 2, 1, 0), ("nested", DAY, 3, 3, 60), ("same", DAY, 1, 1, 0),
                   ("night", DAY, 2, 2, 30), ("night", dt.date(2025, 3, 2), 2, 2, 5)}


def test_workload_by_month_and_provider(spark):
    staff = spark.createDataFrame(
        [("K", DAY, "a", "Roe, Ann", "9", at("8:00"), at("9:30:59")), ("K", DAY, "a", "Roe, Ann", "9", at("10:00"), at("9:00")),
         ("K", DAY, "b", "Roe, Ann", "9", at("8:00"), None), ("K", None, "c", " Day, Jo ", None, at("8:00"), at("8:10"))],
        "Client string, DOS date, CSN string, RawNameProvider string, NPI string, StartTime timestamp_ntz, StopTime timestamp_ntz")
    visits = spark.createDataFrame([("K", at("7:00"), "Roe, Ann", "9"), ("K", at("7:00"), "Day, Jo", None)],
                                   "Client string, EncounterDOS timestamp_ntz, RawNameProvider string, NPI string")
    assert {tuple(r) for r in provider_workload(staff, visits).collect()} == {
        ("K", "2025-03", "9", None, 2, 90, 1), ("K", None, None, "DAY, JO", 1, 10, 0), ("K", "2025-03", None, "DAY, JO", 0, 0, 1)}


def test_names_find_their_lowest_number(spark):
    rows = spark.createDataFrame([("K", "Roe, Ann", " "), ("K", "Roe, Ann", "7"), ("H", "Roe, Ann", None)],
                                 "Client string, RawNameProvider string, NPIProvider string")
    known = spark.createDataFrame([("K", " ROE, ann", "9"), ("K", "Roe, Ann", "8"), ("K", "Roe, Ann", " "), ("K", "Roe, Ann", None)],
                                  "client string, raw_name string, npi string")
    assert sorted((r.Client, r.NPI) for r in with_npi(rows, known).collect()) == sorted([("K", "8"), ("K", "7"), ("H", None)], key=str)


def test_delivered_shifts_agree_minute_by_minute(spark, data_root):
    folder = os.path.join(data_root, "odd")
    minutes = {}
    for r in staffing(Tables(spark, folder)).where("NPI is not null and StopTime > StartTime").collect():
        moment = r.StartTime
        assert not moment.second and not r.StopTime.second
        while moment < r.StopTime:
            minutes.setdefault((r.NPI, moment.date()), {}).setdefault(moment, set()).add(r.CSN)
            moment += dt.timedelta(minutes=1)
    want = {(*k, len(set().union(*m.values())), max(map(len, m.values())), sum(len(c) > 1 for c in m.values())) for k, m in minutes.items()}
    assert {tuple(r) for r in run_staff_concurrency(spark, folder).collect()} == want
