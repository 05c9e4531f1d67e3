import datetime as dt

from casewright.plans import report_feed as rf

# A made-up converted report; every name and number is invented for the test.
REPORT = "\r\n".join([
    "Anesthesia Record Summary",
    "Location: OR 2 / North Tower / Test Hospital",
    "Plan Summary",
    "MRN: E123    Contact Serial#: 0000000042",
    "ASA status: 3",
    "Patient Class: Inpatient    Unit: 4 WEST",
    "Encounter Date: 1/2/2020",
    "Patient Name",
    "DOE, ANN MARIE K",
    "Sex",
    "Female",
    "DOB",
    "3/4/1980",
    "Address",
    "1 Main St",
    "Port Town WA 98000-",
    "1234",
    "Phone",
    "(555) 010-1111 (Home)",
    "555.010.2222 (Mobile)",
    "Case Summary",
    "Procedure [Code]",
    "Open repair of a very long",
    "named thing [01234] Second item [05678]",
    "Diagnosis [Codes]",
    "Pain of knee [M25.5, M25.6]",
    "Pain of knee [M25.5]",
    "Other Medical History",
    "Line one",
    "",
    "Line two",
    "Revision History",
    "Anesthesia Record Summary (continued)",
    "Edited on 1/2/2020 for post-op pain at surgeon's request",
    "Date Time Event",
    "1/2/2020 2350 Anesthesia Start",
    "2355 Induction",
    "1/3/2020 0040 Anesthesia Stop",
    "0040 Transfer of Care & Report Given",
    "Staff",
    "Name Role Start Stop",
    "----",
    "ROE, JO, CRNA 2200 0100 X",
    "POE, AL, Resident 0100 0300 X",
    "Surgeon: CUT, IVY, MD",
    "Responsible Provider: ROE, JO, MD",
    "Final Anesthesia Type",
    "General",
    "",
])


def _reports(spark, raw=REPORT, table="Coverage\r\n"):
    return spark.createDataFrame([("/landing/TEST/report/x/a.pdf", dt.datetime(2020, 1, 5), raw, table)],
                                 "file_path string, modified timestamp_ntz, raw string, table_text string")


def test_pages_drop_continued_headers(spark):
    r = rf.report_pages(_reports(spark)).collect()[0]
    assert "(continued)" not in r.raw and r.raw.count("\r\n") == REPORT.count("\r\n") - 1


def test_event_dates_carried_forward(spark):
    ev = [(r.Seq, r.EventTime, r.Label) for r in rf.carry_event_dates(_reports(spark)).orderBy("Seq").collect()]
    assert ev[0] == (1, dt.datetime(2020, 1, 2, 23, 50), "Anesthesia Start")
    assert ev[1] == (2, dt.datetime(2020, 1, 2, 23, 55), "Induction")
    assert ev[3] == (4, dt.datetime(2020, 1, 3, 0, 40), "Transfer of Care & Report Given")


def test_shifts_roll_past_midnight(spark):
    s = [(r.Rank, r.StartTime, r.StopTime) for r in rf.roll_shift_times(_reports(spark)).orderBy("Rank").collect()]
    assert s == [(1, dt.datetime(2020, 1, 2, 22, 0), dt.datetime(2020, 1, 3, 1, 0)),
                 (2, dt.datetime(2020, 1, 3, 1, 0), dt.datetime(2020, 1, 3, 3, 0))]


def test_overlapping_shift_moves_to_next_day(spark):
    raw = REPORT.replace("ROE, JO, CRNA 2200 0100 X", "ROE, JO, CRNA 0800 1000 X").replace(
        "POE, AL, Resident 0100 0300 X", "POE, AL, Resident 0930 1100 X")
    s = [(r.StartTime, r.StopTime) for r in rf.roll_shift_times(_reports(spark, raw)).orderBy("Rank").collect()]
    assert s[1] == (dt.datetime(2020, 1, 3, 9, 30), dt.datetime(2020, 1, 3, 11, 0))


def test_encounter_fields(spark):
    e = rf.report_encounters(_reports(spark)).collect()[0]
    assert e.CSN == "TESTREPORT0000000042" and e.MRN == "E123"
    assert (e.Room, e.Facility) == ("OR 2", "Test Hospital")
    assert (e.LName, e.FName, e.MName, e.Sex, e.DOB) == ("DOE", "ANN", "MARIE K", "Female", dt.date(1980, 3, 4))
    assert e.PatientClass == "Inpatient" and e.ASAScore == "3" and e.DOS == dt.date(2020, 1, 2)
    assert e.AnesthesiaStart == dt.datetime(2020, 1, 2, 23, 50)
    assert e.AnesthesiaStop == dt.datetime(2020, 1, 3, 0, 40)
    assert (e.PainBlock, e.SurgeonRequestedBlock, e.Emergency) == (1, 1, 0)
    assert e.PrimaryProcedure == "Open repair of a very long named thing" and e.AnesthesiaType == "General"


def test_codes_and_history(spark):
    df = _reports(spark)
    p = [(r.Rank, r.Code, r.Description) for r in rf.report_procedures(df).orderBy("Rank").collect()]
    assert p == [(1, "01234", "Open repair of a very long named thing"), (2, "05678", "Second item")]
    d = [(r.Rank, r.Code) for r in rf.report_diagnoses(df).orderBy("Rank").collect()]
    assert d == [(1, "M25.5"), (2, "M25.6")]
    h = [r.Description for r in rf.report_history(df).orderBy("Rank").collect()]
    assert h == ["Line one", "Line two"]


def test_address_and_phones(spark):
    a = rf.standardize_addresses(_reports(spark)).collect()[0]
    assert (a.Street, a.City, a.State, a.Zip) == ("1 Main St", "Port Town", "WA", "98000-1234")
    p = rf.report_phones(_reports(spark)).collect()[0]
    assert (p.HomePhone, p.MobilePhone) == ("5550101111", "5550102222")


def test_providers(spark):
    rows = {(r.TypeProvider, r.Rank): r for r in rf.report_providers(_reports(spark)).collect()}
    assert rows[("Surgeon", 1)].LNameProvider == "CUT" and rows[("Surgeon", 1)].FNameProvider == "IVY"
    assert rows[("Anesthetist", 2)].RawNameProvider == "POE, AL" and rows[("Anesthetist", 2)].Role == "Resident"
    assert rows[("Responsible Provider", 1)].LNameProvider == "ROE"


def test_insurance_blocks(spark):
    table = "\r\n".join(["Coverage", "Employer/Plan Group  G1", "Acme Health  Gold  G9", "PO Box 1", "Town, WA 98000",
                         "Subscriber Name  Subscriber Birth Date  Member ID", "DOE, ANN M  3/4/1980  M1",
                         "Relationship: Self", "Beta Care  Silver  ", "PO Box 2", "City, OR 97000",
                         "Subscriber Name  Subscriber Birth Date  Member ID", "DOE, JOE  1/1/1979  M2",
                         "Relationship: Spouse", "Payor Plan Insurance Group", ""])
    rows = rf.report_insurance(_reports(spark, table=table)).orderBy("Rank").collect()
    assert [(r.PayorName, r.PlanName, r.GroupNumber, r.SubscriberNumber, r.RelationshipToPatient) for r in rows] == [
        ("Acme Health", "Gold G9", "G9", "M1", "Self"), ("Beta Care", "Silver", "G1", "M2", "Spouse")]
    assert rows[0].PayorCity == "Town" and rows[0].SubscriberDOB == dt.date(1980, 3, 4)
    none = rf.report_insurance(_reports(spark, table="Patient has no active insurance coverage\r\n")).count()
    assert none == 0
