from casewright.plans import counts
from tests.oracle import assert_same


def test_batch_counts(spark, sf01):
    assert_same(counts.run_batch_counts(spark, sf01), sf01, counts.BATCH_COUNTS_SQL)


def test_keyed_counts(spark, sf01):
    assert_same(counts.run_keyed_counts(spark, sf01), sf01, counts.KEYED_COUNTS_SQL)


def test_batch_vs_keyed_counts(spark, sf01):
    df = counts.run_batch_vs_keyed_counts(spark, sf01)
    assert df.columns == ["facility", "dos", "batched", "keyed"]
    assert_same(df, sf01, counts.BATCH_VS_KEYED_COUNTS_SQL)


def test_daily_totals(spark, sf01):
    df = counts.run_daily_totals(spark, sf01)
    assert_same(df, sf01, counts.DAILY_TOTALS_SQL)
    days = {r.dos for r in df.where("level = 'all'").collect()}
    assert len(days) == 46


def test_shared_facility_name_merges_clients(spark):
    # made-up rows: two clients report the same facility name on one day
    batch = spark.createDataFrame(
        [("MIRL", "Eastgate Regional Hospital ", "2025-06-20 08:00:00", 2),
         ("orba", "EASTGATE REGIONAL HOSPITAL", "2025-06-20 09:00:00", 3)],
        "client string, facility string, dosdt string, casecnt int"
    ).selectExpr("client", "facility", "cast(dosdt as timestamp_ntz) dosdt", "casecnt")
    fac = spark.createDataFrame([(1, "Eastgate Regional Hospital", 504, "MIRL")],
                                "facility_id long, facility_name string, org_id long, org_alias string")
    inc = spark.createDataFrame([(1, 1, "2025-06-20 00:00:00", 1)],
                                "incident_id long, facility_id long, service_dt string, coverage_rank int"
                                ).selectExpr("incident_id", "facility_id",
                                             "cast(service_dt as timestamp_ntz) service_dt", "coverage_rank")
    rows = counts.batch_vs_keyed_counts(batch, inc, fac).collect()
    assert [tuple(r) for r in rows] == [("Eastgate Regional Hospital", "06/20/2025", "5", "1")]
    split = counts.batch_vs_keyed_counts(batch, inc, fac, by_client=True).collect()
    assert len(split) == 2


def test_counts_under_their_organizations(spark, sf01):
    assert_same(counts.run_resolve_client_facility(spark, sf01), sf01, counts.RESOLVE_CLIENT_FACILITY_SQL)


def test_unassigned_facility_gives_no_row(spark):
    # made-up rows: B batches at a facility that only A has, and A at one that nobody has
    batch = spark.sql("""select * from values ('b', 'North ', timestamp_ntz'2025-06-20', 2), ('a', 'north', timestamp_ntz'2025-06-21', 3),
                         ('a', 'Gone', timestamp_ntz'2025-06-20', 4) as t(client, facility, dosdt, casecnt)""")
    incidents = spark.sql("select 1L incident_id, 1L facility_id, timestamp_ntz'2025-06-20' service_dt, 1 coverage_rank")
    facilities = spark.sql("select * from values (1L, 'North', 'A'), (2L, 'South', 'B') as t(facility_id, facility_name, org_alias)")
    rows = {tuple(r) for r in counts.resolve_client_facility(batch, incidents, facilities).collect()}
    assert rows == {("A", "North", "06/20/2025", "1", "2"), ("A", "North", "06/21/2025", "0", "3")}
