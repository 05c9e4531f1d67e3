import datetime as dt

from pyspark.sql import functions as F

from casewright.plans import claims
from tests.oracle import assert_same


def test_claims_scope(spark, sf01):
    assert_same(claims.run_claims_scope(spark, sf01), sf01, claims.CLAIMS_SCOPE_SQL)


def test_claims_join(spark, sf01):
    assert_same(claims.run_claims_join(spark, sf01), sf01, claims.CLAIMS_JOIN_SQL)


def test_claims_feed(spark, sf01):
    df = claims.run_claims_feed_extract(spark, sf01)
    assert len(df.columns) == 39
    assert_same(df, sf01, claims.CLAIMS_FEED_EXTRACT_SQL)


def test_survey_extract(spark, sf01):
    assert_same(claims.run_survey_extract(spark, sf01), sf01, claims.SURVEY_EXTRACT_SQL)


def test_code_ranks_and_distinct(spark, sf01):
    assert_same(claims.run_code_ranks(spark, sf01), sf01, claims.CODE_RANKS_SQL)
    assert_same(claims.run_distinct_rows(spark, sf01), sf01, claims.DISTINCT_ROWS_SQL)


def _tiny(spark):
    printed = dt.datetime(2025, 6, 28, 10, 0)
    inc = spark.createDataFrame(
        [(1, "C-1", 1, 10, dt.datetime(2025, 6, 27), "N1", "P", 1, printed)],
        "incident_id long, claim_number string, org_id long, facility_id long, service_dt timestamp_ntz, "
        "rendering_npi string, payer_name string, coverage_rank int, printed_dt timestamp_ntz")
    for c in ["place_of_service", "subscriber_id", "subscriber_last", "subscriber_first", "subscriber_gender",
              "patient_last", "patient_first", "patient_gender"]:
        inc = inc.withColumn(c, F.lit(None).cast("string"))
    inc = inc.withColumn("subscriber_dob", inc["service_dt"].cast("date")).withColumn(
        "patient_dob", inc["service_dt"].cast("date"))
    fac = spark.createDataFrame([(10, "F", 1, "DUNE")], "facility_id long, facility_name string, org_id long, org_alias string")
    return inc, fac


def test_feed_slots_first_seen_order_and_overflow(spark):
    inc, fac = _tiny(spark)
    d = dt.date(2025, 6, 27)
    cpts = ["B", "A", "B"] + [f"X{i:02d}" for i in range(11)]
    rows = [(1, i + 1, "CPT", c, d, d) for i, c in enumerate(cpts)] + [(1, 50, "DX", " z1 ", None, None)]
    codes = spark.createDataFrame(rows, "incident_id long, seq int, kind string, code string, "
                                        "service_from date, service_to date")
    feed, overflow = claims.claims_feed(inc, codes, fac)
    r = feed.collect()[0]
    assert (r.cpt01, r.cpt02, r.cpt03) == ("B", "A", "X00")
    assert r.cpt12 == "X09" and r.diagnostic01 == "Z1" and r.diagnostic02 == ""
    assert r.servicefromdate == "06/27/2025"
    o = overflow.collect()
    assert [(x.claim_number, x.kind, x.distinct_codes) for x in o] == [("C-1", "CPT", 13)]
    laid = claims.feed_layout(feed)
    assert len(laid.columns) == 69 and laid.columns[45] == "cpt01" and laid.columns[33] == "diagnostic01"
