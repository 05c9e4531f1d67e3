from casewright.plans import resolve
from tests.oracle import assert_same


def test_directory_and_unknown_names(spark, sf01):
    assert_same(resolve.run_provider_directory(spark, sf01), sf01, resolve.PROVIDER_DIRECTORY_SQL)
    assert_same(resolve.run_unknown_provider_names(spark, sf01), sf01, resolve.UNKNOWN_PROVIDER_NAMES_SQL)


def test_fuzzy_match(spark, sf01):
    assert_same(resolve.run_fuzzy_provider_match(spark, sf01), sf01, resolve.FUZZY_PROVIDER_MATCH_SQL)


def test_crosswalk_updates(spark, sf01):
    assert_same(resolve.run_backfill_crosswalk_npi(spark, sf01), sf01, resolve.BACKFILL_CROSSWALK_NPI_SQL)
    assert_same(resolve.run_canonical_name_by_npi(spark, sf01), sf01, resolve.CANONICAL_NAME_BY_NPI_SQL)
    assert_same(resolve.run_fill_names_by_npi(spark, sf01), sf01, resolve.FILL_NAMES_BY_NPI_SQL)
    assert_same(resolve.run_seed_crosswalk(spark, sf01), sf01, resolve.SEED_CROSSWALK_SQL)


def test_fuzzy_match_same_client_only(spark):
    # made-up directory and crosswalk rows
    cw = spark.createDataFrame([("A", "SMITH-JONES, ANN MD", None, None, None, None),
                                ("B", "SMITH-JONES, ANN MD", None, None, None, None)],
                               ",".join(f"{c} string" for c in resolve.CROSSWALK_COLUMNS))
    roster = spark.createDataFrame([(1, "9001", "Smith Jones", "Ann", "A", "employed")],
                                   "provider_id long, npi string, last_name string, first_name string, "
                                   "org_alias string, kind string")
    rows = resolve.fuzzy_provider_match(cw, roster).collect()
    assert [(r.Client, r.FixedName, r.NPI) for r in rows] == [("A", "Ann Smith Jones", "9001")]


def test_enrich_keeps_supplied_npi(spark):
    prov = spark.createDataFrame([("c1", 1, "Anesthetist", "DOE, JO", "DOE", "JO", None, "A"),
                                  ("c2", 1, "Anesthetist", "DOE, JO", "X", "Y", "9111", "A")],
                                 "CSN string, Rank int, TypeProvider string, RawNameProvider string, "
                                 "LNameProvider string, FNameProvider string, NPIProvider string, Client string")
    cw = spark.createDataFrame([("A", " doe, jo ", "Jo Doe", "Doe", "Jo", "9222"),
                                ("A", "DOE, JO", "Jo Doe", "Doe", "Jo", "9333")],
                               ",".join(f"{c} string" for c in resolve.CROSSWALK_COLUMNS))
    out = {r.CSN: r for r in resolve.enrich_by_raw_name(prov, cw).collect()}
    assert out["c1"].NPIProvider == "9222" and out["c1"].LNameProvider == "Doe"
    assert out["c2"].NPIProvider == "9111" and out["c2"].LNameProvider == "X"


def test_short_and_hyphenated_names_match_without_comparing_all(spark):
    # Made-up names: a two-letter last name, a hyphen, and a provider of another client.
    open_names = spark.createDataFrame([(c, n, None, None, None, None) for c, n in (
        ("K", "LI, JO MD"), ("K", "ann smith jones"), ("K", "Roe"), ("K", ""), ("H", "Li, Jo"))],
        "client string, raw_name string, fixed_name string, last_name string, first_name string, npi string")
    roster = spark.createDataFrame([(1, "9", "Li", "Jo", "K"), (2, "8", "Smith-Jones", "Ann", "K"), (3, "7", "Jones", "Ann", "K"), (4, "6", "", "Roe", "K")],
                                   "provider_id long, npi string, last_name string, first_name string, org_alias string")
    matched = resolve.fuzzy_provider_match(open_names, roster)
    assert {(r.Client, r.RawName, r.NPI) for r in matched.collect()} == {("K", "LI, JO MD", "9"), ("K", "ann smith jones", "8")}
