"""The streams' final results against their SQL statements over the same tables."""

from casewright.streaming import ingest
from tests.oracle import assert_same


def test_file_discovery_matches_its_sql(spark, sf01):
    assert_same(ingest.run_incremental_file_ingest(spark, sf01), sf01, ingest.INCREMENTAL_FILE_INGEST_SQL)


def test_stream_upsert_matches_its_sql(spark, sf01):
    assert_same(ingest.run_incremental_encounter_upsert(spark, sf01), sf01, ingest.INCREMENTAL_ENCOUNTER_UPSERT_SQL)
