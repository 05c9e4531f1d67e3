"""casewright: anesthesia-billing record ingestion and reconciliation on Apache Spark.

The package turns hospital case feeds (wide delimited rows, XML case files and
converted report text), schedules, billing slips and billing-system extracts
into normalized tables, merges them incrementally, resolves provider names,
reconciles expected against delivered and billed cases, and produces worklists
and outbound extracts.  Every job is a DataFrame plan; nothing is collected to
the Spark driver.

Layout:
  sources    readers for the input tables and documents
  functions  column expressions (names, dates, phones, codes, plan ids)
  operators  reusable DataFrame operators (keyed merge, versioned tables)
  plans      the jobs, one module per business flow
  streaming  Structured Streaming ingestion
"""

DEFAULT_AS_OF = "2025-07-01 00:00:00"
