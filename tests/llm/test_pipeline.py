"""The corpus pipeline over the small tables."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_pack_what_is_left(spark, sf01):
    docs = start = spark.read.parquet(f"{sf01}/documents.parquet")
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf01), "test")
        assert docs.columns == start.columns and docs.exceptAll(start).isEmpty()
    good = start.join(labels.where("quality = 1 and toxic = 0"), "doc_id").count()
    assert docs.join(labels.where("quality = 1 and toxic = 0"), "doc_id").count() > 0.8 * good
    packed = corpus_pipeline.run(spark, sf01)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_columns_of_any_name_pass_the_filters(spark, sf01):
    docs = start = spark.read.parquet(f"{sf01}/documents.parquet").withColumns(
        {name: F.col("doc_id") * 2 for name in ("score", "_text", "_row", "_key_id", "likely")})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf01), "test")
    assert docs.columns == start.columns and docs.count() and docs.exceptAll(start).isEmpty()
