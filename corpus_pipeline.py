"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept, and its decisions
take effect: what a filter rejects is gone for the later stages.  Stages are
written as Parquet in the cluster's shared folder and read again, so a lost
executor never sets the run back by more than a stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewright.llm.jaccard_join import drop_near_copies
from casewright.llm.packing import pack_documents
from casewright.llm.quality_rules import keep_good
from casewright.llm.store import stored
from casewright.llm.toxicity import PREDICT_AT, score_texts, train
from casewright.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents that fail the base rules or lie far outside their source's own measures."""
    return keep_good(docs)


def toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject toxic documents, by a model fitted on the folder's labelled ones.

    The fold that evaluations hold out is not learned from.
    """
    model = train(spark, tables_dir, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 != 2)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text")
    return score_texts(rows, model, ["row"]).where(F.col("score") < PREDICT_AT).select("row.*")


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its five-word shingles."""
    return drop_near_copies(docs)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [("quality rules", quality_rules), ("toxicity", toxicity), ("near copies", near_copies), ("packing", packing)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus_pipeline")
    return docs
