"""A corpus from raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)``, works on all that the stage before
it kept, and applies one operator of ``audience_engine.llm``. All but the last
return documents.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.llm import exact_dedup, packing, quality_model, queries, simhash, toxicity
from audience_engine.llm.storage import stored, table


def _chosen(docs: DataFrame, first: Column, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents that ``choose`` returns, given each row's text under an id of its own.

    Ids of documents may be null or repeated, so rows are numbered in the order
    of ``first``, and stored with their numbers.
    """
    ordered = docs.orderBy(first, F.xxhash64("text"))
    rows = stored(ordered.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    kept = choose(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"))
    return rows.join(kept, "_row", "left_semi").drop("_row")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents not predicted to be toxic."""
    model = toxicity.fit_toxicity(docs, table(spark, folder, "labels"), queries.toxicity_fold())
    return docs.where(model.score(model.weights(F.col("text"))) < 0.5)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents predicted to be of good quality."""
    score = quality_model.fit_quality(docs, table(spark, folder, "labels"), queries.quality_fold())
    return docs.where(score(F.col("text")) >= 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the largest id, of each text."""
    return _chosen(docs, F.asc_nulls_first("doc_id"), lambda rows: exact_dedup.exact_groups(rows).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies."""
    return _chosen(
        docs, F.asc_nulls_last("doc_id"), lambda rows: simhash.near_duplicates(rows).where("doc_id = component_id")
    )


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The places of the remaining documents in training sequences."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack(packing.pieces(docs, ranks))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each written before the next begins."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
