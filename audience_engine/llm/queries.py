"""Ready-made jobs over a folder of corpus tables; each takes ``(spark, folder)``.

Vocabulary files are read from the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.llm import (
    exact_dedup,
    language,
    lexical_search,
    line_dedup,
    packing,
    quality_model,
    quality_rules,
    segment_bpe,
    sharding,
    simhash,
    token_counts,
    toxicity,
)
from audience_engine.llm.storage import in_fold, table


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_fold() -> Column:
    """The fifth of all documents whose labels the toxicity score never sees."""
    return in_fold(F.col("doc_id"), 5, 0)


def quality_fold() -> Column:
    """The third of all documents whose labels the quality score never sees."""
    return in_fold(F.col("doc_id"), 3, 1)


def language_fold() -> Column:
    """The fifth of all documents whose languages are never learnt from."""
    return in_fold(F.col("doc_id"), 5, 0)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, to filter a corpus by."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    return toxicity.score_toxicity(documents, labels, toxicity_fold())


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each line of every document takes up in training."""
    return token_counts.count_by_section(table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.tiktoken"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens."""
    return packing.pack(packing.pieces(table(spark, folder, "documents"), _vocabulary("byte_bpe_50k.tiktoken")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, to filter a corpus by."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    return quality_model.score_quality(documents, labels, quality_fold())


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents keep simple rules of length, symbols, stop words and repetition."""
    return quality_rules.judge(quality_rules.measured(table(spark, folder, "documents")))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that occur in earlier ones."""
    return line_dedup.without_repeats(table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    ranks = _vocabulary("byte_bpe_multi_50k.tiktoken")
    documents = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    encoded = segment_bpe.encode(documents, ranks).drop("text")
    return segment_bpe.decode(encoded, ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The row that stays for every document, out of all with the same text."""
    return exact_dedup.exact_groups(table(spark, folder, "documents"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, for 24 shards of nearly equal bytes."""
    return sharding.shard(table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, to split a corpus by or to check its labels."""
    return language.identify(table(spark, folder, "documents"), language_fold())


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The documents most like each benchmark item, to see where a benchmark has leaked into the corpus."""
    return lexical_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
