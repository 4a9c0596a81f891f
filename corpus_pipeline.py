"""Cleans a corpus stage by stage and encodes what is left.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; all but the
last return rows of the documents table. ``run`` writes each stage's rows to
the shared folder and starts the next from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm import decontaminate, exact_dedup, jobs, quality, simhash
from tripscope.llm.storage import staged


def _keyed(docs: DataFrame, nulls_last: bool = True) -> DataFrame:
    """``docs`` with ``row_key``, a number that only rows of equal id and text share.

    It is the id itself where that names one text. Other rows get a number made
    from id and text, beyond all ids: above them, or below if not ``nulls_last``.
    Rows without an id are the furthest out.
    """
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")), "doc_id")
    texts = docs.where("doc_id is not null").select("doc_id", text_hash.alias("text_hash"))
    repeated = staged(texts.groupBy("doc_id").agg(F.min("text_hash").alias("low"), F.max("text_hash").alias("high"))
                      .where("low <> high").select(F.col("doc_id").alias("repeated_id")), "repeated-ids")
    beyond = F.when(F.col("doc_id").isNull(), F.shiftrightunsigned(text_hash, 2) + F.lit(1 << 62)).otherwise(
        F.shiftrightunsigned(text_hash, 3) + F.lit(1 << 61))
    beyond = beyond if nulls_last else -beyond
    unclear = F.col("doc_id").isNull() | F.col("repeated_id").isNotNull()
    return docs.join(repeated, docs["doc_id"] == repeated["repeated_id"], "left").select(
        *[docs[c] for c in docs.columns], F.when(unclear, beyond).otherwise(docs["doc_id"].cast("long")).alias("row_key"))


def _by_key(keyed: DataFrame) -> DataFrame:
    """What operators read: the texts, with the key as their id."""
    return keyed.select(F.col("row_key").alias("doc_id"), "text")


def _rows(keyed: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """The documents whose keys are (``left_semi``) or aren't (``left_anti``) the ids in ``found``."""
    return keyed.join(found.select(F.col("doc_id").alias("row_key")), "row_key", how).drop("row_key")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    keyed = _keyed(docs)
    found = quality.document_quality(_by_key(keyed), jobs.table(spark, folder, "labels"), jobs.fold(5) != 0)
    return _rows(keyed, found.where("predicted = 0"), "left_anti")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of equal texts, one with an id if there is any."""
    keyed = _keyed(docs, nulls_last=False)
    found = exact_dedup.exact_duplicates(_by_key(keyed))
    return _rows(keyed, found.where("kept"), "left_semi").dropDuplicates(["doc_id", "text"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of each group of near-duplicates; those without an id come last."""
    keyed = _keyed(docs)
    found = simhash.near_duplicates(_by_key(keyed))
    return _rows(keyed, found.where("doc_id <> component_id"), "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that hold a benchmark item."""
    keyed = _keyed(docs)
    found = decontaminate.contained_items(_by_key(keyed), jobs.table(spark, folder, "benchmark"))
    return _rows(keyed, found.select("doc_id").distinct(), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """SentencePiece ids of the documents that are left."""
    return jobs.encode_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("SentencePiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of ``sf_dir``."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
