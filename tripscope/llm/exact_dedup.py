"""Exact deduplication by content hash, with the bytes compared."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.llm.storage import staged

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z only; null becomes the empty text.

    Texts without other letters than ASCII take the fast built-in path.
    """
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Documents are equal when their texts are, after lower-casing A-Z; the one
    with the largest id stays. Texts are grouped by a 128-bit hash together
    with the bytes themselves, which partial aggregation reduces to one text
    per group and task before anything is shuffled. Documents then find their
    group by the hash alone; where different texts share a hash, by the text.

    Null texts count as empty. A null id never wins over another id; a group
    of null ids keeps them all. Repeated rows count in ``group_size`` and get
    the same answer. Other columns are not read. No rows give no rows.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), ascii_lower(F.col(text_column)).alias("body"))
    rows = rows.select("doc_id", "body", content_hash(F.col("body")).alias("content"))
    texts = rows.groupBy("content", "body").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = staged(texts.groupBy("content").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"),
        F.count("*").alias("texts")), "content-groups")

    answer = ["doc_id", "keep_id", "group_size",
              F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"]
    digests = rows.select("doc_id", "content", F.sha2("body", 256).alias("text_sha256"))
    result = digests.join(groups.where("texts = 1"), "content").select(*answer)
    shared = groups.where("texts > 1").select("content")
    if shared.isEmpty():
        return result
    collided = rows.join(shared, "content", "left_semi")
    by_text = collided.groupBy("content", "body").agg(F.max("doc_id").alias("keep_id"),
                                                      F.count("*").alias("group_size"))
    apart = collided.join(by_text, ["content", "body"]).withColumn("text_sha256", F.sha2("body", 256))
    return result.unionByName(apart.select(*answer))
