"""Benchmark items found inside training documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.llm.storage import staged


#: Letters of scripts that put no spaces between words.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"


def words_of(text: Column) -> Column:
    """Lower-cased runs of letters and digits; each letter of a script without spaces is a word."""
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), UNSPACED, " $1 ")
    return F.array_remove(F.split(spaced, r"[^\p{L}\p{N}]+"), "")


def _shingles(words: str, length: int, shingle) -> Column:
    """The distinct word shingles of an array column; none if it has too few words."""
    starts = F.sequence(F.lit(1), F.size(words) - (length - 1))
    each = F.transform(starts, lambda i: shingle(*[F.element_at(F.col(words), i + k) for k in range(length)]))
    return F.array_distinct(F.when(F.size(words) >= length, each).otherwise(F.array().cast(
        "array<long>" if shingle is F.xxhash64 else "array<string>")))


def _joined(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def contained_items(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text",
                    shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item it holds: ``doc_id, item_id, item_shingles, found_shingles, containment``.

    An item is held when at least ``threshold`` of its distinct word shingles
    occur anywhere in the document. The search compares hashes: items are
    told apart by their number of shingles n, and each keeps its MinHash
    sketch of the n - ceil(threshold * n) + 1 smallest hashes. A document that
    holds the item has one of these, as it misses fewer, so no pair is lost
    however long the document is. Pairs found this way are then verified on the
    shingles' words.

    An item with fewer words than a shingle is held where all its words follow
    each other. Null texts and texts without words match nothing, nor do null
    ids. Texts that share a document id are searched one by one, and the id gets
    the best find; an item id with several texts is several items. Other columns
    are not read.
    """
    items = (benchmark.select(F.col(item_column).alias("item_id"), words_of(F.col(item_text_column)).alias("words"))
             .where("item_id is not null and size(words) > 0").withColumn("length", F.least(F.size("words"), F.lit(shingle_words))))
    # At most ``shingle_words`` lengths, and only one where no item is short.
    lengths = sorted(r.length for r in items.select("length").distinct().collect())
    text = F.coalesce(F.col(text_column), F.lit(""))
    words = documents.select(F.col(id_column).alias("doc_id"), F.xxhash64(text).alias("version"), words_of(text).alias("words")).where(
        "doc_id is not null")
    found = [_held(words, items.where(F.col("length") == n), n, threshold) for n in lengths or [shingle_words]]
    share = F.col("found_shingles") / F.col("item_shingles")
    return reduce(DataFrame.unionByName, found).groupBy("doc_id", "item", "item_id", "item_shingles").agg(
        F.max("found_shingles").alias("found_shingles")).select(
        "doc_id", "item_id", "item_shingles", "found_shingles", share.alias("containment"))


def _held(words: DataFrame, items: DataFrame, length: int, threshold: float) -> DataFrame:
    """The finds of items whose shingles have ``length`` words, one for each text that holds one."""
    items = items.select("item_id", _shingles("words", length, F.xxhash64).alias("hashes"),
                         _shingles("words", length, _joined).alias("shingles"))
    items = staged(items.withColumn("item_shingles", F.size("shingles"))
                   .withColumn("item", F.xxhash64("item_id", "hashes")).dropDuplicates(["item"]), "items")
    need = F.ceil(F.col("item_shingles") * F.lit(threshold) - F.lit(1e-9))
    sketches = items.select("item", F.explode(F.slice(
        F.sort_array("hashes"), F.lit(1), (F.col("item_shingles") - need + 1).cast("int"))).alias("hash"))

    own = ["doc_id", "version"]
    probes = words.select(*own, F.explode(_shingles("words", length, F.xxhash64)).alias("hash"))
    pairs = staged(probes.join(sketches, "hash").select(*own, "item").distinct(), "candidate-pairs")

    held = words.join(pairs.select(*own).distinct(), own, "left_semi").select(
        *own, F.explode(_shingles("words", length, _joined)).alias("shingle"))
    sought = items.select("item", "item_id", "item_shingles", F.explode("shingles").alias("shingle"))
    found = (held.join(sought, "shingle").groupBy(*own, "item", "item_id", "item_shingles")
             .agg(F.count_distinct("shingle").alias("found_shingles")))
    return found.where(F.col("found_shingles") >= need).join(pairs, [*own, "item"], "left_semi")
