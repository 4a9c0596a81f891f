"""Runnable corpus jobs: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds ``documents``, ``labels``, ``benchmark``, ``pages`` and
``embeddings`` as ``<name>.parquet``. Tokenizer files come from the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm import (decontaminate, exact_dedup, hard_negatives, html_text, language_id, line_dedup, quality,
                           repeated_passages, secrets, sentencepiece_codec, simhash, token_alignment, token_files)
from tripscope.llm.storage import new_folder

END_OF_DOCUMENT = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """The fold of a document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and the text that they spell."""
    return encode_documents(table(spark, folder, "documents"))


def encode_documents(documents: DataFrame) -> DataFrame:
    model = tokenizer_file("piece_bpe_32k.model").read_bytes()
    spelled = sentencepiece_codec.decode(sentencepiece_codec.encode(documents, model), model)
    return spelled.withColumn("n_pieces", F.size("piece_ids"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files and lists what the files hold."""
    out = new_folder(spark, "tokens")
    token_files.write_token_files(table(spark, folder, "documents"), out,
                                  tokenizer_file("byte_bpe_50k.json").read_text(encoding="utf-8"), END_OF_DOCUMENT)
    return token_files.read_token_files(spark, out)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return decontaminate.contained_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    found = language_id.identify_languages(table(spark, folder, "documents"), fold(3) != 1)
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labelled ones."""
    found = quality.document_quality(table(spark, folder, "documents"), table(spark, folder, "labels"), fold(5) != 0)
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier passages, and a digest of the rest."""
    found = repeated_passages.remove_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(table(spark, folder, "pages"))


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that are like an earlier line of the corpus."""
    return line_dedup.remove_similar_lines(table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets every document gives away, and where; ``base_sha256`` covers the kinds without a checksum."""
    found = secrets.find_secrets(table(spark, folder, "documents"))
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how common their links are in all of them."""
    aligned = token_alignment.align_tokens(
        table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json").read_text(encoding="utf-8"),
        tokenizer_file("piece_bpe_32k.model").read_bytes())
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    return token_alignment.with_link_counts(
        aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "times"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector; each seventh gets the next label, as noise to train against."""
    vectors = table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)
