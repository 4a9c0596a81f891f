"""Carrier name standardisation: built-in vocabulary, user aliases, title case."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.functions.text import is_blank, strip_ws, title_case
from tripscope.rules import AIRLINE_VOCABULARY


def airline_key(c: Column) -> Column:
    """Lookup key of a spelling: outer white space stripped, lower-cased."""
    return F.lower(strip_ws(c))


def builtin_airline(key: Column) -> Column:
    """Carrier of a lookup key in the built-in vocabulary, else null."""
    vocab = F.create_map(*[F.lit(x) for kv in sorted(AIRLINE_VOCABULARY.items()) for x in kv])
    return F.try_element_at(vocab, key)


def prepare_aliases(aliases: DataFrame | None) -> DataFrame | None:
    """User alias table as ``(_alias_key, _alias_airline)``; every user carrier
    name is also its own alias so that the mapping is idempotent."""
    if aliases is None:
        return None
    given = aliases.select(airline_key(F.col("alias")).alias("_alias_key"),
                           F.col("airline").alias("_alias_airline"))
    own = aliases.select(airline_key(F.col("airline")).alias("_alias_key"),
                         F.col("airline").alias("_alias_airline"))
    # An explicit alias beats a carrier's own name for the same key.
    ranked = given.withColumn("_rank", F.lit(0)).unionByName(own.withColumn("_rank", F.lit(1)))
    return (ranked.groupBy("_alias_key")
            .agg(F.min_by("_alias_airline", F.struct("_rank", "_alias_airline")).alias("_alias_airline")))


def standardize_airline(df: DataFrame, column: str, aliases: DataFrame | None,
                        out: str | None = None) -> DataFrame:
    """Replace ``column`` (or add ``out``) with its canonical carrier name.

    Null, null tokens and blanks give ``Unknown``; otherwise the built-in
    vocabulary, then the user alias table, then the title-cased text. Spark
    chooses the join from the size of the alias table.
    """
    out = out or column
    raw = F.col(column)
    key = airline_key(raw)
    if aliases is None:
        resolved = F.coalesce(builtin_airline(key), title_case(strip_ws(raw)))
        return df.withColumn(out, F.when(is_blank(raw), F.lit("Unknown")).otherwise(resolved))
    table = prepare_aliases(aliases)
    keyed = df.withColumn("_alias_key", key)
    joined = keyed.join(table, "_alias_key", "left")
    resolved = F.coalesce(builtin_airline(F.col("_alias_key")), F.col("_alias_airline"),
                          title_case(strip_ws(raw)))
    return (joined.withColumn(out, F.when(is_blank(raw), F.lit("Unknown")).otherwise(resolved))
            .drop("_alias_key", "_alias_airline"))
