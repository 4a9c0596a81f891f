"""Header conformance: raw header cells to canonical column names.

Headers are metadata (one row per header cell of each sheet), so all of this
runs on a small ``(upload_id, sheet_idx, col_idx, header)`` table; windows
are partitioned by sheet and never see data rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.rules import CANONICAL_COLUMNS, HEADER_ALIASES, HEADER_SUBSTRINGS, REQUIRED_COLUMNS

_PASS_RANK = {"canonical": 1, "alias": 2, "prefix": 3, "substring": 4}


def header_cells(sheets: DataFrame) -> DataFrame:
    """One row per header cell: ``upload_id, sheet_idx, col_idx, header``."""
    return sheets.select(
        "upload_id", "sheet_idx",
        F.posexplode("headers").alias("col_idx", "header"),
    ).withColumn("col_idx", F.col("col_idx").cast("int"))


def normalize_header(c: Column) -> Column:
    """Lower-case underscore identifier of a header cell.

    Strip; drop ``(...)`` groups; split ``aB`` and ``ABc`` boundaries;
    lower-case; runs of anything but ``a-z0-9`` become one ``_``; strip ``_``.
    """
    s = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    s = F.regexp_replace(s, r"\([^)]*\)", "")
    s = F.regexp_replace(s, r"([a-z0-9])([A-Z])", "$1_$2")
    s = F.regexp_replace(s, r"([A-Z]+)([A-Z][a-z])", "$1_$2")
    s = F.lower(s)
    s = F.regexp_replace(s, r"[^a-z0-9]+", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")


def normalize_headers(sheets: DataFrame) -> DataFrame:
    """Every header cell with its normalised name."""
    return header_cells(sheets).withColumn("normalized", normalize_header(F.col("header")))


def _mapping(name: Column) -> tuple[Column, Column]:
    alias_map = F.create_map(*[F.lit(x) for kv in sorted(HEADER_ALIASES.items()) for x in kv])
    alias = F.try_element_at(alias_map, name)
    prefix = F.coalesce(*[
        F.when(name.rlike(rf"^{req}[^a-z0-9]"), F.lit(req)) for req in REQUIRED_COLUMNS
    ])
    substring = F.coalesce(*[F.when(F.instr(name, s) > 0, F.lit(s)) for s in HEADER_SUBSTRINGS])
    is_canonical = name.isin(*CANONICAL_COLUMNS)
    canonical = (F.when(is_canonical, name).when(alias.isNotNull(), alias)
                 .when(prefix.isNotNull(), prefix).otherwise(substring))
    pass_name = (F.when(is_canonical, F.lit("canonical")).when(alias.isNotNull(), F.lit("alias"))
                 .when(prefix.isNotNull(), F.lit("prefix"))
                 .when(substring.isNotNull(), F.lit("substring")))
    return canonical, pass_name


def map_headers(sheets: DataFrame) -> DataFrame:
    """Canonical column of each header cell, the pass that found it, and the
    collision-resolved target (earlier pass, then leftmost cell, wins)."""
    cells = normalize_headers(sheets).withColumnRenamed("normalized", "name")
    canonical, pass_name = _mapping(F.col("name"))
    mapped = cells.withColumn("canonical", canonical).withColumn("pass", pass_name)
    rank = F.create_map(*[F.lit(x) for kv in _PASS_RANK.items() for x in kv])
    w = Window.partitionBy("upload_id", "sheet_idx", "canonical").orderBy(
        F.try_element_at(rank, F.col("pass")), "col_idx")
    winner = F.row_number().over(w) == 1
    return mapped.withColumn(
        "target", F.when(F.col("canonical").isNotNull() & winner, F.col("canonical"))
    ).select("upload_id", "sheet_idx", "col_idx", "name", "canonical", "pass", "target")


def conform_schema(sheets: DataFrame) -> DataFrame:
    """Output column list of each given sheet: mapped or normalised names in
    header order, then the absent required columns as padding."""
    mapped = map_headers(sheets)
    present = mapped.select(
        "upload_id", "sheet_idx",
        F.coalesce(F.col("target"), F.col("name")).alias("column"),
        "col_idx", F.lit(False).alias("padded"),
    )
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    have = present.groupBy("upload_id", "sheet_idx").agg(F.collect_set("column").alias("_have"))
    # Sheets without any header cell still get every required column padded.
    all_sheets = sheets.select("upload_id", "sheet_idx").distinct()
    padding = (all_sheets.join(have, ["upload_id", "sheet_idx"], "left")
               .select("upload_id", "sheet_idx",
                       F.explode(F.array_except(required, F.coalesce(
                           F.col("_have"), F.array().cast("array<string>")))).alias("column"))
               .select("upload_id", "sheet_idx", "column",
                       F.lit(None).cast("int").alias("col_idx"), F.lit(True).alias("padded")))
    return present.unionByName(padding)


def validate_required(sheets: DataFrame) -> DataFrame:
    """Per travel sheet: sorted canonical targets found and required ones missing."""
    targets = (map_headers(sheets).groupBy("upload_id", "sheet_idx")
               .agg(F.array_sort(F.collect_set("target")).alias("detected")))
    required = F.array(*[F.lit(c) for c in sorted(REQUIRED_COLUMNS)])
    return (sheets.select("upload_id", "sheet_idx").distinct()
            .join(targets, ["upload_id", "sheet_idx"], "left")
            .withColumn("detected", F.coalesce("detected", F.array().cast("array<string>")))
            .withColumn("missing", F.array_sort(F.array_except(required, F.col("detected"))))
            .withColumn("ok", F.size("missing") == 0))


# Independent DuckDB SQL, used by the tests: every header cell and its normalised name.
NORMALIZE_HEADERS_SQL = r"""
SELECT upload_id, sheet_idx, CAST(i - 1 AS INTEGER) AS col_idx, headers[i] AS header,
  regexp_replace(regexp_replace(regexp_replace(lower(
    regexp_replace(regexp_replace(regexp_replace(
      regexp_replace(headers[i], '^[\s\x{a0}\x{3000}\x{2000}-\x{200a}]+|[\s\x{a0}\x{3000}\x{2000}-\x{200a}]+$', '', 'g'),
      '\([^)]*\)', '', 'g'),
      '([a-z0-9])([A-Z])', '\1_\2', 'g'),
      '([A-Z]+)([A-Z][a-z])', '\1_\2', 'g')),
    '[^a-z0-9]+', '_', 'g'), '^_+', '', 'g'), '_+$', '', 'g') AS normalized
FROM upload_sheets, range(1, len(headers) + 1) AS r(i)"""
