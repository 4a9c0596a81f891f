"""Which sheet of an upload holds travel rows and which the loyalty ledger,
and the per-file outcome of loading it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.rules import (
    LOYALTY_SHEET_NAMES,
    LOYALTY_SHEET_WORDS,
    SUPPORTED_FORMATS,
    TRAVEL_SHEET_NAMES,
    TRAVEL_SHEET_WORDS,
)

WORKBOOK_FORMATS = ("xlsx", "xls")


def file_format(source_file: Column) -> Column:
    """Text after the last ``.`` of the file name, case kept; ``''`` if none."""
    return F.when(F.instr(source_file, ".") > 0, F.substring_index(source_file, ".", -1)).otherwise(
        F.lit(""))


def _pick(sheets: DataFrame, names: tuple[str, ...], words: tuple[str, ...]) -> DataFrame:
    """Per upload, the sheet chosen by exact name (in candidate order) or,
    failing that, the first sheet whose name contains one of ``words``."""
    lower = F.lower(F.col("sheet_name"))
    exact = F.array_position(F.array(*[F.lit(n) for n in names]), lower)
    contains = F.greatest(*[F.instr(lower, w) > 0 for w in words]) if len(words) > 1 else (
        F.instr(lower, words[0]) > 0)
    tier = F.when(exact > 0, F.lit(1)).when(contains, F.lit(2))
    ranked = sheets.select(
        "upload_id", "sheet_idx",
        tier.alias("_tier"), F.when(exact > 0, exact).otherwise(F.lit(0)).alias("_exact"),
    ).where(F.col("_tier").isNotNull())
    return ranked.groupBy("upload_id").agg(
        F.min_by("sheet_idx", F.struct("_tier", "_exact", "sheet_idx")).alias("sheet_idx"))


def resolve_workbook_sheets(uploads: DataFrame, sheets: DataFrame, credits: DataFrame,
                            formats: tuple[str, ...] = WORKBOOK_FORMATS) -> DataFrame:
    """``upload_id, travel_sheet_idx, loyalty_sheet_idx, status`` for every
    workbook upload (suffix in ``formats``) that has sheet rows."""
    books = (uploads.where(file_format(F.col("source_file")).isin(*formats)).select("upload_id")
             .join(sheets.select("upload_id").distinct(), "upload_id", "left_semi"))
    book_sheets = sheets.join(books, "upload_id", "left_semi")
    travel = _pick(book_sheets, TRAVEL_SHEET_NAMES, TRAVEL_SHEET_WORDS).withColumnRenamed(
        "sheet_idx", "travel_sheet_idx")
    loyalty = _pick(book_sheets, LOYALTY_SHEET_NAMES, LOYALTY_SHEET_WORDS).withColumnRenamed(
        "sheet_idx", "_loyalty_idx")
    ledger_sheets = credits.select("upload_id", F.col("sheet_idx").alias("_loyalty_idx")).distinct()
    loyalty = loyalty.join(ledger_sheets, ["upload_id", "_loyalty_idx"], "left_semi")
    out = books.join(travel, "upload_id", "left").join(loyalty, "upload_id", "left")
    keep_loyalty = (F.col("travel_sheet_idx").isNotNull()
                    & (F.col("_loyalty_idx") != F.col("travel_sheet_idx")))
    return out.select(
        "upload_id",
        F.col("travel_sheet_idx").cast("int").alias("travel_sheet_idx"),
        F.when(keep_loyalty, F.col("_loyalty_idx")).cast("int").alias("loyalty_sheet_idx"),
        F.when(F.col("travel_sheet_idx").isNull(), F.lit("no_travel_sheet"))
        .otherwise(F.lit("ok")).alias("status"),
    )


def resolve_sheets(uploads: DataFrame, sheets: DataFrame, credits: DataFrame) -> DataFrame:
    """Sheet resolution for ``.xlsx`` uploads."""
    return resolve_workbook_sheets(uploads, sheets, credits, formats=("xlsx",))


def load_travel_files(uploads: DataFrame, sheets: DataFrame, credits: DataFrame) -> DataFrame:
    """Per upload: format, load status and whether a ledger came with it.

    Status, first that applies: ``unsupported_format`` (suffix not exactly
    csv/xlsx/xls), ``unreadable`` (no sheets decoded), ``no_travel_sheet``
    (workbook without a travel sheet), else ``ok``. Also the sheet indexes the
    loader reads: the CSV's only sheet, or the resolved workbook sheets.
    """
    fmt = file_format(F.col("source_file"))
    books = resolve_workbook_sheets(uploads, sheets, credits)
    has_sheets = sheets.groupBy("upload_id").agg(F.min("sheet_idx").alias("_first_sheet"))
    base = (uploads.select("upload_id", "traveler_id", "source_file", fmt.alias("file_format"))
            .join(has_sheets, "upload_id", "left")
            .join(books, "upload_id", "left"))
    is_book = F.col("file_format").isin(*WORKBOOK_FORMATS)
    status = (F.when(~F.col("file_format").isin(*SUPPORTED_FORMATS), F.lit("unsupported_format"))
              .when(F.col("_first_sheet").isNull(), F.lit("unreadable"))
              .when(is_book & F.col("travel_sheet_idx").isNull(), F.lit("no_travel_sheet"))
              .otherwise(F.lit("ok")))
    ok = status == F.lit("ok")
    travel_idx = F.when(ok, F.when(is_book, F.col("travel_sheet_idx")).otherwise(F.col("_first_sheet")))
    loyalty_idx = F.when(ok & is_book, F.col("loyalty_sheet_idx"))
    return base.select(
        "upload_id", "traveler_id", "source_file", "file_format",
        status.alias("status"),
        loyalty_idx.isNotNull().alias("has_loyalty"),
        travel_idx.cast("int").alias("travel_sheet_idx"),
        loyalty_idx.cast("int").alias("loyalty_sheet_idx"),
    )


# Independent DuckDB SQL (tables as views under their names), used by the tests: the per-upload
# load status and the resolved workbook sheets, stated independently.
SHEET_CHOICE_SQL = """
sheet_ranks AS (
  SELECT s.upload_id, s.sheet_idx,
         list_position(['travel_data', 'travel data', 'travel'], lower(s.sheet_name)) AS t_exact,
         contains(lower(s.sheet_name), 'travel') AS t_any,
         list_position(['loyalty_data', 'loyalty data', 'loyalty', 'miles'], lower(s.sheet_name)) AS l_exact,
         contains(lower(s.sheet_name), 'loyalty') OR contains(lower(s.sheet_name), 'miles') AS l_any
  FROM upload_sheets s
),
travel_pick AS (
  SELECT upload_id, sheet_idx AS travel_sheet_idx FROM (
    SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY
      CASE WHEN coalesce(t_exact, 0) > 0 THEN 1 ELSE 2 END, coalesce(t_exact, 0), sheet_idx) AS rn
    FROM sheet_ranks WHERE coalesce(t_exact, 0) > 0 OR t_any) WHERE rn = 1
),
loyalty_pick AS (
  SELECT upload_id, sheet_idx AS loyalty_idx FROM (
    SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY
      CASE WHEN coalesce(l_exact, 0) > 0 THEN 1 ELSE 2 END, coalesce(l_exact, 0), sheet_idx) AS rn
    FROM sheet_ranks WHERE coalesce(l_exact, 0) > 0 OR l_any) WHERE rn = 1
),
files AS (
  SELECT u.upload_id, u.traveler_id,
         CASE WHEN contains(u.source_file, '.') THEN regexp_extract(u.source_file, '\\.([^.]*)$', 1)
              ELSE '' END AS file_format,
         EXISTS (SELECT 1 FROM upload_sheets s WHERE s.upload_id = u.upload_id) AS has_sheets
  FROM uploads u
),
books AS (
  SELECT f.upload_id, t.travel_sheet_idx,
         CASE WHEN t.travel_sheet_idx IS NOT NULL AND l.loyalty_idx <> t.travel_sheet_idx
                   AND EXISTS (SELECT 1 FROM credits c WHERE c.upload_id = f.upload_id
                               AND c.sheet_idx = l.loyalty_idx)
              THEN l.loyalty_idx END AS loyalty_sheet_idx
  FROM files f LEFT JOIN travel_pick t USING (upload_id) LEFT JOIN loyalty_pick l USING (upload_id)
  WHERE f.has_sheets AND f.file_format IN ('xlsx', 'xls')
),
status AS (
  SELECT f.upload_id, f.traveler_id, f.file_format,
         CASE WHEN f.file_format NOT IN ('csv', 'xlsx', 'xls') THEN 'unsupported_format'
              WHEN NOT f.has_sheets THEN 'unreadable'
              WHEN f.file_format IN ('xlsx', 'xls') AND b.travel_sheet_idx IS NULL THEN 'no_travel_sheet'
              ELSE 'ok' END AS status,
         b.loyalty_sheet_idx, b.travel_sheet_idx
  FROM files f LEFT JOIN books b USING (upload_id)
)"""

LOAD_TRAVEL_FILES_SQL = f"""
WITH {SHEET_CHOICE_SQL}
SELECT upload_id, traveler_id, file_format, status,
       status = 'ok' AND loyalty_sheet_idx IS NOT NULL AS has_loyalty
FROM status"""

RESOLVE_SHEETS_SQL = f"""
WITH {SHEET_CHOICE_SQL}
SELECT b.upload_id, CAST(b.travel_sheet_idx AS INTEGER) AS travel_sheet_idx,
       CAST(b.loyalty_sheet_idx AS INTEGER) AS loyalty_sheet_idx,
       CASE WHEN b.travel_sheet_idx IS NULL THEN 'no_travel_sheet' ELSE 'ok' END AS status
FROM books b JOIN files f USING (upload_id) WHERE f.file_format = 'xlsx'"""
