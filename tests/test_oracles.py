"""Queries compared with independently written DuckDB SQL over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest

from tripscope.operators import cleaning, headers, questions, sheets
from tripscope.plans import jobs

TABLES = ("uploads", "upload_sheets", "flights", "credits", "questions", "carrier_aliases")

CASES = {
    "load_travel_files": (jobs.load_travel_files, sheets.LOAD_TRAVEL_FILES_SQL),
    "resolve_sheets": (jobs.resolve_sheets, sheets.RESOLVE_SHEETS_SQL),
    "classify_questions": (jobs.classify_questions, questions.CLASSIFY_QUESTIONS_SQL),
    "normalize_codes": (jobs.normalize_codes, cleaning.NORMALIZE_CODES_SQL),
    "normalize_headers": (jobs.normalize_headers, headers.NORMALIZE_HEADERS_SQL),
}


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, list):
        return tuple(v)
    return v


def _duck(folder: str, sql: str, columns):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    return Counter(tuple(_norm(r[names.index(c)]) for c in columns) for r in rel.fetchall())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, scale, name):
    folder = os.path.join(data_dir, scale)
    query, sql = CASES[name]
    df = query(spark, folder)
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    assert got == _duck(folder, sql, df.columns)
