"""Streams and merges that meet late rows, redelivered rows and a stop half-way."""

from __future__ import annotations

import os
import tempfile

import pytest
from fixtures import tables, ten_flights

from tripscope.operators import ingest


def test_dates_are_not_parsed_again_by_a_filter(spark):
    rows = ingest.ingest_uploads(ingest.coerce_cells(tables(spark, ten_flights()).flights))
    assert rows.count() == 10
    assert "Filter" not in rows._jdf.queryExecution().optimizedPlan().toString()
