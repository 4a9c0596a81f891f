"""The service's input tables, read from one folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("uploads", "upload_sheets", "flights", "credits", "questions", "carrier_aliases")


@dataclass
class TravelTables:
    """Lazily opened Parquet tables under ``root`` (``<root>/<name>.parquet``).

    Each property is a plain scan, so Catalyst prunes columns and pushes
    filters into it; nothing is read until an action runs.
    """

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    @cached_property
    def uploads(self) -> DataFrame:
        return self.table("uploads")

    @cached_property
    def upload_sheets(self) -> DataFrame:
        return self.table("upload_sheets")

    @cached_property
    def flights(self) -> DataFrame:
        return self.table("flights")

    @cached_property
    def credits(self) -> DataFrame:
        return self.table("credits")

    @cached_property
    def questions(self) -> DataFrame:
        return self.table("questions")

    @cached_property
    def carrier_aliases(self) -> DataFrame:
        return self.table("carrier_aliases")
