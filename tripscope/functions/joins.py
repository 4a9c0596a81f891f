"""Joins whose left side may have most of its rows under one key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks that one key's rows are spread over.
SPREAD = 64


def spread_join(rows: DataFrame, small: DataFrame, on: Sequence[str], how: str, by: Sequence[str],
                spread: int = SPREAD) -> DataFrame:
    """``rows.join(small, on, how)`` that deals each key's rows to ``spread`` tasks.

    ``small`` has few rows per key and is repeated for each of them. ``by``
    names columns of ``rows`` that tell a key's rows apart. ``how`` is
    ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*by), F.lit(spread)).cast("int"))
    repeated = small.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    return dealt.join(repeated, [*on, "_part"], how).drop("_part")
