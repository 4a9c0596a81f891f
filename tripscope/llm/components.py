"""Connected components of a link table, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.llm.storage import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node that has a link; the component is its smallest node.

    ``links`` has two integer columns, ``a`` and ``b``, in any order and with
    repeats. Large-star and small-star steps alternate: each node hands its
    neighbours the smallest node it knows, until every node links straight to
    the smallest of its component. Each round is written to the shared folder;
    only two numbers per round reach the driver.
    """
    current = staged(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct(),
        "links")
    before = None
    while True:
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if mark == before or mark[0] == 0:
            return current.select("node", F.col("low").alias("component"))
        before = mark
        both = current.unionByName(current.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.min("low").alias("low")).select(
            "node", F.least("node", "low").alias("least"))
        large = both.join(lowest, "node").where("low > node").select(
            F.col("low").alias("node"), F.col("least").alias("low"))
        large = staged(large.where("node <> low").distinct(), "large-star")
        lowest = large.groupBy("node").agg(F.min("low").alias("least"))
        small = large.join(lowest, "node").where("low <> least").select(
            F.col("low").alias("node"), F.col("least").alias("low"))
        current = staged(small.union(lowest).distinct(), "small-star")
