"""Session-level helpers: where lineage may be cut, and how code is generated."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any.

    ``spark.checkpoint.dir`` is read from the session; it is registered with
    the context when the context does not know it yet.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def keep_methods_small(spark: SparkSession) -> None:
    """Lets stages whose generated method would be huge run as several small ones.

    The JVM doesn't compile methods above 8,000 bytes, and cleaning a row's ten
    cells takes more. A limit that the session sets itself stays."""
    key = "spark.sql.codegen.hugeMethodLimit"
    if spark.conf.get(key) == "65535":  # Spark's own default
        spark.conf.set(key, 8000)


def stage(df: DataFrame) -> DataFrame:
    """Cut the plan at a shared intermediate.

    With a checkpoint folder the rows are written there once as Parquet and
    read back (reliable: a lost executor does not lose them, and the scan
    carries size statistics for join planning); otherwise they are persisted
    in memory and on local disk and recomputed from lineage if an executor
    goes away. Either way later plans see one leaf instead of re-deriving the
    subplan for every branch that reads it.
    """
    spark = df.sparkSession
    shared = checkpoint_dir(spark)
    if shared is None:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    path = f"{shared.rstrip('/')}/tripscope-stage/{uuid.uuid4().hex}"
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)
