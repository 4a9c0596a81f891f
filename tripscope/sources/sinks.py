"""Report sinks: JSON documents and Markdown documents, one per key.

Re-running a job replaces what it wrote before instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.session import checkpoint_dir
from tripscope.streaming import versions

OUTPUT_DIR_KEY = "spark.tripscope.output.dir"
END_OF_DOCUMENT = "\n\x1e\n"


def output_dir(spark: SparkSession, name: str) -> str:
    """Folder for a job's documents, the same in each run: ``spark.tripscope.output.dir`` if
    set, else a folder under the shared checkpoint folder, else under the warehouse."""
    base = spark.conf.get(OUTPUT_DIR_KEY, None)
    if base is None:
        shared = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
        base = f"{shared.rstrip('/')}/tripscope-output"
    return f"{base.rstrip('/')}/{name}"


def replace(spark: SparkSession, path: str, write: Callable[[str], object]) -> str:
    """Lets ``write`` fill a folder, which then is what ``path`` holds; returns the folder.

    Two folders below ``path`` take turns, and a marker names the one that
    counts. A run that stops half-way leaves the last result as it was.
    """
    done = versions.committed(spark, path)
    number = done[-1] + 1 if done else 0
    folder = versions.version_path(path, number % 2)
    write(folder)
    versions.commit(spark, path, number, {})
    return folder


def current(spark: SparkSession, path: str) -> str:
    """The folder that the last complete :func:`replace` of ``path`` filled."""
    return versions.version_path(path, versions.committed(spark, path)[-1] % 2)


def replace_table(df: DataFrame, job: str, name: str) -> DataFrame:
    """Writes a job's table to its output folder, replacing the last run's, and reads it back."""
    spark = df.sparkSession
    folder = replace(spark, output_dir(spark, f"{job}/{name}"), df.write.mode("overwrite").parquet)
    return spark.read.schema(df.schema).parquet(folder)


def write_json_reports(reports: DataFrame, path: str, keys: Sequence[str] = ("traveler_id",)) -> str:
    """One JSON document (a line) per key, null fields kept, written as text.

    Each document starts with its keys."""
    own = F.to_json(F.struct(*keys), {"ignoreNullFields": "false"})
    doc = reports.select(F.concat(F.substr(own, F.lit(1), F.length(own) - 1), F.lit(","),
                                  F.substr("report_json", F.lit(2))).alias("value"))
    doc.write.mode("overwrite").option("compression", "none").text(path)
    return path


def write_markdown_reports(reports: DataFrame, path: str, keys: Sequence[str] = ("traveler_id",)) -> str:
    """UTF-8 text files that hold many Markdown documents each, in the order of their keys.

    A document begins with a comment that names its keys and ends at
    ``END_OF_DOCUMENT``. The number of files follows the size of the documents.
    """
    own = F.to_json(F.struct(*keys), {"ignoreNullFields": "false"})
    text = F.concat(F.lit("<!-- "), own, F.lit(" -->\n"), F.translate("markdown", "\x1e", ""))
    (reports.select(*keys, text.alias("value")).repartitionByRange(*keys).sortWithinPartitions(*keys).select("value")
     .write.mode("overwrite").text(path, lineSep=END_OF_DOCUMENT))
    return path


def read_markdown_reports(spark: SparkSession, path: str, keys: str = "traveler_id long") -> DataFrame:
    """The keys and text of each document written by :func:`write_markdown_reports`."""
    head, text = F.substring_index("value", "\n", 1), F.expr("substring(value, instr(value, '\\n') + 1)")
    own = F.from_json(F.regexp_extract(head, "^<!-- (.*) -->$", 1), keys)
    return spark.read.text(path, lineSep=END_OF_DOCUMENT).select(own.alias("own"), text.alias("markdown")).select("own.*", "markdown")
