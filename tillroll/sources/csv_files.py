"""Uploaded CSV files (plain or gzip) read into landing lines for the typed loads.

Spark's CSV reader applies the first file's header to every file by position, and uploads disagree
on column order. So files are read as lines, numbered within their file, and handed to
:mod:`tillroll.sources.landing`, which matches header names per file. A large file is read in
blocks by several tasks; only the line counts of the blocks are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources import landing


def read_landing_files(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """Lines of every CSV file under ``path`` as (file_path, dataset, line_number, line)."""
    lines = (spark.read.option("recursiveFileLookup", True).text(path)
             .select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("position"), F.col("value").alias("line")))
    blocks = lines.groupBy("file_path", "block").agg(F.min("position").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file_path", "block", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    number = F.col("before") + F.col("position") - F.col("first") + 1
    return lines.join(blocks, ["file_path", "block"]).select(
        "file_path", F.lit(dataset).alias("dataset"), number.cast("int").alias("line_number"), "line")


def load_csv_files(spark: SparkSession, path: str, dataset: str) -> landing.LoadResult:
    """Typed rows of the accepted files, rejected files with their first bad line, per-file summary.

    A missing path raises Spark's PATH_NOT_FOUND error: a load never silently
    replaces a table with nothing because its source folder is absent.
    """
    return landing.load_dataset(read_landing_files(spark, path, dataset), dataset)
