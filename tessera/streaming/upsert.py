"""Keep an invoice summary table current by merging daily files into it by key.

Four tables lie in one folder:

- ``homes``: the home day of every invoice, which is the day it had when it was first seen
- ``parts``: per-invoice sums of every file, by home day and file day
- ``summary``: the sums of all files, by home day
- ``merged``: the days of the files that are fully merged

Later lines find their invoice by its home day, whatever their own date. A file
first gives new invoices a home and replaces its own parts, then the home days it
touches are summed anew from the parts, and only then is the file noted as merged. So files may
come in any order, a merged file that comes again is passed over, and a file
that was stopped midway is simply merged again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import stored_table

SUMMARY_COLUMNS = [
    "invoice_no",
    "n_lines",
    "total_quantity",
    "revenue",
    "customer_id",
    "first_ts",
    "first_file_day",
    "last_file_day",
]


def invoice_partials(lines: DataFrame) -> DataFrame:
    """Per-invoice sums of the lines of each file; all of them combine associatively."""
    ok = F.col("quantity").isNotNull() & F.col("unit_price").isNotNull() & ~F.isnan("unit_price")
    return lines.groupBy("file_day", "invoice_no").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.coalesce(F.sum(F.when(ok, F.col("quantity") * F.col("unit_price"))), F.lit(0.0)).alias("revenue"),
        F.max("customer_id").alias("customer_id"),
        F.min("invoice_ts").alias("first_ts"),
    )


def _combine(parts: DataFrame) -> DataFrame:
    return parts.groupBy("home_day", "invoice_no").agg(
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.sum("total_quantity").cast("bigint").alias("total_quantity"),
        F.sum("revenue").alias("revenue"),
        F.max("customer_id").alias("customer_id"),
        F.min("first_ts").alias("first_ts"),
        F.min("file_day").alias("first_file_day"),
        F.max("file_day").alias("last_file_day"),
    )


def _replace(rows: DataFrame, path: str, *keys: str) -> None:
    """Write ``rows``, replacing only the partitions that they belong to."""
    rows.repartition(*keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)


def _known_homes(spark: SparkSession, path: str) -> DataFrame:
    schema = "invoice_no string, home_day date"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:  # the first merge
        return spark.createDataFrame([], schema)


def _with_home(parts: DataFrame, homes: DataFrame) -> DataFrame:
    """``parts`` with the home day of each invoice and whether it is ``new``, so that ``homes`` lacks it."""
    invoice = Window.partitionBy("invoice_no")
    first_day = F.coalesce(F.to_date(F.min("first_ts").over(invoice)), F.min("file_day").over(invoice))
    known = homes.select(F.col("invoice_no").alias("known_no"), F.col("home_day").alias("known_day"), F.lit(True).alias("known"))
    return (
        parts.withColumn("first_day", first_day)
        .join(known, F.col("invoice_no").eqNullSafe(F.col("known_no")), "left")
        .withColumn("home_day", F.when(F.col("known"), F.col("known_day")).otherwise(F.col("first_day")))
        .withColumn("new", F.col("known").isNull())
        .drop("first_day", "known_no", "known_day", "known")
    )


def merge_lines(spark: SparkSession, table: str, lines: DataFrame) -> None:
    """Merge the lines of one or more whole files into the invoice table at ``table``."""
    homes = f"{table}/homes"
    # Stored, not cached: Spark empties a cache once a table that it was made from, here the homes, is written to.
    placed = stored_table(_with_home(invoice_partials(lines), _known_homes(spark, homes)))
    placed.where("new").select("invoice_no", "home_day").distinct().write.mode("append").parquet(homes)
    sums, path = placed.drop("new"), f"{table}/parts"
    _replace(sums, path, "home_day", "file_day")
    # Calendar days: a few per file, however many lines it has.
    days = [r[0] for r in sums.where("home_day IS NOT NULL").select("home_day").distinct().collect()]
    if days:
        # Only the folders of these days are listed and read, however many others the table has.
        folders = [f"{path}/home_day={day}" for day in days]
        parts = spark.read.schema(sums.schema).option("basePath", path).parquet(*folders)
        _replace(_combine(parts), f"{table}/summary", "home_day")


def merged_days(spark: SparkSession, table: str) -> set:
    """Days of the files that are fully merged; empty for a new table."""
    try:
        return {r[0] for r in spark.read.parquet(f"{table}/merged").select("file_day").distinct().collect()}
    except AnalysisException:
        return set()


def merge_day_files(
    spark: SparkSession,
    table: str,
    day_files: dict,
    read_lines: Callable[[SparkSession, list[str]], DataFrame],
    max_days_per_merge: int = 1,
) -> None:
    """Merge each day file that is not merged yet, in day order.

    ``day_files`` maps a day to its file; ``read_lines`` reads a list of files
    into lines with ``file_day``. A job that fell behind may merge up to
    ``max_days_per_merge`` files in one pass; the result equals merging them one
    by one. Only file names and days pass through the Spark driver.
    """
    pending = sorted(set(day_files) - merged_days(spark, table))
    for i in range(0, len(pending), max_days_per_merge):
        group = pending[i : i + max_days_per_merge]
        merge_lines(spark, table, read_lines(spark, [day_files[d] for d in group]))
        spark.createDataFrame([(d,) for d in group], "file_day date").coalesce(1).write.mode("append").parquet(f"{table}/merged")


def read_summary(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(f"{table}/summary").select(*SUMMARY_COLUMNS)
