"""Structured Streaming jobs over daily retail files landing in a folder.

Both jobs read the landing folder with the file source (oldest file first)
and keep their progress in a checkpoint folder, so they can be stopped and
restarted at any point without losing or repeating a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.plans.retail import outside_home_country, selected_lines


def _source(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def stream_selected_lines(
    spark: SparkSession, landing: str, sink: str, checkpoint: str, schema: T.StructType, files_per_batch: int = 16
) -> None:
    """Append the selected non-UK lines of every new file to a Parquet sink, then stop.

    The file sink commits each micro-batch through its own log together with
    the checkpoint, which gives exactly-once output across restarts.
    """
    lines = outside_home_country(selected_lines(_source(spark, landing, schema, files_per_batch)))
    query = (
        lines.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_daily_totals(
    spark: SparkSession,
    landing: str,
    state_table: str,
    checkpoint: str,
    schema: T.StructType,
    lateness_days: int = 60,
    files_per_batch: int = 7,
) -> None:
    """Maintain per-invoice-day totals as files stream in, late lines updating their own day.

    State is kept per (invoice day, invoice) under an event-time watermark; a
    file may be up to ``lateness_days`` behind its lines' days, and a batch
    spans ``files_per_batch`` files, so the watermark trails the newest line
    by the sum of both. Each micro-batch's updated keys are written under its
    batch id (replays overwrite the same partition); the newest row per key is
    its current value.
    """
    lines = _source(spark, landing, schema, files_per_batch).withColumn(
        "event_ts", F.col("invoice_ts").cast("timestamp")
    )
    per_invoice = (
        lines.withWatermark("event_ts", f"{lateness_days + files_per_batch} days")
        # The window serves the watermark; the day itself does not depend on the session's time zone.
        .groupBy(F.window("event_ts", "1 day").alias("day"), F.to_date("invoice_ts").alias("sale_day"), "invoice_no")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.count_if(F.col("file_day") > F.to_date("invoice_ts")).alias("late_lines"),
        )
        .select("sale_day", "invoice_no", "n_lines", "total_quantity", "late_lines")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(state_table)

    query = (
        per_invoice.writeStream.foreachBatch(write_batch)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def daily_totals(spark: SparkSession, state_table: str) -> DataFrame:
    """Current per-day totals: the newest row of each (day, invoice), summed per day."""
    rows = spark.read.parquet(state_table)
    latest = rows.groupBy("sale_day", "invoice_no").agg(
        F.max_by(F.struct("n_lines", "total_quantity", "late_lines"), "batch_id").alias("v")
    )
    return latest.groupBy("sale_day").agg(
        F.sum("v.n_lines").cast("bigint").alias("n_lines"),
        F.count(F.lit(1)).alias("n_invoices"),
        F.sum("v.total_quantity").cast("bigint").alias("total_quantity"),
        F.sum("v.late_lines").cast("bigint").alias("late_lines"),
    )
