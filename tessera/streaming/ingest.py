"""Ingest daily export files into a Parquet table as they land, each file once.

A Structured Streaming file source watches the landing folder; its checkpoint
records which files were taken, so a restart resumes at the next file. Every
micro-batch checks the headers of its own files, rejects a
mismatching file whole (listed with the reason), sets lines aside that do not fit
the schema, and writes the others partitioned by day and batch. Replaying a batch
after a failure rewrites its own partitions, and a second file for a day adds to
the first.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.day_files import CSV_TEXT, DAY_IN_NAME, as_written, file_headers


def ingest_day_files(
    spark: SparkSession,
    landing: str,
    table: str,
    rejects: str,
    checkpoint: str,
    schema: T.StructType,
    day_col: str = "file_day",
    files_per_batch: int = 16,
) -> None:
    """Take every file now in ``landing`` that earlier runs have not taken, then stop."""
    stream = (
        spark.readStream.schema(T.StructType([*schema.fields, T.StructField("_bad_line", T.StringType())]))
        .options(**CSV_TEXT)
        .option("enforceSchema", True)
        .option("columnNameOfCorruptRecord", "_bad_line")
        .option("maxFilesPerTrigger", files_per_batch)
        .csv(landing)
        .select(*as_written(schema), "_bad_line", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_name").alias("_name"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # A row per file. Only a batch with something to reject is read a third time.
        misfits = F.count_if(F.col("_bad_line").isNotNull()).alias("misfits")
        files = {r["_file"]: r["misfits"] for r in batch.groupBy("_file").agg(misfits).collect()}
        wrong = [file for file, names in file_headers(spark, list(files)).items() if names != schema.names]
        accepted = batch.where(~F.col("_file").isin(wrong)).withColumn("batch_id", F.lit(batch_id))
        if len(wrong) < len(files):
            lines = accepted.where(F.col("_bad_line").isNull()).withColumn(day_col, F.to_date(F.regexp_extract("_name", DAY_IN_NAME, 1)))
            _replace(lines.drop("_file", "_name", "_bad_line"), table, day_col, "batch_id")
        rejected = accepted.where(F.col("_bad_line").isNotNull()).select(
            "_file", F.lit("line does not fit the schema").alias("reason"), F.col("_bad_line").alias("line"), "batch_id"
        )
        if wrong:
            rows = [(file, "header differs from the schema", None, batch_id) for file in wrong]
            rejected = rejected.unionByName(spark.createDataFrame(rows, "_file string, reason string, line string, batch_id int"))
        if wrong or any(files.values()):
            _replace(rejected, rejects, "batch_id")

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_ingested(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    """The ingested table with columns in table order."""
    return spark.read.parquet(table).select(*columns)


def read_rejects(spark: SparkSession, rejects: str) -> DataFrame:
    """Rejected files and lines with the reason; empty when there are none."""
    try:
        return spark.read.parquet(rejects)
    except AnalysisException:
        # Nothing has been rejected so far, so there is no table yet.
        return spark.createDataFrame([], "_file string, reason string, line string, batch_id int")


def _replace(rows: DataFrame, path: str, *keys: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)
