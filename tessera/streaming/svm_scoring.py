"""Score labelled sparse lines arriving as a stream with a fitted tree pipeline."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.classification import scorer
from tessera.operators.features import slots_without_zero, sparse_vectors, with_written_zeros
from tessera.sources import svm_text


def stream_predictions(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    model: PipelineModel,
    size: int,
    schema: T.StructType,
    files_per_batch: int = 16,
) -> None:
    """Parse new lines, skip blank, comment and invalid ones, and append
    ``line_id, prediction`` to a Parquet sink exactly once, then stop."""
    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    points = svm_text.valid_points(svm_text.parse_lines(lines))
    points = with_written_zeros(points, slots_without_zero(model.stages[1]))
    feats = points.withColumn("features", sparse_vectors("indices", "vals", size))
    scored = scorer(model).transform(feats).select("line_id", F.col("prediction").cast("int").alias("prediction"))
    query = (
        scored.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_predictions(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink)
