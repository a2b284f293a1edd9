"""Decision-tree classification: an MLlib pipeline of label coding, slot indexing
and a Gini tree, plus hold-out scoring.

The tree defaults match a plain ``DecisionTreeClassifier``: Gini impurity,
depth at most 5, 32 bins, one row per leaf at least and no minimum gain; the
seed is explicit so refits agree.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import safe_share
from tessera.operators.features import label_indexer, slot_indexer


def tree_pipeline(
    label: str = "label",
    features: str = "features",
    slot_invalid: str | None = "keep",
    max_categories: int = 4,
    max_depth: int = 5,
    max_bins: int = 32,
    seed: int = 42,
) -> Pipeline:
    """Label indexer, optional slot indexer (``slot_invalid=None`` skips it) and tree."""
    stages = [label_indexer(label, "indexed_label", "error")]
    tree_features = features
    if slot_invalid is not None:
        stages.append(slot_indexer(features, "indexed_features", max_categories, slot_invalid))
        tree_features = "indexed_features"
    stages.append(
        DecisionTreeClassifier(
            labelCol="indexed_label",
            featuresCol=tree_features,
            impurity="gini",
            maxDepth=max_depth,
            maxBins=max_bins,
            minInstancesPerNode=1,
            minInfoGain=0.0,
            seed=seed,
        )
    )
    return Pipeline(stages=stages)


def fit(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit on the training rows, kept in memory (spilling to disk) only while fitting.

    The indexers and the tree each scan the training rows; persisting them
    once avoids re-reading and re-parsing the source for every pass.
    """
    train = train.persist()
    try:
        return pipeline.fit(train)
    finally:
        train.unpersist()


def class_labels(model: PipelineModel) -> list[str]:
    """The fitted label indexer's labels; position = code."""
    return list(model.stages[0].labels)


def scorer(model: PipelineModel) -> PipelineModel:
    """The fitted pipeline without its label indexer: features in, label code out."""
    return PipelineModel(stages=model.stages[1:])


def predict(model: PipelineModel, df: DataFrame, label: str = "label") -> DataFrame:
    """Input plus ``indexed_label``, ``probability`` (array), ``prediction`` and the decoded
    ``predicted_label``; codes are integers. A label unseen in training gets the next free code."""
    labels = F.array(*[F.lit(float(x)) for x in class_labels(model)])
    known = F.array_position(labels, F.col(label).cast("double")) - 1
    return (
        scorer(model)
        .transform(df)
        .withColumn("indexed_label", F.when(known >= 0, known).otherwise(F.size(labels)).cast("int"))
        .withColumn("prediction", F.col("prediction").cast("int"))
        .withColumn("probability", vector_to_array(F.col("probability")))
        .withColumn("predicted_label", F.element_at(labels, F.col("prediction") + 1))
    )


def accuracy(predictions: DataFrame, label: str = "indexed_label", prediction: str = "prediction") -> DataFrame:
    """One row: ``n_test, n_correct, accuracy, test_error`` (NULL accuracy for no rows)."""
    agg = predictions.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col(label) == F.col(prediction)).alias("n_correct"),
    )
    acc = F.when(F.col("n_test") > 0, F.col("n_correct") / F.col("n_test"))
    return agg.select("n_test", "n_correct", acc.alias("accuracy"), (F.lit(1.0) - acc).alias("test_error"))


def label_report(predictions: DataFrame, label: str = "label", predicted: str = "predicted_label") -> DataFrame:
    """Precision and recall of every label that a row has or was given.

    Returns ``label, n_actual, n_predicted, n_correct, precision, recall``; a
    share of nothing is NULL.
    """
    right = (F.col(label) == F.col(predicted)).cast("int")
    sides = F.array(
        F.struct(F.col(label).alias("label"), F.lit(1).alias("actual"), F.lit(0).alias("given"), right.alias("right")),
        F.struct(F.col(predicted).alias("label"), F.lit(0).alias("actual"), F.lit(1).alias("given"), F.lit(0).alias("right")),
    )
    return (
        predictions.select(F.inline(sides))
        .groupBy("label")
        .agg(F.sum("actual").alias("n_actual"), F.sum("given").alias("n_predicted"), F.sum("right").alias("n_correct"))
        .select(
            "*",
            safe_share(F.col("n_correct"), F.col("n_predicted")).alias("precision"),
            safe_share(F.col("n_correct"), F.col("n_actual")).alias("recall"),
        )
    )
