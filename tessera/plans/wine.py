"""Wine clustering and classification jobs.

Clustering uses four unscaled measures, in vector order citric_acid,
volatile_acidity, chlorides, sulphates. Rows lacking any of them (NULL or NaN)
are left out of every clustering job and can be listed with
``wine_profile.unclusterable_samples``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import missing_flags
from tessera.operators import classification, clustering, contingency, features, profiling, relational
from tessera.plans.wine_profile import grade_report, unclusterable_rows, wine_samples
from tessera.sources.tables import WINE_CLUSTER_FEATURES, WINE_COLUMNS, WINE_MEASURES

SEED = 42
CLUSTER_COUNTS = (6, 4)
# Start centroids for the reproducible run, in feature order.
FIXED_START = [
    [0.30, 0.30, 0.05, 0.50],
    [0.10, 0.60, 0.09, 0.65],
    [0.45, 0.25, 0.04, 0.45],
    [0.30, 0.35, 0.20, 0.60],
]
FIXED_ROUNDS = 10
COST_SWEEP_KS = range(2, 11)


def clusterable(df: DataFrame) -> DataFrame:
    """Rows with all four clustering measures, plus ``features`` (array, feature order)."""
    return features.assemble(df, WINE_CLUSTER_FEATURES, "features", invalid="skip")


def feature_assemble(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every clusterable row, its twelve columns unchanged plus ``features``."""
    return clusterable(wine_samples(spark, base_dir)).select(*WINE_COLUMNS, "features")


def feature_assemble_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """As ``feature_assemble`` but a missing measure fails the job."""
    df = wine_samples(spark, base_dir)
    return features.assemble(df, WINE_CLUSTER_FEATURES, "features", invalid="error").select(*WINE_COLUMNS, "features")


def kmeans_run(df: DataFrame, k: int, seed: int = SEED) -> tuple[DataFrame, clustering.Clustering]:
    """Fit k-means on the clusterable rows of ``df``; return assigned rows and centroids."""
    kept = clusterable(df)
    model = clustering.fit_kmeans(kept, k, "features", seed)
    return model.assign(kept, "features", "cluster"), model


def kmeans_assign(spark: SparkSession, base_dir: str, k: int = 6) -> DataFrame:
    """``features, cluster, centroid`` for every clusterable row (k = 6)."""
    assigned, _ = kmeans_run(wine_samples(spark, base_dir), k)
    return assigned.select("features", "cluster", "centroid")


def kmeans_sizes(spark: SparkSession, base_dir: str, k: int = 6) -> DataFrame:
    """Rows per cluster holding rows (k = 6)."""
    assigned, _ = kmeans_run(wine_samples(spark, base_dir), k)
    return assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))


def kmeans_centroids(spark: SparkSession, base_dir: str, k: int = 6) -> DataFrame:
    """``cluster, dim, value`` for each cluster holding rows (k = 6)."""
    assigned, model = kmeans_run(wine_samples(spark, base_dir), k)
    cents = spark.createDataFrame(clustering.centroid_rows(model), "cluster int, dim int, value double")
    used = assigned.select("cluster").distinct()
    return cents.join(used, "cluster", "left_semi")


def _sizes_and_centroids(spark: SparkSession, kept: DataFrame, ks, with_cost: bool = False) -> DataFrame:
    """Fit one k-means per k over ``kept`` and report size (and cost) per cluster.

    Only k rows per fit reach the Spark driver.
    """
    rows = []
    for k in ks:
        model = clustering.fit_kmeans(kept, k, "features", SEED)
        stats = clustering.cluster_stats(model.assign(kept, "features", "cluster"))
        cost = float(sum(r["cost"] for r in stats))
        for r in stats:
            row = (int(k), int(r["cluster"]), int(r["size"]), model.centroids[r["cluster"]])
            rows.append(row + (cost,) if with_cost else row)
    schema = "k int, cluster int, size bigint, centroid array<double>" + (", cost double" if with_cost else "")
    return spark.createDataFrame(rows, schema)


def kmeans_sweep(spark: SparkSession, base_dir: str, ks=CLUSTER_COUNTS) -> DataFrame:
    """Sizes and centroids for k = 6 and 4 over one cached feature table, released after."""
    kept = clusterable(wine_samples(spark, base_dir)).select("features").persist()
    try:
        return _sizes_and_centroids(spark, kept, ks)
    finally:
        kept.unpersist()


def kmeans_cost_sweep(spark: SparkSession, base_dir: str, ks=COST_SWEEP_KS) -> DataFrame:
    """Size, centroid and total within-cluster cost for k = 2..10, to choose k."""
    kept = clusterable(wine_samples(spark, base_dir)).select("features").persist()
    try:
        return _sizes_and_centroids(spark, kept, ks, with_cost=True)
    finally:
        kept.unpersist()


def kmeans_fixed_start(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten Lloyd rounds from the four fixed start centroids: ``cluster, size, centroid``."""
    kept = clusterable(wine_samples(spark, base_dir)).select("features").persist()
    try:
        model = clustering.lloyd(kept, FIXED_START, FIXED_ROUNDS)
        sizes = {r["cluster"]: r["size"] for r in clustering.cluster_stats(model.assign(kept))}
    finally:
        kept.unpersist()
    rows = [(j, int(sizes.get(j, 0)), c) for j, c in enumerate(model.centroids)]
    return spark.createDataFrame(rows, "cluster int, size bigint, centroid array<double>")


def cluster_quality_table(assigned: DataFrame) -> DataFrame:
    """Cluster by grade counts (absent pairs 0) with each grade's total, share and percent."""
    counts = contingency.crosstab_counts(assigned, "cluster", "quality", "n")
    return contingency.crosstab_percent(counts, "quality", "n", "grade_total")


def cluster_quality_report(spark: SparkSession, base_dir: str, k: int = 6) -> DataFrame:
    """How each quality grade spreads over the 6 clusters: counts, totals, shares, percents."""
    assigned, _ = kmeans_run(wine_samples(spark, base_dir), k)
    return cluster_quality_table(assigned).select("cluster", "quality", "n", "grade_total", "share", "percent")


def cluster_quality_matrix(spark: SparkSession, base_dir: str, k: int = 6) -> DataFrame:
    """Wide count matrix: one row per cluster, one column per grade named by the grade."""
    assigned, _ = kmeans_run(wine_samples(spark, base_dir), k)
    return contingency.crosstab_wide(assigned, "cluster", "quality", prefix="quality_")


def quality_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """A Gini tree (depth 5, 32 bins) predicting the grade from the eleven measures.

    Rows with a missing measure or grade are left out; a seeded hash of each
    row's values puts it in the training (65%) or test (35%) part. Returns
    ``quality, predicted_quality`` for every test row.
    """
    return quality_tree_run(spark, base_dir).predictions.select(
        "quality", F.col("predicted_label").cast("int").alias("predicted_quality")
    )


@dataclass
class TreeRun:
    predictions: DataFrame
    accuracy: DataFrame


def quality_tree_run(spark: SparkSession, base_dir: str) -> TreeRun:
    df = wine_samples(spark, base_dir)
    kept = df.where(~missing_flags(df, WINE_MEASURES) & F.col("quality").isNotNull())
    kept = kept.withColumn("features", array_to_vector(F.array(*[F.col(c).cast("double") for c in WINE_MEASURES])))
    tagged = features.keyed_split(kept, F.xxhash64(*[F.col(c) for c in WINE_COLUMNS]), (0.65, 0.35), SEED)
    train = tagged.where(F.col("part") == "train")
    test = tagged.where(F.col("part") == "test")
    pipe = classification.tree_pipeline(label="quality", features="features", slot_invalid=None, seed=SEED)
    model = classification.fit(pipe, train)
    preds = classification.predict(model, test, "quality")
    return TreeRun(preds, classification.accuracy(preds))


# ---------------------------------------------------------------------------
# Whole reports over an already loaded wine table.


@dataclass
class ProfileClusteringReport:
    """Every table the wine profile-and-cluster job reports, as DataFrames."""

    columns: DataFrame
    summary: DataFrame
    missing: DataFrame
    quality_counts: DataFrame
    quality_means: DataFrame
    clusters: DataFrame
    spread: DataFrame
    left_out: int


def profile_clustering_report(df: DataFrame, ks=CLUSTER_COUNTS) -> ProfileClusteringReport:
    """Profile the wine table, then cluster it for each k and tabulate grade spread.

    ``spread`` has one row per k, cluster present and grade present: ``n``
    (0 when absent), ``share`` of the grade's kept rows for that k and the
    truncated ``percent`` label. ``left_out`` counts the rows that lack a
    clustering measure.
    """
    spark = df.sparkSession
    kept = clusterable(df).select("features", "quality").persist()
    cluster_rows = []
    spreads = []
    try:
        for k in ks:
            model = clustering.fit_kmeans(kept, k, "features", SEED)
            assigned = model.assign(kept, "features", "cluster")
            for r in clustering.cluster_stats(assigned):
                cluster_rows.append((k, int(r["cluster"]), int(r["size"]), model.centroids[r["cluster"]]))
            spreads.append(cluster_quality_table(assigned).withColumn("k", F.lit(k).cast("int")))
    finally:
        kept.unpersist()
    spread = spreads[0]
    for s in spreads[1:]:
        spread = spread.unionByName(s)
    spread = spread.select("k", "cluster", "quality", "n", "share", "percent")
    report = ProfileClusteringReport(
        columns=profiling.table_profile(df),
        summary=profiling.summary_quartiles(df, exact=True),
        missing=profiling.missing_counts(df),
        quality_counts=relational.group_count(df, "quality", "n"),
        quality_means=relational.group_means(df, "quality"),
        clusters=spark.createDataFrame(cluster_rows, "k int, cluster int, size bigint, centroid array<double>"),
        spread=spread,
        left_out=unclusterable_rows(df).count(),
    )
    return report


@dataclass
class DescribeSweepReport:
    describe: DataFrame
    ranges: DataFrame
    missing: DataFrame
    grades: DataFrame
    clusters: DataFrame


def describe_sweep_report(df: DataFrame, ks=CLUSTER_COUNTS) -> DescribeSweepReport:
    """Describe statistics, ranges, missing counts and distinct grades, then k-means
    for each k over one cached feature table (released when done)."""
    spark = df.sparkSession
    kept = clusterable(df).select("features").persist()
    try:
        clusters = _sizes_and_centroids(spark, kept, ks)
    finally:
        kept.unpersist()
    return DescribeSweepReport(
        describe=profiling.describe_columns(df),
        ranges=profiling.column_ranges(df),
        missing=profiling.missing_counts(df),
        grades=relational.distinct_values(df, "quality"),
        clusters=clusters,
    )


@dataclass
class OrderedReports:
    """The wine reports in reading order: by grade, or by cluster and then grade."""

    grades: DataFrame
    cluster_sizes: DataFrame
    cluster_grades: DataFrame


def ordered_reports(df: DataFrame, k: int = 6) -> OrderedReports:
    """Counts and means by grade, cluster sizes, and counts and percentages of grades by cluster."""
    assigned, _ = kmeans_run(df, k)
    return OrderedReports(
        grades=grade_report(df),
        cluster_sizes=assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size")).orderBy("cluster"),
        cluster_grades=cluster_quality_table(assigned).orderBy("cluster", F.col("quality").asc_nulls_first()),
    )


def ordered_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """The grade report of ``ordered_reports``."""
    return ordered_reports(wine_samples(spark, base_dir)).grades
