"""Wine sample profiles: counts and means per grade, describe and summary statistics,
ranges, missing values and the rows clustering must leave out.

The table has eleven double measurements and an integer ``quality`` grade;
NULL and NaN both count as missing, and a NULL grade is a grade of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import missing_flags
from tessera.operators import profiling, relational
from tessera.sources.tables import WINE_CLUSTER_FEATURES, WINE_COLUMNS, WINE_MEASURES, WINE_SAMPLES, read_table


def wine_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, WINE_SAMPLES)


def unclusterable_rows(df: DataFrame) -> DataFrame:
    """Rows where a clustering feature is NULL or NaN, all columns unchanged."""
    return df.where(missing_flags(df, WINE_CLUSTER_FEATURES))


def unclusterable_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return unclusterable_rows(wine_samples(spark, base_dir))


def quality_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Samples per grade, NULL being a grade."""
    return relational.group_count(wine_samples(spark, base_dir), "quality", "n")


def quality_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of each measurement per grade, measurement names kept."""
    means = relational.group_means(wine_samples(spark, base_dir), "quality", WINE_MEASURES)
    return means.select(*WINE_MEASURES, "quality")


def distinct_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return relational.distinct_values(wine_samples(spark, base_dir), "quality")


def describe(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.describe_columns(wine_samples(spark, base_dir), WINE_COLUMNS)


def summary_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.summary_quartiles(wine_samples(spark, base_dir), WINE_COLUMNS, exact=True)


def summary_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.summary_quartiles(wine_samples(spark, base_dir), WINE_COLUMNS, exact=False)


def column_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.column_ranges(wine_samples(spark, base_dir), WINE_COLUMNS)


def correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """How strongly each two of the twelve columns move together."""
    return profiling.pair_correlations(read_table(spark, base_dir, WINE_SAMPLES), WINE_COLUMNS)


def missing_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.missing_counts(wine_samples(spark, base_dir), WINE_COLUMNS)


def grade_report(df: DataFrame) -> DataFrame:
    """Count and means of every grade in ascending order, the missing grade first, with its ``position``."""
    counted = df.groupBy("quality").agg(F.count(F.lit(1)).alias("n"), *(F.avg(c).alias(c) for c in WINE_MEASURES))
    # One row per grade goes through the window.
    order = F.col("quality").asc_nulls_first()
    return counted.select(F.row_number().over(Window.orderBy(order)).alias("position"), "quality", "n", *WINE_MEASURES).orderBy("position")


def fill_missing(df: DataFrame) -> DataFrame:
    """Every row with its missing measures replaced by the median of its grade, and how many were.

    The median is the lower middle value, so it occurs in the data. Equal values
    are counted before they are ordered. The missing grade is a grade of its own,
    and a measure without any value in a grade stays NULL.
    """
    cells = F.array(*(F.struct(F.lit(c).alias("measure"), F.col(c).alias("value")) for c in WINE_MEASURES))
    counts = df.select("quality", F.inline(cells)).where("value IS NOT NULL AND NOT isnan(value)").groupBy("quality", "measure", "value").count()
    values = Window.partitionBy("quality", "measure")
    running = F.sum("count").over(values.orderBy("value"))
    medians = (
        counts.select("quality", "measure", "value", running.alias("reached"), F.sum("count").over(values).alias("n"))
        .where("2 * reached >= n")
        .groupBy("quality", "measure")
        .agg(F.min("value").alias("median"))
        .groupBy(F.col("quality").alias("grade"))
        .agg(F.map_from_entries(F.collect_list(F.struct("measure", "median"))).alias("medians"))
    )
    missing = {c: F.col(c).isNull() | F.isnan(c) for c in WINE_MEASURES}
    return df.join(medians, F.col("quality").eqNullSafe(F.col("grade")), "left").select(
        *(F.when(missing[c], F.col("medians")[c]).otherwise(F.col(c)).alias(c) for c in WINE_MEASURES),
        "quality",
        sum(m.cast("int") for m in missing.values()).alias("n_filled"),
    )


def filled_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return fill_missing(wine_samples(spark, base_dir))


# ---------------------------------------------------------------------------
# Reference SQL over the same tables.

_ALL = ", ".join(WINE_COLUMNS)
UNCLUSTERABLE_SQL = f"""
SELECT {_ALL} FROM wine_samples
WHERE {' OR '.join(f"{c} IS NULL OR CAST({c} AS VARCHAR) = 'nan'" for c in WINE_CLUSTER_FEATURES)}"""
QUALITY_COUNTS_SQL = "SELECT quality, count(*) AS n FROM wine_samples GROUP BY quality"
QUALITY_MEANS_SQL = f"SELECT {', '.join(f'avg({c}) AS {c}' for c in WINE_MEASURES)}, quality FROM wine_samples GROUP BY quality"
DISTINCT_QUALITY_SQL = "SELECT DISTINCT quality FROM wine_samples"
# The NaN test goes through text: DuckDB's Parquet statistics leave NaN out,
# so a bare isnan() or max() over a scan can miss NaN cells.
def _cell(c: str) -> str:
    return f"CASE WHEN CAST({c} AS VARCHAR) = 'nan' THEN CAST('NaN' AS DOUBLE) ELSE CAST({c} AS DOUBLE) END"


DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({_cell(c)}) AS mean, stddev_samp({_cell(c)}) AS stddev, "
    f"min({_cell(c)}) AS min, max({_cell(c)}) AS max FROM wine_samples"
    for c in WINE_COLUMNS
)
COLUMN_RANGES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, min({_cell(c)}) AS min, max({_cell(c)}) AS max FROM wine_samples"
    for c in WINE_COLUMNS
)
MISSING_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL{'' if c == 'quality' else f" OR CAST({c} AS VARCHAR) = 'nan'"}) AS missing FROM wine_samples"
    for c in WINE_COLUMNS
)
_RANKED = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_cell(c)} AS value FROM wine_samples WHERE {c} IS NOT NULL"
    for c in WINE_COLUMNS
)
SUMMARY_EXACT_SQL = f"""
WITH v AS ({_RANKED}),
r AS (SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value) AS k,
             count(*) OVER (PARTITION BY column_name) AS n FROM v),
q AS (SELECT column_name,
             max(value) FILTER (WHERE k = greatest(1, CAST(ceil(0.25 * n) AS BIGINT))) AS p25,
             max(value) FILTER (WHERE k = greatest(1, CAST(ceil(0.50 * n) AS BIGINT))) AS p50,
             max(value) FILTER (WHERE k = greatest(1, CAST(ceil(0.75 * n) AS BIGINT))) AS p75
      FROM r GROUP BY column_name),
d AS ({DESCRIBE_SQL})
SELECT d.column_name, d.count, d.mean, d.stddev, d.min, q.p25, q.p50, q.p75, d.max
FROM d LEFT JOIN q USING (column_name)"""
GRADE_REPORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY quality NULLS FIRST) AS INTEGER) AS position, quality, count(*) AS n,
       {', '.join(f'avg({c}) AS {c}' for c in WINE_MEASURES)}
FROM wine_samples GROUP BY quality"""
_MEDIANS = ", ".join(
    f"quantile_disc({c}, 0.5) FILTER (WHERE {c} IS NOT NULL AND CAST({c} AS VARCHAR) <> 'nan') AS {c}" for c in WINE_MEASURES
)
FILL_MISSING_SQL = f"""
WITH m AS (SELECT quality, {_MEDIANS} FROM wine_samples GROUP BY quality)
SELECT {', '.join(f"CASE WHEN w.{c} IS NULL OR CAST(w.{c} AS VARCHAR) = 'nan' THEN m.{c} ELSE w.{c} END AS {c}" for c in WINE_MEASURES)},
       w.quality, {' + '.join(f"CAST(w.{c} IS NULL OR CAST(w.{c} AS VARCHAR) = 'nan' AS INTEGER)" for c in WINE_MEASURES)} AS n_filled
FROM wine_samples w JOIN m ON w.quality IS NOT DISTINCT FROM m.quality"""
