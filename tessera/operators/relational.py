"""Filters, projections, counts, grouped totals, top-n and duplicate collapsing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def filter_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Rows whose text starts with ``prefix``; case-sensitive, NULL never matches.

    ``startswith`` reaches the Parquet scan as a pushed ``StringStartsWith``.
    """
    return df.where(F.col(column).startswith(prefix))


def filter_contains(df: DataFrame, column: str, text: str) -> DataFrame:
    """Rows whose text holds ``text`` literally (no wildcards, case-sensitive)."""
    return df.where(F.col(column).contains(text))


def filter_greater_than(df: DataFrame, column: str, bound: float) -> DataFrame:
    """Rows strictly above ``bound``; NULL is dropped and NaN, the largest value, kept."""
    return df.where(F.col(column) > F.lit(bound))


def filter_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Rows equal to ``value``; NULL never matches."""
    return df.where(F.col(column) == F.lit(value))


def filter_not_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Rows different from ``value``; NULL is dropped, as SQL comparison does."""
    return df.where(F.col(column) != F.lit(value))


def compound_predicate(
    prefix_col: str, prefix: str, text_col: str, text: str, bound_col: str, bound: float
) -> Column:
    """``prefix AND (text OR bound)`` with SQL three-valued logic.

    A NULL operand makes its own test unknown, so it only matters when the
    other side of the OR is not true.
    """
    return F.col(prefix_col).startswith(prefix) & (
        F.col(text_col).contains(text) | (F.col(bound_col) > F.lit(bound))
    )


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` (repeats counted) and ``n_columns``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def sum_min_max(df: DataFrame, column: str, prefix: str = "") -> DataFrame:
    """One row of total, least and greatest value of ``column``.

    Partial aggregation runs before the single-row exchange, so only one row
    per input partition is shuffled.
    """
    c = F.col(column)
    return df.agg(
        F.sum(c).cast("bigint").alias(f"total_{prefix}{column}"),
        F.min(c).alias(f"min_{prefix}{column}"),
        F.max(c).alias(f"max_{prefix}{column}"),
    )


def group_count(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Rows per key, NULL being one key."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def group_means(df: DataFrame, key: str, columns: list[str] | None = None) -> DataFrame:
    """Mean of every other column per key, names kept; NaN spreads, NULL is skipped."""
    cols = columns or [c for c in df.columns if c != key]
    return df.groupBy(key).agg(*[F.avg(c).alias(c) for c in cols])


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of one column, NULL included once."""
    return df.select(column).distinct()


def top_rows(df: DataFrame, order: list[Column], n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows under ``order`` with their rank 1..n.

    ``orderBy().limit()`` plans as a top-k (each partition keeps its best n and
    one task merges them), so no full sort or single-partition window runs
    over the input; the rank window only sees the n survivors.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def collapse_repeats(df: DataFrame, name: str = "copies") -> DataFrame:
    """One row per distinct row, with the number of copies it stands for.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN. As most rows
    are usually distinct, they are dealt over all partitions before they are
    counted, so that no task holds the distinct rows of a large part of the table.
    """
    # Equal fractions may differ in their bits, as 0.0 and -0.0 do, so rows are not dealt by them.
    keys = [c for c, kind in df.dtypes if "float" not in kind and "double" not in kind]
    if keys:
        df = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *[F.col(f"`{c}`") for c in keys])
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def rename_strip_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Remove a leading ``prefix`` from column names; a clash raises ValueError."""
    mapping = {c: c[len(prefix):] for c in df.columns if c.startswith(prefix) and len(c) > len(prefix)}
    final = [mapping.get(c, c) for c in df.columns]
    if len(set(final)) != len(final):
        raise ValueError(f"stripping {prefix!r} makes column names collide: {final}")
    return df.withColumnsRenamed(mapping) if mapping else df


def number_rows(ordered: DataFrame, name: str) -> DataFrame:
    """Number the rows of a sorted DataFrame from 1; they keep their order.

    The rows are stored first, so sorting happens once and in many tasks. Each
    partition is then numbered on its own, behind the rows of those before it;
    only one count per partition goes through a single task.
    """
    checkpoint_root(ordered.sparkSession)
    within = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    rows = ordered.checkpoint().select("*", F.spark_partition_id().alias("_part"), within.alias("_within"))
    sizes = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    return rows.join(F.broadcast(starts), "_part").select(*ordered.columns, (F.col("_start") + F.col("_within") + 1).alias(name))
