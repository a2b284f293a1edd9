"""Contingency tables in long form: ``(row, column, n)``, absent pairs as 0.

The long form keeps each key's name and type (a wide table turns keys into
column names, so ``10`` would sort before ``2`` and NULL would become the
text ``null``). The wide form is produced last, only when asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import percent_label, safe_share
from tessera.operators.relational import rename_strip_prefix
from tessera.session import checkpoint_root

# Groups that the column keys are dealt to when they meet the row keys.
KEY_GROUPS = 64


def crosstab_counts(df: DataFrame, row: str, col: str, name: str = "n") -> DataFrame:
    """Counts of every (row value, column value) pair, absent pairs 0, NULL a value.

    The counts are stored once. Zeros for all pairs come from the distinct keys:
    each row key meets every group of column keys in a join on the group. Keys
    never reach the Spark driver, so there may be any number of them.
    Output: ``row, col, n``.
    """
    checkpoint_root(df.sparkSession)
    counts = df.groupBy(row, col).agg(F.count(F.lit(1)).alias(name)).checkpoint()
    groups = F.explode(F.sequence(F.lit(0), F.lit(KEY_GROUPS - 1)))
    rows = counts.select(row).distinct().select(row, groups.alias("key_group"))
    cols = counts.select(col).distinct().withColumn("key_group", F.pmod(F.xxhash64(col), F.lit(KEY_GROUPS)).cast("int"))
    zeros = rows.join(cols, "key_group").select(row, col, F.lit(0).cast("bigint").alias(name))
    return zeros.unionByName(counts).groupBy(row, col).agg(F.sum(name).alias(name))


def crosstab_totals(counts: DataFrame, col: str, name: str = "n", total: str = "total") -> DataFrame:
    """Total of each contingency column."""
    return counts.groupBy(col).agg(F.sum(name).cast("bigint").alias(total))


def crosstab_percent(counts: DataFrame, col: str, name: str = "n", total: str = "total") -> DataFrame:
    """Each cell as a share of its column total, plus the truncated percent label.

    The total comes from a window over the column key, so the counts never go
    through the Spark driver. ``share`` is NULL for a zero total; ``percent`` is
    ``trunc(n / total * 100)`` followed by ``%``.
    """
    w = Window.partitionBy(col)
    return (
        counts.withColumn(total, F.sum(name).over(w).cast("bigint"))
        .withColumn("share", safe_share(F.col(name), F.col(total)))
        .withColumn("percent", percent_label(F.col(name), F.col(total)))
    )


def crosstab_wide(df: DataFrame, row: str, col: str, prefix: str | None = None) -> DataFrame:
    """The wide count matrix: one row per row value, one column per column value.

    Columns are first named ``<prefix><value>`` and the prefix is then
    stripped, so each grade's column is named by the grade itself. Spark's own
    setting bounds the number of columns.
    """
    prefix = prefix if prefix is not None else f"{col}_"
    wide = df.groupBy(row).pivot(col).agg(F.count(F.lit(1)))
    cells = wide.columns[1:]
    named = wide.select(
        row, *[F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("bigint").alias(f"{prefix}{c}") for c in cells]
    )
    return rename_strip_prefix(named, prefix)
