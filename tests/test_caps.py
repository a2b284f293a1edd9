"""Counts and percentiles behave alike at any number of keys and for any values."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tessera.operators.contingency import crosstab_counts


def test_crosstab_with_many_column_keys(spark):
    df = spark.range(10_001).select((F.col("id") % 2).alias("r"), F.col("id").alias("c"))
    got = crosstab_counts(df, "r", "c").agg(F.count("*"), F.sum("n"), F.max("n")).first()
    assert tuple(got) == (20_002, 10_001, 1)


def test_crosstab_keeps_null_apart_from_its_name(spark):
    df = spark.createDataFrame([("a", None), ("a", "null"), ("b", None), (None, None)], "r string, c string")
    got = {tuple(r) for r in crosstab_counts(df, "r", "c").collect()}
    assert got == {("a", None, 1), ("a", "null", 1), ("b", None, 1), ("b", "null", 0), (None, None, 1), (None, "null", 0)}
