"""Table jobs against their reference SQL, on the mid-size tables and on the odd copy
(nulls, NaN, repeated rows and repeated keys)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter

from tessera.plans import people, retail, wine, wine_profile
from tests.oracle import assert_same

CASES = [
    (retail.stock_prefix_lines, retail.STOCK_PREFIX_SQL),
    (retail.description_contains_lines, retail.DESCRIPTION_CONTAINS_SQL),
    (retail.price_above_lines, retail.PRICE_ABOVE_SQL),
    (retail.compound_filter_lines, retail.COMPOUND_FILTER_SQL),
    (retail.non_home_selected_lines, retail.NON_HOME_SELECTED_SQL),
    (retail.line_count, retail.LINE_COUNT_SQL),
    (retail.selected_quantity_totals, retail.SELECTED_QUANTITY_TOTALS_SQL),
    (retail.missing_value_counts, retail.MISSING_VALUE_COUNTS_SQL),
    (retail.schema_profile, retail.SCHEMA_PROFILE_SQL),
    (retail.top_quantity_lines, retail.TOP_QUANTITY_SQL),
    (retail.country_totals, retail.COUNTRY_TOTALS_SQL),
    (retail.stock_totals, retail.STOCK_TOTALS_SQL),
    (retail.exact_repeat_lines, retail.EXACT_REPEAT_SQL),
    (retail.line_validation, retail.LINE_VALIDATION_SQL),
    (retail.late_arrivals, retail.LATE_ARRIVALS_SQL),
    (wine_profile.unclusterable_samples, wine_profile.UNCLUSTERABLE_SQL),
    (wine_profile.quality_counts, wine_profile.QUALITY_COUNTS_SQL),
    (wine_profile.quality_means, wine_profile.QUALITY_MEANS_SQL),
    (wine_profile.distinct_quality, wine_profile.DISTINCT_QUALITY_SQL),
    (wine_profile.describe, wine_profile.DESCRIBE_SQL),
    (wine_profile.summary_exact, wine_profile.SUMMARY_EXACT_SQL),
    (wine_profile.column_ranges, wine_profile.COLUMN_RANGES_SQL),
    (wine_profile.missing_counts, wine_profile.MISSING_COUNTS_SQL),
    (wine_profile.filled_samples, wine_profile.FILL_MISSING_SQL),
    (wine.ordered_grades, wine_profile.GRADE_REPORT_SQL),
    (people.students, people.STUDENTS_SQL),
    (people.occupation_age_counts, people.OCCUPATION_AGE_COUNTS_SQL),
    (people.occupation_age_percent, people.OCCUPATION_AGE_PERCENT_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, base_dir, job, sql):
    assert_same(job(spark, base_dir), base_dir, sql)


def test_validated_lines_are_split_without_sorting_them(spark, tmp_path, monkeypatch):
    key, write, seen = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, []
    before = spark.conf.get(key, None)
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *args: seen.append(spark.conf.get(key)) or write(*args))
    tagged = spark.createDataFrame([(i, "price_missing" if i % 3 else None) for i in range(9)], "n int, reason string")
    retail.write_validated(tagged, f"{tmp_path}/lines")
    clean, quarantine = retail.read_validated(tagged, f"{tmp_path}/lines")
    assert sorted(r["n"] for r in clean.collect()) == [0, 3, 6] and quarantine.count() == 6
    assert seen == ["2"] and spark.conf.get(key, None) == before
