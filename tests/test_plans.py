"""Plan shape: filters reach the Parquet scan, profiles scan once, no Cartesian
products and no Python in the table jobs."""

from __future__ import annotations

import os
import re

import pytest

from tessera.plans import people, retail, school, wine_profile


@pytest.fixture(scope="module")
def base_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_selection_is_pushed_to_the_scan(spark, base_dir):
    plan = _plan(retail.non_home_selected_lines(spark, base_dir))
    assert "PushedFilters" in plan and "StringStartsWith(stock_code,227)" in plan
    assert "Not(EqualTo(country,United Kingdom))" in plan or "IsNotNull(country)" in plan


def test_totals_read_only_needed_columns(spark, base_dir):
    plan = _plan(retail.selected_quantity_totals(spark, base_dir))
    schema_line = next(line for line in plan.splitlines() if "ReadSchema" in line)
    read = schema_line.split("ReadSchema: ")[1]
    assert "customer_id" not in read and "invoice_ts" not in read


@pytest.mark.parametrize(
    "job", [wine_profile.describe, wine_profile.missing_counts, wine_profile.column_ranges, retail.missing_value_counts]
)
def test_profile_scans_once(spark, base_dir, job):
    plan = _plan(job(spark, base_dir))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1


@pytest.mark.parametrize(
    "job",
    [people.occupation_age_counts, people.occupation_age_percent, school.two_hop_walks, school.most_connected_two_hop, retail.country_totals],
)
def test_no_cartesian_product(spark, base_dir, job):
    plan = _plan(job(spark, base_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize(
    "job",
    [retail.compound_filter_lines, retail.country_totals, retail.stock_totals, retail.exact_repeat_lines, wine_profile.describe],
)
def test_no_python_in_table_jobs(spark, base_dir, job):
    plan = _plan(job(spark, base_dir))
    assert "EvalPython" not in plan
