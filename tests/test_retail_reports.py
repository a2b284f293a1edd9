"""Retail reports against reference SQL, and the sales mart's tables."""

from __future__ import annotations

import os

import pytest

from tessera.plans import retail, retail_reports
from tests.oracle import assert_same, normalised, spark_rows

CASES = [
    (retail_reports.product_catalog, retail_reports.PRODUCT_CATALOG_SQL),
    (retail_reports.sales_mart, retail_reports.SALES_MART_SQL),
    (retail_reports.basket_rules, retail_reports.BASKET_RULES_SQL),
    (retail_reports.cohort_retention, retail_reports.COHORT_RETENTION_SQL),
    (retail_reports.cancellation_match, retail_reports.CANCELLATION_MATCH_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_root, tables, job, sql):
    folder = os.path.join(data_root, tables)
    assert_same(job(spark, folder), folder, sql)


def tables(mart):
    return [normalised(spark_rows(t)) for t in (mart.sales, mart.quarantine, mart.products)]


def test_sales_mart_keeps_every_line_and_can_be_built_again(spark, sf_small, tmp_path, monkeypatch):
    lines, folder = retail.retail_lines(spark, sf_small), str(tmp_path / "mart")
    first = retail_reports.build_sales_mart(lines, folder)
    assert first.sales.count() + first.quarantine.count() == lines.count()
    assert first.sales.where("reason IS NOT NULL").count() == 0 == first.quarantine.where("reason IS NULL").count()
    before = tables(first)
    assert tables(retail_reports.build_sales_mart(lines, folder)) == before

    def stop(_lines):
        raise KeyboardInterrupt

    # A build that is stopped halfway leaves the earlier tables in place, and the next one replaces them.
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(retail_reports, "catalog", stop)
        retail_reports.build_sales_mart(lines.limit(10), folder)
    assert tables(retail_reports.read_sales_mart(spark, folder)) == before
    assert retail_reports.build_sales_mart(lines.limit(0), folder).sales.count() == 0
    assert tables(first) == before


def test_validation_of_an_empty_table(spark, sf_small, tmp_path):
    nothing = retail.tag_line_validation(retail.retail_lines(spark, sf_small).limit(0))
    retail.write_validated(nothing, str(tmp_path / "lines"))
    assert [part.count() for part in retail.read_validated(nothing, str(tmp_path / "lines"))] == [0, 0]


def test_catalog_does_not_sort_lines(spark, tmp_path):
    day = "timestamp_ntz'2031-01-01 08:00:00'"
    rows = [("A", 1.0, 1), ("A", 2.0, 3), ("A", 5.0, 3), ("A", None, 4), ("A", float("nan"), 5), ("A", -1.0, 6), ("B", 0.0, 2)]
    spark.createDataFrame(rows, "stock_code string, unit_price double, d int").selectExpr(
        "stock_code", "' cup ' AS description", "unit_price", f"{day} + make_dt_interval(d) AS invoice_ts"
    ).write.parquet(f"{tmp_path}/lines")
    found = retail_reports.catalog(spark.read.parquet(f"{tmp_path}/lines"))
    got = {r["stock_code"]: (r["description"], r["price"], r["first_day"].day, r["last_day"].day) for r in found.collect()}
    assert got == {"A": ("CUP", 5.0, 2, 7), "B": ("CUP", None, 3, 3)}
    plan = found._jdf.queryExecution().sparkPlan().toString().splitlines()
    reads = [i for i, step in enumerate(plan) if "FileScan" in step]
    # The first aggregate over each scan works by hashing.
    first = [next(step for step in reversed(plan[:i]) if "Aggregate" in step) for i in reads]
    assert len(first) == 2 and all("HashAggregate" in step for step in first)
