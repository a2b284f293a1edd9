"""Approximate retail jobs stay within their error bounds of the exact answers."""

from __future__ import annotations

import math
import os

import pytest

from tessera.plans import retail, wine_profile
from tests.oracle import sql_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_distinct_customers_within_bound(spark, base_dir):
    exact = dict(sql_rows(base_dir, "SELECT country, count(DISTINCT customer_id) FROM retail_lines GROUP BY country"))
    got = {r["country"]: r["customers"] for r in retail.distinct_customers_approx(spark, base_dir).collect()}
    assert set(got) == set(exact)
    for country, n in exact.items():
        tol = 2 if n < 40 else 0.05 * n
        assert abs(got[country] - n) <= tol, country


def test_quantity_quartiles_within_rank_bound(spark, base_dir):
    values = {}
    for country, q in sql_rows(base_dir, "SELECT country, quantity FROM retail_lines WHERE quantity IS NOT NULL"):
        values.setdefault(country, []).append(q)
    rows = retail.quantity_quantiles_approx(spark, base_dir).collect()
    assert {r["country"] for r in rows} == set(values)
    for r in rows:
        vals = sorted(values[r["country"]])
        n = len(vals)
        assert r["n"] == n
        tol = max(1, 0.01 * n)
        for p, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            k = max(1, math.ceil(p * n))
            v = r[col]
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert lo - tol <= k <= hi + tol, (r["country"], col)


def test_wine_approx_quartiles_within_rank_bound(spark, base_dir):
    rows = {r["column_name"]: r for r in wine_profile.summary_approx(spark, base_dir).collect()}
    exact = {r["column_name"]: r for r in wine_profile.summary_exact(spark, base_dir).collect()}
    for name, r in rows.items():
        e = exact[name]
        assert (r["count"], r["min"] == e["min"] or math.isnan(r["min"])) == (e["count"], True)
        col_vals = [v for (v,) in sql_rows(base_dir, f"SELECT CAST({name} AS DOUBLE) FROM wine_samples WHERE {name} IS NOT NULL")]
        vals = sorted(col_vals, key=lambda v: (math.isnan(v), v))
        n = len(vals)
        for p, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            k = max(1, math.ceil(p * n))
            v = r[col]
            ranks = [i + 1 for i, x in enumerate(vals) if (x == v or (math.isnan(x) and math.isnan(v)))]
            assert ranks and ranks[0] - 0.01 * n <= k <= ranks[-1] + 0.01 * n, (name, col)
