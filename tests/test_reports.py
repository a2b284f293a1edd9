"""Reports over the tables: daily trend, correlations and parse counts."""

from __future__ import annotations

import numpy as np
import pytest
from tessera.plans import retail, wine, wine_profile
from tessera.sources.tables import WINE_MEASURES, WINE_SCHEMA
from tests.oracle import assert_same

nan = float("nan")


def test_daily_trend(spark, sf_small):
    assert_same(retail.daily_trend(spark, sf_small), sf_small, retail.DAILY_TREND_SQL)


def test_wine_reports_come_in_order(spark, sf_small):
    reports = wine.ordered_reports(wine_profile.wine_samples(spark, sf_small))
    assert [r.position for r in reports.grades.collect()] == list(range(1, reports.grades.count() + 1))
    sizes = [tuple(r) for r in reports.cluster_sizes.collect()]
    assert sizes == sorted(sizes)
    cells = [(r.cluster, r.quality or 0, r.n) for r in reports.cluster_grades.collect()]
    assert cells == sorted(cells)
    assert [(c, sum(n for own, _, n in cells if own == c)) for c, _ in sizes] == sizes


def test_clustering_keeps_only_what_it_needs_in_memory(spark, monkeypatch):
    row = {c: float(i) for i, c in enumerate(WINE_MEASURES)}
    samples = spark.createDataFrame([(*(v + n for v in row.values()), n % 3) for n in range(12)], WINE_SCHEMA)
    kept, fit = [], wine.clustering.fit_kmeans
    monkeypatch.setattr(wine.clustering, "fit_kmeans", lambda df, *args: kept.append((df.columns, df.is_cached)) or fit(df, *args))
    report = wine.profile_clustering_report(samples, ks=(2,))
    assert kept == [(["features", "quality"], True)]
    assert sum(r["n"] for r in report.spread.collect()) == 12
