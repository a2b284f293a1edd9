"""Laws the clustering and classification jobs must satisfy on the mid-size tables."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import retail, wine


@pytest.fixture(scope="module")
def base_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def _nearest_ok(points, centroids, assigned):
    d = ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(-1)
    own = d[np.arange(len(points)), assigned]
    return bool(np.all(own <= d.min(1) + 1e-9))


def test_kmeans_assign_laws(spark, base_dir):
    rows = wine.kmeans_assign(spark, base_dir).collect()
    pts = np.array([r["features"] for r in rows])
    clusters = np.array([r["cluster"] for r in rows])
    cents = {}
    for r in rows:
        cents.setdefault(r["cluster"], tuple(r["centroid"]))
    assert len(set(cents.values())) == len(cents)
    matrix = np.array([cents[c] for c in sorted(cents)])
    index = {c: i for i, c in enumerate(sorted(cents))}
    assert _nearest_ok(pts, matrix, np.array([index[c] for c in clusters]))
    assert np.all(matrix >= pts.min(0) - 1e-12) and np.all(matrix <= pts.max(0) + 1e-12)
    kept = wine.feature_assemble(spark, base_dir).count()
    sizes = {r["cluster"]: r["size"] for r in wine.kmeans_sizes(spark, base_dir).collect()}
    assert sum(sizes.values()) == kept == len(rows)


def test_centroids_are_the_means_of_their_rows(spark, base_dir):
    centroids = {(r["cluster"], r["dim"]): r["value"] for r in wine.kmeans_centroids(spark, base_dir).collect()}
    members = {}
    for row in wine.kmeans_assign(spark, base_dir).select("cluster", "features").collect():
        members.setdefault(row["cluster"], []).append(row["features"])
    assert {c for c, _ in centroids} == set(members)
    for cluster, rows in members.items():
        found = [centroids[cluster, dim] for dim in range(len(rows[0]))]
        assert np.allclose(found, np.mean(rows, axis=0), atol=1e-3)


def test_cost_sweep_matches_centroids(spark, base_dir):
    pts = np.array([r["features"] for r in wine.feature_assemble(spark, base_dir).select("features").collect()])
    rows = wine.kmeans_cost_sweep(spark, base_dir, ks=[2, 3]).collect()
    for k in (2, 3):
        mine = [r for r in rows if r["k"] == k]
        cents = np.array([r["centroid"] for r in mine])
        cost = ((pts[:, None, :] - cents[None, :, :]) ** 2).sum(-1).min(1).sum()
        assert abs(mine[0]["cost"] - cost) <= 1e-6 * max(1.0, cost)
        assert sum(r["size"] for r in mine) == len(pts)


def test_fixed_start_matches_numpy(spark, base_dir):
    pts = np.array([r["features"] for r in wine.feature_assemble(spark, base_dir).select("features").collect()])
    c = np.array(wine.FIXED_START)
    for _ in range(wine.FIXED_ROUNDS):
        a = ((pts[:, None, :] - c[None, :, :]) ** 2).sum(-1).argmin(1)
        c = np.array([pts[a == j].mean(0) if (a == j).any() else c[j] for j in range(len(c))])
    got = sorted(wine.kmeans_fixed_start(spark, base_dir).collect(), key=lambda r: r["cluster"])
    assert np.allclose(np.array([r["centroid"] for r in got]), c)
    a = ((pts[:, None, :] - c[None, :, :]) ** 2).sum(-1).argmin(1)
    assert [r["size"] for r in got] == [int((a == j).sum()) for j in range(len(c))]


def test_cluster_quality_report_sums(spark, base_dir):
    report = wine.cluster_quality_report(spark, base_dir).collect()
    per_cluster = {}
    for r in report:
        per_cluster[r["cluster"]] = per_cluster.get(r["cluster"], 0) + r["n"]
        if r["grade_total"]:
            assert r["percent"] == f"{int(r['n'] / r['grade_total'] * 100)}%"
    sizes = {r["cluster"]: r["size"] for r in wine.kmeans_sizes(spark, base_dir).collect()}
    assert per_cluster == sizes


def test_quality_tree_beats_majority(spark, base_dir):
    rows = wine.quality_tree(spark, base_dir).collect()
    truth = [r["quality"] for r in rows]
    majority = max(truth.count(q) for q in set(truth)) / len(truth)
    acc = sum(r["quality"] == r["predicted_quality"] for r in rows) / len(rows)
    assert acc >= majority - 0.01


def test_customer_segments_nearest(spark, base_dir):
    rows = retail.customer_segments(spark, base_dir).collect()
    pts = np.array([[r["n_invoices"], r["units"], r["spend"]] for r in rows], dtype=float)
    cents = {}
    for r in rows:
        cents.setdefault(r["segment"], tuple(r["centroid"]))
    matrix = np.array([cents[s] for s in sorted(cents)])
    index = {s: i for i, s in enumerate(sorted(cents))}
    assert _nearest_ok(pts, matrix, np.array([index[r["segment"]] for r in rows]))
    assert len(rows) == retail.retail_lines(spark, base_dir).where(F.col("customer_id").isNotNull()).select("customer_id").distinct().count()
