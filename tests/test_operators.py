"""Operators on small hand-built inputs, including odd rows (NULL, NaN, ties, repeats)."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators import classification, clustering, contingency, features, graph, relational
from tessera.sources.tables import RETAIL_FILE_SCHEMA


def test_percent_label_truncates_after_dividing(spark):
    counts = spark.createDataFrame(
        [("a", "x", 29), ("b", "x", 71), ("a", "y", 2), ("b", "y", 1), ("a", "z", 0), ("b", "z", 5)],
        "r string, c string, n bigint",
    )
    got = {(r["r"], r["c"]): (r["share"], r["percent"]) for r in contingency.crosstab_percent(counts, "c").collect()}
    assert got[("a", "x")][1] == "28%"
    assert got[("a", "y")][1] == "66%"
    assert got[("a", "z")] == (0.0, "0%")


def test_percent_of_zero_total_is_null(spark):
    counts = spark.createDataFrame([("a", "x", 0)], "r string, c string, n bigint")
    row = contingency.crosstab_percent(counts, "c").first()
    assert row["share"] is None and row["percent"] is None


def test_crosstab_fills_absent_pairs_and_keeps_null_and_types(spark):
    df = spark.createDataFrame([(2, "p"), (10, "p"), (10, "q"), (None, "q"), (2, None)], "k int, g string")
    got = {(r["k"], r["g"]): r["n"] for r in contingency.crosstab_counts(df, "k", "g").collect()}
    assert len(got) == 9
    assert got[(2, "q")] == 0 and got[(10, "q")] == 1 and got[(None, "q")] == 1 and got[(2, None)] == 1
    assert dict(contingency.crosstab_counts(df, "k", "g").dtypes)["k"] == "int"


def test_wide_matrix_names_columns_by_value(spark):
    df = spark.createDataFrame([(0, 5), (0, 6), (1, 5)], "cluster int, quality int")
    wide = contingency.crosstab_wide(df, "cluster", "quality", prefix="quality_")
    assert wide.columns == ["cluster", "5", "6"]
    assert {tuple(r) for r in wide.collect()} == {(0, 1, 1), (1, 1, 0)}


def test_rename_strip_prefix_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "q_1 int, `1` int")
    with pytest.raises(ValueError):
        relational.rename_strip_prefix(df, "q_")


def test_top_rows_ties_and_empty(spark):
    df = spark.createDataFrame([(2, 5), (1, 5), (3, 4)], "id int, v int")
    top = relational.top_rows(df, [F.col("v").desc(), F.col("id").asc()], 1).first()
    assert (top["id"], top["rank"]) == (1, 1)
    assert relational.top_rows(df.limit(0), [F.col("v").desc()], 10).count() == 0


def test_repeats_are_dealt_once_and_counted_by_value(spark, capsys):
    rows = [("a", 0.0), ("a", -0.0), (None, math.nan), (None, math.nan), ("a", None), ("b", 1.5)]
    counted = relational.collapse_repeats(spark.createDataFrame(rows, "s string, x double"))
    assert sorted((r["s"] or "", str(r["x"]).lstrip("-"), r["copies"]) for r in counted.collect()) == [
        ("", "nan", 2), ("a", "0.0", 2), ("a", "None", 1), ("b", "1.5", 1),
    ]
    counted.explain()
    plan = capsys.readouterr().out.split("Initial Plan")[-1]
    assert plan.count("Exchange") == 1 and "REPARTITION_BY_NUM" in plan


def test_compound_predicate_null_and_nan(spark):
    df = spark.createDataFrame(
        [("22711", None, 9.0), ("22711", None, None), ("22711", "ALARM CLOCK RED", None),
         ("22711", "x", float("nan")), ("12711", "ALARM CLOCK", 9.0), ("22711", "Alarm Clock", 1.0)],
        "code string, d string, p double",
    )
    kept = df.where(relational.compound_predicate("code", "227", "d", "ALARM CLOCK", "p", 5)).collect()
    assert len(kept) == 3


def test_label_codes_by_frequency_then_text(spark):
    df = spark.createDataFrame([(2.0,), (10.0,), (7.0,), (7.0,)], "label double")
    got = {r["label"]: r["code"] for r in features.label_codes(df).collect()}
    assert got == {7.0: 0, 10.0: 1, 2.0: 2}
    model = features.label_indexer("label", "code").fit(df)
    assert [float(x) for x in model.labels] == [7.0, 10.0, 2.0]


def test_slot_indexer_codes_and_unseen_values(spark):
    pts = spark.createDataFrame([(i, [0], [v]) for i, v in enumerate([-1.0, 3.0])] + [(9, [], [])], "line_id long, indices array<int>, vals array<double>")
    pts = pts.withColumn("features", features.sparse_vectors("indices", "vals", 1))
    model = features.slot_indexer("features", "out", 4, "keep").fit(pts)
    assert features.category_map_rows(model) == [(0, -1.0, 1, 1), (0, 0.0, 0, 1), (0, 3.0, 2, 1)]
    unseen = spark.createDataFrame([(1, [0], [8.0])], "line_id long, indices array<int>, vals array<double>")
    unseen = unseen.withColumn("features", features.sparse_vectors("indices", "vals", 1))
    assert model.transform(unseen).first()["out"][0] == 3.0
    strict = features.slot_indexer("features", "out", 4, "error").fit(pts)
    with pytest.raises(Exception):
        strict.transform(unseen).collect()


def test_assemble_skips_or_raises_on_missing(spark):
    df = spark.createDataFrame([(1.0, 2.0), (float("nan"), 1.0), (None, 1.0)], "a double, b double")
    assert features.assemble(df, ["a", "b"], "f").count() == 1
    with pytest.raises(Exception):
        features.assemble(df, ["a", "b"], "f", invalid="error").collect()


def test_keyed_split_ignores_partitioning(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    one = {r["k"]: r["part"] for r in features.keyed_split(df.coalesce(1), F.col("k")).collect()}
    four = {r["k"]: r["part"] for r in features.keyed_split(df.repartition(4), F.col("k")).collect()}
    other = {r["k"]: r["part"] for r in features.keyed_split(df, F.col("k"), seed=7).collect()}
    assert one == four and one != other
    share = sum(1 for p in one.values() if p == "test") / len(one)
    assert abs(share - 0.35) < 0.02


def test_tree_separates_on_categorical_slot(spark):
    rows = [(i, float(i % 2), [0, 1], [float(i % 2) + 1.0, float(i % 7)]) for i in range(200)]
    df = spark.createDataFrame(rows, "line_id long, label double, indices array<int>, vals array<double>")
    df = df.withColumn("features", features.sparse_vectors("indices", "vals", 2))
    model = classification.fit(classification.tree_pipeline(), df)
    acc = classification.accuracy(classification.predict(model, df)).first()
    assert acc["accuracy"] == 1.0


def test_lloyd_matches_numpy(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    pts = rng.random((500, 2))
    start = [[0.1, 0.1], [0.9, 0.9], [0.5, 0.1]]
    df = spark.createDataFrame([(list(map(float, p)),) for p in pts], "features array<double>")
    got = clustering.lloyd(df, start, rounds=5)
    c = np.array(start)
    for _ in range(5):
        d = ((pts[:, None, :] - c[None, :, :]) ** 2).sum(-1)
        a = d.argmin(1)
        c = np.array([pts[a == j].mean(0) if (a == j).any() else c[j] for j in range(3)])
    assert np.allclose(np.array(got.centroids), c)


def _school(spark):
    v = spark.createDataFrame(
        [("Emma", 34, "Teacher"), ("Liam", 17, "Student"), ("Mia", 40, "Principal"), ("Noah", 15, "Student"),
         ("Ava", 45, "Librarian"), ("Lucas", 38, "Sports Coach")],
        "id string, age bigint, occupations string",
    )
    e = spark.createDataFrame(
        [("Emma", "Liam", "teaches"), ("Emma", "Noah", "teaches"), ("Mia", "Emma", "supervises"),
         ("Mia", "Ava", "supervises"), ("Ava", "Mia", "assists"), ("Lucas", "Liam", "coaches"),
         ("Lucas", "Noah", "coaches")],
        "src string, dst string, relationship string",
    )
    return graph.build_graph(v, e, "id")[0]


def test_small_school_graph(spark):
    gr = _school(spark)
    assert graph.top_vertex(gr, "age").first()["id"] == "Ava"
    paths = graph.shortest_paths(gr, F.col("occupations") == "Teacher", F.col("occupations") == "Student")
    assert sorted(tuple(r["vertices"]) for r in paths.collect()) == [("Emma", "Liam"), ("Emma", "Noah")]
    walks = {(r["a_id"], r["b_id"], r["c_id"]) for r in graph.two_hop_walks(gr).collect()}
    assert walks == {("Ava", "Mia", "Ava"), ("Ava", "Mia", "Emma"), ("Mia", "Ava", "Mia"), ("Mia", "Emma", "Liam"), ("Mia", "Emma", "Noah")}
    comps = {r["id"]: r["component"] for r in graph.strong_components(gr).collect()}
    assert comps["Ava"] == comps["Mia"] == "Ava" and len(set(comps.values())) == 5
    largest = {r["id"] for r in graph.largest_component(graph.strong_components(gr)).collect()}
    assert largest == {"Ava", "Mia"}


def test_parallel_edges_multiply_walks_and_chained_cycles(spark):
    v = spark.createDataFrame([(i,) for i in range(25)], "id bigint")
    e = spark.createDataFrame([(0, 1, "r"), (0, 1, "r"), (1, 0, "r")], "src bigint, dst bigint, relationship string")
    gr = graph.build_graph(v, e, "id")[0]
    assert sum(r["n_walks"] for r in graph.two_hop_walks(gr).collect()) == 4
    chain = []
    for k in range(12):
        a, b = 2 * k, 2 * k + 1
        chain += [(a, b, "r"), (b, a, "r")]
        if k < 11:
            chain.append((b, b + 1, "r"))
    gr2 = graph.build_graph(v, spark.createDataFrame(chain, "src bigint, dst bigint, relationship string"), "id")[0]
    comps = {r["id"]: r["component"] for r in graph.strong_components(gr2).collect()}
    assert len(set(comps.values())) == 13 and comps[24] == 24 and comps[7] == 6


def test_unknown_endpoints_are_quarantined(spark):
    v = spark.createDataFrame([(1,), (2,), (2,)], "id bigint")
    e = spark.createDataFrame([(1, 2, "r"), (1, 9, "r"), (8, 9, None), (7, 2, "r")], "src bigint, dst bigint, relationship string")
    gr, bad = graph.build_graph(v, e, "id")
    assert gr.vertices.count() == 2 and gr.edges.count() == 1
    assert sorted(r["reason"] for r in bad.collect()) == ["unknown_both", "unknown_dst", "unknown_src"]
