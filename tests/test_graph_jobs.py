"""School graph jobs against reference SQL, and traversals against brute force."""

from __future__ import annotations

import collections
import os
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators import graph as graph_ops
from tessera.plans import school
from tests.oracle import assert_same, sql_rows

SQL_CASES = [
    (school.build_checked, school.BUILD_CHECKED_SQL),
    (school.edge_quarantine, school.EDGE_QUARANTINE_SQL),
    (school.degrees, school.DEGREES_SQL),
    (school.oldest_person, school.OLDEST_SQL),
    (school.two_hop_walks, school.TWO_HOP_WALKS_SQL),
    (school.most_connected_two_hop, school.MOST_CONNECTED_TWO_HOP_SQL),
    (school.triangle_counts, school.TRIANGLE_COUNTS_SQL),
    (school.friend_suggestions, school.FRIEND_SUGGESTIONS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_graph_job_matches_sql(spark, base_dir, job, sql):
    assert_same(job(spark, base_dir), base_dir, sql)


def _graph(base_dir):
    people = sql_rows(base_dir, "SELECT DISTINCT person_id, occupations FROM people")
    occ = {p: o for p, o in people}
    edges = [
        (s, d)
        for s, d in sql_rows(base_dir, "SELECT src, dst FROM relations")
        if s in occ and d in occ
    ]
    return occ, edges


def _tarjan(vertices, edges):
    adj = collections.defaultdict(list)
    for s, d in set(edges):
        if s != d:
            adj[s].append(d)
    index, low, on, stack, comp, counter = {}, {}, set(), [], {}, [0]
    for root in vertices:
        if root in index:
            continue
        work = [(root, iter(adj[root]))]
        index[root] = low[root] = counter[0]
        counter[0] += 1
        stack.append(root)
        on.add(root)
        while work:
            v, it = work[-1]
            pushed = False
            for w in it:
                if w not in index:
                    index[w] = low[w] = counter[0]
                    counter[0] += 1
                    stack.append(w)
                    on.add(w)
                    work.append((w, iter(adj[w])))
                    pushed = True
                    break
                if w in on:
                    low[v] = min(low[v], index[w])
            if pushed:
                continue
            work.pop()
            if work:
                low[work[-1][0]] = min(low[work[-1][0]], low[v])
            if low[v] == index[v]:
                members = []
                while True:
                    w = stack.pop()
                    on.discard(w)
                    members.append(w)
                    if w == v:
                        break
                for w in members:
                    comp[w] = min(members)
    return comp


def test_strong_components_match_tarjan(spark, base_dir):
    occ, edges = _graph(base_dir)
    want = _tarjan(list(occ), edges)
    got = {r["person_id"]: r["component"] for r in school.strong_components(spark, base_dir).collect()}
    assert got == want


def _bfs(sources, edges):
    adj = collections.defaultdict(set)
    for s, d in edges:
        adj[s].add(d)
    dist = {s: 0 for s in sources}
    frontier = list(sources)
    while frontier:
        nxt = []
        for u in frontier:
            for w in adj[u]:
                if w not in dist:
                    dist[w] = dist[u] + 1
                    nxt.append(w)
        frontier = nxt
    return dist


def test_students_reachable_match_bfs(spark, base_dir):
    occ, edges = _graph(base_dir)
    dist = _bfs([v for v, o in occ.items() if o == "Teacher"], edges)
    want = {v: h for v, h in dist.items() if occ[v] == "Student" and h >= 1}
    got = {r["person_id"]: r["hops"] for r in school.students_reachable(spark, base_dir).collect()}
    assert got == want


def _all_shortest(occ, edges, is_source, is_target, limit=10):
    sources = [v for v in occ if is_source(v)]
    targets = {v for v in occ if is_target(v)}
    mult = collections.Counter(edges)
    adj = collections.defaultdict(set)
    for s, d in edges:
        if s != d:
            adj[s].add(d)
    if targets & set(sources):
        return {(v,): 1 for v in targets & set(sources)}
    paths = {(s,): 1 for s in sources}
    for _ in range(limit):
        nxt = {}
        for p, m in paths.items():
            for w in adj[p[-1]]:
                if w not in p:
                    nxt[p + (w,)] = m * mult[(p[-1], w)]
        hits = {p: m for p, m in nxt.items() if p[-1] in targets}
        if hits:
            return hits
        paths = nxt
    return {}


def test_inspector_paths_match_brute_force(spark, base_dir):
    occ, edges = _graph(base_dir)
    want = _all_shortest(occ, edges, lambda v: v == school.INSPECTOR_ID, lambda v: occ[v] == "Nurse")
    got = {tuple(r["vertices"]): r["edge_paths"] for r in school.inspector_nurse_paths(spark, base_dir).collect()}
    assert got == want


def test_teacher_student_paths_match_brute_force(spark, base_dir):
    occ, edges = _graph(base_dir)
    want = _all_shortest(occ, edges, lambda v: occ[v] == "Teacher", lambda v: occ[v] == "Student")
    got = {tuple(r["vertices"]): r["edge_paths"] for r in school.teacher_student_paths(spark, base_dir).collect()}
    assert got == want


def test_components_are_ranked_in_order(spark, base_dir):
    occ, edges = _graph(base_dir)
    sizes = collections.Counter(_tarjan(list(occ), edges).values())
    want = sorted(sizes.items(), key=lambda c: (-c[1], c[0]))
    got = [(r["position"], r["component"], r["size"]) for r in school.component_ranking(spark, base_dir).collect()]
    assert got == [(at, component, size) for at, (component, size) in enumerate(want, 1)]


def test_influence_matches_power_iteration(spark, base_dir):
    occ, edges = _graph(base_dir)
    out, score = collections.Counter(s for s, _ in edges), dict.fromkeys(occ, 1 / len(occ))
    for _ in range(150):
        idle = sum(x for v, x in score.items() if not out[v])
        new = dict.fromkeys(occ, (0.15 + 0.85 * idle) / len(occ))
        for s, d in edges:
            new[d] += 0.85 * score[s] / out[s]
        score = new
    got = {r["person_id"]: r["score"] for r in school.influence_ranking(spark, base_dir).collect()}
    assert got == pytest.approx(score, rel=0.01) and sum(got.values()) == pytest.approx(1)


def test_hub_edges_under_several_keys_give_the_same_components(spark, monkeypatch):
    monkeypatch.setattr(graph_ops, "HUB_EDGES", 5)
    edges = [(1, i) for i in range(2, 60)] + [(i, 1) for i in range(2, 60, 2)] + [(i, i + 1) for i in range(100, 140)] + [(140, 100), (59, 100)]
    vertices = sorted({v for e in edges for v in e} | {7000})
    graph = graph_ops.Graph(
        spark.createDataFrame([(v,) for v in vertices], "id bigint"),
        spark.createDataFrame([(*e, "knows") for e in edges], "src bigint, dst bigint, relationship string"),
    )
    found = graph_ops.strong_components(graph).collect()
    assert {r["id"]: r["component"] for r in found} == _tarjan(vertices, edges) and all(r["finished"] for r in found)
    capped = graph_ops.strong_components(graph, max_rounds=0).collect()
    assert len(capped) == len(vertices) and not all(r["finished"] for r in capped)


def test_walks_over_a_hub_are_dealt_over_several_keys(spark, monkeypatch):
    monkeypatch.setattr(graph_ops, "HUB_WALKS", 50)
    edges = [(i, 0, "knows") for i in range(1, 21)] + [(0, i, None) for i in range(21, 41)] + [(1, 0, "knows"), (40, 41, "knows")]
    graph = graph_ops.Graph(spark.range(42), spark.createDataFrame(edges, "src long, dst long, relationship string"))
    assert [tuple(r) for r in graph_ops.walk_shares(graph.edges.distinct()).collect()] == [(0, 8)]
    got = sorted((r["a_id"], r["b_id"], r["c_id"], r["n_walks"]) for r in graph_ops.two_hop_walks(graph).collect())
    assert got == sorted([(a, 0, c, 1 + (a == 1)) for a in range(1, 21) for c in range(21, 41)] + [(0, 40, 41, 1)])


def test_mutual_relations_are_merged_without_a_search(spark, monkeypatch):
    """A long chain of friendships is one component; a one-way relation at its end adds none."""
    monkeypatch.delattr(graph_ops, "_min_labels")
    edges = [e for i in range(60) for e in ((i, i + 1), (i + 1, i))] + [(60, 70), (70, 70)]
    graph = graph_ops.Graph(spark.range(71), spark.createDataFrame(edges, "src long, dst long"))
    found = {r["id"]: r["component"] for r in graph_ops.strong_components(graph).collect()}
    assert found == {i: 0 if i <= 60 else i for i in range(71)}


def test_components_of_partly_mutual_relations_match_tarjan(spark):
    """Merged vertices lie on further cycles, some of them mutual only after a merge."""
    rng = random.Random(3)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(190)]
    edges += [(d, s) for s, d in rng.sample(edges, 40)]
    graph = graph_ops.Graph(spark.range(150), spark.createDataFrame(edges, "src long, dst long"))
    found = {r["id"]: r["component"] for r in graph_ops.strong_components(graph).collect()}
    assert found == _tarjan(range(150), edges)


@pytest.mark.parametrize("seed", range(4))
def test_paths_over_several_edges_match_brute_force(spark, seed):
    """Sparse random graphs with loops and repeated edges, where both ends of the search have to move."""
    rng = random.Random(seed)
    edges = [(i, i + 1) for i in range(5)] + [(rng.randrange(40), rng.randrange(40)) for _ in range(45)]
    edges += rng.choices(edges, k=8)
    sources, targets = {0, 20 + seed}, {5, 39}
    want = _all_shortest(dict.fromkeys(range(40)), edges, sources.__contains__, targets.__contains__)
    hops = len(next(iter(want))) - 1
    graph = graph_ops.Graph(spark.range(40), spark.createDataFrame(edges, "src long, dst long"))
    ends = F.col("id").isin(*sources), F.col("id").isin(*targets)
    got = graph_ops.shortest_paths(graph, *ends, max_hops=hops).collect()
    assert {tuple(r["vertices"]): r["edge_paths"] for r in got} == want and {r["hops"] for r in got} == {hops}
    assert graph_ops.shortest_paths(graph, *ends, max_hops=hops - 1).collect() == []


def test_size_estimates_stay_real_over_rounds(spark, capsys):
    """Estimates that are multiplied at every join would make each round slower to plan than the one before."""
    table = spark.range(10)
    for _ in range(4):
        table = graph_ops._materialise(table.join(table.withColumnRenamed("id", "other"), F.col("id") == F.col("other")).select("id"))
    table.explain("cost")
    plan = capsys.readouterr().out
    assert "sizeInBytes=" in plan and "EiB" not in plan and "E+" not in plan
