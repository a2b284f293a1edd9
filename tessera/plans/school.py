"""School graph jobs: people are vertices, relations are directed edges
(``src`` does ``relationship`` to ``dst``).

Repeated identical people rows are kept once; relations whose ``src`` or
``dst`` is not a known person are set aside; repeated relations and
self-loops are kept. Occupation tests compare text exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph as g
from tessera.sources.tables import PEOPLE, PEOPLE_COLUMNS, RELATIONS, read_table

ATTRS = ["name", "age", "occupations"]
PATH_HOP_LIMIT = 10
# The inspector whose shortest paths to nurses are reported.
INSPECTOR_ID = 99000000003


def school_graph(spark: SparkSession, base_dir: str) -> tuple[g.Graph, DataFrame]:
    people = read_table(spark, base_dir, PEOPLE)
    relations = read_table(spark, base_dir, RELATIONS)
    return g.build_graph(people, relations, "person_id")


def _people_columns(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("id", "person_id").select(*PEOPLE_COLUMNS, *[c for c in df.columns if c not in ("id", *PEOPLE_COLUMNS)])


def build_checked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept edges with both endpoints' name, age and occupations."""
    graph, _ = school_graph(spark, base_dir)
    return g.edges_with_endpoints(graph, ATTRS).select(
        "src", "dst", "relationship", *[f"src_{a}" for a in ATTRS], *[f"dst_{a}" for a in ATTRS]
    )


def edge_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relations with an unknown endpoint and the reason."""
    _, quarantined = school_graph(spark, base_dir)
    return quarantined.select("src", "dst", "relationship", "reason")


def graph_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vertex and kept-edge counts of the graph."""
    graph, _ = school_graph(spark, base_dir)
    nv = graph.vertices.agg(F.count(F.lit(1)).alias("vertices"))
    ne = graph.edges.agg(F.count(F.lit(1)).alias("edges"))
    return nv.select("vertices", ne.scalar().alias("edges"))


def degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    graph, _ = school_graph(spark, base_dir)
    return g.degrees(graph).withColumnRenamed("id", "person_id")


def oldest_person(spark: SparkSession, base_dir: str) -> DataFrame:
    graph, _ = school_graph(spark, base_dir)
    return _people_columns(g.top_vertex(graph, "age"))


def teacher_student_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """All shortest directed paths from any teacher to any student (at most 10 edges)."""
    graph, _ = school_graph(spark, base_dir)
    return g.shortest_paths(
        graph, F.col("occupations") == "Teacher", F.col("occupations") == "Student", PATH_HOP_LIMIT
    )


def inspector_nurse_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """All shortest directed paths from the inspector to any nurse (at most 10 edges)."""
    graph, _ = school_graph(spark, base_dir)
    return g.shortest_paths(
        graph, F.col("id") == F.lit(INSPECTOR_ID), F.col("occupations") == "Nurse", PATH_HOP_LIMIT
    )


def students_reachable(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students some teacher reaches along edge direction, with the least number of edges."""
    graph, _ = school_graph(spark, base_dir)
    teachers = graph.vertices.where(F.col("occupations") == "Teacher").select("id")
    students = graph.vertices.where(F.col("occupations") == "Student").select("id")
    dist = g.distances(g.counted_edges(graph), teachers)
    return (
        dist.where(F.col("hops") >= 1)
        .join(students, "id", "left_semi")
        .select(F.col("id").alias("person_id"), "hops")
    )


def two_hop_walks(spark: SparkSession, base_dir: str) -> DataFrame:
    graph, _ = school_graph(spark, base_dir)
    return g.two_hop_walks(graph)


def most_connected_two_hop(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """The ``n`` people with the most distinct friends-of-friends, ties to the smaller id."""
    graph, _ = school_graph(spark, base_dir)
    return g.most_two_hop(graph, n).select("rank", F.col("id").alias("person_id"), "n_two_hop")


def strong_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each person's strongly connected component, named by its smallest person_id."""
    graph, _ = school_graph(spark, base_dir)
    return g.strong_components(graph).select(F.col("id").alias("person_id"), "component")


def strong_components_capped(spark: SparkSession, base_dir: str, max_rounds: int = 10) -> DataFrame:
    """Strong components with at most ``max_rounds`` colouring rounds; ``finished`` is
    False for vertices whose component was not settled within the cap."""
    graph, _ = school_graph(spark, base_dir)
    return g.strong_components(graph, max_rounds).select(F.col("id").alias("person_id"), "component", "finished")


def component_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.component_sizes(strong_components(spark, base_dir).withColumnRenamed("person_id", "id"))


def largest_component(spark: SparkSession, base_dir: str) -> DataFrame:
    """People of the largest strongly connected component, with the component id."""
    graph, _ = school_graph(spark, base_dir)
    components = g._materialise(g.strong_components(graph).select("id", "component"))
    return _people_columns(graph.vertices.join(g.largest_component(components), "id"))


def component_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strong components with their sizes, largest first, in that order."""
    graph, _ = school_graph(spark, base_dir)
    return g.ranked_components(g.strong_components(graph))


def triangle_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neighbours and triangles of every person, and how close their surroundings are to a full circle of friends."""
    graph, _ = school_graph(spark, base_dir)
    return g.triangle_counts(graph).withColumnRenamed("id", "person_id")


def friend_suggestions(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Up to ``n`` new friends for every person, by the number of friends they share."""
    graph, _ = school_graph(spark, base_dir)
    friendships = graph.edges.where(F.lower("relationship") == "befriends")
    return g.shared_friends(friendships, n).select(
        F.col("id").alias("person_id"), "rank", F.col("suggested").alias("suggested_id"), "n_common"
    )


def influence_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank of every person over all relations."""
    graph, _ = school_graph(spark, base_dir)
    return g.influence(graph).withColumnRenamed("id", "person_id")


@dataclass
class SchoolGraphReport:
    oldest: DataFrame
    paths: DataFrame
    walks: DataFrame
    component_sizes: DataFrame
    largest: DataFrame


def school_graph_report(spark: SparkSession, base_dir: str) -> SchoolGraphReport:
    """Oldest person, teacher-to-student paths, two-hop walks, component sizes
    (largest first) and the people of the largest component."""
    graph, _ = school_graph(spark, base_dir)
    comps = g._materialise(g.strong_components(graph).select("id", "component"))
    largest_ids = g.largest_component(comps)
    largest = _people_columns(graph.vertices.join(largest_ids, "id"))
    return SchoolGraphReport(
        oldest=_people_columns(g.top_vertex(graph, "age")),
        paths=g.shortest_paths(
            graph, F.col("occupations") == "Teacher", F.col("occupations") == "Student", PATH_HOP_LIMIT
        ),
        walks=g.two_hop_walks(graph),
        component_sizes=g.component_sizes(comps).orderBy(F.col("size").desc(), F.col("component").asc()),
        largest=largest,
    )


def school_graph_largest(spark: SparkSession, base_dir: str) -> DataFrame:
    return school_graph_report(spark, base_dir).largest


# ---------------------------------------------------------------------------
# Reference SQL over the same tables.

_VERTICES = "(SELECT DISTINCT * FROM people)"
_EDGES = f"""(SELECT r.* FROM relations r
  WHERE r.src IN (SELECT person_id FROM people) AND r.dst IN (SELECT person_id FROM people))"""

BUILD_CHECKED_SQL = f"""
SELECT e.src, e.dst, e.relationship, s.name AS src_name, s.age AS src_age, s.occupations AS src_occupations,
       d.name AS dst_name, d.age AS dst_age, d.occupations AS dst_occupations
FROM {_EDGES} e JOIN {_VERTICES} s ON e.src = s.person_id JOIN {_VERTICES} d ON e.dst = d.person_id"""
EDGE_QUARANTINE_SQL = """
SELECT src, dst, relationship,
       CASE WHEN src NOT IN (SELECT person_id FROM people) AND dst NOT IN (SELECT person_id FROM people)
              THEN 'unknown_both'
            WHEN src NOT IN (SELECT person_id FROM people) THEN 'unknown_src'
            ELSE 'unknown_dst' END AS reason
FROM relations
WHERE src NOT IN (SELECT person_id FROM people) OR dst NOT IN (SELECT person_id FROM people)"""
DEGREES_SQL = f"""
SELECT v.person_id,
       (SELECT count(*) FROM {_EDGES} e WHERE e.src = v.person_id) AS out_degree,
       (SELECT count(*) FROM {_EDGES} e WHERE e.dst = v.person_id) AS in_degree
FROM {_VERTICES} v"""
OLDEST_SQL = f"""
SELECT person_id, name, age, occupations, school_id FROM {_VERTICES}
WHERE age IS NOT NULL ORDER BY age DESC, person_id LIMIT 1"""
TWO_HOP_WALKS_SQL = f"""
WITH e AS {_EDGES}
SELECT a.src AS a_id, a.relationship AS rel_ab, a.dst AS b_id, b.relationship AS rel_bc, b.dst AS c_id,
       count(*) AS n_walks
FROM e a JOIN e b ON a.dst = b.src
GROUP BY a.src, a.relationship, a.dst, b.relationship, b.dst"""
MOST_CONNECTED_TWO_HOP_SQL = f"""
WITH e AS (SELECT DISTINCT src, dst FROM {_EDGES}),
r AS (SELECT DISTINCT a.src AS a, b.dst AS c FROM e a JOIN e b ON a.dst = b.src WHERE a.src <> b.dst),
n AS (SELECT v.person_id, count(r.c) AS n_two_hop FROM (SELECT DISTINCT person_id FROM people) v
      LEFT JOIN r ON r.a = v.person_id GROUP BY v.person_id)
SELECT CAST(row_number() OVER (ORDER BY n_two_hop DESC, person_id) AS INTEGER) AS rank, person_id, n_two_hop
FROM n ORDER BY rank LIMIT 2"""
_NEIGHBOURS = "SELECT src AS a, dst AS b FROM e WHERE src <> dst UNION SELECT dst, src FROM e WHERE src <> dst"
TRIANGLE_COUNTS_SQL = f"""
WITH e AS {_EDGES}, p AS ({_NEIGHBOURS}),
d AS (SELECT a, count(*) AS n FROM p GROUP BY a),
t AS (SELECT x.a, count(*) / 2 AS n FROM p x JOIN p y ON x.b = y.a JOIN p z ON y.b = z.a AND z.b = x.a GROUP BY x.a)
SELECT v.person_id, coalesce(d.n, 0) AS neighbours, CAST(coalesce(t.n, 0) AS BIGINT) AS triangles,
       CASE WHEN d.n > 1 THEN coalesce(t.n, 0) / (d.n * (d.n - 1) / 2) END AS closure
FROM {_VERTICES} v LEFT JOIN d ON d.a = v.person_id LEFT JOIN t ON t.a = v.person_id"""
FRIEND_SUGGESTIONS_SQL = f"""
WITH e AS (SELECT * FROM {_EDGES} WHERE lower(relationship) = 'befriends'), p AS ({_NEIGHBOURS}),
c AS (SELECT x.a, y.b, count(*) AS n_common FROM p x JOIN p y ON x.b = y.a
      WHERE x.a <> y.b AND (x.a, y.b) NOT IN (SELECT (a, b) FROM p) GROUP BY x.a, y.b)
SELECT a AS person_id, CAST(row_number() OVER (PARTITION BY a ORDER BY n_common DESC, b) AS INTEGER) AS rank,
       b AS suggested_id, n_common
FROM c QUALIFY rank <= 5"""
