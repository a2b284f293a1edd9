"""Directed property graphs as two DataFrames: vertices ``(id, ...)`` and edges
``(src, dst, relationship)``.

Traversals are iterated joins. Each round works on distinct vertex sets, never
on paths, and its result is stored in the session's shared checkpoint
folder, so plans stay short and a lost executor only costs the current round.
Hub vertices are handled by aggregating edges before joining (counts instead
of repeated rows) and by adaptive skew-join splitting.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.components import smallest_connected
from tessera.operators.relational import number_rows
from tessera.session import stored_table

# Steps of the component search that run in one job.
HOPS = 3
TRIMS = 2
# A vertex with more edges than this is a hub, and its edges are dealt over several join keys.
HUB_EDGES = 100_000
# At most about this many two-edge walks over one vertex are put together under one join key.
HUB_WALKS = 5_000_000


@dataclass
class Graph:
    """Vertices keyed by ``id`` and the edges whose two ends are vertices."""

    vertices: DataFrame
    edges: DataFrame


def _materialise(df: DataFrame) -> DataFrame:
    """Cut lineage with a table in the shared checkpoint folder."""
    return stored_table(df)


def build_graph(vertices: DataFrame, edges: DataFrame, id_col: str = "id") -> tuple[Graph, DataFrame]:
    """Pair a vertex table with the edges whose ``src`` and ``dst`` are both vertices.

    Identical repeated vertex rows are kept once (rows with the same id are
    copies). Edges keep their repeats and self-loops. Returns the graph and
    the set-aside edges with ``reason``: ``unknown_src``, ``unknown_dst`` or
    ``unknown_both``.
    """
    verts = vertices.dropDuplicates([id_col]).withColumnRenamed(id_col, "id")
    ids = verts.select("id")
    known_src = ids.select(F.col("id").alias("src"), F.lit(True).alias("_src_ok"))
    known_dst = ids.select(F.col("id").alias("dst"), F.lit(True).alias("_dst_ok"))
    # A partition's share of the ids is small beside that of the edges, which then need no sorting.
    checked = edges.join(known_src.hint("shuffle_hash"), "src", "left").join(known_dst.hint("shuffle_hash"), "dst", "left")
    src_ok = F.coalesce(F.col("_src_ok"), F.lit(False))
    dst_ok = F.coalesce(F.col("_dst_ok"), F.lit(False))
    cols = edges.columns
    kept = checked.where(src_ok & dst_ok).select(*cols)
    reason = (
        F.when(~src_ok & ~dst_ok, F.lit("unknown_both"))
        .when(~src_ok, F.lit("unknown_src"))
        .when(~dst_ok, F.lit("unknown_dst"))
    )
    quarantined = checked.where(~(src_ok & dst_ok)).select(*cols, reason.alias("reason"))
    return Graph(verts, kept), quarantined


def edge_quarantine(vertices: DataFrame, edges: DataFrame, id_col: str = "id") -> DataFrame:
    """Edges that cannot join the graph, with the reason."""
    return build_graph(vertices, edges, id_col)[1]


def edges_with_endpoints(graph: Graph, attrs: list[str]) -> DataFrame:
    """Each kept edge with ``src_<attr>`` and ``dst_<attr>`` of its two ends."""
    v = graph.vertices
    src = v.select(F.col("id").alias("src"), *[F.col(a).alias(f"src_{a}") for a in attrs])
    dst = v.select(F.col("id").alias("dst"), *[F.col(a).alias(f"dst_{a}") for a in attrs])
    return graph.edges.join(src, "src").join(dst, "dst")


def degrees(graph: Graph) -> DataFrame:
    """``id, out_degree, in_degree`` for every vertex, zeros included, repeats counted.

    Degrees are partial-aggregated before the shuffle, so a hub costs one row
    per task.
    """
    out_d = graph.edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_d = graph.edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
    return (
        graph.vertices.select("id")
        .join(out_d, "id", "left")
        .join(in_d, "id", "left")
        .select(
            "id",
            F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
            F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
        )
    )


def top_vertex(graph: Graph, attr: str) -> DataFrame:
    """The vertex with the greatest non-NULL ``attr``, ties to the smaller id; empty if none."""
    return (
        graph.vertices.where(F.col(attr).isNotNull())
        .orderBy(F.col(attr).desc(), F.col("id").asc())
        .limit(1)
    )


def counted_edges(graph: Graph) -> DataFrame:
    """Distinct ``(src, dst)`` pairs without self-loops and how often each occurs (``m``), stored once."""
    edges = graph.edges.where(F.col("src") != F.col("dst"))
    return _materialise(edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m")))


def _next_level(edges: DataFrame, levels: list[DataFrame], tail: str = "src", head: str = "dst") -> DataFrame:
    """The vertices one edge beyond the last of ``levels`` that none of them holds.

    With ``tail`` and ``head`` swapped the search goes against the edges.
    """
    step = edges.join(levels[-1].withColumnRenamed("id", tail), tail, "left_semi").select(F.col(head).alias("id"))
    return _materialise(step.distinct().join(reduce(DataFrame.unionAll, levels), "id", "left_anti"))


def bfs_levels(edges: DataFrame, sources: DataFrame) -> list[DataFrame]:
    """Breadth-first levels from a set of sources over distinct ``(src, dst)`` edges.

    Level 0 is the source set; level i holds the vertices first reached with i edges.
    """
    levels = [_materialise(sources.select("id").distinct())]
    while not (level := _next_level(edges, levels)).isEmpty():
        levels.append(level)
    return levels


def path_positions(edges: DataFrame, sources: DataFrame, targets: DataFrame, max_hops: int) -> list[DataFrame]:
    """The vertices at every position of the shortest paths from any source to any target; empty if none is in reach.

    The search grows from both ends, each time from the one with fewer vertices
    at its front, until the two fronts share a vertex. So it sees far less of the
    graph than one from the sources alone. From the shared vertices it then
    goes back to both ends and keeps only what lies on a path.
    """
    ahead, behind = ([_materialise(ends.select("id").distinct())] for ends in (sources, targets))
    n_ahead, n_behind = ahead[0].count(), behind[0].count()
    while (met := _materialise(ahead[-1].join(behind[-1], "id", "left_semi"))).isEmpty():
        if not n_ahead or not n_behind or len(ahead) + len(behind) - 2 >= max_hops:
            return []
        if n_ahead <= n_behind:
            ahead.append(_next_level(edges, ahead))
            n_ahead = ahead[-1].count()
        else:
            behind.append(_next_level(edges, behind, "dst", "src"))
            n_behind = behind[-1].count()

    def keep(levels: list[DataFrame], near: str, far: str) -> list[DataFrame]:
        """What of ``levels``, from the meeting outwards, has an edge to the kept vertices before it."""
        kept = [met]
        for level in levels:
            step = edges.join(kept[-1].withColumnRenamed("id", near), near, "left_semi").select(F.col(far).alias("id"))
            kept.append(_materialise(level.join(step, "id", "left_semi")))
        return kept[1:]

    return [*reversed(keep(ahead[-2::-1], "dst", "src")), met, *keep(behind[-2::-1], "src", "dst")]


def distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """``id, hops``: least number of edges from any source, for every reachable vertex."""
    levels = bfs_levels(edges, sources)
    out = levels[0].withColumn("hops", F.lit(0))
    for i, lv in enumerate(levels[1:], start=1):
        out = out.unionByName(lv.withColumn("hops", F.lit(i)))
    return out.withColumn("hops", F.col("hops").cast("int"))


def shortest_paths(graph: Graph, source_pred, target_pred, max_hops: int = 10) -> DataFrame:
    """All shortest directed paths from any source to any target.

    L is the least number of edges, 0 to ``max_hops``, by which some source
    reaches some target (0 when a vertex is both). Returns one row per distinct
    vertex sequence of L edges from a source to a target: ``source_id,
    target_id, hops, vertices, edge_paths``, where ``edge_paths`` multiplies
    the number of parallel edges along the sequence. No target in reach gives
    no rows.

    Paths are put together only from vertices that lie on one, see ``path_positions``.
    """
    v = graph.vertices
    edges = counted_edges(graph)
    on_path = path_positions(edges, v.where(source_pred), v.where(target_pred), max_hops)
    starts = on_path[0] if on_path else v.select("id").limit(0)
    paths = starts.select(F.array("id").alias("vertices"), F.col("id").alias("last"), F.lit(1).cast("bigint").alias("edge_paths"))
    for here, there in zip(on_path, on_path[1:]):
        step = edges.join(here.withColumnRenamed("id", "src"), "src", "left_semi").join(
            there.withColumnRenamed("id", "dst"), "dst", "left_semi"
        )
        paths = _materialise(
            paths.join(step.withColumnRenamed("src", "last"), "last").select(
                F.concat("vertices", F.array("dst")).alias("vertices"),
                F.col("dst").alias("last"),
                (F.col("edge_paths") * F.col("m")).alias("edge_paths"),
            )
        )
    hops = max(0, len(on_path) - 1)
    return paths.select(
        F.col("vertices")[0].alias("source_id"),
        F.col("last").alias("target_id"),
        F.lit(hops).cast("int").alias("hops"),
        "vertices",
        F.col("edge_paths").cast("bigint").alias("edge_paths"),
    )


def two_hop_walks(graph: Graph) -> DataFrame:
    """Every walk a -> b -> c counted per ``(a_id, rel_ab, b_id, rel_bc, c_id)``.

    Edges are first collapsed to ``(src, relationship, dst, m)``, so repeated
    edges multiply counts instead of rows; the result is a join on the middle
    vertex with ``n_walks = m_ab * m_bc``. NULL relationship is a value.
    The collapsed edges are stored, and steps with much data in memory get a fixed number of partitions.
    """
    parts = int(graph.edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    e = _materialise(
        graph.edges.repartition(parts, "src", "dst").groupBy("src", "relationship", "dst").agg(F.count(F.lit(1)).alias("m"))
    )
    first = e.select(
        F.col("src").alias("a_id"), F.col("relationship").alias("rel_ab"), F.col("dst").alias("b_id"), F.col("m").alias("m1")
    )
    second = e.select(
        F.col("src").alias("b_id"), F.col("relationship").alias("rel_bc"), F.col("dst").alias("c_id"), F.col("m").alias("m2")
    )
    # A hub in the middle gets several keys: its incoming edges are dealt over them, its outgoing ones go to each.
    hubs = walk_shares(e).withColumnRenamed("id", "b_id")
    shares = F.coalesce("shares", F.lit(1))
    first = first.join(hubs, "b_id", "left").withColumn("share", F.pmod(F.hash("a_id"), shares)).drop("shares")
    second = second.join(hubs, "b_id", "left").withColumn("share", F.explode(F.sequence(F.lit(0), shares - 1))).drop("shares")
    first, second = (side.repartition(parts, "b_id", "share") for side in (first, second))
    return first.join(second, ["b_id", "share"]).select(
        "a_id", "rel_ab", "b_id", "rel_bc", "c_id", (F.col("m1") * F.col("m2")).cast("bigint").alias("n_walks")
    )


def walk_shares(edges: DataFrame) -> DataFrame:
    """``id, shares`` of vertices in the middle of more than ``HUB_WALKS`` walks: over how many join keys to deal their incoming edges."""
    into = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("n_in"))
    out = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("n_out"))
    walks = F.col("n_in") * F.col("n_out")
    shares = F.least(F.col("n_in"), F.ceil(walks / HUB_WALKS)).cast("int")
    return into.join(out, "id").where(walks > HUB_WALKS).select("id", shares.alias("shares"))


def two_hop_reach(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """``id, n_two_hop`` for every vertex of ``starts``: distinct other vertices that a two-edge walk reaches.

    ``edges`` holds distinct ``(src, dst)`` pairs, self-loops included.
    """
    pairs = (
        edges.select(F.col("src").alias("id"), F.col("dst").alias("b"))
        .join(starts.select("id"), "id", "left_semi")
        .join(edges.select(F.col("src").alias("b"), F.col("dst").alias("c")), "b")
        .where(F.col("id") != F.col("c"))
        .select("id", "c")
        .distinct()
    )
    counts = pairs.groupBy("id").agg(F.count(F.lit(1)).alias("n_two_hop"))
    return starts.select("id").join(counts, "id", "left").select("id", F.coalesce("n_two_hop", F.lit(0)).alias("n_two_hop"))


def most_two_hop(graph: Graph, n: int) -> DataFrame:
    """The ``n`` vertices with the largest two-hop reach and their ``rank``, ties to the smaller id.

    A vertex reaches at most as many others as its neighbours have outgoing
    edges together. The vertices with the highest such bounds are counted
    first; after that only those whose bound is no lower than the ``n``-th best
    count are, so most pairs are never built.
    """
    edges = _materialise(graph.edges.select("src", "dst").distinct())
    degrees = edges.groupBy(F.col("src").alias("dst")).agg(F.count(F.lit(1)).alias("onward"))
    reach = edges.join(degrees, "dst").groupBy(F.col("src").alias("id")).agg(F.sum("onward").alias("bound"))
    bounds = _materialise(
        graph.vertices.select("id").join(reach, "id", "left").select("id", F.coalesce("bound", F.lit(0)).alias("bound"))
    )
    order = [F.col("n_two_hop").desc(), F.col("id").asc()]
    first = two_hop_reach(edges, bounds.orderBy(F.desc("bound"), "id").limit(n)).agg(F.min("n_two_hop")).first()[0] or 0
    return (
        two_hop_reach(edges, bounds.where(F.col("bound") >= first))
        .orderBy(*order)
        .limit(n)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    )


def _merge_mutual(edges: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Merge all vertices that are linked by edges both ways, directly or over others of their kind.

    They are in one strong component. Returns the distinct edges between the
    merged vertices, which go by their smallest id, and ``node, component``
    for all that were merged; None if there were none.
    """
    up = F.col("src") < F.col("dst")
    pairs = _materialise(
        edges.where(F.col("src") != F.col("dst"))
        .groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .agg(F.max(up).alias("up"), F.max(~up).alias("down"))
    )
    mutual = pairs.where("up AND down").select("a", "b")
    single = pairs.where("NOT (up AND down)").select(
        F.when(F.col("up"), F.col("a")).otherwise(F.col("b")).alias("src"), F.when(F.col("up"), F.col("b")).otherwise(F.col("a")).alias("dst")
    )
    if mutual.isEmpty():
        return single, None
    merged = _materialise(smallest_connected(mutual))
    for end in ("src", "dst"):
        names = merged.withColumnRenamed("node", end)
        single = single.join(names.hint("shuffle_hash"), end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
    return single.where(F.col("src") != F.col("dst")).select("src", "dst").distinct(), merged


def _trim(edges: DataFrame) -> DataFrame:
    """The edges left when vertices without incoming or without outgoing edges are taken away, a few times over.

    Such a vertex is a strong component of its own.
    """
    for _ in range(TRIMS):
        inner = edges.select(F.col("src").alias("id")).intersect(edges.select("dst"))
        edges = edges.join(inner.withColumnRenamed("id", "src").hint("shuffle_hash"), "src", "left_semi").join(
            inner.withColumnRenamed("id", "dst").hint("shuffle_hash"), "dst", "left_semi"
        )
        edges = _materialise(edges.select("src", "dst"))
    return edges


def hub_shares(edges: DataFrame, end: str) -> DataFrame:
    """``id, shares`` of vertices with more than ``HUB_EDGES`` edges at their ``end``: over how many join keys to deal them."""
    degree = edges.groupBy(F.col(end).alias("id")).agg(F.count(F.lit(1)).alias("degree"))
    return degree.where(F.col("degree") > HUB_EDGES).select("id", F.ceil(F.col("degree") / HUB_EDGES).cast("int").alias("shares"))


def _min_labels(edges: DataFrame) -> DataFrame:
    """``id, fwd, bwd`` for every end of an edge: the smallest id that reaches it and the smallest it reaches.

    Every edge is stored in both directions, partitioned and sorted by the vertex
    that sends over it, and stays there. A hop moves only labels: each vertex sends
    its own to where its edges are, and the least of each kind travel on to their
    receivers. Several hops run in one job. The edges of a hub lie under several keys.
    """
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = edges.select(F.col("src").alias("at"), F.col("dst").alias("to"), F.lit(1).alias("way")).union(
        edges.select("dst", "src", F.lit(-1))
    )
    # Way 0 leads from a vertex to itself, so that it also hears its own labels.
    pairs = pairs.union(pairs.select("at", F.col("at").alias("to"), F.lit(0)).distinct())
    shares = F.coalesce("shares", F.lit(1))
    # Cached data keeps its partitions and order, which a stored table does not; a lost part is made again from the stored edges.
    links = (
        pairs.join(hub_shares(pairs, "at").withColumnRenamed("id", "at"), "at", "left")
        .select("at", F.pmod(F.hash("to"), shares).alias("share"), "to", "way", F.when(F.col("way") == 0, shares).alias("shares"))
        .repartition(parts, "at", "share")
        .sortWithinPartitions("at", "share")
        .persist()
    )
    labels = links.where("way = 0").select(F.col("at").alias("id"), "shares", F.col("at").alias("fwd"), F.col("at").alias("bwd"))
    falling = True
    while falling:
        for _ in range(HOPS):
            sent = labels.select(F.col("id").alias("at"), F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), "fwd", "bwd")
            own, ahead, back = F.col("way") == 0, F.col("way") >= 0, F.col("way") <= 0
            labels = (
                links.hint("merge")
                .join(sent, ["at", "share"])
                .groupBy(F.col("to").alias("id"))
                .agg(
                    F.max("shares").alias("shares"),
                    F.min(F.when(ahead, F.col("fwd"))).alias("fwd"),
                    F.min(F.when(back, F.col("bwd"))).alias("bwd"),
                    F.max(F.when(own, F.col("fwd"))).alias("fwd_before"),
                    F.max(F.when(own, F.col("bwd"))).alias("bwd_before"),
                )
            )
        labels = _materialise(labels)
        falling = not labels.where("fwd < fwd_before OR bwd < bwd_before").isEmpty()
    links.unpersist()
    return labels.select("id", "fwd", "bwd")


def strong_components(graph: Graph, max_rounds: int | None = None) -> DataFrame:
    """``id, component, finished``: each vertex's strongly connected component, named
    by its smallest vertex id, computed to completion unless ``max_rounds`` is given
    (vertices left unsettled then carry ``finished = False`` and the smallest id known to reach them).

    A round first merges vertices with edges both ways, which leaves little of a
    graph whose relations are often mutual, and takes away vertices that no cycle can contain. Then it gives
    every other vertex the smallest id that reaches it (``fwd``) and
    the smallest id it reaches (``bwd``). Where they agree, that id reaches the
    vertex and is reached by it, so it is in the vertex's component, and it is
    the component's smallest id: the vertex is settled. A component always lies
    inside one ``(fwd, bwd)`` class, so the next round only keeps edges inside a
    class; the graph falls apart into independent pieces, and each piece
    settles at least the component of its smallest id per round.
    """
    edges, merged = _merge_mutual(graph.edges)
    edges, merges = _trim(edges), [merged]
    found: list[DataFrame] = []
    open_ends = None
    rounds = 0
    while not edges.isEmpty():
        if rounds == max_rounds:
            ends = edges.select(F.col("src").alias("id")).union(edges.select("dst")).distinct()
            known = ends.withColumn("fwd", F.col("id")) if open_ends is None else ends.join(open_ends, "id", "left")
            found.append(known.select("id", F.coalesce("fwd", "id").alias("component"), F.lit(False).alias("finished")))
            break
        rounds += 1
        labels = _min_labels(edges)
        found.append(labels.where("fwd = bwd").select("id", F.col("fwd").alias("component"), F.lit(True).alias("finished")))
        open_ends = labels.where("fwd <> bwd")
        src = open_ends.select(F.col("id").alias("src"), F.col("fwd").alias("f"), F.col("bwd").alias("b"))
        dst = open_ends.select(F.col("id").alias("dst"), F.col("fwd").alias("f"), F.col("bwd").alias("b"))
        edges, merged = _merge_mutual(edges.join(src, "src").join(dst, ["dst", "f", "b"]).select("src", "dst"))
        edges = _trim(edges)
        merges.append(merged)
    settled = reduce(DataFrame.unionAll, found) if found else None
    # Merged vertices share the component of the one they go by, those merged last first.
    for merged in reversed([m for m in merges if m is not None]):
        members = merged.select(F.col("node").alias("id"), F.col("component").alias("root"))
        if settled is None:
            settled = members.select("id", F.col("root").alias("component"), F.lit(True).alias("finished"))
            continue
        roots = settled.withColumnRenamed("id", "root")
        shared = members.join(roots, "root", "left").select(
            "id", F.coalesce("component", "root").alias("component"), F.coalesce("finished", F.lit(True)).alias("finished")
        )
        settled = settled.join(members, "id", "left_anti").unionAll(shared)
    # All others are components of their own.
    alone = graph.vertices.select("id")
    if settled is None:
        return alone.select("id", F.col("id").alias("component"), F.lit(True).alias("finished"))
    return _materialise(
        alone.join(settled, "id", "left").select(
            "id", F.coalesce("component", "id").alias("component"), F.coalesce("finished", F.lit(True)).alias("finished")
        )
    )


def component_sizes(components: DataFrame) -> DataFrame:
    """``component, size`` for every component, singletons included."""
    return components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))


def largest_component(components: DataFrame) -> DataFrame:
    """Vertex ids of the component with the most vertices, ties to the smaller id.

    The winning id joins back as a one-row broadcast semi-join, never as a
    literal fetched through the Spark driver.
    """
    top = component_sizes(components).orderBy(F.col("size").desc(), F.col("component").asc()).limit(1)
    return components.join(F.broadcast(top.select("component")), "component", "left_semi")


def ranked_components(components: DataFrame) -> DataFrame:
    """``position, component, size``, largest first and ties to the smaller id; rows come in that order."""
    sizes = component_sizes(components).orderBy(F.desc("size"), "component")
    return number_rows(sizes, "position").select("position", "component", "size")


def undirected(edges: DataFrame) -> DataFrame:
    """Distinct neighbours ``(a, b)``, each pair once in either order; self-loops are left out."""
    pairs = edges.where(F.col("src") != F.col("dst")).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    return pairs.union(pairs.select("b", "a")).distinct()


def triangle_counts(graph: Graph) -> DataFrame:
    """``id, neighbours, triangles, closure`` for every vertex.

    Each triangle is found once, from its corner with the fewest neighbours: a
    pair is kept in the direction of the better connected vertex, so even a hub
    has few pairs to combine. ``closure`` is the share of pairs of neighbours
    that are neighbours themselves, NULL for fewer than two neighbours.
    """
    pairs = _materialise(undirected(graph.edges))
    degrees = _materialise(pairs.groupBy(F.col("a").alias("id")).agg(F.count(F.lit(1)).alias("neighbours")))
    a = degrees.select(F.col("id").alias("a"), F.col("neighbours").alias("na"))
    b = degrees.select(F.col("id").alias("b"), F.col("neighbours").alias("nb"))
    up = _materialise(pairs.join(a, "a").join(b, "b").where(F.struct("na", "a") < F.struct("nb", "b")).select("a", "b"))
    corners = (
        up.join(up.select("a", F.col("b").alias("c")), "a")
        .join(up.select(F.col("a").alias("b"), F.col("b").alias("c")), ["b", "c"])
        .select(F.explode(F.array("a", "b", "c")).alias("id"))
    )
    triangles = corners.groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    n, found = F.coalesce("neighbours", F.lit(0)), F.coalesce("triangles", F.lit(0))
    return (
        graph.vertices.select("id")
        .join(degrees, "id", "left")
        .join(triangles, "id", "left")
        .select("id", n.alias("neighbours"), found.alias("triangles"), F.when(n > 1, 2 * found / (n * (n - 1))).alias("closure"))
    )


def shared_friends(friendships: DataFrame, n: int) -> DataFrame:
    """For every vertex, the ``n`` others it shares most friends with and is no friend of.

    Returns ``id, rank, suggested, n_common``, ties to the smaller id.
    """
    pairs = _materialise(undirected(friendships))
    common = (
        pairs.select(F.col("b").alias("friend"), "a")
        .join(pairs.select(F.col("a").alias("friend"), F.col("b").alias("c")), "friend")
        .where(F.col("a") != F.col("c"))
        .groupBy("a", "c")
        .agg(F.count(F.lit(1)).alias("n_common"))
        .join(pairs.withColumnRenamed("b", "c"), ["a", "c"], "left_anti")
    )
    best = Window.partitionBy("a").orderBy(F.desc("n_common"), "c")
    return (
        common.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= n)
        .select(F.col("a").alias("id"), "rank", F.col("c").alias("suggested"), "n_common")
    )


def influence(graph: Graph, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """``id, score``: PageRank over all edges, repeats and self-loops counting; scores sum to 1.

    What vertices without outgoing edges hold is spread evenly, as the base
    share is. It therefore only scales all scores alike, which one division at the
    end makes up for. Rounds go on until no score moves by more than
    ``tolerance`` of itself.
    """
    links = _materialise(graph.edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m")))
    out = links.groupBy(F.col("src").alias("id")).agg(F.sum("m").alias("out"))
    start = graph.vertices.select("id").join(out, "id", "left")
    scores = _materialise(start.select("id", "out", F.lit(1.0).alias("score"), F.lit(1.0).alias("moved")))

    def step(scores: DataFrame) -> DataFrame:
        # A vertex divides its score before it meets its edges, so these carry whole numbers only, which take little room.
        each = scores.where("out > 0").select(F.col("id").alias("src"), (damping * F.col("score") / F.col("out")).alias("each"))
        given = links.join(each, "src").groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("m") * F.col("each")).alias("given"))
        new = F.lit(1 - damping) + F.coalesce("given", F.lit(0.0))
        return scores.join(given, "id", "left").select("id", "out", new.alias("score"), (F.abs(new - F.col("score")) / new).alias("moved"))

    while (scores.agg(F.max("moved")).first()[0] or 0) > tolerance:
        scores = _materialise(step(step(scores)))
    total = scores.agg(F.sum("score").alias("total"))
    return scores.select("id", (F.col("score") / total.scalar()).alias("score"))
