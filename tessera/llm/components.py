"""Connected components of an undirected graph."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import store
from tessera.session import stored_table


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (columns ``a``, ``b``), the smallest node it is connected to.

    Returns ``node`` and ``component``. Nodes may be of any type. Repeated star contraction: each round first links every larger
    neighbour of a node to its smallest neighbour, then does the same for the
    smaller ones. Both steps keep the components and shorten the paths, until
    each component is a star around its smallest node. The number of rounds
    grows with the logarithm of the longest path. Self-links and repeated links
    are allowed; no links give an empty result.
    """
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    edges = store(_ordered(links))
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        edges = store(_small_star(_large_star(edges)))
    return nodes.join(edges.select(F.col("high").alias("node"), "low"), "node", "left").select(
        "node", F.coalesce("low", "node").alias("component")
    )


def smallest_connected(links: DataFrame) -> DataFrame:
    """For every node of ``links`` that has a link to another, the smallest node it is connected to.

    As ``smallest_reachable``, but for nodes that are whole numbers, and faster where most
    of them have links. Each round merges every node into the one of its neighbours, or
    itself, that comes first in a random order, and only links between different merged
    nodes go on. They soon become few, so all rounds together cost little more than the
    first. The order is that of hashes, by which merged nodes go from then on. Different
    numbers have different ``xxhash64`` hashes, so no two nodes are mixed up.
    """
    edges = stored_table(_ordered(links))
    merges = []
    while not (edges.isEmpty() and merges):
        both = edges.select(F.col("high").alias("node"), F.xxhash64("low").alias("next")).union(
            edges.select("low", F.xxhash64("high"))
        )
        merged = both.groupBy("node").agg(F.min("next").alias("next"))
        merges.append(stored_table(merged.select("node", F.least(F.xxhash64("node"), "next").alias("root"))))
        a, b = (merges[-1].select(F.col("node").alias(end), F.col("root").alias(to)) for end, to in (("high", "a"), ("low", "b")))
        # A partition's share of the nodes is small beside that of the links, which then need no sorting.
        edges = stored_table(_ordered(edges.join(a.hint("shuffle_hash"), "high").join(b.hint("shuffle_hash"), "low")))
    found = merges[-1]
    for later, merged in enumerate(reversed(merges[:-1]), start=1):
        # A component that was merged into one node early on is renamed as often as the others.
        alone = reduce(lambda name, _: F.xxhash64(name), range(later), F.col("root"))
        roots = found.select(F.col("node").alias("root"), F.col("root").alias("last"))
        found = merged.join(roots.hint("shuffle_hash"), "root", "left").select("node", F.coalesce("last", alone).alias("root"))
    found = stored_table(found)
    names = found.groupBy("root").agg(F.min("node").alias("component"))
    return found.join(names, "root").select("node", "component")


def _ordered(links: DataFrame) -> DataFrame:
    return (
        links.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("high").alias("u"), F.col("low").alias("v")).union(edges.select("low", "high"))
    centre = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.filter(F.col("v") > F.col("u")).join(centre, "u").select(F.col("v").alias("high"), F.col("m").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    centre = edges.groupBy("high").agg(F.min("low").alias("m"))
    moved = edges.join(centre, "high").filter(F.col("low") != F.col("m")).select(F.col("low").alias("high"), F.col("m").alias("low"))
    return moved.union(centre.select("high", F.col("m").alias("low"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    # Hashes are summed as decimals, which do not overflow.
    total = F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), total).first())
