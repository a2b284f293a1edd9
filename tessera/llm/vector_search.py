"""Exact top-k search by inner product over vectors that are grouped by length.

A score is at most the product of two lengths. Within a group of similar
length, the score that a query must reach therefore sets a least cosine, and
vectors that cannot have it are ruled out before any product is computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import store

# Vectors of one length group that a task holds at a time, and queries likewise.
BLOCK = 4096
# Length groups for each doubling of the length.
GROUPS_PER_DOUBLING = 4
# From this cosine on, few vectors point the right way, and single coordinates tell.
COORDINATE_COSINE = 0.3
# The query's largest coordinates that are looked at.
FOCUS = 4
# Allows for rounding in lengths and cosines; a pruned vector is below the bound for certain.
SLACK = 1e-9


def top_k(vectors: DataFrame, queries: DataFrame, k: int, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The ``k`` highest inner products of every query with the rows of ``vectors`` that have another id.

    ``vector`` is an array of integers. Returns ``query_id``, ``rank`` (from 1),
    the id and ``score``; ties go to the smaller id. A query with fewer than
    ``k`` candidates gets them all.

    The longest vectors are compared first, which gives each query a score it
    will reach at least. Then blocks of queries meet blocks of each length
    group, so no task holds more than a block of each.

    Missing vectors and vectors with missing components take no part. Vectors of
    unequal width are compared as if the shorter one went on with zeros. Repeated
    queries count once; rows of ``vectors`` that repeat an id are candidates
    each. Products must fit 63 bits. Empty tables give an empty result.
    """
    own = store(_measured(vectors, vec_id, vector))
    asked = store(_measured(queries, vec_id, vector).dropDuplicates(["id"]))
    # At most one block of vectors, so it can go to every task.
    longest = own.orderBy(F.desc("length"), "id").limit(BLOCK).toPandas()
    floors = asked.mapInPandas(_reached(longest, k), "id long, vector array<long>, length double, floor double")

    # A few numbers per length group, of which there are at most a few thousand.
    group = F.floor(GROUPS_PER_DOUBLING * F.log2(F.greatest("length", F.lit(1.0)))).cast("int")
    sizes = {g: n for g, n in own.groupBy(group.alias("g")).count().collect()}
    query_blocks = max(1, -(-asked.count() // BLOCK))
    if not sizes:
        return _ranked(asked.select(F.col("id").alias("query_id"), "id", F.lit(0).cast("long").alias("score")).limit(0), k, vec_id)
    blocks = F.create_map(*(F.lit(x) for g, n in sizes.items() for x in (g, -(-n // BLOCK))))
    candidates = own.select(
        *("id", "vector", "length", group.alias("group")),
        F.pmod(F.xxhash64("id"), blocks[group]).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("part"),
    )
    # A query stays away from groups whose longest vectors cannot reach its floor.
    limit = F.pow(F.lit(2.0), (F.col("group") + 1) / F.lit(GROUPS_PER_DOUBLING)) * (1 + SLACK)
    asking = (
        floors.select("*", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int").alias("part"), F.explode(blocks).alias("group", "blocks"))
        .filter(F.col("length") * limit >= F.col("floor"))
        .select("id", "vector", "length", "floor", "group", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "part")
    )
    key = ["group", "block", "part"]
    found = (
        asking.groupBy(*key)
        .cogroup(candidates.groupBy(*key))
        .applyInPandas(_compare(k), "query_id long, id long, score long")
    )
    return _ranked(found, k, vec_id)


def _ranked(found: DataFrame, k: int, vec_id: str) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(vec_id), "score")
    )


def _measured(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    whole = F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull())
    squares = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return vectors.filter(whole).select(
        F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("vector"), F.sqrt(squares).alias("length")
    )


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width), np.int64)
    for at, row in enumerate(rows):
        out[at, : len(row)] = row
    return out


def _reached(longest: pd.DataFrame, k: int):
    """For each query, the ``k``-th best score among ``longest``, or minus infinity."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            width = max(map(len, [*longest["vector"], *part["vector"]]), default=0)
            others, ids = _matrix(longest["vector"], width), longest["id"].to_numpy()
            floor = np.full(len(part), -np.inf)
            for at, (own, query) in enumerate(zip(part["id"], _matrix(part["vector"], width))):
                scores = (others @ query)[ids != own]
                if len(scores) >= k:
                    floor[at] = np.partition(scores, -k)[-k]
            yield part.assign(floor=floor)

    return run


def _compare(k: int):
    """The best of one block of vectors for each query of one block."""

    def run(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(block):
            width = max(map(len, [*queries["vector"], *block["vector"]]))
            block = block.sort_values(["length", "id"], ascending=[False, True])
            ids, lengths, rows = block["id"].to_numpy(), block["length"].to_numpy(), _matrix(block["vector"], width)
            directions = rows / np.maximum(lengths, 1.0)[:, None]
            for own, query, length, floor in zip(
                queries["id"], _matrix(queries["vector"], width), queries["length"], queries["floor"]
            ):
                at = _may_reach(directions, lengths, query, length, floor)
                at = at[ids[at] != own]
                scores = rows[at] @ query
                at, scores = at[scores >= floor], scores[scores >= floor]
                best = np.lexsort((ids[at], -scores))[:k]
                found.append(pd.DataFrame({"query_id": own, "id": ids[at[best]], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")

    return run


def _may_reach(directions: np.ndarray, lengths: np.ndarray, query: np.ndarray, length: float, floor: float) -> np.ndarray:
    """Rows that may score ``floor`` with the query. Rows are sorted by falling length."""
    if floor <= 0 or not length:
        return np.arange(len(lengths) if floor <= 0 else 0)
    cosine = floor / (length * lengths[0]) * (1 - SLACK)
    if cosine > 1:
        return np.arange(0)
    # Length pruning: the shorter the vector, the higher the cosine it needs.
    at = np.arange(np.searchsorted(-lengths, -floor / length * (1 - SLACK), side="right"))
    if cosine >= COORDINATE_COSINE:
        # Coordinate pruning: two directions with this cosine differ only so much in any coordinate.
        unit = query / length
        for axis in np.argsort(-np.abs(unit))[:FOCUS]:
            spread = np.sqrt(max(0.0, (1 - unit[axis] ** 2) * (1 - cosine**2))) + SLACK
            at = at[np.abs(directions[at, axis] - unit[axis] * cosine) <= spread] if abs(unit[axis]) < cosine else at[
                directions[at, axis] * np.sign(unit[axis]) >= abs(unit[axis]) * cosine - spread
            ]
    return at
