"""Exact ranked search for words, over an index whose documents are grouped by length.

A document's score for a query is the sum of ``weight(term) * impact(tf, m)``. The
normaliser ``m`` depends on the document's length only, so a group of documents
with equal ``m`` (a stratum) needs one impact for each distinct ``tf``. The highest
``tf`` of a term in a stratum bounds what the term can add there. Each query
visits the strata in order of these bounds and stops where no better document can
follow.

The index is partitioned by ``m`` and then by id, so the documents of a common
length spread over several tasks. Every task returns its best documents of each
query, and the best of these are the result. Queries are taken in blocks of
bounded size, each against all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.common import in_parts, listed, ranges, split_words, store

TOP = 50
# Characters of query text in a block; a longer query is a block of its own.
BLOCK = 1 << 22
# Occurrences of terms that a task indexes at a time.
CHUNK = 1 << 22

# Every ASCII character but letters and digits parts terms; capital letters become small.
TERM_BYTES = np.array([b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256)], np.uint8)


class Queries(NamedTuple):
    """A block of queries: ``query``, ``term`` and ``weight`` hold an entry for each distinct term of a query."""

    number: int
    query: np.ndarray
    term: np.ndarray
    weight: np.ndarray


def split_terms(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """How many terms each text has, and all terms in order."""
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    if data is None or not data.size:
        return split_words(texts)
    plain = pa.py_buffer(TERM_BYTES[np.frombuffer(data, np.uint8)])
    return split_words(type(texts).from_buffers(len(texts), offsets, plain, None, 0, texts.offset))


def _blocks(queries: DataFrame) -> Iterator[list[T.Row]]:
    block, size = [], 0
    for row in queries.toLocalIterator():
        block.append(row)
        size += len(row.text or "")
        if size >= BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def _term_counts(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Every document's number of terms ``n``, and how often it holds each term of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            n, terms = split_terms(batch.column(1))
            code = pc.index_in(terms, vocabulary)
            known = code.is_valid()
            key = np.repeat(np.arange(len(n)), n)[known.to_numpy(zero_copy_only=False)] * len(vocabulary)
            found, tf = np.unique(key + code.filter(known).to_numpy(), return_counts=True)
            distinct = np.bincount(found // max(1, len(vocabulary)), minlength=len(n))
            term = pa.array(found % max(1, len(vocabulary)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), listed(term, distinct), listed(pa.array(tf, pa.int32()), distinct)],
                ["doc_id", "n", "term", "tf"],
            )

    return docs.mapInArrow(count, "doc_id bigint, n bigint, term array<int>, tf array<int>")


class _Best:
    """The best documents of each query so far."""

    def __init__(self, queries: int, top: int):
        self.top = top
        self.scores = [np.empty(0, np.int64)] * queries
        self.ids = [np.empty(0, np.int64)] * queries

    def floor(self, query: int) -> int:
        """The least score that can still enter."""
        return max(1, self.scores[query][-1]) if len(self.scores[query]) == self.top else 1

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.floor(query)
        scores, ids = np.append(self.scores[query], scores[good]), np.append(self.ids[query], ids[good])
        order = np.lexsort((ids, -scores))[: self.top]
        self.scores[query], self.ids[query] = scores[order], ids[order]


class Stratum:
    """The documents with one normaliser, and the places where each term occurs in them."""

    def __init__(self, m: int, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, tf: np.ndarray, terms: int):
        self.ids = ids
        order = np.lexsort((-tf, term))
        self.doc = doc[order]
        distinct, which = np.unique(tf[order], return_inverse=True)
        self.impact = (1_000_000_000 * distinct // (1000 * distinct + 20 * m))[which]
        self.begin = np.searchsorted(term[order], np.arange(terms + 1))
        held = np.diff(self.begin) > 0
        self.highest = np.zeros(terms, np.int64)
        # The highest tf comes first, and impacts grow with tf.
        self.highest[held] = self.impact[self.begin[:-1][held]]

    def bounds(self, queries: Queries) -> np.ndarray:
        """What a document here can score at most, for each query."""
        bound = np.zeros(queries.number, np.int64)
        np.add.at(bound, queries.query, queries.weight * self.highest[queries.term])
        return bound

    def scores(self, term: np.ndarray, weight: np.ndarray) -> np.ndarray:
        first, count = self.begin[term], self.begin[term + 1] - self.begin[term]
        at = ranges(first, count)
        total = np.zeros(len(self.ids), np.int64)
        np.add.at(total, self.doc[at], np.repeat(weight, count) * self.impact[at])
        return total


def _strata(batches: list[pa.RecordBatch], terms: int) -> Iterator[Stratum]:
    table = pa.Table.from_batches(batches).combine_chunks()
    ids, m = table["doc_id"].to_numpy(), table["m"].to_numpy()
    held = pc.list_value_length(table["term"]).to_numpy()
    order = np.argsort(m, kind="stable")
    begin = np.cumsum(held) - held
    term, tf = (pc.list_flatten(table[c]).to_numpy().astype(np.int64) for c in ("term", "tf"))
    for docs in np.split(order, np.flatnonzero(np.diff(m[order])) + 1):
        at = ranges(begin[docs], held[docs])
        yield Stratum(int(m[docs[0]]), ids[docs], np.repeat(np.arange(len(docs)), held[docs]), term[at], tf[at], terms)


def _search(index: DataFrame, queries: Queries, terms: int, top: int) -> DataFrame:
    """The best documents of each query in every partition of the index."""
    first = np.searchsorted(queries.query, np.arange(queries.number + 1))

    def visit(batches: list[pa.RecordBatch], best: _Best) -> None:
        strata = list(_strata(batches, terms))
        bounds = np.stack([s.bounds(queries) for s in strata])
        for query in range(queries.number):
            mine = slice(first[query], first[query + 1])
            for number in np.argsort(-bounds[:, query], kind="stable"):
                # At an equal score a smaller id still wins.
                if bounds[number, query] < best.floor(query):
                    break
                best.add(query, strata[number].scores(queries.term[mine], queries.weight[mine]), strata[number].ids)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, waiting, size = _Best(queries.number, top), [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch.column("term").flatten())
            if size >= CHUNK:
                visit(waiting, best)
                waiting, size = [], 0
        if sum(b.num_rows for b in waiting):
            visit(waiting, best)
        found = [len(x) for x in best.scores]
        columns = [np.repeat(np.arange(queries.number), found), np.concatenate(best.ids), np.concatenate(best.scores)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

    return index.mapInArrow(search, "query bigint, doc_id bigint, score bigint")


def _rank_block(docs: DataFrame, block: list[T.Row], item_type: T.DataType, top: int) -> DataFrame:
    spark = docs.sparkSession
    counts, terms = split_terms(pa.array([r.text for r in block], pa.string()))
    vocabulary = pc.unique(terms)
    pairs = np.unique(np.repeat(np.arange(len(block)), counts) * max(1, len(vocabulary)) + pc.index_in(terms, vocabulary).to_numpy())
    index = store(_term_counts(docs, vocabulary))
    total = index.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    with_terms, all_terms = total[0], total[1] or 0
    df = np.zeros(len(vocabulary), np.int64)
    for code, held in index.select(F.explode("term").alias("term")).groupBy("term").count().collect():
        df[code] = held
    weight = np.array([math.floor(1000 * math.log((2 * with_terms + 2) / (2 * x + 1))) for x in df.tolist()], np.int64)
    term = pairs % max(1, len(vocabulary))
    queries = Queries(len(block), pairs // max(1, len(vocabulary)), term, weight[term])
    strata = (
        index.filter((F.size("term") > 0) & F.col("doc_id").isNotNull())
        .withColumn("m", F.expr(f"50 + (50 * n * {with_terms}L) div {max(1, all_terms)}L"))
        .repartitionByRange("m", "doc_id")
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    best = _search(strata, queries, len(vocabulary), top).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    schema = T.StructType([T.StructField("query", T.LongType()), T.StructField("item_id", item_type)])
    items = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(block)], schema)
    return best.join(items, "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """For each row of ``items`` (``item_id``, ``text``), the ``top`` documents of ``docs`` (``doc_id``, ``text``) with the highest scores.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, a whole number
    above 0. Smaller ids come first among equal scores. Fewer documents are
    returned if fewer hold any of the item's terms.

    Texts without terms match nothing and are not counted as documents; missing
    texts are such. Documents without an id count in the statistics but cannot be
    returned. Rows that repeat a document or an item are ranked each for itself.
    Empty tables give an empty result; other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    item_type = items.schema["item_id"].dataType
    found = [_rank_block(docs, block, item_type, top) for block in _blocks(items.select("item_id", "text"))]
    empty = T.StructType([T.StructField("item_id", item_type)])
    if not found:
        return docs.sparkSession.createDataFrame([], empty).selectExpr("item_id", "0 AS rank", "0L AS doc_id", "0L AS score")
    return reduce(DataFrame.unionAll, found)
