"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Two 64-bit fingerprints with at most four different bits differ in at most
four of their eight bytes, so at least four bytes agree position by position.
An inverted index over byte positions finds the pairs, and counting the shared
bytes rules out most of them before the bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import attach, store
from tessera.llm.components import smallest_reachable

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
# Bytes that two linked fingerprints share at least.
MIN_SHARED_BYTES = 8 - MAX_BITS
# Fingerprints of one posting list that a task compares at a time.
BLOCK = 4096
# Lists up to this length are compared all at once, longer ones one by one.
SHORT_LIST = 64


def _index_positions() -> list[tuple[int, int, int]]:
    """Triples of byte positions such that any four positions contain one of them.

    The positions form a ring of three sets; the triples lie within a set, or
    have two positions in a set and one in the next.
    """
    kind = [0, 0, 0, 1, 1, 1, 2, 2]
    wanted = {(i, i, i) for i in range(3)} | {tuple(sorted((i, i, (i + 1) % 3))) for i in range(3)}
    return [t for t in combinations(range(8), 3) if tuple(sorted(kind[p] for p in t)) in wanted]


INDEX_POSITIONS = _index_positions()


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, as an unsigned 64-bit number.

    A bit is 1 if more than half of the shingle hashes have it. A text with
    fewer words than a shingle counts as one shingle, one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    count = max(1, len(words) - shingle_words + 1)
    starts, ends = (ends - lengths)[:count].tolist(), ends[-count:].tolist()
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)], np.uint64)
    ones = np.zeros(64, np.int64)
    for part in range(0, count, 65536):
        bits = np.unpackbits(hashes[part : part + 65536].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch["text"]), np.uint64, batch.num_rows)
        yield pa.record_batch([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "print"])


def _links_of_list(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever is connected within a list, at most one per member.

    Each reached member is compared with those not reached yet, so a list of
    near copies of one text is done after a few steps.
    """
    rest = np.arange(len(prints))
    sources, targets = [], []
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = _close(prints[at] ^ prints[rest], max_bits)
            found = rest[near]
            sources.append(np.full(len(found), at))
            targets.append(found)
            queue.extend(found.tolist())
            rest = rest[~near]
    return np.concatenate(sources or [rest]), np.concatenate(targets or [rest])


def _close(difference: np.ndarray, max_bits: int) -> np.ndarray:
    """Count the shared bytes first; of the pairs with enough, compare the bits."""
    shared = (difference.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    near = shared >= 8 - max_bits
    near[near] = np.bitwise_count(difference[near]) <= max_bits
    return near


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows that have the same ``cell``; the rows arrive in that order."""
    kept = None
    for batch in batches:
        rows = [np.asarray(batch[c]) for c in ("cell", "print", "first_id")]
        if kept is not None:
            rows = [np.concatenate(pair) for pair in zip(kept, rows)]
        # The last cell may go on in the next batch.
        done = int(np.searchsorted(rows[0], rows[0][-1]))
        kept = [c[done:] for c in rows]
        yield from _links_of_cells(*(c[:done] for c in rows), max_bits)
    if kept is not None:
        yield from _links_of_cells(*kept, max_bits)


def _links_of_cells(cell: np.ndarray, prints: np.ndarray, ids: np.ndarray, max_bits: int) -> Iterator[pa.RecordBatch]:
    if not len(cell):
        return
    prints = np.ascontiguousarray(prints).view(np.uint64)
    _, starts, sizes = np.unique(cell, return_index=True, return_counts=True)
    size_at = np.repeat(sizes, sizes)
    pairs = []
    for step in range(1, SHORT_LIST):
        left = np.flatnonzero((cell[:-step] == cell[step:]) & (size_at[step:] <= SHORT_LIST))
        if not len(left):
            break
        left = left[_close(prints[left] ^ prints[left + step], max_bits)]
        pairs.append((left, left + step))
    for start, size in zip(starts[sizes > SHORT_LIST], sizes[sizes > SHORT_LIST]):
        a, b = _links_of_list(prints[start : start + size], max_bits)
        pairs.append((a + start, b + start))
    a, b = (np.concatenate(side) for side in zip(*pairs)) if pairs else (starts[:0], starts[:0])
    yield pa.record_batch([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])


def near_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Group documents that are connected by fingerprints with at most ``max_bits`` different bits.

    Returns one row per row of ``docs``: its id, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id in its group. ``max_bits`` can
    be 0 to 4, the range the index guarantees.

    Equal fingerprints are merged first, so copies cost nothing further. Each
    remaining fingerprint enters one posting list per triple of byte positions;
    any linked pair meets in at least one list. Lists of one are dropped, and
    lists longer than a block are split into pairs of blocks that together cover
    every pair. A task returns links that connect its members, not all pairs.

    Missing texts are empty; texts without words have fingerprint 0, which links
    like any other. An empty table gives an empty result, and other columns of
    ``docs`` are not read.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")
    prints = store(
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
            lambda batches: _fingerprints(batches, shingle_words), "doc_id long, print long"
        )
    )
    distinct = store(prints.groupBy("print").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("rows")))
    links = store(_linked(distinct, max_bits))
    groups = (
        distinct.join(smallest_reachable(links).withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("print", "rows", F.coalesce("component", "first_id").alias("component_id"))
    )
    return attach(prints, store(groups), "print", "rows").select(
        F.col("doc_id").alias(doc_id), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def _linked(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links between the first documents of close fingerprints."""
    byte = [F.shiftrightunsigned("print", 8 * p).bitwiseAND(F.lit(255)) for p in range(8)]
    lists = F.array(
        *(
            F.lit(n << 24) + F.shiftleft(byte[a], 16) + F.shiftleft(byte[b], 8) + byte[c]
            for n, (a, b, c) in enumerate(INDEX_POSITIONS)
        )
    )
    postings = distinct.select("print", "first_id", F.explode(lists).alias("list"))
    sizes = postings.groupBy("list").agg(F.count("*").alias("size")).filter("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK)
    own = F.pmod(F.xxhash64("print"), blocks)
    cells = (
        postings.join(sizes, "list")
        .select("list", "print", "first_id", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select(
            F.xxhash64("list", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "print", "first_id"
        )
    )
    return (
        cells.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(lambda batches: _links(batches, max_bits), "a long, b long")
        .distinct()
    )
