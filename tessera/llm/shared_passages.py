"""Remove passages that an earlier document already has.

A window is ``WINDOW`` consecutive words of one document. Every window is filed
under its anchor, the least of the hashes of the ``ANCHOR_WORDS``-word sequences in
it. Equal windows have equal anchors, and neighbouring windows mostly share
theirs, so they travel together as one packed piece of text to the task of their
anchor. Sorting the windows there finds the equal ones by their words.

Two things keep this small:

- Anchors that occur in one document only have nothing to find. A first pass over
  anchors alone rules them out, and only the other pieces are cut and sent.
- Very common sequences are anchors only of windows that hold nothing else. So
  the places where a widespread passage begins and ends, with other words before
  or after it in each document, are filed under those other words. The windows
  within the passage are the same everywhere and are combined before they travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import in_parts, listed, ranges, split_words

WINDOW = 50
ANCHOR_WORDS = 12
# A sequence is common if it makes up this share of all words; so there are a million common ones at most.
COMMON_SHARE = 1e-6
# Words that a task counts or sorts at a time.
BLOCK = 1 << 20
FACTOR = np.uint64(0x9E3779B97F4A7C15)
COMMON = np.uint64(1 << 63)


def _sequences(words: pa.Array) -> np.ndarray:
    """A hash for the ``ANCHOR_WORDS`` words from each position on."""
    coded = words.dictionary_encode()
    distinct = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    word = distinct[coded.indices.to_numpy()] if len(words) else np.empty(0, np.uint64)
    size = max(0, len(word) - ANCHOR_WORDS + 1)
    total = np.zeros(size, np.uint64)
    for step in range(ANCHOR_WORDS):
        total = total * FACTOR + word[step : step + size]
    total ^= total >> np.uint64(29)
    total *= FACTOR
    return (total ^ total >> np.uint64(32)) >> np.uint64(1)


def _within(counts: np.ndarray, length: int) -> np.ndarray:
    """Positions from which ``length`` words belong to one text."""
    number = np.maximum(counts - length + 1, 0)
    return ranges(np.cumsum(counts) - counts, number)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of the ``width`` values from each position on."""
    size, span = len(values) - width + 1, 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:size], values[width - span : width - span + size])


def _pieces(words: pa.Array, counts: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and anchor of each piece: neighbouring windows with one anchor."""
    at = _within(counts, WINDOW)
    if not len(at):
        return at, at, np.empty(0, np.uint64)
    order = _sequences(words)
    if len(common):
        order |= COMMON * (common[np.minimum(np.searchsorted(common, order), len(common) - 1)] == order)
    anchor = _least(order, WINDOW - ANCHOR_WORDS + 1)[at]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (anchor[1:] != anchor[:-1])]))
    return at[first], np.diff(np.append(first, len(at))), anchor[first]


def _common_sequences(texts: DataFrame) -> np.ndarray:
    """Hashes of the sequences that occur most, in order.

    A block of words reports the sequences that are common in it. One that is
    common overall is so in some blocks at least.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def report() -> pa.RecordBatch:
            found, times = np.unique(np.concatenate(waiting), return_counts=True)
            often = times >= max(4, COMMON_SHARE * size)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.append(found[often], 0).astype(np.int64)), pa.array(np.append(times[often], size))], ["sequence", "times"]
            )

        for batch in in_parts(batches):
            counts, words = split_words(batch.column(0))
            waiting.append(_sequences(words)[_within(counts, ANCHOR_WORDS)])
            size += len(words)
            if size >= BLOCK:
                yield report()
                waiting, size = [], 0
        if waiting:
            yield report()

    found = texts.select("text").mapInArrow(count, "sequence bigint, times bigint").groupBy("sequence").agg(F.sum("times").alias("times"))
    found = found.persist()
    all_words = found.filter("sequence = 0").select("times").first()
    often = found.filter((F.col("sequence") != 0) & (F.col("times") >= COMMON_SHARE * (all_words[0] if all_words else 0)))
    common = np.sort(np.array([r[0] for r in often.select("sequence").collect()], np.uint64))
    found.unpersist()
    return common


def _anchors(texts: DataFrame, common: np.ndarray) -> DataFrame:
    """The anchors of every text; a text with common ones has one row without anchor for all of them."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            counts, words = split_words(batch.column("text"))
            first, _, anchor = _pieces(words, counts, common)
            owner = np.searchsorted(np.cumsum(counts), first, side="right")
            rare = anchor < COMMON
            row = np.concatenate([owner[rare], np.unique(owner[~rare])])
            anchor = pa.array(np.append(anchor[rare], np.zeros(len(row) - rare.sum(), np.uint64)).astype(np.int64), mask=np.arange(len(row)) >= rare.sum())
            yield pa.RecordBatch.from_arrays([batch.column(c).take(pa.array(row)) for c in ("doc_id", "version")] + [anchor], ["doc_id", "version", "anchor"])

    return texts.mapInArrow(find, "doc_id bigint, version bigint, anchor bigint")


def _cut(texts: DataFrame, common: np.ndarray, packed: bool) -> DataFrame:
    """The pieces whose anchors occur in several documents (column ``anchors``, or common).

    ``packed`` gives each distinct piece of a batch once, with its text and the least and greatest
    id that has it. Otherwise each piece comes with its document and first word.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, rows=2000):
            counts, words = split_words(batch.column("text"))
            first, windows, anchor = _pieces(words, counts, common)
            # Whether an anchor occurs elsewhere does not depend on the document.
            sought = np.isin(anchor, batch.column("anchors").flatten().to_numpy().astype(np.uint64)) | (anchor >= COMMON)
            first, windows, anchor = first[sought], windows[sought], anchor[sought]
            owner = np.searchsorted(np.cumsum(counts), first, side="right")
            length = windows + WINDOW - 1
            piece = pc.binary_join(listed(words.take(pa.array(ranges(first, length))), length), " ")
            docs = batch.column("doc_id").take(pa.array(owner))
            if packed:
                table = pa.table({"anchor": anchor.astype(np.int64), "piece": piece, "doc": docs})
                table = table.group_by(["anchor", "piece"]).aggregate([("doc", "min"), ("doc", "max")])
                yield from table.select(["anchor", "piece", "doc_min", "doc_max"]).rename_columns(["anchor", "piece", "least", "greatest"]).combine_chunks().to_batches()
            else:
                start = pa.array(first - (np.cumsum(counts) - counts)[owner])
                yield pa.RecordBatch.from_arrays(
                    [docs, batch.column("version").take(pa.array(owner)), start, _digests(piece)], ["doc_id", "version", "start", "piece_id"]
                )

    if packed:
        return texts.mapInArrow(cut, "anchor bigint, piece string, least bigint, greatest bigint")
    return texts.mapInArrow(cut, "doc_id bigint, version bigint, start bigint, piece_id binary")


def _digests(pieces: pa.Array) -> pa.Array:
    return pa.array([xxhash.xxh3_128_digest(p) for p in pieces.to_pylist()], pa.binary())


def _equal_windows(table: pa.Table) -> pa.RecordBatch:
    """For the windows of some pieces, the least id that has the same words; only where a greater one has them too.

    ``table`` holds all pieces of its anchors. Neighbouring windows with the same answer share a row.
    """
    # Several batches may have sent the same piece.
    pieces = table.group_by("piece").aggregate([("least", "min"), ("greatest", "max")]).combine_chunks()
    least, greatest = pieces["least_min"].to_numpy(), pieces["greatest_max"].to_numpy()
    counts, words = split_words(pieces["piece"].combine_chunks())
    at = _within(counts, WINDOW)
    # Number all sequences of 1, 2, 4, ... words in sorted order, then those of a whole window.
    name, span = words.dictionary_encode().indices.to_numpy().astype(np.int64), 1
    while 2 * span <= WINDOW:
        name = np.unique(name[:-span] * (len(name) + 1) + name[span:], return_inverse=True)[1]
        span *= 2
    window = np.unique(name[at] * (len(words) + 1) + name[at + WINDOW - span], return_inverse=True)[1]
    owner = np.repeat(np.arange(len(counts)), counts - WINDOW + 1)
    first_doc = np.full(window.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(first_doc, window, least[owner])
    earliest = first_doc[window]
    begins = np.flatnonzero(np.concatenate([[True], (np.diff(owner) != 0) | (np.diff(earliest) != 0)]))
    number, text = np.diff(np.append(begins, len(at))), owner[begins]
    useful = earliest[begins] < greatest[text]
    begins, number, text = begins[useful], number[useful], text[useful]
    offset = at[begins] - (np.cumsum(counts) - counts)[text]
    return pa.RecordBatch.from_arrays(
        [_digests(pieces["piece"].take(pa.array(text))), pa.array(offset), pa.array(number), pa.array(earliest[begins])],
        ["piece_id", "offset", "windows", "earliest"],
    )


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the pieces of each anchor; they come in order of their anchors."""
    waiting, size = [], 0
    for batch in in_parts(batches):
        waiting.append(batch)
        size += batch.column("piece").nbytes
        if size >= 8 * BLOCK:
            # The last anchor may go on in the next batch.
            table = pa.Table.from_batches(waiting)
            anchors = table["anchor"].to_numpy()
            whole = np.searchsorted(anchors, anchors[-1])
            if whole:
                yield _equal_windows(table.slice(0, whole))
            waiting = table.slice(whole).to_batches()
            size = sum(b.column("piece").nbytes for b in waiting)
    if waiting:
        yield _equal_windows(pa.Table.from_batches(waiting))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        counts, words = split_words(batch.column("text"))
        covers = batch.column("covers")
        number = pc.fill_null(pc.list_value_length(covers), 0).to_numpy()
        found = covers.flatten()
        change = np.zeros(len(words) + 1, np.int64)
        begin = np.repeat(np.cumsum(counts) - counts, number)
        np.add.at(change, begin + found.field("first").to_numpy(), 1)
        np.add.at(change, begin + found.field("end").to_numpy(), -1)
        stays = np.cumsum(change)[:-1] == 0
        kept = np.bincount(np.repeat(np.arange(len(counts)), counts)[stays], minlength=len(counts))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts), pa.array(counts - kept), pc.binary_join(listed(words.filter(pa.array(stays)), kept), " ")],
            ["doc_id", "n_words", "n_removed", "kept"],
        )


def remove_shared(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word covered by a window that also starts in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left, with
    one space between them. Windows are judged on the texts as they are given.
    Words are whatever ASCII white space separates, compared unchanged.

    Rows that share an id do not take from each other, and rows without an id
    neither take nor lose words. Missing and empty texts have no words. An empty
    table gives an empty result; other columns are not read.

    A task holds all distinct pieces of an anchor at once. An anchor that is not
    common makes up less than ``COMMON_SHARE`` of all words.
    """
    texts = docs.select(docs[doc_id].cast("bigint").alias("doc_id"), docs[text].alias("text")).withColumn("version", F.xxhash64("text"))
    named = texts.filter("doc_id IS NOT NULL")
    common = _common_sequences(named)
    # Rows without anchor are spread, as they have nothing to compare.
    spread = F.when(F.col("anchor").isNull(), F.pmod("version", F.lit(4096)))
    same = Window.partitionBy("anchor", spread)
    shared = (
        _anchors(named, common)
        .withColumn("elsewhere", F.col("anchor").isNull() | (F.min("doc_id").over(same) < F.max("doc_id").over(same)))
        .filter("elsewhere")
        .groupBy("doc_id", "version")
        .agg(F.collect_set("anchor").alias("anchors"))
    )
    candidates = texts.join(shared, ["doc_id", "version"])
    windows = (
        _cut(candidates, common, packed=True)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_match, "piece_id binary, offset bigint, windows bigint, earliest bigint")
    )
    first = F.col("start") + F.col("offset")
    covers = (
        _cut(candidates, common, packed=False)
        .join(windows, "piece_id")
        .filter("earliest < doc_id")
        .groupBy("doc_id", "version")
        .agg(F.collect_set(F.struct(first.alias("first"), (first + F.col("windows") + WINDOW - 1).alias("end"))).alias("covers"))
    )
    return texts.join(covers, ["doc_id", "version"], "left").mapInArrow(_remove, "doc_id bigint, n_words bigint, n_removed bigint, kept string")
