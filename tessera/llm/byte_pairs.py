"""Byte-level BPE: texts to token ids by ranked merges, and back.

A text is cut into words by a fixed pattern, and each word is encoded on its
own. Words repeat, so a task folds the merges once per distinct word and looks
up the rest.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import in_parts

# Contractions, then runs of letters, of digits and of other characters with at
# most one leading space, then white space; the last space stays with the next word.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Distinct words a task remembers; it starts anew beyond that, which changes no result.
REMEMBERED_WORDS = 200_000
# Words of more bytes are merged one by one, in time that grows with their length, not its square.
LONG_WORD = 100
# Characters of text whose words are looked up together.
CHUNK = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: per line a token in base64 and its rank, which is its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merger:
    """Encodes words by folding the merges over many of them at once.

    Tokens are known by their rank. A sorted table tells which two neighbours
    join to which token; it holds every way to cut a token into two others.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.none = len(ranks)
        joins = sorted(
            (ranks[token[:at]] << 32 | ranks[token[at:]], rank)
            for token, rank in ranks.items()
            for at in range(1, len(token))
            if token[:at] in ranks and token[at:] in ranks
        )
        self.neighbours, self.joined = (np.array(column, np.int64) for column in zip(*joins or [(-1, self.none)]))
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each two neighbours form, or ``none``."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.neighbours, wanted), len(self.neighbours) - 1)
        return np.where(self.neighbours[at] == wanted, self.joined[at], self.none)

    def encode(self, words: list[str]) -> dict[str, bytes]:
        """Token ids of each word, as packed little-endian 32-bit numbers."""
        done, by_length = {}, {}
        for word in words:
            data = word.encode()
            if data in self.ranks:
                done[word] = self.ranks[data].to_bytes(4, "little")
            elif len(data) > LONG_WORD:
                done[word] = np.array(merge_long(data, self.ranks), "<u4").tobytes()
            else:
                by_length.setdefault(len(data), []).append((word, data))
        for length, group in by_length.items():
            letters = np.frombuffer(b"".join(data for _, data in group), np.uint8).reshape(-1, length)
            for at, ids in self._fold(self.bytes[letters]):
                width = 4 * ids.shape[1]
                packed = ids.astype("<u4").tobytes()
                done.update((group[i][0], packed[n * width : (n + 1) * width]) for n, i in enumerate(at.tolist()))
        return done

    def _fold(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Join the neighbours of lowest rank, leftmost first, in every row; yield rows once none can be joined."""
        at = np.arange(len(ids))
        ranks = self.join(ids[:, :-1], ids[:, 1:])
        while len(at) and ids.shape[1] > 1:
            place = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(at)), place]
            going = lowest < self.none
            if not going.all():
                yield at[~going], ids[~going]
                at, ids, ranks, place, lowest = (x[going] for x in (at, ids, ranks, place, lowest))
            row, width = np.arange(len(at)), ids.shape[1] - 1
            ids[row, place] = lowest
            ids = ids[np.arange(width + 1) != place[:, None] + 1].reshape(len(at), width)
            ranks = ranks[np.arange(width) != place[:, None]].reshape(len(at), width - 1)
            # Only the pairs on either side of the new token have changed.
            for left in (place - 1, place):
                some = (left >= 0) & (left < width - 1)
                r, c = row[some], left[some]
                ranks[r, c] = self.join(ids[r, c], ids[r, c + 1])
        if len(at):
            yield at, ids


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges for one long word, with the candidates in a heap and the pieces in a linked list."""
    end = list(range(1, len(word) + 1))  # where the piece that starts here ends; 0 once it was joined to the left
    before = list(range(-1, len(word)))
    heap = [(rank, i, i + 2) for i in range(len(word) - 1) if (rank := ranks.get(word[i : i + 2])) is not None]
    heapify(heap)

    def offer(start: int) -> None:
        if start >= 0 and end[start] < len(word):
            stop = end[end[start]]
            if (rank := ranks.get(word[start:stop])) is not None:
                heappush(heap, (rank, start, stop))

    while heap:
        _, start, stop = heappop(heap)
        middle = end[start]
        # A candidate is stale once one of its two pieces has changed.
        if not middle or middle >= len(word) or end[middle] != stop:
            continue
        end[start], end[middle] = stop, 0
        before[stop] = start
        offer(start)
        offer(before[start])
    ids, at = [], 0
    while at < len(word):
        ids.append(ranks[word[at : end[at]]])
        at = end[at]
    return ids


def _encoded(texts: Iterator[str], merger: Merger, known: dict[str, bytes], words: regex.Pattern) -> Iterator[bytes]:
    """Token ids of each text. ``known`` keeps the words of earlier texts."""
    while part := list(_some(texts)):
        found = [words.findall(text) for text in part]
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        known.update(merger.encode(list(set(chain.from_iterable(found)) - known.keys())))
        yield from (b"".join(map(known.__getitem__, text)) for text in found)


def _some(texts: Iterator[str]) -> Iterator[str]:
    size = 0
    for text in texts:
        yield text
        size += len(text)
        if size >= CHUNK:
            return


def encode(
    docs: DataFrame, ranks: dict[bytes, int], doc_id: str = "doc_id", text: str = "text", pattern: str = WORD_PATTERN
) -> DataFrame:
    """Encode every text; returns the id column and ``tokens``, the ids as packed little-endian 32-bit numbers.

    ``ranks`` must hold all 256 single bytes, so that any text can be encoded.
    Strings that look like special tokens are ordinary text. Missing and empty
    texts have no tokens. Repeated rows are encoded each, an empty table gives an
    empty result, and other columns of ``docs`` are not read.
    """
    # The vocabulary is a file of fixed size, whatever the corpus.
    shared = docs.sparkSession.sparkContext.broadcast(Merger(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger, known, words = shared.value, {}, regex.compile(pattern)
        for batch in in_parts(batches):
            tokens = _encoded((t.as_py() or "" for t in batch[1]), merger, known, words)
            yield pa.record_batch([batch[0], pa.array(tokens, pa.binary())], [doc_id, "tokens"])

    rows = docs.select(F.col(doc_id), F.col(text).alias("text to encode"))
    return rows.mapInArrow(run, rows.select(doc_id).schema.add("tokens", "binary"))


def decode(encoded: DataFrame, ranks: dict[bytes, int], tokens: str = "tokens") -> DataFrame:
    """Add ``decoded``, the bytes whose encoding ``tokens`` holds: the tokens' own bytes, one after the other."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    at = encoded.columns.index(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = {rank: piece for piece, rank in shared.value.items()}
        for batch in in_parts(batches):
            texts = [b"".join(map(pieces.__getitem__, np.frombuffer(t, "<u4").tolist())) for t in batch[at].to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, encoded.select("*").schema.add("decoded", "binary"))
