"""Find stretches of a text that repeat with a fixed period, and cut them down to one period.

A run is a stretch of words in which words ``period`` apart are equal. It is at
least ``MIN_PERIODS`` periods and ``MIN_LENGTH`` words long, its period is the
smallest possible, and no word beside it continues it.

For every period a grid of positions is tried; it is so fine that each run
contains a grid point with ``PROBE`` matching words after it. From there a
common-prefix index tells how far the run reaches to both sides. The index sorts
only the suffixes at positions of a difference cover: from any two positions, the
same few steps lead to two sorted suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tessera.llm.common import in_parts, listed, split_words

MIN_LENGTH = 24
MIN_PERIODS = 3
# Any two positions reach this cover of the residues modulo 7 with one common shift.
CYCLE = 7
COVER = (0, 1, 3)
# Words after a grid point that must match before the index is asked.
PROBE = 8

SCHEMA = "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
SHIFT = np.array(
    [
        [next(s for s in range(CYCLE) if (a + s) % CYCLE in COVER and (a + gap + s) % CYCLE in COVER) for gap in range(CYCLE)]
        for a in range(CYCLE)
    ]
)


def _names(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Number the distinct pairs in their order."""
    return np.unique(first * (second.max() + 1) + second, return_inverse=True)[1]


class CommonPrefixes:
    """Answers how many words agree from two positions of a sequence on."""

    def __init__(self, words: np.ndarray):
        # Unique values at the end stop every comparison.
        self.words = np.concatenate([words, words.max(initial=0) + 1 + np.arange(2 * CYCLE)])
        size = len(words) + 1
        place = np.flatnonzero(np.isin(np.arange(size) % CYCLE, COVER))
        self.index = np.zeros(size, np.int64)
        self.index[place] = np.arange(len(place))
        name = self.words[place]
        for step in range(1, CYCLE):
            name = _names(name, self.words[place + step])
        levels, span = [(CYCLE, name)], CYCLE
        while name.max() + 1 < len(place):
            ahead = place + span
            inside = ahead < size
            name = _names(name, np.where(inside, name[self.index[np.where(inside, ahead, 0)]] + 1, 0))
            span *= 2
            levels.append((span, name))
        self.rank = name
        order = np.argsort(name)
        self.table = self._minima(self._neighbours(place[order[:-1]], place[order[1:]], levels))

    def _neighbours(self, a: np.ndarray, b: np.ndarray, levels: list[tuple[int, np.ndarray]]) -> np.ndarray:
        """Words that suffixes next to each other in sorted order share."""
        length = np.zeros(len(a), np.int64)
        for span, name in reversed(levels):
            length += span * (name[self.index[a + length]] == name[self.index[b + length]])
        return length + self._compare(a + length, b + length, np.full(len(a), CYCLE))

    @staticmethod
    def _minima(values: np.ndarray) -> np.ndarray:
        """Row k holds the minimum of the 2**k values from each position on."""
        table, width = [values], 1
        while 2 * width <= len(values):
            last = table[-1].copy()
            last[:-width] = np.minimum(last[:-width], last[width:])
            table.append(last)
            width *= 2
        return np.stack(table)

    def _compare(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Matching words from ``a`` and ``b`` on, up to ``limit``."""
        length, going = np.zeros(len(a), np.int64), np.ones(len(a), bool)
        for step in range(limit.max(initial=0)):
            going &= (step < limit) & (self.words[a + step * going] == self.words[b + step * going])
            length += going
        return length

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Matching words from each ``a`` and ``b`` on; the two must differ."""
        shift = SHIFT[a % CYCLE, (b - a) % CYCLE]
        length = self._compare(a, b, shift)
        on = np.flatnonzero(length == shift)
        one, two = (self.rank[self.index[(x + shift)[on]]] for x in (a, b))
        low, high = np.minimum(one, two), np.maximum(one, two)
        level = np.frexp(high - low)[1] - 1
        length[on] += np.minimum(self.table[level, low], self.table[level, high - (1 << level)])
        return length


def _grid_hits(words: np.ndarray, owner: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and periods at which a run may be; texts come longest first, with one mark after each."""
    ends = np.cumsum(counts + 1)
    places, periods = [], []
    for period in range(1, int(counts.max(initial=0)) // MIN_PERIODS + 1):
        # Texts long enough for this period; a run has this many matches in a row.
        end = ends[np.searchsorted(-counts, -max(MIN_LENGTH, MIN_PERIODS * period), side="right") - 1]
        matches = max(MIN_LENGTH - period, (MIN_PERIODS - 1) * period)
        step = (matches + 1) // 2
        at = np.flatnonzero(words[: end - period : step] == words[period:end:step]) * step
        at = at[at + period + PROBE <= end]
        for ahead in range(1, PROBE):
            if not len(at):
                break
            at = at[words[at + ahead] == words[at + ahead + period]]
        at = at[owner[at] == owner[at + period]]
        places.append(at)
        periods.append(np.full(len(at), period))
    return np.concatenate([np.empty(0, np.int64), *places]), np.concatenate([np.empty(0, np.int64), *periods])


def _runs(words: np.ndarray, owner: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run, in order of start and then period."""
    if counts.max(initial=0) < MIN_LENGTH:
        return (np.empty(0, np.int64),) * 3
    place, period = _grid_hits(words, owner, counts)
    if not len(place):
        return place, place, period
    # Only texts with a hit are indexed.
    used = np.zeros(len(counts), bool)
    used[owner[place]] = True
    kept = np.flatnonzero(used[owner])
    at = np.searchsorted(kept, place)
    ahead = CommonPrefixes(words[kept]).of(at, at + period)
    last = len(kept)
    back = CommonPrefixes(words[kept][::-1]).of(last - at, last - at - period)
    start, length = place - back, back + period + ahead
    long = length >= np.maximum(MIN_LENGTH, MIN_PERIODS * period)
    start, length, period = start[long], length[long], period[long]
    # Multiples of a period give the same stretch: the smallest counts.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    first = np.ones(len(start), bool)
    first[1:] = (np.diff(start) != 0) | (np.diff(length) != 0)
    start, length, period = start[first], length[first], period[first]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _find(batch: pa.RecordBatch) -> pa.RecordBatch:
    ids, texts = batch.column(0), batch.column(1)
    order = np.argsort(-split_words(texts)[0], kind="stable")
    ids, (counts, spoken) = ids.take(pa.array(order)), split_words(texts.take(pa.array(order)))
    first = np.cumsum(counts + 1) - counts - 1
    owner = np.repeat(np.arange(len(counts)), counts + 1)
    codes = spoken.dictionary_encode().indices.to_numpy()
    # A mark of its own after each text.
    is_word = np.ones(len(owner), bool)
    is_word[first + counts] = False
    words = np.empty(len(owner), np.int64)
    words[is_word] = codes
    words[~is_word] = codes.max(initial=0) + 1 + np.arange(len(counts))
    start, length, period = _runs(words, owner, counts)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    stays = (np.cumsum(change)[:-1] == 0)[is_word]
    text_of = owner[start]
    runs = pa.StructArray.from_arrays(
        [pa.array(x, pa.int64()) for x in (start - first[text_of], length, period)], ["start", "length", "period"]
    )
    left = np.bincount(owner[is_word][stays], minlength=len(counts))
    return pa.RecordBatch.from_arrays(
        [
            ids,
            pa.array(counts, pa.int64()),
            listed(runs, np.bincount(text_of, minlength=len(counts))),
            pc.binary_join(listed(spoken.filter(pa.array(stays)), left), " "),
        ],
        ["doc_id", "n_words", "runs", "collapsed"],
    )


def _find_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return map(_find, in_parts(batches))


def find_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """List the periodic runs of every text, and the text with each run cut to its first period.

    Returns ``doc_id``, ``n_words``, ``runs`` (start as word number from 0, length
    and period, in order of start and period) and ``collapsed``, the kept words
    with one space between them. A word stays unless a run contains it after that
    run's first period. Words are whatever ASCII white space separates.

    Every row gives one row, whatever its id: rows with missing or repeated ids
    are not merged. Missing and empty texts have no words and no runs. An empty
    table gives an empty result; other columns are not read.
    """
    return docs.select(docs[doc_id].cast("bigint").alias("doc_id"), docs[text].alias("text")).mapInArrow(_find_all, SCHEMA)
