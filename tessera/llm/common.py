"""Helpers the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

# ASCII white space, as a character class body for regular expressions and as characters.
WHITE_SPACE_CLASS = r"\x20\x09-\x0D"
WHITE_SPACE = " \t\n\x0b\x0c\r"

# A key is hot when it holds at least this share of all rows, so there are at most 1,000 hot keys.
HOT_SHARE = 0.001


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder once and go on from there.

    Later steps then neither recompute it nor depend on the executors that made it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def attach(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Join to every row the one row that ``groups`` holds for its ``key``.

    ``size`` is the column of ``groups`` that tells how many rows have the key.
    Rows of hot keys stay where they are and meet a broadcast table, which has
    1,000 rows at most by the definition of hot; all other rows are shuffled.
    ``rows`` is read twice, so it should be a stored table.
    """
    hot = groups.filter(F.col(size) >= HOT_SHARE * rows.count())
    return rows.join(F.broadcast(hot), key).unionByName(
        rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(groups, key)
    )


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, for steps whose results take much more memory than their input."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """How many words each text has, and all words in order; ASCII white space parts them, a missing text has none."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, owner = parts.flatten(), pc.list_parent_indices(parts)
    real = pc.not_equal(words, "")
    return np.bincount(owner.filter(real).to_numpy(), minlength=len(texts)), words.filter(real)


def listed(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    """``values`` dealt in order into lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)


def ranges(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The whole numbers from each ``first``, as many as ``counts`` says, one range after the other."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(first - before, counts)
