"""Score documents by how much better a target language model predicts them than a background model.

Both models are interpolated bigram models with the same vocabulary, which is
every word that occurs. The score is the difference of the two cross-entropies
per word: negative for documents that resemble the target. A document's own words
are left out of the models that score it.

Documents are dealt into blocks. Each block counts its distinct words and pairs
once, the counts of all blocks are added up by key, and every block gets back the
totals of its own keys. So no table of all words is ever in one place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import in_parts

# Weight of the pair estimate against the word estimate.
PAIR_WEIGHT = 0.7
# Bytes of text in a block, on average.
BLOCK = 1 << 22
# Keys are added up in this many shards for every SHARDED bytes of text.
SHARDS = 1024
SHARDED = 1 << 35
MIX = np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """The words of some texts in order, and the keys under which they are counted.

    The first key is empty and stands for all words, and for the beginning of a
    text. Then come the distinct words, and then the distinct pairs of a word with
    the one before it, with a space between them.
    """

    owner: np.ndarray
    before: np.ndarray
    word: np.ndarray
    pair: np.ndarray
    keys: pa.Array
    hashes: np.ndarray


def _split(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """All words in lower case, and the text each belongs to."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words, owner = parts.flatten(), pc.list_parent_indices(parts)
    real = pc.not_equal(words, "")
    return owner.filter(real).to_numpy(), words.filter(real)


def words_of(texts: pa.Array) -> Words:
    """Number the words and pairs of ``texts`` by first occurrence."""
    owner, words = _split(texts)
    coded = words.dictionary_encode()
    names = pa.concat_arrays([pa.array([""], words.type), coded.dictionary])
    word = coded.indices.to_numpy().astype(np.int64) + 1
    before = np.append(0, word[:-1])[: len(word)]
    before[np.flatnonzero(np.diff(owner, prepend=-1))] = 0
    pairs = pa.array(before * len(names) + word).dictionary_encode()
    first, second = np.divmod(pairs.dictionary.to_numpy(), len(names))
    keys = pc.binary_join_element_wise(names.take(pa.array(first)), names.take(pa.array(second)), " ")
    # These only deal the keys out; keys with equal hashes stay apart.
    hashes = pd.util.hash_array(names.to_numpy(zero_copy_only=False), categorize=False)
    hashes = np.append(hashes, (hashes[first] * np.uint64(3) + hashes[second]) * MIX >> np.uint64(20))
    pair = pairs.indices.to_numpy().astype(np.int64) + len(names)
    return Words(owner, before, word, pair, pa.concat_arrays([names, keys]), hashes)


def _by_shard(words: Words, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts keys of the same shard side by side, and the shard of each key in that order."""
    shard = (words.hashes % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    return order, shard[order]


def _column(table: pa.Table, name: str) -> pa.Array:
    return pa.concat_arrays(table[name].chunks) if table[name].num_chunks else pa.array([], table[name].type)


def _pack(counts: np.ndarray) -> bytes:
    return zlib.compress(counts.astype(np.int64).tobytes(), 1)


def _unpack(packed: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(zlib.decompress(p) for p in packed.to_pylist()), np.int64).reshape(-1, 2)


def _add_up(rows: pa.Table) -> pa.Table:
    """Replace the counts that the blocks have for their keys by the totals over all blocks."""
    lists = [zlib.decompress(k).decode().split("\n") for k in rows["keys"].to_pylist()]
    ends = np.cumsum([len(keys) for keys in lists])
    code = pa.concat_arrays([pa.array(keys, pa.string()) for keys in lists]).dictionary_encode().indices.to_numpy()
    counts = _unpack(rows["counts"])
    totals = np.stack([np.bincount(code, counts[:, model]) for model in (0, 1)], axis=1)[code]
    packed = [_pack(part) for part in np.split(totals, ends[:-1])]
    return pa.table({"block": rows["block"], "shard": rows["shard"], "totals": pa.array(packed, pa.binary())})


def _own_counts(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word, how often its own text has it, its pair and the word before it (all words, at the beginning)."""

    def count(keys: np.ndarray) -> np.ndarray:
        _, which, times = np.unique(words.owner * len(words.keys) + keys, return_inverse=True, return_counts=True)
        return times[which]

    word = count(words.word)
    before = np.append(0, word[:-1])[: len(word)]
    return word, count(words.pair), np.where(words.before == 0, np.bincount(words.owner)[words.owner] if len(word) else 0, before)


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches, 2000):
        yield pa.record_batch([_split(batch[0])[1].unique()], ["word"])


def score(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cross-entropy of every text under a model of ``target`` and one of all ``docs``.

    ``target`` holds texts of its own or, without the column ``text``, the ids of
    those ``docs`` that are the target. Returns the id, ``n_words``,
    ``target_loss``, ``background_loss`` (both in nats per word) and
    ``difference``, the first minus the second; the lower, the more the text
    resembles the target. Words are split at white space, without regard to the
    case of A to Z.

    Missing texts and texts without words have no loss: ``n_words`` is 0 and the
    other columns are null. With an empty target all words are equally likely.
    Repeated rows of ``docs`` and of texts in ``target`` count and are scored each.
    An empty table gives an empty result, and other columns are not read.

    Copies of a text are texts of their own: one is scored by what the others say.
    """
    id_type = docs.schema[doc_id].dataType
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.lit(True).alias("scored"))
    chosen = target.select(F.col(doc_id).cast(id_type).alias("id"))
    if text in target.columns:
        texts = texts.union(target.select(F.col(doc_id).cast(id_type), F.col(text), F.lit(False)))
        chosen = chosen.filter(F.lit(False))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    vocabulary = texts.select("text").mapInArrow(_distinct_words, "word string").distinct().count()
    blocks, shards = 1 + size // BLOCK, SHARDS * (1 + size // SHARDED)

    def count(rows: pa.Table, chosen: pa.Table) -> pa.Table:
        block, rows = (rows if len(rows) else chosen)["block"][0], rows.sort_by("text")
        words = words_of(_column(rows, "text"))
        scored = _column(rows, "scored").to_numpy(zero_copy_only=False)
        wanted = pc.is_in(_column(rows, "id"), value_set=_column(chosen, "id"), skip_nulls=True).to_numpy(zero_copy_only=False)
        # Every word counts as itself, as part of a pair and among all words.
        key, owner = np.concatenate([words.word, words.pair, 0 * words.word]), np.tile(words.owner, 3)
        counts = np.stack([np.bincount(key, of[owner], len(words.keys)) for of in (wanted | ~scored, scored)], axis=1)
        order, shard = _by_shard(words, shards)
        starts = np.flatnonzero(np.diff(shard, prepend=-1))
        keys, ends = words.keys.take(pa.array(order)), np.append(starts[1:], len(order))
        lists = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(starts, len(order)), pa.int32()), keys), "\n")
        packed = [_pack(counts[order[a:b]]) for a, b in zip(starts, ends)]
        return pa.table(
            {
                "block": pa.array([block.as_py()] * len(starts), pa.int64()),
                "shard": pa.array(shard[starts]),
                "keys": pa.array([zlib.compress(k.encode(), 1) for k in lists.to_pylist()], pa.binary()),
                "counts": pa.array(packed, pa.binary()),
            }
        )

    def losses(rows: pa.Table, totals: pa.Table) -> pa.Table:
        # Equal texts may change places, but the keys come in the same order as when they were counted.
        rows = rows.sort_by("text")
        words = words_of(_column(rows, "text"))
        # Ids of target documents come under shard -1.
        is_id = pc.equal(totals["shard"], -1)
        members = pc.is_in(rows["id"].cast("string"), value_set=_column(totals.filter(is_id), "totals").cast("string"), skip_nulls=True)
        seen = np.zeros((len(words.keys), 2))
        seen[_by_shard(words, shards)[0]] = _unpack(totals.filter(pc.invert(is_id)).sort_by("shard")["totals"])
        own_word, own_pair, own_before = _own_counts(words)
        n = np.bincount(words.owner, minlength=len(rows))
        sums = []
        for total, counted in zip(seen.T, (members.to_numpy().astype(int), np.ones(len(rows), int))):
            in_model = counted[words.owner]
            given = (total[words.pair] - in_model * own_pair) / np.maximum(total[words.before] - in_model * own_before, 1)
            alone = (total[words.word] - in_model * own_word + 1) / (total[0] - (in_model * n[words.owner]) + vocabulary)
            sums.append(np.bincount(words.owner, -np.log(PAIR_WEIGHT * given + (1 - PAIR_WEIGHT) * alone), len(rows)))
        per_word = [pa.array(s / np.maximum(n, 1), mask=n == 0) for s in (*sums, sums[0] - sums[1])]
        result = pa.table([rows["id"], pa.array(n.astype(np.int64)), *per_word], [doc_id, *columns])
        return result.filter(rows["scored"])

    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")
    texts, chosen = texts.select(block, "id", "text", "scored"), chosen.select(block, "id")
    counted = texts.groupBy("block").cogroup(chosen.groupBy("block"))
    counted = counted.applyInArrow(count, "block long, shard long, keys binary, counts binary")
    totals = counted.groupBy("shard").applyInArrow(_add_up, "block long, shard long, totals binary")
    ids = chosen.select("block", F.lit(-1).cast("long").alias("shard"), F.col("id").cast("string").cast("binary").alias("totals"))
    totals = totals.unionByName(ids)
    columns = ["n_words", "target_loss", "background_loss", "difference"]
    schema = docs.select(doc_id).schema.add("n_words", "long")
    for name in columns[1:]:
        schema = schema.add(name, "double")
    return texts.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(losses, schema)
