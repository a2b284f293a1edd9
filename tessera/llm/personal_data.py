"""Find personal data, and the words that would still give it away.

Addresses and numbers are found by their form. A word that keeps turning up
in the same texts as an address or number reveals it even when that is removed. How much
it reveals is estimated from the corpus: the mutual information of the word and
the protected entity, as a share of all the information the entity holds.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import store

KINDS = ("email", "ip", "card", "phone")
TERM = "term"

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A number starts where no digit stands before it, which keeps long runs of digits cheap.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]+")
NOT_DIGIT = re.compile(r"[^0-9]")

# Words a task counts before it hands the counts on.
COUNTED_WORDS = 200_000

# Words a task hands on at a time.
SENT_WORDS = 100_000
# Bits of the filters that keep most rows out of a join; what passes by chance is dropped by the join.
FILTER_BITS = 22
MASK = (1 << FILTER_BITS) - 1
SEED = 42  # of Spark's xxhash64

SPAN = "struct<start: int, end: int, kind: string>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(free, at + 1))


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _is_ip(found: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))


def _is_card(found: str) -> bool:
    digits = NOT_DIGIT.sub("", found)
    return 12 <= len(digits) <= 19 and _passes_luhn(digits)


def _is_phone(found: str) -> bool:
    return 9 <= len(NOT_DIGIT.sub("", found)) <= 15


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of all addresses and numbers, by start and then in the order of ``KINDS``.

    Matches of one kind do not overlap. One that fails the check of its kind is
    dropped, and the search goes on behind it.
    """
    spans = [(start, 0, end) for start, end in _emails(text)]
    for kind, (pattern, holds) in enumerate(((IP, _is_ip), (CARD, _is_card), (PHONE, _is_phone)), 1):
        spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if holds(m[0])]
    return [(start, end, KINDS[kind]) for start, kind, end in sorted(spans)]


def _without(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with its entities blanked out, at the same length."""
    parts, at = [], 0
    for start, end, _ in spans:
        if end > at:
            parts += [text[at:start], "\0" * (end - max(start, at))]
            at = end
    return "".join([*parts, text[at:]])


def _entity_keys(text: str, spans: list[tuple[int, int, str]]) -> list[int]:
    """A number for each different entity, however it is written."""
    keys = set()
    for start, end, kind in spans:
        value = text[start:end].lower() if kind in ("email", "ip") else NOT_DIGIT.sub("", text[start:end])
        keys.add(xxhash.xxh64_intdigest(f"{kind}:{value}") - (1 << 63))
    return sorted(keys)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
    for batch in batches:
        texts = [t.as_py() or "" for t in batch["text"]]
        spans = [find_entities(t) for t in texts]
        keys = pa.array([_entity_keys(t, s) for t, s in zip(texts, spans)], pa.list_(pa.int64()))
        rows = [[{"start": a, "end": b, "kind": k} for a, b, k in s] for s in spans]
        yield pa.record_batch([batch["doc_id"], pa.array(rows, span), keys], ["doc_id", "spans", "entities"])


def _filter_of(keys: DataFrame) -> np.ndarray:
    """Which remainders occur among the numbers in the only column of ``keys``; of fixed size."""
    found = keys.select(F.pmod(F.col(keys.columns[0]), F.lit(MASK + 1)).alias("bit")).distinct().toArrow()
    bits = np.zeros(MASK + 1, bool)
    bits[found["bit"].to_numpy()] = True
    return bits


def _magnitudes(counts: DataFrame, pick: Callable[[str], Column]) -> np.ndarray:
    """The bit length of each count (second column) by the remainder of its number (first column); of fixed size.

    ``pick`` chooses among counts with the same remainder, and 0 stands where there is none.
    """
    number, count = counts.columns
    bits = F.length(F.bin(count)).cast("byte")
    found = counts.groupBy(F.pmod(F.col(number), F.lit(MASK + 1)).cast("int").alias("at")).agg(pick(bits).alias("bits")).toArrow()
    magnitudes = np.zeros(MASK + 1, np.int8)
    magnitudes[found["at"].to_numpy()] = found["bits"].to_numpy()
    return magnitudes


def _companions(rows: DataFrame, entities: np.ndarray, terms: np.ndarray, reach: list[float]) -> DataFrame:
    """The words of every text with each entity in it that they may disclose.

    ``entities`` and ``terms`` tell about how many texts hold them. A word in too many
    texts for an entity, by ``reach``, never discloses it, so the two are not paired.
    ``context`` is equal for copies of a text, while new mentions of the entity differ.
    """
    shared, names = rows.sparkSession.sparkContext.broadcast((entities, terms)), ["entity", "context", "term"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (of_entity, of_term), out = shared.value, ([], [], [])
        for batch in batches:
            for text in (t.as_py() or "" for t in batch["text"]):
                spans = find_entities(text)
                keys = [k for k in _entity_keys(text, spans) if of_entity[k & MASK]]
                words = [w.lower() for w in WORD.findall(_without(text, spans))] if keys else []
                context = xxhash.xxh64_intdigest(" ".join(words)) - (1 << 63)
                # Rare words first, so that those within reach of an entity are the first ones.
                found = sorted((int(of_term[xxhash.xxh64_intdigest(w, SEED) & MASK]), w) for w in set(words))
                found = found[bisect_left(found, (1, "")) :]
                for key in keys:
                    near = [w for _, w in found[: bisect_left(found, (reach[of_entity[key & MASK]] + 1, ""))]]
                    for column, values in zip(out, ([key] * len(near), [context] * len(near), near)):
                        column.extend(values)
                    if len(out[0]) >= SENT_WORDS:
                        yield pa.record_batch([pa.array(c) for c in out], names)
                        out = ([], [], [])
        if out[0]:
            yield pa.record_batch([pa.array(c) for c in out], names)

    return rows.select("text").mapInArrow(run, "entity long, context long, term string")


def _mentions(rows: DataFrame, terms: np.ndarray) -> DataFrame:
    """Every place in every text where a word stands that passes the filter."""
    shared = rows.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            at, out = [], ([], [], [])
            for i, text in enumerate(t.as_py() or "" for t in batch["text"]):
                words = set(WORD.findall(text)) if bits.any() else ()
                hits = {w for w in words if bits[xxhash.xxh64_intdigest(w.lower(), SEED) & MASK]}
                for m in WORD.finditer(_without(text, find_entities(text))) if hits else ():
                    if m[0] in hits:
                        at.append(i)
                        for column, value in zip(out, (m[0].lower(), m.start(), m.end())):
                            column.append(value)
            columns = [pa.array(c, t) for c, t in zip(out, (pa.string(), pa.int32(), pa.int32()))]
            yield pa.record_batch([batch["doc_id"].take(pa.array(at, pa.int64())), *columns], ["doc_id", "term", "start", "end"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {id_type}, term string, start int, end int")


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents each word occurs, added up in parts of bounded size."""
    counts: Counter[str] = Counter()
    for batch in batches:
        for text in (t.as_py() or "" for t in batch["text"]):
            # Words within addresses do not count, here as elsewhere.
            counts.update({w.lower() for w in set(WORD.findall(_without(text, find_entities(text))))})
            if len(counts) >= COUNTED_WORDS:
                yield pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["term", "n"])
                counts.clear()
    yield pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["term", "n"])


def find_personal_data(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", disclosure: float = 0.8, min_contexts: int = 3
) -> DataFrame:
    """Find personal data in every text; returns the id and ``spans`` (start, end, kind), by start.

    Positions count characters, and ends are exclusive. Besides the kinds in
    ``KINDS`` there is ``term``: a word that discloses at least the share
    ``disclosure`` of some entity. With N texts, of which e hold the entity, t
    the word, and b both, that share is log(bN / et) / log(N / e); it is 1 if the
    word never occurs without the entity. Only words that share ``min_contexts``
    different texts with the entity count, so copies of one text prove nothing.
    Such a word is marked wherever it occurs, also in texts without the entity.

    Missing texts are empty and have no spans. Repeated rows get the same spans.
    An empty table gives an empty result, and other columns are not read.
    """
    # Rows with one id may hold different texts, so results are joined by the row's content.
    row = F.struct(F.col(doc_id), F.xxhash64(F.col(doc_id), F.col(text)).alias("content"))
    rows = docs.select(row.alias("doc_id"), F.col(text).alias("text"))
    id_type = f"struct<id: {docs.schema[doc_id].dataType.simpleString()}, content: long>"
    rows = rows.withColumn("doc_id", F.col("doc_id").cast(id_type))
    scanned = store(rows.mapInArrow(_scan, f"doc_id {id_type}, spans array<{SPAN}>, entities array<long>"))
    # An entity in fewer texts cannot have enough contexts.
    entities = scanned.select(F.explode("entities").alias("entity")).groupBy("entity").agg(F.count("*").alias("of_entity"))
    entities = store(entities.filter(F.col("of_entity") >= min_contexts))
    words = rows.mapInArrow(_count_documents, "term string, n long").groupBy("term").agg(F.sum("n").alias("of_term"))
    words = store(words.filter(F.col("of_term") >= min_contexts))
    n_texts = scanned.count()
    # An entity in e of N texts is disclosed only by words in at most N * (e / N) ** disclosure of them. Here e is
    # rounded up to a power of two and the word's count down to one.
    spare = (1 - disclosure) * math.log2(max(n_texts, 1))
    reach = [math.floor(1 + spare + disclosure * bits + 1e-6) for bits in range(65)]
    pairs = (
        _companions(rows, _magnitudes(entities, F.max), _magnitudes(words.select(F.xxhash64("term"), "of_term"), F.min), reach)
        .groupBy("entity", "term")
        .agg(F.count("*").alias("of_both"), F.countDistinct("context").alias("contexts"))
        .filter(F.col("contexts") >= min_contexts)
    )
    total = F.lit(float(n_texts))
    shared = F.log(F.col("of_both") * total / (F.col("of_entity") * F.col("of_term")))
    telling = store(
        pairs.join(entities, "entity")
        .join(words, "term")
        .filter((F.col("of_entity") < total) & (shared >= disclosure * F.log(total / F.col("of_entity"))))
        .select("term")
        .distinct()
    )
    terms = (
        _mentions(rows, _filter_of(telling.select(F.xxhash64("term"))))
        .join(telling, "term", "left_semi")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("start", "end", F.lit(TERM).alias("kind"))).alias("terms"))
    )
    order = F.array(*(F.lit(k) for k in (*KINDS, TERM)))

    def place(span: Column) -> Column:
        return F.struct(span["start"], F.array_position(order, span["kind"]))

    def by_start(a: Column, b: Column) -> Column:
        return F.when(place(a) < place(b), -1).when(place(a) > place(b), 1).otherwise(0)

    both = F.when(F.col("terms").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", "terms"), by_start))
    return scanned.select("doc_id", "spans").join(terms, "doc_id", "left").select(F.col("doc_id.id").alias(doc_id), both.alias("spans"))


def sanitised(text: Column, spans: Column) -> Column:
    """The text without its personal data.

    Addresses and numbers are generalised to their kind, as in ``[email]``, and
    telling words are removed. Where spans overlap, the first one counts.
    """

    @F.pandas_udf("string")
    def run(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([_replace(t or "", s if s is not None else []) for t, s in zip(texts, found)], dtype=object)

    return run(text, spans)


def _replace(text: str, spans: list[dict]) -> str:
    parts, at = [], 0
    for span in spans:
        if span["start"] >= at:
            parts += [text[at : span["start"]], "" if span["kind"] == TERM else f"[{span['kind']}]"]
            at = span["end"]
    return "".join([*parts, text[at:]])
