"""Shared passages, ranked search and periodic runs against brute force over small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tessera.llm import jobs, lexical_search, periodic_runs, shared_passages

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Extra columns with names that the operators use themselves.
COLUMNS = "doc_id bigint, text string, version int, m int, anchor string"


def table(spark, rows):
    return spark.createDataFrame([(*r, 7, None, "x") for r in rows], COLUMNS).repartition(3)


def without_earlier(rows):
    """Words left of each text, by comparing all windows."""
    first: dict = {}
    split = [(d, (t or "").split()) for d, t in rows]
    for d, words in split:
        for i in range(len(words) - 49 if d is not None else 0):
            key = tuple(words[i : i + 50])
            first[key] = min(d, first.get(key, d))
    for d, words in split:
        gone = set()
        for i in range(len(words) - 49 if d is not None else 0):
            if first[tuple(words[i : i + 50])] < d:
                gone |= set(range(i, i + 50))
        yield d, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_documents():
    pick = random.Random(3)
    words = lambda n: [f"w{pick.randrange(400)}" for _ in range(n)]
    passages = [words(n) for n in (50, 51, 90, 300)]
    rows = []
    for d in range(120):
        text = words(pick.randrange(60))
        for _ in range(pick.randrange(3)):
            text += pick.choice(passages)[pick.randrange(3) :] + words(pick.randrange(4))
        rows.append((d, "\t".join(text)))
    # The same passage in most documents, with other words around it.
    rows += [(d, " ".join(words(5) + passages[2] + words(5))) for d in range(200, 500)]
    rows += [(600, "again " * 500), (601, "again " * 70), (602, None), (603, ""), (604, " \n"), (None, rows[-1][1]), (None, None)]
    return rows + [rows[5], rows[5], (5, " ".join(passages[3]))]


def test_shared_passages_equal_brute_force(spark, monkeypatch):
    # Small blocks, so that anchors go on from one to the next.
    monkeypatch.setattr(shared_passages, "BLOCK", 200)
    rows = made_up_documents()
    found = [tuple(r) for r in shared_passages.remove_shared(table(spark, rows)).collect()]
    assert sorted(found, key=str) == sorted(without_earlier(rows), key=str)


def test_common_sequences_are_found(spark):
    rows = table(spark, made_up_documents())
    assert len(shared_passages._common_sequences(rows)) > 50


def ranked(rows, items, top=50):
    """Scores of all documents for all items, in whole numbers."""
    docs = [(d, Counter(TERM.findall((t or "").translate(SMALL)))) for d, t in rows]
    number, total = sum(bool(c) for _, c in docs), sum(sum(c.values()) for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    for item, text in items:
        found = []
        for d, c in docs:
            m = 50 + 50 * sum(c.values()) * number // max(1, total)
            terms = [t for t in set(TERM.findall((text or "").translate(SMALL))) if c[t]]
            score = sum(
                math.floor(1000 * math.log((2 * number + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms
            )
            if score > 0 and d is not None:
                found.append((-score, d))
        yield from ((item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(found)[:top]))


@pytest.mark.parametrize("chunk", [1 << 22, 50])
def test_ranked_search_equals_brute_force(spark, monkeypatch, chunk):
    monkeypatch.setattr(lexical_search, "CHUNK", chunk)
    monkeypatch.setattr(lexical_search, "BLOCK", 300)
    pick = random.Random(4)
    word = lambda: pick.choice(["The", "été", "X1", "ÉTÉ", "a"]) if pick.random() < 0.3 else f"t{int(pick.paretovariate(0.6)) % 300}"
    text = lambda n: pick.choice([" ", ", ", "\x7f", "_"]).join(word() for _ in range(n))
    rows = [(d, text(pick.choice([3, 30, 31, 200]))) for d in range(400)]
    rows += [(500 + d, rows[3][1]) for d in range(80)] + [(None, rows[3][1]), (700, None), (701, ""), (702, "?!"), rows[7], rows[7]]
    items = [(i, text(pick.randrange(1, 40))) for i in range(30)] + [(90, rows[3][1]), (91, None), (92, "unheard"), (None, "the")]
    found = lexical_search.rank_documents(table(spark, rows), spark.createDataFrame(items, "item_id int, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(ranked(rows, items), key=str)


def runs_of(words):
    """Every run by trying each period from each word on."""
    found: dict = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(24, 3 * period):
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted((s, n, p) for (s, n), p in found.items())


def periodic_texts():
    pick = random.Random(5)
    for _ in range(300):
        kinds, text = pick.choice([1, 2, 3, 50]), []
        for _ in range(pick.randrange(6)):
            unit = [str(pick.randrange(kinds)) for _ in range(pick.randint(1, 20))]
            text += unit * pick.randint(1, 9) + unit[: pick.randrange(len(unit))]
        yield text
    yield ["la"] * 5000
    yield [str(i % 700) for i in range(3000)]


def test_runs_equal_brute_force(spark):
    texts = dict(enumerate(periodic_texts()))
    rows = [(d, " ".join(words)) for d, words in texts.items()] + [(1000, None), (None, "x " * 30), (4, " ".join(texts[4]))]
    found = periodic_runs.find_runs(table(spark, rows)).collect()
    assert len(found) == len(rows)
    for row in found:
        words = ["x"] * 30 if row.doc_id is None else texts.get(row.doc_id, [])
        expected = runs_of(words)
        assert [tuple(r) for r in row.runs] == expected
        gone = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert row.n_words == len(words)


def test_run_report_shows_the_run_with_most_periods(spark):
    text = " ".join(["a", "b"] * 12 + ["-"] + ["c"] * 30 + ["."] + ["d"] * 30)
    row = jobs.run_report(table(spark, [(1, text)])).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 25, 30, 1, 30000)
    row = jobs.run_report(table(spark, [(1, None)])).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (0, None, None, None, None)


def test_empty_tables(spark):
    docs, items = table(spark, []), spark.createDataFrame([(1, "some words")], "item_id int, text string")
    assert shared_passages.remove_shared(docs).count() == 0
    assert periodic_runs.find_runs(docs).count() == 0
    assert lexical_search.rank_documents(docs, items).count() == 0
    assert lexical_search.rank_documents(table(spark, [(1, "some words")]), items.limit(0)).count() == 0


def test_common_prefix_index():
    words = pa.array(list("abcabcabdabcabcabd")).dictionary_encode().indices.to_numpy().astype("int64")
    index = periodic_runs.CommonPrefixes(words)
    for a in range(len(words)):
        for b in range(len(words)):
            if a != b:
                shared = next((k for k in range(18) if max(a, b) + k == 18 or words[a + k] != words[b + k]), 18)
                assert index.of(*(pa.array([x]).to_numpy() for x in (a, b)))[0] == shared
