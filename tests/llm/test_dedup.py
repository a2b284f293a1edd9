"""Exact and near deduplication against brute force over small made-up texts."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest
import xxhash
from pyspark.sql import functions as F

from tessera.llm import components, exact_dedup, near_dedup

SCHEMA = "doc_id long, text string, kept string, hash string"


def frame(spark, texts, ids=None):
    """Documents with extra columns whose names the operators also use."""
    rows = [(i, t, "x", "y") for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, SCHEMA)


def expected_groups(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    return {
        i: (min(g)[1], len(g), i == min(g)[1], sha256(body.encode()).hexdigest()) for body, g in groups.items() for _, i in g
    }


TEXTS = ["a b", "ab", "a\tb\n", "ab ", None, "", " \x0b\x0c", "é", "é", "ab", "x" * 50_000, "x " * 50_000, "😀 b", "😀b "]


@pytest.mark.parametrize("weak", [False, True])
def test_exact_groups(spark, weak):
    # A hash of the first character makes different texts collide.
    options = {"content_hash": lambda body: F.substring(body, 1, 1)} if weak else {}
    found = exact_dedup.exact_groups(frame(spark, TEXTS), **options).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected_groups(enumerate(TEXTS))
    assert len(found) == len(TEXTS)


def test_exact_groups_with_a_hot_text(spark):
    texts = [f"text {i}" for i in range(3000)] + ["same  text"] * 1500
    found = exact_dedup.exact_groups(frame(spark, texts)).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected_groups(enumerate(texts))


def test_exact_groups_repeated_rows_and_empty_table(spark):
    twice = exact_dedup.exact_groups(frame(spark, ["a", "a"], ids=[7, 7])).collect()
    assert [(r.keep_id, r.group_size, r.kept) for r in twice] == [(7, 2, True)] * 2
    assert exact_dedup.exact_groups(frame(spark, [])).count() == 0


def simhash(text):
    """Straight from the definition, bit by bit."""
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_in_component(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_fingerprint():
    texts = [None, "", " \n", "One", "ÉTÉ A b", "a b c d", "a b c d e A b c d e", "w " * 5000, "x" * 100_000]
    assert [near_dedup.fingerprint(t) for t in texts] == [simhash(t) for t in texts]


def test_spark_hash_agrees(spark):
    row = spark.range(1).select(F.xxhash64(F.lit("a b c d")).alias("h")).first()
    assert row.h % 2**64 == xxhash.xxh64_intdigest(b"a b c d", 42)


def test_near_groups(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "one", "One"]
    for _ in range(8):
        base = [rng.choice(words) for _ in range(300)]
        for changes in range(6):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(300)] = rng.choice(words)
            texts.append(" ".join(copy))
    ids = rng.sample(range(10_000), len(texts))
    prints = dict(zip(ids, map(simhash, texts)))
    label = smallest_in_component(ids, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_dedup.near_groups(frame(spark, texts, ids)).collect()}
    assert found == {i: (f"{prints[i]:016x}", label[i]) for i in ids}
    assert len(set(label.values())) < len(ids) - 10


def test_near_groups_repeated_rows_and_empty_table(spark):
    twice = near_dedup.near_groups(frame(spark, ["a b", "a b"], ids=[7, 7])).collect()
    assert [r.component_id for r in twice] == [7, 7]
    assert near_dedup.near_groups(frame(spark, [])).count() == 0


def test_index_finds_every_pair():
    """Any four byte positions contain a triple of the index, so no link can be missed."""
    from itertools import combinations

    for four in combinations(range(8), 4):
        assert any(set(triple) <= set(four) for triple in near_dedup.INDEX_POSITIONS)


@pytest.mark.parametrize("block", [4096, 40])
def test_links_of_long_lists(spark, monkeypatch, block):
    """Many fingerprints close to one value, in lists longer than a block, against brute force."""
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    rng = random.Random(3)
    # The second half lies too far from the first to be linked directly.
    values = {(c ^ sum(1 << rng.randrange(16) for _ in range(rng.randrange(4)))) % 2**63 for c in (0, 0b111111111 << 20) for _ in range(150)}
    values = sorted(values)
    rows = spark.createDataFrame([(v, i, 1) for i, v in enumerate(values)], "print long, first_id long, rows long")
    links = near_dedup._linked(rows, 4)
    found = {r.node: r.component for r in components.smallest_reachable(links).collect()}
    label = smallest_in_component(range(len(values)), lambda a, b: (values[a] ^ values[b]).bit_count() <= 4)
    assert {i: found.get(i, i) for i in range(len(values))} == label
    assert links.count() < len(near_dedup.INDEX_POSITIONS) * len(values) * (len(values) // block + 1)


def test_smallest_reachable(spark):
    chain = [(i, i + 1) for i in range(10, 60)]
    ring = [(100, 103), (103, 101), (101, 100), (100, 100)]
    links = spark.createDataFrame(chain + ring + [(5, 59), (5, 59)], "a long, b long")
    found = {r.node: r.component for r in components.smallest_reachable(links).collect()}
    assert found == {5: 5, **{i: 5 for i in range(10, 61)}, 100: 100, 101: 100, 103: 100}
    assert components.smallest_reachable(links.limit(0)).count() == 0




def test_smallest_connected_agrees_with_star_contraction(spark):
    """A path in order, a star, a ring, links in both directions, to itself and repeated."""
    path = [(i, i + 1) for i in range(40)]
    star = [(105, 100 + i) for i in range(30)]
    ring = [(200 + i, 200 + (i + 1) % 7) for i in range(7)]
    links = spark.createDataFrame([*path, *star, *ring, (301, 300), (300, 301), (300, 301), (400, 400)], "a bigint, b bigint")
    found = {r.node: r.component for r in components.smallest_connected(links).collect()}
    expected = {r.node: r.component for r in components.smallest_reachable(links).collect() if r.node != 400}
    assert found == expected
    assert components.smallest_connected(links.limit(0)).count() == 0
