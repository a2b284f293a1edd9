"""Vector search, address rules and source mixing against brute force."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import mixing, url_rules, vector_search


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 1.0) for i, v in rows], "vec_id long, vector array<long>, length double")


def best(rows, queries, k):
    out = set()
    for q in queries:
        scores = sorted((-int(np.dot(rows[q], v)), i) for i, v in rows.items() if i != q)[:k]
        out |= {(q, n, i, -s) for n, (s, i) in enumerate(scores, 1)}
    return out


@pytest.mark.parametrize("block", [4096, 50])
def test_top_k(spark, monkeypatch, block):
    """Lengths from 0 to large, equal vectors and opposite ones, in one block and in many."""
    monkeypatch.setattr(vector_search, "BLOCK", block)
    rng = np.random.default_rng(block)
    rows = {i: (rng.normal(size=8) * rng.choice([1, 30, 900])).astype(int).tolist() for i in range(400)}
    rows |= {i: [7, 7, 7, 7, 0, 0, 0, 0] for i in range(400, 480)} | {480: [0] * 8, 481: [-7] * 8}
    queries = [*range(0, 400, 20), 400, 401, 480, 481]
    asked = vectors(spark, [(q, rows[q]) for q in queries + queries[:3]])
    found = vector_search.top_k(vectors(spark, rows.items()), asked, 5).collect()
    assert {tuple(r) for r in found} == best(rows, queries, 5) and len(found) == 5 * len(queries)


def test_pruning_leaves_few_products():
    """A close neighbour of the query sets a high cosine, and most other rows are ruled out unseen."""
    rng = np.random.default_rng(1)
    rows = (rng.normal(size=(2000, 16)) * 100).astype(int)
    lengths = np.linalg.norm(rows, axis=1)
    order = np.argsort(-lengths)
    rows, lengths = rows[order], lengths[order]
    scores = rows @ rows[0]
    at = vector_search._may_reach(rows / lengths[:, None], lengths, rows[0], lengths[0], 0.8 * scores.max())
    assert set(np.flatnonzero(scores >= 0.8 * scores.max())) <= set(at) and len(at) < 200


def test_top_k_odd_rows(spark):
    odd = vectors(spark, [(1, [1, 2]), (2, None), (3, [None, 1]), (4, [3]), (5, [])])
    found = {tuple(r) for r in vector_search.top_k(odd, odd, 5).collect()}
    assert found == {(1, 1, 4, 3), (1, 2, 5, 0), (4, 1, 1, 3), (4, 2, 5, 0), (5, 1, 1, 0), (5, 2, 4, 0)}
    assert vector_search.top_k(odd.limit(0), odd, 5).count() == 0
    assert vector_search.top_k(odd, odd.limit(0), 5).count() == 0


RULES = [
    url_rules.Rule("allow", "com", "/"),
    url_rules.Rule("block", "Example.com", "/en/"),
    url_rules.Rule("allow", "www.example.com", "/en/"),
    url_rules.Rule("block", "net", "/e"),
    url_rules.Rule("allow", "net", "/es/a"),
]


def plain_verdict(url):
    match = re.search(r"^(?s:.*?)://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), match[1]), match[2]) if match else ("", "")
    fits = [r for r in RULES if ("." + host).endswith("." + r.host.lower()) and path.startswith(r.path)]
    rule = max(fits, key=lambda r: (r.host.count("."), len(r.path)), default=None)
    return host, path, rule and rule.host + rule.path, rule.verdict if rule else "block"


def test_address_rules(spark):
    hosts = ["com", "A.com", "example.com", "www.EXAMPLE.com", "x.www.example.com", "badexample.com", "net", "a.net", "com.", "a.com:80", "é.com", ""]
    tails = ["", "/", "/en", "/en/", "/en/x?y=/#z", "?/en/", "#/en/", "/es/", "/es/abc", "/e", "//en/", "/en/#?"]
    urls = [f"http://{h}{t}" for h in hosts for t in tails] + [None, "", "example.com/en/", "a://b://c", "://com/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = {r[0]: tuple(r[1:]) for r in url_rules.judge(pages, RULES, default="block").collect()}
    assert found == {i: plain_verdict(u) for i, u in enumerate(urls)}
    assert url_rules.judge(pages.limit(0), RULES).count() == 0


def plain_targets(sizes, weights, share, most):
    """Share out by weight, cut off, and share the excess again until nothing is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, rest, free = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while free and rest > 1e-9:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += rest * weight[s] / total
        rest = sum(max(0.0, target[s] - most * sizes[s]) for s in free)
        target = {s: min(t, most * sizes[s]) for s, t in target.items()}
        free = {s for s in free if target[s] < most * sizes[s]}
    return target


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 100, "b": 100, "c": 100},
        {"a": 10, "b": 1000, "c": 10, None: 500, "": 3, "é": 70},
        {"a": 5, "b": 5, "c": 0, None: 0},
        {f"s{i}": 10 ** (i % 5) for i in range(25)},
        {"a": 0},
    ],
)
def test_source_targets(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(rows, (3, 1, 2), 1.5, 2.0).collect()}
    assert found == pytest.approx(plain_targets(sizes, (3, 1, 2), 1.5, 2.0))


def corpus(spark):
    """A source with half of all rows, one very long document, and rows without text or source."""
    rows = [(i, "w " * (i * 7919 % 97), "big" if i % 2 else f"s{i % 5}", i) for i in range(4000)]
    rows += [(5000, "w\n" * 3000, "s1", 1), (5001, None, "s1", 1), (5002, "one  two", None, 1), (5003, "", None, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long")


def test_mix(spark):
    docs = corpus(spark)
    rows = mixing.mix(docs).collect()
    assert sorted(r.doc_id for r in rows) == sorted(r.doc_id for r in docs.collect())
    words = {r.doc_id: len((r.text or "").encode().split()) for r in docs.collect()}
    taken, longest, target = {}, {}, {}
    for r in rows:
        assert r["size"] == words[r.doc_id] and 0 <= r.copies <= 2
        taken[r.source] = taken.get(r.source, 0) + r.copies * r["size"]
        longest[r.source] = max(longest.get(r.source, 0), r["size"])
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= longest[s] + 1e-6 for s in taken)
    again = mixing.mix(docs.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))
    assert mixing.mix(docs.limit(0)).count() == 0


def test_systematic_sampling_crosses_each_whole_number_once(spark):
    """The copies of a source sum to its expected copies, rounded up or down; so do those of each document."""
    rows = spark.range(1000).select(
        F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.lit(1).alias("size"), (F.col("id") % 7 / 3).alias("expected")
    )
    found = mixing.copies(rows, seed=3).collect()
    assert all(np.floor(r.expected) <= r.copies <= np.ceil(r.expected) for r in found)
    assert abs(sum(r.copies for r in found) - sum(r.expected for r in found)) < 1
