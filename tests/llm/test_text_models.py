"""Quality classifier, language models and byte-pair encoding."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import byte_pairs, jobs, language_model, quality

WORDS = ["river", "stone", "walks", "under", "light", "the", "a", "of", "and", "quiet"]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n)) + "."


def docs(spark, texts):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, score int")


def test_quality_separates_classes(spark):
    """Made-up junk (marks, capitals, repeats) against plain sentences, judged on rows not trained on."""
    rng = random.Random(4)
    good = [sentence(rng, rng.randint(5, 200)) for _ in range(400)]
    junk = [rng.choice([t.upper() + "!!", t.replace(" ", "### "), t.replace(" ", " | "), "spam " * 50]) for t in good[:200]]
    texts = good + junk
    rows = docs(spark, texts).select("doc_id", quality.statistics_of(F.col("text")).alias("statistics"))
    labelled = rows.withColumn("label", (F.col("doc_id") < 400).cast("int"))
    model = quality.fit(labelled.filter("doc_id % 2 = 0"))
    scored = labelled.filter("doc_id % 2 = 1").select("label", quality.score_of(model, F.col("statistics")).alias("score"))
    right = sum((r.score >= 0.5) == r.label for r in scored.collect())
    assert right >= 0.97 * 300


def test_quality_density_equals_the_formula():
    rng = np.random.default_rng(0)
    roots = rng.normal(size=(2, quality.WIDTH, quality.WIDTH))
    covariances = roots @ roots.transpose(0, 2, 1) + np.eye(quality.WIDTH)
    means, priors = rng.normal(size=(2, quality.WIDTH)), np.array([0.3, 0.7])
    x = rng.normal(size=(20, quality.WIDTH))
    density = [
        p * np.exp(-0.5 * np.einsum("ij,jk,ik->i", x - m, np.linalg.inv(c), x - m)) / np.sqrt(np.linalg.det(c))
        for p, m, c in zip(priors, means, covariances)
    ]
    model = quality.QualityModel(np.log(priors), means, np.linalg.cholesky(covariances))
    np.testing.assert_allclose(model.score(x), density[1] / (density[0] + density[1]))


@pytest.mark.parametrize("labels", [[], [1, 1, 1], [None, 5, 0]])
def test_quality_with_few_labels(spark, labels):
    texts = [None, "", "é 😀", "word " * 100_000]
    rows = docs(spark, texts).select("doc_id", quality.statistics_of(F.col("text")).alias("statistics"))
    known = spark.createDataFrame(list(enumerate(labels)), "doc_id long, label int")
    model = quality.fit(rows.join(known, "doc_id"))
    scores = [r[0] for r in rows.select(quality.score_of(model, F.col("statistics"))).collect()]
    assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)


def test_held_out_quality_on_the_corpus(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    rows = jobs.document_quality(spark, base).filter("held_out").join(labels, "doc_id").collect()
    good = [r.predicted for r in rows if r.quality == 1]
    junk = [r.predicted for r in rows if r.quality == 0]
    assert np.mean(good) >= 0.97 and np.mean(junk) <= 0.2


def plain_numbers(text):
    words = (text or "").lower().split()
    return list(zip(["", *words], words))


def test_words_and_pairs():
    """Equal words and pairs get equal numbers, wherever they stand, and different ones never do."""
    texts = [" The cat\tsat ", "", "the CAT", "a" * 70 + " " + "a" * 134, "  ", "sat the cat", None]
    words = language_model.words_of(pa.array(texts))
    plain = [(i, p) for i, t in enumerate(texts) for p in plain_numbers(t)]
    assert words.owner.tolist() == [i for i, _ in plain]
    keys = words.keys.to_pylist()
    assert [keys[i] for i in words.word] == [b for _, (_, b) in plain]
    assert [keys[i] for i in words.before] == ["" if i == 0 or plain[i - 1][0] != n else plain[i - 1][1][1] for i, (n, _) in enumerate(plain)]
    assert [keys[i] for i in words.pair] == [f"{a} {b}" for _, (a, b) in plain]
    assert len(set(keys)) == len(keys)


def test_cross_entropy_difference(spark):
    """Losses equal a model built word by word; documents like the target come out lower."""
    rng = random.Random(6)
    target = [sentence(rng, 30) for _ in range(20)]
    others = [" ".join(rng.choice(["buy", "cheap", "now", "the", "a"]) for _ in range(30)) for _ in range(60)]
    texts = target + others + [None, "", "unseen words here"]
    found = {r.doc_id: r for r in language_model.score(docs(spark, texts), docs(spark, target)).collect()}
    assert max(found[i].difference for i in range(20)) < min(found[i].difference for i in range(20, 80))
    assert (found[80].n_words, found[80].target_loss, found[81].difference) == (0, None, None)

    # The text itself is no part of the model that scores it.
    words, pairs, total = dict.fromkeys((b for t in texts for _, b in plain_numbers(t)), 0), {}, 0
    for text in texts[1:]:
        for a, b in plain_numbers(text):
            words[b], pairs[a, b], total = words.get(b, 0) + 1, pairs.get((a, b), 0) + 1, total + 1
    loss = 0.0
    for a, b in plain_numbers(texts[0]):
        given = pairs.get((a, b), 0) / max(1, words[a] if a else total)
        loss -= np.log(0.7 * given + 0.3 * (words[b] + 1) / (total + len(words)))
    assert found[0].background_loss == pytest.approx(loss / 30)


def test_counts_of_many_words_stay_apart(spark, monkeypatch):
    """With more distinct pairs than any small table holds, every word still has its own counts, in any number of blocks."""
    monkeypatch.setattr(language_model, "BLOCK", 1 << 20)
    n = 400_000
    texts = [" ".join(f"w{i}" for i in range(at, at + 1000)) for at in range(0, n, 1000)] * 2
    rows = docs(spark, texts)
    found = language_model.score(rows, rows.filter("doc_id < 10").select("doc_id")).collect()
    assert len(found) == len(texts)
    # Beside the text itself, each word occurs once, always after the same one, but the first of a text follows any word.
    loss = lambda total: -(999 * np.log(0.7 + 0.3 * 2 / (total + n)) + np.log(0.7 / total + 0.3 * 2 / (total + n))) / 1000
    for row in found:
        assert row.background_loss == pytest.approx(loss(2 * n - 1000))
        copy_of_target = 400 <= row.doc_id < 410
        others = 9000 if row.doc_id < 10 else 10_000
        assert row.target_loss == pytest.approx(loss(10_000) if copy_of_target else -np.log(0.3 / (others + n)))


def test_members_of_a_random_target_score_like_others(spark):
    rng = random.Random(9)
    rows = docs(spark, [" ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(60)) for _ in range(600)])
    found = language_model.score(rows, rows.filter("doc_id % 2 = 0").select("doc_id")).collect()
    half = [np.array([r.difference for r in found if r.doc_id % 2 == side]) for side in (0, 1)]
    assert abs(half[0].mean() - half[1].mean()) < 4 * np.hypot(*(x.std() / len(x) ** 0.5 for x in half))


def test_language_model_without_texts(spark):
    assert language_model.score(docs(spark, []), docs(spark, [])).count() == 0
    assert language_model.score(docs(spark, ["a b"]), docs(spark, [])).first().n_words == 2


@pytest.fixture(scope="module")
def ranks():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return jobs.token_ranks()


TOKEN_TEXTS = [
    None,
    "",
    "Hello world's  end\n\n don't 12345 é😀 \u3000x\u00a0 y   ",
    "<|endoftext|> is plain text",
    "abc" * 5000 + " " * 300 + "ß" * 500,
    "theandofin" * 7 + "\x00\x1f\x85\u2028",
]


def test_tokens_equal_the_library_and_decode(spark, ranks):
    library = tiktoken.Encoding("test", pat_str=byte_pairs.WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = byte_pairs.decode(byte_pairs.encode(docs(spark, TOKEN_TEXTS * 2), ranks), ranks).collect()
    assert len(coded) == 2 * len(TOKEN_TEXTS)
    for row in coded:
        text = TOKEN_TEXTS[row.doc_id % len(TOKEN_TEXTS)] or ""
        assert np.frombuffer(row.tokens, "<u4").tolist() == library.encode_ordinary(text)
        assert row.decoded == text.encode()
    assert byte_pairs.encode(docs(spark, []), ranks).count() == 0


def test_last_stage_keeps_the_tokens(spark, monkeypatch):
    """The corpus ends as token ids, from which the texts can be read again."""
    single = {bytes([i]): i for i in range(256)}
    monkeypatch.setattr(jobs, "token_ranks", lambda: single)
    rows = corpus_pipeline.encode_tokens(spark, docs(spark, TOKEN_TEXTS), "").collect()
    assert len(rows) == len(TOKEN_TEXTS)
    for row in rows:
        ids = np.frombuffer(row.tokens, "<u4").tolist()
        assert bytes(ids) == (TOKEN_TEXTS[row.doc_id] or "").encode() and row.n_tokens == len(ids)


def test_words_merge_alike_together_and_alone(ranks):
    rng = random.Random(8)
    words = ["".join(rng.choice("aethinoé ") for _ in range(rng.randint(2, 60))).encode() for _ in range(500)]
    together = byte_pairs.Merger(ranks).encode([w.decode() for w in words])
    for word in words:
        alone = [ranks[word]] if word in ranks else byte_pairs.merge_long(word, ranks)
        assert np.frombuffer(together[word.decode()], "<u4").tolist() == alone


def test_tokens_of_the_corpus(spark, data_root, ranks):
    rows = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    library = tiktoken.Encoding("test", pat_str=byte_pairs.WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_pairs.encode(rows, ranks).join(rows, "doc_id").collect():
        assert np.frombuffer(row.tokens, "<u4").tolist() == library.encode_ordinary(row.text or "")
