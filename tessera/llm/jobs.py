"""The corpus operators applied to the tables of a folder.

Each function takes ``(spark, base_dir)`` and returns one row per document,
vector or page with the figures that its docstring lists.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    byte_pairs,
    exact_dedup,
    language_model,
    lexical_search,
    mixing,
    near_dedup,
    periodic_runs,
    personal_data,
    quality,
    secret_scan,
    shared_passages,
    url_rules,
    vector_search,
)
from tessera.llm.common import store
from tessera.sources.tables import read_table

KEEP_SCORE = 0.3
SEARCH_RESULTS = 5
EMBEDDING_SCALE = 256
PAGE_RULES = [
    url_rules.Rule("allow", "com", "/"),
    url_rules.Rule("block", "example.com", "/en/"),
    url_rules.Rule("allow", "www.example.com", "/en/"),
    url_rules.Rule("block", "net", "/es/"),
    url_rules.Rule("block", "net", "/fr/"),
]


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def fit_quality(features: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Learn quality from all labelled documents that are not held out."""
    known = labels.filter(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    return quality.fit(features.join(known, "doc_id"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document for quality: ``held_out``, ``score`` and ``predicted`` (1: keep)."""
    docs = read_table(spark, base_dir, "documents")
    features = store(docs.select("doc_id", quality.statistics_of(F.col("text")).alias("statistics")))
    model = fit_quality(features, read_table(spark, base_dir, "labels"))
    return features.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality.score_of(model, F.col("statistics")).alias("score")
    ).withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the highest inner product in whole numbers."""
    vectors = read_table(spark, base_dir, "embeddings").filter(
        F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    whole = vectors.select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * EMBEDDING_SCALE)).alias("vector")
    )
    return vector_search.top_k(whole, whole.filter(F.col("vec_id") % 50 == 0), SEARCH_RESULTS)


def _span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Count the spans of each kind and list them as kind:start:end; ``base_sha256`` digests those of ``kinds``."""

    def number_of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *map(number_of, kinds),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*kinds))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, base_dir, "documents"))
    return _span_report(found, personal_data.KINDS)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, and all spans."""
    return _span_report(secret_scan.find_secrets(read_table(spark, base_dir, "documents")), secret_scan.KINDS)


def document_exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents whose texts are equal apart from white space, and which one of them stays."""
    return exact_dedup.exact_groups(read_table(spark, base_dir, "documents"))


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and the smallest id among its near copies."""
    return near_dedup.near_groups(read_table(spark, base_dir, "documents"))


def document_target_likeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-entropy of every document under a model of the good documents and one of all."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    good = read_table(spark, base_dir, "labels").filter(F.col("quality") == 1).select("doc_id")
    return language_model.score(docs, good)


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes from every document, and what its source should give."""
    mixed = mixing.mix(read_table(spark, base_dir, "documents"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def token_ranks(folder: str | None = None) -> dict[bytes, int]:
    """Ranks of the 50,000-token vocabulary in a tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return byte_pairs.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document and decode it again: number of tokens, and digests of the ids and of the bytes."""
    return tokens_with_digests(read_table(spark, base_dir, "documents"), token_ranks()).drop("tokens")


def tokens_with_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode the texts of ``docs`` and decode them again: ``tokens``, their number, and digests of both."""
    coded = byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks)
    return coded.select(
        "doc_id",
        "tokens",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge the address of every page by the rules in ``PAGE_RULES``; pages without a rule are allowed."""
    return url_rules.judge(read_table(spark, base_dir, "pages"), PAGE_RULES)


def document_shared_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document lie in passages of earlier ones, and a digest of the rest."""
    left = shared_passages.remove_shared(read_table(spark, base_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical_search.rank_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def run_report(docs: DataFrame) -> DataFrame:
    """Count the periodic runs of every text, show the one with most periods, and digest all runs and the text left."""
    found = periodic_runs.find_runs(docs)

    def more_periods(run: Column, than: Column) -> Column:
        return run["length"] * than["period"] > than["length"] * run["period"]

    # Runs are in order, so the first of equals stays.
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(more_periods(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
