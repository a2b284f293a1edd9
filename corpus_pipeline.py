"""Turn raw documents into token ids: filter, deduplicate twice, mix and encode.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame that the
next one works on. All but the last return documents with all their columns.
``run`` writes the result of each stage to the shared checkpoint folder.

Ids may be missing or repeated. The stages therefore join by a key made of a row's
id and text, and rows equal in both are one document. Missing texts are empty
texts. Empty tables stay empty through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import exact_dedup, jobs, mixing, near_dedup, quality
from tessera.session import scratch_dir
from tessera.sources.tables import read_table

KEY = "row_key"


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn(KEY, F.xxhash64("doc_id", "text"))


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; repeated rows are judged alike."""
    labels = read_table(spark, base_dir, "labels").select("doc_id", "quality")
    features = docs.select("doc_id", quality.statistics_of(F.col("text")).alias("statistics"))
    model = jobs.fit_quality(features, labels)
    # Scored in place, so that the texts are not shuffled.
    return docs.filter(quality.score_of(model, quality.statistics_of(F.col("text"))) >= jobs.KEEP_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one row of each set of equal texts: the longest, then the one with the smallest id, a missing id last.

    Rows that repeat an id and its text are copies as well. All missing, empty and blank texts are equal.
    """
    keyed = _keyed(docs)
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", KEY)
    kept = exact_dedup.exact_groups(keyed.select(name.alias("doc_id"), "text")).filter("kept").select(f"doc_id.{KEY}")
    return keyed.join(kept, KEY, "left_semi").dropDuplicates([KEY]).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the same one in every run. A repeated row is a copy."""
    keyed = _keyed(docs)
    groups = near_dedup.near_groups(keyed.select(F.col(KEY).alias("doc_id"), "text"))
    kept = groups.filter(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias(KEY))
    return keyed.join(kept, KEY, "left_semi").dropDuplicates([KEY]).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source gives its share; a missing source is one of its own.

    Rows that repeat an id and its text are drawn each on their own. Texts without words
    never bring a source nearer to its share, but are drawn like others.
    """
    keyed = _keyed(docs)
    taken = mixing.mix(keyed.select(F.col(KEY).alias("doc_id"), "text", "source")).groupBy("doc_id").agg(F.sum("copies").alias("copies"))
    copies = taken.filter("copies > 0").select(F.col("doc_id").alias(KEY), F.sequence(F.lit(1).cast("long"), "copies").alias("copies"))
    return keyed.join(copies, KEY).dropDuplicates([KEY]).select(*docs.columns, F.explode("copies")).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode the texts; returns a row per document with its tokens and digests of the round trip.

    Every row is encoded, whatever its id. A text that is missing or empty has no tokens.
    """
    return jobs.tokens_with_digests(docs, jobs.token_ranks())


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``base_dir``, each reading what the one before wrote."""
    docs, folder = read_table(spark, base_dir, "documents"), scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
