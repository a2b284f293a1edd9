"""Exact deduplication of documents, in Spark SQL expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import WHITE_SPACE, attach, store


def without_white_space(text: Column) -> Column:
    """The text with every ASCII white-space character deleted; a missing text is empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def exact_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """Group documents whose texts are equal apart from white space.

    Returns one row per document: its id, ``keep_id`` (the document of the group
    that stays), ``group_size``, ``kept`` and ``text_sha256`` of the text without
    white space. The document with the longest original text stays, the smallest
    id among equals.

    Documents are grouped by a 128-bit content hash together with the bytes
    themselves, so texts that merely share a hash fall into different groups.
    Copies combine before the shuffle: a group of any size sends one text per
    input partition.

    Missing and empty texts are equal to each other. Rows that repeat an id
    count in ``group_size`` each and all carry the same answer. An empty table
    gives an empty result, and other columns of ``docs`` are not read.
    """
    body = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).select(
        "doc_id",
        F.coalesce(F.length("text"), F.lit(0)).alias("length"),
        without_white_space(F.col("text")).alias("body"),
    )
    hashed = body.select(
        "doc_id", "length", "body", content_hash(F.col("body")).alias("hash"), F.sha2("body", 256).alias("text_sha256")
    )
    # Longest first and then the smallest id, as one ordered value.
    rank = F.struct((-F.col("length")).alias("shortness"), F.col("doc_id").alias("keep_id"))
    # The digest serves as the group's name once the bytes have been compared.
    groups = (
        hashed.groupBy("hash", "body")
        .agg(F.count("*").alias("group_size"), F.min(rank).alias("best"))
        .select(F.sha2("body", 256).alias("text_sha256"), "group_size", F.col("best.keep_id").alias("keep_id"))
    )
    members = store(hashed.select("doc_id", "text_sha256"))
    return attach(members, store(groups), "text_sha256", "group_size").select(
        F.col("doc_id").alias(doc_id),
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
