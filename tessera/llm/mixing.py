"""Mix document sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import WHITE_SPACE_CLASS, store

# Expected copies are added up as decimals with this scale, so that sums are exact.
COPIES = "decimal(38,12)"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{WHITE_SPACE_CLASS}]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], budget_share: float, max_repeats: float) -> DataFrame:
    """How much each source should give: ``source``, ``source_size`` and ``target``.

    ``sizes`` has one row per source. Sources in order of their names, a missing
    name last, take ``weights`` in turn. They share ``budget_share`` times the
    total size by weight. No target exceeds ``max_repeats`` times its source;
    what is cut off is shared by weight among the rest until none is above.
    The targets sum to the budget, or to ``max_repeats`` times everything if the
    budget is larger than that.
    """
    named = sizes.select(
        "source",
        "source_size",
        (max_repeats * F.col("source_size")).alias("most"),
        F.element_at(
            F.array(*(F.lit(float(w)) for w in weights)),
            (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1,
        ).alias("weight"),
    )
    # Sources reach their limit in the order of limit per weight. A source does
    # if what is left at its turn, shared by weight, gives it at least that.
    turn = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = turn.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (budget_share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    shared = named.withColumn("level", level).withColumn("full", F.col("level") * F.col("weight") >= F.col("most"))
    # The first source that stays below its limit has the highest level of those that do; it holds for all of them.
    common = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return shared.select(
        "source", "source_size", F.when(F.col("full"), F.col("most")).otherwise(common * F.col("weight")).alias("target")
    )


def copies(rows: DataFrame, seed: int = 0) -> DataFrame:
    """Turn expected copies into whole ones, source by source, by systematic sampling.

    ``rows`` has ``doc_id``, ``source``, ``size`` and ``expected``; the result
    adds ``copies``. Within a source the expected copies are added up over the
    documents, starting at one random offset, and a document is taken once for
    each whole number that its own share crosses. So a source gives its
    expected number of documents, and each document its expected number of
    copies rounded up or down. Documents are passed in order of size, so
    long and short ones are taken alike.

    The sums run over ranges of the sorted documents, each in its own task; only
    one total per range and source is added up across ranges. Equal input and
    ``seed`` give equal output.
    """
    order = ["source", "size", "doc_id"]
    ranges = store(
        rows.withColumn("expected", F.col("expected").cast(COPIES))
        .repartitionByRange(*order)
        .withColumn("range", F.spark_partition_id())
    )
    totals = ranges.groupBy("source", "range").agg(F.sum("expected").cast(COPIES).alias("total"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offset = (F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(10**9)) / 10**9).cast(COPIES)
    begins = totals.select(
        F.col("source").alias("of"),
        F.col("range").alias("in"),
        (offset + F.coalesce(F.sum("total").over(earlier), F.lit(0))).cast(COPIES).alias("begin"),
    )
    within = Window.partitionBy("range", "source").orderBy("size", "doc_id")
    reached = F.col("begin") + F.sum("expected").over(within.rowsBetween(Window.unboundedPreceding, 0))
    return (
        ranges.join(begins, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("in")))
        .withColumn("reached", reached.cast(COPIES))
        .withColumn("copies", (F.floor("reached") - F.floor((F.col("reached") - F.col("expected")).cast(COPIES))).cast("int"))
        .select(*rows.columns, "copies")
    )


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    budget_share: float = 1.5,
    max_repeats: float = 2.0,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Decide how often each document enters a mix of sources with given weights.

    Returns one row per document: its id, ``source``, ``size`` in words,
    ``source_size``, the source's ``target`` and ``copies``. See
    ``source_targets`` for the targets and ``copies`` for the sampling.

    Missing texts have size 0, and a missing source is a source of its own.
    Sources without words have target 0 and give no copies. Rows that repeat an
    id are sampled each on their own. An empty table gives an empty result, and
    other columns of ``docs`` are not read.
    """
    sized = store(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, budget_share, max_repeats).withColumnRenamed("source", "of")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = sized.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", expected.alias("expected")
    )
    return copies(rows, seed).select(
        F.col("doc_id").alias(doc_id), F.col("source").alias(source), "size", "source_size", "target", "copies"
    )
