"""Feature preparation: label coding, sparse-to-vector conversion, slot category maps,
slot recoding, feature assembly and keyed train/test splits."""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer, VectorIndexer, VectorIndexerModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import missing_flags


def label_codes(points: DataFrame, label: str = "label") -> DataFrame:
    """Each distinct label with its count ``n`` and ``code``: 0, 1, ... by falling count,
    ties by the label's text ascending (so 10.0 precedes 2.0), as StringIndexer codes them.

    The window only sees the grouped labels, one row per class.
    """
    counts = points.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    order = Window.orderBy(F.col("n").desc(), F.col(label).cast("string").asc())
    return counts.withColumn("code", (F.row_number().over(order) - 1).cast("int"))


def label_indexer(label: str = "label", out: str = "indexed_label", invalid: str = "error") -> StringIndexer:
    """MLlib label indexer: codes by falling frequency, ties alphabetical; unseen labels raise."""
    return StringIndexer(inputCol=label, outputCol=out, handleInvalid=invalid, stringOrderType="frequencyDesc")


def sparse_vectors(indices: str, vals: str, size: int) -> Column:
    """The MLlib sparse vector of a point given its ``(indices, vals)``.

    Spark SQL has no function that makes one from two arrays, but it can read a
    vector from JSON, so the points never leave the JVM.
    """
    layout = F.struct(
        F.lit(0).alias("type"), F.lit(size).alias("size"), F.col(indices).alias("indices"), F.col(vals).alias("values")
    )
    text = F.to_json(F.struct(layout.alias("vector")))
    return F.from_json(text, T.StructType([T.StructField("vector", VectorUDT())]))["vector"]


def sparse_arrays(vector_col: str) -> tuple[Column, Column]:
    """``(indices, vals)`` of the non-zero slots of a sparse vector column."""
    parts = F.unwrap_udt(F.col(vector_col))
    entries = F.filter(F.arrays_zip(parts["indices"].alias("i"), parts["values"].alias("v")), lambda e: e["v"] != 0)
    return F.transform(entries, lambda e: e["i"]), F.transform(entries, lambda e: e["v"])


def with_written_zeros(points: DataFrame, slots: list[int]) -> DataFrame:
    """Points whose ``indices`` and ``vals`` have an entry for each of ``slots``, 0 where there was none."""
    if not slots:
        return points
    absent = F.array_except(F.array(*(F.lit(s) for s in slots)), F.col("indices"))
    zeros = F.transform(absent, lambda i: F.struct(i.alias("i"), F.lit(0.0).alias("v")))
    entries = F.array_sort(F.concat(F.arrays_zip(F.col("indices").alias("i"), F.col("vals").alias("v")), zeros))
    return points.withColumns({"indices": F.transform(entries, lambda e: e["i"]), "vals": F.transform(entries, lambda e: e["v"])})


def slot_indexer(
    features: str = "features", out: str = "indexed_features", max_categories: int = 4, invalid: str = "keep"
) -> VectorIndexer:
    """MLlib slot indexer: slots with at most ``max_categories`` values become categorical.

    Zero is coded 0 and the other values 1, 2, ... ascending. ``invalid``:
    ``keep`` gives an unseen value the next free code, ``error`` raises and
    ``skip`` drops the row.
    """
    return VectorIndexer(inputCol=features, outputCol=out, maxCategories=max_categories, handleInvalid=invalid)


def category_map_rows(model: VectorIndexerModel) -> list[tuple[int, float, int, int]]:
    """``(feature, value, code, num_features)`` for each categorical slot value of a fitted indexer.

    The maps hold at most ``max_categories`` entries per slot, so they are
    model-sized.
    """
    rows = []
    for feature, mapping in sorted(model.categoryMaps.items()):
        for value, code in sorted(mapping.items()):
            rows.append((int(feature), float(value), int(code), int(model.numFeatures)))
    return rows


def slots_without_zero(model: VectorIndexerModel) -> list[int]:
    """Categorical slots in which 0 was never seen.

    The fitted indexer only checks stored entries, so a point that leaves such a
    slot out must store its 0 (see ``with_written_zeros``) to count as unseen.
    """
    return sorted(int(slot) for slot, codes in model.categoryMaps.items() if 0.0 not in dict(codes))


def assemble(df: DataFrame, columns: list[str], out: str = "features", invalid: str = "skip") -> DataFrame:
    """Pack ``columns`` in order into an array column ``out``.

    Rows where any of them is NULL or NaN are dropped (``skip``) or make the
    job fail (``error``), since distances over a missing value mean nothing.
    """
    flag = missing_flags(df, columns)
    if invalid == "error":
        checked = F.when(flag, F.raise_error(F.lit(f"missing value in one of {columns}")))
        packed = F.coalesce(checked.cast("array<double>"), F.array(*[F.col(c).cast("double") for c in columns]))
        return df.withColumn(out, packed)
    return df.where(~flag).withColumn(out, F.array(*[F.col(c).cast("double") for c in columns]))


def split_bucket(key: Column, seed: int) -> Column:
    """A number in [0, 1) fixed by the seed and the key alone.

    It does not depend on partitioning, row order or the other rows, so every
    rerun and every cluster layout puts a row in the same part.
    """
    h = F.xxhash64(F.lit(seed), key)
    return F.pmod(h, F.lit(1 << 40)).cast("double") / F.lit(float(1 << 40))


def keyed_split(df: DataFrame, key: Column, weights=(0.65, 0.35), seed: int = 42, part: str = "part") -> DataFrame:
    """Tag each row ``train`` or ``test`` by a seeded hash of its key."""
    train_share = weights[0] / float(sum(weights))
    return df.withColumn(
        part, F.when(split_bucket(key, seed) < F.lit(train_share), F.lit("train")).otherwise(F.lit("test"))
    )
