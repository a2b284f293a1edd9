"""Named Parquet tables under a base folder, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RETAIL_LINES = "retail_lines"
WINE_SAMPLES = "wine_samples"
SVM_LINES = "svm_lines"
PEOPLE = "people"
RELATIONS = "relations"

# Column layout of one retail invoice line, in table order.
RETAIL_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_ts", T.TimestampNTZType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("file_day", T.DateType()),
    ]
)
RETAIL_COLUMNS = [f.name for f in RETAIL_SCHEMA.fields]

# The eleven wine measurements, in table order, followed by the grade.
WINE_MEASURES = [
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
]
WINE_COLUMNS = WINE_MEASURES + ["quality"]
# The four clustering features, in vector order.
WINE_CLUSTER_FEATURES = ["citric_acid", "volatile_acidity", "chlorides", "sulphates"]

PEOPLE_COLUMNS = ["person_id", "name", "age", "occupations", "school_id"]


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``; Parquet gives pushdown and pruning."""
    return spark.read.parquet(table_path(base_dir, name))


# The daily export files carry every retail column except the day, which is in the file name.
RETAIL_FILE_SCHEMA = T.StructType([f for f in RETAIL_SCHEMA.fields if f.name != "file_day"])

WINE_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType()) for c in WINE_MEASURES] + [T.StructField("quality", T.IntegerType())]
)
