"""Retail invoice-line jobs: filters, totals, profiles and data-quality splits.

All jobs read ``retail_lines`` (nine columns, see
``tessera.sources.tables.RETAIL_SCHEMA``). Text compares exactly: case and
white space count and nothing is trimmed, so ``'United Kingdom '`` is its own
country. Repeated lines are separate lines everywhere.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import profiling, relational
from tessera.session import scratch_dir, unsorted_writes
from tessera.sources.tables import RETAIL_COLUMNS, RETAIL_LINES, read_table

# The retail selection: stock codes starting with this prefix that either
# mention this product text or cost more than this bound.
STOCK_PREFIX = "227"
PRODUCT_TEXT = "ALARM CLOCK"
PRICE_BOUND = 5
HOME_COUNTRY = "United Kingdom"


def retail_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, RETAIL_LINES)


def selected_lines(df: DataFrame) -> DataFrame:
    """Lines with a 227 code that mention ALARM CLOCK or cost more than 5.

    The grouping is prefix AND (text OR price); a NaN price is above 5.
    """
    return df.where(
        relational.compound_predicate(
            "stock_code", STOCK_PREFIX, "description", PRODUCT_TEXT, "unit_price", PRICE_BOUND
        )
    )


def outside_home_country(df: DataFrame) -> DataFrame:
    """Lines whose country is not exactly ``United Kingdom``; NULL country is dropped."""
    return relational.filter_not_equal(df, "country", HOME_COUNTRY)


def stock_prefix_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose stock code starts with 227."""
    return relational.filter_prefix(retail_lines(spark, base_dir), "stock_code", STOCK_PREFIX)


def description_contains_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose description contains the exact text ALARM CLOCK."""
    return relational.filter_contains(retail_lines(spark, base_dir), "description", PRODUCT_TEXT)


def price_above_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines priced strictly above 5 (NaN kept, NULL dropped)."""
    return relational.filter_greater_than(retail_lines(spark, base_dir), "unit_price", PRICE_BOUND)


def compound_filter_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The retail selection over the whole table."""
    return selected_lines(retail_lines(spark, base_dir))


def non_home_selected_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The retail selection, outside the United Kingdom; both filters reach the scan."""
    return outside_home_country(selected_lines(retail_lines(spark, base_dir)))


def line_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """``n_rows`` and ``n_columns`` of the retail table."""
    return relational.row_count(retail_lines(spark, base_dir))


def selected_quantity_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total, least and greatest quantity over the retail selection."""
    return relational.sum_min_max(selected_lines(retail_lines(spark, base_dir)), "quantity")


def missing_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL (and, for the price, NaN) count of each of the nine columns."""
    return profiling.missing_counts(retail_lines(spark, base_dir))


def schema_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position, name and type of each retail column, with row and column counts."""
    return profiling.table_profile(retail_lines(spark, base_dir))


def top_quantity_lines(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` lines with the largest quantity, ties broken by the other columns."""
    df = retail_lines(spark, base_dir).where(F.col("quantity").isNotNull())
    order = [F.col("quantity").desc()] + [F.col(c).asc_nulls_first() for c in RETAIL_COLUMNS if c != "quantity"]
    return relational.top_rows(df, order, n)


def _revenue_term():
    ok = F.col("quantity").isNotNull() & F.col("unit_price").isNotNull() & ~F.isnan("unit_price")
    return F.when(ok, F.col("quantity") * F.col("unit_price"))


def country_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, distinct invoices, units and revenue per exact country text.

    The distinct count is planned as a two-level aggregate keyed first by
    (country, invoice), so the dominant country is spread over all tasks
    before its final, one-row-per-task merge.
    """
    df = retail_lines(spark, base_dir)
    return df.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("invoice_no").alias("n_invoices"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.coalesce(F.sum(_revenue_term()), F.lit(0.0)).alias("revenue"),
    )


def stock_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, distinct invoices, units and distinct descriptions per stock code.

    One code holds about a tenth of all lines; counts and sums combine map-side
    and the distinct counts group on (code, invoice) and (code, description)
    first, so the hot code never lands whole in one task.
    """
    df = retail_lines(spark, base_dir)
    return df.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("invoice_no").alias("n_invoices"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.count_distinct("description").alias("n_descriptions"),
    )


def exact_repeat_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct line with ``copies``; NULL equals NULL, NaN equals NaN."""
    return relational.collapse_repeats(retail_lines(spark, base_dir))


def validation_reason():
    """The first reason a line cannot be used, or NULL for a clean line."""
    return (
        F.when(F.col("quantity").isNull(), F.lit("quantity_missing"))
        .when(F.col("unit_price").isNull() | F.isnan("unit_price"), F.lit("price_missing"))
        .when(F.col("country").isNull(), F.lit("country_missing"))
    )


def tag_line_validation(df: DataFrame) -> DataFrame:
    """Every line with ``reason``: NULL for clean lines, else the first failed check."""
    return df.withColumn("reason", validation_reason())


def line_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write clean and quarantined lines to tables of their own and return both, with the reason."""
    tagged, folder = tag_line_validation(retail_lines(spark, base_dir)), f"{scratch_dir(spark, 'validation')}/lines"
    write_validated(tagged, folder)
    clean, quarantine = read_validated(tagged, folder)
    return clean.unionByName(quarantine)


def validation_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per quarantine reason, clean lines under a NULL reason."""
    return tag_line_validation(retail_lines(spark, base_dir)).groupBy("reason").agg(F.count(F.lit(1)).alias("n_lines"))


def write_validated(tagged: DataFrame, folder: str) -> None:
    """Write tagged lines to two Parquet tables in one pass: ``table=clean`` and ``table=quarantine`` in a new ``folder``."""
    table = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    with unsorted_writes(tagged.sparkSession, 2):
        tagged.withColumn("table", table).write.partitionBy("table").parquet(folder)


def read_validated(tagged: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """The clean and the quarantined lines that ``write_validated`` wrote; either may be empty."""
    # The schema is given, since a table without rows has no files.
    written = tagged.sparkSession.read.schema(T.StructType([*tagged.schema.fields, T.StructField("table", T.StringType())])).parquet(folder)
    return tuple(written.where(F.col("table") == t).select(*tagged.columns) for t in ("clean", "quarantine"))


def distinct_customers_approx(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per country (HyperLogLog++, relative error ``rsd``).

    Sketches merge map-side, so memory per task stays fixed however many
    customers a country has.
    """
    df = retail_lines(spark, base_dir)
    return df.groupBy("country").agg(F.approx_count_distinct("customer_id", rsd).alias("customers"))


def quantity_quantiles_approx(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of quantity per country (rank error at most n / accuracy)."""
    df = retail_lines(spark, base_dir)
    q = F.percentile_approx("quantity", [0.25, 0.5, 0.75], accuracy)
    return (
        df.groupBy("country")
        .agg(F.count("quantity").alias("n"), q.alias("q"))
        .where(F.col("n") > 0)
        .select("country", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))
    )


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per export file day: lines, lines invoiced on an earlier day, and the greatest delay."""
    df = retail_lines(spark, base_dir)
    delay = F.datediff(F.col("file_day"), F.to_date("invoice_ts"))
    late = delay > 0
    return df.groupBy("file_day").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(late).alias("n_late"),
        F.coalesce(F.max(F.when(late, delay)), F.lit(0)).cast("int").alias("max_days_late"),
    )


# ---------------------------------------------------------------------------
# Reference SQL over the same tables, used by the tests as an independent check.

_COLS = "invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country, file_day"
_SELECTION = (
    "starts_with(stock_code, '227') AND (contains(description, 'ALARM CLOCK') OR unit_price > 5)"
)

STOCK_PREFIX_SQL = f"SELECT {_COLS} FROM retail_lines WHERE starts_with(stock_code, '227')"
DESCRIPTION_CONTAINS_SQL = f"SELECT {_COLS} FROM retail_lines WHERE contains(description, 'ALARM CLOCK')"
PRICE_ABOVE_SQL = f"SELECT {_COLS} FROM retail_lines WHERE unit_price > 5"
COMPOUND_FILTER_SQL = f"SELECT {_COLS} FROM retail_lines WHERE {_SELECTION}"
NON_HOME_SELECTED_SQL = f"SELECT {_COLS} FROM retail_lines WHERE {_SELECTION} AND country <> 'United Kingdom'"
LINE_COUNT_SQL = "SELECT count(*) AS n_rows, 9 AS n_columns FROM retail_lines"
SELECTED_QUANTITY_TOTALS_SQL = f"""
SELECT CAST(sum(quantity) AS BIGINT) AS total_quantity, min(quantity) AS min_quantity,
       max(quantity) AS max_quantity
FROM retail_lines WHERE {_SELECTION}"""
MISSING_VALUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL{' OR CAST(' + c + ' AS VARCHAR) = \'nan\'' if c == 'unit_price' else ''}) AS missing FROM retail_lines"
    for c in RETAIL_COLUMNS
)
SCHEMA_PROFILE_SQL = """
SELECT c.position, c.column_name, c.data_type, t.n_rows, 9 AS n_columns
FROM (VALUES (1, 'invoice_no', 'string'), (2, 'stock_code', 'string'), (3, 'description', 'string'),
             (4, 'quantity', 'int'), (5, 'invoice_ts', 'timestamp_ntz'), (6, 'unit_price', 'double'),
             (7, 'customer_id', 'bigint'), (8, 'country', 'string'), (9, 'file_day', 'date'))
     AS c(position, column_name, data_type),
     (SELECT count(*) AS n_rows FROM retail_lines) AS t"""
TOP_QUANTITY_SQL = f"""
SELECT {_COLS}, CAST(row_number() OVER (ORDER BY quantity DESC, invoice_no NULLS FIRST, stock_code NULLS FIRST,
       description NULLS FIRST, invoice_ts NULLS FIRST, unit_price NULLS FIRST, customer_id NULLS FIRST,
       country NULLS FIRST, file_day NULLS FIRST) AS INTEGER) AS rank
FROM retail_lines WHERE quantity IS NOT NULL
ORDER BY rank LIMIT 10"""
COUNTRY_TOTALS_SQL = """
SELECT country, count(*) AS n_lines, count(DISTINCT invoice_no) AS n_invoices,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       coalesce(sum(CASE WHEN quantity IS NOT NULL AND unit_price IS NOT NULL AND CAST(unit_price AS VARCHAR) <> 'nan'
                         THEN quantity * unit_price END), 0.0) AS revenue
FROM retail_lines GROUP BY country"""
STOCK_TOTALS_SQL = """
SELECT stock_code, count(*) AS n_lines, count(DISTINCT invoice_no) AS n_invoices,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, count(DISTINCT description) AS n_descriptions
FROM retail_lines GROUP BY stock_code"""
EXACT_REPEAT_SQL = f"SELECT {_COLS}, count(*) AS copies FROM retail_lines GROUP BY ALL"
LINE_VALIDATION_SQL = f"""
SELECT {_COLS},
       CASE WHEN quantity IS NULL THEN 'quantity_missing'
            WHEN unit_price IS NULL OR CAST(unit_price AS VARCHAR) = 'nan' THEN 'price_missing'
            WHEN country IS NULL THEN 'country_missing' END AS reason
FROM retail_lines"""
VALIDATION_COUNTS_SQL = f"""
SELECT reason, count(*) AS n_lines FROM ({LINE_VALIDATION_SQL}) GROUP BY reason"""
LATE_ARRIVALS_SQL = """
SELECT file_day, count(*) AS n_lines,
       count(*) FILTER (WHERE CAST(invoice_ts AS DATE) < file_day) AS n_late,
       CAST(coalesce(max(CASE WHEN CAST(invoice_ts AS DATE) < file_day
                              THEN date_diff('day', CAST(invoice_ts AS DATE), file_day) END), 0) AS INTEGER)
         AS max_days_late
FROM retail_lines GROUP BY file_day"""


# ---------------------------------------------------------------------------
# Jobs over a folder of daily export files.


def read_retail_day_files(spark: SparkSession, paths) -> DataFrame:
    """Every line of every daily CSV export file, typed, with the day from the file name.

    The scan fails when a file's header differs in names or order from the
    column list (which the first file must match too).
    """
    from tessera.sources.day_files import read_day_files
    from tessera.sources.tables import RETAIL_FILE_SCHEMA

    return read_day_files(spark, paths, RETAIL_FILE_SCHEMA, "file_day", check=True)


@dataclass
class DayFilesReport:
    """The tables of the daily-files report, each a lazy DataFrame."""

    counts: DataFrame
    schema: DataFrame
    quantity_totals: DataFrame
    selected: DataFrame
    outside_home: DataFrame


def day_files_report(spark: SparkSession, paths) -> DayFilesReport:
    """Read the day files as one table; report record count and schema, the retail
    selection and its quantity totals, and the selected lines outside the United Kingdom."""
    lines = read_retail_day_files(spark, paths)
    selected = selected_lines(lines)
    return DayFilesReport(
        counts=relational.row_count(lines),
        schema=profiling.table_profile(lines),
        quantity_totals=relational.sum_min_max(selected, "quantity"),
        selected=selected,
        outside_home=outside_home_country(selected),
    )


def customer_features(df: DataFrame) -> DataFrame:
    """Per known customer: distinct invoices, units bought and spend."""
    return df.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_distinct("invoice_no").alias("n_invoices"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum(_revenue_term()), F.lit(0.0)).alias("spend"),
    )


def customer_segments(spark: SparkSession, base_dir: str, k: int = 4, seed: int = 42) -> DataFrame:
    """Customers segmented by k-means (k = 4) on invoices, units and spend, unscaled.

    The feature table is persisted while k-means reads it several times.
    """
    from tessera.operators import clustering

    feats = customer_features(retail_lines(spark, base_dir)).withColumn(
        "features", F.array(F.col("n_invoices").cast("double"), F.col("units").cast("double"), F.col("spend"))
    )
    feats = feats.persist()
    try:
        model = clustering.fit_kmeans(feats, k, "features", seed)
    finally:
        feats.unpersist()
    return model.assign(feats, "features", "segment").select(
        "customer_id", "n_invoices", "units", "spend", "segment", "centroid"
    )


def daily_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue of every calendar day from the first sale to the last, and its mean over seven days.

    Days without lines have revenue 0. Only one row per day goes through the
    window, however many lines a day has.
    """
    priced = F.col("quantity").isNotNull() & F.col("unit_price").isNotNull() & ~F.isnan("unit_price")
    days = (
        read_table(spark, base_dir, RETAIL_LINES)
        .groupBy(F.to_date("invoice_ts").alias("sale_day"))
        .agg(F.sum(F.when(priced, F.col("quantity") * F.col("unit_price"))).alias("sold"))
    )
    calendar = days.agg(F.sequence(F.min("sale_day"), F.max("sale_day")).alias("all_days")).select(
        F.explode("all_days").alias("sale_day")
    )
    week = Window.orderBy("sale_day").rowsBetween(-6, 0)
    return (
        calendar.join(days, "sale_day", "left")
        .select("sale_day", F.coalesce("sold", F.lit(0.0)).alias("revenue"))
        .withColumn("revenue_7d", F.avg("revenue").over(week))
    )


DAILY_TREND_SQL = """
WITH days AS (
  SELECT CAST(invoice_ts AS DATE) AS sale_day,
         sum(CASE WHEN CAST(unit_price AS VARCHAR) <> 'nan' THEN quantity * unit_price END) AS sold
  FROM retail_lines GROUP BY 1),
calendar AS (
  SELECT CAST(unnest(generate_series(min(sale_day), max(sale_day), INTERVAL 1 DAY)) AS DATE) AS sale_day FROM days)
SELECT sale_day, coalesce(sold, 0.0) AS revenue,
       avg(coalesce(sold, 0.0)) OVER (ORDER BY sale_day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS revenue_7d
FROM calendar LEFT JOIN days USING (sale_day)"""
