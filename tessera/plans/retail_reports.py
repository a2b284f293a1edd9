"""Retail reports for sales and product teams: the sales mart, the product catalogue,
baskets, customer cohorts and cancellations.

All of them read ``retail_lines``. Repeated lines count each time unless a
report says otherwise.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import safe_share
from tessera.plans.retail import read_validated, retail_lines, tag_line_validation, write_validated
from tessera.session import scratch_dir
from tessera.sources.tables import RETAIL_COLUMNS, RETAIL_SCHEMA

# Two products count as bought together often if at least one basket in this many holds both.
BASKETS_PER_PAIR = 100


def catalog(lines: DataFrame) -> DataFrame:
    """One entry per product: usual description, latest price, first and last day of sale.

    Descriptions differ in case and spaces only by accident, so they are compared
    in upper case with single spaces. They are counted per product and text
    first, which spreads a product with very many lines over all tasks. Lines are
    also summed up per product and price before the latest price is sought: that
    needs no sorting of lines, as a product has few prices.
    """
    text = F.upper(F.trim(F.regexp_replace("description", " +", " ")))
    texts = lines.select("stock_code", text.alias("text")).where("text <> ''").groupBy("stock_code", "text").count()
    usual = texts.groupBy("stock_code").agg(F.min(F.struct(-F.col("count"), "text"))["text"].alias("description"))
    priced = (F.col("unit_price") > 0) & ~F.isnan("unit_price")
    day = F.to_date("invoice_ts")
    prices = lines.groupBy("stock_code", "unit_price").agg(
        F.max("invoice_ts").alias("invoice_ts"), F.min(day).alias("first_day"), F.max(day).alias("last_day")
    )
    facts = prices.groupBy("stock_code").agg(
        F.max(F.when(priced, F.struct("invoice_ts", "unit_price")))["unit_price"].alias("price"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
    return facts.join(usual, "stock_code", "left").select("stock_code", "description", "price", "first_day", "last_day")


def product_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog(retail_lines(spark, base_dir))


@dataclass
class SalesMart:
    """Tables of the sales mart, read from where they were written."""

    sales: DataFrame
    quarantine: DataFrame
    products: DataFrame


def build_sales_mart(lines: DataFrame, folder: str) -> SalesMart:
    """Write clean sales, quarantined lines with their reason, and the product table under ``folder``.

    The lines are checked and split in one pass. Countries are trimmed and put in
    upper case in the clean sales, so that each has one spelling. Every build writes
    its tables to a place of its own in ``folder`` and becomes the current one only
    when all are complete. So a build can be repeated at any time, also after one that was
    stopped, and jobs that still read the tables of an earlier one are not disturbed.
    Equal lines give equal tables. Earlier builds stay until someone removes them.
    """
    spark, build = lines.sparkSession, f"build-{uuid.uuid4().hex}"
    tagged = tag_line_validation(lines.select(*RETAIL_COLUMNS))
    country = F.when(F.col("reason").isNull(), F.upper(F.trim("country"))).otherwise(F.col("country"))
    write_validated(tagged.withColumn("country", country), f"{folder}/{build}/lines")
    catalog(lines).write.parquet(f"{folder}/{build}/products")
    complete = spark.range(1).select(F.lit(build).alias("build"), F.current_timestamp().alias("built_at"))
    complete.write.mode("append").parquet(f"{folder}/builds")
    return read_sales_mart(spark, folder)


def read_sales_mart(spark: SparkSession, folder: str) -> SalesMart:
    """The tables of the latest complete build under ``folder``."""
    build = spark.read.parquet(f"{folder}/builds").orderBy(F.desc("built_at")).first()["build"]
    tagged = tag_line_validation(spark.createDataFrame([], RETAIL_SCHEMA))
    return SalesMart(*read_validated(tagged, f"{folder}/{build}/lines"), spark.read.parquet(f"{folder}/{build}/products"))


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Invoices, units, revenue and cancelled revenue per month and country."""
    revenue = F.col("quantity") * F.col("unit_price")
    cancelled = F.when(F.col("invoice_no").startswith("C"), revenue)
    return sales.groupBy(F.trunc(F.to_date("invoice_ts"), "month").alias("month"), "country").agg(
        F.count_distinct("invoice_no").alias("n_invoices"),
        F.sum("quantity").alias("units"),
        F.sum(revenue).alias("revenue"),
        F.coalesce(F.sum(cancelled), F.lit(0.0)).alias("cancelled"),
    )


def sales_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the sales mart in a new folder and report its monthly sales per country."""
    return monthly_sales(build_sales_mart(retail_lines(spark, base_dir), scratch_dir(spark, "sales-mart")).sales)


def basket_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products often bought together: support, confidence and lift in both directions.

    A pair is only as frequent as its rarer product, so rare products leave the
    baskets before pairs are built. What remains of a basket is small.
    """
    bought = retail_lines(spark, base_dir).where("quantity > 0").select("invoice_no", "stock_code").distinct()
    n_baskets = bought.agg(F.count_distinct("invoice_no").alias("n")).scalar()
    often = (
        bought.groupBy("stock_code")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") * BASKETS_PER_PAIR >= n_baskets)
    )
    items = bought.join(often, "stock_code")
    left = items.select("invoice_no", F.col("stock_code").alias("antecedent"), F.col("n").alias("n_left"))
    right = items.select("invoice_no", F.col("stock_code").alias("consequent"), F.col("n").alias("n_right"))
    both = (
        left.join(right, "invoice_no")
        .where(F.col("antecedent") != F.col("consequent"))
        .groupBy("antecedent", "consequent", "n_left", "n_right")
        .agg(F.count(F.lit(1)).alias("n_both"))
        .where(F.col("n_both") * BASKETS_PER_PAIR >= n_baskets)
    )
    return both.select(
        "antecedent",
        "consequent",
        "n_both",
        (F.col("n_both") / n_baskets).alias("support"),
        (F.col("n_both") / F.col("n_left")).alias("confidence"),
        (F.col("n_both") * n_baskets / (F.col("n_left") * F.col("n_right"))).alias("lift"),
    )


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many customers of each first month buy again in every later month, zeros included."""
    month = F.trunc(F.to_date("invoice_ts"), "month")
    customers = (
        retail_lines(spark, base_dir)
        .where("customer_id IS NOT NULL AND quantity > 0")
        .groupBy("customer_id")
        # At most one entry per calendar month.
        .agg(F.min(month).alias("cohort_month"), F.collect_set(month).alias("months"))
    )
    active = customers.select("cohort_month", F.explode("months").alias("month")).groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active")
    )
    sizes = active.where("month = cohort_month").select("cohort_month", F.col("active").alias("cohort_size"))
    last = active.agg(F.max("month")).scalar()
    calendar = sizes.select("*", F.explode(F.sequence("cohort_month", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return calendar.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size",
        F.coalesce("active", F.lit(0)).alias("active"),
        safe_share(F.coalesce("active", F.lit(0)), F.col("cohort_size")).alias("retention"),
    )


def cancellation_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cancelled line with the latest earlier sale that it can undo.

    That is a sale of the same product to the same customer, of at least as many
    units. Equal cancellations look for their sale once.
    """
    lines = retail_lines(spark, base_dir)
    is_cancelled = F.col("invoice_no").startswith("C")
    cancelled = lines.where(is_cancelled & (F.col("quantity") < 0)).select(
        "invoice_no", "stock_code", "customer_id", "quantity", "invoice_ts"
    )
    key = ["customer_id", "stock_code"]
    sales = lines.where(~is_cancelled & (F.col("quantity") > 0)).select(
        *key, F.col("invoice_ts").alias("sale_ts"), F.col("invoice_no").alias("sale_invoice_no"), F.col("quantity").alias("sold")
    )
    wanted = [*key, "quantity", "invoice_ts"]
    found = (
        cancelled.select(*wanted)
        .distinct()
        .join(sales, key)
        .where((F.col("sale_ts") <= F.col("invoice_ts")) & (F.col("sold") >= -F.col("quantity").cast("long")))
        .groupBy(*wanted)
        .agg(F.max(F.struct("sale_ts", "sale_invoice_no")).alias("sale"))
    )
    return cancelled.join(found, wanted, "left").select(*cancelled.columns, "sale.sale_invoice_no", "sale.sale_ts")


# ---------------------------------------------------------------------------
# Reference SQL over the same table.

PRODUCT_CATALOG_SQL = """
WITH t AS (SELECT stock_code, upper(trim(regexp_replace(description, ' +', ' ', 'g'), ' ')) AS text FROM retail_lines),
c AS (SELECT stock_code, text, row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, text) AS place
      FROM t WHERE text <> '' GROUP BY stock_code, text),
p AS (SELECT stock_code, unit_price, row_number() OVER (PARTITION BY stock_code ORDER BY invoice_ts DESC, unit_price DESC) AS place
      FROM retail_lines WHERE unit_price > 0 AND CAST(unit_price AS VARCHAR) <> 'nan')
SELECT r.stock_code, any_value(c.text) AS description, any_value(p.unit_price) AS price,
       min(CAST(invoice_ts AS DATE)) AS first_day, max(CAST(invoice_ts AS DATE)) AS last_day
FROM retail_lines r LEFT JOIN c ON c.stock_code = r.stock_code AND c.place = 1
     LEFT JOIN p ON p.stock_code = r.stock_code AND p.place = 1
GROUP BY r.stock_code"""
SALES_MART_SQL = """
SELECT CAST(date_trunc('month', invoice_ts) AS DATE) AS month, upper(trim(country, ' ')) AS country,
       count(DISTINCT invoice_no) AS n_invoices, CAST(sum(quantity) AS BIGINT) AS units,
       sum(quantity * unit_price) AS revenue,
       coalesce(sum(quantity * unit_price) FILTER (WHERE starts_with(invoice_no, 'C')), 0.0) AS cancelled
FROM retail_lines
WHERE quantity IS NOT NULL AND country IS NOT NULL AND CAST(unit_price AS VARCHAR) <> 'nan'
GROUP BY 1, 2"""
BASKET_RULES_SQL = """
WITH b AS (SELECT DISTINCT invoice_no, stock_code FROM retail_lines WHERE quantity > 0),
n AS (SELECT count(DISTINCT invoice_no) AS n FROM b), s AS (SELECT stock_code, count(*) AS n FROM b GROUP BY stock_code),
p AS (SELECT x.stock_code AS a, y.stock_code AS c, count(*) AS n_both
      FROM b x JOIN b y ON x.invoice_no = y.invoice_no AND x.stock_code <> y.stock_code GROUP BY 1, 2)
SELECT a AS antecedent, c AS consequent, n_both, n_both / n.n AS support, n_both / sa.n AS confidence,
       (n_both / sa.n) / (sc.n / n.n) AS lift
FROM p JOIN s sa ON sa.stock_code = a JOIN s sc ON sc.stock_code = c, n WHERE n_both * 100 >= n.n"""
COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_ts) AS DATE) AS month
           FROM retail_lines WHERE customer_id IS NOT NULL AND quantity > 0),
f AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month),
c AS (SELECT cohort_month, cohort_size,
             unnest(generate_series(0, date_diff('month', cohort_month, (SELECT max(month) FROM m)))) AS months_since FROM s),
a AS (SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, count(*) AS active
      FROM m JOIN f USING (customer_id) GROUP BY 1, 2)
SELECT cohort_month, CAST(months_since AS INTEGER) AS months_since, cohort_size, coalesce(active, 0) AS active,
       coalesce(active, 0) / cohort_size AS retention
FROM c LEFT JOIN a USING (cohort_month, months_since)"""
CANCELLATION_MATCH_SQL = """
WITH c AS (SELECT row_number() OVER () AS id, * FROM retail_lines WHERE starts_with(invoice_no, 'C') AND quantity < 0),
m AS (SELECT c.id, s.invoice_no AS sale_invoice_no, s.invoice_ts AS sale_ts,
             row_number() OVER (PARTITION BY c.id ORDER BY s.invoice_ts DESC, s.invoice_no DESC) AS place
      FROM c JOIN retail_lines s ON s.customer_id = c.customer_id AND s.stock_code = c.stock_code
           AND NOT starts_with(s.invoice_no, 'C') AND s.invoice_ts <= c.invoice_ts AND s.quantity >= -c.quantity)
SELECT c.invoice_no, c.stock_code, c.customer_id, c.quantity, c.invoice_ts, m.sale_invoice_no, m.sale_ts
FROM c LEFT JOIN m ON m.id = c.id AND m.place = 1"""
