"""Jobs over the whole history of sales: all sources in one table, returns, empty shelves and restated months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.dates import parse_dates, utc_day
from tillsight.functions.measures import money
from tillsight.operators import deliveries, receipts, restatements, shelves
from tillsight.operators.cleaning import reported
from tillsight.operators.joins import bounded_broadcast, return_keys
from tillsight.plans.fact import sales_lines
from tillsight.plans.loads import report_load
from tillsight.session import run_dir
from tillsight.sources.tables import EXTRACT_TABLES, EXTRACTS, read_table, read_tables

HISTORY = "sale_date date, store_id bigint, customer_id bigint, product_id bigint, quantity bigint, sales double, source string"


def dated_extracts(spark: SparkSession, root: str) -> DataFrame:
    """The lines of both yearly extracts with their dates read."""
    return sales_lines(read_tables(spark, root, EXTRACT_TABLES)).withColumn("transaction_date", parse_dates("transaction_date"))


def history_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Sales lines with a ``sale_date`` from the extracts, the tills' receipts and the shops' files, by source."""
    sources = {f"extract_{year}": read_table(spark, root, name).withColumn("sale_date", parse_dates("transaction_date"))
               for year, name in EXTRACTS.items()}
    lines = receipts.current_lines(read_table(spark, root, "receipt_lines"))
    sources["receipts"] = lines.where(~F.col("quantity").eqNullSafe(0)).withColumn("sale_date", utc_day("sold_at"))
    opened = deliveries.opened_files(read_table(spark, root, "delivered_files"))
    sources["files"] = deliveries.sales_lines(deliveries.delivered_lines(opened)).withColumnRenamed("transaction_date", "sale_date")
    return sources


def load_history(lines: DataFrame, products: DataFrame, source: str, out: str) -> None:
    """Put the lines of one source, priced, in place of what the history at ``out`` holds of it."""
    prices = products.select("product_id", money("product_retail_price").alias("price")).dropDuplicates(["product_id"])
    priced = lines.join(bounded_broadcast(prices), "product_id", "left").select(
        "sale_date", "store_id", "customer_id", "product_id", "quantity", (F.col("quantity") * F.col("price")).alias("sales"))
    reported(priced).write.mode("overwrite").parquet(f"{out}/source={source}")


def build_sales_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the sales of all sources as one table with a partition for each; report its rows and total sales."""
    out, products = out or run_dir(spark, "sales_history"), read_table(spark, root, "products")
    for source, lines in history_sources(spark, root).items():
        load_history(lines, products, source, out)
    written = spark.read.schema(HISTORY).parquet(out)
    report_load(written, out)
    return written.select("source", *written.columns[:-1])


def trace_returns(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Trace returned lines to their latest possible sale; write those of more units than were sold apart."""
    out = out or run_dir(spark, "traced_returns")
    returns = return_keys(read_table(spark, root, "return_lines")).withColumn("return_date", parse_dates("return_date"))
    shelves.traced_returns(returns, dated_extracts(spark, root)).write.mode("overwrite").parquet(f"{out}/traced")
    traced = spark.read.parquet(f"{out}/traced")
    traced.where(~F.col("covered")).write.mode("overwrite").parquet(f"{out}/not_covered")
    return traced


def empty_shelf_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Spells in which a store sold none of a product that it otherwise sells often."""
    return shelves.empty_shelves(dated_extracts(spark, root))


def restated_store_sales(spark: SparkSession, root: str) -> DataFrame:
    """Each store's monthly till sales as known at the end of every month, beside the figure of the month before."""
    exports, products = read_table(spark, root, "receipt_lines"), read_table(spark, root, "products")
    return restatements.restated_sales(exports, products)
