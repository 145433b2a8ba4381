"""The sales and returns facts built from a folder of raw tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.joins import (
    BROADCAST_ROWS, FACT_COLUMNS, customer_totals, is_bounded, line_fact, returns_fact, sales_fact, tagged_extracts,
    union_extracts,
)
from tillsight.operators.sketches import sample_lines
from tillsight.sources.tables import FACT_TABLES, RETURNS_TABLES, RetailTables, read_tables


def sales_lines(tables: RetailTables, tag: bool = False) -> DataFrame:
    """Both yearly extracts bound by column name, repeats kept."""
    ex = tables.extracts()
    return tagged_extracts(ex) if tag else union_extracts(ex.values())


def fact_from(tables: RetailTables, fill_labels: bool = True, tag: bool = False, by_month: bool = False) -> DataFrame:
    """The wide sales fact (exact decimal money) of the given tables."""
    return sales_fact(sales_lines(tables, tag), tables.customers, tables.products,
                      tables.stores, tables.regions, fill_labels=fill_labels,
                      keep=("source_extract",) if tag else (), by_month=by_month)


def sampled_fact_of(spark: SparkSession, root: str, fraction: float = 0.1) -> DataFrame:
    """The wide sales fact of a seeded sample of the raw lines."""
    t = read_tables(spark, root, FACT_TABLES)
    sampled = union_extracts(sample_lines(extract, fraction) for extract in t.extracts().values())
    return sales_fact(sampled, t.customers, t.products, t.stores, t.regions)


def sales_fact_of(spark: SparkSession, root: str, fill_labels: bool = True) -> DataFrame:
    """The wide sales fact of the raw tables in ``root``."""
    return fact_from(read_tables(spark, root, FACT_TABLES), fill_labels)


def customer_sales(tables: RetailTables, lines: DataFrame, keys: Sequence[str] = (), max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Sales of the raw ``lines`` for reports that group by customer labels and ``keys``.

    While the customers fit a broadcast these are the lines of the fact. Beyond ``max_rows``
    customers they are sums per customer, with the number of ``lines`` behind each.
    """
    if is_bounded(tables.customers, max_rows):
        return sales_fact(lines, tables.customers, tables.products, tables.stores, tables.regions)
    return customer_totals(line_fact(lines, tables.products, tables.stores, tables.regions), tables.customers, keys)


def customer_sales_of(spark: SparkSession, root: str, keys: Sequence[str] = (), max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``customer_sales`` of both yearly extracts."""
    t = read_tables(spark, root, FACT_TABLES)
    return customer_sales(t, sales_lines(t), keys, max_rows)


def fact_by_id(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact with each line once, even where a customer or product was exported twice.

    For figures per customer or visit that use no customer label: the lines
    meet one row per product id, and customers take no part.
    """
    t = read_tables(spark, root, FACT_TABLES)
    customers = t.customers.where(F.lit(False))
    products = t.products.dropDuplicates(["product_id"])
    return sales_fact(sales_lines(t), customers, products, t.stores, t.regions)


def written_sales_fact(spark: SparkSession, path: str) -> DataFrame:
    """A fact table written by ``build_sales_fact``, money back as exact decimals.

    Reports over the written fact skip the joins and date parsing, and filters
    on year and month prune its partitions. The stored doubles hold at most
    six decimals, so the decimal cast restores the exact amounts.
    """
    df = spark.read.parquet(path).select(*FACT_COLUMNS)
    return df.withColumns({c: F.col(c).cast("decimal(38,6)") for c in ("sales", "cost", "profit")})


def returns_fact_of(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, RETURNS_TABLES)
    return returns_fact(t.return_lines, t.products, t.stores, t.regions)
