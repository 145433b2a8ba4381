"""Declared schemas of the raw retail tables and a loader for a folder of them.

Each table is one Parquet file named after the table. Columns are bound by
name, never by position: the two yearly extracts list theirs in different
orders.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType, LongType, StringType, StructField, StructType, TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype(), True) for name, dtype in fields])


TRANSACTIONS = _schema(
    ("transaction_date", StringType), ("product_id", LongType), ("customer_id", LongType),
    ("store_id", LongType), ("quantity", LongType), ("posted_at", TimestampType),
)
RETURN_LINES = _schema(
    ("return_date", StringType), ("product_id", StringType), ("store_id", StringType),
    ("quantity", LongType),
)
CUSTOMERS = _schema(
    ("customer_id", LongType), ("customer_acct_num", StringType),
    ("customer_address", StringType), ("customer_city", StringType),
    ("customer_country", StringType), ("birthdate", StringType), ("gender", StringType),
    ("total_children", LongType), ("education", StringType), ("acct_open_date", StringType),
    ("member_card", StringType), ("occupation", StringType), ("yearly_income", StringType),
)
PRODUCTS = _schema(
    ("product_id", LongType), ("product_brand", StringType), ("product_name", StringType),
    ("product_sku", LongType), ("product_retail_price", DoubleType),
    ("product_cost", DoubleType), ("product_weight", DoubleType), ("recyclable", LongType),
    ("low_fat", LongType),
)
STORES = _schema(
    ("store_id", LongType), ("region_id", LongType), ("store_type", StringType),
    ("store_name", StringType), ("store_street_address", StringType),
    ("store_city", StringType), ("store_state", StringType), ("store_country", StringType),
    ("store_phone", StringType), ("first_opened_date", StringType),
    ("last_remodel_date", StringType), ("total_sqft", LongType), ("grocery_sqft", LongType),
)
REGIONS = _schema(
    ("region_id", LongType), ("sales_district", StringType), ("sales_region", StringType),
)
CALENDAR_DAYS = _schema(("date", StringType))
RECEIPT_LINES = _schema(
    ("receipt_id", LongType), ("line_no", LongType), ("store_id", LongType),
    ("customer_id", LongType), ("product_id", LongType), ("quantity", LongType),
    ("sold_at", TimestampType), ("exported_at", TimestampType),
)
DELIVERED_FILES = _schema(
    ("file_id", LongType), ("delivered_at", TimestampType), ("content", StringType),
)

SCHEMAS: dict[str, StructType] = {
    "transactions_1997": TRANSACTIONS,
    "transactions_1998": TRANSACTIONS,
    "return_lines": RETURN_LINES,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "stores": STORES,
    "regions": REGIONS,
    "calendar_days": CALENDAR_DAYS,
    "receipt_lines": RECEIPT_LINES,
    "delivered_files": DELIVERED_FILES,
}

# The yearly sales extracts, keyed by the year each file was delivered for.
EXTRACTS = {1997: "transactions_1997", 1998: "transactions_1998"}


def table_path(root: str, name: str) -> str:
    """The Parquet file of table ``name`` in the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema; columns bind by name."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


# The tables that common groups of jobs read.
EXTRACT_TABLES = ("transactions_1997", "transactions_1998")
DIMENSION_TABLES = ("customers", "products", "stores", "regions")
FACT_TABLES = EXTRACT_TABLES + DIMENSION_TABLES
RETURNS_TABLES = ("return_lines", "products", "stores", "regions")


@dataclass(frozen=True)
class RetailTables:
    """The raw inputs of the sales reporting, as lazily read DataFrames.

    A table a job does not ask for is None, so a folder need only hold the
    tables the job reads.
    """

    transactions_1997: DataFrame | None = None
    transactions_1998: DataFrame | None = None
    return_lines: DataFrame | None = None
    customers: DataFrame | None = None
    products: DataFrame | None = None
    stores: DataFrame | None = None
    regions: DataFrame | None = None
    calendar_days: DataFrame | None = None

    def extracts(self) -> dict[int, DataFrame]:
        return {year: getattr(self, name) for year, name in EXTRACTS.items()}


def read_tables(spark: SparkSession, root: str,
                names: Iterable[str] | None = None) -> RetailTables:
    """Bind the named raw tables in ``root`` (all by default); rows are read only by actions."""
    wanted = RetailTables.__annotations__ if names is None else names
    return RetailTables(**{n: read_table(spark, root, n) for n in wanted})
