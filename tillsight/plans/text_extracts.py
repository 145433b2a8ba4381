"""Jobs over comma-separated extracts and messy headers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.cleaning import normalized_names
from tillsight.operators.joins import union_extracts
from tillsight.sources.tables import TRANSACTIONS
from tillsight.sources.text_files import read_csv, read_csv_columns

# The columns the reporting jobs take from a sales extract.
SALES_COLUMNS = ["transaction_date", "product_id", "customer_id", "store_id", "quantity"]


def read_text_extracts(spark: SparkSession, paths: Mapping[int, str]) -> DataFrame:
    """Read yearly CSV extracts with the declared schema and tag each line with its extract."""
    return union_extracts(read_csv(spark, p, TRANSACTIONS).withColumn("source_extract", F.lit(y))
                          for y, p in paths.items())


def read_extract_columns(spark: SparkSession, path: str,
                         columns: Sequence[str] = SALES_COLUMNS) -> DataFrame:
    """Read only the named columns of a CSV extract, by header name."""
    return read_csv_columns(spark, path, columns, TRANSACTIONS)


def header_report(spark: SparkSession, headers: Mapping[str, Sequence[str]]) -> DataFrame:
    """Raw and normalized header names of each table, by position.

    Raises ValueError if two headers of one table normalize to the same name.
    """
    rows = [(table, i, raw, norm)
            for table, raw_names in headers.items()
            for i, (raw, norm) in enumerate(zip(raw_names, normalized_names(raw_names)), start=1)]
    return spark.createDataFrame(
        rows, "table_name string, position int, raw_header string, normalized_header string")
