"""Streaming jobs over the yearly extract files of a folder, run to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.session import run_dir
from tillsight.sources.tables import DIMENSION_TABLES, read_tables
from tillsight.streaming.daily_store import Dimensions, run_daily_store_sales
from tillsight.streaming.kpi import run_kpi_totals


def _dims(spark: SparkSession, root: str) -> Dimensions:
    t = read_tables(spark, root, DIMENSION_TABLES)
    return Dimensions(t.customers, t.products, t.stores, t.regions)


def stream_daily_store_sales(spark: SparkSession, root: str, job_dir: str | None = None) -> DataFrame:
    """Stream the extract files of ``root`` one per batch into daily store totals."""
    return run_daily_store_sales(spark, root, _dims(spark, root),
                                 job_dir or run_dir(spark, "stream_daily_store"))


def stream_kpi_totals(spark: SparkSession, root: str, job_dir: str | None = None) -> DataFrame:
    """Stream the extract files of ``root`` one per batch into the headline figures."""
    return run_kpi_totals(spark, root, _dims(spark, root),
                          job_dir or run_dir(spark, "stream_kpi"))
