"""Approximate answers for monitoring at scale: sketches, quantiles and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.measures import count_lines, money_sum
from tillsight.operators.aggregates import sum_dated
from tillsight.session import materialize


def approx_active_customers_monthly(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per month, with exact line counts."""
    return sum_dated(
        fact, ["year", "month"], F.approx_count_distinct("customer_id", rsd).cast("double").alias("est_customers"),
        count_lines().alias("lines"))


def approx_store_daily_sales_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of each store's daily sales.

    Daily totals are exact; the percentiles come from Spark's Greenwald-Khanna
    summary, whose rank error is at most 1/accuracy of the store's days.
    """
    daily = (fact.where(F.col("store_id").isNotNull() & F.col("transaction_date").isNotNull())
             .groupBy("store_id", "transaction_date")
             .agg(money_sum("sales").cast("double").alias("sales")))
    q = daily.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.percentile_approx("sales", [0.5, 0.9], accuracy).alias("q"))
    return q.select("store_id", "days", F.col("q")[0].alias("p50_sales"),
                    F.col("q")[1].alias("p90_sales"))


def sample_lines(lines: DataFrame, fraction: float = 0.1, seed: int = 20240101) -> DataFrame:
    """Each line of a table read from files with a probability of ``fraction``, decided by its file and row.

    The sample stays the same however Spark splits the files. Sampled before any join, only its lines are joined.
    """
    cells = 1_000_000
    draw = F.pmod(F.xxhash64("_metadata.file_name", "_metadata.row_index", F.lit(seed)), F.lit(cells))
    return lines.where(draw < int(fraction * cells))


def sample_kpi_estimate(sampled: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Totals estimated from the fact of sampled lines, scaled up by 1/fraction."""
    return sampled.agg(count_lines().alias("sampled_lines"),
                 (money_sum("sales").cast("double") / fraction).alias("est_total_sales"),
                 (F.coalesce(F.sum("quantity"), F.lit(0)).cast("double") / fraction)
                 .alias("est_total_quantity"))


def frequent_items(lines: DataFrame, col: str, support: float = 0.01) -> DataFrame:
    """Items on at least ``support`` of all rows, with their number of rows.

    The rows are read once and shuffled as one partial count per item and
    task. The total counts every row, NULL items included.
    """
    counts = materialize(lines.groupBy(col).agg(count_lines().alias("lines")))
    total = counts.agg(F.sum("lines")).scalar()
    return (counts.where(F.col(col).isNotNull() & (F.col("lines") >= support * total))
            .select(col, F.col("lines").cast("double").alias("est_lines")))
