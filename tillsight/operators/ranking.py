"""Top-k lists, ordinal sorts and pages of a sorted table.

Top-k is written as ``row_number() <= k``; Spark then keeps only the first k
rows of each task before the final single-partition step.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.measures import money_sum, quantity_sum, round_money
from tillsight.session import materialize

PRODUCT_KEYS = ["product_name", "product_brand"]


def _dbl(c: Column) -> Column:
    return c.cast("double")


def numbered(df: DataFrame, order: Sequence[Column], name: str = "rank",
             partition: Sequence[str] = ()) -> DataFrame:
    """Number rows from 1 in the given order, optionally within partitions."""
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def top_k(totals: DataFrame, label: str, measure: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest measure, ties by label ascending, as rank 1..k."""
    n = numbered(totals, [F.col(measure).desc(), F.col(label).asc()])
    return n.where(F.col("rank") <= k).select("rank", label, _dbl(F.col(measure)).alias(measure))


def top_brands_by_profit(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` brands with the largest profit; ids sharing a brand label merge."""
    g = fact.groupBy("product_brand").agg(money_sum("profit").alias("profit"))
    return top_k(g, "product_brand", "profit", k)


def top_occupations_by_sales(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` occupations with the largest sales."""
    g = fact.groupBy("occupation").agg(money_sum("sales").alias("sales"))
    return top_k(g, "occupation", "sales", k)


def top_stores_by_sales(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` store names with the largest sales; stores sharing a name merge."""
    g = fact.groupBy("store_name").agg(money_sum("sales").alias("sales"))
    return top_k(g, "store_name", "sales", k)


def product_totals(fact: DataFrame) -> DataFrame:
    """Sales, profit and quantity per (product_name, product_brand) label pair."""
    return fact.groupBy(*PRODUCT_KEYS).agg(
        money_sum("sales").alias("sales"), money_sum("profit").alias("profit"),
        quantity_sum().alias("quantity"))


def _rounded_products(df: DataFrame, first: str) -> DataFrame:
    return df.select(first, *PRODUCT_KEYS,
                     _dbl(round_money(F.col("sales"))).alias("sales"),
                     _dbl(round_money(F.col("profit"))).alias("profit"), "quantity")


def top_products(fact: DataFrame, k: int = 15) -> DataFrame:
    """Best-selling products by name and brand; money is rounded after ranking."""
    return top_products_from(product_totals(fact), k)


def top_products_from(totals: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` best-selling rows of ``product_totals``-shaped totals, rounded after ranking."""
    n = numbered(totals, [F.col("sales").desc(), F.col("product_name").asc(),
                          F.col("product_brand").asc()])
    return _rounded_products(n.where(F.col("rank") <= k), "rank")


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position", running: Mapping[str, str] | None = None) -> DataFrame:
    """Number the rows of a table of any size from 1 in the given order, without gaps.

    The rows are sorted in ranges, one range a task, and each range's numbers start after the rows counted
    before it. ``running`` maps new columns to columns whose running totals they take; NULLs add nothing.
    """
    row_bits = 33  # monotonically_increasing_id() has the task above them and its rows, from 0, in them
    placed = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()))
    placed = placed.withColumn("_range", F.shiftright("_at", row_bits))
    running = dict(running or {})
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("_range").agg(F.count("*").alias("_rows"), *[F.sum(c).alias(f"_{new}") for new, c in running.items()])
    starts = ranges.select("_range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("_rows", *[f"_{n}" for n in running])])
    within = Window.partitionBy("_range").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    place = F.col("_rows") + F.col("_at").bitwiseAND((1 << row_bits) - 1) + 1
    totals = {new: F.col(f"_{new}") + F.coalesce(F.sum(c).over(within), F.lit(0)) for new, c in running.items()}
    numbered_rows = placed.join(F.broadcast(starts), "_range")  # a row for each task that sorted
    return numbered_rows.withColumns({name: place, **totals}).select(*df.columns, name, *running)


def sort_page(df: DataFrame, order: Sequence[Column], page: int, size: int,
              name: str = "position") -> DataFrame:
    """Rows ``page * size + 1`` to ``(page + 1) * size`` of ``df``, of any size, in the given order.

    ``page`` counts from 0.
    """
    return number_rows(df, order, name).where(F.col(name).between(page * size + 1, (page + 1) * size))


def product_table_page(fact: DataFrame, sort_by: str = "profit", ascending: bool = False,
                       page: int = 1, size: int = 15) -> DataFrame:
    """One page of the product table sorted by a chosen column, money rounded after sorting."""
    key = F.col(sort_by).asc() if ascending else F.col(sort_by).desc()
    p = numbered(product_totals(fact), [key, F.col("product_name").asc(), F.col("product_brand").asc()], "position")
    p = p.where(F.col("position").between(page * size + 1, (page + 1) * size))
    return _rounded_products(p, "position")


def top_products_by_region(fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products within each store sales region."""
    g = fact.groupBy("sales_region", *PRODUCT_KEYS).agg(money_sum("sales").alias("sales"))
    n = numbered(g, [F.col("sales").desc(), F.col("product_name").asc(),
                     F.col("product_brand").asc()], partition=["sales_region"])
    return n.where(F.col("rank") <= k).select(
        "sales_region", "rank", *PRODUCT_KEYS, _dbl(F.col("sales")).alias("sales"))


def brand_share_by_region(fact: DataFrame) -> DataFrame:
    """Each brand's sales and share of its store region's sales, ranked within the region."""
    g = fact.groupBy("sales_region", "product_brand").agg(money_sum("sales").alias("sales"))
    region_total = F.sum("sales").over(Window.partitionBy("sales_region"))
    n = numbered(g.withColumn("region_sales", region_total),
                 [F.col("sales").desc(), F.col("product_brand").asc()],
                 partition=["sales_region"])
    share = F.when(F.col("region_sales") != 0,
                   _dbl(F.col("sales")) * 100 / _dbl(F.col("region_sales")))
    return n.select("sales_region", "rank", "product_brand", _dbl(F.col("sales")).alias("sales"),
                    share.alias("share_pct"))
