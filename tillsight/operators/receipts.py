"""Receipt lines as the tills export them: sent again, corrected, and bought together.

A receipt line is named by its receipt and its number there. The latest export of a line counts. If
that export gives the line in more than one form, the line is disputed and belongs to no report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.measures import money_sum, quantity_sum
from tillsight.operators.cleaning import fill_unknown, line_measures
from tillsight.operators.joins import bounded_broadcast
from tillsight.operators.pairs import pairs_within

LINE_KEY = ["receipt_id", "line_no"]
LINE_VALUES = ["store_id", "customer_id", "product_id", "quantity", "sold_at"]
STATE = ["exported_at", "lowest", "highest"]


def line_states(exports: DataFrame, *keys: str) -> DataFrame:
    """Exported rows in the form that ``latest_states`` merges, with the columns ``keys``."""
    values = F.struct(*LINE_VALUES)
    return exports.select(*LINE_KEY, *keys, "exported_at", values.alias("lowest"), values.alias("highest"))


def latest_states(states: DataFrame, *keys: str) -> DataFrame:
    """One row per receipt line and ``keys``: its latest export, with the lowest and highest form found there.

    The order of the rows and repeats among them change nothing, so exports can be merged in any order.
    """
    age = (-F.unix_micros("exported_at")).alias("age")
    return states.groupBy(*LINE_KEY, *keys).agg(
        F.min(F.struct(age, "lowest")).alias("low"), F.max(F.struct("exported_at", "highest")).alias("high"),
    ).select(*LINE_KEY, *keys, "high.exported_at", "low.lowest", "high.highest")


def agreed_lines(states: DataFrame) -> DataFrame:
    """The current row of every line that is not disputed."""
    return states.where(F.col("lowest").eqNullSafe(F.col("highest"))).select(*LINE_KEY, "highest.*", "exported_at")


def disputed_lines(states: DataFrame) -> DataFrame:
    """Lines whose latest export contradicts itself, with two of the forms it gives."""
    return states.where(~F.col("lowest").eqNullSafe(F.col("highest")))


def current_lines(exports: DataFrame) -> DataFrame:
    """The current row of every undisputed receipt line of the exports."""
    return agreed_lines(latest_states(line_states(exports)))


def priced_lines(lines: DataFrame, products: DataFrame, *keep: str) -> DataFrame:
    """Receipt lines with product labels, sales and profit, and the columns ``keep``; a product exported twice counts once."""
    prices = products.select("product_id", "product_name", "product_brand", "product_retail_price", "product_cost")
    priced = lines.join(bounded_broadcast(prices.dropDuplicates(["product_id"])), "product_id", "left")
    return fill_unknown(line_measures(priced), ["product_name", "product_brand"]).select(
        *LINE_KEY, *LINE_VALUES, "exported_at", "product_name", "product_brand", "sales", "profit", *keep)


def receipt_hours(priced: DataFrame) -> DataFrame:
    """Units and sales of each receipt per store and clock hour; ``receipts`` is 1 if anything was bought."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("sold_at") / 3600) * 3600)
    return priced.groupBy("store_id", hour.alias("hour_start"), "receipt_id").agg(
        F.max(F.coalesce(F.col("quantity") > 0, F.lit(False)).cast("bigint")).alias("receipts"),
        quantity_sum().alias("quantity"), money_sum("sales").cast("decimal(38,6)").alias("sales"))


def store_hours(hours: DataFrame, *keys: str) -> DataFrame:
    """Receipts, units and sales per store, clock hour and ``keys``; an hour of cancelled lines stays, with zeros.

    ``hours`` are those of single receipts, or sums of receipts that are told apart by ``keys``.
    """
    sums = [F.sum(c).cast(hours.schema[c].dataType).alias(c) for c in ("receipts", "quantity", "sales")]
    return hours.groupBy("store_id", "hour_start", *keys).agg(*sums)


def baskets(lines: DataFrame) -> DataFrame:
    """The distinct products of every receipt, cancelled lines left out."""
    bought = lines.where((F.col("quantity") > 0) & F.col("product_id").isNotNull())
    return bought.select("receipt_id", "product_id").distinct()


def product_affinity(basket_products: DataFrame, least_baskets: int = 2, one_in: int = 10_000) -> DataFrame:
    """Pairs of products found together in enough baskets, with confidence both ways and lift.

    Enough are ``least_baskets``, and one in ``one_in`` of all baskets.

    A pair is never more frequent than its rarer product, so products below the bounds leave before
    any pair is formed. A very large basket is spread over several tasks. ``basket_products`` is read
    several times and should be a written table.
    """
    total = basket_products.agg(F.count_distinct("receipt_id").alias("total"))
    enough = (F.col("baskets") >= least_baskets) & (F.col("baskets") * one_in >= F.col("total"))
    single = (basket_products.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
              .join(F.broadcast(total)).where(enough))
    items = basket_products.join(single.select("product_id"), "product_id", "left_semi")
    pairs = (pairs_within(items, "receipt_id", "product_id").where("product_id < other")
             .groupBy(F.col("product_id").alias("product_a"), F.col("other").alias("product_b")).agg(F.count(F.lit(1)).alias("baskets")))
    of_a = single.select(F.col("product_id").alias("product_a"), F.col("baskets").alias("baskets_a"), "total")
    of_b = single.select(F.col("product_id").alias("product_b"), F.col("baskets").alias("baskets_b"))
    found = pairs.join(of_a, "product_a").join(of_b, "product_b").where(enough)
    return found.select(
        "product_a", "product_b", "baskets", "baskets_a", "baskets_b",
        (F.col("baskets") / F.col("baskets_a")).alias("confidence_ab"),
        (F.col("baskets") / F.col("baskets_b")).alias("confidence_ba"),
        (F.col("baskets").cast("double") * F.col("total")
         / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift"))
