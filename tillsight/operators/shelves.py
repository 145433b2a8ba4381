"""What the sales lines tell about single shelves: where returned goods came from, and when a product had run out.

A shelf is a product in a store. Both operators first reduce the lines to one row per shelf and day, so
that no shelf has more rows than there are days, however much it sells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.measures import quantity_sum
from tillsight.operators.joins import bounded_broadcast
from tillsight.session import materialize

SHELF = ["store_id", "product_id"]


def traced_returns(returns: DataFrame, lines: DataFrame) -> DataFrame:
    """Each returned line with the last day of sale it can come from, and whether the store had sold enough.

    ``lines`` have a parsed ``transaction_date`` and ``returns`` a ``return_date``. ``units_sold`` and
    ``units_returned`` count up to and including the day of the return. A return without store, product or
    date stays, with NULL findings; repeated returns stay repeated.
    """
    sold = lines.select(*SHELF, F.col("transaction_date").alias("day"), F.col("transaction_date").alias("sale_day"),
                        F.col("quantity").alias("sold"), F.lit(None).cast("bigint").alias("returned"), F.lit(False).alias("is_return"))
    back = returns.select(*SHELF, F.col("return_date").alias("day"), F.lit(None).cast("date").alias("sale_day"),
                          F.lit(None).cast("bigint").alias("sold"), F.col("quantity").alias("returned"), F.lit(True).alias("is_return"))
    days = (sold.unionByName(back).dropna(subset=[*SHELF, "day"]).groupBy(*SHELF, "day")
            .agg(F.max("sale_day").alias("sale_day"), quantity_sum("sold").alias("sold"),
                 quantity_sum("returned").alias("returned"), F.max("is_return").alias("is_return")))
    so_far = Window.partitionBy(*SHELF).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = days.select(
        *SHELF, F.col("day").alias("return_date"), "is_return", F.max("sale_day").over(so_far).alias("last_sale_date"),
        F.sum("sold").over(so_far).alias("units_sold"), F.sum("returned").over(so_far).alias("units_returned"),
    ).where("is_return").drop("is_return")
    return returns.join(known, [*SHELF, "return_date"], "left").select(
        "return_date", *SHELF, F.col("quantity").alias("return_quantity"), "last_sale_date",
        F.date_diff("return_date", "last_sale_date").alias("days_since_sale"), "units_sold", "units_returned",
        (F.col("units_returned") <= F.col("units_sold")).alias("covered"))


def empty_shelves(lines: DataFrame, below: float = 0.001) -> DataFrame:
    """Spells of a store's trading days on which a product that it sells often was not sold.

    ``lines`` have a parsed ``transaction_date``. A spell lies between two successive days of sale. Its
    ``chance`` is that of so many days without a sale if the product sold as often as it does between its
    first and last day there. Spells with a chance ``below`` the bound are reported.
    """
    shelf_days = materialize(lines.select(*SHELF, F.col("transaction_date").alias("day")).dropna().distinct())
    store = Window.partitionBy("store_id").orderBy("day")
    trading = shelf_days.select("store_id", "day").distinct().select(
        "store_id", "day", F.row_number().over(store).alias("day_no"),
        F.lag("day").over(store).alias("day_before"), F.lead("day").over(store).alias("day_after"))
    shelf = Window.partitionBy(*SHELF)
    sales = shelf_days.join(bounded_broadcast(trading), ["store_id", "day"])
    spells = sales.select(
        *SHELF, F.lag("day_after").over(shelf.orderBy("day")).alias("first_day"), F.col("day_before").alias("last_day"),
        (F.col("day_no") - F.lag("day_no").over(shelf.orderBy("day")) - 1).cast("bigint").alias("trading_days"),
        (F.count("day").over(shelf) / (F.max("day_no").over(shelf) - F.min("day_no").over(shelf) + 1)).alias("share"))
    chance = F.pow(1 - F.col("share"), F.col("trading_days"))
    return spells.where(F.col("trading_days") > 0).select(
        *SHELF, "first_day", "last_day", "trading_days", chance.alias("chance")).where(F.col("chance") < below)
