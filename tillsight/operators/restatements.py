"""Monthly till sales as they were known at the end of every month, before later corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import utc_day
from tillsight.functions.measures import money_sum
from tillsight.operators.receipts import LINE_KEY, latest_states, line_states, priced_lines

CELL = ["store_id", "sale_month"]


def month_of(time: str, months_on: int = 0) -> Column:
    """First day of the UTC month of a time, or of the month ``months_on`` later."""
    return F.add_months(F.trunc(utc_day(time), "month"), months_on)


def restated_sales(exports: DataFrame, products: DataFrame) -> DataFrame:
    """Sales per store and month of sale as known on the first day of every later month, beside the month before.

    Each export is read once, whatever the number of months: a receipt line adds its sales on the first day
    it is known in a form, and takes them back on the day it is known in another. The running sum of these
    changes is what was known. A store and month that was ever exported stays, with 0 if no line counts.
    """
    known = exports.withColumn("as_of", month_of("exported_at", 1))
    forms = latest_states(line_states(known, "as_of"), "as_of")
    until = F.lead("as_of").over(Window.partitionBy(*LINE_KEY).orderBy("as_of"))
    agreed = forms.withColumn("until", until).where(F.col("lowest").eqNullSafe(F.col("highest")))
    priced = priced_lines(agreed.select(*LINE_KEY, "highest.*", "exported_at", "as_of", "until"), products, "as_of", "until")
    change = F.explode(F.array(F.struct(F.col("as_of").alias("day"), F.col("sales").alias("by")),
                               F.struct(F.col("until").alias("day"), (-F.col("sales")).alias("by"))))
    changes = (priced.select("store_id", month_of("sold_at").alias("sale_month"), change.alias("change"))
               .select(*CELL, F.col("change.day").alias("as_of"), F.col("change.by").alias("by")).dropna(subset=["as_of"]))

    last = known.agg(F.max("as_of").alias("last"))
    cells = known.groupBy("store_id", month_of("sold_at").alias("sale_month")).agg(F.min("as_of").alias("first"))
    every = F.explode(F.sequence("first", "last", F.expr("interval 1 month")))
    grid = cells.join(F.broadcast(last)).select(*CELL, every.alias("as_of"), F.lit(0).cast("decimal(38,6)").alias("by"))
    sums = grid.unionByName(changes).groupBy(*CELL, "as_of").agg(money_sum("by").cast("decimal(38,6)").alias("by"))
    in_order = Window.partitionBy(*CELL).orderBy("as_of")
    totals = sums.select("as_of", *CELL, F.sum("by").over(in_order).cast("double").alias("sales"))
    return totals.withColumn("previous_sales", F.lag("sales").over(in_order))
