"""Dense grids: calendar gap fill, weekday-by-week heatmaps and label matrices.

A grid is the set of rows a report must show even where no line falls. It is
built from the small axis tables by exploding a short list of labels, never by
pairing the sales lines, and the sums are joined onto it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import WEEKDAY_NAMES, WEEKDAY_SHORT, parse_dates
from tillsight.functions.measures import count_lines, money_sum
from tillsight.operators.aggregates import (
    customer_value, keep_top, per_customer, sum_dated, top_occupations,
)
from tillsight.operators.filters import filter_years
from tillsight.session import materialize

def axis_labels(df: DataFrame, col: str) -> Column:
    """Distinct values of a label column as one sorted array, worked out inside the plan."""
    return df.agg(F.array_sort(F.collect_set(col))).scalar()


def calendar_days(calendar: DataFrame, years: Iterable[int] = ()) -> DataFrame:
    """Distinct real dates of the calendar file, optionally limited to some years."""
    days = calendar.select(parse_dates("date").alias("date")).where(F.col("date").isNotNull())
    return filter_years(days, list(years), "date").distinct()


def daily_totals(fact: DataFrame) -> DataFrame:
    """Exact sales per dated day; small, one row per day."""
    return sum_dated(fact, [F.col("transaction_date").alias("date")], money_sum("sales").alias("sales"))


def calendar_gap_fill(fact: DataFrame, days: DataFrame) -> DataFrame:
    """Every given calendar day with its sales, 0 where no line falls."""
    j = days.join(daily_totals(fact), "date", "left")
    return j.select("date", F.coalesce(F.col("sales"), F.lit(0)).cast("double").alias("sales"))


def week_grid(weeks: DataFrame) -> DataFrame:
    """Seven rows per week_start: each weekday's date, short name and position 1..7."""
    return (weeks.select("week_start", F.posexplode(F.array(*map(F.lit, WEEKDAY_SHORT)))
                         .alias("offset", "weekday_short"))
            .select("week_start", "weekday_short", (F.col("offset") + 1).alias("position"),
                    F.date_add("week_start", F.col("offset")).alias("date")))


def _heatmap(grid: DataFrame, sales: DataFrame) -> DataFrame:
    j = grid.join(sales, "date", "left")
    return j.select("week_start", "weekday_short", F.col("position").cast("int"),
                    F.coalesce(F.col("sales"), F.lit(0)).cast("double").alias("sales"))


def calendar_heatmap(fact: DataFrame, days: DataFrame) -> DataFrame:
    """Weekday by every calendar week of the given days; 0 outside the days."""
    weeks = days.select(F.trunc("date", "week").alias("week_start")).distinct()
    day_sales = days.join(daily_totals(fact), "date", "inner")
    return _heatmap(week_grid(weeks), day_sales)


def calendar_heatmap_observed(fact: DataFrame) -> DataFrame:
    """Weekday by each week that has a dated line; all seven weekdays present."""
    daily = materialize(daily_totals(fact))
    weeks = daily.select(F.trunc("date", "week").alias("week_start")).distinct()
    return _heatmap(week_grid(weeks), daily)


def label_grid(rows: DataFrame, row_col: str, col_col: str, col_labels: Column) -> DataFrame:
    """Each row label paired with every label of a short column axis."""
    return rows.select(row_col, F.explode(col_labels).alias(col_col))


def region_store_type_matrix(fact: DataFrame) -> DataFrame:
    """Sales and lines for every sales region and store type seen in the lines; 0 for gaps."""
    pairs = materialize(fact.groupBy("sales_region", "store_type").agg(
        money_sum("sales").alias("sales"), count_lines().alias("lines")))
    regions = pairs.select("sales_region").distinct()
    grid = label_grid(regions, "sales_region", "store_type", axis_labels(pairs, "store_type"))
    j = grid.join(pairs, ["sales_region", "store_type"], "left")
    return j.select("sales_region", "store_type",
                    F.coalesce(F.col("sales"), F.lit(0)).cast("double").alias("sales"),
                    F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"))


def occupation_region_matrix(fact: DataFrame, k: int | None = 12) -> DataFrame:
    """Sales per active customer as top occupation by region; 0 where a pair has no line.

    ``occupation_rank`` orders the occupations by their overall sales per
    customer, highest first, where a customer buying in two regions counts once.
    """
    pre = materialize(per_customer(fact, ["occupation", "sales_region"]))
    top_pre = keep_top(pre, top_occupations(pre, k), "occupation", k)
    pairs = customer_value(top_pre, ["occupation", "sales_region"])
    rank = customer_value(top_pre, ["occupation"]).select(
        "occupation",
        F.row_number().over(Window.orderBy(F.col("sales_per_customer").desc(),
                                           F.col("occupation").asc())).alias("occupation_rank"))
    grid = label_grid(rank, "occupation", "sales_region", axis_labels(pairs, "sales_region"))
    j = (grid.join(pairs.select("occupation", "sales_region", "sales_per_customer"),
                   ["occupation", "sales_region"], "left")
         .join(rank, "occupation", "left"))
    return j.select("occupation", "sales_region", F.col("occupation_rank").cast("int"),
                    F.coalesce(F.col("sales_per_customer"), F.lit(0.0)).alias("sales_per_customer"))


def store_type_weekday_mix(fact: DataFrame) -> DataFrame:
    """Sales of each store type on each weekday, as a full grid with the weekday's share."""
    cells = materialize(sum_dated(fact, ["store_type", "weekday_name"], money_sum("sales").alias("sales")))
    types = cells.select("store_type").distinct()
    grid = types.select("store_type", F.posexplode(F.array(*map(F.lit, WEEKDAY_NAMES)))
                        .alias("offset", "weekday_name"))
    j = grid.join(cells, ["store_type", "weekday_name"], "left").withColumn(
        "sales", F.coalesce(F.col("sales"), F.lit(0).cast("decimal(38,6)")))
    total = F.sum("sales").over(Window.partitionBy("store_type"))
    share = F.when(total != 0, F.col("sales").cast("double") * 100 / total.cast("double"))
    return j.select("store_type", "weekday_name", (F.col("offset") + 1).cast("int").alias("position"),
                    F.col("sales").cast("double").alias("sales"), share.alias("share_pct"))
