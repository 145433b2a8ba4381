"""The dashboard as one batch job: headline figures, chart tables and the product table.

The slice is filtered once and checkpointed to the shared folder, so every
panel reads the same materialized rows instead of re-running the joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillsight.functions.measures import money_sum, quantity_sum
from tillsight.operators import aggregates as agg
from tillsight.operators import grids, ranking
from tillsight.operators.filters import STANDARD_SLICE, Slice
from tillsight.plans.fact import sales_fact_of
from tillsight.session import materialize

PANEL_COLUMNS = ["transaction_date", "year", "month", "weekday_name", "week_start",
                 "weekday_short", "customer_id", "store_id", "quantity", "gender", "education",
                 "occupation", "member_card", "product_name", "product_brand", "store_name",
                 "store_type", "sales_region", "sales", "profit"]


# The grouping sets behind the additive panels, computed in one pass.
ADDITIVE_SETS = {
    "region": ["sales_region"], "education": ["education"], "store_type": ["store_type"],
    "brand": ["product_brand"], "occupation": ["occupation"], "store": ["store_name"],
    "month": ["year", "month"], "product": ["product_name", "product_brand"],
}
# Panels whose rows are told apart by numbers.
PANEL_KEYS = {"monthly_sales_trend": ["year", "month"]}
_SET_COLUMNS = list(dict.fromkeys(c for cols in ADDITIVE_SETS.values() for c in cols))


def additive_totals(sliced: DataFrame) -> DataFrame:
    """Sales, profit and units for every additive grouping, from one aggregation pass.

    ``grouping_id`` tells the sets apart, so a NULL label is never mistaken
    for a subtotal.
    """
    sets = [[F.col(c) for c in cols] for cols in ADDITIVE_SETS.values()]
    return materialize(sliced.groupingSets(sets, *_SET_COLUMNS).agg(
        money_sum("sales").alias("sales"), money_sum("profit").alias("profit"),
        quantity_sum().alias("quantity"), F.grouping_id().alias("gid")))


def totals_of(totals: DataFrame, name: str) -> DataFrame:
    """The rows of one grouping set of ``additive_totals``."""
    cols = ADDITIVE_SETS[name]
    n = len(_SET_COLUMNS)
    gid = sum(1 << (n - 1 - i) for i, c in enumerate(_SET_COLUMNS) if c not in cols)
    return totals.where(F.col("gid") == gid).select(*cols, "sales", "profit", "quantity")


def dashboard_panels(fact: DataFrame, view: Slice, top_n: int = 12) -> dict[str, DataFrame]:
    """Every panel of the dashboard for one slice; an empty slice gives no panels.

    The slice is materialized once; the eight additive panels share one
    grouping-sets aggregate of it, and the panels with distinct counts or
    per-day figures read the slice themselves.
    """
    sliced = materialize(view.apply(fact).select(*PANEL_COLUMNS))
    if sliced.isEmpty():
        return {}
    t = additive_totals(sliced)
    months = totals_of(t, "month").where(F.col("year").isNotNull()).select("year", "month", "sales")
    return {
        "kpi_summary": agg.kpi_summary(sliced),
        "calendar_heatmap_observed": grids.calendar_heatmap_observed(sliced),
        "monthly_sales_trend": agg.month_trend(months),
        "weekday_avg_sales": agg.weekday_avg_sales(sliced),
        "sales_by_region": agg.rank_totals(totals_of(t, "region"), "sales_region"),
        "top_brands_by_profit": ranking.top_k(totals_of(t, "brand"), "product_brand", "profit", 10),
        "customers_by_member_card": agg.customers_by_member_card(sliced),
        "sales_by_education": agg.rank_totals(totals_of(t, "education"), "education"),
        "top_occupations_by_sales": ranking.top_k(totals_of(t, "occupation"), "occupation",
                                                  "sales", 10),
        "top_stores_by_sales": ranking.top_k(totals_of(t, "store"), "store_name", "sales", 10),
        "sales_by_store_type": agg.rank_totals(totals_of(t, "store_type"), "store_type"),
        "top_occupation_value": agg.top_occupation_value(sliced, top_n),
        "occupation_member_mix": agg.occupation_member_mix(sliced, top_n),
        "occupation_region_matrix": grids.occupation_region_matrix(sliced, top_n),
        "top_products": ranking.top_products_from(totals_of(t, "product")),
    }


def long_form(panel: str, df: DataFrame) -> DataFrame:
    """A panel as rows of (panel, key1, key2, metric, value).

    The keys name a row of the panel: its labels, or the columns PANEL_KEYS lists. Other numbers are metrics.
    """
    fields = df.schema.fields
    labels = PANEL_KEYS.get(panel) or [f.name for f in fields if not isinstance(f.dataType, NumericType)]
    numeric = [f.name for f in fields if isinstance(f.dataType, NumericType) and f.name not in labels]
    keys = [F.col(c).cast("string") for c in labels[:2]]
    keys += [F.lit(None).cast("string")] * (2 - len(keys))
    base = df.select(F.lit(panel).alias("panel"), keys[0].alias("key1"), keys[1].alias("key2"),
                     *[F.col(c).cast("double").alias(c) for c in numeric])
    return base.unpivot(["panel", "key1", "key2"], numeric, "metric", "value")


def dashboard_report(spark: SparkSession, root: str, view: Slice = STANDARD_SLICE) -> DataFrame:
    """All panels of the standard slice in one long table."""
    panels = dashboard_panels(sales_fact_of(spark, root), view)
    if not panels:
        return spark.createDataFrame(
            [], "panel string, key1 string, key2 string, metric string, value double")
    return reduce(DataFrame.unionByName, [long_form(n, df) for n, df in panels.items()])
