"""Shares without customers, keys of dashboard rows, and labels in a given order."""

from pyspark.sql import functions as F

from tillsight.functions.dates import ordinal_place
from tillsight.operators import aggregates as agg
from tillsight.operators.filters import Slice
from tillsight.plans.dashboard import dashboard_panels, long_form
from tillsight.plans.fact import sales_fact_of


def test_shares_are_null_without_customer_ids(spark, odd_dir):
    fact = sales_fact_of(spark, odd_dir).withColumn("customer_id", F.lit(None).cast("bigint"))
    for report in (agg.customers_by_member_card, agg.occupation_member_mix):
        rows = report(fact).collect()
        assert rows and all(r.share_pct is None for r in rows)


def test_every_dashboard_row_has_its_own_key(spark, odd_dir):
    panels = dashboard_panels(sales_fact_of(spark, odd_dir), Slice(years=[1997, 1998]))
    for name in ("monthly_sales_trend", "weekday_avg_sales", "top_products", "sales_by_region"):
        rows = long_form(name, panels[name])
        assert rows.count() == rows.select("key1", "key2", "metric").distinct().count(), name


def test_place_in_a_given_order(spark):
    rows = spark.createDataFrame([("b",), ("a",), ("z",), (None,)], "x string")
    assert [r[0] for r in rows.select(ordinal_place("x", ["b", "a"])).collect()] == [1, 2, None, None]
