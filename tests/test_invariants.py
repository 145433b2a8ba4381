"""Properties that hold for any input: totals add up, shares make 100, layout changes nothing."""

import math

import pytest
from pyspark.sql import functions as F

from tillsight.operators import aggregates as agg
from tillsight.operators import ranking
from tillsight.operators.joins import sales_fact
from tillsight.plans.fact import fact_from, sales_lines
from tillsight.sources.tables import read_tables


@pytest.fixture(scope="module")
def fact(spark, odd_dir):
    return fact_from(read_tables(spark, odd_dir))


def test_breakdowns_add_up_to_the_headline_total(fact):
    total = agg.kpi_summary(fact).first().total_sales
    for label in ("sales_region", "education", "store_type"):
        parts = agg.ranked_breakdown(fact, label).agg(F.sum("sales")).first()[0]
        assert math.isclose(parts, total, rel_tol=1e-12)
    assert math.isclose(agg.sales_by_gender(fact).agg(F.sum("sales")).first()[0], total,
                        rel_tol=1e-12)


def test_shares_add_up_to_one_hundred(fact):
    assert math.isclose(agg.customers_by_member_card(fact).agg(F.sum("share_pct")).first()[0],
                        100.0, rel_tol=1e-9)
    per_occupation = agg.occupation_member_mix(fact).groupBy("occupation").agg(
        F.sum("share_pct").alias("s")).collect()
    assert all(math.isclose(r.s, 100.0, rel_tol=1e-9) for r in per_occupation)
    per_region = ranking.brand_share_by_region(fact).groupBy("sales_region").agg(
        F.sum("share_pct").alias("s")).collect()
    assert all(r.s is None or math.isclose(r.s, 100.0, rel_tol=1e-9) for r in per_region)


def test_unique_dimension_keys_keep_the_line_count(spark, odd_dir):
    t = read_tables(spark, odd_dir)
    lines = sales_lines(t)
    unique_customers = t.customers.dropDuplicates(["customer_id"])
    unique_products = t.products.dropDuplicates(["product_id"])
    f = sales_fact(lines, unique_customers, unique_products, t.stores, t.regions)
    assert f.count() == lines.count()


def test_repartitioning_changes_no_result(fact):
    shuffled = fact.repartition(5, "store_id")
    for op in (agg.kpi_summary, agg.monthly_sales_trend, agg.occupation_value,
               ranking.top_products, agg.kpi_slice_grid):
        a = sorted(map(tuple, op(fact).collect()), key=repr)
        b = sorted(map(tuple, op(shuffled).collect()), key=repr)
        assert a == b, op.__name__
