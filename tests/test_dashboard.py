"""The dashboard's panels equal the standalone reports run on the same slice."""

from tillsight.operators import aggregates as agg
from tillsight.operators import grids, ranking
from tillsight.operators.filters import Slice
from tillsight.plans.dashboard import dashboard_panels, long_form
from tillsight.plans.fact import fact_from
from tillsight.sources.tables import read_tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_panels_match_standalone_reports(spark, odd_dir):
    fact = fact_from(read_tables(spark, odd_dir))
    view = Slice(years=[1998], regions=["Southwest", "Northeast"], genders=["F"])
    panels = dashboard_panels(fact, view)
    sliced = view.apply(fact)
    assert len(panels) == 15
    assert rows(panels["kpi_summary"]) == rows(agg.kpi_summary(sliced))
    assert rows(panels["top_products"]) == rows(ranking.top_products(sliced))
    assert rows(panels["occupation_region_matrix"]) == rows(grids.occupation_region_matrix(sliced))
    assert rows(panels["weekday_avg_sales"]) == rows(agg.weekday_avg_sales(sliced))
    assert rows(panels["calendar_heatmap_observed"]) == rows(grids.calendar_heatmap_observed(sliced))
    long = long_form("kpi_summary", panels["kpi_summary"]).collect()
    assert {r.metric for r in long} == {"total_sales", "total_profit", "total_quantity",
                                        "active_customers", "active_stores"}


def test_empty_slice_gives_no_panels(spark, odd_dir):
    fact = fact_from(read_tables(spark, odd_dir))
    assert dashboard_panels(fact, Slice(genders=["no such gender"])) == {}


def test_additive_panels_match_their_own_aggregations(spark, odd_dir):
    fact = fact_from(read_tables(spark, odd_dir))
    view = Slice(years=[1997, 1998], genders=["M"])
    panels = dashboard_panels(fact, view)
    sliced = view.apply(fact)
    assert rows(panels["sales_by_region"]) == rows(agg.ranked_breakdown(sliced, "sales_region"))
    assert rows(panels["sales_by_education"]) == rows(agg.ranked_breakdown(sliced, "education"))
    assert rows(panels["sales_by_store_type"]) == rows(agg.ranked_breakdown(sliced, "store_type"))
    assert rows(panels["top_brands_by_profit"]) == rows(ranking.top_brands_by_profit(sliced))
    assert rows(panels["top_occupations_by_sales"]) == rows(ranking.top_occupations_by_sales(sliced))
    assert rows(panels["top_stores_by_sales"]) == rows(ranking.top_stores_by_sales(sliced))
    assert rows(panels["monthly_sales_trend"]) == rows(agg.monthly_sales_trend(sliced))
