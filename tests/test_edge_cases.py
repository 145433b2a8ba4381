"""Reporting rules on hand-sized tables with hand-computed answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillsight.operators import aggregates as agg
from tillsight.operators import grids, ranking
from tillsight.operators.filters import STANDARD_SLICE, Slice, filter_labels, filter_years
from tillsight.operators.joins import join_dimension
from tillsight.plans.fact import fact_from

from tests.edge_tables import edge_tables


@pytest.fixture(scope="module")
def tables(spark):
    return edge_tables(spark)


@pytest.fixture(scope="module")
def fact(tables):
    return fact_from(tables)


def test_fact_keeps_every_line_and_parses_padded_dates(fact):
    rows = fact.collect()
    assert len(rows) == 7
    assert sorted(str(r.transaction_date) for r in rows).count("1997-01-08") == 1


def test_kpi_summary(fact):
    r = agg.kpi_summary(fact).first()
    assert (r.total_sales, r.total_profit, r.total_quantity) == (40.0, 24.5, 18)
    assert (r.active_customers, r.active_stores) == (5, 3)


def test_monthly_trend_in_calendar_order(fact):
    got = [(r.position, r.year, r.month_name, r.sales)
           for r in agg.monthly_sales_trend(fact).orderBy("position").collect()]
    assert got == [(1, 1997, "Jan", 23.0), (2, 1997, "Dec", 12.0), (3, 1998, "Jan", 5.0)]


def test_weekday_average_counts_days_with_lines(fact):
    got = {r.weekday_name: (r.position, r.total_sales, r.active_days, r.transactions)
           for r in agg.weekday_avg_sales(fact).collect()}
    assert got == {"Wednesday": (3, 35.0, 3, 5), "Thursday": (4, 5.0, 1, 1),
                   "Friday": (5, 0.0, 1, 1)}


def test_region_breakdown_adds_up_with_unknown(fact):
    got = [(r.rank, r.sales_region, r.sales)
           for r in agg.ranked_breakdown(fact, "sales_region").orderBy("rank").collect()]
    assert got == [(1, "South", 15.0), (2, "North", 13.0), (3, "Unknown", 12.0)]


def test_raw_labels_keep_nulls_and_padding(tables):
    raw = fact_from(tables, fill_labels=False)
    occ = sorted((r.occupation or "<null>") for r in raw.collect())
    assert "Clerk " in occ and "<null>" in occ


def test_member_card_customers_and_shares(fact):
    got = {r.member_card: (r.customers, round(r.share_pct, 4))
           for r in agg.customers_by_member_card(fact).collect()}
    assert got == {"Basic": (3, 60.0), "Gold": (1, 20.0), "Unknown": (1, 20.0)}


def test_occupation_value_strips_and_fills(fact):
    got = {r.occupation: (r.sales, r.active_customers, r.transactions)
           for r in agg.occupation_value(fact).collect()}
    assert got == {"Clerk": (35.0, 3, 5), "Unknown": (5.0, 1, 1), "Driver": (0.0, 1, 1)}
    order = [r.occupation for r in agg.occupation_value(fact).orderBy("position").collect()]
    assert order == ["Driver", "Unknown", "Clerk"]


def test_member_mix_shares(fact):
    got = {(r.occupation, r.member_card): round(r.share_pct, 2)
           for r in agg.occupation_member_mix(fact).collect()}
    assert got == {("Clerk", "Basic"): 66.67, ("Clerk", "Gold"): 33.33,
                   ("Driver", "Basic"): 100.0, ("Unknown", "Unknown"): 100.0}


def test_occupation_region_matrix_is_a_full_grid(fact):
    got = {(r.occupation, r.sales_region): r.sales_per_customer
           for r in grids.occupation_region_matrix(fact).collect()}
    assert got == {("Clerk", "North"): 6.5, ("Clerk", "South"): 10.0, ("Clerk", "Unknown"): 12.0,
                   ("Unknown", "North"): 0.0, ("Unknown", "South"): 5.0,
                   ("Unknown", "Unknown"): 0.0, ("Driver", "North"): 0.0,
                   ("Driver", "South"): 0.0, ("Driver", "Unknown"): 0.0}


def test_top_products_ties_broken_by_name(fact):
    got = [(r.rank, r.product_name, r.sales, r.profit, r.quantity)
           for r in ranking.top_products(fact).orderBy("rank").collect()]
    assert got == [(1, "Jam", 20.0, 12.5, 5), (2, "Tea", 20.0, 12.0, 8),
                   (3, "Unknown", 0.0, 0.0, 5)]


def test_heatmaps(fact, tables):
    observed = grids.calendar_heatmap_observed(fact).collect()
    assert len(observed) == 21
    assert {str(r.week_start) for r in observed} == {"1996-12-30", "1997-01-06", "1997-12-29"}
    days = grids.calendar_days(tables.calendar_days, [1997, 1998])
    full = grids.calendar_heatmap(fact, days).collect()
    assert len(full) == 735
    nonzero = [r.sales for r in full if r.sales]
    assert len(nonzero) == 4 and sum(nonzero) == 40.0


def test_filters(fact, tables):
    assert filter_years(fact, ["1998"]).count() == 2
    assert filter_years(fact, []).count() == 7
    raw = fact_from(tables, fill_labels=False)
    assert filter_labels(raw, "occupation", ["Clerk"]).count() == 4
    assert filter_labels(raw, "occupation", []).count() == 7
    s = Slice(years=[1997], regions=["North"], genders=["M"])
    assert s.apply(fact).count() == 2
    assert Slice(occupations=["Clerk"], trimmed=True).apply(raw).count() == 5
    assert STANDARD_SLICE.apply(fact).count() == 0


def test_store_performance_guards_square_feet(fact, tables):
    got = {r.store_id: r.sales_per_sqft for r in agg.store_performance(fact, tables.stores).collect()}
    assert got == {1: 0.013, 2: None, 3: None}


def test_new_customers_by_month(fact):
    got = {(r.year, r.month): (r.new_customers, r.active_customers)
           for r in agg.new_customers_by_month(fact).collect()}
    assert got == {(1997, 1): (2, 2), (1997, 12): (1, 1), (1998, 1): (2, 2)}


def test_gap_fill_covers_every_day(fact, tables):
    days = grids.calendar_days(tables.calendar_days, [1997])
    rows = grids.calendar_gap_fill(fact, days).collect()
    assert len(rows) == 365
    assert {r.date: r.sales for r in rows}[dt.date(1997, 12, 31)] == 12.0


def test_heavy_customer_join_matches_plain_join(spark):
    # A third of the rows on one key, a duplicated dimension key and NULL keys.
    big = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).when(F.col("id") % 101 == 5, F.lit(None))
        .otherwise(F.col("id") % 500).cast("bigint").alias("customer_id"), F.col("id").alias("line"))
    dim = spark.range(0, 400).select(F.col("id").alias("customer_id"),
                                     (F.col("id") % 7).cast("string").alias("label"))
    dim = dim.unionByName(dim.where("customer_id = 1"))
    split = join_dimension(big, dim, "customer_id", max_rows=10)
    plan = split._jdf.queryExecution().executedPlan().toString()
    assert "Union" in plan and "BroadcastHashJoin" in plan
    plain = big.join(dim, "customer_id", "left")
    assert sorted(map(tuple, split.select("line", "customer_id", "label").collect()), key=repr) == \
        sorted(map(tuple, plain.select("line", "customer_id", "label").collect()), key=repr)
    assert split.count() == plain.count() > 30_000


def test_all_occupations_when_no_top_limit(fact):
    top = {r.occupation for r in agg.occupation_region_value(fact, k=None).collect()}
    assert top == {"Clerk", "Unknown", "Driver"}
    assert {r.occupation for r in agg.occupation_region_value(fact, k=1).collect()} == {"Clerk"}


def test_slice_can_skip_label_filters_on_absent_columns(fact):
    narrow = fact.drop("education")
    s = Slice(years=[1997], educations=["Degree"], skip_absent_columns=True)
    assert s.apply(narrow).count() == filter_years(fact, [1997]).count()
    strict = Slice(years=[1997], educations=["Degree"])
    assert strict.apply(fact).count() == 2
