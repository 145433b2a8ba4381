"""Reports by customer label: the same whether customers are broadcast or joined after summing."""

from functools import partial

import pytest

from tillsight.operators import aggregates, grids, joins, ranking
from tillsight.operators.distinct import headline, summarize
from tillsight.operators.joins import join_customers
from tillsight.plans import reports
from tillsight.plans.fact import customer_sales_of, sales_fact_of
from tillsight.functions.measures import money_sum
from tillsight.sources.tables import FACT_TABLES
from pyspark.sql import functions as F

from tests.edge_tables import edge_tables

REPORTS = {
    "education": lambda s: aggregates.ranked_breakdown(s, "education"),
    "gender": aggregates.sales_by_gender,
    "card": aggregates.sales_by_member_card,
    "card_customers": aggregates.customers_by_member_card,
    "occupation": aggregates.occupation_value,
    "occupation_mix": aggregates.occupation_member_mix,
    "top_occupations": ranking.top_occupations_by_sales,
}


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_summing_before_the_join_changes_no_report(spark, odd_dir, name):
    lines, sums = customer_sales_of(spark, odd_dir), customer_sales_of(spark, odd_dir, max_rows=0)
    assert "lines" in sums.columns and "lines" not in lines.columns
    want, got = (sorted(map(tuple, REPORTS[name](s).collect()), key=str) for s in (lines, sums))
    assert got == want and want


def test_region_reports_keep_the_region_as_a_key(spark, odd_dir):
    lines, sums = customer_sales_of(spark, odd_dir), customer_sales_of(spark, odd_dir, ["sales_region"], max_rows=0)
    for report in (aggregates.occupation_region_value, grids.occupation_region_matrix):
        assert sorted(map(tuple, report(sums).collect())) == sorted(map(tuple, report(lines).collect()))


def test_each_extract_is_scanned_once_and_lines_are_not_sampled(spark, odd_dir):
    plan = plan_of(REPORTS["education"](customer_sales_of(spark, odd_dir, max_rows=0)))
    for extract in ("transactions_1997", "transactions_1998"):
        assert plan.count(f"{extract}.parquet") == 1
    assert "Sample" not in plan


def test_headline_reads_lines_once_without_copies(spark, odd_dir):
    plan = plan_of(aggregates.kpi_summary(sales_fact_of(spark, odd_dir)))
    assert "Expand" not in plan and plan.count("transactions_1997.parquet") == 1


def test_slice_grid_counts_ids_without_copies_of_the_lines(spark, odd_dir):
    assert "Expand" not in plan_of(aggregates.kpi_slice_grid(sales_fact_of(spark, odd_dir)))


def test_growth_over_a_year_reads_the_lines_once(spark, odd_dir):
    assert "transactions_1997.parquet" not in plan_of(aggregates.monthly_sales_yoy(sales_fact_of(spark, odd_dir)))


def test_summaries_of_separate_loads_add_up(spark, odd_dir):
    fact = sales_fact_of(spark, odd_dir)
    early = F.coalesce(F.col("year") == 1997, F.lit(False))
    apart = summarize(fact.where(early), ["sales_region"]).unionByName(summarize(fact.where(~early), ["sales_region"]))
    plain = fact.groupBy("sales_region").agg(
        money_sum("sales"), money_sum("profit"), F.coalesce(F.sum("quantity"), F.lit(0)), F.count_distinct("customer_id"),
        F.count_distinct("store_id"), F.count("*"))
    assert sorted(map(tuple, headline(apart, ["sales_region"]).collect())) == sorted(map(tuple, plain.collect()))


def test_ids_of_any_size_are_counted(spark):
    ids = [None, 0, 1, 63, 64, 65, -1, -64, -65, 2**62, 2**63 - 1, -(2**63), 1, 64]
    rows = spark.createDataFrame([(k, k, 1) for k in ids], "customer_id long, store_id long, quantity long")
    found = headline(summarize(rows.withColumns({"sales": F.lit(1).cast("decimal(10,2)"), "profit": F.lit(None).cast("decimal(10,2)")}))).first()
    assert found.active_customers == found.active_stores == len(set(ids) - {None}) and found.lines == len(ids)
    assert headline(summarize(rows.where("false").withColumns({"sales": F.lit(1), "profit": F.lit(1)}))).first().active_customers == 0


@pytest.mark.parametrize("far_apart", [1, 1 << 40])
def test_many_customers_are_joined_like_few(spark, far_apart):
    ids = [k * far_apart for k in (-70, -1, 0, 1, 63, 64, 200, 201, 202)]
    customers = spark.createDataFrame(
        [(c, "F", None, f"job {i % 2}", "Gold") for i, c in enumerate(ids)] + [(ids[3], "F", None, "job 1", "Gold"), (ids[4], None, None, None, None)],
        "customer_id long, gender string, education string, occupation string, member_card string")
    lines = spark.createDataFrame([(c, n) for n, c in enumerate([*ids, *ids[:5], 7, None])], "customer_id long, n long")
    want = lines.join(customers, "customer_id", "left")
    found = join_customers(lines, customers, max_rows=8)
    rows = lambda df: sorted(map(str, df.select(sorted(df.columns)).collect()))
    assert rows(found) == rows(want)
    if far_apart == 1:
        assert "SortMergeJoin" not in plan_of(found) and "hashpartitioning(customer_id" not in plan_of(found)


@pytest.mark.parametrize("report", [
    reports.filter_labels,
    reports.top_occupation_lines,
    reports.narrow_fact_types,
    reports.filter_years,
])
def test_many_customers_leave_the_lines_where_they_are(spark, scratch, monkeypatch, report):
    tables = edge_tables(spark)
    for name in FACT_TABLES:
        getattr(tables, name).write.parquet(f"{scratch}/{name}.parquet")
    customers = [(i, "F", "Degree", ["Sales", "Teaching", None][i % 3], "Gold") for i in range(12)]
    spark.createDataFrame(customers, tables.customers.schema).write.mode("overwrite").parquet(f"{scratch}/customers.parquet")
    rows = lambda df: sorted(map(str, df.collect()))
    want = rows(report(spark, scratch))
    monkeypatch.setattr(joins, "join_customers", partial(joins.join_customers, max_rows=11))
    found = report(spark, scratch)
    assert "SortMergeJoin" not in plan_of(found) and "hashpartitioning(customer_id" not in plan_of(found)
    assert rows(found) == want and want
