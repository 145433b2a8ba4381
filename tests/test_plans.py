"""Plan shape: pruned scans, no row-at-a-time Python, bounded broadcasts and top-k limits."""

import shutil

from tillsight.operators.filters import filter_years
from tillsight.plans import reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_kpi_summary_reads_only_the_columns_it_needs(spark, small_dir):
    plan = plan_text(reports.kpi_summary(spark, small_dir))
    assert "customer_address" not in plan
    assert "posted_at" not in plan
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_reports_stay_on_the_jvm(spark, small_dir):
    for job in (reports.monthly_sales_trend, reports.weekday_avg_sales, reports.top_products,
                reports.kpi_slice_grid, reports.calendar_heatmap, reports.filter_slice):
        plan = plan_text(job(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_top_products_limits_before_the_final_sort(spark, small_dir):
    plan = plan_text(reports.top_products(spark, small_dir))
    assert "WindowGroupLimit" in plan or "TakeOrderedAndProject" in plan


def test_jobs_read_only_the_tables_they_need(spark, small_dir, scratch):
    for name in ("stores", "regions"):
        shutil.copy(f"{small_dir}/{name}.parquet", f"{scratch}/{name}.parquet")
    assert reports.store_regions(spark, scratch).count() == reports.store_regions(spark, small_dir).count()


def test_dated_reports_parse_each_date_once(spark, small_dir):
    for job in (reports.daily_sales, reports.monthly_sales_trend, reports.weekday_avg_sales, reports.weekly_sales):
        assert plan_text(job(spark, small_dir)).count("gettimestamp(") == 2  # one for each extract


def test_filter_choices_drop_repeats_before_lines_become_rows(spark, small_dir):
    plan = plan_text(reports.filter_options(spark, small_dir))
    assert plan.index("Expand") < plan.rindex("HashAggregate")  # the plan lists its last step first
