"""Streaming jobs survive a stop and restart without losing or repeating lines."""

import datetime as dt
from dataclasses import replace

from pyspark.sql import functions as F

from tillsight.operators.aggregates import store_daily_sales
from tillsight.plans.fact import fact_from
from tillsight.streaming import late_lines
from tillsight.streaming.daily_store import Dimensions, run_daily_store_sales
from tillsight.streaming.kpi import run_kpi_totals
from tillsight.streaming.late_lines import run_late_lines

from tests.edge_tables import edge_tables


def _dims(tables):
    return Dimensions(tables.customers, tables.products, tables.stores, tables.regions)


def test_daily_store_stream_restarts_without_loss_or_repeat(spark, scratch):
    tables = edge_tables(spark)
    landing, job = f"{scratch}/landing", f"{scratch}/job"
    tables.transactions_1997.write.mode("append").parquet(landing)
    first = run_daily_store_sales(spark, landing, _dims(tables), job, glob="*.parquet")
    assert first.agg(F.sum("lines")).first()[0] == 5
    tables.transactions_1998.write.mode("append").parquet(landing)
    second = run_daily_store_sales(spark, landing, _dims(tables), job, glob="*.parquet")
    again = run_daily_store_sales(spark, landing, _dims(tables), job, glob="*.parquet")
    want = sorted(map(tuple, store_daily_sales(fact_from(tables)).collect()))
    assert sorted(map(tuple, second.collect())) == want
    assert sorted(map(tuple, again.collect())) == want


def test_kpi_stream_counts_distinct_ids_across_batches(spark, scratch):
    tables = edge_tables(spark)
    landing, job = f"{scratch}/landing", f"{scratch}/job"
    tables.transactions_1997.write.mode("append").parquet(landing)
    r = run_kpi_totals(spark, landing, _dims(tables), job, glob="*.parquet").first()
    assert r.lines == 5 and r.active_stores == 3
    tables.transactions_1998.write.mode("append").parquet(landing)
    r = run_kpi_totals(spark, landing, _dims(tables), job, glob="*.parquet").first()
    assert tuple(r) == (40.0, 24.5, 18, 5, 3, 7)
    r = run_kpi_totals(spark, landing, _dims(tables), job, glob="*.parquet").first()
    assert tuple(r) == (40.0, 24.5, 18, 5, 3, 7)


def test_late_lines_are_set_aside(spark, scratch):
    tables = edge_tables(spark)
    landing, job = f"{scratch}/landing", f"{scratch}/job"
    base = tables.transactions_1997.where(F.col("transaction_date") == "1/1/1997")
    # Three lines of 1/1/1997: one posted the same day, one just before and one at the
    # 8-day deadline (00:00 UTC on 1/9/1997), delivered in posting order.
    on_time = base.limit(1).withColumn("posted_at", F.lit(dt.datetime(1997, 1, 1, 10)))
    edge = base.limit(1).withColumn("posted_at", F.lit(dt.datetime(1997, 1, 8, 23, 59, 59)))
    late = base.limit(1).withColumn("posted_at", F.lit(dt.datetime(1997, 1, 9, 0, 0, 0)))
    for i, part in enumerate([on_time, edge, late]):
        part.coalesce(1).write.mode("append").parquet(landing)
    rows = run_late_lines(spark, landing, _dims(tables), job, glob="*.parquet").collect()
    assert [(r.on_time_lines, r.late_lines) for r in rows] == [(2, 1)]
    assert rows[0].on_time_sales == 10.0 and rows[0].late_sales == 5.0
    assert [r.final for r in spark.read.parquet(f"{job}/day_status").collect()] == [True]
    again = run_late_lines(spark, landing, _dims(tables), job, glob="*.parquet").collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in rows]


def test_late_lines_sum_each_batch_once_from_few_columns(spark, scratch, monkeypatch):
    tables, handed = edge_tables(spark), []
    tables.transactions_1997.coalesce(1).write.parquet(f"{scratch}/landing")
    day_totals = late_lines.day_totals
    monkeypatch.setattr(late_lines, "day_totals", lambda lines: handed.append(lines.columns) or day_totals(lines))
    run_late_lines(spark, f"{scratch}/landing", _dims(tables), f"{scratch}/job", glob="*.parquet")
    assert handed == [["transaction_date", "late", "sales", "posted_at"]]


def test_late_lines_join_only_customers_listed_again(spark, scratch, monkeypatch):
    tables, joined, fact = edge_tables(spark), [], Dimensions.fact
    tables.transactions_1997.coalesce(1).write.parquet(f"{scratch}/landing")
    # Customer 2 is listed three times, and two customers have no id.
    second, nobody = tables.customers.where("customer_id = 2"), tables.customers.limit(1).withColumn("customer_id", F.lit(None))
    customers = tables.customers.union(second).union(second).union(nobody).union(nobody)
    monkeypatch.setattr(Dimensions, "fact", lambda dims, lines: joined.append(dims.customers) or fact(dims, lines))
    rows = run_late_lines(spark, f"{scratch}/landing", replace(_dims(tables), customers=customers), f"{scratch}/job", glob="*.parquet")
    want = fact_from(replace(tables, customers=customers)).where("year = 1997").groupBy("transaction_date").agg(
        F.sum("sales").cast("double"), F.count("*"))
    assert sorted(map(tuple, rows.select("transaction_date", "on_time_sales", "on_time_lines").collect())) == sorted(map(tuple, want.collect()))
    assert [{r.customer_id for r in c.collect()} for c in joined] == [{2}]


def test_days_with_late_lines_only_move_the_clock(spark):
    posted = dt.datetime(1997, 2, 1)
    lines = spark.createDataFrame(
        [(dt.date(1997, 1, 1), True, 5, posted), (dt.date(1997, 1, 31), False, None, posted - dt.timedelta(1)),
         (dt.date(1997, 1, 31), False, 2, None)],
        "transaction_date date, late boolean, sales int, posted_at timestamp")
    rows = late_lines.day_totals(lines.withColumn("sales", F.col("sales").cast("decimal(38,6)"))).orderBy("transaction_date").collect()
    assert [(int(r.on_time_sales), r.on_time_lines) for r in rows] == [(0, 0), (2, 2)]
    assert rows[0].posted_until - rows[1].posted_until == 86_400
