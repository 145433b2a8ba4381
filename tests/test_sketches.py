"""Approximate answers checked against brute-force counts on skewed rows."""

import math

from pyspark.sql import functions as F

from tillsight.operators import sketches


def test_frequent_items_guarantees_on_skewed_rows(spark):
    # One item on a third of the rows, a few around the 1% threshold, a long tail and NULLs.
    n = 60_000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(1))
        .when(F.col("id") % 97 == 1, F.lit(2))
        .when(F.col("id") % 105 == 2, F.lit(3))
        .when(F.col("id") % 500 == 4, F.lit(None))
        .otherwise(F.col("id") % 5000 + 10).cast("bigint").alias("item")).repartition(7)
    exact = {r.item: r["count"] for r in df.groupBy("item").count().collect()}
    got = {r.item: r.est_lines for r in sketches.frequent_items(df, "item").collect()}
    for item, c in exact.items():
        if item is not None and c >= 0.01 * n:
            assert item in got
    for item, est in got.items():
        assert exact[item] >= 0.009 * n
        assert abs(est - exact[item]) <= 0.001 * n


def test_quantiles_and_distincts_within_tolerance(spark):
    df = spark.range(20_000).select(
        (F.col("id") % 3).alias("store_id"),
        F.date_add(F.lit("1997-01-01").cast("date"), (F.col("id") % 400).cast("int"))
        .alias("transaction_date"),
        (F.col("id") % 97).cast("decimal(38,6)").alias("sales"),
        (F.col("id") % 1234).alias("customer_id"),
        F.year(F.date_add(F.lit("1997-01-01").cast("date"), (F.col("id") % 400).cast("int"))).alias("year"),
        F.month(F.date_add(F.lit("1997-01-01").cast("date"), (F.col("id") % 400).cast("int"))).alias("month"))
    q = {r.store_id: r for r in sketches.approx_store_daily_sales_quantiles(df).collect()}
    daily = (df.groupBy("store_id", "transaction_date").agg(F.sum("sales").cast("double").alias("s"))
             .collect())
    for store in q:
        values = sorted(r.s for r in daily if r.store_id == store)
        assert q[store].days == len(values)
        for p, est in ((0.5, q[store].p50_sales), (0.9, q[store].p90_sales)):
            lo = values[max(math.ceil((p - 0.01) * len(values)), 1) - 1]
            hi = values[min(math.ceil((p + 0.01) * len(values)), len(values)) - 1]
            assert lo <= est <= hi
    est = {(r.year, r.month): r.est_customers
           for r in sketches.approx_active_customers_monthly(df).collect()}
    exact = {(r.year, r.month): r.n for r in
             df.groupBy("year", "month").agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_sample_is_close_and_the_same_for_any_split_of_the_files(spark, scratch):
    spark.range(100_000).select("id", (F.col("id") % 7 + 1).alias("quantity"), (F.col("id") % 7 + 1).cast("decimal(38,6)").alias("sales")).repartition(
        3).write.option("parquet.block.size", 50_000).parquet(f"{scratch}/lines")
    found, whole = [], spark.conf.get("spark.sql.files.maxPartitionBytes")
    for split in (whole, "60000"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        lines = spark.read.parquet(f"{scratch}/lines")
        found.append((lines.rdd.getNumPartitions(), sorted(r.id for r in sketches.sample_lines(lines).select("id").collect())))
        estimate = sketches.sample_kpi_estimate(sketches.sample_lines(lines)).first()
        assert abs(estimate.est_total_quantity - 400_000) <= 0.05 * 400_000
    spark.conf.set("spark.sql.files.maxPartitionBytes", whole)
    assert found[0][0] < found[1][0] and found[0][1] == found[1][1]
