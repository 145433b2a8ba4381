"""Models checked on held-out data against simple baselines."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tillsight.operators import learning
from tillsight.plans.fact import fact_by_id, fact_from, sales_lines
from tillsight.sources.tables import EXTRACT_TABLES, read_tables


def test_segments_cover_every_buyer_once(spark, odd_dir):
    fact = fact_from(read_tables(spark, odd_dir))
    seg = learning.customer_segments(fact, k=4)
    rows = seg.collect()
    buyers = (fact.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
              .select("customer_id").distinct().count())
    assert len(rows) == buyers == len({r.customer_id for r in rows})
    assert {r.segment for r in rows} == {1, 2, 3, 4}
    spend = {s: [r.monetary for r in rows if r.segment == s] for s in (1, 4)}
    assert sum(spend[1]) / len(spend[1]) > sum(spend[4]) / len(spend[4])


def test_forecast_beats_flat_mean_on_held_out_weeks(spark, odd_dir):
    """Squared error suits a mean forecast; daily totals show the weekday and season shape."""
    history = learning.store_daily_history(fact_from(read_tables(spark, odd_dir)))
    cut = dt.date(1998, 12, 3)
    train = history.where(F.col("date") <= F.lit(cut))
    test = history.where(F.col("date") > F.lit(cut))
    fc = learning.daily_sales_forecast(train, horizon=28)
    flat = train.where(F.col("date") > F.date_sub(F.lit(cut), 56)).groupBy("store_id").agg(
        F.avg("sales").alias("flat"))
    j = (test.join(fc, (test.store_id == fc.store_id) & (test.date == fc.forecast_date))
         .drop(fc.store_id).join(flat, "store_id"))
    assert j.count() == test.count()
    err = j.agg(F.avg((F.col("sales") - F.col("forecast_sales")) ** 2).alias("model"),
                F.avg((F.col("sales") - F.col("flat")) ** 2).alias("flat")).first()
    assert err.model < err.flat
    days = j.groupBy("date").agg(F.sum("sales").alias("s"), F.sum("forecast_sales").alias("m"),
                                 F.sum("flat").alias("f"))
    day_err = days.agg(F.avg(F.abs(F.col("s") - F.col("m"))).alias("model"),
                       F.avg(F.abs(F.col("s") - F.col("f"))).alias("flat")).first()
    assert day_err.model < day_err.flat


def test_card_propensity_beats_majority_on_held_out_customers(spark, odd_dir):
    t = read_tables(spark, odd_dir)
    profiles = learning.customer_profiles(t.customers, fact_from(t))
    labelled = profiles.where(F.col("member_card").isNotNull())
    train, test = labelled.randomSplit([0.8, 0.2], seed=5)
    model = learning.member_card_model(train)
    scored = learning.score_member_cards(model, test)
    acc = scored.agg(F.avg((F.col("member_card") == F.col("predicted_card")).cast("double"))).first()[0]
    majority = (train.groupBy("member_card").count().orderBy(F.desc("count")).first()["count"]
                / train.count())
    assert acc > majority
    everyone = learning.score_member_cards(model, profiles)
    assert everyone.count() == profiles.count()


def test_backtest_scores_every_store_on_the_held_out_days(spark, odd_dir):
    history = learning.store_daily_history(fact_from(read_tables(spark, odd_dir)))
    bt = learning.forecast_backtest(history, horizon=28).collect()
    stores = history.select("store_id").distinct().count()
    assert len(bt) == stores and all(r.days == 28 for r in bt)
    assert sum(r.rmse for r in bt) < sum(r.flat_rmse for r in bt)


def test_forecasts_from_each_origin_meet_their_actuals(spark, odd_dir):
    history = learning.store_daily_history(fact_from(read_tables(spark, odd_dir)))
    fva = learning.forecast_vs_actual(history, horizon=28, origins=3)
    stores = history.select("store_id").distinct().count()
    rows = fva.collect()
    assert len(rows) == 3 * 28 * stores
    assert all(r.actual_sales is not None for r in rows)
    assert all(0 < (r.forecast_date - r.forecast_origin).days <= 28 for r in rows)
    assert len({r.forecast_origin for r in rows}) == 3


def test_history_is_bounded_by_the_calendar(spark):
    # Made-up lines: one on a far-off date that still parses.
    fact = spark.createDataFrame(
        [(dt.date(1997, 1, 1), 1, 5.0), (dt.date(1997, 1, 3), 1, 2.0), (dt.date(1000, 1, 1), 1, 9.0)],
        "transaction_date date, store_id bigint, sales double").withColumn(
        "sales", F.col("sales").cast("decimal(38,6)"))
    days = spark.createDataFrame([(dt.date(1997, 1, d),) for d in range(1, 5)], "date date")
    rows = sorted((r.date, r.sales) for r in learning.store_daily_history(fact, days).collect())
    assert rows == [(dt.date(1997, 1, 1), 5.0), (dt.date(1997, 1, 2), 0.0),
                    (dt.date(1997, 1, 3), 2.0), (dt.date(1997, 1, 4), 0.0)]


def test_customers_exported_twice_keep_their_true_number_of_lines(spark, odd_dir):
    t = read_tables(spark, odd_dir, ("customers", *EXTRACT_TABLES))
    lines = {r.customer_id: r["count"] for r in sales_lines(t).groupBy("customer_id").count().collect()}
    profiles = learning.customer_profiles(t.customers, fact_by_id(spark, odd_dir)).collect()
    assert profiles and all(round(math.expm1(r.lines or 0)) == lines.get(r.customer_id, 0) for r in profiles)
