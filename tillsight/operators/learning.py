"""Models over the sales fact, trained and applied with Spark ML.

Features are built with DataFrame aggregations; the models are Spark ML
estimators, so training and scoring run on the executors.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.measures import count_lines, money_sum
from tillsight.functions.text import strip
from tillsight.operators.aggregates import dated
from tillsight.session import materialize

# --- customer segments ------------------------------------------------------


def on_sale_day(lines: DataFrame) -> DataFrame:
    """Dated lines with no day after the line was posted; such a stray date counts as the posting day."""
    posted = F.to_date("posted_at")
    return dated(lines).withColumn("transaction_date", F.least("transaction_date", posted))


def rfm_features(fact: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Recency (days since last purchase), frequency (active days) and spend per customer.

    Recency is measured from the last sale day in the data. With a calendar
    (a DataFrame of ``date``), lines outside it are left out, so a stray
    far-off date cannot shift every customer's recency.
    """
    lines = dated(fact) if days is not None else on_sale_day(fact)
    lines = lines.where(F.col("customer_id").isNotNull())
    if days is not None:
        lo = days.agg(F.min("date")).scalar()
        hi = days.agg(F.max("date")).scalar()
        lines = lines.where(F.col("transaction_date").between(lo, hi))
    per = lines.groupBy("customer_id").agg(
        F.max("transaction_date").alias("last_date"),
        F.count_distinct("transaction_date").alias("frequency"),
        money_sum("sales").cast("double").alias("monetary"))
    end = lines.agg(F.max("transaction_date")).scalar()
    return per.select("customer_id", F.datediff(end, "last_date").alias("recency_days"),
                      "frequency", "monetary")


def customer_segments(fact: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 100,
                      tol: float = 1e-4, days: DataFrame | None = None) -> DataFrame:
    """Group customers by recency, frequency and spend with k-means, iterated until stable.

    Features are log-scaled and standardized. Segments are numbered 1..k from
    the highest to the lowest average spend, so the numbering is stable.
    """
    rfm = materialize(rfm_features(fact, days))
    logs = rfm.select("customer_id", "recency_days", "frequency", "monetary",
                      F.log1p("recency_days").alias("r"), F.log1p("frequency").alias("f"),
                      F.log1p(F.greatest("monetary", F.lit(0.0))).alias("m"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features",
               predictionCol="cluster"),
    ]).fit(logs)
    scored = model.transform(logs)
    # One row per cluster, k rows in all.
    order = (scored.groupBy("cluster").agg(F.avg("monetary").alias("avg_spend"))
             .select("cluster", F.row_number().over(
                 Window.orderBy(F.col("avg_spend").desc(), "cluster")).alias("segment")))
    return (scored.join(F.broadcast(order), "cluster")
            .select("customer_id", "recency_days", "frequency", "monetary", "segment"))


# --- daily sales forecast ---------------------------------------------------


def store_daily_history(fact: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Dense daily sales per store, 0 on days without lines.

    The days run over the calendar (a DataFrame of ``date``) when one is
    given, and lines outside it are left out, so a stray far-off date cannot
    stretch the grid. Without a calendar every line stays, and the days are
    those that carry a line, so a stray date adds one day.
    """
    lines = (dated(fact) if days is not None else on_sale_day(fact)).where(F.col("store_id").isNotNull())
    if days is not None:
        lo, hi = days.agg(F.min("date")).scalar(), days.agg(F.max("date")).scalar()
        lines = lines.where(F.col("transaction_date").between(lo, hi))
        dates = F.sequence(lo, hi)
    else:
        dates = lines.agg(F.collect_set("transaction_date")).scalar()
    daily = lines.groupBy("store_id", F.col("transaction_date").alias("date")).agg(
        money_sum("sales").cast("double").alias("sales"))
    grid = lines.select("store_id").distinct().select(
        "store_id", F.explode(dates).alias("date"))
    return (grid.join(daily, ["store_id", "date"], "left")
            .select("store_id", "date", F.coalesce("sales", F.lit(0.0)).alias("sales")))


def daily_sales_forecast(history: DataFrame, horizon: int = 28, recent_days: int = 56) -> DataFrame:
    """Forecast each store's daily sales for ``horizon`` days after the history ends.

    forecast = store level x weekday index x month-of-year index.
    The weekday and month indexes are learned from all stores together (mean
    daily sales of each weekday, or calendar month, over the overall mean),
    which is steadier than per-store patterns on sparse days. The level is the
    store's mean over the last ``recent_days``, taken out of season by the
    indexes of those days.
    """
    h = materialize(history).withColumns({"dow": F.weekday("date"), "moy": F.month("date")})
    end = h.agg(F.max("date")).scalar()
    mean_all = h.agg(F.avg("sales")).scalar()

    def index(col: str, name: str) -> DataFrame:
        return (h.groupBy(col).agg(F.avg("sales").alias("m"))
                .select(col, F.when(mean_all > 0, F.col("m") / mean_all).otherwise(1.0).alias(name)))

    # Twelve and seven rows: small enough to broadcast by construction.
    month_idx, weekday_idx = index("moy", "month_index"), index("dow", "weekday_index")
    recent = (h.where(F.col("date") > F.date_sub(end, recent_days))
              .join(F.broadcast(month_idx), "moy").join(F.broadcast(weekday_idx), "dow")
              .groupBy("store_id")
              .agg((F.avg("sales") / F.greatest(F.avg(F.col("month_index") * F.col("weekday_index")),
                                                F.lit(1e-9))).alias("level")))
    grid = recent.select(
        "store_id", "level",
        F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, horizon))).alias("forecast_date"),
    ).withColumns({"dow": F.weekday("forecast_date"), "moy": F.month("forecast_date")})
    return (grid.join(F.broadcast(weekday_idx), "dow", "left")
            .join(F.broadcast(month_idx), "moy", "left")
            .select("store_id", "forecast_date",
                    F.date_format("forecast_date", "EEE").alias("weekday_short"),
                    (F.col("level") * F.coalesce("weekday_index", F.lit(1.0))
                     * F.coalesce("month_index", F.lit(1.0))).alias("forecast_sales")))


# --- member card propensity -------------------------------------------------

CATEGORICAL = ["gender", "education", "occupation", "yearly_income"]
NUMERIC = ["total_children", "sales", "lines", "active_days"]


def customer_profiles(customers: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per customer id: demographics, spending and the card tier if it is unambiguous.

    An id exported with two different cards has no label; it is still scored.
    Where copies of an id disagree on a demographic, the smallest value is
    taken, so reruns give the same profile. Amounts and counts are taken as
    log(1 + x), so one very large account doesn't flatten all others.
    """
    demo = customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        *[F.min(strip(F.coalesce(c, F.lit("Unknown")))).alias(c) for c in CATEGORICAL],
        F.min("total_children").alias("total_children"),
        F.collect_set(strip("member_card")).alias("cards"))
    spend = (fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
             .agg(money_sum("sales").cast("double").alias("sales"), count_lines().alias("lines"),
                  F.count_distinct("transaction_date").alias("active_days")))
    p = demo.join(spend, "customer_id", "left")
    return materialize(p).select(
        "customer_id", *CATEGORICAL,
        *[F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(c) for c in NUMERIC],
        F.when(F.size("cards") == 1, F.col("cards")[0]).alias("member_card"))


def member_card_model(profiles: DataFrame) -> tuple:
    """Fit a multinomial logistic regression of card tier on customer profiles.

    Returns the feature pipeline (fitted on every profile), the classifier
    (fitted on labelled profiles) and the tier names in label-index order.
    """
    features = Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                      outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
    ]).fit(profiles)
    labels = StringIndexer(inputCol="member_card", outputCol="label").fit(
        profiles.where(F.col("member_card").isNotNull()))
    train = labels.transform(features.transform(profiles.where(F.col("member_card").isNotNull())))
    classifier = LogisticRegression(family="multinomial", maxIter=200, regParam=0.001,
                                    featuresCol="features", labelCol="label").fit(train)
    return features, classifier, list(labels.labels)


def score_member_cards(model: tuple, profiles: DataFrame) -> DataFrame:
    """Predicted card tier and its probability for every customer profile."""
    features, classifier, tiers = model
    scored = classifier.transform(features.transform(profiles))
    return scored.select(
        "customer_id", "member_card",
        F.element_at(F.array(*map(F.lit, tiers)), F.col("prediction").cast("int") + 1)
        .alias("predicted_card"),
        F.array_max(vector_to_array("probability")).alias("predicted_probability"))


def forecast_backtest(history: DataFrame, horizon: int = 28) -> DataFrame:
    """Refit the forecast on all but the last ``horizon`` days and score it on them.

    One row per store: mean absolute and root mean squared error of the
    forecast, and of a flat recent mean for comparison, over the held-out days.
    """
    h = materialize(history)
    end = h.agg(F.max("date")).scalar()
    cut = F.date_sub(end, horizon)
    train = h.where(F.col("date") <= cut)
    test = h.where(F.col("date") > cut)
    fc = daily_sales_forecast(train, horizon=horizon)
    flat = (train.where(F.col("date") > F.date_sub(cut, 56)).groupBy("store_id")
            .agg(F.avg("sales").alias("flat")))
    j = (test.join(fc, (test.store_id == fc.store_id) & (test.date == fc.forecast_date))
         .drop(fc.store_id).join(flat, "store_id"))
    err, base = F.col("sales") - F.col("forecast_sales"), F.col("sales") - F.col("flat")
    return j.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(base)).alias("flat_mae"), F.sqrt(F.avg(base * base)).alias("flat_rmse"))


def forecast_vs_actual(history: DataFrame, horizon: int = 28, origins: int = 6) -> DataFrame:
    """Forecasts made at each of the last ``origins`` cut points, beside the actual sales.

    The cut points are ``horizon`` days apart and end ``horizon`` days before
    the history does, so every forecast day has an actual. Each forecast sees
    only the history up to its cut point, as it would have on that day.
    """
    h = materialize(history)
    end = h.agg(F.max("date")).first()[0]
    if end is None:
        raise ValueError("the history has no days")
    parts = []
    for i in range(origins, 0, -1):
        cut = end - dt.timedelta(days=horizon * i)
        fc = daily_sales_forecast(h.where(F.col("date") <= F.lit(cut)), horizon=horizon)
        parts.append(fc.withColumn("forecast_origin", F.lit(cut)))
    forecasts = reduce(DataFrame.unionByName, parts)
    actual = h.select("store_id", F.col("date").alias("forecast_date"),
                      F.col("sales").alias("actual_sales"))
    j = forecasts.join(actual, ["store_id", "forecast_date"], "left")
    return j.select("store_id", "forecast_origin", "forecast_date", "weekday_short",
                    "forecast_sales", "actual_sales",
                    (F.col("forecast_sales") - F.col("actual_sales")).alias("error"))
