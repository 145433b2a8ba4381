"""Jobs that learn from the sales fact: segments, forecasts and card-tier propensity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import learning
from tillsight.plans.fact import fact_by_id
from tillsight.sources.tables import read_tables


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and spend segments of every customer with a dated line."""
    return learning.customer_segments(fact_by_id(spark, root))


def _history(spark: SparkSession, root: str) -> DataFrame:
    return learning.store_daily_history(fact_by_id(spark, root))


def daily_sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each store's daily sales for the 28 days after the history ends."""
    history = _history(spark, root)
    return learning.daily_sales_forecast(history, horizon=28)


def member_card_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Every customer scored for the card tier their profile and spending suggest."""
    customers = read_tables(spark, root, ("customers",)).customers
    profiles = learning.customer_profiles(customers, fact_by_id(spark, root))
    return learning.score_member_cards(learning.member_card_model(profiles), profiles)


def daily_sales_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Per-store error of the forecast on the last 28 days of history, beside a flat mean."""
    history = _history(spark, root)
    return learning.forecast_backtest(history, horizon=28)


def store_sales_vs_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each store's forecasts from the last six 28-day cut points beside the actual sales."""
    history = _history(spark, root)
    return learning.forecast_vs_actual(history, horizon=28, origins=6)
