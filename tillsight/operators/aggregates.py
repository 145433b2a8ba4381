"""Breakdowns of the sales fact: totals, trends and per-customer values.

Sums skip NULLs and are 0 when every value is NULL; counts of lines include
repeats; distinct counts use the line's own customer or store id, whether or
not it matches a dimension row. Money is summed exactly and returned as double.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import MONTH_NAMES, WEEKDAY_NAMES, ordinal_place
from tillsight.functions.measures import count_lines, line_count, money_sum, quantity_sum, safe_ratio
from tillsight.operators.distinct import headline, id_bits, id_block, summarize
from tillsight.operators.joins import bounded_broadcast
from tillsight.session import materialize


def _dbl(c: Column | str) -> Column:
    return (c if isinstance(c, Column) else F.col(c)).cast("double")


def safe_share(part: Column, total: Column) -> Column:
    """A part in percent of its total; NULL if the total is 0."""
    return F.when(total != 0, part * 100 / total)


def dated(fact: DataFrame) -> DataFrame:
    """Lines whose sale date could be read."""
    return fact.where(F.col("transaction_date").isNotNull())


def sum_dated(fact: DataFrame, keys: Sequence[Column | str], *sums: Column) -> DataFrame:
    """Aggregates of dated lines by keys that come from the date.

    Lines without a date are summed as well and their group is left out afterwards: a filter on the
    lines would read each date's text a second time.
    """
    groups = fact.groupBy(*keys).agg(*sums, F.count("transaction_date").alias("_dated"))
    return groups.where("_dated > 0").drop("_dated")


def kpi_summary(fact: DataFrame) -> DataFrame:
    """One row of headline totals and distinct customer and store counts."""
    return headline(summarize(fact)).withColumns(
        {"total_sales": _dbl("total_sales"), "total_profit": _dbl("total_profit")}).drop("lines")


def kpi_by_year(fact: DataFrame) -> DataFrame:
    """Headline totals, distinct counts and lines for each year with dated lines."""
    return headline(summarize(dated(fact), ["year"]), ["year"]).withColumns(
        {"total_sales": _dbl("total_sales"), "total_profit": _dbl("total_profit")})


def daily_sales(fact: DataFrame) -> DataFrame:
    """Sales per day that has a dated line."""
    return sum_dated(fact, [F.col("transaction_date").alias("date")], _dbl(money_sum("sales")).alias("sales"))


def _position(*order: Column) -> Column:
    # Numbering over a small aggregate (months, weekdays, labels); one
    # partition is enough for it.
    return F.row_number().over(Window.orderBy(*order))


def monthly_sales_trend(fact: DataFrame) -> DataFrame:
    """Sales per year and month in calendar order; months without lines are absent."""
    return month_trend(sum_dated(fact, ["year", "month"], money_sum("sales").alias("sales")))


def month_trend(m: DataFrame) -> DataFrame:
    """Monthly totals (year, month, exact sales) numbered in calendar order, with month names."""
    return m.select(
        _position(F.col("year"), F.col("month")).alias("position"), "year", "month",
        F.date_format(F.make_date("year", "month", F.lit(1)), "MMM").alias("month_name"),
        _dbl("sales").alias("sales"))


def month_profile(fact: DataFrame) -> DataFrame:
    """Sales by month name over all years, with the average per year, in calendar order.

    Lines without a month come last as 'Unknown'.
    """
    months = fact.groupBy(F.coalesce("month_name", F.lit("Unknown")).alias("month_name")).agg(
        money_sum("sales").alias("sales"), F.count_distinct("year").alias("years"))
    place = F.coalesce(ordinal_place("month_name", MONTH_NAMES), F.lit(len(MONTH_NAMES) + 1))
    return months.select(
        _position(place, F.col("month_name")).alias("position"), "month_name",
        _dbl("sales").alias("sales"), "years",
        (_dbl("sales") / F.greatest("years", F.lit(1))).alias("avg_sales"))


def weekday_avg_sales(fact: DataFrame) -> DataFrame:
    """Average sales per active day for each weekday, Monday first.

    Days are pre-aggregated first, so each day's lines reach the weekday
    totals as one row.
    """
    days = sum_dated(fact, ["weekday_name", "transaction_date"], money_sum("sales").alias("sales"), count_lines().alias("lines"))
    w = (days.groupBy("weekday_name")
         .agg(F.sum("sales").alias("total_sales"), F.count(F.lit(1)).alias("active_days"),
              F.sum("lines").alias("transactions")))
    order = F.array_position(F.array(*map(F.lit, WEEKDAY_NAMES)), F.col("weekday_name"))
    return w.select(
        order.cast("int").alias("position"), "weekday_name",
        _dbl("total_sales").alias("total_sales"), "active_days", "transactions",
        (_dbl("total_sales") / F.col("active_days")).alias("avg_daily_sales"))


def ranked_breakdown(fact: DataFrame, label: str, measure: str = "sales") -> DataFrame:
    """One row per label value with the measure's sum, ranked largest first.

    Ties are broken by the label in ascending code-point order.
    """
    return rank_totals(fact.groupBy(label).agg(money_sum(measure).alias(measure)), label, measure)


def rank_totals(totals: DataFrame, label: str, measure: str = "sales") -> DataFrame:
    """Per-label totals (one row per label, exact measure) ranked largest first, ties by label."""
    return totals.select(_position(F.col(measure).desc(), F.col(label).asc()).alias("rank"),
                         label, _dbl(measure).alias(measure))


def customers_by_member_card(fact: DataFrame) -> DataFrame:
    """Distinct buying customers per card tier and each tier's share in percent."""
    g = customer_value(per_customer(fact, ["member_card"]), ["member_card"]).withColumnRenamed("active_customers", "customers")
    total = F.sum("customers").over(Window.partitionBy())
    return g.select("member_card", "customers",
                    safe_share(_dbl("customers"), _dbl(total)).alias("share_pct"))


def per_customer(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pre-aggregate to one row per group and block of customer ids (see ``distinct``).

    Later steps count customers by counting bits, so no distinct aggregate
    has to expand the lines, and a heavy account is reduced within each task.
    """
    return (fact.groupBy(*keys, id_block("customer_id").alias("block"))
            .agg(money_sum("sales").alias("sales"), line_count(fact).alias("lines"),
                 id_bits("customer_id").alias("customers")))


def customer_value(pre: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sales, active customers, lines and per-customer ratios from ``per_customer`` rows.

    ``keys`` may be fewer than those of the rows; a customer counts once in each group.
    """
    blocks = pre.groupBy(*keys, "block").agg(
        F.sum("sales").alias("sales"), F.sum("lines").alias("lines"), F.bit_or("customers").alias("customers"))
    g = blocks.groupBy(*keys).agg(
        F.sum("sales").alias("sales_dec"), F.sum("lines").alias("transactions"),
        F.coalesce(F.sum(F.bit_count("customers")), F.lit(0)).cast("bigint").alias("active_customers"))
    return g.withColumns({
        "sales": _dbl("sales_dec"),
        "sales_per_customer": safe_ratio(_dbl("sales_dec"), F.col("active_customers")),
        "transactions_per_customer": safe_ratio(F.col("transactions"), F.col("active_customers")),
    })


VALUE_COLUMNS = ["sales", "active_customers", "transactions", "sales_per_customer",
                 "transactions_per_customer"]


def occupation_value(fact: DataFrame) -> DataFrame:
    """Spend and line frequency per active customer for every occupation.

    Positions run from the lowest sales per customer upwards.
    """
    v = customer_value(per_customer(fact, ["occupation"]), ["occupation"])
    return v.select(_position(F.col("sales_per_customer").asc(), F.col("occupation").asc())
                    .alias("position"), "occupation", *VALUE_COLUMNS)


def top_labels(totals: DataFrame, label: str, measure: str, k: int | None) -> DataFrame:
    """The ``k`` labels with the largest measure, ties by label; columns label, rank.

    ``totals`` holds one row per label. The result has at most ``k`` rows, a
    proven bound for broadcasting it into a semi join; ``k=None`` keeps every
    label, which is only as small as the label's domain.
    """
    ranked = totals.select(label, _position(F.col(measure).desc(), F.col(label).asc()).alias("rank"))
    return ranked if k is None else ranked.where(F.col("rank") <= k)


def top_occupations(pre: DataFrame, k: int | None = 12) -> DataFrame:
    """Top occupations by total sales, from ``per_customer`` rows keyed by occupation."""
    totals = pre.groupBy("occupation").agg(F.sum("sales").alias("sales"))
    return top_labels(totals, "occupation", "sales", k)


def keep_top(df: DataFrame, top: DataFrame, label: str, k: int | None) -> DataFrame:
    """Rows of ``df`` whose label is among the ``top`` labels.

    A top-k list has at most k rows and is broadcast as it is; without a
    limit the list is broadcast only after its size is checked.
    """
    labels = top.select(label)
    small = F.broadcast(labels) if k is not None else bounded_broadcast(labels)
    return df.join(small, label, "left_semi").select(*df.columns)


def top_occupation_value(fact: DataFrame, k: int | None = 12) -> DataFrame:
    """The ``k`` best-selling occupations, ordered by sales per active customer."""
    pre = materialize(per_customer(fact, ["occupation"]))
    v = keep_top(customer_value(pre, ["occupation"]), top_occupations(pre, k), "occupation", k)
    return v.select(_position(F.col("sales_per_customer").asc(), F.col("occupation").asc())
                    .alias("position"), "occupation", *VALUE_COLUMNS)


def occupation_rank(fact: DataFrame, k: int | None = 12) -> DataFrame:
    """The top occupations ranked by sales per active customer, highest first."""
    pre = materialize(per_customer(fact, ["occupation"]))
    v = keep_top(customer_value(pre, ["occupation"]), top_occupations(pre, k), "occupation", k)
    return v.select("occupation", "sales_per_customer",
                    _position(F.col("sales_per_customer").desc(), F.col("occupation").asc())
                    .alias("rank"))


def occupation_region_value(fact: DataFrame, k: int | None = 12) -> DataFrame:
    """Sales per active customer by occupation and store region, top occupations only.

    A customer who buys in two regions counts in each.
    """
    pre = materialize(per_customer(fact, ["occupation", "sales_region"]))
    v = keep_top(customer_value(pre, ["occupation", "sales_region"]),
                 top_occupations(pre, k), "occupation", k)
    return v.select("occupation", "sales_region", "sales", "active_customers",
                    "sales_per_customer")


def occupation_member_mix(fact: DataFrame, k: int | None = 12) -> DataFrame:
    """Each card tier's share of a top occupation's distinct customers."""
    pre = materialize(per_customer(fact, ["occupation", "member_card"]))
    mix = customer_value(pre, ["occupation", "member_card"]).withColumnRenamed("active_customers", "customers")
    pairs = keep_top(mix, top_occupations(pre, k), "occupation", k)
    total = F.sum("customers").over(Window.partitionBy("occupation"))
    return pairs.select("occupation", "member_card", "customers",
                        safe_share(_dbl("customers"), _dbl(total)).alias("share_pct"))


def top_occupation_lines(fact: DataFrame, k: int | None = 12) -> DataFrame:
    """Fact rows of the ``k`` occupations with the largest total sales."""
    totals = fact.groupBy("occupation").agg(money_sum("sales").alias("sales"))
    return keep_top(fact, top_labels(totals, "occupation", "sales", k), "occupation", k)


def quarterly_sales(fact: DataFrame) -> DataFrame:
    """Sales, profit and units per year and calendar quarter of dated lines."""
    g = sum_dated(
        fact, ["year", "quarter"], money_sum("sales").alias("sales"), money_sum("profit").alias("profit"),
        quantity_sum().alias("quantity"))
    return g.select("year", "quarter", _dbl("sales").alias("sales"),
                    _dbl("profit").alias("profit"), "quantity")


def weekly_sales(fact: DataFrame) -> DataFrame:
    """Sales and lines per Monday-based week of dated lines."""
    g = sum_dated(fact, ["week_start"], money_sum("sales").alias("sales"), count_lines().alias("lines"))
    return g.select("week_start", _dbl("sales").alias("sales"), "lines")


def monthly_active_customers(fact: DataFrame) -> DataFrame:
    """Distinct customers and stores with a line, and lines, per month; not additive over months."""
    return sum_dated(
        fact, ["year", "month"], F.count_distinct("customer_id").alias("active_customers"),
        F.count_distinct("store_id").alias("active_stores"),
        count_lines().alias("lines"))


def monthly_sales_yoy(fact: DataFrame) -> DataFrame:
    """Monthly sales beside the same month a year earlier, and growth in percent."""
    m = materialize(sum_dated(fact, ["year", "month"], money_sum("sales").alias("sales")))  # read twice
    prior = m.select((F.col("year") + 1).alias("year"), "month",
                     F.col("sales").alias("prior_sales"))
    j = m.join(prior, ["year", "month"], "left")
    growth = F.when(F.col("prior_sales") != 0,
                    (_dbl("sales") - _dbl("prior_sales")) * 100 / _dbl("prior_sales"))
    return j.select("year", "month", _dbl("sales").alias("sales"),
                    _dbl("prior_sales").alias("prior_sales"), growth.alias("growth_pct"))


def sales_by_gender(fact: DataFrame) -> DataFrame:
    """Sales, lines and distinct customers per gender label ('Unknown' included)."""
    g = customer_value(per_customer(fact, ["gender"]), ["gender"])
    return g.select("gender", "sales", F.col("transactions").alias("lines"), "active_customers")


def sales_by_member_card(fact: DataFrame) -> DataFrame:
    """Sales, profit and lines per card tier; an id with two cards counts in both."""
    g = fact.groupBy("member_card").agg(money_sum("sales").alias("sales"),
                                        money_sum("profit").alias("profit"),
                                        line_count(fact).alias("lines"))
    return g.select("member_card", _dbl("sales").alias("sales"),
                    _dbl("profit").alias("profit"), "lines")


def brand_margin(fact: DataFrame) -> DataFrame:
    """Sales, profit and profit as a percentage of sales per brand."""
    g = fact.groupBy("product_brand").agg(money_sum("sales").alias("sales"),
                                          money_sum("profit").alias("profit"))
    margin = F.when(F.col("sales") != 0, _dbl("profit") * 100 / _dbl("sales"))
    return g.select("product_brand", _dbl("sales").alias("sales"),
                    _dbl("profit").alias("profit"), margin.alias("margin_pct"))


def store_performance(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Per-store scorecard, with sales per square foot from the store's floor area."""
    g = (fact.where(F.col("store_id").isNotNull())
         .groupBy("store_id", "store_name", "store_type", "sales_region")
         .agg(money_sum("sales").alias("sales"), money_sum("profit").alias("profit"),
              count_lines().alias("lines"),
              F.count_distinct("customer_id").alias("active_customers"),
              F.count_distinct("transaction_date").alias("active_days")))
    sqft = stores.select("store_id", "total_sqft")
    j = g.join(bounded_broadcast(sqft), "store_id", "left")
    per_sqft = F.when(F.col("total_sqft") != 0, _dbl("sales") / _dbl("total_sqft"))
    return j.select("store_id", "store_name", "store_type", "sales_region",
                    _dbl("sales").alias("sales"), _dbl("profit").alias("profit"), "lines",
                    "active_customers", "active_days", per_sqft.alias("sales_per_sqft"))


def store_daily_sales(fact: DataFrame) -> DataFrame:
    """Daily sales, quantity and lines per store; lines without a date or store are left out."""
    g = (fact.where(F.col("transaction_date").isNotNull() & F.col("store_id").isNotNull())
         .groupBy("transaction_date", "store_id")
         .agg(money_sum("sales").alias("sales"), quantity_sum().alias("quantity"),
              count_lines().alias("lines")))
    return g.select("transaction_date", "store_id", _dbl("sales").alias("sales"),
                    "quantity", "lines")


def customer_spend_summary(fact: DataFrame) -> DataFrame:
    """Per-customer spend, lines, units, active days and first and last purchase date."""
    g = (fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
         .agg(money_sum("sales").alias("sales"), quantity_sum().alias("quantity"),
              count_lines().alias("lines"),
              F.count_distinct("transaction_date").alias("active_days"),
              F.min("transaction_date").alias("first_date"),
              F.max("transaction_date").alias("last_date")))
    return g.select("customer_id", _dbl("sales").alias("sales"), "quantity", "lines",
                    "active_days", "first_date", "last_date")


def new_customers_by_month(fact: DataFrame) -> DataFrame:
    """Customers whose first dated purchase falls in each month, beside the month's buyers."""
    months = materialize(
        fact.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("customer_id", "year", "month").agg(F.count(F.lit(1)).alias("n")))
    first = (months.groupBy("customer_id")
             .agg(F.min(F.struct("year", "month")).alias("first"))
             .groupBy(F.col("first.year").alias("year"), F.col("first.month").alias("month"))
             .agg(F.count(F.lit(1)).alias("new_customers")))
    active = months.groupBy("year", "month").agg(F.count(F.lit(1)).alias("active_customers"))
    return first.join(active, ["year", "month"], "left").select(
        "year", "month", "new_customers", "active_customers")


def kpi_slice_grid(fact: DataFrame) -> DataFrame:
    """Headline figures for every subset of (year, sales_region, gender).

    A rolled-up column is NULL with its ``*_all`` flag true. Lines without a
    date are left out of the sets that group by year. Distinct counts are
    exact within each row's group: ids are kept as bits (see ``distinct``), so
    no grouping set holds a customer's id in memory.
    """
    keys = ["year", "sales_region", "gender"]
    every = {k: F.lit(0).alias(f"all_{k}") for k in keys}
    rolled = lambda k: F.struct(F.lit(None).cast(fact.schema[k].dataType).alias(k), F.lit(1).alias(f"all_{k}"))
    sets = summarize(fact, keys)
    for k in keys:
        sets = sets.withColumn("_set", F.explode(F.array(F.struct(k, every[k]), rolled(k)))).drop(k).select("*", "_set.*").drop("_set")
    g = headline(sets, [*keys, *[f"all_{k}" for k in keys]])
    g = g.where("all_year = 1 OR year IS NOT NULL")
    return g.select(
        *[c for k in keys for c in (F.col(k), (F.col(f"all_{k}") == 1).alias(f"{k}_all"))],
        _dbl("total_sales").alias("total_sales"), _dbl("total_profit").alias("total_profit"),
        "total_quantity", "active_customers", "active_stores", "lines")


def customer_retention_by_cohort(fact: DataFrame) -> DataFrame:
    """Share of each first-purchase cohort still buying n months later.

    A cohort is the customers whose first dated purchase fell in one month.
    Customers are reduced to one row per active month first, so the join back
    to their cohort moves at most one row per customer and month.
    """
    months = materialize(
        fact.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
        .select("customer_id", (F.col("year") * 12 + F.col("month") - 1).alias("m")).distinct())
    first = months.groupBy("customer_id").agg(F.min("m").alias("cohort"))
    active = (months.join(first, "customer_id")
              .groupBy("cohort", (F.col("m") - F.col("cohort")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort"))
    return active.select(
        (F.floor(F.col("cohort") / 12)).cast("int").alias("cohort_year"),
        (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
        F.col("months_since").cast("int"), "active_customers",
        size.alias("cohort_customers"),
        (_dbl("active_customers") * 100 / _dbl(size)).alias("retention_pct"))


def basket_size_by_store(fact: DataFrame) -> DataFrame:
    """Lines, units and sales per customer visit for each store and month.

    Without a basket id, a visit is one customer's lines at one store on one
    day. Lines are reduced to visits first, so the store totals shuffle one
    row per visit and task rather than every line.
    """
    visits = (dated(fact).where(F.col("customer_id").isNotNull() & F.col("store_id").isNotNull())
              .groupBy("store_id", "year", "month", "customer_id", "transaction_date")
              .agg(count_lines().alias("lines"), quantity_sum().alias("quantity"),
                   money_sum("sales").alias("sales")))
    g = visits.groupBy("store_id", "year", "month").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("lines").alias("lines"),
        F.sum("quantity").alias("quantity"), F.sum("sales").alias("sales"))
    return g.select("store_id", "year", "month", "visits", "lines",
                    (_dbl("lines") / _dbl("visits")).alias("lines_per_visit"),
                    (_dbl("quantity") / _dbl("visits")).alias("units_per_visit"),
                    (_dbl("sales") / _dbl("visits")).alias("sales_per_visit"))
