"""Report jobs over the sales fact: each takes a session and a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import parse_dates, with_date_columns
from tillsight.functions.measures import format_count, format_money, money, quantity_sum
from tillsight.functions.text import strip
from tillsight.operators import aggregates as agg
from tillsight.operators import audits, grids, joins, ranking, sketches
from tillsight.operators import filters as flt
from tillsight.operators.choices import filter_values
from tillsight.operators.cleaning import narrow_types, reported
from tillsight.operators.distinct import headline, summarize
from tillsight.operators.filters import STANDARD_SLICE, Slice
from tillsight.operators.joins import return_keys
from tillsight.plans.fact import (
    customer_sales_of, fact_by_id, returns_fact_of, sales_fact_of, sales_lines, sampled_fact_of,
)
from tillsight.sources.tables import DIMENSION_TABLES, EXTRACT_TABLES, FACT_TABLES, read_tables


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headline totals: sales, profit, quantity, active customers and stores."""
    return agg.kpi_summary(sales_fact_of(spark, root))


def kpi_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Headline totals, distinct customers and stores, and lines for each year."""
    return agg.kpi_by_year(sales_fact_of(spark, root))


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales of each day that has a dated line, for the daily trend line."""
    return agg.daily_sales(sales_fact_of(spark, root))


def monthly_sales_trend(spark: SparkSession, root: str) -> DataFrame:
    """Sales per year and month in calendar order; months without lines are left out."""
    return agg.monthly_sales_trend(sales_fact_of(spark, root))


def weekday_avg_sales(spark: SparkSession, root: str) -> DataFrame:
    """Average sales per trading day for each weekday, Monday first, to show weekly rhythm."""
    return agg.weekday_avg_sales(sales_fact_of(spark, root))


def sales_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Sales per store sales region, largest first; unknown regions show as 'Unknown'."""
    return agg.ranked_breakdown(sales_fact_of(spark, root), "sales_region")


def sales_by_education(spark: SparkSession, root: str) -> DataFrame:
    """Sales per customer education level, largest first."""
    return agg.ranked_breakdown(customer_sales_of(spark, root), "education")


def sales_by_store_type(spark: SparkSession, root: str) -> DataFrame:
    """Sales per store format, largest first."""
    return agg.ranked_breakdown(sales_fact_of(spark, root), "store_type")


def customers_by_member_card(spark: SparkSession, root: str) -> DataFrame:
    """Distinct buyers per loyalty card tier and each tier's share of them."""
    return agg.customers_by_member_card(customer_sales_of(spark, root))


def occupation_value(spark: SparkSession, root: str) -> DataFrame:
    """Spend and lines per active customer for every occupation, lowest spend first."""
    return agg.occupation_value(customer_sales_of(spark, root))


def occupation_region_value(spark: SparkSession, root: str) -> DataFrame:
    """Sales per active customer by occupation and store region, top twelve occupations."""
    return agg.occupation_region_value(customer_sales_of(spark, root, ["sales_region"]))


def occupation_member_mix(spark: SparkSession, root: str) -> DataFrame:
    """Card-tier shares of each top occupation's distinct customers."""
    return agg.occupation_member_mix(customer_sales_of(spark, root))


def occupation_rank(spark: SparkSession, root: str) -> DataFrame:
    """The top twelve occupations ordered by sales per active customer."""
    return agg.occupation_rank(customer_sales_of(spark, root))


def occupation_region_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Sales per customer as a full occupation-by-region grid for the top occupations."""
    return grids.occupation_region_matrix(customer_sales_of(spark, root, ["sales_region"]))


def top_occupation_value(spark: SparkSession, root: str) -> DataFrame:
    """The twelve best-selling occupations, ordered by sales per active customer."""
    return agg.top_occupation_value(customer_sales_of(spark, root))


def top_occupation_lines(spark: SparkSession, root: str) -> DataFrame:
    """Fact lines of the twelve occupations with the largest sales, for drill-down."""
    return reported(agg.top_occupation_lines(sales_fact_of(spark, root)))


def quarterly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales, profit and units per year and calendar quarter."""
    return agg.quarterly_sales(sales_fact_of(spark, root))


def weekly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales and lines per Monday-based week."""
    return agg.weekly_sales(sales_fact_of(spark, root))


def monthly_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct buying customers and selling stores per month."""
    return agg.monthly_active_customers(sales_fact_of(spark, root))


def monthly_sales_yoy(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales beside the same month a year earlier, with growth in percent."""
    return agg.monthly_sales_yoy(sales_fact_of(spark, root))


def sales_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """Sales, lines and active customers per customer gender."""
    return agg.sales_by_gender(customer_sales_of(spark, root))


def sales_by_member_card(spark: SparkSession, root: str) -> DataFrame:
    """Sales, profit and lines per loyalty card tier."""
    return agg.sales_by_member_card(customer_sales_of(spark, root))


def brand_margin(spark: SparkSession, root: str) -> DataFrame:
    """Sales, profit and profit margin per product brand."""
    return agg.brand_margin(sales_fact_of(spark, root))


def store_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per-store scorecard: sales, profit, lines, customers, trading days, sales per square foot."""
    return agg.store_performance(sales_fact_of(spark, root), read_tables(spark, root, ("stores",)).stores)


def store_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales, units and lines per store, as a batch job."""
    return agg.store_daily_sales(sales_fact_of(spark, root))


def customer_spend_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer spend, lines, units, active days and first and last purchase."""
    return agg.customer_spend_summary(sales_fact_of(spark, root))


def new_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Customers making their first dated purchase in each month, beside all buyers."""
    return agg.new_customers_by_month(sales_fact_of(spark, root))


def kpi_slice_grid(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures for every combination of year, sales region and gender, with totals."""
    return agg.kpi_slice_grid(sales_fact_of(spark, root))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen best-selling products by name and brand, money rounded after ranking."""
    return ranking.top_products(sales_fact_of(spark, root))


def top_brands_by_profit(spark: SparkSession, root: str) -> DataFrame:
    """The ten brands with the largest profit."""
    return ranking.top_brands_by_profit(sales_fact_of(spark, root))


def top_occupations_by_sales(spark: SparkSession, root: str) -> DataFrame:
    """The ten occupations with the largest sales."""
    return ranking.top_occupations_by_sales(customer_sales_of(spark, root))


def top_stores_by_sales(spark: SparkSession, root: str) -> DataFrame:
    """The ten store names with the largest sales."""
    return ranking.top_stores_by_sales(sales_fact_of(spark, root))


def top_products_by_region(spark: SparkSession, root: str) -> DataFrame:
    """The five best-selling products within each store sales region."""
    return ranking.top_products_by_region(sales_fact_of(spark, root))


def product_table_page(spark: SparkSession, root: str) -> DataFrame:
    """Second page of fifteen rows of the product table, sorted by profit."""
    return ranking.product_table_page(sales_fact_of(spark, root), "profit", False, 1, 15)


# Years shown by the calendar reports.
CALENDAR_YEARS = (1997, 1998)


def calendar_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """Every calendar day of 1997 and 1998 with its sales, zero where no line falls."""
    days = grids.calendar_days(read_tables(spark, root, ("calendar_days",)).calendar_days, CALENDAR_YEARS)
    return grids.calendar_gap_fill(sales_fact_of(spark, root), days)


def calendar_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Weekday-by-week sales matrix over every calendar week of 1997 and 1998."""
    days = grids.calendar_days(read_tables(spark, root, ("calendar_days",)).calendar_days, CALENDAR_YEARS)
    return grids.calendar_heatmap(sales_fact_of(spark, root), days)


def calendar_heatmap_observed(spark: SparkSession, root: str) -> DataFrame:
    """Weekday-by-week sales matrix over the weeks that have sales lines."""
    return grids.calendar_heatmap_observed(sales_fact_of(spark, root))


def region_store_type_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Sales and lines as a full grid of sales region by store type."""
    return grids.region_store_type_matrix(sales_fact_of(spark, root))


def calendar_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The calendar file as a date dimension with parts, names and week start."""
    days = grids.calendar_days(read_tables(spark, root, ("calendar_days",)).calendar_days)
    return with_date_columns(days, "date").select(
        "date", "year", "month", "quarter", "month_name", "weekday_short", "weekday_name",
        "week_start")


def store_regions(spark: SparkSession, root: str) -> DataFrame:
    """Each store with its sales district and sales region, labels as stored."""
    t = read_tables(spark, root, ("stores", "regions"))
    return joins.store_regions(t.stores, t.regions)


def filter_years(spark: SparkSession, root: str) -> DataFrame:
    """Fact lines of 1998."""
    return reported(flt.filter_years(sales_fact_of(spark, root), ["1998"]))


def filter_labels(spark: SparkSession, root: str) -> DataFrame:
    """Fact lines, labels as stored, whose occupation is exactly 'Sales' or 'Teaching'."""
    fact = sales_fact_of(spark, root, fill_labels=False)
    return reported(flt.filter_labels(fact, "occupation", ["Sales", "Teaching"]))


def filter_labels_trimmed(spark: SparkSession, root: str) -> DataFrame:
    """Fact lines, labels as stored, whose stripped occupation is 'Sales' or 'Teaching'."""
    fact = sales_fact_of(spark, root, fill_labels=False)
    return reported(flt.filter_labels_trimmed(fact, "occupation", [" Sales", "Teaching\t"]))


def filter_slice(spark: SparkSession, root: str) -> DataFrame:
    """Fact lines of the standard dashboard slice."""
    return reported(STANDARD_SLICE.apply(sales_fact_of(spark, root)))


def narrow_fact_types(spark: SparkSession, root: str) -> DataFrame:
    """The fact with compact storage types: small integers and single-precision money."""
    return narrow_types(sales_fact_of(spark, root))


def filter_options(spark: SparkSession, root: str) -> DataFrame:
    """Choices for each slice filter, from the unfiltered fact, in display order."""
    return filter_values(customer_sales_of(spark, root, ["year", "sales_region"]))


def slice_audit(spark: SparkSession, root: str) -> DataFrame:
    """Row count, total sales and an emptiness flag for the whole fact and the standard slice."""
    return audits.slice_audit(sales_fact_of(spark, root),
                              {"all": Slice(), "standard": STANDARD_SLICE})


def kpi_cards(spark: SparkSession, root: str) -> DataFrame:
    """The five headline figures as labelled display strings."""
    k = headline(summarize(sales_fact_of(spark, root)))
    figures = [
        ("Total Sales", format_money(F.col("total_sales"))),
        ("Total Profit", format_money(F.col("total_profit"))),
        ("Total Quantity", format_count(F.col("total_quantity"))),
        ("Active Customers", format_count(F.col("active_customers"))),
        ("Active Stores", format_count(F.col("active_stores"))),
    ]
    cards = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(label).alias("label"), value.alias("value"))
        for i, (label, value) in enumerate(figures, start=1)])
    return k.select(F.inline(cards))


def approx_active_customers_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buyers per month (HyperLogLog), for cheap monitoring."""
    return sketches.approx_active_customers_monthly(sales_fact_of(spark, root))


def approx_store_daily_sales_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of each store's daily sales."""
    return sketches.approx_store_daily_sales_quantiles(sales_fact_of(spark, root))


def approx_frequent_products(spark: SparkSession, root: str) -> DataFrame:
    """Products on at least 1% of all lines, counted in one pass."""
    return sketches.frequent_items(sales_lines(read_tables(spark, root, EXTRACT_TABLES)), "product_id")


def sample_kpi_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Total sales and units estimated from a seeded 10% sample of the lines."""
    return sketches.sample_kpi_estimate(sampled_fact_of(spark, root))


def returns_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Returned units and return rows per year and month."""
    r = returns_fact_of(spark, root).where(F.col("return_date").isNotNull())
    return r.groupBy("year", "month", "month_name").agg(
        F.sum("return_quantity").alias("return_quantity"),
        F.count(F.lit(1)).alias("return_rows"))


def _return_rate(spark: SparkSession, root: str, key: str) -> DataFrame:
    t = read_tables(spark, root, EXTRACT_TABLES + ("return_lines",))
    sold = (sales_lines(t).where(F.col(key).isNotNull()).groupBy(key)
            .agg(quantity_sum().alias("sold_quantity")))
    returned = (joins.return_keys(t.return_lines).where(F.col(key).isNotNull()).groupBy(key)
                .agg(F.sum("quantity").alias("returned_quantity")))
    j = sold.join(returned, key, "full")
    s = F.coalesce(F.col("sold_quantity"), F.lit(0)).cast("bigint")
    r = F.coalesce(F.col("returned_quantity"), F.lit(0)).cast("bigint")
    return j.select(key, s.alias("sold_quantity"), r.alias("returned_quantity"),
                    F.when(s != 0, r.cast("double") / s.cast("double")).alias("return_rate"))


def return_rate_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Units sold, units returned and the return rate per product id."""
    return _return_rate(spark, root, "product_id")


def return_rate_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Units sold, units returned and the return rate per store id."""
    return _return_rate(spark, root, "store_id")


def sold_vs_returned_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Units sold and units returned side by side per year and month."""
    sold = (agg.dated(sales_fact_of(spark, root)).groupBy("year", "month")
            .agg(quantity_sum().alias("sold_quantity")))
    returned = (returns_fact_of(spark, root).where(F.col("return_date").isNotNull())
                .groupBy("year", "month").agg(F.sum("return_quantity").alias("returned_quantity")))
    j = sold.join(returned, ["year", "month"], "full")
    return j.select("year", "month",
                    F.coalesce("sold_quantity", F.lit(0)).cast("bigint").alias("sold_quantity"),
                    F.coalesce("returned_quantity", F.lit(0)).cast("bigint")
                    .alias("returned_quantity"))


def orphan_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Lines and stores whose keys are NULL or match no dimension row."""
    t = read_tables(spark, root, FACT_TABLES)
    return audits.orphan_key_audit(sales_lines(t), t.customers, t.products, t.stores, t.regions)


def duplicate_line_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows and exact repeats in each yearly extract."""
    return audits.duplicate_line_audit(sales_lines(read_tables(spark, root, EXTRACT_TABLES), tag=True))


def dimension_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Ids that occur more than once in each dimension, and whether their copies disagree."""
    t = read_tables(spark, root, DIMENSION_TABLES)
    return audits.dimension_key_audit({
        "customers": (t.customers, "customer_id"), "products": (t.products, "product_id"),
        "stores": (t.stores, "store_id"), "regions": (t.regions, "region_id")})


def normalize_return_keys(spark: SparkSession, root: str) -> DataFrame:
    """Return rows with their text product and store ids read as integer keys."""
    r = read_tables(spark, root, ("return_lines",)).return_lines
    return joins.return_keys(r).select("return_date", "product_id", "store_id", "quantity")



def customer_retention_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Share of each first-purchase cohort buying again n months later."""
    return agg.customer_retention_by_cohort(sales_fact_of(spark, root))


def brand_share_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Each brand's share of its store region's sales, ranked within the region."""
    return ranking.brand_share_by_region(sales_fact_of(spark, root))


def store_type_weekday_mix(spark: SparkSession, root: str) -> DataFrame:
    """Sales of each store type on each weekday, as a full grid with shares."""
    return grids.store_type_weekday_mix(sales_fact_of(spark, root))


def returns_by_brand(spark: SparkSession, root: str) -> DataFrame:
    """Units sold and returned per product brand; unmatched products count as 'Unknown'."""
    brand = strip(F.coalesce(F.col("product_brand"), F.lit("Unknown"))).alias("product_brand")
    t = read_tables(spark, root, ("transactions_1997", "transactions_1998", "return_lines", "products"))
    brands = joins.bounded_broadcast(t.products.groupBy("product_id").agg(F.min("product_brand").alias("product_brand")))
    sold = (sales_lines(t).join(brands, "product_id", "left").groupBy(brand)
            .agg(quantity_sum().alias("sold_quantity")))
    returned = (return_keys(t.return_lines).join(brands, "product_id", "left").groupBy(brand)
                .agg(F.sum("quantity").alias("returned_quantity")))
    j = sold.join(returned, "product_brand", "full")
    s = F.coalesce(F.col("sold_quantity"), F.lit(0)).cast("bigint")
    r = F.coalesce(F.col("returned_quantity"), F.lit(0)).cast("bigint")
    return j.select("product_brand", s.alias("sold_quantity"), r.alias("returned_quantity"),
                    F.when(s != 0, r.cast("double") / s.cast("double")).alias("return_rate"))


def month_profile(spark: SparkSession, root: str) -> DataFrame:
    """Sales by month name over all years, in calendar order; lines without a month come last."""
    return agg.month_profile(sales_fact_of(spark, root))


def basket_size_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Lines, units and sales per customer visit for each store and month."""
    return agg.basket_size_by_store(fact_by_id(spark, root))


def net_sales_statement(spark: SparkSession, root: str) -> DataFrame:
    """Each store's monthly sales, returned goods and net sales, with the running total of the year.

    Both sides are summed per store and month before they meet; rows without a store or a date stay
    under NULL, so the statement adds up to all sales and returns.
    """
    t = read_tables(spark, root, ("transactions_1997", "transactions_1998", "return_lines", "products"))
    prices = joins.bounded_broadcast(t.products.dropDuplicates(["product_id"])
                                     .select("product_id", money("product_retail_price").alias("price")))
    zero = F.lit(0).cast("decimal(38,6)")

    def monthly(rows: DataFrame, date: str, side: str) -> DataFrame:
        day = parse_dates(date)
        amounts = (rows.join(prices, "product_id", "left")
                   .groupBy("store_id", day.alias("day")).agg(F.sum(F.col("quantity") * F.col("price")).alias("amount")))
        both = {name: F.coalesce("amount", zero) if name == side else zero for name in ("sales", "returned_sales")}
        return amounts.select("store_id", F.year("day").alias("year"), F.month("day").alias("month"),
                              *[c.alias(name) for name, c in both.items()])

    sides = monthly(sales_lines(t), "transaction_date", "sales").unionByName(
        monthly(return_keys(t.return_lines), "return_date", "returned_sales"))
    months = sides.groupBy("store_id", "year", "month").agg(
        F.sum("sales").alias("sales"), F.sum("returned_sales").alias("returned_sales"))
    so_far = Window.partitionBy("store_id", "year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    net = F.col("sales") - F.col("returned_sales")
    running = F.when(F.col("year").isNotNull(), F.sum(net).over(so_far))
    return reported(months.select("store_id", "year", "month", "sales", "returned_sales", net.alias("net_sales"),
                                  running.alias("year_net_sales")),
                    ("sales", "returned_sales", "net_sales", "year_net_sales"))
