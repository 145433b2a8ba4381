"""Reference SQL for DuckDB over the raw tables, registered as views under their names.

Each constant states, independently of the Spark plans, what one report
returns; the tests run both and compare. Money is summed as DECIMAL(38,6) and
cast to DOUBLE at the end, as the Spark jobs do.
"""

from __future__ import annotations

from tillsight.functions.text import WHITESPACE

# DuckDB expression for the white space set that ``strip`` removes.
_WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"


def _strip(expr: str) -> str:
    return f"trim({expr}, {_WS})"


def _mdy(expr: str) -> str:
    s = _strip(expr)
    return (f"CASE WHEN regexp_full_match({s}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({s}, '%m/%d/%Y') AS DATE) END")


def _id(expr: str) -> str:
    s = _strip(expr)
    return f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS BIGINT) END"


_LABELS = ["gender", "education", "occupation", "member_card", "product_name", "product_brand",
           "store_name", "store_type", "sales_region"]

SALES_LINES = """
  SELECT transaction_date, product_id, customer_id, store_id, quantity, posted_at,
         1997 AS source_extract FROM transactions_1997
  UNION ALL
  SELECT transaction_date, product_id, customer_id, store_id, quantity, posted_at,
         1998 AS source_extract FROM transactions_1998
"""


def _fact(fill: bool) -> str:
    labels = ",\n         ".join(
        (f"{_strip(f'coalesce({c}, ' + chr(39) + 'Unknown' + chr(39) + ')')} AS {c}" if fill else c)
        for c in _LABELS)
    return f"""
  WITH l AS (
    SELECT {_mdy('transaction_date')} AS transaction_date, product_id, customer_id, store_id,
           quantity, CAST(posted_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS posted_at, source_extract
    FROM ({SALES_LINES})
  ), st AS (
    SELECT s.store_id, s.store_name, s.store_type, s.region_id, r.sales_region
    FROM stores s LEFT JOIN regions r ON s.region_id = r.region_id
  ), j AS (
    SELECT l.*, c.gender, c.education, c.occupation, c.member_card,
           p.product_name, p.product_brand, p.product_retail_price, p.product_cost,
           st.store_name, st.store_type, st.region_id, st.sales_region,
           l.quantity * CAST(p.product_retail_price AS DECIMAL(18,6)) AS sales,
           l.quantity * CAST(p.product_cost AS DECIMAL(18,6)) AS cost
    FROM l
    LEFT JOIN products p ON l.product_id = p.product_id
    LEFT JOIN st ON l.store_id = st.store_id
    LEFT JOIN customers c ON l.customer_id = c.customer_id
  )
  SELECT transaction_date,
         CAST(year(transaction_date) AS INTEGER) AS year,
         CAST(month(transaction_date) AS INTEGER) AS month,
         CAST(quarter(transaction_date) AS INTEGER) AS quarter,
         strftime(transaction_date, '%b') AS month_name,
         strftime(transaction_date, '%a') AS weekday_short,
         strftime(transaction_date, '%A') AS weekday_name,
         CAST(date_trunc('week', transaction_date) AS DATE) AS week_start,
         product_id, customer_id, store_id, quantity, posted_at,
         {labels},
         product_retail_price, product_cost, region_id,
         sales, cost, sales - cost AS profit, source_extract
  FROM j
"""


# The wide sales fact with filled labels, and with labels as stored.
SALES_FACT = _fact(True)
SALES_FACT_RAW_LABELS = _fact(False)

FACT_COLUMNS = """transaction_date, year, month, quarter, month_name, weekday_short,
  weekday_name, week_start, product_id, customer_id, store_id, quantity, posted_at, gender,
  education, occupation, member_card, product_name, product_brand, product_retail_price,
  product_cost, store_name, store_type, region_id, sales_region, CAST(sales AS DOUBLE) AS sales,
  CAST(cost AS DOUBLE) AS cost, CAST(profit AS DOUBLE) AS profit"""


def _with_fact(body: str, raw: bool = False) -> str:
    return f"WITH fact AS ({SALES_FACT_RAW_LABELS if raw else SALES_FACT})\n{body}"


def _m(expr: str) -> str:
    """Exact money sum, 0 when empty, as DOUBLE."""
    return f"CAST(coalesce(sum({expr}), 0) AS DOUBLE)"


Q = "CAST(coalesce(sum(quantity), 0) AS BIGINT)"
DATED = "WHERE transaction_date IS NOT NULL"

BUILD_SALES_FACT = _with_fact(f"SELECT {FACT_COLUMNS} FROM fact")

KPI_SUMMARY = _with_fact(f"""
SELECT {_m('sales')} AS total_sales, {_m('profit')} AS total_profit, {Q} AS total_quantity,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT store_id) AS active_stores
FROM fact""")

KPI_BY_YEAR = _with_fact(f"""
SELECT year, {_m('sales')} AS total_sales, {_m('profit')} AS total_profit, {Q} AS total_quantity,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT store_id) AS active_stores,
       count(*) AS lines
FROM fact {DATED} GROUP BY year""")

DAILY_SALES = _with_fact(f"""
SELECT transaction_date AS date, {_m('sales')} AS sales FROM fact {DATED} GROUP BY 1""")

MONTHLY_SALES_TREND = _with_fact(f"""
SELECT CAST(row_number() OVER (ORDER BY year, month) AS INTEGER) AS position, year, month,
       any_value(month_name) AS month_name, {_m('sales')} AS sales
FROM fact {DATED} GROUP BY year, month""")

WEEKDAY_AVG_SALES = _with_fact(f"""
SELECT CAST(isodow(any_value(transaction_date)) AS INTEGER) AS position, weekday_name,
       {_m('sales')} AS total_sales, count(DISTINCT transaction_date) AS active_days,
       count(*) AS transactions,
       {_m('sales')} / count(DISTINCT transaction_date) AS avg_daily_sales
FROM fact {DATED} GROUP BY weekday_name""")


def _ranked(label: str, measure: str = "sales") -> str:
    return _with_fact(f"""
SELECT CAST(row_number() OVER (ORDER BY coalesce(sum({measure}), 0) DESC, {label}) AS INTEGER) AS rank,
       {label}, {_m(measure)} AS {measure}
FROM fact GROUP BY {label}""")


SALES_BY_REGION = _ranked("sales_region")
SALES_BY_EDUCATION = _ranked("education")
SALES_BY_STORE_TYPE = _ranked("store_type")

CUSTOMERS_BY_MEMBER_CARD = _with_fact("""
SELECT member_card, customers,
       CAST(customers AS DOUBLE) * 100 / CAST(sum(customers) OVER () AS DOUBLE) AS share_pct
FROM (SELECT member_card, count(DISTINCT customer_id) AS customers FROM fact GROUP BY 1)""")


def _ratio(num: str, den: str) -> str:
    return f"CAST({num} AS DOUBLE) / CAST(CASE WHEN {den} = 0 THEN 1 ELSE {den} END AS DOUBLE)"


_OCC = f"""occ AS (
  SELECT occupation, coalesce(sum(sales), 0) AS sales_dec,
         count(DISTINCT customer_id) AS active_customers, count(*) AS transactions
  FROM fact GROUP BY occupation
), occv AS (
  SELECT occupation, sales_dec, CAST(sales_dec AS DOUBLE) AS sales, active_customers,
         transactions, {_ratio('sales_dec', 'active_customers')} AS sales_per_customer,
         {_ratio('transactions', 'active_customers')} AS transactions_per_customer
  FROM occ
), top AS (
  SELECT occupation FROM occ ORDER BY sales_dec DESC, occupation LIMIT 12
)"""

_VALUE = "sales, active_customers, transactions, sales_per_customer, transactions_per_customer"

OCCUPATION_VALUE = _with_fact(f""", {_OCC}
SELECT CAST(row_number() OVER (ORDER BY sales_per_customer, occupation) AS INTEGER) AS position,
       occupation, {_VALUE}
FROM occv""")

TOP_OCCUPATION_VALUE = _with_fact(f""", {_OCC}
SELECT CAST(row_number() OVER (ORDER BY sales_per_customer, occupation) AS INTEGER) AS position,
       occupation, {_VALUE}
FROM occv WHERE occupation IN (SELECT occupation FROM top)""")

OCCUPATION_RANK = _with_fact(f""", {_OCC}
SELECT occupation, sales_per_customer,
       CAST(row_number() OVER (ORDER BY sales_per_customer DESC, occupation) AS INTEGER) AS rank
FROM occv WHERE occupation IN (SELECT occupation FROM top)""")

OCCUPATION_REGION_VALUE = _with_fact(f""", {_OCC}
SELECT occupation, sales_region, {_m('sales')} AS sales,
       count(DISTINCT customer_id) AS active_customers,
       {_ratio('coalesce(sum(sales), 0)', 'count(DISTINCT customer_id)')} AS sales_per_customer
FROM fact WHERE occupation IN (SELECT occupation FROM top)
GROUP BY occupation, sales_region""")

OCCUPATION_MEMBER_MIX = _with_fact(f""", {_OCC}, pairs AS (
  SELECT occupation, member_card, count(DISTINCT customer_id) AS customers
  FROM fact WHERE occupation IN (SELECT occupation FROM top) GROUP BY 1, 2
)
SELECT occupation, member_card, customers,
       CAST(customers AS DOUBLE) * 100
         / CAST(sum(customers) OVER (PARTITION BY occupation) AS DOUBLE) AS share_pct
FROM pairs""")

OCCUPATION_REGION_MATRIX = _with_fact(f""", {_OCC}, pairs AS (
  SELECT occupation, sales_region,
         {_ratio('coalesce(sum(sales), 0)', 'count(DISTINCT customer_id)')} AS spc
  FROM fact WHERE occupation IN (SELECT occupation FROM top) GROUP BY 1, 2
), rnk AS (
  SELECT occupation,
         CAST(row_number() OVER (ORDER BY sales_per_customer DESC, occupation) AS INTEGER) AS r
  FROM occv WHERE occupation IN (SELECT occupation FROM top)
), regions AS (SELECT DISTINCT sales_region FROM pairs)
SELECT rnk.occupation, regions.sales_region, rnk.r AS occupation_rank,
       coalesce(pairs.spc, 0.0) AS sales_per_customer
FROM rnk CROSS JOIN regions
LEFT JOIN pairs ON pairs.occupation = rnk.occupation AND pairs.sales_region = regions.sales_region""")

TOP_OCCUPATION_LINES = _with_fact(f""", {_OCC}
SELECT {FACT_COLUMNS} FROM fact WHERE occupation IN (SELECT occupation FROM top)""")

QUARTERLY_SALES = _with_fact(f"""
SELECT year, quarter, {_m('sales')} AS sales, {_m('profit')} AS profit, {Q} AS quantity
FROM fact {DATED} GROUP BY year, quarter""")

WEEKLY_SALES = _with_fact(f"""
SELECT week_start, {_m('sales')} AS sales, count(*) AS lines FROM fact {DATED} GROUP BY 1""")

MONTHLY_ACTIVE_CUSTOMERS = _with_fact(f"""
SELECT year, month, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT store_id) AS active_stores, count(*) AS lines
FROM fact {DATED} GROUP BY year, month""")

MONTHLY_SALES_YOY = _with_fact(f""", m AS (
  SELECT year, month, coalesce(sum(sales), 0) AS s FROM fact {DATED} GROUP BY 1, 2
)
SELECT a.year, a.month, CAST(a.s AS DOUBLE) AS sales, CAST(b.s AS DOUBLE) AS prior_sales,
       CASE WHEN b.s <> 0 THEN (CAST(a.s AS DOUBLE) - CAST(b.s AS DOUBLE)) * 100
                               / CAST(b.s AS DOUBLE) END AS growth_pct
FROM m a LEFT JOIN m b ON b.year = a.year - 1 AND b.month = a.month""")

SALES_BY_GENDER = _with_fact(f"""
SELECT gender, {_m('sales')} AS sales, count(*) AS lines,
       count(DISTINCT customer_id) AS active_customers
FROM fact GROUP BY gender""")

SALES_BY_MEMBER_CARD = _with_fact(f"""
SELECT member_card, {_m('sales')} AS sales, {_m('profit')} AS profit, count(*) AS lines
FROM fact GROUP BY member_card""")

BRAND_MARGIN = _with_fact(f"""
SELECT product_brand, {_m('sales')} AS sales, {_m('profit')} AS profit,
       CASE WHEN coalesce(sum(sales), 0) <> 0
            THEN {_m('profit')} * 100 / {_m('sales')} END AS margin_pct
FROM fact GROUP BY product_brand""")

STORE_PERFORMANCE = _with_fact(f""", g AS (
  SELECT store_id, store_name, store_type, sales_region, {_m('sales')} AS sales,
         {_m('profit')} AS profit, count(*) AS lines,
         count(DISTINCT customer_id) AS active_customers,
         count(DISTINCT transaction_date) AS active_days
  FROM fact WHERE store_id IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT g.*, CASE WHEN s.total_sqft <> 0 THEN g.sales / CAST(s.total_sqft AS DOUBLE) END
         AS sales_per_sqft
FROM g LEFT JOIN stores s ON g.store_id = s.store_id""")

STORE_DAILY_SALES = _with_fact(f"""
SELECT transaction_date, store_id, {_m('sales')} AS sales, {Q} AS quantity, count(*) AS lines
FROM fact WHERE transaction_date IS NOT NULL AND store_id IS NOT NULL GROUP BY 1, 2""")

CUSTOMER_SPEND_SUMMARY = _with_fact(f"""
SELECT customer_id, {_m('sales')} AS sales, {Q} AS quantity, count(*) AS lines,
       count(DISTINCT transaction_date) AS active_days, min(transaction_date) AS first_date,
       max(transaction_date) AS last_date
FROM fact WHERE customer_id IS NOT NULL GROUP BY 1""")

NEW_CUSTOMERS_BY_MONTH = _with_fact(f""", d AS (
  SELECT * FROM fact WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
), f AS (
  SELECT customer_id, min(transaction_date) AS first FROM d GROUP BY 1
), n AS (
  SELECT CAST(year(first) AS INTEGER) AS year, CAST(month(first) AS INTEGER) AS month,
         count(*) AS new_customers FROM f GROUP BY 1, 2
), a AS (
  SELECT year, month, count(DISTINCT customer_id) AS active_customers FROM d GROUP BY 1, 2
)
SELECT n.year, n.month, n.new_customers, a.active_customers
FROM n JOIN a ON n.year = a.year AND n.month = a.month""")

KPI_SLICE_GRID = _with_fact(f"""
SELECT year, grouping(year) = 1 AS year_all, sales_region, grouping(sales_region) = 1
         AS sales_region_all, gender, grouping(gender) = 1 AS gender_all,
       {_m('sales')} AS total_sales, {_m('profit')} AS total_profit, {Q} AS total_quantity,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT store_id) AS active_stores,
       count(*) AS lines
FROM fact GROUP BY CUBE (year, sales_region, gender)
HAVING NOT (grouping(year) = 0 AND year IS NULL)""")

_PRODUCTS = """p AS (
  SELECT product_name, product_brand, coalesce(sum(sales), 0) AS s,
         coalesce(sum(profit), 0) AS pr, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
  FROM fact GROUP BY 1, 2
), n AS (
  SELECT *, CAST(row_number() OVER (ORDER BY {key} DESC, product_name, product_brand) AS INTEGER) AS r
  FROM p
)"""

TOP_PRODUCTS = _with_fact(f""", {_PRODUCTS.format(key='s')}
SELECT r AS rank, product_name, product_brand, CAST(round_even(s, 2) AS DOUBLE) AS sales,
       CAST(round_even(pr, 2) AS DOUBLE) AS profit, quantity
FROM n WHERE r <= 15""")

PRODUCT_TABLE_PAGE = _with_fact(f""", {_PRODUCTS.format(key='pr')}
SELECT r AS position, product_name, product_brand, CAST(round_even(s, 2) AS DOUBLE) AS sales,
       CAST(round_even(pr, 2) AS DOUBLE) AS profit, quantity
FROM n WHERE r BETWEEN 16 AND 30""")


def _top(label: str, measure: str, k: int) -> str:
    return _with_fact(f""", g AS (
  SELECT {label}, coalesce(sum({measure}), 0) AS v FROM fact GROUP BY 1
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY v DESC, {label}) AS INTEGER) AS rank, {label},
         CAST(v AS DOUBLE) AS {measure} FROM g)
WHERE rank <= {k}""")


TOP_BRANDS_BY_PROFIT = _top("product_brand", "profit", 10)
TOP_OCCUPATIONS_BY_SALES = _top("occupation", "sales", 10)
TOP_STORES_BY_SALES = _top("store_name", "sales", 10)

TOP_PRODUCTS_BY_REGION = _with_fact(f"""
SELECT * FROM (
  SELECT sales_region, CAST(row_number() OVER (PARTITION BY sales_region
           ORDER BY coalesce(sum(sales), 0) DESC, product_name, product_brand) AS INTEGER) AS rank,
         product_name, product_brand, {_m('sales')} AS sales
  FROM fact GROUP BY sales_region, product_name, product_brand)
WHERE rank <= 5""")

_CALENDAR = f"""days AS (
  SELECT DISTINCT {_mdy('date')} AS date FROM calendar_days
), sel AS (
  SELECT date FROM days WHERE date IS NOT NULL AND year(date) IN (1997, 1998)
), daily AS (
  SELECT transaction_date AS date, coalesce(sum(sales), 0) AS s FROM fact {DATED} GROUP BY 1
)"""

CALENDAR_GAP_FILL = _with_fact(f""", {_CALENDAR}
SELECT sel.date, CAST(coalesce(daily.s, 0) AS DOUBLE) AS sales
FROM sel LEFT JOIN daily ON sel.date = daily.date""")

_WEEKDAYS = "(VALUES (1, 'Mon'), (2, 'Tue'), (3, 'Wed'), (4, 'Thu'), (5, 'Fri'), (6, 'Sat'), (7, 'Sun')) AS wd(position, weekday_short)"

CALENDAR_HEATMAP = _with_fact(f""", {_CALENDAR}, weeks AS (
  SELECT DISTINCT CAST(date_trunc('week', date) AS DATE) AS week_start FROM sel
), cells AS (
  SELECT week_start, weekday_short, position,
         CAST(week_start + (position - 1) * INTERVAL 1 DAY AS DATE) AS date
  FROM weeks CROSS JOIN {_WEEKDAYS}
)
SELECT week_start, weekday_short, CAST(position AS INTEGER) AS position,
       CAST(coalesce(daily.s, 0) AS DOUBLE) AS sales
FROM cells LEFT JOIN sel ON cells.date = sel.date
LEFT JOIN daily ON sel.date = daily.date""")

CALENDAR_HEATMAP_OBSERVED = _with_fact(f""", daily AS (
  SELECT transaction_date AS date, coalesce(sum(sales), 0) AS s FROM fact {DATED} GROUP BY 1
), weeks AS (
  SELECT DISTINCT week_start FROM fact {DATED}
), cells AS (
  SELECT week_start, weekday_short, position,
         CAST(week_start + (position - 1) * INTERVAL 1 DAY AS DATE) AS date
  FROM weeks CROSS JOIN {_WEEKDAYS}
)
SELECT week_start, weekday_short, CAST(position AS INTEGER) AS position,
       CAST(coalesce(daily.s, 0) AS DOUBLE) AS sales
FROM cells LEFT JOIN daily ON cells.date = daily.date""")

REGION_STORE_TYPE_MATRIX = _with_fact("""
, pairs AS (
  SELECT sales_region, store_type, coalesce(sum(sales), 0) AS s, count(*) AS n
  FROM fact GROUP BY 1, 2
), r AS (SELECT DISTINCT sales_region FROM pairs), t AS (SELECT DISTINCT store_type FROM pairs)
SELECT r.sales_region, t.store_type, CAST(coalesce(pairs.s, 0) AS DOUBLE) AS sales,
       CAST(coalesce(pairs.n, 0) AS BIGINT) AS lines
FROM r CROSS JOIN t
LEFT JOIN pairs ON pairs.sales_region = r.sales_region AND pairs.store_type = t.store_type""")

CALENDAR_DIMENSION = f"""
WITH days AS (SELECT DISTINCT {_mdy('date')} AS date FROM calendar_days)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(quarter(date) AS INTEGER) AS quarter, strftime(date, '%b') AS month_name,
       strftime(date, '%a') AS weekday_short, strftime(date, '%A') AS weekday_name,
       CAST(date_trunc('week', date) AS DATE) AS week_start
FROM days WHERE date IS NOT NULL"""

STORE_REGIONS = """
SELECT s.store_id, s.region_id, s.store_name, s.store_type, r.sales_district, r.sales_region
FROM stores s LEFT JOIN regions r ON s.region_id = r.region_id"""

FILTER_YEARS = _with_fact(f"SELECT {FACT_COLUMNS} FROM fact WHERE year IN (1998)")

FILTER_LABELS = _with_fact(
    f"SELECT {FACT_COLUMNS} FROM fact WHERE occupation IN ('Sales', 'Teaching')", raw=True)

FILTER_LABELS_TRIMMED = _with_fact(
    f"SELECT {FACT_COLUMNS} FROM fact WHERE {_strip('occupation')} IN ('Sales', 'Teaching')",
    raw=True)

_STANDARD = ("year IN (1997, 1998) AND sales_region IN ('Southwest', 'Northeast') "
             "AND gender IN ('F')")

FILTER_SLICE = _with_fact(f"SELECT {FACT_COLUMNS} FROM fact WHERE {_STANDARD}")

NARROW_FACT_TYPES = _with_fact(f"""
SELECT transaction_date, CAST(year AS SMALLINT) AS year, CAST(month AS TINYINT) AS month,
  quarter, month_name, weekday_short, weekday_name, week_start, product_id, customer_id,
  store_id, quantity, posted_at, gender, education, occupation, member_card, product_name,
  product_brand, product_retail_price, product_cost, store_name, store_type, region_id,
  sales_region, CAST(sales AS FLOAT) AS sales, CAST(cost AS FLOAT) AS cost,
  CAST(profit AS FLOAT) AS profit
FROM fact""")

FILTER_OPTIONS = _with_fact("""
, v AS (
  SELECT DISTINCT 'year' AS dimension, CAST(year AS VARCHAR) AS value, year AS n FROM fact
  UNION ALL SELECT DISTINCT 'sales_region', sales_region, NULL FROM fact
  UNION ALL SELECT DISTINCT 'gender', gender, NULL FROM fact
  UNION ALL SELECT DISTINCT 'education', education, NULL FROM fact
  UNION ALL SELECT DISTINCT 'occupation', occupation, NULL FROM fact
)
SELECT dimension, value,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY n, value) AS INTEGER) AS position
FROM v WHERE value IS NOT NULL""")

SLICE_AUDIT = _with_fact(f"""
SELECT 'all' AS slice, count(*) AS row_count,
       CAST(round_even(coalesce(sum(sales), 0), 2) AS DOUBLE) AS total_sales,
       count(*) = 0 AS is_empty FROM fact
UNION ALL
SELECT 'standard', count(*), CAST(round_even(coalesce(sum(sales), 0), 2) AS DOUBLE),
       count(*) = 0 FROM fact WHERE {_STANDARD}""")

KPI_CARDS = _with_fact("""
, k AS (
  SELECT round_even(coalesce(sum(sales), 0), 2) AS s, round_even(coalesce(sum(profit), 0), 2) AS p,
         coalesce(sum(quantity), 0) AS q, count(DISTINCT customer_id) AS c,
         count(DISTINCT store_id) AS t FROM fact
)
SELECT 1 AS position, 'Total Sales' AS label, '$' || format('{:,.2f}', s) AS value FROM k
UNION ALL SELECT 2, 'Total Profit', '$' || format('{:,.2f}', p) FROM k
UNION ALL SELECT 3, 'Total Quantity', format('{:,}', q) FROM k
UNION ALL SELECT 4, 'Active Customers', format('{:,}', c) FROM k
UNION ALL SELECT 5, 'Active Stores', format('{:,}', t) FROM k""")

_RETURNS = f"""r AS (
  SELECT {_mdy('return_date')} AS return_date, {_id('product_id')} AS product_id,
         {_id('store_id')} AS store_id, quantity AS return_quantity
  FROM return_lines
)"""

BUILD_RETURNS_FACT = f"""
WITH {_RETURNS}, st AS (
  SELECT s.store_id, s.store_name, s.store_type, s.region_id, g.sales_region
  FROM stores s LEFT JOIN regions g ON s.region_id = g.region_id
)
SELECT r.return_date, CAST(year(r.return_date) AS INTEGER) AS year,
       CAST(month(r.return_date) AS INTEGER) AS month, strftime(r.return_date, '%b') AS month_name,
       r.product_id, r.store_id, r.return_quantity, p.product_name, p.product_brand,
       p.product_retail_price, p.product_cost, st.store_name, st.store_type, st.region_id,
       st.sales_region
FROM r LEFT JOIN products p ON r.product_id = p.product_id
LEFT JOIN st ON r.store_id = st.store_id"""

RETURNS_BY_MONTH = f"""
WITH rf AS ({BUILD_RETURNS_FACT})
SELECT year, month, any_value(month_name) AS month_name,
       CAST(sum(return_quantity) AS BIGINT) AS return_quantity, count(*) AS return_rows
FROM rf WHERE return_date IS NOT NULL GROUP BY year, month"""

NORMALIZE_RETURN_KEYS = f"""
SELECT return_date, {_id('product_id')} AS product_id, {_id('store_id')} AS store_id, quantity
FROM return_lines"""


def _return_rate(key: str) -> str:
    return f"""
WITH {_RETURNS}, s AS (
  SELECT {key}, coalesce(sum(quantity), 0) AS sold FROM ({SALES_LINES})
  WHERE {key} IS NOT NULL GROUP BY 1
), x AS (
  SELECT {key}, sum(return_quantity) AS ret FROM r WHERE {key} IS NOT NULL GROUP BY 1
)
SELECT coalesce(s.{key}, x.{key}) AS {key}, CAST(coalesce(s.sold, 0) AS BIGINT) AS sold_quantity,
       CAST(coalesce(x.ret, 0) AS BIGINT) AS returned_quantity,
       CASE WHEN coalesce(s.sold, 0) <> 0
            THEN CAST(coalesce(x.ret, 0) AS DOUBLE) / CAST(s.sold AS DOUBLE) END AS return_rate
FROM s FULL JOIN x ON s.{key} = x.{key}"""


RETURN_RATE_BY_PRODUCT = _return_rate("product_id")
RETURN_RATE_BY_STORE = _return_rate("store_id")

SOLD_VS_RETURNED_BY_MONTH = _with_fact(f""", rf AS ({BUILD_RETURNS_FACT}), s AS (
  SELECT year, month, coalesce(sum(quantity), 0) AS q FROM fact {DATED} GROUP BY 1, 2
), x AS (
  SELECT year, month, sum(return_quantity) AS q FROM rf WHERE return_date IS NOT NULL
  GROUP BY 1, 2
)
SELECT coalesce(s.year, x.year) AS year, coalesce(s.month, x.month) AS month,
       CAST(coalesce(s.q, 0) AS BIGINT) AS sold_quantity,
       CAST(coalesce(x.q, 0) AS BIGINT) AS returned_quantity
FROM s FULL JOIN x ON s.year = x.year AND s.month = x.month""")


def _orphans(name: str, source: str, dim: str) -> str:
    return f"""
SELECT '{name}' AS key_name, count(*) FILTER (WHERE {name} IS NULL) AS null_rows,
       count(*) FILTER (WHERE {name} IS NOT NULL AND {name} NOT IN
                        (SELECT {name} FROM {dim} WHERE {name} IS NOT NULL)) AS unmatched_rows,
       count(DISTINCT {name}) FILTER (WHERE {name} IS NOT NULL AND {name} NOT IN
                        (SELECT {name} FROM {dim} WHERE {name} IS NOT NULL)) AS unmatched_ids
FROM {source}"""


ORPHAN_KEY_AUDIT = " UNION ALL ".join([
    _orphans("customer_id", f"({SALES_LINES})", "customers"),
    _orphans("product_id", f"({SALES_LINES})", "products"),
    _orphans("store_id", f"({SALES_LINES})", "stores"),
    _orphans("region_id", "stores", "regions"),
])

DUPLICATE_LINE_AUDIT = f"""
WITH l AS ({SALES_LINES})
SELECT CAST(source_extract AS INTEGER) AS source_extract, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM l l2 WHERE l2.source_extract = l.source_extract))
         AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM l l2
                                         WHERE l2.source_extract = l.source_extract))
         AS repeated_rows
FROM l GROUP BY source_extract"""


def _dim_audit(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows,
       (SELECT count(*) FROM {table} WHERE {key} IS NULL) AS null_ids,
       (SELECT count(DISTINCT {key}) FROM {table}) AS distinct_ids,
       (SELECT count(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS repeated_ids,
       (SELECT count(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {table})
                              WHERE {key} IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
         AS conflicting_ids"""


DIMENSION_KEY_AUDIT = " UNION ALL ".join([
    _dim_audit("customers", "customer_id"), _dim_audit("products", "product_id"),
    _dim_audit("stores", "store_id"), _dim_audit("regions", "region_id"),
])

BAD_DATE_QUARANTINE = f"""
SELECT CAST(source_extract AS INTEGER) AS source_extract, transaction_date AS raw_date,
       product_id, customer_id, store_id, quantity,
       CAST(posted_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS posted_at
FROM ({SALES_LINES}) WHERE {_mdy('transaction_date')} IS NULL"""

STREAM_LATE_LINES = _with_fact(f"""
, x AS (
  SELECT *, posted_at >= CAST(transaction_date + INTERVAL 8 DAY AS TIMESTAMP) AS late
  FROM fact {DATED}
)
SELECT transaction_date,
       CAST(coalesce(sum(sales) FILTER (WHERE NOT late), 0) AS DOUBLE) AS on_time_sales,
       count(*) FILTER (WHERE NOT late) AS on_time_lines,
       CAST(coalesce(sum(sales) FILTER (WHERE late), 0) AS DOUBLE) AS late_sales,
       count(*) FILTER (WHERE late) AS late_lines
FROM x GROUP BY 1""")

STREAM_KPI_TOTALS = _with_fact(f"""
SELECT {_m('sales')} AS total_sales, {_m('profit')} AS total_profit, {Q} AS total_quantity,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT store_id) AS active_stores,
       count(*) AS lines
FROM fact""")

REPLACE_YEAR_EXTRACT = _with_fact(
    f"SELECT {FACT_COLUMNS}, CAST(source_extract AS INTEGER) AS source_extract FROM fact")

CSV_SCAN_EXTRACTS = f"""
SELECT CASE WHEN transaction_date = '' THEN NULL ELSE transaction_date END AS transaction_date,
       product_id, customer_id, store_id, quantity,
       CAST(posted_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS posted_at,
       CAST(source_extract AS INTEGER) AS source_extract
FROM ({SALES_LINES})"""

CSV_SCAN_PROJECTED = """
SELECT CASE WHEN transaction_date = '' THEN NULL ELSE transaction_date END AS transaction_date,
       product_id, customer_id, store_id, quantity
FROM transactions_1998"""

CUSTOMER_RETENTION_BY_COHORT = _with_fact("""
, m AS (
  SELECT DISTINCT customer_id, year * 12 + month - 1 AS m FROM fact
  WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
), f AS (SELECT customer_id, min(m) AS cohort FROM m GROUP BY 1
), a AS (
  SELECT cohort, m.m - cohort AS months_since, count(*) AS active_customers
  FROM m JOIN f USING (customer_id) GROUP BY 1, 2
)
SELECT CAST(floor(cohort / 12) AS INTEGER) AS cohort_year, CAST(cohort % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(months_since AS INTEGER) AS months_since, active_customers,
       max(active_customers) FILTER (WHERE months_since = 0) OVER (PARTITION BY cohort) AS cohort_customers,
       CAST(active_customers AS DOUBLE) * 100 / CAST(max(active_customers) FILTER (WHERE months_since = 0)
         OVER (PARTITION BY cohort) AS DOUBLE) AS retention_pct
FROM a""")

BRAND_SHARE_BY_REGION = _with_fact("""
, g AS (SELECT sales_region, product_brand, coalesce(sum(sales), 0) AS s FROM fact GROUP BY 1, 2)
SELECT sales_region,
       CAST(row_number() OVER (PARTITION BY sales_region ORDER BY s DESC, product_brand) AS INTEGER) AS rank,
       product_brand, CAST(s AS DOUBLE) AS sales,
       CASE WHEN sum(s) OVER (PARTITION BY sales_region) <> 0
            THEN CAST(s AS DOUBLE) * 100 / CAST(sum(s) OVER (PARTITION BY sales_region) AS DOUBLE) END
         AS share_pct
FROM g""")

STORE_TYPE_WEEKDAY_MIX = _with_fact(f"""
, c AS (
  SELECT store_type, weekday_name, coalesce(sum(sales), 0) AS s FROM fact {DATED} GROUP BY 1, 2
), t AS (SELECT DISTINCT store_type FROM c),
wd(position, weekday_name) AS (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'),
  (4, 'Thursday'), (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')),
g AS (
  SELECT t.store_type, wd.weekday_name, wd.position, coalesce(c.s, 0) AS s
  FROM t CROSS JOIN wd LEFT JOIN c ON c.store_type = t.store_type AND c.weekday_name = wd.weekday_name
)
SELECT store_type, weekday_name, CAST(position AS INTEGER) AS position, CAST(s AS DOUBLE) AS sales,
       CASE WHEN sum(s) OVER (PARTITION BY store_type) <> 0
            THEN CAST(s AS DOUBLE) * 100 / CAST(sum(s) OVER (PARTITION BY store_type) AS DOUBLE) END
         AS share_pct
FROM g""")


def _once_by_id(query: str) -> str:
    """The query with each customer and product taken once, however often it was exported."""
    once = {t: f"(SELECT DISTINCT ON ({k}) * FROM {t})" for t, k in (("customers", "customer_id"), ("products", "product_id"))}
    for table, rows in once.items():
        query = query.replace(f"JOIN {table} ", f"JOIN {rows} ")
    return query


MONTH_PROFILE = _with_fact("""
, m AS (
  SELECT coalesce(month_name, 'Unknown') AS month_name, coalesce(sum(sales), 0) AS s,
         count(DISTINCT year) AS years FROM fact GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY coalesce(nullif(list_position(
         ['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'],
         month_name), 0), 13), month_name) AS INT) AS position,
       month_name, CAST(s AS DOUBLE) AS sales, years,
       CAST(s AS DOUBLE) / greatest(years, 1) AS avg_sales
FROM m""")

RETURNS_BY_BRAND = _once_by_id(_with_fact(f""", rf AS ({BUILD_RETURNS_FACT}), s AS (
  SELECT product_brand, coalesce(sum(quantity), 0) AS q FROM fact GROUP BY 1
), x AS (
  SELECT {_strip("coalesce(product_brand, 'Unknown')")} AS product_brand,
         sum(return_quantity) AS q FROM rf GROUP BY 1
)
SELECT coalesce(s.product_brand, x.product_brand) AS product_brand,
       CAST(coalesce(s.q, 0) AS BIGINT) AS sold_quantity,
       CAST(coalesce(x.q, 0) AS BIGINT) AS returned_quantity,
       CASE WHEN coalesce(s.q, 0) <> 0 THEN CAST(coalesce(x.q, 0) AS DOUBLE) / CAST(s.q AS DOUBLE) END
         AS return_rate
FROM s FULL JOIN x ON s.product_brand = x.product_brand"""))

BASKET_SIZE_BY_STORE = _once_by_id(_with_fact(f"""
, v AS (
  SELECT store_id, year, month, customer_id, transaction_date, count(*) AS n,
         coalesce(sum(quantity), 0) AS q, coalesce(sum(sales), 0) AS s
  FROM fact WHERE transaction_date IS NOT NULL AND customer_id IS NOT NULL AND store_id IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5
)
SELECT store_id, year, month, count(*) AS visits, CAST(sum(n) AS BIGINT) AS lines,
       CAST(sum(n) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS lines_per_visit,
       CAST(sum(q) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS units_per_visit,
       CAST(sum(s) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS sales_per_visit
FROM v GROUP BY 1, 2, 3"""))

_PRICES = """p AS (
  SELECT product_id, any_value(product_name) AS product_name, any_value(product_brand) AS product_brand,
         CAST(any_value(product_retail_price) AS DECIMAL(18,6)) AS price,
         CAST(any_value(product_cost) AS DECIMAL(18,6)) AS unit_cost
  FROM products GROUP BY product_id
)"""

NET_SALES_STATEMENT = f"""
WITH {_RETURNS}, {_PRICES}, s AS (
  SELECT store_id, {_mdy('transaction_date')} AS d, quantity * price AS sold, 0 AS returned
  FROM ({SALES_LINES}) l LEFT JOIN p ON l.product_id = p.product_id
  UNION ALL
  SELECT store_id, return_date, 0, return_quantity * price FROM r LEFT JOIN p ON r.product_id = p.product_id
), m AS (
  SELECT store_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         coalesce(sum(sold), 0) AS sales, coalesce(sum(returned), 0) AS returned_sales
  FROM s GROUP BY ALL
)
SELECT store_id, year, month, CAST(sales AS DOUBLE) AS sales, CAST(returned_sales AS DOUBLE) AS returned_sales,
       CAST(sales - returned_sales AS DOUBLE) AS net_sales,
       CAST(CASE WHEN year IS NOT NULL THEN sum(sales - returned_sales)
            OVER (PARTITION BY store_id, year ORDER BY month) END AS DOUBLE) AS year_net_sales
FROM m"""

# The current rows of receipt lines: distinct rows of the latest export, unless they differ.
_RECEIPTS = """rl AS (
  SELECT DISTINCT receipt_id, line_no, store_id, customer_id, product_id, quantity,
         CAST(sold_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS sold_at,
         CAST(exported_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS exported_at
  FROM receipt_lines
  QUALIFY exported_at = max(exported_at) OVER (PARTITION BY receipt_id, line_no)
), cur AS (
  SELECT * FROM rl QUALIFY count(*) OVER (PARTITION BY receipt_id, line_no) = 1
)"""

BUILD_RECEIPT_FACT = f"""
WITH {_RECEIPTS}, {_PRICES}
SELECT receipt_id, line_no, store_id, customer_id, cur.product_id, quantity, sold_at, exported_at,
       {_strip("coalesce(product_name, 'Unknown')")} AS product_name,
       {_strip("coalesce(product_brand, 'Unknown')")} AS product_brand,
       CAST(quantity * price AS DOUBLE) AS sales,
       CAST(quantity * price - quantity * unit_cost AS DOUBLE) AS profit
FROM cur LEFT JOIN p ON cur.product_id = p.product_id"""

STORE_HOURS = f"""
WITH {_RECEIPTS}, {_PRICES}
SELECT store_id, date_trunc('hour', sold_at) AS hour_start,
       count(DISTINCT CASE WHEN quantity > 0 THEN receipt_id END) AS receipts,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(quantity * price), 0) AS DOUBLE) AS sales
FROM cur LEFT JOIN p ON cur.product_id = p.product_id
GROUP BY ALL"""

PRODUCT_AFFINITY = f"""
WITH {_RECEIPTS}, b AS (
  SELECT DISTINCT receipt_id, product_id FROM cur WHERE quantity > 0 AND product_id IS NOT NULL
), n AS (SELECT count(DISTINCT receipt_id) AS n FROM b),
c AS (SELECT product_id, count(*) AS baskets FROM b GROUP BY product_id),
pairs AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS baskets
  FROM b x JOIN b y ON x.receipt_id = y.receipt_id AND x.product_id < y.product_id GROUP BY ALL
)
SELECT product_a, product_b, pairs.baskets, a.baskets AS baskets_a, z.baskets AS baskets_b,
       pairs.baskets / a.baskets AS confidence_ab, pairs.baskets / z.baskets AS confidence_ba,
       CAST(pairs.baskets AS DOUBLE) * n / (CAST(a.baskets AS DOUBLE) * z.baskets) AS lift
FROM pairs JOIN c a ON a.product_id = product_a JOIN c z ON z.product_id = product_b, n
WHERE pairs.baskets >= 2 AND pairs.baskets * 10000 >= n"""


def _field(name: str) -> str:
    return f"fields[list_position(names, '{name}')]"


LOAD_DELIVERED_FILES = f"""
WITH l AS (
  SELECT file_id, unnest(string_split(content, chr(10))) AS line,
         generate_subscripts(string_split(content, chr(10)), 1) AS line_no
  FROM delivered_files
), filled AS (SELECT * FROM l WHERE {_strip('line')} <> ''),
h AS (
  SELECT file_id, min(line_no) AS header_no,
         list_transform(string_split(arg_min(line, line_no), ','), lambda x:
           regexp_replace(replace(lower({_strip('x')}), ' ', '_'), '[^\\p{{L}}\\p{{N}}_]', '', 'g')) AS names
  FROM filled GROUP BY file_id
), f AS (
  SELECT filled.file_id, line_no, names, string_split(line, ',') AS fields
  FROM filled JOIN h USING (file_id)
  WHERE line_no > header_no AND len(names) = list_unique(names)
    AND list_has_all(names, ['transaction_date', 'product_id', 'store_id', 'quantity'])
)
SELECT file_id, line_no, {_mdy(_field('transaction_date'))} AS transaction_date,
       {_id(_field('product_id'))} AS product_id, {_id(_field('customer_id'))} AS customer_id,
       {_id(_field('store_id'))} AS store_id, {_id(_field('quantity'))} AS quantity
FROM f WHERE len(fields) = len(names)"""

_LABEL = ("CASE {0}.dimension WHEN 'year' THEN CAST(year AS VARCHAR) WHEN 'sales_region' THEN sales_region "
          "WHEN 'gender' THEN gender WHEN 'education' THEN education ELSE occupation END")

SLICE_SUMMARY = f"""
WITH fact AS ({_fact(True)}), v AS (
  SELECT DISTINCT unnest(['year', 'sales_region', 'gender', 'education', 'occupation']) AS dimension,
         unnest([CAST(year AS VARCHAR), sales_region, gender, education, occupation]) AS value FROM fact
), pairs AS (
  SELECT a, b FROM v a, v b WHERE a.value IS NOT NULL AND b.value IS NOT NULL
    AND (a.dimension < b.dimension OR a.dimension = b.dimension AND a.value < b.value)
)
SELECT a.dimension AS dimension_a, a.value AS value_a, b.dimension AS dimension_b, b.value AS value_b,
       CAST(coalesce(sum(sales), 0) AS DOUBLE) AS total_sales, CAST(coalesce(sum(profit), 0) AS DOUBLE) AS total_profit,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT store_id) AS active_stores
FROM pairs LEFT JOIN fact ON CASE WHEN a.dimension = b.dimension THEN {_LABEL.format('a')} IN (a.value, b.value)
                             ELSE {_LABEL.format('a')} = a.value AND {_LABEL.format('b')} = b.value END
GROUP BY ALL"""

SALES_JOURNAL = f"""
WITH l AS (
  SELECT CAST(posted_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS posted_at, {_mdy('transaction_date')} AS transaction_date,
         store_id, s.product_id, customer_id, quantity, quantity * price AS sales
  FROM ({SALES_LINES}) s LEFT JOIN (
    SELECT product_id, CAST(any_value(product_retail_price) AS DECIMAL(18,6)) AS price FROM products GROUP BY product_id
  ) p ON s.product_id = p.product_id
), n AS (
  SELECT row_number() OVER (ORDER BY posted_at NULLS FIRST, transaction_date NULLS FIRST, store_id NULLS FIRST,
                            product_id NULLS FIRST, customer_id NULLS FIRST, quantity NULLS FIRST) AS entry_no, * FROM l
)
SELECT entry_no, posted_at, transaction_date, store_id, product_id, customer_id, quantity, CAST(sales AS DOUBLE) AS sales,
       CAST(coalesce(sum(sales) OVER (ORDER BY entry_no), 0) AS DOUBLE) AS running_sales
FROM n"""

TITLED_PRODUCTS = f"""
SELECT rank AS "Rank", product_name AS "Product Name", product_brand AS "Product Brand", sales AS "Sales", profit AS "Profit",
       quantity AS "Quantity"
FROM ({TOP_PRODUCTS})"""

TRACED_RETURNS = f"""
WITH {_RETURNS}, n AS (SELECT *, row_number() OVER () AS line FROM r), l AS (
  SELECT store_id, product_id, {_mdy('transaction_date')} AS d, quantity FROM ({SALES_LINES})
), s AS (
  SELECT line, max(d) AS last_sale_date, coalesce(sum(quantity), 0) AS sold
  FROM n LEFT JOIN l ON l.store_id = n.store_id AND l.product_id = n.product_id AND d <= return_date GROUP BY line
), b AS (
  SELECT n.line, coalesce(sum(o.return_quantity), 0) AS returned
  FROM n JOIN n o ON o.store_id = n.store_id AND o.product_id = n.product_id AND o.return_date <= n.return_date
  GROUP BY n.line
)
SELECT return_date, store_id, product_id, return_quantity, last_sale_date,
       CAST(return_date - last_sale_date AS INTEGER) AS days_since_sale,
       CAST(CASE WHEN returned IS NOT NULL THEN sold END AS BIGINT) AS units_sold,
       CAST(returned AS BIGINT) AS units_returned, returned <= sold AS covered
FROM n JOIN s USING (line) LEFT JOIN b USING (line)"""

EMPTY_SHELVES = f"""
WITH l AS (
  SELECT DISTINCT store_id, product_id, {_mdy('transaction_date')} AS d FROM ({SALES_LINES})
  WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND {_mdy('transaction_date')} IS NOT NULL
), t AS (SELECT DISTINCT store_id, d FROM l),
span AS (SELECT store_id, product_id, min(d) AS a, max(d) AS z, count(*) AS s FROM l GROUP BY ALL),
often AS (
  SELECT store_id, product_id, s / count(*) AS share
  FROM span JOIN t USING (store_id) WHERE d BETWEEN a AND z GROUP BY store_id, product_id, s
), gap AS (
  SELECT store_id, product_id, d AS a, lead(d) OVER (PARTITION BY store_id, product_id ORDER BY d) AS z FROM l
), spell AS (
  SELECT store_id, product_id, min(d) AS first_day, max(d) AS last_day, count(*) AS trading_days
  FROM gap JOIN t USING (store_id) WHERE d > a AND d < z GROUP BY store_id, product_id, a
)
SELECT store_id, product_id, first_day, last_day, trading_days, (1 - share) ** trading_days AS chance
FROM spell JOIN often USING (store_id, product_id) WHERE chance < 0.001"""

SALES_HISTORY = f"""
WITH {_PRICES}, h AS (
  SELECT 'extract_' || source_extract AS source, {_mdy('transaction_date')} AS sale_date, store_id, customer_id,
         product_id, quantity FROM ({SALES_LINES})
  UNION ALL
  SELECT 'receipts', CAST(sold_at AS DATE), store_id, customer_id, product_id, quantity
  FROM ({BUILD_RECEIPT_FACT}) WHERE quantity IS DISTINCT FROM 0
  UNION ALL
  SELECT 'files', transaction_date, store_id, customer_id, product_id, quantity FROM ({LOAD_DELIVERED_FILES})
)
SELECT source, sale_date, store_id, customer_id, h.product_id, quantity, CAST(quantity * price AS DOUBLE) AS sales
FROM h LEFT JOIN p ON h.product_id = p.product_id"""

# The receipt lines are judged anew for every month's end, from the exports before it.
RESTATED_STORE_SALES = f"""
WITH {_PRICES}, e AS (
  SELECT receipt_id, line_no, store_id, customer_id, product_id, quantity, sold_at,
         CAST(exported_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS exported_at,
         CAST(date_trunc('month', sold_at AT TIME ZONE 'UTC') AS DATE) AS sale_month
  FROM receipt_lines
), m AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(exported_at)) + INTERVAL 1 MONTH,
                                     date_trunc('month', max(exported_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS as_of
  FROM e
), known AS (SELECT m.as_of, e.* FROM m JOIN e ON exported_at < as_of),
newest AS (
  SELECT DISTINCT * FROM known
  QUALIFY exported_at = max(exported_at) OVER (PARTITION BY as_of, receipt_id, line_no)
), kept AS (SELECT * FROM newest QUALIFY count(*) OVER (PARTITION BY as_of, receipt_id, line_no) = 1),
sold AS (
  SELECT as_of, store_id, sale_month, sum(quantity * price) AS sales FROM kept LEFT JOIN p USING (product_id) GROUP BY ALL
), c AS (
  SELECT as_of, store_id, sale_month, CAST(coalesce(sales, 0) AS DOUBLE) AS sales
  FROM (SELECT DISTINCT as_of, store_id, sale_month FROM known) LEFT JOIN sold USING (as_of, store_id, sale_month)
)
SELECT c.as_of, c.store_id, c.sale_month, c.sales, b.sales AS previous_sales
FROM c LEFT JOIN c b ON b.store_id = c.store_id AND b.sale_month = c.sale_month AND b.as_of + INTERVAL 1 MONTH = c.as_of"""
