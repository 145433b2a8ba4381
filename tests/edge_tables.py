"""Hand-sized tables that exercise the reporting rules.

Seven sales lines cover an unknown customer (9), an unknown product (9), a
store whose region is unknown (9), a NULL label, a padded label, an exact
repeated line and a week that crosses New Year. The expected values in the
tests are worked out by hand from these rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from tillsight.sources.tables import RetailTables


def _ts(d: str) -> dt.datetime:
    return dt.datetime.strptime(d, "%m/%d/%Y") + dt.timedelta(hours=10)


def edge_tables(spark: SparkSession) -> RetailTables:
    lines_1997 = spark.createDataFrame([
        ("1/1/1997", 1, 1, 1, 2, _ts("1/1/1997")),
        ("1/1/1997", 2, 2, 1, 1, _ts("1/1/1997")),
        ("1/1/1997", 2, 2, 1, 1, _ts("1/1/1997")),
        (" 01/08/1997", 1, 1, 2, 4, _ts("1/8/1997")),
        ("12/31/1997", 2, 3, 3, 3, _ts("12/31/1997")),
    ], "transaction_date string, product_id bigint, customer_id bigint, store_id bigint, "
       "quantity bigint, posted_at timestamp")
    lines_1998 = spark.createDataFrame([
        (1, 9, "1/1/1998", 2, 2, _ts("1/1/1998")),
        (9, 4, "1/2/1998", 1, 5, _ts("1/2/1998")),
    ], "product_id bigint, customer_id bigint, transaction_date string, store_id bigint, "
       "quantity bigint, posted_at timestamp")
    customers = spark.createDataFrame([
        (1, "F", "Degree", "Clerk", "Gold"),
        (2, "M", "School", "Clerk", "Basic"),
        (3, "F", None, "Clerk ", "Basic"),
        (4, "M", "Degree", "Driver", "Basic"),
    ], "customer_id bigint, gender string, education string, occupation string, "
       "member_card string")
    products = spark.createDataFrame([
        (1, "Tea", "Acme", 2.50, 1.00),
        (2, "Jam", "Bolt", 4.00, 1.50),
    ], "product_id bigint, product_name string, product_brand string, "
       "product_retail_price double, product_cost double")
    stores = spark.createDataFrame([
        (1, 1, "Shop 1", "Large", 1000), (2, 2, "Shop 2", "Small", 0),
        (3, 9, "Shop 3", "Small", None),
    ], "store_id bigint, region_id bigint, store_name string, store_type string, total_sqft bigint")
    regions = spark.createDataFrame([(1, "A", "North"), (2, "B", "South")],
                                    "region_id bigint, sales_district string, sales_region string")
    calendar = spark.createDataFrame(
        [(f"{d.month}/{d.day}/{d.year}",) for d in
         (dt.date(1997, 1, 1) + dt.timedelta(days=i) for i in range(730))], "date string")
    returns = spark.createDataFrame([
        ("1/5/1997", " 1", "1 ", 1), ("1/5/1997", "2.0", "", 2), ("bad", None, "3", 1),
    ], "return_date string, product_id string, store_id string, quantity bigint")
    return RetailTables(lines_1997, lines_1998, returns, customers, products, stores, regions,
                        calendar)
