"""Joins of the sales and returns lines with their dimensions.

Every join is a left join on one key: a line whose id is NULL or unknown keeps
its row with NULL attributes, and a dimension id present k times yields k rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import date_names, parse_dates, with_date_columns
from tillsight.operators.cleaning import FACT_LABELS, fill_unknown, line_measures, normalize_keys
from tillsight.operators.distinct import id_block, id_place
from tillsight.session import materialize

# Largest dimension, in rows, that is shipped whole to every task. Products,
# stores, regions and calendar days keep a fixed size; customers grow with the
# business, and beyond this bound only the numbers of their labels are shipped
# (see ``join_customers``).
BROADCAST_ROWS = 200_000

_bounded: dict[tuple[str, int, int], bool] = {}


def is_bounded(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> bool:
    """True if ``df`` has at most ``max_rows`` rows; reads at most max_rows + 1 rows, once."""
    spark = df.sparkSession
    key = (spark.sparkContext.applicationId, df.semanticHash(), max_rows)
    if key not in _bounded:
        _bounded[key] = df.limit(max_rows + 1).count() <= max_rows
    return _bounded[key]


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows and is remembered per plan,
    so each dimension is measured once per application.
    """
    return F.broadcast(df) if is_bounded(df, max_rows) else df


# Share of lines above which a customer id is joined apart from the others,
# and the share of lines sampled to find such ids.
HOT_KEY_SHARE = 0.01
HOT_KEY_SAMPLE = 0.01


def hot_keys(df: DataFrame, key: str, share: float = HOT_KEY_SHARE,
             sample: float = HOT_KEY_SAMPLE, seed: int = 17) -> list:
    """Key values on roughly ``share`` or more of the rows, found from a sample.

    The sample only finds the keys; every row is still joined. At most about
    2/share values are listed, and any key left off the list simply takes the
    shuffle join, so the list never changes a result.
    """
    s = df.select(key).where(F.col(key).isNotNull()).sample(fraction=sample, seed=seed)
    counts = s.groupBy(key).count()
    total = s.count()
    if total == 0:
        return []
    rows = counts.where(F.col("count") >= share * total / 2).limit(int(2 / share)).collect()
    return [r[0] for r in rows]


def skew_safe_left_join(big: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Left join of a large table with a dimension too big to broadcast.

    Rows of heavy keys are joined to a broadcast of just their dimension rows;
    the rest take the shuffle join. No task receives a heavy key's rows from
    the shuffle, whatever share of the table it holds.
    """
    hot = hot_keys(big, key)
    is_hot = F.col(key).isin(hot)
    if not hot or not is_bounded(dim.where(is_hot)):
        return big.join(dim, key, "left")
    hot_rows = big.where(is_hot).join(F.broadcast(dim.where(is_hot)), key, "left")
    cold_rows = big.where(~is_hot | F.col(key).isNull()).join(dim, key, "left")
    return hot_rows.unionByName(cold_rows)


def join_dimension(big: DataFrame, dim: DataFrame, key: str,
                   max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Left join with a dimension: broadcast when bounded, else split heavy keys."""
    if is_bounded(dim, max_rows):
        return big.join(F.broadcast(dim), key, "left")
    if big.isStreaming:
        # Heavy keys cannot be sampled ahead of a stream; adaptive execution
        # splits skewed partitions within each micro-batch.
        return big.join(dim, key, "left")
    return skew_safe_left_join(big, dim, key)


def union_extracts(extracts: Iterable[DataFrame]) -> DataFrame:
    """Append extracts by column name, keeping repeated lines."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), extracts)


def tagged_extracts(extracts: dict[int, DataFrame], col: str = "source_extract") -> DataFrame:
    """Append extracts by name and record which extract each line came from."""
    return union_extracts(df.withColumn(col, F.lit(year)) for year, df in extracts.items())


def store_regions(stores: DataFrame, regions: DataFrame) -> DataFrame:
    """Each store with its sales district and region, labels as stored."""
    regs = regions.select("region_id", "sales_district", "sales_region")
    return (stores.select("store_id", "region_id", "store_name", "store_type")
            .join(bounded_broadcast(regs), "region_id", "left")
            .select("store_id", "region_id", "store_name", "store_type",
                    "sales_district", "sales_region"))


# Column order of the wide sales fact.
FACT_COLUMNS = [
    "transaction_date", "year", "month", "quarter", "month_name", "weekday_short",
    "weekday_name", "week_start", "product_id", "customer_id", "store_id", "quantity",
    "posted_at", "gender", "education", "occupation", "member_card", "product_name",
    "product_brand", "product_retail_price", "product_cost", "store_name", "store_type",
    "region_id", "sales_region", "sales", "cost", "profit",
]


def dated_lines(lines: DataFrame, by_month: bool = False) -> DataFrame:
    """Parse the sale date text and add its parts; unreadable dates become NULL.

    With ``by_month``, the lines of each task come sorted by year and month.
    """
    dated = lines.withColumn("transaction_date", parse_dates("transaction_date"))
    return with_date_columns(sorted_by_month(dated) if by_month else dated, "transaction_date")


def sorted_by_month(lines: DataFrame) -> DataFrame:
    """Sort the lines of each task by year and month while they have few columns.

    A table partitioned by month is written from sorted rows. Broadcast joins keep this order, so the wide
    rows need no sort. Spark drops a sort that has only joins after it, but not one whose rows are counted:
    query listeners get the count as ``sales lines``.
    """
    return lines.sortWithinPartitions(F.year("transaction_date"), F.month("transaction_date")).observe(
        "sales lines", F.count(F.lit(1)).alias("lines"))


CUSTOMER_LABELS = ["gender", "education", "occupation", "member_card"]


def label_numbers(customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Customers in two small tables: which labels each id has, as a number, and the labels of each number.

    Many customers share the same labels, so a number says it all. 64 neighbouring ids share a row, a
    ``customer_block`` with a map from the id's place in it to the number. An id that customers list several
    times has a number of its own kind, with several rows of labels.
    """
    rows = F.sort_array(F.collect_list(F.struct(*CUSTOMER_LABELS))).alias("label_rows")
    by_id = customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(rows)
    kinds = materialize(by_id.select("label_rows").distinct().withColumn("labels_no", F.monotonically_increasing_id()))
    entry = F.struct(id_place("customer_id"), "labels_no")
    numbered = by_id.join(bounded_broadcast(kinds), "label_rows")
    blocks = materialize(numbered.groupBy(id_block("customer_id").alias("customer_block")).agg(
        F.map_from_entries(F.collect_list(entry)).alias("numbers")))
    return blocks, kinds.select("labels_no", F.inline("label_rows"))


class CustomerLabels:
    """Customers made ready to be joined with several loads of lines.

    Customers too many to broadcast are reduced to ``label_numbers`` once, when the first load needs them.
    """

    def __init__(self, customers: DataFrame):
        self.rows = customers.select("customer_id", *CUSTOMER_LABELS)

    @cached_property
    def numbers(self) -> tuple[DataFrame, DataFrame]:
        return label_numbers(self.rows)

    @cached_property
    def largest(self) -> int:
        """Rows of the larger table of ``numbers``."""
        return max(table.count() for table in self.numbers)

    def can_broadcast(self, max_rows: int = BROADCAST_ROWS) -> bool:
        """True if lines meet their customer without a shuffle."""
        return is_bounded(self.rows, max_rows) or self.largest <= max_rows


def join_customers(lines: DataFrame, customers: DataFrame | CustomerLabels, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Sales lines with the labels of their customer, without a shuffle of the lines.

    Customers too many to broadcast are first reduced to ``label_numbers``. Only if these are too many as
    well, because ids lie far apart or labels hardly repeat, are the lines shuffled; so join them while they
    have few columns.
    """
    if isinstance(customers, DataFrame):
        customers = CustomerLabels(customers)
    if is_bounded(customers.rows, max_rows):
        return lines.join(F.broadcast(customers.rows), "customer_id", "left")
    if not customers.can_broadcast(max_rows):
        return join_dimension(lines, customers.rows, "customer_id", max_rows)
    blocks, labels = customers.numbers
    numbered = (lines.withColumn("customer_block", id_block("customer_id")).join(F.broadcast(blocks), "customer_block", "left")
                .withColumn("labels_no", F.col("numbers")[id_place("customer_id")]))
    return numbered.join(F.broadcast(labels), "labels_no", "left").drop("customer_block", "numbers", "labels_no")


def line_fact(lines: DataFrame, products: DataFrame, stores: DataFrame, regions: DataFrame,
              customers: DataFrame | CustomerLabels | None = None, by_month: bool = False) -> DataFrame:
    """Lines with dates, product, store and region, and their customer if given. Labels are as stored.

    ``by_month`` is for tables written by month. Lines that are shuffled to their customer are sorted when written.
    """
    if isinstance(customers, DataFrame):
        customers = CustomerLabels(customers)
    lines = dated_lines(lines, by_month and (customers is None or customers.can_broadcast()))
    if customers is not None:
        lines = join_customers(lines, customers)
    prod = products.select("product_id", "product_name", "product_brand",
                           "product_retail_price", "product_cost")
    stor = store_regions(stores, regions).select(
        "store_id", "store_name", "store_type", "region_id", "sales_region")
    return line_measures(lines
                         .join(bounded_broadcast(prod), "product_id", "left")
                         .join(bounded_broadcast(stor), "store_id", "left"))


def sales_fact(lines: DataFrame, customers: DataFrame | CustomerLabels, products: DataFrame,
               stores: DataFrame, regions: DataFrame, fill_labels: bool = True,
               keep: Iterable[str] = (), by_month: bool = False) -> DataFrame:
    """The wide sales fact: lines with dates, customer, product, store and region.

    ``lines`` are raw extract rows. Money columns are exact decimals; see
    ``cleaning.reported`` for the double form. With ``fill_labels`` the nine
    labels are filled with 'Unknown' and stripped. ``keep`` names extra line
    columns to carry, such as the source extract. ``by_month`` makes the fact
    ready to be written partitioned by year and month.
    """
    fact = line_fact(lines, products, stores, regions, customers, by_month)
    if fill_labels:
        fact = fill_unknown(fact, FACT_LABELS)
    return fact.select(*FACT_COLUMNS, *keep)


def customer_totals(fact: DataFrame, customers: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sales per customer id and ``keys`` with the customer's labels, filled with 'Unknown'.

    ``fact`` has no customer labels yet. It is summed before the join, so the lines are not
    shuffled, and a heavy account joins as one row for each combination of the keys. An id that
    customers list several times repeats its sums, as a join of the lines would repeat the lines.
    ``lines`` holds the number of lines behind a row.
    """
    sums = fact.groupBy("customer_id", *keys).agg(
        F.sum("sales").alias("sales"), F.sum("profit").alias("profit"), F.sum("quantity").alias("quantity"),
        F.count(F.lit(1)).alias("lines"))
    joined = sums.join(customers.select("customer_id", *CUSTOMER_LABELS), "customer_id", "left")
    return fill_unknown(joined, [*CUSTOMER_LABELS, *[k for k in keys if k in FACT_LABELS]])


RETURNS_COLUMNS = [
    "return_date", "year", "month", "month_name", "product_id", "store_id", "return_quantity",
    "product_name", "product_brand", "product_retail_price", "product_cost", "store_name",
    "store_type", "region_id", "sales_region",
]


def return_keys(returns: DataFrame) -> DataFrame:
    """Return rows with their text ids read as integer keys."""
    return normalize_keys(returns, ["product_id", "store_id"])


def returns_fact(returns: DataFrame, products: DataFrame, stores: DataFrame,
                 regions: DataFrame) -> DataFrame:
    """Wide returns: parsed return date and ids, product and store attributes.

    Labels stay as the dimensions hold them.
    """
    prod = products.select("product_id", "product_name", "product_brand",
                           "product_retail_price", "product_cost")
    stor = store_regions(stores, regions).select(
        "store_id", "store_name", "store_type", "region_id", "sales_region")
    d = F.col("return_date")
    rows = (return_keys(returns)
            .withColumn("return_date", parse_dates("return_date"))
            .withColumns({"year": F.year(d), "month": F.month(d),
                          "month_name": date_names(d)["month_name"]})
            .withColumnRenamed("quantity", "return_quantity"))
    return (rows.join(bounded_broadcast(prod), "product_id", "left")
            .join(bounded_broadcast(stor), "store_id", "left")
            .select(*RETURNS_COLUMNS))
