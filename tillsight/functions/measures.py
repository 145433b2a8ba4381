"""Money and count expressions.

Money is summed as an exact decimal and turned into a double only at the end,
so totals do not depend on how Spark partitions the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unit prices and costs are held with six decimal places inside the jobs.
PRICE_TYPE = "decimal(18,6)"


def money(c: Column | str) -> Column:
    """A price held as a double, as an exact decimal."""
    return (c if isinstance(c, Column) else F.col(c)).cast(PRICE_TYPE)


def money_sum(c: Column | str) -> Column:
    """Exact decimal sum that skips NULLs and is 0 when every value is NULL."""
    return F.coalesce(F.sum(c), F.lit(0).cast(PRICE_TYPE))


def quantity_sum(c: Column | str = "quantity") -> Column:
    """Integer sum that skips NULLs and is 0 when every value is NULL."""
    return F.coalesce(F.sum(c), F.lit(0).cast("bigint"))


def count_lines() -> Column:
    """Rows counted, whatever their column values: lines, not non-null values."""
    return F.count(F.lit(1))


def line_count(sales: DataFrame) -> Column:
    """Lines behind the rows of a table, which may be lines or sums with their number of `lines`."""
    return F.sum("lines") if "lines" in sales.columns else count_lines()


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, where a zero denominator counts as 1."""
    return num.cast("double") / F.when(den == 0, F.lit(1)).otherwise(den).cast("double")


def round_money(c: Column) -> Column:
    """Round to cents, half to even, on the exact value."""
    return F.bround(c, 2)


def format_money(c: Column) -> Column:
    """'$' and the amount with two decimals and thousands separators: '$-1,234.50'."""
    return F.concat(F.lit("$"), F.format_number(F.bround(c, 2), 2))


def format_count(c: Column) -> Column:
    """A whole number with thousands separators: '1,234,567'."""
    return F.format_number(c, 0)
