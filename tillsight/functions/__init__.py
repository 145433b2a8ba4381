"""Column expressions shared by the operators."""

from tillsight.functions.dates import (
    MONTH_NAMES, WEEKDAY_NAMES, WEEKDAY_SHORT, date_buckets, date_names, date_parts,
    parse_dates, with_date_columns,
)
from tillsight.functions.measures import (
    count_lines, format_count, format_money, money, money_sum, quantity_sum, round_money,
    safe_ratio,
)
from tillsight.functions.text import WHITESPACE, normalize_header, parse_id, strip

__all__ = [
    "MONTH_NAMES", "WEEKDAY_NAMES", "WEEKDAY_SHORT", "WHITESPACE", "count_lines",
    "date_buckets", "date_names", "date_parts", "format_count", "format_money", "money",
    "money_sum", "normalize_header", "parse_dates", "parse_id", "quantity_sum",
    "round_money", "safe_ratio", "strip", "with_date_columns",
]
