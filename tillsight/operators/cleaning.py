"""Cleaning steps: header names, keys, missing labels, measures and compact types."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.measures import money
from tillsight.functions.text import normalize_header, parse_id, strip

# The nine descriptive labels of the sales fact that reports group and filter on.
FACT_LABELS = ["gender", "education", "occupation", "member_card", "product_name",
               "product_brand", "store_name", "store_type", "sales_region"]

UNKNOWN = "Unknown"


def normalized_names(names: Iterable[str]) -> list[str]:
    """Normalized header names; two names that collide raise ValueError."""
    names = list(names)
    out = [normalize_header(n) for n in names]
    seen: dict[str, str] = {}
    for raw, norm in zip(names, out):
        if norm in seen:
            raise ValueError(f"headers {seen[norm]!r} and {raw!r} both normalize to {norm!r}")
        seen[norm] = raw
    return out


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normalized header name (metadata only, no data pass)."""
    return df.toDF(*normalized_names(df.columns))


def normalize_keys(df: DataFrame, cols: Iterable[str], skip_absent: bool = False) -> DataFrame:
    """Turn ids written as text into integer keys; anything else becomes NULL.

    With ``skip_absent``, key columns the table lacks are ignored.
    """
    cols = [c for c in cols if c in df.columns] if skip_absent else list(cols)
    return df.withColumns({c: parse_id(c) for c in cols})


def fill_unknown(df: DataFrame, cols: Iterable[str] = FACT_LABELS) -> DataFrame:
    """Missing labels become 'Unknown', then edge white space is removed.

    It runs after the joins, so a line whose customer, product or store is
    unmatched is labelled 'Unknown' as well. An all-blank label becomes ''.
    """
    return df.withColumns({c: strip(F.coalesce(F.col(c), F.lit(UNKNOWN))) for c in cols})


def line_measures(df: DataFrame) -> DataFrame:
    """sales = quantity x list price, cost = quantity x unit cost, profit = sales - cost.

    The products are exact decimals; a NULL factor gives a NULL measure.
    """
    sales = F.col("quantity") * money("product_retail_price")
    cost = F.col("quantity") * money("product_cost")
    return df.withColumns({"sales": sales, "cost": cost}).withColumn(
        "profit", F.col("sales") - F.col("cost"))


def reported(df: DataFrame, cols: Iterable[str] = ("sales", "cost", "profit")) -> DataFrame:
    """Exact money columns as doubles, for output."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: F.col(c).cast("double") for c in present})


def narrow_types(df: DataFrame) -> DataFrame:
    """Compact storage types: year as smallint, month as tinyint, money as float.

    The float is rounded once from the exact decimal, so it is the nearest
    single-precision value to the exact amount.
    """
    return df.withColumns({
        "year": F.col("year").cast("smallint"),
        "month": F.col("month").cast("tinyint"),
        **{c: F.col(c).cast("float") for c in ("sales", "cost", "profit")},
    })


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Rename by mapping, or to display form: 'product_name' to 'Product Name'."""
    if mapping is None:
        mapping = {c: c.replace("_", " ").title() for c in df.columns}
    return df.withColumnsRenamed(dict(mapping))
