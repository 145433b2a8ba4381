"""Slice filters: years and label lists, AND across filters and OR within each.

An empty or missing selection turns that filter off, where a plain
``isin([])`` would match nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.text import WHITESPACE, strip


def _years(years: Iterable[int | str]) -> list[int]:
    return sorted({int(str(y).strip()) for y in years})


def years_predicate(years: Iterable[int | str], date_col: str = "transaction_date") -> Column | None:
    """Selected years as date ranges on the date itself.

    A range on the date column can reach the Parquet reader and partition
    pruning, where ``year(d) IN (...)`` cannot. NULL dates never pass.
    """
    ys = _years(years)
    if not ys:
        return None
    d = F.col(date_col)
    ranges = []
    start = prev = ys[0]
    for y in ys[1:] + [None]:
        if y is not None and y == prev + 1:
            prev = y
            continue
        ranges.append((d >= F.lit(date(start, 1, 1))) & (d < F.lit(date(prev + 1, 1, 1))))
        if y is not None:
            start = prev = y
    return reduce(lambda a, b: a | b, ranges)


def labels_predicate(col: str, values: Sequence[str] | None, trimmed: bool = False) -> Column | None:
    """Exact, case-sensitive membership; with ``trimmed`` both sides lose edge white space."""
    if not values:
        return None
    if trimmed:
        return strip(col).isin(sorted({v.strip(WHITESPACE) for v in values}))
    return F.col(col).isin(list(values))


def _with_year_column(df: DataFrame, p: Column, years: Iterable[int | str]) -> Column:
    # The same selection on a stored year column lets a table partitioned by
    # year skip the other years' folders.
    return p & F.col("year").isin(_years(years)) if "year" in df.columns else p


def filter_years(df: DataFrame, years: Iterable[int | str],
                 date_col: str = "transaction_date") -> DataFrame:
    """Keep rows of the selected years; an empty selection keeps every row."""
    p = years_predicate(years, date_col)
    return df if p is None else df.where(_with_year_column(df, p, years))


def filter_labels(df: DataFrame, col: str, values: Sequence[str] | None) -> DataFrame:
    """Keep rows whose label equals a selected value exactly."""
    p = labels_predicate(col, values)
    return df if p is None else df.where(p)


def filter_labels_trimmed(df: DataFrame, col: str, values: Sequence[str] | None) -> DataFrame:
    """Keep rows whose label matches a selected value once both are stripped.

    The stored labels are returned unchanged.
    """
    p = labels_predicate(col, values, trimmed=True)
    return df if p is None else df.where(p)


@dataclass(frozen=True)
class Slice:
    """The five dashboard filters. Each empty list means 'no filter'."""

    years: Sequence[int | str] = field(default_factory=list)
    regions: Sequence[str] = field(default_factory=list)
    genders: Sequence[str] = field(default_factory=list)
    educations: Sequence[str] = field(default_factory=list)
    occupations: Sequence[str] = field(default_factory=list)
    trimmed: bool = False
    skip_absent_columns: bool = False

    def predicate(self, columns: Sequence[str] | None = None) -> Column:
        """The slice as one condition.

        With ``skip_absent_columns`` and the table's ``columns`` given, a label
        filter on a column the table lacks is left out instead of failing.
        """
        labels = [("sales_region", self.regions), ("gender", self.genders),
                  ("education", self.educations), ("occupation", self.occupations)]
        if self.skip_absent_columns and columns is not None:
            labels = [(c, v) for c, v in labels if c in columns]
        parts = [years_predicate(self.years)] + [
            labels_predicate(c, v, self.trimmed) for c, v in labels]
        return reduce(lambda a, b: a & b, [p for p in parts if p is not None], F.lit(True))

    def apply(self, df: DataFrame) -> DataFrame:
        p = self.predicate(df.columns)
        return df.where(_with_year_column(df, p, self.years) if self.years else p)


# The slice the dashboard opens with in its standard view.
STANDARD_SLICE = Slice(years=[1997, 1998], regions=["Southwest", "Northeast"], genders=["F"])
