"""Audits of the raw inputs: bad dates, orphan keys, repeated lines and dimension ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import parse_dates
from tillsight.functions.measures import money_sum
from tillsight.operators.filters import Slice
from tillsight.operators.joins import bounded_broadcast, join_dimension


def bad_dates(tagged_lines: DataFrame) -> DataFrame:
    """Lines whose date text is NULL or not a real month/day/year date, as stored."""
    return (tagged_lines.where(parse_dates("transaction_date").isNull())
            .select("source_extract", F.col("transaction_date").alias("raw_date"),
                    "product_id", "customer_id", "store_id", "quantity", "posted_at"))


def _matched_ids(dim: DataFrame, dim_key: str, key: str, flag: str) -> DataFrame:
    return (dim.select(F.col(dim_key).alias(key)).where(F.col(key).isNotNull()).distinct()
            .withColumn(flag, F.lit(True)))


def _key_stats(key: str, flag: str) -> list:
    orphan = F.col(key).isNotNull() & F.col(flag).isNull()
    return [F.count_if(F.col(key).isNull()).alias(f"{key}_null"),
            F.count_if(orphan).alias(f"{key}_orphan_rows"),
            F.count_distinct(F.when(orphan, F.col(key))).alias(f"{key}_orphan_ids")]


def orphan_key_audit(lines: DataFrame, customers: DataFrame, products: DataFrame,
                     stores: DataFrame, regions: DataFrame) -> DataFrame:
    """Lines (and stores) whose key is NULL or matches no dimension row.

    The lines are read once: each key is looked up in its dimension's distinct
    ids, which cannot multiply rows, and one aggregation counts all three.
    """
    keys = {"customer_id": customers, "product_id": products, "store_id": stores}
    j = lines.select(*keys)
    for key, dim in keys.items():
        j = join_dimension(j, _matched_ids(dim, key, key, f"_{key}_ok"), key)
    counts = j.agg(*[c for key in keys for c in _key_stats(key, f"_{key}_ok")])
    region = (stores.select("region_id")
              .join(bounded_broadcast(_matched_ids(regions, "region_id", "region_id", "_ok")),
                    "region_id", "left")
              .agg(*_key_stats("region_id", "_ok")))
    per_key = F.array(*[
        F.struct(F.lit(key).alias("key_name"), F.col(f"{key}_null").alias("null_rows"),
                 F.col(f"{key}_orphan_rows").alias("unmatched_rows"),
                 F.col(f"{key}_orphan_ids").alias("unmatched_ids"))
        for key in keys])
    region_row = F.array(F.struct(
        F.lit("region_id").alias("key_name"), F.col("region_id_null").alias("null_rows"),
        F.col("region_id_orphan_rows").alias("unmatched_rows"),
        F.col("region_id_orphan_ids").alias("unmatched_ids")))
    return counts.select(F.inline(per_key)).unionByName(region.select(F.inline(region_row)))


def duplicate_line_audit(tagged_lines: DataFrame) -> DataFrame:
    """Rows, distinct rows and exact repeats per extract; NULLs equal NULLs."""
    cols = [c for c in tagged_lines.columns if c != "source_extract"]
    copies = tagged_lines.groupBy("source_extract", *cols).agg(F.count(F.lit(1)).alias("n"))
    g = copies.groupBy("source_extract").agg(F.sum("n").alias("rows"),
                                             F.count(F.lit(1)).alias("distinct_rows"))
    return g.select(F.col("source_extract").cast("int"), "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"))


def dimension_key_audit(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """For each dimension: rows, NULL ids, distinct ids, repeated ids and conflicting ids.

    An id conflicts when its rows differ in some other column. Rows are first
    reduced to distinct versions, so each id's copies meet in one group.
    """
    parts = []
    for name, (df, key) in tables.items():
        versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        per_id = versions.groupBy(key).agg(F.sum("n").alias("n"),
                                           F.count(F.lit(1)).alias("versions"))
        has_id = F.col(key).isNotNull()
        parts.append(per_id.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum(F.when(~has_id, F.col("n"))), F.lit(0)).cast("bigint")
            .alias("null_ids"),
            F.count_if(has_id).alias("distinct_ids"),
            F.count_if(has_id & (F.col("n") > 1)).alias("repeated_ids"),
            F.count_if(has_id & (F.col("versions") > 1)).alias("conflicting_ids")))
    return reduce(DataFrame.unionByName, parts)


def slice_audit(fact: DataFrame, slices: dict[str, Slice]) -> DataFrame:
    """Row count, rounded total sales and an emptiness flag for each named slice.

    All slices are counted in one pass over the fact.
    """
    aggs = []
    for i, s in enumerate(slices.values()):
        p = s.predicate()
        aggs += [F.count_if(p).alias(f"n{i}"),
                 money_sum(F.when(p, F.col("sales"))).alias(f"s{i}")]
    row = fact.agg(*aggs)
    per_slice = F.array(*[
        F.struct(F.lit(name).alias("slice"), F.col(f"n{i}").alias("row_count"),
                 F.bround(F.col(f"s{i}"), 2).cast("double").alias("total_sales"))
        for i, name in enumerate(slices)])
    return (row.select(F.inline(per_slice))
            .withColumn("is_empty", F.col("row_count") == 0))
