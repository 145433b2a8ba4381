"""Headline figures with exact distinct counts that can be merged.

Customer and store ids are kept as bits: 64 neighbouring ids share a block, in which each has its bit.
Lines are reduced to blocks within their task, so a count needs no second copy of the lines and a busy
account no more room than a quiet one. Blocks of several loads add up to those of all lines at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.measures import PRICE_TYPE, line_count

SUMS = ["sales", "profit", "quantity", "lines"]


def id_block(ids: str) -> Column:
    """The block that an id falls in; NULL for no id."""
    return F.shiftright(ids, 6)


def id_place(ids: str) -> Column:
    """The place of an id in its block, from 0 to 63."""
    return F.col(ids).bitwiseAND(63).cast("int")


def id_bits(ids: str) -> Column:
    """Aggregate: the bits of all ids of a block. NULL ids set none."""
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), id_place(ids)))


def summarize(fact: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sums and ids of the sales lines, a row for each combination of keys and blocks.

    Summaries of separate loads can be appended to each other.
    """
    return fact.groupBy(*keys, id_block("customer_id").alias("customer_block"), id_block("store_id").alias("store_block")).agg(
        F.sum("sales").cast("decimal(38,6)").alias("sales"), F.sum("profit").cast("decimal(38,6)").alias("profit"),
        F.sum("quantity").alias("quantity"), line_count(fact).alias("lines"),
        id_bits("customer_id").alias("customers"), id_bits("store_id").alias("stores"))


def headline(summary: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Headline figures by key from summaries, money still exact. Without keys there is always one row."""
    side = lambda ids, block, sums: F.struct(
        F.lit(ids).alias("ids"), F.col(block).alias("block"), F.col(ids).alias("bits"),
        *[(F.col(c) if sums else F.lit(None).cast(summary.schema[c].dataType)).alias(c) for c in SUMS])
    sides = F.array(side("customers", "customer_block", True), side("stores", "store_block", False))
    blocks = summary.select(*keys, F.inline(sides)).groupBy(*keys, "ids", "block").agg(
        F.bit_or("bits").alias("bits"), *[F.sum(c).alias(c) for c in SUMS])
    count = lambda ids: F.coalesce(F.sum(F.when(F.col("ids") == ids, F.bit_count("bits"))), F.lit(0)).cast("bigint")
    money = lambda c: F.coalesce(F.sum(c), F.lit(0).cast(PRICE_TYPE))
    whole = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return blocks.groupBy(*keys).agg(
        money("sales").alias("total_sales"), money("profit").alias("total_profit"), whole("quantity").alias("total_quantity"),
        count("customers").alias("active_customers"), count("stores").alias("active_stores"), whole("lines").alias("lines"))
