"""Pairs of items that occur together in a group, such as products on a receipt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pairs_within(rows: DataFrame, group: str, item: str, most: int = 256) -> DataFrame:
    """``group``, ``item`` and ``other`` for each two different items of a group, both ways round.

    ``rows`` names each item of a group once. A group of more than ``most`` items is split: each part of
    about that many items meets all items of the group in a task of its own.
    """
    sizes = rows.groupBy(group).agg(F.ceil(F.count("*") / most).cast("int").alias("parts"))
    sized = rows.select(group, item).join(sizes, group)
    part = F.pmod(F.xxhash64(item), F.col("parts")).cast("int").alias("part")
    others = sized.select(group, F.col(item).alias("other"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return sized.select(group, item, part).join(others, [group, "part"]).where(F.col(item) != F.col("other")).drop("part")
