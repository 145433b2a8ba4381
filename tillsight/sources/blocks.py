"""Tables kept in blocks of neighbouring ids, of which a load replaces only those it touches.

Spark writes the new blocks aside and then puts them in place of the old ones. A load that is cut short is
run again in full, so what it writes may depend only on what the blocks hold and what it brings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

BLOCK = "block"


def block_of(ids: str, size: int) -> Column:
    """The block of an id, for blocks of ``size`` ids."""
    return F.floor(F.col(ids) / size).cast("bigint").alias(BLOCK)


def read_blocks(spark: SparkSession, path: str, schema: StructType, blocks: Sequence[int] | None = None) -> DataFrame:
    """The rows of a table with their block, of the given blocks only if any are named."""
    rows = spark.read.schema(StructType([*schema.fields]).add(BLOCK, LongType())).parquet(path)
    if blocks is not None:
        rows = rows.where(F.col(BLOCK).isin(list(blocks)))
    return rows.where(F.col(schema.names[0]).isNotNull())


def replace_blocks(rows: DataFrame, blocks: Sequence[int], path: str) -> None:
    """Put ``rows``, which have a ``block``, in place of all that the named blocks hold.

    Each block gets an empty row besides, which readers skip, so that a block left without rows is replaced
    as well. With no blocks and no rows this makes an empty table.
    """
    marks = rows.sparkSession.createDataFrame([(b,) for b in blocks], f"{BLOCK} bigint")
    (rows.unionByName(marks, allowMissingColumns=True).repartition(BLOCK)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BLOCK).parquet(path))
