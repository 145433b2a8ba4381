"""JSON records: one object per row, NULL fields written rather than left out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_records(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write each row as one JSON object per line; NULL fields are written as null.

    ``single_file`` gathers a small result, such as a top-k table, into one file.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_records(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON records back with a declared schema."""
    return spark.read.schema(schema).json(path)
