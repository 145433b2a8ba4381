"""Comma-separated extracts: read with a declared schema, binding columns by header name.

Spark's CSV reader binds a given schema by position. Each file set's header
is read first and the declared fields are put in its order, so files whose
columns come in any order bind correctly, and the header is still validated
against the schema while reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tillsight.operators.cleaning import normalize_columns, normalized_names

# ISO-8601 timestamps with a zone offset, as the extracts write them.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Quotes inside quoted fields are doubled (""), as most tools write CSV.
READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
}


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header line of a file set (one short read)."""
    first = spark.read.option("header", "false").csv(path).limit(1).collect()
    if not first:
        raise ValueError(f"no header line in {path}")
    return [c for c in first[0]]


def schema_in_header_order(header: Sequence[str], schema: StructType) -> StructType:
    """Declared fields in the order of the header; unknown headers are read as text."""
    by_name = {f.name: f for f in schema.fields}
    return StructType([by_name.get(h, StructField(h, StringType(), True)) for h in header])


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             normalize_headers: bool = False) -> DataFrame:
    """Read a CSV file set with a header, binding the declared schema by header name.

    A malformed record or a value that does not fit its type fails the read.
    Every declared column must be in the header. With ``normalize_headers``,
    messy header names (' Product ID ') are first normalized to word names
    (product_id); two headers that normalize alike raise an error. Without a
    schema, column types are inferred from the data, which costs an extra
    pass over it.
    """
    if schema is None:
        df = (spark.read.options(**{**READ_OPTIONS, "enforceSchema": "true"})
              .option("inferSchema", "true").csv(path))
        return normalize_columns(df) if normalize_headers else df
    header = read_header(spark, path)
    names = normalized_names(header) if normalize_headers else header
    missing = [f.name for f in schema.fields if f.name not in names]
    if missing:
        raise ValueError(f"columns missing from the header of {path}: {', '.join(missing)}")
    ordered = schema_in_header_order(names, schema)
    # The fields are already in header order; the reader checks the header
    # against them unless the names were normalized first.
    options = {**READ_OPTIONS, "enforceSchema": "true" if normalize_headers else "false"}
    df = spark.read.schema(ordered).options(**options).csv(path)
    return df.select(*schema.fieldNames())


def read_csv_columns(spark: SparkSession, path: str, columns: Sequence[str],
                     schema: StructType) -> DataFrame:
    """Read only the named columns, found by header name; a missing name raises ValueError."""
    header = read_header(spark, path)
    missing = [c for c in columns if c not in header]
    if missing:
        raise ValueError(f"columns missing from the header of {path}: {', '.join(missing)}")
    ordered = schema_in_header_order(header, schema)
    return spark.read.schema(ordered).options(**READ_OPTIONS).csv(path).select(*columns)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV with a header; NULLs become empty fields, spaces are kept."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
