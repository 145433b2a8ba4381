"""Sales files that shops send as text, each with its own headings and column order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import parse_dates
from tillsight.functions.text import parse_id, strip

NEEDED = ["transaction_date", "product_id", "store_id", "quantity"]


def clean_heading(c: Column) -> Column:
    """A heading as a lower-case word: stripped, blanks to '_', other signs dropped."""
    return F.regexp_replace(F.replace(F.lower(strip(c)), F.lit(" "), F.lit("_")), r"[^\p{L}\p{N}_]", "")


def opened_files(files: DataFrame) -> DataFrame:
    """Each file as lines, with the place and cleaned names of its header and the reason to reject it, if any."""
    lines = F.split("content", "\n")
    header = F.array_position(F.transform("lines", lambda line: strip(line) != ""), True)
    names = F.transform(F.split(F.get("lines", F.col("header_no") - 1), ","), clean_heading)
    reason = (F.when(F.col("header_no") == 0, "no header")
              .when(F.size(F.array_distinct("names")) < F.size("names"), "repeated heading")
              .when(~F.forall(F.array(*map(F.lit, NEEDED)), lambda n: F.array_contains("names", n)),
                    "missing heading"))
    return (files.select("file_id", lines.alias("lines")).withColumn("header_no", header)
            .withColumn("names", names).withColumn("reason", reason))


def delivered_lines(opened: DataFrame) -> DataFrame:
    """The lines below the headers of accepted files, as fields, with the reason to reject a line, if any."""
    lines = (opened.where(F.col("reason").isNull())
             .select("file_id", "header_no", "names", F.posexplode("lines").alias("place", "line"))
             .where((F.col("place") >= F.col("header_no")) & (strip("line") != ""))
             .withColumn("fields", F.split("line", ",")))
    wrong = F.when(F.size("fields") != F.size("names"), "wrong number of fields")
    return lines.select("file_id", (F.col("place") + 1).cast("bigint").alias("line_no"), "names", "fields", "line",
                        wrong.alias("reason"))


def sales_lines(lines: DataFrame) -> DataFrame:
    """Accepted lines as sales lines, bound by heading; values that cannot be read are NULL."""
    def field(name: str) -> Column:
        return F.get("fields", F.array_position("names", name).cast("int") - 1)

    ids = [parse_id(field(n)).alias(n) for n in ("product_id", "customer_id", "store_id", "quantity")]
    return lines.where(F.col("reason").isNull()).select(
        "file_id", "line_no", parse_dates(field("transaction_date")).alias("transaction_date"), *ids)


def rejects(opened: DataFrame, lines: DataFrame) -> DataFrame:
    """Rejected files (without a line number) and rejected lines, with the reason."""
    files = opened.where(F.col("reason").isNotNull()).select(
        "file_id", F.lit(None).cast("bigint").alias("line_no"), "reason", F.array_join("lines", "\n").alias("content"))
    return files.unionByName(lines.where(F.col("reason").isNotNull()).select(
        "file_id", "line_no", "reason", F.col("line").alias("content")))
