"""Daily sales read as a stream in posting order, with lines posted too late set aside.

A line is late when it reaches the extract more than seven days after its
sale day ended, that is at or after 00:00 UTC of the sale date plus 8 days.
Late lines go to a side table for review through a file sink. On-time lines
are summed per sale day within each micro-batch (a partial aggregation, so a
busy day never lands on one task) and added to a day table exactly once under
the batch id. A posting clock keeps the latest posting time seen; a day is
final once the clock passes its deadline, because from then on every line of
that day is late. The totals are exact in any arrival order; finality
assumes lines arrive in posting order, as a live feed delivers them.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.measures import money_sum
from tillsight.operators.joins import CUSTOMER_LABELS
from tillsight.session import materialize
from tillsight.sources.versioned import VersionedTable
from tillsight.streaming.common import sales_file_stream
from tillsight.streaming.daily_store import Dimensions

# Days after the sale date at whose 00:00 UTC a posted line counts as late.
LATE_AFTER_DAYS = 8

LATE_SCHEMA = ("transaction_date date, store_id bigint, customer_id bigint, "
               "product_id bigint, quantity bigint, posted_at timestamp, sales decimal(38,6)")


def deadline_seconds(date_col: str = "transaction_date") -> F.Column:
    """Epoch seconds of 00:00 UTC on the sale date plus 8 days; independent of session time zone."""
    return (F.unix_date(date_col) + LATE_AFTER_DAYS) * 86_400


def classify(fact: DataFrame) -> DataFrame:
    """Dated lines with a late flag."""
    return (fact.where(F.col("transaction_date").isNotNull())
            .withColumn("late", F.unix_seconds("posted_at") >= deadline_seconds()))


def day_totals(lines: DataFrame) -> DataFrame:
    """On-time totals of classified lines per sale day, with the latest posting time of all its lines."""
    on_time = lambda value: F.when(~F.col("late"), value)
    return lines.groupBy("transaction_date").agg(
        money_sum(on_time(F.col("sales"))).cast("decimal(38,6)").alias("on_time_sales"),
        F.count(on_time(F.lit(1))).alias("on_time_lines"),
        F.max(F.unix_seconds("posted_at")).alias("posted_until"))


def listed_again(customers: DataFrame) -> DataFrame:
    """Customers whose id is listed more than once. Lines join each of them, so they count that often."""
    again = customers.groupBy("customer_id").count().where("count > 1")
    return customers.join(again, "customer_id", "left_semi")


def run_late_lines(spark: SparkSession, source_dir: str, dims: Dimensions, job_dir: str,
                   glob: str = "*.parquet", files_per_batch: int = 1) -> DataFrame:
    """Process every arrived file; return on-time and late totals per sale day.

    ``day_status`` in the job's folder holds the on-time totals with a flag for the days that are final.
    """
    # No customer label is kept, so all other customers would be read and sent out for every batch in vain.
    dims = replace(dims, customers=materialize(listed_again(dims.customers.select("customer_id", *CUSTOMER_LABELS))))
    lines = classify(dims.fact(sales_file_stream(spark, source_dir, glob, files_per_batch)))

    late_query = (lines.where("late")
                  .select("transaction_date", "store_id", "customer_id", "product_id",
                          "quantity", "posted_at", "sales")
                  .writeStream.format("parquet")
                  .option("path", f"{job_dir}/late_lines")
                  .option("checkpointLocation", f"{job_dir}/checkpoint_late")
                  .trigger(availableNow=True).start())

    days = VersionedTable(spark, f"{job_dir}/on_time_days", ["transaction_date"],
                          ["on_time_sales", "on_time_lines"])
    clock = VersionedTable(spark, f"{job_dir}/posting_clock", ["clock"], ["posted_until"])

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        totals = materialize(day_totals(batch))  # read by both merges
        days.merge(f"batch-{batch_id}", totals.where(F.col("on_time_lines") > 0))
        latest = totals.agg(F.lit("posted").alias("clock"), F.max("posted_until").alias("posted_until"))
        clock.merge(f"batch-{batch_id}", latest.where(F.col("posted_until").isNotNull()),
                    how="max")

    # A batch computes every column that it is handed.
    day_query = (lines.select("transaction_date", "late", "sales", "posted_at")
                 .writeStream.foreachBatch(merge_batch)
                 .option("checkpointLocation", f"{job_dir}/checkpoint_days")
                 .trigger(availableNow=True).start())
    late_query.awaitTermination()
    day_query.awaitTermination()
    status = day_status(days, clock)
    if status is not None:
        status.write.mode("overwrite").parquet(f"{job_dir}/day_status")
    return late_lines_view(spark, job_dir, days)


def day_status(days: VersionedTable, clock: VersionedTable) -> DataFrame | None:
    """On-time totals per day with a flag telling whether the day is final."""
    d, c = days.read(), clock.read()
    if d is None:
        return None
    until = c.agg(F.max("posted_until")).scalar() if c is not None else F.lit(None)
    return d.withColumn("final", deadline_seconds() <= until)


def late_lines_view(spark: SparkSession, job_dir: str, days: VersionedTable) -> DataFrame:
    """On-time totals per day beside the late lines of that day."""
    d = days.read()
    if d is None:
        d = spark.createDataFrame([], "transaction_date date, on_time_sales decimal(38,6), "
                                      "on_time_lines bigint")
    late = (spark.read.schema(LATE_SCHEMA).parquet(f"{job_dir}/late_lines")
            .groupBy("transaction_date")
            .agg(F.coalesce(F.sum("sales"), F.lit(0)).alias("late_sales"),
                 F.count(F.lit(1)).alias("late_lines")))
    j = d.join(late, "transaction_date", "full")
    return j.select("transaction_date",
                    F.coalesce("on_time_sales", F.lit(0)).cast("double").alias("on_time_sales"),
                    F.coalesce("on_time_lines", F.lit(0)).cast("bigint").alias("on_time_lines"),
                    F.coalesce("late_sales", F.lit(0)).cast("double").alias("late_sales"),
                    F.coalesce("late_lines", F.lit(0)).cast("bigint").alias("late_lines"))
