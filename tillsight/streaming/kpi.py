"""Headline totals and exact distinct counts kept current as extract files arrive.

Each micro-batch adds its sums to a one-row totals table, exactly once under the batch's id. Distinct
counts cannot be summed, so the customer and store ids seen are kept as well: a batch is first reduced
to its distinct ids, from the raw lines, and only those unseen are written, in a part of their own. A
batch that is run again writes the same part again. A busy store or account never travels line by line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.measures import money_sum, quantity_sum
from tillsight.sources.versioned import VersionedTable
from tillsight.streaming.common import sales_file_stream
from tillsight.streaming.daily_store import Dimensions

SEEN_IDS = "kind string, id bigint, batch bigint"
KEYS = ["kind"]
VALUES = ["sales", "profit", "quantity", "lines", "ids"]


def batch_totals(fact: DataFrame) -> DataFrame:
    """One batch's sums as a merge row."""
    return fact.agg(F.lit("total").alias("kind"),
                    money_sum("sales").cast("decimal(38,6)").alias("sales"),
                    money_sum("profit").cast("decimal(38,6)").alias("profit"),
                    quantity_sum().alias("quantity"), F.count(F.lit(1)).alias("lines"),
                    F.lit(0).cast("bigint").alias("ids"))


def tagged_ids(lines: DataFrame) -> DataFrame:
    """The non-null customer and store ids of the lines, tagged by kind."""
    ids = F.array(F.struct(F.lit("customer").alias("kind"), F.col("customer_id").alias("id")),
                  F.struct(F.lit("store").alias("kind"), F.col("store_id").alias("id")))
    return lines.select(F.inline(ids)).where(F.col("id").isNotNull())


def new_id_counts(first_seen: DataFrame) -> DataFrame:
    """Counts of first-seen ids per kind as merge rows."""
    zero = F.lit(0).cast("decimal(38,6)")
    return first_seen.groupBy("kind").agg(F.count(F.lit(1)).alias("ids")).select(
        "kind", zero.alias("sales"), zero.alias("profit"), F.lit(0).cast("bigint").alias("quantity"),
        F.lit(0).cast("bigint").alias("lines"), "ids")


def kpi_view(state: DataFrame | None, spark: SparkSession) -> DataFrame:
    """The one-row headline figures from the merged totals and first-seen id counts."""
    if state is None:
        state = spark.createDataFrame([], "kind string, sales decimal(38,6), "
                                          "profit decimal(38,6), quantity bigint, lines bigint, "
                                          "ids bigint")

    def pick(kind: str, col: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col(col))), F.lit(0))

    return state.agg(pick("total", "sales").cast("double").alias("total_sales"),
                     pick("total", "profit").cast("double").alias("total_profit"),
                     pick("total", "quantity").cast("bigint").alias("total_quantity"),
                     pick("customer", "ids").cast("bigint").alias("active_customers"),
                     pick("store", "ids").cast("bigint").alias("active_stores"),
                     pick("total", "lines").cast("bigint").alias("lines"))


def write_new_ids(lines: DataFrame, batch: int, path: str) -> None:
    """Write the ids of a batch that no earlier batch had."""
    ids = tagged_ids(lines).distinct()
    if batch:
        seen = lines.sparkSession.read.schema(SEEN_IDS).parquet(path).where(F.col("batch") < batch)
        ids = ids.join(seen, ["kind", "id"], "left_anti")
    ids.write.mode("overwrite").parquet(f"{path}/batch={batch}")


def run_kpi_totals(spark: SparkSession, source_dir: str, dims: Dimensions, job_dir: str,
                   glob: str = "transactions_*.parquet", files_per_batch: int = 1) -> DataFrame:
    """Process every file that has arrived, then return the one-row headline figures."""
    totals, ids = VersionedTable(spark, f"{job_dir}/totals", KEYS, VALUES), f"{job_dir}/seen_ids"

    def merge_batch(lines: DataFrame, number: int) -> None:
        write_new_ids(lines, number, ids)
        totals.merge(f"batch-{number}", batch_totals(dims.fact(lines)))

    (sales_file_stream(spark, source_dir, glob, files_per_batch).writeStream.foreachBatch(merge_batch)
     .option("checkpointLocation", f"{job_dir}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    state = totals.read()
    if state is not None:
        state = state.unionByName(new_id_counts(spark.read.schema(SEEN_IDS).parquet(ids)))
    return kpi_view(state, spark)
