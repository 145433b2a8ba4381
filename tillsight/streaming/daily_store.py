"""Daily sales per store kept current as extract files arrive.

Each micro-batch is turned into the wide fact, aggregated to day and store,
and merged into a versioned totals table under the batch's id. The stream's
checkpoint records which files each batch read, and the table records which
batches it has merged, so a stop and restart neither loses nor repeats a line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators.joins import sales_fact
from tillsight.plans.loads import daily_store_table, daily_store_totals, read_daily_store_table
from tillsight.streaming.common import sales_file_stream


@dataclass(frozen=True)
class Dimensions:
    """The dimension tables a stream of raw lines is joined with to form the fact."""

    customers: DataFrame
    products: DataFrame
    stores: DataFrame
    regions: DataFrame

    def fact(self, lines: DataFrame) -> DataFrame:
        return sales_fact(lines, self.customers, self.products, self.stores, self.regions)


def run_daily_store_sales(spark: SparkSession, source_dir: str, dims: Dimensions, job_dir: str,
                          glob: str = "transactions_*.parquet",
                          files_per_batch: int = 1) -> DataFrame:
    """Process every file that has arrived, then return the current daily store totals.

    ``job_dir`` holds the stream checkpoint and the results table; run again
    with the same folder to pick up new files.
    """
    table = daily_store_table(spark, f"{job_dir}/daily_store_sales")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(f"batch-{batch_id}", daily_store_totals(dims.fact(batch)))

    query = (sales_file_stream(spark, source_dir, glob, files_per_batch).writeStream
             .foreachBatch(merge_batch)
             .option("checkpointLocation", f"{job_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_daily_store_table(table)
