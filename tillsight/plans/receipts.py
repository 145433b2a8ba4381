"""Jobs over the tills' own receipts: the receipt fact, hourly sales as a stream, product affinity and recommendations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import receipts, recommend
from tillsight.operators.cleaning import reported
from tillsight.session import materialize, run_dir
from tillsight.sources.blocks import BLOCK, block_of, read_blocks, replace_blocks
from tillsight.sources.tables import RECEIPT_LINES, read_table

#: Receipts of a block of the written tables. A night's export touches the newest blocks and those that it corrects.
RECEIPTS_PER_BLOCK = 100_000


def with_block(rows: DataFrame, size: int) -> DataFrame:
    return rows.withColumn(BLOCK, block_of("receipt_id", size))


def read_lines(spark: SparkSession, path: str, blocks: Sequence[int] | None = None) -> DataFrame:
    """The latest export of every receipt line in the line table, disputed ones included."""
    schema = receipts.line_states(spark.createDataFrame([], RECEIPT_LINES)).schema
    return read_blocks(spark, path, schema, blocks).drop(BLOCK)


def merge_exports(exports: DataFrame, path: str, size: int = RECEIPTS_PER_BLOCK) -> list[int]:
    """Merge exported rows into the line table at ``path``; return the blocks of receipts that they touch.

    Only these blocks are read and written. Exports can be merged in any order, and again.
    """
    spark = exports.sparkSession
    new = materialize(with_block(receipts.latest_states(receipts.line_states(exports)), size))
    blocks = sorted(r[0] for r in new.select(BLOCK).distinct().collect())
    replace_blocks(new.limit(0), [], path)  # the first load finds an empty table
    merged = receipts.latest_states(read_lines(spark, path, blocks).unionByName(new.drop(BLOCK)))
    replace_blocks(with_block(merged, size), blocks, path)
    return blocks


def build_receipt_fact(spark: SparkSession, root: str, out: str | None = None, size: int = RECEIPTS_PER_BLOCK) -> DataFrame:
    """Merge the tills' exports and write the receipt fact, with disputed lines in a table beside it.

    The backlog is merged as one load and the last night as the next, as a nightly run does. Each renews
    the blocks of receipts that it touches.
    """
    out = out or run_dir(spark, "receipt_fact")
    exports, products = read_table(spark, root, "receipt_lines"), read_table(spark, root, "products")
    last = exports.agg(F.date_trunc("day", F.max("exported_at")).alias("night")).first().night
    for load in (exports.where(F.col("exported_at") < F.lit(last)), exports.where(F.col("exported_at") >= F.lit(last))):
        blocks = merge_exports(load, f"{out}/lines", size)
        lines = read_lines(spark, f"{out}/lines", blocks)
        replace_blocks(with_block(receipts.disputed_lines(lines), size), blocks, f"{out}/disputed")
        fact = reported(receipts.priced_lines(receipts.agreed_lines(lines), products))
        replace_blocks(with_block(fact, size), blocks, f"{out}/fact")
    return read_blocks(spark, f"{out}/fact", fact.schema).select(*fact.columns)


def product_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Products that are bought together, with how much more often than chance."""
    lines = receipts.current_lines(read_table(spark, root, "receipt_lines"))
    return receipts.product_affinity(materialize(receipts.baskets(lines)))


def recommend_products(spark: SparkSession, root: str, out: str | None = None, test_days: int = 28) -> DataFrame:
    """Ten products for each customer, learned from the receipts before the last ``test_days`` days.

    The last days show how good they are: ``quality`` in the output folder holds the share of customers
    who bought one of their ten, beside the share for best-sellers. ``current`` holds the
    recommendations learned from all receipts, for use.
    """
    out = out or run_dir(spark, "recommendations")
    lines = receipts.current_lines(read_table(spark, root, "receipt_lines")).where(
        (F.col("quantity") > 0) & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    day = 86_400_000_000
    sales = materialize(lines.groupBy(*recommend.BUYER).agg(F.min(F.unix_micros("sold_at")).alias("first"),
                                                            F.max(F.unix_micros("sold_at")).alias("last")))
    last = sales.agg(F.max("last")).first()[0] or 0
    known = F.col("first") < last - test_days * day
    held = materialize(sales.where(known).select(*recommend.BUYER))
    ranking = materialize(recommend.best_sellers(held))
    recommend.recommend(held, ranking).write.mode("overwrite").parquet(f"{out}/tested")
    tested = spark.read.parquet(f"{out}/tested")

    buyers = held.select("customer_id").distinct()
    bought = (sales.where(~known).join(ranking, "product_id", "left_semi").join(buyers, "customer_id", "left_semi"))
    popular = recommend.ranked_offers(
        recommend.missing_best_sellers(held, ranking).withColumn("score", F.lit(0.0)), ranking)
    shares = [(recommend.hit_share(tested, bought), recommend.hit_share(popular, bought))]
    spark.createDataFrame(shares, "share double, best_seller_share double").write.mode("overwrite").parquet(
        f"{out}/quality")

    everything = sales.select(*recommend.BUYER)
    recommend.recommend(everything, recommend.best_sellers(everything)).write.mode("overwrite").parquet(f"{out}/current")
    return tested


def run_store_hours(spark: SparkSession, source_dir: str, products: DataFrame, job_dir: str,
                    files_per_batch: int = 1, size: int = RECEIPTS_PER_BLOCK) -> DataFrame:
    """Process every export file that has arrived; return sales per store and hour.

    Each batch is merged into the line table, and the hours of the blocks of receipts that it touches are
    summed anew, so corrected lines replace their old figures. A batch that a restart repeats changes nothing.
    """
    priced = lambda lines: receipts.priced_lines(receipts.agreed_lines(lines), products)
    hours_of = lambda lines: receipts.store_hours(with_block(receipts.receipt_hours(priced(lines)), size), BLOCK)

    def merge_batch(batch: DataFrame, number: int) -> None:
        blocks = merge_exports(batch, f"{job_dir}/lines", size)
        replace_blocks(hours_of(read_lines(spark, f"{job_dir}/lines", blocks)), blocks, f"{job_dir}/hours")

    nothing = spark.createDataFrame([], RECEIPT_LINES)
    hours = hours_of(receipts.latest_states(receipts.line_states(nothing)))
    replace_blocks(hours, [], f"{job_dir}/hours")  # no export may have arrived yet
    (spark.readStream.schema(RECEIPT_LINES).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
     .writeStream.foreachBatch(merge_batch).option("checkpointLocation", f"{job_dir}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    found = read_blocks(spark, f"{job_dir}/hours", hours.drop(BLOCK).schema)
    return reported(receipts.store_hours(found))
