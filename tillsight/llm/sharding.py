"""Even shards by a consistent-hash ring with virtual nodes and bounded loads.

The ring is cut into cells, and a cell belongs to the shard whose virtual node comes next clockwise.
A shard takes no more rows than its share; what is left of a cell goes on clockwise to the next shard
with room. Only the number of rows of each cell is needed to plan this; the rows stay spread out.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CELL_BITS = 14


def cell_owners(shards: int, virtual_nodes: int) -> list[int]:
    """The shard that owns each cell of the ring."""
    place = lambda shard, k: int.from_bytes(sha256(f"{shard}/{k}".encode()).digest()[:4], "big") >> 32 - CELL_BITS
    nodes = sorted((place(s, k), s) for s in range(shards) for k in range(virtual_nodes))
    cells = [at for at, _ in nodes]
    return [nodes[bisect_left(cells, c) % len(nodes)][1] for c in range(1 << CELL_BITS)]


def plan_cells(owners: list[int], sizes: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """(cell, first place, last place, shard, first slot) of each stretch of a cell's rows, places from 1.

    The rows of a cell stay with its owner as long as that has room; in each further turn, what is
    left looks one cell further clockwise. Loads differ by at most one row.
    """
    total = sum(sizes.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used, placed = [0] * shards, Counter()
    waiting, plan = sorted(sizes), []
    for ahead in range(len(owners)):
        for cell in waiting:
            shard = owners[(cell + ahead) % len(owners)]
            taken = min(sizes[cell] - placed[cell], room[shard] - used[shard])
            if taken:
                plan.append((cell, placed[cell] + 1, placed[cell] + taken, shard, used[shard]))
                used[shard] += taken
                placed[cell] += taken
        waiting = [c for c in waiting if placed[c] < sizes[c]]
        if not waiting:
            break
    return plan


def assign_shards(rows: DataFrame, shards: int = 8, key: str = "doc_id", virtual_nodes: int = 256) -> DataFrame:
    """Add `shard` (from 0) and `slot`, the row's place in its shard (gapless from 0).

    The numbers of rows in any two shards differ by one at most. When a shard is added, the rows that
    move are those it takes and those that are pushed on because loads are bounded. NULL is a key like
    any other, and equal keys take neighbouring places. Columns of these names are replaced.
    """
    spark = rows.sparkSession
    own = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("shard", "slot")]).alias("row")
    hashed = rows.select(own, F.col(key).alias("key"), F.xxhash64(key).alias("at"))
    hashed = hashed.withColumn("cell", F.shiftrightunsigned("at", 64 - CELL_BITS).cast("int"))
    sizes = dict(hashed.groupBy("cell").count().collect())  # a row per cell at most
    plan = plan_cells(cell_owners(shards, virtual_nodes), sizes, shards)
    stretches = F.broadcast(spark.createDataFrame(plan, "cell int, first long, last long, shard int, start long"))  # a row per cell, and few more
    place = F.row_number().over(Window.partitionBy("cell").orderBy("at", "key")).cast("long")
    placed = hashed.withColumn("place", place).join(stretches, "cell").where(F.col("place").between(F.col("first"), F.col("last")))
    return placed.select("row.*", "shard", (F.col("start") + F.col("place") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, by equal numbers of rows over eight shards."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
