"""Passages of benchmark items in documents.

Windows of an item's size are compared with the items by SimHash: fingerprints are cut into blocks,
and looking up each block with up to two changed bits finds every item within the radius. The weighted
word shingles of window and item then decide exactly. All of it is built-in functions on columns.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.session import materialize

BLOCKS = 8
#: Bits of each 8-bit block that may differ. Within 23 bits over 8 blocks, some block differs in 2 at most.
BLOCK_CHANGES = 2
RADIUS = BLOCKS * (BLOCK_CHANGES + 1) - 1


def words_of(text: Column) -> Column:
    """Words of letters and digits in lower case; NULL has none."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.filter(words, lambda w: w != "")


def with_shingles(rows: DataFrame, size: int) -> DataFrame:
    """Add `_shingles`, a hash of every run of `size` words of the text.

    A text of fewer words has one of all its words, and one without words has none. Each step is a
    column of its own, as Spark works out anew for each element what stands inside a lambda. Filters
    on the result would be pushed down and undo that, and so would those that explode() implies; the
    callers use explode_outer().
    """
    codes = F.col("_codes")
    rows = rows.withColumn("_codes", F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w)))
    runs = F.transform(
        F.slice(codes, 1, F.greatest(F.size(codes) - size + 1, F.least(F.size(codes), F.lit(1)))),
        lambda h, k: F.xxhash64(h, *[F.get(codes, k + i) for i in range(1, size)]),
    )
    return rows.withColumn("_shingles", runs).drop("_codes")


def simhash_of(shingles: Column) -> Column:
    """64 bits, each set if it is set in over half of the shingles, repeats included."""

    def add_bit(bits: Column, b: Column) -> Column:
        one = lambda h: F.call_function("shiftrightunsigned", h, b).bitwiseAND(F.lit(1).cast("long"))
        many = F.aggregate(shingles, F.lit(0).cast("long"), lambda n, h: n + one(h)) * 2 > F.size(shingles)
        return bits + F.when(many, F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), add_bit)


def weighted_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two lists of shingles in which each shingle weighs as often as it occurs."""
    times = lambda values, x: F.size(F.filter(values, lambda y: y == x))
    shared = F.aggregate(F.array_distinct(a), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))
    return shared / (F.size(a) + F.size(b) - shared)


def blocks_of(simhash: Column) -> Column:
    """The eight bytes of a fingerprint, each with its number."""
    byte = lambda k: F.shiftrightunsigned(simhash, 8 * k).bitwiseAND(F.lit(255))
    return F.array(*[F.struct(F.lit(k).alias("block"), byte(k).alias("value")) for k in range(BLOCKS)])


def sized(rows: DataFrame, most: int) -> DataFrame:
    """Mark a table for broadcast if it has at most so many rows; else leave the join to a shuffle."""
    return F.broadcast(rows) if rows.count() <= most else rows


def benchmark_items(benchmark: DataFrame, size: int) -> DataFrame:
    """Item id, shingles and fingerprint of every item that has words."""
    items = with_shingles(benchmark.select("item_id", "text").where(F.col("text").rlike(r"[\p{L}\p{N}]")), size)
    return items.select("item_id", F.col("_shingles").alias("item"), simhash_of(F.col("_shingles")).alias("item_hash"))


def item_windows(docs: DataFrame, items: DataFrame, size: int, least: float, most: int) -> DataFrame:
    """Every window of an item's size that can reach the similarity `least`, in whatever order its shingles stand.

    Such a window shares at least the fraction 2 * least / (1 + least) of its shingles with an item of its
    size. Windows that hold fewer shingles of all these items together are passed over, as no item can be
    similar to them. A text shorter than the item is one window. Returns `doc_id`, `start`, `length` (the
    item's) and the window's shingles as `window`.
    """
    key = ["doc_id", "_text"]  # a repeated doc_id may have several texts
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("_text"))
    known = items.select(F.size("item").alias("length"), F.explode_outer("item").alias("shingle")).distinct()
    shingles = with_shingles(docs, size).select(*key, F.size("_shingles").alias("count"), F.posexplode_outer("_shingles").alias("at", "shingle"))
    hits = shingles.join(sized(known, most), "shingle").groupBy(*key, "count", "length").agg(F.array_sort(F.collect_list("at")).alias("hits"))

    length, last = F.col("length"), F.greatest(F.col("count") - F.col("length"), F.lit(0))
    fewest = F.ceil(least * (length + F.least("count", "length")) / (1 + least) - 1e-9).cast("int")
    hits = hits.withColumns({"fewest": fewest, "last": last}).where(F.size("hits") >= F.col("fewest"))
    # Windows that hold the hits k to k + fewest - 1 begin between these two places.
    begin = lambda k: F.greatest(F.get("hits", k + F.col("fewest") - 1) - length + 1, F.lit(0))
    end = lambda k: F.least(F.get("hits", k), "last")
    none = F.array().cast("array<int>")
    starts = F.flatten(F.transform(F.sequence(F.lit(0), F.size("hits") - F.col("fewest")),
                                   lambda k: F.when(begin(k) <= end(k), F.sequence(begin(k), end(k))).otherwise(none)))
    places = materialize(hits.select(*key, F.struct("length", F.array_distinct(starts).alias("starts")).alias("own"))
                         .where(F.size("own.starts") > 0).groupBy(*key).agg(F.collect_list("own").alias("places")))
    own = with_shingles(docs.join(sized(places, most), key).dropDuplicates(key), size)
    own = own.select("doc_id", "_shingles", F.explode_outer("places").alias("p"))
    own = own.select("doc_id", "_shingles", "p.length", F.explode_outer("p.starts").alias("start"))
    return own.select("doc_id", "start", "length", F.slice("_shingles", F.col("start") + 1, F.col("length")).alias("window"))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, size: int = 5, least: float = 0.8, most_broadcast: int = 500_000
) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the place of the most similar window.

    Returns `doc_id`, `item_id`, `first_word` and `similarity`, a row per document and item. Texts are
    compared by words in lower case; parts of an item may have changed places. NULL and empty texts hold
    nothing, an item of fewer than `size` words is found only in a text of just those words, and documents
    without a doc_id are left out. Without documents or items there are no rows.
    """
    items = materialize(benchmark_items(benchmark, size))
    windows = item_windows(docs.select("doc_id", "text").where("doc_id is not null"), items, size, least, most_broadcast)
    windows = windows.withColumn("hash", simhash_of(F.col("window")))
    changes = [0, *(sum(1 << b for b in c) for n in range(1, BLOCK_CHANGES + 1) for c in combinations(range(8), n))]
    index = items.select("*", F.size("item").alias("length"), F.explode_outer(blocks_of(F.col("item_hash"))).alias("b"))
    index = index.select("item_id", "item", "item_hash", "length", "b.*", F.explode_outer(F.array(*map(F.lit, changes))).alias("change"))
    index = index.withColumn("value", F.col("value").bitwiseXOR(F.col("change"))).drop("change")
    probes = windows.withColumn("b", F.explode_outer(blocks_of(F.col("hash")))).select("*", "b.*").drop("b")
    within = F.bit_count(F.col("hash").bitwiseXOR(F.col("item_hash"))) <= RADIUS
    pairs = probes.join(sized(index, most_broadcast), ["length", "block", "value"]).where(within)
    pairs = pairs.dropDuplicates(["doc_id", "start", "window", "item_id"])
    scored = pairs.withColumn("similarity", weighted_similarity(F.col("window"), F.col("item"))).where(F.col("similarity") >= least)
    best = F.max(F.struct("similarity", -F.col("start"))).alias("best")
    found = scored.groupBy("doc_id", "item_id").agg(best)
    return found.select("doc_id", "item_id", (-F.col("best.col2")).alias("first_word"), "best.similarity")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, most_ids: int = 5_000_000) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    found = materialize(find_contamination(docs, benchmark).select("doc_id").distinct())
    return docs.join(sized(found, most_ids), "doc_id", "left_anti")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the similarity."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
