"""Near-duplicate documents by SimHash, with a partitioned search that finds every close pair."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb, inf

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.components import smallest_reachable
from tillsight.llm.text_arrays import text_runs
from tillsight.session import materialize

LANES = np.uint64(0x0101010101010101)


def shingle_codes(text: str, size: int) -> list[int]:
    """XXH64 (seed 42) of every run of `size` words of a text in lower case (A-Z only), repeats included.

    Words are parted by ASCII white space. A text of fewer words has one run; one without words none.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return []
    joined, hashed = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= size:
        return [hashed(joined, 42)]
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    return [hashed(joined[a : b - 1], 42) for a, b in zip([0, *ends], ends[size - 1 :], strict=False)]


def majority_bits(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each text, the bits set in over half of its codes; 0 for a text without codes.

    The codes of all texts follow each other. Eight counters of a byte each are summed at once, over
    at most 255 codes at a time.
    """
    out = np.zeros(len(counts), np.uint64)
    filled = np.flatnonzero(counts)
    if not len(filled):
        return out
    first = np.cumsum(counts) - counts
    runs = -(-counts[filled] // 255)
    run_text = np.repeat(np.arange(len(filled)), runs)
    run_at = np.arange(len(run_text)) - np.repeat(np.cumsum(runs) - runs, runs)
    starts = first[filled][run_text] + 255 * run_at
    heads = np.cumsum(runs) - runs
    for k in range(8):
        lanes = np.add.reduceat(codes >> np.uint64(k) & LANES, starts)
        each = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64)
        most = np.add.reduceat(each, heads, axis=0) * 2 > counts[filled][:, None]
        for byte in range(8):
            out[filled] |= most[:, byte].astype(np.uint64) << np.uint64(8 * byte + k)
    return out


def add_simhash(docs: DataFrame, size: int = 3) -> DataFrame:
    """Add `simhash`, the 64-bit fingerprint of the text's word shingles, as a signed long."""

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for texts in text_runs(batch):
                codes = [shingle_codes(t, size) for t in texts]
                flat = np.concatenate([np.array(c, np.uint64) for c in codes])
                found.append(majority_bits(flat, np.array([len(c) for c in codes])))
            yield pa.array(np.concatenate(found).view(np.int64))

    return docs.withColumn("simhash", simhash("text"))


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each pair of bits in how many both are set (64 x 64)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, rows = np.zeros((64, 64)), 0
        for batch in batches:
            codes = np.asarray(batch.column(0)).astype("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(codes, axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
            rows += len(bits)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, 4096, dtype=np.int32)), pa.array(np.append(rows, both.ravel()))], ["at", "n"])

    sums = prints.select("simhash").mapInArrow(count, "at int, n double").groupBy("at").agg(F.sum("n").alias("n"))
    table = sums.orderBy("at").toArrow()  # 4097 rows
    n = np.asarray(table.column("n"))
    return (int(n[0]), n[1:].reshape(64, 64)) if len(n) else (0, np.zeros((64, 64)))


def correlated_groups(total: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the 64 bits to groups of even size so that bits that go together stand together."""
    share = both / max(total, 1)
    mean = np.diag(share)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    like = np.abs((share - np.outer(mean, mean)) / np.outer(spread, spread))
    np.fill_diagonal(like, 0)
    free, groups = set(range(64)), []
    for size in (64 * (k + 1) // parts - 64 * k // parts for k in range(parts)):
        group = [max(sorted(free), key=lambda b: like[b, sorted(free)].sum())]
        free.remove(group[0])
        while len(group) < size:
            group.append(max(sorted(free), key=lambda b: like[b, group].sum()))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def mask_of(bits: list[int] | tuple[int, ...]) -> int:
    return sum(1 << b for b in bits)


def allot_thresholds(widths: list[int], equal_pairs: list[float], total: int, distance: int) -> tuple[float, list[int]]:
    """Cheapest threshold of each group of bits, by dynamic programming; -1 leaves a group out.

    Two fingerprints within `distance` bits are within the threshold in at least one group as long
    as the thresholds plus one add up to `distance` + 1. The cost of a threshold is the number of
    keys it takes plus the estimated number of candidate pairs.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for width, pairs in zip(widths, equal_pairs, strict=True):
        after: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t in range(-1, min(distance - spent, width) + 1):
                more = 0.0 if t < 0 else total * comb(width, t) + pairs * sum(comb(width, j) for j in range(t + 1))
                after.setdefault(spent + t + 1, (inf, []))
                after[spent + t + 1] = min(after[spent + t + 1], (cost + more, [*chosen, t]))
        best = after
    return best[distance + 1]


def plan_masks(prints: DataFrame, distance: int) -> list[int]:
    """Bit masks such that fingerprints within `distance` bits are equal under at least one of them."""
    total, both = bit_statistics(prints)
    layouts = [correlated_groups(total, both, parts) for parts in range(2, distance + 2)] or [[list(range(64))]]
    masks = sorted({mask_of(g) for groups in layouts for g in groups})
    keys = prints.select(F.explode(F.array(*[F.lit(signed(m)) for m in masks])).alias("mask"), "simhash")
    sizes = keys.groupBy("mask", F.col("simhash").bitwiseAND(F.col("mask")).alias("value")).count()
    pairs = sizes.groupBy("mask").agg(F.sum(F.col("count") * (F.col("count") - 1.0) / 2)).collect()  # a row per mask
    pairs = {m: n for m, n in pairs}
    plans = []
    for groups in layouts:
        own = [pairs.get(signed(mask_of(g)), 0.0) for g in groups]
        cost, thresholds = allot_thresholds([len(g) for g in groups], own, total, distance)
        plans.append((cost, groups, thresholds))
    _, groups, thresholds = min(plans, key=lambda p: p[0])
    return [mask_of(set(g) - set(out)) for g, t in zip(groups, thresholds, strict=True) if t >= 0 for out in combinations(g, t)]


def split_mask(mask: int, parts: int) -> list[int]:
    """The mask with each of `parts` shares of the bits that it leaves free."""
    free = [b for b in range(64) if not mask >> b & 1]
    return [mask | mask_of(free[k::parts]) for k in range(parts)]


def close_pairs(prints: DataFrame, distance: int, full: int = 256, most_keys: int = 1_000_000) -> DataFrame:
    """Pairs (`a`, `b`) of nodes whose `simhash` differs in at most `distance` bits; none is missed.

    `prints` has one row per fingerprint. Fingerprints that agree under a mask form a bucket. One of
    more than `full` members is split by further bits, among which again one share must agree, until
    at most 12 bits are free, so no bucket grows with the data. A fingerprint has at most
    64 + 64 * 63 / 2 others within two bits, so the pairs grow in proportion to the input.
    """
    keyed = lambda rows: rows.withColumn("value", F.col("simhash").bitwiseAND(F.col("mask")))
    masks = plan_masks(prints, distance)
    rows = keyed(prints.withColumn("mask", F.explode(F.array(*[F.lit(signed(m)) for m in masks]))))
    ready = []
    while masks := [m for m in masks if 64 - m.bit_count() > 12]:
        hot = rows.groupBy("mask", "value").count().where(F.col("count") > full).drop("count")
        hot = materialize(hot.where(F.col("mask").isin([signed(m) for m in masks])))
        number = hot.count()
        if not number:
            break
        if number <= most_keys:
            hot = F.broadcast(hot)
        ready.append(rows.join(hot, ["mask", "value"], "left_anti"))
        finer = F.create_map(*[x for m in masks for x in (F.lit(signed(m)), F.array(*[F.lit(signed(s)) for s in split_mask(m, distance + 1)]))])
        rows = keyed(rows.join(hot, ["mask", "value"], "left_semi").withColumn("mask", F.explode(finer[F.col("mask")])))
        masks = [s for m in masks for s in split_mask(m, distance + 1)]
    for part in ready:
        rows = rows.unionByName(part)
    a, b = rows.alias("a"), rows.alias("b")
    near = F.bit_count(F.col("a.simhash").bitwiseXOR(F.col("b.simhash"))) <= distance
    same = (F.col("a.mask") == F.col("b.mask")) & (F.col("a.value") == F.col("b.value"))
    return a.join(b, same & (F.col("a.node") < F.col("b.node")) & near).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))


def group_near_copies(docs: DataFrame, size: int = 3, distance: int = 2) -> DataFrame:
    """`doc_id`, `simhash` and `component_id` of every document.

    Documents whose fingerprints differ in at most `distance` bits are linked; `component_id` is the
    smallest doc_id that links lead to. NULL and empty texts have fingerprint 0 and are linked like
    any other. Documents without a doc_id take part in no group and get NULL.
    """
    prints = materialize(add_simhash(docs.select("doc_id", "text"), size).select("doc_id", "simhash"))
    nodes = materialize(prints.groupBy("simhash").agg(F.min("doc_id").alias("node")).where("node is not null"))
    roots = smallest_reachable(close_pairs(nodes, distance))
    groups = nodes.join(roots, F.col("node") == F.col("a"), "left").select("simhash", F.coalesce("b", "node").alias("component_id"))
    found = prints.join(groups, "simhash", "left")
    return found.select("doc_id", "simhash", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def drop_near_copies(docs: DataFrame, size: int = 3, distance: int = 2, most_ids: int = 5_000_000) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest doc_id.

    Documents without a doc_id are kept. Of rows that repeat a doc_id one stays, unless all their texts are
    copies of documents with smaller ids.
    """
    groups = materialize(group_near_copies(docs, size, distance).groupBy("doc_id").agg(
        F.bool_or(F.col("component_id") == F.col("doc_id")).alias("first"), F.count("*").alias("rows")))
    spare = groups.where("not first").select("doc_id")
    if spare.count() <= most_ids:
        spare = F.broadcast(spare)
    kept = docs.join(spare, "doc_id", "left_anti")
    if groups.where("doc_id is not null and rows > 1").isEmpty():
        return kept
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id is null"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document, linked at two or fewer differing bits."""
    found = group_near_copies(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
