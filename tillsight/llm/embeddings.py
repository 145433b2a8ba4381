"""Near-duplicate embeddings, found exactly by comparing tiles of vectors along their main directions.

Vectors are turned so that their first coordinates carry most of their length. Dot products are
added up from there: as soon as what has been added plus the product of the remaining lengths stays
below the threshold, a pair cannot be similar, and most pairs end after a few coordinates.
"""

from __future__ import annotations

from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.components import smallest_reachable
from tillsight.session import materialize

#: Numbers in a tile of vectors, which one task holds twice, and vectors compared at once.
TILE_NUMBERS, BLOCK = 1 << 18, 512
#: Vectors from which the main directions are taken. They decide the speed, never the result.
SAMPLE = 20_000
#: More than the rounding error of a dot product.
SLACK = 1e-9


def unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column with rows of equal length as vectors of length 1, in double precision."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = np.asarray(rows.flatten(), np.float64).reshape(len(rows), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def distinct_vectors(rows: DataFrame) -> DataFrame:
    """One row per label and vector: the smallest `vec_id` as `node`, and the number of `copies`.

    Rows whose label, id or vector is NULL, and vectors that are zero or hold NULL or non-finite
    numbers, are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    return rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))


def main_directions(vectors: DataFrame, total: int) -> dict[int, np.ndarray]:
    """For each length of vector, the orthogonal directions by falling share of the sample's lengths."""
    cell = F.pmod(F.xxhash64("node", F.lit("directions")), F.lit(max(total, 1)))
    sample = vectors.where(cell < SAMPLE).select("dims", "embedding").toArrow()  # about SAMPLE rows at most
    found = {}
    for dims in sample["dims"].unique().to_pylist():
        x = unit_vectors(sample.filter(pa.compute.equal(sample["dims"], dims))["embedding"])
        found[dims] = np.linalg.eigh(x.T @ x)[1][:, ::-1]
    return found


def in_tiles(vectors: DataFrame, directions: dict[int, np.ndarray], tiles: int) -> DataFrame:
    """Add `lead`, the first coordinate, and `tile`: vectors of a label with neighbouring first coordinates."""

    @F.arrow_udf("double")
    def lead(embedding: pa.Array) -> pa.Array:
        sizes = np.asarray(pa.compute.list_value_length(embedding))
        out = np.zeros(len(embedding))
        for dims in np.unique(sizes):
            own = np.flatnonzero(sizes == dims)
            turned = directions.get(int(dims), np.eye(int(dims)))[:, 0]
            out[own] = unit_vectors(embedding.take(pa.array(own))) @ turned
        return pa.array(out)

    order = ["label", "dims", "lead", "node"]
    return vectors.withColumn("lead", lead("embedding")).repartitionByRange(tiles, *order).withColumn("tile", F.spark_partition_id())


def similar_in_block(a: tuple, b: tuple, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) of the pairs with a cosine of `least` or more.

    Each side is its unit vectors, the same turned to the main directions, and for each cut the length
    that remains beyond it, as a dictionary.
    """
    (plain_a, turned_a, rest_a), (plain_b, turned_b, rest_b) = a, b
    dots, start = 0.0, 0
    for cut in rest_a:
        dots = dots + turned_a[:, start:cut] @ turned_b[:, start:cut].T
        open_pairs, start = dots + np.outer(rest_a[cut], rest_b[cut]) >= least - SLACK, cut
        if np.count_nonzero(open_pairs) * 64 < open_pairs.size:  # few or none: their whole products are cheaper
            break
    i, j = np.nonzero(open_pairs)
    parts = range(0, len(i), 1 << 15)
    cosine = [np.einsum("ij,ij->i", plain_a[i[k : k + (1 << 15)]], plain_b[j[k : k + (1 << 15)]]) for k in parts]
    close = np.concatenate([np.zeros(0), *cosine]) >= least
    return i[close], j[close]


def unite(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Join the groups of linked places; `root` names the first place of each place's group."""
    while (root[i] != root[j]).any():
        a, b = root[i], root[j]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    return root


def tile_links(pairs: DataFrame, tiles: DataFrame, directions: dict[int, np.ndarray], least: float) -> DataFrame:
    """For each pair of tiles, `node`, the `links` found for it there and `root`, a node of the same group.

    A node has one row per pair of tiles however many links it has, so groups of near copies stay small.
    """

    def blocks(table: pa.Table) -> list[tuple]:
        plain = unit_vectors(table["embedding"])
        dims = plain.shape[1]
        turned = plain @ directions.get(dims, np.eye(dims))
        cuts = sorted({min(dims, c) for c in (8, 16, 32, 64, 128, 256, 512, dims)})
        rest = {c: np.sqrt((turned[:, c:] ** 2).sum(axis=1)) for c in cuts}
        return [(plain[k : k + BLOCK], turned[k : k + BLOCK], {c: r[k : k + BLOCK] for c, r in rest.items()})
                for k in range(0, len(plain), BLOCK)]

    def compare(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        itself = key[0] == key[1]
        both = left if itself else pa.concat_tables([left, right])
        copies, nodes = np.asarray(both["copies"]), np.asarray(both["node"])
        links, root, beyond = np.zeros(len(both), np.int64), np.arange(len(both)), 0 if itself else len(left)
        others = blocks(left if itself else right)  # the same rows can arrive in another order on the right
        for p, own in enumerate(blocks(left)):
            for q, other in enumerate(others):
                if itself and q < p:
                    continue
                i, j = similar_in_block(own, other, least)
                i, j = i + p * BLOCK, j + q * BLOCK + beyond
                i, j = i[i < j], j[i < j]
                links += np.bincount(i, copies[j], len(both)).astype(np.int64) + np.bincount(j, copies[i], len(both)).astype(np.int64)
                root = unite(root, i, j)
        own = links > 0
        return pa.table({"node": nodes[own], "links": links[own], "root": nodes[root[own]]})

    columns = ["node", "copies", "embedding"]
    side = lambda name: tiles.join(pairs, F.col("tile_key") == F.col(name)).select(*[F.col(c).alias(c) for c in ("a", "b", *columns)])
    return side("a").groupBy("a", "b").cogroup(side("b").groupBy("a", "b")).applyInArrow(compare, "node long, links long, root long")


def link_embeddings(rows: DataFrame, least: float = 0.93) -> DataFrame:
    """`vec_id`, `n_links`, `component_id` and `kept` of every row.

    Rows of the same label are linked if the cosine of their vectors is `least` or more; none is missed.
    `component_id` is the smallest vec_id that links lead to, and the row that has it is kept. Equal
    vectors are compared once and count as often as they occur. Vectors of different lengths, rows
    without a label and vectors that are NULL, zero or hold NULL or non-finite numbers are linked with
    nothing. Rows without a vec_id are kept and have no component.
    """
    rows = rows.select("vec_id", "label", "embedding")
    vectors = materialize(distinct_vectors(rows).withColumn("dims", F.size("embedding")))
    total, numbers = vectors.agg(F.count("*"), F.coalesce(F.sum("dims"), F.lit(0))).first()
    directions = main_directions(vectors, total)
    key = F.struct("label", "dims", "tile").alias("tile_key")
    tiles = materialize(in_tiles(vectors, directions, max(1, ceil(numbers / TILE_NUMBERS))).select("*", key))
    spans = tiles.groupBy("label", "dims", "tile").agg(F.min("lead").alias("low"), F.max("lead").alias("high"))
    a, b = (spans.select("label", "dims", *[F.col(c).alias(f"{c}_{x}") for c in ("tile", "low", "high")]) for x in "ab")
    reach = F.lit(sqrt(max(2 - 2 * least, 0)) + SLACK)  # similar unit vectors are no further apart in any direction
    near = (F.col("tile_a") <= F.col("tile_b")) & (F.col("low_b") <= F.col("high_a") + reach) & (F.col("low_a") <= F.col("high_b") + reach)
    tile = lambda x: F.struct("label", "dims", F.col(f"tile_{x}").alias("tile")).alias(x)
    pairs = materialize(a.join(b, ["label", "dims"]).where(near).select(tile("a"), tile("b")))

    found = materialize(tile_links(pairs, tiles, directions, least))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = smallest_reachable(found.select(F.col("node").alias("a"), F.col("root").alias("b"))).withColumnsRenamed({"a": "node", "b": "first"})
    groups = vectors.join(links, "node", "left").join(roots, "node", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("first", "node").alias("first"))
    known = F.col("vec_id").isNotNull()
    group = F.when(known, F.coalesce("first", "vec_id"))
    return rows.join(groups, ["label", "embedding"], "left").select(
        "vec_id", F.when(known, F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        group.alias("component_id"), F.coalesce(F.col("vec_id") == group, F.lit(True)).alias("kept"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The links and groups of all embeddings."""
    return link_embeddings(spark.read.parquet(f"{folder}/embeddings.parquet"))
