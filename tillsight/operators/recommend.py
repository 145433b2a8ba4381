"""Product recommendations learned from who bought what.

Two products are similar if the same customers bought both; a customer of few products says more about
them than one of many. A customer is offered what is most similar to all the products they bought, and
after that the best-sellers they lack, so everyone gets a full list.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.session import materialize

BUYER = ["customer_id", "product_id"]


def best_sellers(held: DataFrame) -> DataFrame:
    """All products by number of buyers, ranked from 1. The catalogue has a fixed size."""
    sold = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    return sold.withColumn("place", F.row_number().over(Window.orderBy(F.desc("buyers"), "product_id")))


def missing_best_sellers(held: DataFrame, ranking: DataFrame, most: int = 10) -> DataFrame:
    """At least ``most`` best-sellers that each customer lacks: as many places more as products they hold."""
    places = held.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")).select(
        "customer_id", F.explode(F.sequence(F.lit(1), (F.col("n") + most).cast("int"))).alias("place"))
    return places.join(ranking, "place").select(*BUYER).join(held, BUYER, "left_anti")


def ranked_offers(offers: DataFrame, ranking: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` offers with the highest score per customer; equal scores go by number of buyers."""
    order = Window.partitionBy("customer_id").orderBy(F.desc("score"), "place")
    ranked = offers.join(ranking.select("product_id", "place"), "product_id").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= most).select("customer_id", "rank", "product_id", "score")


def arrays(column: pa.ChunkedArray) -> Iterator[np.ndarray]:
    """The lists of a column, one by one, without a Python object for each number."""
    for chunk in column.chunks:
        numbers, ends = np.asarray(chunk.values), np.asarray(chunk.offsets)
        yield from (numbers[a:b] for a, b in pairwise(ends))


def list_column(rows: np.ndarray) -> pa.ListArray:
    """Equally long rows as a column of lists."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def similar_products(owned: DataFrame, ranking: DataFrame, products: int, offers_at_once: int) -> DataFrame:
    """The likeness of each product to the offers of each ``part`` of the ranking, as one array per part.

    ``owned`` has the ``places`` of each customer's products in the ranking, once for every part. A task adds up
    what some customers share, so the rows that are shuffled grow with the tasks and not with the pairs.
    """

    def share(key: tuple, own: pa.Table) -> pa.Table:
        first = key[1].as_py() * offers_at_once
        shared = np.zeros((products, min(offers_at_once, products - first)))
        for mine in arrays(own["places"]):
            mine = mine - 1
            inside = mine[(mine >= first) & (mine < first + shared.shape[1])] - first
            shared[mine[:, None], inside] += 1 / (len(mine) + 1)
        found = np.flatnonzero(shared.any(axis=1))
        return pa.table([pa.array(np.full(len(found), key[1].as_py(), np.int32)), pa.array((found + 1).astype(np.int32)),
                         list_column(shared[found])], ["part", "place", "shared"])

    def add_up(key: tuple, tasks: pa.Table) -> pa.Table:
        # Rounded, as the order in which the tasks are added up decides the last digits.
        likeness = np.round(sum(arrays(tasks["shared"])) / np.sqrt(tasks["buyers"][0].as_py()), 12)
        return pa.table([pa.array([k.as_py()], pa.int32()) for k in key] + [list_column(likeness[None])], ["part", "place", "likeness"])

    shared = owned.groupBy("deal", "part").applyInArrow(share, "part int, place int, shared array<double>")
    return shared.join(F.broadcast(ranking.select("place", "buyers")), "place").groupBy("part", "place").applyInArrow(
        add_up, "part int, place int, likeness array<double>")


def recommend(held: DataFrame, ranking: DataFrame, most: int = 10, offers_at_once: int = 1024, customers_at_once: int = 100_000) -> DataFrame:
    """The ``most`` products that each customer lacks and is likeliest to buy, by rank.

    The score of an offer adds up its likeness to every product of the customer; equal scores go by the
    number of buyers. A task scores some customers against some of the offers, and the best of all tasks
    are ranked together. ``held`` has one row per customer and product; it is read several times and
    should be a written table.
    """
    ranking = ranking.select("product_id", "buyers", F.col("place").cast("int").alias("place"))
    places = F.broadcast(ranking.select("product_id", "place"))
    products = ranking.count()
    owned = materialize(held.join(places, "product_id").groupBy("customer_id").agg(F.collect_list("place").alias("places")))
    deals, parts = (max(1, ceil(n / size)) for n, size in ((owned.count(), customers_at_once), (products, offers_at_once)))
    numbers = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    # Named numbers of partitions keep Spark from merging these small tables into a few long tasks.
    spread = lambda rows: rows.repartition(2 * deals * parts, "deal", "part")
    owned = spread(owned.select("*", F.pmod(F.xxhash64("customer_id"), F.lit(deals)).cast("int").alias("deal"), numbers(parts, "part")))
    similar = spread(similar_products(owned, ranking, products, offers_at_once).select("*", numbers(deals, "deal")))

    def score(key: tuple, own: pa.Table, similar: pa.Table) -> pa.Table:
        first = key[1].as_py() * offers_at_once
        likeness = np.zeros((products, min(offers_at_once, products - first)))
        for place, row in zip(np.asarray(similar["place"]), arrays(similar["likeness"]), strict=True):
            likeness[place - 1] = row
        offers, scores = [], []
        for mine in arrays(own["places"]):
            mine = mine - 1
            total = np.round(likeness[mine].sum(axis=0), 9)
            total[mine[(mine >= first) & (mine < first + len(total))] - first] = -1  # they have it already
            least = np.partition(total, -most)[-most] if len(total) > most else -1
            best = np.flatnonzero(total >= max(least, 0))
            best = best[np.argsort(-total[best], kind="stable")[:most]]
            offers.append(best + first + 1)
            scores.append(total[best])
        who = np.repeat(np.arange(len(own)), [len(x) for x in offers])
        return pa.table([own["customer_id"].take(pa.array(who)), pa.array(np.concatenate(offers).astype(np.int32)),
                         pa.array(np.concatenate(scores))], ["customer_id", "place", "score"])

    scored = owned.groupBy("deal", "part").cogroup(similar.groupBy("deal", "part")).applyInArrow(
        score, "customer_id long, place int, score double")
    order = Window.partitionBy("customer_id").orderBy(F.desc("score"), "place")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.join(places, "place").select("customer_id", "rank", "product_id", "score")


def hit_share(offers: DataFrame, new_purchases: DataFrame) -> float | None:
    """Of the customers with new purchases, the share with one of them among their offers."""
    hits = new_purchases.join(offers.select(*BUYER, F.lit(1).alias("hit")), BUYER, "left")
    return hits.groupBy("customer_id").agg(F.coalesce(F.max("hit"), F.lit(0)).alias("hit")).agg(F.avg("hit")).first()[0]
