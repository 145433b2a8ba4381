"""Receipt lines that are sent again, corrected or disputed; all rows here are made up for the tests."""

import collections
import datetime as dt
import pathlib
import random

from pyspark.sql import functions as F

from tillsight.operators import deliveries, receipts, recommend
from tillsight.operators.pairs import pairs_within
from tillsight.plans.receipts import merge_exports, read_lines, run_store_hours
from tillsight.sources.tables import DELIVERED_FILES, PRODUCTS, RECEIPT_LINES, read_table

NOON = dt.datetime(1999, 1, 1, 12, 30)


def exported(spark, *rows):
    """Lines of (receipt, line, product, quantity, night), all sold in store 1 at half past noon."""
    return spark.createDataFrame(
        [(r, n, 1, None, p, q, NOON, NOON + dt.timedelta(days=night)) for r, n, p, q, night in rows], RECEIPT_LINES)


FIRST = [(1, 1, 5, 2, 1), (1, 1, 5, 2, 1), (1, 2, 6, 1, 1), (2, 1, 5, 3, 1), (3, 1, 6, 1, 1), (3, 1, 6, None, 1)]
SECOND = [(1, 2, 6, 4, 2), (2, 1, 5, 0, 2)]


def test_latest_export_counts_in_any_order(spark, scratch):
    loads = {"first": exported(spark, *FIRST), "second": exported(spark, *SECOND)}
    for name, order in {"a": ["first", "second"], "b": ["second", "first", "second"]}.items():
        for load in order:
            merge_exports(loads[load], f"{scratch}/{name}", size=2)
        lines = read_lines(spark, f"{scratch}/{name}")
        rows = receipts.agreed_lines(lines).collect()
        assert sorted((r.receipt_id, r.line_no, r.quantity) for r in rows) == [(1, 1, 2), (1, 2, 4), (2, 1, 0)]
        assert [r.receipt_id for r in receipts.disputed_lines(lines).collect()] == [3]


def files(folder):
    return {str(f.relative_to(folder)) for f in pathlib.Path(folder).rglob("*.parquet")}


def test_a_night_rewrites_only_the_blocks_it_touches(spark, small_dir, scratch):
    exports = read_table(spark, small_dir, "receipt_lines")
    merge_exports(exports.where("receipt_id < 390"), scratch, size=10)
    before = files(scratch)
    touched = merge_exports(exports.where("receipt_id between 388 and 395"), scratch, size=10)
    assert touched == [38, 39] and len(before) >= 39
    assert {f for f in before if "block=38" not in f} == {f for f in files(scratch) if "block=38" not in f and "block=39" not in f}
    whole = receipts.latest_states(receipts.line_states(exports.where("receipt_id <= 395")))
    assert sorted(map(str, read_lines(spark, scratch).collect())) == sorted(map(str, whole.select(read_lines(spark, scratch).columns).collect()))


def test_a_block_whose_lines_are_all_disputed_loses_its_hours(spark, scratch):
    products = spark.createDataFrame([], PRODUCTS)
    for rows, hours in (([(1, 1, 5, 2, 1)], 1), ([(1, 1, 5, 3, 2), (1, 1, 5, 4, 2)], 0)):
        exported(spark, *rows).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        assert run_store_hours(spark, f"{scratch}/landing", products, f"{scratch}/job").count() == hours


def test_store_hours_follow_corrections_across_a_restart(spark, scratch):
    products = spark.createDataFrame(
        [(5, "b", "n", 1, 2.0, 1.0, 1.0, 0, 0), (5, "b", "n", 1, 2.0, 1.0, 1.0, 0, 0), (6, "b", "m", 1, 10.0, 1.0, 1.0, 0, 0)],
        PRODUCTS)
    hour = dt.datetime(1999, 1, 1, 12)
    found = []
    for rows in (FIRST, SECOND, []):
        if rows:
            exported(spark, *rows).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        hours = run_store_hours(spark, f"{scratch}/landing", products, f"{scratch}/job").collect()
        found.append([tuple(r) for r in hours])
    assert found == [[(1, hour, 2, 6, 20.0)], [(1, hour, 1, 6, 44.0)], [(1, hour, 1, 6, 44.0)]]


def test_delivered_files_are_bound_by_heading_or_rejected(spark):
    good = "\r\n Quantity*,STORE_ID,Product Id,Transaction date,note\r\n2, 7 ,x,1/2/1999,\r\n\r\n1,2\r\nTotal,,,,\r\n"
    files = spark.createDataFrame([
        (1, NOON, good), (2, NOON, " \n"), (3, NOON, "quantity,store_id,product_id\n1,2,3"),
        (4, NOON, "quantity,Quantity,store_id,product_id,transaction_date\n1,1,2,3,1/1/1999"),
    ], DELIVERED_FILES)
    opened = deliveries.opened_files(files)
    lines = deliveries.delivered_lines(opened)
    assert sorted(map(tuple, deliveries.sales_lines(lines).collect())) == [
        (1, 3, dt.date(1999, 1, 2), None, None, 7, 2), (1, 6, None, None, None, None, None)]
    rejected = {(r.file_id, r.line_no, r.reason) for r in deliveries.rejects(opened, lines).collect()}
    assert rejected == {(1, 5, "wrong number of fields"), (2, None, "no header"), (3, None, "missing heading"),
                        (4, None, "repeated heading")}


def test_recommendations_are_new_complete_and_follow_tastes(spark):
    # Customers 0 to 19 buy even products, 20 to 39 odd ones; each lacks one of their kind.
    bought = [(c, p) for c in range(40) for p in range(24) if p % 2 == c // 20 and p // 2 != c % 12]
    held = spark.createDataFrame(bought, "customer_id bigint, product_id bigint")
    rows = recommend.recommend(held, recommend.best_sellers(held)).collect()
    assert len(rows) == 400 and not {(r.customer_id, r.product_id) for r in rows} & set(bought)
    assert all(r.product_id % 2 == r.customer_id // 20 for r in rows if r.rank == 1)
    for c in range(40):
        mine = sorted((r for r in rows if r.customer_id == c), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 11)) and len({r.product_id for r in mine}) == 10
        assert all(a.score >= b.score for a, b in zip(mine, mine[1:]))


def test_recommendations_stop_where_the_catalogue_ends(spark):
    held = spark.createDataFrame([(1, 1), (1, 2), (2, 1)], "customer_id bigint, product_id bigint")
    rows = recommend.recommend(held, recommend.best_sellers(held)).collect()
    assert [(r.customer_id, r.rank, r.product_id) for r in rows] == [(2, 1, 2)]


def plain_offers(bought, most):
    """(customer, rank) -> (product, score) by plain sums over all products."""
    mine, buyers = collections.defaultdict(set), collections.Counter(p for _, p in bought)
    for c, p in bought:
        mine[c].add(p)
    shared = collections.Counter()
    for own in mine.values():
        for p in own:
            for q in own - {p}:
                shared[p, q] += 1 / (len(own) + 1)
    order, out = sorted(buyers, key=lambda p: (-buyers[p], p)), {}
    for c, own in mine.items():
        score = {q: round(sum(round(shared[p, q] / buyers[p] ** 0.5, 12) for p in own), 9) for q in order if q not in own}
        for rank, q in enumerate(sorted(score, key=lambda q: (-score[q], order.index(q)))[:most], 1):
            out[c, rank] = (q, score[q])
    return out


def test_offers_equal_a_plain_sum_over_all_products(spark):
    rng = random.Random(2)
    bought = sorted({(c, min(int(rng.paretovariate(0.6)), 180)) for c in range(60) for _ in range(12)} | {(99, p) for p in range(5, 160)})
    held = spark.createDataFrame(bought, "customer_id bigint, product_id bigint")
    want = plain_offers(bought, 10)
    for sizes in ((1024, 20_000), (50, 13)):  # one task, and many
        found = recommend.recommend(held, recommend.best_sellers(held), 10, *sizes).collect()
        got = {(r.customer_id, r.rank): (r.product_id, r.score) for r in found}
        assert set(got) == set(want)
        assert all(abs(got[k][1] - want[k][1]) < 1e-6 for k in want)
        assert sum(got[k][0] != want[k][0] for k in want) <= len(want) // 100  # scores equal but for rounding may swap


def test_likeness_moves_as_one_row_per_product_and_part(spark):
    # Three customers, one of them in a task of its own; places 1 to 5, two offers a part.
    owned = spark.createDataFrame([(c // 2, part, places) for c, places in enumerate([[1, 2, 3], [1, 2], [2, 5, 4]]) for part in range(3)],
                                  "deal int, part int, places array<int>")
    ranking = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (4, 1), (5, 1)], "place int, buyers long")
    rows = recommend.similar_products(owned, ranking, 5, 2).collect()
    found = {(r.place, r.part): r.likeness for r in rows}
    assert len(rows) == len(found) <= 15
    assert found[1, 0][1] == round((1 / 4 + 1 / 3) / 2 ** 0.5, 12) and found[2, 2] == [round(1 / 4 / 3 ** 0.5, 12)]


def test_a_large_group_is_spread_over_tasks(spark):
    rows = [(1, k) for k in range(2000)] + [(2, k) for k in range(5)] + [(3, 7)]
    found = pairs_within(spark.createDataFrame(rows, "g int, item int"), "g", "item", most=100)
    counts = {r.g: (r["count"], r.pairs) for r in found.groupBy("g").agg(F.count("*").alias("count"), F.count_distinct("item", "other").alias("pairs")).collect()}
    assert counts == {1: (2000 * 1999,) * 2, 2: (20, 20)}
