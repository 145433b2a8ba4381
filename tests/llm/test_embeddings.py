import numpy as np
import pytest
from pyspark.sql import functions as F

from tillsight.llm import embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, links string"


def plain_links(rows, least):
    """vec_id -> (links, smallest reachable id), by comparing all pairs."""
    ids, good = [r[0] for r in rows], []
    for k, (_, v, label, _) in enumerate(rows):
        if label is not None and v and None not in v and np.isfinite(v).all() and np.any(np.float32(v)):
            good.append((k, np.float32(v).astype(float), label))
    links = {k: set() for k in range(len(rows))}
    for p, (i, x, a) in enumerate(good):
        for j, y, b in good[p + 1 :]:
            if a == b and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= least:
                links[i].add(j)
                links[j].add(i)
    out = {}
    for k in links:
        seen, todo = {k}, [k]
        while todo:
            todo += (new := links[todo.pop()] - seen)
            seen |= new
        out[ids[k]] = (len(links[k]), min(ids[s] for s in seen))
    return out


@pytest.fixture()
def vectors():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 24)) * np.linspace(3, 0.1, 24)
    rows = [(centres[k % 6] + rng.normal(size=24) * (0.02, 0.2, 0.45)[k % 3]).tolist() for k in range(150)]
    chain = [[float(np.cos(0.3 * k)), float(np.sin(0.3 * k)), *[0.0] * 22] for k in range(12)]  # each is close to the next only
    odd = [None, [], [0.0] * 24, [1.0, None, *[0.0] * 22], [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0], [2.0, 4.0], [1e-30] * 24, [1e30] * 24]
    rows = [*rows, *chain, *odd, *[rows[0]] * 40, [-0.0, 1.0], [0.0, 1.0]]
    return [(1000 - k, v, None if k % 31 == 30 else k % 2, "x") for k, v in enumerate(rows)]


@pytest.mark.parametrize(("numbers", "block"), [(1 << 18, 512), (24 * 20, 7)])
def test_links_equal_all_pairs(spark, vectors, monkeypatch, numbers, block):
    monkeypatch.setattr(embeddings, "TILE_NUMBERS", numbers)  # one tile, and many
    monkeypatch.setattr(embeddings, "BLOCK", block)
    found = embeddings.link_embeddings(spark.createDataFrame(vectors, SCHEMA), 0.93).collect()
    want = plain_links(vectors, 0.93)
    assert len(found) == len(vectors)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_rows_without_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, [1.0], 1, ""), (5, [1.0], 1, ""), (7, [2.0], 1, "")], SCHEMA)
    found = sorted((tuple(r) for r in embeddings.link_embeddings(rows).collect()), key=str)
    assert found == [(5, 1, 5, True), (7, 1, 5, False), (None, 0, None, True)]
    assert embeddings.link_embeddings(rows.limit(0)).count() == 0


def test_a_tile_is_compared_with_itself_in_any_order_of_its_rows(spark):
    rows = [(n, 1, [1.0, x], (1, 2, 0)) for n, x in enumerate([0.0, 0.1, 5.0, 0.2, 9.0])]
    schema = "node long, copies long, embedding array<float>, tile_key struct<label int, dims int, tile int>"
    orders = [spark.createDataFrame(r, schema).coalesce(1) for r in (rows, rows[::-1])]

    class Tiles:
        """One table whose rows come in another order each time that it is joined."""

        def join(self, *args):
            return orders.pop().join(*args)

    pairs = F.broadcast(orders[0].select(F.col("tile_key").alias("a"), F.col("tile_key").alias("b")).limit(1))
    found = embeddings.tile_links(pairs, Tiles(), {}, 0.93).collect()
    assert {r.node: r.links for r in found} == {0: 2, 1: 2, 3: 2, 2: 1, 4: 1}
