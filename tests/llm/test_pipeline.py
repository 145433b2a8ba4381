import os
import random

import pytest

import corpus_pipeline as pipeline
from tests.llm.conftest import made_text

POLISH = "nie jest to się na przez który dla czy być tak jak ale więc może został bardzo można tylko przed wszystkich".split()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def with_rows(docs, texts):
    """The documents and new ones with ids from 1,000,001."""
    rows = [(1_000_001 + k, t, None, "made up", 0) for k, t in enumerate(texts)]
    return docs.unionByName(docs.sparkSession.createDataFrame(rows, docs.schema))


def ids(docs):
    return {r.doc_id for r in docs.select("doc_id").collect()}


def test_unknown_languages_go_and_known_ones_stay(spark, folder):
    docs, rng = spark.read.parquet(f"{folder}/documents.parquet"), random.Random(3)
    foreign = [" ".join(rng.choices(POLISH, k=150)) for _ in range(20)]
    known = ids(docs.where("text rlike '[a-z]{2}'"))
    kept = ids(pipeline.keep_known_languages(spark, with_rows(docs, [*foreign, None, "", "12 !"]), folder))
    assert len({k for k in kept if 1_000_000 < k <= 1_000_020}) <= 10 and not {k for k in kept if k > 1_000_020}
    assert len(known & kept) >= 0.995 * len(known)


def test_low_quality_goes(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    kept = ids(pipeline.keep_good_texts(spark, docs, folder))
    shares = [sum(k in kept for k in good if good[k] == label) / sum(v == label for v in good.values()) for label in (0, 1)]
    assert shares[0] < 0.1 and shares[1] > 0.98


def test_copies_and_benchmark_passages_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    item = max((r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()), key=lambda t: len(t or ""))
    long = made_text(1, 500)
    rows = with_rows(docs, [long, long, f"{made_text(2)} {item} {made_text(3)}", made_text(4), None])
    assert ids(pipeline.keep_one_of_near_copies(spark, rows, folder)) == {1_000_001, 1_000_003, 1_000_004, 1_000_005}
    assert ids(pipeline.keep_clear_of_benchmark(spark, rows, folder)) == {1_000_001, 1_000_002, 1_000_004, 1_000_005}


def test_every_stage_takes_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
