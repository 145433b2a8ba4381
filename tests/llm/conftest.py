import random

import pytest

def made_text(seed, count=60):
    """Invented words, drawn by the seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(["ta", "re", "mi", "so", "lu", "ke", "no"], k=3)) for _ in range(count))


@pytest.fixture()
def texts(spark):
    """Makes a table of documents from texts; `score` and `_x` are columns that operators could clash with."""

    def make(rows, schema="doc_id long, text string, score string, _x int"):
        return spark.createDataFrame([(k, t, "kept", k) for k, t in enumerate(rows)], schema)

    return make


ODD = [None, "", " \n\t ", "a", "!!! ???", "a", "long " * 30_000, "x" * 50_000]
