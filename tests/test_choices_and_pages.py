"""Filter choices answered from a summary, and rows numbered in ranges."""

import random

import pytest
from pyspark.sql import functions as F

from tillsight.operators import ranking
from tillsight.operators.filters import Slice
from tillsight.plans.fact import  sales_lines
from tillsight.sources.tables import EXTRACT_TABLES, read_tables

VIEWS = [
    Slice(), Slice(years=[1997, 1998]), Slice(years=[1998], regions=["Southwest", "Northeast", "Unknown"], genders=["F"]),
    Slice(educations=["Partial High School"], occupations=["Sales", "Teaching"], genders=["M", "Unknown"]), Slice(regions=["nowhere"]),
]


def choices_of(spark, views):
    rows = [(k, {"year": [str(y) for y in v.years], "sales_region": list(v.regions), "gender": list(v.genders),
                 "education": list(v.educations), "occupation": list(v.occupations)}) for k, v in enumerate(views)]
    return spark.createDataFrame(rows, "choice int, filters map<string, array<string>>")


def test_a_far_page_of_the_sales_lines(spark, small_dir):
    lines = sales_lines(read_tables(spark, small_dir, EXTRACT_TABLES)).select("posted_at", "store_id", "product_id", "quantity")
    order = [F.col(c).asc_nulls_first() for c in lines.columns]
    page = ranking.sort_page(lines, order, 400, 15).collect()
    want = sorted(map(tuple, lines.collect()), key=lambda r: [(v is not None, v or 0) if k else v for k, v in enumerate(r)])[6000:6015]
    assert sorted((r.position, *tuple(r)[:4]) for r in page) == [(6001 + k, *r) for k, r in enumerate(want)]


@pytest.mark.parametrize("count", [0, 1, 500])
def test_numbers_and_running_totals_in_ranges(spark, count):
    rng = random.Random(count)
    rows = [(rng.choice([None, *range(9)]), rng.choice([None, 1, -2, 7])) for _ in range(count)]
    df = spark.createDataFrame(rows, "a int, b int").repartition(5)
    found = ranking.number_rows(df, [F.desc_nulls_last("a"), F.asc_nulls_first("b")], "no", {"total": "b"}).orderBy("no").collect()
    want, total = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1] is not None, r[1] or 0)), 0
    for k, ((a, b), r) in enumerate(zip(want, found, strict=True), 1):
        total += b or 0
        assert (r.no, r.a, r.b, r.total) == (k, a, b, total)
