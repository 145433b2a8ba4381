"""Written tables: exactly-once merges, per-extract reloads and JSON export."""

import datetime as dt
import glob
import json
import os
import re
from dataclasses import replace

from pyspark.sql import functions as F

from tillsight.operators import ranking
from tillsight.plans.fact import fact_from

from tests.edge_tables import edge_tables


def test_export_keeps_null_fields(spark, scratch):
    tables = edge_tables(spark)
    fact = fact_from(tables).withColumn("product_brand", F.when(
        F.col("product_name") == "Tea", F.lit(None)).otherwise(F.col("product_brand")))
    ranking.top_products(fact).coalesce(1).write.option("ignoreNullFields", "false").json(
        f"{scratch}/json")
    records = [json.loads(line) for f in glob.glob(f"{scratch}/json/*.json")
               for line in open(f)]
    assert len(records) == 3
    assert all(set(r) == {"rank", "product_name", "product_brand", "sales", "profit", "quantity"}
               for r in records)
    assert any(r["product_brand"] is None for r in records)
    assert os.path.isdir(f"{scratch}/json")
