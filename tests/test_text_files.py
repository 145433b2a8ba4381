"""CSV extracts: binding by header name, kept white space, NULLs and failures."""

import datetime as dt

import pytest

from tillsight.plans.text_extracts import read_extract_columns, read_text_extracts
from tillsight.sources.tables import TRANSACTIONS
from tillsight.sources.text_files import read_csv, write_csv


def lines(spark, order):
    rows = [(" 1/2/1997", 5, 7, 9, 2, dt.datetime(1997, 1, 2, 10, 0, 0, 123456)),
            ("a,b \"quoted\"", None, 7, 9, None, dt.datetime(1997, 1, 3, 11)),
            (None, 6, None, 3, 1, dt.datetime(1997, 1, 4, 12))]
    df = spark.createDataFrame(rows, TRANSACTIONS)
    return df.select(*order)


def test_extracts_bind_by_header_name(spark, scratch):
    a = lines(spark, ["transaction_date", "product_id", "customer_id", "store_id", "quantity",
                      "posted_at"])
    b = lines(spark, ["store_id", "customer_id", "product_id", "transaction_date", "quantity",
                      "posted_at"])
    write_csv(a, f"{scratch}/a")
    write_csv(b, f"{scratch}/b")
    got = read_text_extracts(spark, {1997: f"{scratch}/a", 1998: f"{scratch}/b"})
    rows = sorted(map(tuple, got.collect()), key=repr)
    want = sorted([tuple(r) + (y,) for y in (1997, 1998) for r in a.collect()], key=repr)
    assert rows == want


def test_projected_read_and_missing_column(spark, scratch):
    write_csv(lines(spark, TRANSACTIONS.fieldNames()), f"{scratch}/x")
    got = read_extract_columns(spark, f"{scratch}/x", ["quantity", "store_id"])
    assert got.columns == ["quantity", "store_id"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([(2, 9), (None, 9), (1, 3)], key=repr)
    with pytest.raises(ValueError, match="stock_date"):
        read_extract_columns(spark, f"{scratch}/x", ["quantity", "stock_date"])


def test_malformed_record_fails(spark, scratch):
    path = f"{scratch}/bad"
    # A made-up file whose second record has a word where a number belongs.
    spark.createDataFrame([("transaction_date,product_id,customer_id,store_id,quantity,posted_at",),
                           ("1/2/1997,1,2,3,4,1997-01-02T10:00:00.000000Z",),
                           ("1/2/1997,one,2,3,4,1997-01-02T10:00:00.000000Z",)],
                          "value string").coalesce(1).write.text(path)
    with pytest.raises(Exception):
        read_csv(spark, path, TRANSACTIONS).collect()


def test_inferred_types_without_a_schema(spark, scratch):
    write_csv(lines(spark, TRANSACTIONS.fieldNames()), f"{scratch}/i")
    df = read_csv(spark, f"{scratch}/i")
    assert dict(df.dtypes)["product_id"] == "int"


def test_doubled_quotes_read_back(spark, scratch):
    path = f"{scratch}/quotes"
    # A made-up file in the common CSV style, with a quote doubled inside a field.
    spark.createDataFrame([("transaction_date,product_id,customer_id,store_id,quantity,posted_at",),
                           ('"say ""hi"", ok",1,2,3,4,1997-01-02T10:00:00.000000Z',)],
                          "value string").coalesce(1).write.text(path)
    row = read_csv(spark, path, TRANSACTIONS).first()
    assert row.transaction_date == 'say "hi", ok' and row.quantity == 4


def test_messy_headers_normalized_before_binding(spark, scratch):
    path = f"{scratch}/messy"
    # A made-up file with loosely written headers in another column order.
    spark.createDataFrame([(" Store ID ,Quantity,Transaction Date,Product ID,Customer ID,Posted At",),
                           ("3,4,1/2/1997,1,2,1997-01-02T10:00:00.000000Z",)],
                          "value string").coalesce(1).write.text(path)
    row = read_csv(spark, path, TRANSACTIONS, normalize_headers=True).first()
    assert (row.store_id, row.quantity, row.transaction_date, row.product_id,
            row.customer_id) == (3, 4, "1/2/1997", 1, 2)


def test_colliding_headers_raise(spark, scratch):
    path = f"{scratch}/clash"
    # A made-up header where two names normalize to the same word.
    spark.createDataFrame([("Store ID,store_id ",), ("1,2",)], "value string").coalesce(1).write.text(path)
    with pytest.raises(ValueError, match="store_id"):
        read_csv(spark, path, TRANSACTIONS, normalize_headers=True)
