"""Returns, shelves, restated months and the sales history on rows made up for the tests."""

import datetime as dt

from tillsight.operators.restatements import restated_sales
from tillsight.operators.shelves import empty_shelves, traced_returns
from tillsight.plans.history import build_sales_history
from tillsight.sources.tables import PRODUCTS, RECEIPT_LINES

JAN = dt.date(1998, 1, 1)
LINES = "transaction_date date, store_id bigint, product_id bigint, quantity bigint"
RETURNS = "return_date date, store_id bigint, product_id bigint, quantity bigint"


def day(n):
    return JAN + dt.timedelta(days=n)


def test_returns_find_their_latest_sale(spark):
    lines = spark.createDataFrame([(day(0), 1, 5, 2), (day(3), 1, 5, 1), (day(3), 1, 5, None), (day(9), 1, 5, 9),
                                   (None, 1, 5, 9), (day(0), 2, 5, 9)], LINES)
    returns = spark.createDataFrame([(day(3), 1, 5, 2), (day(4), 1, 5, 1), (day(4), 1, 5, 1), (day(4), 1, 6, 1),
                                     (None, 1, 5, 1), (day(4), None, 5, 1)], RETURNS)
    found = sorted((str(r.return_date), str(r.store_id), r.product_id, r.last_sale_date, r.days_since_sale, r.units_sold,
                    r.units_returned, r.covered) for r in traced_returns(returns, lines).collect())
    assert found == sorted([
        (str(day(3)), "1", 5, day(3), 0, 3, 2, True),
        (str(day(4)), "1", 5, day(3), 1, 3, 4, False), (str(day(4)), "1", 5, day(3), 1, 3, 4, False),
        (str(day(4)), "1", 6, None, None, 0, 1, False),
        ("None", "1", 5, None, None, None, None, None), (str(day(4)), "None", 5, None, None, None, None, None)])


def test_empty_shelf_counts_trading_days_only(spark):
    """Product 5 sells daily but for a spell of five trading days, within which the store was shut for two days."""
    shut, gone = {22, 23}, range(20, 27)
    rows = [(day(n), 1, 7, 1) for n in range(60) if n not in shut] + [(day(n), 1, 5, 1) for n in range(60) if n not in gone]
    spells = empty_shelves(spark.createDataFrame(rows + rows, LINES)).collect()
    assert [tuple(r)[:5] for r in spells] == [(1, 5, day(20), day(26), 5)]
    assert abs(spells[0].chance - (5 / 58) ** 5) < 1e-12
    assert empty_shelves(spark.createDataFrame([], LINES)).count() == 0


def test_later_exports_never_change_what_was_known(spark):
    def export(line, quantity, *when):
        return (1, line, 1, None, 5, quantity, dt.datetime(1999, 1, 5, 12), dt.datetime(1999, *when, 12))

    products = spark.createDataFrame([(5, "b", "n", 1, 2.0, 1.0, 1.0, 0, 0)] * 2, PRODUCTS)
    rows = [export(1, 3, 1, 6), export(2, 1, 1, 6), export(1, 4, 2, 7), export(2, 5, 3, 8), export(2, 6, 3, 8), export(2, 1, 5, 9)]
    want = [8.0, 10.0, 8.0, 8.0, 10.0]  # corrected, then disputed, unchanged for a month, then settled
    for known, months in ((rows[:2], 1), (rows[:3], 2), (rows, 5)):
        found = sorted(restated_sales(spark.createDataFrame(known, RECEIPT_LINES), products).collect())
        assert [r.as_of for r in found] == [dt.date(1999, 2 + m, 1) for m in range(months)]
        assert [r.sales for r in found] == want[:months]
        assert [r.previous_sales for r in found] == [None, *want][:months]
