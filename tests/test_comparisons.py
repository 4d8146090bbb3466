"""Forced sale prices beside nearby sales, ordinary resales and earlier years: against SQL and worked by hand."""

import datetime as dt

import pytest

from compare import assert_same_rows
from repsales.functions.columns import SALE_COLUMNS
from repsales.operators import ranking
from repsales.plans import comparisons, comparisons_sql

CASES = {
    "comparable_sales_discount": (comparisons.comparable_sales_discount, comparisons_sql.COMPARABLE_SALES_DISCOUNT_SQL),
    "discount_against_standard_resales": (
        comparisons.discount_against_standard_resales, comparisons_sql.DISCOUNT_AGAINST_STANDARD_RESALES_SQL,
    ),
    "forced_sale_price_backtest": (comparisons.forced_sale_price_backtest, comparisons_sql.FORCED_SALE_PRICE_BACKTEST_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_matches_sql(spark, name, table, request):
    data_dir = request.getfixturevalue(table)
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def _sale(number, category, date, price, kind="D", district="LEEDS", county="YORKS"):
    return (f"{{{number}}}", price, f"{date} 00:00", "LS1 1AA", kind, "N", "F", str(number), "", "MILL ROAD", "", "LEEDS", district, county, category, "A")


def test_comparables_are_standard_sales_of_the_year_before(spark, tmp_path):
    """Rows made up for the test."""
    sales = [
        _sale(1, "B", "2016-06-30", 80000),
        _sale(2, "A", "2015-06-01", 90000),  # first day that counts
        _sale(3, "A", "2016-05-31", 110000),  # last day that counts
        _sale(4, "A", "2015-05-31", 1000000), _sale(5, "A", "2016-06-01", 1000000),  # too early, too late
        _sale(6, "A", "2016-01-01", 1000000, kind="S"), _sale(7, "A", "2016-01-01", 10000),  # other type, too cheap
        _sale(8, "B", "2016-01-01", 50000),  # itself forced
        _sale(9, "B", "2016-06-01", 60000, district=""), _sale(10, "A", "2016-01-01", 1000000, district=""),
        _sale(11, "A", "2016-02-01", 120000, district="Leeds"), _sale(11, "A", "2016-02-01", 120000, district="Leeds"),
        _sale(12, "B", "2013-09-30", 60000), _sale(13, "B", "2016-06-01", 60000, kind="O"),
    ]
    kinds = ", ".join(f"{c} {'long' if c == 'price' else 'string'}" for c in SALE_COLUMNS)
    spark.createDataFrame(sales, kinds).write.parquet(f"{tmp_path}/ppd_transactions.parquet")
    found = sorted(map(tuple, comparisons.comparable_sales_discount(spark, str(tmp_path)).collect()))
    assert found == [
        ("1", dt.date(2016, 6, 30), 80000, 3, 110000.0, 30000 / 110000),
        ("8", dt.date(2016, 1, 1), 50000, 2, 545000.0, 495000 / 545000),
        ("9", dt.date(2016, 6, 1), 60000, 0, None, None),
    ]


def test_prices_travel_without_the_names_of_their_area(spark, sf001, monkeypatch):
    counted, exact_median = [], ranking.exact_median
    monkeypatch.setattr(ranking, "exact_median", lambda df, *a, **k: counted.append(df) or exact_median(df, *a, **k))
    comparisons.comparable_sales_discount(spark, sf001)
    assert counted[0].columns == ["number", "price", "n"]
