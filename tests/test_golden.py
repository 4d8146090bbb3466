"""Hand-worked address histories, one per rule of the benchmark.

All rows are made up for the test.  Each case is an address whose paon is
the case number; unless a case says otherwise the postcode is LS1 1AA, the
property detached and not a new build, and a bare year means 15 June.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from repsales.functions.columns import SALE_COLUMNS
from repsales.plans.benchmark import BenchmarkOptions, benchmark_from_sales

A0 = ("A", "2005-06-15", 100000)


def _sale(case, cat, date, price, postcode="LS1 1AA", ptype="D", new_build="N", saon=""):
    return (
        f"{{{case:010d}-{cat}{date}}}",
        price,
        f"{date} 00:00",
        postcode,
        ptype,
        new_build,
        "F",
        str(case),
        saon,
        "MILL ROAD",
        "",
        "TOWN",
        "DISTRICT",
        "COUNTY",
        cat,
        "A",
    )


def _year(y):
    return f"{y}-06-15"


def golden_sales():
    rows = []

    def pair(case, b_date, b_price, **kw):
        rows.append(_sale(case, *A0, **kw))
        rows.append(_sale(case, "B", b_date, b_price, **kw))

    pair(1, _year(2016), 150000)
    pair(2, _year(2016), 180000, postcode="CF1 1AA", ptype="T")
    rows.append(_sale(3, *A0, postcode="AB1 1AA", ptype="S", new_build="Y"))
    rows.append(_sale(3, "B", _year(2016), 120000, postcode="AB1 1AA", ptype="S"))
    pair(4, _year(2016), 126000, postcode="CF1 1AA", ptype="F")
    pair(5, _year(2016), 200000)
    rows += [_sale(6, "A", "2015-03-10", 100000), _sale(6, "B", "2016-04-09", 90000)]
    rows += [_sale(7, "A", "2015-01-30", 100000), _sale(7, "B", "2016-02-29", 90000)]
    pair(8, "2013-09-30", 100000)
    pair(9, "2013-10-01", 100000)
    pair(10, _year(2016), 10000)
    pair(11, _year(2016), 150000, postcode="B1 1AA")
    pair(12, _year(2016), 150000, ptype="O")
    pair(13, _year(2016), 150000, saon=None)
    rows += [_sale(14, "A", _year(1995), 100000), _sale(14, "B", _year(2016), 150000)]
    rows += [
        _sale(15, *A0),
        _sale(15, "B", _year(2011), 90000),
        _sale(15, "A", _year(2012), 10000),
        _sale(15, "B", _year(2016), 15000),
    ]
    rows += [
        _sale(16, "A", _year(2000), 50000),
        _sale(16, *A0),
        _sale(16, "B", _year(2016), 100000),
        _sale(16, "B", _year(2018), 90000),
    ]
    pair(17, _year(2016), 150000, postcode="BT1 1AA")
    rows.append(_sale(18, "B", _year(2016), 150000))
    pair(19, "2020-01-15", 150000)
    return rows


def _levels(year):
    if year <= 2009:
        return (100.0, 100.0, 100.0, 100.0, 100.0, 80.0)
    if year <= 2014:
        return (125.0,) * 6
    return (190.0, 200.0, 160.0, 150.0, 140.0, 250.0)


def golden_index(spark):
    rows = []
    for region in ["england", "wales", "scotland", "united-kingdom"]:
        for y in range(1996, 2020):
            for m in range(1, 13):
                rows.append((dt.date(y, m, 1), region, *_levels(y)))
    schema = (
        "date date, region string, hpi double, hpi_detached double, hpi_semidetached double, "
        "hpi_terraced double, hpi_flatmaisonette double, hpi_newbuild double"
    )
    return spark.createDataFrame(rows, schema)


def golden_lookup(spark):
    rows = [("ab", "scotland"), ("cf", "wales"), ("ls", "england"), ("b", "england"), ("bt", "northern ireland")]
    return spark.createDataFrame(rows, "postcode_area string, country string")


@pytest.fixture(scope="module")
def golden(spark):
    schema = ", ".join(f"{c} {'bigint' if c == 'price' else 'string'}" for c in SALE_COLUMNS)
    sales = spark.createDataFrame(golden_sales(), schema)
    return sales, golden_index(spark), golden_lookup(spark)


def test_golden_rows(golden):
    assert golden[0].count() == 41


def test_summary(golden):
    result = benchmark_from_sales(*golden)
    got = {r.region: (round(r.fsd, 6), round(r.fsd_conservative, 6)) for r in result.summary.collect()}
    assert got == {"england": (0.26, 0.31), "scotland": (0.4, 0.45), "wales": (0.1, 0.15)}


def test_detail(golden):
    detail = benchmark_from_sales(*golden).detail
    got = {int(r.full_address.split(",")[0]): round(r.fsd, 6) for r in detail.collect()}
    assert got == {1: 0.25, 2: -0.2, 3: 0.4, 4: 0.1, 5: 0.0, 7: 0.1, 9: 0.2, 15: 0.25, 16: 0.5}
    row15 = detail.where(F.col("full_address").startswith("15,")).first()
    assert row15.price_lag == pytest.approx(20000.0)


def test_conservative_is_discount_plus_margin(golden):
    detail = benchmark_from_sales(*golden).detail
    for r in detail.collect():
        assert r.fsd_conservative - r.fsd == pytest.approx(0.05)


def test_aligned_pairs(golden):
    result = benchmark_from_sales(*golden, BenchmarkOptions(aligned_pairs=True))
    got = {r.region: round(r.fsd, 6) for r in result.summary.collect()}
    assert got["england"] == 0.2625


def test_chunked_sequencing_gives_the_same_detail(golden):
    sales, index, lookup = golden
    plain = {tuple(r) for r in benchmark_from_sales(sales, index, lookup).detail.collect()}
    from repsales.operators import sequence

    saved = sequence.HOT_ENTITY_ROWS, sequence.HOT_SAMPLE_FRACTION
    try:
        sequence.HOT_ENTITY_ROWS, sequence.HOT_SAMPLE_FRACTION = 3, 1.0
        chunked = {tuple(r) for r in benchmark_from_sales(sales, index, lookup).detail.collect()}
    finally:
        sequence.HOT_ENTITY_ROWS, sequence.HOT_SAMPLE_FRACTION = saved
    assert chunked == plain


def test_repeated_dimension_key_fails(golden):
    sales, index, lookup = golden
    doubled = lookup.unionByName(lookup.where("postcode_area = 'ls'"))
    with pytest.raises(ValueError, match="lookup:ls"):
        benchmark_from_sales(sales, index, doubled)


def test_hot_detection_finds_large_addresses(golden):
    from repsales.operators import sales as S
    from repsales.operators.sequence import hot_entities

    cleaned = S.clean_sales(golden[0]).where(F.col("full_address").isNotNull())
    hot = hot_entities(cleaned, "full_address", threshold=6, fraction=1.0)
    assert sorted(int(a.split(",")[0]) for a in hot) == [15, 16]
