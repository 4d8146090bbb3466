"""Format cases: CSV files and lines, JSON payloads, HTML tables, scalar rules.

All inputs are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from repsales.functions import columns as C
from repsales.functions.json_records import explode_records, flatten_records
from repsales.operators import dimensions as D
from repsales.operators import updates as U
from repsales.sources.sales_csv import read_sales_csv


def _line(*fields):
    return ",".join(fields)


def test_csv_keeps_empty_and_null_apart(spark, tmp_path):
    row = '"{0000000042}","150000","2016-06-15 00:00","LS1 1AA","D","N","F","12","","MILL ROAD",,"TOWN","DISTRICT","COUNTY","B","A"'
    quoted = '"{1}","1","2016-06-15 00:00","a ""q"" b","D","N","F","1","","S","","T","D","C","A","A"'
    (tmp_path / "sales.csv").write_text(row + "\n" + quoted + "\n")
    rows = read_sales_csv(spark, str(tmp_path)).orderBy("price").collect()
    assert rows[0].postcode == 'a "q" b'
    big = rows[1]
    assert big.price == 150000 and big.saon == "" and big.locality is None


def test_csv_bad_price_fails(spark, tmp_path):
    (tmp_path / "bad.csv").write_text('"{1}","zz","2016-06-15 00:00","A","D","N","F","1","","S","","T","D","C","A","A"\n')
    with pytest.raises(Exception):
        read_sales_csv(spark, str(tmp_path)).collect()


def test_update_lines_are_validated(spark):
    good = '"{X1}","100","2019-01-02 00:00","AB1 1AA","D","N","F","1","","S","","T","D","C","A","a"'
    cases = [
        (1, good, None),
        (2, good.replace('"100"', '"1O0"'), "price not an integer"),
        (3, good.replace("2019-01-02", "2019-02-30"), "transfer date not a date"),
        (4, good.rsplit(",", 1)[0], "fields: 15"),
        (5, good[:-1], "unclosed quote or bad field"),
        (6, "", "fields: 1"),
        (7, good.replace('"{X1}"', '""'), "empty id"),
        (8, good.replace('"a"', '"X"'), "unknown record status"),
        (9, good.replace('"AB1 1AA"', ""), None),
    ]
    lines = spark.createDataFrame(
        [(i, "pp-monthly-update-2019-01.csv", dt.datetime(2019, 2, 1), t) for i, t, _ in cases],
        "line_id bigint, file_name string, landed_at timestamp, line string",
    )
    got = {r.line_id: (r.reason, r.postcode, r.price) for r in U.parse_update_lines(lines).collect()}
    for i, _, reason in cases:
        assert got[i][0] == reason, i
    assert got[1][1:] == ("AB1 1AA", 100)
    assert got[9][1] is None


def _payloads(spark, *texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "payload_id bigint, payload string")


def test_payload_record_lists(spark):
    df = _payloads(spark, '[{"k":1}]', "[]", '{"e":[],"n":[1],"z":[{"k":1}],"a":[{"k":9}]}')
    recs = explode_records(df, "payload", ["payload_id"]).collect()
    by_payload = {}
    for r in recs:
        by_payload.setdefault(r.payload_id, []).append(r.record_json)
    assert by_payload[0] == ['{"k":1}']
    assert 1 not in by_payload
    assert by_payload[2] == ['{"k":1}']


@pytest.mark.parametrize("text", ["[1]", '{"o":{"l":[{"k":1}]}}'])
def test_payload_without_records_fails(spark, text):
    with pytest.raises(Exception):
        explode_records(_payloads(spark, text), "payload", ["payload_id"]).collect()


def test_flatten_record(spark):
    df = _payloads(spark, '[{"a":{"b":[1]},"one":[{"x":1}],"two":[1,2],"e":[],"o":{}}]', '[{"a_b":1,"a":{"b":2}}]')
    flat = flatten_records(explode_records(df, "payload", ["payload_id"]), ["payload_id", "record"]).collect()
    got = {(r.payload_id, r.key): r.value_json for r in flat}
    assert got == {(0, "a_b"): "1", (0, "one_x"): "1", (0, "two"): "[1,2]", (0, "e"): "[]", (1, "a_b"): "2"}


def test_flatten_follows_any_depth(spark):
    text = r'"brackets }]{[ and \" stay text"'
    for level in reversed(range(30)):
        text = f'{{"k{level}":{text}}}'
    df = _payloads(spark, f"[{text}]", '[{"flat":[[[7]]]}]', "[{}]")
    flat = flatten_records(explode_records(df, "payload", ["payload_id"]), ["payload_id", "record"]).collect()
    got = {(r.payload_id, r.key): r.value_json for r in flat}
    assert got == {
        (0, "_".join(f"k{level}" for level in range(30))): r'"brackets }]{[ and \" stay text"',
        (1, "flat"): "7",
    }


def test_first_html_table_cells(spark):
    html = (
        "<p>intro<br><table class='t'>\n<tr><th>Postcode area</th><th>Postcode area name</th><th>Country</th></tr>"
        "<tr><td> <b>AB</b> </td><td>Ash &amp; Elm<br>(part)</td><td>Scotland</td></tr>"
        "<tr><td>b</td><td>&#233;t&#xE9;</td><td> England\n</td></tr></table>"
        "<table><tr><td>zz</td><td>n</td><td>x</td></tr></table>"
    )
    fetched = dt.datetime(2025, 1, 1)
    pages = spark.createDataFrame(
        [
            (1, "https://postcodes.example.test/uk-postcode-areas.html", fetched, html),
            (2, "https://x.test/none", fetched, "<p>none</p>"),
        ],
        "page_id bigint, url string, fetched_at timestamp, html string",
    )
    cells = {(r.row, r.col): r.text for r in D.first_table_cells(pages).collect()}
    assert cells[(1, 0)] == "AB" and cells[(1, 1)] == "Ash & Elm(part)" and cells[(2, 1)] == "été"
    lookup = {r.postcode_area: r.country for r in D.prepare_postcode_lookup(pages).collect()}
    assert lookup == {"ab": "scotland", "b": "england"}


def test_lookup_page_without_table_fails(spark):
    pages = spark.createDataFrame(
        [(1, "https://postcodes.example.test/uk-postcode-areas.html", dt.datetime(2025, 1, 1), "<p>no table</p>")],
        "page_id bigint, url string, fetched_at timestamp, html string",
    )
    with pytest.raises(Exception):
        D.prepare_postcode_lookup(pages).collect()


def test_scalar_rules(spark):
    df = spark.createDataFrame(
        [("{{A}}", "z", None, dt.date(2015, 1, 30), dt.date(2016, 2, 29)),
         ("B}", "D", "y", dt.date(2015, 3, 10), dt.date(2016, 4, 9))],
        "id string, code string, nb string, a date, b date",
    )
    rows = df.select(
        C.strip_id_braces("id").alias("id"),
        C.decode_property_type(F.lower("code")).alias("t"),
        C.new_build_flag("nb").alias("nb"),
        C.whole_months_between("a", "b").alias("m"),
    ).collect()
    assert (rows[0].id, rows[0].t, rows[0].nb, rows[0].m) == ("{A}", None, None, 13)
    assert (rows[1].id, rows[1].t, rows[1].nb, rows[1].m) == ("B", "detached", True, 12)


def test_index_slice_rejects_reversed_range(spark):
    index = spark.createDataFrame([(dt.date(2005, 1, 1), "england")], "date date, region string")
    with pytest.raises(ValueError):
        D.slice_index(index, "2010-01-01", "2009-01-01")


def test_latest_fetch_of_the_lookup_page_is_read(spark):
    url = "https://postcodes.example.test/uk-postcode-areas.html"
    table = "<table><tr><th>Postcode area</th><th>Postcode area name</th><th>Country</th></tr>{}</table>"
    old = table.format("<tr><td>AB</td><td>x</td><td>Wales</td></tr>")
    new = table.format("<tr><td>AB</td><td>x</td><td>Scotland</td></tr>")
    pages = spark.createDataFrame(
        [(1, url, dt.datetime(2024, 1, 1), old), (2, url, dt.datetime(2025, 1, 1), new)],
        "page_id bigint, url string, fetched_at timestamp, html string",
    )
    assert [tuple(r) for r in D.prepare_postcode_lookup(pages).collect()] == [("ab", "scotland")]
