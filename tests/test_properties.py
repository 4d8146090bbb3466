"""Linking sales to properties: worked by hand, and against a plain search over all sales."""

import re

from repsales.functions.columns import SALE_COLUMNS
from repsales.operators.properties import link_properties
from repsales.sources import tables as T


def _sale(sale_id, **parts):
    fields = dict.fromkeys(SALE_COLUMNS, "") | {"paon": "1", "street": "MILL ROAD", "town_city": "LEEDS", "district": "LEEDS", "postcode": "LS1 1AA"} | parts
    return tuple(sale_id if c == "transaction_id" else 50000 if c == "price" else fields[c] for c in SALE_COLUMNS)


KINDS = ", ".join(f"{c} {'long' if c == 'price' else 'string'}" for c in SALE_COLUMNS)


def test_links_between_written_addresses(spark):
    """Addresses made up for the test; letters in the ids group the cases."""
    rows = [
        _sale("{A1}"), _sale("A2", street="Mill  Rd", postcode="ls11aa"), _sale("A2", street="Mill  Rd", postcode="ls11aa"),  # house and postcode
        _sale("A0", street="Mill\tRd ", postcode=None, district="leeds"),  # no link: another street than A1, another district than A2
        _sale("B1", paon="2"), _sale("B2", paon="2", postcode=""), _sale("B3", paon="2", postcode="LS9 9ZZ"),  # chained by the missing postcode
        _sale("C1", paon="3"), _sale("C2", paon="3", postcode="LS9 9ZZ"),  # both postcodes known and different
        _sale("D1", paon=""), _sale("D2", paon=""),  # only the whole address agrees
        _sale("E1", paon=None), _sale("E2", paon=None),  # nothing to go by
        _sale("F1", paon="4", saon="FLAT 1"), _sale("F2", paon="4"),
    ]
    found = {r.transaction_id: (r.property_id, r.property_sales) for r in link_properties(spark.createDataFrame(rows, KINDS)).collect()}
    assert found == {
        "A0": ("A0", 3), "A1": ("A0", 3), "A2": ("A0", 3),
        "B1": ("B1", 3), "B2": ("B1", 3), "B3": ("B1", 3), "C1": ("C1", 1), "C2": ("C2", 1),
        "D1": ("D1", 2), "D2": ("D1", 2), "E1": ("E1", 1), "E2": ("E2", 1), "F1": ("F1", 1), "F2": ("F2", 1),
    }


def _properties(rows):
    """Smallest sale id of every sale's property, by joining sets of sales key by key."""
    sales, parent = {}, {}
    clean = lambda t, gap=" ": re.sub(r"[ \t\r\n]+", gap, (t or "").lower()).strip(" ")
    for r in rows:
        sales[re.sub(r"^\{|\}$", "", r.transaction_id)] = r

    def top(i):
        while parent.get(i, i) != i:
            i = parent[i]
        return i

    groups = {}
    for i, r in sales.items():
        paon, saon, street, town, district = (clean(r[c]) for c in ("paon", "saon", "street", "town_city", "district"))
        postcode = clean(r.postcode, "")
        if paon and postcode:
            groups.setdefault((1, paon, saon, postcode), []).append((i, True))
        if paon and street and town:
            groups.setdefault((2, paon, saon, street, town, district), []).append((i, not postcode))
        whole = [r[c] for c in ("paon", "saon", "street", "locality", "town_city", "district", "postcode")]
        if None not in whole:
            groups.setdefault((3, ", ".join(whole).lower()), []).append((i, True))
    for members in groups.values():
        if any(links for _, links in members):
            tops = {top(i) for i, _ in members}
            for t in tops:
                parent[t] = min(tops)
    return {i: top(i) for i in sales}


def test_links_match_a_plain_search(spark, sf001, odd):
    for data_dir in (sf001, odd):
        raw = T.sales(spark, data_dir)
        found = {r.transaction_id: r.property_id for r in link_properties(raw).collect()}
        assert found == _properties(raw.collect())
