"""Column expressions for cleaning sales and computing discounts.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The sixteen fields of a registered sale, in file order.
SALE_COLUMNS = [
    "transaction_id",
    "price",
    "transfer_date",
    "postcode",
    "property_type",
    "new_build",
    "tenure",
    "paon",
    "saon",
    "street",
    "locality",
    "town_city",
    "district",
    "county",
    "ppd_category",
    "record_status",
]

# Text fields that are lower-cased when a sale is cleaned (town_city and
# transaction_id keep their case).
LOWERCASED_FIELDS = [
    "postcode",
    "property_type",
    "tenure",
    "paon",
    "saon",
    "street",
    "locality",
    "district",
    "county",
    "ppd_category",
    "record_status",
]

# Property type codes and their labels.
PROPERTY_TYPES = {
    "d": "detached",
    "s": "semi-detached",
    "t": "terraced",
    "f": "flat/maisonette",
    "o": "other",
}

# Address parts joined, in this order, into the address key.
ADDRESS_PARTS = ["paon", "saon", "street", "locality", "town_city", "district", "postcode"]

# Index series chosen for a sale: new builds first, then by property type,
# else the all-property series.
SERIES_BY_TYPE = [
    ("detached", "hpi_detached"),
    ("semi-detached", "hpi_semidetached"),
    ("terraced", "hpi_terraced"),
    ("flat/maisonette", "hpi_flatmaisonette"),
]
INDEX_SERIES = [
    "hpi",
    "hpi_detached",
    "hpi_semidetached",
    "hpi_terraced",
    "hpi_flatmaisonette",
    "hpi_newbuild",
]


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_id_braces(c: str | Column) -> Column:
    """Remove at most one leading '{' and one trailing '}', independently."""
    return F.regexp_replace(F.regexp_replace(col_(c), r"^\{", ""), r"\}\z", "")


def decode_property_type(c: str | Column) -> Column:
    """Lower-cased property code to its label; unknown codes and nulls give null."""
    pairs = []
    for code, label in PROPERTY_TYPES.items():
        pairs += [F.lit(code), F.lit(label)]
    return F.try_element_at(F.create_map(*pairs), col_(c))


def new_build_flag(c: str | Column) -> Column:
    """True for 'y' in either case, false for other text, null for null."""
    return F.lower(col_(c)) == F.lit("y")


def parse_transfer_date(c: str | Column) -> Column:
    """The date written before the first space ('yyyy-MM-dd 00:00')."""
    return F.to_date(F.substring_index(col_(c), " ", 1), "yyyy-MM-dd")


def try_parse_transfer_date(c: str | Column) -> Column:
    """As :func:`parse_transfer_date`, but null for text that is not a real date."""
    head = F.substring_index(col_(c), " ", 1)
    return F.when(
        head.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(head, "yyyy-MM-dd")
    )


def address_key(parts: list[str] | None = None) -> Column:
    """Address parts joined with ', ' and lower-cased; any null part nulls the key."""
    cols: list[Column] = []
    for i, p in enumerate(parts or ADDRESS_PARTS):
        if i:
            cols.append(F.lit(", "))
        cols.append(F.col(p))
    return F.lower(F.concat(*cols))


def raw_address_key() -> Column:
    """The address key of a raw (uncleaned) sale row, equal to the key of its cleaned row."""
    cols: list[Column] = []
    for i, p in enumerate(ADDRESS_PARTS):
        if i:
            cols.append(F.lit(", "))
        cols.append(F.col(p) if p not in LOWERCASED_FIELDS else F.lower(F.col(p)))
    return F.lower(F.concat(*cols))


def whole_months_between(earlier: str | Column, later: str | Column) -> Column:
    """Monthly anniversaries of ``earlier`` (clamped to month end) up to ``later``.

    With ``d`` the difference in calendar months, the count is ``d`` less one
    when the d-th anniversary falls after ``later``.  Null when either is null.
    """
    a, b = col_(earlier), col_(later)
    d = (F.year(b) * 12 + F.month(b)) - (F.year(a) * 12 + F.month(a))
    return (d - (F.add_months(a, d) > b).cast("int")).cast("long")


def calendar_months_between(earlier: str | Column, later: str | Column) -> Column:
    """(year * 12 + month) of ``later`` minus that of ``earlier``."""
    a, b = col_(earlier), col_(later)
    return ((F.year(b) * 12 + F.month(b)) - (F.year(a) * 12 + F.month(a))).cast("long")


def postcode_area(c: str | Column, letters_only: bool = False) -> Column:
    """The area part of a lower-cased postcode.

    By default the first two characters (so a one-letter area followed by a
    digit never matches the lookup); with ``letters_only`` the leading run of
    letters a-z, empty when the postcode does not start with a letter.
    """
    pc = F.lower(col_(c))
    if letters_only:
        return F.regexp_extract(pc, r"^[a-z]+", 0)
    return F.substring(pc, 1, 2)


def index_series_name(new_build: str | Column, property_type: str | Column) -> Column:
    """Name of the index series that prices a sale."""
    expr = F.when(col_(new_build), F.lit("hpi_newbuild"))
    for label, series in SERIES_BY_TYPE:
        expr = expr.when(col_(property_type) == label, F.lit(series))
    return expr.otherwise(F.lit("hpi"))


def pick_index_series(new_build: str | Column, property_type: str | Column) -> Column:
    """The index level of the series that prices a sale (a null level stays null)."""
    expr = F.when(col_(new_build), F.col("hpi_newbuild"))
    for label, series in SERIES_BY_TYPE:
        expr = expr.when(col_(property_type) == label, F.col(series))
    return expr.otherwise(F.col("hpi"))


def level_of_series(series: str | Column, prefix: str = "") -> Column:
    """Pick the level named by ``series`` among the six index columns."""
    s = col_(series)
    expr = None
    for name in INDEX_SERIES:
        branch = F.col(prefix + name)
        expr = F.when(s == name, branch) if expr is None else expr.when(s == name, branch)
    return expr


def forced_sale_discount(indexed_price: str | Column, price: str | Column) -> Column:
    """(P - price) / P as a fraction; null when P is 0 or null."""
    p = col_(indexed_price)
    return F.try_divide(p - col_(price), p)


def conservative_discount(
    indexed_price: str | Column, price: str | Column, margin: float = 0.05
) -> Column:
    """(P - (price - margin * P)) / P, which equals the discount plus the margin."""
    p = col_(indexed_price)
    return F.try_divide(p - (col_(price) - p * F.lit(margin)), p)


def reduced_benchmark_discount(
    indexed_price: str | Column, price: str | Column, margin: float = 0.05
) -> Column:
    """1 - price / ((1 - margin) * P): the price against a benchmark lowered by the margin."""
    return F.lit(1.0) - F.try_divide(col_(price).cast("double"), F.lit(1.0 - margin) * col_(indexed_price))


def first_of_month(c: str | Column) -> Column:
    return F.trunc(col_(c), "month")


def descending_bucket(value: str | Column, per_unit: int = 256) -> Column:
    """A monotone coarsening of a double into a bounded number of buckets.

    sign(x) * floor(log1p(|x|) * per_unit): contiguous ranges of values share
    a bucket and any finite double falls in one of about 2 * 710 * per_unit
    buckets, so a per-group window over buckets has a fixed size bound.
    """
    v = col_(value).cast("double")
    return (F.signum(v) * F.floor(F.log1p(F.abs(v)) * F.lit(per_unit))).cast("long")
