"""Recognising one property behind differently written addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repsales.functions import columns as C
from repsales.operators.components import components
from repsales.session import materialize

FORM_COLUMNS = ["paon", "saon", "street", "town_city", "district", "postcode", "full_address"]

# Where the known parts are too few to tell a property, equal ones don't make two sales one.
TELLING = "full_address <> '' OR (paon <> '' AND (postcode <> '' OR (street <> '' AND town_city <> '')))"


def _part(name: str, gap: str = " ") -> Column:
    """An address part in lower case with every run of white space replaced; null counts as empty."""
    return F.coalesce(F.trim(F.regexp_replace(F.lower(name), r"[ \t\r\n]+", gap)), F.lit(""))


def _star(forms: DataFrame, keys: list[str], needed: list[str], blank_postcode: bool = False) -> DataFrame:
    """Links from every form to the first one with equal ``keys``, where all ``needed`` parts are present.

    ``blank_postcode``: only where one of the forms lacks its postcode, which
    links it to all others.
    """
    members = forms.where(" AND ".join(f"{c} <> ''" for c in needed))
    linked = F.col("n") > 1
    if blank_postcode:
        linked = linked & (F.col("blanks") > 0)
    hubs = members.groupBy(*keys).agg(
        F.min("node").alias("b"), F.count(F.lit(1)).alias("n"), F.count_if(F.col("postcode") == "").alias("blanks")
    ).where(linked)
    return members.join(hubs, keys).select(F.col("node").alias("a"), "b")


def link_properties(raw: DataFrame) -> DataFrame:
    """One row per sale: its cleaned id, the ``property_id`` it belongs to and the ``property_sales``.

    Two sales are of one property if they agree on house, flat and postcode, or
    on house, flat, street, town and district while a postcode is missing, or
    on the whole address as written; so are sales joined by a chain of such
    links.  A property is named by its smallest sale id.

    Sales are first reduced to the different ways of writing an address, so an
    address that holds a large share of all sales is one node of the graph, and
    each group of equal parts gives one link per node instead of all pairs.
    """
    written = raw.select(
        C.strip_id_braces("transaction_id").alias("transaction_id"),
        *[_part(c).alias(c) for c in FORM_COLUMNS[:5]],
        _part("postcode", "").alias("postcode"),
        F.coalesce(C.raw_address_key(), F.lit("")).alias("full_address"),
    )
    written = written.withColumn("form", F.when(F.expr(TELLING), F.md5(F.concat_ws("\n", *FORM_COLUMNS))).otherwise(F.col("transaction_id")))
    forms = materialize(
        written.select("form", *FORM_COLUMNS).distinct().withColumn("node", F.monotonically_increasing_id())
    )
    links = (
        _star(forms, ["paon", "saon", "postcode"], ["paon", "postcode"])
        .union(_star(forms, ["paon", "saon", "street", "town_city", "district"], ["paon", "street", "town_city"], True))
        .union(_star(forms, ["full_address"], ["full_address"]))
    )
    found = components(links).withColumnRenamed("component", "property")
    placed = forms.select("form", "node").join(found, "node", "left").select("form", F.coalesce("property", "node").alias("property"))
    sales = materialize(written.select("transaction_id", "form").distinct().join(placed, "form").select("transaction_id", "property"))
    properties = sales.groupBy("property").agg(
        F.min("transaction_id").alias("property_id"), F.count(F.lit(1)).alias("property_sales")
    )
    return sales.join(properties, "property").select("transaction_id", "property_id", "property_sales")
