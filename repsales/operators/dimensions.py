"""The two dimensions of the benchmark: the monthly index and the area lookup.

Both are built from stored documents (JSON payloads, an HTML page) with
Spark's own functions and are small: one row per region and month, and one
row per postcode area.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repsales.functions import html
from repsales.functions.columns import INDEX_SERIES
from repsales.functions.json_records import explode_records, flatten_records
from repsales.operators.discount import join_dimension

# The study period of the index.
STUDY_START = "1996-01-01"
STUDY_END = "2019-12-01"

# Index keys carry this prefix in the payload records.
INDEX_PREFIX = "ukhpi:"

# Record keys (prefix removed) that feed the prepared index: month, region
# and every house price index series except the seasonally adjusted one.
INDEX_KEYS = {
    "refMonth_@value": "month_text",
    "refRegion_@id": "region_uri",
    "housePriceIndex": "hpi",
    "housePriceIndexDetached": "hpi_detached",
    "housePriceIndexSemiDetached": "hpi_semidetached",
    "housePriceIndexTerraced": "hpi_terraced",
    "housePriceIndexFlatMaisonette": "hpi_flatmaisonette",
    "housePriceIndexNewBuild": "hpi_newbuild",
}

# Address of the page holding the postcode-area lookup table.
LOOKUP_URL = "https://postcodes.example.test/uk-postcode-areas.html"

INDEX_COLUMNS = ["date", "region", *INDEX_SERIES]


def payload_records(payloads: DataFrame) -> DataFrame:
    """Flattened records of every payload: (payload_id, record, key, value, value_json)."""
    records = explode_records(payloads, "payload", ["payload_id"])
    return flatten_records(records, ["payload_id", "record"])


def index_from_payloads(payloads: DataFrame) -> DataFrame:
    """Every payload record as one index row (region, month, six series), no date limit.

    Keys that start with the index prefix are kept with the prefix removed;
    ``date`` is the first day of the record month and ``region`` the last
    path segment of the region address, case kept.
    """
    flat = payload_records(payloads).where(F.col("key").startswith(INDEX_PREFIX))
    flat = flat.withColumn("key", F.substring(F.col("key"), len(INDEX_PREFIX) + 1, 1 << 20))
    flat = flat.where(F.col("key").isin(list(INDEX_KEYS)))
    picks = []
    for key, name in INDEX_KEYS.items():
        typ = "string" if name in ("month_text", "region_uri") else "double"
        picks.append(
            F.max(F.when(F.col("key") == key, F.variant_get(F.col("value"), "$", typ))).alias(name)
        )
    wide = flat.groupBy("payload_id", "record").agg(*picks)
    return wide.select(
        F.to_date(F.col("month_text"), "yyyy-MM").alias("date"),
        F.substring_index(F.col("region_uri"), "/", -1).alias("region"),
        *INDEX_SERIES,
    )


def slice_index(
    index: DataFrame,
    start: str | dt.date = STUDY_START,
    end: str | dt.date = STUDY_END,
    regions: list[str] | None = None,
) -> DataFrame:
    """Index rows with ``start <= date <= end`` and, when given, a listed region.

    A start after the end is an error, raised before any job runs.
    """
    s, e = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    if s > e:
        raise ValueError(f"index slice start {s} is after its end {e}")
    cond = F.col("date").between(F.lit(s), F.lit(e))
    if regions is not None:
        cond = cond & F.col("region").isin(list(regions))
    return index.where(cond)


def prepare_index(payloads: DataFrame) -> DataFrame:
    """The monthly index of the study period, one row per region and month."""
    return slice_index(index_from_payloads(payloads)).select(*INDEX_COLUMNS)


def first_table_cells(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per cell of each page's first table: (row, col, text), 0-based."""
    keep = keep or ["page_id"]
    rows = pages.select(*keep, F.posexplode(html.table_rows(html.first_table("html"))).alias("row", "tr"))
    cells = rows.select(*keep, "row", F.posexplode(html.row_cells(F.col("tr"))).alias("col", "cell"))
    return cells.select(
        *keep,
        F.col("row").cast("long"),
        F.col("col").cast("long"),
        html.clean_cell(F.col("cell")).alias("text"),
    )


def _header_name(text: Column) -> Column:
    return F.regexp_replace(F.lower(text), " ", "_")


def prepare_postcode_lookup(pages: DataFrame, url: str = LOOKUP_URL) -> DataFrame:
    """Postcode area -> country from the first table of the lookup page.

    The first row names the columns (lower-cased, spaces to '_'); later rows
    are areas.  Values are lower-cased; the area name column is dropped.
    Fails when the page is absent or has no table.  Of several fetches of the page, the
    latest is read.
    """
    # When the page was fetched more than once, the latest fetch is read.
    latest = (
        pages.where(F.col("url") == url)
        .agg(F.max_by(F.struct("page_id", "html"), F.struct("fetched_at", "page_id")).alias("p"))
        .select(F.coalesce("p.page_id", F.lit(-1)).alias("page_id"), "p.html")
    )
    page = latest.select(
        "page_id",
        F.when(html.first_table("html").isNotNull(), F.col("html"))
        .otherwise(F.raise_error(F.lit(f"lookup page {url} is absent or holds no table")))
        .alias("html"),
    )
    cells = first_table_cells(page)
    header = cells.where(F.col("row") == 0).select("page_id", "col", _header_name(F.col("text")).alias("name"))
    body = cells.where(F.col("row") > 0).join(header, ["page_id", "col"])
    wide = body.groupBy("page_id", "row").agg(
        F.max(F.when(F.col("name") == "postcode_area", F.lower(F.col("text")))).alias("postcode_area"),
        F.max(F.when(F.col("name") == "country", F.lower(F.col("text")))).alias("country"),
    )
    return wide.select("postcode_area", "country")


def index_long(index: DataFrame) -> DataFrame:
    """One row per region, month and series with a non-null level."""
    stacked = index.select(
        "region",
        "date",
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("series"), F.col(s).alias("level")) for s in INDEX_SERIES])
        ).alias("p"),
    ).select("region", "date", "p.series", "p.level")
    return stacked.where(F.col("level").isNotNull())


def index_coverage_gaps(index: DataFrame, start: str = STUDY_START, end: str = STUDY_END) -> DataFrame:
    """Region, series and month of the study period with no index level.

    The expected grid is generated per region (months x series arrays), then
    the present levels are removed with an anti join.
    """
    months = F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr("interval 1 month"))
    grid = (
        index.select("region")
        .distinct()
        .select("region", F.explode(F.array(*[F.lit(s) for s in INDEX_SERIES])).alias("series"))
        .select("region", "series", F.explode(months).alias("date"))
    )
    present = index_long(index).select("region", "series", "date")
    return grid.join(present, ["region", "series", "date"], "left_anti")


def index_annual_change(index: DataFrame) -> DataFrame:
    """Each level over the level of the same region and series twelve months earlier, less one."""
    long = index_long(index)
    earlier = long.select(
        "region",
        "series",
        F.add_months(F.col("date"), 12).alias("date"),
        F.col("level").alias("earlier"),
    )
    out = long.join(earlier, ["region", "series", "date"], "left")
    return out.select(
        "region",
        "date",
        "series",
        "level",
        (F.try_divide(F.col("level"), F.when(F.col("earlier") != 0, F.col("earlier"))) - 1).alias("annual_change"),
    )


def index_rebased(index: DataFrame, base: str = "2005-01-01") -> DataFrame:
    """Every level relative to its region and series' level at ``base``, set to 100."""
    long = index_long(index)
    base_levels = long.where(F.col("date") == F.lit(base).cast("date")).select(
        "region", "series", F.col("level").alias("base_level")
    )
    out = join_dimension(long, base_levels, ["region", "series"], "left")
    return out.select(
        "region",
        "date",
        "series",
        (F.lit(100.0) * F.try_divide(F.col("level"), F.when(F.col("base_level") != 0, F.col("base_level")))).alias("rebased"),
    )
