"""Values written by hand for cell text and absent pages; the pages are made up."""

import pytest
from pyspark.sql import functions as F

from repsales.functions import html
from repsales.operators.dimensions import prepare_postcode_lookup


def test_standard_entities_are_decoded(spark):
    cell = "<b>&pound;5 &eacute;&ndash;&amp;lt; &apos;&#233;&unknown; a&b</b>"
    row = spark.range(1).select(html.clean_cell(F.lit(cell)).alias("text")).first()
    assert row["text"] == "£5 é–&lt; 'é&unknown; a&b"


def test_an_absent_lookup_page_is_an_error(spark):
    pages = spark.sql("select 1L page_id, 'https://other.test/' url, timestamp'2024-01-01' fetched_at, '<table></table>' html")
    with pytest.raises(Exception, match="absent"):
        prepare_postcode_lookup(pages).collect()
