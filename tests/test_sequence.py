"""Address sequencing: the chunked path for hot addresses equals a plain window."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from repsales.functions.columns import SALE_COLUMNS
from repsales.operators import sales as S
from repsales.operators.discount import pair_detail
from repsales.plans import benchmark, benchmark_sql
from repsales.sources import tables as T


@pytest.mark.parametrize("mode", ["all_chunked", "top_address_chunked"])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_chunked_sequencing_matches_sql(spark, request, mode, data):
    data_dir = request.getfixturevalue(data)
    cleaned = S.clean_sales(T.sales(spark, data_dir))
    if mode == "all_chunked":
        hot = None
    else:
        top = (
            cleaned.where(F.col("full_address").isNotNull())
            .groupBy("full_address")
            .count()
            .orderBy(F.col("count").desc())
            .first()
        )
        hot = [top.full_address]
    assert_same_rows(S.sequence_sales(cleaned, hot=hot), benchmark_sql.ADDRESS_SALE_HISTORY_SQL, data_dir)


def test_history_is_ordered_once_when_an_address_is_large(spark, sf001):
    index, lookup = benchmark.prepared_index(spark, sf001), benchmark.prepared_lookup(spark, sf001)
    cleaned = S.clean_sales(T.sales(spark, sf001))
    large = cleaned.groupBy("full_address").count().orderBy(F.desc("count")).where("full_address IS NOT NULL").first()[0]
    rows = lambda df: sorted(df.select("transaction_id", "hpi_lag", "fsd").collect())
    plain = rows(pair_detail(S.repeat_sale_candidates(S.sequence_sales(cleaned, hot=[])), index, lookup, hot=[]))
    for hot in ([large], None):
        pairs = pair_detail(S.repeat_sale_candidates(S.sequence_sales(cleaned, hot=hot)), index, lookup, hot=hot)
        # The pairs come from stored candidates, not from the whole history put in order again.
        assert not [f for f in pairs.inputFiles() if "ppd_transactions" in f]
        assert rows(pairs) == plain


def test_only_addresses_where_a_pair_can_end_are_put_in_order(spark):
    """Rows made up for the test."""
    sale = lambda number, house, category, date, price=90000: (
        f"{{{number}}}", price, f"{date} 00:00", "LS1 1AA", "D", "N", "F", house, "", "MILL ROAD", "", "LEEDS", "LEEDS", "YORKS", category, "A"
    )
    kinds = ", ".join(f"{c} {'long' if c == 'price' else 'string'}" for c in SALE_COLUMNS)
    raw = spark.createDataFrame([
        sale(1, "1", "A", "2001-01-01"), sale(2, "1", "A", "2010-01-01"), sale(3, "1", "b", "2016-01-01"), sale(4, "1", "A", "2018-01-01"),
        sale(5, "2", "A", "2001-01-01"), sale(6, "2", "A", "2016-01-01"),  # no forced sale
        sale(7, "3", "A", "2001-01-01"), sale(8, "3", "B", "2016-01-01", 9000), sale(9, "3", "B", "2012-01-01"),  # too cheap, too early
        sale(10, None, "A", "2001-01-01"), sale(11, None, "B", "2016-01-01"),
    ], kinds)
    kept = S.beside_forced_sales(raw)
    assert kept.columns == SALE_COLUMNS
    assert sorted(r[0] for r in kept.select("transaction_id").collect()) == ["{1}", "{2}", "{3}", "{4}"]
