"""The forced sale discount benchmark and the jobs it is built from.

Each public function of the form ``name(spark, data_dir)`` reads the raw
tables under ``data_dir`` and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repsales.operators import dimensions as D
from repsales.operators import discount as X
from repsales.operators import sales as S
from repsales.session import table_path
from repsales.sources import store
from repsales.sources import tables as T
from repsales.sources.sales_csv import read_sales_csv

# What the pairs need of a sale.
PAIR_COLUMNS = [
    "transaction_id",
    "price",
    "transfer_date",
    "postcode",
    "property_type",
    "new_build",
    "tenure",
    "ppd_category",
    "full_address",
]


@dataclass(frozen=True)
class BenchmarkOptions:
    """Variants of the benchmark.

    * ``aligned_pairs``: keep a pair only when the earlier price and the
      earlier index level come from the same earlier sale.
    * ``letter_areas``: match the postcode's leading letters to the lookup, so
      one-letter areas find their country.
    * ``inclusive_bounds``: minimum price, holding period and positive
      discount become at-least comparisons.
    * ``reduced_benchmark``: the conservative discount compares the later
      price with an expected price lowered by ``margin``.
    """

    aligned_pairs: bool = False
    letter_areas: bool = False
    inclusive_bounds: bool = False
    reduced_benchmark: bool = False
    margin: float = 0.05
    lookup_url: str = D.LOOKUP_URL
    prepared_root: str | None = None

    def candidate_rules(self) -> S.CandidateRules:
        return S.CandidateRules(inclusive=self.inclusive_bounds)


@dataclass
class BenchmarkResult:
    """The regional summary and the pair detail it averages."""

    summary: DataFrame
    detail: DataFrame


def _fingerprint(spark: SparkSession, data_dir: str, table: str, *parts: str) -> str:
    return "|".join([os.path.abspath(table_path(data_dir, table)) if "://" not in data_dir else table_path(data_dir, table), *parts])


def prepared_index(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The prepared monthly index, built from the payloads once and reused after."""
    return store.materialize_once(
        spark,
        "index",
        _fingerprint(spark, data_dir, "hpi_payloads", D.STUDY_START, D.STUDY_END),
        lambda: D.prepare_index(T.index_payloads(spark, data_dir)),
        root,
    )


def prepared_lookup(
    spark: SparkSession, data_dir: str, url: str = D.LOOKUP_URL, root: str | None = None
) -> DataFrame:
    """The prepared postcode-area lookup, built from the page once and reused after."""
    return store.materialize_once(
        spark,
        "postcode_lookup",
        _fingerprint(spark, data_dir, "lookup_pages", url),
        lambda: D.prepare_postcode_lookup(T.lookup_pages(spark, data_dir), url),
        root,
    )


def benchmark_from_sales(
    raw_sales: DataFrame,
    index: DataFrame,
    lookup: DataFrame,
    options: BenchmarkOptions = BenchmarkOptions(),
) -> BenchmarkResult:
    """Summary and detail from raw sale rows and the two prepared dimensions.

    Fails before building any result when a dimension repeats a join key.
    ``raw_sales`` is read several times, so it should be a stored table.
    """
    cleaned = S.clean_sales(S.beside_forced_sales(raw_sales, options.candidate_rules()))
    return benchmark_from_cleaned(cleaned, index, lookup, options, S.hot_addresses_of_raw(raw_sales))


def benchmark_from_cleaned(
    cleaned: DataFrame,
    index: DataFrame,
    lookup: DataFrame,
    options: BenchmarkOptions = BenchmarkOptions(),
    hot: list | None | str = "detect",
) -> BenchmarkResult:
    """As :func:`benchmark_from_sales`, from cleaned sales; those of one ``full_address`` form a history.

    ``hot`` lists the addresses that hold very many sales, if they are known.
    """
    X.assert_unique_dimension_keys(lookup, index)
    cleaned = cleaned.select(*PAIR_COLUMNS)
    if isinstance(hot, str):
        hot = S.hot_addresses(cleaned)
    history = S.sequence_sales(cleaned, previous_id=options.aligned_pairs, hot=hot)
    candidates = S.repeat_sale_candidates(history, options.candidate_rules())
    rules = X.DiscountRules(
        margin=options.margin,
        letter_areas=options.letter_areas,
        reduced_benchmark=options.reduced_benchmark,
    )
    detail = X.pair_detail(candidates, index, lookup, rules, keep_previous_ids=options.aligned_pairs, hot=hot)
    if options.aligned_pairs:
        detail = detail.where(F.col("transaction_id_lag") == F.col("__kept_prev_id"))
    summary = X.mean_discount_by_region(detail, inclusive=options.inclusive_bounds)
    return BenchmarkResult(summary=summary, detail=detail)


def run_benchmark(
    spark: SparkSession, data_dir: str, options: BenchmarkOptions = BenchmarkOptions()
) -> BenchmarkResult:
    """The benchmark from the three raw tables under ``data_dir``."""
    index = prepared_index(spark, data_dir, options.prepared_root)
    lookup = prepared_lookup(spark, data_dir, options.lookup_url, options.prepared_root)
    return benchmark_from_sales(T.sales(spark, data_dir), index, lookup, options)


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def address_sale_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned sale with its previous and next sale at the same address."""
    return S.address_sale_history(T.sales(spark, data_dir))


def repeat_sale_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both legs of standard-then-additional sale pairs after the exclusions."""
    return S.repeat_sale_candidates(S.address_sale_history(T.sales(spark, data_dir)))


def candidates_from_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Repeat-sale candidates from a headerless 16-field sale file (or folder of files)."""
    return S.repeat_sale_candidates(S.address_sale_history(read_sales_csv(spark, csv_path)))


def sort_sale_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cleaned sales in address, date and id order."""
    return S.sort_sale_history(S.clean_sales(T.sales(spark, data_dir)))


def prepare_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly house price index of the study period, stored once."""
    return prepared_index(spark, data_dir)


def prepare_postcode_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The postcode area to country table, stored once."""
    return prepared_lookup(spark, data_dir)


def check_join_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that repeat on the 'one' side of the region and index joins."""
    return X.duplicate_dimension_keys(prepared_lookup(spark, data_dir), prepared_index(spark, data_dir))


def discount_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per standard-then-additional pair with both discounts."""
    return run_benchmark(spark, data_dir).detail.select(*X.DETAIL_COLUMNS)


def discount_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean forced sale discount and its conservative variant per region."""
    return run_benchmark(spark, data_dir).summary


def _variant(**changes) -> BenchmarkOptions:
    return replace(BenchmarkOptions(), **changes)


def discount_benchmark_aligned_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark over pairs whose earlier price and earlier level share one sale."""
    return run_benchmark(spark, data_dir, _variant(aligned_pairs=True)).summary


def discount_benchmark_letter_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark matching the postcode's leading letters to the lookup."""
    return run_benchmark(spark, data_dir, _variant(letter_areas=True)).summary


def discount_benchmark_inclusive_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark with at-least thresholds for price, holding period and discount."""
    return run_benchmark(spark, data_dir, _variant(inclusive_bounds=True)).summary


def discount_benchmark_reduced_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark whose conservative discount uses an expected price lowered by the margin."""
    return run_benchmark(spark, data_dir, _variant(reduced_benchmark=True)).summary
