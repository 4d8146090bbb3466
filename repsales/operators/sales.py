"""Cleaning, sequencing and filtering the registered sale history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repsales.functions import columns as C
from repsales.operators.sequence import hot_entities, with_neighbours
from repsales.session import materialize

# Rows of the table that marks addresses by hash, with 64 bits each.
ADDRESS_WORDS = 1 << 20

HISTORY_COLUMNS = C.SALE_COLUMNS + [
    "full_address",
    "transfer_date_lag",
    "ppd_category_lag",
    "price_lag",
    "ppd_category_lead",
    "no_of_times_sold",
    "months_since_last_sale",
]


def clean_sales(raw: DataFrame, strip_ids: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Normalise raw sale rows (one output row per input row).

    Braces are stripped from the id (unless ``strip_ids`` is false because
    the ids are clean already), eleven text fields are lower-cased, property
    codes become labels, the new-build code a boolean, the transfer date a
    date, and ``full_address`` joins the address parts.  ``keep`` names further
    columns of ``raw`` to carry along.
    """
    cleaned = {c: F.lower(F.col(c)) for c in C.LOWERCASED_FIELDS}
    if strip_ids:
        cleaned["transaction_id"] = C.strip_id_braces("transaction_id")
    df = raw.withColumns(cleaned)
    df = df.withColumns(
        {
            "property_type": C.decode_property_type("property_type"),
            "new_build": C.new_build_flag("new_build"),
            "transfer_date": C.parse_transfer_date("transfer_date"),
            "price": F.col("price").cast("long"),
        }
    )
    return df.select(*C.SALE_COLUMNS, *keep).withColumn("full_address", C.address_key())


def sequence_sales(
    cleaned: DataFrame,
    previous_id: bool = False,
    extra_lags: dict[str, str] | None = None,
    hot: list | None | str = "detect",
) -> DataFrame:
    """Place each sale in its address history (rows without an address are dropped).

    Per address, in the order transfer date (nulls first) then id, adds the
    previous sale's date, category and price, the next sale's category, the
    address's number of sales and the whole months since the previous sale.
    Columns of a sale that ``cleaned`` lacks are left out.
    ``previous_id`` also keeps the previous sale's id as ``transaction_id_lag``;
    ``hot`` names addresses large enough to be sequenced in chunks (see
    :func:`repsales.operators.sequence.with_neighbours`).
    """
    lags = {
        "transfer_date_lag": "transfer_date",
        "ppd_category_lag": "ppd_category",
        "price_lag": "price",
    }
    if previous_id:
        lags["transaction_id_lag"] = "transaction_id"
    lags.update(extra_lags or {})
    df = cleaned.where(F.col("full_address").isNotNull())
    df = with_neighbours(
        df,
        entity="full_address",
        date_col="transfer_date",
        id_col="transaction_id",
        lags=lags,
        leads={"ppd_category_lead": "ppd_category"},
        count_name="no_of_times_sold",
        hot=hot,
    )
    df = df.withColumn(
        "months_since_last_sale", C.whole_months_between("transfer_date_lag", "transfer_date")
    )
    extra = (["transaction_id_lag"] if previous_id else []) + list(extra_lags or {})
    return df.select(*[c for c in HISTORY_COLUMNS if c in df.columns], *extra)


def address_sale_history(raw: DataFrame, previous_id: bool = False, hot: list | None | str = "detect") -> DataFrame:
    """Clean every registered sale and sequence it within its address."""
    return sequence_sales(clean_sales(raw), previous_id, hot=hot)


def hot_addresses(cleaned: DataFrame) -> list | None:
    """Addresses estimated to hold so many sales that they are sequenced in chunks."""
    return hot_entities(cleaned.where(F.col("full_address").isNotNull()), "full_address")


def hot_addresses_of_raw(raw: DataFrame) -> list | None:
    """As :func:`hot_addresses`, from raw sales: the address is put together for sampled rows only."""
    return hot_entities(raw, "full_address", key=C.raw_address_key())


@dataclass(frozen=True)
class CandidateRules:
    """Thresholds of the repeat-sale exclusions.

    ``inclusive`` turns the price and holding-period comparisons from strict
    (above) into at-least comparisons.
    """

    min_price: int = 10000
    b_start_date: str = "2013-10-01"
    min_months_held: int = 12
    inclusive: bool = False


def _above(c: Column, bound, inclusive: bool) -> Column:
    return c >= F.lit(bound) if inclusive else c > F.lit(bound)


def sale_condition(rules: CandidateRules = CandidateRules()) -> Column:
    """The exclusions that look at the sale alone, whatever else happened at its address."""
    is_a, is_b = F.col("ppd_category") == "a", F.col("ppd_category") == "b"
    price_ok = _above(F.col("price"), rules.min_price, rules.inclusive)
    has_postcode = F.col("postcode").isNotNull()
    date_ok = is_a | (is_b & (F.col("transfer_date") >= F.lit(rules.b_start_date).cast("date")))
    type_ok = F.col("property_type") != "other"
    return price_ok & has_postcode & date_ok & type_ok


def candidate_condition(rules: CandidateRules = CandidateRules()) -> Column:
    """The exclusions as one predicate; a null predicate drops the row."""
    cat, lag, lead = F.col("ppd_category"), F.col("ppd_category_lag"), F.col("ppd_category_lead")
    is_a, is_b = cat == "a", cat == "b"
    adjacent = (is_b & (lag == "a")) | (is_a & (lead == "b"))
    repeat = F.col("no_of_times_sold") > 1
    held_ok = is_a | (is_b & _above(F.col("months_since_last_sale"), rules.min_months_held, rules.inclusive))
    return adjacent & sale_condition(rules) & repeat & held_ok


def beside_forced_sales(raw: DataFrame, rules: CandidateRules = CandidateRules()) -> DataFrame:
    """All raw sales of every address where a pair can end, without those of most other addresses.

    A pair ends in an additional-category sale that the exclusions keep, and few
    addresses have one.  These are marked by hash in a table of bits, small enough
    to be sent to every task however many sales there are, so the other addresses
    drop out before sales are cleaned and put in order.  An address that shares a
    bit with a marked one stays, with all its sales, and forms no pair.
    """
    word = F.shiftright("__hash", 6).bitwiseAND(ADDRESS_WORDS - 1).alias("__word")
    bit = F.expr("shiftleft(1L, cast(__hash & 63L as int))")
    ends = clean_sales(raw).where((F.col("ppd_category") == "b") & sale_condition(rules) & F.col("full_address").isNotNull())
    marks = materialize(
        ends.select(F.xxhash64("full_address").alias("__hash")).select(word, bit.alias("__bit"))
        .groupBy("__word").agg(F.bit_or("__bit").alias("__bits"))
    )
    found = raw.withColumn("__hash", F.xxhash64(C.raw_address_key())).select("*", word).join(F.broadcast(marks), "__word")
    return found.where(F.col("__bits").bitwiseAND(bit) != 0).select(*raw.columns)


def repeat_sale_candidates(history: DataFrame, rules: CandidateRules = CandidateRules()) -> DataFrame:
    """Both legs of each standard sale directly followed by an additional-category sale.

    The exclusions run after sequencing, so they never change the lags.
    """
    return history.where(candidate_condition(rules))


def sort_sale_history(cleaned: DataFrame) -> DataFrame:
    """Cleaned sales in address and time order (a global, range-partitioned sort)."""
    return cleaned.select(
        "transaction_id", "full_address", "transfer_date", "ppd_category", "price"
    ).orderBy(
        F.col("full_address").asc_nulls_first(),
        F.col("transfer_date").asc_nulls_first(),
        F.col("transaction_id").asc_nulls_first(),
    )


def deduplicate_sales(raw: DataFrame) -> DataFrame:
    """One row per cleaned sale id with the raw fields and ``copies``, the rows seen.

    Copies of a sale are identical apart from the braces of the id, so they are
    grouped by all their fields: counting is all that is left to aggregate,
    which Spark does by hashing, without a sort, and map-side before the
    shuffle, so a heavily repeated sale never lands whole in one task.
    """
    keyed = raw.withColumn("transaction_id", C.strip_id_braces("transaction_id"))
    return keyed.groupBy(*C.SALE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def distinct_sales(raw: DataFrame) -> DataFrame:
    """Deduplicated sales, cleaned as in the address history (ids already clean)."""
    return clean_sales(deduplicate_sales(raw).drop("copies"), strip_ids=False)
