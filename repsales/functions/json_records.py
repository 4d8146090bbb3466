"""Locating and flattening records inside JSON text columns, on the JVM.

Spark's variant type answers "what kind of value is this", but it stores
object keys sorted by name.  Record location and key collisions follow the
*text* order of the document, which ``from_json(..., 'map<string,string>')``
keeps.  Both are parsed side by side: the string map supplies keys in text
order and the raw text of nested objects, the variant map supplies types
and canonical JSON for leaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A JSON string, quotes included; possessive, so that long strings need no deep stack.
_STRING = r'(?s)"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def _kind(v: Column) -> Column:
    """'object', 'array' or 'scalar' for a variant value."""
    schema = F.schema_of_variant(v)
    return (
        F.when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("scalar"))
    )


def records_of_payload(payload: str | Column) -> Column:
    """The raw JSON text of each record of a payload, as an array of strings.

    A payload that is a list is its records (a non-object first item is an
    error).  In an object, the first member in text order whose value is a
    non-empty list starting with an object holds the records.  Anything else
    is an error.
    """
    text = F.col(payload) if isinstance(payload, str) else payload
    is_list = F.ltrim(text).startswith("[")
    as_list_raw = F.from_json(text, "array<string>")
    as_list_var = F.from_json(text, "array<variant>")
    first_is_object = _kind(F.element_at(as_list_var, 1)) == "object"
    list_records = F.when(
        (F.size(as_list_var) == 0) | first_is_object, as_list_raw
    ).otherwise(F.raise_error(F.lit("payload list does not hold records")).cast("array<string>"))

    members_raw = F.from_json(text, "map<string,string>")
    members_var = F.from_json(text, "map<string,variant>")
    zipped = F.arrays_zip(
        F.map_values(members_raw).alias("raw"), F.map_values(members_var).alias("v")
    )
    chosen = F.filter(
        zipped,
        lambda m: (_kind(m["v"]) == "array")
        & (F.coalesce(_kind(F.try_variant_get(m["v"], "$[0]", "variant")), F.lit("")) == "object"),
    )
    found = F.element_at(chosen, 1)["raw"]
    object_records = F.when(found.isNotNull(), F.from_json(found, "array<string>")).otherwise(
        F.raise_error(F.lit("payload holds no list of records")).cast("array<string>")
    )
    return F.when(is_list, list_records).otherwise(object_records)


def explode_records(df: DataFrame, payload_col: str, keep: list[str]) -> DataFrame:
    """One row per record: ``keep`` columns, ``record`` (0-based) and ``record_json``."""
    return df.select(
        *keep, F.posexplode(records_of_payload(payload_col)).alias("record", "record_json")
    ).withColumn("record", F.col("record").cast("long"))


def nesting(text: Column) -> Column:
    """How deep the objects and lists of a JSON text are nested; 0 for a plain value."""
    brackets = F.regexp_replace(F.regexp_replace(text, _STRING, ""), r"[^{}\[\]]+", "")
    step = lambda mark: F.when(mark.isin("{", "["), 1).when(mark.isin("}", "]"), -1).otherwise(0)
    return F.aggregate(
        F.split(brackets, ""),
        F.struct(F.lit(0).alias("now"), F.lit(0).alias("most")),
        lambda depth, mark: F.struct(
            (depth["now"] + step(mark)).alias("now"),
            F.greatest(depth["most"], depth["now"] + step(mark)).alias("most"),
        ),
        lambda depth: depth["most"],
    )


def flatten_records(records: DataFrame, keep: list[str], record_json: str = "record_json") -> DataFrame:
    """Flatten each record into rows of (key, value) with ``keep`` columns carried.

    Nested object keys join with '_', a one-item list is replaced by its item
    (repeatedly), other lists stay whole, empty objects vanish, and when two
    paths give one key the later in text order wins.  ``value`` is a variant;
    ``value_json`` its JSON text.

    A first job finds the deepest record, and the plan then follows just as
    many levels.
    """
    deepest = records.agg(F.max(nesting(F.col(record_json)))).first()[0] or 0
    state = records.select(
        *keep,
        F.lit("").alias("key"),
        F.array().cast("array<int>").alias("path"),
        F.col(record_json).alias("raw"),
        F.parse_json(F.col(record_json)).alias("v"),
        F.lit(False).alias("done"),
    )
    state = state.withColumn(
        "v",
        F.when(_kind(F.col("v")) == "object", F.col("v")).otherwise(
            F.raise_error(F.lit("a record is not a JSON object")).cast("variant")
        ),
    )
    node = "struct<key:string,path:array<int>,raw:string,v:variant,done:boolean>"
    for _ in range(deepest + 1):
        kind = _kind(F.col("v"))
        raw_members = F.from_json(F.col("raw"), "map<string,string>")
        var_members = F.from_json(F.col("raw"), "map<string,variant>")
        keys = F.map_keys(raw_members)
        children = F.transform(
            F.arrays_zip(keys.alias("k"), F.map_values(raw_members).alias("r"), F.map_values(var_members).alias("x")),
            lambda m, i: F.struct(
                F.when(F.col("key") == "", m["k"]).otherwise(F.concat(F.col("key"), F.lit("_"), m["k"])).alias("key"),
                F.concat(F.col("path"), F.array(i)).alias("path"),
                m["r"].alias("raw"),
                m["x"].alias("v"),
                F.lit(False).alias("done"),
            ),
        )
        only_item = F.array(
            F.struct(
                F.col("key"),
                F.col("path"),
                F.element_at(F.from_json(F.col("raw"), "array<string>"), 1).alias("raw"),
                F.variant_get(F.col("v"), "$[0]", "variant").alias("v"),
                F.lit(False).alias("done"),
            )
        )
        itself = F.array(
            F.struct(F.col("key"), F.col("path"), F.col("raw"), F.col("v"), F.lit(True).alias("done"))
        )
        is_single = (kind == "array") & (F.size(F.from_json(F.col("raw"), "array<string>")) == 1)
        step = (
            F.when(F.col("done"), itself)
            .when(kind == "object", children)
            .when(is_single, only_item)
            .otherwise(itself)
            .cast(f"array<{node}>")
        )
        state = state.select(*keep, F.explode(step).alias("n")).select(*keep, "n.*")
    latest = state.groupBy(*keep, "key").agg(F.max_by(F.col("v"), F.col("path")).alias("value"))
    return latest.withColumn("value_json", F.to_json(F.col("value")))
