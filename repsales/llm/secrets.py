"""Secrets in texts: known patterns, and strings that look random.

Patterns find passwords and keys by their form.  What has no known form is told
by two Markov models over characters, one of random strings and one of ordinary
identifiers: a long string whose transitions are likelier under the first is
reported.  Both models are counts of character pairs in labelled samples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from repsales.llm.tables import read, stored

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# In the order in which kinds are listed where spans start together.
PATTERNS = {
    "assign": ASSIGNED,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "random": r"[A-Za-z0-9+/_-]{16,}",
}
MIN_VALUE = 6  # characters of an assigned value
MIN_RATIO = 4.0  # log-likelihood ratio from which a string counts as random
MATCHES = "array<struct<kind:string,number:int,place:int,found:string,gap:int>>"
# Long strings of ordinary text: letters alone, and words or numbers with something between them, as in paths and dates.
ORDINARY = r"^[A-Za-z]+$|^([A-Za-z]+|[0-9]+)([/_-]+([A-Za-z]+|[0-9]+))+$"
SYMBOLS = 65  # of long strings: letters, digits and + / _ - with one to spare


def _matches(kind: str, number: int, pattern: str) -> Column:
    """Matches of a pattern with the length of the text since the match before."""
    text, regex = F.col("text"), F.lit(pattern)
    gaps = F.split(text, pattern, -1)
    found = F.transform(F.regexp_extract_all(text, regex, F.lit(0)), lambda m, i: F.struct(
        F.lit(kind).alias("kind"), F.lit(number).alias("number"), i.alias("place"), m.alias("found"),
        F.length(F.get(gaps, i)).alias("gap")))
    return F.when(F.regexp_like(text, regex), found).otherwise(F.array().cast(MATCHES))


def matches(docs: DataFrame) -> DataFrame:
    """Every match of every pattern: ``doc_id``, ``digest`` of the text, ``kind``, ``found``, ``start`` and ``end``.

    Matches of one kind are leftmost and don't overlap; ``start`` and ``end``
    count code points.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    each = F.concat(*(_matches(kind, i, p) for i, (kind, p) in enumerate(PATTERNS.items())))
    rows = texts.select("doc_id", F.xxhash64("text").alias("digest"), F.explode(each).alias("m")).select("doc_id", "digest", "m.*")
    before = Window.partitionBy("doc_id", "digest", "kind").orderBy("place")
    end = F.sum(F.col("gap") + F.length("found")).over(before)
    return (
        rows.dropDuplicates(["doc_id", "digest", "kind", "place"])
        .withColumn("end", end).withColumn("start", F.col("end") - F.length("found"))
        .where((F.col("kind") != "assign") | (F.length(F.regexp_extract("found", ASSIGNED, 2)) >= MIN_VALUE))
        .select("doc_id", "digest", "kind", "number", "found", "start", "end")
    )


def _pairs(samples: DataFrame) -> DataFrame:
    """Each sample's pairs of neighbouring characters."""
    pairs = F.transform(F.sequence(F.lit(1), F.length("sample") - 1), lambda i: F.substring(F.col("sample"), i, F.lit(2)))
    return samples.where(F.length("sample") > 1).withColumn("pair", F.explode(pairs))


def transition_ratios(samples: DataFrame) -> DataFrame:
    """``pair`` and ``ratio``: log of how much likelier the second character follows the first in random strings.

    ``samples`` has ``sample`` and the boolean ``is_random``.  There is at most
    one row per pair of characters that the samples contain; unseen transitions
    count half a time.
    """
    counts = _pairs(samples).groupBy("pair").agg(
        F.count_if("is_random").alias("random"), F.count_if(~F.col("is_random")).alias("ordinary"))
    first = Window.partitionBy(F.substring("pair", 1, 1))
    share = lambda kind: (F.col(kind) + 0.5) / (F.sum(kind).over(first) + 0.5 * SYMBOLS)
    return counts.select("pair", (F.log(share("random")) - F.log(share("ordinary"))).alias("ratio"))


def looks_random(strings: DataFrame, ratios: DataFrame) -> DataFrame:
    """Distinct ``sample`` strings whose transitions add up to a ratio of ``MIN_RATIO`` or more."""
    scored = _pairs(strings.select("sample").distinct()).join(F.broadcast(ratios), "pair")
    return scored.groupBy("sample").agg(F.sum("ratio").alias("ratio")).where(F.col("ratio") >= MIN_RATIO)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest``, ``kind``, ``number``, ``start`` and ``end`` of every secret.

    The models learn from the texts themselves: what the patterns found are
    samples of random strings, long strings made up of words and numbers are
    ordinary ones.
    """
    found = stored(matches(docs))
    long = F.col("kind") == "random"
    value = F.when(F.col("kind") == "assign", F.regexp_extract("found", ASSIGNED, 2)).otherwise(F.col("found"))
    samples = found.where(~long | F.col("found").rlike(ORDINARY)).select(value.alias("sample"), (~long).alias("is_random"))
    odd = looks_random(found.where(long).select(F.col("found").alias("sample")), stored(transition_ratios(samples)))
    kept = found.where(~long).unionByName(found.where(long).join(odd.select(F.col("sample").alias("found")), "found", "left_semi"))
    return kept.drop("found")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern matches, and all spans."""
    return secrets_by_document(read(spark, data_dir, "documents"))


def secrets_by_document(docs: DataFrame) -> DataFrame:
    """As :func:`document_secrets`, for any documents, one row for each.

    Documents without a secret, null and empty texts have zero counts and no
    spans.  Documents without an id have their secrets listed too; rows that
    share an id are told apart by their text.  A long text is searched whole.
    """
    span = F.struct("start", "number", "end", "kind")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.count_if(F.col("kind") == kind).alias(f"n_{kind}")
    by_text = find_secrets(docs).groupBy("doc_id", "digest").agg(
        count("assign"), count("access"), count("hex"), F.array_sort(F.collect_list(span)).alias("spans"))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    base = F.filter("spans", lambda s: s["kind"] != "random")
    return (
        docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("digest"))
        .join(by_text.withColumnsRenamed({"doc_id": "found_in", "digest": "found_text"}),
              F.col("digest").eqNullSafe(F.col("found_text")) & F.col("doc_id").eqNullSafe(F.col("found_in")), "left")
        .select("doc_id", zero("n_assign"), zero("n_access"), zero("n_hex"),
                F.sha2(F.coalesce(listed(base), F.lit("")), 256).alias("base_sha256"), F.coalesce(listed(F.col("spans")), F.lit("")).alias("spans"))
    )
