"""Removing lines that nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its words.  Words are ordered by rarity, and two sets with
a Jaccard similarity of 0.8 share a word among the rarest fifth or so of each,
so only those prefixes are joined.  The word's position, the sizes, a parity bitmap of the sets and
what else their prefixes share bound how alike two lines can be; pairs that pass
are compared word by word.  Equal lines are joined once.

Most repeated lines are near copies of one early line.  A first round compares
each line, for a few words of its prefix, with the most similar of the first
lines that have the word.  A second round compares only lines still undecided
with all earlier lines, so large groups of near copies don't meet in all their
pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from repsales.llm.tables import read, stored, unused_name, with_row_ids

SIMILARITY = 0.8
BUCKETS = 1 << 16  # words counted together by hash; a fixed size for any vocabulary
FIRST_WORDS = 4  # words, spread over the prefix, by which the first round looks for an earlier line
FIRST_LINES = 8  # earliest lines of such a word from which the first round takes the most similar
BROADCAST_PAIRS = 1_000_000  # up to so many, the places of candidates go to the texts, else the texts are shuffled
_GAPS = "\t\r\f\x0b"
LONG_LINE = 60  # lines of more words have a parity bitmap of 128 bits, as 64 tell such lines apart badly
_PARITY = "aggregate(keys, 0L, (bits, k) -> bits ^ shiftleft(1L, cast(k & 63L as int)))"
_UPPER_HALF = f"""if(size(keys) > {LONG_LINE},
    aggregate(keys, 0L, (bits, k) -> if(k & 64L = 0, bits, bits ^ shiftleft(1L, cast(k & 63L as int)))), 0L)"""
_ROUNDING = 1e-9
_DECIDED = 1 << 30  # added to the place of every word of a line that is known to go


def _spaced(text: Column) -> Column:
    """The text with a space for every other gap within a line; most texts have none and are not rewritten."""
    other = F.lit(False)
    for gap in _GAPS:
        other = other | F.contains(text, F.lit(gap))
    return F.when(other, F.translate(text, _GAPS, " " * len(_GAPS))).otherwise(text)


def words(line: Column) -> Column:
    """Distinct words of a line whose gaps are spaces."""
    return F.array_remove(F.array_distinct(F.split(line, " ")), "")


def word_rarity(docs: DataFrame) -> Column:
    """Array with, for each bucket of words, how often they occur in all texts, as a step of a logarithmic scale.

    The step stands in the highest byte, over the bits of a word's hash.
    """
    counts = docs.select(F.explode(F.split("text", " ")).alias("word")).groupBy(
        F.xxhash64("word").bitwiseAND(BUCKETS - 1).cast("int").alias("bucket")).count()
    scale = [0] * BUCKETS
    for row in counts.select("bucket", F.least(F.lit(127), (3 * F.log2("count")).cast("int")).alias("step")).collect():
        scale[row["bucket"]] = row["step"] << 56
    return F.split(F.lit(",".join(map(str, scale))), ",").cast("array<long>")


def distinct_lines(docs: DataFrame, rarity: Column, similarity: float) -> DataFrame:
    """First place (``at``) of every distinct set of words with its ``size``, ``parity`` bitmap and ``prefix``.

    Words stand as numbers that sort by rarity: the bucket's step, then a hash.
    The prefix has their upper halves, which can only make two lines look more
    alike.  ``parity`` folds the bitmap to 64 bits; ``upper`` is the upper half
    of a long line's bitmap.
    """
    number = lambda h: F.coalesce(rarity[h.bitwiseAND(BUCKETS - 1)], F.lit(0)).bitwiseOR(F.shiftrightunsigned(h, 8))
    hashes = F.array_distinct(F.transform(F.split("line", " "), lambda word: F.xxhash64(word)))
    keys = F.sort_array(F.transform(F.array_remove(hashes, F.xxhash64(F.lit(""))), number))
    lines = docs.select("doc_id", F.posexplode(F.split(_spaced(F.col("text")), "\n")).alias("line_no", "line"))
    sets = lines.where(F.trim("line") != "").select(F.struct("doc_id", "line_no").alias("at"), keys.alias("keys"))
    size = F.size("keys")
    prefix = size - F.ceil(size * similarity - _ROUNDING).cast("int") + 1
    return (
        sets.select(
            "at", F.xxhash64("keys").alias("digest"), F.hash("keys").alias("second"), size.alias("size"),
            F.expr(_PARITY).alias("parity"), F.expr(_UPPER_HALF).alias("upper"),
            F.array_distinct(F.transform(F.slice("keys", F.lit(1), prefix), lambda k: F.shiftright(k, 32).cast("int"))).alias("prefix"),
        )
        .groupBy("digest", "second", "size", "parity", "upper", "prefix").agg(F.min("at").alias("at"))
        .select("at", "size", "parity", "upper", "prefix")
    )


_LINE = ("doc_id", "line_no", "place", "size", "parity", "upper")


def _entries(lines: DataFrame, name: str, added: Column | int = 0) -> DataFrame:
    """One row per line and prefix word, the line's fields named ``name``_field; ``added`` goes on top of each place."""
    rows = lines.select(F.posexplode("prefix").alias("place", "word"), "at.doc_id", "at.line_no", "size", "parity", "upper", F.lit(added).alias("added"))
    rows = rows.withColumn("place", F.col("place") + F.col("added"))
    return rows.select("word", *(F.col(c).alias(f"{name}_{c}") for c in _LINE))


def _after(one: str, two: str) -> Column:
    """Whether line ``one`` stands after line ``two``."""
    doc, other = F.col(f"{one}_doc_id"), F.col(f"{two}_doc_id")
    return (doc > other) | ((doc == other) & (F.col(f"{one}_line_no") > F.col(f"{two}_line_no")))


def _differing(other: str = "b_") -> Column:
    """Least number of words in which lines a and b differ, by their bitmaps; ``other`` leads to the fields of b."""
    folded, upper = (F.col(f"a_{c}").bitwiseXOR(F.col(f"{other}{c}")) for c in ("parity", "upper"))
    both_long = F.least("a_size", F.col(f"{other}size")) > LONG_LINE
    return F.when(both_long, F.bit_count(upper) + F.bit_count(folded.bitwiseXOR(upper))).otherwise(F.bit_count(folded))


def _most_similar_of_first(entries: DataFrame) -> DataFrame:
    """Lines a beside the most similar b of the first lines with the same word that stand before them."""
    by_word = Window.partitionBy("word").orderBy("a_doc_id", "a_line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    line = F.struct(*(F.col(f"a_{c}").alias(f"b_{c}") for c in _LINE))
    numbers = range(1, FIRST_LINES + 1)
    beside = entries.select("*", F.row_number().over(by_word).alias("n"), *(F.nth_value(line, k).over(by_word).alias(f"first_{k}") for k in numbers))
    # Null, which least() skips, where the k-th line is not before this one.
    candidates = [F.when(F.col("n") > k, F.struct(_differing(f"first_{k}.b_").alias("differing"), F.col(f"first_{k}").alias("line"))) for k in numbers]
    return beside.where("n > 1").select(*entries.columns, F.least(*candidates).alias("best")).select(*entries.columns, "best.line.*")


def _may_match(similarity: float) -> Column:
    """Whether lines a and b can be similar enough by sizes, place of the shared word and parity; never if a is decided."""
    size, other = F.col("a_size"), F.col("b_size")
    shared = (size + other) * (similarity / (1 + similarity)) - _ROUNDING
    left = F.least(size - F.col("a_place"), other - F.col("b_place").bitwiseAND(_DECIDED - 1))
    return (F.least(size, other) >= F.greatest(size, other) * similarity - _ROUNDING) & (left >= shared) & (
        _differing() <= size + other - 2 * shared + _ROUNDING)


def _likely(found: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """Distinct pairs ``later``, ``earlier`` of lines a and b whose prefixes don't differ in too many words.

    Up to the lower of their last words, both prefixes are complete.
    """
    at = lambda name: F.struct(F.col(f"{name}_doc_id").alias("doc_id"), F.col(f"{name}_line_no").alias("line_no"))
    pairs = found.select(at("a").alias("later"), at("b").alias("earlier")).distinct()
    one, two = (lines.select(F.col("at").alias(at), F.col("size").alias(f"{at}_size"), F.col("prefix").alias(f"{at}_prefix")) for at in ("later", "earlier"))
    last = F.least(F.element_at("later_prefix", -1), F.element_at("earlier_prefix", -1))
    known = lambda prefix: F.size(F.filter(prefix, lambda word: word <= last))
    differing = known("later_prefix") + known("earlier_prefix") - 2 * F.size(F.array_intersect("later_prefix", "earlier_prefix"))
    most = (F.col("later_size") + F.col("earlier_size")) * ((1 - similarity) / (1 + similarity)) + _ROUNDING
    return stored(pairs.join(one, "later").join(two, "earlier").where(differing <= most).select("later", "earlier"))


def _verified(pairs: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """Places ``at`` of the later lines of those pairs that are similar, read from the texts again."""
    places = pairs.select(F.explode(F.array("later", "earlier")).alias("at")).groupBy(F.col("at.doc_id").alias("wanted")).agg(
        F.collect_set("at.line_no").alias("numbers"))
    if pairs.count() <= BROADCAST_PAIRS:
        places = F.broadcast(places)
    picked = docs.join(places, F.col("doc_id") == F.col("wanted")).select("doc_id", "numbers", F.split(_spaced(F.col("text")), "\n").alias("lines"))
    sets = picked.select("doc_id", F.explode(F.transform("numbers", lambda i: F.struct(i.alias("no"), F.get("lines", i).alias("line")))).alias("l")).select(
        F.struct("doc_id", F.col("l.no").alias("line_no")).alias("at"), "l.line")
    # The lines travel as text and are cut into words where they meet.
    one, two = sets.select(F.col("at").alias("later"), F.col("line").alias("a")), sets.select(F.col("at").alias("earlier"), F.col("line").alias("b"))
    met = pairs.join(one, "later").join(two, "earlier").select("later", words(F.col("a")).alias("a"), words(F.col("b")).alias("b"))
    shared = F.size(F.array_intersect("a", "b"))
    return met.where(
        shared >= similarity * (F.size("a") + F.size("b") - shared) - _ROUNDING
    ).select(F.col("later").alias("at")).distinct()


def first_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``kept``: the numbers of its lines that no earlier line resembles.

    ``docs`` has ``doc_id`` and ``text`` without nulls.  Earlier is a smaller
    ``doc_id``, or a line before in the same text.
    """
    lines = stored(distinct_lines(docs, word_rarity(docs), similarity))
    # Changed words are often the rarest, so the few words are not only the first ones.
    spread = [F.get("prefix", F.floor((F.size("prefix") - 1) * i / (FIRST_WORDS - 1)).cast("int")) for i in range(FIRST_WORDS)]
    few = _entries(lines.withColumn("prefix", F.array_distinct(F.array(*spread))), "a")
    simple = _most_similar_of_first(few).where(_may_match(similarity))
    gone = stored(_verified(_likely(simple, lines, similarity), docs, similarity))
    marked = lines.join(gone.withColumn("gone", F.lit(True)), "at", "left")
    added = F.when(F.col("gone"), _DECIDED).otherwise(0)
    # Both sides are the same rows, marks included, so Spark shuffles them once for the two.
    met = _entries(marked, "a", added).join(_entries(marked, "b", added), "word").where(_after("a", "b") & _may_match(similarity))
    pairs = _likely(met, lines, similarity)
    # Most of these lines resemble the first candidate; only the others are compared with all of theirs.
    also = stored(_verified(pairs.groupBy("later").agg(F.min("earlier").alias("earlier")), docs, similarity))
    rest = stored(pairs.join(also, pairs["later"] == also["at"], "left_anti"))
    kept = lines.select("at").join(gone.union(also).union(_verified(rest, docs, similarity)), "at", "left_anti")
    return kept.groupBy(F.col("at.doc_id").alias("doc_id")).agg(F.collect_list("at.line_no").alias("kept"))


def remove_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents with their later matching lines removed from ``text``, and ``lines_removed``.

    Lines without words stay, as do null and empty texts and documents of which
    nothing is left.  Documents without an id can't be ordered and stay as they
    are.  Rows that share an id are told apart: of a row that occurs twice, one
    copy keeps its lines.  Other columns stay, whatever their names.  A long
    text is split into lines whole.
    """
    docs = docs.drop("lines_removed")
    row_id, kept_by, numbers = (unused_name(docs, name) for name in ("row_id", "kept_by", "numbers"))
    rows = with_row_ids(docs, row_id)
    texts = rows.where("doc_id is not null and text is not null").select(F.col(row_id).alias("doc_id"), "text")
    kept = first_lines(texts, similarity).select(F.col("doc_id").alias(kept_by), F.col("kept").alias(numbers))
    lines = F.split("text", "\n")
    empty = F.filter(F.transform(lines, lambda line, i: F.when(F.btrim(line, F.lit(" " + _GAPS)) == "", i)), lambda i: i.isNotNull())
    all_numbers = F.sort_array(F.array_union(F.coalesce(numbers, F.array().cast("array<int>")), empty))
    joined = rows.join(kept, F.col(row_id) == F.col(kept_by), "left").withColumn(numbers, all_numbers)
    # The one-element array binds the lines, so the text is split once and not for each number.
    left = F.transform(F.array(lines), lambda bound: F.array_join(F.transform(numbers, lambda n: F.get(bound, n)), "\n"))[0]
    decided = F.col("doc_id").isNotNull() & F.col("text").isNotNull()
    return joined.select(*[
        F.when(decided, left).otherwise(F.col("text")).alias("text") if c == "text" else F.col(c) for c in docs.columns
    ], F.when(decided, F.size(lines) - F.size(numbers)).otherwise(0).alias("lines_removed"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines that resemble an earlier line, and how many went."""
    return remove_repeated_lines(read(spark, data_dir, "documents").select("doc_id", "text"))
