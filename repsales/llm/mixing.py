"""Document rates that mix a corpus to target weights per domain.

A document rarely belongs to one domain only.  A naive Bayes classifier,
learned from a labelled table, gives each document a probability per domain.
Rates are then fitted so that the expected number of tokens per domain meets
the targets: nonnegative least squares by projected gradient steps, each one an
aggregation over all documents.  The gradient is scaled by the domains' own
Gram matrix, which takes a handful of steps instead of hundreds.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repsales.llm.tables import read, stored

MAX_TRAINING_ROWS = 8_000
EVIDENCE = 256  # words and traits that the classifier looks at
MIN_DOCUMENTS = 4  # labelled documents that a word must occur in
PRIOR_DOCUMENTS = 20
STEPS = 12
TOLERANCE = 1e-6  # of the total, for the tokens per domain
TARGETS = {"clean": 0.92, "low_quality": 0.04, "toxic": 0.04}


def domain_labels(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``domain`` of the labelled documents."""
    domain = F.when(F.col("quality") == 0, "low_quality").when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "clean")
    return labels.select("doc_id", domain.alias("domain")).where("domain is not null").dropDuplicates(["doc_id"])


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s"), "")


def evidence(text: Column, distinct: Column) -> Column:
    """Distinct words of a text and its traits, each trait in steps."""
    size = F.greatest(F.length(text), F.lit(1))
    grade = lambda name, share: F.concat(F.lit(f"\t{name}="), F.coalesce(F.floor(F.least(share, F.lit(1.0)) * 20), F.lit(0)).cast("string"))
    marks = (size - F.length(F.translate(text, "!#$%&*|", ""))) / size
    return F.concat(distinct, F.array(grade("new words", F.size(distinct) * 6 / size), grade("marks", 4 * marks)))


@dataclass
class DomainModel:
    """Log-probability of each domain, and what each piece of evidence adds to it.

    A lookup in ``weights`` goes through them in order, so frequent evidence comes first.
    """

    domains: list[str]
    prior: list[float]
    weights: dict[str, list[float]]

    def measure(self, docs: DataFrame) -> DataFrame:
        """Adds ``mix_tokens`` (words) and ``mix_domains``, the probability of each domain in the order of ``domains``."""
        logs = prior = F.array(*map(F.lit, self.prior))
        if self.weights:
            table = F.create_map(*(x for k, v in self.weights.items() for x in (F.lit(k), F.array(*map(F.lit, v)))))
            known = F.array_intersect(F.array(*map(F.lit, self.weights)), evidence(F.col("text"), F.col("mix_distinct")))
            logs = F.aggregate(known, prior, lambda sums, e: F.zip_with(sums, F.element_at(table, e), lambda a, b: a + b))
        over = lambda log: F.aggregate("mix_domains", F.lit(0.0), lambda total, other: total + F.exp(other - log))
        return (
            docs.withColumn("mix_words", _words(F.col("text"))).withColumn("mix_distinct", F.array_distinct("mix_words"))
            .withColumns({"mix_tokens": F.size("mix_words"), "mix_domains": logs}).drop("mix_words", "mix_distinct")
            .withColumn("mix_domains", F.transform("mix_domains", lambda log: 1 / over(log)))
        )


def learn_domains(docs: DataFrame, labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DomainModel:
    """Naive Bayes over the evidence that tells the domains apart best.

    Learns from at most ``max_rows`` labelled documents, picked by a hash of
    their id.  Without any there is one domain, ``all``.
    """
    picked = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    seen = stored(docs.select("doc_id", "text").join(picked, "doc_id").select("domain", evidence(F.col("text"), F.array_distinct(_words(F.col("text")))).alias("evidence")))
    sizes = {r["domain"]: r["count"] for r in seen.groupBy("domain").count().orderBy("domain").collect()}
    if not sizes:
        return DomainModel(["all"], [0.0], {})
    domains, total = list(sizes), sum(sizes.values())
    counts = seen.select("domain", F.explode("evidence").alias("e")).groupBy("e").pivot("domain", domains).count().na.fill(0)
    everywhere = sum((F.col(f"`{d}`") for d in domains), F.lit(0))
    mean = everywhere / total
    # A small domain's shares lean on the mean, so that chance finds in few documents weigh little.
    share = {d: (F.col(f"`{d}`") + PRIOR_DOCUMENTS * mean) / (n + PRIOR_DOCUMENTS) for d, n in sizes.items()}
    spread = sum((n * share[d] * F.abs(F.log(share[d] / mean)) for d, n in sizes.items()), F.lit(0.0))
    best = (
        counts.where(everywhere >= MIN_DOCUMENTS).withColumn("spread", spread).orderBy(F.desc("spread"), "e").limit(EVIDENCE)
        .select("e", everywhere.alias("seen"), F.array(*(F.log(share[d] / mean) for d in domains)).alias("weights")).collect()
    )
    best.sort(key=lambda row: -row["seen"])
    return DomainModel(domains, [float(np.log(n / total)) for n in sizes.values()], {r["e"]: r["weights"] for r in best})


def fit_rates(measured: DataFrame, targets: list[float], steps: int = STEPS) -> tuple[Column, list[float]]:
    """The rate of a document as an expression over ``mix_domains``, and the tokens reached per domain.

    ``measured`` has ``mix_tokens`` and ``mix_domains`` of every document; only sums per domain reach the driver.
    """
    count = len(targets)
    part = [F.col("mix_domains")[k] for k in range(count)]
    goal, rate, reached = np.array(targets, float), F.lit(1.0), np.zeros(count)
    for step in range(steps + 1):
        held = measured.withColumn("rate", rate)
        active = F.when(F.col("rate") > 0, F.col("mix_tokens")).otherwise(0)
        row = held.agg(
            *(F.sum(F.col("rate") * F.col("mix_tokens") * p) for p in part),
            *(F.sum(active * part[i] * part[j]) for i in range(count) for j in range(count)),
        ).first()
        values = np.array([v or 0.0 for v in row], float)
        reached, gram = values[:count], values[count:].reshape(count, count)
        if step == steps or np.abs(reached - goal).max() <= TOLERANCE * max(goal.sum(), 1):
            break
        move = np.linalg.lstsq(gram, reached - goal, rcond=1e-9)[0]
        rate = F.greatest(rate - sum((F.lit(float(m)) * p for m, p in zip(move, part, strict=True)), F.lit(0.0)), F.lit(0.0))
    return rate, reached.tolist()


def mix_to_targets(docs: DataFrame, labels: DataFrame, targets: dict[str, float] | None = None, texts: bool = True) -> DataFrame:
    """The documents with ``mix_tokens``, ``mix_domains`` (probability by domain) and ``mix_rate``.

    A rate of 1.5 means that a document should be seen one and a half times on
    average.  Targets are shares of the corpus's tokens, which keeps its size;
    a domain without a target gets nothing, and one that no labelled document
    has is left out.  Targets that no rates can meet give a warning with the
    tokens reached.  Null and empty texts have no tokens; they get the rate
    of their probabilities.  Columns of these names are replaced.  Without
    ``texts`` the result lacks the column ``text`` and every text is read once.
    """
    model = learn_domains(docs, domain_labels(labels))
    docs = docs.drop("mix_tokens", "mix_domains", "mix_rate")
    measured = stored(model.measure(docs).select("mix_tokens", "mix_domains") if texts else model.measure(docs).drop("text"))
    total = measured.agg(F.sum("mix_tokens")).first()[0] or 0
    wanted = np.array([(targets or TARGETS).get(d, 0.0) for d in model.domains]) if model.weights else np.array(np.exp(model.prior))
    goal = wanted / max(wanted.sum(), 1e-12) * total
    rate, reached = fit_rates(measured, goal.tolist())
    if max(np.abs(reached - goal).max(initial=0), total - goal.sum()) > TOLERANCE * max(total, 1):
        warnings.warn(f"no rates meet the targets; tokens wanted and reached: {dict(zip(model.domains, zip(goal, reached), strict=True))}", stacklevel=2)
    named = F.map_from_arrays(F.array(*map(F.lit, model.domains)), F.col("mix_domains"))
    return (model.measure(docs) if texts else measured).withColumn("mix_rate", rate).withColumn("mix_domains", named)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate of every document, and its probability of being clean, toxic or of low quality."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return mix_to_targets(docs, read(spark, data_dir, "labels"), texts=False)
