"""The merged sale history as a stored table that each batch of changes keeps current.

The table has two layers: the base history, stored once without copies, and the
sales that changes have decided since, which replace their base rows when the
table is read.  The changed sales are split into parts by a hash of the sale id.
A batch rewrites only the parts that hold one of its ids, into a folder of its
own; the newest folder of each part is the current one.  So a batch costs what
has changed, not the whole history.  Every changed sale keeps the delivery that
decided it, and deleted ones stay as marked rows, so an older delivery that lands
late changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repsales.functions import columns as C
from repsales.operators.sales import deduplicate_sales
from repsales.operators.updates import replace_changed
from repsales.sources import store

PART_ROWS = 1_000_000

_OTHERS = [c for c in C.SALE_COLUMNS if c != "transaction_id"]
_SCHEMA = ", ".join([
    "transaction_id string", "decided_by struct<file_name: string, landed_at: timestamp, line_id: bigint>",
    *[f"{c} {'bigint' if c == 'price' else 'string'}" for c in _OTHERS],
])


class MergedHistory:
    """A merged history below ``location``; the first use stores the ``base`` history.

    Changed sales get one part for each ``part_rows`` rows of the base.
    """

    def __init__(self, spark: SparkSession, location: str, base: DataFrame, part_rows: int = PART_ROWS):
        self.spark, self.location = spark, location
        self.start = store.finished_attempt(spark, f"{location}/base")
        if self.start is None:
            parts = -(-base.count() // part_rows) or 1
            self.start = f"{location}/base/{parts}-parts-{uuid.uuid4().hex}"
            store.write_table(deduplicate_sales(base).select(*C.SALE_COLUMNS), self.start)

    @property
    def parts(self) -> int:
        return int(self.start.rsplit("/", 1)[-1].split("-")[0])

    def _part(self):
        return F.pmod(F.xxhash64("transaction_id"), F.lit(self.parts)).alias("part")

    def _folders(self, before: int | None = None) -> dict[int, str]:
        """The current folder of each part that has changes, as of the batches ``before`` that id."""
        found = {}
        for path in store.first_per_batch(self.spark, f"{self.location}/changed", before):
            for name in store.subfolders(self.spark, path):
                if name.startswith("part="):
                    found[int(name[5:])] = f"{path}/{name}"
        return found

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(_SCHEMA).parquet(*folders) if folders else self.spark.createDataFrame([], _SCHEMA)

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Merge a batch of typed changes; a batch that stopped half way and runs again starts from the state before it."""
        fresh = changes.withColumn("transaction_id", C.strip_id_braces("transaction_id")).select(
            "transaction_id", F.struct("file_name", "landed_at", "line_id").alias("decided_by"), *_OTHERS
        )
        touched = [r.part for r in fresh.select(self._part()).distinct().collect()]
        current = self._folders(batch_id)
        rows = self._read([current[p] for p in touched if p in current]).unionByName(fresh)
        deciding = rows.groupBy("transaction_id").agg(F.max_by(F.struct("decided_by", *_OTHERS), "decided_by").alias("r"))
        split = deciding.select("transaction_id", "r.*", self._part()).repartition("part")
        split.write.mode("errorifexists").partitionBy("part").parquet(
            f"{self.location}/changed/batch-{batch_id:012d}-{uuid.uuid4().hex}"
        )

    def current(self) -> DataFrame:
        """The merged history: one row for each sale that no delivery deleted."""
        return replace_changed(store.read_table(self.spark, self.start), self._read(list(self._folders().values())))
