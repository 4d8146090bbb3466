"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job of this package relies on.  Adaptive execution re-plans
# joins and coalesces partitions at run time and splits skewed join
# partitions; the session time zone pins timestamp semantics.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def cluster_conf(input_bytes: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings sized for a cluster run over ``input_bytes`` of raw tables.

    Shuffle partitions are sized so a partition holds about
    ``target_partition_bytes`` of the largest shuffle (the sale history moves
    once, nearly whole), scan splits match that size, and adaptive execution
    coalesces small partitions and splits skewed join partitions.  Dimension
    broadcasts are decided by the jobs after a row-count check, so automatic
    broadcasting stays at Spark's default size.
    """
    partitions = max(200, -(-input_bytes // target_partition_bytes))
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "repsales") -> SparkSession:
    """A local-mode session with the recommended settings and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", os.environ.get("REPSALES_DRIVER_MEMORY", "8g"))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_DIRS: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can read and write, named by ``spark.checkpoint.dir``.

    Prepared tables, checkpoints and stream state live below it, so a rerun
    finds what an earlier run stored.  When the setting is missing and the
    session runs in local mode, one fresh folder per context is made and
    registered as the checkpoint folder; on a cluster a missing setting is an
    error, since a machine-local folder would not be visible to executors.
    """
    sc = spark.sparkContext
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    key = id(sc._jsc)
    if key in _LOCAL_DIRS:
        return _LOCAL_DIRS[key]
    if sc.master.startswith("local"):
        made = tempfile.mkdtemp(prefix="repsales-")
        sc.setCheckpointDir(made + "/checkpoints")
        _LOCAL_DIRS[key] = made
        return made
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


# Folder below the shared folder that holds this package's stored tables and
# stream state; a new layout of those tables gets a new name.
STATE_LAYOUT = "repsales-state-2"


def state_dir(spark: SparkSession) -> str:
    """Where prepared tables, change stores and stream state live."""
    return f"{shared_dir(spark)}/{STATE_LAYOUT}"


def table_path(data_dir: str, name: str) -> str:
    """Location of a raw table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def materialize(df):
    """Write ``df`` once as Parquet below the shared checkpoint folder and return a DataFrame reading it.

    Used where a plan reads an intermediate result twice, so the work above
    it runs once; the lineage is cut, so a lost executor re-reads the stored
    rows instead of recomputing them, and later steps read only the columns
    they need.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/stored/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
