"""Session construction, table loading and job workspaces.

Every job in this package takes a ``SparkSession`` and the folder that holds the
input tables.  Jobs that write (catalog tables, rejects, models, stream sinks and
checkpoints) write below a *workspace*: a fresh folder per run inside the shared
location the cluster names in ``spark.checkpoint.dir`` (falling back to the
catalog's warehouse location).  A run never removes anything it did not create.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession


# Settings for large inputs (tens of terabytes on hundreds of executors): many
# shuffle partitions that adaptive execution coalesces down to ~256 MB each,
# 256 MB input splits, skew splitting for joins and rebalanced writes.
LARGE_INPUT_SETTINGS = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.rebalancePartitionsSmallPartitionFactor": "0.2",
}


def build_session(master: str | None = None, app_name: str = "tessella",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, and its skew handling splits oversized join partitions; timestamps are
    interpreted in UTC; the web UI is off.  Pass ``extra=LARGE_INPUT_SETTINGS``
    (plus ``spark.checkpoint.dir`` on shared storage) for large inputs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Remove reliable checkpoints this application wrote once nothing refers to them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """A path the file stream source accepts for a table stored as one file or as a folder.

    The stream source needs a folder or a glob; a one-character class in the
    suffix makes the table path a glob that matches the table itself.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for job outputs: ``spark.checkpoint.dir`` if set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A folder path no other run uses, below the shared root."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/tessella/{job}-{stamp}-{uuid.uuid4().hex[:8]}"


def new_name(prefix: str) -> str:
    """A catalog identifier no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give ``Dataset.checkpoint`` a home: the shared root, when none is set."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/tessella/_rdd_checkpoints")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used for small intermediate tables (aggregated counts) that several later
    steps read, so the row-level input behind them is scanned and shuffled once.
    The checkpoint lives in the shared checkpoint folder, so it survives the
    loss of an executor.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
