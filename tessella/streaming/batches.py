"""Exactly-once tables written from ``foreachBatch``.

``foreachBatch`` may run a micro-batch again after a failure.  A
:class:`CommittedBatches` table makes that harmless without deleting anything:
each run of a batch writes into a fresh attempt folder, then adds a commit
marker naming it to the batch's own commit folder.  A batch with a marker is
skipped, and readers only read committed attempts, so whatever a job that died
left half-written, data or marker, is never seen and never in the way.

Markers lie in blocks of ``BLOCK`` batches.  Once a block is full, the first reader that needs it
compacts it and all earlier ones into one file, so that looking back from a batch takes that file
and the markers of the batch's own block, however long the stream has been running.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MARKER = "attempt string, path string, parts array<string>"
BLOCK = 50
_LOG = f"{_MARKER}, batch_id bigint"


def _once(log: DataFrame) -> DataFrame:
    """One row per batch, even if a batch has several markers."""
    first = F.min(F.struct("path", "attempt", "parts"))
    return log.groupBy("batch_id").agg(first.alias("m")).select("m.attempt", "m.path", "m.parts", "batch_id")


class CommittedBatches:
    """A folder of per-batch outputs with a commit marker for each batch."""

    def __init__(self, root: str) -> None:
        self.root = root.rstrip("/")

    def _marker(self, batch_id: int) -> str:
        return f"{self.root}/_commits/block={batch_id // BLOCK}/batch_id={batch_id}"

    def path_of(self, spark: SparkSession, batch_id: int) -> str | None:
        """Folder of a committed batch, or None; reads that batch's marker alone."""
        try:
            marker = (spark.read.schema(_MARKER).parquet(self._marker(batch_id))
                      .agg(F.min("path")).first())
        except AnalysisException:
            return None
        return marker[0]

    def is_committed(self, spark: SparkSession, batch_id: int) -> bool:
        return self.path_of(spark, batch_id) is not None

    def write(self, df: DataFrame, batch_id: int, fmt: str = "parquet", partition_by: list[str] | None = None,
              parts: list[str] | None = None, **options: str) -> bool:
        """Write one batch's rows once; returns False when the batch was already committed.

        ``parts`` names what the batch holds, for example its days, so that ``read_parts`` finds it.
        """
        spark = df.sparkSession
        if self.is_committed(spark, batch_id):
            return False
        attempt = uuid.uuid4().hex
        path = f"{self.root}/data/batch_id={batch_id}/attempt={attempt}"
        df.write.format(fmt).partitionBy(*partition_by or []).options(**options).save(path)
        (spark.createDataFrame([(attempt, path, parts)], _MARKER).coalesce(1)
         .write.mode("append").parquet(self._marker(batch_id)))
        return True

    def _log(self, spark: SparkSession) -> DataFrame | None:
        """One row per committed batch."""
        log = self._markers(spark, "_commits")
        return None if log is None else _once(log)

    def _markers(self, spark: SparkSession, folder: str) -> DataFrame | None:
        try:
            log = spark.read.schema(_LOG).option("basePath", f"{self.root}/{folder.split('/')[0]}").parquet(f"{self.root}/{folder}")
        except AnalysisException:
            return None  # nothing was committed there yet
        return log.select("attempt", "path", "parts", "batch_id")

    def _blocks(self, spark: SparkSession, first: int, end: int) -> DataFrame:
        """Markers of the blocks from ``first`` up to, without, ``end``."""
        log = spark.createDataFrame([], _LOG)
        for block in range(first, end):
            found = self._markers(spark, f"_commits/block={block}")
            log = log if found is None else log.unionByName(found)
        return log

    def _compacted(self, spark: SparkSession, end: int) -> DataFrame:
        """Markers of all blocks before ``end``, from one file, which is written if it is missing."""
        for block in range(end, 0, -1):
            log = self._markers(spark, f"_log/before={block}")
            if log is not None:
                break
        else:
            block, log = 0, spark.createDataFrame([], _LOG)
        if block == end:
            return _once(log)
        whole = _once(log.unionByName(self._blocks(spark, block, end)))
        # A single file, which appears whole or not at all.
        whole.coalesce(1).write.mode("append").parquet(f"{self.root}/_log/before={end}")
        return self._compacted(spark, end)

    def read_parts(self, spark: SparkSession, schema: str, parts: list[str], before: int) -> DataFrame:
        """Rows of those batches before ``before`` that were written with one of ``parts``."""
        block = before // BLOCK
        log = _once(self._blocks(spark, block, block + 1)).where(F.col("batch_id") < before)
        if block:
            log = log.unionByName(self._compacted(spark, block))
        wanted = F.array(*(F.lit(p) for p in parts)).cast("array<string>")
        paths = [p for p, in log.where(F.arrays_overlap("parts", wanted)).select("path").collect()]
        return spark.read.schema(schema).option("basePath", f"{self.root}/data").parquet(*paths) if paths else spark.createDataFrame([], schema)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """All committed rows, with their ``batch_id``: the stored rows joined with the commit markers."""
        log = self._log(spark)
        if log is None:
            return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("bigint"))
        rows = spark.read.schema(f"{schema}, batch_id bigint, attempt string").parquet(f"{self.root}/data")
        columns = [c for c in rows.columns if c != "attempt"]
        return rows.join(log.select("batch_id", "attempt"), ["batch_id", "attempt"], "left_semi").select(*columns)

    def latest_path(self, spark: SparkSession) -> str | None:
        """Folder of the newest committed batch, or None."""
        log = self._log(spark)
        return None if log is None else log.agg(F.max_by("path", "batch_id")).first()[0]

    def version(self, spark: SparkSession, schema: str, batch_id: int) -> DataFrame | None:
        """Rows of one committed batch, or None."""
        path = self.path_of(spark, batch_id)
        return None if path is None else spark.read.schema(schema).parquet(path)

    def latest(self, spark: SparkSession, schema: str) -> DataFrame | None:
        """Rows of the newest committed batch, or None."""
        path = self.latest_path(spark)
        return None if path is None else spark.read.schema(schema).parquet(path)
