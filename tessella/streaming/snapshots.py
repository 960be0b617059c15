"""Weather snapshots as streams: once-only ingestion and a live dashboard table.

Snapshot files arrive continuously; the file source reads each new file once
and the checkpoint records which files were taken, so a restarted job resumes
without reading a file twice or skipping one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.plans.weather import FLAT_COLUMNS, SNAPSHOT_SCHEMA, flat_readings, latest_snapshots
from tessella.session import materialize, new_workspace, stream_path
from tessella.streaming.batches import CommittedBatches

FLAT_SCHEMA = "temperature double, city string, city_id bigint, pression int, date string"


def read_snapshot_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """New snapshot files as a stream, read with the declared element schema."""
    reader = spark.readStream.schema(SNAPSHOT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def weather_snapshot_stream_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                   files_per_batch: int | None = None) -> DataFrame:
    """Stream snapshot files into the flat reading table; returns the table's contents.

    However late a snapshot arrives, each (file, city) is stored once: a batch
    leaves out readings that earlier batches stored, which it looks up only in
    the batches that share a day with it.
    """
    out = out_dir or new_workspace(spark, "weather_ingest")
    table = CommittedBatches(f"{out}/readings")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if table.is_committed(session, batch_id):
            return
        readings = materialize(flat_readings(batch).withColumn("day", F.concat(F.lit("d"), F.substring("date", 1, 10))))
        days = [r.day for r in readings.select("day").distinct().collect()]
        stored = table.read_parts(session, f"{FLAT_SCHEMA}, day string", days, batch_id).where(F.col("day").isin(days))
        table.write(readings.join(stored.select("city_id", "date"), ["city_id", "date"], "left_anti")
                    .select(*FLAT_COLUMNS, "day"), batch_id, partition_by=["day"], parts=days)

    stream = read_snapshot_stream(spark, stream_path(data_dir, "weather_snapshots"), files_per_batch)
    q = (stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{out}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return table.read(spark, f"{FLAT_SCHEMA}, day string").select(*FLAT_COLUMNS)


def weather_latest_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          n: int = 20, files_per_batch: int | None = None) -> DataFrame:
    """Keep a dashboard of the ``n`` newest snapshots current as snapshots stream in.

    Each micro-batch merges its readings into the previous dashboard version and
    keeps the newest snapshots by date, so a late snapshot still takes its place.
    Every batch writes a new committed version; a replayed batch finds its
    version committed and leaves it as it is.  Returns the newest version.
    """
    out = out_dir or new_workspace(spark, "weather_dashboard")
    versions = CommittedBatches(f"{out}/dashboard")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if versions.is_committed(batch.sparkSession, batch_id):
            return
        readings = flat_readings(batch)
        previous = versions.version(batch.sparkSession, FLAT_SCHEMA, batch_id - 1)
        merged = readings if previous is None else previous.unionByName(readings)
        merged = merged.dropDuplicates(["city_id", "date"])
        versions.write(latest_snapshots(merged, n), batch_id)

    stream = read_snapshot_stream(spark, stream_path(data_dir, "weather_snapshots"), files_per_batch)
    q = (stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{out}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    newest = versions.latest(spark, FLAT_SCHEMA)
    return newest if newest is not None else spark.createDataFrame([], FLAT_SCHEMA)
