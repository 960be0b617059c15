"""Message topics as Structured Streaming jobs: decode, count words, publish.

Messages have the layout of a log-topic record: ``topic``, ``partition``,
``offset``, binary ``key`` and ``value``, and the producer ``timestamp``.  The
same transforms run on a broker stream (``read_topic``) or on a table of stored
messages read as a file stream (``read_stored_topic``); each job checkpoints its
progress, so a restart resumes where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessella.functions.columns import split_spaces
from tessella.session import new_workspace, stream_path
from tessella.streaming.batches import CommittedBatches

MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()), T.StructField("timestamp", T.TimestampType())])
WINDOW = "30 seconds"


def read_topic(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """A broker topic as a stream, from the earliest offsets (needs the Kafka connector)."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", "earliest").load())


def read_stored_topic(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stored messages as a stream: every file present is read, oldest first."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Keys and values as UTF-8 text; each invalid byte becomes U+FFFD, null stays null."""
    def text(c: str) -> F.Column:
        return F.make_valid_utf8(F.col(c).cast("string"))

    return messages.select("topic", "partition", "offset", text("key").alias("key_text"),
                           text("value").alias("value_text"), "timestamp")


def message_words(decoded: DataFrame, *keep: str) -> DataFrame:
    """Lower-cased value text split on every single space (empty words kept)."""
    return decoded.where(F.col("value_text").isNotNull()).select(
        *keep, F.explode(split_spaces(F.lower("value_text"))).alias("word"))


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def topic_decode(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode every stored message into a Parquet table; returns the table's contents.

    The file sink and the checkpoint together commit each batch exactly once.
    """
    out = out_dir or new_workspace(spark, "topic_decode")
    stream = decode_messages(read_stored_topic(spark, stream_path(data_dir, "topic_messages")))
    _run(stream.writeStream.format("parquet").option("path", f"{out}/table"), f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/table")


def topic_batch_word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Word counts per micro-batch; counts restart with every batch.

    Each batch is aggregated on its own (no state across batches) and written
    once under its batch id.
    """
    out = out_dir or new_workspace(spark, "topic_word_count")
    table = CommittedBatches(f"{out}/counts")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        counts = message_words(batch).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
        table.write(counts, batch_id)

    stream = decode_messages(read_stored_topic(spark, stream_path(data_dir, "topic_messages"), files_per_batch))
    _run(stream.writeStream.foreachBatch(per_batch), f"{out}/checkpoint")
    return table.read(spark, "word string, count bigint").select("batch_id", "word", "count")


def topic_window_word_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Word counts in 30-second event-time windows, late messages included.

    Each micro-batch adds its partial counts per (window, word); the result is
    their sum.  A late message simply adds to its window in a later batch, so no
    window ever closes, no state is kept between batches, and nothing is dropped.
    """
    out = out_dir or new_workspace(spark, "topic_window_counts")
    table = CommittedBatches(f"{out}/partials")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        words = message_words(batch, "timestamp")
        partial = (words.groupBy(F.window("timestamp", WINDOW).start.alias("window_start"), "word")
                   .agg(F.count(F.lit(1)).alias("count")))
        table.write(partial, batch_id)

    stream = decode_messages(read_stored_topic(spark, stream_path(data_dir, "topic_messages"), files_per_batch))
    _run(stream.writeStream.foreachBatch(per_batch), f"{out}/checkpoint")
    partials = table.read(spark, "window_start timestamp, word string, count bigint")
    return partials.groupBy("window_start", "word").agg(F.sum("count").cast("bigint").alias("count"))


def topic_window_word_counts_closed(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                    files_per_batch: int | None = None, lateness_seconds: int = 600) -> DataFrame:
    """Final word counts of 30-second windows, each emitted once, when it closes.

    Every partition of a topic has its own clock: its newest timestamp so far.  A window closes when the slowest clock is
    ``lateness_seconds`` past its end, so a partition that lags behind loses no message.  Partitions that
    have messages waiting when the job starts count from the start.  Every micro-batch writes one version of the
    clocks and open windows, which is all that the next batch reads, and the counts of the windows that it closed.
    Messages for windows that earlier batches closed go to the folder ``late``.

    At the end of the input, the result also holds the windows that the newest timestamp of all calls for.  They stay open for
    messages that slower partitions may bring in a later run.
    """
    out = out_dir or new_workspace(spark, "topic_closed_windows")
    table, late = CommittedBatches(f"{out}/windows"), CommittedBatches(f"{out}/late")
    clock = "topic string, partition int, newest bigint, closed_to bigint"
    schema = f"window_start timestamp, word string, count bigint, {clock}, state string"
    lateness = lateness_seconds * 1_000_000
    path = stream_path(data_dir, "topic_messages")
    # One row per partition, as many as the topics were set up with.
    waiting = {tuple(r): None for r in spark.read.schema(MESSAGE_SCHEMA).parquet(path).select("topic", "partition").distinct().collect()}
    start = F.window("timestamp", WINDOW).start
    end = F.unix_micros(F.col("window_start") + F.expr(f"INTERVAL {WINDOW}"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if table.is_committed(session, batch_id):
            return
        before = table.version(session, schema, batch_id - 1)
        before = session.createDataFrame([], schema) if before is None else before.where("state = 'open'")
        # Clocks are kept in rows of their own, without a window.
        last = before.where("word is null").select("topic", "partition", "newest", "closed_to").collect()
        closed_before = max((r.closed_to for r in last if r.closed_to is not None), default=None)
        seen = batch.groupBy("topic", "partition").agg(F.max(F.unix_micros("timestamp")).alias("newest")).collect()
        clocks = dict(waiting)
        for topic, partition, newest in (r[:3] for r in (*last, *seen)):
            known = clocks.get((topic, partition))
            clocks[topic, partition] = newest if known is None else known if newest is None else max(known, newest)
        closed_now = closed_before
        if clocks and None not in clocks.values():
            closed_now = max(t for t in (closed_before, min(clocks.values()) - lateness) if t is not None)
        messages = batch.withColumn("window_start", start)
        is_late = F.coalesce(end <= F.lit(closed_before).cast("bigint"), F.lit(False))
        late.write(messages.where(is_late), batch_id)
        words = message_words(messages.where(~is_late), "window_start").withColumn("count", F.lit(1).cast("bigint"))
        counts = (before.where("word is not null").select("window_start", "word", "count").unionByName(words)
                  .groupBy("window_start", "word").agg(F.sum("count").alias("count")))
        windows = counts.withColumn("state", F.when(end <= F.lit(closed_now).cast("bigint"), "closed").otherwise("open"))
        now = session.createDataFrame([(*key, newest, closed_now, "open") for key, newest in clocks.items()], f"{clock}, state string")
        table.write(windows.unionByName(now, allowMissingColumns=True), batch_id, partition_by=["state"])

    stream = decode_messages(read_stored_topic(spark, path, files_per_batch))
    _run(stream.writeStream.foreachBatch(per_batch), f"{out}/checkpoint")
    closed = table.read(spark, schema).where("state = 'closed'")
    last = table.latest(spark, schema)
    if last is not None:
        waiting_windows = last.where("state = 'open'")
        newest = waiting_windows.agg(F.max("newest")).first()[0]
        closed = closed.unionByName(waiting_windows.where(end <= F.lit(None if newest is None else newest - lateness).cast("bigint")), allowMissingColumns=True)
    return closed.select("window_start", "word", "count")


def reading_messages(flat: DataFrame) -> DataFrame:
    """Keyless messages whose value is the reading as a UTF-8 JSON object.

    Fields are temperature, city, city_id, pression and date; nulls are written
    as JSON null and non-ASCII letters are kept as they are.
    """
    doc = F.to_json(F.struct("temperature", "city", "city_id", "pression", "date"),
                    {"ignoreNullFields": "false"})
    return flat.select(F.lit(None).cast("binary").alias("key"), F.encode(doc, "UTF-8").alias("value"))


def write_topic(messages: DataFrame, servers: str | None = None, topic: str | None = None,
                path: str | None = None) -> None:
    """Publish messages to a broker topic, or store them in the record layout at ``path``."""
    if servers:
        (messages.write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", topic).save())
    else:
        messages.write.mode("errorifexists").parquet(path)


def topic_publish_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish every flat weather reading as a JSON message; returns the messages."""
    from tessella.plans.weather import flat_readings, read_snapshots

    messages = reading_messages(flat_readings(read_snapshots(spark, data_dir)))
    path = f"{out_dir or new_workspace(spark, 'topic_readings')}/readings"
    write_topic(messages, path=path)
    return spark.read.parquet(path)


TOPIC_DECODE_SQL = """
SELECT topic, partition, "offset", decode(key) AS key_text, decode(value) AS value_text,
       timezone('UTC', timestamp) AS timestamp FROM topic_messages
"""

TOPIC_WINDOW_WORD_COUNTS_SQL = """
WITH w AS (SELECT time_bucket(INTERVAL 30 SECOND, timezone('UTC', timestamp)) AS window_start,
                  unnest(string_split(lower(decode(value)), ' ')) AS word
           FROM topic_messages WHERE value IS NOT NULL)
SELECT window_start, word, count(*) AS count FROM w GROUP BY 1, 2
"""

# All messages in one batch, so that none is late.
TOPIC_WINDOW_WORD_COUNTS_CLOSED_SQL = "SELECT * FROM (" + TOPIC_WINDOW_WORD_COUNTS_SQL + """)
WHERE window_start + INTERVAL 30 SECOND <= (SELECT max(timezone('UTC', timestamp)) FROM topic_messages) - INTERVAL 10 MINUTE
"""
