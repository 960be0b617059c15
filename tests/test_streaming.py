"""Streaming jobs equal their batch counterparts and survive restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from tessella.streaming import topics as T

from .oracle import assert_matches


def test_decode_and_windows_match_sql(spark, sf001, odd, tmp_path):
    for i, d in enumerate((sf001, odd)):
        assert_matches(T.topic_decode(spark, d, str(tmp_path / f"dec{i}")), d, T.TOPIC_DECODE_SQL)
        assert_matches(T.topic_window_word_counts(spark, d, str(tmp_path / f"win{i}")), d,
                       T.TOPIC_WINDOW_WORD_COUNTS_SQL)


def test_batch_word_count_law(spark, sf001, tmp_path):
    out = T.topic_batch_word_count(spark, sf001, str(tmp_path / "wc"))
    totals = {r.word: r.n for r in out.groupBy("word").agg(F.sum("count").alias("n")).collect()}
    decoded = T.decode_messages(spark.read.parquet(f"{sf001}/topic_messages.parquet"))
    want = {r.word: r["count"] for r in T.message_words(decoded).groupBy("word").count().collect()}
    assert totals == want


def _split_files(spark, src, dest, parts):
    df = spark.read.parquet(src)
    df.repartition(parts).write.parquet(dest)
    return sorted(f for f in os.listdir(dest) if f.endswith(".parquet"))


def test_word_counts_over_several_batches(spark, sf001, tmp_path):
    staged = tmp_path / "in" / "topic_messages.parquet"
    files = _split_files(spark, f"{sf001}/topic_messages.parquet", str(staged), 4)
    assert len(files) == 4
    out = T.topic_batch_word_count(spark, str(tmp_path / "in"), str(tmp_path / "wc"), files_per_batch=1)
    assert out.select("batch_id").distinct().count() == 4
    totals = {r.word: r.n for r in out.groupBy("word").agg(F.sum("count").alias("n")).collect()}
    decoded = T.decode_messages(spark.read.parquet(f"{sf001}/topic_messages.parquet"))
    want = {r.word: r["count"] for r in T.message_words(decoded).groupBy("word").count().collect()}
    assert totals == want
    windows = T.topic_window_word_counts(spark, str(tmp_path / "in"), str(tmp_path / "win"), files_per_batch=1)
    assert_matches(windows, sf001, T.TOPIC_WINDOW_WORD_COUNTS_SQL)


def test_decode_restart_resumes_without_loss_or_duplicates(spark, sf001, tmp_path):
    staged = str(tmp_path / "staged")
    files = _split_files(spark, f"{sf001}/topic_messages.parquet", staged, 4)
    incoming = tmp_path / "incoming" / "topic_messages.parquet"
    incoming.mkdir(parents=True)
    out = str(tmp_path / "decoded")
    for batch in (files[:1], files[1:]):
        for f in batch:
            os.link(os.path.join(staged, f), incoming / f)
        got = T.topic_decode(spark, str(tmp_path / "incoming"), out)
    want = T.decode_messages(spark.read.parquet(f"{sf001}/topic_messages.parquet"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_replayed_batch_is_written_once(spark, tmp_path):
    from tessella.streaming.batches import CommittedBatches

    table = CommittedBatches(str(tmp_path / "t"))
    first = spark.createDataFrame([("a", 1)], "word string, count bigint")
    replay = spark.createDataFrame([("a", 1)], "word string, count bigint")
    assert table.write(first, 0) is True
    assert table.write(replay, 0) is False
    assert table.write(spark.createDataFrame([("b", 2)], "word string, count bigint"), 1) is True
    rows = sorted(tuple(r) for r in table.read(spark, "word string, count bigint").collect())
    assert rows == [("a", 1, 0), ("b", 2, 1)]
    assert [tuple(r) for r in table.latest(spark, "word string, count bigint").collect()] == [("b", 2)]


def test_half_written_marker_does_not_block_a_replay(spark, tmp_path):
    from tessella.streaming.batches import CommittedBatches

    table = CommittedBatches(str(tmp_path / "t"))
    (tmp_path / "t" / "_commits" / "block=0" / "batch_id=0" / "_temporary").mkdir(parents=True)
    rows = spark.createDataFrame([("a", 1)], "word string, count bigint")
    assert table.write(rows, 0) is True and table.write(rows, 0) is False
    assert [tuple(r) for r in table.read(spark, "word string, count bigint").collect()] == [("a", 1, 0)]


def test_windows_close_once_and_late_messages_are_kept(spark, sf001, tmp_path):
    assert_matches(T.topic_window_word_counts_closed(spark, sf001), sf001, T.TOPIC_WINDOW_WORD_COUNTS_CLOSED_SQL)
    # Made-up messages: seconds of their timestamps and their texts, one file a batch, with a restart after the second.
    incoming, out = tmp_path / "in" / "topic_messages.parquet", str(tmp_path / "out")
    batches = [[(0, "a b"), (40, "a"), (620, None)], [(10, "a"), (631, "c")], [(5, "a a"), (45, "a"), (1300, "d")]]
    for k, messages in enumerate(batches):
        rows = [("chatter", 0, 10 * k + i, None, text and text.encode(), s) for i, (s, text) in enumerate(messages)]
        (spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary, s long")
         .withColumn("timestamp", F.timestamp_seconds("s")).drop("s").coalesce(1).write.mode("append").parquet(str(incoming)))
        if k:
            got = T.topic_window_word_counts_closed(spark, str(tmp_path / "in"), out, files_per_batch=1)
            found = {(r.s, r.word): r["count"] for r in got.select(F.unix_seconds("window_start").alias("s"), "word", "count").collect()}
            assert got.count() == len(found)
            assert found == {(0, "a"): 2, (0, "b"): 1} | ({(30, "a"): 2, (630, "c"): 1} if k == 2 else {})
    late = spark.read.parquet(f"{out}/late/data")
    assert [r.value_text for r in late.collect()] == ["a a"]


def _arrive(spark, folder, messages):
    """One more file of made-up messages: partition, offset, seconds of the timestamp, text."""
    rows = [("chatter", p, o, None, text.encode(), s) for p, o, s, text in messages]
    (spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary, s long")
     .withColumn("timestamp", F.timestamp_seconds("s")).drop("s").coalesce(1).write.mode("append").parquet(str(folder)))


def test_a_slow_partition_loses_no_message(spark, tmp_path):
    incoming, out = tmp_path / "in" / "topic_messages.parquet", str(tmp_path / "out")

    def counts():
        got = T.topic_window_word_counts_closed(spark, str(tmp_path / "in"), out, files_per_batch=1)
        rows = got.select(F.unix_seconds("window_start").alias("s"), "word", "count").collect()
        assert len({r[:2] for r in rows}) == len(rows)
        return {r[:2]: r[2] for r in rows}

    _arrive(spark, incoming, [(0, 0, 10, "a"), (0, 1, 2000, "b")])
    _arrive(spark, incoming, [(1, 0, 12, "a")])
    _arrive(spark, incoming, [(1, 1, 20, "a"), (1, 2, 400, "c")])
    assert counts() == {(0, "a"): 3, (390, "c"): 1}
    # After a restart, the slow partition is still on time; the fast one's straggler is late only once its window has closed.
    _arrive(spark, incoming, [(1, 3, 700, "c"), (1, 4, 25, "a")])
    _arrive(spark, incoming, [(0, 2, 15, "a"), (1, 5, 410, "c")])
    assert counts() == {(0, "a"): 4, (390, "c"): 2, (690, "c"): 1}
    late = spark.read.parquet(f"{out}/late/data").collect()
    assert [(r.partition, r.offset) for r in late] == [(0, 2)]


def test_a_batch_reads_only_the_log_and_days_it_needs(spark, tmp_path, monkeypatch):
    from tessella.streaming import batches

    monkeypatch.setattr(batches, "BLOCK", 3)
    table = batches.CommittedBatches(str(tmp_path / "t"))
    for i in range(8):
        day = f"d{i % 2}"
        assert table.read_parts(spark, "n int, day string", [day], i).count() == i // 2
        table.write(spark.createDataFrame([(i, day)], "n int, day string"), i, partition_by=["day"], parts=[day])
    assert sorted(r.n for r in table.read_parts(spark, "n int, day string", ["d1"], 8).collect()) == [1, 3, 5, 7]
    assert table.read_parts(spark, "n int, day string", ["d7"], 8).count() == 0
    # Looking back from batch 8 needs the compacted log and the last block: the first markers may be gone.
    os.rename(tmp_path / "t" / "_commits" / "block=0", tmp_path / "moved")
    found = table.read_parts(spark, "n int, day string", ["d0"], 8)
    assert sorted(r.n for r in found.collect()) == [0, 2, 4, 6]
    assert len(found.inputFiles()) == 4
