"""Append-only shop stock logs: timestamped item quantities and daily totals.

A log is a sequence of blocks: a date line (``Mon Jun  2 05:10:25 UTC 2025``)
followed by ``item:count`` lines.  Every item line takes the time of the latest
date line above it in the same file; lines with an impossible date are skipped.

Carrying that time forward is a per-file running "last value".  A window over a
whole file would put a large file in one task, so the carry runs in two levels:
lines are cut into fixed-size chunks of consecutive line numbers; inside a chunk
the window is bounded by the chunk size, and each chunk's incoming time comes
from a much smaller table holding the last date line of every chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessella.functions.columns import parse_int
from tessella.session import read_table

# Date line: weekday, month, day, time, the zone UTC and year, separated by spaces.
DATE_LINE = r"^[A-Za-z]{3} +([A-Za-z]{3}) +([0-9]{1,2}) +([0-9]{2}):([0-9]{2}):([0-9]{2}) +UTC +([0-9]{4})$"
# English month abbreviations and their numbers.
MONTHS = {"Jan": 1, "Feb": 2, "Mar": 3, "Apr": 4, "May": 5, "Jun": 6,
          "Jul": 7, "Aug": 8, "Sep": 9, "Oct": 10, "Nov": 11, "Dec": 12}


def _date_line_ts(line: F.Column) -> F.Column:
    def part(i: int) -> F.Column:
        return F.regexp_extract(line, DATE_LINE, i)

    month = F.create_map(*[x for k, v in MONTHS.items() for x in (F.lit(k), F.lit(v))])[part(1)]
    return F.try_make_timestamp(part(6).cast("int"), month, part(2).cast("int"), part(3).cast("int"),
                                part(4).cast("int"), part(5).cast("decimal(16,6)"), F.lit("UTC"))


def parse_stock_log(lines: DataFrame, chunk_lines: int = 100_000) -> DataFrame:
    """One row per ``item:count`` line: file, line number, time, item and quantity."""
    is_date = F.col("line").rlike(DATE_LINE)
    marked = lines.select(
        "file_name", "line_no", "line", is_date.alias("is_date"),
        F.when(is_date, _date_line_ts(F.col("line"))).alias("date_ts"),
        ((F.col("line_no") - 1) / F.lit(chunk_lines)).cast("bigint").alias("chunk"))

    # One row per (file, chunk): the chunk's last date line, then the time it starts with.
    chunks = marked.groupBy("file_name", "chunk").agg(
        F.max_by("date_ts", F.when(F.col("date_ts").isNotNull(), F.col("line_no"))).alias("last_ts"))
    before = Window.partitionBy("file_name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunks.select("file_name", "chunk",
                          F.last("last_ts", ignorenulls=True).over(before).alias("carry_ts"))

    within = Window.partitionBy("file_name", "chunk").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, 0)
    items = (marked
             .withColumn("local_ts", F.last("date_ts", ignorenulls=True).over(within))
             .where(~F.col("is_date") & F.col("line").contains(":"))
             .join(carry, ["file_name", "chunk"], "left"))
    after_colon = F.regexp_extract("line", r"^[^:]*:(.*)$", 1)
    return items.select("file_name", "line_no", F.coalesce("local_ts", "carry_ts").alias("ts"),
                        F.substring_index("line", ":", 1).alias("item"),
                        parse_int(after_colon, "int").alias("quantity"))


def stock_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timestamped item quantities from every log line."""
    return parse_stock_log(read_table(spark, data_dir, "stock_log"))


def stock_item_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity and report count per item and UTC day."""
    parsed = parse_stock_log(read_table(spark, data_dir, "stock_log")).where(F.col("ts").isNotNull())
    day = F.to_date(F.to_utc_timestamp("ts", F.current_timezone()))
    return parsed.groupBy(day.alias("day"), "item").agg(
        F.coalesce(F.sum(F.col("quantity").cast("bigint")), F.lit(0)).cast("bigint").alias("quantity"),
        F.count(F.lit(1)).alias("reports"))


STOCK_LOG_PARSE_SQL = r"""
WITH m AS (
  SELECT file_name, line_no, line,
    CASE WHEN regexp_full_match(line, '[A-Za-z]{3} +([A-Za-z]{3}) +([0-9]{1,2}) +([0-9]{2}):([0-9]{2}):([0-9]{2}) +UTC +([0-9]{4})')
      THEN make_timestamp(
        CAST(regexp_extract(line, ' ([0-9]{4})$', 1) AS BIGINT),
        list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'],
                      regexp_extract(line, '^[A-Za-z]{3} +([A-Za-z]{3})', 1)),
        CAST(regexp_extract(line, '^[A-Za-z]{3} +[A-Za-z]{3} +([0-9]{1,2})', 1) AS BIGINT),
        CAST(regexp_extract(line, '([0-9]{2}):[0-9]{2}:[0-9]{2}', 1) AS BIGINT),
        CAST(regexp_extract(line, '[0-9]{2}:([0-9]{2}):[0-9]{2}', 1) AS BIGINT),
        CAST(regexp_extract(line, '[0-9]{2}:[0-9]{2}:([0-9]{2})', 1) AS DOUBLE)) END AS date_ts
  FROM stock_log),
x AS (
  SELECT *, last_value(date_ts IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ts,
         nullif(regexp_replace(regexp_extract(line, '^[^:]*:(.*)$', 1), '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '') AS q
  FROM m)
SELECT file_name, line_no, ts, split_part(line, ':', 1) AS item,
  CASE WHEN regexp_full_match(q, '[+-]?[0-9]+') THEN TRY_CAST(q AS INTEGER) END AS quantity
FROM x WHERE date_ts IS NULL AND contains(line, ':')
"""

STOCK_ITEM_DAILY_TOTALS_SQL = "WITH p AS (" + STOCK_LOG_PARSE_SQL + """)
SELECT CAST(ts AS DATE) AS day, item, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity, count(*) AS reports
FROM p WHERE ts IS NOT NULL GROUP BY 1, 2
"""
