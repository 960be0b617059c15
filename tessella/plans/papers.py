"""Paper-metadata collection: document filters, counts and text statistics.

The collection is read as it is stored: exact text, case and spaces significant,
missing submitters kept as nulls.  Each query is a single scan with filters that
reach the Parquet reader, followed by at most one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions.columns import split_ws
from tessella.operators.facets import top_counts
from tessella.session import read_table

# 'Machin', one or more 'e', a space, 'Learnin', one or more 'g' (case-sensitive).
MACHINE_LEARNING_PATTERN = "Machine+ Learning+"


def _papers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "papers")


def paper_top_submitters(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most prolific submitters; a missing submitter is its own group."""
    return top_counts(_papers(spark, data_dir).select("submitter"), ["submitter"], k, "papers")


def paper_sample_titles(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The titles of any ``n`` papers (the first rows the scan yields)."""
    return _papers(spark, data_dir).select("title").limit(n)


def paper_first_authors(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` author strings in ascending order, nulls first."""
    return (_papers(spark, data_dir).select("authors")
            .orderBy(F.col("authors").asc_nulls_first()).limit(n))


def paper_count_not_by_submitter(spark: SparkSession, data_dir: str,
                                 name: str | None = None) -> DataFrame:
    """Papers not submitted by ``name``; papers without a submitter count.

    Without a name, the most prolific submitter is used (ties by name).
    """
    papers = _papers(spark, data_dir)
    who = F.lit(name) if name is not None else (
        papers.where(F.col("submitter").isNotNull()).groupBy("submitter").count()
        .orderBy(F.col("count").desc(), F.col("submitter")).limit(1).select("submitter").scalar())
    return papers.agg(F.count_if(~F.col("submitter").eqNullSafe(who)).alias("papers"))


def paper_count_updated_in_year(spark: SparkSession, data_dir: str, year: int = 2014) -> DataFrame:
    """Papers whose update date contains ``<year>-dd-dd`` (hyphenated form only)."""
    pattern = f"{int(year)}-[0-9]{{2}}-[0-9]{{2}}"
    return _papers(spark, data_dir).agg(F.count_if(F.col("update_date").rlike(pattern)).alias("papers"))


def paper_machine_learning_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Papers whose abstract mentions Machine Learning (case-sensitive pattern)."""
    return (_papers(spark, data_dir).where(F.col("abstract").rlike(MACHINE_LEARNING_PATTERN))
            .select("paper_id", "title", "abstract"))


def paper_distinct_submitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct submitter values; null counts as one value when present."""
    return (_papers(spark, data_dir).select("submitter").distinct()
            .agg(F.count(F.lit(1)).alias("submitters")))


def abstract_line_letter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abstract lines (split at newlines) containing 'a', and those containing 'b'.

    Each abstract is exploded into its lines in the same task that read it; the
    two counts are one aggregation with map-side partial sums.
    """
    lines = _papers(spark, data_dir).select(F.explode(F.split("abstract", "\n")).alias("line"))
    return lines.agg(F.count_if(F.col("line").contains("a")).alias("lines_with_a"),
                     F.count_if(F.col("line").contains("b")).alias("lines_with_b"))


def word_count(df: DataFrame, text: str) -> DataFrame:
    """Case-sensitive counts of white-space-separated words.

    Words are split on runs of Unicode white space; punctuation stays attached.
    Counting is a ``groupBy`` with partial aggregation, so a very frequent word is
    combined inside each task before the shuffle.
    """
    words = df.select(F.explode(split_ws(text)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def abstract_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-sensitive word counts over all abstracts."""
    return word_count(_papers(spark, data_dir), "abstract")


def paper_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Papers per category code (a paper counts once in each distinct code it lists).

    Codes are the space-separated pieces of ``categories``, case-sensitive.
    """
    codes = _papers(spark, data_dir).select(
        F.explode(F.array_distinct(F.array_remove(F.split("categories", " "), ""))).alias("category"))
    return codes.groupBy("category").agg(F.count(F.lit(1)).alias("papers"))


PAPER_TOP_SUBMITTERS_SQL = """
SELECT submitter, count(*) AS papers FROM papers GROUP BY submitter
ORDER BY papers DESC, submitter ASC NULLS FIRST LIMIT 10
"""

PAPER_FIRST_AUTHORS_SQL = """
SELECT authors FROM papers ORDER BY authors ASC NULLS FIRST LIMIT 10
"""

PAPER_COUNT_NOT_BY_SUBMITTER_SQL = """
SELECT count(*) FILTER (WHERE submitter IS DISTINCT FROM (
  SELECT submitter FROM papers WHERE submitter IS NOT NULL GROUP BY submitter
  ORDER BY count(*) DESC, submitter LIMIT 1)) AS papers FROM papers
"""

PAPER_COUNT_UPDATED_IN_YEAR_SQL = """
SELECT count(*) FILTER (WHERE regexp_matches(update_date, '2014-[0-9]{2}-[0-9]{2}')) AS papers FROM papers
"""

PAPER_MACHINE_LEARNING_ABSTRACTS_SQL = """
SELECT paper_id, title, abstract FROM papers WHERE regexp_matches(abstract, 'Machine+ Learning+')
"""

PAPER_DISTINCT_SUBMITTERS_SQL = """
SELECT count(*) AS submitters FROM (SELECT DISTINCT submitter FROM papers)
"""

ABSTRACT_LINE_LETTER_COUNTS_SQL = """
WITH lines AS (SELECT unnest(string_split(abstract, chr(10))) AS line FROM papers)
SELECT count(*) FILTER (WHERE contains(line, 'a')) AS lines_with_a,
       count(*) FILTER (WHERE contains(line, 'b')) AS lines_with_b FROM lines
"""

ABSTRACT_WORD_COUNT_SQL = """
WITH words AS (
  SELECT unnest(regexp_split_to_array(abstract, '[\\s\\x0B\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+')) AS word
  FROM papers)
SELECT word, count(*) AS count FROM words WHERE word <> '' GROUP BY word
"""

PAPER_CATEGORY_COUNTS_SQL = """
WITH c AS (SELECT DISTINCT paper_id, unnest(string_split(categories, ' ')) AS category FROM papers)
SELECT category, count(*) AS papers FROM c WHERE category <> '' GROUP BY category
"""
