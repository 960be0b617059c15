"""Product-review index: typed load with rejects, and faceted queries over it.

The raw table holds one all-text record per loaded CSV line.  Loading types the
numeric fields strictly (a field that is non-empty but does not parse rejects the
whole record), keeps one record per ``review_id`` (repeats are identical copies)
and writes rejects apart with the failing field names.

Every registered facet job reads the raw table once and applies the same typing:
Catalyst prunes the columns the facet does not use before the de-duplicating
shuffle, and filters are applied before it.  The facet functions themselves
take any typed review frame, such as the index table.  Text facets use keyword
semantics: the exact value when at most 256 code points long, else no value;
empty strings are values.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessella.functions.columns import DECIMAL_TEXT, INTEGER_TEXT, blank_to_null, keyword, unit_hash
from tessella.operators import facets
from tessella.session import materialize, new_name, new_workspace, read_table
from tessella.sources import warehouse

TEXT_FIELDS = ["title", "review_text", "division_name", "department_name", "class_name"]
# Numeric fields and their types in the typed table.
NUMERIC_FIELDS = {"clothing_id": "bigint", "age": "int", "rating": "double",
                  "recommended_ind": "int", "positive_feedback_count": "int"}
TYPED_COLUMNS = ["review_id", "clothing_id", "age", "title", "review_text", "rating",
                 "recommended_ind", "positive_feedback_count", "division_name",
                 "department_name", "class_name"]


def type_reviews(raw: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Typed review columns plus ``rejected_fields`` (empty when the record is good).

    Each numeric field is stripped once; a field fails when it is non-blank and
    its strict parse is null.  With ``keep_raw`` the raw numeric text is kept
    beside the typed value as ``raw_<field>``.
    """
    raw_cols = [F.col(n).alias(f"raw_{n}") for n in NUMERIC_FIELDS] if keep_raw else []
    stripped = raw.select("review_id", *TEXT_FIELDS, *raw_cols,
                          *[blank_to_null(n).alias(f"_s_{n}") for n in NUMERIC_FIELDS])
    values, failures = {}, []
    for name, type_ in NUMERIC_FIELDS.items():
        s = F.col(f"_s_{name}")
        v = F.when(s.rlike(DECIMAL_TEXT if type_ == "double" else INTEGER_TEXT), s.try_cast(type_))
        values[name] = v
        failures.append(F.when(s.isNotNull() & v.isNull(), F.lit(name)))
    typed = [F.col("review_id").cast("bigint").alias("review_id")]
    for name in TYPED_COLUMNS[1:]:
        typed.append(values[name].alias(name) if name in NUMERIC_FIELDS else F.col(name))
    kept = [f"raw_{n}" for n in NUMERIC_FIELDS] if keep_raw else []
    return stripped.select(*typed, *kept,
                           F.filter(F.array(*failures), lambda x: x.isNotNull()).alias("rejected_fields"))


def accepted_reviews(spark: SparkSession, data_dir: str, where: F.Column | None = None) -> DataFrame:
    """One typed row per ``review_id`` among records whose numbers all parse.

    ``where`` filters typed rows *before* the de-duplicating shuffle: repeats
    are identical copies, so they pass or fail together and filtering first is
    exact while shuffling only the matching rows.
    """
    typed = type_reviews(read_table(spark, data_dir, "product_reviews"))
    good = typed.where(F.size("rejected_fields") == 0).drop("rejected_fields")
    if where is not None:
        good = good.where(where)
    return good.dropDuplicates(["review_id"])


def review_index_load(spark: SparkSession, data_dir: str, database: str | None = None,
                      buckets: int | None = None) -> DataFrame:
    """Stage raw records, write the typed index and the rejects, drop the staging table.

    The index is bucketed and sorted on ``review_id``, so later lookups and joins
    by id read one bucket and need no shuffle.  Returns the typed index table.
    """
    db = database or new_name("reviews")
    warehouse.create_database(spark, db, new_workspace(spark, "review_index"))
    raw = read_table(spark, data_dir, "product_reviews")
    staging = f"{db}.review_staging"
    warehouse.create_table(spark, staging, warehouse.all_string_schema(raw.schema))
    warehouse.insert_by_name(raw, staging)

    # The typed index and the rejects are two narrow passes over the staged rows
    # (no join between them); only the index write shuffles, to de-duplicate and
    # bucket by review_id.
    checked = type_reviews(spark.table(staging), keep_raw=True)
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    accepted = checked.where(F.size("rejected_fields") == 0).select(*TYPED_COLUMNS)
    # After de-duplication (copies collapse map-side), hash-partition into the
    # bucket count so that each write task holds exactly one bucket and writes
    # one file, instead of every task writing a file per bucket.
    (accepted.dropDuplicates(["review_id"]).repartition(n, "review_id")
     .write.format("parquet").bucketBy(n, "review_id").sortBy("review_id")
     .saveAsTable(f"{db}.reviews"))
    raw_layout = ["review_id", *[f"raw_{c}" if c in NUMERIC_FIELDS else c for c in TYPED_COLUMNS[1:]]]
    rejects = (checked.where(F.size("rejected_fields") > 0)
               .select(*[F.col(c).alias(c.removeprefix("raw_")) for c in raw_layout], "rejected_fields")
               .dropDuplicates(["review_id"]))
    rejects.write.format("parquet").saveAsTable(f"{db}.review_rejects")
    warehouse.drop_table(spark, staging)
    return spark.table(f"{db}.reviews").select(*TYPED_COLUMNS)


def review_rejects_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected reviews (one per review_id) counted by failing numeric field.

    A record failing on several fields counts once under each of them.
    """
    raw = read_table(spark, data_dir, "product_reviews")
    typed = type_reviews(raw).where(F.size("rejected_fields") > 0).select("review_id", "rejected_fields")
    failing = typed.dropDuplicates(["review_id"]).select(F.explode("rejected_fields").alias("field"))
    return failing.groupBy("field").agg(F.count(F.lit(1)).alias("reviews"))


def _kw(df: DataFrame, *names: str) -> DataFrame:
    return df.select(*[keyword(n).alias(n) for n in names])


def review_first_page(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """First page of the index in id order, with a constant relevance score of 1.0.

    The page's ids are found from the id column alone (a distributed top-k);
    only the records with those ids are then fetched whole and de-duplicated.
    """
    typed = type_reviews(read_table(spark, data_dir, "product_reviews"))
    good = typed.where(F.size("rejected_fields") == 0).drop("rejected_fields")
    page = good.select("review_id").distinct().orderBy("review_id").limit(size)
    rows = good.join(F.broadcast(page), "review_id", "left_semi").dropDuplicates(["review_id"])
    return rows.orderBy("review_id").select(*TYPED_COLUMNS, F.lit(1.0).alias("score"))


# Facets over a typed review frame: one row per review with the typed columns,
# such as ``accepted_reviews(...)`` or the index table written by
# ``review_index_load`` (which needs no further typing or de-duplication).

def facet_cardinality(reviews: DataFrame) -> DataFrame:
    """Distinct division, department and class keywords (exact).

    The distinct keyword combinations are found first (partially aggregated,
    and few); the three distinct counts then run over that small table instead
    of expanding every review row once per counted column.
    """
    df = _kw(reviews, "division_name", "department_name", "class_name").distinct()
    return df.agg(F.count_distinct("division_name").alias("divisions"),
                  F.count_distinct("department_name").alias("departments"),
                  F.count_distinct("class_name").alias("classes"))


def item_cardinality_approx(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct clothing items (HyperLogLog++, relative deviation ``rsd``)."""
    return reviews.agg(F.approx_count_distinct("clothing_id", rsd).cast("bigint").alias("items"))


def rating_value_count(reviews: DataFrame) -> DataFrame:
    """Reviews that carry a rating."""
    return reviews.agg(F.count("rating").alias("rating_values"))


def missing_keyword_text(reviews: DataFrame) -> DataFrame:
    """Reviews whose text has no keyword: null, or longer than 256 code points."""
    return reviews.agg(F.count_if(keyword("review_text").isNull()).alias("missing"))


def departments_by_division(reviews: DataFrame, size: int = 10) -> DataFrame:
    """Top divisions, and inside each its top departments, with the rest counted."""
    df = _kw(reviews, "division_name", "department_name")
    return facets.drilldown(df, [("division_name", size), ("department_name", size)],
                            count_names=["division_count", "department_count"],
                            other_names=[None, "other_department_count"])


def classes_by_department(reviews: DataFrame, size: int = 10) -> DataFrame:
    """Top departments, and inside each its top classes, with the rest counted."""
    df = _kw(reviews, "department_name", "class_name")
    return facets.drilldown(df, [("department_name", size), ("class_name", size)],
                            count_names=["department_count", "class_count"],
                            other_names=[None, "other_class_count"])


def age_histogram(reviews: DataFrame, interval: int = 20) -> DataFrame:
    """Reviewer ages in fixed-width buckets, empty inner buckets included."""
    return facets.histogram_counts(reviews, "age", interval, "age_bucket", "review_count")


def rating_stats(reviews: DataFrame) -> DataFrame:
    """Extended statistics and exact median of ratings."""
    return facets.extended_stats(reviews, "rating")


def class_rating_metrics(reviews: DataFrame, size: int = 10) -> DataFrame:
    """Top classes by review count, with mean and exact median rating of each."""
    df = reviews.select(keyword("class_name").alias("class_name"), "rating")
    per_class = materialize(
        df.where(F.col("class_name").isNotNull()).groupBy("class_name")
        .agg(F.count(F.lit(1)).alias("review_count"), F.avg("rating").alias("rating_avg"),
             F.percentile("rating", 0.5).alias("rating_median")))
    total = per_class.agg(F.sum("review_count")).scalar()
    kept = per_class.orderBy(F.col("review_count").desc(), F.col("class_name")).limit(size)
    return (kept.withColumn("other_review_count",
                            total - F.sum("review_count").over(Window.partitionBy()))
            .orderBy(F.col("review_count").desc(), F.col("class_name")))


def top_classes_by_age(reviews: DataFrame, interval: int = 20, size: int = 5) -> DataFrame:
    """Age histogram with the most frequent classes inside each bucket."""
    df = reviews.select("age", keyword("class_name").alias("class_name"))
    return facets.histogram_terms(df, "age", interval, "class_name", size,
                                  key_name="age_bucket", bucket_count="bucket_count",
                                  term_count="class_count")


def top_titles(reviews: DataFrame, cond: F.Column, size: int = 20) -> DataFrame:
    """Most frequent title keywords among reviews matching ``cond``."""
    df = reviews.where(cond).select(keyword("title").alias("title"))
    return (facets.terms(df, "title", size, "review_count", "other_review_count", "matching_reviews")
            .select("title", "review_count", "matching_reviews", "other_review_count"))


def drilldown_by_class(reviews: DataFrame, cond: F.Column, size: int = 5) -> DataFrame:
    """Class, then department, then division buckets among reviews matching ``cond``."""
    df = _kw(reviews.where(cond), "class_name", "department_name", "division_name")
    return facets.drilldown(df, [("class_name", size), ("department_name", size),
                                 ("division_name", size)],
                            count_names=["class_count", "department_count", "division_count"])


def rating_recommend_crosstab(reviews: DataFrame) -> DataFrame:
    """Ratings against the recommended flag, zero-filled."""
    df = reviews.where(F.col("rating").isNotNull() & F.col("recommended_ind").isNotNull())
    return (df.groupBy("rating").agg(
        F.count_if(F.col("recommended_ind") == 0).alias("recommended_0"),
        F.count_if(F.col("recommended_ind") == 1).alias("recommended_1")).orderBy("rating"))


def top_items(reviews: DataFrame, size: int = 10) -> DataFrame:
    """Most reviewed items with their mean rating and recommendation rate."""
    return (reviews.groupBy("clothing_id").agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("rating").alias("rating_avg"),
        F.try_divide(F.count_if(F.col("recommended_ind") == 1), F.count("recommended_ind")).alias("recommend_rate"))
        .orderBy(F.col("review_count").desc(), F.col("clothing_id").asc()).limit(size))


def age_quantiles_approx(reviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 95th percentile of age (rank error 1/accuracy)."""
    q = F.percentile_approx("age", [0.25, 0.5, 0.75, 0.95], accuracy)
    return (reviews.agg(q.alias("q"))
            .select(*[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p95"])]))


def all_facets(index: DataFrame) -> DataFrame:
    """Every facet of a typed review frame in one long table: facet, keys, measure and value."""
    high, low = F.col("rating") >= 5, F.col("rating") <= 1
    levels = ["class_name", "department_name", "division_name"]
    found = {
        "review_facet_cardinality": (facet_cardinality(index), []),
        "review_rating_value_count": (rating_value_count(index), []),
        "review_missing_keyword_text": (missing_keyword_text(index), []),
        "review_departments_by_division": (departments_by_division(index), ["division_name", "department_name"]),
        "review_classes_by_department": (classes_by_department(index), ["department_name", "class_name"]),
        "review_age_histogram": (age_histogram(index), ["age_bucket"]),
        "review_rating_stats": (rating_stats(index), []),
        "review_class_rating_metrics": (class_rating_metrics(index), ["class_name"]),
        "review_top_classes_by_age": (top_classes_by_age(index), ["age_bucket", "class_name"]),
        "review_top_titles_high": (top_titles(index, high), ["title"]),
        "review_top_titles_low": (top_titles(index, low), ["title"]),
        "review_drilldown_high": (drilldown_by_class(index, high), levels),
        "review_drilldown_low": (drilldown_by_class(index, low), levels),
    }
    parts = []
    for facet, (rows, keys) in found.items():
        texts = [F.col(k).cast("string") for k in keys] + [F.lit(None).cast("string")] * (3 - len(keys))
        measures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                             for m in rows.columns if m not in keys])
        parts.append(rows.select(F.lit(facet).alias("facet"), *[t.alias(f"key_{n}") for n, t in enumerate(texts, 1)], F.inline(measures)))
    return reduce(DataFrame.unionAll, parts)


def review_facets_over_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """All facets, answered from the typed review table that is loaded once."""
    return all_facets(review_index_load(spark, data_dir))


# The registered jobs: each reads the raw records, types and de-duplicates them
# (filters that the facet applies go before the de-duplicating shuffle), then
# runs the facet.

def _high() -> F.Column:
    return F.col("rating") >= 5


def _low() -> F.Column:
    return F.col("rating") <= 1


def review_facet_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct division, department and class keywords (exact)."""
    return facet_cardinality(accepted_reviews(spark, data_dir))


def review_item_cardinality_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct clothing items."""
    return item_cardinality_approx(accepted_reviews(spark, data_dir), rsd)


def review_rating_value_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted reviews that carry a rating."""
    return rating_value_count(accepted_reviews(spark, data_dir))


def review_missing_keyword_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews whose text has no keyword: null, or longer than 256 code points."""
    return missing_keyword_text(accepted_reviews(spark, data_dir))


def review_departments_by_division(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Top divisions, and inside each its top departments, with the rest counted."""
    return departments_by_division(accepted_reviews(spark, data_dir), size)


def review_classes_by_department(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Top departments, and inside each its top classes, with the rest counted."""
    return classes_by_department(accepted_reviews(spark, data_dir), size)


def review_age_histogram(spark: SparkSession, data_dir: str, interval: int = 20) -> DataFrame:
    """Reviewer ages in fixed-width buckets, empty inner buckets included."""
    return age_histogram(accepted_reviews(spark, data_dir), interval)


def review_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extended statistics and exact median of ratings."""
    return rating_stats(accepted_reviews(spark, data_dir))


def review_class_rating_metrics(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Top classes by review count, with mean and exact median rating of each."""
    return class_rating_metrics(accepted_reviews(spark, data_dir), size)


def review_top_classes_by_age(spark: SparkSession, data_dir: str, interval: int = 20,
                              size: int = 5) -> DataFrame:
    """Age histogram with the most frequent classes inside each bucket."""
    return top_classes_by_age(accepted_reviews(spark, data_dir), interval, size)


def review_top_titles_high(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Most frequent titles among reviews rated 5 or more."""
    return top_titles(accepted_reviews(spark, data_dir, _high()), _high(), size)


def review_top_titles_low(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Most frequent titles among reviews rated 1 or less."""
    return top_titles(accepted_reviews(spark, data_dir, _low()), _low(), size)


def review_drilldown_high(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Class, then department, then division buckets among reviews rated 5 or more."""
    return drilldown_by_class(accepted_reviews(spark, data_dir, _high()), _high(), size)


def review_drilldown_low(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Class, then department, then division buckets among reviews rated 1 or less."""
    return drilldown_by_class(accepted_reviews(spark, data_dir, _low()), _low(), size)


def review_rating_recommend_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings against the recommended flag, zero-filled."""
    both = F.col("rating").isNotNull() & F.col("recommended_ind").isNotNull()
    return rating_recommend_crosstab(accepted_reviews(spark, data_dir, both))


def review_sample(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Bernoulli sample: each review kept with probability ``fraction``.

    The draw is a seeded hash of ``review_id``, so the same seed selects the
    same reviews whatever the partitioning or the executor that runs it, and
    copies of a review are drawn together: the draw is made before the
    de-duplicating shuffle, which then moves only the sampled rows.
    """
    df = accepted_reviews(spark, data_dir, unit_hash(seed, "review_id") < fraction)
    return df.select("review_id", "clothing_id", "rating")


def review_top_items(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Most reviewed items with their mean rating and recommendation rate."""
    return top_items(accepted_reviews(spark, data_dir), size)


def review_age_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 95th percentile of age."""
    return age_quantiles_approx(accepted_reviews(spark, data_dir), accuracy)


# DuckDB statements computing the same results, used as test oracles.  The first
# one types, rejects and de-duplicates the raw records; the others extend it.
ACCEPTED_REVIEWS_SQL = r"""
WITH stripped AS (
  SELECT review_id, title, review_text, division_name, department_name, class_name,
    nullif(regexp_replace(clothing_id, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '') AS s_clothing_id,
    nullif(regexp_replace(age, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '') AS s_age,
    nullif(regexp_replace(rating, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '') AS s_rating,
    nullif(regexp_replace(recommended_ind, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '') AS s_recommended_ind,
    nullif(regexp_replace(positive_feedback_count, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '') AS s_positive_feedback_count
  FROM product_reviews),
typed AS (
  SELECT review_id,
    CASE WHEN regexp_full_match(s_clothing_id, '[+-]?[0-9]+') THEN TRY_CAST(s_clothing_id AS BIGINT) END AS clothing_id,
    CASE WHEN regexp_full_match(s_age, '[+-]?[0-9]+') THEN TRY_CAST(s_age AS INTEGER) END AS age,
    title, review_text,
    CASE WHEN regexp_full_match(s_rating, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(s_rating AS DOUBLE) END AS rating,
    CASE WHEN regexp_full_match(s_recommended_ind, '[+-]?[0-9]+') THEN TRY_CAST(s_recommended_ind AS INTEGER) END AS recommended_ind,
    CASE WHEN regexp_full_match(s_positive_feedback_count, '[+-]?[0-9]+') THEN TRY_CAST(s_positive_feedback_count AS INTEGER) END AS positive_feedback_count,
    division_name, department_name, class_name,
    (s_clothing_id IS NOT NULL AND (NOT regexp_full_match(s_clothing_id, '[+-]?[0-9]+') OR TRY_CAST(s_clothing_id AS BIGINT) IS NULL))
    OR (s_age IS NOT NULL AND (NOT regexp_full_match(s_age, '[+-]?[0-9]+') OR TRY_CAST(s_age AS INTEGER) IS NULL))
    OR (s_rating IS NOT NULL AND NOT regexp_full_match(s_rating, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
    OR (s_recommended_ind IS NOT NULL AND (NOT regexp_full_match(s_recommended_ind, '[+-]?[0-9]+') OR TRY_CAST(s_recommended_ind AS INTEGER) IS NULL))
    OR (s_positive_feedback_count IS NOT NULL AND (NOT regexp_full_match(s_positive_feedback_count, '[+-]?[0-9]+') OR TRY_CAST(s_positive_feedback_count AS INTEGER) IS NULL))
    AS rejected
  FROM stripped),
accepted AS (
  SELECT * EXCLUDE (rejected) FROM typed WHERE NOT rejected
  QUALIFY row_number() OVER (PARTITION BY review_id) = 1)
"""

REVIEW_INDEX_LOAD_SQL = ACCEPTED_REVIEWS_SQL + "SELECT * FROM accepted"

REVIEW_FIRST_PAGE_SQL = ACCEPTED_REVIEWS_SQL + """
SELECT *, 1.0::DOUBLE AS score FROM accepted ORDER BY review_id LIMIT 10
"""

REVIEW_FACET_CARDINALITY_SQL = ACCEPTED_REVIEWS_SQL + """
SELECT count(DISTINCT CASE WHEN length(division_name) <= 256 THEN division_name END) AS divisions,
       count(DISTINCT CASE WHEN length(department_name) <= 256 THEN department_name END) AS departments,
       count(DISTINCT CASE WHEN length(class_name) <= 256 THEN class_name END) AS classes
FROM accepted
"""

REVIEW_RATING_VALUE_COUNT_SQL = ACCEPTED_REVIEWS_SQL + "SELECT count(rating) AS rating_values FROM accepted"

REVIEW_MISSING_KEYWORD_TEXT_SQL = ACCEPTED_REVIEWS_SQL + """
SELECT count(*) FILTER (WHERE review_text IS NULL OR length(review_text) > 256) AS missing FROM accepted
"""

_TWO_LEVEL_FACET_SQL = """
, kw AS (SELECT CASE WHEN length({p}) <= 256 THEN {p} END AS p,
                CASE WHEN length({c}) <= 256 THEN {c} END AS c FROM accepted),
parents AS (SELECT p, count(*) AS pc FROM kw WHERE p IS NOT NULL GROUP BY p ORDER BY pc DESC, p LIMIT 10),
children AS (SELECT p, c, count(*) AS cc FROM kw WHERE p IS NOT NULL AND c IS NOT NULL GROUP BY p, c),
ranked AS (SELECT p, c, cc, row_number() OVER (PARTITION BY p ORDER BY cc DESC, c) AS rk,
                  sum(cc) OVER (PARTITION BY p) AS total FROM children),
kept AS (SELECT p, c, cc, total - sum(cc) OVER (PARTITION BY p) AS other FROM ranked WHERE rk <= 10)
SELECT parents.p AS {p}, parents.pc AS {pc}, kept.c AS {c}, kept.cc AS {cc},
       CAST(coalesce(kept.other, 0) AS BIGINT) AS {other}
FROM parents LEFT JOIN kept ON parents.p = kept.p
"""

REVIEW_DEPARTMENTS_BY_DIVISION_SQL = ACCEPTED_REVIEWS_SQL + _TWO_LEVEL_FACET_SQL.format(
    p="division_name", pc="division_count", c="department_name", cc="department_count",
    other="other_department_count")

REVIEW_CLASSES_BY_DEPARTMENT_SQL = ACCEPTED_REVIEWS_SQL + _TWO_LEVEL_FACET_SQL.format(
    p="department_name", pc="department_count", c="class_name", cc="class_count",
    other="other_class_count")

_DRILLDOWN_SQL = """
, kw AS (SELECT CASE WHEN length(class_name) <= 256 THEN class_name END AS a,
                CASE WHEN length(department_name) <= 256 THEN department_name END AS b,
                CASE WHEN length(division_name) <= 256 THEN division_name END AS c
         FROM accepted WHERE rating {cond}),
l1 AS (SELECT a, count(*) AS ac FROM kw WHERE a IS NOT NULL GROUP BY a ORDER BY ac DESC, a LIMIT 5),
l2 AS (SELECT a, b, bc FROM (
         SELECT a, b, count(*) AS bc, row_number() OVER (PARTITION BY a ORDER BY count(*) DESC, b) AS rk
         FROM kw WHERE a IN (SELECT a FROM l1) AND b IS NOT NULL GROUP BY a, b) WHERE rk <= 5),
l3 AS (SELECT a, b, c, cc FROM (
         SELECT a, b, c, count(*) AS cc, row_number() OVER (PARTITION BY a, b ORDER BY count(*) DESC, c) AS rk
         FROM kw WHERE c IS NOT NULL AND EXISTS (SELECT 1 FROM l2 WHERE l2.a = kw.a AND l2.b = kw.b)
         GROUP BY a, b, c) WHERE rk <= 5)
SELECT l1.a AS class_name, l1.ac AS class_count, l2.b AS department_name, l2.bc AS department_count,
       l3.c AS division_name, l3.cc AS division_count
FROM l1 LEFT JOIN l2 ON l1.a = l2.a LEFT JOIN l3 ON l2.a = l3.a AND l2.b = l3.b
"""

REVIEW_DRILLDOWN_HIGH_SQL = ACCEPTED_REVIEWS_SQL + _DRILLDOWN_SQL.format(cond=">= 5")
REVIEW_DRILLDOWN_LOW_SQL = ACCEPTED_REVIEWS_SQL + _DRILLDOWN_SQL.format(cond="<= 1")

REVIEW_AGE_HISTOGRAM_SQL = ACCEPTED_REVIEWS_SQL + """
, b AS (SELECT CAST(floor(age / 20) * 20 AS INTEGER) AS age_bucket, count(*) AS n
        FROM accepted WHERE age IS NOT NULL GROUP BY 1),
grid AS (SELECT CAST(unnest(range(lo, hi + 1, 20)) AS INTEGER) AS age_bucket
         FROM (SELECT min(age_bucket) AS lo, max(age_bucket) AS hi FROM b) WHERE lo IS NOT NULL)
SELECT grid.age_bucket, CAST(coalesce(n, 0) AS BIGINT) AS review_count
FROM grid LEFT JOIN b ON grid.age_bucket = b.age_bucket
"""

REVIEW_TOP_CLASSES_BY_AGE_SQL = ACCEPTED_REVIEWS_SQL + """
, rows_ AS (SELECT CAST(floor(age / 20) * 20 AS INTEGER) AS age_bucket,
                   CASE WHEN length(class_name) <= 256 THEN class_name END AS class_name
            FROM accepted WHERE age IS NOT NULL),
b AS (SELECT age_bucket, count(*) AS n FROM rows_ GROUP BY 1),
grid AS (SELECT CAST(unnest(range(lo, hi + 1, 20)) AS INTEGER) AS age_bucket
         FROM (SELECT min(age_bucket) AS lo, max(age_bucket) AS hi FROM b) WHERE lo IS NOT NULL),
cls AS (SELECT age_bucket, class_name, class_count FROM (
          SELECT age_bucket, class_name, count(*) AS class_count,
                 row_number() OVER (PARTITION BY age_bucket ORDER BY count(*) DESC, class_name) AS rk
          FROM rows_ WHERE class_name IS NOT NULL GROUP BY 1, 2) WHERE rk <= 5)
SELECT grid.age_bucket, CAST(coalesce(b.n, 0) AS BIGINT) AS bucket_count, cls.class_name, cls.class_count
FROM grid LEFT JOIN b ON grid.age_bucket = b.age_bucket LEFT JOIN cls ON grid.age_bucket = cls.age_bucket
"""

REVIEW_RATING_STATS_SQL = ACCEPTED_REVIEWS_SQL + """
, s AS (SELECT count(rating) AS n, min(rating) AS min, max(rating) AS max, avg(rating) AS avg,
               sum(rating) AS sum, sum(rating * rating) AS sum_of_squares,
               var_pop(rating) AS variance_population, var_samp(rating) AS variance_sample,
               stddev_pop(rating) AS std_deviation, stddev_samp(rating) AS std_deviation_sample,
               quantile_cont(rating, 0.5) AS median FROM accepted)
SELECT n, min, max, avg, sum, sum_of_squares, variance_population, variance_sample, std_deviation,
       std_deviation_sample, avg + 2 * std_deviation AS upper_bound, avg - 2 * std_deviation AS lower_bound,
       avg + 2 * std_deviation_sample AS upper_bound_sample, avg - 2 * std_deviation_sample AS lower_bound_sample,
       median FROM s
"""

REVIEW_CLASS_RATING_METRICS_SQL = ACCEPTED_REVIEWS_SQL + """
, kw AS (SELECT CASE WHEN length(class_name) <= 256 THEN class_name END AS class_name, rating FROM accepted),
g AS (SELECT class_name, count(*) AS review_count, avg(rating) AS rating_avg,
             quantile_cont(rating, 0.5) AS rating_median FROM kw WHERE class_name IS NOT NULL GROUP BY 1),
top AS (SELECT * FROM g ORDER BY review_count DESC, class_name LIMIT 10)
SELECT *, CAST((SELECT sum(review_count) FROM g) - (SELECT sum(review_count) FROM top) AS BIGINT)
          AS other_review_count FROM top
"""

_TOP_TITLES_SQL = """
, m AS (SELECT CASE WHEN length(title) <= 256 THEN title END AS title FROM accepted WHERE rating {cond}),
c AS (SELECT title, count(*) AS review_count FROM m WHERE title IS NOT NULL GROUP BY title),
top AS (SELECT * FROM c ORDER BY review_count DESC, title LIMIT 20)
SELECT title, review_count, (SELECT count(*) FROM m) AS matching_reviews,
       CAST((SELECT sum(review_count) FROM c) - (SELECT sum(review_count) FROM top) AS BIGINT)
       AS other_review_count FROM top
"""

REVIEW_TOP_TITLES_HIGH_SQL = ACCEPTED_REVIEWS_SQL + _TOP_TITLES_SQL.format(cond=">= 5")
REVIEW_TOP_TITLES_LOW_SQL = ACCEPTED_REVIEWS_SQL + _TOP_TITLES_SQL.format(cond="<= 1")

REVIEW_RATING_RECOMMEND_CROSSTAB_SQL = ACCEPTED_REVIEWS_SQL + """
SELECT rating, count(*) FILTER (WHERE recommended_ind = 0) AS recommended_0,
       count(*) FILTER (WHERE recommended_ind = 1) AS recommended_1
FROM accepted WHERE rating IS NOT NULL AND recommended_ind IS NOT NULL GROUP BY rating
"""

REVIEW_TOP_ITEMS_SQL = ACCEPTED_REVIEWS_SQL + """
SELECT clothing_id, count(*) AS review_count, avg(rating) AS rating_avg,
       count(*) FILTER (WHERE recommended_ind = 1) / count(recommended_ind) AS recommend_rate
FROM accepted GROUP BY clothing_id ORDER BY review_count DESC, clothing_id LIMIT 10
"""

REVIEW_REJECTS_BY_FIELD_SQL = ACCEPTED_REVIEWS_SQL + """
, failures AS (
  SELECT review_id, unnest(list_filter([
    CASE WHEN s_clothing_id IS NOT NULL AND (NOT regexp_full_match(s_clothing_id, '[+-]?[0-9]+') OR TRY_CAST(s_clothing_id AS BIGINT) IS NULL) THEN 'clothing_id' END,
    CASE WHEN s_age IS NOT NULL AND (NOT regexp_full_match(s_age, '[+-]?[0-9]+') OR TRY_CAST(s_age AS INTEGER) IS NULL) THEN 'age' END,
    CASE WHEN s_rating IS NOT NULL AND NOT regexp_full_match(s_rating, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN 'rating' END,
    CASE WHEN s_recommended_ind IS NOT NULL AND (NOT regexp_full_match(s_recommended_ind, '[+-]?[0-9]+') OR TRY_CAST(s_recommended_ind AS INTEGER) IS NULL) THEN 'recommended_ind' END,
    CASE WHEN s_positive_feedback_count IS NOT NULL AND (NOT regexp_full_match(s_positive_feedback_count, '[+-]?[0-9]+') OR TRY_CAST(s_positive_feedback_count AS INTEGER) IS NULL)
         THEN 'positive_feedback_count' END], lambda x: x IS NOT NULL)) AS field
  FROM (SELECT DISTINCT ON (review_id) * FROM stripped))
SELECT field, count(*) AS reviews FROM failures GROUP BY field
"""
