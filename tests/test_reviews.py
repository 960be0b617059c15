"""Review index and facet queries against DuckDB statements of the same results."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tessella.plans import reviews as R

from .oracle import assert_matches, duckdb_rows

CASES = [
    (R.review_index_load, R.REVIEW_INDEX_LOAD_SQL),
    (R.review_first_page, R.REVIEW_FIRST_PAGE_SQL),
    (R.review_facet_cardinality, R.REVIEW_FACET_CARDINALITY_SQL),
    (R.review_rating_value_count, R.REVIEW_RATING_VALUE_COUNT_SQL),
    (R.review_missing_keyword_text, R.REVIEW_MISSING_KEYWORD_TEXT_SQL),
    (R.review_departments_by_division, R.REVIEW_DEPARTMENTS_BY_DIVISION_SQL),
    (R.review_classes_by_department, R.REVIEW_CLASSES_BY_DEPARTMENT_SQL),
    (R.review_drilldown_high, R.REVIEW_DRILLDOWN_HIGH_SQL),
    (R.review_drilldown_low, R.REVIEW_DRILLDOWN_LOW_SQL),
    (R.review_age_histogram, R.REVIEW_AGE_HISTOGRAM_SQL),
    (R.review_top_classes_by_age, R.REVIEW_TOP_CLASSES_BY_AGE_SQL),
    (R.review_rating_stats, R.REVIEW_RATING_STATS_SQL),
    (R.review_class_rating_metrics, R.REVIEW_CLASS_RATING_METRICS_SQL),
    (R.review_top_titles_high, R.REVIEW_TOP_TITLES_HIGH_SQL),
    (R.review_top_titles_low, R.REVIEW_TOP_TITLES_LOW_SQL),
    (R.review_rating_recommend_crosstab, R.REVIEW_RATING_RECOMMEND_CROSSTAB_SQL),
    (R.review_top_items, R.REVIEW_TOP_ITEMS_SQL),
    (R.review_rejects_by_field, R.REVIEW_REJECTS_BY_FIELD_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf001, odd, query, sql):
    for data_dir in (sf001, odd):
        assert_matches(query(spark, data_dir), data_dir, sql)


def test_rejects_carry_field_names(spark, odd):
    R.review_index_load(spark, odd, database="reviews_rejects_check")
    tables = {t.name for t in spark.catalog.listTables("reviews_rejects_check")}
    assert "review_rejects" in tables, "rejects table written"
    assert "review_staging" not in tables, "staging table dropped"
    rej = spark.table("reviews_rejects_check.review_rejects")
    fields = {f for r in rej.select(F.explode("rejected_fields")).collect() for f in r}
    assert fields <= set(R.NUMERIC_FIELDS)
    assert rej.count() > 0


def test_sample_is_stable_and_within_bounds(spark, sf001):
    a = R.review_sample(spark, sf001, 0.1, seed=7)
    b = R.review_sample(spark, sf001, 0.1, seed=7).repartition(3)
    ids_a = {r.review_id for r in a.collect()}
    assert ids_a == {r.review_id for r in b.collect()}
    n = R.accepted_reviews(spark, sf001).count()
    p = 0.1
    assert abs(len(ids_a) - p * n) <= 5 * math.sqrt(n * p * (1 - p)) + 1


def test_approximations_within_bounds(spark, sf001):
    _, exact = duckdb_rows(sf001, R.ACCEPTED_REVIEWS_SQL + "SELECT count(DISTINCT clothing_id) FROM accepted")
    est = R.review_item_cardinality_approx(spark, sf001).first().items
    assert abs(est - exact[0][0]) <= 0.05 * exact[0][0]
    _, ages = duckdb_rows(sf001, R.ACCEPTED_REVIEWS_SQL + "SELECT age FROM accepted WHERE age IS NOT NULL ORDER BY age")
    ages = [a for (a,) in ages]
    q = R.review_age_quantiles_approx(spark, sf001).first()
    n = len(ages)
    for name, frac in (("p25", .25), ("p50", .5), ("p75", .75), ("p95", .95)):
        v = q[name]
        lo = ages.index(v)
        hi = n - 1 - ages[::-1].index(v)
        assert lo - 0.01 * n <= frac * n <= hi + 1 + 0.01 * n


def test_top_items_rate_without_flags_is_null(spark, tmp_path):
    # Made-up records: item 7 has only missing recommendation flags.
    rows = [(1, "7", "30", "t", "x", "5", None, "0", "d", "p", "c"),
            (2, "7", "31", "t", "x", "4", "", "0", "d", "p", "c"),
            (3, "8", "32", "t", "x", "3", "1", "0", "d", "p", "c")]
    cols = "review_id long, clothing_id string, age string, title string, review_text string, rating string, " \
           "recommended_ind string, positive_feedback_count string, division_name string, " \
           "department_name string, class_name string"
    spark.createDataFrame(rows, cols).write.parquet(str(tmp_path / "product_reviews.parquet"))
    out = {r.clothing_id: r for r in R.review_top_items(spark, str(tmp_path)).collect()}
    assert out[7].recommend_rate is None and out[7].review_count == 2 and out[8].recommend_rate == 1.0


def test_facets_over_loaded_index_equal_raw_jobs(spark, odd):
    index = R.review_index_load(spark, odd)
    pairs = [(R.departments_by_division(index), R.review_departments_by_division(spark, odd)),
             (R.drilldown_by_class(index, F.col("rating") >= 5), R.review_drilldown_high(spark, odd)),
             (R.top_classes_by_age(index), R.review_top_classes_by_age(spark, odd))]
    for a, b in pairs:
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    # Sums run in a different order over the two inputs, so compare statistics approximately.
    a, b = R.rating_stats(index).first().asDict(), R.review_rating_stats(spark, odd).first().asDict()
    assert a.keys() == b.keys()
    for k in a:
        assert (a[k] is None and b[k] is None) or math.isclose(a[k], b[k], rel_tol=1e-12, abs_tol=1e-12)


def test_extended_stats_reproduce_recorded_rating_figures(spark):
    from tessella.operators.facets import extended_stats

    # Whole ratings with these counts have the recorded totals of the original review index.
    counts = {1: 842, 2: 1565, 3: 2871, 4: 5077, 5: 13131}
    rows = [(float(r),) for r, n in counts.items() for _ in range(n)]
    s = extended_stats(spark.createDataFrame(rows, "rating double"), "rating").first()
    assert (s.n, s.sum, s.sum_of_squares, s.median) == (23486, 98548.0, 442448.0, 5.0)
    assert s.avg == pytest.approx(4.196031678446734, rel=1e-13)
    assert s.variance_population == pytest.approx(1.2321157350094194, rel=1e-12)
    assert s.variance_sample == pytest.approx(1.2321681989538524, rel=1e-12)
    assert s.upper_bound == pytest.approx(6.416045854085636, rel=1e-12)
    assert s.lower_bound == pytest.approx(1.976017502807831, rel=1e-12)


def test_two_level_facet_reproduces_recorded_buckets(spark):
    # Division and department counts recorded for the original review index; the
    # empty string is a key of its own.
    leaves = {("General", "Tops"): 6837, ("General", "Dresses"): 3730, ("General", "Bottoms"): 2542,
              ("General", "Jackets"): 645, ("General", "Trend"): 96,
              ("General Petite", "Tops"): 3631, ("General Petite", "Dresses"): 2589,
              ("General Petite", "Bottoms"): 1257, ("General Petite", "Jackets"): 387,
              ("General Petite", "Intimate"): 233, ("General Petite", "Trend"): 23,
              ("Initmates", "Intimate"): 1502, ("", ""): 14}
    rows = [(div, dept) for (div, dept), n in leaves.items() for _ in range(n)]
    reviews = spark.createDataFrame(rows, "division_name string, department_name string")
    got = [tuple(r) for r in R.departments_by_division(reviews).collect()]
    division_totals = {"General": 13850, "General Petite": 8120, "Initmates": 1502, "": 14}
    want = [(div, division_totals[div], dept, n, 0)
            for div in ["General", "General Petite", "Initmates", ""]
            for (d, dept), n in sorted(leaves.items(), key=lambda kv: (-kv[1], kv[0][1])) if d == div]
    assert got == want


def test_index_writes_one_file_per_bucket(spark, sf001):
    import glob

    R.review_index_load(spark, sf001, database="reviews_files_check", buckets=6)
    location = spark.sql("DESCRIBE TABLE EXTENDED reviews_files_check.reviews") \
        .where("col_name = 'Location'").first().data_type
    files = glob.glob(location.replace("file:", "") + "/*.parquet")
    assert 0 < len(files) <= 6
