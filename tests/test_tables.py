"""Paper, housing and penguin queries against DuckDB statements of the same results."""

from __future__ import annotations

import math
import os

import pytest

from tessella.plans import housing as H
from tessella.plans import papers as P
from tessella.plans import penguins as G

from .oracle import assert_matches, duckdb_rows

CASES = [
    (P.paper_top_submitters, P.PAPER_TOP_SUBMITTERS_SQL),
    (P.paper_first_authors, P.PAPER_FIRST_AUTHORS_SQL),
    (P.paper_count_not_by_submitter, P.PAPER_COUNT_NOT_BY_SUBMITTER_SQL),
    (P.paper_count_updated_in_year, P.PAPER_COUNT_UPDATED_IN_YEAR_SQL),
    (P.paper_machine_learning_abstracts, P.PAPER_MACHINE_LEARNING_ABSTRACTS_SQL),
    (P.paper_distinct_submitters, P.PAPER_DISTINCT_SUBMITTERS_SQL),
    (P.abstract_line_letter_counts, P.ABSTRACT_LINE_LETTER_COUNTS_SQL),
    (P.abstract_word_count, P.ABSTRACT_WORD_COUNT_SQL),
    (P.paper_category_counts, P.PAPER_CATEGORY_COUNTS_SQL),
    (H.housing_parse, H.HOUSING_PARSE_SQL),
    (H.housing_summary, H.HOUSING_SUMMARY_SQL),
    (H.housing_rad_counts, H.HOUSING_RAD_COUNTS_SQL),
    (H.housing_describe, H.HOUSING_DESCRIBE_SQL),
    (G.penguin_clean, G.PENGUIN_CLEAN_SQL),
    (G.penguin_group_counts, G.PENGUIN_GROUP_COUNTS_SQL),
    (G.penguin_profile, G.PENGUIN_PROFILE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf001, odd, query, sql):
    for data_dir in (sf001, odd):
        assert_matches(query(spark, data_dir), data_dir, sql)


def test_sample_titles_are_distinct_papers(spark, sf001):
    titles = [r.title for r in P.paper_sample_titles(spark, sf001).collect()]
    assert len(titles) == 10
    _, all_titles = duckdb_rows(sf001, "SELECT title FROM papers")
    assert set(titles) <= {t for (t,) in all_titles}


def test_housing_line_edge_cases(spark):
    # Invented lines: a wide first value with no leading space, a short line, a blank line,
    # a trailing tab and a non-number.
    good = "12.3456   0.00  17.500  0  0.6123  5.4321  88.80  2.2345   8  555.0  19.10 333.33  15.55  21.10"
    lines = spark.createDataFrame(
        [(" " + good,), (good,), (good + "\t",), (" 1 2 3",), ("",), (None,),
         (good.replace("21.10", "x"),)], "line string")
    parsed = H.parse_housing(lines).collect()
    assert len(parsed) == 3 and all(r.CRIM == 12.3456 and r.MEDV == 21.1 for r in parsed)
    assert H.rejected_lines(lines).count() == 4


def test_penguin_sample_bounds(spark, sf001):
    rows = G.penguin_sample(spark, sf001).collect()
    again = G.penguin_sample(spark, sf001).collect()
    assert rows == again
    _, n = duckdb_rows(sf001, "SELECT count(*) FROM penguins")
    n = n[0][0]
    assert abs(len(rows) - 0.1 * n) <= 5 * math.sqrt(0.09 * n) + 1


def test_penguin_classifier_quality(spark, sf001):
    frame, metrics, _ = G.penguin_species_model(spark, sf001)
    rows = frame.collect()
    assert len(rows) == 3 and sum(r.best for r in rows) == 1
    best = [r for r in rows if r.best][0]
    assert best.cv_f1 == max(r.cv_f1 for r in rows) and best.cv_f1 >= 0.8
    assert metrics.first().weighted_precision >= 0.8


def test_housing_regression_quality(spark, sf001):
    frame, metrics, _ = H.housing_price_model(spark, sf001)
    rows = frame.collect()
    assert len(rows) == 72 and sum(r.best for r in rows) == 1
    best = [r for r in rows if r.best][0]
    _, sd = duckdb_rows(sf001, "SELECT stddev_samp(MEDV) FROM (" + H.HOUSING_PARSE_SQL + ")")
    assert best.cv_rmse == min(r.cv_rmse for r in rows) and best.cv_rmse < sd[0][0]
    m = metrics.first()
    assert m.rmse == pytest.approx(math.sqrt(m.mse))


def test_repeated_appends_add_nothing(spark, sf001, tmp_path):
    from tessella.plans import questions

    first = questions.question_bank_append(spark, sf001, "repeated_bank").count()
    assert questions.question_bank_append(spark, sf001, "repeated_bank").count() == first
    assert spark.table("repeated_bank.question_bank").count() == first


def test_impossible_dates_are_skipped(spark):
    from tessella.plans.stock import parse_stock_log

    lines = ["Mon Jun  2 05:10:25 UTC 2025", "nut:4", "Mon Jun 31 05:10:25 UTC 2025", "bolt:5\x01"]
    rows = parse_stock_log(spark.createDataFrame([("f", i, t) for i, t in enumerate(lines, 1)], "file_name string, line_no int, line string"))
    assert [(r["item"], r.quantity, str(r.ts)[:10]) for r in rows.orderBy("line_no").collect()] == [("nut", 4, "2025-06-02"), ("bolt", None, "2025-06-02")]
