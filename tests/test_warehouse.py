"""Film warehouse loads, question bank, customer lookup and stock logs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessella.plans import customers as C
from tessella.plans import films as M
from tessella.plans import questions as Q
from tessella.plans import stock as S

from .oracle import assert_matches, duckdb_rows

CASES = [
    (M.film_titles_load, M.FILM_TITLES_LOAD_SQL),
    (M.film_ratings_load, M.FILM_RATINGS_LOAD_SQL),
    (M.film_names_load, M.FILM_NAMES_LOAD_SQL),
    (M.film_titles_per_type, M.FILM_TITLES_PER_TYPE_SQL),
    (M.film_people_born_after, M.FILM_PEOPLE_BORN_AFTER_SQL),
    (M.film_genre_ratings, M.FILM_GENRE_RATINGS_SQL),
    (M.film_top_rated_titles, M.FILM_TOP_RATED_TITLES_SQL),
    (M.film_vote_quantiles, M.FILM_VOTE_QUANTILES_SQL),
    (M.film_akas_load, M.FILM_AKAS_LOAD_SQL),
    (M.film_crew_load, M.FILM_CREW_LOAD_SQL),
    (M.film_principals_load, M.FILM_PRINCIPALS_LOAD_SQL),
    (M.film_person_filmography, M.FILM_PERSON_FILMOGRAPHY_SQL),
    (Q.question_catalog_values, Q.QUESTION_CATALOG_VALUES_SQL),
    (Q.question_counts_by_use_subject, Q.QUESTION_COUNTS_BY_USE_SUBJECT_SQL),
    (Q.question_bank_append, Q.QUESTION_BANK_APPEND_SQL),
    (Q.question_request_validation, Q.QUESTION_REQUEST_VALIDATION_SQL),
    (C.customer_lookup, C.CUSTOMER_LOOKUP_SQL),
    (S.stock_log_parse, S.STOCK_LOG_PARSE_SQL),
    (S.stock_item_daily_totals, S.STOCK_ITEM_DAILY_TOTALS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf001, odd, query, sql):
    for data_dir in (sf001, odd):
        assert_matches(query(spark, data_dir), data_dir, sql)


def test_title_partitions_in_catalog(spark, sf001):
    titles = M.film_titles_load(spark, sf001, database="films_catalog_check")
    parts = {r[0] for r in spark.sql("SHOW PARTITIONS films_catalog_check.title_basics").collect()}
    types = {r.titleType for r in titles.select("titleType").distinct().collect()}
    assert len(parts) == len(types)
    plan = titles.where(F.col("titleType") == "movie")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(titleType" in plan


def test_ratings_bucketed_and_inserted_by_name(spark, sf001):
    M.film_ratings_load(spark, sf001, database="films_bucket_check")
    desc = {r.col_name: r.data_type for r in spark.sql(
        "DESCRIBE TABLE EXTENDED films_bucket_check.title_ratings").collect()}
    assert desc.get("Num Buckets") == "5"
    assert "averageRating" in desc.get("Bucket Columns", "")


def test_stock_carry_crosses_chunks(spark):
    # Invented log: the date line sits in the first chunk; items follow in later chunks.
    rows = [("a.log", 1, "Mon Jun  2 05:10:25 UTC 2025"), ("a.log", 2, "widget:3"),
            ("a.log", 3, ""), ("a.log", 4, "gizmo:"), ("a.log", 5, "bolt:x"),
            ("a.log", 6, "Tue Jun  3 00:00:01 UTC 2025"), ("a.log", 7, "widget:4"),
            ("b.log", 1, "early:1"), ("b.log", 2, "Wed Jun  4 10:00:00 UTC 2025"), ("b.log", 3, "late:2")]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    for chunk in (1, 2, 100):
        out = {(r.file_name, r.line_no): (r.ts and r.ts.isoformat(), r.item, r.quantity)
               for r in S.parse_stock_log(lines, chunk_lines=chunk).collect()}
        assert out == {
            ("a.log", 2): ("2025-06-02T05:10:25", "widget", 3),
            ("a.log", 4): ("2025-06-02T05:10:25", "gizmo", None),
            ("a.log", 5): ("2025-06-02T05:10:25", "bolt", None),
            ("a.log", 7): ("2025-06-03T00:00:01", "widget", 4),
            ("b.log", 1): (None, "early", 1),
            ("b.log", 3): ("2025-06-04T10:00:00", "late", 2)}


def test_question_draw(spark, sf001):
    bank = spark.read.parquet(f"{sf001}/questions.parquet")
    _, pool = duckdb_rows(sf001, "SELECT question_id FROM questions WHERE use = 'placement' "
                                 "AND subject IN ('Statistics', 'Containers')")
    pool = {p for (p,) in pool}
    seen = set()
    for seed in range(12):
        got = [r.question_id for r in Q.draw_questions(bank, 5, "placement", ["Statistics", "Containers", "Statistics"], seed).collect()]
        assert len(got) == len(set(got)) == 5 and set(got) <= pool
        seen |= set(got)
    assert len(seen) > 5
    with pytest.raises(ValueError):
        Q.draw_questions(bank, 20, "placement", ["Statistics"], 1)
    with pytest.raises(ValueError):
        Q.draw_questions(bank, 7, "placement", ["Statistics"], 1)
    assert Q.question_draw(spark, sf001, seed=3).count() == 5


def test_jobs_of_any_wording_read_back_from_their_partitions(spark, tmp_path):
    # Made-up credits.
    jobs = ["screenplay", "Screenplay", "story: a/b=c", "novel 'X' \"Y\"", " 100% {x} ", "007", "", None]
    lines = [(i, "title.principals.tsv", f"tt1\t{i}\tnm{i}\twriter\t{M.NULL_MARKER if job is None else job}\t[\"A\"]") for i, job in enumerate(jobs)]
    spark.createDataFrame([*lines, (9, "title.principals.tsv", "tt2\t+1")], "line_id long, file_name string, line string").write.parquet(
        str(tmp_path / "film_lines.parquet"))
    credits = M.film_principals_load(spark, str(tmp_path), database="films_jobs_check").collect()
    assert {r.ordering: r.job for r in credits if r.tconst == "tt1"} == dict(enumerate(jobs))
    assert [tuple(r) for r in credits if r.tconst == "tt2"] == [("tt2", None, None, None, None, None)]
    assert spark.sql("SHOW PARTITIONS films_jobs_check.title_principals").count() == len(jobs)
