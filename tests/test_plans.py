"""Physical plan shapes: pushed filters, pruned scans, bounded broadcasts, no Python."""

from __future__ import annotations

import pytest

from tessella.plans import customers, papers, reviews


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_filter_reaches_the_scan(spark, sf001):
    p = plan(customers.customer_lookup(spark, sf001, 7))
    assert "PushedFilters: [IsNotNull(c_custkey), EqualTo(c_custkey,7)]" in p


def test_scan_reads_only_needed_columns(spark, sf001):
    p = plan(papers.paper_machine_learning_abstracts(spark, sf001))
    assert "ReadSchema: struct<paper_id:string,title:string,abstract:string>" in p
    p = plan(reviews.review_rating_value_count(spark, sf001))
    assert "review_text" not in p.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("query", [reviews.review_drilldown_high, reviews.review_top_titles_low,
                                   papers.abstract_word_count])
def test_no_python_evaluation(spark, sf001, query):
    p = plan(query(spark, sf001))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_facets_read_materialised_counts(spark, sf001):
    df = reviews.review_drilldown_high(spark, sf001)
    df.collect()
    final = plan(df)
    assert "FileScan parquet" not in final
