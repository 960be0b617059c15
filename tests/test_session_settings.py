"""Results do not depend on the session time zone or on ANSI mode."""

from __future__ import annotations

import contextlib

from tessella.plans import housing, reviews, stock

from .oracle import assert_matches


@contextlib.contextmanager
def settings(spark, **conf):
    old = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_time_zone_does_not_change_days_or_instants(spark, sf001):
    def snapshot():
        days = sorted(tuple(r) for r in stock.stock_item_daily_totals(spark, sf001).collect())
        instants = sorted((r.file_name, r.line_no, r.ts.timestamp() if r.ts else None)
                          for r in stock.stock_log_parse(spark, sf001).collect())
        return days, instants

    base = snapshot()
    with settings(spark, **{"spark.sql.session.timeZone": "America/New_York"}):
        assert snapshot() == base


def test_strict_parsing_without_ansi_mode(spark, odd):
    with settings(spark, **{"spark.sql.ansi.enabled": "false"}):
        assert_matches(reviews.review_index_load(spark, odd), odd, reviews.REVIEW_INDEX_LOAD_SQL)
        assert_matches(housing.housing_parse(spark, odd), odd, housing.HOUSING_PARSE_SQL)
