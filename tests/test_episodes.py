"""Series episodes and their seasons against SQL."""

from __future__ import annotations

from tessella.plans import films

from .oracle import assert_matches


def test_episodes_and_seasons(spark, sf001, odd):
    for data_dir in (sf001, odd):
        assert_matches(films.film_episodes_load(spark, data_dir), data_dir, films.FILM_EPISODES_LOAD_SQL)
        assert_matches(films.film_series_seasons(spark, data_dir), data_dir, films.FILM_SERIES_SEASONS_SQL)
