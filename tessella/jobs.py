"""The catalogue of runnable jobs: name -> function of (spark, data_dir)."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tessella.plans import (chars, customers, embeddings, films, housing, images, menu, opinions, papers, passengers,
                            penguins, questions, reviews, stock, weather, weather_models)
from tessella.streaming import snapshots, topics

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = [reviews, papers, housing, penguins, films, menu, questions, customers, stock, weather,
            weather_models, opinions, chars, embeddings, topics, snapshots,
            passengers, images]
_PREFIXES = ("review_", "paper_", "abstract_", "housing_", "penguin_", "film_", "question_",
             "customer_", "stock_", "weather_", "opinion_", "char_", "embedding_", "topic_", "passenger_", "image_", "menu_")


def _is_job(fn) -> bool:
    sig = inspect.signature(fn)
    names = list(sig.parameters)[:2]
    return names == ["spark", "data_dir"] and sig.return_annotation in ("DataFrame", DataFrame)


def catalogue() -> dict[str, Job]:
    """Every job function, by name: functions of (spark, data_dir) returning a DataFrame."""
    jobs: dict[str, Job] = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if (inspect.isfunction(fn) and name.startswith(_PREFIXES)
                    and fn.__module__ == module.__name__ and _is_job(fn)):
                jobs[name] = fn
    return dict(sorted(jobs.items()))
