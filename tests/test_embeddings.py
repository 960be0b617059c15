"""Embedding classifier: held-out accuracy on a planted signal, and prediction laws."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tessella.plans import embeddings as E


def planted(spark, n=600, dims=16, classes=4, seed=3):
    # Made-up vectors: each class has its own mean direction plus noise.
    rng = random.Random(seed)
    means = [[rng.gauss(0, 1) for _ in range(dims)] for _ in range(classes)]
    rows = []
    for i in range(n):
        c = rng.randrange(classes)
        rows.append((i, [m + rng.gauss(0, 0.8) for m in means[c]], c))
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def test_beats_majority_on_planted_signal(spark):
    pred, metrics, confusion = E.fit_embedding_classifier(planted(spark))
    rows = pred.collect()
    m = metrics.first()
    labels = [r.label for r in rows]
    majority = max(labels.count(c) for c in set(labels)) / len(labels)
    assert m.rows == len(rows) and m.accuracy > majority + 0.2
    cm = confusion.collect()
    assert len(cm) == 16 and sum(r.rows for r in cm) == len(rows)


def test_prediction_laws_on_table(spark, sf001):
    pred, metrics, confusion = E.fit_embedding_classifier(spark.read.parquet(f"{sf001}/embeddings.parquet"))
    rows = pred.collect()
    assert rows and all(0 <= r.prediction < 10 and 0 < r.confidence <= 1 for r in rows)
    assert sum(r.rows for r in confusion.collect()) == len(rows) == metrics.first().rows
    assert pred.where(F.col("confidence").isNull()).count() == 0
