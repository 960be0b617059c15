"""A text quality classifier: naive Bayes features in a linear support vector machine.

Features say whether an n-gram occurs in a text: pairs of bytes, words, pairs of words, and phrases
that follow themselves, whatever their words.  Each is scaled by the log ratio of
its frequency in good and in bad texts; on these, a linear hinge-loss model is fitted by dual
coordinate descent.  A logistic curve, fitted on rows that the model has not seen, turns margins into scores.
"""

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessella.llm.batches import column_function, utf8
from tessella.session import read_table

_BYTE_PAIRS = 1 << 16
_WORD_BITS = 17  # words and pairs of words share this many bits of hashes
_LONGEST_PHRASE, _MOST_REPEATS = 5, 4
_PHRASES = _BYTE_PAIRS + (1 << _WORD_BITS)
FEATURES = _PHRASES + _LONGEST_PHRASE * _MOST_REPEATS


def repeated_phrases(hashes: np.ndarray) -> list[int]:
    """Feature numbers of phrases of 1 to 5 words that follow themselves 1 to 4 times in a row."""
    found = []
    for n in range(1, min(_LONGEST_PHRASE, len(hashes) - 1) + 1):
        same = hashes[n:] == hashes[:-n]
        if not same.any():
            continue
        breaks = np.concatenate([[-1], np.flatnonzero(~same), [len(same)]])
        longest = (breaks[1:] - breaks[:-1]).max() - 1
        found += [_PHRASES + (n - 1) * _MOST_REPEATS + i for i in range(min(_MOST_REPEATS, longest // n))]
    return found


def ngram_indicators(data: bytes) -> np.ndarray:
    """Sorted feature numbers of the n-grams in a text."""
    codes = np.frombuffer(data, np.uint8).astype(np.int64)
    tokens = data.split()
    hashes = np.fromiter(map(crc32, tokens), np.uint64, len(tokens))
    mixed = np.concatenate([hashes, hashes[:-1] * np.uint64(31) + hashes[1:] + np.uint64(1)]) * np.uint64(0x9E3779B97F4A7C15)
    numbers = np.concatenate([codes[:-1] << 8 | codes[1:], _BYTE_PAIRS + (mixed >> np.uint64(64 - _WORD_BITS)).astype(np.int64)])
    found = np.unique(numbers) if len(numbers) < 5000 else np.flatnonzero(np.bincount(numbers, minlength=_PHRASES))
    return np.concatenate([found, np.array(repeated_phrases(hashes), np.int64)])


@dataclass(frozen=True)
class QualityModel:
    """Weights of the n-grams, with the curve from margins to scores."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def score(self, data: bytes) -> float:
        margin = self.weights[ngram_indicators(data)].sum() + self.bias
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -500, 500))))

    def column(self, text: str) -> Column:
        """Scores of a text column: 0 to 1, higher for better texts; null texts are empty."""
        return column_function(lambda: lambda texts: pa.array(map(self.score, texts.to_pylist()), pa.float64()), "double")(utf8(text))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """For each feature, the log of its smoothed share among good texts over that among bad ones."""
    counts = np.ones((2, FEATURES))
    for row, label in zip(rows, good):
        counts[int(label), row] += 1
    shares = counts / (np.bincount(good.astype(int), minlength=2)[:, None] + 2)
    return np.log(shares[1] / shares[0])


def dual_coordinate_descent(rows: list[np.ndarray], values: np.ndarray, good: np.ndarray, cost: float, rounds: int) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise |w|^2 / 2 + cost * hinge losses; a feature in a row has its value in ``values``."""
    signs, alphas = np.where(good, 1.0, -1.0), np.zeros(len(rows))
    norms = np.array([(values[row] ** 2).sum() + 1 for row in rows])
    weights, bias, random = np.zeros(len(values)), 0.0, np.random.default_rng(11)
    for _ in range(rounds):
        for i in random.permutation(len(rows)):
            row, scaled = rows[i], values[rows[i]]
            gradient = signs[i] * (weights[row] @ scaled + bias) - 1
            alpha = min(max(alphas[i] - gradient / norms[i], 0.0), cost)
            if alpha != alphas[i]:
                step = (alpha - alphas[i]) * signs[i]
                weights[row] += step * scaled
                bias += step
                alphas[i] = alpha
    return weights, bias


def logistic_curve(margins: np.ndarray, good: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of the likeliest logistic curve, by Newton's method with a weak prior."""
    x, theta = np.column_stack([margins, np.ones_like(margins)]), np.array([1.0, 0.0])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (p - good) + 1e-2 * (theta - [1, 0]))
        theta = theta - step
        if np.abs(step).max() < 1e-9:
            break
    return (float(theta[0]), float(theta[1])) if theta[0] > 0 else (1.0, 0.0)


def fit_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
                sample: int = 20_000, cost: float = 0.03, rounds: int = 15) -> QualityModel:
    """Fit on up to ``sample`` labelled documents, chosen by a hash of their ids.

    Labels are 1 (good) or 0; rows with null labels or ids are left out.  With
    no labels at all, every text scores one half.
    """
    chosen = labels.select(F.col(doc_id).alias("labelled_id"), F.col(label).cast("int").alias("good")).where(
        "labelled_id is not null and good in (0, 1)").distinct().orderBy(F.xxhash64("labelled_id"), "labelled_id", "good").limit(sample)
    shared_features = column_function(lambda: lambda texts: pa.array([ngram_indicators(t).astype("<i4").tobytes() for t in texts.to_pylist()], pa.binary()), "binary")
    texts = docs.select(F.col(doc_id).alias("labelled_id"), utf8(text).alias("text")).join(F.broadcast(chosen), "labelled_id")
    found = texts.select("labelled_id", "good", shared_features("text").alias("features")).orderBy(F.xxhash64("labelled_id"), "labelled_id", "good", "features").limit(sample).collect()
    rows, good = [np.frombuffer(r.features, "<i4") for r in found], np.array([r.good == 1 for r in found], bool)
    if not rows:
        return QualityModel(np.zeros(FEATURES), 0.0, 1.0, 0.0)
    aside = np.arange(len(rows)) % 5 == 4
    fitted = [r for r, out in zip(rows, aside) if not out]
    ratios = log_count_ratios(fitted, good[~aside])
    weights, bias = dual_coordinate_descent(fitted, ratios, good[~aside], cost, rounds)
    weights = weights * ratios
    margins = np.array([weights[r].sum() + bias for r, out in zip(rows, aside) if out])
    return QualityModel(weights, bias, *(logistic_curve(margins, good[aside].astype(float)) if len(margins) else (1.0, 0.0)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labels."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = fit_quality(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), model.column("text").alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= 0.3, 1).otherwise(0))
