"""Labelled opinion texts: cleaning, vocabulary, id sequences and a sentiment model.

Text preparation is column expressions only (see ``tessella.functions.text``);
the classifier is an MLlib pipeline of a bag-of-words count vector (vocabulary
capped at 10,000 words) and multinomial naive Bayes.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessella.functions.columns import threshold
from tessella.functions.text import clean_text, clean_tokens, drop_stopwords
from tessella.operators import models
from tessella.operators.sampling import hash_split
from tessella.session import new_workspace, read_table

NUM_WORDS = 10000
SEQUENCE_LENGTH = 500
SPLIT_SEED = 42


def _opinions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "opinions")


def cleaned(df: DataFrame) -> DataFrame:
    return df.select("review_id", clean_text(F.col("review")).alias("clean"))


def without_stopwords(df: DataFrame) -> DataFrame:
    """Cleaned text without stop words (cleaning and filtering share one split)."""
    return df.select("review_id", F.array_join(drop_stopwords(clean_tokens(F.col("review"))), " ").alias("text"))


def labelled(df: DataFrame) -> DataFrame:
    """Reviews whose sentiment reads 'positive' (1) or 'negative' (0), trimmed, any case."""
    s = F.lower(F.trim(F.col("sentiment")))
    label = F.when(s == "positive", 1).when(s == "negative", 0)
    return df.withColumn("label", label).where(F.col("label").isNotNull())


def split_labelled(df: DataFrame, seed: int = SPLIT_SEED, train_fraction: float = 0.8) -> DataFrame:
    return hash_split(labelled(df), train_fraction, seed, ["review_id"])


def opinion_text_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned text of every review."""
    return cleaned(_opinions(spark, data_dir))


def opinion_stopword_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned text without stop words."""
    return without_stopwords(_opinions(spark, data_dir))


def opinion_train_test_split(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Seeded 80/20 split of the labelled reviews, stable under any partitioning."""
    return split_labelled(_opinions(spark, data_dir), seed).select("review_id", "split")


def fit_vocabulary(texts: DataFrame, num_words: int = NUM_WORDS) -> DataFrame:
    """Word ids by falling frequency, ties by first appearance; ids 1..num_words-1.

    Counting is a partially aggregated ``groupBy``; the top words are a
    distributed top-k, and only those (fewer than ``num_words``) are numbered.
    """
    words = texts.select("review_id", F.posexplode(F.split("text", " ")).alias("pos", "word")) \
        .where(F.col("word") != "")
    stats = words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"),
                                      F.min(F.struct("review_id", "pos")).alias("first"))
    top = stats.orderBy(F.col("occurrences").desc(), F.col("first").asc()).limit(num_words - 1)
    rank = F.row_number().over(Window.orderBy(F.col("occurrences").desc(), F.col("first").asc()))
    return top.select("word", rank.cast("int").alias("id"), "occurrences")


def opinion_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 9,999 most frequent words of the stop-word-free texts, with ids from 1."""
    return fit_vocabulary(without_stopwords(_opinions(spark, data_dir)))


def to_sequences(texts: DataFrame, vocabulary: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Word ids in order (unknown words dropped), last ``length`` kept, zero-padded at the end.

    Texts are shuffled once by ``review_id``; the vocabulary, smaller than
    ``NUM_WORDS`` rows by construction, is broadcast, so exploding, looking up and
    re-collecting each review all happen inside that one partitioning.
    """
    by_review = texts.repartition("review_id")
    tokens = by_review.select("review_id", F.posexplode(F.split("text", " ")).alias("pos", "word"))
    known = tokens.join(F.broadcast(vocabulary.select("word", "id")), "word", "inner")
    ids = (known.groupBy("review_id")
           .agg(F.array_sort(F.collect_list(F.struct("pos", "id"))).alias("_p"))
           .select("review_id", F.transform("_p", lambda x: x["id"]).alias("_ids")))
    seqs = by_review.select("review_id").join(ids, "review_id", "left")
    ids_col = F.coalesce(F.col("_ids"), F.array().cast("array<int>"))
    n = F.size(ids_col)
    tail = F.when(n > length, F.slice(ids_col, n - length + 1, length)).otherwise(ids_col)
    padded = F.concat(tail, F.array_repeat(F.lit(0), F.greatest(F.lit(length) - F.size(tail), F.lit(0))))
    return seqs.select("review_id", padded.cast("array<int>").alias("ids"))


def opinion_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-length id sequences of every review."""
    texts = without_stopwords(_opinions(spark, data_dir))
    return to_sequences(texts, fit_vocabulary(texts))


def sentiment_pipeline(num_words: int = NUM_WORDS) -> Pipeline:
    """Word counts over the most frequent ``num_words`` training words, then
    multinomial naive Bayes (one distributed counting pass per fit)."""
    vectorizer = CountVectorizer(inputCol="tokens", outputCol="features", vocabSize=num_words)
    bayes = NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0, modelType="multinomial")
    return Pipeline(stages=[vectorizer, bayes])


def model_input(df: DataFrame) -> DataFrame:
    """Token arrays of the stop-word-free text, as the model reads them."""
    return without_stopwords(df).select(
        "review_id", F.array_remove(F.split("text", " "), "").alias("tokens"))


def train_sentiment(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED,
                    model_path: str | None = None):
    """Fit on the training split, save the model, and predict the test split.

    Returns ``(test predictions, metrics, saved path)``; metrics hold test
    accuracy and log loss.
    """
    opinions = _opinions(spark, data_dir)
    split = split_labelled(opinions, seed).select("review_id", "label", "split")
    data = models.persist(model_input(opinions).join(split, "review_id", "inner"))
    model = sentiment_pipeline().fit(data.where(F.col("split") == "train"))
    path = model_path or f"{new_workspace(spark, 'sentiment_model')}/model"
    model.write().save(path)
    scored = model.transform(data.where(F.col("split") == "test"))
    p1 = vector_to_array("probability")[1]
    pred = scored.select("review_id", F.col("label").cast("int").alias("label"),
                         threshold(p1, 0.5).alias("prediction"), p1.alias("probability"))
    clipped = F.least(F.greatest(F.col("probability"), F.lit(1e-15)), F.lit(1 - 1e-15))
    loss = -(F.col("label") * F.log(clipped) + (1 - F.col("label")) * F.log(1 - clipped))
    metrics = pred.agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
                       F.avg(loss).alias("log_loss"), F.count(F.lit(1)).alias("rows"))
    return pred, metrics, path


def opinion_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the sentiment model (the model and its metrics are saved)."""
    pred, metrics, path = train_sentiment(spark, data_dir)
    metrics.write.parquet(f"{path}_metrics")
    return pred


def _binary_classes(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(0,), (1,)], "c int")


def opinion_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test reviews by true and predicted sentiment, zero-filled."""
    pred, _, _ = train_sentiment(spark, data_dir)
    return models.confusion_matrix(pred, _binary_classes(spark))


def opinion_sentiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support on test reviews, plus macro and weighted means."""
    pred, _, _ = train_sentiment(spark, data_dir)
    return models.classification_report(pred, _binary_classes(spark))


def score_reviews(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Signed score 2p - 1 of every review, where p is the probability of positive."""
    scored = model.transform(model_input(reviews))
    return scored.select("review_id", (2 * vector_to_array("probability")[1] - 1).alias("score"))


def opinion_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every review, labelled or not, with the saved sentiment model."""
    _, _, path = train_sentiment(spark, data_dir)
    return score_reviews(PipelineModel.load(path), _opinions(spark, data_dir))
