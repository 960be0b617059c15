"""Dense classifier on precomputed embedding vectors.

A multilayer perceptron (sigmoid hidden layer, softmax output) trained on a
seeded 80% of the vectors; the rest are predicted.  Fitting is MLlib's
distributed gradient descent, so the training vectors never leave the executors.
"""

from __future__ import annotations

from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions.columns import argmax
from tessella.operators import models
from tessella.operators.sampling import hash_split
from tessella.session import new_workspace, read_table

HIDDEN = 32
SEED = 42


def fit_embedding_classifier(vectors: DataFrame, seed: int = SEED, hidden: int = HIDDEN,
                             max_iter: int = 100):
    """Fit on a seeded 80% of (vec_id, embedding, label) rows; predict the rest.

    Returns (test predictions, metrics, confusion counts).
    """
    spark = vectors.sparkSession
    rows = hash_split(vectors.where(F.col("label").isNotNull() & F.col("embedding").isNotNull()),
                      0.8, seed, ["vec_id"])
    data = models.persist(rows.select("vec_id", F.col("label").cast("int").alias("label"), "split",
                                      array_to_vector(F.col("embedding").cast("array<double>")).alias("features")))
    dims = data.select(F.size(vector_to_array("features")).alias("d")).first().d
    classes = data.agg(F.max("label")).first()[0] + 1
    mlp = MultilayerPerceptronClassifier(featuresCol="features", labelCol="label",
                                         layers=[dims, hidden, classes], maxIter=max_iter, seed=seed)
    model = mlp.fit(data.where(F.col("split") == "train"))
    probs = model.transform(data.where(F.col("split") == "test")).withColumn(
        "_p", vector_to_array("probability"))
    pred = probs.select("vec_id", "label", argmax("_p").alias("prediction"),
                        F.array_max("_p").alias("confidence"), "_p")
    p_true = F.least(F.greatest(F.get("_p", F.col("label")), F.lit(1e-15)), F.lit(1.0))
    metrics = pred.agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
                       F.avg(-F.log(F.coalesce(p_true, F.lit(1e-15)))).alias("log_loss"),
                       F.count(F.lit(1)).alias("rows"))
    class_ids = spark.range(classes).select(F.col("id").cast("int").alias("c"))
    confusion = models.confusion_matrix(pred, class_ids)
    return pred.drop("_p"), metrics, confusion


def embedding_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class and its probability for every held-out vector.

    Test accuracy, log loss and confusion counts are written to the job workspace.
    """
    pred, metrics, confusion = fit_embedding_classifier(read_table(spark, data_dir, "embeddings"))
    out = new_workspace(spark, "embedding_classifier")
    metrics.write.parquet(f"{out}/metrics")
    confusion.write.parquet(f"{out}/confusion")
    return pred
