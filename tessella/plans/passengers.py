"""Passenger lists: lenient typing, a profile by survival, and a survival classifier."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions.columns import lenient_number, parse_decimal, strip_ws, threshold
from tessella.operators import models
from tessella.operators.sampling import hash_split
from tessella.plans.housing import describe_columns
from tessella.session import materialize, new_workspace, read_table

WHOLE_NUMBERS = {"Pclass": "pclass", "Age": "age", "SiblingsSpouses": "siblings_spouses",
                 "ParentsChildren": "parents_children"}
YOUNG = 20


def type_passengers(raw: DataFrame) -> DataFrame:
    """Typed passengers with a ``young`` flag; whole numbers lose their fraction, and unreadable text is null."""
    survived = strip_ws("Survived")
    typed = raw.select("passenger_id", "Name", strip_ws("Sex").alias("sex"),
                       F.when(survived == "1", True).when(survived == "0", False).alias("survived"),
                       *[lenient_number(c, "int").alias(name) for c, name in WHOLE_NUMBERS.items()],
                       parse_decimal("Fare").alias("fare"), parse_decimal("Age").alias("exact_age"))
    return typed.withColumn("young", F.coalesce(F.col("age") <= YOUNG, F.lit(False)))


def passenger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers, and young ones, by parents or children aboard and survival.

    The typed table, the statistics of its numbers, and the distinct classes and family
    sizes are written to the job's workspace.
    """
    typed = type_passengers(read_table(spark, data_dir, "passengers")).drop("exact_age")
    out = new_workspace(spark, "passenger_profile")
    typed.write.parquet(f"{out}/passengers")
    typed = spark.read.schema(typed.schema).parquet(f"{out}/passengers")
    describe_columns(typed, [*WHOLE_NUMBERS.values(), "fare"]).write.parquet(f"{out}/statistics")
    typed.select("pclass").distinct().write.parquet(f"{out}/classes")
    typed.agg(F.size(F.collect_set(F.struct("parents_children"))).alias("family_sizes")).write.parquet(f"{out}/family_sizes")
    return (typed.groupBy("parents_children", "survived")
            .agg(F.count(F.lit(1)).alias("passengers"), F.count_if("young").alias("young"))
            .orderBy(F.col("parents_children").asc_nulls_first(), F.col("survived").asc_nulls_first()))


def survival_features(typed: DataFrame) -> DataFrame:
    """Labelled passengers with numeric features; a sex other than male or female has neither indicator."""
    numbers = [F.col(c).cast("double").alias(c) for c in ("pclass", "siblings_spouses", "parents_children", "fare")]
    return typed.where(F.col("survived").isNotNull()).select(
        "passenger_id", F.col("survived").cast("int").alias("label"), *numbers, F.col("exact_age").alias("age"),
        F.coalesce((F.col("sex") == "female").cast("double"), F.lit(0.0)).alias("female"),
        F.coalesce((F.col("sex") == "male").cast("double"), F.lit(0.0)).alias("male"),
        F.col("exact_age").isNull().cast("double").alias("age_unknown"))


def passenger_survival_classifier(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Predictions of a logistic classifier for held-out passengers.

    Missing numbers take the median of the training rows.  Accuracy and log loss, the
    report per class and the confusion counts are written to the job's workspace.
    """
    rows = survival_features(type_passengers(read_table(spark, data_dir, "passengers")))
    rows = hash_split(rows, 0.8, seed, ["passenger_id"])
    filled = ["pclass", "siblings_spouses", "parents_children", "fare", "age"]
    imputer = Imputer(inputCols=filled, outputCols=[f"{c}_filled" for c in filled], strategy="median")
    assembler = VectorAssembler(inputCols=[*imputer.getOutputCols(), "female", "male", "age_unknown"], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features")
    logistic = LogisticRegression(family="binomial", regParam=0.01)
    fitted = Pipeline(stages=[imputer, assembler, scaler, logistic]).fit(rows.where("split = 'train'"))
    chance = vector_to_array("probability")[1]
    found = materialize(fitted.transform(rows.where("split = 'test'")).select(
        "passenger_id", "label", threshold(chance).alias("prediction"), chance.alias("probability")))
    out, classes = new_workspace(spark, "passenger_survival"), spark.createDataFrame([(0,), (1,)], "label int")
    likelihood = F.greatest(F.when(F.col("label") == 1, F.col("probability")).otherwise(1 - F.col("probability")), F.lit(1e-15))
    found.agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
              (-F.avg(F.log(likelihood))).alias("log_loss")).write.parquet(f"{out}/metrics")
    models.classification_report(found, classes).write.parquet(f"{out}/report")
    models.confusion_matrix(found, classes).write.parquet(f"{out}/confusion")
    return found


PASSENGER_PROFILE_SQL = r"""
WITH s AS (
  SELECT trim(Survived, E' \t\n\r\f\x0B') AS survived, trim(ParentsChildren, E' \t\n\r\f\x0B') AS family,
         trim(Age, E' \t\n\r\f\x0B') AS age FROM passengers),
t AS (
  SELECT CASE survived WHEN '1' THEN true WHEN '0' THEN false END AS survived,
    CASE WHEN regexp_full_match(family, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN TRY_CAST(trunc(CAST(family AS DOUBLE)) AS INTEGER) END AS parents_children,
    CASE WHEN regexp_full_match(age, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN TRY_CAST(trunc(CAST(age AS DOUBLE)) AS INTEGER) END AS age FROM s)
SELECT parents_children, survived, count(*) AS passengers, count(*) FILTER (WHERE age <= 20) AS young
FROM t GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""
