"""Penguin field measurements: cleaning, profiling, sampling and a species classifier.

Raw fields are CSV text; the text ``NA`` marks a missing value and a sex of
``.`` is a recording error.  Cleaning types the measurements, fills gaps with
fixed values and recodes unknown sex.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions.columns import parse_decimal
from tessella.operators import models
from tessella.operators.sampling import bernoulli, hash_split, with_row_key
from tessella.plans.housing import describe_columns
from tessella.session import new_workspace, read_table

MEASUREMENTS = ["culmen_length_mm", "culmen_depth_mm", "flipper_length_mm", "body_mass_g"]
TEXT_COLUMNS = ["species", "island", "sex"]
RAW_COLUMNS = ["species", "island", *MEASUREMENTS, "sex"]
# Fixed values that fill missing measurements, one per measurement.
FILL_VALUES = {"culmen_length_mm": 43.922, "culmen_depth_mm": 17.151,
               "flipper_length_mm": 200.915, "body_mass_g": 4201.754}
# Sex values that mean "unknown", and the value they are recoded to.
UNKNOWN_SEX = ("NA", ".")
UNKNOWN_SEX_AS = "MALE"


def clean_penguins(raw: DataFrame) -> DataFrame:
    """Typed measurements (``NA`` to null, then filled) and recoded sex."""
    cols = [F.col("species"), F.col("island")]
    for m in MEASUREMENTS:
        v = parse_decimal(m)
        cols.append(F.coalesce(v, F.lit(FILL_VALUES[m])).alias(m))
    cols.append(F.when(F.col("sex").isin(*UNKNOWN_SEX), F.lit(UNKNOWN_SEX_AS))
                .otherwise(F.col("sex")).alias("sex"))
    return raw.select(*cols)


def penguin_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned row per raw row."""
    return clean_penguins(read_table(spark, data_dir, "penguins"))


def penguin_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and distinct values per raw column, and statistics of the measurements."""
    raw = read_table(spark, data_dir, "penguins")
    present = {c: F.when(F.col(c) != "NA", F.col(c)) for c in RAW_COLUMNS}
    counts = raw.agg(*[F.count_if(present[c].isNull()).alias(f"{c}__missing") for c in RAW_COLUMNS],
                     *[F.count_distinct(present[c]).alias(f"{c}__distinct") for c in RAW_COLUMNS])
    stats = describe_columns(raw.select(*[parse_decimal(m).alias(m) for m in MEASUREMENTS]),
                             MEASUREMENTS)
    base = counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"{c}__missing").alias("missing"),
                 F.col(f"{c}__distinct").alias("distinct")) for c in RAW_COLUMNS])))
    return (base.join(F.broadcast(stats), "column", "left")
            .select("column", "missing", "distinct", "n", "mean", "stddev", "min", "max"))


def penguin_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per species and island, sorted by both."""
    return (read_table(spark, data_dir, "penguins").groupBy("species", "island")
            .agg(F.count(F.lit(1)).alias("penguins")).orderBy("species", "island"))


def penguin_sample(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                   seed: int = 12345) -> DataFrame:
    """Bernoulli sample of raw rows (repeated rows are drawn independently).

    The draw hashes each row's place in its file, so that the same files and
    seed give the same rows however Spark splits the files.
    """
    rows = with_row_key(read_table(spark, data_dir, "penguins"))
    return bernoulli(rows, fraction, seed, ["row_key"]).drop("row_key")


def penguin_species_model(spark: SparkSession, data_dir: str, seed: int = 42, folds: int = 4,
                          parallelism: int = 3):
    """Tune a multinomial species classifier by cross-validated weighted F1.

    The label and sex indexers, the assembler and the scaler are fitted once on
    the training rows; the grid then refits only the regression on the
    prepared training frame.  Returns ``(candidates, test_metrics,
    model)``; the best candidate is refit on all training rows and scored by
    weighted precision on the test rows.
    """
    rows = hash_split(with_row_key(read_table(spark, data_dir, "penguins")), 0.8, seed, ["row_key"])
    train, test = (clean_penguins(rows.where(F.col("split") == part)) for part in ("train", "test"))
    label = StringIndexer(inputCol="species", outputCol="label", stringOrderType="frequencyDesc",
                          handleInvalid="keep")
    sex = StringIndexer(inputCol="sex", outputCol="sex_idx", handleInvalid="keep")
    measures = VectorAssembler(inputCols=MEASUREMENTS, outputCol="measures")
    scaler = StandardScaler(inputCol="measures", outputCol="scaled", withStd=True, withMean=False)
    features = VectorAssembler(inputCols=["scaled", "sex_idx"], outputCol="features")
    prepare = Pipeline(stages=[label, sex, measures, scaler, features]).fit(train)
    prepared = prepare.transform(train).select("features", "label")
    lr = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial")
    grid = ParamGridBuilder().addGrid(lr.regParam, [0.01, 0.1, 1.0]).build()  # of equals, the first is refitted
    evaluator = MulticlassClassificationEvaluator(labelCol="label", metricName="f1")
    cv = models.grid_search(Pipeline(stages=[lr]), grid, evaluator, prepared, folds, seed, parallelism)
    frame = models.grid_frame(spark, cv, [("reg_param", lr.regParam, "double")], "cv_f1",
                              larger_is_better=True)
    best = PipelineModel(stages=[*prepare.stages, *cv.bestModel.stages])
    pred = best.transform(test)
    precision = MulticlassClassificationEvaluator(
        labelCol="label", metricName="weightedPrecision").evaluate(pred)
    metrics = spark.createDataFrame([(float(precision),)], "weighted_precision double")
    return frame, metrics, best


def penguin_species_classifier(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Candidates with their cross-validated F1; held-out precision goes to the workspace."""
    frame, metrics, _ = penguin_species_model(spark, data_dir, seed)
    metrics.write.parquet(f"{new_workspace(spark, 'penguin_classifier')}/test_metrics")
    return frame


PENGUIN_CLEAN_SQL = """
SELECT species, island,
  coalesce(TRY_CAST(nullif(culmen_length_mm, 'NA') AS DOUBLE), 43.922) AS culmen_length_mm,
  coalesce(TRY_CAST(nullif(culmen_depth_mm, 'NA') AS DOUBLE), 17.151) AS culmen_depth_mm,
  coalesce(TRY_CAST(nullif(flipper_length_mm, 'NA') AS DOUBLE), 200.915) AS flipper_length_mm,
  coalesce(TRY_CAST(nullif(body_mass_g, 'NA') AS DOUBLE), 4201.754) AS body_mass_g,
  CASE WHEN sex IN ('NA', '.') THEN 'MALE' ELSE sex END AS sex
FROM penguins
"""

PENGUIN_GROUP_COUNTS_SQL = """
SELECT species, island, count(*) AS penguins FROM penguins GROUP BY species, island ORDER BY species, island
"""

PENGUIN_PROFILE_SQL = """
WITH long AS (
  SELECT c."column", c.v FROM penguins,
  LATERAL (VALUES ('species', species), ('island', island), ('culmen_length_mm', culmen_length_mm),
                  ('culmen_depth_mm', culmen_depth_mm), ('flipper_length_mm', flipper_length_mm),
                  ('body_mass_g', body_mass_g), ('sex', sex)) AS c("column", v)),
p AS (SELECT "column", nullif(v, 'NA') AS v FROM long)
SELECT "column", count(*) FILTER (WHERE v IS NULL) AS missing, count(DISTINCT v) AS distinct,
  CASE WHEN "column" NOT IN ('species', 'island', 'sex') THEN count(TRY_CAST(v AS DOUBLE)) END AS n,
  CASE WHEN "column" NOT IN ('species', 'island', 'sex') THEN avg(TRY_CAST(v AS DOUBLE)) END AS mean,
  CASE WHEN "column" NOT IN ('species', 'island', 'sex') THEN stddev_samp(TRY_CAST(v AS DOUBLE)) END AS stddev,
  CASE WHEN "column" NOT IN ('species', 'island', 'sex') THEN min(TRY_CAST(v AS DOUBLE)) END AS min,
  CASE WHEN "column" NOT IN ('species', 'island', 'sex') THEN max(TRY_CAST(v AS DOUBLE)) END AS max
FROM p GROUP BY "column"
"""
