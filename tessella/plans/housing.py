"""Town housing data: parse space-aligned lines, profile them, tune a regression.

Lines hold fourteen numbers separated by runs of white space.  A line parses
when, after stripping outer white space, it splits into exactly fourteen
decimal numbers; no character is dropped, so a line without a leading space
keeps its first digit.  Anything else is rejected and written apart.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions.columns import strip_ws
from tessella.operators import models
from tessella.operators.sampling import hash_split, with_row_key
from tessella.session import new_workspace, read_table

# Column names of the fourteen fields, in line order; MEDV is the label.
HOUSING_COLUMNS = ["CRIM", "ZN", "INDUS", "CHAS", "NOX", "RM", "AGE", "DIS", "RAD", "TAX",
                   "PTRATIO", "B", "LSTAT", "MEDV"]
_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _pieces(line: str = "line") -> F.Column:
    return F.split(strip_ws(line), r"[ \t\n\r\f\x0B]+")


def _well_formed(pieces: F.Column) -> F.Column:
    return (F.size(pieces) == len(HOUSING_COLUMNS)) & F.forall(pieces, lambda p: p.rlike(_DECIMAL))


def parse_housing(lines: DataFrame) -> DataFrame:
    """Typed rows of the well-formed lines (repeats kept)."""
    p = _pieces()
    return (lines.where(_well_formed(p))
            .select(*[F.get(p, i).cast("double").alias(c) for i, c in enumerate(HOUSING_COLUMNS)]))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not fourteen decimal numbers, unchanged."""
    return lines.where(~_well_formed(_pieces()) | F.col("line").isNull()).select("line")


def housing_parse(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Parse the lines; write rejected lines apart (under the job workspace by default)."""
    lines = read_table(spark, data_dir, "housing_lines")
    out = rejects_path or f"{new_workspace(spark, 'housing_rejects')}/rejected_lines"
    rejected_lines(lines).write.mode("errorifexists").parquet(out)
    return parse_housing(lines)


def parsed_housing(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_housing(read_table(spark, data_dir, "housing_lines"))


def housing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """River and other towns, mean rooms, nitric oxide by river side, poor share by age.

    All figures come from one aggregation pass with conditional aggregates.
    """
    h = parsed_housing(spark, data_dir)
    return h.agg(
        F.count_if(F.col("CHAS") == 1).alias("river_towns"),
        F.count_if(~(F.col("CHAS") == 1) | F.col("CHAS").isNull()).alias("other_towns"),
        F.avg("RM").alias("rm_mean"),
        F.avg(F.when(F.col("CHAS") == 1, F.col("NOX"))).alias("nox_avg_river"),
        F.avg(F.when(F.col("CHAS") == 0, F.col("NOX"))).alias("nox_avg_other"),
        F.avg(F.when(F.col("AGE") >= 50, F.col("LSTAT"))).alias("lstat_avg_old"),
        F.avg(F.when(F.col("AGE") < 50, F.col("LSTAT"))).alias("lstat_avg_new"))


def housing_rad_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per highway-access index, overall and among towns with AGE >= 50."""
    h = parsed_housing(spark, data_dir)
    return (h.groupBy("RAD").agg(F.count(F.lit(1)).alias("towns"),
                                 F.count_if(F.col("AGE") >= 50).alias("old_towns"))
            .orderBy(F.col("towns").desc(), "RAD"))


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min and max of each column, one row per column.

    A single aggregation pass computes every statistic; the one-row result is
    then unpivoted.
    """
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_samp(v).alias(f"{c}__sd"), F.min(v).alias(f"{c}__min"),
                 F.max(v).alias(f"{c}__max")]
    one = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column"), F.col(f"{c}__n").alias("n"),
                        F.col(f"{c}__mean").alias("mean"),
                        F.when(F.col(f"{c}__n") >= 2, F.col(f"{c}__sd")).alias("stddev"),
                        F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
               for c in columns]
    return one.select(F.inline(F.array(*entries)))


def housing_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of every housing column."""
    return describe_columns(parsed_housing(spark, data_dir), HOUSING_COLUMNS)


def housing_price_model(spark: SparkSession, data_dir: str, seed: int = 42, folds: int = 4,
                        parallelism: int = 4):
    """Tune a scaled linear regression of MEDV and evaluate the best one on held-out rows.

    CHAS and RAD are categories indexed by frequency, fitted on the training
    rows (unseen values get their own index).  Features are scaled to unit
    sample deviation without centring.  Returns ``(grid, test_metrics, model)``.
    """
    lines = hash_split(with_row_key(read_table(spark, data_dir, "housing_lines")), 0.8, seed, ["row_key"])
    train, test = (parse_housing(lines.where(F.col("split") == part)) for part in ("train", "test"))
    features = [c for c in HOUSING_COLUMNS if c not in ("MEDV", "CHAS", "RAD")] + ["CHAS_idx", "RAD_idx"]
    indexer = StringIndexer(inputCols=["CHAS", "RAD"], outputCols=["CHAS_idx", "RAD_idx"],
                            handleInvalid="keep", stringOrderType="frequencyDesc")
    assembler = VectorAssembler(inputCols=features, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withStd=True, withMean=False)
    # Indexing and scaling are fitted once on the training rows; the grid then
    # only refits the regression on the prepared training frame.
    prepare = Pipeline(stages=[indexer, assembler, scaler]).fit(train)
    prepared = prepare.transform(train).select("features", "MEDV")
    # The normal-equation solver makes one distributed pass (the Gram matrix of
    # the 13 features) per fit and solves elastic net on that small matrix.
    lr = LinearRegression(featuresCol="features", labelCol="MEDV", solver="normal")
    grid = (ParamGridBuilder()
            .addGrid(lr.regParam, [1.0, 0.1, 0.01])
            .addGrid(lr.fitIntercept, [True, False])
            .addGrid(lr.maxIter, [1, 10, 100])
            .addGrid(lr.elasticNetParam, [0.0, 0.5, 0.8, 1.0])
            .build())
    evaluator = RegressionEvaluator(labelCol="MEDV", predictionCol="prediction", metricName="rmse")
    cv = models.grid_search(Pipeline(stages=[lr]), grid, evaluator, prepared, folds, seed, parallelism)
    frame = models.grid_frame(
        spark, cv,
        [("reg_param", lr.regParam, "double"), ("fit_intercept", lr.fitIntercept, "boolean"),
         ("max_iter", lr.maxIter, "int"), ("elastic_net_param", lr.elasticNetParam, "double")],
        "cv_rmse", larger_is_better=False)
    best = PipelineModel(stages=[*prepare.stages, *cv.bestModel.stages])
    metrics = models.regression_metrics(best.transform(test), "MEDV", "prediction")
    return frame, metrics, best


def housing_price_regression(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Cross-validated error of every grid point, with the best one flagged.

    The held-out RMSE and MSE of the best model are written beside the job's
    other outputs, in its workspace.
    """
    frame, metrics, _ = housing_price_model(spark, data_dir, seed)
    metrics.write.parquet(f"{new_workspace(spark, 'housing_regression')}/test_metrics")
    return frame


HOUSING_PARSE_SQL = r"""
WITH p AS (
  SELECT string_split_regex(regexp_replace(line, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'),
                            '[ \t\n\r\f\x0B]+') AS f
  FROM housing_lines),
ok AS (SELECT f FROM p WHERE len(f) = 14
       AND len(list_filter(f, lambda x: NOT regexp_full_match(x, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))) = 0)
SELECT CAST(f[1] AS DOUBLE) AS CRIM, CAST(f[2] AS DOUBLE) AS ZN, CAST(f[3] AS DOUBLE) AS INDUS,
       CAST(f[4] AS DOUBLE) AS CHAS, CAST(f[5] AS DOUBLE) AS NOX, CAST(f[6] AS DOUBLE) AS RM,
       CAST(f[7] AS DOUBLE) AS AGE, CAST(f[8] AS DOUBLE) AS DIS, CAST(f[9] AS DOUBLE) AS RAD,
       CAST(f[10] AS DOUBLE) AS TAX, CAST(f[11] AS DOUBLE) AS PTRATIO, CAST(f[12] AS DOUBLE) AS B,
       CAST(f[13] AS DOUBLE) AS LSTAT, CAST(f[14] AS DOUBLE) AS MEDV
FROM ok
"""

HOUSING_SUMMARY_SQL = "WITH h AS (" + HOUSING_PARSE_SQL + """)
SELECT count(*) FILTER (WHERE CHAS = 1) AS river_towns,
       count(*) FILTER (WHERE CHAS IS DISTINCT FROM 1) AS other_towns,
       avg(RM) AS rm_mean,
       avg(NOX) FILTER (WHERE CHAS = 1) AS nox_avg_river, avg(NOX) FILTER (WHERE CHAS = 0) AS nox_avg_other,
       avg(LSTAT) FILTER (WHERE AGE >= 50) AS lstat_avg_old, avg(LSTAT) FILTER (WHERE AGE < 50) AS lstat_avg_new
FROM h
"""

HOUSING_RAD_COUNTS_SQL = "WITH h AS (" + HOUSING_PARSE_SQL + """)
SELECT RAD, count(*) AS towns, count(*) FILTER (WHERE AGE >= 50) AS old_towns FROM h GROUP BY RAD
"""

HOUSING_DESCRIBE_SQL = "WITH h AS (" + HOUSING_PARSE_SQL + """),
long AS (UNPIVOT h ON COLUMNS(*) INTO NAME "column" VALUE v)
SELECT "column", count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM long GROUP BY "column"
"""
