"""Quiz question bank: validated appends, catalogue values, request checks and draws."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions.columns import unit_hash
from tessella.session import materialize, new_name, new_workspace, read_table
from tessella.sources import warehouse

REQUIRED_FIELDS = ["question", "subject", "use", "correct", "responseA", "responseB",
                   "responseC", "responseD", "remark"]
BANK_COLUMNS = ["question_id", *REQUIRED_FIELDS]
# Draw sizes a request may ask for.
ALLOWED_SIZES = (5, 10, 20)


def missing_fields(df: DataFrame, required: Sequence[str]) -> F.Column:
    """Names of the required fields that are null in a row (empty strings are values)."""
    return F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]),
                    lambda x: x.isNotNull())


def append_validated(submissions: DataFrame, bank: str, rejects: str,
                     required: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Append complete submissions to ``bank``; write the others to ``rejects``.

    Submissions whose id is in the bank already are not appended again, so a
    repeated call adds nothing.

    Returns the appended rows, read back from the bank so that the result is
    what the next reader sees.
    """
    spark = submissions.sparkSession
    checked = submissions.withColumn("missing_fields", missing_fields(submissions, required))
    valid = checked.where(F.size("missing_fields") == 0).drop("missing_fields")
    new = materialize(valid.join(spark.table(bank).select("question_id"), "question_id", "left_anti").select(*BANK_COLUMNS))
    warehouse.insert_by_name(new, bank)
    refused = checked.where(F.size("missing_fields") > 0)
    if spark.catalog.tableExists(rejects):
        refused = materialize(refused.join(spark.table(rejects).select("question_id"), "question_id", "left_anti"))
    refused.write.format("parquet").mode("append").saveAsTable(rejects)
    spark.catalog.refreshTable(bank)
    return spark.table(bank).join(valid.select("question_id"), "question_id", "left_semi")


def question_bank_append(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Validate the submitted questions and append the complete ones to a new bank."""
    db = database or new_name("questions")
    warehouse.create_database(spark, db, new_workspace(spark, "question_bank"))
    submissions = read_table(spark, data_dir, "questions")
    bank = f"{db}.question_bank"
    if not spark.catalog.tableExists(bank):
        warehouse.create_table(spark, bank, submissions.select(*BANK_COLUMNS).schema)
    return append_validated(submissions, bank, f"{db}.question_rejects")


def catalog_values(bank: DataFrame) -> DataFrame:
    """Distinct non-null ``use`` and ``subject`` values as (field, value) rows."""
    pairs = bank.select(F.inline(F.array(
        F.struct(F.lit("use").alias("field"), F.col("use").alias("value")),
        F.struct(F.lit("subject").alias("field"), F.col("subject").alias("value")))))
    return pairs.where(F.col("value").isNotNull()).distinct()


def question_catalog_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct use and subject values of the bank."""
    return catalog_values(read_table(spark, data_dir, "questions"))


def question_counts_by_use_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions per (use, subject), exact text; null values form their own groups."""
    return (read_table(spark, data_dir, "questions").groupBy("use", "subject")
            .agg(F.count(F.lit(1)).alias("questions")))


def validate_request(bank: DataFrame, nb: int, use: str, subjects: Sequence[str]) -> DataFrame:
    """One (field, value) row per violation of a draw request; none when it is valid.

    The request becomes a tiny frame that is anti-joined with the bank's
    catalogue values, so nothing but the violations leaves the executors.
    """
    spark = bank.sparkSession
    asked = [("use", use)] + [("subject", s) for s in dict.fromkeys(subjects)]
    request = spark.createDataFrame(asked, "field string, value string")
    unknown = request.join(catalog_values(bank), ["field", "value"], "left_anti")
    if nb not in ALLOWED_SIZES:
        unknown = spark.createDataFrame([("nb", str(nb))], "field string, value string").unionByName(unknown)
    return unknown


def question_request_validation(spark: SparkSession, data_dir: str, nb: int = 15,
                                use: str = "mock exam",
                                subjects: Sequence[str] = ("Databases", "Databases", "Cooking")) -> DataFrame:
    """Violations of a draw request against the bank's values."""
    return validate_request(read_table(spark, data_dir, "questions"), nb, use, subjects)


def draw_questions(bank: DataFrame, nb: int, use: str, subjects: Sequence[str],
                   seed: int | None = None) -> DataFrame:
    """Exactly ``nb`` distinct questions for ``use`` and the subject set, or an error.

    The order is a seeded hash of the question id, so every pool question can
    be drawn and a given seed reproduces the draw on any layout.
    """
    if nb not in ALLOWED_SIZES:
        raise ValueError(f"nb must be one of {ALLOWED_SIZES}, got {nb}")
    seed = random.randrange(1 << 31) if seed is None else seed
    pool = bank.where((F.col("use") == F.lit(use)) & F.col("subject").isin(*set(subjects)))
    available = pool.count()
    if available < nb:
        raise ValueError(f"only {available} questions match; {nb} requested")
    return (pool.orderBy(unit_hash(seed, "question_id"), "question_id").limit(nb)
            .select("question_id", "question", "subject", "use"))


def question_draw(spark: SparkSession, data_dir: str, nb: int = 5, use: str | None = None,
                  subjects: Sequence[str] | None = None, seed: int | None = None) -> DataFrame:
    """Draw ``nb`` questions; without a request, for the most common use and its
    three most common subjects."""
    bank = read_table(spark, data_dir, "questions")
    if use is None:
        use = (bank.where(F.col("use").isNotNull()).groupBy("use").count()
               .orderBy(F.col("count").desc(), "use").first()["use"])
    if subjects is None:
        subjects = [r.subject for r in bank.where((F.col("use") == use) & F.col("subject").isNotNull())
                    .groupBy("subject").count().orderBy(F.col("count").desc(), "subject").take(3)]
    return draw_questions(bank, nb, use, subjects, seed)


QUESTION_CATALOG_VALUES_SQL = """
SELECT DISTINCT 'use' AS field, use AS value FROM questions WHERE use IS NOT NULL
UNION
SELECT DISTINCT 'subject' AS field, subject AS value FROM questions WHERE subject IS NOT NULL
"""

QUESTION_COUNTS_BY_USE_SUBJECT_SQL = """
SELECT use, subject, count(*) AS questions FROM questions GROUP BY use, subject
"""

QUESTION_BANK_APPEND_SQL = """
SELECT question_id, question, subject, use, correct, responseA, responseB, responseC, responseD, remark
FROM questions
WHERE question IS NOT NULL AND subject IS NOT NULL AND use IS NOT NULL AND correct IS NOT NULL
  AND responseA IS NOT NULL AND responseB IS NOT NULL AND responseC IS NOT NULL
  AND responseD IS NOT NULL AND remark IS NOT NULL
"""

QUESTION_REQUEST_VALIDATION_SQL = """
WITH asked(field, value) AS (VALUES ('use', 'mock exam'), ('subject', 'Databases'), ('subject', 'Cooking'))
SELECT 'nb' AS field, '15' AS value
UNION ALL
SELECT field, value FROM asked
WHERE NOT EXISTS (SELECT 1 FROM questions q WHERE
  (asked.field = 'use' AND q.use = asked.value) OR (asked.field = 'subject' AND q.subject = asked.value))
"""
