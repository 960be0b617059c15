"""Training manifests of image folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions.columns import unit_hash
from tessella.operators.models import index_first_seen
from tessella.session import read_table

# A training image: one class folder below the root, and a lower-case ending.
IMAGE_PATH = r"^\./Training/([^/]+)/[^/]+\.jpg\z"


def image_class_manifest(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Training images with their class, numbered by first appearance, and a seeded 80/20 split."""
    files = read_table(spark, data_dir, "image_files").where(F.col("path").rlike(IMAGE_PATH))
    images = files.select("file_id", F.col("path").alias("filepath"), F.regexp_extract("path", IMAGE_PATH, 1).alias("name_label"))
    return index_first_seen(images, "name_label", "file_id", "label").select(
        "file_id", "filepath", "name_label", "label", (unit_hash(seed, "file_id") < 0.8).alias("in_training"))


IMAGE_CLASS_MANIFEST_SQL = r"""
WITH i AS (SELECT file_id, path AS filepath, regexp_extract(path, '^\./Training/([^/]+)/[^/]+\.jpg$', 1) AS name_label
           FROM image_files WHERE regexp_full_match(path, '\./Training/[^/]+/[^/]+\.jpg')),
c AS (SELECT name_label, CAST(row_number() OVER (ORDER BY min(file_id)) - 1 AS INTEGER) AS label FROM i GROUP BY 1)
SELECT file_id, filepath, name_label, label FROM i JOIN c USING (name_label)
"""
