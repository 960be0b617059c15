"""Record lookup by key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.session import read_table

CUSTOMER_COLUMNS = ["c_custkey", "c_name", "c_nationkey", "c_acctbal", "c_mktsegment"]


def customer_lookup(spark: SparkSession, data_dir: str, custkey: int = 1) -> DataFrame:
    """The customer whose key equals ``custkey``, or no rows.

    The equality reaches the Parquet reader as a pushed filter, so row groups
    whose key statistics exclude the value are skipped.
    """
    return (read_table(spark, data_dir, "customer").where(F.col("c_custkey") == F.lit(custkey))
            .select(*CUSTOMER_COLUMNS).limit(1))


CUSTOMER_LOOKUP_SQL = """
SELECT c_custkey, c_name, c_nationkey, c_acctbal, c_mktsegment FROM customer WHERE c_custkey = 1
"""
