"""Helpers for reading corpus tables, and the holdout split used for evaluation."""

from pyspark.sql import DataFrame, SparkSession

# Hold out one in five documents from training, regardless of partitioning or row order.
HOLDOUT_CONDITION = "coalesce(crc32(CAST(doc_id AS STRING)) % 5 = 0, false)"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from rows with a non-null id."""
    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text").filter(
        "doc_id IS NOT NULL"
    )
