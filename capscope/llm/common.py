"""Small helpers shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from capscope.session import store

__all__ = ["read", "store"]


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The Parquet table ``<root>/<table>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")
