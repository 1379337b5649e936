"""Reads the corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from crawlsight.sources.tables import path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table: ``documents``, ``labels``, ``embeddings``, ``pages`` or ``conversations``."""
    return spark.read.parquet(path(data_dir, name))
