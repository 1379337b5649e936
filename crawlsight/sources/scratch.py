"""Shared scratch space for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from crawlsight.sources.filesystem import Folder

SCRATCH_SETTING = "spark.checkpoint.dir"

_RUN_FOLDER = f"crawlsight-{uuid4().hex}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder configured by ``spark.checkpoint.dir``.

    The path is inside a per-process subfolder that is deleted when the process exits.
    The setting is optional only in local mode, which falls back to the system temp folder.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get(SCRATCH_SETTING, None) or sc.getCheckpointDir()
    if not base_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SCRATCH_SETTING} to a folder that all executors share"
            )
        base_dir = Path(tempfile.gettempdir()).as_uri()
    run_dir = f"{base_dir.rstrip('/')}/{_RUN_FOLDER}"
    Folder(spark, run_dir).make_temporary()
    return f"{run_dir}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, so it is computed only once.

    This truncates the lineage, freezes nondeterministic values and gives Spark accurate size stats.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, "step")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
