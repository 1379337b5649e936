"""Maintains the catalog history as a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsight.functions.clock import catalog_time
from crawlsight.operators.ordered import next_value, previous_value
from crawlsight.plans.catalog.upkeep import latest_versions
from crawlsight.schema import CATALOG_FIELDS
from crawlsight.sources import tables
from crawlsight.sources.archive import restored_catalog_folder
from crawlsight.sources.raw_files import read_catalog
from crawlsight.sources.scratch import materialize, scratch_folder
from crawlsight.sources.stored_table import StoredTable, publish

_TRACKED_FIELDS = [name for name in CATALOG_FIELDS if name not in ("id", "updated_at")]


def build_validity_periods(versions: DataFrame) -> DataFrame:
    """Return one row per period in which an id's values were unchanged. The last is open-ended."""
    tracked_values = F.struct(*_TRACKED_FIELDS)
    with_valid_from = versions.select(
        "id", *_TRACKED_FIELDS, catalog_time(F.col("updated_at")).alias("valid_from")
    )
    with_previous = previous_value(
        with_valid_from, ["id"], ["valid_from"], tracked_values, "before"
    )
    changes = materialize(
        with_previous.where(~tracked_values.eqNullSafe(F.col("before"))).drop("before")
    )
    return next_value(changes, ["id"], ["valid_from"], F.col("valid_from"), "valid_to")


def merge_history(entries: DataFrame, source: str, output_dir: str) -> DataFrame:
    """Idempotently merge entries into ``output_dir/history``.

    Entries need an id and a valid timestamp. Unchanged versions are also retained, in
    ``output_dir/versions``, because a late-arriving version can fall between them.
    """
    valid_entries = entries.where(
        F.col("id").isNotNull() & catalog_time(F.col("updated_at")).isNotNull()
    )
    candidates = valid_entries.withColumn("source", F.lit(source))
    versions = StoredTable(entries.sparkSession, f"{output_dir}/versions")
    if versions.exists:
        candidates = candidates.unionByName(versions.read())
    versions.publish(latest_versions(candidates, ["id", "updated_at"]))
    return publish(build_validity_periods(versions.read()), f"{output_dir}/history")


def record_catalog_export(
    spark: SparkSession, catalog_dir: str, output_dir: str
) -> DataFrame:
    """Merge CSV catalog files into ``output_dir/history``. Exports may arrive out of order."""
    return merge_history(read_catalog(spark, catalog_dir), "export", output_dir)


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each repository's validity periods from the stored catalog and the CSV export."""
    output_dir = scratch_folder(spark, "catalog-history")
    merge_history(tables.repo_catalog(spark, data_dir), "stored", output_dir)
    return record_catalog_export(
        spark, restored_catalog_folder(spark, data_dir), output_dir
    )
