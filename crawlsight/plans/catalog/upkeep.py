"""Loads CSV catalog exports, upserts them into the stored catalog and validates the result."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsight.functions.clock import catalog_time
from crawlsight.operators.joins import lookup_join
from crawlsight.schema import CATALOG_FIELDS
from crawlsight.sources import tables
from crawlsight.sources.archive import restored_catalog_folder
from crawlsight.sources.raw_files import read_catalog
from crawlsight.sources.scratch import materialize, scratch_folder
from crawlsight.sources.stored_table import StoredTable, publish


def load_catalog_files(
    spark: SparkSession, catalog_dir: str, table_dir: str, quoted: bool = True
) -> DataFrame:
    """Load CSV catalog files into a table of nine string columns."""
    return publish(read_catalog(spark, catalog_dir, quoted), table_dir)


def latest_versions(entries: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Deduplicate entries by key, keeping the latest. Invalid timestamps sort as oldest.

    Ties are broken by preferring ``source`` "export" and then the greatest row, so the result
    does not depend on input order.
    """
    latest = entries.groupBy(*keys).agg(F.max(_sortable_entry()).alias("winner"))
    return latest.select("winner.*").drop("version", "is_export")


def upsert_entries(entries: DataFrame, source: str, output_dir: str) -> DataFrame:
    """Idempotently upsert entries into ``output_dir/catalog``.

    Entries without an id are quarantined in ``output_dir/rejected/<source>``.
    """
    has_id = F.col("id").isNotNull()
    publish(entries.where(~has_id), f"{output_dir}/rejected/{source}")
    candidates = entries.where(has_id).withColumn("source", F.lit(source))
    catalog = StoredTable(entries.sparkSession, f"{output_dir}/catalog")
    if catalog.exists:
        candidates = candidates.unionByName(catalog.read())
    return catalog.publish(latest_versions(candidates)).read()


def merge_catalog_export(
    spark: SparkSession, catalog_dir: str, output_dir: str
) -> DataFrame:
    """Merge CSV catalog files into ``output_dir/catalog``, keeping each id's latest version."""
    return upsert_entries(read_catalog(spark, catalog_dir), "export", output_dir)


def preview_merge(catalog: DataFrame, export: DataFrame) -> DataFrame:
    """Dry-run an export merge, returning each id's ``change`` type and the fields that differ.

    An id is "new", "updated", "unchanged", "outdated" if the stored entry is newer, or
    "missing" from the export.
    """
    stored = F.col("stored")
    exported = F.col("export")
    entries = catalog.withColumn("source", F.lit("stored")).unionByName(
        export.withColumn("source", F.lit("export"))
    )
    latest_per_source = (
        F.max(F.when(F.col("source") == source, _sortable_entry())).alias(source)
        for source in ("stored", "export")
    )
    latest = (
        entries.where(F.col("id").isNotNull()).groupBy("id").agg(*latest_per_source)
    )
    changed_fields = (
        F.when(~stored[name].eqNullSafe(exported[name]), name)
        for name in CATALOG_FIELDS
    )
    in_both = stored.isNotNull() & exported.isNotNull()
    change_type = (
        F.when(stored.isNull(), "new")
        .when(exported.isNull(), "missing")
        .when(F.col("fields") == "", "unchanged")
        .when(exported > stored, "updated")
        .otherwise("outdated")
    )
    diff = latest.withColumn(
        "fields", F.when(in_both, F.concat_ws(",", *changed_fields))
    )
    return diff.select("id", change_type.alias("change"), "fields")


def find_invalid_entries(catalog: DataFrame) -> DataFrame:
    """Return the entries that fail validation, listing the violated rules in ``broken_rules``."""
    id_counts = materialize(catalog.groupBy("id").agg(F.count("*").alias("n_with_id")))
    name_counts = catalog.groupBy("name").agg(F.count("*").alias("n_with_name"))
    # Most entries have no parent. Exclude them from the parent join to avoid skew on the null key.
    is_fork = F.col("forked_from").isNotNull()
    forks = catalog.where(is_fork).join(
        id_counts.toDF("forked_from", "n_with_parent_id"), "forked_from", "left"
    )
    entries = forks.unionByName(catalog.where(~is_fork), allowMissingColumns=True)
    with_name_counts = lookup_join(
        entries, name_counts.where(F.col("n_with_name") > 1), "name"
    )
    with_counts = with_name_counts.join(
        id_counts.where(F.col("n_with_id") > 1), "id", "left"
    )
    violations = F.array(
        *(F.when(is_violated, rule) for rule, is_violated in _rule_violations().items())
    )
    validated = with_counts.select(
        *CATALOG_FIELDS, F.array_compact(violations).alias("broken_rules")
    )
    return validated.where(F.size("broken_rules") > 0)


def validate_catalog(catalog: DataFrame, table_dir: str) -> DataFrame:
    """Write the invalid entries to ``table_dir`` and return the violation count for each rule."""
    invalid_entries = publish(find_invalid_entries(catalog), table_dir)
    counts = (
        F.count_if(F.array_contains("broken_rules", rule)).alias(rule)
        for rule in _rule_violations()
    )
    return invalid_entries.agg(*counts).unpivot([], None, "rule", "n_rows")


def load_repo_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog's CSV export as a table."""
    catalog_dir = restored_catalog_folder(spark, data_dir)
    return load_catalog_files(spark, catalog_dir, scratch_folder(spark, "catalog"))


def upsert_repo_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored catalog merged with the CSV export, including each entry's source."""
    output_dir = scratch_folder(spark, "merged-catalog")
    upsert_entries(tables.repo_catalog(spark, data_dir), "stored", output_dir)
    return merge_catalog_export(
        spark, restored_catalog_folder(spark, data_dir), output_dir
    )


def catalog_export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes that merging the CSV export would make to the stored catalog."""
    export = read_catalog(spark, restored_catalog_folder(spark, data_dir))
    return preview_merge(tables.repo_catalog(spark, data_dir), export)


def validate_repo_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalog entries with each data quality issue that distorts joins and reports."""
    return validate_catalog(
        tables.repo_catalog(spark, data_dir), scratch_folder(spark, "faults")
    )


def _sortable_entry() -> Column:
    """Pack an entry and its ``source`` into a struct that sorts the preferred version last."""
    return F.struct(
        catalog_time(F.col("updated_at")).alias("version"),
        (F.col("source") == "export").alias("is_export"),
        *CATALOG_FIELDS,
        "source",
    )


def _rule_violations() -> dict[str, Column]:
    """Map each validation rule to its violation condition.

    The conditions require the count columns added by ``find_invalid_entries``.
    """

    def is_false_or_null(condition: Column) -> Column:
        return ~F.coalesce(condition, F.lit(False))

    name = F.col("name")
    created_at = catalog_time(F.col("created_at"))
    updated_at = catalog_time(F.col("updated_at"))
    return {
        "bad_id": is_false_or_null(F.col("id").rlike(r"\A\d+\z")),
        "repeated_id": F.col("n_with_id") > 1,
        "missing_name": is_false_or_null(name != ""),
        "shared_name": (name != "") & (F.col("n_with_name") > 1),
        "url_mismatch": is_false_or_null(
            F.col("url").endswith(F.concat(F.lit("/"), name))
        ),
        "bad_created_at": created_at.isNull(),
        "bad_updated_at": updated_at.isNull(),
        "updated_before_created": updated_at < created_at,
        "bad_deleted": is_false_or_null(F.col("deleted").isin("0", "1")),
        "unknown_parent": F.col("forked_from").isNotNull()
        & F.col("n_with_parent_id").isNull(),
    }
