"""A persistent inverted index that maps each value of a field to the matching records.

The index stores flat rows, never a list per value, so one value can have any number of records.
Rows are partitioned by a hash of the value and sorted by value. A lookup therefore reads only one
bucket's directories, and within their files only the pages that contain the value.
"""

from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsight.functions import clock, record
from crawlsight.sources.filesystem import estimated_bytes
from crawlsight.sources.scratch import materialize
from crawlsight.sources.stored_table import Batch, StoredTable

MIN_BUCKETS = 8
MAX_BUCKETS = 1024

_SALTS = 8


class InvertedIndex:
    """An index stored in a directory, along with all the metadata needed to open it."""

    def __init__(self, spark: SparkSession, index_dir: str):
        self._table = StoredTable(spark, index_dir)
        if "field" not in self._table.properties:
            raise FileNotFoundError(f"there is no inverted index in {index_dir}")
        self.field = self._table.properties["field"]
        self.n_buckets = self._table.properties["n_buckets"]
        self.dated = self._table.properties["dated"]

    @classmethod
    def build(
        cls,
        records: DataFrame,
        field: str,
        index_dir: str,
        n_buckets: int | None = None,
        dated: bool = False,
    ) -> Self:
        """Build an index on ``field`` that stores all columns of the records.

        The default is one bucket per gigabyte of input. A ``dated`` index is also partitioned by
        date, which creates more files but lets ``refresh`` expire whole days without a rewrite.
        """
        spark = records.sparkSession
        size_gb = estimated_bytes(records) >> 30
        layout = {
            "field": field,
            "n_buckets": n_buckets or min(max(size_gb, MIN_BUCKETS), MAX_BUCKETS),
            "dated": dated,
        }
        table = StoredTable(spark, index_dir, _partition_columns(dated), layout)
        table.publish(_apply_index_layout(records, **layout))
        return cls(spark, index_dir)

    def records(self) -> DataFrame:
        """Return all indexed records."""
        return self._bare(self._table.read())

    def lookup(self, value: object) -> DataFrame:
        """Return the records matching a value, or an empty DataFrame if there are none."""
        key = self._as_key(
            clock.timestamp_literal(value)
            if isinstance(value, datetime)
            else F.lit(value)
        )
        one_row = self._table.spark.sql("VALUES (0)")
        (bucket,) = one_row.select(_bucket_of(key, self.n_buckets)).first()
        return self._read_buckets([bucket]).where(F.col(self.field) == key)

    def lookup_all(self, values: DataFrame) -> DataFrame:
        """Return the records matching any value in a single-column DataFrame, each record once."""
        keys = materialize(self._as_keys(values).distinct())
        return self._buckets_with(keys).join(keys, self.field, "left_semi")

    def candidates(self, values: DataFrame) -> DataFrame:
        """Return all records in the buckets that a single-column DataFrame's values hash to."""
        return self._buckets_with(self._as_keys(values))

    def summarize(self, values: DataFrame, *agg_exprs: Column) -> DataFrame:
        """Aggregate the records matching each value in a single-column DataFrame.

        Records are aggregated map-side, so the records of a hot key are never shuffled.
        """
        keys = self._as_keys(values)
        summaries = self._buckets_with(keys).groupBy(self.field).agg(*agg_exprs)
        return summaries.join(keys.distinct(), self.field, "left_semi")

    def refresh(
        self, new_records: DataFrame, batch: Batch, keep_from: datetime | None = None
    ) -> None:
        """Append records and expire all those logged before ``keep_from``, in a single commit.

        An already committed batch adds nothing. Columns missing from the new records are null.
        In a dated index, only the date partition of ``keep_from`` is read and rewritten.
        """
        empty_df = self.records().limit(0)
        if self._table.includes(batch):
            new_records, batch = empty_df, None
        df = empty_df.unionByName(new_records, allowMissingColumns=True).select(
            *empty_df.columns
        )
        partitions_to_replace = set()
        if keep_from is not None:
            partitions_to_replace, boundary_partitions = (
                self._partitions_reaching_before(keep_from)
            )
            df = df.unionByName(self._bare(self._table.read(boundary_partitions)))
            df = df.where(F.col("logged_at") >= clock.timestamp_literal(keep_from))
        self._table.append(
            _apply_index_layout(df, **self._table.properties),
            batch,
            replacing=partitions_to_replace,
        )

    def _as_key(self, value: Column) -> Column:
        """Cast to the field's type, since equal numbers of different widths hash differently."""
        return value.try_cast(self._table.schema[self.field].dataType)

    def _as_keys(self, values: DataFrame) -> DataFrame:
        return values.select(self._as_key(values[0]).alias(self.field)).dropna()

    def _buckets_with(self, keys: DataFrame) -> DataFrame:
        """Read the records in the buckets that the keys hash to."""
        buckets = (
            keys.select(_bucket_of(self.field, self.n_buckets)).distinct().collect()
        )
        return self._read_buckets([bucket for (bucket,) in buckets])

    def _read_buckets(self, buckets: list[int]) -> DataFrame:
        """Read the given buckets. An undated index also skips listing other buckets' files."""
        df = self._table.read(None if self.dated else set(map(str, buckets)))
        return self._bare(df.where(F.col("bucket").isin(buckets)))

    def _partitions_reaching_before(
        self, cutoff: datetime
    ) -> tuple[set[str], set[str]]:
        """Return partitions that may hold records before the cutoff, and those that may span it."""
        partitions = self._table.partitions
        if not self.dated:
            return partitions, partitions
        cutoff_date = cutoff.date().isoformat()
        boundary_dates = (
            {cutoff_date} if cutoff.time() != datetime.min.time() else set()
        )
        return {
            date for date in partitions if date < cutoff_date
        } | boundary_dates, boundary_dates

    def _bare(self, df: DataFrame) -> DataFrame:
        return df.drop(*_partition_columns(self.dated))


def _bucket_of(key: Column | str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")


def _partition_columns(dated: bool) -> list[str]:
    return ["log_date", "bucket"] if dated else ["bucket"]


def _apply_index_layout(
    records: DataFrame, field: str, n_buckets: int, dated: bool
) -> DataFrame:
    """Bucket, rebalance and sort records for writing to the index.

    The date or a salt spreads each bucket across tasks. Rebalancing splits oversized partitions.
    """
    partition_cols = _partition_columns(dated)
    bucketed = records.withColumn("bucket", _bucket_of(field, n_buckets))
    if dated:
        rebalanced = bucketed.withColumn("log_date", record.log_date()).hint(
            "rebalance", *partition_cols
        )
    else:
        salted = bucketed.withColumn(
            "_salt", F.pmod(F.spark_partition_id(), F.lit(_SALTS))
        )
        rebalanced = salted.hint("rebalance", "bucket", "_salt").drop("_salt")
    return rebalanced.sortWithinPartitions(*partition_cols, field)
