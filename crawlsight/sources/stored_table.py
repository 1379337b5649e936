"""Versioned Parquet tables with atomic commits, so that a job can be stopped and rerun safely.

Every write goes to a new subfolder. A numbered JSON manifest, written last, lists the table's
active subfolders and committed batches::

    <table>/write=<id>/[<partition column>=<value>/]part-*.parquet
    <table>/_versions/<number>.json

Files are never overwritten or deleted: readers see a consistent snapshot during writes, and
uncommitted data is never read. Concurrent writers are not supported.
"""

import json
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple, Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crawlsight.sources.filesystem import Folder
from crawlsight.sources.scratch import cached


class Batch(NamedTuple):
    """Idempotency key for a write. Batch numbers increase monotonically per source."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class _Version:
    """Contents of a version manifest. ``folders`` maps each active subfolder to its partition."""

    number: int = 0
    schema: dict | None = None
    partition_by: Sequence[str] = ()
    folders: Mapping[str, str] = field(default_factory=dict)
    batches: Mapping[str, int] = field(default_factory=dict)
    properties: Mapping[str, object] = field(default_factory=dict)


class StoredTable:
    """A versioned Parquet table stored in a folder.

    ``partition_by`` and ``properties`` apply on creation and on ``publish``. A *partition* is
    a string value of the first partition column, such as a date or a bucket number.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition_by: Sequence[str] = (),
        properties: Mapping[str, object] | None = None,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._files = Folder(spark, self.folder)
        self._blank = _Version(partition_by=partition_by, properties=properties or {})
        self._version = self._latest_version() or self._blank

    @property
    def exists(self) -> bool:
        """Whether any write has been committed."""
        return self._version.number > 0

    @property
    def schema(self) -> StructType:
        """The table schema."""
        if not self.exists:
            raise FileNotFoundError(f"there is no stored table in {self.folder}")
        return StructType.fromJson(self._version.schema)

    @property
    def properties(self) -> Mapping[str, object]:
        """Metadata used by the code that owns the table, such as its key."""
        return self._version.properties

    @property
    def partitions(self) -> set[str]:
        """The non-empty partitions."""
        return set(self._version.folders.values())

    def last_batch(self, source: str) -> int:
        """Return the latest committed batch number for a source, or -1 if there is none."""
        return self._version.batches.get(source, -1)

    def includes(self, batch: Batch | None) -> bool:
        """Return whether the batch has already been committed."""
        return batch is not None and self.last_batch(batch.source) >= batch.number

    def paths(self, partitions: Collection[str] | None = None) -> list[str]:
        """List the current version's Parquet folders, optionally filtered by partition."""
        return [
            f"{self.folder}/{name}"
            for name, partition in self._version.folders.items()
            if partitions is None or partition in partitions
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally filtered by partition."""
        schema = self.schema
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        return reader.parquet(*self.paths(partitions)).select(*schema.names)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df``."""
        values = df.select(
            F.col(self._version.partition_by[0]).cast("string")
        ).distinct()
        return {value for (value,) in values.collect()}

    def publish(self, df: DataFrame) -> Self:
        """Replace the table's contents with ``df`` and reset its batch history."""
        return self._write(df, replace(self._blank, number=self._version.number))

    def append(
        self, df: DataFrame, batch: Batch | None = None, replacing: Collection[str] = ()
    ) -> Self:
        """Drop the ``replacing`` partitions and append ``df``. No-op for a committed batch."""
        if self.includes(batch):
            return self
        version = self._version
        retained = {
            name: part
            for name, part in version.folders.items()
            if part not in replacing
        }
        batches = (
            {**version.batches, batch.source: batch.number}
            if batch
            else version.batches
        )
        return self._write(df, replace(version, folders=retained, batches=batches))

    def merge(
        self,
        updates: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> Self:
        """Rewrite only the affected partitions, using ``combine(existing, updates)``."""
        if self.includes(batch):
            return self
        with cached(updates):
            affected_partitions = self.partitions_of(updates)
            existing = (
                self.read(affected_partitions) if self.exists else updates.limit(0)
            )
            merged = combine(existing, updates).hint(
                "rebalance", *self._version.partition_by
            )
            return self.append(merged, batch, replacing=affected_partitions)

    def compact(self) -> Self:
        """Compact partitions that span multiple writes into evenly sized files."""
        if self.properties:
            raise ValueError(
                f"the rows in {self.folder} have a layout that only their owner keeps"
            )
        n_writes = Counter(self._version.folders.values())
        fragmented = {partition for partition, count in n_writes.items() if count > 1}
        df = self.read(fragmented).hint("rebalance", *self._version.partition_by)
        return self.append(df, replacing=fragmented)

    def unused_paths(self) -> list[str]:
        """List unreferenced subfolders, which can be deleted once no job reads or writes them."""
        in_use = {name.partition("/")[0] for name in self._version.folders}
        write_dirs = (
            name for name in self._files.names_in(".") if name.startswith("write=")
        )
        return [f"{self.folder}/{name}" for name in write_dirs if name not in in_use]

    def _write(self, df: DataFrame, base: _Version) -> Self:
        """Write ``df`` to a new subfolder and commit it on top of ``base`` as the next version."""
        subfolder = f"write=w{uuid4().hex}"
        df.write.partitionBy(*base.partition_by).parquet(f"{self.folder}/{subfolder}")
        new_folders = {subfolder: ""}
        if base.partition_by:
            names = (name for name in self._files.names_in(subfolder) if "=" in name)
            new_folders = {
                f"{subfolder}/{name}": name.partition("=")[2] for name in names
            }
        version = replace(
            base,
            number=base.number + 1,
            schema=base.schema or df.schema.jsonValue(),
            folders={**base.folders, **new_folders},
        )
        self._files.publish_text(
            _version_file(version.number), json.dumps(asdict(version))
        )
        self._version = version
        return self

    def _latest_version(self) -> _Version | None:
        """Load the latest version. Consecutive numbering lets exponential search avoid a listing."""
        number, step = 0, 1
        while step:
            if self._files.holds(_version_file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number == 0:
            return None
        return _Version(**json.loads(self._files.read_text(_version_file(number))))


def publish(df: DataFrame, folder: str) -> DataFrame:
    """Replace the contents of the table in ``folder`` with ``df`` and read the result back."""
    return StoredTable(df.sparkSession, folder).publish(df).read()


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read a table that one of the jobs has stored.

    Columns prefixed with an underscore are internal to that job and are dropped.
    """
    df = StoredTable(spark, folder).read()
    return df.drop(*(name for name in df.columns if name.startswith("_")))


def _version_file(number: int) -> str:
    return f"_versions/{number:010d}.json"
