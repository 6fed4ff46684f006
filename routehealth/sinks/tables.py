"""Parquet tables with exactly-once replace, upsert and append.

A write may pass a ``label`` that identifies its batch and acts as an idempotency key. If the
batch is replayed after a failure, an already committed write changes nothing. Passing the same
label as ``without`` on reads gives the replay the same snapshot as the first attempt.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from routehealth.folders import HadoopFolder
from routehealth.sinks.versions import (
    CHANGES,
    FULL,
    MERGED,
    SUCCESS_MARKER,
    Version,
    VersionStore,
    save_idempotent,
    get_row_version,
)


class UninitializedTableError(FileNotFoundError):
    """Raised when a table without a declared schema is read before its first write."""


def _force_evaluation(df: DataFrame) -> None:
    """Evaluate an already stored batch, because stateful operators commit only when they run."""
    df.write.format("noop").mode("append").save()


class _ParquetDataset:
    """Base class for Parquet datasets whose schema is declared, taken from a write or inferred."""

    def __init__(
        self, spark: SparkSession, location: str, schema: StructType | str | None
    ):
        self.spark = spark
        self.location = str(location)
        self._schema = schema

    def _scan(self, *paths: str) -> DataFrame:
        if self._schema is None:
            if not paths:
                raise UninitializedTableError(
                    f"nothing has been written to {self.location}"
                )
            return self.spark.read.parquet(*paths)
        if not paths:
            return self.spark.createDataFrame([], self._schema).limit(0)
        return self.spark.read.schema(self._schema).parquet(*paths)


class Table(_ParquetDataset):
    """A versioned table in which each write replaces the full contents."""

    def __init__(
        self, spark: SparkSession, location: str, schema: StructType | str | None = None
    ):
        super().__init__(spark, location, schema)
        self._versions = VersionStore(spark, location)

    def exists(self, without: str | None = None) -> bool:
        return bool(self._versions.current(without))

    def version(self) -> int:
        """Return the monotonically increasing version number, or 0 before the first write."""
        return max((version.number for version in self._versions.current()), default=0)

    def create(self, df: DataFrame | None = None) -> None:
        """Create the table if it does not exist, either empty or populated from ``df``."""
        if not self.exists():
            self.replace(self._scan() if df is None else df)

    def read(self, without: str | None = None) -> DataFrame:
        return self._scan(*map(self._versions.path, self._versions.current(without)))

    def has(self, label: str | None) -> bool:
        """Return whether the latest write came from the batch with this label."""
        return label is not None and label in [
            v.label for v in self._versions.current()[-1:]
        ]

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored rows."""
        return self._write(df, FULL, label)

    def _write(self, df: DataFrame, kind: str, label: str | None) -> DataFrame:
        self._schema = self._schema or df.schema
        if self.has(label):
            _force_evaluation(df)
            return self._scan(self._versions.path(self._versions.current()[-1]))
        return self._scan(self._versions.add(df.write.format("parquet"), kind, label))


class KeyedTable(Table):
    """A merge-on-read table with one row per key. An upsert writes only the incoming rows."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        schema: StructType | str | None = None,
        compact_after: int = 16,
    ):
        super().__init__(spark, location, schema)
        self.keys = list(keys)
        self._compact_after = compact_after

    def read(self, without: str | None = None) -> DataFrame:
        """Read the latest row per key. Key filters are pushed down to every version's files."""
        return self._merged(self._versions.current(without))

    def read_matching(self, df: DataFrame, without: str | None = None) -> DataFrame:
        """Read the stored rows whose key occurs in ``df``."""
        return self._merged(
            self._versions.current(without), df.select(*self.keys).distinct()
        )

    def upsert(
        self, df: DataFrame, label: str | None = None, retain: Column | None = None
    ) -> DataFrame:
        """Upsert whole rows from ``df``, which must be unique by key, and return them as stored.

        Stored rows that fail the ``retain`` predicate are dropped on each full compaction.
        """
        versions = self._versions.current()
        if len(versions) > self._compact_after and not self.has(label):
            self._compact(versions, retain)
        return self._write(df, CHANGES if versions else FULL, label)

    def _compact(self, versions: list[Version], retain: Column | None) -> None:
        """Compact the deltas into one version, or into the base once they reach half its size.

        This amortizes the cost of rewriting a large table over the accumulated changes.
        """
        base, *deltas = versions
        if 2 * sum(map(self._versions.size, deltas)) < self._versions.size(base):
            self._write(self._merged(deltas), MERGED, None)
        else:
            self.replace(self.read() if retain is None else self.read().filter(retain))

    def _merged(
        self, versions: list[Version], keys: DataFrame | None = None
    ) -> DataFrame:
        df = self._scan(*map(self._versions.path, versions))
        if len(versions) > 1:
            df = df.withColumn("_version", get_row_version())
        if keys is not None:
            df = df.join(keys, self.keys, "left_semi")
        if len(versions) > 1:
            dedup_window = Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
            df = df.withColumn("_age", F.row_number().over(dedup_window)).filter(
                "_age = 1"
            )
        return df.drop("_version", "_age")


class AppendLog(_ParquetDataset):
    """An append-only table with one folder per labelled batch."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str | None = None,
        **write_options: str,
    ):
        super().__init__(spark, location, schema)
        self._write_options = write_options
        self._folder = HadoopFolder(spark, location)
        self._complete: set[str] = set()

    def append(self, df: DataFrame, label: str) -> DataFrame:
        """Append a batch unless it is already committed, and return the stored batch."""
        self._schema = self._schema or df.schema
        writer = df.write.format("parquet").options(**self._write_options)
        name, is_new = save_idempotent(writer, self._folder, label)
        if not is_new:
            _force_evaluation(df)
        return self._scan(self._folder.child(name))

    def read(self, without: str | None = None) -> DataFrame:
        """Read all committed batches, except the one labelled ``without``."""
        names = [
            name for name in self._folder.names() if name.rpartition(".")[0] != without
        ]
        return self._scan(*map(self._folder.child, filter(self._is_complete, names)))

    def _is_complete(self, name: str) -> bool:
        if name not in self._complete and self._folder.holds(
            f"{name}/{SUCCESS_MARKER}"
        ):
            self._complete.add(name)
        return name in self._complete
