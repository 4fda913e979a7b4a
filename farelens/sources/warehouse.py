"""Parquet tables and views in a catalog namespace.

Parquet has no transactions, so a table must have one writer at a time.
"""

import atexit
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple, Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from farelens.frames import project
from farelens.functions import temporal
from farelens.functions.trip import identity
from farelens.schema import (
    DELIVERY_ID_COLUMNS,
    RAW_SCHEMA,
    START_COLUMN,
    Schema,
    to_ddl,
)
from farelens.sources import paths, scratch
from farelens.sources.abbreviations import WHOLE_IDS, ShortIdMapping
from farelens.sources.parquet import WRITE_OPTIONS

# Placeholder for a null partition value in folder names.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Full overwrites of a table alternate between two subfolders. An empty marker file, named with the version number
# and bucket count, marks a version as complete.
_VERSION_SLOTS = ("even", "odd")
_PUBLISHED_MARKER_PREFIX = "_published-"


class _TableVersion(NamedTuple):
    number: int
    buckets: int
    folder: str


@dataclass(frozen=True)
class Table:
    """An external Parquet table with at most one partition or bucket column. The first write creates it."""

    spark: SparkSession
    name: str
    location: str
    partition_by: str | None = None
    bucket_by: str | None = None

    def create(self, schema: Schema) -> Self:
        """Register the table if it is not in the catalog, picking up any existing files in its folder."""
        if not self._registered():
            self._register(schema, self._edition())
        return self

    def exists(self) -> bool:
        """Return whether the table exists in storage, created by this or an earlier session."""
        return paths.exists(self.spark.sparkContext, self.location)

    def is_published(self) -> bool:
        """Return whether a full overwrite of the table has ever succeeded."""
        return self._edition().number > 0

    def folder(self) -> str:
        """Return the current data folder: the table location or, after a full overwrite, one of its subfolders."""
        return self._edition().folder

    def read(self) -> DataFrame:
        """Read the whole table. The partition column comes last."""
        if not self._registered():
            self.create(dict(self.spark.read.parquet(self.folder()).dtypes))
        return self.spark.table(self.name)

    def append(self, df: DataFrame) -> None:
        """Append rows. Columns are matched by name, and those missing from ``df`` are set to null."""
        self._insert(f"INTO {self.name}", df)

    def replace(self, df: DataFrame, buckets: int = 1) -> DataFrame:
        """Overwrite the whole table, including its schema, and read it back.

        Data is written to the inactive subfolder, and the table switches to it only once the write completes. After
        a failure any session can still read the previous version, and ``df`` may be read from the table itself.
        """
        version_number = self._edition().number + 1
        version = _TableVersion(
            version_number,
            buckets,
            f"{self.location}/{_VERSION_SLOTS[version_number % 2]}",
        )
        writer = self.arranged(df, buckets).write.format("parquet").mode("overwrite")
        writer = writer.options(
            **WRITE_OPTIONS, path=version.folder, partitionOverwriteMode="static"
        )
        if self.bucket_by:
            writer.bucketBy(buckets, self.bucket_by).sortBy(self.bucket_by).saveAsTable(
                f"{self.name}_next"
            )
            self.beside("next").drop()
        else:
            writer.save(partitionBy=self.partition_by)
        paths.create_marker(
            self.spark.sparkContext,
            f"{version.folder}/{_PUBLISHED_MARKER_PREFIX}{version_number}-{buckets}",
        )
        self._switch_to(version, df)
        return self.read().selectExpr(*df.columns) if self.partition_by else self.read()

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._insert(
            f"OVERWRITE {self.name} WITH (partitionOverwriteMode = 'dynamic')", df
        )

    def clear_days(self, dates: Iterable[date | None]) -> None:
        """Truncate the given partitions of a date-partitioned table, creating any that are missing.

        Each partition is written separately, so several threads may truncate different dates concurrently.
        """
        empty_df = self.spark.sql("SELECT 0 AS value, 0 AS part WHERE false")
        for day in dates:
            # A partitioned write of an empty DataFrame avoids creating an empty data file.
            writer = empty_df.write.partitionBy("part").option(
                "partitionOverwriteMode", "static"
            )
            writer.parquet(
                f"{self.folder()}/{self.partition_by}={day or HIVE_DEFAULT_PARTITION}",
                mode="overwrite",
            )
            value = _quote_literal(day) if day else "NULL"
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS PARTITION ({self.partition_by} = {value})"
            )

    def arranged(self, df: DataFrame, buckets: int | None = None) -> DataFrame:
        """Repartition ``df`` to the table layout: one task per bucket or small partition, several for a skewed one."""
        if self.bucket_by:
            return df.repartition(buckets or self._edition().buckets, self.bucket_by)
        return df.hint("rebalance", self.partition_by) if self.partition_by else df

    def drop(self) -> None:
        """Drop the table from the catalog without deleting its files."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def beside(self, suffix: str, partition_by: str | None = None) -> "Table":
        """Return a companion table for bookkeeping, with ``suffix`` appended to this table's name and location."""
        return Table(
            self.spark,
            f"{self.name}_{suffix}",
            f"{self.location}_{suffix}",
            partition_by,
        )

    def _registered(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def _edition(self) -> _TableVersion:
        published_versions = (
            _TableVersion(
                *map(int, marker.removeprefix(_PUBLISHED_MARKER_PREFIX).split("-")),
                f"{self.location}/{slot}",
            )
            for slot in _VERSION_SLOTS
            for marker in paths.list_file_sizes(
                self.spark.sparkContext,
                f"{self.location}/{slot}",
                _PUBLISHED_MARKER_PREFIX,
            )
        )
        return max(published_versions, default=_TableVersion(0, 1, self.location))

    def _register(self, schema: Schema, version: _TableVersion) -> None:
        is_new = paths.make_folder(self.spark.sparkContext, version.folder)
        clauses = f"PARTITIONED BY ({self.partition_by})" if self.partition_by else ""
        if self.bucket_by:
            clauses = f"CLUSTERED BY ({self.bucket_by}) SORTED BY ({self.bucket_by}) INTO {version.buckets} BUCKETS"
        options = ", ".join(
            f"{_quote_literal(name)} = {_quote_literal(value)}"
            for name, value in WRITE_OPTIONS.items()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(schema)}) "
            f"USING parquet OPTIONS ({options}) {clauses} LOCATION {_quote_literal(version.folder)}"
        )
        if self.partition_by and not is_new:
            self.spark.catalog.recoverPartitions(self.name)

    def _switch_to(self, version: _TableVersion, df: DataFrame) -> None:
        if (
            not (self.partition_by or self.bucket_by)
            and self._registered()
            and self.read().dtypes == df.dtypes
        ):
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {_quote_literal(version.folder)}"
            )
        else:
            self.drop()
            self._register(dict(df.dtypes), version)

    def _insert(
        self, target_clause: str, df: DataFrame, id_mapping: ShortIdMapping = WHOLE_IDS
    ) -> None:
        self.create(dict(df.dtypes))
        repartitioned_df = self.arranged(df)
        if self.partition_by:
            # The writer requires this ordering and would otherwise sort after the full-length ids are restored.
            repartitioned_df = repartitioned_df.sortWithinPartitions(self.partition_by)
        df.sparkSession.sql(
            f"INSERT {target_clause} BY NAME SELECT * FROM {{rows}}",
            rows=id_mapping.restore(repartitioned_df),
        )
        # A micro-batch writes through its own session, which leaves this session's cached file listing stale.
        self.spark.catalog.refreshTable(self.name)


@dataclass(frozen=True)
class RawTable(Table):
    """A date-partitioned table of trips. Once its ``keys`` index has been built, inserts keep the index up to date."""

    @property
    def keys(self) -> Table:
        """The key index table, built and queried by ``farelens.sources.key_index``."""
        return Table(
            self.spark,
            f"{self.name}_keys",
            f"{self.location}_keys",
            bucket_by="key_hash",
        )

    @staticmethod
    def key_entries(trips_df: DataFrame) -> DataFrame:
        """Return the distinct index entries for the given trips."""
        delivery_id_args = ", ".join(
            [
                *(
                    f"string({name})"
                    for name in DELIVERY_ID_COLUMNS
                    if name in trips_df.columns
                ),
                "NULL",
            ]
        )
        return project(
            trips_df,
            f"xxhash64({identity(f'coalesce({delivery_id_args})')}) AS key_hash",
            "trip_date",
        ).distinct()

    def announce(self, trips_df: DataFrame) -> None:
        """Add trips to the key index, if it exists. This must happen before they are written to the table."""
        if self.keys.is_published():
            self.keys.append(self.key_entries(trips_df))

    def append(self, df: DataFrame) -> None:
        with self._announced(df) as trips_df:
            super().append(trips_df)

    def append_from(
        self,
        batch_df: DataFrame,
        selected_df: DataFrame,
        id_mapping: ShortIdMapping = WHOLE_IDS,
    ) -> None:
        """Append rows selected from a stored batch. The whole batch is indexed, so the selection needs no staging.

        Ids shortened by ``id_mapping`` are restored after the last shuffle.
        """
        self.announce(
            project(
                batch_df.drop("trip_date"), "*", trip_date=temporal.day(START_COLUMN)
            )
        )
        if id_mapping is WHOLE_IDS:
            super().append(selected_df)
        else:
            self._insert(f"INTO {self.name}", selected_df, id_mapping)

    def replace(self, df: DataFrame, buckets: int = 1) -> DataFrame:
        with self._announced(df) as trips_df:
            return super().replace(trips_df, buckets)

    def replace_partitions(self, df: DataFrame) -> None:
        with self._announced(df) as trips_df:
            super().replace_partitions(trips_df)

    @contextmanager
    def _announced(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield the rows to write, staging and indexing them first if the key index exists."""
        with (
            scratch.staged(df) if self.keys.is_published() else nullcontext(df)
        ) as trips_df:
            self.announce(trips_df)
            yield trips_df


@dataclass(frozen=True)
class Warehouse:
    """A catalog namespace whose tables are stored in subfolders of ``location``."""

    spark: SparkSession
    namespace: str
    location: str

    @classmethod
    def open(cls, spark: SparkSession, namespace: str, location: str) -> Self:
        """Open the warehouse at ``location``, creating its namespace if missing."""
        location = paths.qualify(spark.sparkContext, location)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {_quote_literal(location)}"
        )
        return cls(spark, namespace, location)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in scratch storage that is dropped when the application ends."""
        warehouse = cls.open(
            spark, f"farelens_{uuid4().hex}", scratch.new_temp_path(spark)
        )
        atexit.register(_drop_namespace, spark, warehouse.namespace)
        return warehouse

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Return a handle to a table in this warehouse."""
        return Table(
            self.spark,
            f"{self.namespace}.{name}",
            f"{self.location}/{name}",
            partition_by,
        )

    def raw_trips(self, name: str = "raw_taxi_trips") -> RawTable:
        """Return the date-partitioned table that all loads insert into, creating it if missing."""
        return RawTable(
            self.spark,
            f"{self.namespace}.{name}",
            f"{self.location}/{name}",
            "trip_date",
        ).create(RAW_SCHEMA)

    def publish_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view and return it. Its source tables are resolved on each read."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.namespace}.{name} AS {query}")
        return self.spark.table(f"{self.namespace}.{name}")


def _drop_namespace(spark: SparkSession, namespace: str) -> None:
    active_session = SparkSession.getActiveSession()
    if active_session and active_session.sparkContext is spark.sparkContext:
        spark.sql(f"DROP DATABASE IF EXISTS {namespace} CASCADE")


def _quote_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
