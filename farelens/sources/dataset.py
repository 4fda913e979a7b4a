"""Readers for the input tables, stored as Parquet files in one directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from farelens import schema
from farelens.sources.splits import spread


@dataclass(frozen=True)
class Dataset:
    """Reads each input table with an explicit schema to avoid triggering a schema inference job."""

    spark: SparkSession
    folder: str

    def source_trips(self) -> DataFrame:
        """Read the external source table that loads extract from."""
        return self._read("taxi_trips", schema.TRIP_SCHEMA)

    def stored_trips(self) -> DataFrame:
        """Read the raw table populated by previous loads."""
        return self._read("raw_taxi_trips", schema.TRIP_SCHEMA)

    def stored_trips_name(self) -> str:
        """Return a SQL table identifier for ``stored_trips``, for use in queries and views."""
        return f"parquet.`{self._path('raw_taxi_trips').replace('`', '``')}`"

    def batch_lines(self) -> DataFrame:
        """Read the pending CSV batch files, one row per line, repartitioned for parallel parsing."""
        return spread(self._read("trip_batch_lines", schema.BATCH_LINE_SCHEMA))

    def feed(self) -> DataFrame:
        """Read the recorded real-time feed, one row per message delivery."""
        return self._read("trip_feed", schema.FEED_SCHEMA)

    def forest_nodes(self) -> DataFrame:
        """Read the saved forests, one row per tree node."""
        return self._read("forest_nodes", schema.VERSIONED_NODE_SCHEMA)

    def _path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def _read(self, table_name: str, table_schema: schema.Schema) -> DataFrame:
        return self.spark.read.schema(schema.to_ddl(table_schema)).parquet(
            self._path(table_name)
        )
