"""Read and write trips as CSV files with a header, for exchange with other tools."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from farelens.schema import TRIP_SCHEMA, Schema, to_ddl

CORRUPT_RECORD_COLUMN = "malformed_record"

# Escape quotes by doubling them and preserve whitespace, so that any text round-trips unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}


def batch_folder(base_dir: str) -> str:
    """Return the path of the current batch under ``base_dir``."""
    return f"{base_dir}/trip_batch.csv"


def export_batch(
    df: DataFrame, output_dir: str, rows_per_file: int | None = None
) -> str:
    """Write a batch under ``output_dir``, overwriting any previous batch, and return its path.

    Other files in the directory are left untouched. Nulls and empty strings are both written as empty fields.
    """
    batch_path = batch_folder(output_dir)
    writer = df.write.options(
        **_CSV_OPTIONS, emptyValue="", timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    writer.option("maxRecordsPerFile", rows_per_file or 0).csv(
        batch_path, mode="overwrite"
    )
    return batch_path


def read_csv(
    spark: SparkSession, path: str, layout: Schema | None = TRIP_SCHEMA
) -> DataFrame:
    """Read a batch with the schema ``layout``, or infer the schema if it is ``None``. Fail on malformed records."""
    reader = _create_reader(spark).option("mode", "FAILFAST")
    return (
        reader.csv(path, schema=to_ddl(layout))
        if layout
        else reader.csv(path, inferSchema=True)
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a batch of trips in permissive mode, keeping the text of malformed records in ``CORRUPT_RECORD_COLUMN``."""
    return _create_reader(spark).csv(
        path,
        schema=to_ddl(TRIP_SCHEMA | {CORRUPT_RECORD_COLUMN: "string"}),
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
    )


def _create_reader(spark: SparkSession) -> DataFrameReader:
    # Without charToEscapeQuoteEscaping, the parser treats a NUL inside quotes as an escape character and drops it.
    return spark.read.options(
        **_CSV_OPTIONS,
        multiLine=True,
        enforceSchema=False,
        charToEscapeQuoteEscaping='"',
    )
