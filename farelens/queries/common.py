"""Load schedule and input readers shared across queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farelens.forest.inputs import scorable
from farelens.forest.model import Forest
from farelens.operators.cleaning import clean_trips
from farelens.operators.merge import with_trip_date
from farelens.operators.windows import LoadWindow, monthly_windows
from farelens.operators.zscores import Baselines, build_feature_mart
from farelens.sources.abbreviations import taxi_abbreviations
from farelens.sources.dataset import Dataset
from farelens.sources.splits import spread
from farelens.sources.warehouse import RawTable, Warehouse

# The first and last months of the load schedule, and the next month to load into the stored raw table.
FIRST_MONTH = date(2023, 1, 1)
LAST_MONTH = date(2023, 6, 1)
NEXT_MONTH = date(2023, 3, 1)

SCHEDULED_WINDOWS = monthly_windows(FIRST_MONTH, LAST_MONTH)

# The stored table was last loaded with February's window.
LOADED_PERIOD = LoadWindow(FIRST_MONTH, date(2023, 3, 4))


def copy_raw_table(dataset: Dataset, warehouse: Warehouse | None = None) -> RawTable:
    """Return a day-partitioned raw table seeded with the stored trips, for use as a load target."""
    raw_table = (warehouse or Warehouse.temporary(dataset.spark)).raw_trips()
    trips = with_trip_date(dataset.stored_trips())
    with taxi_abbreviations(trips, trips.count()) as abbreviations:
        raw_table.append_from(trips, abbreviations.shorten(trips), abbreviations)
    return raw_table


def read_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid stored trips with their derived columns."""
    return clean_trips(Dataset(spark, data_dir).stored_trips())


def read_repartitioned_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same rows as ``read_clean_trips``, repartitioned to parallelize expensive per-row work."""
    return clean_trips(spread(Dataset(spark, data_dir).stored_trips()))


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored trips that can be scored, with their z-scores."""
    return scorable(build_feature_mart(read_clean_trips(spark, data_dir)))


def read_repartitioned_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same rows as ``read_features``, repartitioned to parallelize forest scoring."""
    baselines = Baselines.of(read_clean_trips(spark, data_dir))
    return scorable(
        build_feature_mart(read_repartitioned_clean_trips(spark, data_dir), baselines)
    )


def load_latest_forest(spark: SparkSession, data_dir: str) -> Forest:
    """Load the latest forest from the model store in ``data_dir``."""
    return Forest.newest(Dataset(spark, data_dir).forest_nodes())
