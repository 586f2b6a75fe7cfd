"""Access to a folder of exported Parquet tables, the input to the built-in queries."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slotwise.events import Events
from slotwise.periods import Periods
from slotwise.schemas import (
    EXPERIMENT_USER_SCHEMA,
    FILE_LINES_SCHEMA,
    FILE_LISTING_SCHEMA,
    RAW_EVENT_SCHEMA,
    RAW_PAY_SCHEMA,
    RAW_SCHEMAS,
    SOURCES,
)
from slotwise.session import get_session_for_size
from slotwise.sources.deliveries import DeliveryArchive
from slotwise.storage.files import FileSystem
from slotwise.storage.lake import Lake
from slotwise.storage.scratch import new_scratch_path

# Pivot date for the built-in queries. Jobs and operators take the pivot date as an argument.
PIVOT = date(2020, 12, 1)
PERIODS = Periods(PIVOT)

TABLE_SCHEMAS = {
    **RAW_SCHEMAS,
    "tap_reloads": RAW_EVENT_SCHEMA,
    "experiment_users": EXPERIMENT_USER_SCHEMA,
    "holdout_pays": RAW_PAY_SCHEMA,
    "source_files": FILE_LISTING_SCHEMA,
    "source_lines": FILE_LINES_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    """Reads tables from ``<folder>/<name>.parquet`` using their declared schemas."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self._path(name))

    def events(self) -> Events:
        """Read prints, taps and payments using a session tuned to the input size."""
        fs = FileSystem(self.spark, self.folder)
        session = get_session_for_size(
            self.spark, sum(fs.size_of(self._path(name)) for name in SOURCES)
        )
        return Events.from_raw(*map(Dataset(session, self.folder).table, SOURCES))

    def archive(self) -> DeliveryArchive:
        """Return the delivery archive backed by the ``source_files`` and ``source_lines`` tables."""
        return DeliveryArchive(self.table("source_files"), self.table("source_lines"))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def create_scratch_lake(spark: SparkSession, environment: str = "prd") -> Lake:
    """Create an empty lake in the shared scratch folder for queries that write intermediate tables."""
    return Lake(spark, new_scratch_path(spark, "lake"), environment)
