"""Data lake layout: the table path convention shared by readers and writers."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from slotwise.storage.files import FileSystem
from slotwise.storage.snapshots import Snapshots
from slotwise.storage.table import Table

_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")


def validate_identifier(name: str, label: str) -> str:
    """Validate that ``name`` is safe as a directory name and within a SQL identifier, and return it."""
    if not isinstance(name, str) or not _IDENTIFIER.fullmatch(name):
        raise ValueError(
            f"{label} must be an identifier of letters, digits and underscores, got {name!r}"
        )
    return name


@dataclass(frozen=True)
class Lake:
    """One environment's tables, stored at ``<root>/<environment>/<zone>/<table>``.

    The zones are ``raw`` (ingested records), ``product`` (job outputs), ``audit`` (validation results,
    quarantined data and run records) and ``state`` (snapshots used to resume jobs).
    """

    spark: SparkSession
    root: str
    environment: str

    def __post_init__(self) -> None:
        validate_identifier(self.environment, "environment")

    def path(self, zone: str, name: str) -> str:
        """Return the directory for a table, model or streaming checkpoint."""
        return f"{self._zone(zone)}/{validate_identifier(name, 'table name')}"

    def raw(self, name: str, partition_by: str | None = None) -> Table:
        return Table(self.spark, self.path("raw", name), partition_by)

    def product(self, name: str, partition_by: str | None = None) -> Table:
        return Table(self.spark, self.path("product", name), partition_by)

    def audit(self, name: str, partition_by: str | None = None) -> Table:
        return Table(self.spark, self.path("audit", name), partition_by)

    def state(self, name: str) -> Snapshots:
        return Snapshots(self.spark, self.path("state", name))

    def publish(self, name: str, df: DataFrame, change: str | None = None) -> DataFrame:
        """Overwrite the product table ``name`` with ``df`` and return the stored rows."""
        table = self.product(name)
        table.replace(df, change=change)
        return table.sized().read()

    def table_names(self, zone: str) -> list[str]:
        """List the existing tables in a zone of this environment."""
        dir_names = FileSystem(self.spark, self.root).names_in(self._zone(zone))
        names = filter(
            _IDENTIFIER.fullmatch,
            sorted({dir_name.removesuffix(".staging") for dir_name in dir_names}),
        )
        return [
            name for name in names if Table(self.spark, self.path(zone, name)).exists()
        ]

    def _zone(self, zone: str) -> str:
        return f"{self.root.rstrip('/')}/{self.environment}/{zone}"
