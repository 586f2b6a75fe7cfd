"""Versioned snapshots that persist state between job steps."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from slotwise.storage.files import FileSystem


class Snapshots:
    """Consecutively numbered versions of a table, retaining the latest two.

    Versions alternate between two directories (double buffering), so a write never overwrites the
    version being read. A step that fails midway leaves its input intact and is safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._files = FileSystem(spark, path)

    def latest_version(self) -> int | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return max(
            (commit["version"] for commit in map(self._note, (0, 1)) if commit),
            default=None,
        )

    def read(self, version: int) -> DataFrame:
        """Read the snapshot for ``version``, which must be one of the latest two."""
        commit = self._note(version)
        if not commit or commit["version"] != version:
            raise FileNotFoundError(f"{self.path} does not hold version {version}")
        return self.spark.read.schema(StructType.fromJson(commit["schema"])).parquet(
            self._folder(version)
        )

    def facts(self, version: int) -> dict | None:
        """Return the custom metadata stored with ``version``."""
        return self._note(version).get("facts")

    def write(self, version: int, df: DataFrame, metadata: dict | None = None) -> None:
        """Write ``df`` and optional JSON-serializable ``metadata`` as ``version``, overwriting ``version - 2``."""
        df.write.mode("overwrite").parquet(self._folder(version))
        commit = {
            "version": version,
            "schema": df.schema.jsonValue(),
            "facts": metadata,
        }
        self._files.create_text(
            f"{self._folder(version)}/_version.json", json.dumps(commit)
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/{'odd' if version % 2 else 'even'}"

    def _note(self, version: int) -> dict | None:
        path = f"{self._folder(version)}/_version.json"
        return (
            json.loads(self._files.read_text(path))
            if self._files.exists(path)
            else None
        )
