"""An append-only table that supports time travel by version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripline.storage import files
from tripline.storage.warehouse import require_same_columns

_VERSION_DIR_PREFIX = "version="
_COMMIT_MARKER = "_SUCCESS"


class VersionedTable:
    """Stores each append in its own directory, which becomes visible once Spark writes the commit marker.

    Committed directories are immutable, so reads are repeatable while loads are running.
    A failed append leaves no marker: readers ignore it and the next append overwrites it.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def path(self, version: int) -> str:
        """Return the directory for a version."""
        return f"{self.location}/{_VERSION_DIR_PREFIX}{version}"

    def latest_version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        names = files.list_child_names(self.spark, self.location)
        max_version = max(
            (int(name.removeprefix(_VERSION_DIR_PREFIX)) for name in names), default=0
        )
        if max_version and not files.exists(
            self.spark, f"{self.path(max_version)}/{_COMMIT_MARKER}"
        ):
            return max_version - 1
        return max_version

    def append(self, df: DataFrame) -> int:
        """Append ``df`` as a new version, even if it is empty, and return the version number."""
        version = self.latest_version() + 1
        if version > 1:
            stored_schema = self.spark.read.parquet(self.path(1)).schema
            require_same_columns(self.location, stored_schema, df.schema)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(self.path(version), mode="overwrite")
        return version

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest."""
        latest = self.latest_version()
        version = latest if version is None else version
        if not 1 <= version <= latest:
            raise ValueError(
                f"{self.location} has versions 1 to {latest}, not {version}"
            )
        return self.spark.read.parquet(*map(self.path, range(1, version + 1)))
