"""Store versioned table snapshots in numbered directories."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tripline.storage import files

_SNAPSHOT_DIR_PATTERN = re.compile(r"copy-([0-9]+)")


@dataclass(frozen=True)
class SnapshotStore:
    """A table's snapshots. Writing a snapshot's schema commits it, and the highest committed version is current.

    A commit therefore creates one small file and moves no data, even on an object store.
    """

    spark: SparkSession
    root: str

    def path(self, version: int) -> str:
        """Return the directory of a snapshot."""
        return f"{self.root}/copy-{version:06d}"

    def _started(self) -> list[int]:
        names = files.list_child_names(self.spark, self.root)
        if any(name.startswith("part-") or "=" in name for name in names):
            raise ValueError(
                f"{self.root} holds data outside of any copy, which no reader would see"
            )
        return sorted(
            (
                int(match[1])
                for match in map(_SNAPSHOT_DIR_PATTERN.fullmatch, names)
                if match
            ),
            reverse=True,
        )

    def _schema_files(self, version: int) -> list[str]:
        schema_dir = f"{self.path(version)}/_schema"
        return [
            f"{schema_dir}/{name}"
            for name in files.list_child_names(self.spark, schema_dir)
        ]

    def complete(self) -> Iterator[int]:
        """Iterate over the committed snapshot versions, newest first."""
        return filter(self._schema_files, self._started())

    def current(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        # Retry once: a concurrent writer may have committed a snapshot and expired all those in the first listing.
        return next(self.complete(), None) or next(self.complete(), None)

    def begin(self) -> int:
        """Create an empty directory for the next snapshot and return its version."""
        version = max(self._started(), default=0) + 1
        files.make_folder(self.spark, self.path(version))
        return version

    def record(self, version: int, schema: StructType) -> None:
        """Write a snapshot's schema. Schema evolution only adds columns, so each column count gets its own file."""
        files.write_text(
            self.spark,
            f"{self.path(version)}/_schema/{len(schema):06d}.json",
            schema.json(),
        )

    def schema(self, version: int) -> StructType:
        """Return a snapshot's latest schema without opening any data files."""
        return StructType.fromJson(
            json.loads(files.first_line(self.spark, self._schema_files(version)[-1]))
        )
