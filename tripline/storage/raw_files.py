"""The raw layer, which stores every load as untransformed Parquet for replay."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripline.operators.frames import create_local_df
from tripline.sources.months import LOAD_COLUMNS, MONTH_FILE, Month
from tripline.storage import files
from tripline.storage.delimited import text_schema
from tripline.storage.writing import TableLayout

_PARTITION_PREFIX = "load_month="


@dataclass(frozen=True)
class RawFileStore:
    """Stores one Parquet directory per monthly file or file drop. Not a table, because their schemas differ."""

    spark: SparkSession
    location: str

    def path(self, month: Month) -> str:
        """Return a monthly file's partition path. It depends only on the month, so a rerun overwrites it."""
        return (
            f"{self.location}/{_PARTITION_PREFIX}{month.label}/load_source={MONTH_FILE}"
        )

    def months(self) -> list[Month]:
        """Return the months whose monthly file has been ingested."""
        names = files.list_child_names(self.spark, self.location)
        months = (
            Month.parse(name.removeprefix(_PARTITION_PREFIX))
            for name in names
            if name[-1].isdigit()
        )
        return sorted(
            month for month in months if files.exists(self.spark, self.path(month))
        )

    def write(self, rows: DataFrame) -> None:
        """Overwrite the load partitions present in ``rows`` in a single job, without a shuffle.

        If the ``load_source`` column is missing, the rows are treated as coming from monthly files.
        """
        if "load_source" not in rows.columns:
            rows = rows.withColumn("load_source", lit(MONTH_FILE))
        TableLayout(partition_by=LOAD_COLUMNS).write(
            rows, self.location, "replace_partitions", shuffle=False
        )

    @contextmanager
    def trial(self) -> Iterator[RawFileStore]:
        """Yield an empty, hidden staging store for unvalidated months. Unpromoted data is deleted on exit."""
        staging_dir = f"{self.location}/_trial-{uuid.uuid4().hex}"
        files.make_folder(self.spark, staging_dir)
        try:
            yield RawFileStore(self.spark, staging_dir)
        finally:
            files.remove_owned_dir(self.spark, staging_dir)

    def adopt(
        self,
        staging_store: RawFileStore,
        months: Sequence[Month],
        columns: Sequence[str],
    ) -> None:
        """Promote months from a staging store, moving new months in and overwriting existing ones."""
        existing_months = [
            month for month in months if files.exists(self.spark, self.path(month))
        ]
        if existing_months:
            self.write(staging_store.read(columns, existing_months))
        for month in set(months) - set(existing_months):
            files.rename(self.spark, staging_store.path(month), self.path(month))

    def read_month(self, month: Month) -> DataFrame:
        """Read one monthly file using its stored Parquet schema, and add ``load_month``."""
        return self.spark.read.parquet(self.path(month)).withColumn(
            "load_month", lit(month.label)
        )

    def read(
        self, columns: Sequence[str], months: Sequence[Month] | None = None
    ) -> DataFrame:
        """Read string columns from all loads, or the given monthly files, in one scan. Missing columns are null."""
        schema = text_schema([*columns, *LOAD_COLUMNS])
        if not files.list_child_names(self.spark, self.location):
            return create_local_df(self.spark, [], schema.toDDL())
        paths = [self.location] if months is None else map(self.path, months)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.location)
            .parquet(*paths)
        )
