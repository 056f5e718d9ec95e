"""File-backed catalog tables and their write operations."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Mapping, Sequence
from contextlib import suppress
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from tripline.errors import get_root_cause
from tripline.functions.sql_text import LiteralValue, identifier, is_in_sql, literal
from tripline.operators.frames import create_local_df
from tripline.session import new_scratch_dir
from tripline.storage import files
from tripline.storage.copies import SnapshotStore
from tripline.storage.writing import TableLayout, Projection, WriteResult


class SchemaMismatch(ValueError):
    """Raised when a batch's column names or types differ from those of the target table."""


class ReplaceFailed(RuntimeError):
    """Raised when a replacement write fails, leaving ``table`` unchanged."""

    def __init__(self, table: str, reason: str):
        super().__init__(f"could not replace {table}, which is unchanged: {reason}")
        self.table = table


class SnapshotState(NamedTuple):
    """A snapshot's status after expiration: ``current``, ``kept``, ``removed``, or ``expired`` (not deleted)."""

    table: str
    number: int
    status: str
    location: str


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name.lower(): field.dataType.simpleString() for field in schema}


def require_same_columns(
    table: str, expected_schema: StructType, actual_schema: StructType
) -> None:
    """Raise :class:`SchemaMismatch` if column names or types differ, ignoring order, case and nullability."""
    expected_types = _column_types(expected_schema)
    actual_types = _column_types(actual_schema)
    differences = [
        f"{name} is {actual_types.get(name, 'absent')} instead of {expected_types.get(name, 'absent')}"
        for name in expected_types | actual_types
        if expected_types.get(name) != actual_types.get(name)
    ]
    if differences:
        raise SchemaMismatch(f"{table} refuses the batch: {'; '.join(differences)}")


class Warehouse:
    """A catalog namespace whose tables are stored in directories under ``location``."""

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        location: str,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.namespace = namespace
        self.location = files.qualified(spark, location)
        self.file_format = file_format

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, f"tripline_{uuid.uuid4().hex}", new_scratch_dir(spark))

    def path(self, name: str) -> str:
        """Return a directory path in the warehouse for non-table files."""
        return f"{self.location}/{name}"

    def qualified(self, name: str) -> str:
        """Return the fully qualified name of a table or view in this namespace."""
        return f"{identifier(self.namespace)}.{identifier(name)}"

    def create_namespace(self) -> None:
        """Create the namespace if it does not exist."""
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {identifier(self.namespace)} "
            f"LOCATION {literal(self.location)}"
        )

    def table(
        self,
        name: str,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        defaults: Mapping[str, LiteralValue] | None = None,
    ) -> Table:
        """Define a table and its layout. Nothing is created until the first write.

        ``defaults`` provides values for columns that a write omits.
        """
        return Table(self, name, partition_by, cluster_by, defaults)

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite an unpartitioned table with ``rows`` and read it back."""
        table = self.table(name)
        table.replace(rows)
        return table.read()

    def publish_view(self, name: str, query: str) -> str:
        """Create or replace a persistent view over catalog tables and return its qualified name."""
        self.create_namespace()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")
        return self.qualified(name)

    def attach(self, name: str, path: str) -> str:
        """Register existing files in place as an external table and return its qualified name."""
        self.create_namespace()
        location = literal(files.qualified(self.spark, path))
        self.spark.sql(
            f"CREATE TABLE {self.qualified(name)} USING {self.file_format} LOCATION {location}"
        )
        return self.qualified(name)


class Table:
    """A snapshot-based table. The files are the source of truth, and the catalog is synced to them.

    Each snapshot is an external table, and ``name`` is a view over the current one. A replacement
    writes a new snapshot and swaps it in atomically, so readers see either all of the old rows or
    all of the new. Only writers modify files or the catalog, and concurrent writers are not supported.

    Writes go directly to the path instead of through ``insertInto`` so that the overwrite mode can
    be set per write. Otherwise a session setting would determine whether one month or the whole
    table is overwritten.

    Writes return the number of rows written. They first shuffle by the partition columns; disable
    ``shuffle`` when each input task covers only a few table partitions. On read, partition columns
    come last and empty partition values become null.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        partition_by: Sequence[str],
        cluster_by: Sequence[str],
        defaults: Mapping[str, LiteralValue] | None = None,
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.short_name = name
        self.name = warehouse.qualified(name)
        self.copies = SnapshotStore(self.spark, warehouse.path(name))
        self.partition_by = list(partition_by)
        self.defaults = dict(defaults or {})
        self.layout = TableLayout(partition_by, cluster_by, warehouse.file_format)
        self._registered: int | None = None

    @property
    def location(self) -> str:
        """The directory of the current snapshot."""
        return self.copies.path(self._current())

    def exists(self) -> bool:
        """Return whether the table has been written, in this session or an earlier one."""
        return self.copies.current() is not None

    def read(self, if_absent: str | None = None) -> DataFrame:
        """Read the table. If it is missing, return an empty DataFrame with schema ``if_absent``, or raise if unset."""
        snapshot_id = self.copies.current() if if_absent else self._current()
        return (
            create_local_df(self.spark, [], if_absent)
            if snapshot_id is None
            else self.read_copy(snapshot_id)
        )

    def read_copy(self, snapshot_id: int) -> DataFrame:
        """Read a snapshot through the catalog if it is registered, otherwise directly from its files."""
        name = self._copy_name(snapshot_id)
        return (
            self.spark.table(name)
            if self.spark.catalog.tableExists(name)
            else self._scan_copy(snapshot_id)
        )

    def scan(self) -> DataFrame:
        """Read the current snapshot directly from its files, for full table scans.

        Listing the files up front gives Spark size statistics that the catalog lacks for partitioned
        tables, so downstream writes can size their tasks.
        """
        return self._scan_copy(self._current())

    def read_partitions(self, values: Sequence[LiteralValue]) -> DataFrame:
        """Read rows whose first partition column is in ``values``, pruning all other partitions."""
        return self.read().where(is_in_sql(self.partition_by[0], values))

    def check_types(self, schema: StructType) -> None:
        """Raise :class:`SchemaMismatch` if a column shared by ``schema`` and the table differs in type."""
        if snapshot_id := self.copies.current():
            stored_schema = self.copies.schema(snapshot_id)
            common = _column_types(stored_schema).keys() & _column_types(schema).keys()
            schemas = (
                StructType([field for field in s if field.name.lower() in common])
                for s in (stored_schema, schema)
            )
            require_same_columns(self.name, *schemas)

    def widen_for(self, rows: DataFrame) -> DataFrame:
        """Evolve the table schema with new columns from ``rows``, and return ``rows`` with missing columns as null.

        No data files are rewritten: new columns read as null for existing rows.
        """
        rows, snapshot_id = self._with_defaults(rows), self.copies.current()
        if snapshot_id is None:
            return rows
        stored_schema = self.copies.schema(snapshot_id)
        stored_types = _column_types(stored_schema)
        incoming_types = _column_types(rows.schema)
        if new_fields := [
            field for field in rows.schema if field.name.lower() not in stored_types
        ]:
            self.copies.record(
                snapshot_id, self._as_stored([*stored_schema, *new_fields])
            )
            self._registered = None
            self.register()
        missing_fields = (
            field for field in stored_schema if field.name.lower() not in incoming_types
        )
        return rows.select(
            "*",
            *(
                lit(None).cast(field.dataType).alias(field.name)
                for field in missing_fields
            ),
        )

    def replace(self, rows: DataFrame, shuffle: bool = True) -> int:
        """Overwrite the table's data and schema; see :meth:`rebuild`."""
        return self.rebuild(rows, shuffle).rows

    def rebuild(
        self,
        rows: DataFrame,
        shuffle: bool = True,
        finish: Projection | None = None,
        tally: Sequence[str] = (),
    ) -> WriteResult:
        """Write a new snapshot and make it current. See :meth:`TableLayout.write` for the options.

        A failed write cleans up its partial output and raises :class:`ReplaceFailed`. Older snapshots
        are retained until :meth:`expire` is called, so in-flight reads can finish.
        """
        self._check_name()
        rows = self._with_defaults(rows)
        schema = self._as_stored((finish(rows) if finish else rows).schema.fields)
        snapshot_id = self.copies.begin()
        try:
            result = self.layout.write(
                rows, self.copies.path(snapshot_id), "create", shuffle, finish, tally
            )
        except (PySparkException, Py4JJavaError) as error:
            with suppress(OSError, Py4JJavaError):
                files.remove_owned_dir(self.spark, self.copies.path(snapshot_id))
            raise ReplaceFailed(self.short_name, get_root_cause(error)) from error
        self._register_copy(snapshot_id, schema)
        self.copies.record(snapshot_id, schema)
        self._point_to(snapshot_id)
        return result

    def expire(self, keep: int) -> list[SnapshotState]:
        """Expire all but the latest ``keep`` snapshots and return each snapshot's state, newest first.

        Expired snapshots written by this process are deleted. Those from earlier runs are only reported
        as expired, because a process never deletes data it did not create; they are not read again.
        """
        if keep < 1:
            raise ValueError(f"at least the current copy must be kept, not {keep}")
        self.register()
        states = []
        for index, snapshot_id in enumerate(self.copies.complete()):
            location = self.copies.path(snapshot_id)
            status = "kept" if index else "current"
            if index >= keep:
                self.spark.sql(f"DROP TABLE IF EXISTS {self._copy_name(snapshot_id)}")
                status = "removed" if files.is_owned_dir(location) else "expired"
            if status == "removed":
                files.remove_owned_dir(self.spark, location)
            states.append(SnapshotState(self.short_name, snapshot_id, status, location))
        return states

    def append(self, rows: DataFrame, shuffle: bool = True) -> int:
        """Append rows without casting, creating the table from their schema if it does not exist."""
        return self._write(rows, "append", shuffle)

    def replace_partitions(self, rows: DataFrame, shuffle: bool = True) -> int:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

        ``rows`` may read from this table: old files stay in place until the new ones are complete.
        """
        if not self.partition_by:
            raise ValueError(f"{self.name} has no partitions")
        return self._write(rows, "replace_partitions", shuffle)

    def empty_partition(self, value: LiteralValue) -> None:
        """Truncate one partition of a table with a single partition column."""
        (column,) = self.partition_by
        nulls = ", ".join("NULL" for name in self.read().columns if name != column)
        target = f"{self._copy_name(self.register())} {self._spec([value])}"
        self.spark.sql(f"INSERT OVERWRITE {target} SELECT {nulls} WHERE FALSE")

    def register(self) -> int | None:
        """Sync the catalog with the files, as every write does, and return the current snapshot ID."""
        snapshot_id = self.copies.current()
        if snapshot_id not in (None, self._registered):
            self._check_name()
            name = self._copy_name(snapshot_id)
            schema = self.copies.schema(snapshot_id)
            if not self.spark.catalog.tableExists(name):
                self._register_copy(snapshot_id, schema)
            elif new_columns := set(schema.names) - set(self.spark.table(name).columns):
                new_fields = StructType(
                    [field for field in schema if field.name in new_columns]
                )
                self.spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({new_fields.toDDL()})")
            self._point_to(snapshot_id)
        return snapshot_id

    def _write(self, rows: DataFrame, mode: str, shuffle: bool) -> int:
        """Write to the current snapshot and register only the affected partitions in the catalog."""
        snapshot_id = self.register()
        if snapshot_id is None:
            return self.replace(rows, shuffle)
        rows = self._with_defaults(rows)
        name = self._copy_name(snapshot_id)
        require_same_columns(self.name, self.copies.schema(snapshot_id), rows.schema)
        result = self.layout.write(rows, self.copies.path(snapshot_id), mode, shuffle)
        if result.partitions:
            self.spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(map(self._spec, result.partitions))}"
            )
        self.spark.catalog.refreshTable(name)
        return result.rows

    def _current(self) -> int:
        if (snapshot_id := self.copies.current()) is None:
            raise FileNotFoundError(
                f"{self.name} has not been written to {self.copies.root} yet"
            )
        return snapshot_id

    def _scan_copy(self, snapshot_id: int) -> DataFrame:
        return self.spark.read.load(
            self.copies.path(snapshot_id),
            self.warehouse.file_format,
            self.copies.schema(snapshot_id),
        )

    def _with_defaults(self, rows: DataFrame) -> DataFrame:
        missing_columns = {
            name: lit(value)
            for name, value in self.defaults.items()
            if name not in rows.columns
        }
        return rows.withColumns(missing_columns) if missing_columns else rows

    def _as_stored(self, fields: Sequence[StructField]) -> StructType:
        """Return the schema as Spark reads it back: all fields nullable and partition columns last."""
        positions = {name: index for index, name in enumerate(self.partition_by)}
        return StructType(
            sorted(fields, key=lambda field: positions.get(field.name, -1))
        ).toNullable()

    def _spec(self, values: Sequence[LiteralValue]) -> str:
        """Build a SQL partition spec. Empty strings are stored as null."""
        pairs = zip(self.partition_by, values, strict=True)
        assignments = (
            f"{identifier(name)} = {literal(None if value == '' else value)}"
            for name, value in pairs
        )
        return f"PARTITION ({', '.join(assignments)})"

    def _copy_name(self, snapshot_id: int | str) -> str:
        """Return a snapshot's catalog name, which includes a location hash to avoid collisions across warehouses."""
        return self.warehouse.qualified(
            f"{self.short_name}__{zlib.crc32(self.copies.root.encode()):08x}_{snapshot_id}"
        )

    def _description(self) -> str:
        return f"The current copy in {self.copies.root}"

    def _check_name(self) -> None:
        catalog = self.spark.catalog
        if self._registered is None and catalog.tableExists(self.name):
            if catalog.getTable(self.name).description != self._description():
                raise ValueError(
                    f"{self.name} exists, but not as a table over {self.copies.root}"
                )

    def _register_copy(self, snapshot_id: int, schema: StructType) -> None:
        """Register a snapshot in the catalog, using a staging name until all its partitions are discovered."""
        self.warehouse.create_namespace()
        name = self._copy_name(snapshot_id)
        staging_name = self._copy_name("new") if self.partition_by else name
        for stale_table in filter(self.spark.catalog.tableExists, {name, staging_name}):
            self.spark.sql(f"DROP TABLE {stale_table}")
        partitions = ", ".join(map(identifier, self.partition_by))
        self.spark.sql(
            f"CREATE TABLE {staging_name} ({schema.toDDL()}) USING {self.warehouse.file_format} "
            f"{f'PARTITIONED BY ({partitions})' if partitions else ''} LOCATION {literal(self.copies.path(snapshot_id))}"
        )
        if partitions:
            self.spark.sql(f"REPAIR TABLE {staging_name}")
            self.spark.sql(f"ALTER TABLE {staging_name} RENAME TO {name}")

    def _point_to(self, snapshot_id: int) -> None:
        """Point the view at a snapshot. ``ALTER VIEW`` is atomic, whereas replacing takes two catalog operations."""
        create_sql = f"CREATE VIEW {self.name} COMMENT {literal(self._description())}"
        statement = (
            f"ALTER VIEW {self.name}"
            if self.spark.catalog.tableExists(self.name)
            else create_sql
        )
        self.spark.sql(f"{statement} AS SELECT * FROM {self._copy_name(snapshot_id)}")
        self._registered = snapshot_id
