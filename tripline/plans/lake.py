"""Storage layers of the trip pipeline."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tripline.operators.frames import create_local_df, union_all
from tripline.plans.models import (
    BRONZE_SCHEMA,
    PARSERS,
    RAW_SCHEMA,
    TRIP_TYPES,
    bronze_rows,
    raw_rows,
)
from tripline.sources.months import LOAD_COLUMNS, MONTH_FILE
from tripline.storage.raw_files import RawFileStore
from tripline.storage.warehouse import Warehouse


class Lake:
    """The pipeline's files and tables within one warehouse.

    Ingestion layers are partitioned by ``load_month``, the month of a row's source file. A file can also
    contain trips from other months, so overwriting by pickup date would delete late-arriving rows.
    The ``load_source`` subpartition separates the monthly file from each drop zone file, so each
    can be overwritten independently.
    """

    def __init__(
        self, warehouse: Warehouse, extra_types: Mapping[str, str] | None = None
    ):
        """``extra_types`` maps additional source columns to ``bigint`` or ``double`` in the raw table."""
        extra_types = {
            name.lower(): data_type for name, data_type in (extra_types or {}).items()
        }
        if unsupported_types := set(extra_types.values()) - PARSERS.keys():
            raise ValueError(
                f"a column cannot be {sorted(unsupported_types)}, only one of {list(PARSERS)}"
            )
        self.column_types = extra_types | TRIP_TYPES
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.raw_files = RawFileStore(self.spark, warehouse.path("raw_files"))
        self.bronze = warehouse.table(
            "bronze_trips", LOAD_COLUMNS, defaults={"load_source": MONTH_FILE}
        )
        self.raw_table = warehouse.table(
            "raw_trips", LOAD_COLUMNS, defaults={"load_source": MONTH_FILE}
        )
        self.load_log = warehouse.table("load_log")
        self.failure_log = warehouse.table("failure_log")
        self.reconciliation = warehouse.table("reconciliation")
        self.held_issues = warehouse.table("held_issues", partition_by=["load_month"])
        self.staging = warehouse.table(
            "staging_trips", ["pickup_date"], cluster_by=["vendor_id"]
        )
        self.mart = warehouse.table("passengers_by_vendor")
        self.check_results = warehouse.table("check_results")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the session's shared folder."""
        return cls(Warehouse.scratch(spark))

    def check_types(self, text_df: DataFrame) -> None:
        """Raise ``SchemaMismatch`` if the input's column types after casting conflict with bronze or the raw table."""
        if self.bronze.exists():
            self.bronze.check_types(bronze_rows(text_df, LOAD_COLUMNS).schema)
        if self.raw_table.exists():
            self.raw_table.check_types(
                raw_rows(text_df, LOAD_COLUMNS, self.column_types).schema
            )

    def read_bronze(self) -> DataFrame:
        """Read bronze trips from all sources. The result is empty before the first load."""
        return self.bronze.read(if_absent=BRONZE_SCHEMA).drop("load_source")

    def read_raw_table(self) -> DataFrame:
        """Read raw table trips from all sources. The result is empty before the first load."""
        df = (
            self.raw_table.scan()
            if self.raw_table.exists()
            else create_local_df(self.spark, [], RAW_SCHEMA)
        )
        return df.drop("load_source")

    def read_held_issues(self) -> DataFrame:
        """Read the current version's ``issued_at`` for each month that was replaced in the raw table."""
        return self.held_issues.read(
            if_absent="issued_at timestamp_ntz, load_month string"
        )

    def layer_totals(self) -> DataFrame:
        """Return row counts per layer, passenger totals per table and bronze's null pickup count, by ``load_month``."""
        layer_dfs = [
            self.read_bronze().selectExpr(
                "load_month", "'bronze' AS layer", "passenger_count", "pickup_date"
            ),
            self.read_raw_table().selectExpr(
                "load_month", "'raw_table' AS layer", "passenger_count"
            ),
            self.raw_files.read(["vendorid"]).selectExpr(
                "load_month", "'raw_file' AS layer"
            ),
        ]
        return (
            union_all(layer_dfs, fill_missing=True)
            .groupBy("load_month")
            .agg(
                *(
                    expr(f"count_if(layer = '{name}') AS {name}_rows")
                    for name in ("raw_file", "bronze", "raw_table")
                ),
                expr(
                    "sum(IF(layer = 'bronze', passenger_count, NULL)) AS bronze_passengers"
                ),
                expr(
                    "sum(IF(layer = 'raw_table', passenger_count, NULL)) AS raw_table_passengers"
                ),
                expr(
                    "count_if(layer = 'bronze' AND pickup_date IS NULL) AS null_pickups"
                ),
            )
        )
