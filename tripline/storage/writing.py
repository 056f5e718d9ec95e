"""Partitioned and clustered file writes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from tripline.functions.sql_text import identifier
from tripline.session import job_settings, using_settings

Projection = Callable[[DataFrame], DataFrame]

# Bounds on the shuffle bytes per task in a partitioned write.
_MIN_WRITE_TASK_BYTES = 2 * 1024 * 1024
_MAX_WRITE_TASK_BYTES = 128 * 1024 * 1024
# Maximum concurrent file writers per task. A task with more partitions falls back to sorting its rows.
_OPEN_FILES_PER_TASK = 16


class WriteResult(NamedTuple):
    """Write metrics: the row count, partition values as strings, and matching row counts per condition."""

    rows: int
    partitions: list[tuple[str | None, ...]]
    tallies: dict[str, int]


def _write_task_settings(rows: DataFrame) -> dict[str, str]:
    """Return AQE settings that size write tasks to the estimated input bytes per core, within bounds.

    Large inputs produce large files. Smaller inputs still use every core, even if the partitions
    are skewed or the cost is dominated by opening many small files.
    """
    estimated_bytes = int(
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    bytes_per_core = (
        estimated_bytes // rows.sparkSession.sparkContext.defaultParallelism
    )
    task_bytes = min(max(bytes_per_core, _MIN_WRITE_TASK_BYTES), _MAX_WRITE_TASK_BYTES)
    return {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    }


@dataclass(frozen=True)
class TableLayout:
    """A file layout partitioned by ``partition_by``, with each file sorted by ``cluster_by``."""

    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    file_format: str = "parquet"

    def write(
        self,
        rows: DataFrame,
        location: str,
        mode: str,
        shuffle: bool,
        finish: Projection | None = None,
        tally: Sequence[str] = (),
    ) -> WriteResult:
        """Write ``rows`` to ``location`` and return the write metrics.

        ``mode`` is ``append``, ``create`` for an empty directory, or ``replace_partitions`` for a dynamic
        partition overwrite. ``shuffle`` first rebalances by the partition columns; disable it when each
        input task covers only a few table partitions. ``finish`` is a final projection applied after
        the shuffle, so large derived columns need not be shuffled. ``tally`` lists SQL conditions on
        the output columns; the rows matching each are counted during the write.
        """
        save_mode, overwrite_mode = {
            "append": ("append", "static"),
            "create": ("append", "static"),
            "replace_partitions": ("overwrite", "dynamic"),
        }[mode]
        settings = job_settings(rows.sparkSession)
        # Concurrent writers fall back to a sort when a task has too many partitions, which would undo clustering.
        settings["spark.sql.maxConcurrentOutputFileWriters"] = str(
            0 if self.cluster_by else _OPEN_FILES_PER_TASK
        )
        if shuffle and self.partition_by:
            settings |= _write_task_settings(rows)
            # Unlike repartition, rebalance splits a skewed partition across multiple tasks.
            rows = rows.hint("rebalance", *self.partition_by)
        if finish:
            rows = finish(rows)
        # Collect metrics in the final stage, where task retries are not double-counted.
        observation = Observation()
        values = ", ".join(
            f"CAST({identifier(name)} AS STRING)" for name in self.partition_by
        )
        partitions = (
            f"collect_set(array({values}))"
            if values and mode != "create"
            else "array()"
        )
        flags = {f"_tally_{index}": condition for index, condition in enumerate(tally)}
        exprs = [
            "count(*) AS rows",
            f"{partitions} AS partitions",
            *(f"count_if({name}) AS {name}" for name in flags),
        ]
        flagged_df = rows.withColumns(
            {name: expr(condition) for name, condition in flags.items()}
        )
        rows = flagged_df.observe(observation, *map(expr, exprs)).drop(*flags)
        if self.cluster_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.cluster_by)
        with using_settings(rows.sparkSession, settings):
            rows.write.save(
                location,
                format=self.file_format,
                mode=save_mode,
                partitionBy=list(self.partition_by) or None,
                partitionOverwriteMode=overwrite_mode,
            )
        metrics = observation.get
        condition_counts = {
            condition: metrics[name] for name, condition in flags.items()
        }
        return WriteResult(
            metrics["rows"], list(map(tuple, metrics["partitions"])), condition_counts
        )
