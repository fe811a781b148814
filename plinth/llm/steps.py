"""Run an operator as a series of steps, each materialized to the shared folder.

A materialized step survives executor loss, has a measured size, and releases its shuffle files on
completion. An operator's peak disk usage is therefore that of its largest step, not the sum of all steps.
"""

from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from plinth import storage
from plinth.functions.values import estimate_row_bytes
from plinth.session import (
    limit,
    new_temp_folder,
    prepare_session,
    settings,
    get_shared_folder,
)

_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20,
}
# These tasks hold large batches of text, leaving less memory than usual for broadcasts.
_MAX_BROADCAST_BYTES = 32 << 20


class Table(NamedTuple):
    """A materialized DataFrame and the metrics collected while writing it."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    totals: dict

    def for_join(self) -> DataFrame:
        """Return the rows with a broadcast hint if small enough, else a sort-merge hint (AQE splits skewed keys)."""
        broadcast_threshold = min(
            limit(self.rows.sparkSession, "maxBroadcastBytes"), _MAX_BROADCAST_BYTES
        )
        return self.rows.hint(
            "broadcast" if self.n_bytes <= broadcast_threshold else "merge"
        )


class ScratchSpace(ExitStack):
    """Context manager for intermediate tables that are deleted on exit."""

    def save(self, df: DataFrame, **totals: Column) -> Table:
        folder = self.enter_context(
            storage.temporary_folder(get_shared_folder(df.sparkSession))
        )
        return write_table(df, f"{folder}/rows", **totals)


def save(df: DataFrame, **totals: Column) -> Table:
    """Materialize a step that backs the operator's result, computing global aggregates in the same pass."""
    return write_table(df, new_temp_folder(df.sparkSession, "result"), **totals)


def write_table(df: DataFrame, folder: str, **totals: Column) -> Table:
    spark = prepare_session(df.sparkSession)
    observation = Observation()
    metric_exprs = {
        "n_rows": F.count("*"),
        "n_bytes": F.sum(estimate_row_bytes(df.schema)),
        **totals,
    }
    observed_df = df.observe(
        observation, *(column.alias(name) for name, column in metric_exprs.items())
    )
    with settings(spark, _STEP_SPARK_CONF):
        observed_df.write.option("parquet.compression.codec.zstd.level", 1).parquet(
            folder, compression="zstd"
        )
    metrics = {name: value or 0 for name, value in observation.get.items()}
    return Table(
        spark.read.schema(df.schema).parquet(folder),
        metrics.pop("n_rows"),
        metrics.pop("n_bytes"),
        metrics,
    )
