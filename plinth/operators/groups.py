"""Skew-tolerant per-group lookups and window functions.

A window function processes each group in one task. Here, groups above ``spark.plinth.maxGroupRows``
are range-partitioned instead, and each partition applies a carry-over from the preceding partitions.
"""

import heapq
from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from plinth.functions.values import estimate_row_bytes
from plinth.session import (
    broadcast_if_small,
    limit,
    stored,
    materialize_for_join,
    stored_with,
    task_count,
)

_SAMPLED_ROWS = 400
# At most this many groups are assigned to partitions by size, however large the table. The rest are hash-partitioned.
_MOST_PLACED_GROUPS = 100_000
_CANDIDATE_LABELS_PER_TASK = 20


class RunningAggregate(NamedTuple):
    """An aggregate over the preceding rows of a group, or over the whole group."""

    kind: Literal["sum_before", "last_before", "total"]
    value: Column


class ScanPass(NamedTuple):
    """One pass over every group: an ascending sort order, which must have no ties, and the columns to add."""

    order: Sequence[Column | str]
    columns: Mapping[str, RunningAggregate]


class GroupSizeStats(NamedTuple):
    """The result of ``find_large_groups``, plus the total row counts of the large and the remaining groups."""

    large: DataFrame | None
    n_in_large: int
    n_in_small: int


def position() -> RunningAggregate:
    """Return an aggregate for the zero-based row number within the group."""
    return RunningAggregate("sum_before", F.lit(1))


def sum_before(value: Column) -> RunningAggregate:
    return RunningAggregate("sum_before", value)


def last_before(value: Column) -> RunningAggregate:
    """Return an aggregate for the last non-null value before the current row."""
    return RunningAggregate("last_before", value)


def group_size() -> RunningAggregate:
    return RunningAggregate("total", F.lit(1))


def join_group_values(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join each row to its group's row in ``lookup``, using null-safe key equality.

    Joining on a single struct key gives each side its own shuffle even when ``lookup`` was just
    grouped by ``keys``, which adaptive query execution needs in order to split a skewed key.
    """
    join_key = F.struct(*keys)
    return (
        df.withColumn("_key", join_key)
        .join(lookup.withColumn("_key", join_key).drop(*keys), "_key", how)
        .drop("_key")
    )


def find_large_groups(
    df: DataFrame, keys: Sequence[str], size: int
) -> DataFrame | None:
    """Return the keys of groups with more than ``size`` rows, materialized for joining, or None if there are none."""
    return compute_group_size_stats(df, keys, size).large


def compute_group_size_stats(
    df: DataFrame, keys: Sequence[str], size: int, pre_aggregated: bool = False
) -> GroupSizeStats:
    """Find groups with more than ``size`` rows, and count the rows in large and small groups in the same pass.

    If ``pre_aggregated`` is set, ``df`` must have one row per group and a ``count`` column.
    """
    is_large = F.col("count") > size
    observation = Observation()
    totals = F.sum(F.when(is_large, F.col("count"))).alias("large"), F.sum(
        "count"
    ).alias("all")
    large_keys = (
        (df if pre_aggregated else df.groupBy(*keys).count())
        .observe(observation, *totals)
        .filter(is_large)
        .drop("count")
    )
    large_keys, metrics = stored_with(
        large_keys, size_bytes=F.sum(estimate_row_bytes(large_keys.schema))
    )
    n_in_large, n_rows = (observation.get[name] or 0 for name in ("large", "all"))
    large_keys = (
        broadcast_if_small(large_keys, metrics["size_bytes"])
        if metrics["size_bytes"]
        else None
    )
    return GroupSizeStats(large_keys, n_in_large, n_rows - n_in_large)


def repartition_balanced(
    df: DataFrame,
    keys: Sequence[str],
    n_rows: float,
    group_counts: DataFrame | None = None,
) -> DataFrame:
    """Repartition evenly for ``n_rows`` rows without splitting groups. Above the per-task limit, ``df`` is read twice.

    Given ``group_counts``, the ``count`` of each group, it is read only once. It is then partitioned by a new
    ``_group`` column, which windows and aggregations must include in their keys to avoid another shuffle.
    """
    spark = df.sparkSession
    if group_counts is not None:
        df, group_counts = (
            table.withColumn("_group", F.xxhash64(*keys))
            for table in (df, group_counts)
        )
        keys = ["_group"]
    if n_rows <= limit(spark, "maxTaskRows"):
        return df.repartition(*keys)
    n_tasks = task_count(spark, n_rows=n_rows)
    if group_counts is None:
        return df.repartitionByRange(n_tasks, *keys)
    df = df.join(
        F.broadcast(_assign_partition_labels(group_counts, n_tasks)), "_group", "left"
    )
    return (
        df.withColumn("_group", F.coalesce("_label", "_group"))
        .drop("_label")
        .repartition(n_tasks, *keys)
    )


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    *passes: ScanPass,
    max_group_rows: int | None = None,
) -> DataFrame:
    """Add the running aggregates of each pass in order; a pass may use columns added by earlier passes.

    ``df`` is read more than once, so it should be materialized or cheap to compute. Null is treated as a regular key.
    Groups larger than ``max_group_rows``, which defaults to the session's limit, are range-partitioned.
    """
    # Both code paths give the same result, so a sample is enough to choose between them.
    max_group_rows = max_group_rows or limit(df.sparkSession, "maxGroupRows")
    sample_fraction = min(1.0, _SAMPLED_ROWS / max_group_rows)
    skewed_keys, n_in_large, n_in_small = compute_group_size_stats(
        df.sample(sample_fraction, seed=0), keys, min(max_group_rows, _SAMPLED_ROWS)
    )
    small_groups = (
        df
        if skewed_keys is None
        else join_group_values(df, skewed_keys, keys, "left_anti")
    )
    if keys and n_in_small / sample_fraction > limit(df.sparkSession, "maxTaskRows"):
        small_groups = repartition_balanced(
            small_groups, keys, n_in_small / sample_fraction
        )
    small_groups = scan_small_groups(small_groups, keys, *passes)
    if skewed_keys is None:
        return small_groups
    large_groups = join_group_values(df, skewed_keys, keys, "left_semi")
    return small_groups.unionByName(
        scan_large_groups(
            large_groups, keys, *passes, n_rows=n_in_large / sample_fraction
        )
    )


def scan_small_groups(
    df: DataFrame, keys: Sequence[str], *passes: ScanPass
) -> DataFrame:
    """Variant of ``scan_groups`` for groups that are each known to fit in one task."""
    for order, columns in passes:
        df = df.withColumns(
            {
                name: _window_aggregate(aggregate, keys, order)
                for name, aggregate in columns.items()
            }
        )
    return df


def scan_large_groups(
    df: DataFrame, keys: Sequence[str], *passes: ScanPass, n_rows: float | None = None
) -> DataFrame:
    """Range-partitioned variant of ``scan_groups`` for groups of any size. Counts ``df`` if ``n_rows`` is not given."""
    n_partitions = task_count(
        df.sparkSession, n_rows=df.count() if n_rows is None else n_rows
    )
    for step in passes[:-1]:
        df = stored(_scan_range_partitions(df, keys, step, n_partitions))
    return _scan_range_partitions(df, keys, passes[-1], n_partitions)


def _assign_partition_labels(group_counts: DataFrame, n_tasks: int) -> DataFrame:
    """Greedily assign each ``_group``, largest first, a ``_label`` that Spark hashes to the least-loaded partition."""
    spark = group_counts.sparkSession
    labels = spark.range(_CANDIDATE_LABELS_PER_TASK * n_tasks, numPartitions=1)
    labels = labels.groupBy(F.pmod(F.hash("id"), n_tasks)).agg(F.min("id"))
    largest_groups = (
        group_counts.select("_group", "count")
        .orderBy(F.desc("count"), "_group")
        .limit(_MOST_PLACED_GROUPS)
    )
    load_heap = sorted((0, label) for _, label in labels.collect())
    assignments = {}
    for group, count in largest_groups.collect():
        load, label = load_heap[0]
        heapq.heapreplace(load_heap, (load + count, label))
        assignments[group] = label
    table = pa.table(
        {"_group": list(assignments), "_label": list(assignments.values())}
    )
    return spark.createDataFrame(table, "_group bigint, _label bigint")


def _window_aggregate(
    aggregate: RunningAggregate, keys: Sequence[str], order: Sequence[Column | str]
) -> Column:
    window_spec = Window.partitionBy(*keys).orderBy(*order)
    frame_end = Window.unboundedFollowing if aggregate.kind == "total" else -1
    frame = window_spec.rowsBetween(Window.unboundedPreceding, frame_end)
    if aggregate.kind == "last_before":
        return F.last(aggregate.value, ignorenulls=True).over(frame)
    return F.coalesce(F.sum(aggregate.value).over(frame), F.lit(0))


def _scan_range_partitions(
    df: DataFrame, keys: Sequence[str], step: ScanPass, n_partitions: int
) -> DataFrame:
    # The checkpoint fixes the sampled range boundaries, so that both reads below see the same partitions.
    partitioned = df.repartitionByRange(n_partitions, *keys, *step.order)
    checkpointed = stored(partitioned.withColumn("_slice", F.spark_partition_id()))
    partition_keys = [*keys, "_slice"]
    partial_aggs, carry_cols, output_cols = [], [], {}
    for name, aggregate in step.columns.items():
        local_value = _window_aggregate(aggregate, partition_keys, step.order)
        carry = F.col(f"_carry_{name}")
        if aggregate.kind == "last_before":
            partial_aggs.append(
                F.max_by(
                    aggregate.value,
                    F.when(aggregate.value.isNotNull(), F.struct(*step.order)),
                )
            )
            output_cols[name] = F.coalesce(local_value, carry)
        else:
            partial_aggs.append(F.sum(aggregate.value))
            output_cols[name] = (
                carry if aggregate.kind == "total" else carry + local_value
            )
        carry_cols.append(
            _window_aggregate(
                aggregate._replace(value=F.col(name)), keys, ["_slice"]
            ).alias(f"_carry_{name}")
        )
    per_partition = checkpointed.groupBy(*partition_keys).agg(
        *(value.alias(name) for name, value in zip(step.columns, partial_aggs))
    )
    carries = materialize_for_join(per_partition.select(*partition_keys, *carry_cols))
    joined = join_group_values(
        checkpointed.repartitionById(n_partitions, "_slice"), carries, partition_keys
    )
    return joined.withColumns(output_cols).drop(
        "_slice", *(f"_carry_{name}" for name in step.columns)
    )
