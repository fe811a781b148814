"""Bulk-synchronous best-fit decreasing bin packing of known-length items into fixed-capacity sequences.

Each item longer than half the capacity starts a sequence. A gap is a sequence's unused capacity.
The following sweep repeats until every item is assigned:

1. Range-partition and sort gaps and pending items together by descending size, with gaps first on ties.
2. In that order, each gap is pushed onto a stack and each item pops its successor: the smallest
   free gap it fits in. Items competing for the same gaps are matched by rank. The stack is never
   materialized. Each range receives its initial stack height, so every row can compute its own level,
   and an item's gap is the preceding row at that level.
3. Start new sequences for the longest unmatched items and update the gaps.

Only counts per size and range are collected to the driver, bounded by the capacity and the number of tasks.
"""

import math
from collections import Counter
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plinth.llm.steps import ScratchSpace, Table, save
from plinth.session import task_count

# Unmatched items longer than this fraction of the longest one start new sequences. Shorter items
# are deferred to fill the resulting gaps. A larger fraction packs tighter but takes more sweeps.
_NEW_SEQUENCE_FRACTION = 2 / 3
_MIN_RANGE_ROWS = 128
_CELL_KEYS = ("size", "is_item", "lane")


class _Cell(NamedTuple):
    """A group of same-size items or same-size gaps. Large groups are split by a hash salt, ``lane``."""

    size: int
    is_item: bool
    lane: int
    n_rows: int


class _SweepPlan(NamedTuple):
    """Each cell's position in the sweep, the number of new sequences, and the item count per new sequence."""

    cells: pa.Table
    n_opened: int
    per_opened: int


def pack_best_fit(items: DataFrame, capacity: int) -> Table:
    """Assign a ``sequence_id`` and ``offset`` to each ``item``, given a ``length`` between 1 and ``capacity``.

    Item ids must be unique and non-negative. A sequence takes the id of its first item.
    """
    starts_sequence = f"2 * length > {capacity}"
    state = items.selectExpr(
        "item",
        "length",
        f"if({starts_sequence}, item, NULL) AS sequence_id",
        f"if({starts_sequence}, 0L, NULL) AS offset",
        f"if({starts_sequence}, {capacity} - length, NULL) AS gap",
    )
    with ScratchSpace() as scratch:
        assignments = []
        while True:
            saved = scratch.save(
                state, shortest=F.expr("min(if(sequence_id IS NULL, length, NULL))")
            )
            assignments.append(
                saved.rows.filter("offset IS NOT NULL").select(
                    "item", "sequence_id", "offset"
                )
            )
            if not saved.totals["shortest"]:
                return save(reduce(DataFrame.union, assignments))
            candidates = saved.rows.filter(
                f"sequence_id IS NULL OR gap >= {saved.totals['shortest']}"
            ).selectExpr(
                "coalesce(sequence_id, item) AS id",
                "coalesce(gap, length) AS size",
                "sequence_id IS NULL AS is_item",
            )
            state = _apply_assignments(
                _assign_sequences(candidates, capacity), capacity
            )


def _assign_sequences(df: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``host``: its matched sequence id, a negative number for a new sequence, or its own id."""
    df, cells, rows_per_range = _partition_into_cells(df)
    sweep = _plan_sweep(cells, rows_per_range, capacity)
    partitioned = df.join(
        F.broadcast(df.sparkSession.createDataFrame(sweep.cells)), list(_CELL_KEYS)
    )
    partitioned = partitioned.repartitionById(
        sweep.cells["range"][-1].as_py() + 1, "range"
    )
    ranked = partitioned.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("range", "cell").orderBy("id")) - 1,
    )
    with_levels = ranked.withColumn(
        "slot", F.expr("explode(sequence(0, n_slots - 1))")
    ).withColumn(
        "level",
        F.expr("""CASE WHEN NOT is_item THEN height + rank * n_slots + slot
                       WHEN rank < height THEN height - 1 - rank
                       ELSE height - 1 - rank - n_unmatched END"""),
    )
    host_sql = f"""CASE WHEN NOT is_item THEN id
                    WHEN level >= 0 THEN lag(id) OVER (PARTITION BY level ORDER BY cell)
                    WHEN level >= {-sweep.n_opened * sweep.per_opened} THEN (level + 1) DIV {sweep.per_opened} - 1
                    ELSE id END"""
    return (
        with_levels.withColumn("host", F.expr(host_sql))
        .filter("slot = 0")
        .select("host", "id", "size", "is_item")
    )


def _partition_into_cells(df: DataFrame) -> tuple[DataFrame, list[_Cell], int]:
    """Group rows into cells, salting skewed cells so that none is much larger than a range.

    Return the rows with their ``lane`` salt, the cells in sweep order, and the target row count per range.
    """

    def collect_cells(salted_df: DataFrame) -> list[_Cell]:
        cells = (
            _Cell(*row) for row in salted_df.groupBy(*_CELL_KEYS).count().collect()
        )
        return sorted(cells, key=lambda cell: (-cell.size, cell.is_item, cell.lane))

    df = df.withColumn("lane", F.lit(0).cast("long"))
    cells = collect_cells(df)
    target_rows = max(
        math.ceil(sum(cell.n_rows for cell in cells) / task_count(df.sparkSession)),
        _MIN_RANGE_ROWS,
    )
    if skewed := [cell for cell in cells if cell.n_rows > 2 * target_rows]:
        salts = ", ".join(
            f"{2 * cell.size + cell.is_item}L, {math.ceil(cell.n_rows / target_rows)}"
            for cell in skewed
        )
        n_salts = (
            f"coalesce(try_element_at(map({salts}), 2 * size + bigint(is_item)), 1)"
        )
        df = df.withColumn("lane", F.expr(f"pmod(xxhash64(id), {n_salts})"))
        cells = collect_cells(df)
    return df, cells, target_rows


def _plan_sweep(
    cells: Sequence[_Cell], rows_per_range: int, capacity: int
) -> _SweepPlan:
    """Compute the running totals at the start of each cell and the number of new sequences needed.

    A gap that fits the longest item several times is pushed that many times, capped by the available items.
    """
    longest = next(cell.size for cell in cells if cell.is_item)
    n_large_gaps = sum(
        cell.n_rows for cell in cells if not cell.is_item and cell.size >= longest
    )
    max_slots = math.ceil(
        sum(cell.n_rows for cell in cells if cell.is_item) / max(n_large_gaps, 1)
    )
    cell_plans = []
    unmatched = Counter()
    n_before = 0
    height = 0
    n_unmatched = 0
    for index, cell in enumerate(cells):
        n_slots = 1 if cell.is_item else max(1, min(cell.size // longest, max_slots))
        position = {
            "cell": index,
            "range": n_before // rows_per_range,
            "height": height,
            "n_unmatched": n_unmatched,
        }
        cell_plans.append({**cell._asdict(), **position, "n_slots": n_slots})
        n_before = n_before + cell.n_rows
        height = height + (-cell.n_rows if cell.is_item else cell.n_rows * n_slots)
        if height < 0:
            unmatched[cell.size] -= height
            n_unmatched, height = n_unmatched - height, 0
    table = pa.Table.from_pylist(cell_plans)
    table = table.drop_columns(["n_rows", "range"]).append_column(
        "range", table["range"].cast(pa.int32())
    )
    if not unmatched:
        return _SweepPlan(table, 0, 1)
    size = max(unmatched)
    required_capacity = sum(
        length * n
        for length, n in unmatched.items()
        if length > _NEW_SEQUENCE_FRACTION * size
    )
    required_capacity -= _remaining_capacity(cell_plans, size, unmatched[size])
    return _SweepPlan(
        table,
        max(math.ceil(required_capacity / (capacity // size * size)), 0),
        capacity // size,
    )


def _remaining_capacity(cell_plans: Sequence[dict], size: int, n_unmatched: int) -> int:
    """Return an upper bound on the existing gap capacity left for the longest unmatched ``size`` in the next sweep."""
    large_cells = [cell for cell in cell_plans if cell["size"] >= size]
    gaps, items = (
        [cell for cell in large_cells if cell["is_item"] == is_item]
        for is_item in (False, True)
    )
    available, required = (
        sum(cell["size"] * cell["n_rows"] for cell in group) for group in (gaps, items)
    )
    extra_slots = sum(
        (cell["size"] // size - cell["n_slots"]) * cell["n_rows"] for cell in gaps
    )
    return min(available - required + n_unmatched * size, extra_slots * size)


def _apply_assignments(assignments: DataFrame, capacity: int) -> DataFrame:
    """Append newly assigned items to each sequence and record the remaining gap on its last row."""
    sequence_window = Window.partitionBy("host").orderBy(
        "is_item", F.desc("size"), "id"
    )
    running_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    packed = assignments.withColumns(
        {
            "waits": F.expr("is_item AND host = id"),
            "used": F.sum(F.expr(f"if(is_item, size, {capacity} - size)")).over(
                running_window
            ),
            "first_id": F.first("id").over(running_window),
            "is_last": F.lead("id").over(sequence_window).isNull(),
        }
    )
    return packed.filter("is_item OR is_last").selectExpr(
        "id AS item",
        "size AS length",
        "if(waits, NULL, first_id) AS sequence_id",
        "if(is_item AND NOT waits, used - size, NULL) AS offset",
        f"if(is_last AND NOT waits, {capacity} - used, NULL) AS gap",
    )
