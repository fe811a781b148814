"""Glue between Spark columns and functions of Arrow batches."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from plinth.kernels.ragged import counts_to_offsets, slices_by_size

Batches = Iterator[pa.RecordBatch]

_CONVERSION_ERRORS = (
    pa.ArrowInvalid,
    pa.ArrowTypeError,
    pa.ArrowNotImplementedError,
    OverflowError,
)


def batch_udf(
    result: pa.DataType,
) -> Callable[[Callable[..., pa.Array]], Callable[..., Column]]:
    """Make a column function out of a function of Arrow arrays."""

    def decorate(function: Callable[..., pa.Array]) -> Callable[..., Column]:
        def apply(*columns: pa.Array) -> pa.Array:
            with np.errstate(all="ignore"):
                return function(*columns).cast(result)

        apply.__name__, apply.__doc__ = function.__name__, function.__doc__
        return F.arrow_udf(apply, from_arrow_type(result))

    return decorate


def releasing(function: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """Make a function of a partition hand the memory that it freed back to the system when it ends.

    Spark keeps its Python workers for later tasks. Each would otherwise stay as large as its largest task
    made it, even while idle, so that an executor would need the sum of all their peaks.
    """

    def apply(batches: Batches) -> Batches:
        yield from function(batches)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and (
            trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            trim(0)

    return apply


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """``mapInArrow`` that also accepts column names with dots or backticks, as attributes from files may have."""
    names = rows.columns

    def apply(batches: Batches) -> Batches:
        return function(batch.rename_columns(names) for batch in batches)

    return rows.toDF(*(f"_{number}" for number in range(len(names)))).mapInArrow(
        releasing(apply), schema
    )


def for_each_partition(rows: DataFrame, action: Callable[[Batches], None]) -> None:
    """Run an action on the Arrow batches of every partition. Spark may repeat it."""

    def apply(batches: Batches) -> Batches:
        action(batches)
        return iter(())

    map_batches(rows, apply, "nothing int").write.format("noop").mode("append").save()


def unpack(struct: Column) -> Column:
    """The fields of a UDF's struct as columns, such that a filter on them does not run the UDF again."""
    return F.inline(F.array(struct))


def numbers(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def to_typed_array(
    values: Sequence | pa.Array | pa.ChunkedArray, kind: pa.DataType
) -> pa.Array | pa.ChunkedArray:
    """Values read from a file as a column of one type; a value that cannot take it becomes null."""
    try:
        return (
            values.cast(kind)
            if isinstance(values, pa.Array | pa.ChunkedArray)
            else pa.array(values, kind)
        )
    except _CONVERSION_ERRORS:
        return pa.array([_cast_or_null(value, kind) for value in values], kind)


def _cast_or_null(value: object, kind: pa.DataType) -> object:
    try:
        return (
            (value if isinstance(value, pa.Scalar) else pa.scalar(value))
            .cast(kind)
            .as_py()
        )
    except _CONVERSION_ERRORS:
        return None


def make_struct_array(
    valid: np.ndarray | None = None, **fields: np.ndarray | pa.Array
) -> pa.Array:
    mask = None if valid is None else pa.array(~valid)
    return pa.StructArray.from_arrays(list(fields.values()), list(fields), mask=mask)


def group_into_lists(values: pa.Array, row: np.ndarray, n_rows: int) -> pa.Array:
    """Gather values, which are in row order, into one list per row."""
    return pa.ListArray.from_arrays(
        counts_to_offsets(np.bincount(row, minlength=n_rows)).astype(np.int32), values
    )


def compute_extent(boxes: pa.Array | pa.ChunkedArray) -> list[float] | None:
    """xmin, ymin, xmax and ymax around a column of boxes; None if all are null."""
    bounds = [
        fold(side).as_py()
        for fold, side in zip((pc.min, pc.min, pc.max, pc.max), boxes.flatten())
    ]
    return None if bounds[0] is None else bounds


def merge_extents(extents: Iterable[Sequence[float] | None]) -> list[float] | None:
    return [
        fold(side)
        for fold, side in zip((min, min, max, max), zip(*filter(None, extents)))
    ] or None


def rebatch(
    batches: Iterable[pa.RecordBatch], most_rows: int, most_bytes: int = 128 << 20
) -> Iterator[pa.Table]:
    """Recut a stream into tables of ``most_rows`` rows, or fewer where the rows are heavy."""
    held, n_rows, n_bytes = [], 0, 0
    for batch in batches:
        while len(batch):
            head = batch[: most_rows - n_rows]
            batch = batch[most_rows - n_rows :]
            held = [*held, head]
            n_rows = n_rows + len(head)
            n_bytes = n_bytes + head.nbytes
            if n_rows == most_rows or n_bytes >= most_bytes:
                yield pa.Table.from_batches(held)
                held, n_rows, n_bytes = [], 0, 0
    if held:
        yield pa.Table.from_batches(held)


def byte_lengths(values: pa.Array) -> np.ndarray:
    return numbers(pc.binary_length(values).fill_null(0))


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, most_bytes: int
) -> Batches:
    """Cut batches so that each holds about ``most_bytes`` of a text or binary column."""
    for batch in batches:
        yield from (
            batch[part]
            for part in slices_by_size(byte_lengths(batch[column]), most_bytes)
        )


def find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """The rows at which a sorted batch turns to a new value of its non-null ``keys``."""
    changed = np.arange(len(batch)) == 0
    for key in keys:
        changed[1:] |= numbers(pc.not_equal(batch[key][1:], batch[key][:-1]))
    return np.flatnonzero(changed)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Recut a sorted partition so that no group spans two batches. Groups must be of bounded size."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last = find_group_starts(batch, keys)[-1]
        if last or (held and any(held[-1][key][-1] != batch[key][0] for key in keys)):
            yield pa.concat_batches([*held, batch[:last]])
            held = []
        held.append(batch[last:])
    if held:
        yield pa.concat_batches(held)


def iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[str, Iterator[pa.RecordBatch]]]:
    """Each value of ``key`` in a sorted partition, with its rows as a stream, however many there are."""

    def slices() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = find_group_starts(batch, [key])
            yield from (
                batch[start:end]
                for start, end in zip(starts, [*starts[1:], len(batch)])
            )

    return groupby(slices(), key=lambda batch: batch[key][0].as_py())
