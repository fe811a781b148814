"""Expression helpers for attribute values and bounding boxes. Arguments are column names or SQL expressions."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from plinth.functions.batch import batch_udf
from plinth.kernels import wkb

BBOX_FIELDS = ("xmin", "ymin", "xmax", "ymax")
ROLLUP_TOTAL_KEY = "*"

decimal_text = batch_udf(pa.string())(wkb.decimal_text)


def quoted(name: str) -> str:
    """Quote and escape a column name from a source file for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the in-memory size in bytes of a row of scalars, structs and arrays."""

    def size_exprs(name: str, dtype: DataType) -> list[str]:
        if isinstance(dtype, StructType):
            return [
                "16",
                *(
                    expr
                    for f in dtype
                    for expr in size_exprs(f"{name}.{quoted(f.name)}", f.dataType)
                ),
            ]
        if isinstance(dtype, ArrayType):
            element_size = " + ".join(size_exprs("element", dtype.elementType))
            return [
                f"coalesce(aggregate({name}, 24L, (total, element) -> total + {element_size}), 8)"
            ]
        return [
            (
                f"16 + coalesce(octet_length({name}), 0)"
                if isinstance(dtype, StringType | BinaryType)
                else "8"
            )
        ]

    return F.expr(
        " + ".join(
            [
                "16L",
                *(
                    expr
                    for f in schema
                    for expr in size_exprs(quoted(f.name), f.dataType)
                ),
            ]
        )
    )


def all_finite(*values: str) -> Column:
    """Return true if all values are finite, or false if any is null, NaN or infinite."""
    return F.expr(
        " AND ".join(
            f"coalesce(abs({value}) < double('inf'), false)" for value in values
        )
    )


def finite_or_null(value: str) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.expr(f"if(abs({value}) < double('inf'), {value}, NULL)")


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    return F.when(
        value.isNotNull(), F.greatest(F.lit(low), F.least(F.lit(high), value))
    )


def uniform(seed: int, *key_cols: Column | str) -> Column:
    """Hash the seed and key columns to a uniform value in [0, 1) that is deterministic across retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 11) / float(1 << 53)


def rollup_key(key: str) -> Column:
    """Return a rollup's grouping key, or ``*`` for the grand total row."""
    return F.coalesce(key, F.lit(ROLLUP_TOTAL_KEY)).alias(key)


def aggregate_with_total(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by non-null key and add a ``*`` grand total, even for empty input. Aggregates must ignore nulls."""
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select()
    rollup_df = (
        df.unionByName(placeholder_df, allowMissingColumns=True)
        .rollup(key)
        .agg(F.grouping(key).alias("_all"), *aggregates)
    )
    return (
        rollup_df.filter(f"{key} IS NOT NULL OR _all = 1")
        .withColumn(key, rollup_key(key))
        .drop("_all")
    )


def box(xmin: str, ymin: str, xmax: str, ymax: str) -> Column:
    fields = (
        f"'{name}', double({bound})"
        for name, bound in zip(BBOX_FIELDS, (xmin, ymin, xmax, ymax))
    )
    return F.expr(f"named_struct({', '.join(fields)})")


def centre(axis: str, bbox: str = "bbox") -> Column:
    return F.expr(f"({bbox}.{axis}min + {bbox}.{axis}max) / 2")


def bboxes_intersect(left: str, right: str) -> Column:
    conditions = (
        f"{a}.{axis}min <= {b}.{axis}max"
        for axis in "xy"
        for a, b in ((left, right), (right, left))
    )
    return F.expr(" AND ".join(conditions))


def bbox_within(inner: str, outer: str) -> Column:
    conditions = (
        f"{inner}.{axis}min >= {outer}.{axis}min AND {inner}.{axis}max <= {outer}.{axis}max"
        for axis in "xy"
    )
    return F.expr(" AND ".join(conditions))


def extent_aggregates(bbox: str = "bbox") -> list[Column]:
    """Return the xmin, ymin, xmax and ymax aggregate expressions for a group's extent."""
    return [F.expr(f"{name[1:]}({bbox}.{name}) AS {name}") for name in BBOX_FIELDS]


def aggregate_bbox(bbox: str = "bbox") -> Column:
    """Aggregate a group's bounding boxes into a single enclosing box."""
    return box(*(f"{name[1:]}({bbox}.{name})" for name in BBOX_FIELDS))
