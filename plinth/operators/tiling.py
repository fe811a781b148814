"""Assign features to tiles and clip them to tile bounds. Neither operation requires a shuffle."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.functions.batch import (
    batch_udf,
    group_into_lists,
    numbers,
    make_struct_array,
    unpack,
)
from plinth.functions.tiles import TILE, tile_index, tile_range, world_x, world_y
from plinth.functions.values import quoted
from plinth.kernels import clip, mvt
from plinth.kernels.shapes import Shapes
from plinth.kernels.wkb import from_wkb, to_wkt
from plinth.session import task_count

# A feature that covers many tiles is clipped in square blocks of tiles, each of which can run in a separate task.
BLOCK_TILES = 16

# The output fields ``cut`` supports for each piece, computed from the clipped shapes and their repair flags.
PIECE_FORMS: dict[str, tuple[pa.DataType, Callable[[Shapes, np.ndarray], object]]] = {
    "commands": (pa.binary(), lambda shapes, _: mvt.encode_commands(shapes)),
    "wkt": (pa.string(), lambda shapes, _: to_wkt(shapes)),
    "area": (pa.float64(), lambda shapes, _: shapes.area),
    "n_polygons": (pa.int32(), lambda shapes, _: shapes.n_polygons),
    "repaired": (pa.bool_(), lambda _, repaired: repaired),
}


def with_world_position(
    df: DataFrame, lon: str = "lonlat_centre.x", lat: str = "lonlat_centre.y"
) -> DataFrame:
    return df.withColumns({"world_x": world_x(lon), "world_y": world_y(lat)})


def with_tile(df: DataFrame) -> DataFrame:
    """Add ``x`` and ``y`` of the tile at zoom ``z`` that contains the row's world position."""
    return df.withColumns(
        {"x": tile_index("world_x", "z"), "y": tile_index("world_y", "z")}
    )


def explode_to_tiles(features: DataFrame, bbox_col: str = "bbox") -> DataFrame:
    """Explode each feature to one row per tile at zoom ``z`` whose buffered bounds intersect its Web Mercator bbox."""
    return _explode_tile_range(features, bbox_col, step=1).drop(
        "_x0", "_y0", "_x1", "_y1"
    )


def cut(
    features: DataFrame,
    output_fields: Sequence[str] = ("commands",),
    large_shapes: bool = False,
) -> DataFrame:
    """Clip each Web Mercator feature to a valid piece in every buffered tile at zoom ``z`` where it is visible.

    With ``large_shapes``, each feature's tile blocks are first repartitioned across all tasks.
    """
    blocks = _explode_tile_range(features, "bbox", BLOCK_TILES)
    if large_shapes:
        blocks = blocks.repartition(task_count(features.sparkSession), "bbox", *TILE)
    block_ends = [
        F.expr(f"least(_{axis}1, {axis} + {BLOCK_TILES - 1})") for axis in "xy"
    ]
    pieces = F.inline(_make_clip_udf(output_fields)("geometry", *TILE, *block_ends))
    return blocks.select(
        *map(quoted, features.drop("geometry", "bbox").columns), pieces
    )


def clip_to_tile(features: DataFrame, keep_invisible: bool = False) -> DataFrame:
    """Clip each geometry to its row's tile and replace it with the encoded MVT ``commands``.

    Rows that are empty after clipping are dropped, or get null ``commands`` if ``keep_invisible`` is set.
    """
    commands = _make_clip_udf(["commands"])("geometry", *TILE, "x", "y")["commands"]
    explode = F.explode_outer if keep_invisible else F.explode
    return features.withColumn("commands", explode(commands)).drop("geometry", "bbox")


def _explode_tile_range(features: DataFrame, bbox_col: str, step: int) -> DataFrame:
    tiled = features.select(
        "*", unpack(tile_range(bbox_col, "z")).alias("_x0", "_y0", "_x1", "_y1")
    )
    tiled = tiled.filter(f"{bbox_col} IS NOT NULL AND _x0 <= _x1 AND _y0 <= _y1")
    for axis in "xy":
        tiled = tiled.selectExpr(
            "*", f"explode(sequence(_{axis}0, _{axis}1, {step})) AS {axis}"
        )
    return tiled


def _make_clip_udf(output_fields: Sequence[str]) -> Callable[..., Column]:
    piece_type = pa.struct(
        [
            ("x", pa.int32()),
            ("y", pa.int32()),
            *((name, PIECE_FORMS[name][0]) for name in output_fields),
        ]
    )

    @batch_udf(pa.list_(piece_type))
    def tile_pieces(
        geometry: pa.Array, z: pa.Array, *block_bounds: pa.Array
    ) -> pa.Array:
        shapes = clip.to_tile_units(from_wkb(geometry), numbers(z))
        pieces, repaired = clip.snap_to_grid(
            clip.cut(shapes, np.column_stack(block_bounds).astype(np.int64))
        )
        columns = {
            name: PIECE_FORMS[name][1](pieces.shapes, repaired)
            for name in output_fields
        }
        return group_into_lists(
            make_struct_array(x=pieces.tiles[:, 0], y=pieces.tiles[:, 1], **columns),
            pieces.source,
            len(shapes),
        )

    return tile_pieces
