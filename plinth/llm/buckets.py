"""Pairwise comparison within hash buckets of any size.

The left and right members of a bucket are each hash-partitioned into blocks of bounded size. Each
pair of blocks is a tile that one task compares in memory. This covers every pair without loading
an entire hot bucket into one task or materializing the pairs as rows.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.functions.batch import (
    Batches,
    find_group_starts,
    releasing,
    align_batches_to_groups,
)

TILE_KEYS = ("bucket", "tile")


def block_count(total_size: Column | str, block_size: int) -> Column:
    return F.greatest(F.ceil(F.try_divide(total_size, F.lit(block_size))), F.lit(1))


def assign_tiles(
    members: DataFrame,
    member_hash: Column,
    left: Column,
    left_blocks: Column,
    right: Column,
    right_blocks: Column,
) -> DataFrame:
    """Explode each member into one row per tile it belongs to within its ``bucket``.

    ``member_hash`` selects the member's block; ``left`` and ``right`` indicate which sides it is on.
    Adds ``tile``, the tile's ``left_block`` and ``right_block``, and the member's ``on_left`` and
    ``on_right`` flags for that tile.
    """
    temp_columns = {
        "_left": F.when(left, F.pmod(member_hash, left_blocks)),
        "_right": F.when(right, F.pmod(member_hash, right_blocks)),
        "_height": left_blocks,
        "_width": right_blocks,
    }
    tiles_sql = """array_union(
        if(_left IS NULL, array(), sequence(_left * _width, _left * _width + _width - 1)),
        if(_right IS NULL, array(), sequence(_right, _right + (_height - 1) * _width, _width)))"""
    return (
        members.withColumns(temp_columns)
        .withColumn("tile", F.explode(F.expr(tiles_sql)))
        .withColumns(
            {
                "left_block": F.expr("tile DIV _width"),
                "right_block": F.expr("tile % _width"),
            }
        )
        .withColumns(
            {
                "on_left": F.expr("left_block <=> _left"),
                "on_right": F.expr("right_block <=> _right"),
            }
        )
        .drop(*temp_columns)
    )


def map_tiles(
    tiles: DataFrame,
    func: Callable[[pa.RecordBatch], Batches],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles, with each tile's members sorted by ``order``."""

    def process_partition(batches: Batches) -> Batches:
        for batch in align_batches_to_groups(batches, TILE_KEYS):
            if results := list(func(batch)):
                yield pa.concat_batches(results)

    partitioned = tiles.drop("left_block", "right_block").repartition(*TILE_KEYS)
    return partitioned.sortWithinPartitions(*TILE_KEYS, *order).mapInArrow(
        releasing(process_partition), schema
    )


def iter_multi_member_tiles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Iterate over the tiles in a batch that have more than one member."""
    bounds = pairwise([*find_group_starts(batch, TILE_KEYS).tolist(), len(batch)])
    return (batch[start:end] for start, end in bounds if end - start > 1)
