"""Pairwise comparison within groups, split into tasks of bounded size.

A small group is a single tile. A large group is split into blocks, with one tile per pair of blocks
to compare, so skewed groups are neither truncated nor processed by a single task. Pairs are
generated inside each task and never materialized as rows.

Each row has a ``side``. ``LEFT``-``LEFT`` and ``RIGHT``-``RIGHT`` pairs need no comparison; every
other pair is compared in exactly one tile.
"""

from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from pricedesk.llm.batches import (
    CHUNK_BYTES,
    limit_arrow_batches,
    slice_by_size,
    concat_ranges,
    find_run_boundaries,
)
from pricedesk.llm.tables import materialize_for_join

LEFT, BOTH, RIGHT = SIDES = range(3)

_PAIR_BATCH_SIZE = 20_000


def in_tiles(df: DataFrame, member_key: Column | str, load: Column) -> DataFrame:
    """Replicate each row to every ``tile`` it belongs to in its ``group``, with a per-tile ``side``.

    ``group`` is a long column, ``member_key`` identifies a row within its group, and ``load`` is
    the fraction of a block's capacity that a row uses. ``df`` is scanned twice.
    """
    side, edges = col("side"), col("edges")
    capped_load = least(load, lit(1.0))
    side_loads = [
        F.sum(when(side == side_id, capped_load).otherwise(0.0)) for side_id in SIDES
    ]
    large_groups = materialize_for_join(
        df.groupBy("group")
        .agg(
            array(*accumulate(map(ceil, side_loads), initial=lit(0))).alias("edges"),
            F.sum(capped_load).alias("load"),
        )
        .where(col("load") > 2)
        .drop("load")
    )
    assigned_block = edges[side] + pmod(
        xxhash64(member_key), edges[side + 1] - edges[side]
    )
    first_block = when(side == LEFT, edges[BOTH]).otherwise(0)
    last_block = when(side == RIGHT, edges[RIGHT]).otherwise(edges[RIGHT + 1]) - 1
    partner_blocks = when(edges.isNull(), array(lit(0))).when(
        first_block <= last_block, sequence(first_block, last_block)
    )
    block = col("own")
    partner_block = col("other")
    return (
        df.join(large_groups, "group", "left")
        .select(
            "*",
            coalesce(assigned_block, lit(0)).alias("own"),
            explode(partner_blocks).alias("other"),
        )
        .withColumn(
            "side",
            when(block < partner_block, LEFT)
            .when(block > partner_block, RIGHT)
            .otherwise(side),
        )
        .withColumn(
            "tile",
            shiftleft(least(block, partner_block), 32) + greatest(block, partner_block),
        )
        .drop("edges", "own", "other")
    )


def map_tiles(
    tiles: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles, with each tile sorted by ``side``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(func, _rebatch_by_tile(batches))

    limit_arrow_batches(tiles.sparkSession)
    return (
        tiles.repartition("group", "tile")
        .sortWithinPartitions("group", "tile", "side")
        .mapInArrow(process_partition, schema)
    )


def find_tile_boundaries(tiles: pa.RecordBatch) -> np.ndarray:
    """Return the start offset of each tile, followed by the end offset of the last tile."""
    return find_run_boundaries(tiles["group"].to_numpy(), tiles["tile"].to_numpy())


def get_partner_ranges(tiles: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the subsequent rows to compare each row with."""
    tile_bounds = find_tile_boundaries(tiles)
    side = tiles["side"].to_numpy()
    tile_ends = np.repeat(tile_bounds[1:], np.diff(tile_bounds))
    side_bounds = find_run_boundaries(tile_ends, side)
    side_ends = np.repeat(side_bounds[1:], np.diff(side_bounds))
    return np.where(side == BOTH, np.arange(1, len(side) + 1), side_ends), tile_ends


def iter_tile_pairs(tiles: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the pairs to compare, in batches of bounded size."""
    starts, ends = get_partner_ranges(tiles)
    rows = np.arange(len(starts))
    counts = ends - starts
    for chunk in slice_by_size(counts, _PAIR_BATCH_SIZE):
        yield np.repeat(rows[chunk], counts[chunk]), concat_ranges(
            starts[chunk], counts[chunk]
        )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        chunk_size = max(1, len(batch) * CHUNK_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), chunk_size):
            rows = pa.concat_batches([*buffer, batch.slice(start, chunk_size)])
            last_tile_start = find_tile_boundaries(rows)[-2]
            if last_tile_start:
                yield rows.slice(0, last_tile_start)
            buffer = [rows.slice(last_tile_start)]
    yield from buffer
