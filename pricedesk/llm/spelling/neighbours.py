"""Find each vocabulary word's neighbours: the words at an edit distance of exactly one.

A substitution adds one letter and removes one, and an insertion only adds one, so neighbours have
letter counts within an L1 distance of two. There is one k-d tree per word length. Its upper levels,
built from a sample, partition the words into cells that Spark distributes across tasks. Each word
is also replicated to the cells in its search range. Each task builds the rest of the tree and
verifies the edit distance of the candidate pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, length, struct

from pricedesk.llm.batches import limit_arrow_batches
from pricedesk.llm.spelling.kd_tree import (
    KdTree,
    CodePoints,
    build_tree,
    letter_count_vectors,
    find_leaves_in_range,
    to_code_points,
    range_search,
)
from pricedesk.llm.tables import sample
from pricedesk.llm.tiles import (
    BOTH,
    LEFT,
    RIGHT,
    in_tiles,
    map_tiles,
    find_tile_boundaries,
)
from pricedesk.sources.scratch import materialize

WORDS_PER_CELL = 10_000

# Maximum sample size for computing cell boundaries, which affect load balance but never results.
SAMPLE_WORDS = 200_000

_LEAF_SIZE = 8
_LETTER_BATCH_SIZE = 1 << 20

# Capacity of a tile block in cells, assuming no word exceeds the typical length below.
_CELLS_PER_BLOCK = 8
_MAX_TYPICAL_WORD_LENGTH = 32


def find_similar_words(
    vocabulary: DataFrame, cell_words: int = WORDS_PER_CELL
) -> DataFrame:
    """Return each ``word``, its neighbour count ``n_near`` and its ``best`` neighbour.

    ``vocabulary`` is a materialized table of distinct non-null ``word`` values with counts ``n``.
    ``best`` is the most frequent neighbour, with ties broken by code point order, and ``best_n`` is
    its count. Words without neighbours are omitted.
    """
    spark = vocabulary.sparkSession
    limit_arrow_batches(spark)
    route = partial(_route_to_cells, _build_partition_trees(vocabulary, cell_words))
    routed_df = materialize(
        vocabulary.mapInArrow(route, "word string, n long, group long, side int")
    )
    load = ceil(length("word") / _MAX_TYPICAL_WORD_LENGTH) / (
        cell_words * _CELLS_PER_BLOCK
    )
    matches_df = map_tiles(
        in_tiles(routed_df, "word", load),
        _search_tiles,
        "word string, n_near long, n long, best string",
    )
    best_match = F.min(struct((-col("n")).alias("minus_n"), "best"))
    return matches_df.groupBy("word").agg(
        F.sum("n_near").alias("n_near"),
        best_match["best"].alias("best"),
        (-best_match["minus_n"]).alias("best_n"),
    )


def is_one_edit_apart(
    code_points: CodePoints, left_rows: np.ndarray, right_rows: np.ndarray, size: int
) -> np.ndarray:
    """Check whether each word pair's common prefix and suffix cover at least ``size - 1`` letters.

    Words in ``right_rows`` have length ``size``; those in ``left_rows`` have that or one less.
    """
    points = code_points.points
    starts = code_points.offsets[:-1]
    ends = code_points.offsets[1:]
    positions = np.arange(size - 1)
    batch_size = max(_LETTER_BATCH_SIZE // size, 1)
    is_match = np.empty(len(left_rows), bool)
    for offset in range(0, len(left_rows), batch_size):
        left = left_rows[offset : offset + batch_size, None]
        right = right_rows[offset : offset + batch_size, None]
        prefix_mask = (
            points[starts[left] + positions] == points[starts[right] + positions]
        )
        suffix_mask = (
            points[ends[left] - 1 - positions] == points[ends[right] - 1 - positions]
        )
        match_lengths = sum(
            np.logical_and.accumulate(mask, 1).sum(1)
            for mask in (prefix_mask, suffix_mask)
        )
        is_match[offset : offset + batch_size] = match_lengths >= size - 1
    return is_match


def _build_partition_trees(vocabulary: DataFrame, cell_words: int) -> dict[int, KdTree]:
    """Build a partition tree from a sample for each word length that overflows a single cell."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for code_points in (to_code_points(batch["word"]) for batch in batches):
            halves = letter_count_vectors(code_points).view(np.int64).T
            yield pa.record_batch(
                [np.diff(code_points.offsets), *halves], ["size", "one", "two"]
            )

    vocabulary_size = vocabulary.count()
    sample_df = sample(vocabulary.select("word"), vocabulary_size, SAMPLE_WORDS)
    sample_table = sample_df.mapInArrow(
        vectorize, "size long, one long, two long"
    ).toArrow()
    sizes, *halves = (column.to_numpy() for column in sample_table.columns)
    vectors = np.column_stack(halves).view(np.uint64)
    samples_per_cell = cell_words * len(sample_table) / max(vocabulary_size, 1)
    return {
        int(size): build_tree(vectors[sizes == size], samples_per_cell, tight=False)
        for size, word_count in zip(*np.unique(sizes, return_counts=True), strict=True)
        if word_count > samples_per_cell
    }


def _route_to_cells(
    tops: dict[int, KdTree], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each word to its primary cell using the partition trees in ``tops``.

    Words are also replicated as queries to in-range cells that have either the same word length
    and a higher index, or the next word length.
    """
    single_cell_tree = build_tree(np.zeros((0, 2), np.uint64), 1, tight=False)

    def with_routing_columns(
        words: pa.RecordBatch, size: int, cells: np.ndarray, side: int
    ) -> pa.RecordBatch:
        routed = words.append_column("group", pa.array(cells + (size << 32)))
        return routed.append_column(
            "side", pa.array(np.full(len(cells), side, np.int32))
        )

    for batch in batches:
        code_points = to_code_points(batch["word"])
        sizes = np.diff(code_points.offsets)
        all_vectors = letter_count_vectors(code_points)
        for size in np.unique(sizes).tolist():
            words, vectors = batch.filter(sizes == size), all_vectors[sizes == size]
            tree = tops.get(size, single_cell_tree)
            next_length_tree = tops.get(size + 1, single_cell_tree)
            rows, cells = find_leaves_in_range(tree, vectors, gain=0, loss=0)
            primary_cells = cells[np.argsort(rows)]
            yield with_routing_columns(words, size, primary_cells, BOTH)
            rows, cells = find_leaves_in_range(tree, vectors, gain=1, loss=1)
            is_higher_cell = cells > primary_cells[rows]
            yield with_routing_columns(
                words.take(rows[is_higher_cell]), size, cells[is_higher_cell], LEFT
            )
            rows, cells = find_leaves_in_range(
                next_length_tree, vectors, gain=1, loss=0
            )
            yield with_routing_columns(words.take(rows), size + 1, cells, LEFT)


def _search_tiles(tiles: pa.RecordBatch) -> pa.RecordBatch:
    """Return each row's neighbour count and best neighbour within its tile, given complete tiles."""
    sort_order = pc.sort_indices(
        tiles, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    ranks = np.argsort(sort_order)
    match_counts = np.zeros(len(tiles), np.int64)
    best_ranks = np.full(len(tiles), len(tiles))
    for start, end in pairwise(find_tile_boundaries(tiles).tolist()):
        for pairs in _find_similar_pairs(tiles[start:end]):
            for rows, neighbour_rows in (pairs, pairs[::-1]):
                np.add.at(match_counts, start + rows, 1)
                np.minimum.at(best_ranks, start + rows, ranks[start + neighbour_rows])
    rows = np.flatnonzero(match_counts)
    best_matches = tiles.take(sort_order[best_ranks[rows]])
    columns = [
        tiles["word"].take(rows),
        match_counts[rows],
        best_matches["n"],
        best_matches["word"],
    ]
    return pa.record_batch(columns, ["word", "n_near", "n", "best"])


def _find_similar_pairs(
    tile: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    side = tile["side"].to_numpy()
    size = tile["group"][0].as_py() >> 32
    indexed_rows = np.flatnonzero(side != LEFT)
    if len(tile) < 2 or not len(indexed_rows):
        return
    code_points = to_code_points(tile["word"])
    vectors = letter_count_vectors(code_points)
    sizes = np.diff(code_points.offsets)
    tree = build_tree(vectors[indexed_rows], _LEAF_SIZE)
    for query_size, loss in ((size, 1), (size - 1, 0)):
        query_rows = np.flatnonzero((side != RIGHT) & (sizes == query_size))
        for query_idx, candidate_idx in range_search(
            tree, vectors[indexed_rows], vectors[query_rows], 1, loss
        ):
            left_rows = query_rows[query_idx]
            right_rows = indexed_rows[candidate_idx]
            left_rows, right_rows = (
                left_rows[left_rows < right_rows],
                right_rows[left_rows < right_rows],
            )
            is_match = is_one_edit_apart(code_points, left_rows, right_rows, size)
            yield left_rows[is_match], right_rows[is_match]
