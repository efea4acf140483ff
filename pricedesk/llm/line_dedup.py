"""Corpus-wide line deduplication by exact match and edit distance.

Near duplicates are found with the segment-partition join of Li et al., "Pass-Join" (2011): if a
line is split into t + 1 segments, any line within t edits contains one of them unchanged, near the
same position.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_position,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    octet_length,
    overlay,
    posexplode,
    posexplode_outer,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from pricedesk.llm.edit_distance import EditDistanceFilter, is_within_edit_distance
from pricedesk.llm.tables import (
    broadcast_if_small,
    materialize_for_join,
    read_documents,
    row_key,
)
from pricedesk.llm.tiles import BOTH, LEFT, in_tiles, map_tiles, iter_tile_pairs
from pricedesk.operators.ranking import first_per_group
from pricedesk.sources.scratch import (
    materialize,
    materialize_and_count,
    materialize_result,
)

MAX_EDITS = 2
CHARS_PER_EDIT = 10
BLOCK_LINES = 2000

# Columns that locate a line. Sorting by them, in this order, gives corpus order.
_LINE_POSITION_COLUMNS = ["id", "content", "number"]
_BLOCK_CHARS = 2_000_000
_MAX_REFINEMENT_DEPTH = 2


def dedup_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    chars_per_edit: int = CHARS_PER_EDIT,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Return each input ``row`` with its deduplicated ``text`` and ``removed`` line numbers.

    Lines are split on line feeds, numbered from 0, and trimmed for comparison. A line is removed
    if an earlier one, by ``doc_id`` and then line number, is within the edit distance limit: one
    edit per ``chars_per_edit`` characters of the longer line, capped at ``max_edits``. For example,
    "Yes." and "Yet." are both kept. The earlier line may itself be removed. Blank lines are always
    kept. ``block_lines`` limits task size and does not affect the result.

    Null text stays null. Null ids sort last, and texts that share an id are ordered by hash. Rows
    with the same id and text are treated as one document and get the same result. Texts and lines
    are never truncated, and empty input returns no rows.
    """
    lines = _lines(docs)

    def find_lines_to_remove() -> DataFrame:
        near_duplicates = _find_near_duplicates(
            lines, max_edits, chars_per_edit, block_lines
        )
        duplicates = _find_exact_duplicates(lines).union(near_duplicates)
        return duplicates.groupBy(struct("id", "content").alias("row_key")).agg(
            sort_array(collect_set("number")).alias("removed")
        )

    removed = materialize_result(docs.sparkSession, find_lines_to_remove)
    num_removed = removed.agg(F.sum(size("removed"))).first()[0] or 0
    parts = col("parts")
    retained_indices = array_except(sequence(lit(0), size(parts) - 1), "removed")
    cleaned_text = array_join(transform(retained_indices, lambda i: parts[i]), "\n")
    return (
        docs.select(struct("*").alias("row"), row_key("text").alias("row_key"))
        .join(broadcast_if_small(removed, num_removed), "row_key", "left")
        .withColumn("parts", when(col("removed").isNotNull(), split("row.text", "\n")))
        .select(
            "row",
            coalesce(cleaned_text, "row.text").alias("text"),
            coalesce("removed", array()).alias("removed"),
        )
    )


def drop_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """Apply ``dedup_lines`` to ``docs`` and drop documents that become blank.

    If an ``n_chars`` column exists, it is recomputed for rows whose text changed.
    """
    changed = size("removed") > 0
    updated = {
        "text": col("text"),
        "n_chars": when(changed, F.length("text")).otherwise(col("row")["n_chars"]),
    }
    columns = [updated.get(name, col("row")[name]).alias(name) for name in docs.columns]
    return (
        dedup_lines(docs, **options)
        .where(~changed | col("text").rlike(r"\S"))
        .select(columns)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's deduplicated text and the removed line numbers."""
    return dedup_lines(read_documents(spark, data_dir).select("doc_id", "text")).select(
        "row.doc_id",
        size("removed").cast("long").alias("n_removed"),
        array_join("removed", ",").alias("removed_lines"),
        "text",
    )


def _lines(docs: DataFrame) -> DataFrame:
    numbered_lines = posexplode(split("text", "\n")).alias("number", "line")
    return (
        docs.select(row_key("text").alias("row_key"), "text")
        .select("row_key.*", "text")
        .select("id", "content", numbered_lines)
        .withColumn("line", btrim("line", lit(" \t\r")))
        .where(col("line") != "")
    )


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Return the positions of all but each line's first occurrence, comparing 128-bit hashes."""
    digest = {"high": xxhash64("line"), "low": xxhash64(lit(1), "line")}
    hashed = materialize(lines.withColumns(digest).drop("line"))
    duplicates = (
        hashed.groupBy(*digest)
        .agg(
            F.min(struct(*_LINE_POSITION_COLUMNS)).alias("first"),
            count("*").alias("times"),
        )
        .where(col("times") > 1)
    )
    is_not_first = struct(*_LINE_POSITION_COLUMNS) != col("first")
    return (
        hashed.join(materialize_for_join(duplicates), list(digest))
        .where(is_not_first)
        .select(_LINE_POSITION_COLUMNS)
    )


def _find_near_duplicates(
    lines: DataFrame, max_edits: int, chars_per_edit: int, block_lines: int
) -> DataFrame:
    """Return the first position of each line that nearly duplicates a different, earlier line.

    Only hashes are shuffled until the candidate lines, which share a segment, are known.
    """
    lines = lines.withColumn("hash", xxhash64("line"))
    postings = _build_postings(
        _explode_edit_limits(lines, max_edits, chars_per_edit), max_edits
    )
    candidate_groups = materialize_for_join(_find_candidate_groups(postings))
    candidate_hashes = materialize_for_join(
        postings.join(candidate_groups, "group", "left_semi").select("hash").distinct()
    )
    candidate_lines = lines.join(candidate_hashes, "hash", "left_semi")
    unique_lines = materialize(
        first_per_group(candidate_lines, ["line"], _LINE_POSITION_COLUMNS)
    )
    unique_lines = _explode_edit_limits(unique_lines, max_edits, chars_per_edit)
    members = _build_postings(unique_lines, max_edits).join(
        candidate_groups, "group", "left_semi"
    )
    members = _split_oversized_groups(
        members, max_edits, 2 * block_lines, _MAX_REFINEMENT_DEPTH
    )
    load = greatest(lit(1 / block_lines), octet_length("line") / _BLOCK_CHARS)
    tiles = in_tiles(
        members.select("group", "side", "line", *_LINE_POSITION_COLUMNS),
        struct(*_LINE_POSITION_COLUMNS),
        load,
    )
    verify = partial(_find_duplicates_in_tiles, max_edits, chars_per_edit)
    return map_tiles(tiles, verify, "id long, content long, number int")


def _explode_edit_limits(
    lines: DataFrame, max_edits: int, chars_per_edit: int
) -> DataFrame:
    """Emit one row per line and applicable ``edits`` limit, using the limit as its group key."""
    edits, length = col("edits"), col("length")
    long_enough = length + edits >= edits * chars_per_edit
    short_enough = (edits == max_edits) | (length < (edits + 1) * chars_per_edit)
    limits = lit(list(range(1, max_edits + 1))).cast("array<int>")
    return (
        lines.withColumn("length", F.length("line"))
        .withColumn("edits", explode(limits))
        .where(long_enough & short_enough)
        .withColumns({"rest": col("line"), "group": edits.cast("long")})
    )


def _build_postings(lines: DataFrame, max_edits: int) -> DataFrame:
    """Build postings that subdivide each ``group`` by candidate substrings of ``rest``.

    Segment width is derived from the length. The first half of the segments is anchored at the
    start of the string and the second half at the end. Each line indexes its own segments (side
    ``BOTH``) and probes (``LEFT``) for those of lines of equal length or up to ``edits`` shorter.
    Some unchanged segment i has at most i edits before it and ``edits`` - i after it, which bounds
    the shifts to probe.
    """
    length = col("length")
    width = col("width")
    edits = col("edits")
    segment_idx = col("probe.segment")
    shift = col("probe.shift")
    probes = [
        struct(lit(segment).alias("segment"), lit(shift).alias("shift"))
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(shift) <= max_edits - segment
    ]
    candidate_widths = (_segment_width(length - delta, edits) for delta in (0, edits))
    widths = array_distinct(array(*candidate_widths))
    end_anchored = length - (edits + 1 - segment_idx) * width
    start = (
        when(2 * segment_idx <= edits, segment_idx * width).otherwise(end_anchored)
        + shift
    )
    pos = col("at")
    return (
        lines.withColumn("length", F.length("rest"))
        .select("*", posexplode_outer(widths).alias("for_shorter", "width"))
        .withColumn("probe", explode(array(probes)))
        .where(F.abs(shift) <= edits - segment_idx)
        .withColumn("at", start + 1)
        .where(
            (pos >= 1)
            & (pos + width <= length + 1)
            & ((width > 0) | (segment_idx == 0))
        )
        .select(
            xxhash64("group", width, segment_idx, substring("rest", pos, width)).alias(
                "group"
            ),
            when((col("for_shorter") == 0) & (shift == 0), BOTH)
            .otherwise(LEFT)
            .alias("side"),
            overlay("rest", lit(""), pos, width).alias("rest"),
            "edits",
            "hash",
            "line",
            *_LINE_POSITION_COLUMNS,
        )
    )


def _segment_width(length: Column, edits: Column) -> Column:
    """Divide the length evenly, keeping three significant bits so similar lengths share a width."""
    base_width = floor(greatest(length, lit(0)) / (edits + 1)).cast("int")
    step = F.pow(2, greatest(floor(log2(base_width + 0.5)) - 2, lit(0))).cast("int")
    return base_width - base_width % step


def _find_candidate_groups(postings: DataFrame) -> DataFrame:
    """Return the groups that contain an indexed line and at least one different line."""
    is_candidate = (F.min("hash") != F.max("hash")) & (F.max("side") == BOTH)
    return (
        postings.groupBy("group")
        .agg(is_candidate.alias("shared"))
        .where("shared")
        .select("group")
    )


def _split_oversized_groups(
    members: DataFrame, max_edits: int, max_group_size: int, depth: int
) -> DataFrame:
    """Recursively split oversized groups, such as lines generated from one template.

    Near duplicates stay within the edit limit after removing their shared segment and the group's
    common prefix and suffix, so only the remaining, varying text is segmented again.
    """
    rest = col("rest")
    sizes = members.groupBy("group").count()
    oversized, num_oversized = materialize_and_count(
        sizes.where(col("count") > max_group_size).drop("count")
    )
    if not num_oversized:
        return members
    oversized = broadcast_if_small(oversized, num_oversized)
    members_to_split = members.join(oversized, "group", "left_semi")
    affix_lengths = members_to_split.groupBy("group").agg(
        _common_prefix_length(F.min(rest), F.max(rest)).alias("head"),
        _common_prefix_length(F.min(reverse(rest)), F.max(reverse(rest))).alias("tail"),
        F.min(F.length(rest)).alias("shortest"),
    )
    trimmed_length = F.length(rest) - least(col("head") + col("tail"), col("shortest"))
    trimmed = members_to_split.join(
        materialize_for_join(affix_lengths), "group"
    ).withColumn("rest", substring(rest, col("head") + 1, trimmed_length))
    postings = _build_postings(materialize(trimmed), max_edits)
    refined = postings.join(
        materialize_for_join(_find_candidate_groups(postings)), "group", "left_semi"
    )
    if depth > 1:
        refined = _split_oversized_groups(refined, max_edits, max_group_size, depth - 1)
    return members.join(oversized, "group", "left_anti").unionByName(refined)


def _common_prefix_length(left: Column, right: Column) -> Column:
    char_matches = zip_with(
        split(left, ""), split(right, ""), lambda a, b: a.eqNullSafe(b)
    )
    first_mismatch = array_position(array_append(char_matches, False), False).cast(
        "int"
    )
    return least(first_mismatch - 1, F.length(left))


def _find_duplicates_in_tiles(
    max_edits: int, chars_per_edit: int, tiles: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the positions of lines that nearly duplicate an earlier line in the same tile."""
    encoded = tiles["line"].dictionary_encode()
    lines = encoded.dictionary.to_pylist()
    codes = encoded.indices.to_numpy()
    edit_filter = EditDistanceFilter(lines)
    allowed_edits = np.minimum(edit_filter.lengths // chars_per_edit, max_edits)
    rank = np.argsort(
        np.lexsort(
            [tiles[name].to_numpy() for name in reversed(_LINE_POSITION_COLUMNS)]
        )
    )
    is_duplicate = np.zeros(len(lines), bool)
    for a, b in iter_tile_pairs(tiles):
        earlier, later = codes[np.where(rank[a] < rank[b], (a, b), (b, a))]
        limits = np.maximum(allowed_edits[earlier], allowed_edits[later])
        is_candidate = (
            (earlier != later)
            & ~is_duplicate[later]
            & edit_filter.allow(earlier, later, limits)
        )
        earlier = earlier[is_candidate]
        later = later[is_candidate]
        limits = limits[is_candidate]
        is_duplicate[later[edit_filter.confirm(earlier, later, limits)]] = True
    return tiles.select(_LINE_POSITION_COLUMNS).filter(is_duplicate[codes])
