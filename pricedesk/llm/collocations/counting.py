"""Exact counts of frequent phrases of every length, using a single external sort.

Each word of the corpus starts one *window*: that word and the next few words of its segment. A
phrase's count is the number of windows it is a prefix of, and those windows are contiguous once
sorted. Windows are range-partitioned, so a frequent word or passage is spread over many tasks.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    size,
    split,
    url_decode,
    url_encode,
)

from pricedesk.llm.batches import (
    CHUNK_BYTES,
    from_binary,
    rechunk_batches,
    limit_arrow_batches,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)
from pricedesk.llm.collocations.borders import compute_range_boundaries
from pricedesk.llm.tables import text_or_empty

# Phrases never cross a segment delimiter. Word delimiters only separate words.
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_DELIMITERS = b" \t"

UNKNOWN_LANGUAGE = "und"

_IS_SEGMENT_DELIMITER = np.isin(np.arange(256), list(SEGMENT_DELIMITERS))
_IS_WORD_BYTE = ~np.isin(np.arange(256), list(SEGMENT_DELIMITERS + WORD_DELIMITERS))


def phrase_counts(docs: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """Return ``lang``, ``words`` and ``count`` for phrases occurring at least ``min_count`` times.

    Phrases have up to ``max_words`` words, with ASCII letters lowercased. The empty phrase holds
    its language's total word count. Every subphrase of a returned phrase is thus also returned.
    """
    tokens = split("window", " ")
    return (
        build_sorted_windows(docs, max_words)
        .mapInArrow(partial(_count_prefixes, min_count), "window string, count long")
        .groupBy("window")
        .agg(F.sum("count").alias("count"))
        .where(col("count") >= min_count)
        .select(
            url_decode(tokens[0]).alias("lang"),
            F.slice(tokens, 2, size(tokens) - 2).alias("words"),
            "count",
        )
    )


def build_sorted_windows(docs: DataFrame, max_words: int) -> DataFrame:
    """Return each ``window`` and its ``count`` per batch of texts, range-partitioned and sorted."""
    limit_arrow_batches(docs.sparkSession)
    # A window is encoded as its language and its words, each followed by one space.
    lang_prefix = concat(url_encode(coalesce("lang", lit(UNKNOWN_LANGUAGE))), lit(" "))
    texts = docs.select(
        lang_prefix.alias("head"), concat(text_or_empty(), lit(".")).alias("text")
    )
    borders = compute_range_boundaries(
        texts, SEGMENT_DELIMITERS.decode(), WORD_DELIMITERS.decode()
    )
    count_windows = partial(_count_windows, max_words, borders)
    return (
        texts.mapInArrow(count_windows, "window string, count long, range int")
        .repartitionById(len(borders) + 1, "range")
        .drop("range")
        .sortWithinPartitions("window")
    )


def _count_windows(
    max_words: int, borders: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's window counts as a sorted run, so Spark only has to merge the runs."""
    for docs in rechunk_batches(batches):
        words, doc_indices, words_remaining = _tokenize_segments(
            pc.ascii_lower(docs["text"])
        )
        sizes = np.minimum(words_remaining, max_words) + 1
        offsets = lengths_to_offsets(sizes)
        token_indices = concat_ranges(np.arange(len(words)) - 1, sizes)
        token_indices[offsets[:-1]] = len(words) + doc_indices
        tokens = pa.concat_arrays([words, docs["head"].cast(pa.binary())]).take(
            token_indices
        )
        windows = pc.binary_join(pa.LargeListArray.from_arrays(offsets, tokens), b"")
        distinct, counts = windows.value_counts().flatten()
        window_counts = pa.record_batch(
            {"window": distinct.view(pa.string()), "count": counts}
        )
        # Sort boundaries with the windows: a window's partition ID is the number that precede it.
        order = pc.sort_indices(pa.concat_arrays([distinct, borders])).to_numpy()
        is_boundary = order >= len(distinct)
        partition_ids = np.cumsum(is_boundary, dtype=np.int32)[~is_boundary]
        yield window_counts.take(order[~is_boundary]).append_column(
            "range", pa.array(partition_ids)
        )


def _tokenize_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return each space-terminated word, its text's row index and the words left in its segment.

    That count includes the word itself. Every text must end with a segment delimiter.
    """
    text_bytes, text_starts = from_binary(texts.cast(pa.large_binary()), np.uint8)
    in_word = _IS_WORD_BYTE[text_bytes]
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    spaced_bytes = text_bytes.copy()
    spaced_bytes[ends], in_word[ends] = ord(" "), True
    words = to_binary(spaced_bytes[in_word], lengths_to_offsets(ends - starts + 1))
    doc_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, text_starts))
    )
    segment_ends = np.searchsorted(
        starts, np.flatnonzero(_IS_SEGMENT_DELIMITER[text_bytes])
    )
    segment_end_per_word = np.repeat(segment_ends, np.diff(segment_ends, prepend=0))
    return words, doc_indices, segment_end_per_word - np.arange(len(starts))


def _count_prefixes(
    min_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the prefixes of sorted windows that are frequent in a batch or may span batches."""
    for batch in _coalesce_batches(batches):
        token_lists = pc.split_pattern(batch["window"].cast(pa.string()), " ")
        tokens = token_lists.values
        offsets = token_lists.offsets.to_numpy()
        sizes = np.diff(offsets) - 1
        counts = batch["count"].to_numpy()
        rows = np.arange(len(batch))
        group_ids = np.zeros(len(batch), np.int64)
        depth = 0
        while len(rows):
            token = tokens.take(offsets[rows] + depth)
            token_changed = pc.not_equal(token[1:], token[:-1]).to_numpy(
                zero_copy_only=False
            )
            is_group_start = np.append(
                True, token_changed | (group_ids[1:] != group_ids[:-1])
            )
            group_ids = np.cumsum(is_group_start) - 1
            depth = depth + 1
            totals = np.add.reduceat(counts[rows], np.flatnonzero(is_group_start))
            is_candidate = totals >= min_count
            is_candidate[group_ids[(rows == 0) | (rows == len(batch) - 1)]] = True
            prefixes = pc.list_slice(
                token_lists.take(rows[is_group_start][is_candidate]), 0, depth
            )
            encoded = pc.binary_join_element_wise(
                pc.binary_join(prefixes, " "), "", " "
            )
            yield pa.record_batch({"window": encoded, "count": totals[is_candidate]})
            can_extend = is_candidate[group_ids] & (sizes[rows] > depth)
            rows = rows[can_extend]
            group_ids = group_ids[can_extend]


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``CHUNK_BYTES``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
