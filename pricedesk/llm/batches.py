"""Arrow and NumPy helpers for code that runs inside Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Texts are processed in chunks of about this size to bound memory usage per task.
CHUNK_BYTES = 2 << 20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in input order: ``distinct[codes[i]]`` is in text ``rows[i]``."""

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at two chunks, unless it is already configured.

    A default 64 MB batch of texts uses several times that much off-heap memory per task.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, 2 * CHUNK_BYTES)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. Null texts produce no words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    rows = pc.list_parent_indices(word_lists).to_numpy()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[non_empty], rows[non_empty]
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the last item, is below ``limit``."""
    bounds = find_run_boundaries((np.cumsum(sizes) - sizes) // limit)
    return (slice(start, end) for start, end in pairwise(bounds.tolist()))


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of about ``CHUNK_BYTES`` each, without splitting any text."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), CHUNK_BYTES)


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``CHUNK_BYTES`` of data in ``column``."""
    for batch in batches:
        yield from (batch[chunk] for chunk in iter_text_slices(batch[column]))


def find_run_boundaries(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the end of the last run."""
    num_rows = len(keys[0])
    is_boundary = np.zeros(num_rows + 1, bool)
    is_boundary[[0, num_rows]] = True
    for key in keys:
        is_boundary[1:num_rows] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and their counts."""
    values = np.sort(values)
    bounds = find_run_boundaries(values)
    return values[bounds[:-1]], bounds[1:] - bounds[:-1]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in a flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each list ``values[offsets[i]:offsets[i + 1]]`` as one binary value."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(
    column: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``to_binary`` back into values and offsets."""
    values = np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)
    return values, lengths_to_offsets(
        pc.binary_length(column).to_numpy() // values.itemsize
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values uniformly with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
