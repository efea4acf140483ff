"""Convert texts to sets of hashed word shingles."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pricedesk.llm.batches import concat_ranges, splitmix64, split_words

SHINGLE_WORDS = 5

_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


class ShingleSets(NamedTuple):
    """Shingle hashes per text. Text i has ``hashes[offsets[i]:offsets[i + 1]]``, sorted ascending."""

    hashes: np.ndarray
    offsets: np.ndarray


def compute_shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> ShingleSets:
    """Compute 64-bit hashes of each text's distinct ``width``-word shingles, ASCII-lowercased.

    A text shorter than ``width`` yields one shingle of all its words. Null or blank texts yield none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Zero-pad each text to complete short shingles and stop them from crossing into the next text.
    padded = np.zeros(len(words.codes) + len(texts) * width, np.uint64)
    padded[np.arange(len(words.codes)) + words.rows * width] = word_hashes[words.codes]
    word_counts = np.bincount(words.rows, minlength=len(texts))
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = concat_ranges(
        np.cumsum(word_counts + width) - word_counts - width, shingle_counts
    )
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        hashes = hashes * _HASH_MULTIPLIER + padded[starts + offset]
    return _deduplicate_shingles(splitmix64(hashes), shingle_counts)


def _deduplicate_shingles(hashes: np.ndarray, counts: np.ndarray) -> ShingleSets:
    for start, end in pairwise([0, *np.cumsum(counts).tolist()]):
        hashes[start:end].sort()
    rows = np.repeat(np.arange(len(counts)), counts)
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return ShingleSets(
        hashes[is_first], np.searchsorted(rows[is_first], np.arange(len(counts) + 1))
    )
