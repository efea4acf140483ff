"""Feature hashing of texts into counts of word features and shape features.

Word features capture a text's topic. Shape features capture its structure: each word's pattern of
letters, digits and punctuation, word repetition, and the lengths of words and of the whole text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pricedesk.llm.batches import TokenizedTexts, split_words, iter_text_slices

NUM_WORD_FEATURES = 3072
NUM_SHAPE_FEATURES = 1024
NUM_FEATURES = NUM_WORD_FEATURES + NUM_SHAPE_FEATURES

# Maximum number of rows in a dense block of counts.
BLOCK_ROWS = 256

# Symbols that replace runs of uppercase letters, other letters and digits in a word shape.
_WORD_SHAPE_SYMBOLS = {r"\p{Lu}+": "A", r"[\p{Ll}\p{Lo}\p{M}]+": "a", r"\p{N}+": "0"}

# The first shape features are size buckets for word length, repeat distance and text length.
_NUM_SIZE_BUCKETS = 16
_WORD_SIZE, _REPEAT_DISTANCE, _TEXT_SIZE, _PATTERNS = (
    NUM_WORD_FEATURES + _NUM_SIZE_BUCKETS * np.arange(4)
)


def iter_term_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield blocks with one row of ``NUM_FEATURES`` counts per text, treating nulls as empty."""
    for chunk in iter_text_slices(texts):
        num_texts = chunk.stop - chunk.start
        words = split_words(texts[chunk])
        flat_indices = (
            _extract_word_features(words) + words.rows[:, None] * NUM_FEATURES
        )
        length_features = _TEXT_SIZE + _log2_bucket(
            np.bincount(words.rows, minlength=num_texts)
        )
        for start in range(0, num_texts, BLOCK_ROWS):
            num_rows = min(BLOCK_ROWS, num_texts - start)
            block_indices = (
                flat_indices[
                    slice(*np.searchsorted(words.rows, [start, start + num_rows]))
                ]
                - start * NUM_FEATURES
            )
            block = np.bincount(
                block_indices.ravel(), minlength=num_rows * NUM_FEATURES
            ).reshape(num_rows, NUM_FEATURES)
            block[np.arange(num_rows), length_features[start : start + num_rows]] = 1
            yield block


def apply_tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return TF-IDF vectors with the word and shape features L2-normalised separately."""
    vectors = counts * idf
    return np.hstack(
        [
            normalize_rows(vectors[:, :NUM_WORD_FEATURES]),
            normalize_rows(vectors[:, NUM_WORD_FEATURES:]),
        ]
    )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. Rows within rounding error of zero are set to zero."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.where(norms > 1e-9, norms, np.inf)[:, None]


def _extract_word_features(words: TokenizedTexts) -> np.ndarray:
    """Return four feature indices per word: lowercase form, shape, length and repeat distance."""
    shapes = words.distinct
    for pattern, symbol in _WORD_SHAPE_SYMBOLS.items():
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    shapes = shapes.dictionary_encode()
    shape_features = _PATTERNS + _hashed(shapes.dictionary, NUM_FEATURES - _PATTERNS)
    vocabulary_features = np.column_stack(
        [
            _hashed(pc.utf8_lower(words.distinct), NUM_WORD_FEATURES),
            shape_features[shapes.indices.to_numpy()],
            _WORD_SIZE + _log2_bucket(pc.utf8_length(words.distinct).to_numpy()),
        ]
    )
    repeat_features = _REPEAT_DISTANCE + _log2_bucket(_repeat_distances(words))
    return np.column_stack([vocabulary_features[words.codes], repeat_features])


def _repeat_distances(words: TokenizedTexts) -> np.ndarray:
    """Return the distance in words to each word's previous occurrence in its text, or 0 if none."""
    num_words = len(words.codes)
    codes, positions = np.divmod(
        np.sort(words.codes * np.int64(num_words) + np.arange(num_words)), num_words
    )
    rows = words.rows[positions]
    distances = np.zeros(num_words, np.int64)
    distances[positions[1:]] = np.diff(positions) * (
        (codes[1:] == codes[:-1]) & (rows[1:] == rows[:-1])
    )
    return distances


def _log2_bucket(sizes: np.ndarray) -> np.ndarray:
    """Bucket sizes by powers of two: 0 -> 0, 1 -> 1, 2-3 -> 2, and so on up to the last bucket."""
    return np.minimum(np.frexp(sizes)[1], _NUM_SIZE_BUCKETS - 1)


def _hashed(values: pa.Array, num_buckets: int) -> np.ndarray:
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return (
        np.fromiter(map(xxhash.xxh32_intdigest, encoded), np.int64, len(encoded))
        % num_buckets
    )
