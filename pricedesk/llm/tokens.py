"""Batch encoding of texts to token ids."""

from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pricedesk.llm.batches import lengths_to_offsets, concat_ranges, split_words

# The word cache is cleared once it exceeds this many token ids, to bound memory usage.
_MAX_CACHED_IDS = 3_000_000

# Letters guaranteed to remain letters after normalization, and trailing punctuation that is not
# part of a contraction or a special token.
_LETTERS_ONLY_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_TRAILING_PUNCTUATION = '.,;:!?)"%$&*#'

_PROBE_TEXTS = [
    "The cat's  HAT,\tit isn't 42.5% off!\n\nOr (is) it?! ",
    ' naïve Über, STRASSE... é: 漢字。 "a" x*# $5 <|endoftext|>.',
]


class TextEncoder:
    """Encode texts with a ``tokenizers`` model, without special tokens, truncation or padding.

    A model that ignores case and whitespace and splits off trailing punctuation encodes each word
    independently of its context. Such models are detected with probe texts and their ids are cached
    per word, which is many times faster. All other models encode the full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1
        self._forget()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = pa.array(
            [*_PROBE_TEXTS, *added_tokens, *map(str.swapcase, added_tokens)]
        )
        self.by_word = all(
            map(np.array_equal, self._by_words(probes), self._whole(probes))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's token count (zero for null texts)."""
        return self._by_words(texts) if self.by_word else self._whole(texts)

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_ids(self._text_ids(text or "") for text in texts.to_pylist())

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        parts = pc.ascii_split_whitespace(_split_trailing_punctuation(words.distinct))
        distinct_parts = parts.flatten().dictionary_encode()
        cache_indices = self._entries(distinct_parts.dictionary)[
            distinct_parts.indices.to_numpy()
        ]
        part_lengths = self._offsets[cache_indices + 1] - self._offsets[cache_indices]
        word_ids = pa.ListArray.from_arrays(
            lengths_to_offsets(part_lengths)[parts.offsets.to_numpy()].astype(np.int32),
            self._ids[concat_ranges(self._offsets[cache_indices], part_lengths)],
        ).take(words.codes)
        text_offsets = np.searchsorted(words.rows, np.arange(len(texts) + 1))
        return word_ids.flatten().to_numpy(), np.diff(
            word_ids.offsets.to_numpy()[text_offsets]
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct ``words``, encoding and caching any misses."""
        if len(self._ids) > _MAX_CACHED_IDS:
            self._forget()
        words = words.cast(self._known.type)
        hit_positions = pc.index_in(self._known, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[hit_positions.drop_null()] = pc.indices_nonzero(
            hit_positions.is_valid()
        )
        miss_positions = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_positions] = len(self._known) + np.arange(
            len(miss_positions)
        )
        new_words = words.take(miss_positions)
        ids, lengths = _flatten_ids(
            map(self._word_ids, new_words.to_numpy(zero_copy_only=False))
        )
        self._known = pa.concat_arrays([self._known, new_words])
        self._offsets = np.concatenate(
            [self._offsets, len(self._ids) + np.cumsum(lengths)]
        )
        self._ids = np.concatenate([self._ids, ids])
        return cache_indices

    def _word_ids(self, word: str) -> list[int]:
        if word.isascii() and word.isalpha():
            return [token.id for token in self._model.tokenize(word)]
        return self._text_ids(word)

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._model = self._tokenizer.model
        self._known = pa.array([], pa.string())
        self._ids, self._offsets = np.empty(0, np.uint32), np.zeros(1, np.int64)


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """ASCII-lowercase alphabetic words and split off their trailing punctuation.

    For example, ``Yes!!`` becomes ``yes !!``. Other words are unchanged.
    """
    stripped = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    is_alpha = pc.match_substring_regex(stripped, _LETTERS_ONLY_PATTERN)
    has_suffix = pc.and_(is_alpha, pc.not_equal(stripped, words))
    suffixes = [
        word[len(prefix) :]
        for word, prefix in zip(
            words.filter(has_suffix).to_numpy(zero_copy_only=False),
            stripped.filter(has_suffix).to_numpy(zero_copy_only=False),
            strict=True,
        )
    ]
    space = pa.scalar(" ", words.type)
    separated = pc.binary_join_element_wise(
        stripped.filter(has_suffix), pa.array(suffixes, words.type), space
    )
    return pc.if_else(
        is_alpha,
        pc.ascii_lower(pc.replace_with_mask(words, has_suffix, separated)),
        words,
    )


def _flatten_ids(id_lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, lengths = array("I"), array("q")
    for id_list in id_lists:
        ids.extend(id_list)
        lengths.append(len(id_list))
    return np.array(ids, np.uint32), np.array(lengths, np.int64)
