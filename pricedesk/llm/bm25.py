"""An inverted index over one shard of a corpus, scored by BM25 with corpus-wide statistics."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from pricedesk.llm.batches import (
    count_values,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
)

# Standard BM25 parameters: term frequency saturation and document length normalization.
K1, B = 1.2, 0.75

# Terms that occur in more than this fraction of the documents are stored as a dense row of weights,
# which is much faster to sum than a posting list.
_DENSE_TERM_FRACTION = 1 / 8

_TERM_BATCH_SIZE = 100_000


class TermStatistics(NamedTuple):
    """Each term's inverse document frequency, and the mean number of terms in a document."""

    idf: np.ndarray
    mean_length: float

    @classmethod
    def from_counts(
        cls, doc_freqs: np.ndarray, num_docs: int, num_terms: int
    ) -> "TermStatistics":
        """Build the statistics from per-term document frequencies and corpus totals."""
        idf = np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5))
        return cls(idf.astype(np.float32), num_terms / max(num_docs, 1))


def compute_term_frequencies(
    terms: np.ndarray, offsets: np.ndarray, vocabulary_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return document, term and frequency arrays, sorted by distinct (document, term) pair."""
    num_docs = len(offsets) - 1
    bits = vocabulary_size.bit_length()
    dtype = np.promote_types(np.uint32, np.min_scalar_type(num_docs << bits))
    keys = np.repeat(np.arange(num_docs, dtype=dtype) << bits, np.diff(offsets)) | terms
    keys, frequencies = count_values(keys)
    return (
        (keys >> bits).astype(np.int32),
        (keys % (1 << bits)).astype(terms.dtype),
        frequencies,
    )


def _iter_bm25_weights(
    terms: np.ndarray, offsets: np.ndarray, stats: TermStatistics
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield document, term and BM25 weight arrays for each batch of documents."""
    lengths = np.diff(offsets)
    length_norm = K1 * (1 - B + B * lengths / stats.mean_length)
    for batch in slice_by_size(lengths, _TERM_BATCH_SIZE):
        bounds = offsets[batch.start : batch.stop + 1]
        doc_ids, term_ids, counts = compute_term_frequencies(
            terms[bounds[0] : bounds[-1]], bounds, len(stats.idf)
        )
        doc_ids += batch.start
        saturation = counts * (K1 + 1) / (counts + length_norm[doc_ids])
        yield doc_ids, term_ids, (stats.idf[term_ids] * saturation).astype(np.float32)


class Bm25Index:
    """Inverted index in which document ``i`` is ``terms[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, terms: np.ndarray, offsets: np.ndarray, stats: TermStatistics):
        self.size = len(offsets) - 1
        self._terms, self._offsets = terms, offsets
        batches = list(_iter_bm25_weights(terms, offsets, stats))
        doc_freqs = sum(
            np.bincount(term_ids, minlength=len(stats.idf))
            for _, term_ids, _ in batches
        )
        is_frequent = doc_freqs > _DENSE_TERM_FRACTION * self.size
        self._dense_row = np.where(
            is_frequent, np.cumsum(is_frequent, dtype=np.int32) - 1, -1
        )
        self._dense = np.zeros((is_frequent.sum(), self.size), np.float32)
        for i, (doc_ids, term_ids, weights) in enumerate(batches):
            is_dense = is_frequent[term_ids]
            self._dense[self._dense_row[term_ids[is_dense]], doc_ids[is_dense]] = (
                weights[is_dense]
            )
            batches[i] = doc_ids[~is_dense], term_ids[~is_dense], weights[~is_dense]
        doc_ids, term_ids, weights = map(np.concatenate, zip(*batches, strict=True))
        term_order = np.argsort(term_ids, kind="stable")
        self._posted = doc_ids[term_order]
        self._posted_weights = weights[term_order]
        self._posting_counts = doc_freqs * ~is_frequent
        self._posting_starts = lengths_to_offsets(self._posting_counts)

    def scores_like(self, doc_id: int) -> np.ndarray:
        """Score every document, using the distinct terms of document ``doc_id`` as the query."""
        terms, _ = count_values(self._terms[slice(*self._offsets[doc_id : doc_id + 2])])
        postings = concat_ranges(
            self._posting_starts[terms], self._posting_counts[terms]
        )
        sparse_scores = np.bincount(
            self._posted[postings], self._posted_weights[postings], self.size
        )
        dense_rows = self._dense_row[terms]
        return sparse_scores + self._dense[dense_rows[dense_rows >= 0]].sum(axis=0)
