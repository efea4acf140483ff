"""Character bigram model of a corpus's ordinary tokens, to distinguish short identifiers from keys.

An identifier such as ``maxRetryCountInDB`` is too short for any uniformity test to reject, but its
bigrams resemble those of the many longer identifiers that the tests do reject. If a token is k
times more likely under the bigram model than by chance, then 1 / k is itself a valid p-value, since
random tokens reach that likelihood ratio with probability at most 1 / k.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pricedesk.llm.batches import count_values, from_binary, rechunk_batches
from pricedesk.llm.randomness import ENCODINGS

_BIGRAM_TABLE_SHAPE = len(ENCODINGS), 128, 128

# Pseudocount per bigram used to smooth each encoding's counts, distributed according to the
# case-insensitive counts of all encodings. A corpus without ordinary tokens gives zero log odds.
_PRIOR_COUNT = 1.0


def fit_bigram_log_odds(ordinary_tokens: DataFrame) -> np.ndarray:
    """Fit the log2 odds of an ordinary versus a random token for each encoding and bigram.

    ``ordinary_tokens`` must contain distinct rows of ``encoding`` and ``token``.
    """

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, "token"):
            _, flat_indices = _pairs(chunk["encoding"], chunk["token"])
            yield pa.record_batch(list(count_values(flat_indices)), ["cell", "count"])

    counts_df = (
        ordinary_tokens.mapInArrow(count_bigrams, "cell long, count long")
        .groupBy("cell")
        .sum("count")
    )
    flat_indices, totals = (column.to_numpy() for column in counts_df.toArrow().columns)
    counts = np.zeros(_BIGRAM_TABLE_SHAPE)
    log_odds = np.zeros(_BIGRAM_TABLE_SHAPE, np.float32)
    counts.flat[flat_indices] = totals
    to_lowercase = np.frombuffer(bytes(range(128)).lower(), np.uint8)
    pooled_counts = np.full(_BIGRAM_TABLE_SHAPE[1:], _PRIOR_COUNT)
    np.add.at(pooled_counts, np.ix_(to_lowercase, to_lowercase), counts.sum(axis=0))
    for encoding_index, alphabet in enumerate(ENCODINGS.values()):
        char_codes = list(alphabet.encode())
        selector = (encoding_index, *np.ix_(char_codes, char_codes))
        lower_codes = to_lowercase[char_codes]
        prior = _ratio_to_uniform(
            pooled_counts[np.ix_(lower_codes, lower_codes)]
            / np.bincount(lower_codes)[lower_codes]
        )
        log_odds[selector] = np.log2(
            _ratio_to_uniform(counts[selector] + _PRIOR_COUNT * prior)
        )
    return log_odds


def score_token_log_odds(
    log_odds: np.ndarray, encodings: pa.Array, tokens: pa.Array
) -> np.ndarray:
    """Return each token's log2 likelihood ratio of being ordinary rather than random."""
    token_indices, flat_indices = _pairs(encodings, tokens)
    return np.bincount(token_indices, log_odds.flat[flat_indices], len(tokens))


def _ratio_to_uniform(counts: np.ndarray) -> np.ndarray:
    return counts / counts.mean(axis=1, keepdims=True)


def _pairs(encodings: pa.Array, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each bigram's token index and its flat index in a ``_BIGRAM_TABLE_SHAPE`` table."""
    char_codes, offsets = from_binary(tokens.cast(pa.binary()), np.uint8)
    token_indices = np.repeat(np.arange(len(tokens)), np.diff(offsets))
    starts = np.flatnonzero(token_indices[1:] == token_indices[:-1])
    encoding_indices = pc.index_in(encodings, pa.array(ENCODINGS.keys())).to_numpy()[
        token_indices[starts]
    ]
    flat_indices = np.ravel_multi_index(
        (encoding_indices, char_codes[starts], char_codes[starts + 1]),
        _BIGRAM_TABLE_SHAPE,
    )
    return token_indices[starts], flat_indices
