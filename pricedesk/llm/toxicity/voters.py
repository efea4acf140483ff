"""Labelling functions: simple rules over cue counts that vote toxic or clean, or abstain."""

import numpy as np

from pricedesk.llm.toxicity.cues import LEXICONS, PATTERNS

_NUM_MINED_LEXICONS = 3

# Whether each labelling function votes toxic (True) or clean (False) when it does not abstain.
VOTES_TOXIC = {
    **dict.fromkeys(LEXICONS, True),
    **dict.fromkeys(PATTERNS, True),
    **{f"mined_{i}": True for i in range(_NUM_MINED_LEXICONS)},
    "repeated_abuse": True,
    "dense_abuse": True,
    "hardly_any_abuse": False,
}

# Thresholds on the fraction of abusive words: significant from DENSE up, negligible below SPARSE.
DENSE, SPARSE = 1 / 200, 1 / 1000


def count_abusive_words(cue_counts: np.ndarray) -> np.ndarray:
    """Return the total hits across built-in and mined lexicons for each row of cue counts."""
    _, lexicon_counts, _, mined_counts = _split_cue_counts(cue_counts)
    return lexicon_counts.sum(axis=1) + mined_counts.sum(axis=1)


def votes(cue_counts: np.ndarray) -> np.ndarray:
    """Return a boolean matrix of which labelling functions in ``VOTES_TOXIC`` vote on each row."""
    word_counts, lexicon_counts, pattern_counts, mined_counts = _split_cue_counts(
        cue_counts
    )
    abuse_counts = count_abusive_words(cue_counts)
    density = abuse_counts / np.maximum(word_counts.ravel(), 1)
    mined_votes = [
        mined_counts[:, i::_NUM_MINED_LEXICONS].any(axis=1)
        for i in range(_NUM_MINED_LEXICONS)
    ]
    return np.column_stack(
        [
            lexicon_counts > 0,
            pattern_counts > 0,
            *mined_votes,
            abuse_counts > 1,
            density >= DENSE,
            density < SPARSE,
        ]
    )


def pack_votes(vote_matrix: np.ndarray) -> np.ndarray:
    """Encode each row of votes as an integer bitmask."""
    return vote_matrix @ (1 << np.arange(len(VOTES_TOXIC)))


def unpack_votes(bitmasks: np.ndarray) -> np.ndarray:
    """Decode the bitmasks from ``pack_votes`` into a boolean vote matrix."""
    return (bitmasks[:, None] >> np.arange(len(VOTES_TOXIC)) & 1).astype(bool)


def _split_cue_counts(cue_counts: np.ndarray) -> list[np.ndarray]:
    return np.split(cue_counts, np.cumsum([1, len(LEXICONS), len(PATTERNS)]), axis=1)
