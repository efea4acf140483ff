"""Toxicity cues (lexicons and regex patterns) and functions to count them in texts."""

from collections.abc import Iterable, Iterator, Sequence
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricedesk.llm.batches import TokenizedTexts, count_values, split_words

# Common abusive words by category and language. Slurs are left to the lexicons mined from labels.
LEXICONS = {
    "stupidity": "idiot idiots idiotic moron morons stupid dumb imbecile cretin fool dimwit",
    "contempt": "loser losers pathetic worthless clown clowns jerk creep freak coward",
    "disgust": "disgusting repulsive revolting vile filthy",
    "dehumanising": "scum scumbag trash garbage vermin subhuman parasites",
    "profanity": "fuck fucking fucker shit bullshit asshole bastard bitch dickhead",
    "german": "arschloch dummkopf abschaum vollidiot trottel versager scheiße",
    "spanish": "idiota imbécil estúpido gilipollas pendejo escoria mierda",
    "french": "connard connasse abruti crétin salaud ordure merde",
}

# Patterns for personal attacks, threats and aggressive tone.
PATTERNS = {
    "name_calling": r"(?i)\byou(?: are|'re) (?:such an?|nothing but|a piece of)\b",
    "threat": r"(?i)\b(?:i|we)(?: will|'ll|'m going to) (?:kill|hurt|beat|destroy) you\b",
    "death_wish": r"(?i)\b(?:kill yourself|go to hell|drop dead|hope you die)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|screw you|nobody (?:likes|wants) you)\b",
    "masked_profanity": r"(?i)\b(?:f[*#]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole)",
    "shouting": r"(?:[A-Z]{3,}!* ){3}[A-Z]{3,}!",
}

# A stem is a word prefix. A stem that ends in WORD_END matches only the whole word.
STEM_LENGTHS = range(3, 10)
WORD_END = " "

# Maximum number of count columns for mined stems. Additional stems share them round-robin.
NUM_MINED_COLUMNS = 96

_PUNCTUATION_TO_SPACES = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))
_UNICODE_PUNCTUATION = "«»„“”‘’¡¿…"


def tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words, strip punctuation and append ``WORD_END`` to each word."""
    lowercased = pc.utf8_lower(texts.fill_null("")).cast(pa.string())
    validity, offsets, data = lowercased.buffers()
    cleaned_data = pa.py_buffer(data.to_pybytes().translate(_PUNCTUATION_TO_SPACES))
    words = split_words(
        pa.Array.from_buffers(
            pa.string(), len(texts), [validity, offsets, cleaned_data]
        )
    )
    trimmed = pc.utf8_trim(words.distinct, _UNICODE_PUNCTUATION)
    return words._replace(distinct=pc.binary_join_element_wise(trimmed, "", WORD_END))


def iter_stems(
    words: pa.Array, lengths: Iterable[int] = STEM_LENGTHS
) -> Iterator[pa.Array]:
    """Yield the whole words, then their prefixes of each length (null if a word is too short)."""
    yield words
    word_lengths = pc.utf8_length(words)
    for length in lengths:
        prefixes = pc.utf8_slice_codeunits(words, 0, length)
        yield pc.if_else(pc.greater(word_lengths, length), prefixes, None)


def count_stems(
    words: TokenizedTexts, stems: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text index, stem index and count arrays for the ``stems`` found in each text."""
    stem_array = pa.array(stems, pa.string())
    lengths = {len(stem) for stem in stems if not stem.endswith(WORD_END)}
    hits = []
    for word_stems in iter_stems(words.distinct, lengths):
        stem_ids = pc.index_in(word_stems, stem_array).fill_null(-1).to_numpy()
        positions = np.flatnonzero((stem_ids >= 0)[words.codes])
        hits.append(
            words.rows[positions] * len(stems) + stem_ids[words.codes[positions]]
        )
    keys, counts = count_values(np.concatenate(hits))
    return *np.divmod(keys, max(len(stems), 1)), counts


def count_cues(texts: pa.Array, mined_stems: Sequence[str]) -> np.ndarray:
    """Return one row per text: the word count, then hits per lexicon, pattern and mined column."""
    words = tokenize_normalized(texts)
    entries = [
        (word + WORD_END, lexicon_id)
        for lexicon_id, lexicon in enumerate(LEXICONS.values())
        for word in lexicon.split()
    ]
    lexicon_words, lexicon_ids = zip(*entries, strict=True)
    lexicon_counts = np.zeros((len(texts), len(LEXICONS)), np.int32)
    rows, word_ids, counts = count_stems(words, lexicon_words)
    np.add.at(lexicon_counts, (rows, np.array(lexicon_ids)[word_ids]), counts)
    pattern_counts = [
        pc.count_substring_regex(texts, pattern).fill_null(0)
        for pattern in PATTERNS.values()
    ]
    mined_counts = np.zeros(
        (len(texts), min(len(mined_stems), NUM_MINED_COLUMNS)), np.int32
    )
    rows, stem_ids, counts = count_stems(words, mined_stems)
    np.add.at(mined_counts, (rows, stem_ids % NUM_MINED_COLUMNS), counts)
    word_counts = np.bincount(words.rows, minlength=len(texts))
    return np.column_stack(
        [word_counts, lexicon_counts, *pattern_counts, mined_counts]
    ).astype(np.int32)
