"""Statistical tests of whether strings are drawn uniformly at random from an alphabet.

The tests follow Knuth, The Art of Computer Programming, section 3.3.2. Each returns a p-value: the
probability that a random string would look at least as regular.
"""

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

from pricedesk.llm.batches import count_values

# Alphabets used to encode keys, ordered from smallest to largest.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}

_ALPHABETS = {name: frozenset(alphabet) for name, alphabet in ENCODINGS.items()}


def infer_encoding(token: str) -> str | None:
    """Return the smallest encoding that covers the token. Numbers and plain words return None."""
    is_plain_word = token.isalpha() and (token.isupper() or token[1:].islower())
    if is_plain_word or token.isdigit():
        return None
    return next(
        (name for name, chars in _ALPHABETS.items() if chars.issuperset(token)), None
    )


def randomness_p_values(tokens: Sequence[str], alphabet: str) -> np.ndarray:
    """Combine each token's test p-values with Fisher's method. Low values mean non-random."""
    p_values = np.maximum(list(run_randomness_tests(tokens, alphabet).values()), 1e-300)
    return chi_squared_sf(-2 * np.log(p_values).sum(axis=0), 2 * len(p_values))


def run_randomness_tests(tokens: Sequence[str], alphabet: str) -> dict[str, np.ndarray]:
    """Return each test's p-values. Tokens must have two or more characters, all from ``alphabet``.

    Uniformity is checked with chi-squared tests over individual symbols and over character classes
    (uppercase, lowercase and other). The class test has more power for short tokens.
    """
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    token_indices = np.repeat(np.arange(len(tokens)), lengths)
    translation_table = bytes.maketrans(alphabet.encode(), bytes(range(len(alphabet))))
    symbols = np.frombuffer(
        "".join(tokens).encode().translate(translation_table), np.uint8
    )
    class_labels = [char.isupper() + 2 * char.islower() for char in alphabet]
    _, symbol_to_class, class_sizes = np.unique(
        class_labels, return_inverse=True, return_counts=True
    )
    classes = symbol_to_class[symbols]
    class_counts = np.stack(
        [np.bincount(token_indices, classes == k) for k in range(len(class_sizes))]
    )
    expected = np.outer(class_sizes / len(alphabet), lengths)
    class_statistic = ((class_counts - expected) ** 2 / expected).sum(axis=0)
    return {
        "symbols": _symbol_uniformity_test(
            symbols, token_indices, lengths, len(alphabet)
        ),
        "classes": chi_squared_sf(class_statistic, len(class_sizes) - 1),
        "runs": _runs_test(classes, token_indices, class_counts),
        "serial": _serial_correlation_test(
            symbols, token_indices, lengths, len(alphabet)
        ),
    }


def chi_squared_sf(statistic: np.ndarray, dof: np.ndarray | float) -> np.ndarray:
    """Approximate the chi-squared survival function with the Wilson-Hilferty transformation."""
    variance = 2 / (9 * dof)
    return _normal_sf((np.cbrt(statistic / dof) - 1 + variance) / np.sqrt(variance))


def _normal_sf(z_scores: np.ndarray) -> np.ndarray:
    return (
        np.fromiter(map(math.erfc, z_scores / math.sqrt(2)), float, len(z_scores)) / 2
    )


def _symbol_uniformity_test(
    symbols: np.ndarray,
    token_indices: np.ndarray,
    lengths: np.ndarray,
    alphabet_size: int,
) -> np.ndarray:
    """Run a chi-squared uniformity test on each token's symbol counts.

    Three moments are matched because the statistic is skewed for tokens shorter than the alphabet.
    """
    flat_indices, counts = count_values(token_indices * alphabet_size + symbols)
    statistic = (
        np.bincount(flat_indices // alphabet_size, counts**2) * alphabet_size / lengths
        - lengths
    )
    variance = 2 * (alphabet_size - 1) * (1 - 1 / lengths)
    third_moment = (
        4
        * (alphabet_size - 1)
        * (lengths - 1)
        * (alphabet_size + 2 * lengths - 6.0)
        / lengths**2
    )
    dof = 8 * variance**3 / third_moment**2
    scaled = dof + (statistic - alphabet_size + 1) * np.sqrt(2 * dof / variance)
    return chi_squared_sf(scaled, dof)


def _runs_test(
    classes: np.ndarray, token_indices: np.ndarray, class_counts: np.ndarray
) -> np.ndarray:
    """Run a two-sided Wald-Wolfowitz runs test, generalised to any number of classes."""
    runs = 1 + _sum_adjacent_pairs(classes[1:] != classes[:-1], token_indices)
    n, squares, cubes = ((class_counts**power).sum(axis=0) for power in (1, 2, 3))
    mean = n + 1 - squares / n
    variance = (squares * (squares + n * (n + 1)) - 2 * n * cubes - n**3) / (
        n**2 * (n - 1)
    )
    z_scores = np.abs(runs - mean) / np.sqrt(np.maximum(variance, 1e-9))
    return 2 * _normal_sf(z_scores)


def _serial_correlation_test(
    symbols: np.ndarray,
    token_indices: np.ndarray,
    lengths: np.ndarray,
    alphabet_size: int,
) -> np.ndarray:
    standardized = (symbols - (alphabet_size - 1) / 2) / math.sqrt(
        (alphabet_size**2 - 1) / 12
    )
    products = _sum_adjacent_pairs(standardized[1:] * standardized[:-1], token_indices)
    return 2 * _normal_sf(np.abs(products) / np.sqrt(lengths - 1))


def _sum_adjacent_pairs(
    pair_values: np.ndarray, token_indices: np.ndarray
) -> np.ndarray:
    return np.bincount(
        token_indices[1:], pair_values * (token_indices[1:] == token_indices[:-1])
    )
