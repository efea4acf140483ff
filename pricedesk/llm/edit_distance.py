"""Bounded Levenshtein distance checks for pairs of lines."""

from os.path import commonprefix
from typing import TypeVar

import numpy as np

from pricedesk.llm.batches import lengths_to_offsets, splitmix64

# Below this many pairs, a vectorized step is slower than one scalar step per pair.
FEW_PAIRS = 32

# The largest limit whose band, plus a carry bit, fits in a signed 64-bit word.
_MAX_EDIT_LIMIT = 30

Bits = TypeVar("Bits", int, np.ndarray)


def is_within_edit_distance(left: str, right: str, limit: int) -> bool:
    """Check if two strings differ by at most ``limit`` insertions, deletions and substitutions.

    Runs Myers's bit-parallel algorithm on the band of 2 * limit + 1 diagonals, after Hyyrö, "A
    Bit-Vector Algorithm for Computing Levenshtein and Damerau Edit Distances" (2003). Distances
    never decrease along a diagonal, so it exits early once the final diagonal exceeds the limit.
    """
    short, long = sorted((left, right), key=len)
    distance = len(long) - len(short)
    start = len(commonprefix([short, long]))
    short = short[start:][::-1]
    long = long[start:][::-1]
    start = len(commonprefix([short, long]))
    short, long = short[start:], long[start:]

    band_mask = (1 << 2 * limit + 1) - 1
    final_diagonal = 1 << limit + distance
    vertical_neg = (1 << limit) - 1
    vertical_pos = band_mask ^ vertical_neg
    for column, char in enumerate(short):
        if distance > limit:
            break
        first_row = max(column - limit, 0)
        rows = enumerate(
            long[first_row : column + limit + 1], first_row - column + limit
        )
        match_mask = sum(1 << bit for bit, row_char in rows if row_char == char)
        diagonal_zero, vertical_pos, vertical_neg = _advance_myers_column(
            match_mask, vertical_pos, vertical_neg, band_mask
        )
        distance += not diagonal_zero & final_diagonal
    return distance <= limit


def _advance_myers_column(
    match_mask: Bits, vertical_pos: Bits, vertical_neg: Bits, band_mask: int
) -> tuple[Bits, ...]:
    """Advance one column, returning the zero diagonal (D0) and vertical (VP, VN) delta vectors."""
    diagonal_zero = (
        (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
        | match_mask
        | vertical_neg
    ) & band_mask
    horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
    horizontal_neg = diagonal_zero & vertical_pos
    return (
        diagonal_zero,
        (horizontal_neg | ~(diagonal_zero >> 1 | horizontal_pos)) & band_mask,
        diagonal_zero >> 1 & horizontal_pos,
    )


class EditDistanceFilter:
    """Cheap lower bounds and exact verification for edit distances between non-empty lines.

    Each line has one 64-bit parity signature for its characters and one for its bigrams.
    An edit flips at most two bits of the first and four of the second.
    """

    def __init__(self, lines: list[str]):
        self.lengths = np.fromiter(map(len, lines), np.int64, len(lines))
        self._lines = lines
        self._starts = starts = lengths_to_offsets(self.lengths)[:-1]
        self._points = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4")
        chars = self._points.astype(np.uint64)
        prev_chars = np.roll(chars, 1)
        prev_chars[starts] = 0
        one, shift_mask = np.uint64(1), np.uint64(63)
        bigram_hashes = splitmix64(prev_chars << np.uint64(32) | chars)
        self._chars = np.bitwise_xor.reduceat(one << (chars & shift_mask), starts)
        self._pairs = np.bitwise_xor.reduceat(
            one << (bigram_hashes & shift_mask), starts
        )

    def allow(
        self, a: np.ndarray, b: np.ndarray, limit: np.ndarray | int
    ) -> np.ndarray:
        """Return False for each pair of line indices that is provably over ``limit`` edits apart."""
        return (
            (np.abs(self.lengths[a] - self.lengths[b]) <= limit)
            & (np.bitwise_count(self._chars[a] ^ self._chars[b]) <= 2 * limit)
            & (np.bitwise_count(self._pairs[a] ^ self._pairs[b]) <= 4 * limit)
        )

    def confirm(self, a: np.ndarray, b: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Run a vectorized ``is_within_edit_distance`` over pairs of line indices.

        Pairs are dropped from the batch once resolved. The last few, often very long lines, fall
        back to the scalar check.
        """
        short, long = np.where(self.lengths[a] <= self.lengths[b], (a, b), (b, a))
        length_diffs = self.lengths[long] - self.lengths[short]
        max_limit = int(limits.max(initial=0))
        is_match = np.zeros(len(a), bool)
        pending = np.flatnonzero(length_diffs <= limits)
        if max_limit <= _MAX_EDIT_LIMIT:
            band_mask = (1 << 2 * max_limit + 1) - 1
            edit_budget = (limits - length_diffs)[pending]
            column = 0
            vertical_neg = np.full(len(pending), (1 << max_limit) - 1)
            vertical_pos = band_mask ^ vertical_neg
            while len(pending) >= FEW_PAIRS:
                match_mask = self._matches(
                    short[pending], long[pending], column, max_limit
                )
                diagonal_zero, vertical_pos, vertical_neg = _advance_myers_column(
                    match_mask, vertical_pos, vertical_neg, band_mask
                )
                edit_budget -= ~diagonal_zero >> max_limit + length_diffs[pending] & 1
                column += 1
                is_finished = self.lengths[short[pending]] == column
                is_match[pending[is_finished & (edit_budget >= 0)]] = True
                active = np.flatnonzero(~is_finished & (edit_budget >= 0))
                pending = pending[active]
                edit_budget = edit_budget[active]
                vertical_pos = vertical_pos[active]
                vertical_neg = vertical_neg[active]
        for pair, limit in zip(pending, limits[pending].tolist(), strict=True):
            is_match[pair] = is_within_edit_distance(
                self._lines[a[pair]], self._lines[b[pair]], limit
            )
        return is_match

    def _matches(
        self, short: np.ndarray, long: np.ndarray, column: int, max_limit: int
    ) -> np.ndarray:
        """Return a bitmask of the band rows where ``long`` matches ``short`` at ``column``."""
        char = self._points[self._starts[short] + column]
        starts = self._starts[long]
        lengths = self.lengths[long]
        return sum(
            ((self._points.take(starts + row, mode="clip") == char) & (row < lengths))
            * (1 << bit)
            for bit, row in enumerate(range(column - max_limit, column + max_limit + 1))
            if row >= 0
        )
