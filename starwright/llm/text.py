"""Batch text encoding into one code point array, with 64-bit hashes of words and word n-grams."""

import sys
from collections.abc import Iterable, Sequence
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np

SPACE = ord(" ")

# Spaces before each text, so character n-grams up to length PADDING_WIDTH + 1 never span two texts.
PADDING_WIDTH = 4

_HASH_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Word hashes and offsets for a batch. Text `i` contains words `bounds[i]:bounds[i + 1]`."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class Characters(NamedTuple):
    """Code points of a batch of space-padded texts, with each text's start and end offsets."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def words(self) -> Words:
        """Split the texts on spaces and hash each word."""
        is_word_char = self.codes != SPACE
        transitions = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        starts, ends = transitions[::2], transitions[1::2]
        bounds = np.append(np.searchsorted(starts, self.starts), len(starts))
        return Words(self.span_hashes(starts, ends), starts, ends, bounds)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent hash of each span's characters."""
        powers, inverses = _hash_base_powers(max(len(self.codes).bit_length(), 19))
        prefix_sums = np.cumsum(powers[: len(self.codes)] * self.codes)
        return mix64(
            (prefix_sums[ends - 1] - prefix_sums[starts - 1]) * inverses[starts]
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-character `values` for each text, including one trailing space."""
        offsets = np.column_stack([self.starts, self.ends + 1]).ravel()
        return np.add.reduceat(values, offsets, dtype=np.float64)[::2]


def encode_characters(
    texts: Sequence[str], translation_table: np.ndarray
) -> Characters:
    """Encode texts as one padded array, mapping each code point through `translation_table`."""
    joined = (" " * PADDING_WIDTH).join(["", *texts, ""])
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(lengths + PADDING_WIDTH)
    codes = translation_table.take(np.frombuffer(joined.encode("utf-32-le"), "<u4"))
    return Characters(codes, ends - lengths, ends)


@cache
def spelling(keep: str, lower: bool = True) -> np.ndarray:
    """Build a translation table that maps characters outside the `keep` class to a space.

    `keep` is one of 'letters', 'alphanumerics' or 'visible'.
    """
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    chars = codes.view("U1")
    keep_mask = {
        "letters": np.char.isalpha,
        "alphanumerics": np.char.isalnum,
        "visible": lambda chars: ~np.char.isspace(chars),
    }[keep](chars)
    table = np.where(keep_mask, codes, np.uint32(SPACE))
    if lower:
        uppercase_codes = np.flatnonzero(keep_mask & np.char.istitle(chars))
        table[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return table


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` consecutive values."""
    combined = np.zeros(max(len(hashes) - window_size + 1, 0), np.uint64)
    for offset in range(window_size):
        combined *= np.uint64(_HASH_BASE)
        combined += hashes[offset : offset + len(combined)]
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def count_values(arrays: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit values across `arrays`, as signed integers, and their counts."""
    partial_counts = [
        np.unique(array.view(np.int64), return_counts=True) for array in arrays
    ]
    values, counts = np.concatenate(
        [np.empty((2, 0), np.int64), *partial_counts], axis=1
    )
    values, inverse_indices = np.unique(values, return_inverse=True)
    return values, np.bincount(inverse_indices, counts, len(values)).astype(np.int64)


@lru_cache(maxsize=1)
def _hash_base_powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    bases = _HASH_BASE, pow(_HASH_BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.full(1 << bits, base, np.uint64)) for base in bases)
