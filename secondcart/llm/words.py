"""Split texts into arrays of word hashes and compute rolling hashes over them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from secondcart.llm.batches import iter_text_chunks

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)

# Kana and the common ideographs. These scripts have no spaces, so each character is a word.
_UNSPACED_SCRIPTS = range(0x3040, 0xA000)


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class KarpRabin:
    """Computes the polynomial hash of any slice of a sequence from two prefix sums."""

    def __init__(self, symbols: np.ndarray):
        powers = np.cumprod(np.full(len(symbols), _BASE, np.uint64))
        self._inverses = np.cumprod(np.full(len(symbols), _INVERSE_BASE, np.uint64))
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(powers * symbols.astype(np.uint64), out=self._sums[1:])

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the signed 64-bit hash of each non-empty slice ``symbols[start:stop]``."""
        shifted = (self._sums[stops] - self._sums[starts]) * self._inverses[starts]
        return splitmix64_finalize(shifted).view(np.int64)


def map_characters(text: str, to_symbol: Callable[[str], int]) -> np.ndarray:
    """Map every character through ``to_symbol``, calling it once per distinct character."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    lookup = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(lookup)
    lookup[distinct_code_points] = [
        to_symbol(chr(point)) for point in distinct_code_points
    ]
    return lookup[code_points]


def verbatim(character: str) -> int:
    """Return a case-sensitive symbol for a character, or 0 (separator) for ASCII whitespace."""
    return 0 if character in " \t\n\v\f\r" else ord(character) or 0x110000


def folded(character: str) -> int:
    """Return a case-folded symbol for a character, or 0 (separator) if it is not alphanumeric."""
    return ord(character.casefold()[0]) if character.isalnum() else 0


class WordBatch(NamedTuple):
    """The words of several texts as flat arrays of hashes, row indices and character offsets."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], to_symbol: Callable[[str], int]) -> WordBatch:
        """Split on characters that ``to_symbol`` maps to 0, and hash each word's symbols."""
        chunk_results = []
        for offset, chunk in iter_text_chunks("\n".join(texts)):
            symbols = map_characters(f" {chunk} ", to_symbol)
            in_word = symbols != 0
            is_unspaced = (symbols >= _UNSPACED_SCRIPTS.start) & (
                symbols < _UNSPACED_SCRIPTS.stop
            )
            can_join = in_word & ~is_unspaced
            is_boundary = ~(can_join[:-1] & can_join[1:])
            starts = np.flatnonzero(is_boundary & in_word[1:])
            stops = np.flatnonzero(is_boundary & in_word[:-1])
            hashes = KarpRabin(symbols[1:]).of(starts, stops)
            chunk_results.append((hashes, starts + offset, stops + offset))
        hashes, starts, stops = map(np.concatenate, zip(*chunk_results))
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        rows = np.searchsorted(text_starts, starts, side="right") - 1
        return cls(hashes, rows, starts - text_starts[rows], stops - text_starts[rows])

    def run_starts(self, length: int) -> np.ndarray:
        """Return the start index of every ``length``-word window that lies within a single text."""
        last_rows = self.rows[length - 1 :]
        return np.flatnonzero(self.rows[: len(last_rows)] == last_rows)

    def positions(self, word_idx: np.ndarray) -> np.ndarray:
        """Convert batch-level word indices to zero-based positions within each word's text."""
        return (word_idx - np.searchsorted(self.rows, self.rows[word_idx])).astype(
            np.int32
        )


def coverage_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each run of consecutive true values in ``mask``."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]
