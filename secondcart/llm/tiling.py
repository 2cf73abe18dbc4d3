"""Running Karp-Rabin greedy string tiling (Wise, 1993), for one pair of word sequences."""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from secondcart.llm.words import KarpRabin, find_true_runs


class Tile(NamedTuple):
    """A match of ``length`` words, with its start offsets in the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


class _MarkedSequence:
    """A word sequence with a mask of its unmarked words, those not yet covered by a tile."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.free = np.ones(len(words), bool)
        self._hashes = KarpRabin(words)

    def free_runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and hash of every run of ``length`` unmarked words."""
        marked_counts = np.append(0, np.cumsum(~self.free))
        starts = np.flatnonzero(
            marked_counts[length:]
            == marked_counts[: max(len(marked_counts) - length, 0)]
        )
        return starts, self._hashes.of(starts, starts + length)


def find_greedy_tiles(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Find tiles by repeatedly marking the longest match of at least ``min_match`` unmarked words.

    Ties are broken by the lowest offset in the pattern, then in the text. The search length starts
    at the shorter sequence's length and is halved each pass, so long matches are marked before
    short ones are searched for.
    """
    pattern_seq = _MarkedSequence(pattern)
    text_seq = _MarkedSequence(text)
    tiles = []
    search_length = min(len(pattern), len(text))
    while search_length >= min_match and pattern_seq.free.any():
        queue = [
            (-length, pattern_pos, text_pos)
            for pattern_pos, text_pos, length in _find_maximal_matches(
                pattern_seq, text_seq, search_length
            )
        ]
        heapq.heapify(queue)
        while queue and pattern_seq.free.any():
            neg_length, pattern_pos, text_pos = heapq.heappop(queue)
            pattern_span = slice(pattern_pos, pattern_pos - neg_length)
            text_span = slice(text_pos, text_pos - neg_length)
            unmarked = pattern_seq.free[pattern_span] & text_seq.free[text_span]
            if unmarked.all():
                pattern_seq.free[pattern_span] = text_seq.free[text_span] = False
                tiles.append(Tile(pattern_pos, text_pos, -neg_length))
                continue
            for start, stop in np.column_stack(find_true_runs(unmarked)).tolist():
                if stop - start >= search_length:
                    heapq.heappush(
                        queue, (start - stop, pattern_pos + start, text_pos + start)
                    )
        search_length = (
            max(search_length // 2, min_match) if search_length > min_match else 0
        )
    return tiles


def _find_maximal_matches(
    pattern_seq: _MarkedSequence, text_seq: _MarkedSequence, search_length: int
) -> Iterator[Tile]:
    """Yield matches of at least ``search_length`` unmarked words that cannot be extended."""
    positions_by_hash = defaultdict(list)
    for pattern_pos, run_hash in zip(
        *(array.tolist() for array in pattern_seq.free_runs(search_length))
    ):
        positions_by_hash[run_hash].append(pattern_pos)
    starts, hashes = text_seq.free_runs(search_length)
    hits = np.isin(hashes, np.array(list(positions_by_hash), np.int64))

    match_end_by_diagonal = {}
    for text_pos, run_hash in zip(starts[hits].tolist(), hashes[hits].tolist()):
        for pattern_pos in positions_by_hash[run_hash]:
            if text_pos < match_end_by_diagonal.get(text_pos - pattern_pos, 0):
                continue
            max_length = min(
                len(pattern_seq.words) - pattern_pos, len(text_seq.words) - text_pos
            )
            pattern_span = slice(pattern_pos, pattern_pos + max_length)
            text_span = slice(text_pos, text_pos + max_length)
            equal = (
                (pattern_seq.words[pattern_span] == text_seq.words[text_span])
                & pattern_seq.free[pattern_span]
                & text_seq.free[text_span]
            )
            length = max_length if equal.all() else int(equal.argmin())
            match_end_by_diagonal[text_pos - pattern_pos] = text_pos + length
            if length >= search_length:
                yield Tile(pattern_pos, text_pos, length)
