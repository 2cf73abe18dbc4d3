"""Arrow batch functions run by the tasks of :mod:`secondcart.llm.repeated_passages`."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from secondcart.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    to_list_array,
    iter_text_batches,
)
from secondcart.llm.words import (
    KarpRabin,
    WordBatch,
    coverage_mask,
    find_true_runs,
    verbatim,
)

Batches = Iterator[pa.RecordBatch]

_WINDOWS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class SparseSuffixes:
    """Samples and compares the suffixes at the minimisers of ``min_words``-word windows."""

    min_words: int
    prefix_words: int

    @property
    def reach(self) -> int:
        """Number of words in a window outside its minimiser's prefix."""
        return self.min_words - self.prefix_words

    def prefixes(self, batches: Batches) -> Batches:
        """Yield the prefix hashes of each text's minimisers."""
        for batch, texts in iter_text_batches(batches):
            words = WordBatch.of(texts, verbatim)
            suffix_starts, prefixes, _, _ = self._minimisers(words)
            prefix_lists = to_list_array(
                prefixes, words.rows[suffix_starts], len(texts)
            )
            yield pa.record_batch({"key": batch["key"], "prefixes": prefix_lists})

    def with_context(self, batches: Batches) -> Batches:
        """Yield the ``wanted`` suffixes with the context words on each side of their prefixes.

        Context words are stored nearest first, as non-zero 32-bit hashes. Positions outside the
        suffix's own windows are padded with 0.
        """
        offsets = np.arange(self.reach)
        for batch, texts in iter_text_batches(batches):
            words = WordBatch.of(texts, verbatim)
            wanted = batch["wanted"].flatten()
            minimisers, hashes32 = (
                self._minimisers(words),
                words.hashes.astype(np.uint32) | 1,
            )
            wanted_idx = (
                pc.index_in(minimisers[1], wanted.field("prefix"))
                .fill_null(-1)
                .to_numpy()
            )
            matches = np.flatnonzero(wanted_idx >= 0)
            for chunk in np.array_split(
                matches, len(matches) // _WINDOWS_PER_BATCH + 1
            ):
                suffix_starts, prefixes, first, last = (
                    values[chunk] for values in minimisers
                )
                left = suffix_starts[:, None] - 1 - offsets
                right = suffix_starts[:, None] + self.prefix_words + offsets
                before = hashes32.take(left, mode="clip") * (left >= first[:, None])
                after = hashes32.take(right, mode="clip") * (
                    right < last[:, None] + self.min_words
                )
                bounds = np.arange(len(chunk) + 1) * self.reach
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(words.rows[suffix_starts]),
                        "prefix": prefixes,
                        "occurrences": wanted.field("occurrences").take(
                            wanted_idx[chunk]
                        ),
                        "position": words.positions(suffix_starts),
                        "before": to_binary_array(before.ravel(), bounds),
                        "after": to_binary_array(after.ravel(), bounds),
                    }
                )

    def compare_neighbours(self, batches: Batches) -> Batches:
        """Yield ranges shared by adjacent suffixes, and a hash of each unresolved ``window``.

        Column ``j`` of each mask is the window that starts ``j`` words before the suffix.
        """
        for batch in batches:
            prefix = batch["prefix"].to_numpy()
            owner = batch["key"].field("owner").to_numpy()
            before, after = (
                get_bytes_and_offsets(batch[side])[0]
                .view(np.uint32)
                .reshape(-1, self.reach)
                for side in ("before", "after")
            )
            valid = self._extend(before != 0, after != 0)
            same_prefix = prefix[1:] == prefix[:-1]
            equal = self._extend(before[1:] == before[:-1], after[1:] == after[:-1])
            equal &= valid[1:] & (same_prefix & (owner[1:] != owner[:-1]))[:, None]
            shared = np.zeros_like(valid)
            copied = np.zeros_like(valid)
            for current, neighbour in (
                (np.s_[1:], np.s_[:-1]),
                (np.s_[:-1], np.s_[1:]),
            ):
                shared[current] |= equal
                copied[current] |= equal & (owner[current] > owner[neighbour])[:, None]
            has_neighbour = np.append(same_prefix, False) | np.append(
                False, same_prefix
            )
            fully_compared = (has_neighbour & (batch["occurrences"].to_numpy() == 2))[
                :, None
            ]

            for resolved, is_copy in (
                (copied, True),
                (shared & ~copied & fully_compared, False),
            ):
                rows = np.flatnonzero(resolved.any(axis=1))
                max_lookback = self.reach - resolved[rows, ::-1].argmax(axis=1)
                lookbacks = max_lookback, resolved[rows].argmax(axis=1)
                yield self._ranges(
                    batch, rows, lookbacks, is_copy, True, pa.nulls(len(rows), "int64")
                )

            rows, lookback = np.nonzero(valid & ~copied & ~fully_compared)
            context = np.column_stack([before[:, ::-1], prefix.view(np.uint64), after])
            starts = rows * context.shape[1] + self.reach - lookback
            hashes = KarpRabin(context.ravel()).of(starts, starts + self.reach + 1)
            yield self._ranges(
                batch, rows, (lookback, lookback), False, shared[rows, lookback], hashes
            )

    def _minimisers(self, words: WordBatch) -> tuple[np.ndarray, ...]:
        """Return each minimiser's word index, prefix hash, and first and last window start."""
        windows = words.run_starts(self.min_words)
        if not len(windows):
            return (windows,) * 4
        starts = np.arange(len(words.hashes) - self.prefix_words + 1)
        prefixes = KarpRabin(words.hashes).of(starts, starts + self.prefix_words)
        candidates = np.lib.stride_tricks.sliding_window_view(prefixes, self.reach + 1)
        blocks = np.array_split(candidates, len(candidates) // _WINDOWS_PER_BATCH + 1)
        min_idx = (
            windows
            + np.concatenate([block.argmin(axis=1) for block in blocks])[windows]
        )
        firsts = np.flatnonzero(np.diff(min_idx, prepend=-1))
        lasts = np.append(firsts[1:], len(windows)) - 1
        return (
            min_idx[firsts],
            prefixes[min_idx[firsts]],
            windows[firsts],
            windows[lasts],
        )

    def _extend(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Extend each prefix both ways while flags are true; return a mask of covered windows."""
        left_extent, right_extent = np.logical_and.accumulate(
            [left, right], axis=2
        ).sum(axis=2)
        lookback = np.arange(self.reach + 1)
        return (lookback <= left_extent[:, None]) & (
            self.reach - lookback <= right_extent[:, None]
        )

    def _ranges(
        self,
        batch: pa.RecordBatch,
        rows: np.ndarray,
        lookbacks: tuple[np.ndarray, np.ndarray],
        is_copy: bool,
        is_shared: np.ndarray | bool,
        window_hashes: np.ndarray | pa.Array,
    ) -> pa.RecordBatch:
        position = batch["position"].to_numpy()[rows]
        return pa.record_batch(
            {
                "key": batch["key"].take(rows),
                "start": (position - lookbacks[0]).astype(np.int32),
                "stop": (position - lookbacks[1] + self.min_words).astype(np.int32),
                "is_copy": np.full(len(rows), is_copy),
                "is_shared": np.full(len(rows), is_shared),
                "window": window_hashes,
            }
        )


def cut_spans(batches: Batches) -> Batches:
    """Count the words in each text's ``spans`` and remove the spans marked as copies."""
    span_type = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
    for batch, texts in iter_text_batches(batches):
        words, spans = WordBatch.of(texts, verbatim), batch["spans"].flatten()
        bounds = np.searchsorted(words.rows, np.arange(len(texts) + 1))
        offsets = np.repeat(
            bounds[:-1], batch["spans"].value_lengths().fill_null(0).to_numpy()
        )
        starts, stops = (
            spans.field(edge).to_numpy() + offsets for edge in ("start", "stop")
        )
        is_copy = spans.field("is_copy").to_numpy(zero_copy_only=False)
        repeated = coverage_mask(bounds[-1], starts, stops)
        removed = coverage_mask(bounds[-1], starts[is_copy], stops[is_copy])

        removed_spans = [[] for _ in texts]
        for row in np.unique(words.rows[removed]):
            text, word_slice = texts[row], slice(bounds[row], bounds[row + 1])
            edges = np.append(words.starts[word_slice], len(text))[
                np.column_stack(find_true_runs(removed[word_slice]))
            ]
            retained_spans = np.concatenate([[0], edges.ravel(), [len(text)]]).reshape(
                -1, 2
            )
            removed_spans[row] = list(map(tuple, edges.tolist()))
            texts[row] = "".join(text[start:stop] for start, stop in retained_spans)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(bounds),
                "repeated_words": np.bincount(
                    words.rows[repeated], minlength=len(texts)
                ),
                "removed_words": np.bincount(words.rows[removed], minlength=len(texts)),
                "removed_spans": pa.array(removed_spans, span_type),
                "text": pc.if_else(
                    batch["text"].is_valid(), pa.array(texts, pa.string()), None
                ),
            }
        )
