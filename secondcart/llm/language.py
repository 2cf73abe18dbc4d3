"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Every letter has a random vector of +1 and -1. An n-gram's vector binds its letters: each letter's
vector is rotated by its position, and the results are multiplied element-wise. A text's profile
bundles its n-grams by summing their vectors, and a language's prototype bundles all of its texts.
A text is assigned the language whose prototype has the highest cosine similarity to its profile.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secondcart.llm.batches import slices_by_size, to_strings, iter_text_batches
from secondcart.llm.corpus import unique_column_name
from secondcart.llm.words import splitmix64_finalize, map_characters

UNDETERMINED = "und"
MAX_LANGUAGES = 1_024

_WORD_SEPARATOR = ord(" ")
_TEXT_BOUNDARY = 0

# Maximum number of characters, texts and distinct n-grams processed per block.
_BLOCK_CHARACTERS = 1 << 20
_TEXTS_PER_BLOCK = 512
_BLOCK_NGRAMS = 1_024


@dataclass(frozen=True)
class NgramProfiler:
    """Encodes texts as profiles of their letter n-grams.

    Case is ignored, and each run of non-letters collapses to one separator. Letter vectors are
    derived from ``seed`` and the code point, so every script is covered and no alphabet is stored.
    """

    dimensions: int = 2_048
    ngram: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.dimensions < 64 or self.dimensions % 64:
            raise ValueError(
                f"dimensions must be a multiple of 64, not {self.dimensions}"
            )
        if self.ngram < 1:
            raise ValueError(f"ngram must be at least 1, not {self.ngram}")

    def letter_bits(self, letters: np.ndarray) -> np.ndarray:
        """Return each code point's vector as bits, where a set bit represents -1."""
        salts = splitmix64_finalize(
            np.arange(self.dimensions // 64, dtype=np.uint64) + (self.seed << 32) + 1
        )
        hashes = splitmix64_finalize(
            splitmix64_finalize(letters.astype(np.uint64))[:, None] + salts
        )
        return np.unpackbits(hashes.astype("<u8").view(np.uint8), axis=1)

    def bundle(
        self, texts: Sequence[str], groups: np.ndarray, count: int
    ) -> np.ndarray:
        """Sum the texts' profiles by group index, returning ``count`` profiles."""
        profiles = np.zeros((count, self.dimensions))
        for letters, rows in _iter_letter_blocks(texts, overlap=self.ngram - 1):
            self._add_ngrams(profiles, letters, groups[rows])
        return profiles

    def _add_ngrams(
        self, profiles: np.ndarray, letters: np.ndarray, groups: np.ndarray
    ) -> None:
        """Bind each distinct n-gram once and add it to each group's profile, weighted by count."""
        if len(letters) < self.ngram:
            return
        windows = np.lib.stride_tricks.sliding_window_view(letters, self.ngram)
        codes, ngrams = _factorize_rows(windows)
        pair_counts = (
            pa.array(codes * len(profiles) + groups[: len(codes)]).value_counts().sort()
        )
        ngram_ids, group_ids = np.divmod(
            pair_counts.field("values").to_numpy(), len(profiles)
        )
        frequencies = (
            pair_counts.field("counts").to_numpy()
            * (ngrams != _TEXT_BOUNDARY).all(axis=1)[ngram_ids]
        )

        alphabet, letter_indices = np.unique(ngrams, return_inverse=True)
        bits = self.letter_bits(alphabet)
        rotated = [
            np.packbits(np.roll(bits, shift, axis=1), axis=1)
            for shift in range(self.ngram)
        ]
        for start in range(0, len(ngrams), _BLOCK_NGRAMS):
            block = letter_indices[start : start + _BLOCK_NGRAMS]
            ngram_bits = np.bitwise_xor.reduce(
                [vectors[column] for vectors, column in zip(rotated, block.T)]
            )
            pair_slice = slice(*np.searchsorted(ngram_ids, [start, start + len(block)]))
            block_groups, row_indices = np.unique(
                group_ids[pair_slice], return_inverse=True
            )
            counts = np.zeros((len(block_groups), len(block)), np.float32)
            counts[row_indices, ngram_ids[pair_slice] - start] = frequencies[pair_slice]
            negative_counts = counts @ np.unpackbits(ngram_bits, axis=1).astype(
                np.float32
            )
            profiles[block_groups] += (
                counts.sum(axis=1, keepdims=True) - 2 * negative_counts
            )


def _encode_character(character: str) -> int:
    is_letter = unicodedata.category(character)[0] in "LM"
    return ord(character.lower()[0]) if is_letter else _WORD_SEPARATOR


def _iter_letter_blocks(
    texts: Sequence[str], overlap: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield overlapping blocks of letters, separators and text boundaries, with their row indices."""
    joined = "".join(f" {text}  " for text in texts)
    ends = np.cumsum([len(text) + 3 for text in texts])
    letters = rows = np.empty(0, np.int32)
    for start in range(0, len(joined), _BLOCK_CHARACTERS):
        block = map_characters(
            joined[start : start + _BLOCK_CHARACTERS], _encode_character
        ).astype(np.int32)
        relative_ends = ends - start
        block[
            relative_ends[(relative_ends > 0) & (relative_ends <= len(block))] - 1
        ] = _TEXT_BOUNDARY
        lengths = np.diff(relative_ends.clip(0, len(block)), prepend=0)
        block_rows = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)

        follows_separator = np.append(
            len(letters) > 0 and letters[-1] == _WORD_SEPARATOR,
            block[:-1] == _WORD_SEPARATOR,
        )
        keep_mask = (block != _WORD_SEPARATOR) | ~follows_separator
        carry_size = min(len(letters), overlap + 1)
        letters = np.append(letters[len(letters) - carry_size :], block[keep_mask])
        rows = np.append(rows[len(rows) - carry_size :], block_rows[keep_mask])
        yield letters[carry_size > overlap :], rows[carry_size > overlap :]


def _factorize_rows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode rows of code points, returning each row's code and the distinct rows."""
    codes = windows[:, 0].astype(np.int64)
    for position in range(1, windows.shape[1] + 1):
        # An int64 key fits three 21-bit values, so re-encode it to a dense code once it is full.
        if position == windows.shape[1] or (position > 1 and position % 2):
            codes = (
                pa.array(codes).dictionary_encode().indices.to_numpy().astype(np.int64)
            )
        if position < windows.shape[1]:
            codes = (codes << 21) | windows[:, position]
    row_by_code = np.empty(codes.max() + 1, np.int64)
    row_by_code[codes] = np.arange(len(codes))
    return codes, windows[row_by_code]


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A classifier with one row of ``prototypes`` for each of ``languages``, sorted alphabetically."""

    profiler: NgramProfiler
    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, profiler: NgramProfiler = NgramProfiler()
    ) -> LanguageModel:
        """Fit prototypes on the full ``text`` of every row with a ``lang``, including duplicates.

        Each task pre-aggregates its rows, so it shuffles one vector per language regardless of
        data volume. To bound the model size, more than ``MAX_LANGUAGES`` labels raise ValueError.
        """
        labelled = docs.select(F.col("lang").cast("string"), "text").dropna()
        partial_sums = labelled.mapInArrow(
            lambda batches: _sum_profiles_by_language(batches, profiler),
            "lang string, sums array<long>",
        )
        dimension_sums = (
            partial_sums.select(
                "lang", F.posexplode("sums").alias("dimension", "value")
            )
            .groupBy("lang", "dimension")
            .agg(F.sum("value").alias("value"))
        )
        ordered_values = F.sort_array(F.collect_list(F.struct("dimension", "value")))[
            "value"
        ]
        rows = (
            dimension_sums.groupBy("lang")
            .agg(ordered_values)
            .orderBy("lang")
            .take(MAX_LANGUAGES + 1)
        )
        if len(rows) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
        vectors_by_lang = {lang: vector for lang, vector in rows if any(vector)}
        prototypes = np.array(list(vectors_by_lang.values()), float).reshape(
            -1, profiler.dimensions
        )
        return cls(profiler, tuple(vectors_by_lang), prototypes)

    def guess(self, text: Column | str) -> Column:
        """Return a struct of the predicted ``lang_pred`` and its cosine ``score``, from 0 to 1.

        Ties go to the first language. The result is ``und`` with score 0 if the text is null or
        has no letters, or if the model has no languages.
        """

        @F.arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            blocks = (
                texts[start : min(start + _TEXTS_PER_BLOCK, rows.stop)]
                for rows in slices_by_size(texts)
                for start in range(rows.start, rows.stop, _TEXTS_PER_BLOCK)
            )
            return pa.concat_arrays(
                [self._guess(to_strings(block)) for block in blocks]
            )

        return predict_language(text)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, based only on its text."""
        return docs.select("doc_id", self.guess("text").alias("guess")).select(
            "doc_id", "guess.*"
        )

    def keep_recognised(
        self,
        docs: DataFrame,
        min_score: float | None = None,
        languages: Sequence[str] = (),
    ) -> DataFrame:
        """Keep rows predicted as one of ``languages`` (default: any) with at least ``min_score``.

        The default threshold is four standard deviations of the cosine between unrelated profiles.
        """
        if min_score is None:
            min_score = 4 / math.sqrt(self.profiler.dimensions)
        allowed_langs = [
            lang for lang in languages or self.languages if lang != UNDETERMINED
        ]
        pred_col = unique_column_name(docs, "guess")
        is_accepted = F.col(pred_col)["lang_pred"].isin(allowed_langs) & (
            F.col(pred_col)["score"] >= min_score
        )
        return (
            docs.withColumn(pred_col, self.guess("text"))
            .filter(is_accepted)
            .drop(pred_col)
        )

    def _guess(self, texts: list[str]) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            profiles = self.profiler.bundle(texts, np.arange(len(texts)), len(texts))
            similarities = (
                _normalise_rows(profiles) @ _normalise_rows(self.prototypes).T
            )
            has_letters = np.array([any(map(str.isalpha, text)) for text in texts])
            labels[has_letters] = np.array(self.languages, object)[
                similarities.argmax(axis=1)[has_letters]
            ]
            scores[has_letters] = (
                similarities.max(axis=1)[has_letters].clip(0, 1).round(12)
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1)


def _sum_profiles_by_language(
    batches: Iterator[pa.RecordBatch], profiler: NgramProfiler
) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch, texts in iter_text_batches(batches):
        labels = batch["lang"].dictionary_encode()
        sums = profiler.bundle(texts, labels.indices.to_numpy(), len(labels.dictionary))
        for lang, vector in zip(labels.dictionary.to_pylist(), sums.astype(np.int64)):
            totals[lang] = totals.get(lang, 0) + vector
    if totals:
        yield pa.record_batch({"lang": list(totals), "sums": list(totals.values())})
