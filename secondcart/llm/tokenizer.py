"""A broadcast tokenizer that caches token ids to avoid re-encoding repeated words."""

from __future__ import annotations

import itertools
import json
import os
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from secondcart.llm.batches import to_binary_array, get_bytes_and_offsets

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BATCH_BYTES = 1 << 21

_REMEMBERED_BYTES = 1 << 26
_WORDS_PER_CALL = 128
_ID_LIST_TYPE = pa.list_(pa.uint32())

# Pre-tokenization pattern of tokenizers that mark word ends and drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def tokenizer_path(name: str) -> Path:
    """Return the path of a tokenizer file under ``TOKENIZER_DIR``."""
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise RuntimeError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR], name)


class SharedEncoder:
    """Broadcasts a ``tokenizers`` file to the executors and caches one ``Encoder`` per worker."""

    def __init__(self, spark: SparkSession, tokenizer_file: str | Path):
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        config |= dict.fromkeys(("post_processor", "truncation", "padding"))
        self.splits_locally = _splits_locally(config)
        self._shared: Broadcast = spark.sparkContext.broadcast(
            {"config": json.dumps(config)}
        )

    def get(self) -> Encoder:
        """Return this worker's encoder, cached in the broadcast value for reuse across tasks."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["config"], self.splits_locally)
        return state["encoder"]


class Encoder:
    """Produces the same ids as ``tokenizers``, without added special tokens, truncation or padding.

    If the tokenizer ``splits_locally``, a text's ids are the concatenation of its words' ids, and
    previously seen words are looked up in a size-bounded cache.
    """

    def __init__(self, config: str, splits_locally: bool):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_str(config)
        self._splits_locally = splits_locally
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], _ID_LIST_TYPE)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._reach = max([len("'ll"), *(len(token.content) for token in added_tokens)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's token count. Nulls count as empty."""
        if not self._splits_locally:
            ids = pa.array(
                [self._encoding(text.as_py() or "").ids for text in texts],
                _ID_LIST_TYPE,
            )
            return ids.flatten().to_numpy(), ids.value_lengths().to_numpy().astype(
                np.int64
            )
        data, text_bounds = get_bytes_and_offsets(texts)
        is_boundary = _word_boundary_mask(data)
        # A text's trailing space is not the leading space of the next text's first word.
        is_boundary[text_bounds - 1] = False
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_bounds).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        token_offsets = ids.offsets.to_numpy()[
            np.searchsorted(word_bounds, text_bounds)
        ]
        return ids.flatten().to_numpy(), np.diff(token_offsets).astype(np.int64)

    def boundaries(self, text: str) -> tuple[int, np.ndarray, np.ndarray]:
        """Return the token count, interior word start offsets, and the token count before each.

        A boundary is excluded if it could be an artefact of slicing ``text`` from a longer text:
        near either end, at the last word, or inside a character or a sequence of combining marks.
        """
        encoding = self._encoding(text)
        starts, stops = np.array(encoding.offsets, np.int64).reshape(-1, 2).T
        token_idx = np.flatnonzero(np.diff(encoding.word_ids))[:-1] + 1
        offsets = starts[token_idx]
        is_mark = np.array(
            [unicodedata.category(text[i])[0] == "M" for i in offsets], bool
        )
        is_interior = (offsets >= self._reach) & (offsets <= len(text) - self._reach)
        is_stable = is_interior & (offsets >= stops[token_idx - 1]) & ~is_mark
        return len(encoding), offsets[is_stable], token_idx[is_stable]

    def _encoding(self, text: str) -> tokenizers.Encoding:
        return self._tokenizer.encode(text, add_special_tokens=False)

    def _ids_of(self, distinct_words: pa.BinaryArray) -> pa.ListArray:
        while self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half, since the words seen first tend to be the frequent ones.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        input_idx = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)

        cache_misses = np.flatnonzero(cache_idx < 0)
        words = distinct_words.take(cache_misses)
        data, bounds = get_bytes_and_offsets(words)
        can_batch = _word_start_mask(data)[bounds[:-1]] & (np.diff(bounds) > 1)
        batched = words.filter(can_batch)
        unbatched = words.filter(~can_batch)
        insert_order = np.concatenate(
            [cache_misses[can_batch], cache_misses[~can_batch]]
        )
        cache_idx[insert_order] = len(self._words) + np.arange(len(insert_order))
        unbatched_ids = [
            self._encoding(word.decode()).ids for word in unbatched.to_pylist()
        ]
        self._words = pa.concat_arrays([self._words, batched, unbatched])
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *self._encode_chained(batched),
                pa.array(unbatched_ids, _ID_LIST_TYPE),
            ]
        )
        # Arrow would otherwise retain the memory of every previous copy of the cache.
        pa.default_memory_pool().release_unused()
        return self._ids.take(cache_idx)

    def _encode_chained(self, words: pa.BinaryArray) -> list[pa.ListArray]:
        """Encode space-prefixed words in concatenated batches, then split the ids by offset."""
        id_arrays = []
        texts = words.cast(pa.string()).to_numpy(zero_copy_only=False)
        for batch_start in range(0, len(texts), _WORDS_PER_CALL):
            batch = texts[batch_start : batch_start + _WORDS_PER_CALL]
            encoding = self._encoding("".join(batch))
            starts = [start for start, _ in encoding.offsets]
            bounds = np.searchsorted(
                starts, [0, *itertools.accumulate(map(len, batch))]
            )
            ids = np.array(encoding.ids, np.uint32)
            id_arrays.append(pa.ListArray.from_arrays(bounds.astype(np.int32), ids))
        return id_arrays


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the space bytes that are followed by non-whitespace."""
    mask = np.zeros(len(data), bool)
    mask[:-1] = (data[:-1] == ord(" ")) & (data[1:] > ord(" "))
    for lead_byte in _MULTIBYTE_SPACE_LEAD_BYTES:
        mask[:-1] &= data[1:] != lead_byte
    return mask


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets, from 0 to ``len(data)`` inclusive, that no token spans.

    These fall before a word's leading space, between an ASCII letter and a comma or full stop, and
    between a full stop plus newline and an ASCII letter.
    """
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_full_stop = data == ord(".")
    is_boundary = np.append(_word_start_mask(data), False)
    is_boundary[1:-1] |= is_letter[:-1] & (is_full_stop[1:] | (data[1:] == ord(",")))
    is_boundary[2:-1] |= is_full_stop[:-2] & (data[1:-1] == ord("\n")) & is_letter[2:]
    return is_boundary


def _get_stage_steps(stage: dict | None, key: str) -> list[dict]:
    return [] if stage is None else stage.get(key, [stage])


def _splits_locally(config: dict) -> bool:
    """Return whether the tokenizer's word splits are known to depend only on nearby characters."""
    for token in config.get("added_tokens", []):
        content = token["content"]
        is_plain = content.isascii() and not set(content) & set(" \n.,")
        if not is_plain or any(
            token.get(flag) for flag in ("lstrip", "rstrip", "single_word")
        ):
            return False
    if config["model"].get("dropout"):
        return False
    normalizers = _get_stage_steps(config.get("normalizer"), "normalizers")
    match _get_stage_steps(config.get("pre_tokenizer"), "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return not normalizers
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False},
        ]:
            return pattern == _WORD_PATTERN and all(
                n in _LOCAL_NORMALIZERS for n in normalizers
            )
    return False
