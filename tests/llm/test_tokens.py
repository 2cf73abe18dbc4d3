"""Test the word cache, chunked token counts and token shards against the tokenizers library."""

import functools
import json
import random
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from secondcart.llm import tokenizer
from secondcart.llm.direct_codes import TokenShard, pack_shard
from secondcart.llm.token_counts import count_tokens
from secondcart.llm.token_shards import TokenShards
from secondcart.llm.tokenizer import Encoder, SharedEncoder, tokenizer_path
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

TOKENIZER_FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")

# Synthetic fragments that trigger edge cases in tokenizer splitting and normalisation.
FRAGMENTS = (
    *(
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        ".",
        ",",
        ".\n",
        "...",
        "'",
        "'s",
        "'ll",
        "s",
        "l",
        "the",
    ),
    *("A", "7", "2024", "é", "é", "́", "İ", "Σ", "ß"),
    *(" ", " ", "　", "\u0085", "\x1c", "\x00", "😀", "語", "가"),
    *("<|endoftext|>", "<|startoftext|>", "<|", "|>"),
)


@functools.cache
def library(path):
    return Tokenizer.from_file(str(path))


def reference_token_ids(path, text):
    return library(path).encode(text or "", add_special_tokens=False).ids


@functools.cache
def encoder(name):
    return Encoder(
        tokenizer_path(name).read_text(encoding="utf-8"), splits_locally=True
    )


def generate_fuzz_text(seed, fragment_count):
    return "".join(random.Random(seed).choices(FRAGMENTS, k=fragment_count))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_cached_encoding_matches_reference(name, texts):
    expected = [reference_token_ids(tokenizer_path(name), text) for text in texts]
    token_ids, lengths = encoder(name).encode(pa.array(texts, pa.string()))
    assert [
        part.tolist() for part in np.split(token_ids, np.cumsum(lengths))[:-1]
    ] == expected


def test_full_word_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(tokenizer, "_REMEMBERED_BYTES", 2_000)
    for seed in range(5):
        token_ids, _ = encoder(TOKENIZER_FILES[0]).encode(
            pa.array([generate_text(seed, 500)])
        )
        assert token_ids.tolist() == reference_token_ids(
            tokenizer_path(TOKENIZER_FILES[0]), generate_text(seed, 500)
        )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunked_counts_match_full_text_counts(spark, name):
    long_run_texts = [
        "x" * 900,
        " " * 900 + "end",
        f"{generate_text(1, 40)} {'ab' * 300} {generate_text(2, 40)}",
    ]
    rows = [
        *enumerate(
            [*(generate_fuzz_text(seed, 400) for seed in range(60)), *long_run_texts]
        ),
        *make_edge_case_rows(),
    ]
    path = tokenizer_path(name)
    docs_df = with_conflicting_columns(documents(spark, rows))
    actual = count_tokens(docs_df, path, chunk_chars=71, overlap_chars=48).collect()
    assert to_sorted_tuples(row[:3] for row in actual) == to_sorted_tuples(
        (doc_id, len((text or "").encode()), len(reference_token_ids(path, text)))
        for doc_id, text in rows
    )
    chunk_counts = {row.doc_id: row.n_chunks for row in actual}
    assert max(chunk_counts.values()) > 8 and chunk_counts[60] == 1


def test_large_document_is_counted_in_chunks(spark):
    text = generate_text(3, 100_000)
    path = tokenizer_path(TOKENIZER_FILES[0])
    [row] = count_tokens(documents(spark, [(1, text)]), path).collect()
    assert row.n_tokens == len(reference_token_ids(path, text)) and row.n_chunks > 10


def test_unrecognised_tokenizer_config_disables_chunking(spark, tmp_path):
    config = json.loads(tokenizer_path(TOKENIZER_FILES[0]).read_text(encoding="utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(config))
    assert not SharedEncoder(spark, path).splits_locally
    [row] = count_tokens(
        documents(spark, [(1, generate_fuzz_text(0, 300))]), path, 50, 40
    ).collect()
    assert (row.n_tokens, row.n_chunks) == (
        len(reference_token_ids(path, generate_fuzz_text(0, 300))),
        1,
    )


@pytest.mark.parametrize(
    "size, vocabulary", [(1, 1), (512, 300), (1_025, 9_000), (300_000, 10**6)]
)
def test_shard_supports_random_access(size, vocabulary):
    rng = np.random.default_rng(size)
    token_ids = rng.integers(vocabulary, size=size, dtype=np.uint32)
    shard = TokenShard(
        pack_shard(7, [(None, token_ids[: size // 2]), (-5, token_ids[size // 2 :])])
    )
    assert (shard.header.sequence, shard.doc_ids.tolist()) == (7, [None, -5])
    assert np.array_equal(shard.tokens(0, size), token_ids)
    assert np.array_equal(shard.document(1), token_ids[size // 2 :])
    for position in (0, size - 1, *rng.integers(size, size=200)):
        assert shard.token(position) == token_ids[position]
    with pytest.raises(IndexError):
        shard.token(size)


def test_frequent_tokens_compress_to_about_one_byte():
    token_ids = np.random.default_rng(0).integers(
        40_000, 40_200, size=100_000, dtype=np.uint32
    )
    assert len(pack_shard(0, [(1, token_ids)])) < 1.2 * len(token_ids)


def test_rejects_invalid_shard_format():
    with pytest.raises(ValueError, match="not a token shard"):
        TokenShard(bytes(64))


def test_shards_round_trip_in_id_order(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(n * 37 % 101, generate_text(n, 20 * n)) for n in range(40)]
    rows += [
        (-3, generate_fuzz_text(0, 500)),
        (500, generate_text(0, 100_000)),
        *make_edge_case_rows(),
    ]
    path = tokenizer_path(TOKENIZER_FILES[1])
    output_dir = str(tmp_path)
    TokenShards.write(
        with_conflicting_columns(documents(spark, rows)),
        output_dir,
        path,
        1,
        shard_tokens=2_000,
    )
    shards = TokenShards.open(spark, output_dir)

    actual = shards.documents().orderBy("start").collect()
    decoded_docs = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ]
    assert to_sorted_tuples(decoded_docs) == to_sorted_tuples(
        (doc_id, [*reference_token_ids(path, text), 1]) for doc_id, text in rows
    )
    assert [doc_id for doc_id, _ in decoded_docs] == sorted(
        (doc_id for doc_id, _ in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )
    token_counts = [len(token_ids) for _, token_ids in decoded_docs]
    assert [(row.start, row.n_tokens) for row in actual] == [
        *zip(np.cumsum([0, *token_counts]), token_counts)
    ]

    token_stream = [token for _, token_ids in decoded_docs for token in token_ids]
    manifest = shards.manifest().collect()
    assert len(manifest) > 8
    for entry in manifest:
        shard = TokenShard.open(urlparse(shards.file_path(entry.file)).path)
        assert (
            shard.token(len(shard) // 2)
            == token_stream[entry.first_token + entry.tokens // 2]
        )


def test_empty_input_returns_no_tokens(spark, tmp_path):
    docs_df = documents(spark, [])
    path = tokenizer_path(TOKENIZER_FILES[0])
    assert count_tokens(docs_df, path).collect() == []
    assert (
        TokenShards.write(docs_df, str(tmp_path), path, 1).documents().collect() == []
    )
