"""Tests comparing tiling and the seed join with brute-force greedy tiling of all pairs."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from secondcart.llm import decontamination
from secondcart.llm.decontamination import Benchmark
from secondcart.llm.tiling import find_greedy_tiles
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df

ITEM_COLUMNS = "item_id long, text string"


def reference_tiles(pattern, text, min_match):
    pattern, text, tiles = list(pattern), list(text), []

    def match_length(pattern_pos, text_pos):
        pairs = zip([*pattern[pattern_pos:], None], [*text[text_pos:], None])
        return next(
            n for n, (left, right) in enumerate(pairs) if left is None or left != right
        )

    while pattern and text:
        candidates = ((i, j) for i in range(len(pattern)) for j in range(len(text)))
        pattern_pos, text_pos = max(
            candidates, key=lambda candidate: match_length(*candidate)
        )
        if (length := match_length(pattern_pos, text_pos)) < min_match:
            break
        tiles.append((pattern_pos, text_pos, length))
        pattern[pattern_pos : pattern_pos + length] = text[
            text_pos : text_pos + length
        ] = [None] * length
    return tiles


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(*[st.lists(st.integers(1, 3), max_size=40)] * 2, st.integers(1, 4))
def test_karp_rabin_tiling_matches_brute_force(pattern, text, min_match):
    actual = find_greedy_tiles(
        np.array(pattern, np.int64), np.array(text, np.int64), min_match
    )
    assert actual == reference_tiles(pattern, text, min_match)


def test_detects_reordered_and_reformatted_contamination(spark):
    item = generate_text(1, 40, line_words=10)
    lines = item.split("\n")
    filler = generate_text(2, 80)
    contaminated = {
        1: f"{filler} {item} {filler}",
        2: f" {filler} ".join(reversed(lines)),
        3: item.upper().replace(" ", ", "),
        4: f"{lines[0]} {filler} {lines[3]}",
        5: f"{generate_text(3, 100_000)} {item}",
        None: item,
    }
    clean = [
        (10, f"{lines[0]} {filler} " * 4),
        (11, " ".join(reversed(item.split()))),
        (1, filler),
    ]
    clean += make_edge_case_rows()
    items = [
        (7, item),
        (8, item),
        (9, None),
        (10, ""),
        (11, "two words"),
        (None, generate_text(4, 30)),
    ]
    benchmark = Benchmark.index(
        with_conflicting_columns(create_df(spark, items, ITEM_COLUMNS))
    )
    docs = with_conflicting_columns(
        documents(spark, [*contaminated.items(), (2, contaminated[2]), *clean])
    )

    actual = benchmark.scan(docs).collect()
    contiguous_matches = [(n, True, 1, 7, 1.0, 1) for n in (1, 3, 5, None)]
    expected = [
        *contiguous_matches,
        *[(2, True, 1, 7, 1.0, 4)] * 2,
        (4, True, 1, 7, 0.5, 2),
    ]
    expected += [(doc_id, False, 0, None, 0.0, 0) for doc_id, _ in clean]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    decontaminated = benchmark.decontaminate(docs)
    assert decontaminated.columns == docs.columns
    assert to_sorted_tuples(
        decontaminated.select("doc_id", "text").collect()
    ) == to_sorted_tuples(clean)


@pytest.mark.parametrize("filter_words", [1, 1 << 22])
def test_pruning_preserves_all_matching_pairs(
    spark, configure, monkeypatch, filter_words
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(decontamination, "_MAX_FILTER_WORDS", filter_words)
    monkeypatch.setattr(decontamination, "_ITEMS_PER_ROW", 2)
    rng = random.Random(filter_words)

    def random_words(count):
        return " ".join(rng.choices("abcdefg", k=count))

    items = [
        (n, f"pick one of these {random_words(rng.randint(3, 14))}") for n in range(25)
    ]
    rows = [
        (n, f"{random_words(20)} {'pick one of these' * (n % 2)} {random_words(30)}")
        for n in range(30)
    ]
    expected = []
    for doc_id, text in rows:
        for item_id, item in items:
            tiles = reference_tiles(item.split(), re.findall(r"\w+", text), 3)
            coverage = sum(length for *_, length in tiles) / len(item.split())
            if coverage >= 0.55:
                expected.append((doc_id, item_id, coverage, tiles))
    benchmark = Benchmark.index(create_df(spark, items, ITEM_COLUMNS), 3, 0.55)
    actual = benchmark.matches(documents(spark, rows)).collect()
    assert 0 < len(expected) < len(rows) * len(items) / 2
    assert to_sorted_tuples(
        (*row[:3], [*map(tuple, row.tiles)]) for row in actual
    ) == to_sorted_tuples(expected)


def test_handles_empty_benchmark_or_corpus(spark):
    docs = documents(spark, [(1, generate_text(1, 30))])
    assert (
        Benchmark.index(create_df(spark, [], ITEM_COLUMNS)).decontaminate(docs).count()
        == 1
    )
    benchmark = Benchmark.index(
        create_df(spark, [(1, generate_text(1, 30))], ITEM_COLUMNS)
    )
    assert benchmark.scan(documents(spark, [])).collect() == []
