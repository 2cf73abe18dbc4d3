"""Test sparse suffix array passage deduplication against a sliding-window reference."""

import random
import re
from collections import defaultdict

import pytest

from secondcart.llm.repeated_passages import RepeatedPassageDetector
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[\u3040-\u9fff]|[^\x20\x09-\x0D\u3040-\u9fff]+")
COMPARED_COLUMNS = ("doc_id", "n_words", "repeated_words", "removed_words", "text")


def reference_passage_removal(rows, min_words):
    def iter_windows(text):
        words = WORD_PATTERN.findall(text or "")
        return enumerate(zip(*(words[offset:] for offset in range(min_words))))

    def get_sort_key(doc_id):
        return float("inf") if doc_id is None else doc_id

    docs_by_window = defaultdict(set)
    for doc_id, text in rows:
        for _, window in iter_windows(text):
            docs_by_window[window].add(get_sort_key(doc_id))
    for doc_id, text in rows:
        repeated_positions, removed_positions = set(), set()
        for start, window in iter_windows(text):
            if len(docs_by_window[window]) > 1:
                repeated_positions.update(range(start, start + min_words))
            if min(docs_by_window[window]) < get_sort_key(doc_id):
                removed_positions.update(range(start, start + min_words))
        boundaries = [
            0,
            *(word.start() for word in WORD_PATTERN.finditer(text or "")),
            None,
        ]
        spans = enumerate(zip(boundaries, boundaries[1:]), start=-1)
        remaining_text = text and "".join(
            text[a:b] for position, (a, b) in spans if position not in removed_positions
        )
        yield doc_id, len(boundaries) - 2, len(repeated_positions), len(
            removed_positions
        ), remaining_text


def test_removes_repeated_passages_from_all_but_first_document(spark):
    passage = generate_text(1, 50, line_words=99)
    short_passage = generate_text(2, 49, line_words=99)
    rows = [
        (
            n,
            f"{generate_text(10 + n, 30)} in{n} {passage} out{n} {generate_text(50, 30)}",
        )
        for n in range(9)
    ]
    rows += [(20 + n, f"in{n} {short_passage} out{n}") for n in range(3)]
    rows += [
        (30, generate_text(3, 60) + " " + generate_text(3, 60)),
        (31, generate_text(4, 200)),
        (32, generate_text(4, 200)),
    ]
    rows += [
        (40, generate_text(5, 100_000) + " " + passage),
        (41, generate_text(904, 70)),
        *make_edge_case_rows(),
    ]
    actual = (
        RepeatedPassageDetector()
        .remove(with_conflicting_columns(documents(spark, rows)))
        .collect()
    )
    assert to_sorted_tuples(
        [row[column] for column in COMPARED_COLUMNS] for row in actual
    ) == to_sorted_tuples(reference_passage_removal(rows, 50))
    rows_by_id = {row.doc_id: row for row in actual}
    assert [rows_by_id[doc_id].removed_words for doc_id in (0, 1, 21, 30, 32, 40)] == [
        0,
        50,
        0,
        0,
        200,
        50,
    ]
    [(start, stop)] = rows_by_id[1].removed_spans
    assert rows[1][1][start:stop] == passage + " "


@pytest.mark.parametrize("settings", [(8, 3, 256), (8, 1, 4), (6, 5, 2)])
def test_detects_all_overlapping_repeats(spark, configure, settings):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
        }
    )
    rng = random.Random(settings[1])
    rows = [
        (n % 55, " ".join(rng.choices("abc", k=rng.randint(0, 60)))) for n in range(60)
    ]
    rows += [(70, "a " * 40), (71, "a " * 9), (72, "a b " * 20)]
    actual = (
        RepeatedPassageDetector(*settings)
        .remove(documents(spark, rows))
        .select(*COMPARED_COLUMNS)
        .collect()
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        reference_passage_removal(rows, settings[0])
    )


def test_empty_input_returns_no_rows(spark):
    assert RepeatedPassageDetector().remove(documents(spark, [])).collect() == []


def test_prefix_must_be_shorter_than_min_passage_length():
    with pytest.raises(ValueError, match="prefix_words"):
        RepeatedPassageDetector(min_words=20)
