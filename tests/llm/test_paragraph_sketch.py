"""Test differences decoded from paragraph sketches against exact set differences."""

import pytest
import xxhash

from secondcart.llm.paragraph_sketch import (
    compare_versions,
    fingerprint,
    fingerprint_difference,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, uses_python_udf, with_conflicting_columns
from tests.support import create_df


def hash_paragraphs(text):
    lines = {line.strip(" \t\r\v\f") for line in (text or "").split("\n")} - {""}
    return {
        int.from_bytes(xxhash.xxh64_digest(line.encode(), 42), signed=True)
        for line in lines
    }


def make_paragraphs(start, stop):
    return "\n".join(f"Paragraph number {number}." for number in range(start, stop))


PAIRS = [
    *(
        (make_paragraphs(0, 40), make_paragraphs(shift, 40 + shift))
        for shift in range(0, 60, 3)
    ),
    (make_paragraphs(0, 20_000), make_paragraphs(2, 20_001)),
    (make_paragraphs(0, 3_000), make_paragraphs(2_000, 4_000)),
    ("a\nb\na\n", " b\r\n\n\na"),
    *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
    *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
]


@pytest.fixture(scope="module")
def compared(spark):
    versions_df = with_conflicting_columns(
        create_df(spark, [*PAIRS, PAIRS[0]], "old string, new string")
    )
    result_df = compare_versions(versions_df, "old", ["new"])
    assert result_df.columns[: len(versions_df.columns)] == versions_df.columns
    assert not uses_python_udf(result_df)
    return result_df.collect()


def test_decoding_recovers_exact_paragraph_difference(compared):
    assert len(compared) == len(PAIRS) + 1
    for row in compared:
        old = hash_paragraphs(row.old)
        new = hash_paragraphs(row.new)
        diff = row.new_difference
        assert (diff.removed, diff.added) == (sorted(old - new), sorted(new - old))
        assert diff.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row.old_fingerprint == row.new_fingerprint) == (old == new)


def test_sketch_size_scales_with_difference_not_text_length(compared):
    cell_counts = {(row.old, row.new): row.new_difference.cells for row in compared}
    assert cell_counts[make_paragraphs(0, 20_000), make_paragraphs(2, 20_001)] == 48
    assert (
        3_000
        < cell_counts[make_paragraphs(0, 3_000), make_paragraphs(2_000, 4_000)]
        <= 48 * 4**5
    )


def test_compares_stored_fingerprints_without_source_text(spark):
    rows = [
        (make_paragraphs(0, 500), make_paragraphs(shift, 500)) for shift in (4, 300)
    ]
    fingerprints_df = create_df(
        spark, [*rows, (None, "")], "old string, new string"
    ).select(
        fingerprint("old").alias("old"),
        fingerprint("new").alias("new"),
        fingerprint("new", 12),
    )
    fingerprints_df = create_df(
        spark, fingerprints_df.collect(), "old string, new string, small string"
    )
    diff_columns = (
        fingerprint_difference("old", column) for column in ("new", "small")
    )
    (small_diff, size_mismatch_diff), (large_diff, _), (empty_diff, _) = (
        fingerprints_df.select(*diff_columns).collect()
    )
    assert (small_diff.removed, small_diff.added) == (
        sorted(hash_paragraphs(make_paragraphs(0, 4))),
        [],
    )
    assert (small_diff.likeness, empty_diff.likeness) == (496 / 500, 1)
    assert large_diff is None and size_mismatch_diff is None


def test_similarity_filter_on_empty_and_nonempty_input(spark):
    for rows, expected in (([], 0), (PAIRS[:3], 2)):
        result_df = compare_versions(
            create_df(spark, rows, "old string, new string"), "old", ["new"]
        )
        assert result_df.filter("new_difference.likeness > 0.8").count() == expected


def test_cell_count_must_be_multiple_of_hash_count():
    with pytest.raises(ValueError, match="multiple of 3"):
        fingerprint("text", 50)
