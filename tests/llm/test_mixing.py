"""Tests for source mixing: water-filling budget allocation and document resampling."""

import re
from collections import Counter, defaultdict

import pytest

from secondcart import limits
from secondcart.llm.mixing import MixPlan
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def reference_targets(sizes, weights, budget_ratio, max_epochs):
    targets, unallocated = {}, {source for source in sizes if weights[source]}
    while unallocated:
        budget_per_weight = (
            budget_ratio * sum(sizes.values()) - sum(targets.values())
        ) / sum(map(weights.get, unallocated))
        capped = {
            source
            for source in unallocated
            if budget_per_weight * weights[source] > max_epochs * sizes[source]
        }
        targets |= {
            s: min(budget_per_weight * weights[s], max_epochs * sizes[s])
            for s in capped or unallocated
        }
        unallocated -= capped or unallocated
    return {source: targets.get(source, 0) for source in sizes}


@pytest.fixture(scope="module")
def rows():
    sources = ["hot"] * 6 + ["Zed", "a10", "a9", "a9", "é", "😀", "\uffff", None]
    generated_rows = [
        (n, generate_text(n, 5 + n * 7 % 60), "en", sources[n % len(sources)])
        for n in range(420)
    ]
    blank_text_rows = [(600, None, None, "void"), (601, " ", None, "void")]
    return [
        *generated_rows,
        *blank_text_rows,
        *((*row, "en", "web") for row in make_edge_case_rows()),
    ]


def test_allocation_approximates_water_filling_targets(spark, rows):
    actual = (
        MixPlan.plan(
            with_conflicting_columns(documents(spark, rows)), (5, 2, 1), 1.5, 2
        )
        .allocation()
        .collect()
    )
    expected_sizes = [
        (doc_id, source, len(re.findall(r"[^\x20\x09-\x0D]+", text or "")))
        for doc_id, text, _, source in rows
    ]
    assert to_sorted_tuples(row[:3] for row in actual) == to_sorted_tuples(
        expected_sizes
    )

    rows_by_source = defaultdict(list)
    for row in actual:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes, {s: (5, 2, 1)[n % 3] for n, s in enumerate(sorted_sources)}, 1.5, 2
    )
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, source_rows in rows_by_source.items():
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert source_rows[0].target == pytest.approx(targets[source])
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= max(
            row.size for row in source_rows
        )
        copy_counts = {row.copies for row in source_rows}
        assert max(copy_counts) <= 2 and max(copy_counts) - min(copy_counts) <= 1


def test_mix_depends_on_seed_but_not_partitioning(spark, configure, rows):
    docs_df = with_conflicting_columns(documents(spark, rows))
    baseline = MixPlan.plan(docs_df, (5, 2, 1), 1.5, 2).allocation().collect()
    configure({"spark.sql.autoBroadcastJoinThreshold": -1, limits.SLICE_ROWS: 4})
    same_seed_plan, other_seed_plan = (
        MixPlan.plan(docs_df.repartition(5), (5, 2, 1), 1.5, 2, seed) for seed in (0, 1)
    )
    assert to_sorted_tuples(baseline) == to_sorted_tuples(
        same_seed_plan.allocation().collect()
    )
    assert to_sorted_tuples(baseline) != to_sorted_tuples(
        other_seed_plan.allocation().collect()
    )

    mixed_df = same_seed_plan.apply(docs_df)
    assert mixed_df.columns == docs_df.columns
    expected_counts = Counter(row.doc_id for row in baseline for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_counts


def test_allocation_is_capped_at_max_epochs(spark):
    docs_df = documents(
        spark, [(1, "a b c", "en", source) for source in ("x", "y", None)]
    )
    actual = (
        MixPlan.plan(docs_df, {"x": 1, None: 9, "absent": 3}, 10, 3)
        .allocation()
        .collect()
    )
    assert {row.source: (row.target, row.copies) for row in actual} == {
        "x": (9, 3),
        "y": (0, 0),
        None: (9, 3),
    }


def test_empty_input_returns_empty_mix(spark):
    docs_df = documents(spark, [])
    plan = MixPlan.plan(docs_df, [1])
    assert plan.allocation().collect() == plan.apply(docs_df).collect() == []


@pytest.mark.parametrize(
    "arguments", [([],), ([-1],), ([1], float("nan")), ([1], 1, 1.5)]
)
def test_rejects_invalid_arguments(spark, arguments):
    with pytest.raises(ValueError):
        MixPlan.plan(documents(spark, []), *arguments)
