"""Test the pipeline on synthetic cases and the predefined queries on the sample corpus."""

import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from secondcart.llm import queries
from secondcart.llm.corpus import read_table
from secondcart.llm.token_shards import TokenShards
from secondcart.llm.tokenizer import tokenizer_path
from secondcart.sources.marketplace import table_path
from secondcart.workspace import materialize
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_repeated_passages import COMPARED_COLUMNS, reference_passage_removal
from tests.llm.test_simhash import reference_fingerprint
from tests.llm.test_tokens import reference_token_ids
from tests.support import create_df
from tests.test_at_scale import simulate_executor_loss


def write_tables(spark, data_dir, document_rows, benchmark_rows):
    with_conflicting_columns(documents(spark, document_rows)).write.parquet(
        table_path(data_dir, "documents")
    )
    benchmark_df = create_df(spark, benchmark_rows, "item_id long, text string")
    benchmark_df.write.parquet(table_path(data_dir, "benchmark"))
    return str(data_dir)


def test_each_stage_takes_effect(spark, tmp_path):
    benchmark_text = generate_text(0, 40)
    clean_rows = [
        (n, generate_text(n, 60, "en"), "en", f"source{n % 3}") for n in range(1, 61)
    ]
    contaminated_text = f"{generate_text(72, 90)} {benchmark_text}"
    bad_rows = [
        (70, "qqxz 404 vvjq", None),
        (71, clean_rows[4][1].upper()),
        (72, contaminated_text),
    ]
    edge_case_rows = [(*row, None, None) for row in make_edge_case_rows()]
    data_dir = write_tables(
        spark,
        tmp_path,
        [*clean_rows, *bad_rows, *edge_case_rows],
        [(1, benchmark_text)],
    )

    docs_df, stage_id_counts = read_table(spark, data_dir, "documents"), []
    for name, stage in corpus_pipeline.STAGES:
        input_columns, docs_df = docs_df.columns, materialize(
            stage(spark, docs_df, data_dir), name
        )
        assert docs_df.columns == input_columns or name == "token_shards"
        stage_id_counts.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    assert [
        sorted(id_counts.keys() & {70, 71, 72}) for id_counts in stage_id_counts[:3]
    ] == [[71, 72], [72], []]
    assert all(stage_id_counts[2][doc_id] == 1 for doc_id, *_ in clean_rows)
    assert (
        max(stage_id_counts[3][doc_id] for doc_id, *_ in clean_rows) == 2
        and stage_id_counts[4] == stage_id_counts[3]
    )

    output_dir = str(tmp_path / "shards")
    end_to_end_df = corpus_pipeline.run(spark, data_dir, output_dir)
    assert to_sorted_tuples(end_to_end_df.collect()) == to_sorted_tuples(
        docs_df.collect()
    )
    assert (
        TokenShards.open(spark, output_dir).documents().count()
        == stage_id_counts[4].total()
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def sample_rows(spark, sample):
    return read_table(spark, sample, "documents").orderBy("doc_id").collect()


@pytest.fixture
def run(spark, sample):
    """Return a function that builds a query, simulates losing all executors, then collects rows."""

    def run_query(query):
        result_df = query(spark, sample)
        simulate_executor_loss(spark)
        return sorted(result_df.collect(), key=lambda row: row.doc_id)

    return run_query


def test_repeated_passages_on_sample(run, sample_rows):
    actual = [
        tuple(row[column] for column in COMPARED_COLUMNS)
        for row in run(queries.repeated_passages)
    ]
    assert actual == list(
        reference_passage_removal([row[:2] for row in sample_rows], 50)
    )


def test_token_shards_on_sample(run, sample_rows):
    expected, offset = [], 0
    for row in sample_rows:
        token_ids = np.array(
            [
                *reference_token_ids(
                    tokenizer_path(queries.TRAINING_TOKENIZER), row.text
                ),
                1,
            ],
            "<u4",
        )
        expected.append(
            (row.doc_id, offset, len(token_ids), zlib.crc32(token_ids.tobytes()))
        )
        offset += len(token_ids)
    assert run(queries.token_shards) == expected


def test_simhash_on_sample(run, sample_rows):
    expected = [
        f"{reference_fingerprint(row.text) % 2**64:016x}" for row in sample_rows
    ]
    assert [row.fingerprint for row in run(queries.simhash_groups)] == expected


def test_token_counts_on_sample(run, sample_rows):
    path = tokenizer_path(queries.COUNTING_TOKENIZER)
    token_counts = [
        (row, len(reference_token_ids(path, row.text))) for row in sample_rows
    ]
    expected = [
        (row.doc_id, len(row.text.encode()), n, n > 512) for row, n in token_counts
    ]
    assert [row[:4] for row in run(queries.token_counts)] == expected


def test_license_scan_on_sample(run, sample_rows):
    notice_flags = [
        "icense" in row.text or "rights reserved" in row.text for row in sample_rows
    ]
    detected_flags = [row.license is not None for row in run(queries.license_scan)]
    assert all(
        has_notice
        for has_notice, is_detected in zip(notice_flags, detected_flags)
        if is_detected
    )
    # Allow some misses because edited copies can contain corrupted notices.
    assert sum(detected_flags) >= 0.9 * sum(notice_flags) > 0


def test_source_mix_meets_budget_on_sample(run):
    allocation = run(queries.source_mix)
    total_size = sum(row.size for row in allocation)
    assert sum(row.taken for row in allocation) == pytest.approx(
        1.5 * total_size, rel=0.01
    )


def test_held_out_language_accuracy_on_sample(run, sample_rows):
    predictions = run(queries.language_id)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    is_correct = [
        prediction.lang_pred == row.lang
        for prediction, row in zip(predictions, sample_rows)
        if prediction.held_out
    ]
    assert np.mean(is_correct) >= 0.98


def test_benchmark_contamination_on_sample(spark, run, sample, sample_rows):
    benchmark_texts = [
        row.text for row in read_table(spark, sample, "benchmark").collect()
    ]
    exact_match_ids = {
        row.doc_id
        for row in sample_rows
        if any(text in row.text for text in benchmark_texts)
    }
    flagged_ids = {
        row.doc_id for row in run(queries.benchmark_leaks) if row.contaminated
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )
