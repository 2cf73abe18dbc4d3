"""Test n-gram profiles against a naive reference implementation, and accuracy on held-out texts."""

import numpy as np
import pytest
import regex

from secondcart.llm import language
from secondcart.llm.language import LanguageModel, NgramProfiler
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LANGUAGES = sorted(SYLLABLES)


def reference_profile(profiler, text):
    lowered = "".join(character.lower()[0] for character in text)
    letters = regex.sub(r"[^\p{L}\p{M}]+", " ", f" {lowered} ")
    vectors = 1 - 2 * profiler.letter_bits(np.array([*map(ord, letters)])).astype(int)
    profile = np.zeros(profiler.dimensions)
    for start in range(len(letters) - profiler.ngram + 1):
        profile += np.prod(
            [np.roll(vectors[start + n], n) for n in range(profiler.ngram)], axis=0
        )
    return profile


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (n, generate_text(n, 60, LANGUAGES[n % 3]), LANGUAGES[n % 3]) for n in range(90)
    ]
    invalid_rows = [
        (100, generate_text(0, 50), None),
        (101, None, "xx"),
        (102, "1 2 3", "yy"),
    ]
    return with_conflicting_columns(documents(spark, [*rows, *invalid_rows]))


@pytest.fixture(scope="module")
def model(training):
    return LanguageModel.fit(training)


@pytest.mark.parametrize("ngram", [1, 2, 3, 4, 6])
def test_ngram_profiles_match_reference(monkeypatch, ngram):
    monkeypatch.setattr(language, "_BLOCK_CHARACTERS", 101)
    monkeypatch.setattr(language, "_BLOCK_NGRAMS", 16)
    profiler = NgramProfiler(dimensions=128, ngram=ngram)
    texts = [*(generate_text(1, 40, lang) for lang in LANGUAGES), *EDGE_CASE_TEXTS[1:]]
    profiles = profiler.bundle(texts, np.arange(len(texts)), len(texts))
    assert np.array_equal(
        profiles, [reference_profile(profiler, text) for text in texts]
    )


def test_predicts_language_of_held_out_texts(spark, model):
    rows = [
        (n, generate_text(n, 4 + n % 50, LANGUAGES[n % 3]), "wrong")
        for n in range(1_000, 1_600)
    ]
    rows.append((2_000, generate_text(0, 200_000, LANGUAGES[2_000 % 3]), None))
    predictions = model.predict(documents(spark, rows).coalesce(1)).collect()
    assert model.languages == tuple(LANGUAGES) and len(predictions) == len(rows)
    assert all(
        row.lang_pred == LANGUAGES[row.doc_id % 3] and 0.1 < row.score <= 1
        for row in predictions
    )


def test_model_is_independent_of_partitioning(training, model):
    assert np.array_equal(
        LanguageModel.fit(training.repartition(7)).prototypes, model.prototypes
    )


def test_texts_without_letters_are_undetermined(spark, model):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    for text, (lang, score) in docs_df.select("text", model.guess("text")).collect():
        assert (lang == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= score <= (lang != "und")


def test_unrecognised_texts_are_dropped(spark, model):
    texts = [
        generate_text(1, 5),
        generate_text(2, 80, "de"),
        None,
        "404",
        "qqxz vvjq zzkq",
        "日本語のテキストです",
    ]
    docs_df = with_conflicting_columns(documents(spark, enumerate(texts)))
    filtered_df = model.keep_recognised(docs_df)
    assert filtered_df.columns == docs_df.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [0, 1]
    assert [
        row.doc_id for row in model.keep_recognised(docs_df, languages=["de"]).collect()
    ] == [1]


def test_tie_breaking_and_empty_model(spark):
    tied_df = documents(spark, [(1, "same words", "zz"), (2, "same words", "aa")])
    assert {
        row.lang_pred for row in LanguageModel.fit(tied_df).predict(tied_df).collect()
    } == {"aa"}
    empty_model = LanguageModel.fit(documents(spark, []))
    assert {row[1:] for row in empty_model.predict(tied_df).collect()} == {("und", 0)}
    assert empty_model.predict(documents(spark, [])).collect() == []
