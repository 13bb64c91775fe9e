"""Tests for language identification, using synthetic languages and Python references."""

import re
from collections import Counter

import numpy as np
import pytest

from footfall.llm import language
from footfall.llm.language import (
    FtrlConfig,
    count_ngrams,
    fit_language_model,
    fit_temperature,
    identify_languages,
    compute_idf,
    filter_by_language_score,
)
from tests.helpers import assert_rows, get_physical_plan, collect_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents_with_extra_columns,
    documents,
    generate_text,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 5 + n, lang), lang)
        for n in range(60)
        for lang in SYLLABLES
    ]
    return fit_language_model(
        make_documents_with_extra_columns(spark, rows + EDGE_CASE_ROWS)
    )


@pytest.mark.parametrize("text", ["", "12 !", "Abab, AB-ba 9é", LONG_TEXT], ids=len)
def test_ngram_counts_cover_full_text(text):
    normalized = "  " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d]+", text.lower())
    )
    end_offsets = range(3, len(normalized) + 1)
    expected = Counter(
        normalized[end - length : end] for end in end_offsets for length in (1, 2, 3)
    )
    _, counts = count_ngrams(text)
    assert counts.sum() == expected.total()
    assert len(expected) - 2 <= len(counts) <= len(expected)


def test_idf_is_computed_over_all_documents(spark):
    docs_df = documents(spark, [(n, "ab" if n % 10 else "ab ab c") for n in range(999)])
    idf = compute_idf(docs_df.select("text"))
    assert idf[count_ngrams("ab")[0]] == pytest.approx(1)
    assert idf[count_ngrams("ab c")[0]].max() == pytest.approx(1 + np.log(1000 / 101))


def test_l1_penalty_zeroes_weights_and_l2_shrinks_them():
    vectors = [(np.array([n % 2, 2 + n]), np.float32([1, 0.01])) for n in range(40)]

    def fit_weights(l1, l2):
        return FtrlConfig(l1=l1, l2=l2, updates=200).fit(
            vectors, np.arange(40) % 2, (42, 2)
        )

    assert fit_weights(0, 0).all()
    assert np.flatnonzero(fit_weights(0.1, 0).any(axis=1)).tolist() == [0, 1]
    assert 0 < fit_weights(0, 20)[0, 0] < fit_weights(0, 0)[0, 0]


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (4000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_predicts_holdout_languages_from_full_text(model):
    for lang in SYLLABLES:
        predictions = [
            model.predict(generate_text(n, 12, lang)) for n in range(1000, 1050)
        ]
        assert all(
            predicted == lang and 0.65 < score <= 1 for predicted, score in predictions
        )
    assert (
        model.predict(
            "1 " * language.CHARACTERS_AT_ONCE + generate_text(0, 30, "east")
        )[0]
        == "east"
    )


def test_edge_case_rows_are_identified_or_undetermined(spark, model):
    docs_df = make_documents_with_extra_columns(spark)
    predictions_df = identify_languages(docs_df, model)
    assert_rows(
        predictions_df.drop("lang_pred", "score"),
        collect_tuples(docs_df.drop("lang_pred", "score")),
    )
    for text, lang, predicted, score in collect_tuples(
        predictions_df.select("text", "lang", "lang_pred", "score")
    ):
        if any(map(str.isalpha, text or "")):
            assert (
                predicted in SYLLABLES and lang in (predicted, None) and 0 < score <= 1
            )
        else:
            assert (predicted, score) == ("und", 0)


def test_filter_drops_unidentified_rows_and_evaluates_udf_once(spark, model):
    rows = [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (2, None),
        (3, "404"),
        (4, "中文"),
    ]
    filtered_df = filter_by_language_score(
        make_documents_with_extra_columns(spark, rows), model
    )
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert_rows(
        filtered_df, collect_tuples(make_documents_with_extra_columns(spark, rows[:2]))
    )


@pytest.mark.parametrize(
    ("labelled", "answer"), [([], ("und", 0)), ([(1, "a", "x")], ("x", 1))]
)
def test_model_trained_on_zero_or_one_language(spark, labelled, answer):
    model = fit_language_model(documents(spark, labelled))
    docs_df = documents(spark, [(1, "b"), (2, "")])
    predictions_df = identify_languages(docs_df, model).select(
        "doc_id", "lang_pred", "score"
    )
    assert_rows(predictions_df, [(1, *answer), (2, "und", 0)])
    assert_rows(filter_by_language_score(docs_df, model).select("doc_id"), [(1,)])
