"""End-to-end tests of the corpus queries and pipeline against Python and SQL references."""

import hashlib
import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from footfall.llm import queries, queries_sql
from footfall.sinks.scratch import Stage
from tests.helpers import assert_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_with_extra_columns,
    read_stored_rows,
    make_documents_table,
)
from tests.llm.test_mixing import assert_near_targets
from tests.llm.test_sharding import expected_shard_positions
from tests.llm.test_simhash import reference_components
from tests.llm.test_tokens import library, reference_token_ids


@pytest.fixture(scope="module")
def texts(small_shop):
    return read_stored_rows(small_shop, "documents", "doc_id", "text")


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def reference_token_digests(tokenizer_path, doc_id, text):
    token_ids = reference_token_ids(tokenizer_path, text)
    decoded = (
        library(tokenizer_path).decode(token_ids, skip_special_tokens=False).encode()
    )
    digests = [
        hashlib.sha256(data).hexdigest()
        for data in (np.array(token_ids, "<u4"), decoded)
    ]
    return doc_id, len(token_ids), *digests


def test_shuffled_shards_match_reference(spark, small_shop, texts):
    sharded_df = queries.shuffled_shards(spark, small_shop)
    assert_rows(
        sharded_df.select("shard", "slot"), expected_shard_positions(len(texts), 16)
    )
    encoded = [(doc_id, text.encode()) for doc_id, text in texts]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "rows", None)
        for doc_id, data in encoded
    ]
    assert_rows(sharded_df.drop("shard", "slot"), expected)


def test_quality_scores_are_accurate_without_holdout_leakage(
    spark, small_shop, texts, tmp_path
):
    labels = dict(read_stored_rows(small_shop, "labels", "doc_id", "quality"))
    scores = sorted(collect_tuples(queries.quality_scores(spark, small_shop)))
    assert [row[:2] for row in scores] == [
        (doc_id, assign_fold(doc_id, 5) == 0) for doc_id, _ in sorted(texts)
    ]
    correct = [
        labels[doc_id] == predicted
        for doc_id, is_holdout, _, predicted in scores
        if is_holdout and doc_id in labels
    ]
    assert np.mean(correct) > 0.95

    flipped_labels = [
        (doc_id, label ^ (assign_fold(doc_id, 5) == 0))
        for doc_id, label in labels.items()
    ]
    flipped_labels = spark.createDataFrame(flipped_labels, "doc_id long, quality int")
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    pq.write_table(make_documents_table(texts), tmp_path / "documents.parquet")
    assert (
        sorted(collect_tuples(queries.quality_scores(spark, str(tmp_path)))) == scores
    )


def test_language_predictions_are_accurate_without_holdout_leakage(
    spark, small_shop, tmp_path
):
    rows = sorted(read_stored_rows(small_shop, "documents", "doc_id", "text", "lang"))
    predictions = sorted(collect_tuples(queries.document_languages(spark, small_shop)))
    assert [row[:2] for row in predictions] == [
        (doc_id, assign_fold(doc_id, 4) == 2) for doc_id, *_ in rows
    ]
    labels = {doc_id: lang for doc_id, _, lang in rows}
    holdout_results = [
        (labels[doc_id] == predicted, score)
        for doc_id, is_holdout, predicted, score in predictions
        if is_holdout
    ]
    accuracy, confidence = np.mean(holdout_results, axis=0)
    assert accuracy > 0.97 and confidence == pytest.approx(accuracy, abs=0.03)

    masked_rows = [
        (doc_id, text, "secret" if assign_fold(doc_id, 4) == 2 else lang)
        for doc_id, text, lang in rows
    ]
    pq.write_table(make_documents_table(masked_rows), tmp_path / "documents.parquet")
    assert (
        sorted(collect_tuples(queries.document_languages(spark, str(tmp_path))))
        == predictions
    )


def test_exact_duplicates_match_sql(spark, small_shop):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small_shop}/documents.parquet").create_view("documents")
        expected = conn.sql(queries_sql.EXACT_DUPLICATES_SQL).fetchall()
    assert_rows(queries.exact_copies(spark, small_shop), expected)


def test_near_duplicates_match_reference(spark, small_shop, texts):
    expected = [
        (doc_id, f"{simhash % 2**64:016x}", min_id)
        for doc_id, simhash, min_id in reference_components(texts)
    ]
    assert_rows(queries.near_copies(spark, small_shop), expected)


def test_source_mix_is_within_tolerance_of_targets(spark, small_shop):
    rows = read_stored_rows(small_shop, "documents", "doc_id", "text", "lang", "source")
    mix_df = queries.source_mix(spark, small_shop)
    assert_near_targets(
        mix_df.filter("taken = copies * size"), rows, queries.MIX_CONFIG
    )


def test_token_counts_and_digests(spark, small_shop, texts, vocabularies):
    tokenizer_path = vocabularies["bytes"]
    expected_counts = [
        (doc_id, len(text.encode()), len(reference_token_ids(tokenizer_path, text)))
        for doc_id, text in texts
    ]
    counts_df = queries.token_counts(spark, small_shop).drop("fit_chars")
    assert_rows(counts_df, [(*row, row[-1] > 1024) for row in expected_counts])
    expected_digests = [
        reference_token_digests(vocabularies["words"], *row) for row in texts
    ]
    assert_rows(queries.token_digests(spark, small_shop), expected_digests)


def test_page_texts_match_article_elements(spark, small_shop):
    expected = []
    for page_id, url, page in read_stored_rows(
        small_shop, "pages", "page_id", "url", "html"
    ):
        article = re.sub(
            "</?b>", "", page.partition("<article>")[2].partition("</article>")[0]
        )
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>?", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_texts(spark, small_shop), expected)


def test_each_stage_processes_full_output_of_previous_stage(
    spark, small_shop, texts, vocabularies
):
    docs_df = queries.read_corpus_table(spark, small_shop)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        schema = docs_df.schema
        docs_df = Stage(stage(spark, docs_df, small_shop)).rows
        assert docs_df.schema == schema
        stage_outputs.append(sorted(collect_tuples(docs_df.select("doc_id", "text"))))
    lang_filtered, exact_deduped, near_deduped, mixed = stage_outputs
    assert set(lang_filtered) <= set(texts) and len(lang_filtered) > 0.98 * len(texts)
    assert exact_deduped == sorted(
        (doc_id, text)
        for text, doc_id in {text: doc_id for doc_id, text in lang_filtered}.items()
    )
    assert [doc_id for doc_id, _ in near_deduped] == sorted(
        {min_id for *_, min_id in reference_components(exact_deduped)}
    )
    assert set(mixed) < set(near_deduped) and set(Counter(mixed).values()) == {1, 2}
    word_counts = [
        sum(len(text.split()) for _, text in rows) for rows in (near_deduped, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.03)

    tokens_df = corpus_pipeline.run(spark, small_shop).drop("source", "token_ids")
    assert_rows(
        tokens_df,
        [reference_token_digests(vocabularies["words"], *row) for row in mixed],
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows(spark, vocabularies, name, rows):
    docs_df = make_documents_with_extra_columns(spark, rows)
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = Stage(stage(spark, docs_df, "")).rows
    if name == corpus_pipeline.STAGES[-1][0]:
        expected_digests = [
            reference_token_digests(vocabularies["words"], *row[:2]) for row in rows
        ]
        assert_rows(result_df.drop("source", "token_ids"), expected_digests)
    else:
        assert result_df.columns == docs_df.columns and set(
            collect_tuples(result_df)
        ) <= set(collect_tuples(docs_df))
        assert result_df.isEmpty() == (not rows)
