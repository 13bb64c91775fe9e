"""Tests for model persistence, resuming from checkpoints and the CLI. All text is synthetic."""

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from footfall.llm.__main__ import main
from footfall.llm.language import NUM_FEATURES, FtrlConfig, LanguageModel, train_model
from footfall.llm.quality import ByteNetwork, train_network
from footfall.llm.sampling import Sample
from tests.helpers import assert_rows, collect_tuples
from tests.llm.corpus import SYLLABLES, generate_text, make_documents_table


@pytest.mark.parametrize("labels", [list(SYLLABLES) * 6, []], ids=["fitted", "blank"])
def test_language_model_round_trip_preserves_predictions(spark, tmp_path, labels):
    texts = [generate_text(n, 20, lang) for n, lang in enumerate(labels)]
    sample = Sample(texts, labels, np.ones(len(texts)))
    idf = np.ones(NUM_FEATURES, np.float32)
    model = train_model(sample, idf, FtrlConfig(updates=100))
    model.save(spark, f"{tmp_path}/model")
    loaded = LanguageModel.load(spark, f"{tmp_path}/model")
    for text in ["", *[generate_text(99, 3, lang) for lang in SYLLABLES]]:
        assert loaded.predict(text) == model.predict(text)


def test_network_save_preserves_scores_and_rejects_overwrite(spark, tmp_path):
    network = train_network(
        Sample([generate_text(1), "#" * 300], [1, 0], np.ones(2)), steps=5, seed=0
    )
    network.save(spark, f"{tmp_path}/network")
    loaded = ByteNetwork.load(spark, f"{tmp_path}/network")
    assert (
        loaded.probability(generate_text(2))
        == network.probability(generate_text(2))
        != 0.5
    )
    with pytest.raises(FileExistsError):
        network.save(spark, f"{tmp_path}/network")


def test_resumed_run_skips_completed_stages(spark, tmp_path, monkeypatch):
    calls = []

    def make_filter_stage(name, condition):
        def stage(session, docs_df, sf_dir):
            calls.append(name)
            should_fail = calls == ["first", "second"]
            return docs_df.filter(
                "raise_error('cut short') IS NULL" if should_fail else condition
            )

        return name, stage

    conditions = {
        "first": "doc_id != 1",
        "second": "doc_id != 2",
        "last": "doc_id != 3",
    }
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_filter_stage(*pair) for pair in conditions.items()],
    )
    for data_dir in (tmp_path, tmp_path / "other"):
        data_dir.mkdir(exist_ok=True)
        pq.write_table(
            make_documents_table([(n, "text") for n in range(5)]),
            data_dir / "documents.parquet",
        )

    checkpoint_dir = f"{tmp_path}/work"
    with pytest.raises(Exception, match="cut short"):
        corpus_pipeline.run_with_checkpoints(spark, str(tmp_path), checkpoint_dir)
    result_df = corpus_pipeline.run_with_checkpoints(
        spark, str(tmp_path), checkpoint_dir
    )
    assert_rows(result_df.select("doc_id"), [(0,), (4,)])
    assert calls == ["first", "second", "second", "last"]
    with pytest.raises(ValueError, match="other input"):
        corpus_pipeline.run_with_checkpoints(spark, f"{tmp_path}/other", checkpoint_dir)


def test_cli_writes_report(spark, tmp_path):
    rows = [(1, "one\ntwo"), (2, "two\none"), (3, None)]
    pq.write_table(make_documents_table(rows), tmp_path / "documents.parquet")
    main(
        [
            "document_fingerprints",
            "--data",
            str(tmp_path),
            "--output",
            f"{tmp_path}/out",
        ],
        spark,
    )
    fingerprints = dict(collect_tuples(spark.read.parquet(f"{tmp_path}/out")))
    assert fingerprints[1] == fingerprints[2] != fingerprints[3] and set(
        fingerprints[3]
    ) == {"0"}
