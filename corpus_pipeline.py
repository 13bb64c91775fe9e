"""From raw documents to the token ids of a deduplicated, weighted training mix.

Each stage consumes the full output of the previous one. All stages except the last return input
rows with every column unchanged, regardless of its name. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from footfall.llm import queries
from footfall.llm.exact_dedup import drop_exact_duplicates
from footfall.llm.language import filter_by_language_score
from footfall.llm.mixing import mix_sources
from footfall.llm.simhash import drop_near_duplicates
from footfall.session import build_session
from footfall.sinks.files import Location
from footfall.sinks.scratch import passing_stages, new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or do not confidently match a trained language."""
    return filter_by_language_score(
        docs, queries.fit_language_model_on_train_split(docs)
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop, keep or duplicate rows to move each source, including null, toward its target weight."""
    return mix_sources(docs, queries.MIX_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and decode every row of the mix, including duplicates. Null text has no tokens."""
    return queries.encode_and_decode(docs).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "source", "token_ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mix_sources", mix_to_weights),
    ("bpe_encode_decode", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Intermediate output is written to the shared scratch directory, so losing an executor reruns at
    most one stage's tasks. A stage's temporary tables and input are freed right after that write.
    """
    docs = queries.read_corpus_table(spark, sf_dir)
    previous_dir = None
    *filter_stages, (_, final_stage) = STAGES
    for name, stage in filter_stages:
        stage_dir = Location(spark, new_scratch_path(spark, name))
        with passing_stages():
            output_df = stage(spark, docs, sf_dir)
            stage_dir.create(output_df.write.parquet)
        if previous_dir:
            previous_dir.discard()
        docs = spark.read.schema(output_df.schema).parquet(stage_dir.path)
        previous_dir = stage_dir
    return final_stage(spark, docs, sf_dir)


def run_with_checkpoints(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like :func:`run`, but checkpoint intermediate output in ``work_dir`` under each stage's name.

    Checkpoints are written atomically, so an interrupted run resumes from the first stage without
    one. Raises ``ValueError`` if ``work_dir`` was initialized with different input files.
    """
    docs = queries.read_corpus_table(spark, sf_dir)
    checkpoint_root = Location(spark, work_dir)
    input_hash = hashlib.sha256(
        "\n".join(sorted(docs.inputFiles())).encode()
    ).hexdigest()
    input_marker = checkpoint_root / "_input.json"
    input_marker.publish_json(input_hash)
    if input_marker.read_json() != input_hash:
        raise ValueError(f"{work_dir} holds the stages of other input than {sf_dir}")
    *filter_stages, (_, final_stage) = STAGES
    for name, stage in filter_stages:
        stage_dir = checkpoint_root / name
        if not stage_dir.exists():
            with passing_stages():
                stage_dir.publish(stage(spark, docs, sf_dir).write.parquet)
        docs = spark.read.schema(docs.schema).parquet(stage_dir.path)
    return final_stage(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the token ids"
    )
    parser.add_argument(
        "--work", help="a folder that keeps finished stages for a later attempt"
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    if args.work:
        tokens = run_with_checkpoints(spark, args.data, args.work)
    else:
        tokens = run(spark, args.data)
    tokens.write.parquet(args.output)


if __name__ == "__main__":
    main()
