"""Queries that run each corpus operator with production settings on a directory of tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality) and
``pages`` (page_id, url, html). Queries cover every input row and replace long outputs with digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from footfall.llm.bpe import round_trip_texts
from footfall.llm.columns import assign_fold, text_or_empty
from footfall.llm.exact_dedup import find_duplicates
from footfall.llm.fingerprints import to_hex, with_fingerprint
from footfall.llm.language import LanguageModel, fit_language_model, identify_languages
from footfall.llm.main_text import extract_main_text
from footfall.llm.mixing import MixConfig, plan_mix
from footfall.llm.quality import fit_quality_model, score_quality
from footfall.llm.sharding import shard_table
from footfall.llm.simhash import find_near_duplicates
from footfall.llm.token_counts import count_tokens
from footfall.llm.vocabulary import resolve_tokenizer_path
from footfall.sources.tables import table_path

NUM_SHARDS = 16
MIN_QUALITY_SCORE = 0.3
COUNTING_VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
MIX_CONFIG = MixConfig(weights=(5, 2, 1), volume=1.5, max_repeats=2)
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
ENCODING_VOCABULARY = "word_bpe_49k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 16 shuffled shards whose row counts differ by at most one."""
    text = text_or_empty("text")
    return shard_table(spark, table_path(data_dir, "documents"), NUM_SHARDS).select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a network trained without the 20% holdout labels."""
    docs_df = read_corpus_table(spark, data_dir)
    is_holdout = assign_fold("doc_id", 5).eqNullSafe(0)
    network = fit_quality_model(
        docs_df, read_corpus_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    return score_quality(docs_df, network).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest id in its group of exact duplicates."""
    return find_duplicates(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint for each document that is independent of paragraph order."""
    docs_df = with_fingerprint(read_corpus_table(spark, data_dir))
    return docs_df.select("doc_id", to_hex(col("fingerprint")).alias("fingerprint"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens and the characters that fit within the 1,024-token limit."""
    path = resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    return count_tokens(read_corpus_table(spark, data_dir), path, TOKEN_LIMIT).select(
        "doc_id",
        octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        "over_limit",
        "fit_chars",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article from each web page as plain text."""
    pages_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the words sampled from each document for a mix 1.5 times the size of the corpus."""
    sampled_words = (col("copies") * col("size")).alias("taken")
    plan_df = plan_mix(read_corpus_table(spark, data_dir), MIX_CONFIG)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def _is_language_holdout() -> Column:
    return assign_fold("doc_id", 4).eqNullSafe(2)


def fit_language_model_on_train_split(docs_df: DataFrame) -> LanguageModel:
    """Fit a language model on 75% of the documents, holding out the rest for evaluation."""
    return fit_language_model(docs_df.filter(~_is_language_holdout()))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% holdout set."""
    docs_df = read_corpus_table(spark, data_dir)
    return identify_languages(
        docs_df, fit_language_model_on_train_split(docs_df)
    ).select("doc_id", _is_language_holdout().alias("held_out"), "lang_pred", "score")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its group of near-duplicates."""
    groups_df = find_near_duplicates(
        read_corpus_table(spark, data_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def encode_and_decode(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Add ``token_ids`` and ``decoded``, their SHA-256 digests, and ``n_tokens``."""
    path = resolve_tokenizer_path(ENCODING_VOCABULARY, tokenizer_dir)
    return round_trip_texts(docs_df, path).withColumns(
        {
            "n_tokens": size("token_ids").cast("long"),
            "decoded_sha256": sha2("decoded", 256),
        }
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    encoded_df = encode_and_decode(read_corpus_table(spark, data_dir), tokenizer_dir)
    return encoded_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
