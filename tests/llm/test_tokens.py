"""Test encoding, decoding and prefix token counts against Hugging Face tokenizers."""

import functools
import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from footfall.llm import prefix_tables, token_counts, vocabulary
from footfall.llm.bpe import (
    Decoder,
    Encoder,
    decode_tokens,
    encode_texts,
    merge_long,
    merge_short,
)
from footfall.llm.token_counts import (
    PrefixCounter,
    count_tokens,
    longest_prefix_within,
    tokens_in_prefix,
    with_prefix_counts,
)
from footfall.llm.vocabulary import BoundedCache, Vocabulary
from tests.helpers import assert_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_with_extra_columns,
    documents,
    generate_text,
)

EDGE_CASE_FRAGMENTS = [
    *"a l e the ing aaaa ==== ' 's 're 'll 1 23 ² ! ... <| <|endoftext|> <|startoftext|>".split(),
    *"é ß İ ǅ Σ ΑΣ 中文 \U0001f600 \N{COMBINING ACUTE ACCENT} \N{ZERO WIDTH SPACE}".split(
        " "
    ),
    *"   \n\n\t\r\0\x1c\x85\xa0\N{IDEOGRAPHIC SPACE}\N{MONGOLIAN VOWEL SEPARATOR}",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
).map("".join)
many_examples = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@functools.cache
def library(path):
    return Tokenizer.from_file(path)


def reference_token_ids(path, text):
    return library(path).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("kind", ["bytes", "words"])
def test_encoding_and_decoding_match_reference_tokenizer(vocabularies, kind):
    path = vocabularies[kind]
    encode = Encoder(Vocabulary(path))
    decode = Decoder(Vocabulary(path))

    @many_examples
    @given(TEXT_STRATEGY)
    def assert_matches_reference(text):
        expected_ids = reference_token_ids(path, text)
        assert encode(text).tolist() == expected_ids
        (decoded,) = decode(pa.array([expected_ids], pa.list_(pa.int32()))).to_pylist()
        assert decoded == library(path).decode(expected_ids, skip_special_tokens=False)

    assert_matches_reference()


@pytest.mark.parametrize("in_tiny_pieces", [False, True])
def test_prefix_counts_match_encoding_each_prefix(
    vocabularies, monkeypatch, in_tiny_pieces
):
    if in_tiny_pieces:
        monkeypatch.setattr(token_counts, "PASSAGE_CHARACTERS", 2)
        monkeypatch.setattr(token_counts, "CHARACTERS_AT_ONCE", 9)
        monkeypatch.setattr(prefix_tables, "LONGEST_SHORT_WORD", 4)
        monkeypatch.setattr(prefix_tables, "REMEMBERED_PAIRS", 7)
    path = vocabularies["bytes"]
    counter = PrefixCounter(Vocabulary(path))

    @many_examples
    @given(st.lists(TEXT_STRATEGY, max_size=3))
    def assert_matches_reference(texts):
        for text, counts in zip(texts, counter(texts), strict=True):
            prefixes = [text[:end] for end in range(len(text) + 1)]
            assert counts.tolist() == [
                len(reference_token_ids(path, prefix)) for prefix in prefixes
            ]

    assert_matches_reference()


@pytest.mark.parametrize(
    "word", ["a", "a" * 301, "ab" * 99, generate_text(1).replace(" ", "")], ids=len
)
def test_heap_merge_matches_rank_array_merge(vocabularies, word):
    vocab = Vocabulary(vocabularies["bytes"])
    token_ids = [vocab.byte_ids[byte] for byte in word.encode()]
    assert merge_long(token_ids[:], vocab) == merge_short(token_ids, vocab)


def test_very_long_word_avoids_quadratic_runtime(vocabularies):
    path = vocabularies["bytes"]
    word = "ha" * 20_000 + "a" * 60_001
    assert Encoder(Vocabulary(path))(word).tolist() == reference_token_ids(path, word)
    assert next(PrefixCounter(Vocabulary(path))([word]))[-1] == len(
        reference_token_ids(path, word)
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("kind", ["bytes", "words"])
def test_encodes_and_decodes_edge_case_rows(spark, vocabularies, kind, rows):
    path = vocabularies[kind]
    docs_df = make_documents_with_extra_columns(spark, rows)
    round_trip_df = decode_tokens(encode_texts(docs_df, path), path)
    assert_rows(
        round_trip_df.drop("token_ids", "decoded"),
        collect_tuples(docs_df.drop("token_ids")),
    )
    for text, token_ids, decoded in collect_tuples(
        round_trip_df.select("text", "token_ids", "decoded")
    ):
        assert token_ids == reference_token_ids(path, text)
        assert decoded == library(path).decode(token_ids, skip_special_tokens=False)
        assert kind == "words" or decoded == (text or "")


def test_decode_handles_null_empty_and_invalid_token_ids(spark, vocabularies):
    path = vocabularies["bytes"]
    partial_char_ids = reference_token_ids(path, "\U0001f600")[:1]
    rows = [(0, None), (1, []), (2, [None, 64, -1, 10**6, 65]), (3, partial_char_ids)]
    decoded_df = decode_tokens(
        spark.createDataFrame(rows, "n int, token_ids array<int>"), path
    )
    expected = enumerate(["", "", "ab", "\N{REPLACEMENT CHARACTER}"])
    assert_rows(decoded_df.select("n", "decoded"), expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_token_counts_and_truncation_lengths_for_edge_case_rows(
    spark, vocabularies, rows
):
    path = vocabularies["bytes"]
    docs_df = make_documents_with_extra_columns(spark, rows)
    limit = len(reference_token_ids(path, "12345 !!!"))
    counts_df = count_tokens(docs_df, path, limit)
    added_cols = ["n_tokens", "over_limit", "fit_chars"]
    assert_rows(counts_df.drop(*added_cols), collect_tuples(docs_df.drop(*added_cols)))
    for text, n_tokens, over_limit, fit_chars in collect_tuples(
        counts_df.fillna("", "text").select("text", *added_cols)
    ):
        assert (n_tokens, over_limit) == (
            len(reference_token_ids(path, text)),
            n_tokens > limit,
        )
        prefix_ends = range(min(len(text), 100) + 1)
        assert fit_chars == max(
            end
            for end in prefix_ends
            if len(reference_token_ids(path, text[:end])) <= limit
        )


def test_prefix_lookups_use_only_precomputed_counts(spark, vocabularies):
    path = vocabularies["bytes"]
    text = "An international affair"
    counts = [
        len(reference_token_ids(path, text[:end])) for end in range(len(text) + 1)
    ]
    assert max(counts[:16]) > counts[16] == 2
    counts_df = with_prefix_counts(documents(spark, [(1, text)]), path)
    counts_col = col("prefix_tokens")
    lookups = [tokens_in_prefix(counts_col, lit(end)) for end in (0, 11, 999)]
    lookups += [
        longest_prefix_within(counts_col, lit(budget)) for budget in (0, 2, 999)
    ]
    assert_rows(counts_df.select(*lookups), [(0, counts[11], 3, 0, 16, len(text))])


def test_rejects_unsupported_tokenizer_configs(vocabularies, tmp_path):
    spec = json.loads(Path(vocabularies["bytes"]).read_text(encoding="utf-8"))
    (tmp_path / "other.json").write_text(
        json.dumps({**spec, "normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="is supported"):
        Vocabulary(tmp_path / "other.json")
    with pytest.raises(ValueError, match="leaves the text as it is"):
        PrefixCounter(Vocabulary(vocabularies["words"]))


def test_cache_size_stays_bounded(monkeypatch):
    monkeypatch.setattr(vocabulary, "MEMO_ENTRIES", 8)
    cache = BoundedCache(len)
    keys = [*map(str, range(100)), "x" * 99]
    assert [cache[key] for key in keys] == list(map(len, keys))
    assert len(cache) <= 8 and keys[0] in cache and keys[-1] not in cache
