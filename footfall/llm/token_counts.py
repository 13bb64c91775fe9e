"""Exact token counts for every prefix of a text.

A single pass builds a lookup table that answers any truncation or budget query without encoding.
Per-word tables are computed by dynamic programming, once per distinct word in each batch of a few
megabytes. This module concatenates them and corrects the entries where truncating the text would
change how it is split into words.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, get, least, size, transform, when

from footfall.llm.columns import sanitize_text, with_struct_fields
from footfall.llm.prefix_tables import PrefixTableBuilder
from footfall.llm.vocabulary import Vocabulary
from footfall.llm.workers import map_batches

TEXTS_PER_BATCH = 2048
CHARACTERS_AT_ONCE = 1 << 22
PASSAGE_CHARACTERS = 1 << 16

# Unicode whitespace. No word extends from non-whitespace into it, so text can be split there.
_WIDE_SPACES = [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_SPACES = "\t\n\v\f\r \x85\xa0" + "".join(map(chr, _WIDE_SPACES))
_IS_SPACE = np.isin(np.arange(max(_WIDE_SPACES) + 2), list(map(ord, _SPACES)))
_FIELD_PATTERN = re.compile(f"[{_SPACES}]*[^{_SPACES}]*")
# The last character of a whitespace run is split off, unless the prefix ends with that run.
_MULTI_SPACE_PATTERN = re.compile(f"[{_SPACES}][{_SPACES}]+")
# These contractions split into two words when their last letter is truncated.
_LONG_CONTRACTION_PATTERN = re.compile("'(?:re|ve|ll)")


class PrefixCounter:
    """Builds a table per text: entry ``n`` is the token count of its first ``n`` code points."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        if vocabulary.lower_cases or vocabulary.word_end:
            raise ValueError(
                "prefix counts need a vocabulary that leaves the text as it is"
            )
        self._vocabulary = vocabulary
        self._tables = PrefixTableBuilder(vocabulary)

    def __call__(self, texts: list[str]) -> Iterator[np.ndarray]:
        chunks, lookahead = itertools.tee(self._passages(texts))
        chunk_counts = zip(chunks, self._in_bundles(chunk for _, chunk, _ in lookahead))
        for _, text_chunks in itertools.groupby(
            chunk_counts, key=lambda entry: entry[0][0]
        ):
            table = [np.zeros(1, np.int32)]
            for (_, _, special_token), counts in text_chunks:
                if special_token:
                    counts = np.append(counts, counts[-len(special_token)] + 1)
                if len(counts) > 1:
                    table.append(counts[1:] + (table[-1][-1] - counts[0]))
            yield np.concatenate(table)

    def _passages(self, texts: list[str]) -> Iterator[tuple[int, str, str]]:
        """Split texts into bounded chunks, yielding ``(text_index, chunk, special_token)``.

        An incomplete special token counts as ordinary text, so a chunk includes all but the last
        character of its trailing special token, if any.
        """
        for text_index, text in enumerate(texts):
            for segment, special_token in self._vocabulary.stretches(text):
                start = 0
                while len(segment) > (
                    end := _find_field_end(segment, start + PASSAGE_CHARACTERS)
                ):
                    yield text_index, segment[start:end], ""
                    start = end
                yield text_index, segment[start:] + special_token[:-1], special_token

    def _in_bundles(self, chunks: Iterator[str]) -> Iterator[np.ndarray]:
        batch, num_chars = [], 0
        for chunk in chunks:
            batch.append(chunk)
            if (num_chars := num_chars + len(chunk)) >= CHARACTERS_AT_ONCE:
                yield from self._count(batch)
                batch, num_chars = [], 0
        if batch:
            yield from self._count(batch)

    def _count(self, chunks: list[str]) -> list[np.ndarray]:
        """Return each chunk's prefix table, with all of its entries offset by a constant."""
        space_runs = [list(_MULTI_SPACE_PATTERN.finditer(chunk)) for chunk in chunks]
        distinct_runs = list(
            {run[0] for chunk_runs in space_runs for run in chunk_runs}
        )
        tables = self._chain_words(chunks + distinct_runs)
        tokens_per_run = {
            run: counts[-1] - counts[0]
            for run, counts in zip(distinct_runs, tables[len(chunks) :])
        }
        for chunk, table, runs in zip(chunks, tables, space_runs):
            for run in runs:
                table[run.end()] = table[run.start()] + tokens_per_run[run[0]]
            for contraction in _LONG_CONTRACTION_PATTERN.finditer(chunk):
                table[contraction.end() - 1] = table[contraction.end() - 2] + 1
        return tables[: len(chunks)]

    def _chain_words(self, chunks: list[str]) -> list[np.ndarray]:
        fields, char_offsets = _split_fields(chunks)
        fields = fields.dictionary_encode()
        offsets = np.append(0, pc.binary_length(fields.dictionary).to_numpy().cumsum())
        merged_fields = _merge_fields(fields.dictionary, offsets).to_pylist()
        words = list(
            itertools.chain.from_iterable(map(self._vocabulary.words, merged_fields))
        )
        deltas = np.diff(self._tables.fill(words), prepend=np.int32(0))
        deltas[np.cumsum([0, *map(len, words)])[:-1]] = 1

        deltas = (
            pa.ListArray.from_arrays(offsets, deltas)
            .take(fields.indices)
            .flatten()
            .to_numpy()
        )
        totals = np.append(np.int32(0), deltas.cumsum(dtype=np.int32))[char_offsets]
        boundaries = itertools.accumulate(map(len, chunks), initial=0)
        return [
            totals[start : end + 1] for start, end in itertools.pairwise(boundaries)
        ]


def _split_fields(chunks: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Split chunks where whitespace begins; return the fields and each character's byte offset."""
    text = "".join([*chunks, " "])
    data = text.encode()
    char_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 != 2)
    is_space = _IS_SPACE.take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
    )
    is_boundary = np.append(True, is_space[1:] > is_space[:-1])
    is_boundary[np.cumsum(list(map(len, chunks)))] = True
    return (
        _build_string_array(pa.py_buffer(data), char_offsets[is_boundary]),
        char_offsets,
    )


def _merge_fields(fields: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate fields that stay separated by whitespace, to reduce pre-tokenizer calls."""
    trimmed_lengths = pc.binary_length(pc.utf8_ltrim(fields, _SPACES)).to_numpy()
    can_merge = (trimmed_lengths < np.diff(offsets))[1:] & (trimmed_lengths > 0)[:-1]
    return _build_string_array(
        fields.buffers()[2], np.delete(offsets, np.flatnonzero(can_merge) + 1)
    )


def _build_string_array(data: pa.Buffer, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), data
    )


def _find_field_end(text: str, position: int) -> int:
    return _FIELD_PATTERN.match(text, position).end()


def with_prefix_counts(
    docs_df: DataFrame, tokenizer_path: str, text_column: str = "text"
) -> DataFrame:
    """Add ``prefix_tokens``, an array of token counts for all prefixes, to store and query later.

    Its length is the number of code points plus one, so null and empty texts give ``[0]``. An
    existing column of that name is replaced.
    """
    compute_tables = functools.partial(
        _compute_prefix_tables, PrefixCounter(Vocabulary(tokenizer_path))
    )
    table = map_batches(
        docs_df.sparkSession, compute_tables, sanitize_text(text_column), "array<int>"
    )
    return docs_df.withColumn("prefix_tokens", table)


def tokens_in_prefix(table: Column, max_chars: Column) -> Column:
    """Return the token count of a text truncated to at most ``max_chars`` code points."""
    return get(table, least(max_chars, size(table) - 1))


def longest_prefix_within(table: Column, max_tokens: Column) -> Column:
    """Return the length in code points of the longest prefix with at most ``max_tokens`` tokens.

    Completing a word can lower the count, so this is not always where the limit is first reached.
    """
    return array_max(
        transform(table, lambda count, index: when(count <= max_tokens, index))
    )


def count_tokens(
    docs_df: DataFrame, tokenizer_path: str, limit: int, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, ``over_limit`` and ``fit_chars`` (longest prefix length within the limit).

    The values are read from each full text's prefix table in the task that builds it, and replace
    any columns of those names. No special tokens are added, and one found in the text counts as a
    single token. Null and empty texts have no tokens, and duplicate rows are counted separately.
    Runtime is linear in text length, even for a single long word. Empty input gives empty output,
    and no shuffle is needed.
    """
    if limit < 0:
        raise ValueError(f"limit must not be negative, got {limit}")
    compute_stats = functools.partial(
        _compute_token_stats, PrefixCounter(Vocabulary(tokenizer_path)), limit
    )
    schema = "n_tokens bigint, over_limit boolean, fit_chars bigint"
    text = sanitize_text(text_column)
    return with_struct_fields(
        docs_df,
        map_batches(docs_df.sparkSession, compute_stats, text, schema, TEXTS_PER_BATCH),
    )


def _compute_prefix_tables(counter: PrefixCounter, texts: pa.Array) -> pa.Array:
    return pa.array(counter(texts.to_pylist()), pa.list_(pa.int32()))


def _compute_token_stats(
    counter: PrefixCounter, limit: int, texts: pa.Array
) -> pa.StructArray:
    tables = counter(texts.to_pylist())
    totals, fit_chars = np.array(
        [(table[-1], np.flatnonzero(table <= limit)[-1]) for table in tables]
    ).T
    return pa.StructArray.from_arrays(
        [totals, totals > limit, fit_chars], ["n_tokens", "over_limit", "fit_chars"]
    )
