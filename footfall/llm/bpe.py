"""Byte-pair encoding (BPE) and decoding, using a contiguous array of merge ranks."""

from __future__ import annotations

import functools
import hashlib
import heapq
import sys
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from footfall.llm.columns import sanitize_text, with_struct_fields
from footfall.llm.vocabulary import BoundedCache, Vocabulary, symbols_to_bytes
from footfall.llm.words import iter_word_batches
from footfall.llm.workers import map_batches, map_texts

LONGEST_SHORT_WORD = 128
_NO_MERGE = sys.maxsize


def merge_short(parts: list[int], vocabulary: Vocabulary) -> list[int]:
    """Apply BPE merges to a word's parts in place, using a linear scan.

    ``ranks[i]`` is the rank of the pair starting at ``parts[i]``. Each step merges the pair with
    the lowest rank and updates the two adjacent ranks. Ties go to the leftmost pair.
    """
    pair_ranks = vocabulary.ranks
    merged_ids = vocabulary.merged
    ranks = [
        pair_ranks[left].get(right, _NO_MERGE) for left, right in zip(parts, parts[1:])
    ]
    while ranks and (min_rank := min(ranks)) != _NO_MERGE:
        pos = ranks.index(min_rank)
        del ranks[pos], parts[pos]
        parts[pos] = part = merged_ids[min_rank]
        if pos:
            ranks[pos - 1] = pair_ranks[parts[pos - 1]].get(part, _NO_MERGE)
        if pos < len(ranks):
            ranks[pos] = pair_ranks[part].get(parts[pos + 1], _NO_MERGE)
    return parts


def merge_long(parts: list[int], vocabulary: Vocabulary) -> list[int]:
    """Apply merges in the same order as :func:`merge_short`, using a heap to avoid quadratic time."""
    pair_ranks = vocabulary.ranks
    merged_ids = vocabulary.merged
    size = len(parts)
    prev_pos = array("q", range(-1, size))
    next_pos = array("q", range(1, size + 1))

    def get_pair_rank(pos: int) -> int:
        if pos < 0 or parts[pos] < 0 or next_pos[pos] == size:
            return _NO_MERGE
        return pair_ranks[parts[pos]].get(parts[next_pos[pos]], _NO_MERGE)

    heap = [
        rank * size + pos
        for pos in range(size)
        if (rank := get_pair_rank(pos)) != _NO_MERGE
    ]
    heapq.heapify(heap)
    while heap:
        rank, pos = divmod(heapq.heappop(heap), size)
        if rank != get_pair_rank(pos):
            continue
        parts[pos], parts[next_pos[pos]] = merged_ids[rank], -1
        next_pos[pos] = next_pos[next_pos[pos]]
        prev_pos[next_pos[pos]] = pos
        for neighbour in (prev_pos[pos], pos):
            if (rank := get_pair_rank(neighbour)) != _NO_MERGE:
                heapq.heappush(heap, rank * size + neighbour)
    return [part for part in parts if part >= 0]


class Encoder:
    """Encodes text as token ids, caching the ids of frequent words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._word_ids = BoundedCache(self._encode_word)
        self._field_ids = BoundedCache(self._encode_field)

    def __call__(self, text: str) -> np.ndarray:
        vocabulary, packed_ids = self._vocabulary, []
        for segment, special_token in vocabulary.stretches(text):
            if vocabulary.lower_cases:
                # Lowercasing vocabularies drop whitespace, so fields can be encoded independently.
                for fields in iter_word_batches(segment.encode()):
                    packed_ids.append(
                        b"".join(map(self._field_ids.__getitem__, fields))
                    )
            else:
                packed_ids.append(self._encode_field(segment.encode()))
            if special_token:
                packed_ids.append(
                    array("i", [vocabulary.specials[special_token]]).tobytes()
                )
        return np.frombuffer(b"".join(packed_ids), np.int32)

    def _encode_field(self, field: bytes) -> bytes:
        return b"".join(
            map(self._word_ids.__getitem__, self._vocabulary.words(field.decode()))
        )

    def _encode_word(self, word: bytes) -> bytes:
        vocabulary = self._vocabulary
        byte_ids = vocabulary.byte_ids
        parts = [byte_ids[byte] for byte in word]
        parts[-1] = vocabulary.last_byte_ids[word[-1]]
        merge = merge_short if len(word) <= LONGEST_SHORT_WORD else merge_long
        return array("i", merge(parts, vocabulary)).tobytes()


class Decoder:
    """Decodes lists of token ids to text, matching the decoder in the vocabulary file.

    If the file defines no decoder, the raw token strings are joined with spaces.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        has_decoder = vocabulary.settings["decoder"] is not None
        self._separator = b"" if has_decoder else b" "
        decoded_tokens = [
            (
                symbols_to_bytes(token)
                if has_decoder and token not in vocabulary.specials
                else token
            )
            for token in vocabulary.tokens
        ]
        self._tokens = pa.array(decoded_tokens, pa.binary())

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(self._tokens))
        ends = id_lists.value_lengths().fill_null(0).to_numpy().cumsum()
        offsets = np.append(0, ends - np.searchsorted(np.flatnonzero(~in_vocab), ends))
        tokens = pa.ListArray.from_arrays(offsets, self._tokens.take(ids[in_vocab]))
        joined = pc.binary_join(tokens, self._separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def encode_texts(
    docs: DataFrame, tokenizer_path: str, text_column: str = "text"
) -> DataFrame:
    """Tokenize each text into a ``token_ids`` column, replacing any existing one.

    No extra tokens are added and nothing is truncated, regardless of text or word length. Special
    token strings map to their ids. Null and empty texts produce an empty list, and duplicate rows
    are each encoded. Rank ties merge leftmost first. Empty input returns no rows. Does not shuffle.
    """
    encoder = Encoder(Vocabulary(tokenizer_path))
    ids = map_texts(docs.sparkSession, encoder, text_column, "array<int>")
    return docs.withColumn("token_ids", ids)


def decode_tokens(
    df: DataFrame, tokenizer_path: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode each list of token ids into a ``decoded`` column, replacing any existing one.

    Special tokens are kept, and null or unknown ids are skipped. A null or empty list decodes to
    an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    decoder = Decoder(Vocabulary(tokenizer_path))
    decoded = map_batches(df.sparkSession, decoder, col(ids_column), "string")
    return df.withColumn("decoded", decoded)


def round_trip_texts(
    docs: DataFrame, tokenizer_path: str, text_column: str = "text"
) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_tokens` in a single Python worker per task.

    Also adds ``ids_sha256``, the digest of the ids as little-endian 32-bit integers.
    """
    vocabulary = Vocabulary(tokenizer_path)
    round_trip = functools.partial(
        _round_trip_batch, Encoder(vocabulary), Decoder(vocabulary)
    )
    schema = "token_ids array<int>, ids_sha256 string, decoded string"
    return with_struct_fields(
        docs,
        map_batches(docs.sparkSession, round_trip, sanitize_text(text_column), schema),
    )


def _round_trip_batch(
    encode: Encoder, decode: Decoder, texts: pa.Array
) -> pa.StructArray:
    encoded = [encode(text.as_py()) for text in texts]
    id_lists = pa.array(encoded, pa.list_(pa.int32()))
    digests = pa.array(
        [hashlib.sha256(ids.astype("<u4")).hexdigest() for ids in encoded]
    )
    return pa.StructArray.from_arrays(
        [id_lists, digests, decode(id_lists)], ["token_ids", "ids_sha256", "decoded"]
    )
