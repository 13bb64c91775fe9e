"""Compute the token count of every prefix of a word using dynamic programming.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent
pair (Berglund and van der Merwe, 2023). Among the tokens ending at a given byte, exactly one is
therefore compatible with the last token of the preceding prefix, and the count at that byte is
the prefix's count plus one.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd

from footfall.llm.vocabulary import BoundedCache, Vocabulary, symbols_to_bytes

LONGEST_SHORT_WORD = 256
REMEMBERED_PAIRS = 2_097_143
_NO_TOKEN = -1


class PrefixTableBuilder:
    """Builds prefix token counts for a batch of words, advancing one byte per word at each step."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._ranks = vocabulary.ranks
        self._origins = {token: (-1, token, token) for token in vocabulary.byte_ids}
        merges = [
            (rank, left, right)
            for left, rank_by_right in enumerate(vocabulary.ranks)
            for right, rank in rank_by_right.items()
        ]
        for rank, left, right in sorted(merges):
            if {left, right} <= self._origins.keys() and self._stay_apart(
                (left, right), rank
            ):
                self._origins[vocabulary.merged[rank]] = (rank, left, right)
        self._ids = {
            symbols_to_bytes(vocabulary.tokens[token]): token for token in self._origins
        }

        # Build a token trie. Edge n is keyed by its parent node and byte, and leads to node n + 1.
        prefixes = sorted(
            {token[:end] for token in self._ids for end in range(len(token) + 1)}
        )
        node_ids = {prefix: node for node, prefix in enumerate(prefixes)}
        self._edges = pd.Index(
            [node_ids[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        )
        self._token_at = np.array(
            [self._ids.get(prefix, _NO_TOKEN) for prefix in prefixes]
        )
        self._verdicts: np.ndarray | None = None

    def fill(self, words: list[bytes]) -> np.ndarray:
        """Return the token count of the word prefix ending at each byte of the joined words."""
        data = np.frombuffer(b"".join(words), np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = lengths.cumsum() - lengths
        is_short = lengths <= LONGEST_SHORT_WORD
        counts = np.zeros(len(data), np.int32)
        self._fill_short(data, starts[is_short], (starts + lengths)[is_short], counts)
        for index in np.flatnonzero(~is_short):
            counts[starts[index] : starts[index] + lengths[index]] = self._count_long(
                words[index]
            )
        return counts

    def _fill_short(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, counts: np.ndarray
    ) -> None:
        """Fill ``counts`` with a vectorised trie traversal from the end of each resolved prefix."""
        in_word = np.ones(len(data) + 1, bool)
        in_word[ends] = False
        last_tokens = np.full(len(data) + 1, _NO_TOKEN)
        prefix_counts = np.zeros(len(data) + 1, np.int32)
        positions, nodes = starts, np.zeros_like(starts)
        while len(positions):
            nodes = self._edges.get_indexer(nodes << 8 | data[positions]) + 1
            tokens = self._token_at[nodes]
            matched = np.flatnonzero(tokens != _NO_TOKEN)
            matched = matched[self._fit(last_tokens[starts[matched]], tokens[matched])]
            counts[positions[matched]] = prefix_counts[starts[matched]] + 1

            positions = positions + 1
            matched = matched[in_word[positions[matched]]]
            active = np.flatnonzero((nodes > 0) & in_word[positions])
            new_starts = positions[matched]
            last_tokens[new_starts], prefix_counts[new_starts] = (
                tokens[matched],
                counts[new_starts - 1],
            )
            starts = np.append(starts[active], new_starts)
            positions = np.append(positions[active], new_starts)
            nodes = np.append(nodes[active], np.zeros_like(new_starts))

    def _count_long(self, word: bytes) -> list[int]:
        """Return prefix token counts for a word that is too long for per-byte array operations."""
        is_compatible = BoundedCache(self._stay_apart)
        last_tokens = [_NO_TOKEN]
        counts = [0]
        for end in range(1, len(word) + 1):
            for start in reversed(range(end)):
                token = self._ids.get(word[start:end])
                if token is not None and is_compatible[last_tokens[start], token]:
                    break
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        return counts[1:]

    def _fit(self, left_tokens: np.ndarray, right_tokens: np.ndarray) -> np.ndarray:
        """Batch :meth:`_stay_apart`, storing each pair and its result bit in a fixed-size cache."""
        if self._verdicts is None:
            self._verdicts = np.full(REMEMBERED_PAIRS, -1)
        pair_keys = (left_tokens + 1) * len(self._ranks) + right_tokens
        entries = self._verdicts[pair_keys % REMEMBERED_PAIRS]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        new_keys, first_indices, inverse = np.unique(
            pair_keys[misses], return_index=True, return_inverse=True
        )
        new_pairs = zip(
            left_tokens[misses[first_indices]].tolist(),
            right_tokens[misses[first_indices]].tolist(),
        )
        new_entries = new_keys << 1 | np.fromiter(
            map(self._stay_apart, new_pairs), bool, len(new_keys)
        )
        self._verdicts[new_keys % REMEMBERED_PAIRS], entries[misses] = (
            new_entries,
            new_entries[inverse],
        )
        return entries & 1 == 1

    def _stay_apart(self, pair: tuple[int, int], rank_limit: int = sys.maxsize) -> bool:
        """Check whether BPE builds both tokens before any merge below ``rank_limit`` spans them.

        Merges are undone in reverse order. At each step, the two subtokens at the boundary must
        not be mergeable earlier than the merge just undone.
        """
        left, right = pair
        if left == _NO_TOKEN:
            return True
        while self._ranks[left].get(right, rank_limit) >= rank_limit:
            left_rank, _, left_suffix = self._origins[left]
            right_rank, right_prefix, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False
