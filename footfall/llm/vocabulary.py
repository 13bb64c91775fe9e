"""Byte-level BPE vocabularies in the JSON format of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Hashable, Iterator
from typing import Any

import regex
from tokenizers import Tokenizer

MEMO_ENTRIES = 170_000
MAX_CACHE_KEY_LENGTH = 48

# Byte-level alphabet: printable bytes map to themselves, the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(0x100) if byte not in _PRINTABLE_BYTES]
_TO_BYTE = {0x100 + index: byte for index, byte in enumerate(_NON_PRINTABLE_BYTES)}
_TO_SYMBOL = {byte: symbol for symbol, byte in _TO_BYTE.items()}

# Text below the combining marks (U+0300) is already NFC and is stable across Unicode versions.
_NON_LATIN_PATTERN = re.compile(r"[^\x00-\u02ff]")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def symbols_to_bytes(symbols: str) -> bytes:
    """Decode a string in the byte-level alphabet to raw bytes."""
    return symbols.translate(_TO_BYTE).encode("latin-1")


class BoundedCache(dict):
    """Caches a function's results for a bounded number of short keys.

    When full, it evicts the newest quarter, because frequent words tend to appear first in a text.
    """

    def __init__(self, function: Callable[[Any], Any]) -> None:
        super().__init__()
        self._function = function

    def __missing__(self, key: Hashable) -> Any:
        value = self._function(key)
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            if len(self) >= MEMO_ENTRIES:
                for _ in range(MEMO_ENTRIES // 4):
                    self.popitem()
            self[key] = value
        return value


class Vocabulary:
    """The tokens, merges and pre-tokenizer rules loaded from a tokenizer file.

    The file is read at construction time, so executors do not need a copy of it.
    ``ranks[left][right]`` is the merge rank of two token ids, and ``merged[rank]`` the merged id.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec.pop("model")
        _check_supported(spec, model)
        self.settings: dict[str, Any] = spec
        self.word_end: str = model["end_of_word_suffix"] or ""
        self.specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        ids = {**model["vocab"], **self.specials}
        self.tokens = [""] * (max(ids.values()) + 1)
        for token, token_id in ids.items():
            self.tokens[token_id] = token

        symbols = "".join(map(chr, range(0x100))).translate(_TO_SYMBOL)
        self.byte_ids = [ids[symbol] for symbol in symbols]
        self.last_byte_ids = [ids[symbol + self.word_end] for symbol in symbols]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.merged = [ids[left + right] for left, right in pairs]
        self.ranks: list[dict[int, int]] = [{} for _ in self.tokens]
        for rank, (left, right) in enumerate(pairs):
            self.ranks[ids[left]][ids[right]] = rank

        longest_first = sorted(self.specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.lower_cases = spec["normalizer"] is not None
        self._word = regex.compile(
            _WORD_END_PATTERN if self.lower_cases else _BYTE_LEVEL_PATTERN
        )
        empty_model = {
            "model": {**model, "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps({**spec, **empty_model}))
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

    def stretches(self, text: str) -> Iterator[tuple[str, str]]:
        """Split text into ``(segment, next_special_token)`` pairs; the last token is empty."""
        parts = self._special.split(text)
        return zip(parts[::2], [*parts[1::2], ""])

    def words(self, text: str) -> list[bytes]:
        """Normalise and pre-tokenize ordinary text into words. Merges never cross word boundaries.

        Outside Latin script, letter classes and composition depend on the Unicode version, so such
        text is split by the ``tokenizers`` library, using its own Unicode tables.
        """
        if not _NON_LATIN_PATTERN.search(text):
            words = self._word.findall(text.lower() if self.lower_cases else text)
            return [word.encode() for word in words]
        if self.lower_cases:
            text = self._normalizer.normalize_str(text)
        return [
            symbols_to_bytes(word) for word, _ in self._splitter.pre_tokenize_str(text)
        ]


# The two supported preprocessing pipelines, as they appear in tokenizer files.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_WORD_END_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_END_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]


def _check_supported(spec: dict[str, Any], model: dict[str, Any]) -> None:
    """Raise ``ValueError`` for unsupported settings that would otherwise be silently ignored."""
    steps = []
    for component, sequence_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if spec[component]:
            steps += spec[component].get(sequence_key, [spec[component]])
    steps = [
        {key: step[key] for key in step if key != "trim_offsets"} for step in steps
    ]
    options = [
        model.get(key)
        for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in spec["added_tokens"]:
        options += [
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
    if (
        model["type"] != "BPE"
        or any(options)
        or steps not in (_BYTE_LEVEL_STEPS, _WORD_END_STEPS)
        or (spec["decoder"] and spec["decoder"]["type"] != "ByteLevel")
    ):
        raise ValueError(
            "only byte-level BPE, plain or lower-cased with word ends, is supported"
        )
