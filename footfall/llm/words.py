"""Word splitting and counting, with ASCII whitespace as the delimiter."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count

from footfall.llm.columns import text_or_empty

BYTES_PER_BATCH = 1 << 18
_REST_OF_WORD_PATTERN = re.compile(rb"\S*")


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text, or 0 for null."""
    return regexp_count(text_or_empty(text), lit(r"\S+")).cast("long")


def iter_word_batches(text: bytes) -> Iterator[list[bytes]]:
    """Yield a text's words in bounded batches, to limit memory use on long texts."""
    start = 0
    while start < len(text):
        end = _REST_OF_WORD_PATTERN.match(text, start + BYTES_PER_BATCH).end()
        yield text[start:end].split()
        start = end
