"""Near-duplicate detection with SimHash (Charikar, 2002).

Similar texts get fingerprints within a small Hamming distance. Documents are grouped into the
connected components of such fingerprints. Only distinct fingerprints are searched, so exact
duplicates add no search cost.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, monotonically_increasing_id, struct

from footfall.llm.columns import text_hash
from footfall.llm.groups import replicate_rows, salted_join
from footfall.llm.hamming import BITS, find_near_duplicate_edges
from footfall.llm.words import iter_word_batches
from footfall.llm.workers import map_texts
from footfall.operators.graphs import connected_components
from footfall.sinks.scratch import Stage

HASH_SEED = 42


def _iter_shingle_batches(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield batches of shingles, including duplicates. A text with too few words is one shingle."""
    words, num_words = [], 0
    for batch in iter_word_batches(text):
        words, num_words = words[
            max(len(words) - shingle_words + 1, 0) :
        ] + batch, num_words + len(batch)
        yield map(b" ".join, zip(*(words[start:] for start in range(shingle_words))))
    if 0 < num_words < shingle_words:
        yield iter([b" ".join(words)])


def simhash(text: str, shingle_words: int = 3) -> int:
    """Return the bits set in more than half of the shingles' XXH64 hashes, as a signed integer.

    Only the letters A to Z are lowercased, and only ASCII whitespace separates words.
    """
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    for batch in _iter_shingle_batches(text.encode().lower(), shingle_words):
        digests = b"".join(map(xxhash.xxh64_digest, batch, itertools.repeat(HASH_SEED)))
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def find_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group documents, each with a ``doc_id`` and ``text``, into near-duplicate components.

    Returns ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` (the component's smallest
    id) and ``kept``, which is true for one row per component; other columns are ignored. Texts are
    hashed in full, and tied bits are 0. A null, empty or blank text has fingerprint 0 and is
    matched like any other. ``component_id`` is null only if all ids in the component are null. At
    most one of any duplicate rows is kept. Empty input gives empty output.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, got {shingle_words}")
    hasher = functools.partial(simhash, shingle_words=shingle_words)
    hashed_df = docs_df.select(
        "doc_id",
        text_hash("text").alias("text_hash"),
        map_texts(docs_df.sparkSession, hasher, "text", "bigint").alias("fingerprint"),
    )
    indexed_df = Stage(hashed_df.withColumn("row", monotonically_increasing_id())).rows

    sort_key = struct(
        col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash", "row"
    )
    distinct_df = Stage(
        indexed_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    ).rows
    edges_df = find_near_duplicate_edges(
        distinct_df.select("fingerprint"), max_distance
    )
    components_df = connected_components(edges_df).toDF("fingerprint", "component")
    members_df = Stage(components_df.join(distinct_df, "fingerprint")).rows
    canonical_df = members_df.groupBy("component").agg(F.min("first").alias("leader"))
    mapping_df = salted_join(
        members_df.drop("first"), canonical_df, "component", "fingerprint"
    ).drop("component")
    groups_df = distinct_df.join(mapping_df, "fingerprint", "left")
    groups_df = groups_df.select(
        "fingerprint", coalesce("leader", "first").alias("leader")
    )
    return salted_join(indexed_df, groups_df, "fingerprint", "row").select(
        "doc_id",
        "text_hash",
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        (col("row") == col("leader.row")).alias("kept"),
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all columns unchanged."""
    groups_df = find_near_duplicates(docs_df, shingle_words, max_distance)
    copy_counts_df = groups_df.withColumn("copies", col("kept").cast("int"))
    return replicate_rows(
        docs_df,
        {"doc_id": col("doc_id"), "text_hash": text_hash("text")},
        copy_counts_df,
    )
