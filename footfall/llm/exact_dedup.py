"""Exact deduplication against historical digests stored in a minimal perfect hash table.

Each document's SHA-256 is looked up in the history. Matches take the canonical id stored in the
index, and unmatched documents are deduplicated among themselves. Every candidate duplicate is
compared byte for byte with its canonical document, so hash collisions and stale history cannot
cause data loss.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    sha2,
    struct,
    unhex,
    when,
)

from footfall.llm.columns import text_hash, text_or_empty
from footfall.llm.digest_index import DigestIndex
from footfall.llm.groups import join_texts, replicate_rows, salted_join
from footfall.sinks.scratch import Stage


@dataclass(frozen=True)
class DedupHistory:
    """Previously seen documents and their digest index."""

    docs: DataFrame
    index: DigestIndex

    @classmethod
    def of(cls, docs: DataFrame) -> DedupHistory:
        """Build a history from ``docs``. Save the index if multiple later loads will use it."""
        digests = docs.select(_doc_id().alias("id"), _digest().alias("digest"))
        return cls(docs, DigestIndex.build(digests, docs.count()))


def find_duplicates(docs: DataFrame, history: DedupHistory | None = None) -> DataFrame:
    """Map each row, with an integer ``doc_id`` and a ``text``, to its canonical document.

    Returns ``doc_id``, ``keep_id``, ``group_size`` (rows of ``docs`` with this text), ``kept``,
    ``digest`` and ``text_hash``; other columns are ignored. A text found in ``history`` keeps its
    existing canonical id; otherwise the largest id is kept. Without a history, the upper half of
    the corpus by id is indexed instead, which is equivalent to always keeping the largest id.

    Texts are compared in full without normalization, treating null as empty. Null ids have the
    lowest priority. At most one row is kept per id and text. Empty input returns no rows.
    """
    hashes = docs.select(
        _doc_id().alias("id"),
        _digest().alias("digest"),
        text_hash("text").alias("text_hash"),
        monotonically_increasing_id().alias("row"),
    )
    hashed = Stage(hashes, middle=percentile_approx("id", 0.5))
    if history is None:
        upper_half = hashed.rows.filter(col("id") >= lit(hashed.measures["middle"]))
        index = DigestIndex.build(upper_half, hashed.size // 2)
        texts = _select_keyed_texts(docs)
    else:
        index = history.index
        texts = _select_keyed_texts(docs).union(_select_keyed_texts(history.docs))

    lookup_results = Stage(index.look_up(hashed.rows, hashed.size))
    matched = lookup_results.rows.filter("member")
    unmatched = _assign_canonical_id(lookup_results.rows.filter("NOT member"), "digest")
    assignments = Stage(matched.unionByName(unmatched).drop("member"))
    hashed.discard()
    lookup_results.discard()
    return _verdicts(_resolve_hash_collisions(assignments.rows, texts))


def drop_exact_duplicates(
    docs: DataFrame, history: DedupHistory | None = None
) -> DataFrame:
    """Return the rows that :func:`find_duplicates` keeps, with all columns unchanged."""
    plan = find_duplicates(docs, history).withColumn("copies", col("kept").cast("int"))
    return replicate_rows(
        docs, {"doc_id": _doc_id(), "text_hash": text_hash("text")}, plan
    )


def _doc_id() -> Column:
    return col("doc_id").cast("long")


def _digest() -> Column:
    return unhex(sha2(text_or_empty("text"), 256))


def _lookup_key(id_column: str, hash_column: str) -> Column:
    """Build the join key for fetching a text. Using a struct lets null ids match too."""
    return struct(col(id_column).alias("id"), col(hash_column).alias("text_hash"))


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    df = docs.select(_doc_id(), text_hash("text"), text_or_empty("text")).toDF(
        "id", "hash", "text"
    )
    return df.select(_lookup_key("id", "hash").alias("locator"), "text")


def _assign_canonical_id(rows: DataFrame, key: str) -> DataFrame:
    """Set ``winner`` to the largest id among rows with the same key."""
    canonical_ids = rows.groupBy(key).agg(F.max("id").alias("winner"))
    return salted_join(rows.drop("winner"), canonical_ids, key, "row")


def _resolve_hash_collisions(assignments: DataFrame, texts: DataFrame) -> DataFrame:
    """Regroup candidate duplicates by full text if their canonical document differs or is missing.

    Candidates and their canonical documents are fetched and grouped by text, so duplicates are
    combined map-side. A group that does not contain its canonical document is a false positive.
    """
    candidates = assignments.filter("NOT id <=> winner").withColumn(
        "locator", _lookup_key("id", "text_hash")
    )
    pair_keys = explode(array("locator", _lookup_key("winner", "text_hash"))).alias(
        "locator"
    )
    lookup_keys = Stage(
        candidates.select(pair_keys, "winner").groupBy("locator", "winner").count()
    )
    fetched = join_texts(texts, lookup_keys, "locator", col("count"), "inner")
    fetched = fetched.withColumn("original", _lookup_key("winner", "locator.text_hash"))
    has_canonical = bool_or(col("locator") == col("original")).alias("has_winner")
    orphan_groups = Stage(
        fetched.groupBy("original", "text").agg(has_canonical).filter("NOT has_winner")
    )
    if orphan_groups.size:
        mismatched = fetched.join(orphan_groups.rows, ["original", "text"], "left_semi")
        mismatched = mismatched.select("locator", "text").distinct()
        false_positives = Stage(
            candidates.join(mismatched, "locator").select(*assignments.columns, "text")
        ).rows
        confirmed = assignments.join(false_positives, "row", "left_anti")
        assignments = confirmed.unionByName(
            _assign_canonical_id(false_positives, "text").drop("text")
        )
    lookup_keys.discard()
    orphan_groups.discard()
    return assignments


def _verdicts(assignments: DataFrame) -> DataFrame:
    keyed = assignments.withColumn("group", _lookup_key("winner", "text_hash"))
    canonical_row = F.min(when(expr("id <=> winner"), col("row"))).alias("staying")
    groups = keyed.groupBy("group").agg(count("*").alias("group_size"), canonical_row)
    duplicate_groups = groups.filter("group_size > 1 OR staying IS NULL")
    return salted_join(keyed, duplicate_groups, "group", "row").select(
        col("id").alias("doc_id"),
        col("winner").alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        expr("group_size IS NULL OR row <=> staying").alias("kept"),
        "digest",
        "text_hash",
    )
