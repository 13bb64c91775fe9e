"""A homomorphic hash of a document's multiset of paragraphs, using only built-in expressions.

Each paragraph is hashed to a vector of 64 lanes, and a fingerprint is the sum of those vectors
modulo 2**32, as in the lattice hash of Bellare and Micciancio (1997). The hash is independent of
paragraph order, and a paragraph is inserted or deleted by adding or subtracting its vector.

A paragraph's lanes are signed 16-bit integers, 1,024 bits in total. The sums use a wider type, so
they are also a random projection of the multiset, and the angle between two fingerprints estimates
their paragraph overlap. The hash resists accidental collisions but is not cryptographically secure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    sha2,
    shiftright,
    split,
    sqrt,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from footfall.llm.columns import text_or_empty

LANES = 64
LANE_BITS = 16
MODULUS = 1 << 32


def split_paragraphs(text: Column | str, separator: str = "\n") -> Column:
    """Split text into paragraphs on a regex separator. Null is treated as empty."""
    return split(text_or_empty(text), separator)


def multiset_hash(paragraphs: Column) -> Column:
    """Fingerprint an array of paragraphs, ignoring null and empty ones and counting duplicates."""
    digests = transform(
        F.filter(paragraphs, lambda paragraph: paragraph != ""), _sha256
    )

    def add_digest(acc: Column, digest: Column) -> Column:
        return transform(
            acc,
            lambda total, lane: total
            + shiftright(xxhash64(lane, digest), 64 - LANE_BITS),
        )

    zero = array_repeat(lit(0).cast("long"), LANES)
    return transform(aggregate(coalesce(digests, array()), zero, add_digest), _reduce)


def merge_fingerprints(left: Column, right: Column) -> Column:
    """Return the fingerprint of the sum of two multisets, given their fingerprints."""
    return zip_with(left, right, lambda x, y: _reduce(x.cast("long") + y))


def add_to_fingerprint(fingerprint: Column, paragraphs: Column) -> Column:
    """Add paragraphs to a fingerprint without needing the rest of the document."""
    return merge_fingerprints(fingerprint, multiset_hash(paragraphs))


def delete(fingerprint: Column, paragraphs: Column) -> Column:
    """Remove paragraphs from a fingerprint without needing the rest of the document."""
    return merge_fingerprints(
        fingerprint,
        transform(multiset_hash(paragraphs), lambda lane: -lane.cast("long")),
    )


def update_fingerprint(fingerprint: Column, old: Column, new: Column) -> Column:
    """Update a fingerprint from ``old`` to ``new`` paragraphs, hashing only changed positions."""

    def diff_paragraphs(left: Column, right: Column) -> Column:
        return zip_with(left, right, lambda x, y: when(~x.eqNullSafe(y), x))

    return add_to_fingerprint(
        delete(fingerprint, diff_paragraphs(old, new)), diff_paragraphs(new, old)
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the cosine similarity (0 to 1) of two paragraph multisets, to within about 1/8.

    Returns 1 for equal fingerprints, and 0 between an empty and a non-empty document.
    """

    def dot(u: Column, v: Column) -> Column:
        products = zip_with(u, v, lambda x, y: x.cast("double") * y)
        return aggregate(products, lit(0.0), lambda total, product: total + product)

    cosine = try_divide(dot(left, right), sqrt(dot(left, left) * dot(right, right)))
    clamped = least(greatest(cosine, lit(0.0)), lit(1.0))
    return when(left == right, 1.0).otherwise(clamped)


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hex string with eight digits per lane."""

    def format_lane(lane: Column) -> Column:
        return lpad(F.hex(pmod(lane, lit(MODULUS))), 8, "0")

    return lower(array_join(transform(fingerprint, format_lane), ""))


def with_fingerprint(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add a ``fingerprint`` column computed over the full text, replacing any existing one.

    Null, empty and newline-only texts produce the zero vector. Fingerprints are fixed-width, and
    identical texts (including duplicate rows) get identical fingerprints. Empty input returns no
    rows. Does not shuffle.
    """
    return docs.withColumn("fingerprint", multiset_hash(split_paragraphs(text_column)))


def compare_versions(
    docs: DataFrame, versions: dict[str, str], text_column: str = "text"
) -> DataFrame:
    """Fingerprint a text and its other versions in the same row, and estimate their similarity.

    ``versions`` maps a name to a text column. Each entry adds or replaces ``<name>_fingerprint``,
    computed incrementally from the base ``fingerprint``, and the similarity score ``near_<name>``.
    """
    base_fingerprint = col("fingerprint")
    df = with_fingerprint(docs, text_column)
    for name, column in versions.items():
        updated = update_fingerprint(
            base_fingerprint, split_paragraphs(text_column), split_paragraphs(column)
        )
        df = df.withColumn(f"{name}_fingerprint", updated)
        df = df.withColumn(
            f"near_{name}",
            estimate_similarity(base_fingerprint, col(f"{name}_fingerprint")),
        )
    return df


def _sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _reduce(total: Column) -> Column:
    """Reduce a sum modulo 2**32 to a signed 32-bit integer."""
    return (pmod(total + MODULUS // 2, lit(MODULUS)) - MODULUS // 2).cast("int")
