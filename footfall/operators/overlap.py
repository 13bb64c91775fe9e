"""Exact pairwise intersection sizes for many sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, greatest, least, sort_array

MAX_MATRIX_CELLS = 1 << 22


def compute_intersection_sizes(
    memberships: DataFrame, member: str, group: str
) -> DataFrame:
    """Count ``shared`` members for overlapping groups ``a <= b``; ``a == b`` gives the group size.

    The result is the product of the membership matrix and its transpose. Members with identical
    groups are collapsed into one weighted row, and each task multiplies its own rows, so members
    are never exploded into group pairs. Intended for low-cardinality groups whose pairs can be
    enumerated, such as product categories.
    """
    group_sets = (
        memberships.select(member, group)
        .distinct()
        .groupBy(member)
        .agg(sort_array(collect_list(group)).alias("groups"))
        .groupBy("groups")
        .agg(count("*").alias("members"))
    )
    max_cells = MAX_MATRIX_CELLS

    def count_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded_groups = batch["groups"].flatten().dictionary_encode()
            num_rows = batch.num_rows
            num_cols = len(encoded_groups.dictionary)
            if num_rows > 1 and num_cols * max(num_rows, num_cols) > max_cells:
                yield from count_overlaps(
                    iter([batch[: num_rows // 2], batch[num_rows // 2 :]])
                )
                continue
            matrix = np.zeros((num_rows, num_cols))
            row_indices = np.repeat(
                np.arange(num_rows), batch["groups"].value_lengths().to_numpy()
            )
            matrix[row_indices, encoded_groups.indices.to_numpy()] = 1
            product = np.triu((matrix.T * batch["members"].to_numpy()) @ matrix)
            a, b = product.nonzero()
            yield pa.record_batch(
                {
                    "a": encoded_groups.dictionary.take(a),
                    "b": encoded_groups.dictionary.take(b),
                    "shared": product[a, b].astype(np.int64),
                }
            )

    group_type = memberships.schema[group].dataType.simpleString()
    return (
        group_sets.mapInArrow(
            count_overlaps, f"a {group_type}, b {group_type}, shared bigint"
        )
        .groupBy(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .agg(F.sum("shared").alias("shared"))
    )
