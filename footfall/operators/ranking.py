"""Top-N selection per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from footfall.session import get_shuffle_partitions

_PUSHDOWN_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def take_top_n_per_group(
    df: DataFrame,
    group_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Keep the first ``limit`` rows of each group, numbered from 1.

    A large group is never shuffled to a single task in full. Spark applies small limits in each
    task before the shuffle (a partial ``WindowGroupLimit``). Limits too large for that are first
    applied to salted partitions of each group.
    """
    if limit < 0:
        raise ValueError(f"limit must not be negative, got {limit}")
    spark = df.sparkSession

    def apply_limit(candidates: DataFrame, *partition_by: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(
            col(rank_col) <= limit
        )

    if limit >= int(spark.conf.get(_PUSHDOWN_LIMIT_CONF)):
        salt = pmod(xxhash64(*df.columns), lit(get_shuffle_partitions(spark)))
        df = apply_limit(df, *group_by, salt)
    return apply_limit(df, *group_by)
