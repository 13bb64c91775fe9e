"""Streaming jobs that apply the daily click cap to ad click log lines."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, zeroifnull

from footfall.analytics import ads
from footfall.functions.times import utc_day
from footfall.operators.ranking import take_top_n_per_group
from footfall.operators.sliding import SlidingWindow
from footfall.sinks.counts import SlidingCountTable
from footfall.sinks.tables import AppendOnlyTable
from footfall.sources import formats
from footfall.sources.tables import LINE_SCHEMA
from footfall.streaming.intake import LineValidator
from footfall.streaming.job import Batch, StreamJob


def tag_within_cap(
    df: DataFrame,
    group_keys: Sequence[str],
    cap: int,
    state_filter: Column | None = None,
) -> DataFrame:
    """Return the batch's clicks that pass the cap or trigger a warning, tagged with ``status``.

    ``df`` is a union of click rows and rows holding each group's updated ``total``. Hot keys are
    trimmed to their first ``cap + 1`` clicks before the shuffle. If only some groups can have
    clicks in earlier batches, ``state_filter`` selects their rows and the rest need no total.
    """
    is_click = col("total").isNull()
    top_df = take_top_n_per_group(
        df.filter(is_click).drop("total"), group_keys, ["seq"], cap + 1, "click_no"
    )
    grouped = (df if state_filter is None else df.filter(state_filter)).groupBy(
        *group_keys
    )
    prior_counts_df = grouped.agg(
        (F.max("total") - count_if(is_click)).alias("earlier")
    )
    numbered_df = top_df.join(
        prior_counts_df.filter("earlier > 0"), list(group_keys), "left"
    )
    status = ads.cap_status(col("click_no") + zeroifnull("earlier"), cap)
    return numbered_df.withColumn("status", status).filter(col("status") != ads.DROP)


@dataclass(kw_only=True)
class ClickCapJob(StreamJob):
    """Pass each user's first ``cap`` clicks per ad and UTC day, and warn once if there are more.

    Clicks are counted in arrival order, with the counters in Spark's state store. The counters are
    never evicted, because a click can report any event day. In contrast, the billing job evicts
    its counters when their day ends.
    """

    cap: int = ads.DAILY_CLICK_CAP

    def open(self) -> None:
        self.intake = LineValidator(self.outputs)
        schema = "seq bigint, user_id bigint, ad_id bigint, ts timestamp, msg string"
        self.warnings = AppendOnlyTable(self.outputs / "warnings", schema)

    def stream(self) -> DataFrame:
        parsed_df = formats.AD_CLICK.parse(self.feed.stream(self.spark, LINE_SCHEMA))
        dated_df = parsed_df.withColumn("event_day", utc_day("ts"))
        grouped = dated_df.filter(col("reason").isNull()).groupBy(*ads.CAP_GROUP_KEYS)
        return dated_df.unionByName(
            grouped.agg(count("*").alias("total")), allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        valid_df = self.intake.accept(batch_df, batch)
        tagged_df = batch.hold(tag_within_cap(valid_df, ads.CAP_GROUP_KEYS, self.cap))
        self.warnings.write(
            ads.build_cap_warnings(tagged_df, self.cap).hint("rebalance"), batch.id
        )
        self.take_passed(tagged_df.filter(col("status") == ads.PASS), batch)

    @abstractmethod
    def take_passed(self, clicks_df: DataFrame, batch: Batch) -> None:
        """Write the outputs derived from the clicks within the cap."""


class AdBlacklistJob(ClickCapJob):
    """Split ad click lines into passed clicks and one warning per user, ad and day over the cap."""

    def open(self) -> None:
        super().open()
        self.passed = AppendOnlyTable(
            self.outputs / "passed", f"seq bigint, {formats.AD_CLICK.schema}"
        )

    def take_passed(self, clicks_df: DataFrame, batch: Batch) -> None:
        self.passed.write(clicks_df, batch.id)

    def result(self) -> DataFrame:
        return self.warnings.read()


@dataclass(kw_only=True)
class AdStatisticsJob(ClickCapJob):
    """Count capped ad clicks per province and sliding window, and write cap warnings."""

    window: timedelta = ads.PROVINCE_WINDOW.size
    slide: timedelta = ads.PROVINCE_WINDOW.slide

    def open(self) -> None:
        super().open()
        sliding_window = SlidingWindow(self.window, self.slide)
        counts_dir = self.outputs / "counts"
        self.counts = SlidingCountTable(
            counts_dir, "province string", "clicks", sliding_window
        )

    def take_passed(self, clicks_df: DataFrame, batch: Batch) -> None:
        self.counts.add(clicks_df, batch.id)

    def result(self) -> DataFrame:
        return self.counts.read()
