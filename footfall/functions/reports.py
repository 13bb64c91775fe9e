"""Text formatting of rankings for the monitoring console."""

from __future__ import annotations

import itertools
import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from footfall.functions.times import format_timestamp

# Console templates. The Chinese labels mean "time", "item id", "views", "page URL" and "visits".
SEPARATOR_LINE = "=" * 36
HEADER_TEMPLATE = "时间: %s"
ITEM_LINE_TEMPLATE = "No%d:  商品ID=%s  浏览量=%d"
PAGE_LINE_TEMPLATE = "Top%d:  页面URL=%s 访问量=%d"


def render_report(
    line_template: str, key_col: str, count_col: str, zone: str = "UTC"
) -> Column:
    """Return an aggregate expression that renders a ``window_end``'s ranked rows, one per line."""
    line = _format_template(
        line_template, col("rank_no"), col(key_col), col(count_col)
    ).alias("text")
    lines = sort_array(collect_list(struct("rank_no", line)))["text"]
    template = f"{SEPARATOR_LINE}\n{HEADER_TEMPLATE}\n%s\n{SEPARATOR_LINE}\n\n"
    return _format_template(
        template, format_timestamp("window_end", zone), array_join(lines, "\n")
    )


def _format_template(template: str, *values: Column) -> Column:
    """Format values like ``format_string``, but without reparsing the template for every row."""
    prefix, *literals = map(lit, re.split("%[ds]", template))
    pairs = (
        (value.cast("string"), text)
        for value, text in zip(values, literals, strict=True)
    )
    return concat(prefix, *itertools.chain.from_iterable(pairs))
