"""Extract the main text of a web page using its line-block distribution.

Stripping the markup turns a page into a sequence of lines. Boilerplate, link lists and transitions
between layout containers count as blank lines. Text density is the sum of line lengths over a
sliding window. The article starts where the density rises sharply and ends where it drops to zero.
All text in between is kept, including short lines.
"""

from __future__ import annotations

import functools
import itertools
import operator
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from footfall.llm.markup import Container, Line, strip_markup
from footfall.llm.workers import map_texts

WINDOW = 3
DENSITY_THRESHOLD = 120
BLANK_LINES_PER_CONTAINER = 2
# Score multiplier, applied once per content level (``standing``) and once for a headline.
MARKED_WEIGHT = 5


@dataclass(frozen=True)
class DenseRegion:
    """A contiguous run of lines with nonzero text density, and its peak density."""

    lines: list[Line]
    first: int
    last: int
    peak: int

    @functools.cached_property
    def home(self) -> tuple[Container | str, ...]:
        """The container path with the most text, truncated at its enclosing article, if any."""
        length_by_path = Counter()
        for line in self.lines:
            length_by_path[line.place] += _weighted_length(line)
        path = max(length_by_path, key=length_by_path.get)
        for depth, container in enumerate(path, 1):
            if isinstance(container, Container) and container.standing == 2:
                return path[:depth]
        return path

    @property
    def standing(self) -> int:
        """The content level: 2 inside an article, 1 inside the main content, otherwise 0."""
        return self.lines[0].element.standing

    @property
    def weight(self) -> int:
        """The region's score as an article candidate."""
        has_headline = any(
            line.element.block == "h1" and _weighted_length(line) for line in self.lines
        )
        return sum(map(_weighted_length, self.lines)) * MARKED_WEIGHT ** (
            self.standing + has_headline
        )


def _weighted_length(line: Line) -> int:
    """Return the non-link text length, or 0 for boilerplate and lines that are mostly links."""
    mostly_links = 2 * line.linked > len(line.text)
    return 0 if line.furniture or mostly_links else len(line.text) - line.linked


def _count_blank_lines(previous: Line, current: Line) -> int:
    if previous.element.standing != current.element.standing:
        return WINDOW
    common_depth = sum(
        itertools.takewhile(bool, map(operator.eq, previous.place, current.place))
    )
    return min(
        BLANK_LINES_PER_CONTAINER
        * (len(previous.place) + len(current.place) - 2 * common_depth),
        WINDOW,
    )


def _layout_signature(path: tuple[Container | str, ...]) -> list[tuple[str] | str]:
    return [
        (container.kind,) if isinstance(container, Container) else container
        for container in path
    ]


def _is_article_continuation(region: DenseRegion, main_region: DenseRegion) -> bool:
    """Check whether a region continues the article past an ad, link list or container boundary."""
    if region is main_region or (main_region.home and region.home == main_region.home):
        return True
    if region.peak < DENSITY_THRESHOLD or region.standing != main_region.standing:
        return False
    same_layout = main_region.standing < 2 and _layout_signature(
        region.home
    ) == _layout_signature(main_region.home)
    return same_layout or region.home[: len(main_region.home)] == main_region.home


def find_dense_regions(lines: list[Line]) -> Iterator[DenseRegion]:
    """Split the lines into regions wherever an entire window contains no text."""
    lengths, line_indices = [], []
    for index, line in enumerate(lines):
        num_blanks = _count_blank_lines(lines[index - 1], line) if index else 0
        lengths += [0] * num_blanks + [_weighted_length(line)]
        line_indices += [index] * (num_blanks + 1)
    densities = [sum(lengths[start : start + WINDOW]) for start in range(len(lengths))]
    for has_text, run in itertools.groupby(
        range(len(densities)), key=lambda start: densities[start] > 0
    ):
        if has_text:
            non_blank = [start for start in run if lengths[start]]
            first = line_indices[non_blank[0]]
            last = line_indices[non_blank[-1]]
            yield DenseRegion(
                lines[first : last + 1],
                first,
                last,
                max(densities[start] for start in non_blank),
            )


def main_text(page: str) -> str:
    """Return the article's text blocks, separated by blank lines.

    The highest-scoring region is taken as the article. It is extended to other regions in the same
    container, and to regions that meet the density threshold and are either nested in that
    container or in one with the same layout.
    """
    lines = strip_markup(page)
    regions = list(find_dense_regions(lines))
    if not regions:
        return ""
    main_region = max(regions, key=lambda region: region.weight)
    article_regions = [
        region for region in regions if _is_article_continuation(region, main_region)
    ]
    start = article_regions[0].first
    end = article_regions[-1].last + 1
    candidate_lines = (line for line in lines[start:end] if not line.furniture)
    article_lines = [
        line for line in candidate_lines if _weighted_length(line) or line.is_prose
    ]
    if not any(line.element.block == "h1" for line in article_lines):
        # The title is often a link, or is in its own container just above the text.
        preceding_lines = lines[max(start - WINDOW, 0) : start]
        article_lines = [
            line
            for line in preceding_lines
            if line.element.block == "h1" and not line.furniture
        ] + article_lines
    return "\n\n".join(line.text for line in article_lines)


def extract_main_text(pages_df: DataFrame, html_column: str = "html") -> DataFrame:
    """Add or replace a ``text`` column with the article extracted from each full page.

    Character references are decoded and whitespace within a block is collapsed to one space. Null,
    empty and boilerplate-only pages produce an empty string. Truncated pages produce the text
    that is available. Ties go to the first candidate, and duplicate rows produce the same text.
    Parsing takes linear time for pages of any length. Empty input returns an empty DataFrame, and
    no shuffle is required.
    """
    return pages_df.withColumn(
        "text", map_texts(pages_df.sparkSession, main_text, html_column, "string")
    )
