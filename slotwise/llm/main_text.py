"""Extract the main text of a web page using the line-block distribution algorithm (Chen, 2010).

With the markup stripped, an article is a run of long lines, while boilerplate such as menus leaves
short or blank ones. Summed over a sliding window of lines, the text length therefore rises sharply
where the article begins and drops to zero where it ends.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from slotwise.llm.markup import BLANK_LINE, Line, strip_markup
from slotwise.llm.words import map_arrow_batches, to_utf8_bytes


def extract_main_text(
    pages: DataFrame, *, window: int = 3, surge: float = 0.5
) -> DataFrame:
    """Add a ``text`` column with the article extracted from the full ``html``, one line per block. Needs no shuffle.

    Content is detected where a ``window`` of lines holds at least ``surge`` times as much text as the page's densest.
    The threshold is relative, so short articles are found as well as long ones. Every row is returned: a null,
    empty or boilerplate-only page gives an empty text, and a truncated page gives the text that is present.
    """
    if window < 1 or not 0 < surge <= 1:
        raise ValueError(
            "a window needs at least one line, and the surge must lie in (0, 1]"
        )
    return pages.withColumn(
        "text",
        map_arrow_batches(
            partial(_extract_main_text_batch, window, surge),
            "string",
            to_utf8_bytes("html"),
        ),
    )


def _extract_main_text_batch(window: int, surge: float, pages: pa.Array) -> pa.Array:
    texts = [
        extract_page_text(page.as_py().decode("utf-8-sig", "replace"), window, surge)
        for page in pages
    ]
    return pa.array(texts, pa.string())


def extract_page_text(source: str, window: int = 3, surge: float = 0.5) -> str:
    """Return the main text of one page by joining the lines of its content spans."""
    lines = [BLANK_LINE] * window + strip_markup(source, gap=window)
    prefix_sums = list(
        accumulate(_get_content_lengths(lines) + [0] * window, initial=0)
    )
    block_lengths = [
        after - before for before, after in zip(prefix_sums, prefix_sums[window:])
    ]
    # The first block of a span has text in its last line only.
    return "\n".join(
        line.text
        for span in _find_content_spans(block_lengths, surge)
        for line in lines[span][window - 1 :]
        if line.text
    )


def _get_content_lengths(lines: list[Line]) -> list[int]:
    """Return each line's content length. If the page declares an article, only its text counts, links included."""
    if any(line.in_article for line in lines):
        return [len(line.text) if line.in_article else 0 for line in lines]
    return [line.length if 4 * line.length > len(line.text) else 0 for line in lines]


def _find_content_spans(block_lengths: list[int], surge: float) -> Iterator[slice]:
    """Yield each run of non-empty blocks that reaches the threshold, including its headline and short opening lines."""
    threshold = max(surge * max(block_lengths), 1)
    start = 0
    reached_threshold = False
    for index, length in enumerate(block_lengths):
        reached_threshold |= length >= threshold
        if length == 0:
            if reached_threshold:
                yield slice(start, index)
            start, reached_threshold = index + 1, False
