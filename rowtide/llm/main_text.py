"""Extract the main text of web pages by diffing each page against the one with the closest URL.

Adjacent pages on a host share a template, so the lines in their longest common subsequence aren't part of the
article, regardless of markup. The markup resolves the two cases that diffing can't: boilerplate that varies from
page to page, such as ads and reader comments, and paragraphs that two articles have in common.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, islice, pairwise
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    length,
    lower,
    lpad,
    make_valid_utf8,
    regexp_extract,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rowtide.llm.alignment import lcs_indices
from rowtide.llm.html_lines import PageLines, LineRole, page_lines
from rowtide.llm.ordered import overlapping_slices
from rowtide.llm.runtime import apply_text_kernel, sanitize_text, iter_slices

# Captures the host, path and query of a URL.
_URL_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)([^?#]*)([^#]*)"
)

_LINES_SCHEMA = "struct<texts: string, roles: array<tinyint>, areas: array<int>, headed: array<int>>"
_LINES_ARROW_TYPE = pa.struct(
    {
        "texts": pa.string(),
        "roles": pa.list_(pa.int8()),
        "areas": pa.list_(pa.int32()),
        "headed": pa.list_(pa.int32()),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "partner_id": pa.int64(),
        "n_shared": pa.int64(),
    }
)
_RESULT_BATCH_ROWS = 256
_HEADED_SHARE = 1 / 3


class _Page(NamedTuple):
    page_id: int | None
    url: str | None
    host: str
    path: str
    slice: int
    side: int
    lines: PageLines


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url`, the article's `text` and its `n_chars` for each input row.

    Text blocks are joined with a space in document order; the text is empty if there are none. `partner_id` is the
    page used for comparison, and `n_shared` is the number of lines the two pages share.

    The partner is the previous or next page on the same host in path order: the one with the longer common path prefix,
    or the previous one on a tie. Duplicates of the page are skipped. Without a partner, as for a null URL or a host's
    only page, only the markup is used. Null HTML is treated as empty, and rows with null or duplicate ids are retained.
    """
    host, path, query = (
        regexp_extract(sanitize_text("url"), _URL_PATTERN, group) for group in (1, 2, 3)
    )
    page_id = col("page_id").cast("bigint")
    # Parse before the shuffle, so that only the text is shuffled and not the markup.
    parsed = pages.select(
        page_id,
        make_valid_utf8("url").alias("url"),
        lower(host).alias("host"),
        path.alias("path"),
        concat_ws(
            "\x01", lower(host), path, query, lpad(F.hex(page_id), 16, "0")
        ).alias("place"),
        apply_text_kernel(_parse_html, _LINES_SCHEMA, "html").alias("lines"),
    )
    return (
        overlapping_slices(parsed, "place")
        .repartition("slice")
        .sortWithinPartitions("slice", "side", "place", "lines")
        .drop("place")
        .mapInArrow(_diff_adjacent_pages, from_arrow_schema(_RESULT_SCHEMA))
        .select(
            "page_id",
            "url",
            "text",
            length("text").cast("bigint").alias("n_chars"),
            "partner_id",
            "n_shared",
        )
    )


def article_text(lines: PageLines, shared: set[int], has_partner: bool = False) -> str:
    """Return a page's text without boilerplate and without the template lines among the indices in `shared`.

    With a partner, the diff determines the template, even if no lines are shared. Otherwise, fall back to heuristics.
    """
    unshared = _unshared_content_indices(lines, shared)
    selected = (
        {*unshared, *_shared_content_indices(lines, unshared, shared)}
        if shared or has_partner
        else _guess_article_indices(lines, unshared)
    )
    return " ".join(lines.texts[idx] for idx in sorted(selected))


def _shared_content_indices(
    lines: PageLines, unshared: list[int], shared: set[int]
) -> Iterator[int]:
    """Yield the indices of shared paragraphs to keep: in an explicit article, or between an area's unshared lines."""
    first_by_area, last_by_area = (
        {lines.areas[idx]: idx for idx in indices}
        for indices in (reversed(unshared), unshared)
    )
    for idx in shared:
        area = lines.areas[idx]
        is_prose = area in first_by_area and lines.roles[idx] in (
            LineRole.PROSE,
            LineRole.HEADLINE,
        )
        if is_prose and (area > 0 or first_by_area[area] < idx < last_by_area[area]):
            yield idx


def _guess_article_indices(lines: PageLines, unshared: list[int]) -> set[int]:
    """Infer the article's line indices from the markup alone."""
    chars_by_area = Counter()
    for idx in unshared:
        chars_by_area[lines.areas[idx]] += len(lines.texts[idx])
    # The body is the longest article. Fall back to the longest region, or the text outside all regions.
    body_area = max(
        chars_by_area, key=lambda area: (area > 0, chars_by_area[area]), default=0
    )
    selected = {idx for idx in unshared if lines.areas[idx] == body_area}
    if not selected:
        return selected

    # Without an explicit article, use the headline's parent element if it contains a large enough share of the text.
    # If more text follows that element than it contains, it is only the article's introduction.
    headline_section = selected.intersection(range(*lines.headed))
    section_chars = sum(
        len(lines.texts[idx])
        for idx in headline_section
        if lines.roles[idx] != LineRole.HEADLINE
    )
    is_intro = section_chars < sum(
        len(lines.texts[idx]) for idx in selected if idx >= lines.headed[1]
    )
    if (
        body_area <= 0
        and not is_intro
        and section_chars >= _HEADED_SHARE * chars_by_area[body_area]
    ):
        selected = headline_section

    first_idx = min(selected)
    if all(lines.roles[idx] != LineRole.HEADLINE for idx in selected):
        selected.update(
            [
                idx
                for idx in unshared
                if idx < first_idx and lines.roles[idx] == LineRole.HEADLINE
            ][-1:]
        )
    # An article can span several regions.
    if body_area < 0:
        selected.update(idx for idx in unshared if lines.areas[idx] < 0)
    return selected


def _unshared_content_indices(lines: PageLines, shared: set[int]) -> list[int]:
    return [
        idx
        for idx, role in enumerate(lines.roles)
        if role < LineRole.LINKS and idx not in shared
    ]


def _parse_html(htmls: pa.Array) -> pa.Array:
    pages = map(page_lines, htmls.to_pylist())
    return pa.array(
        [("\n".join(lines.texts), *lines[1:]) for lines in pages], _LINES_ARROW_TYPE
    )


def _diff_adjacent_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract articles from sorted slices using a sliding window of three pages."""
    windows = pairwise(pairwise(chain([None], _iter_pages(batches), [None])))
    results = (
        _extract_article(page, [prev_page, next_page])
        for (prev_page, page), (_, next_page) in windows
        if page.side == 0
    )
    while rows := list(islice(results, _RESULT_BATCH_ROWS)):
        yield pa.record_batch(list(zip(*rows, strict=True)), _RESULT_SCHEMA)


def _iter_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[_Page]:
    for batch in batches:
        for row_slice in iter_slices(batch["lines"].field("texts")):
            for row in batch[row_slice].to_pylist():
                texts, *metadata = row.pop("lines").values()
                yield _Page(
                    **row,
                    lines=PageLines(texts.split("\n") if texts else [], *metadata),
                )


def _extract_article(page: _Page, neighbours: list[_Page | None]) -> tuple:
    def path_similarity(other: _Page) -> tuple[int, int]:
        prefix = commonprefix([page.path, other.path])
        return prefix.count("/"), len(prefix)

    same_host = [
        other
        for other in neighbours
        if other and other.slice == page.slice and other.host == page.host != ""
    ]
    for partner in sorted(same_host, key=path_similarity, reverse=True):
        shared = lcs_indices(page.lines.texts, partner.lines.texts)
        if not _is_duplicate_page(page, partner, shared):
            text = article_text(page.lines, shared, has_partner=True)
            return page.page_id, page.url, text, partner.page_id, len(shared)
    return page.page_id, page.url, article_text(page.lines, set()), None, 0


def _is_duplicate_page(page: _Page, other: _Page, shared: set[int]) -> bool:
    """Return whether `other` contains all of this page's article, or most of it if their paths are equal."""
    indices = _unshared_content_indices(page.lines, set())
    indices = [idx for idx in indices if page.lines.areas[idx] > 0] or indices
    total_chars = sum(len(page.lines.texts[idx]) for idx in indices)
    unshared_chars = sum(
        len(page.lines.texts[idx]) for idx in indices if idx not in shared
    )
    return unshared_chars == 0 or (
        page.path == other.path and 2 * unshared_chars < total_chars
    )
