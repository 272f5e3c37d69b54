"""Extract the main text of web pages using text-to-tag ratios (Weninger et al., 2010).

The ratio is computed per line, excluding link text and marked boilerplate. The ratios are smoothed with a Gaussian
kernel and clustered into dense and sparse lines. The main content is the region containing the dense text, expanded
to the boundaries of its element so that headings and short final paragraphs are not lost.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from restitch.llm.arrays import sizes_to_offsets
from restitch.llm.html_layout import CONTAINERS, PROSE, Block, Line, parse_layout
from restitch.llm.tasks import Columns, map_texts

# Lines with less than this fraction of non-link text are treated as navigation.
_MIN_NON_LINK_RATIO = 0.25
# Boilerplate markers that also appear on whole-page wrappers, such as <form> or class="sidebar-layout".
_WRAPPER_MARKERS = frozenset({"form", "sidebar", "widget"})


def extract_main_text(
    pages: DataFrame, *, column: str = "html", smoothing: float = 1.0
) -> DataFrame:
    """Add a ``text`` column by applying `extract_page_text` to ``column``. Does not shuffle.

    Null, empty and boilerplate-only pages produce an empty string. Duplicate rows are preserved.
    """
    return pages.withColumns(
        map_texts(
            pages.sparkSession, partial(_extract, smoothing), "text STRING", column
        )
    )


def extract_page_text(html: str, smoothing: float = 1.0) -> str:
    """Return the main content in document order, one block per line, with entities decoded and whitespace collapsed.

    ``smoothing`` is the standard deviation of the kernel, in lines. A ``<br>`` also ends a line.
    """
    lines, blocks = parse_layout(html)
    is_candidate = _find_candidate_lines(lines, blocks)
    if not is_candidate.any():
        return ""
    text_lengths = is_candidate * np.array([max(line.unlinked, 1) for line in lines])
    ratios = text_lengths / np.array([max(line.tags, 1) for line in lines])
    # Use a log scale so that one very long paragraph cannot push all the others into the sparse cluster.
    smoothed = gaussian_smooth(np.log1p(ratios), smoothing)
    is_dense = is_candidate & (
        smoothed >= min(cluster_threshold(smoothed), smoothed[is_candidate].max())
    )

    container = _find_main_container(is_dense * text_lengths, lines, blocks)
    is_selected = (
        _block_line_mask([container], len(lines))
        if container
        else _expand_to_adjacent_prose(is_dense, is_candidate, lines)
    )
    return "\n".join(
        lines[index].text for index in np.flatnonzero(is_selected & is_candidate)
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Convolve ``values`` with an unnormalized Gaussian kernel, zero-padding both ends."""
    radius = int(3 * sigma) + 1
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel)[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the k-means (k=2) boundary, with the lower centroid fixed at zero so that a page can be all content."""
    threshold = 0.0
    while (midpoint := values[values >= threshold].mean() / 2) > threshold:
        threshold = midpoint
    return threshold


def _extract(smoothing: float, sources: pa.Array) -> Columns:
    return {
        "text": [extract_page_text(html, smoothing) for html in sources.to_pylist()]
    }


def _block_line_mask(blocks: Iterable[Block], line_count: int) -> np.ndarray:
    """Return a boolean mask of the lines covered by any of the blocks."""
    deltas = [0] * (line_count + 1)
    for block in blocks:
        deltas[block.start] += 1
        deltas[block.stop] -= 1
    return np.cumsum(deltas[:-1]) > 0


def _find_candidate_lines(lines: Sequence[Line], blocks: Sequence[Block]) -> np.ndarray:
    """Return a mask of the lines that are not navigation or boilerplate, limited to the article if one is marked up."""
    title_offsets = sizes_to_offsets([line.block.tag == "h1" for line in lines])

    def is_boilerplate(block: Block) -> bool:
        has_title = title_offsets[block.stop] > title_offsets[block.start]
        if block.marks == {"header"}:
            return not (block.in_article and has_title)
        if block.tag in ("article", "main") or block.marks <= _WRAPPER_MARKERS:
            return not has_title
        return True

    in_boilerplate = _block_line_mask(
        (block for block in blocks if block.marks and is_boilerplate(block)), len(lines)
    )
    is_text = [
        line.unlinked >= _MIN_NON_LINK_RATIO * len(line.text) or line.block.tag == "h1"
        for line in lines
    ]
    is_candidate = np.array(is_text, bool) & ~in_boilerplate
    is_candidate |= _find_links_between_text(is_candidate, lines) & ~in_boilerplate
    in_article = is_candidate & np.array(
        [line.block.in_article for line in lines], bool
    )
    return in_article if in_article.any() else is_candidate


def _find_links_between_text(
    is_candidate: np.ndarray, lines: Sequence[Line]
) -> np.ndarray:
    """Flag prose lines with at most one link that lie between two candidate lines, as these are not navigation."""
    padded = np.pad(is_candidate, 1)
    return (
        padded[:-2]
        & padded[2:]
        & np.array(
            [line.links <= 1 and line.block.tag in PROSE for line in lines], bool
        )
    )


def _find_main_container(
    weights: np.ndarray, lines: Sequence[Line], blocks: Sequence[Block]
) -> Block | None:
    """Return the article containing most of the dense text, falling back to the innermost standalone container.

    A container is standalone if it spans multiple lines and is not one of several siblings of the same kind.
    """
    prefix_sums = sizes_to_offsets(weights).tolist()
    candidates = [
        block
        for block in blocks
        if 2 * (prefix_sums[block.stop] - prefix_sums[block.start]) > prefix_sums[-1]
    ]
    if article := next((block for block in candidates if block.tag == "article"), None):
        return article
    sibling_counts = Counter(
        (block.parent, block.tag, block.classes) for block in blocks
    )
    for block in candidates:
        has_similar_sibling = (
            block.classes or block.tag == "section"
        ) and sibling_counts[block.parent, block.tag, block.classes] > 1
        if (
            block.tag in CONTAINERS
            and block.stop - block.start > 1
            and not has_similar_sibling
        ):
            parent = block.parent
            follows_title = (
                parent.start < block.start and lines[parent.start].block.tag == "h1"
            )
            return parent if parent.tag in CONTAINERS and follows_title else block
    return None


def _expand_to_adjacent_prose(
    is_dense: np.ndarray, is_candidate: np.ndarray, lines: Sequence[Line]
) -> np.ndarray:
    """Select the runs of paragraphs and headings that contain a dense line. Used when there is no main container."""
    is_eligible = is_dense | is_candidate & np.array(
        [line.block.tag in PROSE for line in lines]
    )
    run_ids = np.cumsum(~is_eligible)
    return is_eligible & np.isin(run_ids, run_ids[is_dense])
