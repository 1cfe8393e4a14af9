"""Main text extraction for web pages, using a minimum cut between content and boilerplate.

A classifier scores each block of a page with its log-odds of being content. Positive scores become
capacities from the source, and negative scores capacities to the sink. Smoothness edges connect
blocks that are adjacent or share a container, so a short line within prose is kept and a sentence
among menus is dropped. The source side of the minimum cut gives the minimum-cost labelling (Greig
et al. 1989). Each page is processed in the task that reads it, so no shuffle is needed.
"""

from __future__ import annotations

import math
from collections import Counter, deque
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8

from quern.functions.seeded import seeded_hash, seeded_uniform
from quern.llm.page_blocks import BOILERPLATE, CONTENT, UNMARKED, Block, parse_blocks
from quern.llm.rows import flat_map_rows, text_or_empty
from quern.llm.small_models import fit_logistic

# Classifier features and their prior weights.
PRIOR_WEIGHTS = {
    "constant": -3.5,
    "log_words": 0.5,
    "link_share": -5.0,
    "ends_sentence": 0.5,
    "is_paragraph": 0.5,
    "is_heading": 1.0,
    "container_share": 5.0,
}
# Classifier log-odds are clipped to this magnitude before the markup log-odds are added.
MAX_LOG_ODDS = 6.0
MARKUP_LOG_ODDS = {CONTENT: 3.0, UNMARKED: 0.0, BOILERPLATE: -12.0}
# Penalty for labelling adjacent blocks differently, and the extra penalty if they share a container.
ADJACENT_COST, SIBLING_COST = 0.4, 1.0
CAPACITY_UNITS = 1000
SAMPLE_PAGES, MAX_EXAMPLES = 2000, 20_000


def fit_block_classifier(
    pages: DataFrame, sample_pages: int = SAMPLE_PAGES, max_examples: int = MAX_EXAMPLES
) -> list[float]:
    """Fit classifier weights on at most ``max_examples`` blocks from about ``sample_pages`` pages.

    Training examples are blocks whose markup labels them as content or boilerplate. Features use
    only text and layout, so the classifier generalises to pages without such markup. Weights are
    regularised towards ``PRIOR_WEIGHTS``, and equal them if there are no examples.
    """

    def extract_examples(html: str) -> Iterator[tuple]:
        blocks = parse_blocks(html)
        for block, features in zip(blocks, _extract_features(blocks), strict=True):
            if block.element.mark != UNMARKED:
                yield int(block.element.mark == CONTENT), features

    fraction = sample_pages / max(pages.count(), 1)
    sample = pages.filter(seeded_uniform("blocks", "page_id", "url") < fraction).select(
        _valid_utf8_html()
    )
    examples = flat_map_rows(
        sample, extract_examples, "label int, features array<double>"
    )
    shuffled = examples.orderBy(seeded_hash("blocks", "features"), "label")
    rows = shuffled.limit(max_examples).collect()
    x = np.array([row.features for row in rows]).reshape(-1, len(PRIOR_WEIGHTS))
    y = np.array([row.label for row in rows])
    prior = np.array(list(PRIOR_WEIGHTS.values()))
    return fit_logistic(x, y, prior, penalty=1 + 0.05 * len(rows)).tolist()


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] = tuple(PRIOR_WEIGHTS.values())
) -> DataFrame:
    """Return ``page_id``, ``url``, content ``blocks`` and total ``n_blocks`` for each page.

    Null or empty HTML has no blocks, and malformed HTML is parsed on a best-effort basis. Pages are
    processed independently, so null and duplicate ids pass through. Pages are never truncated;
    other columns are ignored.
    """

    def extract_page(
        page_id: int | None, url: str | None, html: str
    ) -> Iterator[tuple]:
        blocks = parse_blocks(html)
        log_odds = np.clip(
            _extract_features(blocks) @ weights, -MAX_LOG_ODDS, MAX_LOG_ODDS
        )
        log_odds += [MARKUP_LOG_ODDS[block.element.mark] for block in blocks]
        terminal_capacities = np.rint(log_odds * CAPACITY_UNITS).astype(int).tolist()
        content_indices = sorted(
            find_min_cut_source_side(terminal_capacities, _smoothness_edges(blocks))
        )
        yield page_id, url, [blocks[i].text for i in content_indices], len(blocks)

    schema = "page_id long, url string, blocks array<string>, n_blocks long"
    return flat_map_rows(
        pages.select("page_id", "url", _valid_utf8_html()), extract_page, schema
    )


def find_min_cut_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> set[int]:
    """Return the smallest source side of a minimum cut, using shortest augmenting paths.

    ``terminal_capacities`` holds each node's capacity from the source, or to the sink if negative.
    Edges are undirected. Nodes that cannot reach the sink are added to the source side and skipped
    in later searches.
    """
    excess = list(terminal_capacities)
    source_side = set()
    residual = [Counter() for _ in excess]
    for a, b, capacity in edges:
        residual[a][b] += capacity
        residual[b][a] += capacity

    for start in range(len(excess)):
        while excess[start] > 0 and start not in source_side:
            parents, frontier = {start: start}, deque([start])
            while frontier and excess[frontier[0]] >= 0:
                node = frontier.popleft()
                for neighbor, residual_capacity in residual[node].items():
                    if (
                        residual_capacity
                        and neighbor not in parents
                        and neighbor not in source_side
                    ):
                        parents[neighbor] = node
                        frontier.append(neighbor)
            if not frontier:
                source_side.update(parents)
                break
            path, node = [], frontier[0]
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(
                excess[start], -excess[frontier[0]], *(residual[a][b] for a, b in path)
            )
            excess[start] -= flow
            excess[frontier[0]] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
    return source_side


def _valid_utf8_html() -> Column:
    return make_valid_utf8(text_or_empty("html")).alias("html")


def _extract_features(blocks: Sequence[Block]) -> np.ndarray:
    """Return a feature matrix with one row per block and columns in ``PRIOR_WEIGHTS`` order."""
    non_link_chars = Counter()
    for block in blocks:
        non_link_chars[block.container] += len(block.text) * (1 - block.link_share)
    page_non_link_chars = 1 + non_link_chars.total()
    rows = [
        (
            1.0,
            math.log(block.text.count(" ") + 2),
            block.link_share,
            block.text[-1] in ".!?。",
            block.element.tag in ("p", "pre", "blockquote"),
            block.element.tag in ("h1", "h2", "h3"),
            non_link_chars[block.container] / page_non_link_chars,
        )
        for block in blocks
    ]
    return np.array(rows).reshape(len(blocks), len(PRIOR_WEIGHTS))


def _smoothness_edges(blocks: Sequence[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield edges linking each block to the previous block on the page and in its container."""
    last_index_by_container = {}
    for i, block in enumerate(blocks):
        if i:
            yield i - 1, i, round(ADJACENT_COST * CAPACITY_UNITS)
        if (container := block.container) in last_index_by_container:
            yield last_index_by_container[container], i, round(
                SIBLING_COST * CAPACITY_UNITS
            )
        last_index_by_container[container] = i
