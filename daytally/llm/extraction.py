"""Extract the main text of web pages by scoring DOM nodes with boosted trees and selecting the best consistent set."""

from html import escape
from itertools import cycle, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from daytally.llm import dom
from daytally.llm.batches import map_texts, sanitize_text
from daytally.llm.boosting import BoostedTrees, fit_trees
from daytally.llm.dom_features import Trees, select_content_nodes, node_features
from daytally.llm.layouts import MAIN_TEXT_PLACEHOLDER, Layout
from daytally.llm.sampling import bounded_sample

# Maximum number of blocks from a sampled article to embed in a synthetic layout.
_BLOCKS_PER_LAYOUT = 8


def fit_extractor(
    pages_df: DataFrame,
    sample_size: int = 100,
    max_page_chars: int = 200_000,
    num_layouts: int = 700,
    trees: int = 40,
    depth: int = 6,
) -> BoostedTrees:
    """Train a main-text node classifier on unlabelled ``(page_id, html)`` pages.

    Training samples at most ``sample_size`` pages of up to ``max_page_chars`` characters. Pages with exactly one
    ``article`` element outside boilerplate are labelled automatically. Their articles and filler text are also embedded
    in ``num_layouts`` random synthetic layouts, so the model is usable even if no page qualifies.
    """
    eligible_df = pages_df.select(
        "page_id", sanitize_text("html").alias("html")
    ).filter(length("html") <= max_page_chars)
    sampled = [
        row.html
        for row in bounded_sample(
            eligible_df, "page_id", sample_size, pages_df.count()
        ).collect()
    ]
    labelled = [
        html
        for html in sampled
        if _find_single_article_blocks(Trees(dom.parse([html]))).any()
    ]
    articles = (
        _collect_main_blocks(
            nodes := dom.parse(labelled), _find_single_article_blocks(Trees(nodes))
        )
        if labelled
        else []
    )
    contents = cycle(
        [
            [],
            *(
                [escape(block) for block in blocks[:_BLOCKS_PER_LAYOUT]]
                for blocks in articles
            ),
        ]
    )
    synthetic = [
        Layout(seed).page(next(contents) if seed % 2 else [])
        for seed in range(num_layouts)
    ]

    nodes = dom.parse(labelled + synthetic)
    parsed = Trees(nodes)
    is_main = np.where(
        parsed.page < len(labelled),
        _find_single_article_blocks(parsed),
        [MAIN_TEXT_PLACEHOLDER in text for text in nodes.texts],
    )
    return fit_trees(node_features(parsed), parsed.below(is_main) > 0, trees, depth)


def extract(pages_df: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add the main ``text`` of each full ``html`` page and its length in code points as ``n_chars``, without a shuffle.

    Selected blocks are joined with newlines in document order. Within a block, character references are decoded and
    whitespace, including ``<br>``, is collapsed to one space. Null pages and pages without main text yield an empty string.
    """
    text = map_texts(
        lambda htmls: pa.array(
            extract_main_texts(htmls.to_pylist(), model), pa.string()
        ),
        "string",
        "html",
    )
    return pages_df.withColumn("text", text).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def extract_main_texts(pages: list[str], model: BoostedTrees) -> list[str]:
    """Extract the main text of each page in a small batch."""
    nodes = dom.parse(pages)
    parsed = Trees(nodes)
    is_content = select_content_nodes(parsed, model.log_odds(node_features(parsed)))
    return [
        "\n".join(blocks)
        for blocks in _collect_main_blocks(nodes, is_content & (parsed.chars > 0))
    ]


def _find_single_article_blocks(parsed: Trees) -> np.ndarray:
    """The text blocks of a page's only article, without the clutter inside it; none if it has no or several."""
    is_clean = ~parsed.in_clutter()
    is_article = parsed.has(dom.NodeFlag.ARTICLE) & is_clean
    return (
        (parsed.of_page(parsed.below(is_article)) == 1)
        & parsed.inside(is_article)
        & is_clean
        & (parsed.chars > 0)
    )


def _collect_main_blocks(nodes: dom.Nodes, is_main: np.ndarray) -> list[list[str]]:
    main_indices = np.flatnonzero(is_main)
    blocks = [nodes.texts[node] for node in main_indices.tolist()]
    return [
        blocks[start:stop]
        for start, stop in pairwise(
            [*np.searchsorted(main_indices, nodes.roots), len(blocks)]
        )
    ]
