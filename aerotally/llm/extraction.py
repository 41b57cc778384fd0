"""Extract the main text of web pages using a minimum graph cut.

A classifier scores each text block with its log-odds of being content, based on the block's features
and surrounding markup. The scores become source and sink capacities. Additional edges connect
adjacent and sibling blocks, so that a two-word paragraph gets the same label as its article and a
long notice the same label as its footer. The minimum cut labels all blocks jointly.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.llm.frames import utf8_bytes
from aerotally.llm.html_blocks import (
    ARTICLE,
    ASIDE,
    CONTENT,
    FRAME,
    HEADINGS,
    UNMARKED,
    Block,
    parse_blocks,
)
from aerotally.llm.min_cut import solve_min_cut

# Prior log-odds weights, in feature order: intercept, log2 word count, link density in quarters,
# ends with sentence punctuation, is in a prose tag, is a heading.
PRIOR_WEIGHTS = (-3.0, 0.6, -1.0, 0.5, 1.0, 2.0)
# L2 regularization strength toward the prior, relative to the total weight of the training blocks.
PRIOR_STRENGTH = 0.2
PROSE_TAGS = frozenset(("p", "blockquote", "pre"))

# Clip the feature score so that it never outweighs explicit markup on its own.
MAX_SHAPE_ODDS = 3.0
# Log-odds per region, keyed by the most specific content region present on the page.
REGION_ODDS = {
    ARTICLE: {ARTICLE: 6.0, CONTENT: -4.0, UNMARKED: -4.0, FRAME: -9.0, ASIDE: -9.0},
    CONTENT: {CONTENT: -1.0, UNMARKED: -4.0, FRAME: -9.0, ASIDE: -9.0},
    UNMARKED: {UNMARKED: -3.5, FRAME: -9.0, ASIDE: -9.0},
    FRAME: {FRAME: -6.0, ASIDE: -9.0},
    ASIDE: {ASIDE: -15.0},
}
# Bonus for blocks inside the content root, the element with the most prose in its nearest descendants.
CORE_ODDS = 5.5
# Fractions of a block's length credited to its own element, its parent and its grandparent.
CONTAINER_TAGS = frozenset(("article", "body", "div", "main", "section", "td"))
CONTAINER_CREDITS = (1.0, 0.7, 0.3)
PARAGRAPH_CREDITS = (0.0, 1.0, 0.6)
# Score multiplier for prose near the headline.
HEADLINE_FACTOR = 4
HEADLINE_ODDS = 5.0
# Article elements other than the content root's are treated as comments or teasers.
OTHER_ARTICLE_ODDS = -18.0
# Penalty for link-only blocks outside prose tags, such as menu entries.
BARE_LINK_ODDS = -9.0

ADJACENT_EDGE_WEIGHT = 0.5
SIBLING_EDGE_WEIGHT = 1.2
SAME_ELEMENT_EDGE_WEIGHT = 3.0
# Capacities are scaled to integers to keep the flow computation exact.
CAPACITY_SCALE = 100


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] = PRIOR_WEIGHTS
) -> DataFrame:
    """Add a ``text`` column with the content blocks of the full ``html`` in page order, one per line.

    Null or empty HTML and pages without content produce an empty string. Malformed markup is parsed
    on a best-effort basis. A block is excluded if both labels have the same cost. Pages are processed
    independently, so duplicate rows get the same text and no shuffle is needed.
    """

    @F.arrow_udf("string")
    def extract_text_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, weights) for html in _decode_html(batch)],
            pa.string(),
        )

    return pages.withColumn("text", extract_text_udf(utf8_bytes("html")))


def fit_block_classifier(
    pages: DataFrame, sample_pages: int = 2000
) -> tuple[float, ...]:
    """Fit block feature weights by logistic regression on at most ``sample_pages`` pages.

    Training labels come from pages whose markup separates content from boilerplate, and the weights
    generalize to pages without such markup. Return the prior weights if there are no labeled blocks.
    """
    sample_fraction = min(1.0, 2 * sample_pages / max(pages.count(), 1))
    sample_key = F.shiftrightunsigned(F.xxhash64("page_id"), 11) / float(1 << 53)
    oversampled_df = pages.select(utf8_bytes("html"), sample_key.alias("lot")).where(
        F.col("lot") < sample_fraction
    )
    sample_df = oversampled_df.orderBy("lot", F.xxhash64("html")).limit(sample_pages)
    # Feature vectors have low cardinality, so their counts are safe to collect for any input.
    count_rows = sample_df.mapInArrow(
        _count_labeled_features, "shape array<long>, label long, blocks long"
    ).collect()
    if not count_rows:
        return PRIOR_WEIGHTS
    features, labels, counts = (
        np.array(column, float) for column in zip(*sorted(count_rows))
    )
    return tuple(
        _fit_logistic_regression(features, labels, counts / counts.sum())
        .round(4)
        .tolist()
    )


def extract_page_text(html: str, weights: Sequence[float] = PRIOR_WEIGHTS) -> str:
    """Extract the main text of a single page."""
    blocks = parse_blocks(html)
    gains = [
        round(odds * CAPACITY_SCALE) for odds in _compute_content_odds(blocks, weights)
    ]
    labels = solve_min_cut(gains, _build_block_edges(blocks))
    return "\n".join(
        block.text for block, is_content in zip(blocks, labels) if is_content
    )


def _decode_html(batch: pa.Array) -> Iterator[str]:
    return (html.as_py().decode(errors="replace") for html in batch)


def _extract_block_features(block: Block) -> tuple[int, ...]:
    return (
        1,
        int(math.log2(block.text.count(" ") + 1)),
        round(4 * block.link_share),
        int(block.text[-1] in '.!?"”»。'),
        int(block.tag in PROSE_TAGS),
        int(block.tag in HEADINGS),
    )


def _compute_content_odds(
    blocks: list[Block], weights: Sequence[float]
) -> Iterator[float]:
    regions = {block.region for block in blocks}
    best_region = next((region for region in REGION_ODDS if region in regions), ASIDE)
    candidates = [block for block in blocks if block.region == best_region]
    headlines = [block for block in candidates if block.tag == "h1"]
    root_id, article_id = _find_content_root(candidates, headlines)

    for block in blocks:
        feature_odds = sum(map(mul, weights, _extract_block_features(block)))
        is_headline = block.tag == "h1" and (
            block.region == best_region or not headlines
        )
        is_bare_link = block.link_share > 0.9 and block.tag not in PROSE_TAGS | HEADINGS
        in_content_root = root_id in block.lineage and block.region == best_region
        yield (
            max(-MAX_SHAPE_ODDS, min(feature_odds, MAX_SHAPE_ODDS))
            + REGION_ODDS[best_region][block.region]
            + HEADLINE_ODDS * (is_headline and not block.link_share)
            + (BARE_LINK_ODDS if is_bare_link else CORE_ODDS * in_content_root)
            + OTHER_ARTICLE_ODDS * (block.article not in (0, article_id))
        )


def _find_content_root(blocks: list[Block], headlines: list[Block]) -> tuple[int, int]:
    """Return the IDs of the page's content root and of the article element containing its prose."""
    scores: Counter[tuple[int, int]] = Counter()
    headline_ancestors = {
        element_id for block in headlines for element_id in block.lineage[1:3]
    }
    for block in blocks:
        non_link_length = len(block.text) * (1 - block.link_share)
        level_weights = (
            CONTAINER_CREDITS if block.tag in CONTAINER_TAGS else PARAGRAPH_CREDITS
        )
        for element_id, weight in zip(block.lineage, level_weights):
            factor = HEADLINE_FACTOR if element_id in headline_ancestors else 1
            scores[element_id, block.article] += non_link_length * weight * factor
    return max(scores, key=scores.get, default=(0, 0))


def _build_block_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield weighted edges connecting each block to the preceding block and its previous sibling."""
    last_child: dict[int, int] = {}
    for index, block in enumerate(blocks):
        parent_id = block.lineage[1]
        if index:
            same_element = block.lineage[0] == blocks[index - 1].lineage[0]
            weight = SAME_ELEMENT_EDGE_WEIGHT if same_element else ADJACENT_EDGE_WEIGHT
            yield index - 1, index, round(weight * CAPACITY_SCALE)
        if parent_id in last_child:
            yield last_child[parent_id], index, round(
                SIBLING_EDGE_WEIGHT * CAPACITY_SCALE
            )
        last_child[parent_id] = index


def _count_labeled_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = Counter(
        (_extract_block_features(block), int(block.region == ARTICLE))
        for batch in batches
        for html in _decode_html(batch["html"])
        for block in parse_blocks(html)
        if block.region in (ARTICLE, FRAME, ASIDE)
    )
    if counts:
        yield pa.RecordBatch.from_pylist(
            [
                {"shape": features, "label": label, "blocks": n}
                for (features, label), n in counts.items()
            ]
        )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Maximize the penalized log-likelihood using Boehning's fixed bound on the Hessian."""
    prior = np.array(PRIOR_WEIGHTS)
    hessian_bound = (
        features.T * sample_weights @ features / 4 + PRIOR_STRENGTH * np.eye(len(prior))
    )
    weights, step = prior.copy(), np.ones(1)
    while np.abs(step).max() > 1e-7:
        predicted = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (
            sample_weights * (labels - predicted)
        ) - PRIOR_STRENGTH * (weights - prior)
        step = np.linalg.solve(hessian_bound, gradient)
        weights += step
    return weights
