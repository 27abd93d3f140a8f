"""Extract the main text of web pages using tag-path ratios (Wu, Li, Hu and Wu, 2013).

An article's paragraphs share a root-to-leaf tag path and have more text and punctuation per node
than menus and teasers, so paths are scored rather than individual nodes:

1. Aggregate text length and punctuation counts by page and path.
2. Smooth the per-node ratios towards the site-wide ratios for the same path, which stabilises the
   result on pages with very short articles.
3. Combine totals and ratios into one score, weighted by link density and markup hints. Totals are
   computed per box (layout element instance), because an article has many paragraphs in one box
   whereas comments have one paragraph each in many boxes.
4. Select the paths that score close to the page's maximum as content. Neighbouring paths inherit
   the selection, so the article keeps its headings, lists and quotations.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    exists,
    lit,
    lower,
    nullif,
    regexp_extract,
    sqrt,
    struct,
    when,
    xxhash64,
)

from airside.functions.columns import with_pushdown_barrier
from airside.llm.batches import (
    append_arrow_columns,
    arrow_schema,
    split_batches_by_bytes,
    build_arrow_table,
)
from airside.llm.html_blocks import (
    ARTICLE,
    FURNITURE,
    HEADED,
    Block,
    Path,
    split_blocks,
)
from airside.operators.joins import skew_safe_join
from airside.sources.scratch import materialize

# Sentence and clause punctuation in Latin, East Asian, Arabic and Indic scripts.
_PUNCTUATION_PATTERN = re.compile("[.,;:!?。，、；：！？،؟।]")

_PATH_STATS_SCHEMA = """
    page bigint, site bigint, number int, path string, container string, scope string, hint int,
    boxes bigint, nodes bigint, chars bigint, marks bigint, link_chars bigint
"""


@dataclass(frozen=True)
class PathScoringConfig:
    """Parameters for scoring and selecting tag paths.

    ``threshold`` is the fraction of the page's maximum score that a path needs to count as content.
    Site-wide ratios carry the same weight as ``site_nodes`` nodes of the page itself. Article
    markup multiplies a score by ``article_weight``, a preceding main heading multiplies it by
    ``heading_weight``, and boilerplate markup excludes the path. A path whose link density exceeds
    ``max_link_share`` cannot inherit selection from its neighbours.
    """

    threshold: float = 0.6
    site_nodes: float = 2.0
    article_weight: float = 20.0
    heading_weight: float = 4.0
    max_link_share: float = 0.5


def extract_main_text(
    pages: DataFrame, config: PathScoringConfig = PathScoringConfig()
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` for each row of ``page_id``, ``url`` and ``html``.

    Character references are decoded, whitespace within a block is collapsed, and the selected
    blocks are joined with single spaces in document order. The text is empty if the HTML is null,
    empty or has no content. Tied paths are all selected. A page without a usable URL is treated as
    its own site. Duplicate rows and rows with a null id each produce an output row; other columns
    are ignored.
    """
    page_key = xxhash64("page_id", "url", "html")
    host = nullif(lower(regexp_extract("url", r"^(?:\w+:)?//([^/?#]+)", 1)), lit(""))
    site_key = when(host.isNull(), page_key).otherwise(xxhash64(host))
    pages = pages.select(
        "page_id", "url", "html", page_key.alias("page"), site_key.alias("site")
    )

    # Parse pages twice so that only path statistics, not text blocks, need to be materialized.
    path_stats = materialize(
        _compute_path_stats(pages).filter(col("hint") != FURNITURE)
    )
    content_paths = _select_content_paths(_score_paths(path_stats, config), config)
    pages_with_paths = pages.join(content_paths, "page", "left").select(
        "page_id", "url", "html", "chosen"
    )
    extracted = append_arrow_columns(
        pages_with_paths,
        _extract_selected_text,
        "text string",
        reads=["html", "chosen"],
    )
    return extracted.select("page_id", "url", "text")


def _group_blocks_by_path(blocks: list[Block]) -> dict[Path, list[Block]]:
    """Group blocks by path. Insertion order defines each path's ``number`` within the page."""
    blocks_by_path = {}
    for block in blocks:
        blocks_by_path.setdefault(block.place, []).append(block)
    return blocks_by_path


def _extract_page_path_stats(html: str | None) -> Iterator[tuple]:
    for path_idx, (path, blocks) in enumerate(
        _group_blocks_by_path(split_blocks(html or "")).items()
    ):
        text = "".join(block.text for block in blocks)
        n_boxes = len({block.box for block in blocks})
        n_punct = len(_PUNCTUATION_PATTERN.findall(text))
        link_chars = sum(block.link_chars for block in blocks)
        yield path_idx, *path, n_boxes, len(blocks), len(text), n_punct, link_chars


def _compute_path_stats(pages: DataFrame) -> DataFrame:
    schema = arrow_schema(_PATH_STATS_SCHEMA)

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "html"):
            rows = zip(*batch.to_pydict().values())
            if path_rows := [
                (page, site, *stats)
                for page, site, html in rows
                for stats in _extract_page_path_stats(html)
            ]:
                yield from build_arrow_table(
                    map(list, zip(*path_rows)), schema
                ).to_batches()

    return pages.select("page", "site", "html").mapInArrow(
        compute_stats, _PATH_STATS_SCHEMA
    )


def _score_paths(path_stats: DataFrame, config: PathScoringConfig) -> DataFrame:
    """Add ``score``, a geometric mean of text length and punctuation, each per box and per node.

    Per-box totals get a weight of 0.75; otherwise one long notice would outscore a whole article.
    """
    path_stats = path_stats.withColumn("template", xxhash64("site", "path"))
    site_averages = path_stats.groupBy("template").agg(
        *(
            (F.sum(name) / F.sum("nodes")).alias(f"usual_{name}")
            for name in ("chars", "marks")
        )
    )
    text_ratio, punct_ratio = (
        (col(name) + config.site_nodes * col(f"usual_{name}"))
        / (col("nodes") + config.site_nodes)
        for name in ("chars", "marks")
    )
    # Add 0.5 to the punctuation ratio so that text without punctuation does not score zero.
    base_score = F.pow(col("nodes") / col("boxes"), 0.75) * sqrt(
        text_ratio * (punct_ratio + 0.5)
    )
    hint_weight = (
        when(col("hint") == ARTICLE, config.article_weight)
        .when(col("hint") == HEADED, config.heading_weight)
        .otherwise(1.0)
    )
    link_share = col("link_chars") / col("chars")
    return skew_safe_join(path_stats, site_averages, ["template"], "inner").withColumns(
        {"score": base_score * hint_weight * (1 - link_share), "link_share": link_share}
    )


def _select_content_paths(
    scored_paths: DataFrame, config: PathScoringConfig
) -> DataFrame:
    """Return the numbers of each page's selected paths in the ``chosen`` column."""
    # Adverts and comments are typically embedded as text directly in a div or in repeated divs.
    is_direct_text = col("path") == col("container")
    is_repeated = col("boxes") > 1
    is_insert = (
        col("container").rlike("/div[^/]*/$") & (is_direct_text | is_repeated)
    ).alias("is_insert")
    path_struct = struct(
        "number", "container", "scope", "hint", "score", "link_share", is_insert
    )
    paths_per_page = scored_paths.groupBy("page").agg(
        collect_set(path_struct).alias("paths"),
        (config.threshold * F.max("score")).alias("least"),
    )
    content_paths = F.filter(
        "paths", lambda p: (p["score"] >= col("least")) & (p["score"] > 0)
    )

    def is_selected(path: Column) -> Column:
        def is_selected_by(content_path: Column) -> Column:
            container = path["container"]
            content_container = content_path["container"]
            # Exclude the root scope, or every path on the page could inherit the selection.
            is_in_scope = container.startswith(content_path["scope"]) & (
                content_path["scope"] != "/"
            )
            is_ancestor = content_container.startswith(container) & (
                path["hint"] >= HEADED
            )
            is_neighbour = (container == content_container) | (
                (is_in_scope | is_ancestor) & ~path["is_insert"]
            )
            inherits_selection = is_neighbour & (
                path["link_share"] <= config.max_link_share
            )
            return inherits_selection | (content_path["number"] == path["number"])

        return exists("content", is_selected_by)

    return paths_per_page.withColumn(
        "content", with_pushdown_barrier(content_paths)
    ).select("page", F.filter("paths", is_selected)["number"].alias("chosen"))


def _extract_selected_text(htmls: pa.Array, chosen: pa.Array) -> list:
    texts = []
    for html, path_indices in zip(htmls.to_pylist(), chosen.to_pylist()):
        blocks = split_blocks(html) if path_indices else []
        paths = list(_group_blocks_by_path(blocks))
        selected_paths = {paths[path_idx] for path_idx in path_indices or ()}
        texts.append(
            " ".join(block.text for block in blocks if block.place in selected_paths)
        )
    return [texts]
