"""Main-text extraction by consensus among the pages of a host.

Scoring a single page is unreliable: a long sidebar can outscore a short article. But a site
puts its articles at the same DOM path on every page. So each page votes for the path of its
best container, and a second pass extracts text at the paths selected for each host.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.html_page import Page
from hearthbook.llm.tasks import Batches, map_batches, map_texts, text_chunks
from hearthbook.operators.skew import lookup_join, salted_lookup_join
from hearthbook.sources.scratch import materialize

MIN_SHARE = 0.2
MIN_VOTES = 2


def select_content_paths(
    pages: DataFrame, min_share: float = MIN_SHARE, min_votes: int = MIN_VOTES
) -> DataFrame:
    """Return each ``host`` with its content ``paths``, sorted by descending votes, then by path.

    A path needs at least ``min_votes`` votes and ``min_share`` of its host's total. So a host
    can have several templates, but at most ``1 / min_share`` paths. Pages without a host or
    without prose do not vote, and duplicate pages are each counted.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be in (0, 1].")

    def find_best_paths(chunk: list[str]) -> pa.Array:
        return pa.array([Page(markup).best_path() for markup in chunk], pa.int64())

    votes = materialize(
        pages.select(_extract_host(), "html")
        .filter("host != ''")
        .select("host", map_texts(find_best_paths, "long", "html").alias("path"))
        .dropna()
        .groupBy("host", "path")
        .agg(F.count("*").alias("votes"))
    )
    totals = votes.groupBy("host").agg(F.sum("votes").alias("total"))
    return (
        lookup_join(
            votes.filter(F.col("votes") >= min_votes), totals, ["host"], "inner"
        )
        .filter(F.col("votes") >= min_share * F.col("total"))
        .groupBy("host")
        .agg(F.expr("sort_array(collect_list(struct(-votes, path))).path AS paths"))
    )


def extract_main_text(
    pages: DataFrame, content_paths: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and the ``text`` extracted from each row's full ``html``.

    The text comes from the host's first content path that contains prose on the page,
    excluding boilerplate such as menus, adverts, forms and comments. If no path matches, the
    page falls back to its own best container. Sibling sections at that path are all included.
    Character references are decoded, whitespace in a block collapses to one space, and blocks
    are joined by a blank line. Ties between containers go to the first.

    Null or empty html gives an empty text, and a page with a null url is scored on its own.
    Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    ``content_paths`` may come from an earlier ``select_content_paths`` over the same hosts.
    """

    def extract_texts(batches: Batches) -> Batches:
        for batch in batches:
            offset = 0
            for chunk in text_chunks(batch["html"]):
                rows = batch.slice(offset, len(chunk))
                path_lists = rows["paths"].to_pylist()
                texts = [
                    Page(markup).main_text(paths or ())
                    for markup, paths in zip(chunk, path_lists)
                ]
                yield rows.select(["page_id", "url"]).append_column(
                    "text", pa.array(texts)
                )
                offset += len(chunk)

    # Materialize the paths so Spark knows their size and can decide whether to broadcast them.
    content_paths = (
        materialize(select_content_paths(pages))
        if content_paths is None
        else content_paths
    )
    pages_with_host = pages.select(
        F.col("page_id").cast("long"), "url", "html", _extract_host()
    )
    pages_with_paths = salted_lookup_join(
        pages_with_host, content_paths, ["host"], "page_id"
    )
    return map_batches(
        pages_with_paths, extract_texts, "page_id long, url string, text string"
    )


def _extract_host() -> Column:
    return F.lower(F.regexp_extract("url", r"://(?:[^/?#@]*@)?([^/?#]*)", 1)).alias(
        "host"
    )
