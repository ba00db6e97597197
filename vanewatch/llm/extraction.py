"""Extract the main text of web pages by wrapper induction over the pages of each host.

Pages are shuffled once, into single-host groups. Large hosts are salted into multiple groups, so a task holds only one
group of bounded size at a time. Each group induces a template from all its pages, which is then applied to each page.
"""

from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vanewatch.llm import dom, wrapper
from vanewatch.llm.article import article_leaves
from vanewatch.llm.tasks import (
    Batches,
    chunk_by_size,
    map_batches,
    slice_batches,
    text_or_empty,
)
from vanewatch.operators.skew import LookupTable

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?(?:[^/?#]*@)?([^/?#:]*)"
_RESULT_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)

# Groups with more HTML than this are processed in multiple chunks.
_MAX_GROUP_CHARS = 16_000_000


def extract_articles(pages_df: DataFrame, group_pages: int = 100) -> DataFrame:
    """Return `page_id, url, text` for each row of `pages_df(page_id, url, html)`, with one line per article block.

    Null or empty HTML and boilerplate-only pages produce empty text. Pages without a URL are treated as one host. If a
    host has only one page, extraction relies on its markup alone. Rows with null or duplicate ids are all processed.
    """
    host = F.lower(F.regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1)).alias(
        "host"
    )
    with_host_df = pages_df.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        text_or_empty("html"),
        host,
    )
    group_counts_df = with_host_df.groupBy("host").agg(
        F.ceil(F.count("*") / group_pages).alias("groups")
    )
    joined_df = LookupTable(group_counts_df.where(F.col("groups") > 1)).attach(
        with_host_df, ["host"], "page_id", "left"
    )

    salt = F.pmod(F.xxhash64("page_id", "url"), F.coalesce("groups", F.lit(1)))
    partitioned_df = joined_df.select(
        F.xxhash64("host", salt).alias("group"), "page_id", "url", "html"
    ).repartition("group")
    sorted_df = partitioned_df.sortWithinPartitions("group", "page_id", "url", "html")
    return map_batches(
        sorted_df, _extract_groups, "page_id long, url string, text string"
    )


def extract_main_texts(pages: list[str]) -> list[str]:
    """Return the article text of each HTML page. All pages should come from the same host."""
    trees = [dom.parse(page) for page in pages]
    leaves_per_page = map(article_leaves, wrapper.align_pages(trees))
    return [
        "\n".join(node.text for node in wrapper.iter_nodes(tree) if node in leaves)
        for tree, leaves in zip(trees, leaves_per_page, strict=True)
    ]


def _extract_groups(batches: Batches) -> Batches:
    rows = (
        row for batch in slice_batches(batches, "html") for row in batch.to_pylist()
    )
    for _, group in groupby(rows, itemgetter("group")):
        for pages in chunk_by_size(
            group, lambda page: 1_000 + len(page["html"]), _MAX_GROUP_CHARS
        ):
            texts = extract_main_texts([page["html"] for page in pages])
            yield pa.RecordBatch.from_pylist(
                [page | {"text": text} for page, text in zip(pages, texts)],
                _RESULT_SCHEMA,
            )
