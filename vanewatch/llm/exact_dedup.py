"""Exact deduplication in two passes. The first builds a Bloom filter of possibly duplicated hashes. The second shuffles
only the rows that match the filter and compares them by SHA-256; all others are known to be unique and skip the shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vanewatch.llm.bloom import BloomFilterSize, build_duplicate_prefilter
from vanewatch.llm.tasks import text_or_empty
from vanewatch.operators.skew import LookupTable
from vanewatch.sources.workspace import materialize_to_temp_table

Normaliser = Callable[[Column], Column]


def find_exact_duplicates(
    docs_df: DataFrame,
    normalise: Normaliser | None = None,
    size: BloomFilterSize = BloomFilterSize(),
) -> DataFrame:
    """Return `doc_id, keep_id, group_size, kept, text_sha256` for each row of `docs_df(doc_id, text)`.

    Texts are compared verbatim, or after `normalise` if given; null text is treated as empty. Each duplicate group
    keeps its largest `doc_id`, with null ids sorting lowest. Identical rows each count towards `group_size` and get
    the same result.
    """
    digests_df = materialize_to_temp_table(
        docs_df.select(
            "doc_id", F.sha2(_comparison_text(normalise), 256).alias("text_sha256")
        )
    )
    is_candidate = build_duplicate_prefilter(
        digests_df, F.xxhash64("text_sha256"), size
    )
    candidates_df = materialize_to_temp_table(digests_df.where(is_candidate))

    groups_df = candidates_df.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    joined_df = LookupTable(groups_df).attach(
        candidates_df, ["text_sha256"], spread_by="doc_id"
    )
    unique_df = digests_df.where(~is_candidate).withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return unique_df.unionByName(joined_df).select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def drop_exact_duplicates(
    docs_df: DataFrame,
    normalise: Normaliser | None = None,
    size: BloomFilterSize = BloomFilterSize(),
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all columns. Identical rows collapse to one.

    Partial aggregation emits one row per text from each task, so a large duplicate group does not skew the shuffle.
    """
    text = _comparison_text(normalise)
    is_candidate = build_duplicate_prefilter(docs_df, F.xxhash64(text), size)
    candidates_df = docs_df.where(is_candidate).select(
        F.sha2(text, 256).alias("digest"), "doc_id", F.struct("*").alias("row")
    )
    deduplicated_df = candidates_df.groupBy("digest").agg(
        F.max_by("row", F.struct("doc_id")).alias("row")
    )
    return docs_df.where(~is_candidate).union(deduplicated_df.select("row.*"))


def _comparison_text(normalise: Normaliser | None) -> Column:
    return normalise(text_or_empty()) if normalise else text_or_empty()
