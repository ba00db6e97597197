import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, get_physical_plan, rows_of
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    run_corpus_sql,
    with_conflicting_columns,
)
from vanewatch.llm.bloom import BloomFilterSize, build_duplicate_prefilter
from vanewatch.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from vanewatch.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates

CORPUS = EDGE_CASE_DOCUMENTS + [
    (doc_id, "hot" if doc_id % 3 == 0 else f"text {doc_id % 400}")
    for doc_id in range(100, 700)
]
FILTER_SIZES = [BloomFilterSize(), BloomFilterSize(most_bytes=8)]


def brute_force_exact_duplicates(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        )


def test_query_matches_reference_sql(spark, sample_dir):
    columns, expected = run_corpus_sql(EXACT_DUPLICATES_SQL, sample_dir)
    result = exact_duplicates(spark, sample_dir)
    assert result.columns == columns
    assert_same_rows(rows_of(result), expected)


@pytest.mark.parametrize("size", FILTER_SIZES)
def test_groups_are_exact_regardless_of_bloom_filter_saturation(
    spark, either_plan, size
):
    result = find_exact_duplicates(
        with_conflicting_columns(make_documents_df(spark, CORPUS)), size=size
    )
    assert Counter(rows_of(result)) == Counter(brute_force_exact_duplicates(CORPUS))


@pytest.mark.parametrize("size", FILTER_SIZES)
def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark, size):
    docs = with_conflicting_columns(make_documents_df(spark, CORPUS))
    deduped_df = drop_exact_duplicates(docs, size=size)
    assert deduped_df.columns == docs.columns
    expected = {
        digest: keep_id
        for _, keep_id, _, _, digest in brute_force_exact_duplicates(CORPUS)
    }
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        expected.values()
    )


def test_supports_normalising_text_before_dedup(spark):
    docs = make_documents_df(spark, [(1, "Same"), (2, "sAME"), (3, "other")])
    assert sorted(
        rows_of(find_exact_duplicates(docs, F.lower).select("doc_id", "keep_id"))
    ) == [(1, 2), (2, 2), (3, 3)]
    assert sorted(rows_of(drop_exact_duplicates(docs, F.lower))) == [
        (2, "sAME"),
        (3, "other"),
    ]


def test_prefilter_flags_all_duplicates_with_few_false_positives(spark):
    df = spark.range(100_000).union(spark.range(500))
    flagged_counts = Counter(
        row.id
        for row in df.where(build_duplicate_prefilter(df, F.xxhash64("id"))).collect()
    )
    assert all(flagged_counts[i] == 2 for i in range(500))
    assert len(flagged_counts) < 500 + 1_000


def test_only_duplicate_candidates_are_shuffled(spark):
    plan_tree = get_physical_plan(
        drop_exact_duplicates(make_documents_df(spark, CORPUS))
    ).split("\n\n")[0]
    unique_branch, _, candidate_branch = plan_tree.partition("\n   +- ")
    assert "Scan" in unique_branch and "Exchange" not in unique_branch
    assert candidate_branch.count("Exchange") == 1 and candidate_branch.index(
        "Exchange"
    ) < candidate_branch.index("Filter")


def test_empty_input_returns_no_rows(spark):
    assert (
        find_exact_duplicates(make_documents_df(spark, [])).count()
        == drop_exact_duplicates(make_documents_df(spark, [])).count()
        == 0
    )
