import random
from collections import Counter

import numpy as np
import pytest

from tests.comparing import rows_of
from tests.llm.corpora import read_sample_rows, with_conflicting_columns
from vanewatch.llm.hamming_search import find_nearest_codes, sign_code
from vanewatch.llm.queries import nearest_sign_codes


def brute_force_knn(queries, rows, k):
    def code_to_int(code):
        return int.from_bytes(code.ljust(16, b"\0"))

    neighbours = Counter()
    for query_id, query_code in (query for query in queries if query[1] is not None):
        scored = [
            ((code_to_int(query_code) ^ code_to_int(code)).bit_count(), vec_id)
            for vec_id, code in rows
            if code is not None
        ]
        top_k = sorted(
            scored, key=lambda pair: (pair[0], pair[1] is not None, pair[1])
        )[:k]
        neighbours.update(
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(top_k, start=1)
        )
    return neighbours


def run_knn_search(spark, queries, rows, **options):
    tables = [
        (queries, "query_id long, code binary"),
        (rows, "vec_id long, code binary"),
    ]
    dfs = [with_conflicting_columns(spark.createDataFrame(*table)) for table in tables]
    return Counter(rows_of(find_nearest_codes(*dfs, **options)))


def test_sample_neighbours_match_brute_force(spark, sample_dir):
    vectors = read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding")
    rows = [
        (vec_id, np.packbits(np.array(vector) > 0).tobytes())
        for vec_id, vector in vectors
    ]
    expected = brute_force_knn([row for row in rows if row[0] % 100 == 0], rows, 10)
    assert Counter(rows_of(nearest_sign_codes(spark, sample_dir))) == expected


def test_handles_ties_skew_and_edge_case_rows_across_many_cells(spark, either_plan):
    rng = random.Random(7)
    codes = (
        [rng.randbytes(3) for _ in range(400)]
        + [b"hot"] * 300
        + [b"ho" + bytes([last_byte]) for last_byte in range(200)]
    )
    rows = [
        *enumerate(codes),
        (None, b"hot"),
        (-1, None),
        (-2, b""),
        (-3, b"h"),
        (3, codes[3]),
    ]
    queries = [*rows[::23], *rows[-5:], (-4, b"\xff\x00\xff"), rows[0]]
    assert run_knn_search(spark, queries, rows, k=6, cell_rows=20) == brute_force_knn(
        queries, rows, 6
    )


@pytest.mark.parametrize(
    ("queries", "rows"),
    [
        ([(1, b"\x00")], [(1, b"\xff"), (2, b"\x0f")]),
        ([(1, b"a")], []),
        ([], [(1, b"a")]),
    ],
)
def test_handles_fewer_than_k_rows(spark, queries, rows):
    assert run_knn_search(spark, queries, rows) == brute_force_knn(queries, rows, 10)


def test_sign_code_packs_sign_bits(spark):
    vectors = [
        None,
        [],
        [1.0],
        [0.0, None, float("nan"), -1.0, 2.0, 2.0, 0.0, 3.0, 4.0],
    ]
    df = spark.createDataFrame([(vector,) for vector in vectors], "vector array<float>")
    assert rows_of(df.select(sign_code("vector"))) == [
        (None,),
        (None,),
        (b"\x80",),
        (b"\x0d\x80",),
    ]
