import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import rows_of
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    prose,
    deterministic_settings,
    read_sample_rows,
    with_conflicting_columns,
)
from vanewatch.llm.best_fit import best_fit_decreasing
from vanewatch.llm.packing import pack_documents
from vanewatch.llm.queries import packed_pieces, token_matrices, load_packing_config
from vanewatch.llm.ragged import Ragged
from vanewatch.llm.token_shards import (
    position_ids,
    read_token_shards,
    segments,
    write_token_shards,
)
from vanewatch.llm.vocabularies import JsonTokenizer, resolve_vocabulary_path
from vanewatch.llm.words import WordCache

_rng = random.Random(1)
CORPUS = EDGE_CASE_DOCUMENTS + [
    (100 + i, prose(_rng, _rng.randrange(60))) for i in range(300)
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(resolve_vocabulary_path("word_bpe_49k.json")))


@pytest.fixture(scope="module")
def narrow():
    return replace(load_packing_config(), window=100)


def expected_pieces(tokenizer, rows, window):
    """Return a Counter of the expected `(doc_id, start, ids)` pieces, using the reference tokenizer."""
    pieces = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        pieces.update(
            (doc_id, start, tuple(ids[start : start + window]))
            for start in range(0, len(ids), window)
        )
    return pieces


def validate_sequence_lengths(pieces):
    """Yield each sequence's token count after asserting that its pieces are contiguous from offset 0."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert list(offsets) == list(accumulate(lengths, initial=0))[:-1]
        yield sum(lengths)


@deterministic_settings
@given(
    st.integers(1, 70).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=80)
        )
    )
)
def test_best_fit_decreasing_matches_linear_scan(case):
    capacity, lengths = case
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    windows, _ = best_fit_decreasing(np.array(lengths, np.int64), capacity)
    assert sorted(np.bincount(windows, lengths).tolist()) == sorted(bin_loads)


@deterministic_settings
@given(st.lists(st.text() | st.text(" \n\tAé́'s1. \x85"), max_size=5))
def test_per_word_encoding_matches_full_text_encoding(library, narrow, texts):
    encoded = narrow.encoder.encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in encoded] == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    path = resolve_vocabulary_path("byte_bpe_50k.json")
    texts = [text or "" for _, text in EDGE_CASE_DOCUMENTS]
    expected = Tokenizer.from_file(str(path)).encode_batch(
        texts, add_special_tokens=False
    )
    assert [
        ids.tolist() for ids in JsonTokenizer.load(path).encode(pa.array(texts))
    ] == [enc.ids for enc in expected]


def test_word_cache_returns_correct_results_after_eviction():
    cache_misses = []

    def encode_digits(words):
        cache_misses.extend(words.to_pylist())
        return Ragged.from_lists([list(map(int, word)) for word in words.to_pylist()])

    cache = WordCache(encode_digits, most_bytes=2_000)
    for start in range(10, 1_000, 20):
        words = ["7", *map(str, range(start, start + 30))]
        assert ["".join(map(str, row)) for row in cache(pa.array(words))] == words
    assert cache_misses.count("7") == 1


def test_every_token_is_in_exactly_one_piece(spark, library, narrow):
    pieces = pack_documents(
        with_conflicting_columns(make_documents_df(spark, CORPUS)), narrow
    ).collect()
    actual = Counter(
        (row.doc_id, row.start, tuple(np.frombuffer(row.ids, "<u4").tolist()))
        for row in pieces
    )
    assert actual == expected_pieces(library, CORPUS, 100)
    assert max(validate_sequence_lengths(pieces)) == 100


def test_sequence_ids_do_not_collide_across_tasks_and_pools(spark, narrow):
    docs = spark.range(90_000).selectExpr(
        "id AS doc_id", "repeat('the ', int(id % 7)) AS text"
    )
    packed_df = pack_documents(docs, replace(narrow, pool_tokens=1))
    lengths = list(
        validate_sequence_lengths(
            packed_df.select("sequence_id", "offset", "length").collect()
        )
    )
    assert max(lengths) == 100 and sum(lengths) == sum(i % 7 + 1 for i in range(90_000))
    assert packed_df.exceptAll(
        pack_documents(docs, replace(narrow, pool_tokens=1))
    ).isEmpty()


def test_sample_packs_with_under_one_percent_padding(spark, sample_dir, library):
    pieces = packed_pieces(spark, sample_dir).collect()
    expected = expected_pieces(
        library, read_sample_rows(sample_dir, "documents", "doc_id", "text"), 4_096
    )
    assert sorted(
        (row.doc_id, row.start, row.length, row.ids_crc32) for row in pieces
    ) == sorted(
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in expected
    )
    assert all(row.length == min(4_096, row.doc_tokens - row.start) for row in pieces)
    lengths = list(validate_sequence_lengths(pieces))
    assert max(lengths) <= 4_096 and sum(lengths) > 0.99 * 4_096 * len(lengths)


def test_shard_round_trip_preserves_all_documents(spark, place, library, narrow):
    manifest = write_token_shards(
        with_conflicting_columns(make_documents_df(spark, CORPUS)),
        place("a b"),
        narrow,
        pad_id=7,
    )
    sequences = read_token_shards(spark, place("a b"))
    actual = Counter(
        (doc_id, start, tuple(ids))
        for doc_id, start, ids in rows_of(segments(sequences))
    )
    assert actual == expected_pieces(library, CORPUS, 100)

    rows = sequences.withColumn("positions", position_ids()).collect()
    for row in rows:
        assert row.input_ids[row.n_tokens :] == [7] * (100 - row.n_tokens)
        assert row.positions == [
            pos
            for start, end in pairwise([*row.cu_seqlens, 100])
            for pos in range(end - start)
        ]
    assert sum(entry.tokens for entry in manifest.collect()) == sum(
        row.n_tokens for row in rows
    )


@pytest.mark.parametrize(("end_id", "id_type"), [(2, np.uint16), (70_000, np.uint32)])
def test_id_matrix_is_numpy_array_with_smallest_dtype(
    spark, place, narrow, end_id, id_type
):
    write_token_shards(
        make_documents_df(spark, [(1, ""), (2, None)]),
        place("shards"),
        replace(narrow, end_id=end_id),
    )
    (shard_path,) = Path(place("shards")).glob("*.ids.npy")
    matrix = np.load(shard_path, mmap_mode="r")
    assert matrix.dtype == id_type and matrix.tolist() == [[end_id, end_id] + [0] * 98]


def test_rejects_non_empty_output_dir_and_detects_corrupt_shard(spark, place, narrow):
    write_token_shards(
        make_documents_df(spark, [(1, "some text")]), place("shards"), narrow
    )
    with pytest.raises(FileExistsError):
        write_token_shards(make_documents_df(spark, []), place("shards"), narrow)
    # Simulate corruption by overwriting the last byte.
    (shard_path,) = Path(place("shards")).glob("*.ids.npy")
    shard_path.write_bytes(shard_path.read_bytes()[:-1] + b"\x01")
    with pytest.raises(Exception, match="is damaged"):
        read_token_shards(spark, place("shards")).collect()


def test_sample_round_trips_through_shards(spark, sample_dir, library):
    actual = rows_of(segments(token_matrices(spark, sample_dir)))
    expected = expected_pieces(
        library, read_sample_rows(sample_dir, "documents", "doc_id", "text"), 4_096
    )
    assert (
        Counter((doc_id, start, tuple(ids)) for doc_id, start, ids in actual)
        == expected
    )


def test_empty_input_produces_no_pieces_or_shards(spark, place, narrow):
    assert pack_documents(make_documents_df(spark, []), narrow).count() == 0
    assert (
        write_token_shards(
            make_documents_df(spark, []), place("shards"), narrow
        ).count()
        == 0
    )
    assert read_token_shards(spark, place("shards")).count() == 0
