import random
import struct

import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.comparing import get_physical_plan, rows_of
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    deterministic_settings,
    read_sample_rows,
    with_conflicting_columns,
)
from vanewatch.llm.pieces import SentencePieces, decode_ids, encode_texts
from vanewatch.llm.queries import piece_round_trip, load_sentencepiece_model

# The second alphabet triggers ties between BPE merges; the third exercises the normalization rules.
TEXTS = st.lists(
    st.text() | st.text("  --=*abe\n▁", max_size=60) | st.text("ab \t\n ﬁ①́e​Ａ¨")
)


def field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single protobuf field."""

    def encode_varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(field_number << 3) + encode_varint(value)


def make_synthetic_unigram_model(byte_fallback: bool = True) -> bytes:
    rng = random.Random(0)
    texts = sorted(
        {"".join(rng.choices("▁abe-é", k=rng.randint(1, 5))) for _ in range(300)}
        - {"é"}
    )
    pieces = [("<unk>", 0.0, 2), *((f"<0x{byte:02X}>", 0.0, 6) for byte in range(256))]
    pieces += [(text, -rng.randrange(1, 4_096) / 256, 1) for text in texts]
    piece_fields = (
        field(1, field(1, text.encode()) + field(2, score) + field(3, piece_type))
        for text, score, piece_type in pieces
    )
    return b"".join(piece_fields) + field(
        2, field(3, 1) + field(35, int(byte_fallback))
    )


@pytest.fixture(scope="module", params=["as_published", "with_nfkc_rules"])
def both(request):
    """Return the same BPE model loaded by our implementation and by the reference SentencePiece library."""
    model_proto = load_sentencepiece_model().content
    if request.param == "with_nfkc_rules":
        normalizer_proto = SentencePieceNormalizer(
            rule_name="nmt_nfkc"
        ).serialized_model_proto()
        model_proto += normalizer_proto + field(
            3, field(3, 1) + field(4, 1) + field(5, 1)
        )
    return SentencePieces(model_proto), SentencePieceProcessor(model_proto=model_proto)


@deterministic_settings
@given(TEXTS)
def test_shortest_path_encoding_matches_reference_bpe(both, texts):
    model, reference = both
    assert [ids.tolist() for ids in model.encode(pa.array(texts, pa.string()))] == list(
        map(reference.encode, texts)
    )


def test_encodes_long_texts_without_split_points(both):
    model, reference = both
    texts = [
        "a" + " " * 20_001 + "b",
        "ни" * 10_000,
        "".join(random.Random(1).choices("aeinrst", k=20_000)),
    ]
    assert [ids.tolist() for ids in model.encode(pa.array(texts))] == reference.encode(
        texts
    )


@deterministic_settings
@given(st.lists(st.lists(st.integers(0, 31_999) | st.integers(0, 270), max_size=8)))
def test_decoding_arbitrary_ids_matches_reference(id_lists):
    model = load_sentencepiece_model()
    expected = SentencePieceProcessor(model_proto=model.content).decode(
        [[1], *id_lists]
    )[1:]
    assert (
        model.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == expected
    )


@deterministic_settings
@given(TEXTS)
@example(["".join(random.Random(2).choices("abe-é", k=500))])
def test_unigram_encoding_matches_reference_score_and_decoded_text(texts):
    model_proto = make_synthetic_unigram_model()
    reference = SentencePieceProcessor(model_proto=model_proto)
    for text, ids in zip(
        texts,
        SentencePieces(model_proto).encode(pa.array(texts, pa.string())),
        strict=True,
    ):
        expected = reference.encode(text)
        assert sum(map(reference.get_score, ids.tolist())) == sum(
            map(reference.get_score, expected)
        )
        assert reference.decode(ids.tolist()) == reference.decode(expected)


def test_rejects_model_without_byte_fallback():
    with pytest.raises(ValueError, match="byte fallback"):
        SentencePieces(make_synthetic_unigram_model(byte_fallback=False)).encode(
            pa.array(["a"])
        )


def test_edge_case_rows_round_trip_without_shuffle(spark):
    model = load_sentencepiece_model()
    docs = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCUMENTS))
    result = decode_ids(
        encode_texts(docs, model, verified="same").selectExpr("*", "ids AS copy"), model
    )
    assert result.columns == [
        *docs.columns[:-1],
        "same",
        "copy",
        "text",
    ] and "Exchange" not in get_physical_plan(result)
    reference = SentencePieceProcessor(model_proto=model.content)
    texts = [text or "" for _, text in EDGE_CASE_DOCUMENTS]
    expected = [
        ("▁" not in text, reference.encode(text), text.replace("▁", " "))
        for text in texts
    ]
    assert rows_of(result.select("same", "copy", "text")) == expected
    assert decode_ids(encode_texts(docs.limit(0), model), model).collect() == []


def test_invalid_id_lists_decode_to_null(spark):
    id_lists = [None, [32_000], [-1], [261, None], [], [1, 261, 2], [3 + 0xC3]]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>").coalesce(
        1
    )
    assert [
        row.text for row in decode_ids(df, load_sentencepiece_model()).collect()
    ] == [None] * 4 + ["", "t", "�"]


def test_sample_token_ids_match_reference(spark, sample_dir):
    reference = SentencePieceProcessor(model_proto=load_sentencepiece_model().content)
    doc_rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    encoded = [(doc_id, reference.encode(text)) for doc_id, text in doc_rows]
    assert sorted(rows_of(piece_round_trip(spark, sample_dir))) == sorted(
        (*row, len(row[1]), True) for row in encoded
    )
