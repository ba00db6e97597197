"""SentencePiece encoding and decoding of DataFrame columns. Both run in a single pass without a shuffle."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

from vanewatch.llm.piece_model import PieceModel
from vanewatch.llm.ragged import Ragged
from vanewatch.llm.tasks import map_slices
from vanewatch.llm.transducer import Transducer

_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


@dataclass(frozen=True)
class SentencePieces:
    """A unigram or BPE model with byte fallback. It travels as its file and is compiled once per Python worker."""

    content: bytes

    @classmethod
    def load(cls, path: str | Path) -> "SentencePieces":
        return cls(Path(path).read_bytes())

    @property
    def vocabulary_size(self) -> int:
        return _compile_transducer(self.content).vocabulary_size

    def encode(self, texts: pa.StringArray) -> Ragged:
        return _compile_transducer(self.content).encode(
            texts.cast(pa.string()).fill_null("")
        )

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        ids = Ragged.from_arrow(id_lists)
        valid_ids = ids.where((ids.values >= 0) & (ids.values < self.vocabulary_size))
        content = _compile_transducer(self.content).decode(
            valid_ids.with_values(valid_ids.values.astype(np.int32, copy=False))
        )
        return pc.if_else(
            pc.and_(id_lists.is_valid(), valid_ids.lengths == ids.lengths),
            _decode_utf8(content),
            None,
        )


def encode_texts(
    df: DataFrame,
    model: SentencePieces,
    text_col: str = "text",
    output_col: str = "ids",
    verified: str | None = None,
) -> DataFrame:
    """Tokenize each full text, dropping `text_col` and appending the token ids as `output_col`.

    Null or empty text yields an empty array. If set, `verified` names an extra boolean column that indicates whether
    decoding the ids reproduces the text.
    """

    def encode(texts: pa.StringArray) -> list[pa.Array]:
        ids = model.encode(texts).to_arrow()
        return (
            [ids, pc.equal(model.decode(ids), texts.fill_null(""))]
            if verified
            else [ids]
        )

    return _convert_column(
        df,
        text_col,
        encode,
        {output_col: "array<int>"} | ({verified: "boolean"} if verified else {}),
    )


def decode_ids(
    df: DataFrame, model: SentencePieces, ids_col: str = "ids", output_col: str = "text"
) -> DataFrame:
    """Decode each array of token ids, dropping `ids_col` and appending the text as `output_col`.

    A null array, or one with a null or out-of-vocabulary id, yields null. Each invalid UTF-8 byte becomes U+FFFD.
    Decoding reverses encoding, except that normalisation is not undone and U+2581 decodes to a space.
    """
    return _convert_column(
        df, ids_col, lambda id_lists: [model.decode(id_lists)], {output_col: "string"}
    )


def _convert_column(
    df: DataFrame,
    input_col: str,
    convert: Callable[[pa.Array], list[pa.Array]],
    output_types: dict[str, str],
) -> DataFrame:
    """Replace `input_col` with the columns returned by `convert`, streaming the results one slice at a time.

    Other columns pass through unless an output column has the same name.
    """
    passthrough_indices = [
        i for i, name in enumerate(df.columns) if name not in (input_col, *output_types)
    ]
    fields = [
        *(df.schema[i] for i in passthrough_indices),
        *(
            StructField(name, DataType.fromDDL(output_types[name]))
            for name in output_types
        ),
    ]
    # Rename columns to their positions, because not every column name can be passed to the task.
    positional_df = df.toDF(*map(str, range(len(df.columns))))
    input_key = str(df.columns.index(input_col))

    def convert_batch(batch: pa.RecordBatch) -> dict:
        columns = [
            *batch.select(passthrough_indices).columns,
            *convert(batch[input_key]),
        ]
        return {
            field.name: column for field, column in zip(fields, columns, strict=True)
        }

    return map_slices(
        positional_df, convert_batch, StructType(fields), sized_by=input_key
    )


def _decode_utf8(content: pa.BinaryArray) -> pa.StringArray:
    try:
        return content.cast(pa.string())
    except pa.ArrowInvalid:
        texts = (
            value.decode(errors="surrogateescape") for value in content.to_pylist()
        )
        return pa.array([_INVALID_BYTE_PATTERN.sub("�", text) for text in texts])


@lru_cache(maxsize=1)
def _compile_transducer(content: bytes) -> Transducer:
    return Transducer(PieceModel.parse(content))
