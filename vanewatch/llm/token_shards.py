"""Read and write packed token ids as binary shards that a training job can memory-map.

Each pool produced by `packing` becomes one shard of three files, each with one row per sequence:

- `<shard>.ids.npy`: the padded token id matrix, 16-bit if the vocabulary fits and 32-bit otherwise.
- `<shard>.resets.npy`: one bit per token, most significant bit first, set where the position ids reset.
- `<shard>.segments.parquet`: `cu_seqlens`, the cumulative segment lengths used by variable-length attention, plus
  `doc_ids` and `doc_starts`, the source document and start offset of each segment.
"""

import io
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vanewatch.llm import storage
from vanewatch.llm.packing import (
    PackedPool,
    PackingConfig,
    repartition_documents,
    iter_packed_pools,
)
from vanewatch.llm.ragged import Ragged, lengths_to_offsets
from vanewatch.llm.tasks import Batches, map_batches
from vanewatch.sources.files import Location

MANIFEST_SCHEMA = (
    "shard string, sequences long, tokens long, padding long, checksum string"
)
SEQUENCES_SCHEMA = (
    "shard string, row int, input_ids array<int>, position_resets array<int>, "
    "cu_seqlens array<int>, doc_ids array<long>, doc_starts array<long>"
)

_SHARD_FILE_SUFFIXES = ("ids.npy", "resets.npy", "segments.parquet")
_IDS_PER_BATCH = 1 << 20


def write_token_shards(
    docs_df: DataFrame, folder: str, packing: PackingConfig, pad_id: int = 0
) -> DataFrame:
    """Pack `docs_df(doc_id, text)` into shards in a new `folder` and return the manifest.

    Documents longer than the context window are split across rows, never truncated. Null or empty text yields only the
    end-of-document token. Rows with a null or duplicate `doc_id` are written as usual. Empty input produces no shards.
    """
    folder = storage.create_output_folder(docs_df.sparkSession, folder)
    id_dtype = (
        "<u2"
        if max(packing.encoder.vocabulary_size - 1, packing.end_id, pad_id) < 1 << 16
        else "<u4"
    )
    write_partition = partial(
        _write_shards, folder, packing, np.array(pad_id, id_dtype)
    )
    return storage.commit_manifest(
        map_batches(repartition_documents(docs_df), write_partition, MANIFEST_SCHEMA),
        folder,
    )


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per sequence, with the `SEQUENCES_SCHEMA` columns and `n_tokens`. Fails on a checksum mismatch."""
    read_partition = partial(_read_shards, Location(spark, folder).qualified())
    sequences_df = map_batches(
        storage.read_manifest(spark, folder, MANIFEST_SCHEMA),
        read_partition,
        SEQUENCES_SCHEMA,
    )
    return sequences_df.withColumn("n_tokens", F.element_at("cu_seqlens", -1))


def position_ids() -> Column:
    """Return each token's position within its segment, for `read_token_shards` rows. Padding is its own segment."""
    ends = F.array_append(
        F.slice("position_resets", 2, F.size("position_resets")), F.size("input_ids")
    )
    return F.flatten(
        F.zip_with(
            "position_resets",
            ends,
            lambda start, end: F.sequence(F.lit(0), end - start - 1),
        )
    )


def segments(sequences_df: DataFrame) -> DataFrame:
    """Unpack sequences into `doc_id, start, ids` rows. Concatenate segments in `start` order to rebuild a document."""

    def build_segment(doc_id: Column, index: Column) -> Column:
        offset = F.col("cu_seqlens")[index]
        end = F.col("cu_seqlens")[index + 1]
        ids = F.slice("input_ids", offset + 1, end - offset)
        return F.struct(
            doc_id.alias("doc_id"),
            F.col("doc_starts")[index].alias("start"),
            ids.alias("ids"),
        )

    return sequences_df.select(F.inline(F.transform("doc_ids", build_segment)))


def _write_shards(
    folder: str, packing: PackingConfig, pad: np.ndarray, batches: Batches
) -> Batches:
    for pool in iter_packed_pools(packing, batches):
        contents = [
            *map(_to_npy_bytes, _build_token_matrices(pool, packing.window, pad)),
            _to_parquet_bytes(_build_segment_table(pool)),
        ]
        checksum = _checksum(contents)
        shard_name = f"{pool.first_sequence_id:014x}-{checksum}"
        for suffix, content in zip(_SHARD_FILE_SUFFIXES, contents, strict=True):
            storage.write_file(folder, f"{shard_name}.{suffix}", content)
        num_tokens = len(pool.ids.values)
        stats = {
            "sequences": pool.windows,
            "tokens": num_tokens,
            "padding": pool.windows * packing.window - num_tokens,
        }
        yield pa.RecordBatch.from_pylist(
            [{"shard": shard_name, **stats, "checksum": checksum}]
        )


def _build_token_matrices(
    pool: PackedPool, seq_len: int, pad: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    ids = np.full((pool.windows, seq_len), pad)
    for segment, row, offset in zip(
        pool.ids, pool.window.tolist(), pool.offset.tolist(), strict=True
    ):
        ids[row, offset : offset + len(segment)] = segment
    resets = np.zeros((pool.windows, seq_len + 1), bool)
    resets[:, 0] = resets[pool.window, pool.offset + pool.ids.lengths] = True
    return ids, np.packbits(resets[:, :seq_len], axis=1)


def _build_segment_table(pool: PackedPool) -> pa.Table:
    order = np.lexsort((pool.offset, pool.window))
    row_offsets = lengths_to_offsets(np.bincount(pool.window))
    ends = (pool.offset + pool.ids.lengths)[order].astype(np.int32)
    return pa.table(
        {
            "cu_seqlens": Ragged(
                np.insert(ends, row_offsets[:-1], 0),
                row_offsets + np.arange(len(row_offsets)),
            ).to_arrow(),
            "doc_ids": pa.ListArray.from_arrays(
                pa.array(row_offsets, pa.int32()), pool.doc_id.take(order)
            ),
            "doc_starts": Ragged(pool.start[order], row_offsets).to_arrow(),
        }
    )


def _read_shards(folder: str, batches: Batches) -> Batches:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        contents = []
        for suffix in _SHARD_FILE_SUFFIXES:
            with storage.open_file(folder, f"{entry['shard']}.{suffix}") as file:
                contents.append(file.read())
        if _checksum(contents) != entry["checksum"]:
            raise ValueError(f"shard {entry['shard']} in {folder} is damaged")
        ids, resets = (np.load(io.BytesIO(content)) for content in contents[:2])
        seq_len, start_row = ids.shape[1], 0
        for segment_batch in pq.ParquetFile(io.BytesIO(contents[2])).iter_batches(
            max(1, _IDS_PER_BATCH // seq_len)
        ):
            row_slice = slice(start_row, start_row := start_row + len(segment_batch))
            reset_mask = np.unpackbits(resets[row_slice], axis=1, count=seq_len).view(
                bool
            )
            input_ids = Ragged(
                ids[row_slice].astype(np.int32).ravel(),
                np.arange(len(segment_batch) + 1) * seq_len,
            )
            positions = input_ids.with_values(
                np.tile(np.arange(seq_len, dtype=np.int32), len(segment_batch))
            )
            yield pa.record_batch(
                {
                    "shard": pa.repeat(entry["shard"], len(segment_batch)),
                    "row": np.arange(row_slice.start, row_slice.stop, dtype=np.int32),
                    "input_ids": input_ids.to_arrow(),
                    "position_resets": positions.where(reset_mask.ravel()).to_arrow(),
                    **dict(
                        zip(
                            segment_batch.column_names,
                            segment_batch.columns,
                            strict=True,
                        )
                    ),
                }
            )


def _to_npy_bytes(matrix: np.ndarray) -> bytes:
    np.save(buffer := io.BytesIO(), matrix)
    return buffer.getvalue()


def _to_parquet_bytes(table: pa.Table) -> bytes:
    pq.write_table(table, buffer := io.BytesIO())
    return buffer.getvalue()


def _checksum(contents: list[bytes]) -> str:
    return xxhash.xxh3_64_hexdigest(b"".join(map(xxhash.xxh3_64_digest, contents)))
