"""Pack documents into training sequences with little padding, splitting them only when their length requires it.

Documents are repartitioned evenly and sorted pseudo-randomly, so every task sees the corpus's length distribution
regardless of input order. Each task tokenises its partition and packs one pool of bounded size at a time: overlong
documents are split into full windows and a remainder, and all pieces are bin-packed by best-fit decreasing.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vanewatch.llm.best_fit import best_fit_decreasing
from vanewatch.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from vanewatch.llm.tasks import (
    Batches,
    chunk_by_size,
    select_ids_and_texts,
    map_batches,
    choose_num_partitions,
    slice_batches,
)
from vanewatch.llm.vocabularies import Encoder

PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

# With fewer documents per task, the partially filled windows at the end would be a noticeable fraction of the output.
_DOCUMENTS_PER_TASK = 4_096


@dataclass(frozen=True)
class PackingConfig:
    """Each document is tokenised by `encoder` and terminated with `end_id`. A pool holds about `pool_tokens` tokens."""

    encoder: Encoder
    end_id: int
    window: int = 4_096
    pool_tokens: int = 4_000_000

    def __post_init__(self):
        if self.window < 1 or self.end_id < 0:
            raise ValueError("window must be positive and end_id must not be negative")


@dataclass(frozen=True)
class PackedPool:
    """A pool of packed documents, with one entry per piece in each array. Window indices start at 0 in each pool."""

    first_sequence_id: int
    ids: Ragged
    doc_id: pa.Array
    doc_tokens: np.ndarray
    start: np.ndarray
    window: np.ndarray
    offset: np.ndarray

    @property
    def windows(self) -> int:
        return int(self.window.max()) + 1


def pack_documents(docs: DataFrame, packing: PackingConfig) -> DataFrame:
    """Pack `docs(doc_id, text)` into sequences and return one row per piece, with the columns of `PIECES_SCHEMA`.

    `ids` holds the piece's tokens as little-endian uint32, `start` is its token offset in the document and `offset` is
    its token offset in the sequence. Sequence ids are unique but not consecutive. A null or empty text yields only the
    end id; rows with a null or duplicate `doc_id` are packed like any other. Task retries produce the same rows.
    """
    return map_batches(
        repartition_documents(docs), partial(_pieces, packing), PIECES_SCHEMA
    )


def repartition_documents(docs: DataFrame) -> DataFrame:
    """Repartition ids and texts evenly, sort each partition deterministically, and add the partition id as `share`."""
    texts = select_ids_and_texts(docs)
    repartitioned = texts.repartition(
        choose_num_partitions(docs.sparkSession, texts.count(), _DOCUMENTS_PER_TASK)
    )
    ordered = repartitioned.sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text")
    return ordered.withColumn("share", F.spark_partition_id())


def iter_packed_pools(packing: PackingConfig, batches: Batches) -> Iterator[PackedPool]:
    """Tokenise and pack one partition of the output of `repartition_documents`."""

    def tokenise(batch: pa.RecordBatch) -> tuple[Ragged, pa.Array, int]:
        documents = packing.encoder.encode(batch["text"]).ending_with(packing.end_id)
        # Copy the document ids so that they don't keep the batch's texts in memory.
        return documents, pa.concat_arrays([batch["doc_id"]]), batch["share"][0].as_py()

    tokenised_batches = map(tokenise, slice_batches(batches, "text"))
    n_sequences = 0
    for chunk in chunk_by_size(
        tokenised_batches, lambda batch: len(batch[0].values), packing.pool_tokens
    ):
        documents, doc_ids, (partition_id, *_) = zip(*chunk, strict=True)
        pool = _pack_pool(
            (partition_id << 32) + n_sequences,
            pa.concat_arrays(doc_ids),
            Ragged.stacked(documents),
            packing.window,
        )
        n_sequences += pool.windows
        yield pool


def _pack_pool(
    first_sequence_id: int, doc_ids: pa.Array, documents: Ragged, window_size: int
) -> PackedPool:
    pieces_per_doc = -(-documents.lengths // window_size)
    doc_idx = np.repeat(np.arange(len(documents)), pieces_per_doc)
    start = concat_ranges(np.zeros_like(pieces_per_doc), pieces_per_doc) * window_size
    doc_tokens = documents.lengths[doc_idx]
    lengths = np.minimum(doc_tokens - start, window_size)
    token_ids = Ragged(documents.values, lengths_to_offsets(lengths))
    assignments = best_fit_decreasing(lengths, window_size)
    return PackedPool(
        first_sequence_id,
        token_ids,
        doc_ids.take(doc_idx),
        doc_tokens,
        start,
        *assignments,
    )


def _pieces(packing: PackingConfig, batches: Batches) -> Batches:
    for pool in iter_packed_pools(packing, batches):
        yield pa.record_batch(
            {
                "doc_id": pool.doc_id,
                "start": pool.start,
                "length": pool.ids.lengths,
                "ids": pool.ids.with_values(pool.ids.values.astype("<u4")).to_bytes(),
                "doc_tokens": pool.doc_tokens,
                "sequence_id": pool.first_sequence_id + pool.window,
                "offset": pool.offset,
            }
        )
