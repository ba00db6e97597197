"""Near-duplicate detection: MinHash LSH generates candidate pairs, a sequential Bayesian test prunes them, and the rest
are verified on their full shingle sets. Verified pairs are the edges from which connected components are computed.

A skewed bucket may hold a third of the corpus, so its pairs are never materialised:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Every bucket member is compared with the member with the smallest id. That alone connects a near-duplicate cluster.
3. Only pairs in different components can still change the result. In each bucket, the members outside its largest
   component are compared with all members, in tiles of bounded size and inside tasks.

Texts are not shuffled per pair either. Similar documents are co-located in a shard of bounded size (the `place`
column). A document's text is sent once to each shard where it has a remaining candidate, and is compared there with the
full shingle sets. In each comparison, `hosts` are the build side and `guests` are the probe side.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vanewatch.llm.minhash import SetIndex, MinHashConfig
from vanewatch.llm.ragged import Ragged, concat_ranges
from vanewatch.llm.tasks import (
    Batches,
    select_ids_and_texts,
    map_batches,
    map_slices,
    map_cogroups,
    slice_batches,
    chunk_ranges,
    align_batches_to_groups,
)
from vanewatch.operators.components import connected_components
from vanewatch.operators.numbering import explode_range
from vanewatch.operators.skew import LookupTable, with_group_aggregates
from vanewatch.sources.workspace import materialize_to_temp_table

_SIGNATURE_SCHEMA = "doc_id long, n_shingles long, set_digest binary, signature binary"
_PAIRS_PER_BATCH = 20_000


def find_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig(), block: int = 512
) -> DataFrame:
    """Return `doc_id, n_shingles, component_id, kept` for each row of `docs(doc_id, text)`.

    `component_id` is the smallest id in the connected component, and that document is kept. Rows with no words, a null
    text or a null id match nothing and are kept. Rows that share an id are treated as one document with the union of
    their edges. Documents are compared in tiles of about `block` by `block`; this does not affect the result.
    """
    texts = select_ids_and_texts(docs)
    signatures = materialize_to_temp_table(
        map_slices(texts, partial(_compute_signatures, similarity), _SIGNATURE_SCHEMA)
    )
    edges = _find_similarity_edges(
        signatures.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)),
        texts,
        similarity,
        block,
    )

    components = with_group_aggregates(
        materialize_to_temp_table(connected_components(edges)),
        "component",
        "node",
        smallest=F.min("node"),
    )
    min_ids = LookupTable(components.select(F.col("node").alias("doc_id"), "smallest"))
    joined = min_ids.attach(
        signatures.select("doc_id", "n_shingles"), ["doc_id"], "n_shingles", "left"
    )
    component_id = F.coalesce("smallest", "doc_id")
    is_kept = F.col("doc_id").eqNullSafe(component_id)
    return joined.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, with all their original columns."""
    duplicate_ids = (
        find_near_duplicates(docs, similarity)
        .where(~F.col("kept"))
        .select("doc_id")
        .distinct()
    )
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("spread"),
        F.struct("*").alias("row"),
    )
    return (
        LookupTable(duplicate_ids)
        .attach(keyed_docs, ["doc_id"], "spread", "left_anti")
        .select("row.*")
    )


def _find_similarity_edges(
    signatures: DataFrame, texts: DataFrame, similarity: MinHashConfig, block: int
) -> DataFrame:
    """Return edges `(a, b)` that give the same connected components as the full similarity graph."""
    with_min_id = _join_group_min_id(signatures, "set_digest", "left")
    is_duplicate = F.coalesce(F.col("first") != F.col("doc_id"), F.lit(False))
    deduplicated = materialize_to_temp_table(
        with_min_id.where(~is_duplicate).select("doc_id", "signature")
    )
    members = _join_group_min_id(
        _assign_lsh_buckets(deduplicated, similarity), "bucket", "inner"
    )
    members = materialize_to_temp_table(
        members.where(F.col("first") != F.col("doc_id"))
    )

    shards = _places(members, block)
    sharded_signatures = materialize_to_temp_table(
        shards.attach(deduplicated, ["doc_id"], "signature")
    )
    texts = materialize_to_temp_table(shards.attach(texts, ["doc_id"], "text"))
    members = shards.attach(members, ["doc_id"], "bucket")

    def find_verified_edges(tiles: DataFrame) -> DataFrame:
        sorted_tiles = (
            tiles.join(sharded_signatures, "doc_id")
            .repartition("tile")
            .sortWithinPartitions("tile", "is_guest")
        )
        probes = materialize_to_temp_table(
            map_batches(
                sorted_tiles, partial(_visits, similarity), "place long, doc_id long"
            ).distinct()
        )
        hosts = texts.join(probes.select("place").distinct(), "place")
        guests = probes.join(texts.drop("place"), "doc_id")
        return map_cogroups(
            hosts, guests, partial(_compare_shingle_sets, similarity), "a long, b long"
        )

    initial_components = LookupTable(
        connected_components(find_verified_edges(_build_min_id_tiles(members))).toDF(
            "doc_id", "label"
        )
    )
    labelled = initial_components.attach(
        members, ["doc_id"], "bucket", "left"
    ).withColumn("label", F.coalesce("label", "doc_id"))
    cross_edges = find_verified_edges(
        _build_cross_component_tiles(materialize_to_temp_table(labelled), block)
    )
    return cross_edges.union(initial_components.table).union(
        with_min_id.where(is_duplicate).select("doc_id", "first")
    )


def _compute_signatures(similarity: MinHashConfig, batch: pa.RecordBatch) -> dict:
    sets = similarity.shingle_sets(batch["text"])
    signatures = Ragged(
        similarity.signatures(sets).ravel(),
        np.arange(len(sets) + 1) * similarity.hashes,
    )
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": sets.lengths,
        "set_digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        "signature": signatures.to_bytes(),
    }


def _assign_lsh_buckets(signatures: DataFrame, similarity: MinHashConfig) -> DataFrame:
    band = F.col("band")
    band_bytes = 2 * similarity.band_hashes
    exploded = signatures.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(similarity.bands - 1)))
    )
    bucket = F.xxhash64(
        band, F.substring("signature", band * band_bytes + 1, band_bytes)
    )
    return exploded.select("doc_id", band, bucket.alias("bucket"))


def _join_group_min_id(df: DataFrame, key: str, how: str) -> DataFrame:
    """Join the group's smallest id, as `first`, onto the rows whose `key` is shared by multiple documents."""
    groups = df.groupBy(key).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    return LookupTable(
        groups.where(F.col("first") < F.col("last")).drop("last")
    ).attach(df, [key], "doc_id", how)


def _block_index(col_name: str, group_size: Column, block: int) -> Column:
    return F.pmod(F.xxhash64(col_name), F.ceil(group_size / block))


def _places(members: DataFrame, block: int) -> LookupTable:
    """Assign a shard (`place`) to each document in a shared bucket.

    Documents are grouped by their minimum `first`, since those that share it tend to be similar.
    """
    all_members = members.select(
        F.explode(F.array("doc_id", "first")).alias("doc_id"), "first"
    )
    anchors = materialize_to_temp_table(
        all_members.groupBy("doc_id").agg(F.min("first").alias("anchor"))
    )
    with_sizes = with_group_aggregates(anchors, "anchor", "doc_id", size=F.count("*"))
    shard_key = F.xxhash64("anchor", _block_index("doc_id", F.col("size"), block))
    return LookupTable(with_sizes.select("doc_id", shard_key.alias("place")))


def _build_min_id_tiles(members: DataFrame) -> DataFrame:
    """Build tiles for `_visits` in which a bucket's smallest id probes the other members, one tile per id and shard."""
    tile = F.xxhash64("first", "place").alias("tile")
    sides = members.select(
        tile, F.posexplode(F.array("doc_id", "first")).alias("is_guest", "doc_id")
    ).distinct()
    tiles = sides.withColumn("is_guest", F.col("is_guest") == 1)
    return tiles.withColumns(
        {"label": F.col("doc_id"), "band": F.lit(0), "on_both_sides": F.lit(False)}
    )


def _build_cross_component_tiles(members: DataFrame, block: int) -> DataFrame:
    """Build tiles for `_visits` in which the members outside a bucket's largest component probe all its members."""
    component_sizes = members.groupBy("bucket", "label").count()
    buckets = component_sizes.groupBy("bucket").agg(
        F.sum("count").alias("size"), F.max(F.struct("count", "label")).alias("main")
    )
    bucket_size = F.col("size")
    probe_size = F.col("size") - F.col("main.count")
    candidates = LookupTable(buckets.where(probe_size > 0)).attach(
        members, ["bucket"], "doc_id"
    )
    candidates = candidates.withColumn(
        "on_both_sides", F.col("label") != F.col("main.label")
    )

    def assign_tiles(
        df: DataFrame, is_probe: bool, own_size: Column, other_size: Column
    ) -> DataFrame:
        blocks = [
            _block_index("doc_id" if is_probe else "place", own_size, block),
            F.col("other_block"),
        ]
        tile = F.xxhash64("bucket", *(reversed(blocks) if is_probe else blocks)).alias(
            "tile"
        )
        replicated = explode_range(
            df, "other_block", F.lit(0).cast("long"), F.ceil(other_size / block) - 1
        )
        return replicated.select(
            tile,
            "doc_id",
            F.lit(is_probe).alias("is_guest"),
            "label",
            "band",
            "on_both_sides",
        )

    return assign_tiles(candidates, False, bucket_size, probe_size).union(
        assign_tiles(candidates.where("on_both_sides"), True, probe_size, bucket_size)
    )


def _visits(similarity: MinHashConfig, batches: Batches) -> Batches:
    """Prune each tile's candidate pairs by signature, and yield the build shard and probe id of the remaining pairs.

    Only pairs with different component labels are tested. To avoid duplicates, a pair is tested in one direction only,
    and is dropped if it already collided in an earlier band than the tile's.
    """
    for batch in align_batches_to_groups(batches, "tile"):
        columns = (
            "tile",
            "is_guest",
            "doc_id",
            "place",
            "label",
            "band",
            "on_both_sides",
        )
        tile, is_probe, doc_id, shard, label, band, on_both_sides = (
            np.asarray(batch[name]) for name in columns
        )
        signatures = (
            Ragged.from_bytes(batch["signature"])
            .values.view(np.uint16)
            .reshape(len(batch), -1)
        )
        build_rows = np.flatnonzero(~is_probe)
        probe_rows = np.flatnonzero(is_probe)
        tile_starts = np.searchsorted(tile[build_rows], tile[probe_rows])
        counts = (
            np.searchsorted(tile[build_rows], tile[probe_rows], side="right")
            - tile_starts
        )
        for start, end in chunk_ranges(counts, _PAIRS_PER_BATCH):
            build_idx = build_rows[
                concat_ranges(tile_starts[start:end], counts[start:end])
            ]
            probe_idx = np.repeat(probe_rows[start:end], counts[start:end])
            is_candidate = (label[build_idx] != label[probe_idx]) & (
                ~on_both_sides[build_idx] | (doc_id[build_idx] > doc_id[probe_idx])
            )
            build_idx, probe_idx = similarity.plausible(
                signatures, build_idx[is_candidate], probe_idx[is_candidate]
            )
            is_new = (
                similarity.first_shared_band(
                    signatures[build_idx], signatures[probe_idx]
                )
                >= band[build_idx]
            )
            probes = np.unique(
                [shard[build_idx[is_new]], doc_id[probe_idx[is_new]]], axis=1
            )
            yield pa.record_batch(list(probes), ["place", "doc_id"])


def _compare_shingle_sets(
    similarity: MinHashConfig, hosts: pa.RecordBatch, guests: Batches
) -> Batches:
    """Yield edges between each probe document and a shard's matching documents, one per already connected group."""
    index = SetIndex(
        Ragged.stacked(
            [
                similarity.shingle_sets(batch["text"])
                for batch in slice_batches([hosts], "text")
            ]
        )
    )
    component_ids = hosts["doc_id"].to_numpy().copy()
    for batch in slice_batches(guests, "text"):
        neighbours = []
        for shingles in similarity.shingle_sets(batch["text"]):
            neighbours.append(
                matched_ids := np.unique(
                    component_ids[similarity.links(index, shingles)]
                )
            )
            if len(matched_ids) > 1:
                component_ids[np.isin(component_ids, matched_ids)] = matched_ids[0]
        edges = Ragged.from_lists(neighbours, np.int64)
        yield pa.record_batch(
            {"a": edges.values, "b": batch["doc_id"].take(edges.row_numbers())}
        )
