"""MinHash LSH candidate generation that never materializes pairs as rows.

Texts whose signatures match in a band share a bucket. Large buckets are split into blocks, and each pair of blocks
forms a *tile*, the unit of work. Within a tile, signatures are compared incrementally, and pairs are pruned as soon
as they are unlikely to be similar. Each pair is evaluated only in the first band where it collides.

A large group of near-duplicates produces a large bucket in every band. To avoid repeated work, texts that often share
a leader (minimum ``doc_id``) in those buckets form a *dense cluster*, identified by the ``crowd`` column. A cluster
is treated as band 0: it is tiled once, and its members are not compared with each other in later bands.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from tablewright.functions.columns import any_of, typed_null
from tablewright.llm.arrays import (
    lengths_to_offsets,
    split_by_size,
    concat_ranges,
    mix64,
)
from tablewright.llm.batches import (
    map_groups,
    columns_to_numpy,
    pack_binary,
    unpack_binary,
)
from tablewright.llm.minhash import SIGNATURE_TYPE, SimilarityConfig
from tablewright.scratch import stage

_PAIR_BATCH_SIZE = 2**18
_BLOCK_ASSIGNMENT_COLUMNS = (
    "doc_id",
    "bucket",
    "band",
    "blocks",
    "inner_blocks",
    "insider",
)

# Near-duplicates share a leader in about half of the bands; texts with only a passage in common rarely do.
_CLUSTER_BAND_RATIO = 1 / 8


@dataclass(frozen=True)
class BlockSize:
    """Approximate limits on texts and shingles per block. These bound task memory and do not affect results."""

    texts: int = 128
    shingles: int = 500_000

    def blocks(self, texts: Column, shingles: Column) -> Column:
        return least(
            ceil(greatest(texts / self.texts, shingles / self.shingles)), texts
        )


def find_candidates(
    sketches: DataFrame, similarity: SimilarityConfig, size: BlockSize
) -> DataFrame:
    """Find candidate pairs in staged sketches of distinct texts, returning one row per tile and paired text.

    Columns: tile, seat (index within the tile), doc_id, variant, copies, and ``partners``, a bitmap of the higher
    indices that the text is paired with.
    """
    band = col("band")
    band_bytes = similarity.band_values * SIGNATURE_TYPE.itemsize
    bucket = xxhash64(
        band, substring("signature", (band - 1) * band_bytes + 1, band_bytes)
    )
    banded = sketches.withColumn(
        "band", explode(sequence(lit(1), lit(similarity.bands)))
    )
    members = banded.select(bucket.alias("bucket"), "band", "doc_id", "shingles")

    block_count = size.blocks(count("*"), F.sum("shingles")).alias("blocks")
    stats = members.groupBy("bucket").agg(
        block_count, count("*").alias("texts"), F.min("doc_id").alias("leader")
    )
    # Staging decouples the bucket stats from the join's partitioning, so Spark can split skewed buckets.
    shared_buckets = stage(
        stats.filter("texts > 1").drop("texts"), "buckets", most_blocks=F.max("blocks")
    )
    assignments = members.join(shared_buckets.frame, "bucket").withColumns(
        {"insider": lit(False), "inner_blocks": lit(0)}
    )
    if (shared_buckets.metrics["most_blocks"] or 0) > 1:
        assignments = stage(assignments, "members").frame
        small = assignments.filter("blocks = 1")
        large = assignments.filter("blocks > 1")
        clusters = stage(_find_dense_clusters(large, similarity), "crowds").frame
        assignments = small.select(*_BLOCK_ASSIGNMENT_COLUMNS).union(
            _add_cluster_buckets(large, clusters, size).select(
                *_BLOCK_ASSIGNMENT_COLUMNS
            )
        )
        sketches = sketches.join(clusters.select("doc_id", "crowd"), "doc_id", "left")
    else:
        sketches = sketches.withColumn("crowd", typed_null("bigint"))

    schema = "tile bigint, seat int, doc_id bigint, variant int, copies bigint, partners binary"
    tiles = _assign_tiles(
        assignments.select(*_BLOCK_ASSIGNMENT_COLUMNS).join(sketches, "doc_id")
    )
    return map_groups(
        tiles,
        "tile",
        partial(_prune_candidates, similarity),
        schema,
        ["side", "doc_id"],
    )


def _find_dense_clusters(large: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    leader_counts = large.groupBy("doc_id", "shingles", "leader").count()
    members = leader_counts.filter(
        col("count") >= _CLUSTER_BAND_RATIO * similarity.bands
    ).groupBy("doc_id", "shingles")
    return members.agg(xxhash64(lit("crowd"), F.min("leader")).alias("crowd"))


def _add_cluster_buckets(
    large: DataFrame, clusters: DataFrame, size: BlockSize
) -> DataFrame:
    """Add a bucket per cluster. Other buckets reserve their inner blocks for their largest cluster (``insider``)."""
    band_members = large.select("bucket", "band", "doc_id", "shingles").join(
        clusters, ["doc_id", "shingles"], "left"
    )
    members = band_members.unionByName(
        clusters.withColumns({"bucket": col("crowd"), "band": lit(0)})
    )
    stats = members.groupBy("bucket", "crowd").agg(
        count("*").alias("texts"), F.sum("shingles").alias("shingles")
    )
    largest_cluster = F.max(
        when(col("crowd") != col("bucket"), struct("texts", "shingles", "crowd"))
    )
    inner_texts = zeroifnull(largest_cluster["texts"])
    inner_shingles = zeroifnull(largest_cluster["shingles"])
    outer_blocks = size.blocks(
        F.sum("texts") - inner_texts, F.sum("shingles") - inner_shingles
    )
    layouts = stats.groupBy("bucket").agg(
        largest_cluster["crowd"].alias("inner_crowd"),
        size.blocks(inner_texts, inner_shingles).alias("inner_blocks"),
        (size.blocks(inner_texts, inner_shingles) + outer_blocks).alias("blocks"),
    )
    active_layouts = stage(layouts.filter("blocks > inner_blocks"), "layouts").frame
    return members.join(active_layouts, "bucket").withColumn(
        "insider", any_of([col("crowd") == col("inner_crowd")])
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Explode to one row per text and tile. ``side`` is 0 for a self-paired block, else 1 or 2 for the two blocks."""
    is_inner, n_inner, n_blocks, other_block = map(
        col, ("insider", "inner_blocks", "blocks", "other")
    )
    first_block = when(is_inner, 0).otherwise(n_inner)
    n_eligible = when(is_inner, n_inner).otherwise(n_blocks - n_inner)
    block = first_block + pmod(xxhash64("doc_id"), n_eligible)
    exploded = members.withColumn(
        "other", explode(sequence(when(is_inner, n_inner).otherwise(0), n_blocks - 1))
    )
    tile = xxhash64(
        "bucket", least(block, other_block), greatest(block, other_block)
    ).alias("tile")
    side = (
        when(block == other_block, 0)
        .when(block < other_block, 1)
        .otherwise(2)
        .alias("side")
    )
    cluster_id = coalesce("crowd", xxhash64(lit("alone"), "doc_id")).alias("crowd")
    return exploded.select(
        tile, side, "band", cluster_id, "doc_id", "variant", "copies", "signature"
    )


def _prune_candidates(similarity: SimilarityConfig, tiles: pa.RecordBatch) -> list:
    """Prune pairs and return the texts still paired, each with its in-tile index and a bitmap of later candidates."""
    tile, side, band, cluster_id = columns_to_numpy(
        tiles, "tile", "side", "band", "crowd"
    )
    signatures = unpack_binary(tiles["signature"], SIGNATURE_TYPE)[0].reshape(
        len(tiles), -1
    )
    band_keys = np.zeros((similarity.bands, len(tiles)), np.uint64)
    for offset in range(similarity.band_values):
        band_keys = mix64(band_keys + signatures[:, offset :: similarity.band_values].T)
    band_keys = np.vstack([cluster_id.view(np.uint64), band_keys])

    rows = np.arange(len(tiles))
    tile_starts = np.searchsorted(tile, tile)
    tile_stops = np.searchsorted(tile, tile, "right")
    side_keys = 3 * tile_starts + side
    candidate_starts = np.where(
        side == 0, rows + 1, np.searchsorted(side_keys, side_keys, "right")
    )
    pair_counts = tile_stops - candidate_starts
    positions = rows - tile_starts

    bitmap_offsets = lengths_to_offsets((tile_stops - tile_starts + 7) // 8)
    bitmaps = np.zeros(bitmap_offsets[-1], np.uint8)
    is_paired = np.zeros(len(tiles), bool)
    for chunk in split_by_size(pair_counts, _PAIR_BATCH_SIZE):
        left = np.repeat(rows[chunk], pair_counts[chunk])
        right = concat_ranges(candidate_starts[chunk], pair_counts[chunk])
        left, right = _filter_likely_pairs(
            similarity,
            signatures,
            *_filter_first_band_pairs(band_keys, band, left, right),
        )
        is_paired[left] = is_paired[right] = True
        np.add.at(
            bitmaps,
            bitmap_offsets[left] + (positions[right] >> 3),
            (128 >> (positions[right] & 7)).astype(np.uint8),
        )

    columns = [tile, positions, *columns_to_numpy(tiles, "doc_id", "variant", "copies")]
    return [
        *(values[is_paired] for values in columns),
        pack_binary(bitmaps, bitmap_offsets).filter(is_paired),
    ]


def _filter_first_band_pairs(
    band_keys: np.ndarray, band: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate pairs across bands by dropping those that collide in a band before their tile's."""
    for earlier_band, keys in enumerate(band_keys[: band[left].max(initial=0)]):
        already_seen = (keys[left] == keys[right]) & (band[left] > earlier_band)
        left = left[~already_seen]
        right = right[~already_seen]
    return left, right


def _filter_likely_pairs(
    similarity: SimilarityConfig,
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs as soon as their probability of reaching the similarity threshold falls below the tolerance."""
    match_counts = np.zeros(len(left), np.int64)
    for start in range(0, similarity.signature_values, similarity.step):
        segment = signatures[:, start : start + similarity.step]
        match_counts += np.count_nonzero(segment[left] == segment[right], axis=1)
        is_likely = match_counts >= similarity.least_agreement(start + segment.shape[1])
        left = left[is_likely]
        right = right[is_likely]
        match_counts = match_counts[is_likely]
    return left, right
