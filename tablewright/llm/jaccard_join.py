"""A self-join on the Jaccard similarity of word shingles, with Bayesian pruning of the candidates.

The method is BayesLSH-Lite (Satuluri and Parthasarathy, 2012):

1. Exact duplicates are collapsed into one representative.
2. MinHash LSH banding generates candidate pairs of representatives, and a Bayesian test on additional signature
   values prunes them. This runs in tiles of bounded size; see :mod:`tablewright.llm.candidates`.
3. Only texts with a remaining candidate are shuffled to their tile, where their shingle sets are compared exactly.

Pairs are only materialized as rows on request. Otherwise, each tile emits link counts and a spanning forest.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from tablewright.llm.arrays import (
    segment_ids,
    split_by_size,
    run_start_mask,
    run_slices,
)
from tablewright.llm.batches import (
    Kernel,
    map_chunks,
    map_groups,
    columns_to_numpy,
    pack_binary,
    unpack_binary,
)
from tablewright.llm.candidates import BlockSize, find_candidates
from tablewright.llm.corpus import DOCUMENT_KEY, add_document_key, restore_columns
from tablewright.llm.minhash import SimilarityConfig, shingles, compute_signatures
from tablewright.operators.joins import join_dimension
from tablewright.operators.rings import connected_components
from tablewright.scratch import stage

_BITSET_WORDS_PER_BATCH = 2**20


class JaccardJoin:
    """A similarity self-join that links documents whose shingle sets meet the Jaccard threshold.

    Texts are split on ASCII whitespace, A to Z are lowercased, and shingles are compared by 64-bit hashes. A text
    with fewer words than the shingle width is one shingle. Null, empty and blank texts have none and never match.
    Rows with a null id are excluded from matching. Rows that share an id are treated as one document, represented
    by one deterministically chosen text. Other columns are ignored, and an empty corpus produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        block_size: BlockSize = BlockSize(),
    ):
        self._docs, self._similarity = docs, similarity
        self._texts = (
            add_document_key(docs)
            .select("doc_id", "variant", "text")
            .filter(isnotnull("doc_id"))
        )
        self._sketches = stage(_sketches(self._texts, similarity), "sketches").frame
        first_doc = F.min(struct("doc_id", "variant", "shingles", "signature")).alias(
            "first"
        )
        by_digest = self._sketches.groupBy("digest").agg(
            first_doc, count("*").alias("copies")
        )
        representatives = stage(
            by_digest.select("digest", "first.*", "copies"), "originals"
        ).frame
        self._copies = representatives.select(
            "digest", col("doc_id").alias("copy_of"), "copies"
        )
        candidates = find_candidates(
            representatives.filter("shingles > 0").drop("digest"),
            similarity,
            block_size,
        )
        self._seats = stage(candidates, "seats")

    def membership(self) -> DataFrame:
        """Map each doc_id to ``copy_of``, the smallest id with identical text."""
        return self._sketches.join(self._copies, "digest").select("doc_id", "copy_of")

    def pairs(self) -> DataFrame:
        """Return each linked pair of distinct texts once, as left_id < right_id (both ``copy_of`` ids) and jaccard."""
        return self._verified(
            partial(_pair_rows, self._similarity),
            "left_id bigint, right_id bigint, jaccard double",
        )

    def classes(self) -> DataFrame:
        """Return each doc_id with class_id (its component's smallest id) and n_links (including exact duplicates)."""
        return self._classes().drop("variant")

    def deduplicated(self) -> DataFrame:
        """Deduplicate the corpus, keeping the row with the smallest id per component and all rows with a null id."""
        representative_keys = (
            self._classes().filter("doc_id = class_id").select("doc_id", "variant")
        )
        docs = add_document_key(self._docs)
        deduplicated_docs = docs.join(
            representative_keys, ["doc_id", "variant"], "left_semi"
        ).dropDuplicates(["doc_id", "variant"])
        return restore_columns(
            deduplicated_docs.unionByName(docs.filter(isnull("doc_id"))), self._docs
        )

    def _verified(self, kernel: Kernel, schema: str) -> DataFrame:
        return map_groups(
            join_dimension(self._texts, self._seats, DOCUMENT_KEY, "inner"),
            "tile",
            kernel,
            schema,
            ["seat"],
        )

    def _classes(self) -> DataFrame:
        tile_summaries = self._verified(
            partial(_spanning_forest_rows, self._similarity),
            "copy_of bigint, root bigint, links bigint",
        )
        forests = stage(tile_summaries, "forests").frame
        components = connected_components(forests.select("copy_of", "root")).toDF(
            "copy_of", "root"
        )
        link_counts = forests.groupBy("copy_of").agg(F.sum("links").alias("links"))
        by_digest = self._copies.join(
            components.join(link_counts, "copy_of"), "copy_of", "left"
        )
        return self._sketches.join(by_digest, "digest").select(
            "doc_id",
            "variant",
            coalesce("root", "copy_of").alias("class_id"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        )


def _sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per id with its variant, exact-duplicate digest, shingle count and MinHash signature."""

    def sketch_chunk(chunk: pa.RecordBatch) -> list:
        hashes, offsets = shingles(chunk["text"], similarity.shingle_words)
        minhashes = compute_signatures(hashes, offsets, similarity.signature_values)
        signatures = pack_binary(
            minhashes, np.arange(len(chunk) + 1) * similarity.signature_values
        )
        return [
            chunk["doc_id"],
            chunk["variant"],
            chunk["digest"],
            np.diff(offsets),
            signatures,
        ]

    schema = (
        "doc_id bigint, variant int, digest binary, shingles bigint, signature binary"
    )
    sketches = map_chunks(
        texts.withColumn("digest", unhex(sha2("text", 256))), sketch_chunk, schema
    )
    doc_sketches = (
        sketches.groupBy("doc_id")
        .agg(F.min(struct(*sketches.columns[1:])).alias("sketch"))
        .select("doc_id", "sketch.*")
    )
    fallback_digest = col("doc_id").cast("string").cast("binary")
    return doc_sketches.withColumn(
        "digest", when(col("shingles") > 0, col("digest")).otherwise(fallback_digest)
    )


def _iter_tile_edges(
    similarity: SimilarityConfig, tiles: pa.RecordBatch
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each tile with the row indices and exact similarity of the candidate pairs that meet the threshold."""
    tiles = tiles.filter(run_start_mask(*columns_to_numpy(tiles, "tile", "seat")))
    for tile_slice in run_slices(tiles["tile"].to_numpy()):
        tile = tiles[tile_slice]
        bitmaps = unpack_binary(tile["partners"], np.uint8)[0].reshape(len(tile), -1)
        left, candidate_positions = np.nonzero(np.unpackbits(bitmaps, axis=1))
        right = np.searchsorted(tile["seat"].to_numpy(), candidate_positions)
        jaccard = _exact_jaccard(
            *shingles(tile["text"], similarity.shingle_words), left, right
        )
        is_match = jaccard >= similarity.threshold
        yield tile, left[is_match], right[is_match], jaccard[is_match]


def _exact_jaccard(
    hashes: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact Jaccard similarities using bitsets over the shingles that occur more than once in the tile."""
    text_count = len(offsets) - 1
    text_ids = segment_ids(np.diff(offsets))
    _, shingle_ids, occurrences = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    is_repeated = occurrences[shingle_ids] > 1
    bit_indices = (np.cumsum(occurrences > 1) - 1)[shingle_ids[is_repeated]]
    width = bit_indices.max(initial=0) // 64 + 1
    bitsets = np.zeros(text_count * width, np.uint64)
    np.bitwise_or.at(
        bitsets,
        text_ids[is_repeated] * width + (bit_indices >> 6),
        np.uint64(1) << (bit_indices & 63).view(np.uint64),
    )
    bitsets = bitsets.reshape(text_count, width)

    def popcount(rows: np.ndarray) -> np.ndarray:
        return np.bitwise_count(rows).sum(axis=1, dtype=np.int64)

    set_sizes = popcount(bitsets) + np.bincount(
        text_ids[~is_repeated], minlength=text_count
    )
    intersection_sizes = np.zeros(len(left), np.int64)
    for batch_slice in split_by_size(
        np.full(len(left), width), _BITSET_WORDS_PER_BATCH
    ):
        intersection_sizes[batch_slice] = popcount(
            bitsets[left[batch_slice]] & bitsets[right[batch_slice]]
        )
    return intersection_sizes / (
        set_sizes[left] + set_sizes[right] - intersection_sizes
    )


def _pair_rows(similarity: SimilarityConfig, tiles: pa.RecordBatch) -> list[np.ndarray]:
    results = []
    for tile, left, right, jaccard in _iter_tile_edges(similarity, tiles):
        ids = tile["doc_id"].to_numpy()
        results.append(
            (
                np.minimum(ids[left], ids[right]),
                np.maximum(ids[left], ids[right]),
                jaccard,
            )
        )
    return [np.concatenate(column) for column in zip(*results)]


def _spanning_forest_rows(
    similarity: SimilarityConfig, tiles: pa.RecordBatch
) -> list[np.ndarray]:
    """Return the id, tile-local component root and linked document count for each linked text in each tile."""
    results = []
    for tile, left, right, _ in _iter_tile_edges(similarity, tiles):
        ids, copy_counts = columns_to_numpy(tile, "doc_id", "copies")
        link_counts = np.bincount(left, copy_counts[right], len(tile)) + np.bincount(
            right, copy_counts[left], len(tile)
        )
        roots = np.arange(len(tile))
        while len(left):
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            roots_differ = roots[left] != roots[right]
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
        results.append(
            (
                ids[link_counts > 0],
                ids[roots[link_counts > 0]],
                link_counts[link_counts > 0].astype(np.int64),
            )
        )
    return [np.concatenate(column) for column in zip(*results)]
