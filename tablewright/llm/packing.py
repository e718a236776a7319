"""Pack document pieces into training sequences using best-fit vector bin packing.

Each sequence is a bin with three capacities: tokens, documents, and attention cost (the sum of squared piece
lengths). Pieces are processed in descending length order, and each is assigned to the best-fitting open bin with
enough capacity in every dimension (Panigrahy et al., 2011, "Heuristics for Vector Bin Packing").
"""

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tablewright.llm.batches import map_groups, columns_to_numpy
from tablewright.llm.corpus import isolate_inputs, restore_columns
from tablewright.scratch import stage

Selection = Literal["residual_norm", "dot_product"]


@dataclass(frozen=True)
class Capacity:
    """Per-sequence capacity limits. ``attention`` defaults to the cost of a single full-length piece."""

    tokens: int = 2048
    documents: int = 512
    attention: int | None = None

    def __post_init__(self) -> None:
        if min(self.limits) < 1:
            raise ValueError("Every capacity of a sequence must be at least 1")

    @property
    def limits(self) -> tuple[int, int, int]:
        return (
            self.tokens,
            self.documents,
            self.tokens**2 if self.attention is None else self.attention,
        )

    @property
    def longest_piece(self) -> int:
        """Maximum piece length that fits an empty sequence. Longer documents must be split."""
        return min(self.tokens, math.isqrt(self.limits[2]))


def pack_pieces(
    pieces: DataFrame,
    capacity: Capacity = Capacity(),
    selection: Selection = "residual_norm",
    weights: tuple[float, float, float] | None = None,
    pool_pieces: int = 16_384,
) -> DataFrame:
    """Add sequence_id and offset to the output of ``tokenize_documents``, packing each sequence contiguously from 0.

    ``residual_norm`` selects the bin with the smallest weighted squared residual capacity. ``dot_product`` selects the
    bin whose load has the largest weighted dot product with the piece. The ``weights`` for tokens, documents and
    attention default to their relative scarcity. Ties go to the earliest bin; equal-length pieces are ordered by id.

    Pieces are hash-partitioned into pools of about ``pool_pieces`` rows, which are packed independently. Each pool is a
    representative sample of the lengths and wastes less than one trailing sequence. Each row is assigned exactly once,
    even with a null or duplicate id. Oversized pieces raise ``ValueError``. Empty input returns an empty DataFrame.
    """
    if selection not in ("residual_norm", "dot_product"):
        raise ValueError(f"Unknown selection {selection!r}")
    staged = stage(
        isolate_inputs(pieces, doc_id="bigint", piece="int", length="bigint"),
        "pieces",
        longest=F.max("length"),
    )
    if (staged.metrics["longest"] or 0) > capacity.longest_piece:
        raise ValueError(
            f"Pieces must be cut to at most {capacity.longest_piece} tokens"
        )
    num_pools = max(math.ceil(staged.rows / pool_pieces), 1)
    pooled = staged.frame.withColumn(
        "pool", pmod(xxhash64("doc_id", "piece", "length"), lit(num_pools))
    )

    def pack_pool(batch: pa.RecordBatch) -> list:
        (pool_ids,), lengths = (
            columns_to_numpy(batch, "pool"),
            batch["length"].fill_null(0).to_numpy(),
        )
        bin_ids, offsets = pack_best_fit(lengths, capacity, selection, weights)
        return [*batch.columns, bin_ids * num_pools + pool_ids, offsets]

    schema = f"{pooled.schema.toDDL()}, sequence_id bigint, offset bigint"
    packed = map_groups(
        pooled, "pool", pack_pool, schema, ["doc_id", "piece"], groups=num_pools
    )
    return restore_columns(packed, pieces, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with token_ids, doc_ids and lengths in offset order."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select("sequence_id", token_ids, "parts.doc_id", "parts.length")
        .toDF("sequence_id", "token_ids", "doc_ids", "lengths")
    )


def pack_best_fit(
    lengths: np.ndarray,
    capacity: Capacity,
    selection: Selection,
    weights: tuple[float, float, float] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Pack a single pool and return each piece's bin index and offset within that bin."""
    limits = np.array(capacity.limits, float)
    demands = np.column_stack([lengths, np.ones_like(lengths), lengths**2]).astype(
        float
    )
    if weights is None:
        bins_needed = demands.sum(axis=0) / limits
        weights = (bins_needed / bins_needed.max()) ** 2
    scale = np.asarray(weights) / limits**2

    bin_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    free_capacity = np.tile(limits[:, None], len(lengths))
    num_open_bins = 0
    for piece_idx in np.argsort(-lengths, kind="stable"):
        demand = demands[piece_idx]
        candidates = np.flatnonzero(free_capacity[0, :num_open_bins] >= demand[0])
        residuals = free_capacity[:, candidates] - demand[:, None]
        costs = (
            scale @ residuals**2
            if selection == "residual_norm"
            else (scale * demand) @ residuals
        )
        costs[(residuals[1] < 0) | (residuals[2] < 0)] = np.inf
        best_bin = (
            candidates[costs.argmin()]
            if costs.min(initial=np.inf) < np.inf
            else num_open_bins
        )
        num_open_bins = max(num_open_bins, best_bin + 1)
        bin_ids[piece_idx], offsets[piece_idx] = (
            best_bin,
            limits[0] - free_capacity[0, best_bin],
        )
        free_capacity[:, best_bin] -= demand
    return bin_ids, offsets
