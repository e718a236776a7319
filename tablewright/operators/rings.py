"""Detection of account rings: connected components of accounts that post identical text."""

import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    length,
    sha2,
    unhex,
    when,
)

from tablewright.operators.joins import join_dimension
from tablewright.scratch import stage


def find_rings(
    posts_df: DataFrame, account: Column, text: Column, min_length: int = 120
) -> DataFrame:
    """Return one row per ring member: account, ring_id (the ring's minimum account), ring_size and post_count.

    Two accounts are connected if both posted the same text of at least ``min_length`` characters, and a
    ring is a connected component of that graph. Each author of a text gets an edge only to the minimum
    account that posted it, so the edge count is linear rather than quadratic in the number of authors.
    """
    text_id = when(length(text) >= min_length, unhex(sha2(text, 256)))
    counts_df = posts_df.groupBy(
        account.alias("account"), text_id.alias("text_id")
    ).count()
    postings_df = stage(counts_df.filter(isnotnull("account")), "postings").frame

    long_postings_df = postings_df.filter(isnotnull("text_id"))
    text_stats_df = long_postings_df.groupBy("text_id").agg(
        F.min("account").alias("least"), count("*").alias("posters")
    )
    edges_df = join_dimension(
        long_postings_df, text_stats_df.filter(col("posters") > 1), ["text_id"], "inner"
    ).select("account", "least")

    members_df = connected_components(edges_df).toDF("account", "ring_id")
    post_counts_df = postings_df.groupBy("account").agg(
        F.sum("count").alias("post_count")
    )
    ring_sizes_df = members_df.groupBy("ring_id").agg(count("*").alias("ring_size"))
    rings_df = join_dimension(
        members_df.join(post_counts_df, "account"),
        ring_sizes_df,
        ["ring_id"],
        "inner",
        costly_facts=True,
    )
    return rings_df.select("account", "ring_id", "ring_size", "post_count")


def connected_components(
    pairs_df: DataFrame, edges_per_task: int = 500_000
) -> DataFrame:
    """Return each non-isolated ``node`` in an edge list with its ``root``, the minimum node in its component.

    Edges always point to the smaller node. Each iteration runs union-find within each partition, then
    points every node at its grandparent (pointer jumping), until only star graphs remain. This is the
    alternating small-star/large-star algorithm of Kiveris et al. (2014), which takes about log(longest path)
    iterations. An additional map-side merge before the shuffle prevents skew from high-degree nodes.
    """
    left, right = col("left"), col("right")
    directed_df = (
        pairs_df.toDF("left", "right")
        .filter(left != right)
        .select(greatest(left, right), least(left, right))
    )
    staged_edges = stage(directed_df.toDF("node", "parent"), "links")
    edges_df = staged_edges.frame
    while True:
        num_partitions = max(math.ceil(staged_edges.rows / edges_per_task), 1)
        combined_df = edges_df.mapInArrow(
            partial(_merge_links, max_nodes=edges_per_task), edges_df.schema
        )
        repartitioned_df = combined_df.repartition(num_partitions, "node")
        staged_edges = stage(
            repartitioned_df.mapInArrow(_merge_links, edges_df.schema), "links"
        )
        edges_df = staged_edges.frame

        endpoints_df = edges_df.unionByName(
            edges_df.select(col("parent").alias("node")), allowMissingColumns=True
        )
        nodes_df = endpoints_df.groupBy("node").agg(
            F.min("parent").alias("above"), count("*").alias("degree")
        )
        internal_nodes_df = nodes_df.filter(isnotnull("above") & (col("degree") > 1))
        staged_shortcuts = stage(
            internal_nodes_df.select(col("node").alias("parent"), "above"), "skips"
        )
        if not staged_shortcuts.rows:
            return nodes_df.select("node", coalesce("above", "node").alias("root"))
        edges_df = join_dimension(edges_df, staged_shortcuts, ["parent"]).select(
            "node", coalesce("above", "parent").alias("parent")
        )


def _merge_links(
    batches: Iterator[pa.RecordBatch], max_nodes: float = math.inf
) -> Iterator[pa.RecordBatch]:
    """Run union-find on a partition, emitting an edge from each non-root node to its component's minimum node.

    The state is flushed and reset whenever more than ``max_nodes`` nodes are held in memory.
    """
    parents = {}

    def find_root(node):
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    def build_star_edges(schema: pa.Schema) -> pa.RecordBatch:
        return pa.record_batch(
            [list(parents), [find_root(node) for node in parents]], schema=schema
        )

    for batch in batches:
        for edge in zip(*batch.to_pydict().values()):
            min_root, max_root = sorted(map(find_root, edge))
            if min_root != max_root:
                parents[max_root] = min_root
        if len(parents) > max_nodes:
            yield build_star_edges(batch.schema)
            parents.clear()
    if parents:
        yield build_star_edges(batch.schema)
