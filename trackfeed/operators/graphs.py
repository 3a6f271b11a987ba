"""Connected components and shortest paths over edge tables of any size.

Both alternate a Spark shuffle with local computation on blocks of bounded size. Each iteration is
materialized, so neither the query plan nor the cost of losing an executor grows with iterations.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfeed.operators.dedup import keep_first
from trackfeed.operators.joins import join_on
from trackfeed.operators.sets import count_by_source
from trackfeed.storage import materialize

BLOCK_EDGES = 1_000_000


def connected_components(edges: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component; roots are omitted.

    ``edges`` has two bigint columns. The large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), halve the length of a chain in each
    iteration. Contracting each range of neighbouring nodes locally first saves most iterations.
    """
    links = edges.toDF("a", "b").filter("a <> b")
    links = links.selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    contract = partial(_contract_blocks, block_edges=block_edges)
    while True:
        partitioned = links.distinct().repartitionByRange("node", "root")
        links = materialize(
            partitioned.mapInArrow(contract, "node bigint, root bigint")
        )
        if _is_star_forest(links):
            return links
        links = _small_star(_large_star(links))


def _is_star_forest(edges: DataFrame) -> bool:
    degrees = count_by_source(
        ["node"], as_leaf=edges, as_root=edges.selectExpr("root AS node")
    )
    return degrees.filter("as_leaf > 1 OR (as_leaf = 1 AND as_root > 0)").isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_on(edges, min_neighbours, ["root"], "left")
    return joined.selectExpr("node", "coalesce(lowest, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return join_on(edges, _min_neighbours(edges), ["node"]).selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )


def _contract_blocks(
    batches: Iterator[pa.RecordBatch], block_edges: int
) -> Iterator[pa.RecordBatch]:
    block, num_edges = [], 0
    for batch in batches:
        block.append(np.stack([column.to_numpy() for column in batch.columns]))
        num_edges += batch.num_rows
        if num_edges >= block_edges:
            yield _contract_to_stars(np.hstack(block))
            block, num_edges = [], 0
    if block:
        yield _contract_to_stars(np.hstack(block))


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Contract each connected component of ``edges`` to a star."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
    is_leaf = nodes[root] != nodes
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[root][is_leaf]})


def shortest_paths(
    edges: DataFrame, origins: DataFrame, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Return the minimum ``cost`` to each reachable ``node``, breaking ties by fewest ``hops``.

    ``edges`` has string columns ``source`` and ``target`` and a non-negative bigint ``cost``;
    ``origins`` has a ``node`` column. Edges are hash-partitioned into blocks. Each iteration
    propagates the latest improvements within every block, then keeps the best path per node.
    """
    edges = materialize(edges)
    num_blocks = max(1, math.ceil(edges.count() / block_edges))
    edges = edges.withColumn(
        "block", F.pmod(F.xxhash64("source", "target"), F.lit(num_blocks))
    )
    best = origins.selectExpr("node", "0L AS cost", "0 AS hops", "true AS improved")
    while True:
        frontier = best.filter("improved").selectExpr(
            "node AS source", "cost AS start", "hops"
        )
        candidates = (
            join_on(edges, frontier, ["source"], "left")
            .groupBy("block")
            .applyInArrow(_relax_block, "node string, cost bigint, hops int")
            .withColumn("improved", F.lit(True))
        )
        previous = best.withColumn("improved", F.lit(False))
        best = keep_first(
            previous.unionByName(candidates), ["node"], ["cost", "hops", "improved"]
        )
        best = materialize(best)
        if num_blocks == 1 or best.filter("improved").isEmpty():
            return best.drop("improved")


def _relax_block(block: pa.Table) -> pa.Table:
    """Run Dijkstra's algorithm on one block, from every source that has a ``start`` cost."""
    adjacency, seeds = defaultdict(list), set()
    columns = (
        block[name].to_pylist()
        for name in ("source", "target", "cost", "start", "hops")
    )
    for source, target, cost, start_cost, hops in zip(*columns):
        adjacency[source].append((target, cost))
        if start_cost is not None:
            seeds.add((start_cost, hops, source))
    queue, visited = sorted(seeds), {}
    while queue:
        cost, hops, node = heapq.heappop(queue)
        if node not in visited:
            visited[node] = {"node": node, "cost": cost, "hops": hops}
            for target, edge_cost in adjacency[node]:
                heapq.heappush(queue, (cost + edge_cost, hops + 1, target))
    schema = pa.schema({"node": pa.string(), "cost": pa.int64(), "hops": pa.int32()})
    return pa.Table.from_pylist(list(visited.values()), schema)
