"""Audit replicas of WARC archives using Merkle trees.

An archive's leaves are the hashes of its stored records. Each internal node hashes, in order, the
children that start within one offset range. The ranges are fixed, so a missing or corrupt record
only changes the nodes on its path to the root, and replica trees can be compared node by node.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfeed.llm.corpus import stored
from trackfeed.llm.warc import read_warc

RANGE_BYTES = 2**16
FAN_OUT = 64


def audit_replicas(
    spark: SparkSession,
    replicas: Mapping[str, str],
    range_bytes: int = RANGE_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Find the differences between ``replicas``, a mapping of replica name to directory.

    Returns ``archive``, ``replica``, ``offset``, ``length``, ``url`` and ``finding``. An archive
    whose root hashes match gets one 'intact' row. Otherwise each bad record in a replica is
    'corrupt' (unreadable), 'altered' (readable but different), 'missing' or 'unexpected'. The
    expected state is the readable version, or absence, shared by the most replicas; ties go to the
    replica listed first. Bytes damaged identically everywhere are 'corrupt' in every replica.

    Records are matched by offset, so those after inserted or deleted bytes also differ. A missing
    or empty file is missing all its records, and directories without archives produce no rows.
    """
    if not replicas or range_bytes < 1 or fan_out < 2:
        raise ValueError(
            "an audit needs a replica, a positive range and a fan-out of at least 2"
        )
    replica_records = [
        read_warc(spark, directory, with_content=False).withColumn(
            "replica", F.lit(replica_index)
        )
        for replica_index, directory in enumerate(replicas.values())
    ]
    levels = build_merkle_levels(
        stored(reduce(DataFrame.unionByName, replica_records)), range_bytes, fan_out
    )

    frontier = roots = levels[0][1]
    for (span, _), (_, children) in pairwise(levels):
        mismatched = _compare_replicas(frontier, len(replicas)).filter("NOT sound")
        parents = mismatched.select("archive", F.col("offset").alias("parent"))
        children = children.withColumn("parent", _range_start(span))
        frontier = children.join(parents, ["archive", "parent"], "left_semi")
    matching_roots = _compare_replicas(roots, len(replicas)).filter("sound")
    intact = matching_roots.selectExpr("archive", "'intact' AS finding")
    return _findings(frontier, list(replicas)).unionByName(
        intact, allowMissingColumns=True
    )


def build_merkle_levels(
    leaves: DataFrame, range_bytes: int = RANGE_BYTES, fan_out: int = FAN_OUT
) -> list[tuple[int, DataFrame]]:
    """Materialize the tree levels and return (node span, nodes) pairs from roots to leaves.

    Each node has ``replica``, ``archive``, the start ``offset`` of its range, its ``sha256``, and
    a ``readable`` flag that is true if all its descendants are readable.
    """
    max_offset = leaves.agg(F.max("offset")).first()[0] or 0
    children_json = F.to_json(
        F.sort_array(F.collect_list(F.struct("offset", "sha256")))
    )
    levels, span = [(1, leaves)], range_bytes
    while len(levels) == 1 or levels[0][0] <= max_offset:
        ranges = levels[0][1].groupBy(
            "replica", "archive", _range_start(span).alias("start")
        )
        nodes = ranges.agg(
            F.unhex(F.sha2(children_json, 256)).alias("sha256"),
            F.bool_and("readable").alias("readable"),
        )
        levels.insert(0, (span, stored(nodes.withColumnRenamed("start", "offset"))))
        span *= fan_out
    return levels


def _range_start(span: int) -> Column:
    return F.col("offset") - F.col("offset") % span


def _compare_replicas(nodes: DataFrame, replicas: int) -> DataFrame:
    """Flag a node as ``sound`` if it exists, is readable and has the same hash in every replica."""
    is_consistent = (F.count("*") == replicas) & (F.min("sha256") == F.max("sha256"))
    return nodes.groupBy("archive", "offset").agg(
        (is_consistent & F.bool_and("readable")).alias("sound")
    )


def _findings(records: DataFrame, names: Sequence[str]) -> DataFrame:
    version = F.struct("sha256", "readable", "length", "url")
    versions = [
        F.max(F.when(F.col("replica") == n, version)) for n in range(len(names))
    ]
    votes_sql = """transform(versions, (mine, place) -> struct(
        coalesce(mine.readable, true) AS eligible,
        size(filter(versions, other -> other <=> mine)) AS votes,
        -place AS precedence,
        mine AS version))"""
    finding_sql = """CASE WHEN held IS NULL THEN 'missing' WHEN NOT held.readable THEN 'corrupt'
        WHEN expected IS NULL THEN 'unexpected' ELSE 'altered' END"""
    return (
        records.groupBy("archive", "offset")
        .agg(F.array(*versions).alias("versions"))
        .selectExpr("*", f"array_max({votes_sql}).version AS expected")
        .selectExpr("*", "posexplode(versions) AS (number, held)")
        .filter("NOT (held <=> expected) OR NOT held.readable")
        .select(
            "archive",
            F.lit(list(names))[F.col("number")].alias("replica"),
            "offset",
            F.coalesce("expected.length", "held.length").alias("length"),
            F.coalesce("expected.url", "held.url").alias("url"),
            F.expr(finding_sql).alias("finding"),
        )
    )
