"""Connected components by randomized contraction.

Each iteration merges every node into a representative it is connected to, relabels the edges
and drops the resulting self-loops. Representatives are chosen by a newly seeded hash, so the
graph is expected to shrink by a constant factor per iteration regardless of its diameter
(Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from ordermart.operators.dedup import first_per_key
from ordermart.operators.joins import lookup, lookup_all
from ordermart.sources.scratch import materialize

# Maximum number of Arrow batches of edges that a task processes at a time.
BATCHES_PER_CHUNK = 100


def group_by_shared_values(
    links: DataFrame, id_col: str, link_cols: Sequence[str]
) -> DataFrame:
    """Group the members that are transitively connected by shared values.

    ``links`` holds distinct combinations of a member id and ``link_cols`` values; a row with a
    null in ``link_cols`` creates no edge. Returns each member with ``group``, the smallest id in
    its group. Members sharing a value are linked to the smallest of them rather than pairwise,
    so a frequent value costs only one edge per member.
    """
    non_null = links.dropna(subset=list(link_cols))
    hubs = non_null.groupBy(*link_cols).agg(F.min(id_col).alias("b"))
    edges = lookup(non_null, hubs, link_cols, spread_by=id_col).select(
        col(id_col).alias("a"), "b"
    )
    groups = connected_components(edges).toDF(id_col, "group")
    members = links.select(id_col).distinct().join(groups, id_col, "left")
    return members.withColumn("group", coalesce("group", id_col))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with ``component``, the smallest node in its connected component.

    Only nodes with an edge (``a``, ``b``) to another node are returned.
    """
    edges = materialize(_normalize_edges(edges))
    mappings = []
    for seed in count():
        mapping = materialize(_find_representatives(edges, seed))
        mappings.append(mapping)
        lookups = [(mapping.toDF(side, f"new_{side}"), [side]) for side in "ab"]
        relabelled = lookup_all(
            edges.withColumn("edge", xxhash64("a", "b")), lookups, "edge"
        )
        edges = materialize(
            _normalize_edges(relabelled.selectExpr("new_a AS a", "new_b AS b"))
        )
        if edges.isEmpty():
            break

    roots = mappings.pop()
    for mapping in reversed(mappings):
        resolved = lookup(
            mapping, roots.toDF("root", "final"), ["root"], spread_by="node"
        )
        roots = materialize(
            resolved.selectExpr("node", "coalesce(final, root) AS root")
        )
    labels = roots.groupBy("root").agg(F.min("node").alias("component"))
    return lookup(roots, labels, ["root"], spread_by="node").select("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``root``: the minimum-rank node reachable within a chunk of edges."""
    chunk_size = BATCHES_PER_CHUNK

    # Nested so that it is pickled by value and executors need not import this package.
    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, chunk_size)):
            endpoints = pa.concat_arrays(
                [batch[side] for side in "ab" for batch in chunk]
            )
            ranks = np.concatenate(
                [batch[f"rank_{side}"] for side in "ab" for batch in chunk]
            )
            codes = endpoints.dictionary_encode().indices.to_numpy()
            first_seen = np.unique(codes, return_index=True)[1]
            by_rank = np.argsort(ranks[first_seen], kind="stable")
            a, b = np.argsort(by_rank)[codes].reshape(2, -1)
            root = np.arange(len(by_rank))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root[root] != root).any():
                    root = root[root]
            indices = first_seen[by_rank]
            columns = [
                endpoints.take(indices),
                endpoints.take(indices[root]),
                ranks[indices[root]],
            ]
            yield pa.record_batch(columns, names=["node", "root", "rank"])

    node_type = edges.schema["a"].dataType.simpleString()
    ranked = edges.withColumns(
        {f"rank_{side}": xxhash64(lit(seed), side) for side in "ab"}
    )
    roots = ranked.mapInArrow(
        find_local_roots, f"node {node_type}, root {node_type}, rank long"
    )
    return first_per_key(roots, ["node"], ["rank", "root"]).drop("rank")
