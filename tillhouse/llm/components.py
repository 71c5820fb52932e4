"""Connected components of graphs whose components are mostly small.

Each task first contracts its edges in memory, in batches of bounded size. This removes most, and
often all, of the work for the distributed passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.operators.components import find_connected_components

_EDGES_HELD = 1 << 20


def connected_components(edges: DataFrame, num_edges: int) -> DataFrame:
    """Return each `node` with the minimum node id of its component as `root`.

    `edges` contains `num_edges` pairs of long ids. Root nodes are omitted from the result.
    """
    pairs = edges.toDF("node", "root").coalesce(num_edges // _EDGES_HELD + 1)
    return find_connected_components(
        pairs.mapInArrow(_contract_batches, "node long, root long")
    )


def min_component_ids(ids: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum id in each id's component. Edge endpoints `src` and `dst` index `ids`."""
    order = np.argsort(ids)
    ranks = np.argsort(order)
    src = ranks[src]
    dst = ranks[dst]
    roots = np.arange(len(ids))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return ids[order[roots[ranks]]]


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _EDGES_HELD:
            yield _contract_edges(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _contract_edges(pa.Table.from_batches(buffer))


def _contract_edges(edges: pa.Table) -> pa.RecordBatch:
    ids, endpoints = np.unique(
        [column.to_numpy() for column in edges], return_inverse=True
    )
    return pa.record_batch(
        {"node": ids, "root": min_component_ids(ids, *endpoints.reshape(2, -1))}
    )
