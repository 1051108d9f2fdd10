"""Distributed union-find: build a forest from each partition's edges, then merge the forests."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextshelf.limits import Limits, count_chunks
from nextshelf.llm.ragged import mix_bits
from nextshelf.operators.skew import lookup
from nextshelf.sources.storage import materialize


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of ``a`` and ``b``. ``roots`` maps each element to the minimum of its set."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def merge_forests(forests: DataFrame, depth: int = 0) -> DataFrame:
    """Merge materialised ``member, root`` forests so that each connected component has one root.

    Every forest must also list its roots as members. A member of several forests creates edges
    between their roots. Tasks build new forests from those edges and choose roots in a new random
    order, so each recursion level eliminates a constant fraction of roots, even in a long chain.
    """
    parents = materialize(
        forests.groupBy("member").agg(
            F.min("root").alias("parent"), F.max("root").alias("other")
        )
    )
    conflicts = parents.filter("parent != other")
    if conflicts.isEmpty():
        return parents.selectExpr("member", "parent AS root")

    edges = (
        lookup(forests, conflicts, "member")
        .filter("root != parent")
        .select("root", "parent")
    )
    edges = materialize(edges.distinct())
    n_partitions = count_chunks(
        edges.count(), Limits.of(forests.sparkSession).task_rows
    )
    edges = (
        edges.repartitionByRange(n_partitions, "root", "parent")
        if n_partitions > 1
        else edges.coalesce(1)
    )
    roots = materialize(
        edges.mapInArrow(
            partial(_build_local_forest, depth), "member bigint, root bigint"
        )
    )
    if n_partitions > 1:
        roots = materialize(merge_forests(roots, depth + 1))
    joined = lookup(parents, roots.toDF("parent", "root"), "parent", "left")
    return joined.select("member", F.coalesce("root", "parent").alias("root"))


def _build_local_forest(
    depth: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if edges := [
        np.array([column.to_numpy() for column in batch.columns]) for batch in batches
    ]:
        edges = np.hstack(edges)
        priorities = mix_bits(mix_bits(edges.astype(np.uint64)) + np.uint64(depth))
        _, first_idx, (a, b) = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        members = edges.ravel()[first_idx]
        roots = np.arange(len(first_idx))
        union_sets(roots, a, b)
        yield pa.record_batch({"member": members, "root": members[roots]})
