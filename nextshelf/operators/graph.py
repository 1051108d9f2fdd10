"""Connected components and k-core of the bipartite user-book rating graph."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextshelf.functions.arrays import run_positions
from nextshelf.functions.draws import bucket
from nextshelf.limits import Limits, count_chunks
from nextshelf.operators.factor_model import SIDES, explode_entities
from nextshelf.operators.skew import HotKeys, lookup
from nextshelf.sources.storage import IterationState, materialize

# Nodes whose degree exceeds the minimum by at most this margin are checked for cascading removal.
AT_RISK_DEGREE_MARGIN = 30


def find_user_components(pairs: DataFrame) -> DataFrame:
    """Return each user's connected component as ``user_id, component_id, user_count, book_count``.

    ``pairs`` must have non-null ``user_id, book_id``. The component id is its minimum user id.
    Each book is first contracted into one of its users, which leaves a user-only graph.
    """
    representatives = materialize(
        pairs.groupBy("book_id").agg(F.min("user_id").alias("owner"))
    )
    links = lookup(pairs, representatives, "book_id").selectExpr(
        "user_id AS a", "owner AS b"
    )
    labels = label_connected_components(links).withColumnRenamed("node", "user_id")
    assigned_books = representatives.selectExpr("owner AS user_id", "1 AS books")
    users = materialize(
        pairs.selectExpr("user_id", "0 AS books")
        .unionByName(assigned_books)
        .groupBy("user_id")
        .agg(F.sum("books").alias("books"))
        .join(labels, "user_id", "left")
        .withColumn("label", F.coalesce("label", "user_id"))
    )
    components = users.groupBy("label").agg(
        F.min("user_id").alias("component_id"),
        F.count("*").alias("user_count"),
        F.sum("books").alias("book_count"),
    )
    return lookup(users.drop("books"), components, "label").drop("label")


def label_connected_components(links: DataFrame, depth: int = 0) -> DataFrame:
    """Return ``node, label`` for edges ``a, b``, labelling each component with one of its nodes.

    Each round draws a new random ordering and contracts every node into the minimum of itself and
    its neighbours. This removes a constant fraction of the nodes even from a long chain, so the
    recursion depth is logarithmic. Once the remaining edges fit in one task, it labels them locally.
    """
    links = materialize(
        links.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    if links.count() <= Limits.of(links.sparkSession).task_rows:
        return links.groupBy().applyInArrow(
            _label_components_locally, "node bigint, label bigint"
        )

    neighbours = links.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, other)")
    parent = F.min_by("other", F.xxhash64(F.lit(depth), "other")).alias("parent")
    parents = materialize(neighbours.groupBy("node").agg(parent))
    contracted = links
    for end in ("a", "b"):
        contracted = lookup(
            contracted, parents.toDF(end, f"new_{end}"), HotKeys(links, end)
        )
    roots = label_connected_components(
        contracted.selectExpr("new_a AS a", "new_b AS b"), depth + 1
    )
    labelled = lookup(
        parents, materialize(roots).toDF("parent", "label"), "parent", "left"
    )
    return labelled.select("node", F.coalesce("label", "parent").alias("label"))


def _label_components_locally(links: pa.Table) -> pa.Table:
    nodes, (a, b) = np.unique(
        [links["a"].to_numpy(), links["b"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(nodes))
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((ancestors := roots[roots]) != roots).any():
            roots = ancestors
        is_unmerged = roots[a] != roots[b]
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
    return pa.table({"node": nodes, "label": nodes[roots]})


def find_k_core(pairs: DataFrame, min_books: int, min_users: int) -> DataFrame:
    """Return the largest subset of distinct ``pairs`` in which every node meets its minimum degree.

    Pruning only the nodes currently below the minimum would take one pass per step of a removal
    cascade. Each pass therefore also partitions the edges between at-risk nodes across tasks, which
    propagate removals locally. A task assumes all other edges remain, so it never over-prunes.
    """
    task_rows = Limits.of(pairs.sparkSession).task_rows
    min_degree = F.when(F.col("side") == "user", min_books).otherwise(min_users)
    state = IterationState()
    while True:
        pairs = state.advance(pairs)
        degrees = explode_entities(pairs).groupBy("side", "entity_id").count()
        slack = degrees.withColumn("slack", F.col("count") - min_degree)
        at_risk = materialize(slack.filter(F.col("slack") <= AT_RISK_DEGREE_MARGIN))
        user_degree_sum = F.sum(F.when(F.col("side") == "user", F.col("count")))
        num_below_min, num_edges = at_risk.agg(
            F.count_if(F.col("slack") < 0), user_degree_sum
        ).first()
        if not num_below_min:
            return pairs

        hot_keys = {side: HotKeys(pairs, f"{side}_id") for side in SIDES}
        at_risk_edges = pairs.select("user_id", "book_id")
        for side in SIDES:
            at_risk_edges = lookup(
                at_risk_edges,
                _select_side(at_risk, side, f"slack AS {side}_slack"),
                hot_keys[side],
            )
        cascading_removals = at_risk_edges.groupBy(
            bucket(count_chunks(num_edges or 0, task_rows), "user_id")
        ).applyInArrow(_find_cascading_removals, "side string, entity_id bigint")
        direct_removals = at_risk.filter("slack < 0").select("side", "entity_id")
        removals = materialize(direct_removals.unionByName(cascading_removals))
        for side in SIDES:
            pairs = lookup(
                pairs, _select_side(removals, side), hot_keys[side], "left_anti"
            )


def _select_side(entities: DataFrame, side: str, *columns: str) -> DataFrame:
    return entities.filter(F.col("side") == side).selectExpr(
        f"entity_id AS {side}_id", *columns
    )


def _find_cascading_removals(links: pa.Table) -> pa.Table:
    """Return the nodes that meet their minimum degree but fall below it as others are pruned."""
    users, user_indices = np.unique(links["user_id"].to_numpy(), return_inverse=True)
    books, book_indices = np.unique(links["book_id"].to_numpy(), return_inverse=True)
    endpoints = np.r_[user_indices, book_indices + len(users)]
    slack = np.empty(len(users) + len(books), np.int64)
    slack[endpoints] = np.r_[
        links["user_slack"].to_numpy(), links["book_slack"].to_numpy()
    ]
    neighbours = np.roll(endpoints, len(links))[np.argsort(endpoints, kind="stable")]
    degrees = np.bincount(endpoints)
    offsets = np.cumsum(degrees) - degrees

    initially_valid = slack >= 0
    frontier = np.flatnonzero(~initially_valid)
    while len(frontier):
        sources = np.repeat(frontier, degrees[frontier])
        targets = neighbours[offsets[sources] + run_positions(sources)]
        affected, decrements = np.unique(targets, return_counts=True)
        frontier = affected[(slack[affected] >= 0) & (slack[affected] < decrements)]
        slack[affected] -= decrements
    removals = np.flatnonzero(initially_valid & (slack < 0))
    sides = pa.array(np.where(removals < len(users), "user", "book"), pa.string())
    return pa.table({"side": sides, "entity_id": np.r_[users, books][removals]})
