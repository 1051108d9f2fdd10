"""Tests for iterative graph jobs, including long chains, the worst case at one pass per hop."""

import random
from collections import Counter

from nextshelf.operators.graph import find_k_core, find_user_components
from tests.helpers import assert_same_rows

PAIRS_SCHEMA = "user_id bigint, book_id bigint"


def test_connected_components_of_long_chains(spark, any_limits):
    users = random.Random(1).sample(range(10_000), 1_800)
    chains = users[:1_500], users[1_500:-1], users[-1:]
    pairs = [(user, user) for user in users]
    pairs += [edge for chain in chains for edge in zip(chain, chain[1:])]
    expected = [
        (user, min(chain), len(chain), len(chain)) for chain in chains for user in chain
    ]
    assert_same_rows(
        find_user_components(spark.createDataFrame(pairs, PAIRS_SCHEMA)), expected
    )


def brute_force_k_core(pairs, min_books, min_users):
    while True:
        user_degree, book_degree = (Counter(ids) for ids in zip(*pairs))
        remaining = [
            (u, b)
            for u, b in pairs
            if user_degree[u] >= min_books and book_degree[b] >= min_users
        ]
        if len(remaining) == len(pairs):
            return remaining
        pairs = remaining


def test_k_core_handles_cascading_removals(spark):
    cycle = [(user, (user + step) % 50) for user in range(50) for step in (0, 1)]
    tail = [(user, user - step) for user in range(50, 1_050) for step in (0, 1)]
    core = find_k_core(spark.createDataFrame(cycle + tail, PAIRS_SCHEMA), 2, 2)
    assert_same_rows(core.select("user_id", "book_id"), cycle)


def test_k_core_of_partitioned_random_graph_matches_brute_force(spark, tight_limits):
    rng = random.Random(2)
    pairs = list({(rng.randrange(200), rng.randrange(200)) for _ in range(900)})
    core = find_k_core(spark.createDataFrame(pairs, PAIRS_SCHEMA), 3, 3)
    assert_same_rows(core.select("user_id", "book_id"), brute_force_k_core(pairs, 3, 3))
