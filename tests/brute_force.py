"""Brute-force reference implementations of scores and metrics."""

from collections import Counter, defaultdict
from dataclasses import dataclass
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq


@dataclass
class Model:
    """In-memory factor model with user and book vectors keyed by ID."""

    users: dict
    books: dict

    @classmethod
    def read(cls, path):
        factors = {"user": {}, "book": {}}
        for row in pq.read_table(path).to_pylist():
            bias = (
                [row["bias"] if row["side"] == "book" else 1] if "bias" in row else []
            )
            factors[row["side"]][row["entity_id"]] = np.array(row["features"] + bias)
        return cls(factors["user"], factors["book"])

    def __post_init__(self):
        self.book_ids = np.array(sorted(self.books))
        self.matrix = np.array([self.books[book] for book in self.book_ids], float)

    def known(self, rows):
        return [row for row in rows if row[0] in self.users and row[1] in self.books]

    def scores(self, user):
        return (self.matrix * self.users[user]).sum(axis=1)

    def best(self, user, k, excluded=()):
        """Return the top ``k`` ``(book, score)`` pairs by descending score, then ascending ID."""
        scores = self.scores(user)
        order = np.argsort(-scores, kind="stable")
        ranking = zip(self.book_ids[order].tolist(), scores[order].tolist())
        return [(book, score) for book, score in ranking if book not in excluded][:k]

    def lists(self, k, shelved=()):
        """Return each user's top ``k`` unshelved books as ``(user, rank, book, score)`` rows."""
        shelved_by_user = books_by_user(shelved)
        return [
            (user, rank, *entry)
            for user in self.users
            for rank, entry in enumerate(self.best(user, k, shelved_by_user[user]), 1)
        ]

    def rmse(self, rows):
        errors = (
            np.dot(self.users[u], self.books[b]) - r for u, b, r in self.known(rows)
        )
        return root_mean_square(errors)

    def auc(self, user, positives):
        scores = self.scores(user)
        is_positive = np.isin(self.book_ids, list(positives))
        score_diffs = scores[is_positive, None] - scores[~is_positive]
        return float(np.sign(score_diffs).mean() + 1) / 2 if score_diffs.size else None

    def precision(self, user, positives, k):
        return sum(book in positives for book, _ in self.best(user, k)) / k

    def average_precision(self, user, positives, k):
        ranking = enumerate(self.best(user, k), 1)
        hit_ranks = [rank for rank, (book, _) in ranking if book in positives]
        return sum(hits / rank for hits, rank in enumerate(hit_ranks, 1)) / len(
            positives
        )

    def mean(self, metric, rows, *args):
        """Average a per-user metric over the known users in ``rows``, skipping ``None`` values."""
        positives_by_user = books_by_user(row for row in rows if row[0] in self.users)
        values = (
            metric(user, books, *args) for user, books in positives_by_user.items()
        )
        return fmean(value for value in values if value is not None)


def books_by_user(rows):
    """Return the set of distinct books for each user."""
    books = defaultdict(set)
    for user, book, *_ in rows:
        books[user].add(book)
    return books


def root_mean_square(errors):
    return fmean(error**2 for error in errors) ** 0.5


def mean_only_rmse(train, rows):
    mean = fmean(rating for _, _, rating in train)
    return root_mean_square(mean - rating for _, _, rating in rows)


def row_counts(rows):
    """Count rows per user and per book, keyed by ``(side, id)``."""
    return Counter(entity for row in rows for entity in zip(("user", "book"), row))


def swap_user_and_book(rows):
    return [(book, user, rating) for user, book, rating in rows]


def ridge_vectors(rows, fixed_factors, reg):
    """Solve a ridge regression per first-column ID, holding the second-column factors fixed."""
    groups = defaultdict(list)
    for entity_id, fixed_id, rating in rows:
        groups[entity_id].append([*fixed_factors[fixed_id], rating])
    vectors = {}
    for entity_id, group in groups.items():
        inputs = np.array(group)[:, :-1]
        targets = np.array(group)[:, -1]
        penalty = np.sqrt(reg * len(group)) * np.eye(inputs.shape[1])
        vectors[entity_id] = np.linalg.lstsq(
            np.r_[inputs, penalty], np.r_[targets, 0 * penalty[0]]
        )[0]
    return vectors


def sequential_warp(train, positives, n_factors=20, learning_rate=0.01, epochs=15):
    """Train a reference WARP model one positive at a time, with per-parameter Adagrad updates."""
    rng = np.random.default_rng(0)
    vectors = {
        (side, key): np.r_[(rng.random(n_factors) - 0.5) / n_factors, side == "user"]
        for side, key in row_counts(train)
    }
    squared_grad_sums = defaultdict(lambda: np.ones(n_factors + 1))
    users, books = (
        {key: vector for (side, key), vector in vectors.items() if side == target_side}
        for target_side in ("user", "book")
    )
    book_ids = list(books)
    positives_by_user = books_by_user(positives)

    def apply_gradient(entity, gradient):
        vectors[entity] += learning_rate * gradient / np.sqrt(squared_grad_sums[entity])
        squared_grad_sums[entity] += gradient**2

    for _ in range(epochs):
        for user, book, _ in rng.permutation(positives).tolist():
            violation_threshold = users[user] @ books[book] - 1
            for trial, sampled_index in enumerate(
                rng.integers(len(book_ids), size=10), 1
            ):
                candidate = book_ids[sampled_index]
                if (
                    candidate not in positives_by_user[user]
                    and users[user] @ books[candidate] > violation_threshold
                ):
                    weight = np.log(max(1, (len(book_ids) - 1) // trial))
                    factor_diff = np.append(
                        (books[book] - books[candidate])[:n_factors], 0
                    )
                    apply_gradient(("book", book), weight * users[user])
                    apply_gradient(("book", candidate), -weight * users[user])
                    apply_gradient(("user", user), weight * factor_diff)
                    break
    return Model(users, books)


def shared_neighbour_count(vectors, coordinates, k=10):
    """Return the mean number of a point's ``k`` nearest neighbours preserved by a projection."""

    def find_neighbours(points):
        points = np.array(points)
        squared_norms = np.square(points).sum(axis=1)
        for index, point in enumerate(points):
            distances = squared_norms - 2 * (points @ point)
            distances[index] = np.inf
            yield set(np.argpartition(distances, k)[:k])

    return fmean(
        len(a & b)
        for a, b in zip(find_neighbours(vectors), find_neighbours(coordinates))
    )


def user_groups(rows):
    """Validate each row's ``split`` against the holdout rule and return each user's split group."""
    rows_by_user = defaultdict(list)
    for user, book, _, split in rows:
        rows_by_user[user].append(((book is not None, book or 0), split))
    groups = {}
    for user, user_rows in rows_by_user.items():
        books = sorted(book for book, _ in user_rows)
        upper_half = {
            book
            for book in set(books)
            if books.index(book) / (len(user_rows) - 1) >= 0.5
        }
        assert {split for book, split in user_rows if book not in upper_half} == {
            "train"
        }
        if upper_half:
            (groups[user],) = {split for book, split in user_rows if book in upper_half}
    return groups
