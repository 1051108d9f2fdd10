"""Sample a corpus to match target token shares by source, language, topic and so on.

Spark sums the tokens in each cell (combination of categories). Iterative proportional fitting (IPF)
then finds one factor per category, such that the products of the factors, used as sampling
probabilities, satisfy all margins at once. Sampling is without replacement, so probabilities are
capped at 1. Category cardinality is unbounded: the same IPF sweeps run in a single task if the
cells fit in one, and as distributed joins otherwise.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextshelf.functions.arrays import to_matrix
from nextshelf.limits import Limits
from nextshelf.llm.frames import (
    WORD_PATTERN,
    run_with_scratch_cleanup,
    to_valid_utf8,
    join_lookup,
)
from nextshelf.operators.skew import HotKeys, lookup, unique_column_name
from nextshelf.sources.storage import IterationState, materialize

MAX_ITERATIONS = 2_000
TOLERANCE = 1e-9
MAX_LOG_FACTOR = 200

# Lowercase keywords for each topic. The first matching topic is used.
TOPIC_PHRASES = {
    "legal": ("license", "licence", "copyright", "all rights reserved"),
    "technical": (" = ", "://", "{"),
    "contact": ("@", "phone", "e-mail"),
}


@dataclass(frozen=True)
class MarginTarget:
    """The target token distribution over the values of one column.

    Attributes:
        name: the margin's name in the report.
        value: expression for a document's category; defaults to the column ``name``.
        weights: the relative target weight of each value. The key ``None`` covers null and all
            unlisted values as one category; without that key, they are excluded.
        exponent: without ``weights``, a value's weight is its token count raised to this power:
            1 preserves the existing distribution, and 0 makes it uniform.
    """

    name: str
    value: Column | None = None
    weights: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def __post_init__(self) -> None:
        weights = [1] if self.weights is None else self.weights.values()
        if not (all(0 <= weight < math.inf for weight in weights) and any(weights)):
            raise ValueError(
                f"weights of {self.name} must be finite, not negative and not all 0"
            )

    @property
    def category(self) -> Column:
        """The value as a string, or null if ``weights`` don't list it."""
        value = (F.col(self.name) if self.value is None else self.value).cast("string")
        return (
            value
            if self.weights is None
            else F.when(value.isin(list(self.weights)), value)
        )

    def weight(self, category: Column, tokens: Column) -> Column:
        """Return the weight of a category with the given token count."""
        if self.weights is None:
            return F.when(tokens > 0, F.pow(tokens, self.exponent)).otherwise(0.0)
        listed = {
            key: float(weight)
            for key, weight in self.weights.items()
            if key is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(listed)), F.lit(list(listed.values()))
        )
        listed_weight = F.try_element_at(
            weight_map.cast("map<string, double>"), category
        )
        return F.coalesce(listed_weight, F.lit(float(self.weights.get(None, 0))))


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling probabilities.

    Attributes:
        cell: the categories of a document, one per margin.
        probabilities: ``cell, probability``.
        report: ``margin, value, available, target, expected`` in tokens. A null value represents
            null and unlisted values. If the margins conflict, the first takes priority, and the
            report shows the resulting totals for the others.
    """

    cell: Column
    probabilities: DataFrame
    report: DataFrame

    def draw(self, docs: DataFrame, seed: int = 1) -> DataFrame:
        """Add or replace each document's ``probability`` and ``sampled`` columns.

        Sampling uses a seeded hash of ``doc_id`` and ``text``, either of which may be null. It is
        deterministic across runs, and duplicate rows get the same result. Cells not seen during
        fitting have probability 0. Documents are shuffled only if the probability table is too
        large to broadcast.
        """
        cell_col = unique_column_name(docs, "cell")
        docs, lookup_col = join_lookup(
            docs.withColumn(cell_col, self.cell),
            self.probabilities.withColumn("hash", F.xxhash64("cell")),
            {"hash": F.xxhash64(cell_col), "cell": F.col(cell_col)},
        )
        row_hash = F.xxhash64(
            F.lit(f"mixture:{seed}"), F.col("doc_id").cast("bigint"), to_valid_utf8()
        )
        probability = F.coalesce(F.col(lookup_col)["probability"], F.lit(0.0))
        sampled = F.shiftrightunsigned(row_hash, 11) / float(2**53) < probability
        return docs.withColumns({"probability": probability, "sampled": sampled}).drop(
            cell_col, lookup_col
        )


def fit_mixture(
    docs: DataFrame,
    margins: Sequence[MarginTarget],
    token_share: float,
    tokens: Column | None = None,
    max_sweeps: int = MAX_ITERATIONS,
) -> Mixture:
    """Fit sampling probabilities that keep ``token_share`` of all ``tokens`` and match the margins.

    ``tokens`` defaults to the word count of the full ``text``; null counts as zero. Every value,
    however rare, gets its own target, and null is a category too. A category with fewer tokens
    than its target is kept in full, and the shortfall is redistributed over the others. Duplicate
    rows each count, and nothing is sampled from a table without tokens. Conflicting margins never
    converge, so they run for all ``max_sweeps``.
    """
    if not margins or not 0 < token_share <= 1:
        raise ValueError(
            f"need a margin and a token share in (0, 1], got {token_share}"
        )
    tokens = F.greatest(
        (word_count() if tokens is None else tokens).cast("bigint"), F.lit(0)
    )
    cell = F.array([margin.category for margin in margins])

    def fit() -> DataFrame:
        totals = docs.groupBy(cell.alias("cell")).agg(F.sum(tokens).alias("tokens"))
        keys = F.transform("cell", lambda value, margin: F.xxhash64(margin, value))
        cells = materialize(totals.withColumn("keys", keys))
        cell_count, total_tokens = cells.agg(F.count("*"), F.sum("tokens")).first()
        cells = _with_targets(cells, margins, token_share * (total_tokens or 0))
        if cell_count <= Limits.of(docs.sparkSession).task_rows:
            cells = _rake_in_one_task(cells, max_sweeps)
        else:
            cells = _rake_by_joins(cells, len(margins), max_sweeps)
        return cells.select("cell", "tokens", "targets", "probability")

    fitted = run_with_scratch_cleanup(docs.sparkSession, fit)
    return Mixture(
        cell, fitted.select("cell", "probability"), _build_report(fitted, margins)
    )


def word_count() -> Column:
    """Count the words in ``text``, as a proxy for token count that needs no vocabulary."""
    return F.regexp_count(to_valid_utf8(), F.lit(WORD_PATTERN)).cast("bigint")


def classify_topic_by_keywords(
    phrases: Mapping[str, Sequence[str]] = TOPIC_PHRASES,
) -> Column:
    """Assign a coarse topic to unlabelled ``text``, or ``general`` if no keyword matches."""

    def match_topic(text: Column) -> Column:
        matches = [
            F.when(text.contains(kw), topic)
            for topic in phrases
            for kw in phrases[topic]
        ]
        return F.coalesce(*matches, F.lit("general"))

    return F.transform(F.array(F.lower(to_valid_utf8())), match_topic)[0]


def rake(
    cells: np.ndarray,
    mass: np.ndarray,
    targets: Sequence[np.ndarray],
    initial_log_factor: np.ndarray | float = 0.0,
    max_sweeps: int = MAX_ITERATIONS,
) -> np.ndarray:
    """Fit a probability per cell with IPF, so each category's expected mass matches its target.

    ``initial_log_factor`` is the logarithm of each cell's starting factor.
    """
    log_factor = np.full(len(cells), initial_log_factor)
    probability = np.exp(np.minimum(log_factor, 0))
    for _ in range(max_sweeps):
        previous = probability
        for codes, target in reversed(list(zip(cells.T, targets))):
            expected = np.bincount(codes, mass * probability, len(target))
            ratio = np.divide(
                target, expected, out=np.ones(len(target)), where=expected > 0
            )
            log_factor = np.minimum(log_factor + np.log(ratio)[codes], MAX_LOG_FACTOR)
            probability = np.exp(np.minimum(log_factor, 0))
        if np.allclose(expected, targets[0], TOLERANCE) and np.allclose(
            probability, previous, TOLERANCE
        ):
            break
    return probability


def _rake_in_one_task(cells: DataFrame, max_sweeps: int) -> DataFrame:
    def fit(table: pa.Table) -> pa.Table:
        codes, targets = [], []
        by_margin = zip(
            to_matrix(table["keys"], np.int64).T, to_matrix(table["targets"]).T
        )
        for keys, cell_targets in by_margin:
            _, first_indices, margin_codes = np.unique(
                keys, return_index=True, return_inverse=True
            )
            codes.append(margin_codes)
            targets.append(cell_targets[first_indices])
        mass = table["tokens"].to_numpy()
        initial_log_factor = table["log_factor"].to_numpy()
        probability = rake(
            np.column_stack(codes), mass, targets, initial_log_factor, max_sweeps
        )
        return table.append_column("probability", pa.array(probability))

    schema = cells.withColumn("probability", F.lit(None).cast("double")).schema
    return cells.groupBy(F.lit(True)).applyInArrow(fit, schema)


def _rake_by_joins(cells: DataFrame, margin_count: int, max_sweeps: int) -> DataFrame:
    """Run a distributed ``rake``, with one aggregation and one join per margin in each sweep."""
    cells, state = materialize(cells), IterationState()
    keys = [F.col("keys")[margin].alias("key") for margin in range(margin_count)]
    hot_keys = [HotKeys(cells.select(key), "key") for key in keys]
    probability = F.exp(F.least("log_factor", F.lit(0.0)))
    for _ in range(max_sweeps):
        cells = cells.withColumn("before", probability)
        for margin in reversed(range(margin_count)):
            cells, target = (
                cells.withColumn("key", keys[margin]),
                F.col("targets")[margin],
            )
            expected = cells.groupBy("key").agg(
                F.sum(probability * F.col("tokens")).alias("kept")
            )
            log_ratio = F.coalesce(
                F.log(F.try_divide(target, F.col("kept"))), F.lit(0.0)
            )
            updated = F.least(F.col("log_factor") + log_ratio, F.lit(MAX_LOG_FACTOR))
            cells = lookup(cells.drop("kept"), expected, hot_keys[margin]).withColumn(
                "log_factor", updated
            )
            cells = state.advance(cells)
        is_off_target = F.abs(F.col("kept") - target) > TOLERANCE * target
        if cells.filter(
            is_off_target | (F.abs(probability - F.col("before")) > TOLERANCE)
        ).isEmpty():
            break
    return cells.withColumn("probability", probability)


def _with_targets(
    cells: DataFrame, margins: Sequence[MarginTarget], budget: float
) -> DataFrame:
    """Add each cell's category ``targets`` and initial ``log_factor``.

    Cells that must be excluded, or that the first margin keeps in full, are initialised at the
    corresponding bound. IPF alone would converge to it very slowly.
    """
    categories = _allocate_token_budget(
        materialize(_aggregate_categories(cells, margins)), len(margins), budget
    )
    col_names = [f"category_{margin}" for margin in range(len(margins))]
    allocation = F.struct(
        "target", (F.col("target") >= F.col("usable")).alias("is_whole")
    )
    for margin, name in enumerate(col_names):
        cells = cells.withColumn("key", F.col("keys")[margin])
        cells = lookup(cells, categories.select("key", allocation.alias(name)), "key")
    targets = F.array([F.col(name)["target"] for name in col_names])
    log_factor = (
        F.when(F.array_min(targets) == 0, -math.inf)
        .when(F.col(col_names[0])["is_whole"], MAX_LOG_FACTOR)
        .otherwise(0.0)
    )
    return cells.withColumns({"targets": targets, "log_factor": log_factor}).drop(
        "key", *col_names
    )


def _aggregate_categories(
    cells: DataFrame, margins: Sequence[MarginTarget]
) -> DataFrame:
    """Return ``margin, key, weight, usable`` for each category.

    A cell's tokens are usable if it has a positive weight in every margin.
    """
    tokens, value = F.col("tokens"), F.col("value")
    is_usable = (
        margin.weight(F.col("cell")[i], tokens) > 0 for i, margin in enumerate(margins)
    )
    weights = F.array([margin.weight(value, tokens) for margin in margins])
    return (
        cells.withColumn("usable", F.when(reduce(and_, is_usable), tokens).otherwise(0))
        .select("*", F.posexplode("cell").alias("margin", "value"))
        .groupBy("margin", "value", F.col("keys")[F.col("margin")].alias("key"))
        .agg(F.sum("tokens").alias("tokens"), F.sum("usable").alias("usable"))
        .select("margin", "key", weights[F.col("margin")].alias("weight"), "usable")
    )


def _allocate_token_budget(
    categories: DataFrame, margin_count: int, budget: float
) -> DataFrame:
    """Add each category's ``target``: its weighted share of ``budget``, capped at ``usable``.

    Uses water-filling: each margin's tokens per unit of weight are increased until no further
    category reaches its cap.
    """
    rates = np.zeros(margin_count)
    while True:
        share = F.col("weight") * F.lit(rates.tolist())[F.col("margin")]
        is_capped = share >= F.col("usable")
        remaining_budget = budget - F.sum(
            F.when(is_capped, F.col("usable")).otherwise(0)
        )
        required_rate = F.try_divide(
            remaining_budget, F.sum(F.when(~is_capped, F.col("weight")))
        )
        rate_by_margin = dict(categories.groupBy("margin").agg(required_rate).collect())
        new_rates = np.maximum(
            rates, [rate_by_margin.get(i) or 0 for i in range(margin_count)]
        )
        if np.allclose(new_rates, rates, rtol=1e-12, atol=0):
            return categories.withColumn("target", F.least(share, F.col("usable")))
        rates = new_rates


def _build_report(fitted: DataFrame, margins: Sequence[MarginTarget]) -> DataFrame:
    margin_name = F.lit([margin.name for margin in margins])[F.col("margin")]
    return (
        fitted.select("*", F.posexplode("cell").alias("margin", "value"))
        .groupBy("margin", "value")
        .agg(
            F.sum("tokens").cast("double").alias("available"),
            F.max(F.col("targets")[F.col("margin")]).alias("target"),
            F.sum(F.col("tokens") * F.col("probability")).alias("expected"),
        )
        .withColumn("margin", margin_name)
    )
