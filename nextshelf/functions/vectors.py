"""Vector arithmetic on fixed-length array columns.

Expressions are unrolled per component so that they stay inside whole-stage code generation,
whereas ``zip_with`` and ``aggregate`` are interpreted row by row.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: str, right: str, dim: int) -> Column:
    """Compute the dot product in double precision, summing components in index order."""
    return F.expr(
        " + ".join(f"double({left}[{i}]) * double({right}[{i}])" for i in range(dim))
    )


def difference(left: str, right: str, dim: int) -> Column:
    """Compute element-wise ``left - right`` in double precision."""
    return _build_elementwise_array(
        f"double({left}[{{i}}]) - double({right}[{{i}}])", dim
    )


def vector_sum(column: str, dim: int) -> Column:
    """Aggregate a group's vectors into their element-wise sum."""
    return _build_elementwise_array(f"sum({column}[{{i}}])", dim)


def vector_mean(column: str, dim: int) -> Column:
    """Aggregate a group's vectors into their element-wise mean."""
    return _build_elementwise_array(f"avg({column}[{{i}}])", dim)


def constant_vector(values: Sequence[float]) -> Column:
    """Build an ``array<double>`` literal."""
    return F.expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")


def constant_matrix(rows: Sequence[Sequence[float]]) -> Column:
    """Build an ``array<array<double>>`` literal."""
    return F.array(*map(constant_vector, rows)).cast("array<array<double>>")


def is_nonzero(column: str) -> Column:
    """Check that the vector has at least one non-zero component."""
    return (F.array_max(column) != 0) | (F.array_min(column) != 0)


def _build_elementwise_array(template: str, dim: int) -> Column:
    return F.expr(f"array({', '.join(template.format(i=i) for i in range(dim))})")
