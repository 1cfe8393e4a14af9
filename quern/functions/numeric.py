"""Arithmetic that treats NaN, infinity and division by zero as missing values instead of failing."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    exp,
    lit,
    pmod,
    try_divide,
    when,
)

ColumnOrName = Column | str

# Critical z-value for a two-sided 95% confidence interval.
Z_CRITICAL_95 = 1.96


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def named_column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def sum_of(terms: Iterable[Column]) -> Column:
    """Sum columns row-wise, using pairwise summation to keep the expression tree shallow."""
    terms = list(terms)
    if len(terms) <= 1:
        return terms[0] if terms else lit(0.0)
    middle = len(terms) // 2
    return sum_of(terms[:middle]) + sum_of(terms[middle:])


def array_sum(values: ColumnOrName) -> Column:
    """Sum the elements of an array from left to right."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def dot(columns: Iterable[ColumnOrName], weights: Iterable[float]) -> Column:
    """Compute the weighted sum of the columns."""
    pairs = zip(columns, weights, strict=True)
    return sum_of(as_column(column) * float(weight) for column, weight in pairs)


def is_finite(*columns: ColumnOrName) -> Column:
    """Check whether every column is finite (neither NaN nor infinite)."""
    return all_of(
        (column > -math.inf) & (column < math.inf) for column in map(as_column, columns)
    )


def finite_or_null(column: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(column), as_column(column))


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def rounded_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """Divide two counts and round half up, using decimal arithmetic so that ties are exact."""
    ratio = try_divide(
        numerator.cast("decimal(19,0)"), denominator.cast("decimal(19,0)")
    )
    return F.round(ratio, digits).cast("double")


def clip(column: ColumnOrName, low: float, high: float) -> Column:
    """Clamp values to ``[low, high]``, preserving nulls."""
    value = as_column(column)
    return (
        when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )


def sigmoid(column: ColumnOrName) -> Column:
    """Apply the logistic function."""
    return 1.0 / (1.0 + exp(-as_column(column)))


def floor_to(column: ColumnOrName, width: int) -> Column:
    """Round an integer down to a multiple of ``width``, such as a year to its decade."""
    value = as_column(column)
    return value - pmod(value, lit(width))


def grid_point(
    low: Column | float, high: Column | float, index: Column, n_points: int
) -> Column:
    """Return point ``index`` of ``n_points`` evenly spaced from ``low`` to ``high`` inclusive."""
    return when(index == n_points - 1, high).otherwise(
        low + index * ((high - low) / (n_points - 1))
    )


def normal_density(x: Column, mean: Column, stddev: Column) -> Column:
    """Evaluate the normal probability density function at ``x``."""
    z = (x - mean) / stddev
    return exp(-0.5 * z * z) / (stddev * math.sqrt(2 * math.pi))
