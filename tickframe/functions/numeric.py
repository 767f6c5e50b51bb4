"""Arithmetic helpers that return null for undefined results instead of NaN, infinity or errors."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    greatest,
    isnotnull,
    lit,
    nanvl,
    stddev_pop,
    try_divide,
    when,
)

# Relative differences within this tolerance are treated as floating-point rounding error.
ROUNDING_TOLERANCE = 1e-12


def finite(value: Column) -> Column:
    """Return ``value``, or null if it is NaN or infinite."""
    # Modulo infinity preserves finite values and yields NaN otherwise. Unlike a CASE, it references
    # the value only once, which matters because Spark evaluates a window function per reference.
    return nanvl(value % math.inf, lit(None))


def nan_to_null(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in every double column."""

    def build_select_expr(name: str, dtype: str) -> str:
        column = "`" + name.replace("`", "``") + "`"
        if dtype != "double":
            return column
        return f"if(abs({column}) < double('inf'), {column}, NULL) AS {column}"

    return rows.selectExpr(
        *[build_select_expr(name, dtype) for name, dtype in rows.dtypes]
    )


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all the given columns are non-null."""
    return reduce(and_, map(isnotnull, columns))


def drop_incomplete(rows: DataFrame) -> DataFrame:
    """Drop rows with a null in any column.

    ``dropna`` builds a single predicate over all columns, and the optimizer derives a variant of it
    for every subset of the aliased columns. On a wide DataFrame, that runs out of memory.
    """
    return rows.filter(all_not_null(rows.columns))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or null if it is undefined."""
    return finite(try_divide(numerator, denominator))


def percent_of(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``."""
    return finite(try_divide(part, total) * 100)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous`` to ``current``."""
    return finite((try_divide(current, previous) - 1) * 100)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def exceeds(value: Column, bound: Column, tolerance: float) -> Column:
    """Check whether ``value`` exceeds ``bound`` by more than a relative ``tolerance``."""
    return value - bound > greatest(F.abs(value), F.abs(bound)) * tolerance


def polynomial(x: Column, coefficients: Sequence[float]) -> Column:
    """Evaluate a polynomial at ``x``, with coefficients in ascending order of degree."""
    result = lit(coefficients[-1])
    for coefficient in reversed(coefficients[:-1]):
        result = result * x + coefficient
    return result


def is_non_constant(
    value: Column | str,
    window: WindowSpec | None = None,
    tolerance: float = ROUNDING_TOLERANCE,
) -> Column:
    """Aggregate function: check whether values vary within a group, or over ``window`` if given."""
    high, low = F.max(value), F.min(value)
    if window is not None:
        high, low = high.over(window), low.over(window)
    return exceeds(high, low, tolerance)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Aggregate function: compute the Pearson correlation of two columns with matching null rows.

    Returns null for a constant column, whereas the built-in ``corr`` fails in ANSI mode.
    """
    correlation = safe_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(is_non_constant(x) & is_non_constant(y), clamp(correlation, -1.0, 1.0))
