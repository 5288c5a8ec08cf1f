"""Conditional expressions and defaults with explicit null handling."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column | str) -> Column:
    """Return ``condition`` with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Returns false for empty input."""
    return reduce(or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Returns true for empty input."""
    return reduce(and_, conditions, F.lit(True))


def coalesce_zero(column: Column | str) -> Column:
    """Replace null with zero, preserving the column's numeric type."""
    return F.coalesce(column, F.lit(0).cast("tinyint"))


def fill_nulls_with_zero(*col_names: str) -> list[Column]:
    """Return the named columns with nulls replaced by zero, for use after an outer join."""
    return [coalesce_zero(col_name).alias(col_name) for col_name in col_names]


def first_matching_name(
    otherwise: Column | str | None = None, /, **conditions: Column
) -> Column:
    """Return the name of the first true condition, or ``otherwise`` if none match. Null is treated as false."""
    (name, condition), *rest = conditions.items()
    case_expr = F.when(condition, name)
    for name, condition in rest:
        case_expr = case_expr.when(condition, name)
    return case_expr.otherwise(otherwise)


def matching_names(**conditions: Column) -> Column:
    """Return an array with the names of all true conditions."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it multiple times."""
    return F.get(F.transform(F.array(value), func), 0)
