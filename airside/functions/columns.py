"""Small general-purpose column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    struct,
    try_divide,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return true where none of the columns is null."""
    return all_of(as_column(column).isNotNull() for column in columns)


def is_distinct_from(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Test null-safe inequality, like SQL ``IS DISTINCT FROM``. The result is never null."""
    return ~as_column(left).eqNullSafe(as_column(right))


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide without rounding, returning null where the denominator is 0.

    Both operands are cast to double because decimal division limits the result to a fixed scale.
    """
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def share(condition: Column) -> Column:
    """Aggregate to the fraction (0 to 1) of rows where ``condition`` is true, ignoring nulls."""
    return avg(condition.cast("double"))


def floor_div(value: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full ``bigint`` range."""
    value, divisor = as_column(value), lit(divisor)
    return call_function("div", value, divisor) - (value % divisor < 0).cast("long")


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` so that downstream filters read the column instead of recomputing it.

    Predicate pushdown inlines the definition of every column that a filter references, which
    multiplies the work for expensive or deeply nested expressions. Spark cannot push a filter on a
    generator's output below that generator.
    """
    return explode(array(value))


def nulls_last_sort_key(*names: str) -> Column:
    """Build a struct that sorts by the named columns in ascending order, nulls last."""
    fields = []
    for name in names:
        fields += [isnull(name).alias(f"{name}_is_null"), col(name)]
    return struct(*fields)
