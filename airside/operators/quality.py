"""Data quality checks that report violations of database-style constraints."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    rtrim,
    struct,
)

from airside.functions.columns import ColumnOrName, as_column, all_not_null
from airside.operators.rows import union_all
from airside.sources.spec import Field, TableSpec

TOLERANCE = 1e-6


class DataQualityError(ValueError):
    """Raised when rows violate an enforced data quality rule."""


def assert_no_violations(violations: DataFrame, rule: str) -> None:
    """Raise :class:`DataQualityError` with sample rows if ``violations`` is not empty."""
    examples = violations.take(5)
    if examples:
        raise DataQualityError(
            f"{rule}; for example {[row.asDict() for row in examples]}"
        )


def count_violations(
    rows: DataFrame, violation_conditions: Mapping[str, Column]
) -> DataFrame:
    """Return ``(column_name, rows_checked, violations)`` for each named condition, in one scan."""
    counts = [
        count_if(condition).alias(name)
        for name, condition in violation_conditions.items()
    ]
    return (
        rows.agg(count("*").alias("rows_checked"), *counts)
        .unpivot(
            "rows_checked", list(violation_conditions), "column_name", "violations"
        )
        .select("column_name", "rows_checked", "violations")
    )


def count_nulls(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls per column in one scan, returning ``(column_name, rows_checked, violations)``."""
    return count_violations(rows, {name: isnull(name) for name in columns})


def _exceeds_limit(field: Field) -> Column:
    value = col(field.name)
    if field.max_length is not None:
        # As with SQL VARCHAR, trailing spaces beyond the limit are allowed.
        return length(rtrim(value)) > field.max_length
    return value.isNotNull() & value.try_cast(field.must_fit or field.type).isNull()


def count_domain_violations(rows: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Count values that exceed their field's maximum length or type range.

    Return ``(column_name, rows_checked, violations)`` for each field.
    """
    return count_violations(
        rows, {field.name: _exceeds_limit(field) for field in fields}
    )


def find_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count ``n``. Keys containing a null are ignored."""
    return (
        rows.filter(all_not_null(*key))
        .groupBy(*key)
        .agg(count("*").alias("n"))
        .filter("n > 1")
    )


def find_orphan_keys(
    child: DataFrame, parent: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return non-null foreign keys missing from ``parent``, with their ``orphan_rows`` count.

    Aggregating first leaves one row per key, so hot keys cannot skew the join.
    """
    key_counts = (
        child.filter(all_not_null(*on))
        .groupBy(*on)
        .agg(count("*").alias("orphan_rows"))
    )
    return key_counts.join(parent.select(*on), list(on), "left_anti")


def enforce(rows: DataFrame, spec: TableSpec) -> None:
    """Raise :class:`DataQualityError` if ``rows`` violate a column or unique key constraint."""
    constrained_fields = [
        field for field in spec.fields if field.max_length or field.must_fit
    ]
    if spec.required_columns:
        null_counts = count_nulls(rows, spec.required_columns)
        assert_no_violations(
            null_counts.filter("violations > 0"), f"{spec.name} lacks required values"
        )
    if constrained_fields:
        violation_counts = count_domain_violations(rows, constrained_fields)
        assert_no_violations(
            violation_counts.filter("violations > 0"),
            f"{spec.name} has values beyond their limits",
        )
    for key in spec.unique_keys:
        assert_no_violations(
            find_duplicate_keys(rows, key), f"{spec.name} repeats a unique key"
        )


def build_health_report(
    metrics: Sequence[DataFrame],
    checks: Mapping[str, tuple[ColumnOrName, ColumnOrName]],
) -> DataFrame:
    """Reconcile expected and actual metrics, returning ``(check_name, expected, actual, ok)``.

    Each DataFrame in ``metrics`` has at most one row. Each check gives its expected and actual
    values as metric column names or expressions. A missing value fails the check.
    """
    combined_metrics = union_all(metrics)
    check_structs = [
        struct(
            lit(name).alias("check_name"),
            as_column(expected).cast("double").alias("expected"),
            as_column(actual).cast("double").alias("actual"),
        )
        for name, (expected, actual) in checks.items()
    ]
    within_tolerance = F.abs(col("actual") - col("expected")) < TOLERANCE
    return (
        combined_metrics.agg(
            *(F.max(name).alias(name) for name in combined_metrics.columns)
        )
        .select(inline(array(*check_structs)))
        .withColumn("ok", coalesce(within_tolerance, lit(False)))
    )
