"""Prepare staged batches for loading: defaults, key lookups, validation and deduplication."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, isnull, lit, when

from airside.functions.columns import any_of
from airside.operators.joins import broadcast_if_small, skew_safe_join
from airside.operators.quality import find_orphan_keys
from airside.operators.rows import keep_first_per_key, union_all
from airside.sources.scratch import materialize
from airside.sources.spec import TableSpec


class ValidationResult(NamedTuple):
    """The accepted and rejected rows of a validation step. Rejected rows have a ``reject_reason``."""

    accepted: DataFrame
    rejected: DataFrame


def conform_to_schema(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Select, order and cast a batch's columns to match the table schema.

    Missing columns are filled with their default, or null. Existing nulls are preserved.
    """
    input_columns = set(rows.columns)
    missing_columns = [
        f.name
        for f in spec.fields
        if f.required and not f.default and f.name not in input_columns
    ]
    if missing_columns:
        raise ValueError(f"{spec.name} requires the columns {missing_columns}")
    return rows.selectExpr(
        *(
            f"CAST({f.name if f.name in input_columns else f.default or 'NULL'} AS {f.type}) AS {f.name}"
            for f in spec.fields
        )
    )


def validate_rows(
    rows: DataFrame, reject_rules: Mapping[str, Column]
) -> ValidationResult:
    """Reject rows that match any of ``reject_rules``, listing every match in ``reject_reason``."""
    is_invalid = any_of(reject_rules.values())
    reject_reason = concat_ws(
        "; ", *(when(condition, reason) for reason, condition in reject_rules.items())
    )
    return ValidationResult(
        rows.filter(~coalesce(is_invalid, lit(False))),
        rows.filter(is_invalid).withColumn("reject_reason", reject_reason),
    )


def reject_null_values(rows: DataFrame, columns: Sequence[str]) -> ValidationResult:
    """Reject rows with a null in any of ``columns``."""
    return validate_rows(rows, {f"missing {name}": isnull(name) for name in columns})


def reject_unknown_values(
    rows: DataFrame, unknown_values: Mapping[str, DataFrame]
) -> ValidationResult:
    """Reject rows with a value listed in ``unknown_values``, which maps columns to distinct values."""
    flag_cols = {f"unknown {name}": f"_unknown_{name}" for name in unknown_values}
    for (name, values), flag_col in zip(unknown_values.items(), flag_cols.values()):
        rows = skew_safe_join(
            rows, values.select(name, lit(True).alias(flag_col)), [name]
        )
    result = validate_rows(
        rows, {reason: col(flag_col) for reason, flag_col in flag_cols.items()}
    )
    return ValidationResult(*(df.drop(*flag_cols.values()) for df in result))


def screen_foreign_keys(
    rows: DataFrame, parents: Mapping[str, DataFrame]
) -> ValidationResult:
    """Reject rows with a non-null foreign key that is missing from its parent table.

    Rows are joined to the orphan keys rather than the parent tables. There are usually few enough
    orphan keys to broadcast, which avoids shuffling the full rows.
    """
    orphan_keys = materialize(
        union_all(
            find_orphan_keys(rows, parent, [name]) for name, parent in parents.items()
        )
    )
    return reject_unknown_values(
        rows, dict.fromkeys(parents, broadcast_if_small(orphan_keys))
    )


def resolve_surrogate_key(
    staged: DataFrame, parent: DataFrame, on: Sequence[str], parent_id: str
) -> ValidationResult:
    """Replace a natural key with the parent's surrogate key, emitting one row per matching parent.

    Unmatched rows are rejected; null keys never match.
    """
    key_lookup = parent.select(*on, parent_id)
    unmatched = skew_safe_join(staged, parent.select(*on).distinct(), on, "left_anti")
    return ValidationResult(
        staged.join(key_lookup, list(on)).drop(*on),
        unmatched.withColumn("reject_reason", lit(f"unknown {' and '.join(on)}")),
    )


def get_insertable_rows(
    incoming: DataFrame, existing: DataFrame | None, spec: TableSpec
) -> DataFrame:
    """Return the incoming rows that can be inserted without violating the table's unique keys.

    Existing rows take precedence. The batch is deduplicated by natural key, keeping the lowest
    primary key. Loading is idempotent: once the result is stored, the same batch yields no rows.
    """
    if spec.natural_key:
        (id_col,) = spec.primary_key
        incoming = keep_first_per_key(incoming, spec.natural_key, id_col)
    if existing is not None:
        for key in spec.unique_keys:
            incoming = incoming.join(existing.select(*key), list(key), "left_anti")
    return conform_to_schema(incoming, spec)
