"""Build and maintain slowly changing dimension (SCD) Type 2 history from a change feed.

A feed contains the full row after each insert or update, with ``change_ts`` (the event time) and
``change_seq`` (which identifies the change and breaks timestamp ties). Changes may arrive out of
order or be duplicated. A history has one version per change, valid from its own timestamp
(inclusive) to that of the next (exclusive); the current version has a null ``valid_to``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, when

from airside.functions.columns import is_distinct_from
from airside.operators.joins import skew_safe_join
from airside.operators.quality import count_violations
from airside.operators.windows import following, previous, with_window_measures

CHANGE_ORDER_COLUMNS = ("change_ts", "change_seq")
INSERT_REASON = "INSERT"
UNTRACKED_CHANGE_REASON = "OTHER_UPDATE"
KEPT = "KEPT"

_FEED_TO_HISTORY_COLUMNS = {"change_ts": "valid_from", "change_seq": "history_id"}
_HISTORY_TO_FEED_COLUMNS = {
    history: feed for feed, history in _FEED_TO_HISTORY_COLUMNS.items()
}


def build_history(
    feed: DataFrame, key: Sequence[str], reasons: Mapping[str, str]
) -> DataFrame:
    """Build a history with one version per distinct change, including no-op updates.

    ``reasons`` maps tracked columns to labels, in priority order. A version's ``change_reason``
    is the label of the first tracked column that differs from the previous version.
    """
    lag_columns = {
        f"_previous_{name}": previous(name) for name in ("change_seq", *reasons)
    }
    versions = with_window_measures(
        feed,
        key,
        CHANGE_ORDER_COLUMNS,
        {"valid_to": following("change_ts"), **lag_columns},
        drop_repeats=True,
    )
    reason = when(isnull("_previous_change_seq"), INSERT_REASON)
    for name, label in reasons.items():
        reason = reason.when(is_distinct_from(name, f"_previous_{name}"), label)
    return (
        versions.withColumn("change_reason", reason.otherwise(UNTRACKED_CHANGE_REASON))
        .drop(*lag_columns)
        .withColumnsRenamed(_FEED_TO_HISTORY_COLUMNS)
    )


def _mark_affected_versions(
    history: DataFrame, feed: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Add each key's earliest change time in ``feed`` to the history as ``_since``.

    Return the joined history and a predicate for versions that are open or end at or after it.
    """
    earliest_changes = feed.groupBy(*key).agg(F.min("change_ts").alias("_since"))
    is_affected = expr(
        "_since IS NOT NULL AND (valid_to IS NULL OR valid_to >= _since)"
    )
    return skew_safe_join(history, earliest_changes, key), is_affected


def get_affected_versions(
    history: DataFrame, feed: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return versions that are open or end at or after their key's earliest change in ``feed``."""
    marked_history, is_affected = _mark_affected_versions(history, feed, key)
    return marked_history.filter(is_affected).drop("_since")


def merge_history(
    history: DataFrame, feed: DataFrame, key: Sequence[str], reasons: Mapping[str, str]
) -> DataFrame:
    """Merge new changes into a history, giving the same result as a full rebuild.

    Changes already in the history are ignored, so the merge is idempotent. Only the versions from
    :func:`get_affected_versions` are re-sorted; ``history`` may be any subset that includes them.
    """
    history_columns = history.columns
    earliest_change_ts = col("_since")
    history, is_affected = _mark_affected_versions(history, feed, key)

    # Preserve the change reason of the version in effect before the first new change. Its
    # predecessor is unchanged but is not replayed, so the reason cannot be recomputed here.
    replayed = (
        history.filter(is_affected)
        .withColumn(
            "_kept_reason",
            when(col("valid_from") < earliest_change_ts, col("change_reason")),
        )
        .drop("_since", "valid_to", "change_reason")
        .withColumnsRenamed(_HISTORY_TO_FEED_COLUMNS)
    )
    rebuilt = build_history(
        replayed.unionByName(feed, allowMissingColumns=True), key, reasons
    )
    rebuilt = rebuilt.withColumn(
        "change_reason", coalesce("_kept_reason", "change_reason")
    )
    return (
        history.filter(~is_affected)
        .select(*history_columns)
        .union(rebuilt.select(*history_columns))
    )


def classify_merge_actions(
    before: DataFrame, after: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add a ``merge_action`` of ADDED, CHANGED or KEPT to each version in ``after``.

    A version is CHANGED if its ``valid_to`` or ``change_reason`` differs from ``before``.
    """
    compared_fields = struct("valid_to", "change_reason")
    existing = before.select(*key, "history_id", compared_fields.alias("_stored"))
    action = (
        when(isnull("_stored"), "ADDED")
        .when(is_distinct_from("_stored", compared_fields), "CHANGED")
        .otherwise(KEPT)
    )
    return after.join(existing, [*key, "history_id"], "left").select(
        *after.columns, action.alias("merge_action")
    )


def is_valid_at(timestamp: Column) -> Column:
    """Return a predicate that matches the versions valid at ``timestamp``."""
    return (col("valid_from") <= timestamp) & (
        isnull("valid_to") | (col("valid_to") > timestamp)
    )


def count_history_violations(history: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``(rule, versions_checked, violations)`` for each history integrity rule.

    Together the rules ensure that each key has exactly one valid version at any time from its
    insert onwards.
    """
    versions = with_window_measures(
        history,
        key,
        ["valid_from", "history_id"],
        {"_previous_id": previous("history_id"), "_next_from": following("valid_from")},
    )
    violation_conditions = {
        "only the first version is an insert": (
            isnull("_previous_id")
            == is_distinct_from("change_reason", lit(INSERT_REASON))
        ),
        "no version is stored twice": col("_previous_id") == col("history_id"),
        "a version ends where the next begins": col("valid_to") != col("_next_from"),
        "only the last version is open": isnull("valid_to") != isnull("_next_from"),
    }
    return count_violations(versions, violation_conditions).toDF(
        "rule", "versions_checked", "violations"
    )
