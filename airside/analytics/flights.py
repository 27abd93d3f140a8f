"""Live flight state, versioned flight history and point-in-time queries."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    current_user,
    date_add,
    inline,
    isnull,
    lit,
    localtimestamp,
    posexplode,
    struct,
    when,
)

from airside.functions.columns import any_of, zero_if_null, all_not_null
from airside.functions.times import (
    add_minutes,
    date_of,
    start_of_day,
    minutes_between,
    timestamp_literal,
    operating_date,
)
from airside.operators.history import CHANGE_ORDER_COLUMNS, build_history
from airside.operators.joins import as_of_join, skew_safe_join
from airside.operators.loading import (
    ValidationResult,
    conform_to_schema,
    reject_null_values,
)
from airside.operators.rows import keep_last_per_key
from airside.operators.windows import (
    last_before,
    max_before,
    sum_before,
    with_window_measures,
)
from airside.sources.tables import FLIGHT_HISTORY, FLIGHT_STATE_FIELDS, FLIGHTS_LIVE

FLIGHT_KEY = ("flight_id",)
# Natural key used by systems without flight IDs. It is not guaranteed to be unique.
FLIGHT_NATURAL_KEY = ("flight_number", "op_date")
STATE_COLUMNS = tuple(field.name for field in FLIGHT_STATE_FIELDS)

# Maps each tracked column to its change reason, in priority order.
CHANGE_REASONS: Mapping[str, str] = {
    "etd": "ETD_CHANGE",
    "status_code": "STATUS_CHANGE",
    "gate": "GATE_CHANGE",
}
FINAL_STATUSES = ("DEPARTED", "CANCELLED")
LEAD_MINUTES = (30, 60, 180, 360)


def with_operating_date(flights: DataFrame) -> DataFrame:
    """Add ``op_date``, part of the natural key that other systems use to identify a flight."""
    return flights.withColumn("op_date", operating_date())


def filter_scheduled_between(
    flights: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Keep flights due to arrive or depart in the inclusive date range, with predicate pushdown."""
    start = start_of_day(lit(first_date.isoformat()))
    end = start_of_day(date_add(lit(last_date.isoformat()), 1))
    return flights.filter(
        any_of((col(t) >= start) & (col(t) < end) for t in ("std", "sta"))
    )


def initial_state(flights: DataFrame) -> DataFrame:
    """Add each flight's initial live state, with estimates set to scheduled times and no gate."""
    return with_operating_date(flights).withColumns(
        {
            "etd": col("std"),
            "eta": col("sta"),
            "status_code": when(isnull("atd"), "SCHED").otherwise("DEPARTED"),
            "gate": lit(None).cast("string"),
        }
    )


def seed_live_flights(flights: DataFrame) -> ValidationResult:
    """Build the initial live state, rejecting flights with nulls in required columns."""
    required_columns = [field.name for field in FLIGHT_STATE_FIELDS if field.required]
    return reject_null_values(initial_state(flights), required_columns)


def as_inserts(live: DataFrame) -> DataFrame:
    """Convert flights to an insert-only change feed with ``version_no`` 0."""
    return with_audit_defaults(live.select(*STATE_COLUMNS, lit(0).alias("version_no")))


def apply_listed_updates(live: DataFrame) -> DataFrame:
    """Build a change feed from the delay messages in each flight's ``updates`` array.

    ``version_no`` 0 is the input state, and each message adds a row with the resulting state.
    """
    null_message_array = array(
        lit(None).cast(live.schema["updates"].dataType.elementType)
    )
    messages = coalesce(concat(null_message_array, "updates"), null_message_array)
    update_rows = live.select(
        *STATE_COLUMNS, posexplode(messages).alias("version_no", "message")
    )
    return _apply_cumulative_updates(update_rows)


def apply_update_table(
    live: DataFrame, updates: DataFrame, on: Sequence[str] = FLIGHT_KEY
) -> DataFrame:
    """Build a change feed like :func:`apply_listed_updates`, but from a table of messages.

    ``updates`` must contain the join keys ``on``, ``delay_min``, ``status_code`` and a 1-based
    ``version_no`` that orders the messages. A message applies to every flight it matches.
    """
    live = live.select(*STATE_COLUMNS)
    messages = updates.select(
        *on, "version_no", struct("delay_min", "status_code").alias("message")
    )
    initial_versions = live.withColumn("version_no", lit(0))
    return _apply_cumulative_updates(
        initial_versions.unionByName(
            live.join(messages, list(on)), allowMissingColumns=True
        )
    )


def with_audit_defaults(df: DataFrame) -> DataFrame:
    """Set ``change_ts`` and ``changed_by`` to the current time and user."""
    return df.withColumns({"change_ts": localtimestamp(), "changed_by": current_user()})


def _apply_cumulative_updates(update_rows: DataFrame) -> DataFrame:
    """Accumulate delays and forward-fill the latest status, ignoring null message fields."""
    windowed = with_window_measures(
        update_rows,
        FLIGHT_KEY,
        ["version_no"],
        {
            "earlier_delay": sum_before("message.delay_min"),
            "earlier_status": last_before("message.status_code"),
        },
    )
    states = windowed.withColumns(
        {
            "etd": add_minutes(
                "etd", col("earlier_delay") + zero_if_null("message.delay_min")
            ),
            "status_code": coalesce(
                "message.status_code", "earlier_status", "status_code"
            ),
        }
    )
    return with_audit_defaults(states.select(*STATE_COLUMNS, "version_no"))


def flight_history(changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 flight history, with a validity period and change reason per version."""
    return conform_to_schema(
        build_history(changes, FLIGHT_KEY, CHANGE_REASONS), FLIGHT_HISTORY
    )


def current_versions(history: DataFrame) -> DataFrame:
    """Derive the live table from each flight's current version in the history."""
    current = history.filter(isnull("valid_to")).withColumnRenamed(
        "valid_from", "last_update_ts"
    )
    return conform_to_schema(current, FLIGHTS_LIVE)


def latest_changes(changes: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from each flight's latest change."""
    return keep_last_per_key(
        changes.select(*FLIGHT_KEY, *CHANGE_ORDER_COLUMNS, *columns),
        FLIGHT_KEY,
        CHANGE_ORDER_COLUMNS,
    )


def change_reason_summary(history: DataFrame) -> DataFrame:
    """Count changes and distinct flights by date, author and change reason."""
    return history.groupBy(
        date_of("valid_from").alias("change_date"), "changed_by", "change_reason"
    ).agg(count("*").alias("changes"), count_distinct("flight_id").alias("flights"))


def time_in_status(history: DataFrame) -> DataFrame:
    """Compute the mean and maximum of each flight's total time in a status, by airline and status.

    Only closed versions are included, since the current version has no duration yet.
    """
    return (
        history.filter(all_not_null("valid_to"))
        .groupBy(*FLIGHT_KEY, "airline_code", "status_code")
        .agg(F.sum(minutes_between("valid_from", "valid_to")).alias("minutes"))
        .groupBy("airline_code", "status_code")
        .agg(
            count("*").alias("flights"),
            avg("minutes").alias("avg_minutes"),
            F.max("minutes").alias("max_minutes"),
        )
    )


def feed_latency(changes: DataFrame) -> DataFrame:
    """Summarize ingestion lag in minutes and the number of out-of-order changes per author.

    A change is out of order (``overtaken``) if a later change to the same flight arrived first.
    Each one forces a streaming job to correct versions that it has already written.
    """
    change_order = struct(*CHANGE_ORDER_COLUMNS)
    received_changes = with_window_measures(
        changes,
        FLIGHT_KEY,
        ["received_ts", *CHANGE_ORDER_COLUMNS],
        {"newest_known": max_before(change_order)},
        drop_repeats=True,
    )
    lag_minutes = minutes_between("change_ts", "received_ts")
    return received_changes.groupBy("changed_by").agg(
        count("*").alias("changes"),
        count_if(col("newest_known") > change_order).alias("overtaken"),
        avg(lag_minutes).alias("avg_lag_min"),
        F.max(lag_minutes).alias("max_lag_min"),
    )


def join_state_as_of(
    events: DataFrame, time_column: str, changes: DataFrame, *columns: str
) -> DataFrame:
    """Join each distinct event to the version of its flight in effect at ``time_column``.

    Adds ``history_id``, ``valid_from`` and ``columns``, all null if no version was in effect.
    """
    versions = changes.select(
        *FLIGHT_KEY,
        col("change_seq").alias("history_id"),
        col("change_ts").alias("valid_from"),
        *columns,
    )
    return as_of_join(
        events, versions, FLIGHT_KEY, time_column, "valid_from", tie_break="history_id"
    )


def open_flights_board(changes: DataFrame, as_of: datetime) -> DataFrame:
    """Return the departure board at ``as_of``: known flights not yet departed or cancelled."""
    board_columns = (
        "flight_number",
        "airline_code",
        "std",
        "etd",
        "status_code",
        "gate",
    )
    return (
        latest_changes(
            changes.filter(col("change_ts") <= timestamp_literal(as_of)), *board_columns
        )
        .filter(all_not_null("std") & ~col("status_code").isin(*FINAL_STATUSES))
        .select(
            *FLIGHT_KEY,
            *board_columns,
            minutes_between("std", "etd").alias("expected_delay_min"),
        )
    )


def etd_net_shift(changes: DataFrame) -> DataFrame:
    """Compute the signed difference in minutes between each flight's first and last ETD."""
    estimate = when(all_not_null("etd"), struct(*CHANGE_ORDER_COLUMNS, "etd"))
    return (
        changes.groupBy(*FLIGHT_KEY)
        .agg(
            F.min(estimate)["etd"].alias("first_etd"),
            F.max(estimate)["etd"].alias("last_etd"),
        )
        .withColumn("net_etd_shift_min", minutes_between("first_etd", "last_etd"))
    )


def etd_estimate_error(
    changes: DataFrame, lead_minutes: Sequence[int] = LEAD_MINUTES
) -> DataFrame:
    """Compute, per airline, the error of the ETD in effect at each lead time before departure."""
    departed = latest_changes(changes, "airline_code", "atd").filter(
        all_not_null("atd")
    )
    estimates = skew_safe_join(
        changes.select(*FLIGHT_KEY, *CHANGE_ORDER_COLUMNS, "etd"),
        departed.drop(*CHANGE_ORDER_COLUMNS),
        FLIGHT_KEY,
        "inner",
    )
    lead_estimates = []
    for lead in lead_minutes:
        known_at_cutoff = col("change_ts") <= add_minutes("atd", lit(-lead))
        latest_estimate = F.max(
            when(known_at_cutoff, struct(*CHANGE_ORDER_COLUMNS, "etd"))
        )
        lead_estimates.append(
            struct(lit(lead).alias("lead_min"), latest_estimate["etd"].alias("etd"))
        )
    error_minutes = minutes_between("etd", "atd")
    return (
        estimates.groupBy(*FLIGHT_KEY, "airline_code", "atd")
        .agg(array(*lead_estimates).alias("held"))
        .select("airline_code", "atd", inline("held"))
        .filter(all_not_null("etd"))
        .groupBy("airline_code", "lead_min")
        .agg(
            count("*").alias("flights"),
            avg(error_minutes).alias("mean_error_min"),
            avg(F.abs(error_minutes)).alias("mean_abs_error_min"),
        )
    )
