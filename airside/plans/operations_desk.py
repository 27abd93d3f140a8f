"""Routine reports and aggregations for the operations desk."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    greatest,
    hour,
    isnull,
    least,
    lit,
    when,
)

from airside.analytics.assignments import task_assignments
from airside.analytics.flights import (
    FLIGHT_KEY,
    FLIGHT_NATURAL_KEY,
    initial_state,
    latest_changes,
    with_audit_defaults,
    with_operating_date,
)
from airside.analytics.staffing import with_time_buckets
from airside.functions.columns import is_distinct_from, zero_if_null, all_not_null
from airside.functions.times import add_minutes, date_of, hour_slot, minutes_between
from airside.operators.history import CHANGE_ORDER_COLUMNS
from airside.operators.loading import conform_to_schema
from airside.operators.rows import union_all
from airside.operators.windows import previous, with_window_measures
from airside.sources.literals import TERMINAL_NAMES, terminals
from airside.sources.raw import SCHEMAS, Sources
from airside.sources.tables import FLIGHTS, TERMINALS


def source_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows in each source table as a sanity check on incoming data."""
    sources = Sources(spark, source_dir)
    return union_all(
        sources.read(name).agg(
            lit(name).alias("table_name"), count("*").alias("row_count")
        )
        for name in SCHEMAS
    )


def flight_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform flights to the mart's flat schema without reading array columns or bag totals."""
    return conform_to_schema(Sources(spark, source_dir).read("flights"), FLIGHTS)


def flight_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each flight's route and scheduled ground time in minutes."""
    return with_operating_date(Sources(spark, source_dir).read("flights")).select(
        *FLIGHT_KEY,
        *FLIGHT_NATURAL_KEY,
        concat("origin", lit("-"), "destination").alias("route"),
        minutes_between("sta", "std").alias("planned_ground_min"),
    )


def departure_timetable(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all flights sorted by scheduled departure time, nulls last."""
    flights = Sources(spark, source_dir).read("flights")
    timetable = flights.select(
        "std", *FLIGHT_KEY, "flight_number", "destination", "terminal_code"
    )
    return timetable.orderBy(asc_nulls_last("std"), *FLIGHT_KEY)


def schedule_as_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert the schedule to initial change feed inserts with this run's timestamp and user."""
    inserts = with_audit_defaults(
        initial_state(Sources(spark, source_dir).read("flights"))
    )
    return inserts.select(
        *FLIGHT_KEY,
        *FLIGHT_NATURAL_KEY,
        "etd",
        "status_code",
        "change_ts",
        "changed_by",
    )


def terminal_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count flights per terminal, returning 0 for terminals with no flights."""
    flight_counts = (
        Sources(spark, source_dir).read("flights").groupBy("terminal_code").count()
    )
    return (
        terminals(spark)
        .join(flight_counts, "terminal_code", "left")
        .select(*TERMINALS.columns, zero_if_null("count").alias("flights"))
    )


def flights_at_unknown_terminals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return flights with an unrecognized terminal code. Null codes are excluded."""
    is_known = col("terminal_code").isin(*TERMINAL_NAMES)
    flights = Sources(spark, source_dir).read("flights")
    return flights.filter(~is_known).select(
        *FLIGHT_KEY, "flight_number", "terminal_code", "stand"
    )


def runway_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per actual arrival and one per actual departure."""
    flights = Sources(spark, source_dir).read("flights")
    return union_all(
        flights.filter(all_not_null(time_col)).select(
            *FLIGHT_KEY,
            lit(movement).alias("movement"),
            col(time_col).alias("movement_time"),
        )
        for movement, time_col in (("ARRIVAL", "ata"), ("DEPARTURE", "atd"))
    )


def hourly_departures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count scheduled departures and sum their bags by date and hour."""
    departures = Sources(spark, source_dir).read("flights").filter(all_not_null("std"))
    return departures.groupBy(
        date_of("std").alias("ops_date"), hour("std").alias("hour")
    ).agg(count("*").alias("departures"), F.sum("total_bags").alias("bags"))


def flight_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute signed arrival and departure delays and minutes recovered on the ground per flight."""
    arrival_delay = minutes_between("sta", "ata")
    departure_delay = minutes_between("std", "atd")
    flights = Sources(spark, source_dir).read("flights")
    return flights.select(
        *FLIGHT_KEY,
        arrival_delay.alias("arrival_delay_min"),
        departure_delay.alias("departure_delay_min"),
        (arrival_delay - departure_delay).alias("recovered_min"),
    )


def announced_departures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each flight's ETD as its scheduled departure plus all airline-reported delays."""
    delays = col("updates.delay_min")
    total_delay = aggregate(
        delays, lit(0).cast("long"), lambda acc, delay: acc + zero_if_null(delay)
    )
    flights = Sources(spark, source_dir).read("flights")
    return flights.select(
        *FLIGHT_KEY, "std", zero_if_null(total_delay).alias("delay_min")
    ).withColumn("announced_etd", add_minutes("std", "delay_min"))


def best_known_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest arrival and departure times for each non-deleted flight.

    Uses the actual time, falling back to the estimated and then the scheduled time.
    """
    arrival_cols = ("ata", "eta", "sta")
    departure_cols = ("atd", "etd", "std")
    changes = Sources(spark, source_dir).read("flight_changes")
    return latest_changes(changes, *arrival_cols, *departure_cols).select(
        *FLIGHT_KEY,
        coalesce(*arrival_cols).alias("arrival"),
        coalesce(*departure_cols).alias("departure"),
    )


def off_schedule_estimates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return distinct changes whose ETD differs from the schedule, including withdrawn ETDs."""
    changes = Sources(spark, source_dir).read("flight_changes")
    off_schedule = changes.filter(is_distinct_from("etd", "std"))
    return off_schedule.select("change_seq", *FLIGHT_KEY, "std", "etd").distinct()


def estimate_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return changes that updated or cleared an ETD, with the prior value and delta in minutes."""
    changes = Sources(spark, source_dir).read("flight_changes")
    measures = {"previous_etd": previous("etd")}
    return (
        with_window_measures(
            changes, FLIGHT_KEY, CHANGE_ORDER_COLUMNS, measures, drop_repeats=True
        )
        .filter(all_not_null("previous_etd") & is_distinct_from("etd", "previous_etd"))
        .select(*FLIGHT_KEY, *CHANGE_ORDER_COLUMNS, "etd", "previous_etd")
        .withColumn("move_min", minutes_between("previous_etd", "etd"))
    )


def hourly_milestones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count turnaround milestones by hour and workgroup."""
    events = Sources(spark, source_dir).read("turnaround_events")
    return events.groupBy(hour_slot("event_time").alias("hour_slot"), "workgroup").agg(
        count("*").alias("milestones")
    )


def tasks_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each task with the date and hour buckets used in the staffing gap calculation."""
    tasks = Sources(spark, source_dir).read("flight_task_requirements")
    return with_time_buckets(tasks, "start_time")


def task_sheet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich tasks with flight number and stand, dropping tasks with no matching flight."""
    sources = Sources(spark, source_dir)
    return (
        sources.read("flight_task_requirements")
        .join(sources.read("flights"), list(FLIGHT_KEY))
        .select(
            "req_id", "flight_number", "stand", "role", "start_time", "required_staff"
        )
    )


def crew_by_flight_and_role(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return required staff and distinct staff assigned at any time, per flight and role."""
    sources = Sources(spark, source_dir)
    group_keys = [*FLIGHT_NATURAL_KEY, "role"]
    required = (
        sources.read("flight_task_requirements")
        .join(with_operating_date(sources.read("flights")), list(FLIGHT_KEY))
        .groupBy(*group_keys)
        .agg(F.sum("required_staff").alias("required_staff"))
    )
    assigned = (
        task_assignments(sources.read("rosters"))
        .groupBy(*group_keys)
        .agg(count_distinct("staff_id").alias("assigned_staff"))
    )
    return required.join(assigned, group_keys, "left").fillna(0, ["assigned_staff"])


def assignments_within_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clip each assignment to its shift boundaries.

    A null start or end defaults to the shift's. Both are null if the clipped interval is empty.
    """
    rosters = Sources(spark, source_dir).read("rosters")
    start = greatest("assigned_start", "shift_start")
    end = least("assigned_end", "shift_end")
    overlaps_shift = coalesce(start < end, lit(True))
    return task_assignments(rosters, "shift_start", "shift_end").select(
        "roster_id",
        "position",
        "staff_id",
        when(overlaps_shift, start).alias("works_from"),
        when(overlaps_shift, end).alias("works_until"),
    )


def terminal_headcount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count distinct rostered staff by terminal and role."""
    rosters = Sources(spark, source_dir).read("rosters")
    return rosters.groupBy("terminal", "role").agg(
        count_distinct("staff_id").alias("people")
    )


def daily_scan_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count baggage scans per day, including duplicates."""
    scans = Sources(spark, source_dir).read("baggage_scans")
    return scans.groupBy(date_of("scan_time").alias("scan_date")).agg(
        count("*").alias("scans")
    )


def reader_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the scan count, failed read count and latest failure time for each tag reader."""
    is_failed_read = isnull("bag_tag")
    scans = Sources(spark, source_dir).read("baggage_scans")
    return scans.groupBy("location").agg(
        count("*").alias("scans"),
        count_if(is_failed_read).alias("unread_scans"),
        F.max(when(is_failed_read, col("scan_time"))).alias("last_unread_time"),
    )


def transfer_reloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return scans of transfer bags being loaded onto their connecting flights."""
    is_reload = (col("scan_type") == "ONLOAD_TRANS") & col("is_transfer")
    scans = Sources(spark, source_dir).read("baggage_scans")
    return scans.filter(is_reload).select(
        *FLIGHT_KEY, "bag_tag", "scan_time", "location"
    )
