"""Jobs that compare flight staffing demand with rostered staff."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from airside.analytics import assignments, shift_planning, staffing, task_filling
from airside.concurrency import run_concurrently
from airside.operators.rows import union_all
from airside.sources.mart import Mart
from airside.sources.raw import Sources
from airside.sources.spec import Layout


def _read_tasks_and_shifts(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame]:
    sources = Sources(spark, source_dir)
    return sources.read("flight_task_requirements"), sources.read("rosters")


def staffing_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum the required staff by task start hour and role."""
    return staffing.staffing_demand(
        Sources(spark, source_dir).read("flight_task_requirements")
    )


def staffing_supply(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count distinct staff by shift start hour and role, including hours with no tasks."""
    return staffing.staffing_supply(Sources(spark, source_dir).read("rosters"))


def staffing_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute supply minus demand per hour and role, based on shift and task start times."""
    return staffing.staffing_gap(*_read_tasks_and_shifts(spark, source_dir))


def staffing_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify the staffing gap of each hour and role as critical, under, balanced or surplus."""
    gaps = staffing.slot_gaps(*_read_tasks_and_shifts(spark, source_dir))
    return staffing.staffing_status(gaps).select(
        "hour_slot", "role", "staffing_gap", "status"
    )


def staffing_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare required staff with staff on shift for every hour that a task spans."""
    levels = staffing.staffing_levels(*_read_tasks_and_shifts(spark, source_dir))
    return staffing.staffing_coverage(levels)


def understaffed_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the periods of consecutive understaffed hours for each role."""
    levels = staffing.staffing_levels(*_read_tasks_and_shifts(spark, source_dir))
    return staffing.understaffed_periods(levels)


def peak_staff_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the peak concurrent staff demand per role and day."""
    return staffing.peak_demand(
        Sources(spark, source_dir).read("flight_task_requirements")
    )


def plan_shift_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Propose shifts to move, extend or add to cover every hour while keeping added time low."""
    return shift_planning.plan_shift_changes(*_read_tasks_and_shifts(spark, source_dir))


def assign_staff_to_tasks(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write proposed assignments of on-shift staff to tasks, with no double bookings."""
    proposed_assignments = task_filling.fill_tasks(
        *_read_tasks_and_shifts(spark, source_dir)
    )
    return (
        Mart(spark, target_dir)
        .table("proposed_assignments")
        .replace(proposed_assignments)
    )


def short_rests(
    spark: SparkSession, source_dir: str, min_hours: float = staffing.MIN_REST_HOURS
) -> DataFrame:
    """Find shifts that start less than ``min_hours`` after a person's prior shift or overlap it."""
    return staffing.find_rest_violations(
        Sources(spark, source_dir).read("rosters"), min_hours
    )


def assignment_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find pairs of overlapping assignments that book one person on two different flights."""
    return assignments.assignment_conflicts(Sources(spark, source_dir).read("rosters"))


def double_booking_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find connected components of flights linked by double bookings, to be replanned together."""
    return assignments.double_booking_clusters(
        Sources(spark, source_dir).read("rosters")
    )


def requirement_fulfilment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare assigned staff with required staff for each flight task."""
    tasks, shifts = _read_tasks_and_shifts(spark, source_dir)
    flights = Sources(spark, source_dir).read("flights")
    return assignments.requirement_fulfilment(tasks, flights, shifts)


def staff_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each person's weekly rostered time and the fraction spent on flight tasks."""
    return assignments.staff_utilization(Sources(spark, source_dir).read("rosters"))


def write_staffing_tables(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write tasks and shifts with date and hour columns, and return the written rows' keys.

    The tables are named ``<source>_by_hour``. They are partitioned by date and clustered by hour
    and role for efficient lookups.
    """
    sources = Sources(spark, source_dir)
    mart = Mart(spark, target_dir)

    def write_table(table: str, id_col: str, start_col: str) -> DataFrame:
        layout = Layout(
            "ops_date", sort_by=("hour_slot", "role", id_col), clustered=True
        )
        df = staffing.with_time_buckets(sources.read(table), start_col)
        written_df = mart.table(f"{table}_by_hour", layout).replace(df)
        return written_df.select(
            lit(table).alias("table_name"),
            col(id_col).alias("row_id"),
            *staffing.SLOT_KEY,
        )

    steps = [
        lambda: write_table("flight_task_requirements", "req_id", "start_time"),
        lambda: write_table("rosters", "roster_id", "shift_start"),
    ]
    return union_all(run_concurrently(spark, steps))
