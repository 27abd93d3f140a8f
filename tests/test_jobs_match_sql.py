"""Compare job results with their reference SQL and check their plans for slow operators."""

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from airside.operators.slices import MIN_ROWS_SETTING
from airside.plans import (
    baggage,
    baggage_sql,
    build,
    build_sql,
    flights,
    flights_sql,
    ground,
    ground_sql,
    lifecycle,
    lifecycle_sql,
    live,
    live_sql,
    loads,
    loads_sql,
    operations_desk,
    operations_desk_sql,
    procurement,
    procurement_desk,
    procurement_desk_sql,
    procurement_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    stability,
    stability_sql,
    staffing,
    staffing_sql,
)
from airside.streaming import baggage as bag_streams
from airside.streaming import baggage_sql as bag_streams_sql
from airside.streaming import flights as flight_streams
from airside.streaming import flights_sql as flight_streams_sql
from airside.streaming import ground as ground_streams
from airside.streaming import ground_sql as ground_streams_sql
from tests.support import assert_same_rows, get_physical_plan, run_sql, settings

SQL_BY_JOB = {
    flights.flight_live_state: flights_sql.LIVE_FLIGHTS_WITHOUT_TIMESTAMPS,
    flights.apply_flight_updates: flights_sql.FLIGHT_UPDATES_WITHOUT_TIMESTAMPS,
    live.update_live_flights: live_sql.UPDATED_FLIGHTS_WITHOUT_TIMESTAMPS,
    reports.load_to_report: reports_sql.LOADED_ROW_METRICS,
    lifecycle.derive_lcc_scenarios: lifecycle_sql.DERIVED_SCENARIOS,
    flights.lookup_flight_history: flights_sql.FIRST_AND_LAST_CHANGED_FLIGHTS,
    flights.classify_changes: flights_sql.CLASSIFIED_CHANGES,
    flights.scd2_history: flights_sql.FLIGHT_HISTORY,
    flights.scd2_merge: flights_sql.MERGED_HISTORY,
    flights.audit_flight_history: flights_sql.EXPECTED_HISTORY_VIOLATIONS,
    flights.change_reason_summary: flights_sql.CHANGE_REASON_SUMMARY,
    flights.history_as_of: flights_sql.STATE_AT_TASK_START,
    flights.open_flights_board: flights_sql.OPEN_FLIGHTS_BOARD,
    flights.etd_net_shift: flights_sql.ETD_NET_SHIFT,
    flights.etd_estimate_error: flights_sql.ETD_ESTIMATE_ERROR,
    flights.time_in_status: flights_sql.TIME_IN_STATUS,
    flights.feed_lateness: flights_sql.FEED_LATENESS,
    stability.etd_change_metrics: stability_sql.ETD_CHANGE_METRICS,
    stability.flight_stability: stability_sql.FLIGHT_STABILITY,
    stability.rescore_stored_history: stability_sql.FLIGHT_STABILITY,
    stability.airline_scorecard: stability_sql.AIRLINE_SCORECARD,
    stability.flight_stability_ranking: stability_sql.STABILITY_RANKING,
    stability.least_stable_flights_daily: stability_sql.LEAST_STABLE_DAILY,
    stability.airline_stability_trend: stability_sql.AIRLINE_TREND,
    stability.build_flight_stability_mart: stability_sql.STABILITY_FROM_MESSAGES,
    ground.turnaround_stats: ground_sql.TURNAROUND_STATS,
    ground.turnaround_timeline: ground_sql.TURNAROUND_TIMELINE,
    ground.turnaround_phases_by_punctuality: ground_sql.PHASES_BY_PUNCTUALITY,
    ground.departure_punctuality: ground_sql.DEPARTURE_PUNCTUALITY,
    ground.stand_conflicts: ground_sql.STAND_CONFLICTS,
    ground.flight_operations_summary: ground_sql.FLIGHT_OPERATIONS_SUMMARY,
    ground.airline_weekly_review: ground_sql.AIRLINE_WEEKLY_REVIEW,
    staffing.staffing_demand: staffing_sql.STAFFING_DEMAND,
    staffing.staffing_supply: staffing_sql.STAFFING_SUPPLY,
    staffing.staffing_gap: staffing_sql.STAFFING_GAP,
    staffing.staffing_status: staffing_sql.STAFFING_STATUS,
    staffing.staffing_coverage: staffing_sql.STAFFING_COVERAGE,
    staffing.understaffed_periods: staffing_sql.UNDERSTAFFED_PERIODS,
    staffing.peak_staff_demand: staffing_sql.PEAK_STAFF_DEMAND,
    staffing.short_rests: staffing_sql.SHORT_RESTS,
    staffing.assignment_conflicts: staffing_sql.ASSIGNMENT_CONFLICTS,
    staffing.double_booking_clusters: staffing_sql.DOUBLE_BOOKING_CLUSTERS,
    staffing.requirement_fulfilment: staffing_sql.REQUIREMENT_FULFILMENT,
    staffing.staff_utilization: staffing_sql.STAFF_UTILIZATION,
    staffing.write_staffing_tables: staffing_sql.STORED_STAFFING_ROWS,
    baggage.baggage_dwell: baggage_sql.TRANSFER_DWELL,
    baggage.baggage_mishandling: baggage_sql.MISHANDLING_RATES,
    baggage.bag_count_reconciliation: baggage_sql.BAG_COUNT_RECONCILIATION,
    baggage.incident_resolution: baggage_sql.INCIDENT_RESOLUTION,
    baggage.incident_last_scan: baggage_sql.INCIDENT_LAST_SCAN,
    baggage.scans_by_flight_status: baggage_sql.SCANS_BY_FLIGHT_STATUS,
    baggage.bag_route_transitions: baggage_sql.ROUTE_TRANSITIONS,
    baggage.frequent_bag_tags: baggage_sql.FREQUENT_TAGS,
    baggage.store_scans_by_tag: baggage_sql.ALL_SCANS,
    procurement.part_reliability: procurement_sql.PART_RELIABILITY,
    procurement.rolling_part_reliability: procurement_sql.ROLLING_RELIABILITY,
    procurement.annual_interruptions: procurement_sql.ANNUAL_INTERRUPTIONS,
    procurement.avg_contract_price: procurement_sql.MEAN_CONTRACT_PRICES,
    procurement.maintenance_cost_per_hour: procurement_sql.MAINTENANCE_COST_PER_HOUR,
    procurement.part_cost_of_ownership: procurement_sql.COST_OF_OWNERSHIP,
    procurement.supplier_performance: procurement_sql.SUPPLIER_PERFORMANCE,
    procurement.store_supplier_performance: procurement_sql.SUPPLIER_PERFORMANCE,
    procurement.supplier_concentration: procurement_sql.SUPPLIER_CONCENTRATION,
    procurement.price_period_faults: procurement_sql.PRICE_PERIOD_VIOLATIONS,
    procurement.effective_contract_price: procurement_sql.EFFECTIVE_CONTRACT_PRICES,
    procurement.contract_price_leakage: procurement_sql.PRICE_LEAKAGE,
    procurement.open_order_backlog: procurement_sql.OPEN_ORDER_BACKLOG,
    procurement.fit_price_escalation: procurement_sql.PRICE_ESCALATION,
    lifecycle.lcc_cashflows: lifecycle_sql.CASH_FLOWS,
    lifecycle.lcc_npv: lifecycle_sql.NET_PRESENT_VALUES,
    lifecycle.lcc_report: lifecycle_sql.COST_REPORT,
    lifecycle.store_lcc_report: lifecycle_sql.COST_REPORT,
    lifecycle.lcc_discounted_schedule: lifecycle_sql.DISCOUNTED_SCHEDULE,
    lifecycle.lcc_cost_profile: lifecycle_sql.COST_PROFILE,
    lifecycle.lcc_npv_delta: lifecycle_sql.NPV_DELTA,
    lifecycle.lcc_from_observed_reliability: lifecycle_sql.NPV_WITH_OBSERVED_RELIABILITY,
    lifecycle.lcc_from_fitted_escalation: lifecycle_sql.NPV_WITH_FITTED_ESCALATION,
    lifecycle.cheapest_supplier_option: lifecycle_sql.CHEAPEST_OPTIONS,
    lifecycle.lcc_sensitivity: lifecycle_sql.SENSITIVITY,
    loads.load_airport_operations: loads_sql.OPERATIONS_LOAD_COUNTS,
    loads.load_airlines_and_terminals: loads_sql.SCHEDULED_AIRLINES,
    loads.load_procurement_tables: loads_sql.PROCUREMENT_LOAD_COUNTS,
    loads.load_with_key_lookup: loads_sql.MILESTONES_WITHOUT_IDS,
    loads.insert_if_absent: loads_sql.USAGE_AFTER_TWO_BATCHES,
    loads.assign_surrogate_keys: loads_sql.NUMBERED_SCANS,
    quality.check_not_null: quality_sql.NULL_COUNTS,
    quality.check_unique: quality_sql.DUPLICATE_KEYS,
    quality.check_foreign_keys: quality_sql.ORPHAN_KEYS,
    quality.check_domains: quality_sql.DOMAIN_VIOLATION_COUNTS,
    quality.health_checks: quality_sql.HEALTH_CHECKS,
    build.build_mart: build_sql.CONTROL_TOTALS,
    flight_streams.stream_flight_history: flights_sql.FLIGHT_HISTORY,
    flight_streams.stream_live_flights: flight_streams_sql.LIVE_FLIGHTS,
    flight_streams.stream_airline_scorecard: stability_sql.AIRLINE_SCORECARD,
    ground_streams.stream_turnaround_progress: ground_streams_sql.TURNAROUND_PROGRESS,
    ground_streams.stream_staffing_gap: ground_streams_sql.HOURLY_STAFFING_GAP,
    bag_streams.stream_scan_throughput: bag_streams_sql.SCAN_THROUGHPUT,
    bag_streams.stream_transfer_alerts: bag_streams_sql.TRANSFER_ALERTS,
    bag_streams.stream_bag_journeys: bag_streams_sql.BAG_JOURNEYS,
    operations_desk.flight_schedule: operations_desk_sql.FLIGHT_SCHEDULE,
    operations_desk.terminal_traffic: operations_desk_sql.TERMINAL_TRAFFIC,
    operations_desk.tasks_by_hour: operations_desk_sql.TASKS_WITH_HOURS,
    operations_desk.flight_routes: operations_desk_sql.FLIGHT_ROUTES,
    operations_desk.transfer_reloads: operations_desk_sql.TRANSFER_RELOADS,
    procurement_desk.undelivered_lines: procurement_desk_sql.UNDELIVERED_LINES,
    operations_desk.off_schedule_estimates: operations_desk_sql.OFF_SCHEDULE_ESTIMATES,
    operations_desk.flights_at_unknown_terminals: operations_desk_sql.FLIGHTS_AT_UNKNOWN_TERMINALS,
    procurement_desk.delivery_outcomes: procurement_desk_sql.DELIVERY_OUTCOMES,
    procurement_desk.chapter_reliability: procurement_desk_sql.CHAPTER_RELIABILITY,
    operations_desk.task_sheet: operations_desk_sql.TASK_SHEET,
    procurement_desk.regional_spend: procurement_desk_sql.REGIONAL_SPEND,
    procurement_desk.scenario_price_review: procurement_desk_sql.SCENARIO_PRICE_REVIEW,
    operations_desk.crew_by_flight_and_role: operations_desk_sql.CREW_BY_FLIGHT_AND_ROLE,
    procurement_desk.resolve_scenario_names: procurement_desk_sql.RESOLVED_SCENARIO_NAMES,
    procurement_desk.contract_years: procurement_desk_sql.CONTRACT_YEARS,
    operations_desk.source_row_counts: operations_desk_sql.SOURCE_ROW_COUNTS,
    procurement_desk.fleet_usage_by_month: procurement_desk_sql.FLEET_USAGE_BY_MONTH,
    procurement_desk.supplier_order_ranges: procurement_desk_sql.SUPPLIER_ORDER_RANGES,
    operations_desk.terminal_headcount: operations_desk_sql.TERMINAL_HEADCOUNT,
    operations_desk.reader_quality: operations_desk_sql.READER_QUALITY,
    operations_desk.hourly_departures: operations_desk_sql.HOURLY_DEPARTURES,
    operations_desk.estimate_revisions: operations_desk_sql.ESTIMATE_REVISIONS,
    operations_desk.departure_timetable: operations_desk_sql.DEPARTURE_TIMETABLE,
    procurement_desk.costliest_scenarios: procurement_desk_sql.COSTLIEST_SCENARIOS,
    operations_desk.runway_movements: operations_desk_sql.RUNWAY_MOVEMENTS,
    operations_desk.daily_scan_volume: operations_desk_sql.DAILY_SCAN_VOLUME,
    operations_desk.hourly_milestones: operations_desk_sql.HOURLY_MILESTONES,
    operations_desk.flight_delays: operations_desk_sql.FLIGHT_DELAYS,
    operations_desk.announced_departures: operations_desk_sql.ANNOUNCED_DEPARTURES,
    operations_desk.schedule_as_changes: operations_desk_sql.SCHEDULE_CHANGES_WITHOUT_TIMESTAMPS,
    operations_desk.best_known_times: operations_desk_sql.BEST_KNOWN_TIMES,
    operations_desk.assignments_within_shifts: operations_desk_sql.ASSIGNMENTS_WITHIN_SHIFTS,
    procurement_desk.final_year_prices: procurement_desk_sql.FINAL_YEAR_PRICES,
    procurement_desk.net_contract_prices: procurement_desk_sql.NET_CONTRACT_PRICES,
    procurement_desk.storable_discount_rates: procurement_desk_sql.STORABLE_DISCOUNT_RATES,
    procurement_desk.invoice_amounts: procurement_desk_sql.INVOICE_AMOUNTS,
    procurement_desk.cumulative_failures: procurement_desk_sql.CUMULATIVE_FAILURES,
}

# The reference SQL omits these columns because their values can differ between runs.
RUN_DEPENDENT_COLUMNS = {
    flights.flight_live_state: ["last_update_ts"],
    live.update_live_flights: ["last_update_ts"],
    flights.apply_flight_updates: ["change_ts", "changed_by"],
    operations_desk.schedule_as_changes: ["change_ts", "changed_by"],
    loads.load_with_key_lookup: ["event_id"],
}

# The "tangled" dataset's config forces the code paths that jobs take at cluster scale.
CONFIG_BY_DATASET = {
    "supplied": {},
    "tangled": {MIN_ROWS_SETTING: 1, "spark.sql.autoBroadcastJoinThreshold": -1},
    "empty": {},
}


def assert_no_slow_operators(plan: str) -> None:
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert operator not in plan


class JobRun(NamedTuple):
    rows: pa.Table
    plan: str
    expected: pa.Table


@pytest.fixture(scope="module", params=CONFIG_BY_DATASET)
def runs(request, spark):
    """Yield a future per selected job on one dataset, checking the plan of every Parquet write."""
    source_dir = request.getfixturevalue(request.param)
    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_jobs = {test.callspec.params["job"] for test in module_tests}

    def run_job(job) -> JobRun:
        result_df = job(spark, source_dir)
        return JobRun(
            result_df.toArrow(),
            get_physical_plan(result_df),
            run_sql(source_dir, SQL_BY_JOB[job]),
        )

    def write_with_plan_check(writer: DataFrameWriter, *args, **kwargs) -> None:
        assert_no_slow_operators(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    original_write = DataFrameWriter.parquet
    with (
        settings(spark, CONFIG_BY_DATASET[request.param]),
        patch.object(DataFrameWriter, "parquet", write_with_plan_check),
        ThreadPoolExecutor(max_workers=4) as pool,
    ):
        yield {
            job: pool.submit(run_job, job) for job in SQL_BY_JOB if job in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(runs, job):
    run = runs[job].result()
    run_dependent_columns = RUN_DEPENDENT_COLUMNS.get(job, [])

    assert_same_rows(run.rows.drop_columns(run_dependent_columns), run.expected)
    assert not any(run.rows[column].null_count for column in run_dependent_columns)
    assert_no_slow_operators(run.plan)
