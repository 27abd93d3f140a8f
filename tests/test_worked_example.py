"""End-to-end tests against hand-calculated results for one morning at a hub and one brake unit."""

from datetime import date

import pytest

from airside.analytics import flights as flight_rules
from airside.analytics.stability import flight_stability
from airside.plans import ground, lifecycle, procurement, reports, stability, staffing
from airside.plans.live import LiveFlights
from airside.sources.literals import create_literal_df
from airside.sources.mart import Mart
from airside.sources.raw import Sources
from tests.support import BASE_DATE, at, collect_sorted_tuples, write_sources

# Flight number, scheduled and actual arrival, scheduled and actual departure.
TURNAROUNDS = [
    ("EK202", "05:35", "05:45", "07:45", "07:55"),
    ("EK016", "06:05", "06:02", "08:20", "08:18"),
    ("EK432", "08:45", "08:50", "08:45", "08:50"),
    ("BA108", "09:00", "09:10", "10:10", "10:40"),
    ("QR1019", "07:40", "07:55", "09:10", "09:25"),
    ("SQ495", "08:15", "08:18", "09:30", "09:55"),
]
# Updates for BA108: delay in minutes and status code.
FLIGHT_UPDATES = [(20, "DELAYED"), (10, "BOARDING")]
# Role, start, end and required staff.
TASKS = [
    ("RAMP_AGENT", "05:40", "08:00", 5),
    ("BAGGAGE_AGENT", "05:50", "06:40", 4),
    ("RAMP_AGENT", "06:00", "08:30", 4),
    ("BAGGAGE_AGENT", "06:10", "06:50", 3),
    ("RAMP_AGENT", "09:05", "10:45", 4),
    ("BAGGAGE_AGENT", "09:15", "09:55", 3),
]
# Role, start and end.
SHIFTS = [
    ("RAMP_AGENT", "05:30", "13:30"),
    ("RAMP_AGENT", "06:00", "14:00"),
    ("RAMP_AGENT", "07:30", "15:30"),
    ("BAGGAGE_AGENT", "05:30", "13:30"),
    ("BAGGAGE_AGENT", "06:00", "14:00"),
    ("SUPERVISOR", "05:30", "13:30"),
]
# Supplier, option, unit price, flight hours per failure and yearly escalation in percent.
OFFERS = [
    ("OEM_A", "baseline", 120_000, 6_000, 3),
    ("MRO_X", "aggressive", 90_000, 4_000, 2),
]
SHARED_ASSUMPTIONS = {
    "horizon_years": 10,
    "discount_rate": 0.08,
    "annual_fh": 20_000,
    "interrupt_cost_per_event": 20_000,
}


def approx_to_cent(amount: float):
    return pytest.approx(amount, abs=0.005)


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory) -> str:
    offers = list(enumerate(OFFERS, start=1))
    return write_sources(
        tmp_path_factory.mktemp("example"),
        flights=[
            {
                "flight_id": n,
                "flight_number": flight_number,
                "airline_code": flight_number[:2],
                "origin": "AAA",
                "destination": "BBB",
                **dict(zip(("sta", "ata", "std", "atd"), map(at, times))),
                "updates": FLIGHT_UPDATES if flight_number == "BA108" else None,
            }
            for n, (flight_number, *times) in enumerate(TURNAROUNDS, start=1)
        ],
        flight_task_requirements=[
            {
                "req_id": n,
                "role": role,
                "start_time": at(start),
                "end_time": at(end),
                "required_staff": staff,
            }
            for n, (role, start, end, staff) in enumerate(TASKS)
        ],
        rosters=[
            {
                "roster_id": n,
                "staff_id": n,
                "role": role,
                "shift_start": at(start),
                "shift_end": at(end),
            }
            for n, (role, start, end) in enumerate(SHIFTS)
        ],
        aircraft_parts=[{"part_id": 1, "part_number": "BRAKE-A380"}],
        part_usage_monthly=[
            {
                "report_id": n,
                "part_id": 1,
                "year_month": date(2025, n, 1),
                "flight_hours": fh,
                "removals": 1,
            }
            for n, fh in ((1, 2_000), (2, 2_200))
        ],
        suppliers=[
            {"supplier_id": n, "supplier_name": name} for n, (name, *_) in offers
        ],
        contract_prices=[
            {
                "contract_price_id": n,
                "contract_id": n,
                "part_id": 1,
                "supplier_id": n,
                "effective_from": date(2025, 1, 1),
                "unit_price": price,
                "currency": "USD",
            }
            for n, (_, _, price, *_) in offers
        ],
        lcc_scenarios=[
            {
                "scenario_id": n,
                "scenario_name": f"{name} {option}",
                "part_id": 1,
                "supplier_id": n,
                "base_unit_price": price,
                "fh_per_failure": fh_per_failure,
                "annual_esc_pct": escalation,
                **SHARED_ASSUMPTIONS,
            }
            for n, (name, option, price, fh_per_failure, escalation) in offers
        ],
    )


def test_two_delays_reduce_stability_score_by_35(spark, example, tmp_path):
    fact_df = stability.build_flight_stability_mart(spark, example, tmp_path)
    mart = Mart(spark, tmp_path)
    history_df = mart.table("live_history").read()

    scores = collect_sorted_tuples(
        fact_df,
        "stability_score",
        "flight_number",
        "etd_change_count",
        "total_etd_shift_min",
    )
    assert scores[0] == (65, "BA108", 2, 30)
    assert [score for score, *_ in scores[1:]] == [100] * 5
    assert collect_sorted_tuples(history_df, "history_id") == [
        (n,) for n in range(1, 9)
    ]
    assert history_df.filter("valid_to IS NULL AND changed_by != ''").count() == 6
    assert collect_sorted_tuples(
        history_df.filter("flight_id = 4"), "etd", "status_code", "change_reason"
    ) == [
        (at("10:10"), "DEPARTED", "INSERT"),
        (at("10:30"), "DELAYED", "ETD_CHANGE"),
        (at("10:40"), "BOARDING", "ETD_CHANGE"),
    ]
    live_rows = collect_sorted_tuples(
        mart.table("flights_live").read(), "flight_id", "etd", "status_code"
    )
    assert len(live_rows) == 6 and live_rows[3] == (4, at("10:40"), "BOARDING")
    assert collect_sorted_tuples(mart.table("live_airline_scorecard").read()) == [
        ("BA", 1, 2, 30, 65),
        ("EK", 3, 0, 0, 100),
        ("QR", 1, 0, 0, 100),
        ("SQ", 1, 0, 0, 100),
    ]


def test_update_table_keyed_by_flight_number_matches_listed_updates(spark, example):
    live_df = flight_rules.initial_state(Sources(spark, example).read("flights"))
    versioned_updates = [
        ("BA108", n, *update) for n, update in enumerate(FLIGHT_UPDATES, start=1)
    ]
    updates_df = create_literal_df(
        spark,
        [*versioned_updates, ("XX1", 1, 5, None)],
        "flight_number string, version_no int, delay_min int, status_code string",
    )
    columns = ("flight_id", "version_no", "etd", "status_code")
    result_df = flight_rules.apply_update_table(
        live_df, updates_df, on=["flight_number"]
    )
    assert collect_sorted_tuples(result_df, *columns) == collect_sorted_tuples(
        flight_rules.apply_listed_updates(live_df), *columns
    )


def test_update_batches_are_applied_to_live_table_exactly_once(
    spark, example, tmp_path
):
    live_flights = LiveFlights(Mart(spark, tmp_path))
    live_flights.seed(Sources(spark, example).read("flights"))
    schema = "flight_number string, op_date date, delay_min int, status_code string"

    for batch_id in (1, 1, 2):
        batch_df = create_literal_df(
            spark, [("BA108", BASE_DATE.date(), *FLIGHT_UPDATES[batch_id - 1])], schema
        )
        live_flights.apply(batch_df, [], batch_id)

    live_rows = collect_sorted_tuples(
        live_flights.table.read(), "flight_id", "etd", "status_code"
    )
    assert len(live_rows) == 6 and live_rows[3] == (4, at("10:40"), "BOARDING")
    assert collect_sorted_tuples(live_flights.history.read(), "history_id") == [
        (n,) for n in range(1, 9)
    ]
    assert collect_sorted_tuples(
        flight_stability(live_flights.history.read()), "stability_score"
    )[0] == (65,)


def test_pipeline_builds_all_reports_from_raw_files(spark, example, tmp_path):
    metrics = reports.load_to_report(spark, example, tmp_path).collect()

    def get_sorted_values(report: str) -> list[float]:
        return sorted(row.value for row in metrics if row.report == report)

    assert get_sorted_values("build_flight_stability_mart") == [65, *[100] * 5]
    assert get_sorted_values("staffing_gap") == [-4, -4, -3, -3, -3, -2]
    assert get_sorted_values("maintenance_cost_per_hour") == pytest.approx(
        [42.857143, 57.142857]
    )
    assert get_sorted_values("lcc_report") == [
        approx_to_cent(3_467_392.24),
        approx_to_cent(3_936_281.06),
    ]
    health_df = Mart(spark, tmp_path).report("checked_health").read()
    assert collect_sorted_tuples(health_df.filter("NOT ok"), "check_name") == [
        ("catch_all_stability",)
    ]
    assert set(reports.load_to_report(spark, example, tmp_path).collect()) == set(
        metrics
    )


def test_derives_lcc_scenarios_from_usage_and_prices(spark, example):
    scenarios_df = lifecycle.derive_lcc_scenarios(
        spark, example, horizon_years=2, discount_rate=0.25
    )
    # Twelve removals per year over two years, with discount factors of 0.8 and 0.64.
    assert collect_sorted_tuples(
        scenarios_df, "supplier_id", "annual_fh", "npv_total_cost"
    ) == [
        (1, 25_200, approx_to_cent(12 * 120_000 * 1.44)),
        (2, 25_200, approx_to_cent(12 * 90_000 * 1.44)),
    ]


def test_turnaround_stats_sort_fastest_airline_first(spark, example):
    assert [
        tuple(row) for row in ground.turnaround_stats(spark, example).collect()
    ] == [
        ("EK", 3, pytest.approx(88.666667), 0, 136),
        ("BA", 1, 90, 90, 90),
        ("QR", 1, 90, 90, 90),
        ("SQ", 1, 97, 97, 97),
    ]


def test_staffing_gap_counts_only_shift_start_hour(spark, example):
    assert [
        tuple(row)[1:] for row in staffing.staffing_gap(spark, example).collect()
    ] == [
        (at("05:00"), "BAGGAGE_AGENT", 4, 1, -3),
        (at("05:00"), "RAMP_AGENT", 5, 1, -4),
        (at("06:00"), "BAGGAGE_AGENT", 3, 1, -2),
        (at("06:00"), "RAMP_AGENT", 4, 1, -3),
        (at("09:00"), "BAGGAGE_AGENT", 3, 0, -3),
        (at("09:00"), "RAMP_AGENT", 4, 0, -4),
    ]
    assert (
        collect_sorted_tuples(staffing.staffing_status(spark, example), "status")
        == [("CRITICAL",)] * 6
    )


def test_staffing_coverage_counts_every_shift_hour(spark, example):
    coverage = collect_sorted_tuples(
        staffing.staffing_coverage(spark, example), "role", "hour_slot", "staffing_gap"
    )
    assert [gap for role, _, gap in coverage if role == "BAGGAGE_AGENT"] == [-3, -5, -1]
    assert [gap for role, _, gap in coverage if role == "RAMP_AGENT"] == [
        -4,
        -7,
        -6,
        -1,
        -1,
        -1,
    ]


def test_mro_has_lower_cost_per_flight_hour(spark, example):
    costs_df = procurement.maintenance_cost_per_hour(spark, example)
    assert collect_sorted_tuples(
        costs_df, "supplier_name", "fh_per_failure", "dmc_per_fh"
    ) == [
        ("MRO_X", 2_100, pytest.approx(42.857143)),
        ("OEM_A", 2_100, pytest.approx(57.142857)),
    ]


def test_oem_has_lower_lifecycle_cost(spark, example):
    report = lifecycle.lcc_report(spark, example).collect()
    assert [(row.supplier_name, row.npv_total_cost) for row in report] == [
        ("OEM_A", approx_to_cent(3_467_392.24)),
        ("MRO_X", approx_to_cent(3_936_281.06)),
    ]
    assert collect_sorted_tuples(
        lifecycle.lcc_npv_delta(spark, example), "npv_delta"
    ) == [(468_888.82,)]
    cheapest_df = lifecycle.cheapest_supplier_option(spark, example)
    assert collect_sorted_tuples(cheapest_df, "supplier_id", "price_misleads") == [
        (1, True)
    ]


def test_cost_profile_pivots_yearly_costs_by_option(spark, example):
    profile_df = lifecycle.lcc_cost_profile(
        spark, example, options=["baseline", "aggressive"]
    )
    yearly_costs = collect_sorted_tuples(profile_df.drop("part_id"))
    assert [yearly_costs[0], yearly_costs[1], yearly_costs[-1]] == [
        (1, approx_to_cent(466_666.67), approx_to_cent(550_000)),
        (2, approx_to_cent(478_666.67), approx_to_cent(559_000)),
        (10, approx_to_cent(588_575.94), approx_to_cent(637_791.66)),
    ]
