"""Edge-case tests with hand-written expected rows, independent of the reference SQL."""

from datetime import date

from airside.plans import (
    baggage,
    operations_desk,
    procurement,
    procurement_desk,
    staffing,
)
from tests.support import at, collect_sorted_tuples, write_sources


def day(day_of_year: int | None) -> date | None:
    """Return the date for a 1-based day of 2025 (32 is February 1), or None for None."""
    return day_of_year and date.fromordinal(
        date(2024, 12, 31).toordinal() + day_of_year
    )


def table(columns: str, *rows: tuple, **defaults: object) -> list[dict]:
    return [
        {**defaults, **dict(zip(columns.split(), row, strict=True))} for row in rows
    ]


def test_assignment_outside_shift_is_clipped_to_null_interval(spark, tmp_path):
    intervals = [
        ("7:00", "9:00"),
        ("16:00", "17:00"),
        ("18:00", "19:00"),
        ("15:00", None),
    ]
    assignments = [
        {"assigned_start": at(start), "assigned_end": end and at(end)}
        for start, end in intervals
    ]
    shift = {
        "shift_start": at("8:00"),
        "shift_end": at("16:00"),
        "assignments": assignments,
    }
    clipped_df = operations_desk.assignments_within_shifts(
        spark, write_sources(tmp_path, rosters=[shift])
    )
    assert collect_sorted_tuples(
        clipped_df, "position", "works_from", "works_until"
    ) == [
        (1, at("8:00"), at("9:00")),
        (2, None, None),
        (3, None, None),
        (4, at("15:00"), at("16:00")),
    ]


def test_unresolved_scenario_name_is_flagged_as_mismatch(spark, tmp_path):
    source_dir = write_sources(
        tmp_path,
        aircraft_parts=table("part_id part_number", (1, "P"), (2, "P")),
        suppliers=table("supplier_id supplier_code", (7, "S")),
        lcc_scenarios=table(
            "scenario_id scenario_name part_id supplier_id",
            (1, "P S baseline", 1, 7),
            (2, "P S pooled", 2, 7),
            (3, "Q S baseline", None, 7),
            (4, None, None, None),
        ),
    )
    assert collect_sorted_tuples(
        procurement_desk.resolve_scenario_names(spark, source_dir)
    ) == [
        (1, 1, 7, True),
        (2, 1, 7, False),
        (3, None, 7, False),
        (4, None, None, False),
    ]


def test_cancelled_po_line_is_not_pending_delivery(spark, tmp_path):
    statuses = enumerate(["OPEN", "CANCELLED", None], start=1)
    po_lines = table("po_line_id status", *statuses, promised_date=day(9))
    source_dir = write_sources(tmp_path, po_lines=po_lines)
    outcomes_df = procurement_desk.delivery_outcomes(spark, source_dir).drop(
        "supplier_id"
    )
    undelivered_df = procurement_desk.undelivered_lines(spark, source_dir)
    assert collect_sorted_tuples(outcomes_df) == [
        (1, "PENDING"),
        (2, "CANCELLED"),
        (3, "PENDING"),
    ]
    assert collect_sorted_tuples(undelivered_df, "po_line_id") == [(1,), (3,)]


def test_nested_price_period_overrides_enclosing_period(spark, tmp_path):
    price_key = {"contract_id": 1, "part_id": 1}
    day_ranges = {1: (5, 30), 2: (10, 12), 3: (10, 11), 4: (35, None)}
    periods = (
        (price_id, day(start), day(end))
        for price_id, (start, end) in day_ranges.items()
    )
    prices = table(
        "contract_price_id effective_from effective_to", *periods, **price_key
    )
    expected_price_ids = {
        4: None,
        5: 1,
        10: 3,
        11: 3,
        12: 2,
        13: 1,
        30: 1,
        31: None,
        59: 4,
    }
    source_dir = write_sources(
        tmp_path,
        contract_prices=prices,
        po_lines=table(
            "po_line_id po_date",
            *((n, day(n)) for n in expected_price_ids),
            **price_key,
        ),
    )
    priced_df = procurement.effective_contract_price(spark, source_dir)
    assert (
        dict(collect_sorted_tuples(priced_df, "po_line_id", "contract_price_id"))
        == expected_price_ids
    )


def test_peak_demand_does_not_sum_adjacent_tasks_and_can_occur_at_midnight(
    spark, tmp_path
):
    intervals = [
        ("8:00", "9:00", 3),
        ("9:00", "10:00", 3),
        ("9:30", "9:30", 9),
        ("23:00", "25:00", 2),
    ]
    rows = (
        (n, at(start), at(end), staff)
        for n, (start, end, staff) in enumerate(intervals)
    )
    tasks = table("req_id start_time end_time required_staff", *rows, role="RAMP")
    source_dir = write_sources(tmp_path, flight_task_requirements=tasks)
    assert collect_sorted_tuples(
        staffing.peak_staff_demand(spark, source_dir), "peak_at", "peak_staff"
    ) == [
        (at("8:00"), 3),
        (at("24:00"), 2),
    ]


def test_last_scan_is_as_of_incident_time_with_ascending_tiebreak(spark, tmp_path):
    incidents = table(
        "bag_tag created_at", ("A", at("9:00")), ("A", at("7:00")), (None, at("9:00"))
    )
    scans = table(
        "scan_time scan_type location",
        (at("8:00"), "CHECKIN", "desk"),
        (at("9:00"), None, "belt"),
        (at("9:00"), "SORT", None),
        (at("9:00"), "SORT", "west"),
        (at("9:00"), "SORT", "east"),
        (at("9:01"), "RECLAIM", "hall"),
        flight_id=1,
        bag_tag="A",
    )
    flights = [{"flight_id": 1, "bag_incidents": incidents}]
    source_dir = write_sources(tmp_path, flights=flights, baggage_scans=scans)
    last_scan_df = baggage.incident_last_scan(spark, source_dir)
    assert collect_sorted_tuples(last_scan_df, "position", "last_location") == [
        (1, "east"),
        (2, None),
        (3, None),
    ]


def test_month_end_is_inclusive_for_orders_and_deliveries_but_not_overdue(
    spark, tmp_path
):
    po_lines = table(
        "quantity po_date promised_date delivered_date status",
        (1, day(31), day(31), day(60), None),
        (20, day(1), day(2), day(31), "CLOSED"),
        (300, day(1), day(30), day(32), "CLOSED"),
        (4_000, day(1), day(2), None, "CANCELLED"),
        supplier_id=1,
        unit_price=2,
        currency="USD",
    )
    backlog_df = procurement.open_order_backlog(
        spark, write_sources(tmp_path, po_lines=po_lines)
    )
    assert collect_sorted_tuples(
        backlog_df, "month_end", "open_lines", "open_value", "overdue_lines"
    ) == [
        (day(31), 2, 602, 1),
        (day(59), 1, 2, 1),
    ]
