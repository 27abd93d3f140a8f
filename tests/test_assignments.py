"""Tests for task fulfilment and assignment conflicts, using synthetic staff and flight data."""

from itertools import combinations

import pytest

from airside.operators.slices import DEFAULT_MIN_ROWS_PER_SLICE, MIN_ROWS_SETTING
from airside.plans import staffing, staffing_sql
from tests.support import (
    BASE_DATE,
    assert_same_rows,
    at,
    count_shuffled_rows,
    run_sql,
    settings,
    collect_sorted_tuples,
    write_sources,
)

FLIGHTS = [{"flight_id": 1, "flight_number": "XX1", "std": at("12:00")}]


def make_assignment(
    start: str, end: str, flight_number: str | None = "XX1", role: str | None = "RAMP"
) -> dict:
    return {
        "flight_number": flight_number,
        "op_date": BASE_DATE.date(),
        "role": role,
        "assigned_start": at(start),
        "assigned_end": at(end),
    }


def shift(
    roster_id: int | None, staff_id: int | None, *assignments: dict | None
) -> dict:
    return {
        "roster_id": roster_id,
        "staff_id": staff_id,
        "assignments": list(assignments),
    }


def task(req_id: int | None, start: str, end: str, **overrides: object) -> dict:
    defaults = {"flight_id": 1, "role": "RAMP", "required_staff": 2}
    return {
        **defaults,
        "req_id": req_id,
        "start_time": at(start),
        "end_time": at(end),
        **overrides,
    }


def test_fulfilment_counts_distinct_staff_per_task_with_duplicates_and_nulls(
    spark, tmp_path
):
    intervals = [
        ("8:00", "12:00"),
        ("9:00", "10:00"),
        ("11:00", "13:00"),
        ("14:00", "15:00"),
    ]
    rosters = [
        *[shift(1, 1, *(make_assignment(*interval) for interval in intervals))] * 2,
        shift(
            2,
            2,
            make_assignment("9:00", "10:00"),
            None,
            make_assignment("15:00", "14:00"),
        ),
        shift(3, None, make_assignment("8:00", "15:00")),
        shift(
            4,
            3,
            make_assignment("8:00", "15:00", role=None),
            make_assignment("8:00", "15:00", None),
        ),
    ]
    tasks = [
        *[task(1, "8:00", "15:00")] * 2,
        task(2, "11:30", "12:30"),
        task(2, "13:00", "14:00"),
        task(3, "12:00", "15:00", required_staff=None),
        task(4, "8:00", "15:00", role=None),
        task(5, "8:00", "15:00", flight_id=None),
        task(6, "9:00", "9:00"),
        task(None, "13:00", "15:00"),
    ]
    source_dir = write_sources(
        tmp_path, flights=FLIGHTS, flight_task_requirements=tasks, rosters=rosters
    )
    result_df = staffing.requirement_fulfilment(spark, source_dir)
    assert collect_sorted_tuples(
        result_df, "req_id", "assigned_staff", "shortfall"
    ) == [
        (1, 2, 0),
        (1, 2, 0),
        (2, 0, 2),
        (2, 1, 1),
        (3, 1, None),
        (4, 0, 2),
        (None, 1, 1),
    ]


@pytest.mark.parametrize("slice_rows", [DEFAULT_MIN_ROWS_PER_SLICE, 1])
def test_fulfilment_avoids_quadratic_shuffle_on_skewed_flight(
    spark, tmp_path, slice_rows
):
    intervals = list(combinations((f"9:{minute}" for minute in range(0, 60, 3)), 2))
    tasks = [task(n, *interval) for n, interval in enumerate(intervals)]
    rosters = [
        shift(n, n % 70, make_assignment(*interval))
        for n, interval in enumerate(intervals * 2)
    ]
    source_dir = write_sources(
        tmp_path, flights=FLIGHTS, flight_task_requirements=tasks, rosters=rosters
    )
    with settings(spark, {MIN_ROWS_SETTING: slice_rows}):
        result_df = staffing.requirement_fulfilment(spark, source_dir)

    assert_same_rows(
        result_df, run_sql(source_dir, staffing_sql.REQUIREMENT_FULFILMENT)
    )
    assert count_shuffled_rows(result_df) < 3 * (len(tasks) + len(rosters))


def test_conflicts_include_duplicates_and_skip_incomplete_assignments(spark, tmp_path):
    long_assignment = make_assignment("8:00", "14:00")
    rosters = [
        shift(1, 1, long_assignment, None, long_assignment),
        *[
            shift(
                2,
                1,
                make_assignment("9:00", "9:30", "XX2"),
                make_assignment("14:00", "15:00", "XX2"),
            )
        ]
        * 2,
        shift(None, 1, make_assignment("13:00", "13:45", "XX3", role=None)),
        shift(
            3,
            1,
            make_assignment("9:00", "10:00", None),
            make_assignment("10:00", "9:00", "XX4"),
        ),
        shift(4, None, long_assignment, make_assignment("9:00", "10:00", "XX2")),
        shift(5, 2, long_assignment, make_assignment("9:00", "10:00")),
        shift(6, 2),
    ]
    conflicts_df = staffing.assignment_conflicts(
        spark, write_sources(tmp_path, rosters=rosters)
    )
    assert collect_sorted_tuples(conflicts_df) == [
        *[(1, 1, 1, 2, 1, 30.0)] * 2,
        *[(1, 1, 3, 2, 1, 30.0)] * 2,
        (1, None, 1, 1, 1, 45.0),
        (1, None, 1, 1, 3, 45.0),
    ]


@pytest.mark.parametrize("slice_rows", [DEFAULT_MIN_ROWS_PER_SLICE, 1])
def test_non_overlapping_assignments_are_filtered_before_joins(
    spark, tmp_path, slice_rows
):
    hourly_assignments = [
        make_assignment(f"{hour}:00", f"{hour + 1}:00", f"XX{hour}")
        for hour in range(200)
    ]
    rosters = [
        shift(1, 1, *hourly_assignments),
        shift(2, 1, *[make_assignment("8:30", "11:15")] * 2),
    ]
    source_dir = write_sources(tmp_path, rosters=rosters)
    with settings(spark, {MIN_ROWS_SETTING: slice_rows}):
        conflicts_df = staffing.assignment_conflicts(spark, source_dir)

    assert_same_rows(
        conflicts_df, run_sql(source_dir, staffing_sql.ASSIGNMENT_CONFLICTS)
    )
    assert conflicts_df.count() == 8 and count_shuffled_rows(conflicts_df) < len(
        hourly_assignments
    )
