from collections import defaultdict
from datetime import timedelta
from itertools import count

from airside.analytics.shift_planning import ShiftRules
from airside.plans.staffing import plan_shift_changes
from airside.plans.staffing_sql import UNDERSTAFFED_PERIODS
from tests.support import at, run_sql, collect_sorted_tuples, write_sources

HOUR = timedelta(hours=1)
SHIFT_TIME_COLUMNS = ("shift_start", "shift_end")


def apply_shift_plan(plan: list, shifts: list[dict]) -> list[dict]:
    """Return the roster with shift changes applied and a new staff ID for each added shift."""
    updates_by_roster_id = {
        change.roster_id: {name: change[name] for name in SHIFT_TIME_COLUMNS}
        for change in plan
        if change.action != "ADD"
    }
    new_ids = count(10**9)
    added_shifts = [
        {
            "roster_id": next(new_ids),
            "staff_id": next(new_ids),
            "role": change.role,
            **{name: change[name] for name in SHIFT_TIME_COLUMNS},
        }
        for change in plan
        if change.action == "ADD"
        for _ in range(change.shifts)
    ]
    return [
        {**shift, **updates_by_roster_id.get(shift["roster_id"], {})}
        for shift in shifts
    ] + added_shifts


def test_plan_closes_all_gaps_within_shift_rules(spark, source_dir, tmp_path):
    rules = ShiftRules()
    plan = plan_shift_changes(spark, source_dir).collect()
    roster = apply_shift_plan(plan, run_sql(source_dir, "FROM rosters").to_pylist())
    tasks = run_sql(source_dir, "FROM flight_task_requirements")

    replanned_dir = write_sources(
        tmp_path, rosters=roster, flight_task_requirements=tasks
    )
    assert run_sql(replanned_dir, UNDERSTAFFED_PERIODS).num_rows == 0

    updates = [change for change in plan if change.action != "ADD"]
    assert len({change.roster_id for change in updates}) == len(updates)
    shifts_by_staff_id = defaultdict(list)
    for shift in roster:
        if (
            all(shift[name] for name in SHIFT_TIME_COLUMNS)
            and shift["shift_start"] < shift["shift_end"]
        ):
            shifts_by_staff_id[shift["staff_id"]].append(shift)
    for change in updates:
        start_delta = change.shift_start - change.old_start
        end_delta = change.shift_end - change.old_end
        assert HOUR <= max(abs(start_delta), abs(end_delta)) <= rules.max_move * HOUR
        assert change.extra_hours * HOUR == end_delta - start_delta
        if change.action == "EXTEND":
            assert (
                change.shift_end - change.shift_start
                <= rules.longest_extended_shift * HOUR
            )
        for other in shifts_by_staff_id[change.staff_id]:
            rest = max(
                other["shift_start"] - change.shift_end,
                change.shift_start - other["shift_end"],
            )
            assert (
                other["roster_id"] == change.roster_id or rest >= rules.min_rest * HOUR
            )
    for change in plan:
        if change.action == "ADD":
            hours = (change.shift_end - change.shift_start) / HOUR
            assert rules.shortest_shift <= hours <= rules.longest_shift
            assert change.extra_hours == hours * change.shifts


def test_extra_hours_stay_close_to_missing_hours(spark, supplied):
    missing_hours = sum(
        run_sql(supplied, UNDERSTAFFED_PERIODS)["missing_staff_hours"].to_pylist()
    )
    extra_hours = sum(
        change.extra_hours for change in plan_shift_changes(spark, supplied).collect()
    )
    assert extra_hours <= 1.5 * missing_hours


def test_plan_prefers_move_then_extend_then_add(spark, tmp_path):
    tasks = [
        ("RAMP", "10:00", "16:00", 1),
        ("RAMP", "22:00", "27:00", 2),
        ("CABIN", "6:00", "15:00", 1),
    ]
    source_dir = write_sources(
        tmp_path,
        flight_task_requirements=[
            {
                "req_id": n,
                "role": role,
                "start_time": at(start),
                "end_time": at(end),
                "required_staff": staff,
            }
            for n, (role, start, end, staff) in enumerate(tasks)
        ],
        rosters=[
            {
                "roster_id": n,
                "staff_id": n,
                "role": role,
                "shift_start": at("6:00"),
                "shift_end": at("14:00"),
            }
            for n, role in enumerate(("RAMP", "CABIN"))
        ],
    )
    plan_df = plan_shift_changes(spark, source_dir)
    assert collect_sorted_tuples(
        plan_df, "action", "roster_id", *SHIFT_TIME_COLUMNS, "shifts", "extra_hours"
    ) == [
        ("ADD", None, at("22:00"), at("27:00"), 2, 10),
        ("EXTEND", 1, at("6:00"), at("15:00"), 1, 1),
        ("MOVE", 0, at("8:00"), at("16:00"), 1, 0),
    ]


def plan_single_task(
    spark, base_dir, task: tuple[str, str], shifts: list[tuple[str, str]]
) -> list:
    """Return the shift plan for one task. Input times are offsets from Sunday 00:00."""

    def make_interval_fields(columns: tuple[str, str], times: tuple[str, str]) -> dict:
        return {
            column: at(time_str, days=5) for column, time_str in zip(columns, times)
        } | {"role": "RAMP"}

    requirement = {
        "req_id": 1,
        "required_staff": 1,
        **make_interval_fields(("start_time", "end_time"), task),
    }
    rosters = [
        {"roster_id": n, "staff_id": n, **make_interval_fields(SHIFT_TIME_COLUMNS, s)}
        for n, s in enumerate(shifts)
    ]
    source_dir = write_sources(
        base_dir, flight_task_requirements=[requirement], rosters=rosters
    )
    return collect_sorted_tuples(
        plan_shift_changes(spark, source_dir),
        "action",
        *SHIFT_TIME_COLUMNS,
        "extra_hours"
    )


def test_sunday_night_shift_moves_to_close_monday_gap(spark, tmp_path):
    assert at("0:00", days=5).strftime("%A") == "Sunday"
    plan = plan_single_task(spark, tmp_path, ("28:00", "32:00"), [("22:00", "30:00")])
    assert plan == [("MOVE", at("0:00", days=6), at("8:00", days=6), 0)]


def test_single_new_shift_covers_gap_across_week_boundary(spark, tmp_path):
    plan = plan_single_task(spark, tmp_path, ("22:00", "28:00"), [])
    assert plan == [("ADD", at("22:00", days=5), at("4:00", days=6), 6)]
