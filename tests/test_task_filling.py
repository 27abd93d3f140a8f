from collections import Counter, defaultdict

import pytest

from airside.analytics.task_filling import fill_tasks
from airside.plans.staffing import assign_staff_to_tasks
from airside.sources.raw import Sources
from tests.support import get_data_dir, run_sql, collect_sorted_tuples

# Tasks with their eligible shifts, in the order the greedy baseline processes them.
TASKS_WITH_SHIFTS = """
SELECT req_id, flight_id, t.role, start_time, end_time, required_staff,
       list([roster_id, staff_id] ORDER BY roster_id) AS shifts
FROM flight_task_requirements t
JOIN rosters r ON r.role = t.role AND shift_start <= start_time AND shift_end >= end_time
WHERE required_staff > 0 AND end_time > start_time AND staff_id IS NOT NULL
GROUP BY ALL
ORDER BY start_time, req_id
"""


class StaffSchedule:
    """Track the task intervals booked for each staff member."""

    def __init__(self):
        self._taken = defaultdict(list)

    def book(self, staff_id: int, task: dict) -> bool:
        start, end = task["start_time"], task["end_time"]
        is_free = not any(
            booked_start < end and start < booked_end
            for booked_start, booked_end in reversed(self._taken[staff_id])
        )
        if is_free:
            self._taken[staff_id].append((start, end))
        return is_free


def count_greedy_assignments(tasks: list[dict]) -> int:
    schedule = StaffSchedule()
    assigned_counts = Counter()
    for task in tasks:
        for _, staff_id in task["shifts"]:
            if assigned_counts[task["req_id"]] < task["required_staff"]:
                assigned_counts[task["req_id"]] += schedule.book(staff_id, task)
    return assigned_counts.total()


def assert_valid_and_complete(assignments: list[tuple], tasks: list[dict]) -> None:
    schedule = StaffSchedule()
    tasks_by_id = {task["req_id"]: task for task in tasks}
    for req_id, staff_id, roster_id, *details in assignments:
        task = tasks_by_id[req_id]
        assert details == [
            task[name] for name in ("flight_id", "role", "start_time", "end_time")
        ]
        assert [roster_id, staff_id] in task["shifts"] and schedule.book(staff_id, task)
    assigned_counts = Counter(req_id for req_id, *_ in assignments)
    for task in tasks:
        assert assigned_counts[task["req_id"]] <= task["required_staff"]
        if assigned_counts[task["req_id"]] < task["required_staff"]:
            assert not any(
                schedule.book(staff_id, task) for _, staff_id in task["shifts"]
            )


def test_assignments_are_conflict_free_and_maximal(spark, source_dir):
    tasks = run_sql(source_dir, TASKS_WITH_SHIFTS).to_pylist()
    assert_valid_and_complete(
        collect_sorted_tuples(assign_staff_to_tasks(spark, source_dir)), tasks
    )


def test_small_crew_assignments_are_complete_and_independent_of_partitioning(
    spark, tangled
):
    requirements_df, rosters_df = map(
        Sources(spark, tangled).read, ("flight_task_requirements", "rosters")
    )

    assignments = collect_sorted_tuples(
        fill_tasks(requirements_df, rosters_df, crew_rows=40)
    )

    assert assignments == collect_sorted_tuples(
        fill_tasks(
            requirements_df.repartition(3), rosters_df.repartition(5), crew_rows=40
        )
    )
    assert_valid_and_complete(
        assignments, run_sql(tangled, TASKS_WITH_SHIFTS).to_pylist()
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_assignment_count_is_close_to_sequential_greedy_baseline(spark, size):
    tasks = run_sql(get_data_dir(size), TASKS_WITH_SHIFTS).to_pylist()
    assert assign_staff_to_tasks(
        spark, get_data_dir(size)
    ).count() >= 0.97 * count_greedy_assignments(tasks)
