"""DuckDB SQL reference queries for the jobs in :mod:`airside.plans.staffing`."""

from airside.plans.flights_sql import OP_DATE, minutes


def _start_hour_sql(table: str, start_col: str) -> str:
    return f"""(
        SELECT *, {start_col}::DATE AS ops_date, date_trunc('hour', {start_col}) AS hour_slot FROM {table}
    )"""


def _explode_hours_sql(table: str, start_col: str, end_col: str) -> str:
    return f"""(
        SELECT *, unnest(range(date_trunc('hour', {start_col}), {end_col}, INTERVAL 1 HOUR)) AS hour_slot
        FROM {table}
        WHERE role IS NOT NULL AND {end_col} > {start_col}
    )"""


TASKS_BY_HOUR = _start_hour_sql("flight_task_requirements", "start_time")
SHIFTS_BY_HOUR = _start_hour_sql("rosters", "shift_start")

ASSIGNMENTS = """(
    SELECT roster_id, staff_id, shift_start, shift_end, position, entry.*
    FROM (
        SELECT *, unnest(assignments) AS entry,
               generate_subscripts(assignments, 1)::INTEGER AS position
        FROM rosters
    )
)"""

STAFFING_DEMAND = f"""
SELECT ops_date, hour_slot, role, sum(required_staff)::BIGINT AS total_required_staff
FROM {TASKS_BY_HOUR}
GROUP BY ALL
"""

STAFFING_SUPPLY = f"""
SELECT ops_date, hour_slot, role, count(DISTINCT staff_id) AS available_staff
FROM {SHIFTS_BY_HOUR}
GROUP BY ALL
"""

STAFFING_GAP = f"""
SELECT *, available_staff - total_required_staff AS staffing_gap
FROM (
    SELECT *, (SELECT count(DISTINCT staff_id) FROM {SHIFTS_BY_HOUR} shift
               WHERE shift.hour_slot = slot.hour_slot AND shift.role = slot.role) AS available_staff
    FROM ({STAFFING_DEMAND}) slot
)
"""

STAFFING_STATUS = f"""
SELECT hour_slot, role, staffing_gap,
       CASE WHEN staffing_gap <= -2 THEN 'CRITICAL' WHEN staffing_gap = -1 THEN 'UNDER'
            WHEN staffing_gap = 0 THEN 'BALANCED' WHEN staffing_gap > 0 THEN 'SURPLUS' END AS status
FROM ({STAFFING_GAP})
"""

STAFFING_COVERAGE = f"""
WITH needed AS (
    SELECT hour_slot::DATE AS ops_date, hour_slot, role,
           sum(required_staff)::BIGINT AS total_required_staff
    FROM {_explode_hours_sql("flight_task_requirements", "start_time", "end_time")}
    GROUP BY ALL
), covered AS (
    SELECT needed.*, count(DISTINCT staff_id) AS available_staff
    FROM needed
    LEFT JOIN {_explode_hours_sql("rosters", "shift_start", "shift_end")} USING (hour_slot, role)
    GROUP BY ALL
)
SELECT *, available_staff - total_required_staff AS staffing_gap FROM covered
"""

UNDERSTAFFED_PERIODS = f"""
SELECT role, min(hour_slot) AS period_start, max(hour_slot) + INTERVAL 1 HOUR AS period_end,
       max(-staffing_gap) AS worst_shortfall, sum(-staffing_gap)::BIGINT AS missing_staff_hours
FROM (
    SELECT *, hour_slot - to_hours(row_number() OVER (PARTITION BY role ORDER BY hour_slot)) AS run
    FROM ({STAFFING_COVERAGE})
    WHERE staffing_gap < 0
)
GROUP BY role, run
"""

PEAK_STAFF_DEMAND = """
WITH tasks AS (
    FROM flight_task_requirements WHERE required_staff > 0 AND end_time > start_time
), instants AS (
    SELECT role, start_time AS instant FROM tasks
    UNION
    SELECT role, unnest(range(start_time::DATE::TIMESTAMP, end_time, INTERVAL 1 DAY)) FROM tasks
), demand AS (
    SELECT i.role, instant, sum(required_staff)::BIGINT AS staff
    FROM instants i
    JOIN tasks t ON t.role = i.role AND t.start_time <= instant AND instant < t.end_time
    GROUP BY ALL
)
SELECT role, instant::DATE AS ops_date, max(staff) AS peak_staff,
       first(instant ORDER BY staff DESC, instant) AS peak_at
FROM demand
GROUP BY ALL
"""

_OVERLAPPING_ASSIGNMENTS = f"""
FROM {ASSIGNMENTS} a
JOIN {ASSIGNMENTS} b ON a.staff_id = b.staff_id
WHERE a.flight_number || a.op_date <> b.flight_number || b.op_date
  AND a.assigned_start < a.assigned_end AND b.assigned_start < b.assigned_end
  AND a.assigned_start < b.assigned_end AND b.assigned_start < a.assigned_end
"""
_OVERLAP_MINUTES = minutes(
    "greatest(a.assigned_start, b.assigned_start)",
    "least(a.assigned_end, b.assigned_end)",
)

ASSIGNMENT_CONFLICTS = f"""
SELECT a.staff_id, a.roster_id AS roster_id_a, a.position AS position_a,
       b.roster_id AS roster_id_b, b.position AS position_b, {_OVERLAP_MINUTES} AS overlap_min
{_OVERLAPPING_ASSIGNMENTS} AND (a.roster_id, a.position) < (b.roster_id, b.position)
"""

DOUBLE_BOOKING_CLUSTERS = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT a.op_date, a.flight_number, b.op_date AS to_date, b.flight_number AS to_flight
    {_OVERLAPPING_ASSIGNMENTS}
), reach AS (
    FROM links
    UNION
    SELECT reach.op_date, reach.flight_number, links.to_date, links.to_flight
    FROM reach
    JOIN links ON links.op_date = reach.to_date AND links.flight_number = reach.to_flight
)
SELECT op_date, flight_number, min(to_date) AS cluster_date,
       first(to_flight ORDER BY to_date, to_flight) AS cluster_flight, count(*) AS cluster_size
FROM reach
GROUP BY ALL
"""

REQUIREMENT_FULFILMENT = f"""
SELECT *, required_staff - least(assigned_staff, required_staff) AS shortfall
FROM (
    SELECT r.req_id, r.flight_id, r.role, r.required_staff,
           count(DISTINCT a.staff_id) AS assigned_staff
    FROM flight_task_requirements r
    JOIN flights f USING (flight_id)
    LEFT JOIN {ASSIGNMENTS} a
           ON a.flight_number = f.flight_number AND a.op_date = {OP_DATE} AND a.role = r.role
          AND a.assigned_start < a.assigned_end
          AND a.assigned_start < r.end_time AND r.start_time < a.assigned_end
    WHERE r.start_time < r.end_time
    GROUP BY ALL
)
"""

STAFF_UTILIZATION = f"""
WITH shifts AS (
    SELECT *, date_trunc('week', shift_start)::DATE AS week_start
    FROM rosters
    WHERE staff_id IS NOT NULL AND shift_end > shift_start
), spans AS (
    SELECT staff_id, week_start, false AS is_task, shift_start AS opens, shift_end AS closes
    FROM shifts
    UNION
    SELECT s.staff_id, week_start, true,
           greatest(assigned_start, s.shift_start), least(assigned_end, s.shift_end)
    FROM shifts s
    JOIN {ASSIGNMENTS} USING (roster_id)
    WHERE assigned_start < assigned_end
), stretches AS (
    SELECT *, lead(edge) OVER (PARTITION BY staff_id, week_start ORDER BY edge) AS next_edge
    FROM (SELECT DISTINCT staff_id, week_start, unnest([opens, closes]) AS edge FROM spans)
), covered AS (
    SELECT staff_id, week_start, edge, {minutes("edge", "next_edge")} AS length,
           bool_or(is_task) AS on_task
    FROM stretches
    JOIN spans USING (staff_id, week_start)
    WHERE opens <= edge AND next_edge <= closes
    GROUP BY ALL
)
SELECT *, assigned_min / rostered_min AS utilization
FROM (SELECT staff_id, week_start, count(*) AS shifts FROM shifts GROUP BY ALL)
JOIN (
    SELECT staff_id, week_start, sum(length) AS rostered_min,
           sum(if(on_task, length, 0)) AS assigned_min
    FROM covered
    GROUP BY ALL
) USING (staff_id, week_start)
"""

STORED_STAFFING_ROWS = f"""
SELECT 'flight_task_requirements' AS table_name, req_id AS row_id, ops_date, hour_slot, role
FROM {TASKS_BY_HOUR}
UNION ALL
SELECT 'rosters', roster_id, ops_date, hour_slot, role FROM {SHIFTS_BY_HOUR}
"""

SHORT_RESTS = f"""
WITH shifts AS (FROM rosters WHERE shift_end > shift_start)
SELECT s.roster_id, s.staff_id, s.role, s.shift_start,
       {minutes("max(e.shift_end)", "s.shift_start")} / 60 AS rest_hours
FROM shifts s
JOIN shifts e
  ON e.staff_id = s.staff_id AND (e.shift_start, e.roster_id) < (s.shift_start, s.roster_id)
GROUP BY s.roster_id, s.staff_id, s.role, s.shift_start
HAVING rest_hours < 10
"""
