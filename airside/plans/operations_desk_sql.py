"""DuckDB SQL equivalents of the jobs in :mod:`airside.plans.operations_desk`."""

from airside.plans.flights_sql import (
    OP_DATE,
    FLIGHT_UPDATES_WITHOUT_TIMESTAMPS,
    VERSIONS,
    minutes,
)
from airside.plans.loads_sql import FLIGHT_NATURAL_KEYS
from airside.plans.staffing_sql import ASSIGNMENTS, TASKS_BY_HOUR
from airside.sources.raw import SCHEMAS

SOURCE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in SCHEMAS
)

FLIGHT_SCHEDULE = """
SELECT * EXCLUDE (total_bags, transfer_bags, local_bags, updates, bag_incidents) FROM flights
"""

FLIGHT_ROUTES = f"""
SELECT flight_id, flight_number, {OP_DATE} AS op_date, origin || '-' || destination AS route,
       {minutes("sta", "std")} AS planned_ground_min
FROM flights
"""

DEPARTURE_TIMETABLE = """
SELECT std, flight_id, flight_number, destination, terminal_code FROM flights
"""

# Excludes the audit columns (run timestamp and user).
SCHEDULE_CHANGES_WITHOUT_TIMESTAMPS = f"""
SELECT f.*, etd, status_code
FROM {FLIGHT_NATURAL_KEYS} f
JOIN ({FLIGHT_UPDATES_WITHOUT_TIMESTAMPS}) USING (flight_id)
WHERE version_no = 0
"""

TERMINAL_TRAFFIC = """
SELECT terminal_code, side || ' terminal' AS description, count(flight_id) AS flights
FROM (VALUES ('TN', 'North'), ('TS', 'South'), ('TE', 'East'), ('TW', 'West'))
    t(terminal_code, side)
LEFT JOIN flights USING (terminal_code)
GROUP BY ALL
"""

FLIGHTS_AT_UNKNOWN_TERMINALS = """
SELECT flight_id, flight_number, terminal_code, stand
FROM flights
WHERE terminal_code NOT IN ('TN', 'TS', 'TE', 'TW')
"""

RUNWAY_MOVEMENTS = """
FROM (
    SELECT flight_id, unnest(['ARRIVAL', 'DEPARTURE']) AS movement,
           unnest([ata, atd]) AS movement_time
    FROM flights
)
WHERE movement_time IS NOT NULL
"""

HOURLY_DEPARTURES = """
SELECT std::DATE AS ops_date, hour(std)::INTEGER AS hour, count(*) AS departures,
       sum(total_bags)::BIGINT AS bags
FROM flights
WHERE std IS NOT NULL
GROUP BY ALL
"""

FLIGHT_DELAYS = f"""
SELECT flight_id, {minutes("sta", "ata")} AS arrival_delay_min,
       {minutes("std", "atd")} AS departure_delay_min,
       arrival_delay_min - departure_delay_min AS recovered_min
FROM flights
"""

ANNOUNCED_DEPARTURES = """
SELECT flight_id, std, total AS delay_min, std + to_minutes(total) AS announced_etd
FROM (SELECT *, coalesce(list_sum([u.delay_min FOR u IN updates]), 0)::BIGINT AS total FROM flights)
"""

BEST_KNOWN_TIMES = f"""
SELECT flight_id, coalesce(ata, eta, sta) AS arrival, coalesce(atd, etd, std) AS departure
FROM {VERSIONS}
WHERE age = 1
"""

OFF_SCHEDULE_ESTIMATES = """
SELECT DISTINCT change_seq, flight_id, std, etd FROM flight_changes WHERE etd IS DISTINCT FROM std
"""

ESTIMATE_REVISIONS = f"""
SELECT v.flight_id, v.change_ts, v.change_seq, v.etd, older.etd AS previous_etd,
       {minutes("older.etd", "v.etd")} AS move_min
FROM {VERSIONS} v
JOIN {VERSIONS} older ON older.flight_id = v.flight_id AND older.n = v.n - 1
WHERE nullif(older.etd, v.etd) IS NOT NULL
"""

HOURLY_MILESTONES = """
SELECT date_trunc('hour', event_time) AS hour_slot, workgroup, count(*) AS milestones
FROM turnaround_events
GROUP BY ALL
"""

TASKS_WITH_HOURS = f"SELECT * FROM {TASKS_BY_HOUR}"

TASK_SHEET = """
SELECT req_id, flight_number, stand, role, start_time, required_staff
FROM flight_task_requirements
JOIN flights USING (flight_id)
"""

CREW_BY_FLIGHT_AND_ROLE = f"""
SELECT needed.*, count(DISTINCT staff_id) AS assigned_staff
FROM (
    SELECT flight_number, op_date, role, sum(required_staff)::BIGINT AS required_staff
    FROM flight_task_requirements
    JOIN {FLIGHT_NATURAL_KEYS} USING (flight_id)
    GROUP BY ALL
) needed
LEFT JOIN {ASSIGNMENTS} USING (flight_number, op_date, role)
GROUP BY ALL
"""

ASSIGNMENTS_WITHIN_SHIFTS = f"""
SELECT roster_id, position, staff_id, if(a >= b, NULL, a) AS works_from,
       if(a >= b, NULL, b) AS works_until
FROM (
    SELECT *, greatest(assigned_start, shift_start) AS a, least(assigned_end, shift_end) AS b
    FROM {ASSIGNMENTS}
)
"""

TERMINAL_HEADCOUNT = """
SELECT terminal, role, count(DISTINCT staff_id) AS people FROM rosters GROUP BY ALL
"""

DAILY_SCAN_VOLUME = """
SELECT scan_time::DATE AS scan_date, count(*) AS scans FROM baggage_scans GROUP BY ALL
"""

READER_QUALITY = """
SELECT location, count(*) AS scans, count(*) - count(bag_tag) AS unread_scans,
       max(scan_time) FILTER (bag_tag IS NULL) AS last_unread_time
FROM baggage_scans
GROUP BY ALL
"""

TRANSFER_RELOADS = """
SELECT flight_id, bag_tag, scan_time, location
FROM baggage_scans
WHERE scan_type = 'ONLOAD_TRANS' AND is_transfer
"""
