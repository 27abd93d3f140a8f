"""DuckDB SQL reference queries for :mod:`airside.plans.ground`."""

from airside.plans.flights_sql import OP_DATE, VERSIONS, minutes
from airside.plans.stability_sql import FLIGHT_STABILITY


def _phase_duration_sql(start_event: str, end_event: str) -> str:
    return minutes(
        f"min(event_time) FILTER (event_type = '{start_event}')",
        f"max(event_time) FILTER (event_type = '{end_event}')",
    )


TURNAROUNDS = f"""
SELECT airline_code, {minutes("ata", "atd")} AS turnaround FROM flights WHERE turnaround IS NOT NULL
"""

TURNAROUND_STATS = f"""
SELECT airline_code, count(*) AS flights, avg(turnaround) AS avg_turnaround_min,
       min(turnaround) AS min_turnaround_min, max(turnaround) AS max_turnaround_min
FROM ({TURNAROUNDS})
GROUP BY ALL
"""

TURNAROUND_TIMELINE = f"""
SELECT flight_number, op_date,
       {_phase_duration_sql("DOCK_ON", "DOORS_CLOSED")} AS ground_min,
       {_phase_duration_sql("FIRST_BAG_OFF", "LAST_BAG_OFF")} AS unload_min,
       {_phase_duration_sql("CLEANING_ON", "CLEANING_COMPLETE")} AS cleaning_min,
       {_phase_duration_sql("BOARDING_START", "BOARDING_COMPLETE")} AS boarding_min
FROM turnaround_events
WHERE flight_number IS NOT NULL AND op_date IS NOT NULL
GROUP BY ALL
"""

PHASES_BY_PUNCTUALITY = f"""
SELECT airline_code, atd > std + INTERVAL 15 MINUTE AS is_late, count(*) AS flights,
       avg(ground_min) AS avg_ground_min, avg(unload_min) AS avg_unload_min,
       avg(cleaning_min) AS avg_cleaning_min, avg(boarding_min) AS avg_boarding_min
FROM flights f
LEFT JOIN ({TURNAROUND_TIMELINE}) t ON t.flight_number = f.flight_number AND t.op_date = std::DATE
WHERE std IS NOT NULL AND atd IS NOT NULL
GROUP BY ALL
"""

DEPARTURE_PUNCTUALITY = f"""
SELECT (3 - grouping(terminal_code) - grouping(airline_code) - grouping(op_date))::INTEGER AS level,
       terminal_code, airline_code, op_date, count(*) AS flights,
       avg((delay <= 15)::INTEGER) AS on_time_rate, avg(delay) AS avg_delay_min
FROM (SELECT *, std::DATE AS op_date, {minutes("std", "atd")} AS delay FROM flights)
WHERE delay IS NOT NULL
GROUP BY ROLLUP (terminal_code, airline_code, op_date)
HAVING count(*) > 0
"""

STAND_CONFLICTS = f"""
SELECT a.stand, a.flight_id AS flight_id_a, b.flight_id AS flight_id_b,
       {minutes("greatest(a.ata, b.ata)", "least(a.atd, b.atd)")} AS overlap_min,
       (a.sta < a.std AND b.sta < b.std AND a.sta < b.std AND b.sta < a.std) IS TRUE AS planned
FROM flights a
JOIN flights b ON a.stand = b.stand AND a.flight_id < b.flight_id
WHERE a.ata < a.atd AND b.ata < b.atd AND a.ata < b.atd AND b.ata < a.atd
"""

FLIGHT_OPERATIONS_SUMMARY = f"""
SELECT flight_id, flight_number, {minutes("ata", "atd")} AS turnaround_min,
       (SELECT count(*) FROM {VERSIONS} v WHERE v.flight_id = f.flight_id) AS versions,
       (SELECT status_code FROM {VERSIONS} v WHERE v.flight_id = f.flight_id AND age = 1)
           AS last_status,
       (SELECT count(DISTINCT bag_tag) FROM baggage_scans s WHERE s.flight_id = f.flight_id)
           AS scanned_bags,
       (SELECT coalesce(sum(required_staff), 0)::BIGINT FROM flight_task_requirements r
        WHERE r.flight_id = f.flight_id) AS required_staff,
       (SELECT count(DISTINCT event_type) FROM turnaround_events e
        WHERE e.flight_number = f.flight_number AND e.op_date = {OP_DATE}) AS milestones,
       coalesce(len(bag_incidents), 0) AS incidents
FROM flights f
"""

AIRLINE_WEEKLY_REVIEW = f"""
SELECT f.airline_code, date_trunc('week', {OP_DATE})::DATE AS week_start, count(*) AS flights,
       avg(stability_score) AS avg_stability_score,
       avg({minutes("ata", "atd")}) AS avg_turnaround_min,
       1000 * sum(coalesce(len(bag_incidents), 0)) FILTER (total_bags > 0)
            / sum(total_bags) FILTER (total_bags > 0) AS incidents_per_1000_bags
FROM flights f
LEFT JOIN ({FLIGHT_STABILITY}) s USING (flight_id)
WHERE f.airline_code IS NOT NULL AND {OP_DATE} IS NOT NULL
GROUP BY ALL
"""
