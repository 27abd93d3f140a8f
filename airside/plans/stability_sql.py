"""DuckDB SQL reference queries for the jobs in :mod:`airside.plans.stability`."""

from airside.plans.flights_sql import (
    FLIGHT_UPDATES_WITHOUT_TIMESTAMPS,
    LIVE_FLIGHTS_WITHOUT_TIMESTAMPS,
    VERSIONS,
    minutes,
)

_SCORE = "100 - 10 * etd_change_count - 0.5 * total_etd_shift_min"

ETD_CHANGE_METRICS = f"""
SELECT v.flight_id, min(v.op_date) AS op_date, min(v.airline_code) AS airline_code,
       count(nullif(older.etd, v.etd)) AS etd_change_count,
       {minutes("min(v.etd)", "max(v.etd)")} AS total_etd_shift_min
FROM {VERSIONS} v
LEFT JOIN {VERSIONS} older ON older.flight_id = v.flight_id AND older.n = v.n - 1
GROUP BY ALL
"""

FLIGHT_STABILITY = f"""
SELECT *, {_SCORE} AS stability_score
FROM (
    SELECT m.flight_id, m.op_date, newest.flight_number, m.airline_code, m.etd_change_count,
           coalesce(m.total_etd_shift_min, 0) AS total_etd_shift_min
    FROM ({ETD_CHANGE_METRICS}) m
    JOIN {VERSIONS} newest ON newest.flight_id = m.flight_id AND newest.age = 1
)
"""

AIRLINE_SCORECARD = f"""
SELECT airline_code, count(*) AS flights, avg(etd_change_count) AS avg_etd_changes,
       avg(total_etd_shift_min) AS avg_shift_min, avg(stability_score) AS avg_stability_score
FROM ({FLIGHT_STABILITY})
GROUP BY ALL
"""

STABILITY_RANKING = f"""
SELECT row_number() OVER (ORDER BY stability_score, op_date, flight_number, flight_id) AS position,
       *
FROM ({FLIGHT_STABILITY})
"""

LEAST_STABLE_DAILY = f"""
SELECT op_date,
       row_number() OVER (PARTITION BY op_date ORDER BY stability_score, flight_id)::INTEGER
           AS position,
       flight_id, flight_number, stability_score
FROM ({FLIGHT_STABILITY})
QUALIFY position <= 5
"""

AIRLINE_TREND = f"""
WITH fact AS ({FLIGHT_STABILITY})
SELECT d.airline_code, d.op_date, count(*) FILTER (f.op_date = d.op_date) AS flights,
       avg(f.stability_score) FILTER (f.op_date = d.op_date) AS avg_score,
       count(*) AS flights_7d, avg(f.stability_score) AS avg_score_7d
FROM (SELECT DISTINCT airline_code, op_date FROM fact) d
JOIN fact f ON f.airline_code = d.airline_code AND f.op_date BETWEEN d.op_date - 6 AND d.op_date
GROUP BY ALL
"""

STABILITY_FROM_MESSAGES = f"""
WITH states AS ({FLIGHT_UPDATES_WITHOUT_TIMESTAMPS})
SELECT *, {_SCORE} AS stability_score
FROM (
    SELECT f.flight_id, f.op_date, f.flight_number, f.airline_code,
           count(nullif(older.etd, s.etd)) AS etd_change_count,
           coalesce({minutes("min(s.etd)", "max(s.etd)")}, 0) AS total_etd_shift_min
    FROM ({LIVE_FLIGHTS_WITHOUT_TIMESTAMPS}) f
    JOIN states s ON s.flight_id = f.flight_id
    LEFT JOIN states older ON older.flight_id = s.flight_id AND older.version_no = s.version_no - 1
    GROUP BY ALL
)
"""
