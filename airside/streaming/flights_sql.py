"""DuckDB reference queries for :mod:`airside.streaming.flights` jobs with no batch equivalent."""

from airside.plans.flights_sql import VERSIONS

LIVE_FLIGHTS = f"""
SELECT flight_id, * EXCLUDE (flight_id, change_ts, changed_by, received_ts, n, age),
       change_ts AS last_update_ts
FROM {VERSIONS}
WHERE age = 1
"""
