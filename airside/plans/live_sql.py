"""DuckDB SQL reference query for :mod:`airside.plans.live`."""

from airside.plans.flights_sql import OP_DATE, LIVE_FLIGHTS_WITHOUT_TIMESTAMPS

# Omits last_update_ts, which depends on when the job runs.
UPDATED_FLIGHTS_WITHOUT_TIMESTAMPS = f"""
WITH messages AS (
    SELECT flight_id AS sender, flight_number, {OP_DATE} AS op_date, unnest(updates) AS message,
           generate_subscripts(updates, 1) AS place
    FROM flights
), inboxes AS (
    SELECT flight_number, op_date, list(message ORDER BY place, sender) AS inbox
    FROM messages GROUP BY ALL
), addressed AS (
    SELECT *, [status_code] || coalesce([m.status_code FOR m IN inbox], []) AS statuses
    FROM ({LIVE_FLIGHTS_WITHOUT_TIMESTAMPS}) LEFT JOIN inboxes USING (flight_number, op_date)
), ended AS (
    SELECT *, [s FOR s IN statuses IF s IS NOT NULL][-1] AS last_status,
           [s FOR s IN statuses[:-2] IF s IS NOT NULL][-1] AS status_before
    FROM addressed
)
SELECT flight_id, flight_number, op_date,
       etd + to_minutes(coalesce(list_sum([m.delay_min FOR m IN inbox]), 0)::BIGINT) AS etd,
       last_status AS status_code, len(statuses) AS versions,
       CASE WHEN inbox IS NULL THEN 'INSERT'
            WHEN ended.etd IS NOT NULL AND inbox[-1].delay_min <> 0 THEN 'ETD_CHANGE'
            WHEN last_status <> status_before THEN 'STATUS_CHANGE'
            ELSE 'OTHER_UPDATE' END AS change_reason
FROM ended
"""
