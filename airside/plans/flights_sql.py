"""DuckDB reference queries for :mod:`airside.plans.flights`."""


def minutes(start: str, end: str) -> str:
    """Return a SQL expression for the signed fractional minutes between two timestamps."""
    return f"(date_diff('microsecond', {start}, {end}) / 6e7)"


OP_DATE = "CAST(coalesce(std, sta) AS DATE)"

# Deduplicated changes, numbered per flight in ascending (n) and descending (age) order.
VERSIONS = """(
    SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY change_ts, change_seq) AS n,
           row_number() OVER (PARTITION BY flight_id ORDER BY change_ts DESC, change_seq DESC)
               AS age
    FROM (SELECT DISTINCT * FROM flight_changes)
)"""

# The next two queries omit the audit columns that hold the run timestamp and user.
LIVE_FLIGHTS_WITHOUT_TIMESTAMPS = f"""
SELECT flight_id, flight_number, {OP_DATE} AS op_date, airline_code, origin, destination, std, sta,
       std AS etd, sta AS eta, atd, ata, if(atd IS NULL, 'SCHED', 'DEPARTED') AS status_code,
       CAST(NULL AS VARCHAR) AS gate, stand, terminal_code
FROM flights
WHERE {OP_DATE} IS NOT NULL AND flight_number || airline_code || origin || destination IS NOT NULL
"""

FLIGHT_UPDATES_WITHOUT_TIMESTAMPS = """
WITH prefixes AS (
    SELECT *, CAST(unnest(range(coalesce(len(updates), 0) + 1)) AS INTEGER) AS version_no
    FROM flights
)
SELECT flight_id, version_no, flight_number,
       std + to_minutes(coalesce(list_sum([u.delay_min FOR u IN updates[1:version_no]]), 0)::BIGINT)
           AS etd,
       coalesce([u.status_code FOR u IN updates[1:version_no] IF u.status_code IS NOT NULL][-1],
                if(atd IS NULL, 'SCHED', 'DEPARTED')) AS status_code
FROM prefixes
"""

FLIGHT_HISTORY = f"""
SELECT v.change_seq AS history_id, v.flight_id, v.flight_number, v.op_date, v.airline_code,
       v.origin, v.destination, v.std, v.sta, v.etd, v.eta, v.atd, v.ata, v.status_code, v.gate,
       v.stand, v.terminal_code, v.change_ts AS valid_from, newer.change_ts AS valid_to,
       CASE WHEN v.n = 1 THEN 'INSERT'
            WHEN v.etd IS DISTINCT FROM older.etd THEN 'ETD_CHANGE'
            WHEN v.status_code IS DISTINCT FROM older.status_code THEN 'STATUS_CHANGE'
            WHEN v.gate IS DISTINCT FROM older.gate THEN 'GATE_CHANGE'
            ELSE 'OTHER_UPDATE' END AS change_reason,
       v.changed_by
FROM {VERSIONS} v
LEFT JOIN {VERSIONS} older ON older.flight_id = v.flight_id AND older.n = v.n - 1
LEFT JOIN {VERSIONS} newer ON newer.flight_id = v.flight_id AND newer.n = v.n + 1
"""

FIRST_AND_LAST_CHANGED_FLIGHTS = f"""
FROM ({FLIGHT_HISTORY})
WHERE flight_id IN (
    SELECT unnest([arg_min(flight_id, change_seq), arg_max(flight_id, change_seq)])
    FROM flight_changes
)
"""

_EARLY_CHANGES = "(FROM flight_changes WHERE received_ts < TIMESTAMP '2026-04-06')"

MERGED_HISTORY = f"""
SELECT merged.*,
       CASE WHEN early.history_id IS NULL THEN 'ADDED'
            WHEN early.valid_to IS DISTINCT FROM merged.valid_to
              OR early.change_reason <> merged.change_reason THEN 'CHANGED'
            ELSE 'KEPT' END AS merge_action
FROM ({FLIGHT_HISTORY}) merged
LEFT JOIN ({FLIGHT_HISTORY.replace("flight_changes", _EARLY_CHANGES)}) early
       ON early.history_id = merged.history_id
"""

CLASSIFIED_CHANGES = f"""
SELECT history_id AS change_seq, flight_id, valid_from AS change_ts, changed_by, change_reason
FROM ({FLIGHT_HISTORY})
"""

CHANGE_REASON_SUMMARY = f"""
SELECT CAST(valid_from AS DATE) AS change_date, changed_by, change_reason, count(*) AS changes,
       count(DISTINCT flight_id) AS flights
FROM ({FLIGHT_HISTORY})
GROUP BY ALL
"""

STATE_AT_TASK_START = f"""
SELECT r.req_id, r.flight_id, r.start_time, h.history_id, h.valid_from, h.etd, h.status_code, h.gate
FROM flight_task_requirements r
LEFT JOIN ({FLIGHT_HISTORY}) h
       ON h.flight_id = r.flight_id AND h.valid_from <= r.start_time
      AND r.start_time < coalesce(h.valid_to, 'infinity')
"""

OPEN_FLIGHTS_BOARD = f"""
SELECT flight_id, flight_number, airline_code, std, etd, status_code, gate,
       {minutes("std", "etd")} AS expected_delay_min
FROM ({FLIGHT_HISTORY})
WHERE valid_from <= TIMESTAMP '2026-03-23 08:00:00'
  AND coalesce(valid_to, 'infinity') > TIMESTAMP '2026-03-23 08:00:00'
  AND std IS NOT NULL AND status_code NOT IN ('DEPARTED', 'CANCELLED')
"""

ETD_NET_SHIFT = f"""
SELECT *, {minutes("first_etd", "last_etd")} AS net_etd_shift_min
FROM (
    SELECT flight_id, first(etd ORDER BY n) FILTER (etd IS NOT NULL) AS first_etd,
           first(etd ORDER BY age) FILTER (etd IS NOT NULL) AS last_etd
    FROM {VERSIONS}
    GROUP BY ALL
)
"""

ETD_ESTIMATE_ERROR = f"""
WITH probes AS (
    SELECT flight_id, airline_code, atd, unnest([30, 60, 180, 360]) AS lead_min
    FROM {VERSIONS}
    WHERE age = 1
), errors AS (
    SELECT p.airline_code, p.lead_min, {minutes("v.etd", "p.atd")} AS error_min
    FROM probes p
    JOIN {VERSIONS} v ON v.flight_id = p.flight_id AND v.change_ts <= p.atd - to_minutes(p.lead_min)
    QUALIFY v.n = max(v.n) OVER (PARTITION BY p.flight_id, p.lead_min)
)
SELECT airline_code, lead_min, count(*) AS flights, avg(error_min) AS mean_error_min,
       avg(abs(error_min)) AS mean_abs_error_min
FROM errors
WHERE error_min IS NOT NULL
GROUP BY ALL
"""

EXPECTED_HISTORY_VIOLATIONS = """
SELECT unnest([
           'only the first version is an insert', 'no version is stored twice',
           'a version ends where the next begins', 'only the last version is open'
       ]) AS rule,
       count(DISTINCT change_seq) AS versions_checked, 0::BIGINT AS violations
FROM flight_changes
"""

TIME_IN_STATUS = f"""
SELECT airline_code, status_code, count(*) AS flights, avg(spent) AS avg_minutes,
       max(spent) AS max_minutes
FROM (
    SELECT flight_id, airline_code, status_code, sum({minutes("valid_from", "valid_to")}) AS spent
    FROM ({FLIGHT_HISTORY})
    GROUP BY ALL
)
WHERE spent IS NOT NULL
GROUP BY ALL
"""

FEED_LATENESS = f"""
SELECT changed_by, count(*) AS changes, count(*) FILTER (first_arrival < received_ts) AS overtaken,
       avg(lag_min) AS avg_lag_min, max(lag_min) AS max_lag_min
FROM (
    SELECT *, {minutes("change_ts", "received_ts")} AS lag_min,
           min(received_ts) OVER (PARTITION BY flight_id ORDER BY age) AS first_arrival
    FROM {VERSIONS}
)
GROUP BY ALL
"""
