"""DuckDB reference queries for :mod:`airside.plans.baggage`."""

from airside.plans.flights_sql import FLIGHT_HISTORY, minutes

EXPLODED_INCIDENTS = """(
    SELECT flight_id, position, entry.*
    FROM (
        SELECT flight_id, unnest(bag_incidents) AS entry,
               generate_subscripts(bag_incidents, 1)::INTEGER AS position
        FROM flights
    )
)"""

# Deduplicated bag scans, each with the next scan's location and the minutes until that scan.
BAG_READS = f"""
SELECT *, lead(location) OVER trail AS next_location,
       {minutes("scan_time", "lead(scan_time) OVER trail")} AS leg_min
FROM (SELECT DISTINCT flight_id, bag_tag, scan_time, location FROM baggage_scans)
WHERE flight_id IS NOT NULL AND bag_tag IS NOT NULL AND scan_time IS NOT NULL
  AND location IS NOT NULL
WINDOW trail AS (PARTITION BY flight_id, bag_tag ORDER BY scan_time, location)
"""

TRANSFER_DWELL = f"""
WITH transfers AS (
    FROM baggage_scans
    WHERE is_transfer AND scan_time IS NOT NULL AND flight_id IS NOT NULL AND bag_tag IS NOT NULL
), offloads AS (
    SELECT flight_id, bag_tag, min(scan_time) AS offload_time
    FROM transfers
    WHERE scan_type = 'OFFLOAD'
    GROUP BY ALL
)
SELECT *, {minutes("offload_time", "reload_time")} AS dwell_min
FROM (
    SELECT o.*, min(t.scan_time) AS reload_time
    FROM offloads o
    LEFT JOIN transfers t ON t.flight_id = o.flight_id AND t.bag_tag = o.bag_tag
          AND t.scan_type = 'ONLOAD_TRANS' AND t.scan_time >= o.offload_time
    GROUP BY ALL
)
"""

MISHANDLING_RATES = """
SELECT flight_id, total_bags, coalesce(len(bag_incidents), 0) AS incidents,
       CASE WHEN total_bags > 0 THEN 1000 * incidents / total_bags END AS per_1000_bags
FROM flights
WHERE total_bags IS NOT NULL
"""

BAG_COUNT_RECONCILIATION = """
WITH counts AS (
    SELECT flight_id, total_bags AS declared_bags, count(DISTINCT bag_tag) AS scanned_bags
    FROM flights
    FULL JOIN baggage_scans USING (flight_id)
    WHERE flight_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN flight_id NOT IN (SELECT flight_id FROM flights) THEN 'UNKNOWN_FLIGHT'
               WHEN declared_bags IS NULL THEN 'UNDECLARED'
               WHEN declared_bags = scanned_bags THEN 'MATCH'
               WHEN scanned_bags = 0 THEN 'NOT_SCANNED'
               WHEN scanned_bags < declared_bags THEN 'SHORT'
               ELSE 'EXCESS' END AS status
FROM counts
"""

INCIDENT_RESOLUTION = f"""
SELECT incident_type, cause_code, count(*) AS incidents,
       count(*) FILTER (status = 'OPEN') AS open_incidents,
       avg(took) FILTER (took >= 0) AS avg_hours_to_close,
       max(took) FILTER (took >= 0) AS max_hours_to_close
FROM (SELECT *, {minutes("created_at", "closed_at")} / 60 AS took FROM {EXPLODED_INCIDENTS})
GROUP BY ALL
"""

INCIDENT_LAST_SCAN = f"""
SELECT i.flight_id, i.position, i.bag_tag, i.created_at, s.scan_time AS last_scan_time,
       s.scan_type AS last_scan_type, s.location AS last_location
FROM {EXPLODED_INCIDENTS} i
LEFT JOIN baggage_scans s
       ON s.flight_id = i.flight_id AND s.bag_tag = i.bag_tag AND s.scan_time <= i.created_at
QUALIFY 1 = row_number() OVER (
    PARTITION BY i.flight_id, i.position
    ORDER BY s.scan_time DESC, s.scan_type NULLS LAST, s.location NULLS LAST
)
"""

SCANS_BY_FLIGHT_STATUS = f"""
SELECT h.airline_code, h.status_code, s.scan_type, count(*) AS scans,
       count(DISTINCT s.flight_id) AS flights
FROM (SELECT DISTINCT * FROM baggage_scans) s
ASOF JOIN (FROM ({FLIGHT_HISTORY}) WHERE valid_to IS DISTINCT FROM valid_from) h
       ON h.flight_id = s.flight_id AND s.scan_time >= h.valid_from
GROUP BY ALL
"""

ROUTE_TRANSITIONS = f"""
SELECT location AS from_location, next_location AS to_location, count(*) AS moves,
       count(DISTINCT (flight_id, bag_tag)) AS bags, avg(leg_min) AS avg_minutes,
       max(leg_min) AS max_minutes
FROM ({BAG_READS})
WHERE next_location IS NOT NULL
GROUP BY ALL
"""

FREQUENT_TAGS = """
SELECT bag_tag, count(*) AS approx_scans, (sum(count(*)) OVER ())::BIGINT AS total_scans
FROM baggage_scans
WHERE bag_tag IS NOT NULL
GROUP BY bag_tag
QUALIFY approx_scans * 1000 >= total_scans
"""

ALL_SCANS = "SELECT * FROM baggage_scans"
