"""DuckDB reference queries for :mod:`airside.streaming.baggage`."""

from airside.plans.baggage_sql import TRANSFER_DWELL

SCAN_THROUGHPUT = """
SELECT time_bucket(INTERVAL 15 MINUTE, scan_time) AS window_start, location, count(*) AS scans,
       count(*) - count(bag_tag) AS unread_scans, count(*) FILTER (is_transfer) AS transfer_scans
FROM (SELECT DISTINCT * FROM baggage_scans)
WHERE scan_time IS NOT NULL
GROUP BY ALL
"""

TRANSFER_ALERTS = f"""
SELECT flight_id, bag_tag, offload_time, reload_time,
       if(reload_time IS NULL, 'NOT_RELOADED', 'LATE') AS alert
FROM ({TRANSFER_DWELL})
WHERE coalesce(reload_time, (SELECT max(scan_time) FROM baggage_scans WHERE is_transfer))
      > offload_time + INTERVAL 90 MINUTE
"""

BAG_JOURNEYS = """
WITH marked AS (
    SELECT bag_tag, scan_time,
           scan_time > lag(scan_time) OVER (PARTITION BY bag_tag ORDER BY scan_time)
               + INTERVAL 6 HOUR
               AS after_break
    FROM (SELECT DISTINCT * FROM baggage_scans)
    WHERE bag_tag IS NOT NULL AND scan_time IS NOT NULL
)
SELECT bag_tag, min(scan_time) AS first_scan, max(scan_time) AS last_scan, count(*) AS scans
FROM (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY bag_tag ORDER BY scan_time) AS breaks
    FROM marked
)
GROUP BY bag_tag, breaks
"""
