"""DuckDB reference queries for :mod:`airside.streaming.ground`."""

from airside.plans.loads_sql import MILESTONES_WITHOUT_IDS
from airside.plans.staffing_sql import STAFFING_GAP

TURNAROUND_PROGRESS = f"""
SELECT flight_id, count(DISTINCT event_type) AS milestones,
       first(event_type ORDER BY event_time DESC, event_type DESC) AS last_event_type,
       max(event_time) AS last_event_time, bool_or(event_type = 'DOORS_CLOSED') AS doors_closed
FROM ({MILESTONES_WITHOUT_IDS})
WHERE event_type IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
"""

HOURLY_STAFFING_GAP = f"SELECT * EXCLUDE (ops_date) FROM ({STAFFING_GAP})"
