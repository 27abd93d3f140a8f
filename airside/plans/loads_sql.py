"""DuckDB SQL reference queries for :mod:`airside.plans.loads`."""

from airside.plans.baggage_sql import EXPLODED_INCIDENTS
from airside.plans.flights_sql import OP_DATE
from airside.plans.staffing_sql import ASSIGNMENTS

FLIGHT_NATURAL_KEYS = (
    f"(SELECT flight_id, flight_number, {OP_DATE} AS op_date FROM flights)"
)


def _load_counts_sql(table: str, source: str, match_count: str = "1") -> str:
    """Build SQL for a table's load counts; each source row ``c`` loads ``match_count`` times."""
    return f"""
    SELECT '{table}' AS table_name, count(*) AS rows_in, coalesce(sum(n), 0)::BIGINT AS rows_loaded,
           count(*) FILTER (n = 0) AS rows_rejected
    FROM (SELECT {match_count} AS n FROM {source} c)
    """


_NATURAL_KEY_MATCH_COUNT = f"""(
    SELECT count(*) FROM {FLIGHT_NATURAL_KEYS} f
    WHERE f.flight_number = c.flight_number AND f.op_date = c.op_date
)"""
_ID_MATCH_COUNT = (
    "(c.flight_id IS NULL OR c.flight_id IN (SELECT flight_id FROM flights))::INTEGER"
)
_FLIGHTS_WITH_BAGS = (
    "(FROM flights WHERE coalesce(total_bags, transfer_bags, local_bags) IS NOT NULL)"
)

OPERATIONS_LOAD_COUNTS = "UNION ALL".join(
    [
        _load_counts_sql("flights", "flights"),
        _load_counts_sql(
            "turnaround_events", "turnaround_events", _NATURAL_KEY_MATCH_COUNT
        ),
        _load_counts_sql("baggage_flights", _FLIGHTS_WITH_BAGS),
        _load_counts_sql("baggage_scans", "baggage_scans", _ID_MATCH_COUNT),
        _load_counts_sql("baggage_incidents", EXPLODED_INCIDENTS),
        _load_counts_sql("rosters", "rosters"),
        _load_counts_sql(
            "flight_task_requirements", "flight_task_requirements", _ID_MATCH_COUNT
        ),
        _load_counts_sql("task_assignments", ASSIGNMENTS, _NATURAL_KEY_MATCH_COUNT),
    ]
)


def headers_sql(table: str, header_id_col: str, row_id_col: str) -> str:
    """Build SQL that selects the first detail row of each header."""
    return f"""(
        FROM {table} WHERE {header_id_col} IS NOT NULL
        QUALIFY {row_id_col} = min({row_id_col}) OVER (PARTITION BY {header_id_col})
    )"""


_PARENT_TABLES = {
    "supplier_id": "suppliers",
    "part_id": "aircraft_parts",
    "contract_id": "contracts",
    "po_id": "po_headers",
}


def _load_status_sql(
    source: str, row_id_col: str = "0", unique_key: str = "NULL", *parents: str
) -> str:
    """Build SQL that labels each source row as loaded, skipped or rejected in column ``fate``."""
    fk_checks = [
        f"({fk_col} IS NULL OR {fk_col} IN "
        f"(SELECT {fk_col} FROM judged_{_PARENT_TABLES[fk_col]} WHERE fate = 'loaded'))"
        for fk_col in parents
    ]
    return f"""
    SELECT *, CASE WHEN NOT has_parents THEN 'rejected'
                   WHEN {unique_key} IS NULL THEN 'loaded'
                   WHEN {row_id_col} = min({row_id_col}) OVER (PARTITION BY has_parents, {unique_key})
                       THEN 'loaded'
                   ELSE 'skipped' END AS fate
    FROM (SELECT *, {" AND ".join(fk_checks) or "true"} AS has_parents FROM {source})
    """


_CONTRACT_HEADERS = headers_sql("contract_prices", "contract_id", "contract_price_id")
_ORDER_HEADERS = headers_sql("po_lines", "po_id", "po_line_id")
_INTERRUPTIONS = "(SELECT part_id, unnest(interruptions) FROM aircraft_parts)"
_LOAD_STATUS_QUERIES = {
    "suppliers": _load_status_sql("suppliers", "supplier_id", "supplier_code"),
    "aircraft_parts": _load_status_sql("aircraft_parts", "part_id", "part_number"),
    "contracts": _load_status_sql(
        _CONTRACT_HEADERS, "contract_id", "contract_code", "supplier_id"
    ),
    "contract_prices": _load_status_sql(
        "contract_prices", "0", "NULL", "contract_id", "part_id"
    ),
    "po_headers": _load_status_sql(
        _ORDER_HEADERS, "po_id", "po_number", "supplier_id", "contract_id"
    ),
    "po_lines": _load_status_sql("po_lines", "0", "NULL", "po_id", "part_id"),
    "part_usage_monthly": _load_status_sql(
        "part_usage_monthly", "report_id", "part_id || ' ' || year_month", "part_id"
    ),
    "interruptions": _load_status_sql(_INTERRUPTIONS, "0", "NULL", "part_id"),
    "lcc_scenarios": _load_status_sql(
        "lcc_scenarios", "scenario_id", "scenario_name", "part_id", "supplier_id"
    ),
}

PROCUREMENT_LOAD_STATUS_CTES = ", ".join(
    f"judged_{table} AS ({query})" for table, query in _LOAD_STATUS_QUERIES.items()
)

PROCUREMENT_LOAD_COUNTS = "WITH " + PROCUREMENT_LOAD_STATUS_CTES + "UNION ALL".join(f"""
        SELECT '{table}' AS table_name, count(*) FILTER (fate = 'loaded') AS rows_loaded,
               count(*) FILTER (fate = 'skipped') AS rows_skipped,
               count(*) FILTER (fate = 'rejected') AS rows_rejected
        FROM judged_{table}
        """ for table in _LOAD_STATUS_QUERIES)

# Omits event_id, because the generated ids are arbitrary.
MILESTONES_WITHOUT_IDS = f"""
SELECT flight_id, event_type, event_time, workgroup, source
FROM turnaround_events
JOIN {FLIGHT_NATURAL_KEYS} USING (flight_number, op_date)
"""

USAGE_AFTER_TWO_BATCHES = """
SELECT part_id, year_month, report_id, aircraft_family, flight_hours, flight_cycles, removals,
       if(received_date < DATE '2025-07-01', 1, 2) AS batch_no
FROM part_usage_monthly
QUALIFY row_number() OVER (PARTITION BY part_id, year_month ORDER BY batch_no, report_id) = 1
"""

NUMBERED_SCANS = """
SELECT row_number() OVER (
           ORDER BY scan_time NULLS LAST, flight_id NULLS LAST, bag_tag NULLS LAST,
                    scan_type NULLS LAST, location NULLS LAST, is_transfer NULLS LAST
       ) AS scan_id, *
FROM baggage_scans
"""

SCHEDULED_AIRLINES = """
SELECT airline_code, NULL::VARCHAR AS airline_name,
       first(origin ORDER BY visits DESC, origin) AS hub_airport, NULL::VARCHAR AS alliance
FROM (SELECT airline_code, origin, count(origin) AS visits FROM flights GROUP BY ALL)
WHERE airline_code IS NOT NULL
GROUP BY airline_code
"""
