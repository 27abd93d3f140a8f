"""DuckDB SQL reference queries for the jobs in :mod:`airside.plans.quality`."""

from airside.plans.flights_sql import OP_DATE
from airside.plans.stability_sql import FLIGHT_STABILITY

NULL_COUNTS = "UNION ALL".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows_checked,
           count(*) - count({OP_DATE if column == "op_date" else column}) AS violations
    FROM {table}
    """
    for table, columns in {
        "flights": (
            "flight_number",
            "airline_code",
            "origin",
            "destination",
            "op_date",
        ),
        "contract_prices": ("contract_code", "start_date"),
        "po_lines": ("po_number", "po_date"),
    }.items()
    for column in columns
)

DUPLICATE_KEYS = f"""
SELECT *, count(*) AS n
FROM (
    SELECT 'suppliers' AS table_name, supplier_code AS key_text, NULL::BIGINT AS key_id,
           NULL::DATE AS key_date
    FROM suppliers
    UNION ALL
    SELECT 'aircraft_parts', part_number, NULL, NULL FROM aircraft_parts
    UNION ALL
    SELECT 'lcc_scenarios', scenario_name, NULL, NULL
    FROM lcc_scenarios WHERE scenario_name IS NOT NULL
    UNION ALL
    SELECT 'part_usage_monthly', NULL, part_id, year_month FROM part_usage_monthly
    UNION ALL
    SELECT 'flights', flight_number, NULL, {OP_DATE} FROM flights
    WHERE flight_number IS NOT NULL AND {OP_DATE} IS NOT NULL
)
GROUP BY ALL
HAVING n > 1
"""

_PARENT_TABLES = {
    "flight_id": "flights",
    "part_id": "aircraft_parts",
    "supplier_id": "suppliers",
    "contract_id": "contract_prices",
}
_CHILD_TABLES = {
    "flight_id": ("flight_changes", "baggage_scans", "flight_task_requirements"),
    "part_id": ("contract_prices", "po_lines", "part_usage_monthly", "lcc_scenarios"),
    "supplier_id": ("contract_prices", "po_lines", "lcc_scenarios"),
    "contract_id": ("po_lines",),
}

ORPHAN_KEYS = """
SELECT 'flights' AS table_name, 'terminal_code' AS column_name, NULL::BIGINT AS missing_id,
       terminal_code AS missing_code, count(*) AS orphan_rows
FROM flights
WHERE terminal_code NOT IN ('TN', 'TS', 'TE', 'TW')
GROUP BY terminal_code
""" + "".join(
    f"""
    UNION ALL
    SELECT '{table}', '{column}', {column}, NULL, count(*)
    FROM {table} ANTI JOIN {_PARENT_TABLES[column]} USING ({column})
    WHERE {column} IS NOT NULL
    GROUP BY {column}
    """ for column, tables in _CHILD_TABLES.items() for table in tables
)

# Maximum length of each column, in characters.
_COLUMN_LIMITS = {
    "flights": {
        "flight_number": 10,
        "airline_code": 5,
        "origin": 10,
        "destination": 10,
        "terminal_code": 5,
        "stand": 10,
    },
    "turnaround_events": {"event_type": 50, "source": 30},
    "baggage_scans": {"bag_tag": 20, "scan_type": 20, "location": 50},
    "rosters": {"staff_name": 100, "role": 30, "terminal": 5},
    "suppliers": {"supplier_code": 20, "supplier_name": 100, "region": 20},
    "aircraft_parts": {"part_number": 40, "description": 200, "aircraft_family": 20},
    "lcc_scenarios": {"scenario_name": 50},
}

DOMAIN_VIOLATION_COUNTS = """
SELECT 'lcc_scenarios' AS table_name, 'discount_rate' AS column_name, count(*) AS violations
FROM lcc_scenarios
WHERE abs(discount_rate) >= 10
""" + "".join(
    f"""
    UNION ALL
    SELECT '{table}', '{column}', count(*) FROM {table} WHERE length(rtrim({column}, ' ')) > {limit}
    """ for table, limits in _COLUMN_LIMITS.items() for column, limit in limits.items()
)

HEALTH_CHECKS = f"""
SELECT check_name, expected::DOUBLE AS expected, actual::DOUBLE AS actual,
       (abs(actual - expected) < 1e-6) IS TRUE AS ok
FROM (
    SELECT 'flight_count' AS check_name, (SELECT count(*) FROM flights) AS expected,
           (SELECT count(DISTINCT flight_id) FROM flight_changes) AS actual
    UNION ALL
    SELECT 'scenario_count', count(*),
           count(DISTINCT scenario_name) + count(*) - count(scenario_name)
    FROM lcc_scenarios
    UNION ALL
    SELECT 'catch_all_stability', 100, first(stability_score ORDER BY flight_id)
    FROM ({FLIGHT_STABILITY})
    WHERE flight_number = 'ZZZZ0'
)
"""
