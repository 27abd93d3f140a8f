"""DuckDB SQL reference query for the pipeline in :mod:`airside.plans.reports`."""

from airside.plans import (
    ground_sql,
    lifecycle_sql,
    procurement_sql,
    stability_sql,
    staffing_sql,
)
from airside.plans.loads_sql import PROCUREMENT_LOAD_STATUS_CTES

# These CTEs shadow the source tables so that the report queries read only the loaded rows.
_LOADED_TABLE_CTES = """
suppliers AS (FROM judged_suppliers WHERE fate = 'loaded'),
aircraft_parts AS (FROM judged_aircraft_parts WHERE fate = 'loaded'),
part_usage_monthly AS (FROM judged_part_usage_monthly WHERE fate = 'loaded'),
lcc_scenarios AS (FROM judged_lcc_scenarios WHERE fate = 'loaded'),
contract_prices AS (
    SELECT p.part_id, p.unit_price, c.supplier_id
    FROM judged_contract_prices p JOIN judged_contracts c USING (contract_id)
    WHERE p.fate = 'loaded'
),
flight_task_requirements AS (FROM known_tasks)
"""

_REPORT_METRICS = "UNION ALL BY NAME".join(
    f"(SELECT '{report}' AS report, {key}, {metric_col}::DOUBLE AS value FROM ({query}))"
    for report, key, metric_col, query in (
        (
            "build_flight_stability_mart",
            "flight_id",
            "stability_score",
            stability_sql.STABILITY_FROM_MESSAGES,
        ),
        (
            "turnaround_stats",
            "airline_code",
            "avg_turnaround_min",
            ground_sql.TURNAROUND_STATS,
        ),
        ("staffing_gap", "hour_slot, role", "staffing_gap", staffing_sql.STAFFING_GAP),
        (
            "maintenance_cost_per_hour",
            "part_id, supplier_id",
            "dmc_per_fh",
            procurement_sql.MAINTENANCE_COST_PER_HOUR,
        ),
        ("lcc_report", "scenario_id", "npv_total_cost", lifecycle_sql.COST_REPORT),
    )
)

LOADED_ROW_METRICS = f"""
WITH {PROCUREMENT_LOAD_STATUS_CTES}, known_tasks AS (
    FROM flight_task_requirements
    WHERE flight_id IS NULL OR flight_id IN (SELECT flight_id FROM flights)
)
SELECT report, flight_id, airline_code, hour_slot, role, part_id, supplier_id, scenario_id, value
FROM (WITH {_LOADED_TABLE_CTES} {_REPORT_METRICS})
"""
