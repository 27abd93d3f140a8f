"""DuckDB reference query for :mod:`airside.plans.build`."""

from airside.plans import (
    flights_sql,
    ground_sql,
    lifecycle_sql,
    procurement_sql,
    stability_sql,
    staffing_sql,
)

CONTROL_TOTALS = "UNION ALL".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, sum({column})::DOUBLE AS control_total
    FROM ({query})
    """
    for table, column, query in (
        ("scd2_history", "NULL", flights_sql.FLIGHT_HISTORY),
        ("flight_stability", "total_etd_shift_min", stability_sql.FLIGHT_STABILITY),
        ("airline_scorecard", "flights", stability_sql.AIRLINE_SCORECARD),
        ("turnaround_stats", "flights", ground_sql.TURNAROUND_STATS),
        ("staffing_gap", "total_required_staff", staffing_sql.STAFFING_GAP),
        (
            "maintenance_cost_per_hour",
            "dmc_per_fh",
            procurement_sql.MAINTENANCE_COST_PER_HOUR,
        ),
        ("lcc_npv", "npv_total_cost", lifecycle_sql.NET_PRESENT_VALUES),
        ("lcc_report", "npv_total_cost", lifecycle_sql.COST_REPORT),
    )
)
