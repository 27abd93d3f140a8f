"""DuckDB SQL reference queries for :mod:`airside.plans.lifecycle`.

These queries sum costs year by year, whereas the library uses the closed form of the series.
"""

from airside.plans.procurement_sql import (
    DEDUPLICATED_USAGE,
    PART_RELIABILITY,
    PRICE_ESCALATION,
)


def _yearly_costs_sql(escalation: str = "annual_esc_pct") -> str:
    return f"""[
        annual_fh::DOUBLE / fh_per_failure::DOUBLE
            * (base_unit_price * pow(1 + ({escalation}) / 100, y - 1) + interrupt_cost_per_event)
        FOR y IN range(1, horizon_years + 1)
    ]"""


def _npv_sql(rate: str = "discount_rate", escalation: str = "annual_esc_pct") -> str:
    costs = _yearly_costs_sql(escalation)
    return (
        f"list_sum(list_transform({costs}, lambda cost, y: cost / pow(1 + {rate}, y)))"
    )


IS_VALID_SCENARIO = """
horizon_years >= 1 AND fh_per_failure IS DISTINCT FROM 0 AND discount_rate IS DISTINCT FROM -1
"""
_HAS_YEARLY_COSTS = """
horizon_years >= 1 AND fh_per_failure <> 0
AND annual_fh + base_unit_price + annual_esc_pct + interrupt_cost_per_event IS NOT NULL
"""

SCENARIOS_WITH_NPV = f"(SELECT *, {_npv_sql()} AS npv_total_cost FROM lcc_scenarios WHERE {IS_VALID_SCENARIO})"
_COMPARABLE_SCENARIOS = f"(FROM {SCENARIOS_WITH_NPV} WHERE part_id IS NOT NULL AND npv_total_cost IS NOT NULL)"

NET_PRESENT_VALUES = f"""
SELECT scenario_id, npv_total_cost
FROM {SCENARIOS_WITH_NPV} s
ANTI JOIN lcc_scenarios earlier
       ON earlier.scenario_name = s.scenario_name AND earlier.scenario_id < s.scenario_id
"""

COST_REPORT = f"""
SELECT scenario_id, scenario_name, part_number, supplier_name, npv_total_cost
FROM {SCENARIOS_WITH_NPV}
JOIN aircraft_parts USING (part_id)
JOIN suppliers USING (supplier_id)
"""

DISCOUNTED_SCHEDULE = f"""
SELECT scenario_id, scenario_name, y::INTEGER AS year,
       annual_fh::DOUBLE / fh_per_failure::DOUBLE AS failures_per_year,
       base_unit_price * pow(1 + annual_esc_pct / 100, y - 1) AS unit_price_year,
       failures_per_year * unit_price_year AS material_cost,
       failures_per_year * interrupt_cost_per_event AS interrupt_cost,
       material_cost + interrupt_cost AS total_cost,
       discount_rate, 1 / pow(1 + discount_rate, y) AS discount_factor,
       total_cost * discount_factor AS discounted_total_cost
FROM (SELECT *, unnest(range(1, horizon_years + 1)) AS y FROM lcc_scenarios WHERE {IS_VALID_SCENARIO})
"""

CASH_FLOWS = f"""
SELECT * EXCLUDE (scenario_name, discount_factor, discounted_total_cost)
FROM ({DISCOUNTED_SCHEDULE})
"""

COST_PROFILE = f"""
SELECT part_id, year,
       sum(cost) FILTER (choice = 'baseline') AS baseline,
       sum(cost) FILTER (choice = 'exchange') AS exchange,
       sum(cost) FILTER (choice = 'overhaul') AS overhaul,
       sum(cost) FILTER (choice = 'pooled') AS pooled
FROM (
    SELECT part_id, string_split(scenario_name, ' ')[-1] AS choice,
           unnest(range(1, horizon_years + 1))::INTEGER AS year, unnest({_yearly_costs_sql()}) AS cost
    FROM lcc_scenarios
    WHERE part_id IS NOT NULL AND {_HAS_YEARLY_COSTS}
)
WHERE choice IN ('baseline', 'exchange', 'overhaul', 'pooled')
GROUP BY ALL
"""

NPV_DELTA = f"""
WITH baselines AS (
    FROM {_COMPARABLE_SCENARIOS}
    WHERE suffix(scenario_name, ' baseline')
    QUALIFY scenario_id = min(scenario_id) OVER (PARTITION BY part_id)
)
SELECT s.scenario_id, s.part_id, b.scenario_id AS baseline_id, s.npv_total_cost,
       b.npv_total_cost AS baseline_npv, round(s.npv_total_cost - b.npv_total_cost, 2) AS npv_delta
FROM {_COMPARABLE_SCENARIOS} s
JOIN baselines b ON b.part_id = s.part_id AND b.scenario_id <> s.scenario_id
"""

NPV_WITH_OBSERVED_RELIABILITY = f"""
SELECT scenario_id, is_observed, fh_per_failure, {_npv_sql()} AS npv_total_cost
FROM (
    SELECT s.* EXCLUDE (fh_per_failure), r.part_id IS NOT NULL AS is_observed,
           coalesce(r.fh_per_failure, s.fh_per_failure::DOUBLE) AS fh_per_failure
    FROM lcc_scenarios s
    LEFT JOIN ({PART_RELIABILITY}) r ON r.part_id = s.part_id AND r.fh > 0 AND r.removals > 0
)
WHERE {IS_VALID_SCENARIO}
"""

NPV_WITH_FITTED_ESCALATION = f"""
WITH fits AS (
    FROM ({PRICE_ESCALATION})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY part_id, supplier_id ORDER BY price_rows DESC, currency
    )
)
SELECT scenario_id, is_fitted, annual_esc_pct, {_npv_sql()} AS npv_total_cost
FROM (
    SELECT s.* EXCLUDE (annual_esc_pct), annual_factor IS NOT NULL AS is_fitted,
           coalesce(100 * annual_factor - 100, s.annual_esc_pct::DOUBLE) AS annual_esc_pct
    FROM lcc_scenarios s
    LEFT JOIN fits USING (part_id, supplier_id)
)
WHERE {IS_VALID_SCENARIO}
"""

CHEAPEST_OPTIONS = f"""
SELECT part_id, horizon_years, options, scenario_id, supplier_id, npv_total_cost, price_misleads
FROM (
    SELECT *, count(*) OVER choice AS options, min(npv_total_cost) OVER choice AS least_npv,
           min(base_unit_price) OVER choice < base_unit_price AS price_misleads
    FROM {_COMPARABLE_SCENARIOS}
    WINDOW choice AS (PARTITION BY part_id, horizon_years)
)
WHERE npv_total_cost - least_npv <= 0.001
QUALIFY scenario_id = min(scenario_id) OVER (PARTITION BY part_id, horizon_years)
"""

SENSITIVITY = f"""
SELECT scenario_id, rate_pct, esc_shift_pct,
       {_npv_sql("rate_pct / 100", "annual_esc_pct + esc_shift_pct")} AS npv_total_cost
FROM (
    SELECT *, unnest([-1, 0, 1]) AS esc_shift_pct
    FROM (SELECT *, unnest([0, 4, 8, 12]) AS rate_pct FROM lcc_scenarios WHERE {_HAS_YEARLY_COSTS})
)
"""

DERIVED_SCENARIOS = f"""
WITH offers AS (
    SELECT part_id, supplier_id, currency, unit_price AS base_unit_price
    FROM contract_prices
    WHERE supplier_id IS NOT NULL AND currency IS NOT NULL AND unit_price > 0
      AND DATE '2026-04-12' BETWEEN effective_from AND coalesce(effective_to, DATE '9999-12-31')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY part_id, supplier_id, currency
        ORDER BY effective_from DESC, contract_price_id DESC)
), flown AS (
    SELECT part_id, 12 * avg(flight_hours) AS annual_fh, list(last_day(year_month)) AS months
    FROM {DEDUPLICATED_USAGE} WHERE flight_hours IS NOT NULL GROUP BY ALL
), scenarios AS (
    SELECT part_id, supplier_id, currency, base_unit_price, annual_fh, fh_per_failure,
           annual_fh / fh::DOUBLE * coalesce(len(
               [i FOR i IN interruptions IF list_contains(months, last_day(i.event_date))]), 0)
               AS interruptions_per_year,
           coalesce(annual_factor, 1) AS annual_factor
    FROM offers
    JOIN ({PART_RELIABILITY}) USING (part_id)
    JOIN flown USING (part_id)
    LEFT JOIN aircraft_parts USING (part_id)
    LEFT JOIN ({PRICE_ESCALATION}) USING (part_id, supplier_id, currency)
    WHERE fh > 0 AND removals > 0
)
SELECT *, list_sum([
    (annual_fh / fh_per_failure * base_unit_price * pow(annual_factor, y - 1)
     + 20000 * interruptions_per_year) / pow(1.08, y) FOR y IN range(1, 11)]) AS npv_total_cost
FROM scenarios
"""
