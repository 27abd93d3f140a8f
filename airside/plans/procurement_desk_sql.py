"""DuckDB SQL equivalents of the jobs in :mod:`airside.plans.procurement_desk`."""

from airside.plans.lifecycle_sql import SCENARIOS_WITH_NPV, DISCOUNTED_SCHEDULE
from airside.plans.loads_sql import headers_sql
from airside.plans.procurement_sql import DEDUPLICATED_USAGE, total

UNDELIVERED_LINES = """
SELECT po_line_id, supplier_id, part_id, quantity, promised_date
FROM po_lines
WHERE promised_date IS NOT NULL AND delivered_date IS NULL AND status IS DISTINCT FROM 'CANCELLED'
"""

DELIVERY_OUTCOMES = """
SELECT po_line_id, supplier_id,
       if(status = 'CANCELLED', 'CANCELLED', CASE sign(delivered_date - promised_date)
            WHEN -1 THEN 'EARLY' WHEN 0 THEN 'ON_TIME' WHEN 1 THEN 'LATE'
            ELSE if(delivered_date IS NULL, 'PENDING', 'UNPROMISED') END) AS outcome
FROM po_lines
"""

INVOICE_AMOUNTS = """
SELECT po_line_id, currency,
       abs(round(quantity::DECIMAL(20,2) * unit_price, 2))::DECIMAL(24,2) AS amount,
       sign(quantity) * sign(unit_price) < 0 AS is_credit
FROM po_lines
"""

REGIONAL_SPEND = f"""
SELECT s.region, oem_flag, currency, count(*) AS lines, {total("unit_price")} AS spend
FROM po_lines
JOIN suppliers s USING (supplier_id)
GROUP BY ALL
"""

SUPPLIER_ORDER_RANGES = """
SELECT supplier_id, currency, min(po_date) AS min_po_date, max(po_date) AS max_po_date,
       min(po_number) AS min_po_number, max(po_number) AS max_po_number,
       min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price
FROM po_lines
GROUP BY ALL
"""

NET_CONTRACT_PRICES = """
SELECT contract_price_id, currency,
       (unit_price::DECIMAL(20,4) * (100 - coalesce(discount_pct, 0)) * 0.01)::DECIMAL(22,8)
           AS net_price,
       net_price::DOUBLE / nullif(warranty_months, 0) AS net_per_warranty_month
FROM contract_prices
"""

CONTRACT_YEARS = f"""
SELECT contract_id, supplier_id,
       unnest(range(year(start_date), year(end_date) + 1))::INTEGER AS year
FROM {headers_sql("contract_prices", "contract_id", "contract_price_id")}
WHERE end_date >= start_date
"""

FLEET_USAGE_BY_MONTH = f"""
SELECT aircraft_family, year_month, count(*) AS parts, sum(removals)::BIGINT AS removals,
       avg(flight_hours)::DOUBLE AS avg_flight_hours
FROM {DEDUPLICATED_USAGE}
GROUP BY ALL
"""

CHAPTER_RELIABILITY = f"""
SELECT ata_chapter, count(DISTINCT part_id) AS parts, sum(u.removals)::BIGINT AS removals,
       sum(flight_hours)::DOUBLE / nullif(sum(u.removals), 0) AS fh_per_failure
FROM {DEDUPLICATED_USAGE} u
JOIN aircraft_parts USING (part_id)
GROUP BY ALL
"""

SCENARIO_PRICE_REVIEW = """
SELECT scenario_id, part_number, supplier_name, base_unit_price,
       avg(unit_price)::DOUBLE AS avg_price
FROM lcc_scenarios
JOIN contract_prices USING (part_id, supplier_id)
JOIN aircraft_parts USING (part_id)
JOIN suppliers USING (supplier_id)
GROUP BY ALL
"""

RESOLVED_SCENARIO_NAMES = """
SELECT scenario_id, min(p.part_id) AS named_part_id, min(v.supplier_id) AS named_supplier_id,
       (named_part_id = s.part_id AND named_supplier_id = s.supplier_id) IS TRUE AS ids_agree
FROM lcc_scenarios s
LEFT JOIN aircraft_parts p ON p.part_number = string_split(scenario_name, ' ')[1]
LEFT JOIN suppliers v ON v.supplier_code = string_split(scenario_name, ' ')[2]
GROUP BY scenario_id, s.part_id, s.supplier_id
"""

STORABLE_DISCOUNT_RATES = """
SELECT scenario_id,
       CASE WHEN abs(discount_rate) < 10 THEN discount_rate END::DECIMAL(5,4) AS stored_rate,
       stored_rate::DOUBLE * 100 AS rate_pct
FROM lcc_scenarios
"""

FINAL_YEAR_PRICES = f"""
SELECT scenario_id, unit_price_year AS final_price,
       unit_price_year * discount_factor AS discounted_price
FROM ({DISCOUNTED_SCHEDULE})
QUALIFY year = max(year) OVER (PARTITION BY scenario_id)
"""

CUMULATIVE_FAILURES = f"""
SELECT scenario_id, year,
       sum(failures_per_year) OVER (PARTITION BY scenario_id ORDER BY year) AS failures_so_far
FROM ({DISCOUNTED_SCHEDULE})
"""

COSTLIEST_SCENARIOS = f"""
SELECT scenario_id, scenario_name, npv_total_cost
FROM {SCENARIOS_WITH_NPV}
ORDER BY npv_total_cost DESC NULLS LAST, scenario_id
LIMIT 5
"""
