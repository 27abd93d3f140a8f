"""DuckDB SQL equivalents of the jobs in :mod:`airside.plans.procurement`."""


def total(unit_amount: str, condition: str = "true") -> str:
    """Build SQL for the exact sum of ``quantity * unit_amount``, or 0 if no rows match."""
    line_value = f"quantity::DECIMAL(20,2) * ({unit_amount})"
    return f"coalesce(sum({line_value}) FILTER ({condition}), 0)::DECIMAL(38,6)"


DEDUPLICATED_USAGE = """(
    FROM part_usage_monthly
    QUALIFY report_id = min(report_id) OVER (PARTITION BY part_id, year_month)
)"""

_IS_PURCHASE = """
supplier_id IS NOT NULL AND po_date IS NOT NULL AND quantity > 0
AND status IS DISTINCT FROM 'CANCELLED'
"""

PART_RELIABILITY = f"""
SELECT part_id, sum(flight_hours)::DECIMAL(22,1) AS fh, sum(u.removals)::BIGINT AS removals,
       sum(flight_hours)::DOUBLE / nullif(sum(u.removals), 0) AS fh_per_failure
FROM {DEDUPLICATED_USAGE} u
GROUP BY ALL
"""

ROLLING_RELIABILITY = f"""
WITH reports AS (
    SELECT part_id, date_trunc('month', year_month)::DATE AS month_start,
           coalesce(flight_hours, 0) AS flown, coalesce(removals, 0) AS removed
    FROM {DEDUPLICATED_USAGE}
), paired AS (
    SELECT m.*, flown, removed, date_diff('month', r.month_start, m.month_start) AS back
    FROM (SELECT DISTINCT part_id, month_start FROM reports) m
    JOIN reports r USING (part_id)
)
SELECT part_id, month_start, (sum(removed) FILTER (back < 3))::BIGINT AS removals_3m,
       sum(removed)::BIGINT AS removals_12m,
       (sum(flown) FILTER (back < 3))::DOUBLE / nullif(removals_3m, 0) AS fh_per_failure_3m,
       sum(flown)::DOUBLE / nullif(removals_12m, 0) AS fh_per_failure_12m
FROM paired
WHERE back BETWEEN 0 AND 11
GROUP BY part_id, month_start
"""

ANNUAL_INTERRUPTIONS = """
SELECT part_id, year(entry.event_date)::INTEGER AS year, count(*) AS events,
       sum(entry.delay_minutes)::BIGINT AS delay_minutes,
       count(*) FILTER (entry.cancellation) AS cancellations
FROM (SELECT part_id, unnest(interruptions) AS entry FROM aircraft_parts)
GROUP BY ALL
"""

MEAN_CONTRACT_PRICES = """
SELECT part_id, supplier_id, count(*) AS price_rows, avg(unit_price)::DOUBLE AS avg_price
FROM contract_prices
WHERE contract_id IS NOT NULL
GROUP BY ALL
"""

MAINTENANCE_COST_PER_HOUR = f"""
SELECT part_id, supplier_id, part_number, supplier_name, fh_per_failure,
       avg(unit_price)::DOUBLE AS avg_price, avg(unit_price / fh_per_failure) AS dmc_per_fh
FROM contract_prices
JOIN ({PART_RELIABILITY}) USING (part_id)
JOIN aircraft_parts USING (part_id)
JOIN suppliers USING (supplier_id)
WHERE fh <> 0 AND removals <> 0
GROUP BY ALL
"""

COST_OF_OWNERSHIP = f"""
WITH spent AS (
    SELECT part_id, year(po_date)::INTEGER AS year, currency, {total("unit_price")} AS spend
    FROM po_lines
    WHERE po_date IS NOT NULL AND status IS DISTINCT FROM 'CANCELLED'
      AND part_id IN (SELECT part_id FROM aircraft_parts)
    GROUP BY ALL
), flown AS (
    SELECT part_id, year(year_month)::INTEGER AS year, sum(flight_hours)::DECIMAL(22,1) AS fh,
           sum(removals)::BIGINT AS removals
    FROM {DEDUPLICATED_USAGE}
    GROUP BY ALL
)
SELECT spent.*, fh, removals, coalesce(held_up.events, 0) AS interruptions,
       spend::DOUBLE / nullif(fh, 0)::DOUBLE AS spend_per_fh
FROM spent
LEFT JOIN flown USING (part_id, year)
LEFT JOIN ({ANNUAL_INTERRUPTIONS}) held_up USING (part_id, year)
"""

SUPPLIER_PERFORMANCE = f"""
SELECT supplier_id, currency, count(*) AS lines, {total("unit_price")} AS spend,
       avg((delivered_date <= promised_date)::INTEGER) AS on_time_rate,
       avg(greatest(delivered_date, promised_date) - promised_date)
           FILTER (delivered_date IS NOT NULL) AS avg_days_late
FROM po_lines
WHERE supplier_id IS NOT NULL
GROUP BY ALL
"""

PRICE_PERIOD_VIOLATIONS = """
WITH periods AS (
    SELECT *, coalesce(effective_to, DATE 'infinity') AS last_day
    FROM contract_prices
    WHERE contract_id IS NOT NULL AND part_id IS NOT NULL
), judged AS (
    SELECT *, (SELECT max(last_day) FROM periods e
               WHERE e.contract_id = p.contract_id AND e.part_id = p.part_id
                 AND e.last_day >= e.effective_from
                 AND (e.effective_from, e.contract_price_id)
                     < (p.effective_from, p.contract_price_id)
              ) AS reach
    FROM periods p
)
SELECT contract_price_id, contract_id, part_id, effective_from,
       CASE WHEN last_day < effective_from THEN 'REVERSED'
            WHEN reach >= effective_from THEN 'OVERLAP'
            WHEN reach < effective_from - 1 THEN 'GAP' END AS fault,
       CASE WHEN fault = 'GAP' THEN (effective_from - reach - 1)::INTEGER END AS gap_days
FROM judged
WHERE fault IS NOT NULL
"""

_PRICED_LINES = """(
    SELECT l.*, p.contract_price_id, p.unit_price AS contract_price, p.currency AS contract_currency
    FROM po_lines l
    LEFT JOIN contract_prices p
           ON p.contract_id = l.contract_id AND p.part_id = l.part_id
          AND l.po_date BETWEEN p.effective_from AND coalesce(p.effective_to, DATE 'infinity')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY l.po_line_id ORDER BY p.effective_from DESC, p.contract_price_id DESC
    )
)"""

EFFECTIVE_CONTRACT_PRICES = f"""
SELECT po_line_id, part_id, po_date, unit_price, contract_price_id, contract_price,
       contract_currency
FROM {_PRICED_LINES}
"""

PRICE_LEAKAGE = f"""
SELECT supplier_id, year(po_date)::INTEGER AS year, currency, {total("unit_price")} AS spend,
       {total("unit_price", "contract_price IS NULL OR contract_currency <> currency")}
           AS unpriced_spend,
       {total("greatest(unit_price - contract_price, 0)", "contract_currency = currency")}
           AS overpaid
FROM {_PRICED_LINES}
WHERE {_IS_PURCHASE}
GROUP BY ALL
"""

OPEN_ORDER_BACKLOG = f"""
WITH month_ends AS (
    SELECT last_day(unnest(range(DATE '2023-01-01', DATE '2026-04-01', INTERVAL 1 MONTH)))
        AS month_end
)
SELECT supplier_id, currency, month_end, count(*) AS open_lines,
       {total("unit_price")} AS open_value,
       count(*) FILTER (promised_date < month_end) AS overdue_lines
FROM po_lines
JOIN month_ends ON po_date <= month_end AND coalesce(delivered_date, DATE 'infinity') > month_end
WHERE {_IS_PURCHASE}
GROUP BY ALL
"""

PRICE_ESCALATION = """
SELECT part_id, supplier_id, currency, count(*) AS price_rows,
       exp(regr_slope(ln(unit_price), effective_from - DATE '2020-01-01') * 365.25) AS annual_factor
FROM contract_prices
WHERE part_id IS NOT NULL AND supplier_id IS NOT NULL AND unit_price > 0
GROUP BY ALL
HAVING max(effective_from) - min(effective_from) >= 365
"""

SUPPLIER_CONCENTRATION = f"""
SELECT part_id, count(*) AS suppliers,
       first(supplier_id ORDER BY portion DESC, supplier_id) AS main_supplier_id,
       max(portion) AS main_share, sum(portion * portion) AS concentration
FROM (
    SELECT part_id, supplier_id,
           sum(quantity)::DOUBLE / (sum(sum(quantity)) OVER (PARTITION BY part_id))::DOUBLE
               AS portion
    FROM po_lines
    WHERE part_id IS NOT NULL AND {_IS_PURCHASE}
    GROUP BY part_id, supplier_id
)
GROUP BY ALL
"""
