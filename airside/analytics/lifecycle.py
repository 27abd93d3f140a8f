"""Life-cycle cost analysis: the net present value (NPV) of each sourcing option for a component.

The formula is in :mod:`airside.functions.finance`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    sequence,
    signum,
    struct,
    substring_index,
    when,
)

from airside.analytics.purchasing import OFFER_KEY
from airside.functions.columns import with_pushdown_barrier, all_not_null
from airside.functions.finance import CostModel
from airside.operators.joins import skew_safe_join
from airside.operators.loading import ValidationResult, conform_to_schema, validate_rows
from airside.sources.tables import LCC_REPORT

# The last word of a scenario's name is its sourcing option.
SOURCING_OPTIONS = ("baseline", "exchange", "overhaul", "pooled")
SENSITIVITY_RATES_PCT = (0, 4, 8, 12)
SENSITIVITY_ESCALATION_SHIFTS_PCT = (-1, 0, 1)
# Costs within this tolerance are treated as equal.
COST_TOLERANCE = 0.001
# This many bisection steps narrow the rate interval to less than 5e-7.
BISECTION_STEPS = 21


def _scenario_discount_rate() -> Column:
    return col("discount_rate").cast("double")


def _explode_years(scenarios: DataFrame) -> DataFrame:
    return scenarios.withColumn("year", explode(sequence(lit(1), "horizon_years")))


def _filter_complete_cost_inputs(scenarios: DataFrame) -> DataFrame:
    """Keep scenarios that have all the inputs needed to compute an annual cost."""
    required_columns = (
        "annual_fh",
        "base_unit_price",
        "annual_esc_pct",
        "interrupt_cost_per_event",
    )
    return scenarios.filter(
        all_not_null(*required_columns)
        & expr("horizon_years >= 1 AND fh_per_failure != 0")
    )


def validate_scenarios(scenarios: DataFrame) -> ValidationResult:
    """Reject scenarios that would divide by zero, and drop those with a null or sub-year horizon."""
    accepted, rejected = validate_rows(
        scenarios,
        {
            "fh_per_failure is 0": col("fh_per_failure") == 0,
            "discount_rate is -1": col("discount_rate") == -1,
        },
    )
    return ValidationResult(accepted.filter("horizon_years >= 1"), rejected)


def discounted_schedule(scenarios: DataFrame) -> DataFrame:
    """Return one row per scenario and year, with costs before and after discounting."""
    model = CostModel.of_struct("model")
    year = col("year")
    material_cost = model.failures * model.unit_price_in(year)
    interruption_cost = model.failures * model.interruption_cost
    discount_factor = F.pow(col("rate") + 1, -year)
    modelled_scenarios = validate_scenarios(scenarios).accepted.withColumns(
        {
            "model": CostModel.of_scenario().as_struct(),
            "rate": _scenario_discount_rate(),
        }
    )
    return _explode_years(modelled_scenarios).select(
        "scenario_id",
        "scenario_name",
        year,
        model.failures.alias("failures_per_year"),
        model.unit_price_in(year).alias("unit_price_year"),
        material_cost.alias("material_cost"),
        interruption_cost.alias("interrupt_cost"),
        (material_cost + interruption_cost).alias("total_cost"),
        "discount_rate",
        discount_factor.alias("discount_factor"),
        ((material_cost + interruption_cost) * discount_factor).alias(
            "discounted_total_cost"
        ),
    )


def with_npv(scenarios: DataFrame) -> DataFrame:
    """Return valid scenarios with ``npv_total_cost``, which is null if an input is missing."""
    npv = CostModel.of_scenario().present_value(_scenario_discount_rate())
    return validate_scenarios(scenarios).accepted.withColumn("npv_total_cost", npv)


def _comparable_scenarios(scenarios: DataFrame) -> DataFrame:
    return with_npv(
        _filter_complete_cost_inputs(scenarios).filter(
            all_not_null("part_id", "discount_rate")
        )
    )


def npv_report(
    scenarios: DataFrame, parts: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Report each scenario's NPV with its part number and supplier name, dropping unmatched rows."""
    enriched = (
        with_npv(scenarios)
        .join(suppliers.select("supplier_id", "supplier_name"), "supplier_id")
        .join(parts.select("part_id", "part_number"), "part_id")
    )
    return conform_to_schema(enriched, LCC_REPORT)


def build_scenarios_from_offers(
    offers: DataFrame,
    rates: DataFrame,
    escalation: DataFrame,
    horizon_years: int,
    discount_rate: float,
    cost_per_interruption: float,
) -> DataFrame:
    """Build a scenario and NPV per offer from its part's observed rates and its fitted escalation.

    Offers without a fitted escalation use a constant price. Offers for parts without rates are
    dropped.
    """
    offers_with_escalation = offers.join(
        escalation.select(*OFFER_KEY, "annual_factor"), list(OFFER_KEY), "left"
    )
    scenarios = skew_safe_join(
        offers_with_escalation.fillna({"annual_factor": 1.0}),
        rates,
        ["part_id"],
        "inner",
    )
    failures_per_year = col("annual_fh") / col("fh_per_failure")
    model = CostModel(
        years=lit(horizon_years),
        failures=failures_per_year,
        unit_price=col("base_unit_price").cast("double"),
        escalation=col("annual_factor") - 1,
        interruption_cost=cost_per_interruption
        * col("interruptions_per_year")
        / failures_per_year,
    )
    npv = model.present_value(lit(float(discount_rate))).alias("npv_total_cost")
    return scenarios.select(
        *offers.columns, *rates.drop("part_id").columns, "annual_factor", npv
    )


def sort_cost_report(report: DataFrame) -> DataFrame:
    """Sort a cost report by ascending NPV with nulls last, then by scenario ID."""
    return report.orderBy(asc_nulls_last("npv_total_cost"), "scenario_id")


def sourcing_option() -> Column:
    """Extract the sourcing option from the scenario name."""
    return substring_index("scenario_name", " ", -1)


def cost_profile(
    scenarios: DataFrame, options: Sequence[str] = SOURCING_OPTIONS
) -> DataFrame:
    """Return each part's undiscounted cost per year, pivoted by sourcing option."""
    eligible_scenarios = (
        _filter_complete_cost_inputs(scenarios)
        .withColumns(
            {"option": sourcing_option(), "model": CostModel.of_scenario().as_struct()}
        )
        .filter(all_not_null("part_id") & col("option").isin(*options))
    )
    annual_cost = CostModel.of_struct("model").cost_in(col("year"))
    # Conditional aggregation pivots in one shuffle, whereas ``pivot`` takes two.
    pivot_columns = [
        F.sum(when(col("option") == name, annual_cost)).alias(name) for name in options
    ]
    return (
        _explode_years(eligible_scenarios)
        .groupBy("part_id", "year")
        .agg(*pivot_columns)
    )


def _join_baseline(scenarios: DataFrame, value_column: str, alias: str) -> DataFrame:
    """Join the ID and ``value_column`` of each part's lowest-ID baseline to its other scenarios."""
    baselines = (
        scenarios.filter(col("scenario_name").endswith(" baseline"))
        .groupBy("part_id")
        .agg(
            F.min("scenario_id").alias("baseline_id"),
            min_by(value_column, "scenario_id").alias(alias),
        )
    )
    return skew_safe_join(scenarios, baselines, ["part_id"], "inner").filter(
        "scenario_id != baseline_id"
    )


def npv_delta(scenarios: DataFrame) -> DataFrame:
    """Compute each alternative's NPV minus that of its part's baseline, rounded to the cent."""
    return _join_baseline(
        _comparable_scenarios(scenarios), "npv_total_cost", "baseline_npv"
    ).select(
        "scenario_id",
        "part_id",
        "baseline_id",
        "npv_total_cost",
        "baseline_npv",
        F.round(col("npv_total_cost") - col("baseline_npv"), 2).alias("npv_delta"),
    )


def npv_with_observed_reliability(
    scenarios: DataFrame, reliability: DataFrame
) -> DataFrame:
    """Recompute NPV with observed flight hours per removal, falling back to the planned value."""
    observed_reliability = reliability.filter("fh > 0 AND removals > 0").select(
        "part_id", col("fh_per_failure").alias("observed")
    )
    adjusted_scenarios = skew_safe_join(
        scenarios, observed_reliability, ["part_id"]
    ).withColumn(
        "fh_per_failure", coalesce("observed", col("fh_per_failure").cast("double"))
    )
    return with_npv(adjusted_scenarios).select(
        "scenario_id",
        all_not_null("observed").alias("is_observed"),
        "fh_per_failure",
        "npv_total_cost",
    )


def npv_with_fitted_escalation(
    scenarios: DataFrame, escalation: DataFrame
) -> DataFrame:
    """Recompute NPV with the escalation fitted to the supplier's price history, where available.

    If there are fits in several currencies, the one with the most price records is used.
    """
    preferred_factor = min_by("annual_factor", struct(-col("price_rows"), "currency"))
    join_keys = ["part_id", "supplier_id"]
    fitted_escalation = escalation.groupBy(*join_keys).agg(
        ((preferred_factor - 1) * 100).alias("fitted")
    )
    adjusted_scenarios = skew_safe_join(
        scenarios, fitted_escalation, join_keys
    ).withColumn(
        "annual_esc_pct", coalesce("fitted", col("annual_esc_pct").cast("double"))
    )
    return with_npv(adjusted_scenarios).select(
        "scenario_id",
        all_not_null("fitted").alias("is_fitted"),
        "annual_esc_pct",
        "npv_total_cost",
    )


def cheapest_options(scenarios: DataFrame) -> DataFrame:
    """Select the lowest-NPV scenario per part and horizon; flag if another has a lower unit price."""
    group_keys = ["part_id", "horizon_years"]
    scenarios_with_npv = _comparable_scenarios(scenarios)
    group_minimums = scenarios_with_npv.groupBy(*group_keys).agg(
        count("*").alias("options"),
        F.min("npv_total_cost").alias("least_npv"),
        F.min("base_unit_price").alias("least_price"),
    )
    candidates = (
        skew_safe_join(scenarios_with_npv, group_minimums, group_keys, "inner")
        .filter(col("npv_total_cost") <= col("least_npv") + COST_TOLERANCE)
        .withColumn("price_misleads", col("least_price") < col("base_unit_price"))
    )
    output_columns = (
        "options",
        "scenario_id",
        "supplier_id",
        "npv_total_cost",
        "price_misleads",
    )
    return candidates.groupBy(*group_keys).agg(
        *(min_by(name, "scenario_id").alias(name) for name in output_columns)
    )


def npv_sensitivity(
    scenarios: DataFrame,
    rates_pct: Sequence[int] = SENSITIVITY_RATES_PCT,
    escalation_shifts_pct: Sequence[int] = SENSITIVITY_ESCALATION_SHIFTS_PCT,
) -> DataFrame:
    """Compute each scenario's NPV for every combination of discount rate and escalation shift."""
    npv = CostModel.of_scenario(col("esc_shift_pct")).present_value(
        col("rate_pct") / 100
    )
    return (
        _filter_complete_cost_inputs(scenarios)
        .withColumn("rate_pct", explode(lit(list(rates_pct))))
        .withColumn("esc_shift_pct", explode(lit(list(escalation_shifts_pct))))
        .select("scenario_id", "rate_pct", "esc_shift_pct", npv.alias("npv_total_cost"))
    )


def break_even_rates(scenarios: DataFrame) -> DataFrame:
    """Find the discount rate between 0 and 1 at which an alternative's NPV equals its baseline's.

    Only alternatives whose NPV difference has opposite signs at the two endpoints are returned.
    The rate is found by bisection within each row.
    """
    modelled_scenarios = _filter_complete_cost_inputs(scenarios).withColumn(
        "own", CostModel.of_scenario().as_struct()
    )
    alternative = CostModel.of_struct("own")
    baseline = CostModel.of_struct("baseline")

    def npv_difference(rate: Column) -> Column:
        return alternative.present_value(rate) - baseline.present_value(rate)

    endpoint_diffs = col("extra_at_ends")

    def bisect_step(rate: Column, step_size: Column) -> Column:
        # If the NPV difference has the same sign as at rate 0, the root lies at a higher rate.
        return rate + step_size * signum(npv_difference(rate)) * signum(
            endpoint_diffs[0]
        )

    step_sizes = lit([0.5**n for n in range(2, BISECTION_STEPS + 1)])
    rate = aggregate(step_sizes, lit(0.5), bisect_step)
    endpoint_diffs_expr = with_pushdown_barrier(
        array(npv_difference(lit(0.0)), npv_difference(lit(1.0)))
    )
    return (
        _join_baseline(modelled_scenarios, "own", "baseline")
        .withColumn("extra_at_ends", endpoint_diffs_expr)
        .filter(
            (array_min(endpoint_diffs) < -COST_TOLERANCE)
            & (array_max(endpoint_diffs) > COST_TOLERANCE)
        )
        .select("scenario_id", "part_id", "baseline_id", rate.alias("break_even_rate"))
    )
