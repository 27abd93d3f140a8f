"""Jobs that compute and compare life-cycle costs (LCC) across scenarios."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airside.analytics import lifecycle, purchasing, reliability
from airside.concurrency import run_concurrently
from airside.operators.loading import get_insertable_rows, conform_to_schema
from airside.operators.quality import find_duplicate_keys, assert_no_violations
from airside.plans.procurement import read_deduplicated_usage
from airside.sources.mart import Mart
from airside.sources.raw import Sources
from airside.sources.tables import LCC_NPV, LCC_REPORT, LCC_SCENARIOS

# Table of the input scenarios used to compute the stored net present values (NPVs).
NPV_SCENARIOS = "lcc_npv_scenarios"


def _read_scenarios(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sources(spark, source_dir).read("lcc_scenarios")


def _quarantine_invalid_scenarios(
    mart: Mart, table_name: str, scenarios: DataFrame
) -> None:
    mart.rejected(table_name).replace(lifecycle.validate_scenarios(scenarios).rejected)


def lcc_npv(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated scenarios and the net present value of each.

    Scenarios are deduplicated by name, keeping the first. Scenarios that would cause a division
    by zero are quarantined.
    """
    mart = Mart(spark, target_dir)
    deduplicated = get_insertable_rows(
        _read_scenarios(spark, source_dir), None, LCC_SCENARIOS
    )
    scenarios = mart.table(NPV_SCENARIOS).replace(deduplicated)

    def check_unique_keys(df: DataFrame) -> None:
        assert_no_violations(
            find_duplicate_keys(df, LCC_NPV.primary_key), "A scenario has two values"
        )

    npv_df = conform_to_schema(lifecycle.with_npv(scenarios), LCC_NPV)
    writes = [
        lambda: mart.table(LCC_NPV).replace(npv_df, check=check_unique_keys),
        lambda: _quarantine_invalid_scenarios(mart, LCC_NPV.name, scenarios),
    ]
    return run_concurrently(spark, writes)[0]


def store_lcc_report(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Overwrite the supplier comparison table, clustered by part number and supplier name."""
    sources = Sources(spark, source_dir)
    mart = Mart(spark, target_dir)
    scenarios = sources.read("lcc_scenarios")
    report = lifecycle.npv_report(
        scenarios, sources.read("aircraft_parts"), sources.read("suppliers")
    )
    writes = [
        lambda: mart.table(LCC_REPORT).replace(report),
        lambda: _quarantine_invalid_scenarios(mart, LCC_REPORT.name, scenarios),
    ]
    return run_concurrently(spark, writes)[0]


def lcc_report(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the supplier comparison table and return it, cheapest scenario first."""
    return lifecycle.sort_cost_report(store_lcc_report(spark, source_dir, target_dir))


def lcc_cashflows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each scenario's yearly failures and undiscounted costs."""
    schedule = lifecycle.discounted_schedule(_read_scenarios(spark, source_dir))
    return schedule.drop("scenario_name", "discount_factor", "discounted_total_cost")


def lcc_discounted_schedule(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Return each scenario's yearly cash flows, with escalation and discounting applied.

    Scenarios that would cause a division by zero are quarantined.
    """
    scenarios = _read_scenarios(spark, source_dir)
    _quarantine_invalid_scenarios(
        Mart(spark, target_dir), "lcc_discounted_schedule", scenarios
    )
    return lifecycle.discounted_schedule(scenarios)


def lcc_cost_profile(
    spark: SparkSession,
    source_dir: str,
    options: Sequence[str] = lifecycle.SOURCING_OPTIONS,
) -> DataFrame:
    """Pivot each part's yearly costs into one column per sourcing option.

    The sourcing option is the last word of the scenario name.
    """
    return lifecycle.cost_profile(_read_scenarios(spark, source_dir), options)


def derive_lcc_scenarios(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    on: date = date(2026, 4, 12),
    horizon_years: int = 10,
    discount_rate: float = 0.08,
    cost_per_interruption: float = 20_000.0,
) -> DataFrame:
    """Derive, cost and write a scenario for every offer effective on the given date.

    Inputs come from observed data rather than planner estimates: flight hours, removals and
    interruptions from fleet history, and escalation from the supplier's price history. Costs stay
    in the currency of the offer.
    """
    sources = Sources(spark, source_dir)
    prices = sources.read("contract_prices")
    interruptions = reliability.interruptions(sources.read("aircraft_parts"))
    scenarios = lifecycle.build_scenarios_from_offers(
        purchasing.current_offers(prices, on),
        reliability.observed_rates(read_deduplicated_usage(sources), interruptions),
        purchasing.price_escalation(prices),
        horizon_years,
        discount_rate,
        cost_per_interruption,
    )
    return Mart(spark, target_dir).table("derived_lcc_scenarios").replace(scenarios)


def lcc_npv_delta(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the NPV difference between each alternative and its part's baseline."""
    return lifecycle.npv_delta(_read_scenarios(spark, source_dir))


def lcc_from_observed_reliability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each scenario's NPV using observed fleet reliability."""
    observed = reliability.part_reliability(
        read_deduplicated_usage(Sources(spark, source_dir))
    )
    return lifecycle.npv_with_observed_reliability(
        _read_scenarios(spark, source_dir), observed
    )


def lcc_from_fitted_escalation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each scenario's NPV using the escalation fitted to its supplier's price history."""
    fitted = purchasing.price_escalation(
        Sources(spark, source_dir).read("contract_prices")
    )
    return lifecycle.npv_with_fitted_escalation(
        _read_scenarios(spark, source_dir), fitted
    )


def cheapest_supplier_option(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the lowest-NPV option per part and horizon, flagged if another has a lower price."""
    return lifecycle.cheapest_options(_read_scenarios(spark, source_dir))


def lcc_sensitivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each scenario's NPV over a grid of discount rates and price escalations."""
    return lifecycle.npv_sensitivity(_read_scenarios(spark, source_dir))


def lcc_break_even_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the discount rate at which each alternative and its part's baseline have equal NPV."""
    return lifecycle.break_even_rates(_read_scenarios(spark, source_dir))
