"""Check the error bounds of approximate and root-finding jobs against brute-force results."""

from collections import defaultdict

import numpy as np
import pytest

from airside.plans import baggage, baggage_sql, ground, ground_sql, lifecycle
from tests.support import run_sql, collect_sorted_tuples


def assert_percentiles_within_tolerance(
    actual: list[tuple], observations: list[dict]
) -> None:
    groups = defaultdict(list)
    for row in observations:
        *key, value = row.values()
        groups[tuple(key)].append(value)

    assert {row[:-4]: row[-4] for row in actual} == {
        key: len(group) for key, group in groups.items()
    }
    for row in actual:
        group = np.array(groups[row[:-4]])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[-3:]):
            assert np.mean(group < estimate) <= quantile + 0.005
            assert np.mean(group <= estimate) >= quantile - 0.005


def test_turnaround_percentiles(spark, source_dir):
    actual = collect_sorted_tuples(ground.turnaround_quantiles(spark, source_dir))
    assert_percentiles_within_tolerance(
        actual, run_sql(source_dir, ground_sql.TURNAROUNDS).to_pylist()
    )


def test_dwell_percentiles(spark, source_dir):
    dwell_sql = f"""
        SELECT terminal_code, offload_time::DATE AS offload_date, dwell_min
        FROM ({baggage_sql.TRANSFER_DWELL}) JOIN flights USING (flight_id)
        WHERE dwell_min IS NOT NULL
    """
    actual = collect_sorted_tuples(baggage.transfer_dwell_quantiles(spark, source_dir))
    assert_percentiles_within_tolerance(
        actual, run_sql(source_dir, dwell_sql).to_pylist()
    )


def test_approx_distinct_bag_counts_are_within_five_percent(spark, source_dir):
    bags_by_group = defaultdict(set)
    scans = run_sql(
        source_dir,
        "SELECT flight_id, bag_tag, scan_time::DATE, location FROM baggage_scans",
    )
    for *bag_key, scan_date, location in zip(*scans.drop_null().to_pydict().values()):
        for key in ((2, scan_date, location), (1, scan_date, None), (0, None, None)):
            bags_by_group[key].add(tuple(bag_key))

    actual = {
        row[:3]: row[3]
        for row in collect_sorted_tuples(
            baggage.approx_distinct_bags(spark, source_dir)
        )
    }
    assert actual == pytest.approx(
        {key: len(bags) for key, bags in bags_by_group.items()}, rel=0.05, abs=3
    )


def test_time_to_exit_satisfies_markov_equations(spark, source_dir):
    legs_by_location = defaultdict(list)
    for scan in run_sql(source_dir, baggage_sql.BAG_READS).to_pylist():
        legs_by_location[scan["location"]].append(
            (scan["next_location"], scan["leg_min"])
        )

    actual = {
        row.location: row
        for row in baggage.bag_time_to_exit(spark, source_dir).collect()
    }

    assert actual.keys() == legs_by_location.keys()
    for location, legs in legs_by_location.items():
        remaining_minutes = [
            0 if dst is None else minutes + actual[dst].expected_min
            for dst, minutes in legs
        ]
        exit_probability = np.mean([dst is None for dst, _ in legs])
        assert actual[location][1:] == pytest.approx(
            (len(legs), exit_probability, np.mean(remaining_minutes)), rel=1e-9, abs=0
        )


def test_npv_difference_changes_sign_at_break_even_rate(spark, source_dir):
    query = """
        SELECT scenario_id, part_id, suffix(scenario_name, ' baseline') IS TRUE, horizon_years,
               annual_fh / fh_per_failure, base_unit_price::DOUBLE, 1 + annual_esc_pct / 100,
               interrupt_cost_per_event::DOUBLE
        FROM lcc_scenarios WHERE horizon_years > 0 AND fh_per_failure <> 0 ORDER BY scenario_id DESC
    """
    scenarios = {
        row[0]: row[1:]
        for row in zip(*run_sql(source_dir, query).drop_null().to_pydict().values())
    }
    baselines = {
        part_id: scenario_id
        for scenario_id, (part_id, is_baseline, *_) in scenarios.items()
        if is_baseline
    }

    def npv(scenario_id: int, rate: float) -> float:
        years, annual_failures, price, growth_factor, interruption_cost = scenarios[
            scenario_id
        ][2:]
        return sum(
            annual_failures
            * (price * growth_factor**y + interruption_cost)
            / (1 + rate) ** (y + 1)
            for y in range(years)
        )

    def compute_sorted_npv_diffs(
        scenario_id: int, baseline_id: int, *rates: float
    ) -> list[float]:
        return sorted(npv(scenario_id, rate) - npv(baseline_id, rate) for rate in rates)

    expected_keys = []
    for scenario_id, (part_id, *_) in sorted(scenarios.items()):
        low, high = compute_sorted_npv_diffs(
            scenario_id, baselines.get(part_id, scenario_id), 0, 1
        )
        if low < -0.001 and high > 0.001:
            expected_keys.append((scenario_id, part_id, baselines[part_id]))

    actual = collect_sorted_tuples(lifecycle.lcc_break_even_rate(spark, source_dir))
    assert [row[:3] for row in actual] == expected_keys
    for scenario_id, _, baseline_id, rate in actual:
        low, high = compute_sorted_npv_diffs(
            scenario_id, baseline_id, rate - 1e-6, rate + 1e-6
        )
        assert 0 <= rate <= 1 and low <= 0 <= high
