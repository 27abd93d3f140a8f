"""Held-out accuracy, freedom from leakage, and behaviour on odd rows."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from airside.analytics.reliability import deduplicate_usage_reports
from airside.models import (
    bag_mishandling,
    departure_delay,
    late_delivery,
    part_removals,
    staffing_demand,
)
from airside.plans import predictions
from airside.plans.procurement_sql import DEDUPLICATED_USAGE
from airside.sources.mart import Mart
from airside.sources.raw import Sources
from tests.support import get_data_dir, run_sql, collect_sorted_tuples

PREDICTION_COLUMNS = {
    predictions.predict_departure_delay: "predicted_delay_min",
    predictions.predict_bag_mishandling: "risk",
    predictions.predict_late_delivery: "risk",
    predictions.forecast_staffing_demand: "forecast_staff",
    predictions.forecast_part_removals: "expected_removals",
}


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request) -> str:
    return get_data_dir(request.param)


@pytest.fixture
def run(spark, folder, tmp_path):
    """Runs a job, and returns its predictions and the quality that it reported."""

    def predictions_and_quality(job):
        scored = job(spark, folder, tmp_path).toArrow().to_pandas()
        return (
            scored,
            Mart(spark, tmp_path).report(f"{job.__name__}_quality").read().first(),
        )

    return predictions_and_quality


def roc_auc(outcome: pd.Series, risk: pd.Series) -> float:
    positives = outcome.sum()
    return (risk.rank()[outcome].mean() - (positives + 1) / 2) / (
        len(outcome) - positives
    )


def mean_abs_error(actual, predicted) -> float:
    return np.abs(actual - predicted).mean()


def test_departure_delays_beat_the_median(run, folder):
    scored, quality = run(predictions.predict_departure_delay)
    training = "FROM flights WHERE sta IS NOT NULL AND atd > ata AND std < '2026-03-30'"
    median = run_sql(folder, f"SELECT median(epoch(atd - std) / 60) {training}")[0][
        0
    ].as_py()

    error = mean_abs_error(scored.actual_delay_min, scored.predicted_delay_min)
    assert error <= 0.75 * mean_abs_error(scored.actual_delay_min, median)
    assert quality.mean_abs_error == pytest.approx(error)


def test_mishandled_bags_rank_high(run):
    scored, quality = run(predictions.predict_bag_mishandling)
    assert roc_auc(scored.mishandled, scored.risk) >= 0.72
    assert quality.roc_auc == pytest.approx(
        roc_auc(scored.mishandled, scored.risk), abs=0.005
    )


def test_late_lines_rank_high(run):
    scored, quality = run(predictions.predict_late_delivery)
    assert roc_auc(scored.is_late, scored.risk) >= 0.7
    assert quality.roc_auc == pytest.approx(
        roc_auc(scored.is_late, scored.risk), abs=0.005
    )


def test_staff_forecasts_beat_each_roles_mean(run, folder):
    scored, _ = run(predictions.forecast_staffing_demand)
    tasks = run_sql(folder, "FROM flight_task_requirements").to_pandas()
    training = tasks[
        tasks.start_time.between("2026-03-02", "2026-04-06", inclusive="left")
    ]
    role_mean = scored.role.map(
        training.groupby("role").required_staff.sum() / (5 * 168)
    )
    demand = tasks.groupby(
        ["role", tasks.start_time.dt.floor("h")]
    ).required_staff.sum()

    assert len(scored.drop_duplicates(["role", "hour_slot"])) == len(scored) == 4 * 168
    assert scored.hour_slot.min() == datetime(2026, 4, 6)
    assert list(scored.actual_staff) == [
        demand.get(slot, 0) for slot in zip(scored.role, scored.hour_slot)
    ]
    error = mean_abs_error(scored.actual_staff, scored.forecast_staff)
    assert error <= 0.75 * mean_abs_error(scored.actual_staff, role_mean)


def test_removal_forecasts_beat_the_fleet_rate(run, folder):
    scored, _ = run(predictions.forecast_part_removals)
    usable = "flight_hours > 0 AND removals >= 0"
    training = f"FROM {DEDUPLICATED_USAGE} WHERE {usable} AND year_month < '2025-10-01'"
    fleet_rate = run_sql(
        folder, f"SELECT sum(removals) / sum(flight_hours) {training}"
    )[0][0]
    at_fleet_rate = scored.fh.astype(float) * fleet_rate.as_py()

    error = mean_abs_error(scored.actual_removals, scored.expected_removals)
    assert error <= 0.65 * mean_abs_error(scored.actual_removals, at_fleet_rate)


def repartition_and_override(rows, condition: str, **values: str):
    """The rows, split differently, with other values where ``condition`` holds."""
    changes = {
        name: expr(f"if({condition}, {value}, {name})")
        for name, value in values.items()
    }
    return rows.withColumns(changes).repartition(5)


def test_delay_predictions_do_not_see_the_departures_they_predict(spark, supplied):
    flights = Sources(spark, supplied).read("flights")
    other = repartition_and_override(
        flights,
        "date(std) >= '2026-03-30' AND atd > ata",
        atd="atd + INTERVAL 3 HOURS",
        updates="NULL",
    )
    first, second = (
        departure_delay.predict_departure_delay(f, datetime(2026, 3, 30))
        for f in (flights, other)
    )
    assert collect_sorted_tuples(
        first.drop("actual_delay_min")
    ) == collect_sorted_tuples(second.drop("actual_delay_min"))


def test_bag_risks_see_neither_later_incidents_nor_repeated_scans(spark, supplied):
    scans, flights = map(Sources(spark, supplied).read, ("baggage_scans", "flights"))
    other = (
        scans.union(scans),
        repartition_and_override(
            flights, "date(coalesce(sta, std)) > '2026-03-30'", bag_incidents="NULL"
        ),
    )
    first, second = (
        bag_mishandling.predict_bag_mishandling(*tables, datetime(2026, 3, 30))
        for tables in ((scans, flights), other)
    )
    assert collect_sorted_tuples(first.drop("mishandled")) == collect_sorted_tuples(
        second.drop("mishandled")
    )


def test_delivery_risks_do_not_see_deliveries_after_the_cutoff(spark, supplied):
    lines, suppliers = map(Sources(spark, supplied).read, ("po_lines", "suppliers"))
    other = repartition_and_override(
        lines,
        "delivered_date >= '2025-07-01'",
        delivered_date="delivered_date + 90",
        status="NULL",
    )
    first, second = (
        late_delivery.predict_late_delivery(rows, suppliers, date(2025, 7, 1))
        for rows in (lines, other)
    )
    assert collect_sorted_tuples(first.drop("is_late")) == collect_sorted_tuples(
        second.drop("is_late")
    )


def test_staff_forecasts_do_not_see_the_week_they_forecast(spark, supplied):
    tasks = Sources(spark, supplied).read("flight_task_requirements")
    other = repartition_and_override(
        tasks, "date(start_time) >= '2026-04-06'", required_staff="50"
    )
    first, second = (
        staffing_demand.forecast_staffing_demand(t, datetime(2026, 4, 6), 5)
        for t in (tasks, other)
    )
    assert collect_sorted_tuples(first.drop("actual_staff")) == collect_sorted_tuples(
        second.drop("actual_staff")
    )


def test_removal_forecasts_do_not_see_the_removals_they_forecast(spark, supplied):
    usage = deduplicate_usage_reports(
        Sources(spark, supplied).read("part_usage_monthly")
    )
    other = repartition_and_override(
        usage, "year_month >= '2025-10-01'", removals="removals * 7 + 1"
    )
    first, second = (
        part_removals.forecast_part_removals(rows, date(2025, 10, 1))
        for rows in (usage, other)
    )
    assert collect_sorted_tuples(
        first.drop("actual_removals")
    ) == collect_sorted_tuples(second.drop("actual_removals"))


@pytest.mark.parametrize("has_training_rows", [True, False])
@pytest.mark.parametrize("job", PREDICTION_COLUMNS)
def test_odd_rows_get_finite_predictions(spark, tangled, job, has_training_rows):
    if job in (predictions.predict_late_delivery, predictions.forecast_part_removals):
        cutoff = date(2025, 1, 1) if has_training_rows else date(2000, 1, 1)
    else:
        cutoff = datetime(2026, 3, 8, 12) if has_training_rows else datetime(2000, 1, 1)

    predicted = (
        job(spark, tangled, None, cutoff).toArrow()[PREDICTION_COLUMNS[job]].to_numpy()
    )

    assert len(predicted) and np.isfinite(predicted).all()
    if job is not predictions.predict_departure_delay:
        assert predicted.min() >= 0 and (
            PREDICTION_COLUMNS[job] != "risk" or predicted.max() <= 1
        )


@pytest.mark.parametrize("job", PREDICTION_COLUMNS)
def test_empty_tables_predict_nothing(spark, empty, job):
    assert job(spark, empty).where(col(PREDICTION_COLUMNS[job]) != 0).isEmpty()
