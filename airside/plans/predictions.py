"""Jobs that train a model on the rows before a cutoff and score the rows after it.

Each job writes its predictions to a table named after the job and its evaluation metrics to the
``<job>_quality`` report.
"""

import logging
from collections.abc import Callable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airside.models import (
    bag_mishandling,
    departure_delay,
    late_delivery,
    part_removals,
    staffing_demand,
)
from airside.models.evaluation import forecast_quality, risk_quality
from airside.plans.procurement import read_deduplicated_usage
from airside.sources.mart import Mart
from airside.sources.raw import Sources

log = logging.getLogger(__name__)


def _publish(
    mart: Mart,
    name: str,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    saved_predictions = mart.table(name).replace(predictions)
    metrics = mart.report(f"{name}_quality").replace(evaluate(saved_predictions))
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %s", name, metrics.first().asDict())
    return saved_predictions


def predict_departure_delay(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cutoff: datetime = datetime(2026, 3, 30),
) -> DataFrame:
    """Predict each flight's departure delay as of its arrival time."""
    flights = Sources(spark, source_dir).read("flights")
    predictions = departure_delay.predict_departure_delay(flights, cutoff)
    evaluate = partial(
        forecast_quality, actual="actual_delay_min", predicted="predicted_delay_min"
    )
    return _publish(
        Mart(spark, target_dir), "predict_departure_delay", predictions, evaluate
    )


def predict_bag_mishandling(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cutoff: datetime = datetime(2026, 3, 30),
) -> DataFrame:
    """Predict each bag's risk of being reported as mishandled, based on its scans."""
    sources = Sources(spark, source_dir)
    scans = sources.read("baggage_scans")
    flights = sources.read("flights")
    predictions = bag_mishandling.predict_bag_mishandling(scans, flights, cutoff)
    evaluate = partial(risk_quality, outcome="mishandled")
    return _publish(
        Mart(spark, target_dir), "predict_bag_mishandling", predictions, evaluate
    )


def predict_late_delivery(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cutoff: date = date(2025, 7, 1),
) -> DataFrame:
    """Predict each order line's risk of missing its promised date, as of the order date."""
    sources = Sources(spark, source_dir)
    po_lines = sources.read("po_lines")
    suppliers = sources.read("suppliers")
    predictions = late_delivery.predict_late_delivery(po_lines, suppliers, cutoff)
    evaluate = partial(risk_quality, outcome="is_late")
    return _publish(
        Mart(spark, target_dir), "predict_late_delivery", predictions, evaluate
    )


def forecast_staffing_demand(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    week: datetime = datetime(2026, 4, 6),
    training_weeks: int = 5,
) -> DataFrame:
    """Forecast one week of hourly staffing demand per role from the preceding weeks."""
    requirements = Sources(spark, source_dir).read("flight_task_requirements")
    predictions = staffing_demand.forecast_staffing_demand(
        requirements, week, training_weeks
    )
    evaluate = partial(
        forecast_quality, actual="actual_staff", predicted="forecast_staff"
    )
    return _publish(
        Mart(spark, target_dir), "forecast_staffing_demand", predictions, evaluate
    )


def forecast_part_removals(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    cutoff: date = date(2025, 10, 1),
) -> DataFrame:
    """Forecast each part's unscheduled removals given its flight hours from the cutoff onward."""
    predictions = part_removals.forecast_part_removals(
        read_deduplicated_usage(Sources(spark, source_dir)), cutoff
    )
    evaluate = partial(
        forecast_quality, actual="actual_removals", predicted="expected_removals"
    )
    return _publish(
        Mart(spark, target_dir), "forecast_part_removals", predictions, evaluate
    )
