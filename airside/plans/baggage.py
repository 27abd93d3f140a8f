"""Batch jobs for bag scans and baggage incidents."""

from pyspark.sql import DataFrame, SparkSession

from airside.analytics import bag_flow, baggage
from airside.sources.mart import Mart
from airside.sources.raw import Sources
from airside.sources.spec import Layout


def baggage_dwell(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each transfer bag's dwell time between offload and reload."""
    scans_df = Sources(spark, source_dir).read("baggage_scans")
    return baggage.transfer_dwell(baggage.transfer_scans(scans_df))


def transfer_dwell_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute transfer bag dwell time quantiles per terminal and day."""
    flights_df = Sources(spark, source_dir).read("flights")
    return baggage.dwell_quantiles(baggage_dwell(spark, source_dir), flights_df)


def baggage_mishandling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute baggage incidents per 1,000 bags for each flight."""
    return baggage.mishandling_rates(Sources(spark, source_dir).read("flights"))


def bag_count_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile declared and scanned bag counts for each flight."""
    sources = Sources(spark, source_dir)
    return baggage.reconcile_bag_counts(
        sources.read("flights"), sources.read("baggage_scans")
    )


def incident_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute open incident counts and resolution times per incident type and cause."""
    incidents_df = baggage.bag_incidents(Sources(spark, source_dir).read("flights"))
    return baggage.incident_resolution(incidents_df)


def incident_last_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find each mishandled bag's last scan before the incident was reported."""
    sources = Sources(spark, source_dir)
    incidents_df = baggage.bag_incidents(sources.read("flights"))
    return baggage.last_scan_before_report(incidents_df, sources.read("baggage_scans"))


def scans_by_flight_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count scans by flight status as of scan time, to identify bags handled after departure."""
    sources = Sources(spark, source_dir)
    return baggage.scans_by_flight_status(
        sources.read("baggage_scans"), sources.read("flight_changes")
    )


def bag_route_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute bag transition counts and transit times between tag readers."""
    return bag_flow.route_transitions(Sources(spark, source_dir).read("baggage_scans"))


def bag_time_to_exit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute expected minutes from each reader to a bag's last scan, including recirculation."""
    return bag_flow.time_to_exit(Sources(spark, source_dir).read("baggage_scans"))


def approx_distinct_bags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct bag counts per reader and day, per day, and overall."""
    return bag_flow.approx_distinct_bags(
        Sources(spark, source_dir).read("baggage_scans")
    )


def frequent_bag_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find tags with at least 0.1% of all scans, such as test bags and recirculating bags."""
    return bag_flow.frequent_tags(Sources(spark, source_dir).read("baggage_scans"))


def store_scans_by_tag(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the scans clustered by tag and time, so single-bag lookups can skip most of the data."""
    layout = Layout(sort_by=("bag_tag", "scan_time"), clustered=True)
    table = Mart(spark, target_dir).table("baggage_scans_by_tag", layout)
    return table.replace(Sources(spark, source_dir).read("baggage_scans"))
