"""Bags and what goes wrong with them: transfer times, counts and incidents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    when,
)

from airside.analytics.flights import FLIGHT_KEY, join_state_as_of
from airside.functions.columns import nulls_last_sort_key, zero_if_null, all_not_null
from airside.functions.quantiles import minute_percentiles
from airside.functions.times import date_of, hours_between, minutes_between
from airside.operators.joins import as_of_join, skew_safe_join
from airside.operators.rows import explode_struct_array
from airside.operators.windows import max_before, with_window_measures
from airside.sources.scratch import materialize

# Tags are reused, so it takes the flight to tell bags apart.
BAG_KEY = ("flight_id", "bag_tag")


def transfer_scans(scans: DataFrame) -> DataFrame:
    """The offloads and reloads of transfer bags, told apart by ``is_reload``."""
    return scans.filter(
        col("is_transfer")
        & col("scan_type").isin("OFFLOAD", "ONLOAD_TRANS")
        & all_not_null(*BAG_KEY, "scan_time")
    ).select(
        *BAG_KEY, "scan_time", (col("scan_type") == "ONLOAD_TRANS").alias("is_reload")
    )


def transfer_dwell(moves: DataFrame) -> DataFrame:
    """Each offloaded bag's first offload, its first reload from then on, and the wait between."""
    offload = when(~col("is_reload"), col("scan_time"))
    reload = when(col("is_reload") & all_not_null("offloaded"), col("scan_time"))
    ordered = with_window_measures(
        moves,
        BAG_KEY,
        ["scan_time", "is_reload"],
        {"offloaded": max_before(offload)},
        drop_repeats=True,
    )
    bags = ordered.groupBy(*BAG_KEY).agg(
        F.min(offload).alias("offload_time"), F.min(reload).alias("reload_time")
    )
    return bags.filter(all_not_null("offload_time")).withColumn(
        "dwell_min", minutes_between("offload_time", "reload_time")
    )


def dwell_quantiles(dwell: DataFrame, flights: DataFrame) -> DataFrame:
    """Estimated percentiles of the wait of reloaded bags, per terminal and day of offload."""
    return (
        dwell.filter(all_not_null("reload_time"))
        .join(flights.select(*FLIGHT_KEY, "terminal_code"), list(FLIGHT_KEY))
        .groupBy("terminal_code", date_of("offload_time").alias("offload_date"))
        .agg(count("*").alias("bags"), *minute_percentiles("dwell_min"))
    )


def scanned_bags(scans: DataFrame) -> DataFrame:
    """The exact number of different tags scanned under each flight id."""
    return (
        scans.filter(all_not_null(*FLIGHT_KEY))
        .groupBy(*FLIGHT_KEY)
        .agg(count_distinct("bag_tag").alias("scanned_bags"))
    )


def reconcile_bag_counts(flights: DataFrame, scans: DataFrame) -> DataFrame:
    """Declared against scanned bags for every flight id that either side knows, with a verdict."""
    declarations = flights.select(
        *FLIGHT_KEY,
        col("total_bags").alias("declared_bags"),
        lit(True).alias("is_known"),
    )
    declared = col("declared_bags")
    scanned = zero_if_null("scanned_bags")
    status = (
        when(isnull("is_known"), "UNKNOWN_FLIGHT")
        .when(declared.isNull(), "UNDECLARED")
        .when(scanned == declared, "MATCH")
        .when(scanned == 0, "NOT_SCANNED")
        .when(scanned < declared, "SHORT")
        .otherwise("EXCESS")
    )
    return declarations.join(scanned_bags(scans), list(FLIGHT_KEY), "full").select(
        *FLIGHT_KEY, declared, scanned.alias("scanned_bags"), status.alias("status")
    )


def bag_incidents(flights: DataFrame) -> DataFrame:
    """One row per report of a mishandled bag, named by ``flight_id`` and ``position``."""
    return explode_struct_array(flights, "bag_incidents", *FLIGHT_KEY)


def incident_count() -> Column:
    """The number of a flight's incident reports. Counting one field spares reading the others."""
    return zero_if_null(array_size("bag_incidents.status")).cast("long")


def mishandling_rates(flights: DataFrame) -> DataFrame:
    """Incident reports per thousand declared bags, for each flight that declares its bags."""
    incidents = incident_count()
    bags = col("total_bags")
    return flights.filter(all_not_null(bags)).select(
        *FLIGHT_KEY,
        bags,
        incidents.alias("incidents"),
        when(bags > 0, incidents * 1000 / bags).alias("per_1000_bags"),
    )


def incident_resolution(incidents: DataFrame) -> DataFrame:
    """Per type and cause, the cases still open and the hours that the others took to close."""
    hours = when(
        expr("closed_at >= created_at"), hours_between("created_at", "closed_at")
    )
    return incidents.groupBy("incident_type", "cause_code").agg(
        count("*").alias("incidents"),
        count_if(col("status") == "OPEN").alias("open_incidents"),
        avg(hours).alias("avg_hours_to_close"),
        F.max(hours).alias("max_hours_to_close"),
    )


def last_scan_before_report(incidents: DataFrame, scans: DataFrame) -> DataFrame:
    """Each incident with the time, type and place of its bag's last scan up to the report.

    Of simultaneous scans, the one with the least type and then the least location counts.
    """
    reports = materialize(
        incidents.select(*FLIGHT_KEY, "position", "bag_tag", "created_at")
    )
    preferred = F.min(nulls_last_sort_key("scan_type", "location"))
    sightings = (
        skew_safe_join(scans, reports.select(*BAG_KEY).distinct(), BAG_KEY, "left_semi")
        .groupBy(*BAG_KEY, col("scan_time").alias("last_scan_time"))
        .agg(
            preferred["scan_type"].alias("last_scan_type"),
            preferred["location"].alias("last_location"),
        )
    )
    return as_of_join(
        reports, materialize(sightings), BAG_KEY, "created_at", "last_scan_time"
    )


def scans_by_flight_status(scans: DataFrame, changes: DataFrame) -> DataFrame:
    """Distinct scans by type and by the airline and status that their flight had at that moment."""
    timed = scans.filter(all_not_null(*FLIGHT_KEY, "scan_time"))
    return (
        join_state_as_of(timed, "scan_time", changes, "airline_code", "status_code")
        .filter(all_not_null("history_id"))
        .groupBy("airline_code", "status_code", "scan_type")
        .agg(count("*").alias("scans"), count_distinct(*FLIGHT_KEY).alias("flights"))
    )
