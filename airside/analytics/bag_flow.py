"""Baggage flow analytics: routes, throughput, frequently scanned tags and journeys."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from airside.analytics.baggage import BAG_KEY
from airside.functions.columns import floor_div, zero_if_null, all_not_null
from airside.functions.times import (
    date_of,
    epoch_micros,
    timedelta_to_micros,
    minutes_between,
    quarter_hour_slot,
)
from airside.operators.markov import compute_expected_remaining_cost
from airside.operators.windows import following, with_window_measures
from airside.session import get_shuffle_partitions
from airside.sources.scratch import materialize

# HyperLogLog sketches with 2**14 registers estimate distinct counts with a 0.8% standard error.
HLL_LG_CONFIG_K = 14
FREQUENT_TAG_SHARE = 1 / 1000
MAX_JOURNEY_GAP = timedelta(hours=6)

_LEG_KEY = ("from_location", "to_location")


def _aggregate_legs_per_bag(scans: DataFrame) -> DataFrame:
    """Aggregate the moves between consecutive scans by bag and leg.

    A bag's last scan produces a leg with a null ``to_location``.
    """
    order_columns = ("scan_time", "location")
    scans_with_next = with_window_measures(
        scans.select(*BAG_KEY, *order_columns).filter(
            all_not_null(*BAG_KEY, *order_columns)
        ),
        BAG_KEY,
        order_columns,
        {"next_time": following("scan_time"), "to_location": following("location")},
        drop_repeats=True,
    )
    transit_minutes = minutes_between("scan_time", "next_time")
    return scans_with_next.groupBy(
        *BAG_KEY, col("location").alias("from_location"), "to_location"
    ).agg(
        count("*").alias("moves"),
        F.sum(transit_minutes).alias("minutes"),
        F.max(transit_minutes).alias("max_minutes"),
    )


def route_transitions(scans: DataFrame) -> DataFrame:
    """Return move counts, bag counts and transit times for each pair of consecutive locations."""
    return (
        _aggregate_legs_per_bag(scans)
        .filter(all_not_null("to_location"))
        .groupBy(*_LEG_KEY)
        .agg(
            F.sum("moves").alias("moves"),
            count("*").alias("bags"),
            (F.sum("minutes") / F.sum("moves")).alias("avg_minutes"),
            F.max("max_minutes").alias("max_minutes"),
        )
    )


def time_to_exit(scans: DataFrame) -> DataFrame:
    """Compute the expected minutes from a scan at each location to the bag's last scan.

    Movement between locations is modelled as a Markov chain, which accounts for any number of
    loops through the sorters.
    """
    transitions = materialize(
        _aggregate_legs_per_bag(scans)
        .groupBy(
            col("from_location").alias("state"), col("to_location").alias("next_state")
        )
        .agg(
            F.sum("moves").alias("times"), zero_if_null(F.sum("minutes")).alias("cost")
        )
    )
    exit_count = zero_if_null(F.sum(when(isnull("next_state"), col("times"))))
    return (
        transitions.groupBy("state")
        .agg(
            F.sum("times").alias("reads"),
            (exit_count / F.sum("times")).alias("exit_share"),
        )
        .join(compute_expected_remaining_cost(transitions), "state")
        .select(
            col("state").alias("location"),
            "reads",
            "exit_share",
            greatest("expected", lit(0.0)).alias("expected_min"),
        )
    )


def approx_distinct_bags(scans: DataFrame) -> DataFrame:
    """Estimate distinct bags per day and location (level 2), per day (1) and overall (0).

    The rollup merges the finest-grained HyperLogLog sketches, so the scans are read only once.
    """
    dimensions = ("scan_date", "location")
    return (
        scans.filter(all_not_null(*BAG_KEY, "scan_time", "location"))
        .groupBy(date_of("scan_time").alias("scan_date"), "location")
        .agg(hll_sketch_agg(xxhash64(*BAG_KEY), HLL_LG_CONFIG_K).alias("sketch"))
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("level"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_bags"),
        )
        .select("level", *dimensions, "approx_bags")
    )


def frequent_tags(scans: DataFrame, min_share: float = FREQUENT_TAG_SHARE) -> DataFrame:
    """Return scan counts for tags that account for at least ``min_share`` of readable scans.

    Most tags occur only a few times, so counting them all would shuffle nearly the whole table. A
    fixed-size frequent-items sketch first selects a bounded candidate set with no false negatives,
    and only those candidates are counted.
    """
    tags = scans.select("bag_tag").filter(all_not_null("bag_tag"))
    # One task merges all per-partition sketches, so cap the partitions regardless of file count.
    num_partitions = get_shuffle_partitions(scans.sparkSession)
    sketch = tags.coalesce(num_partitions).freqItems(["bag_tag"], min_share / 2)
    candidates = broadcast(
        sketch.select(explode("bag_tag_freqItems").alias("candidate"))
    )
    # Non-candidate tags are grouped under null, so the same pass also yields the total.
    counts = (
        tags.join(candidates, col("bag_tag") == col("candidate"), "left")
        .groupBy(col("candidate").alias("bag_tag"))
        .agg(count("*").alias("approx_scans"))
    )
    return (
        counts.select(
            collect_list(struct("*")).alias("tags"),
            F.sum("approx_scans").alias("total_scans"),
        )
        .select(inline("tags"), "total_scans")
        .filter(
            all_not_null("bag_tag")
            & (col("approx_scans") / col("total_scans") >= min_share)
        )
    )


def scan_throughput(scans: DataFrame) -> DataFrame:
    """Count scans per location and 15-minute window. Counts are additive across batches."""
    return (
        scans.filter(all_not_null("scan_time"))
        .groupBy(quarter_hour_slot("scan_time").alias("window_start"), "location")
        .agg(
            count("*").alias("scans"),
            count_if(isnull("bag_tag")).alias("unread_scans"),
            count_if("is_transfer").alias("transfer_scans"),
        )
    )


def scans_to_journeys(scans: DataFrame) -> DataFrame:
    """Convert each readable scan to a single-scan journey, as input for :func:`merge_journeys`."""
    return scans.filter(all_not_null("bag_tag", "scan_time")).select(
        "bag_tag",
        col("scan_time").alias("first_scan"),
        col("scan_time").alias("last_scan"),
        lit(1).cast("long").alias("scans"),
    )


def merge_journeys(
    journeys: DataFrame, max_gap: timedelta = MAX_JOURNEY_GAP
) -> DataFrame:
    """Sessionize each tag's journeys by merging those separated by at most ``max_gap``.

    Input and output share the schema ``(bag_tag, first_scan, last_scan, scans)``, so stored
    journeys and new scans can be merged incrementally and in any order.
    """
    aggregations = (
        F.min("first_scan").alias("first_scan"),
        F.max("last_scan").alias("last_scan"),
        F.sum("scans").alias("scans"),
    )
    # Journeys starting in the same ``max_gap``-wide bucket always merge. Pre-aggregating leaves a
    # few rows per day even for a hot tag, so the date range bounds the window partition size.
    time_bucket = floor_div(epoch_micros("first_scan"), timedelta_to_micros(max_gap))
    tag_window = Window.partitionBy("bag_tag").orderBy("first_scan")
    previous_max_end = F.max("last_scan").over(
        tag_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        journeys.groupBy("bag_tag", time_bucket.alias("stretch"))
        .agg(*aggregations)
        .withColumn("after_break", col("first_scan") > previous_max_end + lit(max_gap))
        .withColumn("journey", count_if("after_break").over(tag_window))
        .groupBy("bag_tag", "journey")
        .agg(*aggregations)
        .drop("journey")
    )
