"""The live flights table, seeded from the schedule and updated by airline delay messages."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnull, when

from airside.analytics import flights
from airside.analytics.flights import FLIGHT_KEY, FLIGHT_NATURAL_KEY
from airside.functions.times import timestamp_literal
from airside.operators.joins import skew_safe_join
from airside.operators.numbering import with_row_numbers
from airside.operators.rows import explode_struct_array
from airside.plans.stored_history import StoredHistory
from airside.sources.buckets import BucketedTable, position_by_flight
from airside.sources.mart import Mart
from airside.sources.raw import Sources
from airside.sources.scratch import materialize
from airside.sources.store import VersionMetadata
from airside.sources.tables import FLIGHTS_LIVE, LIVE_HISTORY


class LiveFlights:
    """Keeps the live flights table and its history table in sync.

    This history is separate from the change feed, which covers the same flights from a different
    source. The two must never be merged.
    """

    def __init__(self, mart: Mart):
        self._mart = mart
        self.history = StoredHistory(mart, LIVE_HISTORY)
        self.table = BucketedTable(
            mart, FLIGHTS_LIVE.name, FLIGHTS_LIVE.ddl, position_by_flight(), FLIGHT_KEY
        )

    def seed(self, schedule: DataFrame, with_listed_updates: bool = False) -> None:
        """Rebuild both tables from the schedule, quarantining flights missing a required value."""
        live, rejected = flights.seed_live_flights(schedule)
        self._mart.rejected(FLIGHTS_LIVE.name).replace(rejected)
        states = (
            flights.apply_listed_updates if with_listed_updates else flights.as_inserts
        )(live)
        changes, metadata = _to_change_records(states, {})
        self.table.replace(
            flights.current_versions(self.history.rebuild(changes, **metadata))
        )

    def apply(
        self, messages: DataFrame, order_by: Sequence[str], batch_no: int
    ) -> None:
        """Apply a batch of messages, sorted by ``order_by``, to all flights matched by natural key.

        Messages have ``flight_number``, ``op_date``, ``delay_min`` and ``status_code`` columns.
        Batch numbers increase from 1. The operation is idempotent: replaying an applied batch
        changes nothing, and retrying a partially applied batch completes it.
        """
        matched = materialize(
            skew_safe_join(self.table.read(), messages, FLIGHT_NATURAL_KEY, "left_semi")
        )
        if self.history.notes().get("batch_no", 0) < batch_no:
            numbered = with_row_numbers(materialize(messages), order_by, "version_no")
            states = flights.apply_update_table(
                matched, materialize(numbered), FLIGHT_NATURAL_KEY
            )
            changes, metadata = _to_change_records(
                states.filter("version_no > 0"), self.history.notes()
            )
            self.history.merge(changes, **metadata, batch_no=batch_no)

        latest = flights.current_versions(
            self.history.versions_of(matched, only_open=True)
        )
        buckets = self.table.buckets_of(matched)
        unchanged = self.table.read(buckets).join(
            matched, list(FLIGHT_KEY), "left_anti"
        )
        self.table.rewrite(buckets, unchanged.unionByName(latest))


def _to_change_records(
    states: DataFrame, metadata: VersionMetadata
) -> tuple[DataFrame, VersionMetadata]:
    """Assign the next sequence numbers to states; return the changes and new high-water marks.

    ``change_ts`` is clamped so it never precedes earlier changes, even if the clock moves back.
    """
    last_id = metadata.get("last_id", 0)
    last_time = metadata.get("last_time")
    if last_time:
        clamped_ts = greatest(
            "change_ts", timestamp_literal(datetime.fromisoformat(last_time))
        )
        states = states.withColumn("change_ts", clamped_ts)
    changes = with_row_numbers(
        materialize(states), [*FLIGHT_KEY, "version_no"], "change_seq", last_id + 1
    )
    changes = materialize(changes.drop("version_no"))
    num_changes, max_ts = changes.agg(
        count("*"), F.max("change_ts").cast("string")
    ).first()
    return changes, {"last_id": last_id + num_changes, "last_time": max_ts or last_time}


def update_live_flights(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Seed the live table and apply the schedule's delay messages to it in two batches.

    Messages are joined on flight number and date, so each updates every flight with that natural
    key. The first batch holds the first element of each ``updates`` array. Returns each flight's
    final values, version count and latest change reason.
    """
    schedule = Sources(spark, source_dir).read("flights")
    live = LiveFlights(Mart(spark, target_dir))
    live.seed(schedule)

    senders = flights.with_operating_date(schedule).withColumnRenamed(
        "flight_id", "sender_id"
    )
    messages = explode_struct_array(
        senders, "updates", *FLIGHT_NATURAL_KEY, "sender_id"
    )
    for batch_no, batch_filter in enumerate(("position = 1", "position > 1"), start=1):
        live.apply(messages.filter(batch_filter), ["position", "sender_id"], batch_no)

    last_reason = F.max(when(isnull("valid_to"), col("change_reason")))
    versions = live.history.read().groupBy(*FLIGHT_KEY)
    summary = versions.agg(
        count("*").alias("versions"), last_reason.alias("change_reason")
    )
    return (
        live.table.read()
        .join(summary, list(FLIGHT_KEY))
        .select(
            *FLIGHT_KEY,
            *FLIGHT_NATURAL_KEY,
            "etd",
            "status_code",
            *summary.columns[1:],
            "last_update_ts"
        )
    )
