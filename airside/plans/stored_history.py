"""The SCD Type 2 flight history table shared by full builds, batch merges and streaming jobs."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnull, lit

from airside.analytics.flights import CHANGE_REASONS, FLIGHT_KEY
from airside.functions.times import epoch_micros
from airside.operators.history import (
    build_history,
    merge_history,
    get_affected_versions,
)
from airside.operators.joins import skew_safe_join
from airside.operators.loading import conform_to_schema
from airside.sources.buckets import BucketedTable, position
from airside.sources.mart import Mart
from airside.sources.spec import TableSpec
from airside.sources.tables import FLIGHT_HISTORY

_OPEN_END_SENTINEL = 2**63 - 1


class MergeResult(NamedTuple):
    """The buckets affected by a merge and the versions they contained before the merge."""

    buckets: list[int]
    before: DataFrame


class StoredHistory(BucketedTable):
    """A history table range-bucketed by flight key and then by ``valid_to``.

    With this ordering, the versions affected by a change sort last within their flight. This
    matters for a flight whose history grows without bound, such as the sentinel flight for
    unmatched messages: it appears in every batch, but only its latest versions are read and
    rewritten.
    """

    def __init__(
        self,
        mart: Mart,
        spec: TableSpec = FLIGHT_HISTORY,
        change_reasons: Mapping[str, str] = CHANGE_REASONS,
    ):
        valid_to_micros = coalesce(epoch_micros("valid_to"), lit(_OPEN_END_SENTINEL))
        super().__init__(
            mart,
            spec.name,
            spec.ddl,
            position(*FLIGHT_KEY, valid_to_micros),
            spec.layout.sort_by,
        )
        self._spec, self._reasons = spec, change_reasons

    def rebuild(self, changes: DataFrame, **notes: object) -> DataFrame:
        """Overwrite the table with the history built from ``changes`` and return its contents."""
        history = conform_to_schema(
            build_history(changes, FLIGHT_KEY, self._reasons), self._spec
        )
        approx_bucket_keys = changes.selectExpr(
            *FLIGHT_KEY, "change_ts + INTERVAL 1 MICROSECOND AS valid_to"
        )
        self.replace(history, like=approx_bucket_keys, **notes)
        return self.read()

    def merge(self, changes: DataFrame, **notes: object) -> MergeResult:
        """Merge a batch of changes into the history. The merge is atomic and idempotent."""
        if not self.exists():
            empty_df = self.read()
            self.rebuild(changes, **notes)
            return MergeResult(sorted(self.buckets()), empty_df)
        buckets = self._buckets_since(changes, epoch_micros("change_ts"))
        existing_versions = self.read(buckets)
        # Buckets with no affected versions are only appended to, so their files are not rewritten.
        buckets_to_rewrite = self.buckets_of(
            get_affected_versions(existing_versions, changes, FLIGHT_KEY)
        )
        merged_df = merge_history(
            self.read(buckets_to_rewrite), changes, FLIGHT_KEY, self._reasons
        )
        return MergeResult(
            self.append(buckets, merged_df, replacing=buckets_to_rewrite, **notes),
            existing_versions,
        )

    def versions_of(self, flights: DataFrame, only_open: bool = False) -> DataFrame:
        """Return the versions of the given flights, pruning buckets that cannot contain them."""
        flights = flights.select(*FLIGHT_KEY).distinct()
        buckets = self._buckets_since(
            flights, lit(_OPEN_END_SENTINEL if only_open else -_OPEN_END_SENTINEL)
        )
        versions = skew_safe_join(self.read(buckets), flights, FLIGHT_KEY, "left_semi")
        return versions.filter(isnull("valid_to")) if only_open else versions

    def _buckets_since(self, flights: DataFrame, since_micros: Column) -> list[int]:
        lower_bound = position(*FLIGHT_KEY, since_micros)
        upper_bound = position(*FLIGHT_KEY, lit(_OPEN_END_SENTINEL))
        return self.buckets_between(flights, lower_bound, upper_bound)
