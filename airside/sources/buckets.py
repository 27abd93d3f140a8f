"""Range-bucketed tables that let a batch read and rewrite only the buckets it affects.

Every row has a position (its range key), such as its flight ID or timestamp, and each bucket covers
a range of positions. New rows belong to recent flights and dates, so they land in a few buckets,
whereas hash partitioning would spread them across all buckets. Boundaries are sampled from the
data and oversized buckets are split, so the layout is the same for dense and sparse IDs, and a
heavily skewed flight spans multiple buckets.
"""

import json
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, get, lit, shiftright, struct, xxhash64
from pyspark.sql.types import StructType

from airside.functions.columns import ColumnOrName, as_column, zero_if_null
from airside.functions.times import epoch_micros
from airside.operators.slices import SortedValues, sample_slice_boundaries
from airside.sources.literals import empty_table
from airside.sources.mart import Mart
from airside.sources.spec import Layout
from airside.sources.store import VersionMetadata

ROWS_PER_BUCKET_SETTING = "spark.airside.rowsPerBucket"
MIN_BUCKET_ROWS = 500
# Each task writes one file per bucket. Above this limit, rows are rebalanced by bucket first.
MAX_FILES_PER_TASK = 2
# Each append adds a directory to a bucket. Above this limit, the bucket is compacted.
MAX_FOLDERS_PER_BUCKET = 32

# Bucket n + 1 starts at boundary n. Boundaries are append-only, so bucket IDs are stable.
BucketBoundaries = list[tuple[int, int]]


def position(major: ColumnOrName, minor: Column | None = None) -> Column:
    """Build a range key from an integer ``major`` value and an optional ``minor`` tiebreaker."""
    parts = {"major": as_column(major), "minor": lit(0) if minor is None else minor}
    return struct(
        *(zero_if_null(part).cast("long").alias(name) for name, part in parts.items())
    )


def position_by_flight(*tiebreakers: str) -> Column:
    """Build a range key ordered by flight ID, then by a hash of the ``tiebreakers`` columns."""
    return position("flight_id", xxhash64(*tiebreakers) if tiebreakers else None)


def position_by_time(time_col: ColumnOrName, *tiebreakers: str) -> Column:
    """Build a range key ordered by timestamp, then by a hash of the ``tiebreakers`` columns."""
    return position(
        epoch_micros(time_col), xxhash64(*tiebreakers) if tiebreakers else None
    )


class BucketedTable:
    """A stored table with one partition per bucket.

    The bucket count grows with the cube root of the row count: 50 for a million rows and 5,000 for
    a trillion. This keeps both the bucket size and the bucket list small relative to the table.
    """

    def __init__(
        self,
        mart: Mart,
        name: str,
        schema: StructType | str,
        position: Column,
        sort_by: Sequence[str] = (),
    ):
        self._spark, self._position = mart.spark, position
        self._empty = empty_table(mart.spark, schema)
        self._table = mart.table(
            name, Layout("bucket", tuple(sort_by), hide_partition=True)
        )

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return self._table.exists()

    def notes(self) -> VersionMetadata:
        """Return the metadata committed with the latest write."""
        return self._table.version().notes

    def buckets(self) -> set[int]:
        """Return the IDs of the non-empty buckets."""
        return set(map(int, self._table.partitions()))

    def with_bucket(self, rows: DataFrame) -> DataFrame:
        """Add a ``bucket`` column with each row's bucket ID."""
        return self._bucketed(rows, self._borders())

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct bucket IDs that ``rows`` map to."""
        if not self._borders():
            return [0]
        return [
            row.bucket
            for row in self.with_bucket(rows).select("bucket").distinct().collect()
        ]

    def buckets_between(
        self, rows: DataFrame, first: Column, last: Column
    ) -> list[int]:
        """Return the buckets that overlap any row's position range from ``first`` to ``last``."""
        if not (borders := self._borders()):
            return [0]
        ranked_df = _with_boundary_rank(
            _with_boundary_rank(rows, first, borders, "_low"), last, borders, "_high"
        )
        rank_ranges = ranked_df.groupBy("_low").agg(F.max("_high")).collect()
        ordered_buckets = _get_ordered_buckets(borders)
        return sorted(
            {
                bucket
                for low, high in rank_ranges
                for bucket in ordered_buckets[low : high + 1]
            }
        )

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the given buckets (all by default). The result is empty before the first write."""
        return self._table.read(buckets) if self.exists() else self._empty

    def append(
        self,
        buckets: Collection[int],
        rows: DataFrame,
        replacing: Collection[int] = (),
        **notes: object,
    ) -> list[int]:
        """Atomically truncate ``replacing``, append ``rows`` to ``buckets`` and commit ``notes``.

        Fragmented buckets are compacted and oversized buckets are split. Returns the buckets that
        cover the same position ranges after the write.
        """
        folder_counts = self._table.partitions()
        retained = set(buckets).difference(replacing)
        fragmented = [
            bucket
            for bucket in retained
            if folder_counts[str(bucket)] >= MAX_FOLDERS_PER_BUCKET
        ]
        rows = rows.select(*self._empty.columns).union(self.read(fragmented))
        self._write(
            rows, len(buckets), [*replacing, *fragmented], self._borders(), notes
        )
        return self._split_large(buckets)

    def rewrite(
        self, buckets: Collection[int], rows: DataFrame, **notes: object
    ) -> list[int]:
        """Overwrite ``buckets`` with ``rows``. Otherwise behaves like :meth:`append`."""
        return self.append(buckets, rows, replacing=buckets, **notes)

    def replace(
        self, rows: DataFrame, like: DataFrame | None = None, **notes: object
    ) -> None:
        """Overwrite the table. ``like`` is a cheaper DataFrame with similar positions to sample."""
        like = rows if like is None else like
        borders = self._cuts(like, self._rows_per_bucket(like.count(), []))
        self._write(rows, len(borders) + 1, self._table.partitions(), borders, notes)

    def _borders(self) -> BucketBoundaries:
        version = self._table.version()
        if version.number and "borders" not in version.notes:
            raise ValueError(
                f"{self._table.path} was stored without bucket borders; rebuild it"
            )
        return [tuple(border) for border in version.notes.get("borders", ())]

    def _rows_per_bucket(self, rows: int, borders: BucketBoundaries) -> int:
        """Return the target bucket size, given a possibly partial row count and the boundaries."""
        num_buckets = max(len(borders), (rows / 8) ** (1 / 3))
        default_size = max(MIN_BUCKET_ROWS, round(8 * num_buckets**2))
        return int(self._spark.conf.get(ROWS_PER_BUCKET_SETTING, str(default_size)))

    def _cuts(self, rows: DataFrame, rows_per_bucket: int) -> BucketBoundaries:
        split_points = sample_slice_boundaries(
            rows, self._position, rows_per_bucket
        ).collect()
        return sorted({tuple(point) for (point,) in split_points})

    def _split_large(self, buckets: Collection[int]) -> list[int]:
        """Split any of ``buckets`` that exceed twice the target size, without changing the data."""
        borders = self._borders()
        sizes = self._table.partition_sizes(buckets)
        target_size = self._rows_per_bucket(sum(sizes.values()), borders)
        oversized = [bucket for bucket, size in sizes.items() if size > 2 * target_size]
        if not oversized:
            return list(buckets)
        oversized_df = self.read(oversized)
        if split_points := sorted(
            set(self._cuts(oversized_df, target_size)).difference(borders)
        ):
            self._write(
                oversized_df,
                len(oversized) + len(split_points),
                oversized,
                borders + split_points,
                self.notes(),
            )
        return [
            *buckets,
            *range(len(borders) + 1, len(borders) + len(split_points) + 1),
        ]

    def _bucketed(self, rows: DataFrame, borders: BucketBoundaries) -> DataFrame:
        bucket_ids = from_json(
            lit(json.dumps(_get_ordered_buckets(borders))), "array<int>"
        )
        ranked_df = _with_boundary_rank(rows, self._position, borders, "bucket")
        return ranked_df.withColumn("bucket", get(bucket_ids, "bucket"))

    def _write(
        self,
        rows: DataFrame,
        num_buckets: int,
        replacing: Collection,
        borders: BucketBoundaries,
        notes: VersionMetadata,
    ) -> None:
        rows = self._bucketed(rows.select(*self._empty.columns), borders)
        if num_buckets > MAX_FILES_PER_TASK:
            rows = rows.hint("rebalance", "bucket")
        self._table.replace_partitions(replacing, rows, {**notes, "borders": borders})


def _get_ordered_buckets(borders: BucketBoundaries) -> list[int]:
    """Return all bucket IDs sorted by their position range."""
    return [
        0,
        *sorted(range(1, len(borders) + 1), key=lambda bucket: borders[bucket - 1]),
    ]


def _with_boundary_rank(
    rows: DataFrame, position_col: Column, borders: BucketBoundaries, name: str
) -> DataFrame:
    """Add column ``name`` with the number of boundaries at or before ``position_col``."""
    encoded = [json.dumps({"major": major, "minor": minor}) for major, minor in borders]
    sorted_borders = SortedValues(
        encoded, StructType().add("major", "long").add("minor", "long")
    )
    return sorted_borders.locate(rows, position_col, name).withColumn(
        name, shiftright(col(name) + 1, 1)
    )
