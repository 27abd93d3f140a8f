"""Approximate quantiles from a mergeable sketch, to avoid collecting a whole group in one task."""

from pyspark.sql import Column
from pyspark.sql.functions import percentile_approx

from airside.functions.columns import ColumnOrName

PERCENTILES = (50, 90, 99)
# The relative rank error is at most 1 / ACCURACY.
ACCURACY = 2_000


def minute_percentiles(minutes: ColumnOrName) -> list[Column]:
    """Return the aggregates ``p50_min``, ``p90_min`` and ``p99_min``, without interpolation."""
    estimates = percentile_approx(minutes, [p / 100 for p in PERCENTILES], ACCURACY)
    return [estimates[index].alias(f"p{p}_min") for index, p in enumerate(PERCENTILES)]
