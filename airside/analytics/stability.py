"""Schedule stability metrics: how often and by how much departure estimates (ETDs) change."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    row_number,
    unix_date,
    when,
)

from airside.analytics.flights import CHANGE_REASONS, FLIGHT_KEY
from airside.functions.columns import zero_if_null, all_not_null
from airside.functions.times import minutes_between
from airside.operators.history import CHANGE_ORDER_COLUMNS, INSERT_REASON, build_history
from airside.operators.loading import conform_to_schema
from airside.operators.numbering import with_row_numbers
from airside.sources.tables import FLIGHT_STABILITY

# The change feed columns and change reasons that the stability score depends on.
ESTIMATE_COLUMNS = (
    *FLIGHT_KEY,
    *CHANGE_ORDER_COLUMNS,
    "flight_number",
    "op_date",
    "airline_code",
    "etd",
)
ESTIMATE_REASONS = {"etd": CHANGE_REASONS["etd"]}


@dataclass(frozen=True)
class ScoreWeights:
    """The maximum score and its penalties per change and per minute. Scores have no lower bound."""

    full_marks: float = 100.0
    per_change: float = 10.0
    per_minute: float = 0.5

    def score(self, change_count: Column, shift_minutes: Column) -> Column:
        """Return the stability score of a flight."""
        return (
            self.full_marks
            - self.per_change * change_count
            - self.per_minute * shift_minutes
        )


def estimate_history(changes: DataFrame) -> DataFrame:
    """Build a flight history with only the columns needed for scoring."""
    return build_history(
        changes.select(*ESTIMATE_COLUMNS), FLIGHT_KEY, ESTIMATE_REASONS
    )


def etd_change_metrics(history: DataFrame) -> DataFrame:
    """Compute each flight's count of replaced or withdrawn ETDs and its ETD range in minutes.

    Every issued ETD except the current one has been changed exactly once. ``change_reason``
    identifies the versions that issued an ETD, so a plain aggregation is enough and no ordering is
    needed. The flight number is taken from the current version.
    """
    is_current = isnull("valid_to")
    sets_etd = col("change_reason").isin(INSERT_REASON, CHANGE_REASONS["etd"])
    issued_count = count_if(sets_etd & all_not_null("etd"))
    current_count = count_if(is_current & all_not_null("etd"))
    return history.groupBy(*FLIGHT_KEY).agg(
        F.min("op_date").alias("op_date"),
        F.max(when(is_current, col("flight_number"))).alias("flight_number"),
        F.min("airline_code").alias("airline_code"),
        (issued_count - current_count).alias("etd_change_count"),
        minutes_between(F.min("etd"), F.max("etd")).alias("total_etd_shift_min"),
    )


def flight_stability(
    history: DataFrame, weights: ScoreWeights = ScoreWeights()
) -> DataFrame:
    """Build the stability fact table, one row per flight. Flights with no ETD score the maximum."""
    shift_minutes = zero_if_null("total_etd_shift_min")
    scored = etd_change_metrics(history).withColumns(
        {
            "total_etd_shift_min": shift_minutes,
            "stability_score": weights.score(col("etd_change_count"), shift_minutes),
        }
    )
    return conform_to_schema(scored, FLIGHT_STABILITY)


def airline_totals(stability_fact: DataFrame, *extra_keys: Column) -> DataFrame:
    """Compute per-airline totals, which are additive across disjoint subsets of the fact table."""
    return stability_fact.groupBy("airline_code", *extra_keys).agg(
        count("*").alias("flights"),
        F.sum("etd_change_count").alias("etd_changes"),
        F.sum("total_etd_shift_min").alias("shift_min"),
        F.sum("stability_score").alias("stability_score"),
    )


def scorecard_from_totals(totals: DataFrame) -> DataFrame:
    """Build the scorecard from any number of :func:`airline_totals` rows per airline."""
    flight_count = F.sum("flights")
    means = [
        (F.sum(name) / flight_count).alias(f"avg_{name}")
        for name in ("etd_changes", "shift_min", "stability_score")
    ]
    return (
        totals.groupBy("airline_code")
        .agg(flight_count.alias("flights"), *means)
        .orderBy("avg_stability_score", "airline_code")
    )


def airline_scorecard(stability_fact: DataFrame) -> DataFrame:
    """Compute mean ETD changes, ETD shift and score per airline, least stable first."""
    return scorecard_from_totals(airline_totals(stability_fact))


def stability_ranking(stability_fact: DataFrame) -> DataFrame:
    """Add each flight's rank as ``position``, least stable first. Scans the input several times."""
    return with_row_numbers(
        stability_fact,
        ["stability_score", "op_date", "flight_number", *FLIGHT_KEY],
        "position",
    )


def least_stable_daily(stability_fact: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each day's ``top_n`` least stable flights.

    Spark also applies the limit before the shuffle.
    """
    day_window = Window.partitionBy("op_date").orderBy("stability_score", *FLIGHT_KEY)
    return (
        stability_fact.withColumn("position", row_number().over(day_window))
        .filter(col("position") <= top_n)
        .select("op_date", "position", *FLIGHT_KEY, "flight_number", "stability_score")
    )


def airline_trend(stability_fact: DataFrame) -> DataFrame:
    """Compute each airline's mean score per day and over the trailing seven calendar days."""
    daily = airline_totals(stability_fact, col("op_date"))
    # There is one row per airline and day, so the date range bounds the window partition size.
    window_7d = (
        Window.partitionBy("airline_code")
        .orderBy(unix_date("op_date"))
        .rangeBetween(-6, 0)
    )
    flights_7d = F.sum("flights").over(window_7d)
    return daily.select(
        "airline_code",
        "op_date",
        "flights",
        (col("stability_score") / col("flights")).alias("avg_score"),
        flights_7d.alias("flights_7d"),
        (F.sum("stability_score").over(window_7d) / flights_7d).alias("avg_score_7d"),
    )
