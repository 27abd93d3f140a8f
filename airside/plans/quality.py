"""Data quality jobs that validate the source tables against the mart's constraints.

With ``strict``, a check raises :class:`~airside.operators.quality.DataQualityError` if it finds a
violation, so it can be used as a quality gate before a load.
"""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    min_by,
)

from airside.analytics import lifecycle, stability
from airside.analytics.flights import (
    FLIGHT_KEY,
    FLIGHT_NATURAL_KEY,
    with_operating_date,
)
from airside.concurrency import run_concurrently
from airside.functions.columns import all_of
from airside.operators import quality
from airside.operators.joins import broadcast_if_small
from airside.operators.loading import reject_unknown_values
from airside.operators.rows import union_all
from airside.plans.lifecycle import NPV_SCENARIOS
from airside.plans.stability import AIRLINE_SCORECARD
from airside.sources import tables
from airside.sources.literals import terminals
from airside.sources.mart import Mart
from airside.sources.raw import Sources
from airside.sources.scratch import materialize

log = logging.getLogger(__name__)

# Columns that are NOT NULL in the mart but nullable in the source.
REQUIRED_COLUMNS = {
    "flights": ("flight_number", "airline_code", "origin", "destination", "op_date"),
    "contract_prices": ("contract_code", "start_date"),
    "po_lines": ("po_number", "po_date"),
}

UNIQUE_KEYS = {
    "suppliers": tables.SUPPLIERS.natural_key,
    "aircraft_parts": tables.AIRCRAFT_PARTS.natural_key,
    "lcc_scenarios": tables.LCC_SCENARIOS.natural_key,
    "part_usage_monthly": tables.PART_USAGE_MONTHLY.natural_key,
    "flights": FLIGHT_NATURAL_KEY,
}

FOREIGN_KEYS = {
    "flights": ("terminal_code",),
    "flight_changes": ("flight_id",),
    "baggage_scans": ("flight_id",),
    "flight_task_requirements": ("flight_id",),
    "contract_prices": ("part_id", "supplier_id"),
    "po_lines": ("part_id", "supplier_id", "contract_id"),
    "part_usage_monthly": ("part_id",),
    "lcc_scenarios": ("part_id", "supplier_id"),
}

# Manually entered or scanned columns, whose values can exceed the declared length or precision.
DOMAIN_CHECK_COLUMNS = {
    tables.FLIGHTS: (
        "flight_number",
        "airline_code",
        "origin",
        "destination",
        "terminal_code",
        "stand",
    ),
    tables.TURNAROUND_EVENTS: ("event_type", "source"),
    tables.BAGGAGE_SCANS: ("bag_tag", "scan_type", "location"),
    tables.ROSTERS: ("staff_name", "role", "terminal"),
    tables.SUPPLIERS: ("supplier_code", "supplier_name", "region"),
    tables.AIRCRAFT_PARTS: ("part_number", "description", "aircraft_family"),
    tables.LCC_SCENARIOS: ("scenario_name", "discount_rate"),
}

# Sentinel flight number for unmatched records. It never operates, so it keeps the maximum score.
SENTINEL_FLIGHT = "ZZZZ0"
SENTINEL_SCORE = 100.0

_KEY_COLUMN_BY_TYPE = {"string": "key_text", "bigint": "key_id", "date": "key_date"}
_MISSING_COLUMN_BY_TYPE = {"bigint": "missing_id", "string": "missing_code"}


def _read_rows_to_check(sources: Sources, table: str) -> DataFrame:
    df = sources.read(table)
    return with_operating_date(df) if table == "flights" else df


def _with_table_name(table: str, violations: DataFrame) -> DataFrame:
    return violations.select(lit(table).alias("table_name"), "*")


def _rename_keys_by_type(
    violations: DataFrame, key: tuple[str, ...], name_by_type: dict[str, str]
) -> DataFrame:
    """Rename key columns by data type so that results from all tables share one report schema."""
    dtypes = dict(violations.dtypes)
    return violations.withColumnsRenamed(
        {column: name_by_type[dtypes[column]] for column in key}
    )


def check_not_null(
    spark: SparkSession, source_dir: str, strict: bool = False
) -> DataFrame:
    """Count the nulls in each column that the mart requires."""
    sources = Sources(spark, source_dir)
    report = union_all(
        _with_table_name(
            table, quality.count_nulls(_read_rows_to_check(sources, table), columns)
        )
        for table, columns in REQUIRED_COLUMNS.items()
    )
    if strict:
        quality.assert_no_violations(
            report.filter("violations > 0"), "Required values are missing"
        )
    return report


def check_unique(
    spark: SparkSession, source_dir: str, strict: bool = False
) -> DataFrame:
    """Return the duplicate values of the mart's unique keys, with a row count for each."""
    sources = Sources(spark, source_dir)
    violations = []
    for table, key in UNIQUE_KEYS.items():
        duplicates = quality.find_duplicate_keys(
            _read_rows_to_check(sources, table), key
        )
        violations.append(
            _with_table_name(
                table, _rename_keys_by_type(duplicates, key, _KEY_COLUMN_BY_TYPE)
            )
        )
    report = union_all(violations).select(
        "table_name", *_KEY_COLUMN_BY_TYPE.values(), "n"
    )
    if strict:
        quality.assert_no_violations(report, "Unique keys are repeated")
    return report


def check_domains(
    spark: SparkSession, source_dir: str, strict: bool = False
) -> DataFrame:
    """Count the values that exceed the string length or numeric precision declared in the mart."""
    sources = Sources(spark, source_dir)
    report = union_all(
        _with_table_name(
            spec.name,
            quality.count_domain_violations(
                sources.read(spec.name), spec.pick(*columns)
            ),
        )
        for spec, columns in DOMAIN_CHECK_COLUMNS.items()
    ).drop("rows_checked")
    if strict:
        quality.assert_no_violations(
            report.filter("violations > 0"), "Values exceed their declared types"
        )
    return report


def check_foreign_keys(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return the foreign keys with no matching flight, part, supplier, contract or terminal.

    The orphan rows are quarantined as the rejected rows of ``<table>_orphans``.
    """
    sources = Sources(spark, source_dir)
    mart = Mart(spark, target_dir)
    parent_dfs = {
        "flight_id": sources.read("flights"),
        "part_id": sources.read("aircraft_parts"),
        "supplier_id": sources.read("suppliers"),
        "contract_id": sources.read("contract_prices").select("contract_id").distinct(),
        "terminal_code": terminals(spark),
    }
    child_dfs = {table: sources.read(table) for table in FOREIGN_KEYS}
    violations = []
    for table, columns in FOREIGN_KEYS.items():
        for column in columns:
            orphan_keys = quality.find_orphan_keys(
                child_dfs[table], parent_dfs[column], [column]
            )
            orphan_keys = _rename_keys_by_type(
                orphan_keys, (column,), _MISSING_COLUMN_BY_TYPE
            )
            violations.append(
                _with_table_name(
                    table, orphan_keys.withColumn("column_name", lit(column))
                )
            )
    report = mart.report("missing_parents").replace(
        union_all(violations).select(
            "table_name",
            "column_name",
            *_MISSING_COLUMN_BY_TYPE.values(),
            "orphan_rows",
        )
    )
    orphan_lookup = broadcast_if_small(report)

    def quarantine_orphans(table: str) -> None:
        dtypes = dict(child_dfs[table].dtypes)
        unknown_keys = {
            column: orphan_lookup.filter(
                f"table_name = '{table}' AND column_name = '{column}'"
            ).select(col(_MISSING_COLUMN_BY_TYPE[dtypes[column]]).alias(column))
            for column in FOREIGN_KEYS[table]
        }
        mart.rejected(f"{table}_orphans").replace(
            reject_unknown_values(child_dfs[table], unknown_keys).rejected
        )

    run_concurrently(
        spark, (partial(quarantine_orphans, table) for table in FOREIGN_KEYS)
    )
    if strict:
        quality.assert_no_violations(report, "Rows point to parents that do not exist")
    return report


def catch_all_score(fact: DataFrame) -> DataFrame:
    """Return one row with the score of the lowest-ID sentinel flight, or null if there is none."""
    sentinel_flights = fact.filter(col("flight_number") == SENTINEL_FLIGHT)
    return sentinel_flights.agg(
        min_by("stability_score", "flight_id").alias("catch_all_score")
    )


def compute_mart_health(
    sources: Sources, scored_flights: DataFrame, fact: DataFrame
) -> DataFrame:
    """Check that all flights are scored, all scenarios can load and the sentinel score is correct.

    ``scored_flights`` must have one row per scored flight. ``fact`` only needs to contain the
    sentinel flight's score.
    """
    row_count = count("*")
    loadable_count = count_distinct("scenario_name") + count_if(isnull("scenario_name"))
    metrics = [
        sources.read("flights").agg(row_count.alias("flights")),
        sources.read("lcc_scenarios").agg(
            row_count.alias("scenarios"), loadable_count.alias("loadable")
        ),
        scored_flights.agg(row_count.alias("scored_flights")),
        catch_all_score(fact),
    ]
    checks = {
        "flight_count": ("flights", "scored_flights"),
        "scenario_count": ("scenarios", "loadable"),
        "catch_all_stability": (lit(SENTINEL_SCORE), "catch_all_score"),
    }
    return quality.build_health_report(metrics, checks)


def health_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the pass/fail result of each mart health check. Failed checks do not raise."""
    sources = Sources(spark, source_dir)
    changes = sources.read("flight_changes")
    sentinel_keys = (
        changes.filter(col("flight_number") == SENTINEL_FLIGHT)
        .select(*FLIGHT_KEY)
        .distinct()
    )
    sentinel_changes = changes.join(
        broadcast_if_small(materialize(sentinel_keys)), list(FLIGHT_KEY), "left_semi"
    )
    fact = stability.flight_stability(stability.estimate_history(sentinel_changes))
    return compute_mart_health(sources, changes.select(*FLIGHT_KEY).distinct(), fact)


def store_and_log_health(mart: Mart, report_name: str, checks: DataFrame) -> None:
    """Write health check results as a report and log each one, with failures at WARNING level."""
    for check in mart.report(report_name).replace(checks).collect():
        level = logging.INFO if check.ok else logging.WARNING
        log.log(
            level,
            "%s: expected %s, found %s",
            check.check_name,
            check.expected,
            check.actual,
        )


def check_mart(spark: SparkSession, target_dir: str) -> DataFrame:
    """Validate an existing mart, reporting stale or corrupt tables as failed checks.

    Each table is reconciled with its upstream table: the fact table with the history, the
    scorecard with the fact table, and the net present values with their scenarios. The job is
    read-only, does not read the sources, and does not raise on failed checks.
    """
    mart = Mart(spark, target_dir)
    history, fact, scorecard, scenarios, npv_df = (
        mart.table(table).read()
        for table in (
            tables.FLIGHT_HISTORY,
            tables.FLIGHT_STABILITY,
            AIRLINE_SCORECARD,
            NPV_SCENARIOS,
            tables.LCC_NPV,
        )
    )
    airline_averages = scorecard.select(
        "airline_code", "flights", "avg_stability_score"
    )
    dfs_to_count = {
        "flights": history.select(*FLIGHT_KEY).distinct(),
        "scores": fact,
        "current_scores": _filter_matching_rows(
            fact, stability.flight_stability(history)
        ),
        "airlines": scorecard,
        "current_airlines": _filter_matching_rows(
            airline_averages, stability.airline_scorecard(fact)
        ),
        "costable": lifecycle.with_npv(scenarios),
        "costed": npv_df,
    }
    metrics = [df.agg(count("*").alias(name)) for name, df in dfs_to_count.items()]
    checks = {
        "flight_count": ("flights", "scores"),
        "fact_current": ("scores", "current_scores"),
        "scorecard_current": ("airlines", "current_airlines"),
        "scenario_count": ("costable", "costed"),
        "catch_all_stability": (lit(SENTINEL_SCORE), "catch_all_score"),
    }
    return quality.build_health_report([*metrics, catch_all_score(fact)], checks)


def _filter_matching_rows(stored_df: DataFrame, derived_df: DataFrame) -> DataFrame:
    """Return stored rows that match a derived row on all stored columns, within float tolerance."""

    def column_matches(name: str, dtype: str) -> Column:
        stored_col = col(f"stored.{name}")
        derived_col = col(f"derived.{name}")
        if dtype == "double":
            return F.abs(stored_col - derived_col) < quality.TOLERANCE
        return stored_col.eqNullSafe(derived_col)

    join_condition = all_of(
        column_matches(name, dtype) for name, dtype in stored_df.dtypes
    )
    return stored_df.alias("stored").join(
        derived_df.alias("derived"), join_condition, "left_semi"
    )
