"""Jobs that load source tables into the mart's flat, keyed tables.

Loads are lenient by default. With ``strict``, if any row would be rejected or violates one of the
table's declared constraints, the table is left unchanged and the job raises
:class:`~airside.operators.quality.DataQualityError`.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, when

from airside.analytics.assignments import task_assignments
from airside.analytics.baggage import bag_incidents
from airside.analytics.flights import FLIGHT_NATURAL_KEY, with_operating_date
from airside.analytics.reliability import interruptions
from airside.concurrency import run_concurrently
from airside.functions.columns import all_not_null
from airside.operators.loading import (
    ValidationResult,
    get_insertable_rows,
    conform_to_schema,
    screen_foreign_keys,
    resolve_surrogate_key,
)
from airside.operators.numbering import with_row_numbers, with_unique_ids
from airside.operators.quality import enforce, assert_no_violations
from airside.operators.rows import keep_first_per_key, union_all
from airside.sources import tables
from airside.sources.literals import terminals
from airside.sources.mart import Mart
from airside.sources.raw import Sources
from airside.sources.scratch import materialize
from airside.sources.spec import TableSpec
from airside.sources.store import QualityCheck

# Procurement tables in dependency order: each table's parents are loaded in an earlier stage.
PROCUREMENT_LOAD_STAGES = (
    (tables.SUPPLIERS, tables.AIRCRAFT_PARTS),
    (
        tables.CONTRACTS,
        tables.PART_USAGE_MONTHLY,
        tables.INTERRUPTIONS,
        tables.LCC_SCENARIOS,
    ),
    (tables.CONTRACT_PRICES, tables.PO_HEADERS),
    (tables.PO_LINES,),
)

Validator = Callable[[DataFrame], ValidationResult]
TableWriter = Callable[[Mart, TableSpec, DataFrame, QualityCheck | None], DataFrame]


def replace_table(
    mart: Mart, spec: TableSpec, incoming: DataFrame, check: QualityCheck | None = None
) -> DataFrame:
    """Overwrite the table with the incoming rows, generating any missing primary key columns."""
    for key_col in set(spec.primary_key).difference(incoming.columns):
        incoming = with_unique_ids(incoming, key_col)
    return mart.table(spec).replace(conform_to_schema(incoming, spec), check)


def insert_absent(
    mart: Mart, spec: TableSpec, incoming: DataFrame, check: QualityCheck | None = None
) -> DataFrame:
    """Append incoming rows whose keys are not already in the table; return the inserted rows."""
    table = mart.table(spec)
    existing = table.read() if table.exists() else None
    return table.append(get_insertable_rows(incoming, existing, spec), check)


def _validate_and_load(
    mart: Mart,
    spec: TableSpec,
    rows: DataFrame,
    screen: Validator | None,
    store: TableWriter,
    strict: bool,
) -> DataFrame:
    """Write the rows that pass the ``screen`` validator and quarantine the rest.

    Returns one row with the table's ``rows_in``, ``rows_loaded`` and ``rows_rejected``. The last
    two are counted from the written output.
    """
    check = partial(enforce, spec=spec) if strict else None
    if screen is None:
        loaded = store(mart, spec, rows, check)
        quarantined = rows.limit(0)
    else:
        accepted, rejected = screen(rows)
        if strict:
            assert_no_violations(rejected, f"{spec.name} has rows without a parent")
        writes = [
            partial(store, mart, spec, accepted, check),
            partial(mart.rejected(spec.name).replace, rejected),
        ]
        loaded, quarantined = run_concurrently(mart.spark, writes)

    dfs_by_kind = {"rows_in": rows, "rows_loaded": loaded, "rows_rejected": quarantined}
    tagged = union_all(
        df.selectExpr(f"'{kind}' AS kind") for kind, df in dfs_by_kind.items()
    )
    return tagged.selectExpr(
        f"'{spec.name}' AS table_name",
        *(f"count_if(kind = '{kind}') AS {kind}" for kind in dfs_by_kind),
    )


def _resolve_flight_ids(staged: DataFrame, flights: DataFrame) -> ValidationResult:
    return resolve_surrogate_key(
        staged, with_operating_date(flights), FLIGHT_NATURAL_KEY, "flight_id"
    )


def load_airport_operations(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the eight operational tables; return counts of rows read, loaded and rejected.

    Milestones and assignments reference flights by natural key (flight number and date), and are
    loaded once per matching flight. Orphan rows are quarantined with a rejection reason.
    """
    sources = Sources(spark, source_dir)
    mart = Mart(spark, target_dir)
    flights = sources.read("flights")
    rosters = sources.read("rosters")
    resolve_ids = partial(_resolve_flight_ids, flights=flights)
    validate_ids = partial(screen_foreign_keys, parents={"flight_id": flights})
    has_bag_counts = all_not_null(coalesce("total_bags", "transfer_bags", "local_bags"))
    loads = [
        (tables.FLIGHTS, flights, None),
        (tables.TURNAROUND_EVENTS, sources.read("turnaround_events"), resolve_ids),
        (tables.BAGGAGE_FLIGHTS, flights.filter(has_bag_counts), None),
        (tables.BAGGAGE_SCANS, sources.read("baggage_scans"), validate_ids),
        (tables.BAGGAGE_INCIDENTS, bag_incidents(flights), None),
        (tables.ROSTERS, rosters, None),
        (
            tables.FLIGHT_TASK_REQUIREMENTS,
            sources.read("flight_task_requirements"),
            validate_ids,
        ),
        (tables.TASK_ASSIGNMENTS, task_assignments(rosters), resolve_ids),
    ]
    load_parent, *child_loads = (
        partial(_validate_and_load, mart, *load, replace_table, strict)
        for load in loads
    )
    return union_all([load_parent(), *run_concurrently(spark, child_loads)])


def load_airlines_and_terminals(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Overwrite the airline and terminal dimension tables, and return the airlines.

    Airlines have no source table, so they are derived from the schedule. An airline's hub is its
    most frequent origin airport; its name and alliance are left null.
    """
    mart = Mart(spark, target_dir)
    replace_table(mart, tables.TERMINALS, terminals(spark))
    sort_key = when(all_not_null("origin"), struct(-col("count"), "origin"))
    airlines = (
        Sources(spark, source_dir)
        .read("flights")
        .filter(all_not_null("airline_code"))
        .groupBy("airline_code", "origin")
        .count()
        .groupBy("airline_code")
        .agg(min_by("origin", sort_key).alias("hub_airport"))
    )
    return replace_table(mart, tables.AIRLINES, airlines)


def extract_headers(rows: DataFrame, header_id_col: str, row_id_col: str) -> DataFrame:
    """Deduplicate denormalized detail rows to one row per header, keeping the first."""
    return keep_first_per_key(
        rows.filter(all_not_null(header_id_col)), [header_id_col], row_id_col
    )


def _read_procurement_rows(sources: Sources, spec: TableSpec) -> DataFrame:
    if spec is tables.CONTRACTS:
        prices = sources.read("contract_prices")
        return materialize(
            conform_to_schema(
                extract_headers(prices, "contract_id", "contract_price_id"), spec
            )
        )
    if spec is tables.PO_HEADERS:
        lines = sources.read("po_lines")
        return materialize(
            conform_to_schema(extract_headers(lines, "po_id", "po_line_id"), spec)
        )
    if spec is tables.INTERRUPTIONS:
        return interruptions(sources.read("aircraft_parts"))
    return sources.read(spec.name)


def load_procurement_tables(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Incrementally load the nine procurement tables; return loaded, skipped and rejected counts.

    A row is rejected and quarantined if it references a parent that was not loaded. It is skipped
    if its key already exists, so reloading the same sources is idempotent.
    """
    sources = Sources(spark, source_dir)
    mart = Mart(spark, target_dir)

    def load_table(spec: TableSpec) -> DataFrame:
        rows = conform_to_schema(_read_procurement_rows(sources, spec), spec)
        parents = {
            key.column: mart.table(key.parent).read() for key in spec.foreign_keys
        }
        validator = partial(screen_foreign_keys, parents=parents) if parents else None
        return _validate_and_load(mart, spec, rows, validator, insert_absent, strict)

    counts = []
    for stage in PROCUREMENT_LOAD_STAGES:
        counts += run_concurrently(spark, (partial(load_table, spec) for spec in stage))
    return union_all(counts).selectExpr(
        "table_name",
        "rows_loaded",
        "rows_in - rows_loaded - rows_rejected AS rows_skipped",
        "rows_rejected",
    )


def load_with_key_lookup(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Look up ``flight_id`` for staged milestones, append them and return the full table.

    New event ids start after the highest existing id. Milestones matching no flight are dropped.
    """
    sources = Sources(spark, source_dir)
    spec = tables.TURNAROUND_EVENTS
    table = Mart(spark, target_dir).table(spec)
    max_id = table.read().agg(F.max("event_id")).first()[0] if table.exists() else None
    matched = _resolve_flight_ids(
        sources.read("turnaround_events"), sources.read("flights")
    ).accepted
    table.append(
        conform_to_schema(
            with_unique_ids(matched, "event_id", start=(max_id or 0) + 1), spec
        )
    )
    return table.read()


def insert_if_absent(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    received_since: date = date(2025, 7, 1),
) -> DataFrame:
    """Load usage reports received before ``received_since`` as batch 1 and later ones as batch 2.

    An existing row for a part and month is never overwritten. Returns the full table.
    """
    mart = Mart(spark, target_dir)
    reports = Sources(spark, source_dir).read("part_usage_monthly")
    is_new = col("received_date") >= received_since
    for batch_no, batch in enumerate(
        (reports.filter(~is_new), reports.filter(is_new)), start=1
    ):
        insert_absent(
            mart, tables.PART_USAGE_MONTHLY, batch.withColumn("batch_no", lit(batch_no))
        )
    return mart.table(tables.PART_USAGE_MONTHLY).read()


def load_batches(mart: Mart, spec: TableSpec, *batches: DataFrame) -> DataFrame:
    """Overwrite a table with batches of any schema, filling missing columns with their defaults."""
    return mart.table(spec).replace(
        union_all(conform_to_schema(batch, spec) for batch in batches)
    )


def assign_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys from 1 to the keyless baggage scans, in scan time order."""
    scans = Sources(spark, source_dir).read("baggage_scans")
    order_by = [
        "scan_time",
        "flight_id",
        "bag_tag",
        "scan_type",
        "location",
        "is_transfer",
    ]
    return with_row_numbers(scans, order_by, "scan_id")
