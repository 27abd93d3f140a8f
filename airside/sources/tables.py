"""Mart table definitions, including keys, constraints, defaults and storage layouts."""

from dataclasses import replace

from airside.sources.spec import Field, ForeignKey, Layout, TableSpec, text, times


def _id_field(name: str) -> Field:
    return Field(name, "bigint", required=True)


_FLIGHT_FK = ForeignKey("flight_id", "flights")
_PART_FK = ForeignKey("part_id", "aircraft_parts")
_SUPPLIER_FK = ForeignKey("supplier_id", "suppliers")
_CONTRACT_FK = ForeignKey("contract_id", "contracts")

# Airport operations

AIRLINES = TableSpec(
    "airlines",
    (
        text("airline_code", 5, required=True),
        text("airline_name", 100),
        text("hub_airport", 10),
        text("alliance", 20),
    ),
    primary_key=("airline_code",),
)

TERMINALS = TableSpec(
    "terminals",
    (text("terminal_code", 5, required=True), text("description", 100)),
    primary_key=("terminal_code",),
)

FLIGHTS = TableSpec(
    "flights",
    (
        _id_field("flight_id"),
        text("flight_number", 10),
        text("airline_code", 5),
        text("origin", 10),
        text("destination", 10),
        *times("sta", "ata", "std", "atd"),
        text("terminal_code", 5),
        text("stand", 10),
        Field("is_turnaround", "boolean"),
    ),
    primary_key=("flight_id",),
    foreign_keys=(
        ForeignKey("airline_code", "airlines"),
        ForeignKey("terminal_code", "terminals"),
    ),
)

TURNAROUND_EVENTS = TableSpec(
    "turnaround_events",
    (
        _id_field("event_id"),
        Field("flight_id", "bigint"),
        text("event_type", 50),
        *times("event_time"),
        text("workgroup", 30),
        text("source", 30),
    ),
    primary_key=("event_id",),
    foreign_keys=(_FLIGHT_FK,),
)

BAGGAGE_FLIGHTS = TableSpec(
    "baggage_flights",
    (
        _id_field("bflight_id"),
        Field("flight_id", "bigint"),
        Field("total_bags", "int"),
        Field("transfer_bags", "int"),
        Field("local_bags", "int"),
    ),
    primary_key=("bflight_id",),
    foreign_keys=(_FLIGHT_FK,),
)

BAGGAGE_SCANS = TableSpec(
    "baggage_scans",
    (
        text("bag_tag", 20),
        Field("flight_id", "bigint"),
        text("scan_type", 20),
        *times("scan_time"),
        text("location", 50),
        Field("is_transfer", "boolean"),
    ),
    foreign_keys=(_FLIGHT_FK,),
)

BAGGAGE_INCIDENTS = TableSpec(
    "baggage_incidents",
    (
        _id_field("incident_id"),
        Field("flight_id", "bigint"),
        text("bag_tag", 20),
        text("incident_type", 20),
        text("status", 20),
        text("cause_code", 20),
        *times("created_at", "closed_at"),
    ),
    primary_key=("incident_id",),
    foreign_keys=(_FLIGHT_FK,),
)

ROSTERS = TableSpec(
    "rosters",
    (
        _id_field("roster_id"),
        Field("staff_id", "bigint"),
        text("staff_name", 100),
        text("role", 30),
        text("terminal", 5),
        *times("shift_start", "shift_end"),
    ),
    primary_key=("roster_id",),
)

FLIGHT_TASK_REQUIREMENTS = TableSpec(
    "flight_task_requirements",
    (
        _id_field("req_id"),
        Field("flight_id", "bigint"),
        text("role", 30),
        text("location", 50),
        *times("start_time", "end_time"),
        Field("required_staff", "int"),
    ),
    primary_key=("req_id",),
    foreign_keys=(_FLIGHT_FK,),
)

TASK_ASSIGNMENTS = TableSpec(
    "task_assignments",
    (
        _id_field("assign_id"),
        Field("flight_id", "bigint"),
        Field("staff_id", "bigint"),
        text("role", 30),
        *times("assigned_start", "assigned_end"),
    ),
    primary_key=("assign_id",),
    foreign_keys=(_FLIGHT_FK,),
)

# Flight history and stability

FLIGHT_STATE_FIELDS = (
    _id_field("flight_id"),
    text("flight_number", 10, required=True),
    Field("op_date", "date", required=True),
    text("airline_code", 5, required=True),
    text("origin", 10, required=True),
    text("destination", 10, required=True),
    *times("std", "sta", "etd", "eta", "atd", "ata"),
    text("status_code", 20),
    text("gate", 10),
    text("stand", 10),
    text("terminal_code", 5),
)

FLIGHTS_LIVE = TableSpec(
    "flights_live",
    (
        *FLIGHT_STATE_FIELDS,
        Field(
            "last_update_ts", "timestamp_ntz", required=True, default="localtimestamp()"
        ),
    ),
    primary_key=("flight_id",),
    layout=Layout(sort_by=("flight_id",)),
)

FLIGHT_HISTORY = TableSpec(
    "scd2_history",
    (
        _id_field("history_id"),
        *FLIGHT_STATE_FIELDS,
        Field("valid_from", "timestamp_ntz", required=True),
        *times("valid_to"),
        text("change_reason", 50),
        text("changed_by", 50),
    ),
    primary_key=("history_id",),
    foreign_keys=(ForeignKey("flight_id", "flights_live"),),
    layout=Layout(sort_by=("flight_id", "valid_from", "history_id")),
)

# The subset of the flight history needed to compute stability scores.
ESTIMATE_HISTORY = TableSpec(
    "current_estimate_history",
    (
        *FLIGHT_HISTORY.pick(
            "history_id", "flight_id", "flight_number", "op_date", "airline_code"
        ),
        *FLIGHT_HISTORY.pick("etd", "valid_from", "valid_to", "change_reason"),
    ),
    layout=FLIGHT_HISTORY.layout,
)

FLIGHT_STABILITY = TableSpec(
    "flight_stability",
    (
        *FLIGHTS_LIVE.pick("flight_id", "op_date", "flight_number", "airline_code"),
        Field("etd_change_count", "bigint", required=True),
        Field("total_etd_shift_min", "double", required=True),
        Field("stability_score", "double", required=True),
    ),
    primary_key=("flight_id",),
    natural_key=("op_date", "flight_number"),
)

# History and stability for live flights, updated from delay messages instead of the change feed.
LIVE_HISTORY = replace(FLIGHT_HISTORY, name="live_history")
LIVE_STABILITY = replace(FLIGHT_STABILITY, name="live_stability")

# Engineering procurement

SUPPLIERS = TableSpec(
    "suppliers",
    (
        _id_field("supplier_id"),
        text("supplier_code", 20, required=True),
        text("supplier_name", 100, required=True),
        text("region", 20),
        Field("oem_flag", "boolean"),
        Field("quality_rating", "decimal(3,1)"),
        Field("on_time_rating", "decimal(3,1)"),
    ),
    primary_key=("supplier_id",),
    natural_key=("supplier_code",),
)

AIRCRAFT_PARTS = TableSpec(
    "aircraft_parts",
    (
        _id_field("part_id"),
        text("part_number", 40, required=True),
        text("description", 200),
        text("ata_chapter", 10),
        text("aircraft_family", 20),
        Field("repairable_flag", "boolean"),
        text("uom", 10),
    ),
    primary_key=("part_id",),
    natural_key=("part_number",),
)

CONTRACTS = TableSpec(
    "contracts",
    (
        _id_field("contract_id"),
        Field("supplier_id", "bigint"),
        text("contract_code", 30, required=True),
        Field("start_date", "date", required=True),
        Field("end_date", "date"),
        text("currency", 3, required=True),
        Field("discount_pct", "decimal(5,2)"),
        Field("warranty_months", "int"),
        Field("pbth_flag", "boolean", default="false"),
        text("remarks"),
    ),
    primary_key=("contract_id",),
    natural_key=("contract_code",),
    foreign_keys=(_SUPPLIER_FK,),
)

CONTRACT_PRICES = TableSpec(
    "contract_prices",
    (
        _id_field("contract_price_id"),
        Field("contract_id", "bigint"),
        Field("part_id", "bigint"),
        Field("effective_from", "date", required=True),
        Field("effective_to", "date"),
        Field("unit_price", "decimal(14,4)"),
        text("currency", 3, required=True),
    ),
    primary_key=("contract_price_id",),
    foreign_keys=(_CONTRACT_FK, _PART_FK),
)

PO_HEADERS = TableSpec(
    "po_headers",
    (
        _id_field("po_id"),
        text("po_number", 30, required=True),
        Field("supplier_id", "bigint"),
        Field("po_date", "date", required=True),
        Field("contract_id", "bigint"),
        text("status", 20),
        text("payment_terms", 50),
    ),
    primary_key=("po_id",),
    natural_key=("po_number",),
    foreign_keys=(_SUPPLIER_FK, _CONTRACT_FK),
)

PO_LINES = TableSpec(
    "po_lines",
    (
        _id_field("po_line_id"),
        Field("po_id", "bigint"),
        Field("line_no", "int", required=True),
        Field("part_id", "bigint"),
        Field("quantity", "decimal(12,2)", required=True),
        Field("unit_price", "decimal(14,4)", required=True),
        text("currency", 3, required=True),
        Field("promised_date", "date"),
        Field("delivered_date", "date"),
    ),
    primary_key=("po_line_id",),
    foreign_keys=(ForeignKey("po_id", "po_headers"), _PART_FK),
)

PART_USAGE_MONTHLY = TableSpec(
    "part_usage_monthly",
    (
        _id_field("part_id"),
        Field("year_month", "date", required=True),
        _id_field("report_id"),
        text("aircraft_family", 20),
        Field("flight_hours", "decimal(12,1)"),
        Field("flight_cycles", "decimal(12,1)"),
        Field("removals", "int"),
        # The batch that inserted the row. Set only by loads that number their batches.
        Field("batch_no", "int"),
    ),
    primary_key=("report_id",),
    natural_key=("part_id", "year_month"),
    foreign_keys=(_PART_FK,),
)

INTERRUPTIONS = TableSpec(
    "interruptions",
    (
        _id_field("part_id"),
        Field("position", "int", required=True),
        Field("event_date", "date"),
        text("flight_number", 10),
        Field("delay_minutes", "int"),
        Field("cancellation", "boolean"),
        text("root_cause", 50),
    ),
    primary_key=("part_id", "position"),
    foreign_keys=(_PART_FK,),
)

LCC_SCENARIOS = TableSpec(
    "lcc_scenarios",
    (
        _id_field("scenario_id"),
        text("scenario_name", 50),
        Field("part_id", "bigint"),
        Field("supplier_id", "bigint"),
        Field("horizon_years", "int"),
        Field("discount_rate", "decimal(7,4)", must_fit="decimal(5,4)"),
        Field("annual_fh", "decimal(10,1)"),
        Field("fh_per_failure", "decimal(10,1)"),
        Field("base_unit_price", "decimal(14,4)"),
        Field("annual_esc_pct", "decimal(5,2)"),
        Field("interrupt_cost_per_event", "decimal(14,4)"),
    ),
    primary_key=("scenario_id",),
    natural_key=("scenario_name",),
    foreign_keys=(_PART_FK, _SUPPLIER_FK),
)

LCC_NPV = TableSpec(
    "lcc_npv",
    (_id_field("scenario_id"), Field("npv_total_cost", "double")),
    primary_key=("scenario_id",),
    layout=Layout(sort_by=("scenario_id",)),
)

LCC_REPORT = TableSpec(
    "lcc_report",
    (
        *LCC_SCENARIOS.pick("scenario_id", "scenario_name"),
        *AIRCRAFT_PARTS.pick("part_number"),
        *SUPPLIERS.pick("supplier_name"),
        Field("npv_total_cost", "double"),
    ),
    primary_key=("scenario_id",),
    layout=Layout(
        sort_by=("part_number", "supplier_name", "scenario_id"), clustered=True
    ),
)
