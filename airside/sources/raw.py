"""Batch and streaming readers for the twelve source tables, with explicit schemas.

The source directory stores each table as ``<name>.parquet``, either a single file or a directory.
Explicit schemas avoid a schema inference job and make a read fail if column types have drifted.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "flights": """
        flight_id bigint, flight_number string, airline_code string, origin string,
        destination string, sta timestamp_ntz, ata timestamp_ntz, std timestamp_ntz,
        atd timestamp_ntz, terminal_code string, stand string, is_turnaround boolean,
        total_bags int, transfer_bags int, local_bags int,
        updates array<struct<delay_min: int, status_code: string>>,
        bag_incidents array<struct<
            bag_tag: string, incident_type: string, status: string, cause_code: string,
            created_at: timestamp_ntz, closed_at: timestamp_ntz>>
    """,
    "flight_changes": """
        change_seq bigint, flight_id bigint, flight_number string, op_date date,
        airline_code string, origin string, destination string, std timestamp_ntz,
        sta timestamp_ntz, etd timestamp_ntz, eta timestamp_ntz, atd timestamp_ntz,
        ata timestamp_ntz, status_code string, gate string, stand string, terminal_code string,
        change_ts timestamp_ntz, changed_by string, received_ts timestamp_ntz
    """,
    "turnaround_events": """
        flight_number string, op_date date, event_type string, event_time timestamp_ntz,
        workgroup string, source string
    """,
    "baggage_scans": """
        bag_tag string, flight_id bigint, scan_type string, scan_time timestamp_ntz,
        location string, is_transfer boolean
    """,
    "flight_task_requirements": """
        req_id bigint, flight_id bigint, role string, location string, start_time timestamp_ntz,
        end_time timestamp_ntz, required_staff int
    """,
    "rosters": """
        roster_id bigint, staff_id bigint, staff_name string, role string, terminal string,
        shift_start timestamp_ntz, shift_end timestamp_ntz,
        assignments array<struct<
            flight_number: string, op_date: date, role: string,
            assigned_start: timestamp_ntz, assigned_end: timestamp_ntz>>
    """,
    "suppliers": """
        supplier_id bigint, supplier_code string, supplier_name string, region string,
        oem_flag boolean, quality_rating decimal(3,1), on_time_rating decimal(3,1)
    """,
    "aircraft_parts": """
        part_id bigint, part_number string, description string, ata_chapter string,
        aircraft_family string, repairable_flag boolean, uom string,
        interruptions array<struct<
            event_date: date, flight_number: string, delay_minutes: int, cancellation: boolean,
            root_cause: string>>
    """,
    "contract_prices": """
        contract_price_id bigint, part_id bigint, effective_from date, effective_to date,
        unit_price decimal(14,4), currency string, contract_id bigint, contract_code string,
        supplier_id bigint, start_date date, end_date date, discount_pct decimal(5,2),
        warranty_months int, pbth_flag boolean, remarks string
    """,
    "po_lines": """
        po_line_id bigint, line_no int, part_id bigint, quantity decimal(12,2),
        unit_price decimal(14,4), currency string, promised_date date, delivered_date date,
        po_id bigint, po_number string, supplier_id bigint, po_date date, contract_id bigint,
        status string, payment_terms string
    """,
    "part_usage_monthly": """
        report_id bigint, part_id bigint, aircraft_family string, year_month date,
        flight_hours decimal(12,1), flight_cycles decimal(12,1), removals int, received_date date
    """,
    "lcc_scenarios": """
        scenario_id bigint, scenario_name string, part_id bigint, supplier_id bigint,
        horizon_years int, discount_rate decimal(7,4), annual_fh decimal(10,1),
        fh_per_failure decimal(10,1), base_unit_price decimal(14,4), annual_esc_pct decimal(5,2),
        interrupt_cost_per_event decimal(14,4)
    """,
}


@dataclass(frozen=True)
class Sources:
    """A reader for the source tables in one directory."""

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        """Read a source table as a batch DataFrame."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(
            f"{self.folder}/{table}.parquet"
        )

    def stream(self, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read a source table as a stream that picks up new files as they arrive."""
        # By default, Spark silently skips files over a week older than the newest it has seen.
        reader = self.spark.readStream.schema(SCHEMAS[table]).option(
            "maxFileAge", "36500d"
        )
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # The file stream source rejects a single-file path but accepts a glob that matches one.
        return reader.parquet(f"{self.folder}/{{{table}.parquet}}")
