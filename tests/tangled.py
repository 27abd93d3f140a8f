"""Generate small synthetic source tables that are dense in edge cases.

Values are sampled from small pools, so ties, overlapping intervals and duplicate keys are common.
Every nullable column can contain nulls, the first value of each pool is a hot key, and timestamps
span a DST transition in the test session's time zone.
"""

import random
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

BASE_TIME = datetime(2026, 3, 7, 20)
FLIGHT_NUMBERS = ("AB1", "AB2", "ab2", "AB2 ", "ÄB3", "ZZZZ0", "AB12345678901")
AIRLINES = ("AB", "CD", "ab", "AB ", "￿", "\U0001f6eb", "ABCDEF")
ROLES = ("RAMP_AGENT", "SUPERVISOR", "ramp_agent")
STATUSES = ("SCHED", "DELAYED", "DEPARTED", "CANCELLED", "departed")
MILESTONES = (
    "DOCK_ON",
    "DOORS_CLOSED",
    "FIRST_BAG_OFF",
    "LAST_BAG_OFF",
    "CLEANING_ON",
    "CLEANING_COMPLETE",
    "BOARDING_START",
    "BOARDING_COMPLETE",
    "dock_on",
)
BAG_TAGS = ("T1", "T2", "T3", "t1", "T" * 21, "T" * 20 + "  ")
CURRENCIES = ("USD", "EUR", "usd")
SCENARIO_NAMES = ("baseline", "exchange", "overhaul", "pooled", "BASELINE", "draft")
FLIGHT_IDS = range(-2, 46)
PART_IDS = range(1, 11)
SUPPLIER_IDS = range(1, 8)
CONTRACT_IDS = range(1, 6)


class RandomDataGenerator(random.Random):
    def hot(self, pool: Sequence):
        return pool[0] if self.random() < 0.4 else self.choice(pool)

    def maybe(self, value):
        return None if self.random() < 0.08 else value

    def pick(self, pool: Sequence):
        return self.maybe(self.hot(pool))

    def time(self) -> datetime:
        micros = self.choice((0, 0, 0, 0, 1, 7_500_000))
        return BASE_TIME + timedelta(
            minutes=30 * self.randrange(64), microseconds=micros
        )

    def span(self, start_col: str, end_col: str) -> dict:
        start_time = self.time()
        minutes = self.choice((-60, 0, 30, 30, 60, 90, 90, 240, 480, 480))
        if self.random() < 0.03:
            minutes = 30_000
        return {
            start_col: self.maybe(start_time),
            end_col: self.maybe(start_time + timedelta(minutes=minutes)),
        }

    def op_date(self) -> date:
        return BASE_TIME.date() + timedelta(days=self.hot((1, 0, 2, 9)))

    def day(self) -> date:
        days = 91 * self.randrange(20) + self.choice((-1, 0, 0, 1))
        return date(2022, 1, 1) + timedelta(days=days)

    def entries(self, make_entry: Callable[[], dict]) -> list | None:
        return self.maybe(
            [self.maybe(make_entry()) for _ in range(self.choice((0, 1, 2, 5)))]
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows + self.choices(rows, k=len(rows) // 10) + rows[:3] * (len(rows) // 8)
        )
        self.shuffle(rows)
        return rows


def _make_flight(dice: RandomDataGenerator, flight_id: int) -> dict:
    def make_incident() -> dict:
        return {
            "bag_tag": dice.pick(BAG_TAGS),
            "incident_type": dice.pick(("LOST", "DELAYED")),
            "status": dice.pick(("OPEN", "SETTLED", "open")),
            "cause_code": dice.pick(("SORT", "LOAD")),
            **dice.span("created_at", "closed_at"),
        }

    def make_update() -> dict:
        return {
            "delay_min": dice.pick((0, 15, -15, 200)),
            "status_code": dice.pick(STATUSES),
        }

    is_hot_key = flight_id == FLIGHT_IDS[0]
    return {
        "flight_id": flight_id,
        "flight_number": dice.pick(FLIGHT_NUMBERS),
        "airline_code": dice.pick(AIRLINES),
        "origin": dice.pick(("AAA", "")),
        "destination": dice.pick(("BBB", " ")),
        **dice.span("sta", "std"),
        **dice.span("ata", "atd"),
        "terminal_code": dice.pick(("TN", "TS", "tn", "TX")),
        "stand": dice.pick(("N1", "N2", "N1 ")),
        "is_turnaround": dice.pick((True, False)),
        "total_bags": dice.pick((3, 0, 1, 4, 100, -1, None)),
        "transfer_bags": dice.pick((None, 1)),
        "local_bags": dice.pick((None, 2)),
        "updates": (
            [make_update() for _ in range(40)]
            if is_hot_key
            else dice.entries(make_update)
        ),
        "bag_incidents": (
            [make_incident() for _ in range(40)]
            if is_hot_key
            else dice.entries(make_incident)
        ),
    }


def _make_flight_change(dice: RandomDataGenerator, change_seq: int) -> dict:
    departure_times = [
        BASE_TIME + timedelta(minutes=minutes) for minutes in (600, 620, 390, 600.25)
    ]
    return {
        "change_seq": change_seq,
        "flight_id": dice.hot(FLIGHT_IDS),
        "flight_number": dice.hot(FLIGHT_NUMBERS),
        "op_date": dice.op_date(),
        "airline_code": dice.choice(AIRLINES),
        "origin": "AAA",
        "destination": "BBB",
        "std": dice.pick(departure_times),
        "etd": dice.pick([*departure_times, None]),
        **{name: dice.maybe(dice.time()) for name in ("sta", "eta", "atd", "ata")},
        "status_code": dice.pick(STATUSES),
        "gate": dice.pick(("G1", "G2")),
        "change_ts": dice.time(),
        "changed_by": dice.pick(("desk", "feed")),
        "received_ts": datetime(2026, 4, dice.choice((4, 5, 5, 5, 6))),
    }


def _make_turnaround_event(dice: RandomDataGenerator) -> dict:
    return {
        "flight_number": dice.pick(FLIGHT_NUMBERS),
        "op_date": dice.maybe(dice.op_date()),
        "event_type": dice.maybe(dice.choice(MILESTONES)),
        "event_time": dice.maybe(dice.time()),
        "workgroup": dice.pick(("APRON", "CABIN")),
        "source": dice.pick(("SENSOR", "x" * 31)),
    }


def _scan(dice: RandomDataGenerator) -> dict:
    return {
        "bag_tag": dice.pick(
            BAG_TAGS if dice.random() < 0.8 else [f"U{n}" for n in range(30)]
        ),
        "flight_id": dice.pick(FLIGHT_IDS),
        "scan_type": dice.maybe(
            dice.choice(("OFFLOAD", "ONLOAD_TRANS", "SORT", "offload"))
        ),
        "scan_time": dice.maybe(dice.time()),
        "location": dice.pick(("SORTER", "BELT", "belt", "Ä", "HOLD")),
        "is_transfer": dice.pick((True, True, False)),
    }


def _make_task(dice: RandomDataGenerator, req_id: int) -> dict:
    return {
        "req_id": req_id,
        "flight_id": dice.pick(FLIGHT_IDS),
        "role": dice.pick(ROLES),
        **dice.span("start_time", "end_time"),
        "required_staff": dice.pick((1, 0, 2, 5, -1, None)),
    }


def _make_shift(dice: RandomDataGenerator, roster_id: int) -> dict:
    def make_assignment() -> dict:
        return {
            "flight_number": dice.pick(
                FLIGHT_NUMBERS if dice.random() < 0.5 else [f"X{n}" for n in range(40)]
            ),
            "op_date": dice.maybe(dice.op_date()),
            "role": dice.pick(ROLES),
            **dice.span("assigned_start", "assigned_end"),
        }

    assignments = dice.entries(make_assignment)
    return {
        "roster_id": roster_id,
        "staff_id": dice.pick(range(30)),
        "role": dice.pick(ROLES),
        "terminal": dice.pick(("TN", "TS")),
        **dice.span("shift_start", "shift_end"),
        "assignments": assignments
        and assignments + assignments[: dice.choice((0, 0, 1))],
    }


def _make_supplier(dice: RandomDataGenerator, supplier_id: int) -> dict:
    return {
        "supplier_id": supplier_id,
        "supplier_code": f"S{min(supplier_id, 5)}",
        "supplier_name": dice.hot(("Made-up Aero", "Invented Parts")),
        "region": dice.pick(("EMEA", "APAC")),
        "oem_flag": dice.pick((True, False)),
        "on_time_rating": dice.pick((4.5, 1.0)),
    }


def _make_part(dice: RandomDataGenerator, part_id: int) -> dict:
    def make_interruption() -> dict:
        return {
            "event_date": dice.maybe(dice.day()),
            "delay_minutes": dice.pick((None, 30, 0)),
            "cancellation": dice.pick((False, True)),
        }

    return {
        "part_id": part_id,
        "part_number": f"P{min(part_id, 8)}",
        "description": dice.pick(("valve", "é" * 200, "é" * 201)),
        "ata_chapter": dice.pick(("21", "32")),
        "interruptions": dice.entries(make_interruption),
    }


def _make_contract_price(dice: RandomDataGenerator, contract_price_id: int) -> dict:
    effective_from = dice.day()
    contract_id = dice.pick(CONTRACT_IDS)
    days = dice.choice((-5, -1, 0, 89, 90, 90, 91, 181, 700))
    return {
        "contract_price_id": contract_price_id,
        "part_id": dice.pick(PART_IDS),
        "effective_from": effective_from,
        "effective_to": dice.maybe(effective_from + timedelta(days=days)),
        "unit_price": dice.pick((100, 0, 99.9999, 250.5, -3)),
        "currency": dice.hot(CURRENCIES),
        "contract_id": contract_id,
        "contract_code": dice.maybe(f"C{min(contract_id or 0, 4)}"),
        "supplier_id": dice.pick(SUPPLIER_IDS),
        "start_date": dice.maybe(dice.day()),
        "end_date": dice.maybe(dice.day()),
        "discount_pct": dice.pick((0, 2.5, 33.33)),
        "warranty_months": dice.pick((12, 0)),
        "pbth_flag": dice.pick((True, False)),
    }


def _make_po_line(dice: RandomDataGenerator, po_line_id: int) -> dict:
    po_id = dice.pick(range(40))
    return {
        "po_line_id": po_line_id,
        "line_no": 1,
        "part_id": dice.pick(PART_IDS),
        "quantity": dice.hot((1, 0, -2, 2.55, 9_999_999.99)),
        "unit_price": dice.hot((100, 0, 100.0001, 0.005, 9_999_999_999.9999)),
        "currency": dice.hot(CURRENCIES),
        **{
            name: dice.maybe(dice.day())
            for name in ("po_date", "promised_date", "delivered_date")
        },
        "po_id": po_id,
        "po_number": dice.maybe(f"PO{min(po_id or 0, 35)}"),
        "supplier_id": dice.pick(SUPPLIER_IDS),
        "contract_id": dice.pick([*CONTRACT_IDS, 99]),
        "status": dice.pick(("OPEN", "CANCELLED", "cancelled")),
    }


def _make_usage_report(dice: RandomDataGenerator, report_id: int) -> dict:
    return {
        "report_id": report_id,
        "part_id": dice.hot(PART_IDS),
        "aircraft_family": dice.pick(("K1", "K2")),
        "year_month": date(
            dice.choice((2024, 2025)), dice.randint(1, 12), dice.hot((1, 1, 15))
        ),
        "flight_hours": dice.pick((0, 1200.5, 30)),
        "removals": dice.pick((0, 1, 3)),
        "received_date": date(2025, 7, 1) + timedelta(days=dice.choice((-1, 0, 1))),
    }


def _make_scenario(dice: RandomDataGenerator, scenario_id: int) -> dict:
    name = (
        f"P{dice.hot(PART_IDS)} S{dice.hot(SUPPLIER_IDS)} {dice.choice(SCENARIO_NAMES)}"
    )
    return {
        "scenario_id": scenario_id,
        "scenario_name": dice.pick((name, name, name, "baseline", name + " ")),
        "part_id": dice.pick(PART_IDS),
        "supplier_id": dice.pick(SUPPLIER_IDS),
        "horizon_years": dice.pick((10, 1, 3, 0, -1)),
        "discount_rate": dice.pick((0.08, 0, 0.03, -1, -0.5, -2.5, 11.5, 0.0001)),
        "annual_fh": dice.pick((2000, 3000.5, 0)),
        "fh_per_failure": dice.pick((600, 400, 0)),
        "base_unit_price": dice.pick((120, 90, 0)),
        "annual_esc_pct": dice.pick((3, 0, 8, -100, -150, 25)),
        "interrupt_cost_per_event": dice.pick((20, 0, 50)),
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = RandomDataGenerator(seed)

    def generate_rows(
        make_row: Callable[[RandomDataGenerator, int], dict], ids: Sequence[int]
    ) -> list[dict]:
        return [make_row(rng, row_id) for row_id in rng.sample(ids, len(ids))]

    return {
        "flights": generate_rows(_make_flight, FLIGHT_IDS[:-4]),
        "flight_changes": rng.with_copies(
            generate_rows(_make_flight_change, range(400))
        ),
        "turnaround_events": rng.with_copies(
            [_make_turnaround_event(rng) for _ in range(200)]
        ),
        "baggage_scans": rng.with_copies([_scan(rng) for _ in range(1200)]),
        "flight_task_requirements": generate_rows(_make_task, range(200)),
        "rosters": generate_rows(_make_shift, range(150)),
        "suppliers": generate_rows(_make_supplier, SUPPLIER_IDS[:-1]),
        "aircraft_parts": generate_rows(_make_part, PART_IDS[:-1]),
        "contract_prices": generate_rows(_make_contract_price, range(300)),
        "po_lines": generate_rows(_make_po_line, range(500)),
        "part_usage_monthly": generate_rows(_make_usage_report, range(120)),
        "lcc_scenarios": generate_rows(_make_scenario, range(400)),
    }
