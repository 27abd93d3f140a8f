import random

import pytest

from airside.analytics import flights, stability
from airside.functions.times import timestamp_literal
from airside.operators.history import (
    count_history_violations,
    merge_history,
    is_valid_at,
)
from airside.plans.flights import scd2_merge
from airside.plans.flights_sql import FLIGHT_HISTORY
from airside.sources.literals import create_literal_df
from airside.sources.scratch import materialize
from tests.support import (
    BASE_DATE,
    assert_same_rows,
    at,
    run_sql,
    make_source_df,
    collect_sorted_tuples,
)
from tests.tangled import generate_edge_case_tables


def make_change_feed(spark, *changes: dict):
    """Build a change feed for one flight, with changes an hour apart unless they set change_ts."""
    flight = {
        "flight_id": 1,
        "flight_number": "AB1",
        "op_date": BASE_DATE.date(),
        "airline_code": "AB",
    }
    rows = [
        {**flight, "change_seq": n, "change_ts": at(f"{n}:00"), **c}
        for n, c in enumerate(changes)
    ]
    return make_source_df(spark, "flight_changes", rows)


def test_assigns_highest_priority_change_reason(spark):
    delayed = {"etd": at("10:30"), "status_code": "DELAYED", "gate": "A"}
    boarding = {**delayed, "status_code": "BOARDING", "gate": "B"}
    no_gate = {**boarding, "gate": None}
    history_df = flights.flight_history(
        make_change_feed(spark, {}, delayed, boarding, no_gate, no_gate)
    )

    assert collect_sorted_tuples(
        history_df, "valid_from", "valid_to", "change_reason"
    ) == [
        (at("0:00"), at("1:00"), "INSERT"),
        (at("1:00"), at("2:00"), "ETD_CHANGE"),
        (at("2:00"), at("3:00"), "STATUS_CHANGE"),
        (at("3:00"), at("4:00"), "GATE_CHANGE"),
        (at("4:00"), None, "OTHER_UPDATE"),
    ]


def test_simultaneous_changes_create_zero_length_version_that_is_never_valid(spark):
    history_df = flights.flight_history(
        make_change_feed(spark, {}, {}, {"change_ts": at("1:00")})
    )

    assert collect_sorted_tuples(history_df, "history_id", "valid_from", "valid_to")[
        1
    ] == (1, at("1:00"), at("1:00"))
    assert collect_sorted_tuples(
        history_df.filter(is_valid_at(timestamp_literal(at("0:59")))), "history_id"
    ) == [(0,)]
    assert collect_sorted_tuples(
        history_df.filter(is_valid_at(timestamp_literal(at("1:00")))), "history_id"
    ) == [(2,)]


@pytest.mark.parametrize(
    ("estimates", "expected"),
    [
        ([None, "10:00", None], (1, 0, 90)),
        (["10:00", None, "10:00"], (1, 0, 90)),
        (["10:00", "10:30", "10:00"], (2, 30, 65)),
        (["10:00", "10:00:30"], (1, 0.5, 89.75)),
        ([None, None], (0, 0, 100)),
        (["10:00", "14:00"], (1, 240, -30)),
    ],
)
def test_computes_etd_change_count_total_shift_and_stability_score(
    spark, estimates, expected
):
    changes_df = make_change_feed(
        spark, *({"etd": etd and at(etd)} for etd in estimates)
    )
    fact_df = stability.flight_stability(flights.flight_history(changes_df))
    assert collect_sorted_tuples(
        fact_df, "etd_change_count", "total_etd_shift_min", "stability_score"
    ) == [expected]


def test_incremental_merge_with_late_and_duplicate_changes_matches_full_rebuild(
    spark, tangled
):
    changes = generate_edge_case_tables(seed=0)["flight_changes"]
    sorted_changes = sorted(changes, key=lambda change: change["change_ts"])
    rng = random.Random(0)
    late_seqs = {change["change_seq"] for change in rng.sample(changes, 40)}
    on_time_changes = [
        change for change in sorted_changes if change["change_seq"] not in late_seqs
    ]
    batches = [
        on_time_changes[:250],
        on_time_changes[240:],
        [c for c in changes if c["change_seq"] in late_seqs],
        sorted_changes[300:320],
    ]

    initial_df, *incremental_dfs = (
        make_source_df(spark, "flight_changes", batch) for batch in batches
    )
    history_df = flights.flight_history(initial_df)
    for batch_df in incremental_dfs:
        history_df = materialize(
            merge_history(
                history_df, batch_df, flights.FLIGHT_KEY, flights.CHANGE_REASONS
            )
        )

    assert_same_rows(history_df, run_sql(tangled, FLIGHT_HISTORY))


def test_scd2_merge_is_idempotent(spark, tangled, tmp_path):
    first_run_df = scd2_merge(spark, tangled, tmp_path)
    second_run_df = scd2_merge(spark, tangled, tmp_path)

    assert collect_sorted_tuples(first_run_df.select("merge_action").distinct()) == [
        ("ADDED",),
        ("CHANGED",),
        ("KEPT",),
    ]
    assert collect_sorted_tuples(second_run_df.select("merge_action").distinct()) == [
        ("KEPT",)
    ]
    assert_same_rows(
        second_run_df.drop("merge_action"), first_run_df.drop("merge_action")
    )


def test_counts_history_violations_per_rule(spark):
    # Deliberately corrupted history; only flight 1 is valid.
    versions = [
        (1, 1, at("1:00"), at("2:00"), "INSERT"),
        (1, 2, at("2:00"), None, "ETD_CHANGE"),
        (2, 3, at("1:00"), None, "ETD_CHANGE"),
        (3, 4, at("1:00"), at("1:30"), "INSERT"),
        (3, 5, at("2:00"), at("3:00"), "ETD_CHANGE"),
        (4, 6, at("1:00"), None, "INSERT"),
        (4, 6, at("1:00"), None, "INSERT"),
    ]
    schema = "flight_id int, history_id int, valid_from timestamp_ntz, valid_to timestamp_ntz"
    history_df = create_literal_df(spark, versions, f"{schema}, change_reason string")

    assert dict(
        collect_sorted_tuples(
            count_history_violations(history_df, ["flight_id"]), "rule", "violations"
        )
    ) == {
        "only the first version is an insert": 2,
        "no version is stored twice": 1,
        "a version ends where the next begins": 1,
        "only the last version is open": 2,
    }
