"""Tests for the effective contract price lookup, using synthetic price lists."""

import random
from datetime import date, timedelta

import pytest

from airside.analytics import purchasing
from airside.operators.slices import DEFAULT_MIN_ROWS_PER_SLICE, MIN_ROWS_SETTING
from airside.operators.spans import join_points_to_spans
from airside.plans import procurement, procurement_sql
from tests.support import (
    assert_same_rows,
    count_shuffled_rows,
    run_sql,
    settings,
    collect_sorted_tuples,
    write_sources,
)

PRICE_KEY = {"contract_id": 1, "part_id": 1}


def day(offset: int | None) -> date | None:
    return None if offset is None else date(2025, 1, 1) + timedelta(days=offset)


def price(
    price_id: int, start_day: int | None, end_day: int | None, **overrides: object
) -> dict:
    period = {"effective_from": day(start_day), "effective_to": day(end_day)}
    return {
        **PRICE_KEY,
        **period,
        "contract_price_id": price_id,
        "unit_price": price_id,
        **overrides,
    }


def make_po_line(line_id: int, order_day: int | None, **overrides: object) -> dict:
    return {**PRICE_KEY, "po_line_id": line_id, "po_date": day(order_day), **overrides}


def test_falls_back_to_earlier_price_with_duplicates_and_nulls(spark, tmp_path):
    prices = [
        *(price(1, 0, None, unit_price=amount) for amount in (7, 9, None, 8)),
        *[price(2, 10, 12)] * 2,
        price(3, 13, 14, unit_price=None),
        price(4, 20, 11),
        price(5, None, 30),
        price(6, 0, 30, contract_id=None),
    ]
    po_lines = [
        *[make_po_line(1, 12)] * 2,
        make_po_line(2, 13),
        make_po_line(2, 15),
        make_po_line(3, None),
        make_po_line(4, 15, contract_id=None),
        make_po_line(5, 9_000),
    ]
    source_dir = write_sources(tmp_path, contract_prices=prices, po_lines=po_lines)
    priced_df = procurement.effective_contract_price(spark, source_dir)
    assert collect_sorted_tuples(
        priced_df, "po_line_id", "contract_price_id", "contract_price"
    ) == [
        (1, 2, 2),
        (2, 1, 9),
        (2, 3, None),
        (3, None, None),
        (4, None, None),
        (5, 1, 9),
    ]


@pytest.mark.parametrize("slice_rows", [DEFAULT_MIN_ROWS_PER_SLICE, 1])
def test_effective_price_matches_sql_with_many_overlapping_periods(
    spark, tmp_path, slice_rows
):
    rng = random.Random(1)
    start_days = [rng.randrange(0, 900, 3) for _ in range(150)]
    prices = [
        price(n, d, d + rng.choice((-1, 0, 2, 2, 5, 40)))
        for n, d in enumerate(start_days)
    ]
    source_dir = write_sources(
        tmp_path,
        contract_prices=[*prices, price(150, 600, None)],
        po_lines=[make_po_line(n, n) for n in range(1_000)],
    )
    with settings(spark, {MIN_ROWS_SETTING: slice_rows}):
        priced_df = procurement.effective_contract_price(spark, source_dir)
    assert_same_rows(
        priced_df, run_sql(source_dir, procurement_sql.EFFECTIVE_CONTRACT_PRICES)
    )


def test_fallback_price_range_join_only_shuffles_overlapping_periods(
    spark, tmp_path, monkeypatch
):
    shuffled_row_counts = []

    def join_and_track_shuffle(*args, **kwargs):
        joined_df = join_points_to_spans(*args, **kwargs)
        shuffled_row_counts.append(count_shuffled_rows(joined_df))
        return joined_df

    monkeypatch.setattr(purchasing, "join_points_to_spans", join_and_track_shuffle)
    prices = [
        *(price(n, n, n) for n in range(100)),
        price(100, 100, None),
        price(101, 110, 112),
    ]
    procurement.effective_contract_price(
        spark, write_sources(tmp_path, contract_prices=prices)
    )
    assert 0 < sum(shuffled_row_counts) < 10
