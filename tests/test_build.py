import pytest
from pyspark.sql.functions import col, lit

from airside.operators.quality import DataQualityError
from airside.plans import (
    build,
    build_sql,
    flights,
    flights_sql,
    lifecycle_sql,
    quality,
    quality_sql,
    stability,
    stability_sql,
)
from airside.sources.mart import Mart
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples


def test_build_can_be_rerun_after_partial_failure(
    spark, tangled, tmp_path, monkeypatch
):
    mart = Mart(spark, tmp_path)

    def raise_connection_error(*_):
        raise ConnectionError("cluster lost")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(stability, "refresh_fact", raise_connection_error)
        build.build_mart(spark, tangled, tmp_path)
    assert (
        "scd2_history" in mart.table_names()
        and "airline_scorecard" not in mart.table_names()
    )

    assert_same_rows(
        build.build_mart(spark, tangled, tmp_path),
        run_sql(tangled, build_sql.CONTROL_TOTALS),
    )
    assert mart.table_names() == sorted(
        [*build.CONTROL_TOTAL_COLUMNS, "lcc_npv_scenarios"]
    )
    for table, expected_sql in (
        (mart.table("scd2_history"), flights_sql.FLIGHT_HISTORY),
        (mart.table("airline_scorecard"), stability_sql.AIRLINE_SCORECARD),
        (mart.table("lcc_report"), lifecycle_sql.COST_REPORT),
        (mart.report("health_checks"), quality_sql.HEALTH_CHECKS),
    ):
        assert_same_rows(table.read(), run_sql(tangled, expected_sql))


def test_building_stability_mart_does_not_modify_scd2_history(spark, tangled, tmp_path):
    flights.scd2_history(spark, tangled, tmp_path)
    stability.build_flight_stability_mart(spark, tangled, tmp_path)
    merged_df = flights.scd2_merge(spark, tangled, tmp_path).drop("merge_action")
    assert_same_rows(merged_df, run_sql(tangled, flights_sql.FLIGHT_HISTORY))


def test_check_mart_detects_corruption_and_is_read_only(spark, supplied, tmp_path):
    mart = Mart(spark, tmp_path)
    build.build_mart(spark, supplied, tmp_path)

    def get_failed_check_diffs() -> dict[str, float]:
        failed_checks = quality.check_mart(spark, tmp_path).filter("NOT ok").collect()
        return {
            check.check_name: check.expected - check.actual for check in failed_checks
        }

    files_before = set(tmp_path.rglob("*"))
    assert get_failed_check_diffs() == {} and set(tmp_path.rglob("*")) == files_before

    # Deliberately corrupt the mart: alter one score and drop one net present value row.
    fact_table = mart.table("flight_stability")
    npv_table = mart.table("lcc_npv")
    target_flight_id = (
        fact_table.read().filter("flight_number != 'ZZZZ0'").first().flight_id
    )
    corrupted_score = col("stability_score") - (
        col("flight_id") == target_flight_id
    ).cast("int")
    fact_table.replace(fact_table.read().withColumn("stability_score", corrupted_score))
    npv_table.replace(npv_table.read().offset(1))
    assert get_failed_check_diffs() == {
        "fact_current": 1,
        "scorecard_current": 1,
        "scenario_count": 1,
    }


def test_fact_refresh_reports_duplicate_flight_numbers_and_rejects_nulls(
    spark, tangled, tmp_path
):
    mart = Mart(spark, tmp_path)
    fact_df = stability.flight_stability(spark, tangled, tmp_path)

    duplicates = collect_sorted_tuples(
        fact_df.groupBy("op_date", "flight_number").count().filter("count > 1")
    )
    assert (
        duplicates
        and collect_sorted_tuples(mart.report("repeated_flight_names").read())
        == duplicates
    )
    with pytest.raises(DataQualityError, match="airline_code"):
        stability.refresh_fact(
            mart, fact_df.withColumn("airline_code", lit(None).cast("string"))
        )
    assert_same_rows(mart.table("flight_stability").read(), fact_df)


def test_rescores_stored_history_with_custom_weights(spark, tangled):
    fact_df = stability.rescore_stored_history(
        spark, tangled, points_per_change=1, points_per_minute=0
    )
    assert all(
        score == 100 - change_count
        for change_count, score in collect_sorted_tuples(
            fact_df, "etd_change_count", "stability_score"
        )
    )


def test_scorecard_is_sorted_by_stability_score_ascending(spark, supplied):
    scores = [
        row.avg_stability_score
        for row in stability.airline_scorecard(spark, supplied).collect()
    ]
    assert len(scores) > 1 and scores == sorted(scores)
