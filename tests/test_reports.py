import math

from skyvigil.functions.times import MINUTE
from skyvigil.operators import reports
from skyvigil.schemas import HISTORY, REPORTS
from skyvigil.sources.tables import DataFolder
from tests.support import (
    at,
    create_df,
    collect_rows,
    get_physical_plan,
    position,
    report,
)


def test_validation_rules_apply_in_priority_order(spark):
    expected = {
        report(1, 0, (180.0, -90.0), speed=-7): None,
        report(None, 0, (999.0, 0.0)): "null_field",
        report(1, None): "null_field",
        report(1, 0, (None, 0.0)): "null_field",
        report(1, 0, speed=None): "null_field",
        report(1, 0, (0.0, 90.000001), received=9999): "bad_coordinate",
        report(1, 0, (math.nan, 0.0)): "bad_coordinate",
        report(1, 0, (0.0, -math.inf)): "bad_coordinate",
        report(1, 0, received=300): None,
        report(1, 300, received=0): None,
        report(1, 0, received=300.000001): "untimely",
        report(1, 300.000001, received=0): "untimely",
    }
    reports_df = create_df(spark, REPORTS, expected)
    reasons = dict(
        collect_rows(
            reports.with_invalid_reason(reports_df, 5 * MINUTE), "report_id", "reason"
        )
    )
    assert reasons == {row[0]: reason for row, reason in expected.items()}
    valid_ids = collect_rows(
        reports.filter_valid_reports(reports_df, 5 * MINUTE), "report_id"
    )
    assert valid_ids == [
        (report_id,) for report_id, reason in reasons.items() if reason is None
    ]


def test_deduplication_keeps_first_valid_report_and_rejects_others_once(spark):
    rows = [
        report(1, 0, (0.0, 91.0), received=0, report_id=1),
        report(1, 0, speed=30, received=2, report_id=2),
        report(1, 0, speed=20, received=1, report_id=4),
        report(1, 0, speed=10, received=1, report_id=3),
        report(2, 0, report_id=5),
        report(2, 0, report_id=6),
    ]
    reports_df = create_df(spark, REPORTS, rows * 2)
    stored_df = create_df(spark, HISTORY, [position(2, 0)] * 2)
    deduplicated_df = reports.with_stored_flag(
        reports.deduplicate_reports(reports_df), stored_df
    )
    assert sorted(collect_rows(deduplicated_df, "report_id", "already_stored")) == [
        (3, False),
        (5, True),
    ]
    assert sorted(
        collect_rows(
            reports.get_rejected_reports(reports_df, deduplicated_df),
            "report_id",
            "reason",
        )
    ) == [
        (1, "bad_coordinate"),
        (2, "duplicate_key"),
        (4, "duplicate_key"),
        (5, "already_stored"),
        (6, "already_stored"),
    ]


def test_accepted_position_has_longitude_first_and_null_stale_flag(spark):
    positions = reports.get_accepted_positions(
        create_df(spark, REPORTS, [report(9, 1, (-0.14, 51.5), speed=3)])
    )
    assert collect_rows(positions, *HISTORY.columns) == [
        (9, at(1), (-0.14, 51.5), 3, None)
    ]


def test_validation_filters_are_pushed_down_to_file_scan(spark, sample_dir):
    plan = get_physical_plan(
        reports.get_accepted_positions(DataFolder(spark, sample_dir).read(REPORTS))
    )
    assert "PushedFilters: [IsNotNull(" in plan
    assert plan.count("Exchange") == 1
