from random import Random
from statistics import median_low

from skyvigil.operators.diagnostics import estimate_clock_offsets, find_conflicts
from skyvigil.schemas import REPORTS
from tests.support import at, create_df, collect_rows, report


def test_duplicate_keys_conflict_only_when_positions_differ(spark):
    first_report = report(1, 0, (180.0, 0.0), report_id=7)
    rows = [
        first_report,
        first_report,
        *(report(1, 0, (-180.0, 0.0), received=1) for _ in range(2)),
        report(1, 0, (0.0, 91.0)),
    ]
    rows += [report(2, 0, (0.0, 0.0)), report(2, 0, (-0.0, -0.0), speed=9)]
    assert collect_rows(find_conflicts(create_df(spark, REPORTS, rows))) == [
        (1, at(0), 3, 2, 7, 180, 0, 0)
    ]


def test_clock_offset_is_exact_lower_median(shuffling_spark):
    rng = Random(1)
    offsets = {
        n: [rng.randint(-(10**n), 10**n) for _ in range(rng.choice([1, 2, 31, 50]))]
        for n in range(12)
    }
    rows = [
        report(n, k, received=k - micros / 1e6)
        for n, values in offsets.items()
        for k, micros in enumerate(values)
    ]
    actual = collect_rows(
        estimate_clock_offsets(create_df(shuffling_spark, REPORTS, rows)),
        "drone_id",
        "clock_offset_micros",
    )
    assert dict(actual) == {
        drone_id: median_low(values) for drone_id, values in offsets.items()
    }
