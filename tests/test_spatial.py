from skyvigil.operators.reports import get_valid_positions
from skyvigil.operators.spatial import CircleIndex
from tests.support import collect_row_counts, generate_large_feed, rows_moved


def test_distant_points_are_filtered_before_shuffle(sieving_spark, tmp_path):
    points = get_valid_positions(generate_large_feed(sieving_spark, tmp_path / "feed"))
    circles = points.filter("report_id < 40").selectExpr(
        "drone_location AS centre", "500 * (report_id + 1) AS radius"
    )
    shuffle_index, broadcast_index = (
        CircleIndex(circles, "centre", "radius", threshold) for threshold in (0, 10_000)
    )
    with rows_moved(sieving_spark) as metrics:
        matches = collect_row_counts(shuffle_index.match(points, "drone_location"))
    assert matches == collect_row_counts(
        broadcast_index.match(points, "drone_location")
    )
    assert len(matches) >= 40
    assert metrics["shuffled_bytes"] < 10 * points.count()
