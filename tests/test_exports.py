from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from skyvigil.jobs import exports
from skyvigil.schemas import (
    ARCHIVE,
    EXPORT_LINES,
    INCURSIONS,
    REJECTED_LINES,
    REPORTS,
    ZONES,
)
from skyvigil.sources.csv_lines import read_lines
from skyvigil.sources.targets import Target
from tests.awkward import NAMES
from tests.support import (
    at,
    collect_row_counts,
    create_df,
    collect_rows,
    get_physical_plan,
    position,
    report,
)

# Three zones in central London: name, centre and radius.
LONDON_ZONES = [
    ("Buckingham Palace", (-0.1436013, 51.5013606), 1000),
    ("10 Downing St", (-0.1298188, 51.5033668), 200),
    ("Parliament", (-0.1276976, 51.4997138), 500),
]

# Known incursions at latitude 51.5097138: drone ID, millisecond, longitude, speed and distance.
KNOWN_INCURSIONS = [
    (15, 414, -0.1421013, 2, 934),
    (21, 417, -0.1415013, 3, 940),
    (34, 422, -0.1402013, 7, 958),
    (38, 423, -0.1398013, 3, 965),
    (40, 424, -0.1396013, 9, 969),
    (41, 424, -0.1395013, 5, 971),
]


def read_csv_text(target: Target) -> str:
    return "".join(
        path.read_bytes().decode() for path in Path(target.path).glob("*.csv")
    )


def test_known_incursions_export_expected_csv_lines(spark, tmp_path):
    reports = [
        (
            drone_id,
            drone_id,
            datetime(2019, 12, 16, 9, 13, 51, ms * 1000 + 999, UTC),
            51.5097138,
            lon,
            speed,
            at(0),
        )
        for drone_id, ms, lon, speed, _ in KNOWN_INCURSIONS
    ]
    target = Target(str(tmp_path), "csv")
    exports.export_incursions(
        create_df(spark, REPORTS, reports),
        create_df(spark, ZONES, LONDON_ZONES),
        target,
    )
    assert sorted(read_csv_text(target).splitlines()) == [
        f'"{drone_id}","2019-12-16 09:13:51.{ms}","POINT (-0.1436013 51.5013606)","{speed}",'
        f'"Buckingham Palace","{distance_m}"'
        for drone_id, ms, _, speed, distance_m in KNOWN_INCURSIONS
    ]


def test_export_appends_unless_target_is_disabled(spark, tmp_path):
    reports = create_df(spark, REPORTS, [report(-1, 0, (-0.0001, 2.0))])
    for enabled in (True, False, True):
        exports.export_missing(reports, Target(str(tmp_path), "csv", enabled), at(1000))
    expected_line = '"-1","2024-05-17 22:00:00.000","POINT (-0.0001 2.0)","5",""'
    assert read_csv_text(Target(str(tmp_path))) == f"{expected_line}\n" * 2
    assert (
        collect_rows(read_lines(spark, ARCHIVE, str(tmp_path)))
        == [(expected_line,)] * 2
    )


def test_zone_names_with_special_characters_round_trip_through_csv(spark, tmp_path):
    names = [*NAMES, '"', '"\n"', '","', "\r\n", '\\"', " ", "#"]
    rows = [(1, at(0.001), (180.0, -1e-7), -3, name, 2**40) for name in names]
    target = Target(str(tmp_path), "csv")
    target.append(create_df(spark, INCURSIONS, rows), INCURSIONS)
    assert collect_row_counts(target.read(spark, INCURSIONS)) == Counter(rows)
    lines = [
        line for (line,) in collect_rows(read_lines(spark, INCURSIONS, target.path))
    ]
    assert all(f"{line}\n" in read_csv_text(target) for line in lines)


def test_csv_omits_extra_columns_and_raises_on_schema_mismatch(spark, tmp_path):
    target = Target(str(tmp_path), "csv")
    extended_table = ARCHIVE.with_extras(note="string")
    target.append(
        create_df(spark, extended_table, [(*position(1, 0), "dropped")]), extended_table
    )
    assert collect_rows(target.read(spark, extended_table)) == [(*position(1, 0), None)]
    with pytest.raises(PySparkException, match="bad_layout"):
        target.read(spark, INCURSIONS).collect()


def test_csv_read_parses_each_line_once(spark, tmp_path):
    target = Target(str(tmp_path), "csv")
    target.append(create_df(spark, ARCHIVE, [position(1, 0)]), ARCHIVE)
    df = target.read(spark, ARCHIVE)
    assert get_physical_plan(df).count("regexp_extract_all") == 1
    assert collect_rows(df) == [position(1, 0)]


def test_load_exports_deduplicates_and_quarantines_invalid_lines(spark, tmp_path):
    # The invalid lines are synthetic test data.
    valid_line = '"7","2024-02-29 01:02:03.004","POINT (1.5 -2.0)","3",""'
    expected_rejects = {
        ("Missing", valid_line): "unknown_target",
        ("incursions", valid_line): "bad_layout",
        ("incursions", valid_line + ',"5"'): "bad_location_name",
        ("missing", ""): "bad_layout",
        ("missing", valid_line[:-1]): "bad_layout",
        ("missing", valid_line + "\n"): "bad_layout",
        ("missing", valid_line * 2000): "bad_layout",
        ("missing", valid_line.replace('"3"', "3")): "bad_layout",
        ("missing", valid_line.replace('"7"', '" 7"')): "bad_drone_id",
        ("missing", valid_line.replace('"7"', f'"{2**63}"')): "bad_drone_id",
        ("archive", valid_line.replace("2024", "2023")): "bad_event_timestamp",
        ("archive", valid_line.replace("01:02", "24:00")): "bad_event_timestamp",
        ("archive", valid_line.replace(".004", "")): "bad_event_timestamp",
        ("archive", valid_line.replace("1.5", "181")): "bad_drone_location",
        ("archive", valid_line.replace('"3"', f'"{2**31}"')): "bad_drone_speed_mps",
        ("archive", valid_line.replace('"3"', '""')): "bad_drone_speed_mps",
        ("archive", valid_line[:-1] + '""' * 30_000 + '"'): "bad_location_is_stale",
    }
    lines = [
        (n, *line)
        for n, line in enumerate(
            [("archive", valid_line), *[("missing", valid_line)] * 3, *expected_rejects]
        )
    ]
    tables = exports.load_exports(create_df(spark, EXPORT_LINES, lines), str(tmp_path))
    expected_row = (7, datetime(2024, 2, 29, 1, 2, 3, 4000, UTC), (1.5, -2.0), 3, None)
    assert {name: collect_rows(df) for name, df in tables.items()} == {
        "incursions": [],
        "missing": [(*expected_row, 1, 3)],
        "archive": [(*expected_row, 0, 1)],
    }
    rejects = Target(str(tmp_path / "rejects")).read(spark, REJECTED_LINES)
    assert {
        row[:2]: row[2]
        for row in collect_rows(rejects, "export_target", "csv_line", "reason")
    } == expected_rejects
