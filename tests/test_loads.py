"""Tests for loading report files and queue messages. All malformed records are synthetic test data."""

import json
from collections import Counter

import pytest

from skyvigil.jobs.loads import load_messages, load_report_files
from skyvigil.schemas import (
    HISTORY,
    INCURSIONS,
    MESSAGES,
    REJECTED_MESSAGES,
    REJECTED_REPORTS,
    REPORTS,
)
from skyvigil.sources import messages
from skyvigil.sources.report_files import read_reports
from skyvigil.sources.targets import Target
from tests.awkward import NAMES
from tests.support import (
    at,
    collect_row_counts,
    create_df,
    collect_rows,
    generate_large_feed,
    position,
    rows_moved,
)

TIME = "2024-05-17T22:00:01.000001Z"


@pytest.fixture
def accepted(tmp_path) -> Target:
    return Target(str(tmp_path / "accepted"))


@pytest.fixture
def refused(tmp_path) -> Target:
    return Target(str(tmp_path / "refused"))


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_files_load_losslessly_and_bad_records_are_quarantined(
    spark, tmp_path, accepted, refused, file_format
):
    records = [
        (1, 2**63 - 1, TIME, 0.1 + 0.2, -1e-9, 5, TIME),
        (2, 2**63 - 1, TIME.removesuffix("Z"), 1, 1, 5, TIME),
        (3, 7, TIME, 1, 1, None, TIME),
        (4, 7, TIME, "NaN", 1, 5, TIME),
        (5, 7, TIME, 1, 1, "fast", TIME),
    ]
    if file_format == "csv":
        lines = [
            ",".join("" if v is None else str(v) for v in row)
            for row in [REPORTS.columns, *records]
        ]
    else:
        lines = [json.dumps(dict(zip(REPORTS.columns, row))) for row in records]
    (tmp_path / "reports").write_text("\n".join([*lines, "PING"]))
    load_report_files(spark, str(tmp_path / "reports"), file_format, accepted, refused)
    assert collect_rows(spark.read.parquet(accepted.path)) == [
        position(2**63 - 1, 1.000001, (-1e-9, 0.1 + 0.2))
    ]
    assert collect_row_counts(
        refused.read(spark, REJECTED_REPORTS), "reason", "unreadable_record"
    ) == Counter(
        [
            ("duplicate_key", None),
            ("null_field", None),
            ("bad_coordinate", None),
            ("unreadable", lines[-1]),
            ("unreadable", "PING"),
        ]
    )


def test_large_feed_loads_without_shuffling_reports_with_unique_keys(
    sieving_spark, tmp_path, accepted, refused
):
    feed = generate_large_feed(sieving_spark, tmp_path / "feed")
    with rows_moved(sieving_spark) as metrics:
        load_report_files(
            sieving_spark, str(tmp_path / "feed"), "parquet", accepted, refused
        )
    loaded = collect_row_counts(
        accepted.read(sieving_spark, HISTORY),
        "drone_id",
        "event_timestamp",
        "drone_location.lat",
    )
    assert loaded == collect_row_counts(
        feed.filter("report_id % 100 < 99"), "drone_id", "event_timestamp", "latitude"
    )
    reasons = collect_rows(
        refused.read(sieving_spark, REJECTED_REPORTS), "report_id", "reason"
    )
    assert sorted(reasons) == [
        (n, "duplicate_key") for n in range(99, feed.count(), 100)
    ]
    assert metrics["shuffled_bytes"] < 25 * feed.count()


def test_rejects_unknown_file_format(spark):
    with pytest.raises(ValueError, match="xml"):
        read_reports(spark, "anywhere", "xml")


def payload(**overrides: str) -> str:
    fields = dict(
        drone_id="1",
        event_timestamp=f'"{TIME}"',
        latitude="2",
        longitude="3.5",
        speed_mps="4",
    )
    return (
        "{"
        + ",".join(f'"{name}":{value}' for name, value in (fields | overrides).items())
        + "}"
    )


def test_payload_must_be_single_json_object_with_valid_field_types(
    spark, accepted, refused
):
    valid = [
        payload(),
        f" \n{payload()}\t",
        payload(latitude="-9e1", longitude="1.8E+2", speed_mps=str(-(2**31))),
        payload(
            home='{"latitude":999,"label":"}]\\""}',
            _seal='"x"',
            notes=json.dumps("long " * 20_000),
        ),
        payload(deep="[" * 5000 + '{"speed_mps":"]"}' + "]" * 5000),
        payload(
            digits="9" * 5000, latitude="2." + "0" * 1500, **{"n" * 60_000: "null"}
        ),
    ]
    invalid = [
        *(
            None,
            "",
            " ",
            "null",
            "{}",
            "PING",
            payload()[:-1],
            f"[{payload()}]",
            payload().replace('"', "'"),
        ),
        *(
            payload() + suffix
            for suffix in (
                "x",
                "]",
                ",",
                payload(),
                f",{payload()}",
                ',{"_seal":0}]',
                "\0",
            )
        ),
        *(
            payload(drone_id=value)
            for value in ('"1"', "1.0", "1e0", "01", "true", "null", "[1]", str(2**63))
        ),
        *(payload(speed_mps=value) for value in ('"4"', "4.0", str(2**31), "{}")),
        *(
            payload(latitude=value)
            for value in ('"2"', '"NaN"', "NaN", "90.000001", "1e999", "+2", '""')
        ),
        *(
            payload(event_timestamp=json.dumps(value))
            for value in (
                1715983201,
                TIME[:-1],
                TIME + "\n",
                TIME.replace("T", " "),
                TIME.replace("Z", "1Z"),
                TIME.replace("Z", "+00:00"),
                "2024-02-30T00:00:00Z",
                "2024-05-17T24:00:00Z",
                "2024-05-17T23:59:60Z",
            )
        ),
        payload().replace("drone_id", "DRONE_ID"),
        payload()[:-1] + ",}",
        payload(extra="NaN"),
        *(
            payload(deep="[" * 1200 + inner + "]" * 1200)
            for inner in ("[", "]", "1,", "{]", "NaN", '"', "1 2")
        ),
        payload(drone_id="9" * 1500),
        payload(digits="9" * 1500) + "{}",
        payload(extra='{"a":[1,}'),
    ]
    rows = [
        (n, at(-n if n == 1 else 0), "key", text)
        for n, text in enumerate(valid + invalid)
    ]
    result = load_messages(create_df(spark, MESSAGES, rows), accepted, refused)
    expected_statuses = (
        ["duplicate", "accepted"] + ["duplicate"] * 4 + ["invalid"] * len(invalid)
    )
    status_by_payload = {
        rows[n][-1]: status
        for n, status in collect_rows(result, "message_id", "status")
    }
    assert status_by_payload == dict(zip(valid + invalid, expected_statuses))
    assert collect_rows(accepted.read(spark, HISTORY)) == [
        position(1, 1.000001, (3.5, 2.0), 4)
    ]
    assert collect_row_counts(
        refused.read(spark, REJECTED_MESSAGES), *MESSAGES.columns
    ) == Counter(rows[len(valid) :])


def test_alerts_round_trip_through_messages(spark):
    rows = [
        (-(2**63), at(0.000001), (0.1 + 0.2, -1e-9), 3, name, 7)
        for name in [*NAMES, ""]
    ]
    serialized = messages.to_messages(create_df(spark, INCURSIONS, rows), INCURSIONS)
    assert collect_rows(messages.from_messages(serialized, INCURSIONS)) == [
        (str(-(2**63)), *row) for row in rows
    ]


def test_kafka_records_convert_to_messages_with_unique_ids(spark):
    schema = dict(
        key="binary",
        value="binary",
        partition="int",
        offset="bigint",
        timestamp="timestamp",
    )
    records = create_df(
        spark, schema, [(b"7", b"{}", 1, 0, at(0)), (None, None, 0, 1, at(1))]
    )
    converted = messages.from_kafka_records(records)
    assert converted.columns == MESSAGES.columns
    assert collect_rows(converted) == [
        (1, at(0), "7", "{}"),
        (65_536, at(1), None, None),
    ]
