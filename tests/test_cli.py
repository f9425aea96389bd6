import pytest

from skyvigil.cli import main
from skyvigil.schemas import ARCHIVE, DRONES, HISTORY, REPORTS, ZONE_UPDATES, ZONES
from skyvigil.sources.store import Store
from tests.support import (
    at,
    write_data_folder,
    append_parquet_file,
    collect_rows,
    position,
    report,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands `@name` to a path under `tmp_path` and returns stdout."""
    tables = {
        ZONES: [("old", (0.0, 0.0), 100)],
        ZONE_UPDATES: [(1, at(0), "new", "POINT(0 0)", 50)],
        DRONES: [(2, at(9000))],
        HISTORY: [position(2, seconds) for seconds in range(11)],
        REPORTS: [report(1, 5)],
    }
    write_data_folder(tmp_path, tables)

    def run_cli(command: str, *extra_args: str) -> str:
        main(
            [
                *(arg.replace("@", f"{tmp_path}/") for arg in command.split()),
                *extra_args,
            ]
        )
        return capsys.readouterr().out

    return run_cli


def test_cli_manages_and_queries_store(spark, tmp_path, run):
    run("bootstrap @ @store")
    run("update-zones @zone_updates.parquet @store @zone_rejects")
    run("ingest @position_reports.parquet @store @out --hourly")
    run("sweep @store @out --at 2024-05-17T22:10:00 --mode once --cap 5 --band 0.5")
    assert "drone_locations/part=" in run("tidy @store")
    alerts = spark.read.parquet(f"{tmp_path}/out/incursions")
    assert sorted(collect_rows(alerts, "location_name")) == [("new",), ("old",)]
    assert collect_rows(spark.read.parquet(f"{tmp_path}/out/missing"), "drone_id") == [
        (1,)
    ]
    assert collect_rows(Store(spark, f"{tmp_path}/store").snapshot().read(ARCHIVE)) == [
        position(2, 0)
    ]
    assert "{0.0, 0.0}" in run("drone @store 1")
    assert "|11 " in run("status @store")
    assert "|NULL " in run(
        "sql @store", "SELECT declare_missing_date FROM drones WHERE drone_id = ?", "1"
    )


def test_cli_processes_feeds(spark, tmp_path, run):
    append_parquet_file(tmp_path / "inbox", REPORTS, [report(1, 5)])
    inputs = "@inbox @important_locations.parquet"
    run(f"export {inputs} @exported --off missing archive")
    run("bootstrap @ @store")
    run("monitor @inbox @store @live @progress --output-format csv --arrival-clock")
    run("bootstrap @ @other")
    run("cycle @inbox @other @cycled --output-format csv --off missing")
    run("query @ incursions --save @result")
    expected_line = '"1","2024-05-17 22:00:05.000","POINT (0.0 0.0)","5","old","0"\n'
    for output_dir in ("exported", "live", "cycled"):
        assert (
            "".join(path.read_text() for path in (tmp_path / output_dir).rglob("*.csv"))
            == expected_line
        )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/result"), "location_name") == [
        ("old",)
    ]
