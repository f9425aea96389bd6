"""Check each model's examples against reference SQL and its accuracy on the holdout period."""

import re
from datetime import datetime
from functools import partial
from statistics import median

import pandas as pd
import pytest
from pyspark.ml.feature import SQLTransformer
from pyspark.sql.functions import col, desc, lit

from skyvigil.functions.times import timestamp_literal
from skyvigil.models import incursion_risk, missing_return, next_position, rogue_drones
from skyvigil.operators.reports import get_accepted_positions
from skyvigil.plans import models
from skyvigil.plans.common import WATCH_END
from skyvigil.plans.common_sql import ACCEPTED
from skyvigil.plans.models_sql import INCURSION_EXAMPLES, NEXT_LEGS, RETURN_EXAMPLES
from skyvigil.schemas import HISTORY, POSITION_KEY, REPORTS, ZONES
from skyvigil.session import run_concurrently
from skyvigil.sources.tables import DataFolder
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_table,
    at,
    write_data_folder,
    query_duckdb,
    create_df,
    haversine,
    collect_rows,
    moved,
    position,
)

SOME_TIME_LATER = at(3 * 3600 + 17)


def compute_roc_auc(labels_and_scores: list[tuple[bool, float]]) -> float:
    scores_pdf = pd.DataFrame(labels_and_scores, columns=["outcome", "score"])
    assert scores_pdf.score.between(0, 1).all()
    positives = scores_pdf.outcome.sum()
    return (
        scores_pdf.score.rank()[scores_pdf.outcome].mean() - (positives + 1) / 2
    ) / (len(scores_pdf) - positives)


def assert_no_future_leakage(truncated_df, full_df, score_col: str) -> None:
    truncated_scores, full_scores = (
        {row[:2]: row[2] for row in collect_rows(df, *POSITION_KEY, score_col)}
        for df in (truncated_df, full_df)
    )
    common_keys = truncated_scores.keys() & full_scores.keys()
    assert len(common_keys) > 200
    assert {key: truncated_scores[key] for key in common_keys} == {
        key: full_scores[key] for key in common_keys
    }


def read_positions_before(spark, folder: str, end: datetime):
    positions = get_accepted_positions(DataFolder(spark, folder).read(REPORTS))
    return positions.where(col("event_timestamp") < timestamp_literal(end))


def test_incursion_risk(spark, sample_dir, tmp_path):
    result = models.incursion_risk_model(spark, sample_dir, str(tmp_path))
    assert_same_table(
        result.drop("risk").toArrow(), query_duckdb(sample_dir, INCURSION_EXAMPLES)
    )
    assert compute_roc_auc(collect_rows(result, "entered", "risk")) >= 0.85

    zones = DataFolder(spark, sample_dir).read(ZONES)
    examples = incursion_risk.build_examples(
        read_positions_before(spark, sample_dir, SOME_TIME_LATER), zones
    )
    rescored = SQLTransformer.load(str(tmp_path / "model")).transform(examples)
    assert_no_future_leakage(rescored, result, "risk")


def test_missing_return(spark, sample_dir, tmp_path):
    result = models.missing_return_model(spark, sample_dir, str(tmp_path))
    assert_same_table(
        result.drop("return_chance").toArrow(),
        query_duckdb(sample_dir, RETURN_EXAMPLES),
    )
    assert compute_roc_auc(collect_rows(result, "returned", "return_chance")) >= 0.65

    examples = missing_return.examples(
        read_positions_before(spark, sample_dir, SOME_TIME_LATER), WATCH_END
    )
    rescored = SQLTransformer.load(str(tmp_path / "model")).transform(examples)
    assert_no_future_leakage(rescored, result, "return_chance")


def test_next_position(spark, sample_dir, tmp_path):
    result = models.next_position_model(spark, sample_dir, str(tmp_path))
    legs = query_duckdb(sample_dir, NEXT_LEGS)
    assert_same_table(result.toArrow().select(range(3)), legs.select(range(3)))
    predictions = {row[:3]: row[3:] for row in collect_rows(result)}
    median_error = median(
        haversine(predictions[row[:3]], row[4]) for row in collect_rows(legs)
    )
    assert median_error <= median(haversine(*row[3:]) for row in collect_rows(legs)) / 2

    examples = next_position.examples(
        read_positions_before(spark, sample_dir, SOME_TIME_LATER)
    )
    saved_model = SQLTransformer.load(str(tmp_path / "model"))
    rescored = next_position.predict(
        saved_model, examples.drop("along_mps", "across_mps")
    )
    rescored = rescored.withColumn("predicted_lon", col("predicted_location.lon"))
    assert_no_future_leakage(rescored, result, "predicted_lon")


@pytest.mark.parametrize(
    ("query", "examples_sql", "in_range"),
    [
        (models.incursion_risk_model, INCURSION_EXAMPLES, "risk BETWEEN 0 AND 1"),
        (models.missing_return_model, RETURN_EXAMPLES, "return_chance BETWEEN 0 AND 1"),
        (
            models.next_position_model,
            NEXT_LEGS,
            "abs(predicted_lon) <= 180 AND abs(predicted_lat) <= 90",
        ),
    ],
    ids=["incursion risk", "missing return", "next position"],
)
def test_scores_edge_cases_and_excludes_later_reports_from_training(
    spark, awkward_dir, tmp_path, query, examples_sql, in_range
):
    tables = generate_edge_case_tables()
    tables[REPORTS] = [
        row for row in tables[REPORTS] if row[2] and row[2] < models.MID_WATCH
    ]
    folders = {
        "whole": awkward_dir,
        "cut": write_data_folder(tmp_path / "tables", tables),
    }
    result, _ = run_concurrently(
        spark, *(partial(query, spark, folders[n], str(tmp_path / n)) for n in folders)
    )
    expected = query_duckdb(awkward_dir, examples_sql).select(range(3))
    assert_same_table(result.where(in_range).toArrow().select(range(3)), expected)

    statements = (
        SQLTransformer.load(str(tmp_path / name / "model")).getStatement()
        for name in folders
    )
    full_params, truncated_params = (
        [float(n) for n in re.findall(r"-?\d\.\d{6}e[-+]\d+", sql)]
        for sql in statements
    )
    assert len(full_params) > 5
    assert full_params == pytest.approx(truncated_params, rel=1e-4, abs=1e-7)


def test_synthetic_rogue_drone_is_an_outlier_against_saved_norms(
    spark, sample_dir, tmp_path
):
    fleet_scores = models.rogue_drone_scores(spark, sample_dir, str(tmp_path))
    report_counts_sql = f"WITH {ACCEPTED} SELECT drone_id, count(*) AS reports FROM accepted GROUP BY ALL"
    assert_same_table(
        fleet_scores.select("drone_id", "reports").toArrow(),
        query_duckdb(sample_dir, report_counts_sql),
    )

    # Drone 1 crosses zone centres at high speed with repeated reporting gaps. Drone 2 flies slowly and lands.
    zones = [(f"zone {n}", moved((0.0, 0.0), 3200 * n), 300) for n in range(10)]
    track = [
        position(1, 10 * n + 200 * (n // 4), moved((0.0, 0.0), 800 * n), 80)
        for n in range(40)
    ]
    track += [
        position(2, 10 * n, moved((9.0, 9.0), 30 * n), 3 if n < 39 else 0)
        for n in range(40)
    ]
    examples = rogue_drones.examples(
        create_df(spark, HISTORY, track), create_df(spark, ZONES, zones), at(9000)
    )
    norms = rogue_drones.FleetNorms.load(spark, str(tmp_path / "norms.json"))
    rogue, normal = collect_rows(
        rogue_drones.score(norms, examples).orderBy("drone_id"), "score", "main_trait"
    )
    assert rogue[0] > max(score for (score,) in collect_rows(fleet_scores, "score"))
    assert normal == (0, None)


def test_counts_near_misses_and_ranks_extreme_outliers_without_ties(spark):
    zones = create_df(spark, ZONES, [("zone", (0.0, 0.0), 100)])
    tracks = create_df(
        spark,
        HISTORY,
        [position(1, 0, moved((0.0, 0.0), 101)), position(2, 0, (9.0, 9.0))],
    )
    near, far = collect_rows(
        rogue_drones.examples(tracks, zones, at(9)).orderBy("drone_id"),
        "closeness",
        "near_miss_share",
    )
    assert (near, far) == (pytest.approx((0.995, 1 / 11)), (0, 0))

    features = dict.fromkeys(rogue_drones.FEATURES, lit(0.0)) | {
        "top_speed_mps": col("id") / 1000
    }
    fleet = spark.range(100_000).withColumns(features)
    ranked = (
        rogue_drones.score(rogue_drones.fit(fleet), fleet).orderBy(desc("id")).limit(3)
    )
    first, second, third = collect_rows(ranked, "score")
    assert first > second > third


def test_examples_include_zones_reachable_within_prediction_horizon(spark):
    zones = create_df(spark, ZONES, [("zone", (0.0, 0.0), 100)])
    start = position(1, 0, moved((0.0, 0.0), 5900))
    examples = incursion_risk.build_examples(
        create_df(spark, HISTORY, [start, position(1, 60)]), zones
    )
    assert collect_rows(examples, "clearance_m", "entered") == [
        (pytest.approx(5800), True)
    ]
