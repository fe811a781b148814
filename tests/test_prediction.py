"""Tests for model accuracy on held-out data and for label leakage."""

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from plinth import tables
from plinth.plans import prediction
from tests.support import Tables, assert_rows_equal


@pytest.fixture(scope="module")
def sample(spark, samples):
    return Tables(spark, samples / os.environ.get("TEST_TABLES", "sf0.01"))


def assert_roles(data, predictions, get_label):
    def get_role(building):
        return (
            "fill"
            if get_label(building) is None
            else "train" if building.fid % 5 else "test"
        )

    assert_rows_equal(
        (row[:3] for row in predictions),
        ((b.fid, get_role(b), get_label(b)) for b in data.usable),
    )


def compute_model_and_baseline_mae(predictions):
    train_median = np.median([row.label for row in predictions if row.role == "train"])
    labels, predicted = np.array(
        [(row.label, row.predicted) for row in predictions if row.role == "test"]
    ).T
    return np.abs(labels - predicted).mean(), np.abs(labels - train_median).mean()


def test_predict_height(sample, tmp_path):
    predictions = sample.run(prediction.predict_height, tmp_path)
    assert_roles(
        sample, predictions, lambda b: b.height if 0 < (b.height or 0) <= 500 else None
    )
    model_mae, baseline_mae = compute_model_and_baseline_mae(predictions)
    assert model_mae <= 0.85 * baseline_mae and all(
        0 < row.predicted < 501 for row in predictions
    )
    assert json.loads((tmp_path / "height/test_report.json").read_text())[
        "mean_absolute_error"
    ] == pytest.approx(model_mae)


def test_predict_year(sample):
    predictions = sample.run(prediction.predict_year)
    assert_roles(
        sample, predictions, lambda b: b.age if 1000 <= (b.age or 0) <= 2026 else None
    )
    model_mae, baseline_mae = compute_model_and_baseline_mae(predictions)
    assert model_mae <= 0.9 * baseline_mae and all(
        1000 <= row.predicted <= 2026 for row in predictions
    )


def test_predict_type(sample):
    predictions = sample.run(prediction.predict_type)
    assert_roles(
        sample,
        predictions,
        lambda b: b.type if b.type in ("residential", "non-residential") else None,
    )
    assert all(
        0 <= row.p_residential <= 1
        and (row.predicted == "residential") == (row.p_residential >= 0.5)
        for row in predictions
    )
    residential_scores, non_residential_scores = (
        np.sort(
            [row.p_residential for row in predictions if row[1:3] == ("test", label)]
        )
        for label in ("residential", "non-residential")
    )
    assert (
        np.searchsorted(non_residential_scores, residential_scores).mean()
        / len(non_residential_scores)
        >= 0.78
    )


def test_held_out_labels_do_not_leak_and_saved_model_reproduces_predictions(
    data, tmp_path
):
    buildings_df = tables.buildings(data.spark, data.folder)
    relabelled_df = buildings_df.withColumn(
        "height", F.expr("if(fid % 5 = 0, 77, height)")
    )
    original_scores_df, relabelled_scores_df = (
        prediction.train_and_score(df, prediction.HEIGHT, str(tmp_path))
        for df in (buildings_df, relabelled_df)
    )
    saved_model_scores_df = prediction.score_with_saved_model(
        buildings_df, prediction.HEIGHT, str(tmp_path)
    )
    for scores_df in (relabelled_scores_df, saved_model_scores_df):
        assert_rows_equal(
            original_scores_df.select("fid", "predicted").collect(),
            scores_df.select("fid", "predicted").collect(),
        )


def test_predictions_fall_back_to_prior_without_labels(data, tmp_path):
    unlabelled_df = tables.buildings(data.spark, data.folder).withColumn(
        "age", F.lit(0)
    )
    predictions = (
        prediction.train_and_score(unlabelled_df, prediction.YEAR, str(tmp_path))
        .select("role", "predicted")
        .collect()
    )
    assert predictions == [("fill", 1960)] * len(data.usable)
