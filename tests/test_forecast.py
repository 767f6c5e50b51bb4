"""Tests for forecast hyperparameter tuning, batch scoring and streaming inference."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from tests.support import assert_same_rows, to_pandas
from tickframe.cli import main
from tickframe.forecast import datasets, scoring, validation
from tickframe.forecast.model import Boosting, feature_importance, load_model
from tickframe.jobs.training import search_and_train
from tickframe.plans import forecasts
from tickframe.sources.dataset import stream_table
from tickframe.streaming import monitor
from tickframe.streaming.runner import StreamRun

FEATURES = list(datasets.FEATURES)
SHORT = Boosting(tree_count=12, learning_rate=0.5)


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    """Build an indicator table and train a model via the CLI, returning their parent directory."""
    folder = tmp_path_factory.mktemp("forecast")
    indicators_arg = f"--indicators={folder}/indicators"
    main(
        ["indicators", f"--bars={data_dir}/stored_bars.parquet", indicators_arg], spark
    )
    train_args = [
        f"--trees={SHORT.tree_count}",
        f"--learning-rate={SHORT.learning_rate}",
    ]
    main(["train", indicators_arg, f"--model={folder}/model", *train_args], spark)
    return folder


@pytest.fixture(scope="module")
def model(spark, folder):
    return load_model(spark, f"{folder}/model")


def add_one_hour(timestamps):
    parsed = pd.to_datetime(timestamps, format="%Y-%m-%d %H:%M:%S", errors="coerce")
    return (parsed + timedelta(hours=1)).dt.strftime("%Y-%m-%d %H:%M:%S")


def test_default_tuning_selects_best_of_ten_trials(result):
    trials = result(forecasts.tune_forecaster)
    assert trials.trial_no.tolist() == list(range(1, 11))
    assert trials[trials.is_best].mean_rmse.tolist() == [trials.mean_rmse.min()]
    assert (trials.mean_rmse < trials.baseline_rmse / 3).all()


def test_trials_are_distinct_deterministic_and_in_range():
    trials = validation.sample_trials()
    assert trials == validation.sample_trials() and len(set(trials)) == 10
    for trial in trials:
        assert 100 <= trial.tree_count <= 300 and 0.01 <= trial.learning_rate <= 0.1
        assert 3 <= trial.max_depth <= 5 and 0.7 <= trial.subsample <= 0.9


def test_flags_invalid_requests_and_scores_valid_ones(
    spark, data_dir, folder, tmp_path
):
    path = f"{data_dir}/predict_requests.parquet"
    main(
        [
            "score",
            f"--requests={path}",
            f"--model={folder}/model",
            f"--output={tmp_path}",
        ],
        spark,
    )
    scored = pd.read_parquet(tmp_path)
    requests = pd.read_parquet(path)

    forecast_times = add_one_hour(requests.human_time)
    is_valid = np.isfinite(requests[FEATURES]).all(axis=1) & forecast_times.notna()
    expected = requests[["request_id"]].assign(
        is_valid=is_valid, forecast_time=forecast_times.where(is_valid, None)
    )
    assert_same_rows(scored, expected, "request_id")
    assert (
        not is_valid.all() and (scored.predicted_close.notna() == scored.is_valid).all()
    )
    assert scored.predicted_close.corr(scored.open_price) > 0.9


def test_streaming_forecasts_match_batch_scoring(
    spark, data_dir, tmp_path, model, stated
):
    log = monitor.ForecastLog(spark, f"{tmp_path}/log", model)
    timeline = monitor.ForecastTimeline(spark, f"{tmp_path}/timeline", model, points=3)
    errors = monitor.ForecastErrors(spark, f"{tmp_path}/errors", model)
    live_bars = pq.read_table(f"{data_dir}/live_bars.parquet").sort_by("epoch_seconds")
    (tmp_path / "live_bars.parquet").mkdir()
    # The last run completes few windows, so the timeline must retain points from earlier runs.
    for batch_no, batch in enumerate(
        [live_bars[:600], live_bars[600:-200], live_bars[-200:]]
    ):
        pq.write_table(batch, tmp_path / f"live_bars.parquet/{batch_no}.parquet")
        bars = stream_table(spark, str(tmp_path), "live_bars")
        run = StreamRun(f"{tmp_path}/run")
        monitor.monitor_live_bars(bars, [log, timeline, errors], run).awaitTermination()

    key = ["symbol", "batch_id"]
    windows = stated("window_features")[[*key, "human_time", *FEATURES]]
    windows = windows.assign(forecast_time=add_one_hour(windows.human_time)).dropna()
    expected = to_pandas(scoring.predict(spark.createDataFrame(windows), model))
    assert_same_rows(log.read(), expected, key)

    latest = expected.sort_values(key).groupby("symbol").tail(3)
    observed = latest[key].assign(
        point_time=latest.human_time, observed_open=latest.open_price
    )
    forecast = latest[[*key, "predicted_close"]].assign(point_time=latest.forecast_time)
    points = pd.concat(
        [observed.assign(kind="observed"), forecast.assign(kind="forecast")]
    )
    assert_same_rows(timeline.read(), points, [*key, "kind"])

    bars = live_bars.to_pandas().sort_values("epoch_seconds", kind="stable")
    bars["batch_id"] = (bars.groupby("symbol").cumcount() + 1) / 50
    window_ends = bars[bars.batch_id % 1 == 0].astype({"batch_id": int})[
        [*key, "epoch_seconds"]
    ]
    predictions = (
        expected.merge(window_ends)
        .eval("due = epoch_seconds + 3600")
        .sort_values("due")
    )
    actuals = bars[["symbol", "open_price", "epoch_seconds"]].dropna()
    actuals.columns = ["symbol", "observed_open", "seen_at"]
    joined = pd.merge_asof(
        predictions, actuals, None, "due", "seen_at", by="symbol", direction="forward"
    )
    expected_errors = joined[
        [*key, "forecast_time", "open_price", "predicted_close"]
    ].assign(
        observed_open=joined.observed_open,
        delay_seconds=joined.seen_at - joined.due,
        forecast_error=joined.observed_open - joined.predicted_close,
        no_change_error=joined.observed_open - joined.open_price,
    )
    assert expected_errors.observed_open.isna().any()
    assert_same_rows(errors.read(), expected_errors, key)
