"""Tests for the built-in training and inference queries with their default hyperparameters."""

import os
from functools import partial

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.odd_rows import NEW_YEAR_MINUTE, make_bar
from tests.support import assert_same_rows, make_dataframe, apply_per_symbol
from tickframe.forecast.datasets import FEATURES
from tickframe.forecast.model import Boosting
from tickframe.jobs import training
from tickframe.plans import forecasts
from tickframe.schemas import BAR_KEY, MINUTE_BARS


def test_training_predictions_metrics_and_feature_importance(result):
    predictions = result(forecasts.train_forecaster)
    assert_same_rows(
        predictions,
        result(forecasts.training_set)[[*BAR_KEY, "split", "target"]],
        BAR_KEY,
    )

    squared_errors = (predictions.target - predictions.predicted_close) ** 2
    rmse = np.sqrt(squared_errors.groupby(predictions.split).mean()).reset_index(
        name="rmse"
    )
    metrics = result(forecasts.evaluate_forecaster)
    assert_same_rows(metrics, rmse, "split")
    assert (metrics.r2 > 0.95).all() and (metrics.mae <= metrics.rmse).all()
    assert result(forecasts.feature_importance).importance.sum() == pytest.approx(1)


@pytest.mark.parametrize(
    "query",
    [
        forecasts.forecast_latest_bars,
        forecasts.stream_forecasts,
        forecasts.feed_to_forecast,
    ],
    ids=lambda query: query.__name__,
)
def test_forecasts_track_price_better_than_mean_baseline(result, query):
    actual = result(query)
    baseline = result(forecasts.training_set).query("split == 'train'").target.mean()
    assert actual[[*FEATURES, "predicted_close"]].notna().all(axis=None)
    errors = [
        ((pred - actual.open_price) ** 2).sum()
        for pred in (actual.predicted_close, baseline)
    ]
    assert errors[0] < errors[1] / 10


def test_feed_to_forecast_windows(result, stated):
    def aggregate_windows(bars):
        complete_windows = bars[: len(bars) // 50 * 50]
        return (
            complete_windows.groupby(
                (complete_windows.index // 50 + 1).rename("batch_id")
            )
            .agg(
                closed_at=("closed_at", "last"),
                max_price=("max_price", "last"),
                open_price=("open_price", "last"),
                min_price=("open_price", "min"),
                ema_50=(
                    "open_price",
                    lambda opens: opens.ewm(span=50, adjust=False).mean().iloc[-1],
                ),
                bb_upper=("open_price", lambda opens: opens.mean() + 2 * opens.std()),
            )
            .reset_index()
        )

    expected = apply_per_symbol(
        stated("collect_live_feed"), "closed_at", aggregate_windows
    )
    forecast_times = (expected.closed_at + pd.Timedelta(hours=1)).dt.strftime(
        "%Y-%m-%d %H:%M:%S"
    )
    actual = result(forecasts.feed_to_forecast)
    assert_same_rows(
        actual, expected.assign(forecast_time=forecast_times), ["symbol", "batch_id"]
    )


def test_forecast_timeline_and_request_scoring(result):
    assert len(result(forecasts.forecast_timeline)) == 2 * len(
        result(forecasts.stream_forecasts)
    )
    scored = result(forecasts.score_requests)
    assert (scored.predicted_close.notna() == scored.is_valid).all()


def test_live_forecast_errors_cover_every_forecast(result):
    forecast_cols = [
        "symbol",
        "batch_id",
        "forecast_time",
        "open_price",
        "predicted_close",
    ]
    errors = result(forecasts.live_forecast_errors)
    assert_same_rows(
        errors, result(forecasts.stream_forecasts)[forecast_cols], forecast_cols[:2]
    )
    assert errors.observed_open.notna().any() and errors.delay_seconds.min() >= 0


def test_each_call_retrains_on_current_data(spark, tmp_path, monkeypatch):
    train_single_tree = partial(
        training.train_forecaster, settings=Boosting(tree_count=1)
    )
    monkeypatch.setattr(training, "train_forecaster", train_single_tree)
    path = tmp_path / "stored_bars.parquet"
    # Both versions of the file have the same size and modification time.
    for price in (2.0, 3.0):
        bars = [make_bar("A", NEW_YEAR_MINUTE + i, price) for i in range(80)]
        pq.write_table(
            make_dataframe(spark, MINUTE_BARS, bars).toArrow(), path, compression="none"
        )
        os.utime(path, (1, 1))
        assert (
            forecasts.train_and_load_model(spark, str(tmp_path)).scaler.target_mean
            == price
        )
