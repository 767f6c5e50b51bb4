"""Queries that prepare, train, validate and apply the forecaster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickframe.forecast import datasets, evaluation, model, scoring, validation
from tickframe.forecast.datasets import FEATURES
from tickframe.forecast.model import Forecaster, NoTrainingRowsError
from tickframe.jobs import training
from tickframe.jobs.feature_tables import build_indicator_table
from tickframe.operators.minute_indicators import (
    find_last_minutes_with_bands,
    compute_latest_indicators,
    with_indicators,
)
from tickframe.operators.scaling import apply_scaler, fit_scaler
from tickframe.plans.live import run_live_bar_monitor, create_stream_run
from tickframe.schemas import BAR_KEY
from tickframe.session import create_empty_df, materialize, new_scratch_folder
from tickframe.sources.dataset import read_table, stream_table
from tickframe.sources.versioned import save_table
from tickframe.streaming.collector import LiveCollector
from tickframe.streaming.monitor import ForecastErrors, ForecastLog, ForecastTimeline

_PRICE_COLUMNS = ("open_price", "close_price", "max_price", "min_price")
_FORECAST_COLUMNS = ("forecast_time", "predicted_close")


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled rows with the next close as target and a chronological train/test split."""
    return _build_training_set(spark, data_dir).drop("train_rows")


def scale_by_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the five features using per-symbol statistics from the training split."""
    labelled_df = _build_training_set(spark, data_dir)
    features_df = materialize(
        labelled_df.select(*BAR_KEY, "split", *FEATURES, "target")
    )
    scaler = fit_scaler(features_df.filter(datasets.is_training()), FEATURES)
    return apply_scaler(
        features_df, save_table(scaler, new_scratch_folder(spark, "scaler"))
    )


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row's role in ten expanding-window cross-validation folds."""
    folds = datasets.time_series_folds(_build_training_set(spark, data_dir))
    return folds.select("symbol", "fold_no", "timestamp_min", "fold_role")


def last_close_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the naive baseline (next close equals current close) per symbol and split."""
    labelled_df = _build_training_set(spark, data_dir)
    metrics = evaluation.regression_metrics(
        labelled_df, ["symbol", "split"], prediction="close_price"
    )
    return metrics.drop("target_variance")


def cross_validate_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecaster's error on each of ten expanding-window folds."""
    return validation.cross_validate(_build_training_set(spark, data_dir))


def tune_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate ten hyperparameter configurations, each on five time-series folds."""
    return validation.tune(
        _build_training_set(spark, data_dir), validation.sample_trials()
    )


def train_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a new model, and return its predictions for all labelled rows."""
    model_dir = new_scratch_folder(spark, "model")
    try:
        return _train(spark, data_dir, model_dir).select(
            training.PREDICTIONS_SCHEMA.names
        )
    except NoTrainingRowsError:
        return create_empty_df(spark, training.PREDICTIONS_SCHEMA)


def search_to_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten tuning trials, save a model with the best hyperparameters and score every row."""
    paths = _write_indicators(spark, data_dir), new_scratch_folder(
        spark, "searched_model"
    )
    try:
        return training.search_and_train(spark, *paths, validation.sample_trials())
    except NoTrainingRowsError:
        return create_empty_df(spark, training.SEARCH_RESULT_SCHEMA)


def evaluate_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's RMSE, MAE, MAPE and R-squared on the training and test splits."""
    try:
        predictions = scoring.predict(
            _build_training_set(spark, data_dir), train_and_load_model(spark, data_dir)
        )
    except NoTrainingRowsError:
        predictions = create_empty_df(spark, training.PREDICTIONS_SCHEMA)
    return evaluation.regression_metrics(predictions, ["split"])


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five features by their importance in the saved model."""
    return model.feature_importance(spark, train_and_load_model(spark, data_dir))


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all logged requests and score the valid ones with the saved model."""
    requests = read_table(spark, data_dir, "predict_requests")
    scored_df = scoring.score_requests(requests, train_and_load_model(spark, data_dir))
    return scored_df.select("request_id", "symbol", "is_valid", *_FORECAST_COLUMNS)


def forecast_latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a forecast from each symbol's latest usable indicator row."""
    bars = read_table(spark, data_dir, "stored_bars")
    indicators = compute_latest_indicators(bars, find_last_minutes_with_bands(bars))
    return scoring.forecast_latest(indicators, train_and_load_model(spark, data_dir))


def stream_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a forecast for each complete window of 50 live bars."""
    sink = ForecastLog(
        spark,
        new_scratch_folder(spark, "forecasts"),
        train_and_load_model(spark, data_dir),
    )
    forecasts = run_live_bar_monitor(spark, data_dir, sink)
    return forecasts.select(
        "symbol", "batch_id", "human_time", *FEATURES, *_FORECAST_COLUMNS
    )


def forecast_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a time series of each symbol's latest 1,440 observed open prices and forecasts."""
    sink = ForecastTimeline(
        spark,
        new_scratch_folder(spark, "timeline"),
        train_and_load_model(spark, data_dir),
    )
    return run_live_bar_monitor(spark, data_dir, sink)


def live_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each live forecast and a no-change baseline with the open price one hour later."""
    sink = ForecastErrors(
        spark,
        new_scratch_folder(spark, "errors"),
        train_and_load_model(spark, data_dir),
    )
    return run_live_bar_monitor(spark, data_dir, sink)


def feed_to_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full live pipeline: feed messages, elapsed-time bars, window features, forecasts."""
    output_dir = new_scratch_folder(spark, "live")
    messages = stream_table(spark, data_dir, "feed_messages")
    sink = ForecastLog(
        spark, f"{output_dir}/forecasts", train_and_load_model(spark, data_dir)
    )
    LiveCollector(spark, output_dir).start(
        messages, create_stream_run(spark), [sink]
    ).awaitTermination()
    closed_at = col("bar_time").alias("closed_at")
    return sink.read().select(
        "symbol", "batch_id", closed_at, *FEATURES, *_FORECAST_COLUMNS
    )


def train_and_load_model(spark: SparkSession, data_dir: str) -> Forecaster:
    """Train a model on the current bars, then save and reload it. Training is reproducible."""
    model_dir = new_scratch_folder(spark, "model")
    _train(spark, data_dir, model_dir)
    return model.load_model(spark, model_dir)


def _train(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    return training.train_forecaster(
        spark, _write_indicators(spark, data_dir), model_dir
    )


def _write_indicators(spark: SparkSession, data_dir: str) -> str:
    path = new_scratch_folder(spark, "indicators")
    build_indicator_table(read_table(spark, data_dir, "stored_bars"), path)
    return path


def _read_stored_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_bars").select(*BAR_KEY, *_PRICE_COLUMNS)


def _build_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    after_cutoff = datasets.is_after(datasets.TRAINING_CUTOFF)
    features_df = with_indicators(
        _read_stored_prices(spark, data_dir), after_cutoff, names=["bb_upper", "ema_50"]
    )
    return datasets.build_training_set(features_df)
