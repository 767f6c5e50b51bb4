"""End-to-end batch pipeline, from new tick files to a forecast for every symbol."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, sqrt, when

from tickframe.forecast.datasets import FEATURES, is_training
from tickframe.forecast.model import Boosting, NoTrainingRowsError, load_model
from tickframe.forecast.scoring import forecast_latest
from tickframe.jobs.feature_tables import refresh_indicator_table
from tickframe.jobs.loader import ingest_new_files
from tickframe.jobs.training import train_forecaster
from tickframe.jobs.warehouse import Warehouse
from tickframe.schemas import DOUBLE, LONG, MINUTE_BARS, STRING, TIMESTAMP, struct_of
from tickframe.session import create_empty_df, materialize
from tickframe.sources.tick_store import TickStore

FORECAST_SUMMARY_SCHEMA = struct_of(
    symbol=STRING,
    bar_time=TIMESTAMP,
    **dict.fromkeys(FEATURES, DOUBLE),
    forecast_time=STRING,
    predicted_close=DOUBLE,
    **dict.fromkeys(["bar_count", "train_rows", "test_rows"], LONG),
    **dict.fromkeys(["train_rmse", "test_rmse", "last_close_rmse"], DOUBLE),
)


def run_forecast_pipeline(
    store: TickStore,
    warehouse: Warehouse,
    indicator_path: str,
    model_folder: str,
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Load new files, update bars and indicators, retrain, and forecast each symbol's next close.

    Each forecast includes the model's train and test RMSE for that symbol, and the test RMSE of a
    naive last-close baseline. Every stage is safe to rerun, so an interrupted job can simply be
    restarted. Returns an empty DataFrame if there are no training rows.
    """
    ingest_new_files(store, warehouse)
    bars_df = materialize(warehouse.bars.read().select(MINUTE_BARS.names))
    indicators_df = refresh_indicator_table(bars_df, indicator_path)
    try:
        predictions_df = train_forecaster(
            store.spark, indicator_path, model_folder, settings=settings
        )
    except NoTrainingRowsError:
        return create_empty_df(store.spark, FORECAST_SUMMARY_SCHEMA)

    def rmse(prediction_col: str, condition: Column) -> Column:
        return sqrt(avg(when(condition, (col("target") - col(prediction_col)) ** 2)))

    metrics_df = predictions_df.groupBy("symbol").agg(
        count_if(is_training()).alias("train_rows"),
        count_if(~is_training()).alias("test_rows"),
        rmse("predicted_close", is_training()).alias("train_rmse"),
        rmse("predicted_close", ~is_training()).alias("test_rmse"),
        rmse("close_price", ~is_training()).alias("last_close_rmse"),
    )
    return (
        forecast_latest(indicators_df, load_model(store.spark, model_folder))
        .join(
            indicators_df.groupBy("symbol").agg(count("*").alias("bar_count")), "symbol"
        )
        .join(metrics_df, "symbol", "left")
        .fillna(0, ["train_rows", "test_rows"])
        .select(FORECAST_SUMMARY_SCHEMA.names)
    )
