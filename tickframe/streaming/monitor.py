"""Monitoring of live bars in count-based windows of 50 rows, and the sinks fed by those windows.

Bars must be in time order across micro-batches. A late bar is not dropped, but is assigned to the
currently open window.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, inline, lit
from pyspark.sql.streaming import StreamingQuery

from tickframe.forecast.model import Forecaster
from tickframe.forecast.scoring import (
    FORECAST_OFFSET,
    score_requests,
    build_timeline_points,
)
from tickframe.operators import live_windows
from tickframe.operators.live_windows import WINDOW_ROWS
from tickframe.operators.outcomes import with_outcomes
from tickframe.operators.skew import last_n_per_key, last_per_key
from tickframe.schemas import DOUBLE, INT, STRING, struct_of
from tickframe.session import map_concurrently, materialize
from tickframe.sources.tables import BatchLog, Snapshot, StateTable
from tickframe.streaming.runner import BatchHandler, StreamRun

TIMELINE_POINTS = 1440

_FORECASTS = struct_of(
    live_windows.WINDOW_FEATURES, forecast_time=STRING, predicted_close=DOUBLE
)
_ISSUED_FORECASTS = struct_of(
    live_windows.WINDOW_KEY_SCHEMA,
    forecast_time=STRING,
    open_price=DOUBLE,
    predicted_close=DOUBLE,
)
_PENDING_FORECASTS = struct_of(_ISSUED_FORECASTS, due_seconds=DOUBLE)
_OUTCOME_COLUMNS = (
    "observed_open",
    "delay_seconds",
    "forecast_error",
    "no_change_error",
)
_RESOLVED_FORECASTS = struct_of(
    _ISSUED_FORECASTS, **dict.fromkeys(_OUTCOME_COLUMNS, DOUBLE)
)
_LATEST_FEATURES = struct_of(
    struct_of(live_windows.WINDOW_KEY_SCHEMA, batch_size=INT),
    live_windows.FEATURE_VALUES,
)


@dataclass(frozen=True)
class WindowBatch:
    """One micro-batch: its number, the windows that it updated and the resulting state."""

    number: int
    windows: DataFrame
    state: DataFrame
    window_rows: int

    def features(self) -> DataFrame:
        """Compute the features of the windows completed in this batch."""
        return live_windows.window_features(self.windows)

    def forecasts(self, model: Forecaster) -> DataFrame:
        """Score the completed windows that have all features and a parseable timestamp."""
        return score_requests(self.features(), model).filter("is_valid")


class WindowSink(Protocol):
    """A table updated from window batches. Updates are idempotent, so batches can be replayed."""

    def update(self, batch: WindowBatch) -> None:
        """Apply one batch to the table."""

    def read(self) -> DataFrame:
        """Return the table's current rows."""


class WindowBarLog(BatchLog):
    """Append-only log of the bars in every completed window."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, live_windows.WINDOW_BARS)

    def update(self, batch: WindowBatch) -> None:
        self.append(batch.number, live_windows.explode_window_bars(batch.windows))


class FeatureLog(BatchLog):
    """Append-only log of the model features of every completed window."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, live_windows.WINDOW_FEATURES)

    def update(self, batch: WindowBatch) -> None:
        self.append(batch.number, batch.features())


class ForecastLog(BatchLog):
    """Append-only log of the forecast for every completed window that can be scored."""

    def __init__(self, spark: SparkSession, path: str, model: Forecaster) -> None:
        super().__init__(spark, path, _FORECASTS)
        self.model = model

    def update(self, batch: WindowBatch) -> None:
        self.append(batch.number, batch.forecasts(self.model))


class ProgressTable(Snapshot):
    """Per-symbol counts of processed rows, completed windows and pending rows."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, live_windows.WINDOW_PROGRESS)

    def update(self, batch: WindowBatch) -> None:
        self.replace(live_windows.window_progress(batch.state, batch.window_rows))


class LatestFeatures(StateTable):
    """The features of each symbol's latest window, even if some are missing."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, _LATEST_FEATURES)

    def update(self, batch: WindowBatch) -> None:
        features = batch.features().withColumn("batch_size", lit(batch.window_rows))
        self.merge(
            batch.number,
            features,
            lambda df: last_per_key(df, ["symbol"], ["batch_id"]),
        )


class ForecastTimeline(StateTable):
    """The dashboard's data: each symbol's latest observed opens and forecasts."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        model: Forecaster,
        points: int = TIMELINE_POINTS,
    ) -> None:
        super().__init__(spark, path, _FORECASTS)
        self.model = model
        self.points = points

    def update(self, batch: WindowBatch) -> None:
        def get_latest_forecasts(df: DataFrame) -> DataFrame:
            return last_n_per_key(df, ["symbol"], "batch_id", self.points)

        self.merge(batch.number, batch.forecasts(self.model), get_latest_forecasts)

    def read(self) -> DataFrame:
        return build_timeline_points(super().read())


class ForecastErrors:
    """Joins each forecast to the open price observed once its target time is reached.

    A forecast stays in the ``waiting`` state table until that bar arrives, and is then appended to
    ``settled``.
    """

    def __init__(self, spark: SparkSession, path: str, model: Forecaster) -> None:
        self.settled = BatchLog(spark, f"{path}/settled", _RESOLVED_FORECASTS)
        self.waiting = StateTable(spark, f"{path}/waiting", _PENDING_FORECASTS)
        self.model = model

    def update(self, batch: WindowBatch) -> None:
        join_keys = live_windows.WINDOW_KEY_SCHEMA.names
        due_seconds = (
            element_at("bars", -1)["epoch_seconds"] + FORECAST_OFFSET.total_seconds()
        )
        due_times = batch.windows.select(*join_keys, due_seconds.alias("due_seconds"))
        pending = (
            batch.forecasts(self.model)
            .join(due_times, join_keys)
            .select(_PENDING_FORECASTS.names)
        )
        if (previous_state := self.waiting.before(batch.number)) is not None:
            pending = pending.union(previous_state)
        bars = batch.windows.select("symbol", inline("bars"))
        evaluated = materialize(with_outcomes(materialize(pending), bars))
        self.settled.append(
            batch.number, evaluated.filter(col("observed_open").isNotNull())
        )
        self.waiting.store(
            batch.number, evaluated.filter(col("observed_open").isNull())
        )

    def read(self) -> DataFrame:
        pending = self.waiting.read().select(_ISSUED_FORECASTS.names)
        return self.settled.read().unionByName(pending, allowMissingColumns=True)


def make_window_handler(
    spark: SparkSession,
    sinks: Sequence[WindowSink],
    run: StreamRun,
    size: int = WINDOW_ROWS,
) -> BatchHandler:
    """Build a micro-batch handler that groups live bars into windows and updates ``sinks``."""
    state_table = run.state(spark, f"windows_of_{size}", live_windows.WINDOW_STATE)

    def process_batch(bars: DataFrame, batch_no: int) -> None:
        previous_state = state_table.before(batch_no)
        windows = materialize(
            live_windows.build_count_windows(bars, previous_state, size)
        )
        state = state_table.store(
            batch_no, live_windows.build_window_state(windows, previous_state, size)
        )
        batch = WindowBatch(batch_no, windows, state, size)
        map_concurrently(bars.sparkSession, lambda sink: sink.update(batch), sinks)

    return process_batch


def monitor_live_bars(
    bars: DataFrame,
    sinks: Sequence[WindowSink],
    run: StreamRun,
    size: int = WINDOW_ROWS,
) -> StreamingQuery:
    """Process a stream of live bars in windows of ``size`` rows and keep ``sinks`` up to date."""
    return run.start(bars, make_window_handler(bars.sparkSession, sinks, run, size))
