"""The command line: one subcommand per job. Locations are paths or URIs that Spark can reach."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickframe import schemas
from tickframe.forecast import scoring, validation
from tickframe.forecast.datasets import TRAINING_CUTOFF, build_training_set
from tickframe.forecast.model import Boosting, load_model
from tickframe.jobs import bar_import, batch_path, feature_tables, loader, reports
from tickframe.jobs.json_export import convert_json_dumps
from tickframe.jobs.training import search_and_train, train_forecaster
from tickframe.jobs.warehouse import BarTable, TickTable, Warehouse
from tickframe.operators import daily_indicators, feed, resample
from tickframe.operators.bars import ANALYSIS_RANGE, TimeRange
from tickframe.operators.live_windows import WINDOW_ROWS
from tickframe.session import create_local_df, own_session
from tickframe.sources.collector_files import (
    read_json_dumps,
    stream_live_bars,
    stream_messages,
)
from tickframe.sources.dataset import read_parquet
from tickframe.sources.listing import BatchLimit
from tickframe.sources.tables import BatchLog, Snapshot, export_table
from tickframe.sources.tick_store import LOAD_LIMIT, TickStore
from tickframe.sources.versioned import is_versioned
from tickframe.streaming import collector, loading, monitor
from tickframe.streaming.runner import StreamRun

logger = logging.getLogger(__name__)

Job = Callable[[SparkSession, Namespace], None]

_PATH_OPTIONS = {
    "store": "folder into which tick files are delivered",
    "ticks": "tick table",
    "bars": "minute-bar table",
    "ledger": "table of loaded files",
    "indicators": "indicator table",
    "scaler": "table for the means and deviations",
    "model": "model folder",
    "requests": "Parquet table of forecast requests",
    "messages": "folder of Parquet files with feed messages",
    "live-bars": "folder of the collector's CSV bars",
    "dumps": "folder of the collector's JSON dumps",
    "checkpoint": "folder in which the stream keeps its progress",
    "output": "folder for the results",
}
_FEED_TABLES = {
    "trades": (collector.log_trades, BatchLog, feed.FEED_TRADES),
    "samples": (collector.log_hourly_samples, BatchLog, feed.TRADE_SAMPLES),
    "latest": (collector.track_latest_trades, Snapshot, feed.LATEST_TRADES),
    "opening": (collector.track_opening_prices, Snapshot, feed.OPENING_PRICES),
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run the job that the arguments name."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickframe").setLevel(logging.INFO)
    with (
        nullcontext(spark) if spark else own_session(f"tickframe {options.command}")
    ) as session:
        options.job(session, options)


def adopt(spark: SparkSession, options: Namespace) -> None:
    """Start the loader's tables from Parquet exports of existing ticks, bars and ledger."""
    exports = zip(options.exports, (schemas.TICKS, schemas.MINUTE_BARS, schemas.LEDGER))
    _build_warehouse(spark, options).adopt(
        *[read_parquet(spark, *export) for export in exports]
    )


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Load the tick files that the ledger lacks and update the minute bars."""
    verdicts = loader.ingest_new_files(
        _build_store(spark, options), _build_warehouse(spark, options)
    )
    if options.verdicts:
        export_table(verdicts, options.verdicts)


def watch(spark: SparkSession, options: Namespace) -> None:
    """Load tick files as they arrive."""
    store = _build_store(spark, options)
    warehouse = _build_warehouse(spark, options)
    loading.watch_tick_files(
        store, warehouse, _build_stream_run(options)
    ).awaitTermination()


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Append listed history files to the tick table."""
    table = TickTable(spark, options.ticks)
    verdicts = loader.backfill(_build_store(spark, options), options.files, table)
    if options.verdicts:
        export_table(verdicts, options.verdicts)


def backfill_bars(spark: SparkSession, options: Namespace) -> None:
    """Append listed history files to the tick table and fold them into the minute bars."""
    store = _build_store(spark, options)
    warehouse = _build_warehouse(spark, options)
    verdicts = loader.backfill_bars(store, options.files, warehouse)
    if options.verdicts:
        export_table(verdicts, options.verdicts)


def maintain(spark: SparkSession, options: Namespace) -> None:
    """Compact the loader's tables, lay the ticks out by date and refresh the statistics."""
    warehouse = _build_warehouse(spark, options)
    for path in warehouse.maintain():
        logger.info(
            "Superseded, and free for the next change or for deletion: %s", path
        )
    if options.holdings:
        export_table(warehouse.holdings(), options.holdings)


def files_to_forecast(spark: SparkSession, options: Namespace) -> None:
    """Load new tick files, update bars and indicators, retrain and forecast every symbol."""
    tables = (
        _build_store(spark, options),
        _build_warehouse(spark, options),
        options.indicators,
    )
    outlook = batch_path.run_forecast_pipeline(
        *tables, options.model, _build_boosting_params(options)
    )
    export_table(outlook, options.output)


def indicators(spark: SparkSession, options: Namespace) -> None:
    """Create the indicator table, or bring it up to date with the minute bars."""
    bars = _read_bars(spark, options)
    period = options.partition_by
    if options.rebuild:
        feature_tables.build_indicator_table(bars, options.indicators, period=period)
    else:
        feature_tables.refresh_indicator_table(bars, options.indicators, period=period)


def ml_ready(spark: SparkSession, options: Namespace) -> None:
    """Store the complete indicator rows, standardised per symbol."""
    feature_tables.build_ml_ready_table(
        _read_indicators(spark, options), options.output, options.scaler
    )


def daily_features(spark: SparkSession, options: Namespace) -> None:
    """Store daily bars with all daily indicators."""
    bars = TimeRange(options.start, options.end).select(_read_bars(spark, options))
    export_table(
        daily_indicators.daily_features(resample.daily_bars(bars)), options.output
    )


def report(spark: SparkSession, options: Namespace) -> None:
    """Write the tables of one analysis of daily bars."""
    bars = _read_bars(spark, options)
    time_range = TimeRange(options.start, options.end)
    match options.analysis:
        case "distribution":
            reports.write_distribution_report(bars, options.output, time_range)
        case "seasonality":
            dates = [(day,) for day in options.events]
            events = create_local_df(
                spark, dates, schemas.struct_of(event_date=schemas.DATE)
            )
            reports.write_seasonality_report(bars, events, options.output, time_range)
        case "correlation":
            reports.write_correlation_report(bars, options.output, time_range)
        case "volatility":
            reports.write_volatility_report(bars, options.output, time_range)


def train(spark: SparkSession, options: Namespace) -> None:
    """Train, evaluate and save the forecaster."""
    settings = _build_boosting_params(options)
    train_forecaster(
        spark,
        options.indicators,
        options.model,
        options.cutoff,
        options.validate,
        settings,
    )


def tune(spark: SparkSession, options: Namespace) -> None:
    """Score random settings of the forecaster on time folds."""
    rows = build_training_set(_read_indicators(spark, options), options.cutoff)
    export_table(
        validation.tune(rows, validation.sample_trials(options.trials)), options.output
    )


def search(spark: SparkSession, options: Namespace) -> None:
    """Search the forecaster's settings, then train, evaluate and save it with the best."""
    trials = validation.sample_trials(options.trials)
    search_and_train(spark, options.indicators, options.model, trials, options.cutoff)


def score(spark: SparkSession, options: Namespace) -> None:
    """Validate forecast requests and score the good ones."""
    requests = read_parquet(spark, options.requests, schemas.FORECAST_REQUESTS)
    export_table(
        scoring.score_requests(requests, load_model(spark, options.model)),
        options.output,
    )


def forecast(spark: SparkSession, options: Namespace) -> None:
    """Forecast from each symbol's latest indicator row."""
    latest = scoring.forecast_latest(
        _read_indicators(spark, options), load_model(spark, options.model)
    )
    export_table(latest, options.output)


def collect(spark: SparkSession, options: Namespace) -> None:
    """Turn the live feed into CSV bars of 60 elapsed seconds and keep the latest trades."""
    job = collector.LiveCollector(spark, options.output, options.zone)
    job.start(
        stream_messages(spark, options.messages), _build_stream_run(options)
    ).awaitTermination()


def feed_bars(spark: SparkSession, options: Namespace) -> None:
    """Turn the live feed into full minute bars by trade time."""
    job = collector.MinuteBarBuilder(spark, options.output)
    job.start(
        stream_messages(spark, options.messages), _build_stream_run(options)
    ).awaitTermination()


def track_feed(spark: SparkSession, options: Namespace) -> None:
    """Keep a table of the feed's trades, hourly samples, latest trades or opening prices."""
    start, table_kind, schema = _FEED_TABLES[options.table]
    table = table_kind(spark, options.output, schema)
    start(
        stream_messages(spark, options.messages), table, _build_stream_run(options)
    ).awaitTermination()


def monitor_bars(spark: SparkSession, options: Namespace) -> None:
    """Keep features, progress and, given a model, forecasts for every 50 live bars."""
    sinks: list[monitor.WindowSink] = [
        monitor.WindowBarLog(spark, f"{options.output}/windows"),
        monitor.FeatureLog(spark, f"{options.output}/features"),
        monitor.LatestFeatures(spark, f"{options.output}/latest_features"),
        monitor.ProgressTable(spark, f"{options.output}/progress"),
    ]
    if options.model:
        model = load_model(spark, options.model)
        sinks.append(monitor.ForecastLog(spark, f"{options.output}/forecasts", model))
        sinks.append(
            monitor.ForecastTimeline(spark, f"{options.output}/timeline", model)
        )
        sinks.append(monitor.ForecastErrors(spark, f"{options.output}/errors", model))
    bars = stream_live_bars(spark, options.live_bars, options.symbol)
    monitor.monitor_live_bars(
        bars, sinks, _build_stream_run(options), options.window
    ).awaitTermination()


def convert_json(spark: SparkSession, options: Namespace) -> None:
    """Convert JSON dumps to CSV files."""
    convert_json_dumps(read_json_dumps(spark, options.dumps), options.output)


def import_bars(spark: SparkSession, options: Namespace) -> None:
    """Load CSV bar files of one symbol each into a table, by the names in their headers."""
    table = bar_import.imported_bars_table(spark, options.output)
    refused = bar_import.import_bar_files(options.live_bars, table, options.symbol)
    if options.refused:
        export_table(refused, options.refused)


def _build_store(spark: SparkSession, options: Namespace) -> TickStore:
    limit = BatchLimit(options.batch_files, options.batch_bytes)
    return TickStore(spark, options.store, options.prefix, limit=limit)


def _build_boosting_params(options: Namespace) -> Boosting:
    return Boosting(
        options.trees, options.learning_rate, options.depth, options.subsample
    )


def _build_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(
        spark, options.ticks, options.bars, options.ledger, options.partition_by
    )


def _read_bars(spark: SparkSession, options: Namespace) -> DataFrame:
    if is_versioned(spark, options.bars):
        return BarTable(spark, options.bars).read().select(schemas.MINUTE_BARS.names)
    return read_parquet(spark, options.bars, schemas.MINUTE_BARS)


def _read_indicators(spark: SparkSession, options: Namespace) -> DataFrame:
    if is_versioned(spark, options.indicators):
        return feature_tables.indicator_table(spark, options.indicators).read()
    return read_parquet(spark, options.indicators, schemas.INDICATOR_TABLE)


def _build_stream_run(options: Namespace) -> StreamRun:
    return StreamRun(options.checkpoint, None if options.once else options.interval)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tickframe", description="Market-data jobs on Spark.")
    commands = parser.add_subparsers(dest="command", metavar="job", required=True)

    def add(job: Job, *locations: str) -> ArgumentParser:
        name = job.__name__.replace("_", "-")
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for location in locations:
            command.add_argument(
                f"--{location}", required=True, help=_PATH_OPTIONS[location]
            )
        if "store" in locations:
            command.add_argument(
                "--prefix", default="", help="see only the paths that begin so"
            )
            for name, most in (
                ("files", LOAD_LIMIT.files),
                ("bytes", LOAD_LIMIT.size_bytes),
            ):
                hint = f"the most {name} that make one load"
                command.add_argument(
                    f"--batch-{name}", type=int, default=most, help=hint
                )
        if "ledger" in locations or job is indicators:
            command.add_argument(
                "--partition-by",
                choices=["month", "day"],
                default="month",
                help="the folders of a new table of bars or indicators",
            )
        if "checkpoint" in locations:
            command.add_argument(
                "--interval", default="60 seconds", help="time between batches"
            )
            command.add_argument(
                "--once", action="store_true", help="stop after the present input"
            )
        return command

    adopting = add(adopt, "ticks", "bars", "ledger")
    adopting.add_argument(
        "exports", nargs=3, help="the exported ticks, bars and ledger, in turn"
    )
    ingesting = add(ingest, "store", "ticks", "bars", "ledger")
    add(watch, "store", "ticks", "bars", "ledger", "checkpoint")
    tick_backfill = add(backfill, "store", "ticks")
    bar_backfill = add(backfill_bars, "store", "ticks", "bars", "ledger")
    for command in (tick_backfill, bar_backfill):
        command.add_argument(
            "files", nargs="+", help="paths inside the store, in loading order"
        )
    for command in (ingesting, tick_backfill, bar_backfill):
        command.add_argument("--verdicts", help="table for the status of every file")
    upkeep = add(maintain, "ticks", "bars", "ledger")
    upkeep.add_argument(
        "--holdings", help="table for what each table holds per symbol and day"
    )

    building = add(indicators, "bars", "indicators")
    building.add_argument("--rebuild", action="store_true", help="recompute all rows")
    add(ml_ready, "indicators", "output", "scaler")

    resampling = add(daily_features, "bars", "output")
    reporting = add(report, "bars", "output")
    for command in (resampling, reporting):
        command.add_argument(
            "--start", type=datetime.fromisoformat, default=ANALYSIS_RANGE.start
        )
        command.add_argument(
            "--end", type=datetime.fromisoformat, default=ANALYSIS_RANGE.end
        )
    analyses = ["distribution", "seasonality", "correlation", "volatility"]
    reporting.add_argument("analysis", choices=analyses)
    reporting.add_argument("--events", type=date.fromisoformat, nargs="*", default=[])

    training = add(train, "indicators", "model")
    tuning = add(tune, "indicators", "output")
    searching = add(search, "indicators", "model")
    for command in (training, tuning, searching):
        command.add_argument(
            "--cutoff", type=datetime.fromisoformat, default=TRAINING_CUTOFF
        )
    training.add_argument(
        "--validate", action="store_true", help="also run ten time folds"
    )
    tables = ("ticks", "bars", "ledger", "indicators")
    whole = add(files_to_forecast, "store", *tables, "model", "output")
    for command in (training, whole):
        command.add_argument("--trees", type=int, default=Boosting.tree_count)
        command.add_argument(
            "--learning-rate", type=float, default=Boosting.learning_rate
        )
        command.add_argument("--depth", type=int, default=Boosting.max_depth)
        command.add_argument("--subsample", type=float, default=Boosting.subsample)
    for command in (tuning, searching):
        command.add_argument("--trials", type=int, default=10)
    add(score, "requests", "model", "output")
    add(forecast, "indicators", "model", "output")

    collecting = add(collect, "messages", "output", "checkpoint")
    collecting.add_argument(
        "--zone", default="UTC", help="time zone of the readable times"
    )
    add(feed_bars, "messages", "output", "checkpoint")
    tracking = add(track_feed, "messages", "output", "checkpoint")
    tracking.add_argument("table", choices=_FEED_TABLES)
    monitoring = add(monitor_bars, "live-bars", "output", "checkpoint")
    monitoring.add_argument("--model", help=_PATH_OPTIONS["model"])
    monitoring.add_argument(
        "--window", type=int, default=WINDOW_ROWS, help="bars per window"
    )
    monitoring.add_argument(
        "--symbol", help="the symbol of files that have no such column"
    )
    add(convert_json, "dumps", "output")
    importing = add(import_bars, "live-bars", "output")
    importing.add_argument(
        "--symbol", help="the files' symbol; by default their folders' names"
    )
    importing.add_argument("--refused", help="table for the files of other kinds")
    return parser
