"""Lags and technical indicators of minute bars, computed block by block."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    bit_xor,
    col,
    count,
    lag,
    pmod,
    xxhash64,
)

from tickframe.functions.calendar import time_features
from tickframe.functions.clock import MINUTES_PER_DAY
from tickframe.functions.frames import trailing_stddev, trailing_mean
from tickframe.kernels.moving import trailing_moments
from tickframe.kernels.smoothing import ema, macd
from tickframe.operators.blocks import (
    BLOCK_KEY,
    BLOCK_ROWS,
    Overlap,
    block_window,
    drop_overlap,
    split_series,
)
from tickframe.operators.grouped import extend_groups
from tickframe.operators.skew import join_lookup, repartition_by_keys
from tickframe.schemas import (
    BAR_KEY,
    BAR_MEASURES,
    CLOSE_LAGS,
    INDICATOR_TABLE,
    MINUTE_INDICATORS,
    lag_columns,
)
from tickframe.session import materialize

# Periods of the minute indicators, in bars.
BAND_ROWS = 50
BAND_DEVIATIONS = 2
EMA_SPAN = 50
RSI_ROWS = 70
MACD_SPANS = (60, 130, 45)
VOLATILITY_ROWS = {"volatility_7h": 420, "volatility_30h": 1800}

# History older than this many closes has a total weight below 1e-24 in the slowest EMA, far beyond
# double precision. A block with this warm-up therefore matches a full-history computation.
_EMA_WARM_UP_ROWS = math.ceil(math.log(1e-24) / math.log(1 - 2 / (max(MACD_SPANS) + 1)))
_WARM_UP = Overlap(
    rows_before=max(VOLATILITY_ROWS.values()) - 1, closes_before=_EMA_WARM_UP_ROWS
)
_WARM_UP_LOOKBACK_DAYS = 30
_MAX_PUSHDOWN_SYMBOLS = 1000
_PRICE_COLUMNS = ("open_price", "close_price", "max_price", "min_price")


def with_time_features(bars: DataFrame) -> DataFrame:
    """Add ``bar_time``, ``hour``, ``day_of_week`` (Sunday = 0) and ``month``."""
    return bars.withColumns(time_features(col("timestamp_min")))


def with_close_lags(
    bars: DataFrame, lags: int = CLOSE_LAGS, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add lagged close prices per symbol: ``close_price_lag_1`` to ``close_price_lag_<lags>``."""
    blocks = split_series(bars, Overlap(rows_before=lags), block_rows=block_rows)
    lagged_closes = {
        name: lag("close_price", k).over(block_window())
        for name, k in lag_columns(lags)
    }
    return drop_overlap(blocks.withColumns(lagged_closes))


def with_bollinger_bands(
    bars: DataFrame,
    length: int = BAND_ROWS,
    num_stddevs: float = BAND_DEVIATIONS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add Bollinger bands of the close: ``bb_middle`` (the SMA), ``bb_upper`` and ``bb_lower``."""
    blocks = split_series(bars, Overlap(rows_before=length - 1), block_rows=block_rows)
    middle = trailing_mean(col("close_price"), block_window(), length)
    width = num_stddevs * trailing_stddev(col("close_price"), block_window(), length)
    bands = {
        "bb_middle": middle,
        "bb_upper": middle + width,
        "bb_lower": middle - width,
    }
    return drop_overlap(repartition_by_keys(blocks, *BLOCK_KEY).withColumns(bands))


def with_indicators(
    bars: DataFrame,
    start: Column | None = None,
    lags: int = 0,
    block_rows: int = BLOCK_ROWS,
    names: Sequence[str] = tuple(MINUTE_INDICATORS.names),
    tasks: int | None = None,
) -> DataFrame:
    """Add the requested ``schemas.MINUTE_INDICATORS`` of the close price and, optionally, its lags.

    If ``start`` is given, each symbol's output begins on the first day with a row matching that
    predicate; the values still reflect the earlier history. ``tasks`` sets the number of
    partitions.
    """

    def compute_indicators(close: np.ndarray) -> dict[str, np.ndarray]:
        lagged_closes = {
            name: np.append([np.nan] * k, close)[:-k] for name, k in lag_columns(lags)
        }
        results = lagged_closes | _compute_averages_and_bands(close)
        return (
            results
            if results.keys() >= set(names)
            else results | _compute_momentum_and_volatility(close)
        )

    blocks = split_series(bars, _WARM_UP, start, block_rows)
    if tasks is not None:
        blocks = blocks.repartition(tasks, *BLOCK_KEY)
    outputs = [*dict(lag_columns(lags)), *names]
    return drop_overlap(
        extend_groups(
            blocks,
            BLOCK_KEY,
            "timestamp_min",
            ["close_price"],
            compute_indicators,
            outputs,
        )
    )


def build_indicator_rows(
    bars: DataFrame,
    start: Column | None = None,
    block_rows: int = BLOCK_ROWS,
    tasks: int | None = None,
) -> DataFrame:
    """Build indicator table rows by enriching bars with time features, lags and indicators."""
    enriched = with_indicators(bars, start, CLOSE_LAGS, block_rows, tasks=tasks)
    return with_time_features(enriched).select(INDICATOR_TABLE.names)


def compute_latest_indicators(
    bars: DataFrame, minutes: DataFrame | None = None
) -> DataFrame:
    """Compute one indicator row per symbol, at its ``wanted_min`` in ``minutes``.

    The target defaults to the symbol's last minute. Only the target day and its warm-up rows are
    shuffled and computed.
    """
    bars_with_target = join_lookup(
        bars, _get_last_minutes(bars) if minutes is None else minutes, ["symbol"]
    )
    is_target = col("timestamp_min") == col("wanted_min")
    history = bars_with_target.filter(col("timestamp_min") <= col("wanted_min"))
    enriched = with_indicators(history, is_target, CLOSE_LAGS).filter(is_target)
    return with_time_features(enriched).select(INDICATOR_TABLE.names)


def find_last_minutes_with_bands(bars: DataFrame) -> DataFrame:
    """Find each symbol's last minute (``wanted_min``) with all OHLC prices and Bollinger bands.

    This is nearly always on the last day with complete prices, so that day is searched first. The
    full history is searched only for symbols with no match there.
    """
    has_prices = array_size(array_compact(array(*_PRICE_COLUMNS))) == len(
        _PRICE_COLUMNS
    )
    close_count = count("close_price").over(
        block_window().rowsBetween(1 - BAND_ROWS, 0)
    )

    def find_last_valid_minutes(df: DataFrame, start: Column | None) -> DataFrame:
        blocks = split_series(df, Overlap(rows_before=BAND_ROWS - 1), start)
        bars_with_counts = drop_overlap(blocks.withColumn("closes", close_count))
        return _get_last_minutes(
            bars_with_counts.filter(has_prices & (col("closes") == BAND_ROWS))
        )

    prices = bars.select(*BAR_KEY, *_PRICE_COLUMNS)
    candidates = materialize(_get_last_minutes(prices.filter(has_prices)))
    is_candidate = col("timestamp_min") == col("wanted_min")
    matches = materialize(
        find_last_valid_minutes(
            join_lookup(prices, candidates, ["symbol"]), is_candidate
        )
    )
    unmatched_symbols = candidates.select("symbol").join(matches, "symbol", "left_anti")
    return matches.union(
        find_last_valid_minutes(
            join_lookup(prices, unmatched_symbols, ["symbol"]), None
        )
    )


def select_bars_with_warm_up(bars: DataFrame, changes: DataFrame) -> DataFrame:
    """Select each symbol's bars from ``changed_from`` onward, plus the warm-up bars they require.

    A symbol with a full warm-up in the lookback period before the earliest change needs no older
    bars, and that bound is pushed down to the scan. Older bars are read only for the other symbols.
    """
    minute = col("timestamp_min")
    (lookback_start,) = changes.agg(
        F.min("changed_from") - _WARM_UP_LOOKBACK_DAYS * MINUTES_PER_DAY
    ).first()
    recent_bars = _join_on_symbol(bars.filter(minute >= lookback_start), changes)
    warm_up_groups = recent_bars.filter(minute < col("changed_from")).groupBy("symbol")
    warmed_up = warm_up_groups.agg(count("close_price").alias("closes")).filter(
        col("closes") >= _EMA_WARM_UP_ROWS
    )
    full_scan_symbols = changes.join(warmed_up, "symbol", "left_anti")
    return recent_bars.union(
        _join_on_symbol(
            bars.filter(minute < lookback_start), materialize(full_scan_symbols)
        )
    )


def get_first_changed_days(bars: DataFrame) -> DataFrame:
    """Return ``changed_from`` per symbol: the first minute of its earliest day in ``bars``."""
    day_start = col("timestamp_min") - pmod("timestamp_min", MINUTES_PER_DAY)
    return bars.groupBy("symbol").agg(F.min(day_start).alias("changed_from"))


def find_first_differing_days(bars: DataFrame, previous_bars: DataFrame) -> DataFrame:
    """Return ``changed_from`` per symbol: the first minute of the earliest day the tables differ.

    Days are compared by a checksum of their bars, so neither table is shuffled in full.
    """
    # xxhash64 skips nulls, so include the null mask in the hash.
    measures = [col(name) for name in BAR_MEASURES.names]
    checksum = xxhash64(
        "timestamp_min", *measures, *[value.isNull() for value in measures]
    )
    day_start = col("timestamp_min") - pmod("timestamp_min", MINUTES_PER_DAY)
    columns = ["symbol", day_start.alias("day_start"), checksum.alias("checksum")]
    return (
        bars.select(columns)
        .unionByName(previous_bars.select(columns))
        .groupBy("symbol", "day_start")
        .agg(bit_xor("checksum").alias("difference"))
        .filter(col("difference") != 0)
        .groupBy("symbol")
        .agg(F.min("day_start").alias("changed_from"))
    )


def _get_last_minutes(bars: DataFrame) -> DataFrame:
    return bars.groupBy("symbol").agg(F.max("timestamp_min").alias("wanted_min"))


def _join_on_symbol(bars: DataFrame, lookup: DataFrame) -> DataFrame:
    """Inner join on symbol, pushing a symbol filter down to the scan when the lookup is small."""
    symbols = [
        symbol for (symbol,) in lookup.select("symbol").take(_MAX_PUSHDOWN_SYMBOLS + 1)
    ]
    if len(symbols) <= _MAX_PUSHDOWN_SYMBOLS:
        bars = bars.filter(col("symbol").isin(symbols))
    return join_lookup(bars, lookup, ["symbol"])


def _compute_averages_and_bands(close: np.ndarray) -> dict[str, np.ndarray]:
    """Compute the moving averages and Bollinger bands for one block.

    EMAs are recursive, so Spark window functions cannot express them. Rolling statistics are
    computed in the same pass because Spark would re-aggregate the whole frame for every row.
    """
    mean, stddev = trailing_moments(close, BAND_ROWS)
    return {
        "sma_50": mean,
        "ema_50": ema(close, EMA_SPAN),
        "bb_middle": mean,
        "bb_upper": mean + BAND_DEVIATIONS * stddev,
        "bb_lower": mean - BAND_DEVIATIONS * stddev,
    }


def _compute_momentum_and_volatility(close: np.ndarray) -> dict[str, np.ndarray]:
    macd_line, signal = macd(close, *MACD_SPANS)
    price_changes = np.nan_to_num(np.diff(close, prepend=np.nan))
    avg_gain, _ = trailing_moments(np.maximum(price_changes, 0), RSI_ROWS)
    avg_loss, _ = trailing_moments(np.maximum(-price_changes, 0), RSI_ROWS)
    return {
        "rsi": 100 * (avg_gain / (avg_gain + avg_loss)),
        "macd": macd_line,
        "macd_signal": signal,
        "macd_histogram": macd_line - signal,
        **{
            name: trailing_moments(close, period)[1]
            for name, period in VOLATILITY_ROWS.items()
        },
    }
