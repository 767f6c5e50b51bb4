"""Reference implementations of logic that SQL cannot express, favouring readability over speed."""

import numpy as np
import pandas as pd


def ema(values, span):
    return values.ewm(span=span, adjust=False, ignore_na=True).mean()


def trailing(values, window, agg_func):
    values = values.to_numpy(float)
    ends = range(1, len(values) + 1)
    return pd.Series(
        [agg_func(values[n - window : n]) if n >= window else np.nan for n in ends]
    )


def sample_deviation(values):
    return values.std(ddof=1)


def minute_indicators(bars):
    """Add lag and indicator columns to one symbol's sorted bars."""
    close = bars.close_price.astype(float)
    delta = close.diff().fillna(0)
    sma = trailing(close, 50, np.mean)
    band_offset = 2 * trailing(close, 50, sample_deviation)
    macd = ema(close, 60) - ema(close, 130)
    signal = ema(macd.where(close.notna()), 45)
    return bars.assign(
        **{f"close_price_lag_{lag}": close.shift(lag) for lag in range(1, 6)},
        sma_50=sma,
        ema_50=ema(close, 50),
        bb_middle=sma,
        bb_upper=sma + band_offset,
        bb_lower=sma - band_offset,
        rsi=100
        * trailing(delta.clip(lower=0), 70, np.sum)
        / trailing(delta.abs(), 70, np.sum),
        macd=macd,
        macd_signal=signal,
        macd_histogram=macd - signal,
        volatility_7h=trailing(close, 420, sample_deviation),
        volatility_30h=trailing(close, 1800, sample_deviation),
    )


def z_scores(df, train_df):
    std = train_df.std(ddof=0)
    return (df - train_df.mean()) / std.mask(std < 1e-9, 1)


def least_squares(regressors, response):
    """Return the OLS coefficients (intercept first), residual sum of squares and design matrix."""
    design = np.column_stack([np.ones(len(response)), *regressors])
    augmented = np.column_stack([design, response])
    norms = np.linalg.norm(augmented, axis=0)
    if (
        np.linalg.matrix_rank(augmented / np.where(norms > 0, norms, 1))
        < augmented.shape[1]
    ):
        raise np.linalg.LinAlgError("singular or perfect")
    coefficients = np.linalg.lstsq(design, response)[0]
    return coefficients, np.sum((response - design @ coefficients) ** 2), design


def classify_files(files, existing_keys=()):
    """Return the load status of each (path, keys), in order. A None key marks an invalid line."""
    seen_keys, statuses = set(existing_keys), {}
    for path, keys in files:
        if None in keys:
            statuses[path] = "malformed"
        elif len(set(keys)) < len(keys) or seen_keys & set(keys):
            statuses[path] = "repeated_id"
        else:
            statuses[path] = "loaded"
            seen_keys.update(keys)
    return statuses
