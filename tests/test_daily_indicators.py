"""Test recursive daily indicators against reference implementations, and the feature table
against its component queries."""

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_same_rows, apply_per_symbol
from tickframe.plans import daily

DAY_KEY = ["symbol", "bar_date"]


def test_adjusted_emas(result, stated):
    def compute_emas(bars):
        spans = (5, 10, 20, 50, 100, 200)
        emas = {
            f"ema_{n}": bars.close_price.ewm(span=n, ignore_na=True).mean()
            for n in spans
        }
        return bars[[*DAY_KEY, "close_price"]].assign(**emas)

    expected = apply_per_symbol(stated("daily_bars"), "bar_date", compute_emas)
    assert_same_rows(result(daily.daily_adjusted_emas), expected, DAY_KEY)


def test_kama(result, stated):
    def compute_kama(bars):
        closes = bars.close_price.dropna()
        x = closes.to_numpy()
        kama = closes.to_numpy().copy()
        for t in range(10, len(x)):
            volatility = np.abs(np.diff(x[t - 10 : t + 1])).sum()
            efficiency_ratio = abs(x[t] - x[t - 10]) / volatility if volatility else 0
            smoothing_constant = (efficiency_ratio * (2 / 3 - 2 / 31) + 2 / 31) ** 2
            kama[t] = kama[t - 1] + smoothing_constant * (x[t] - kama[t - 1])
        return bars[DAY_KEY].assign(
            kama=pd.Series(kama, closes.index).reindex(bars.index).ffill()
        )

    assert_same_rows(
        result(daily.daily_kama),
        apply_per_symbol(stated("daily_bars"), "bar_date", compute_kama),
        DAY_KEY,
    )


@pytest.mark.parametrize(
    "part",
    [
        daily.daily_bars,
        daily.daily_momentum,
        daily.daily_adjusted_emas,
        daily.daily_kama,
        daily.daily_volume_indicators,
        daily.daily_calendar,
        daily.daily_adx,
    ],
    ids=lambda query: query.__name__,
)
def test_feature_table_matches_component_queries(result, part):
    features = result(daily.daily_features)
    expected = result(part)
    common_columns = expected.columns.intersection(features.columns)
    assert len(common_columns) > len(DAY_KEY)
    assert_same_rows(features, expected[common_columns], DAY_KEY)
