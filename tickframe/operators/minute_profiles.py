"""Summary statistics over full minute-bar histories. Quantiles use mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    count,
    count_if,
    percentile_approx,
    posexplode,
    stddev_samp,
)

from tickframe.functions.numeric import (
    all_not_null,
    nan_to_null,
    percent_change,
    percent_of,
)
from tickframe.operators.minute_indicators import with_close_lags
from tickframe.operators.skew import join_lookup
from tickframe.schemas import BAR_KEY
from tickframe.session import materialize

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def count_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count nulls per symbol and column, along with each symbol's total and complete row counts."""
    columns = list(columns or [name for name in df.columns if name not in BAR_KEY])
    counts = df.groupBy("symbol").agg(
        count("*").alias("row_count"),
        count_if(all_not_null(columns)).alias("complete_rows"),
        *[(count("*") - count(name)).alias(name) for name in columns],
    )
    return counts.unpivot(
        ["symbol", "row_count", "complete_rows"],
        columns,
        "column_name",
        "missing_count",
    ).select("symbol", "column_name", "row_count", "missing_count", "complete_rows")


def summarize_bar_returns(bars: DataFrame) -> DataFrame:
    """Compute exact moments and approximate quartiles of close-to-close percent returns."""
    closes = bars.select(*BAR_KEY, "close_price").filter(col("close_price").isNotNull())
    return_pct = percent_change(col("close_price"), col("close_price_lag_1"))
    returns = (
        with_close_lags(closes, lags=1)
        .select("symbol", return_pct.alias("change"))
        .dropna()
    )
    quartiles = percentile_approx("change", [0.25, 0.5, 0.75], SKETCH_ACCURACY)
    summary = returns.groupBy("symbol").agg(
        count("*").alias("return_count"),
        avg("change").alias("mean_return"),
        stddev_samp("change").alias("std_return"),
        F.min("change").alias("min_return"),
        *[
            quartiles[index].alias(name)
            for index, name in enumerate(("q25", "median", "q75"))
        ],
        F.max("change").alias("max_return"),
    )
    return nan_to_null(summary)


def profile_bar_spreads(bars: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute the mean relative spread and volume per spread quantile bin, including empty bins.

    The bins' upper edges are approximate; given those edges, counts and means are exact.
    """
    spread = percent_of(col("max_price") - col("min_price"), "close_price")
    spreads = bars.select("symbol", "total_volume", spread.alias("spread")).dropna(
        subset="spread"
    )
    inner_edges = percentile_approx(
        "spread", [k / num_bins for k in range(1, num_bins)], SKETCH_ACCURACY
    )
    # Sketch results depend on merge order, so materialize the edges to keep them consistent.
    edges = materialize(
        spreads.groupBy("symbol").agg(
            array_append(inner_edges, F.max("spread")).alias("edges")
        )
    )
    bin_no = sum((col("edges")[k] < col("spread")).cast("int") for k in range(num_bins))
    non_empty_bins = (
        join_lookup(spreads, edges, ["symbol"])
        .groupBy("symbol", bin_no.alias("spread_bin"))
        .agg(
            count("*").alias("bar_count"),
            avg("spread").alias("mean_spread_pct"),
            avg("total_volume").alias("mean_volume"),
        )
    )
    all_bins = edges.select(
        "symbol", posexplode("edges").alias("spread_bin", "upper_edge")
    )
    profile = all_bins.join(non_empty_bins, ["symbol", "spread_bin"], "left")
    return nan_to_null(profile).fillna({"bar_count": 0})
