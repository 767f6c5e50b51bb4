"""Tests that boosting matches a reference implementation and is unaffected by shared passes."""

import pickle
import random
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import RDD
from pyspark.sql.functions import col, explode, lit, when, xxhash64

from tests.support import setting
from tickframe.forecast import boosting, histograms
from tickframe.forecast.boosting import fit_forecaster, fit_forecasters
from tickframe.forecast.datasets import FEATURES
from tickframe.forecast.model import Boosting, load_model, save_model
from tickframe.session import materialize

SHORT = Boosting(tree_count=6, learning_rate=0.3)


@pytest.fixture(scope="module")
def table():
    rng, n_rows = np.random.default_rng(3), 1500
    table = pd.DataFrame(rng.integers(1, 9, (n_rows, 5)), columns=FEATURES, dtype=float)
    table["target"] = (
        table.ema_50 * table.open_price + table.min_price + rng.normal(size=n_rows)
    )
    return table.assign(symbol="A", timestamp_min=table.index, row_no=table.index + 1)


@pytest.fixture(scope="module")
def rows(spark, table):
    return materialize(spark.createDataFrame(table))


@pytest.fixture(scope="module")
def short_model(rows):
    return fit_forecaster(rows, SHORT)


@pytest.fixture
def passes(monkeypatch):
    """Record the work submitted to each training pass."""
    recorded_work = []
    original_run_pass = boosting._run_pass

    def spy_run_pass(blocks, work, fit_count):
        recorded_work.append(work)
        return original_run_pass(blocks, work, fit_count)

    monkeypatch.setattr(boosting, "_run_pass", spy_run_pass)
    return recorded_work


def feature_matrix(table):
    return table[list(FEATURES)].to_numpy().T


def reference_tree_predictions(features, residuals, is_sampled, depth):
    """Fit a tree to the sampled rows by exhaustive split search and return each row's leaf mean."""
    best_split, min_error = None, np.inf
    for column in features[::-1] if depth else ():
        for threshold in np.unique(column[is_sampled])[:-1]:
            sides = (
                residuals[is_sampled & (column <= threshold)],
                residuals[is_sampled & (column > threshold)],
            )
            if (error := sum(side.var() * len(side) for side in sides)) < min_error:
                best_split, min_error = column <= threshold, error
    predictions = np.full(len(residuals), residuals[is_sampled].mean())
    for side in () if best_split is None else (best_split, ~best_split):
        predictions[side] = reference_tree_predictions(
            features[:, side], residuals[side], is_sampled[side], depth - 1
        )
    return predictions


def assert_same_model(actual, expected):
    assert actual.scaler == expected.scaler and actual.gains == expected.gains
    assert np.array_equal(actual.trees, expected.trees)


def test_sequential_trees_match_reference_boosting(rows, table):
    hashes = np.array(
        rows.orderBy("row_no").select(xxhash64("symbol", "timestamp_min")).collect()
    )
    features = feature_matrix(table)
    targets = table.target.to_numpy()
    expected = np.full(len(table), targets.mean())
    salt_rng = random.Random(SHORT.seed)
    for _ in range(SHORT.tree_count):
        uniforms = (
            hashes.ravel().view(np.uint64)
            * np.uint64(salt_rng.getrandbits(64) | 1)
            / 2**64
        )
        is_sampled = (uniforms < SHORT.subsample) & (table.row_no % 10 != 0).to_numpy()
        assert is_sampled.mean() == pytest.approx(0.85 * 0.9, abs=0.03)
        expected += SHORT.learning_rate * reference_tree_predictions(
            features, targets - expected, is_sampled, 3
        )
    model = fit_forecaster(rows, replace(SHORT, head_start=SHORT.max_depth))
    np.testing.assert_allclose(model.predict(features), expected, atol=1e-6)


def test_pipelined_trees_take_one_pass_each_with_comparable_rmse(rows, table, passes):
    def fit_and_compute_rmse(params):
        predictions = fit_forecaster(rows, params).predict(feature_matrix(table))
        return np.sqrt(((predictions - table.target) ** 2).mean())

    params = Boosting(tree_count=24, learning_rate=0.1)
    pipelined_rmse = fit_and_compute_rmse(params)
    assert len(passes) == 24 + 2
    assert pipelined_rmse == pytest.approx(
        fit_and_compute_rmse(replace(params, head_start=3)), rel=0.03
    )


def test_models_sharing_passes_match_models_fitted_separately(
    spark, rows, short_model, passes, monkeypatch
):
    deep_params = Boosting(tree_count=3, learning_rate=0.1, max_depth=5, subsample=0.7)
    subset_df = rows.where("row_no < 700")
    folds_df = subset_df.withColumn("fold_no", lit(0)).union(
        rows.withColumn("fold_no", lit(4))
    )
    # Force many tasks with many blocks each, so histograms are aggregated in two stages.
    with monkeypatch.context() as patch:
        patch.setattr(boosting, "_MOST_TASK_LOAD", 250)
        with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "50"):
            models_by_fold = fit_forecasters(folds_df, [deep_params, SHORT])
    assert len(passes) == SHORT.tree_count + 2
    assert_same_model(models_by_fold[4][1], short_model)
    assert_same_model(models_by_fold[0][0], fit_forecaster(subset_df, deep_params))


def test_blocks_span_arrow_batches(spark, rows, short_model, monkeypatch):
    block_counts = []
    original_run_pass = boosting._run_pass

    def spy_run_pass(blocks, *args):
        block_counts.append(blocks.count())
        return original_run_pass(blocks, *args)

    monkeypatch.setattr(boosting, "_run_pass", spy_run_pass)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "50"):
        assert_same_model(fit_forecaster(rows, SHORT), short_model)
    assert set(block_counts) == {1}

    fold_ids = np.repeat([0, 1, 4], [75_000, 3, 40_000])
    batches = pa.table(
        {"fold_no": fold_ids, "no": np.arange(len(fold_ids))}
    ).to_batches(10_000)
    chunks = list(boosting._rebatch_by_fold(iter(batches)))
    assert pa.concat_tables(chunks) == pa.Table.from_batches(batches)
    assert [len(chunk) for chunk in chunks] == [32_768, 32_768, 9_464, 3, 32_768, 7_232]


def test_trees_sharing_a_salt_use_their_own_sampling_limits():
    rng, n_rows = np.random.default_rng(1), 4000
    bins = rng.integers(0, 2, (5, n_rows), np.uint8)
    targets = rng.integers(-(2**34), 2**34, n_rows)
    hashes = rng.integers(-(2**63), 2**63, n_rows)
    is_held_out = rng.random(n_rows) < 0.1
    salts = np.array([3, 2**63 + 5, 3, 3, 7, 3], np.uint64)
    limits = np.array([2**63, 2**62, 2**64 - 1, 2**63, 2**64 - 1, 2**60], np.uint64)
    block = histograms.make_block(0, bins, targets, hashes, is_held_out, 1)
    counts, sums = histograms._aggregate_samples_by_cell(
        block, SimpleNamespace(salts=salts, limits=limits)
    )

    is_sampled = (
        hashes.view(np.uint64) * salts[:, None] <= limits[:, None]
    ) & ~is_held_out
    in_cell = (
        (bins[:, :, None] == block["cells"][:, None, :]).all(axis=0).astype(np.int64)
    )
    assert np.array_equal(counts, is_sampled @ in_cell)
    assert np.array_equal(sums, (is_sampled * targets) @ in_cell)


def test_hyperparameter_search_collects_splits_not_histograms(
    rows, short_model, passes, monkeypatch
):
    collected_sizes = []
    original_collect = RDD.collect

    def spy_collect(rdd):
        results = original_collect(rdd)
        collected_sizes.append(len(pickle.dumps(results)))
        return results

    folds_df = rows.withColumn("fold_no", explode(lit([0, 1, 2, 3, 4])))
    monkeypatch.setattr(RDD, "collect", spy_collect)
    models_by_fold = fit_forecasters(folds_df, [SHORT] * 13)
    assert len(collected_sizes) == len(passes) and max(collected_sizes) < 25_000
    for model in sum(models_by_fold.values(), []):
        assert_same_model(model, short_model)


def test_early_stopping_after_ten_rounds_without_improvement(rows, table, passes):
    model = fit_forecaster(
        rows, Boosting(tree_count=300, learning_rate=0.6, max_depth=5)
    )
    held_out = table[table.row_no % 10 == 0]

    def compute_validation_error(tree_count):
        truncated_model = replace(model, trees=model.trees[:tree_count])
        return (
            (truncated_model.predict(feature_matrix(held_out)) - held_out.target) ** 2
        ).sum()

    best_tree_count = min(range(1, len(model.trees) + 1), key=compute_validation_error)
    trees_started = sum(np.count_nonzero(work[0].depths == 0) for work in passes)
    assert trees_started == len(model.trees) == best_tree_count + 10 < 300


def test_training_recovers_from_cache_eviction(rows, short_model, monkeypatch):
    original_run_pass = boosting._run_pass

    def evict_and_run_pass(blocks, *args):
        blocks.context._jsc.sc().env().blockManager().master().removeRdd(
            blocks.id(), True
        )
        return original_run_pass(blocks, *args)

    monkeypatch.setattr(boosting, "_run_pass", evict_and_run_pass)
    monkeypatch.setattr(boosting, "_PASSES_PER_REFRESH", 2)
    monkeypatch.setattr(boosting, "_PASSES_PER_CHECKPOINT", 4)
    assert_same_model(fit_forecaster(rows, SHORT), short_model)


def test_predicts_price_level_of_rare_high_priced_symbol(rows):
    price = when(col("row_no") < 4, 90_000).otherwise(col("row_no")).cast("double")
    skewed_df = rows.withColumns(dict.fromkeys([*FEATURES, "target"], price))
    model = fit_forecaster(skewed_df, replace(SHORT, learning_rate=0.7))
    assert model.predict(np.array([[1499.0, 90_000]] * 5)) == pytest.approx(
        [1499, 90_000], rel=0.1
    )


def test_fits_on_single_row(rows, table):
    model = fit_forecaster(rows.where("row_no = 1"), replace(SHORT, tree_count=2))
    assert model.predict(feature_matrix(table)) == pytest.approx(table.target[0])


def test_partial_write_falls_back_to_previous_model(spark, short_model, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))
    save_model(spark, short_model, str(tmp_path))
    # Simulate an interrupted save with a truncated file.
    (tmp_path / "forecaster-1.json").write_text('{"version": 1, "cont')
    assert_same_model(load_model(spark, str(tmp_path)), short_model)

    new_model = replace(short_model, trees=short_model.trees[:2])
    save_model(spark, new_model, str(tmp_path))
    assert_same_model(load_model(spark, str(tmp_path)), new_model)


@pytest.mark.parametrize(
    "wrong", [{"tree_count": 0}, {"max_depth": 11}, {"subsample": 0}]
)
def test_rejects_invalid_params(wrong):
    with pytest.raises(ValueError):
        Boosting(**wrong)
