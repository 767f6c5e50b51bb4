"""Tests for output tables and the shared scratch directory under misuse and failed writes."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit, rand

from tests.support import physical_plan
from tickframe.schemas import LONG, struct_of
from tickframe.session import new_scratch_folder
from tickframe.sources import folders
from tickframe.sources.tables import BatchLog, StateTable, export_table
from tickframe.sources.versioned import (
    BacklogLimit,
    VersionedTable,
    open_table,
    save_table,
)

IDS = struct_of(id=LONG)
MINUTES = struct_of(timestamp_min=LONG)


def inject_failure(df):
    """Add a filter that fails the job when the first column reaches 3."""
    return df.filter(assert_true(col(df.columns[0]) < 3, "Stopped").isNull())


def collect_sorted_values(df):
    return sorted(value for (value,) in df.collect())


def make_fake_session(master, settings):
    context = SimpleNamespace(master=master, applicationId="app", checkpoint_dir=None)
    context.getCheckpointDir = lambda: context.checkpoint_dir
    context.setCheckpointDir = lambda path: setattr(context, "checkpoint_dir", path)
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_scratch_folder_on_cluster_requires_shared_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert new_scratch_folder(session, "bars").startswith("hdfs:///shared/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(make_fake_session("yarn", {}), "bars")


@pytest.mark.parametrize("save", [save_table, export_table])
def test_save_overwrites_table_but_not_unrelated_files(spark, tmp_path, save):
    save(spark.range(5), str(tmp_path))
    assert save(spark.range(2), str(tmp_path)).count() == 2
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            save(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_saved_prices_are_smaller_than_plain_encoded_parquet(spark, tmp_path):
    def parquet_size(name):
        return sum(path.stat().st_size for path in (tmp_path / name).rglob("*.parquet"))

    price_col = F.round(100 + col("id") / 50 + rand(1), 2).alias("price")
    prices = spark.range(20_000, numPartitions=1).select(price_col)
    prices.write.option("parquet.enable.dictionary", "false").parquet(
        f"{tmp_path}/default"
    )
    assert collect_sorted_values(
        save_table(prices, f"{tmp_path}/table")
    ) == collect_sorted_values(prices)
    assert parquet_size("table") < 0.8 * parquet_size("default")


def test_periods_of_avoids_object_hash_aggregate(spark, tmp_path, monkeypatch):
    df = spark.range(4).selectExpr("nullif(id, 3) * 30000 AS timestamp_min")
    plans, original_collect = [], type(df).collect

    def collect_spy(frame):
        plans.append(physical_plan(frame))
        return original_collect(frame)

    monkeypatch.setattr(type(df), "collect", collect_spy)
    table = VersionedTable(spark, str(tmp_path), MINUTES, "month")
    assert table.periods_of(df) == [0, 197001, 197002]
    assert plans and not any("ObjectHashAggregate" in plan for plan in plans)


def test_failed_export_preserves_existing_files(spark, tmp_path):
    export_table(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="Stopped"):
        export_table(inject_failure(spark.range(9)), str(tmp_path))
    assert collect_sorted_values(spark.read.parquet(str(tmp_path))) == [0, 1]


@pytest.mark.parametrize("period", [None, "month"])
def test_failed_rebuild_preserves_rows_in_table_and_view(spark, tmp_path, period):
    table = VersionedTable(spark, str(tmp_path), MINUTES, period)
    table.replace(spark.range(2).toDF("timestamp_min"))
    table.publish_view("rebuilt")
    for expected in ([0, 1], [50_000, 50_001], [100_000, 100_001]):
        with pytest.raises(Exception, match="Stopped"):
            table.replace(
                inject_failure(spark.range(9, numPartitions=1).toDF("timestamp_min"))
            )
        previous_df = table.read()
        assert (
            collect_sorted_values(previous_df)
            == collect_sorted_values(spark.table("rebuilt"))
            == expected
        )
        table.replace(
            previous_df.withColumn("timestamp_min", col("timestamp_min") + 50_000)
        )
        assert collect_sorted_values(previous_df) == expected
    assert len(list(tmp_path.glob("_data/copy_no=*"))) == 2


def test_open_table_uses_saved_schema_even_if_empty(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_table(spark, str(tmp_path))
    save_table(spark.range(3), str(tmp_path), "reshaped")
    save_table(spark.range(0).toDF("other"), str(tmp_path))
    for df in (open_table(spark, str(tmp_path)), spark.table("reshaped")):
        assert df.columns == ["other"] and df.isEmpty()


def test_maintain_deletes_only_current_run_folders_and_reuses_others(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, str(tmp_path), IDS, order=["id"])
    table.append(spark.range(1), "test", 0)
    assert table.maintain() == [] and len(list(tmp_path.glob("_data/*/*"))) == 1
    for batch_id in range(1, 5):
        table.append(spark.range(batch_id, batch_id + 1), "test", batch_id)
        existing_dirs = set(tmp_path.glob("_data/*/*"))
        monkeypatch.setattr(folders, "_MADE_HERE", {})
        assert len(table.maintain()) == 2
        assert existing_dirs <= set(tmp_path.glob("_data/*/*"))
    assert len(list(tmp_path.glob("_data/*/*"))) == 3 and collect_sorted_values(
        table.read()
    ) == [0, 1, 2, 3, 4]


def test_compaction_bounds_file_count_across_200_appends(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), IDS, order=["id"])
    backlog_limit = BacklogLimit()
    for batch_id in range(200):
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), "test", batch_id
        )
        if table.exceeds(backlog_limit):
            table.fold()
            table.reclaim()
        assert len(list(tmp_path.rglob("*.parquet"))) <= backlog_limit.deltas + 1
    assert collect_sorted_values(table.read()) == list(range(200))


def test_rewrite_periods_rejects_uncompacted_deltas_in_other_partitions(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), MINUTES, "day")
    df = spark.range(1)
    table.append(df.toDF("timestamp_min"), "test", 0)
    with pytest.raises(ValueError, match="fold"):
        table.rewrite_periods(df.select(lit(1440).alias("timestamp_min")), [19700102])


def test_partial_batch_is_ignored_on_read_and_rewritten_on_retry(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), IDS)
    log.append(0, spark.range(2))
    success_marker_option = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    writer_without_marker = spark.range(50).write.option(success_marker_option, False)
    writer_without_marker.parquet(f"{tmp_path}/batch_no=1")
    assert log.read().count() == 2

    log.append(1, spark.range(3))
    log.append(1, spark.range(99))
    assert log.read().count() == 5


def test_missing_stream_state_raises_instead_of_resetting(spark, tmp_path):
    with pytest.raises(RuntimeError, match="state of batch 6"):
        StateTable(spark, str(tmp_path), IDS).before(7)
