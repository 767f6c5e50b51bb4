"""Test distributed file listing against ``os.walk``."""

import os

import pytest

from tests.support import setting
from tickframe.sources import listing
from tickframe.sources.folders import Folder
from tickframe.sources.listing import BatchLimit, split_into_loads, list_files

PATHS = [
    "top.csv",
    "empty.csv",
    "_old/.kept/a.csv",
    "in [1]+% é/b.csv",
    "deep/1/2/3/4/5/c.csv",
    *(f"wide/{i}/d{i}.csv" for i in range(20)),
]


@pytest.fixture
def store(spark, tmp_path):
    (tmp_path / "no files.csv").mkdir()
    for i, path in enumerate(PATHS):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text("x" * abs(i - 1))
        os.utime(tmp_path / path, (abs(i - 1),) * 2)
    return Folder(spark, str(tmp_path))


def list_with_spark(folder, prefix=""):
    files_df = list_files(folder, prefix)
    return sorted(
        files_df.selectExpr("file_path", "size_bytes", "bigint(modified_at)").collect()
    )


def list_with_walk(root, prefix=""):
    files = [
        os.path.join(parent, name)
        for parent, _, names in os.walk(root)
        for name in names
    ]
    entries = [
        (os.path.relpath(f, root), os.path.getsize(f), os.path.getmtime(f))
        for f in files
    ]
    return sorted(entry for entry in entries if entry[0].startswith(prefix))


@pytest.mark.parametrize("prefix", ["", "wide/1", "_old/", "absent/"])
def test_listing_split_across_tasks_finds_all_files(
    store, tmp_path, monkeypatch, prefix
):
    monkeypatch.setattr(listing, "FOLDERS_PER_TASK", 2)
    monkeypatch.delattr(Folder, "_glob")
    assert list_with_spark(store, prefix) == list_with_walk(tmp_path, prefix)


def test_listing_on_hadoop_only_filesystem_matches_os_walk(spark, store, tmp_path):
    (tmp_path / "no files.csv").rmdir()
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.listed.link./store", store.path
    )
    assert list_with_spark(Folder(spark, "viewfs://listed/store")) == list_with_walk(
        tmp_path
    )


def test_batches_respect_count_and_size_limits_without_dropping_files():
    sizes = zip("abcdefg", [1, 1, 1, 1, 50, 6, 5])
    assert ["".join(batch) for batch in BatchLimit(3, 10).cut(sizes)] == [
        "abc",
        *"defg",
    ]
    assert not list(BatchLimit().cut([]))


@pytest.mark.parametrize("limit", [BatchLimit(3, 10), BatchLimit(None, 11)])
def test_split_into_loads_matches_local_batching(spark, limit):
    sizes = dict(zip("gabcdef", [1, 1, 0, 1, 50, 6, 5]))
    values_sql = ", ".join(
        f"('{path}', {size}L, {int(path != 'g')}L)" for path, size in sizes.items()
    )
    files_df = spark.sql(f"VALUES {values_sql}").toDF("file_path", "size_bytes", "turn")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assert [*map(list, split_into_loads(files_df, limit))] == [
            *map(list, limit.cut(sizes.items()))
        ]
