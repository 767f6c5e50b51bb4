"""Test that Spark tasks write each file atomically to a path derived from the data."""

import posixpath
from itertools import product
from types import SimpleNamespace

import pandas as pd
import pytest
from pyarrow.fs import LocalFileSystem
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit, regexp_replace

from tickframe.schemas import LONG, STRING, struct_of
from tickframe.session import create_local_df
from tickframe.sources import named_files
from tickframe.sources.folders import Folder

LINES = struct_of(file_path=STRING, line_no=LONG, line_text=STRING)


def write(spark, folder, *lines):
    named_files.write_files(
        create_local_df(spark, lines, LINES), Folder(spark, str(folder))
    )


def contents(folder):
    files = (path for path in folder.rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_text() for path in files}


def test_overwrites_individual_files_and_cleans_up_staging(spark, tmp_path):
    write(spark, tmp_path, ("a/1", 2, "second"), ("a/1", 1, "first"), ("2", 1, "old"))
    write(spark, tmp_path, ("2", 1, "new"), ("empty", None, None))
    assert contents(tmp_path) == {"a/1": "first\nsecond\n", "2": "new\n", "empty": ""}
    assert sorted(path.name for path in tmp_path.iterdir()) == ["2", "a", "empty"]


def test_tasks_use_separate_staging_dirs_and_create_each_dir_once(
    spark, tmp_path, monkeypatch
):
    def make_spy(method):
        def log_and_call(path, *args, **kwargs):
            with open(tmp_path / "calls.csv", "a") as log:
                log.write(f"{TaskContext.get().taskAttemptId()},{method},{path}\n")
            return getattr(LocalFileSystem(), method)(path, *args, **kwargs)

        return log_and_call

    methods = ["get_file_info", "open_output_stream", "create_dir", "move"]
    root = tmp_path / "out"
    spy_filesystem = SimpleNamespace(**{method: make_spy(method) for method in methods})
    monkeypatch.setattr(
        Folder, "arrow_location", lambda folder: (spy_filesystem, str(root))
    )
    paths = [f"{i % 2}/{i}" for i in range(100)]
    write(spark, root, *[(path, 1, path) for path in paths])
    assert contents(root) == {path: f"{path}\n" for path in paths}

    calls = pd.read_csv(tmp_path / "calls.csv", names=["task", "method", "path"])
    staged_files = calls.query("method == 'open_output_stream'")
    tasks_per_folder = staged_files.groupby(
        staged_files.path.map(posixpath.dirname)
    ).task.nunique()
    assert len(tasks_per_folder) > 1 and set(tasks_per_folder) == {1}
    assert not calls.query("method == 'create_dir'").duplicated().any()


def test_key_to_path_escapes_unsafe_keys_and_skips_safe_keys(spark, monkeypatch):
    # Synthetic keys; the first is deliberately invalid UTF-8.
    keys = [
        b"\xff",
        *(bytes(key) for size in range(5) for key in product(b"a./_%+:", repeat=size)),
    ]
    key_col = escaped_col = col("key").cast(STRING)
    for pattern, replacement in named_files._ESCAPES:
        escaped_col = regexp_replace(escaped_col, pattern, replacement)
    keys_df = spark.createDataFrame(zip(keys), "key binary")
    assert keys_df.where(
        named_files.key_to_path(key_col) == escaped_col
    ).count() == len(keys)

    monkeypatch.setattr(named_files, "_ESCAPES", [(".+", "met")])
    paths = [
        named_files.key_to_path(lit(name)) for name in ("in box/a_1.csv", "in:box")
    ]
    assert spark.range(1).select(paths).first() == ("in box/a_1.csv", "met")


@pytest.mark.parametrize("path", ["kept", "another"])
def test_task_failure_mid_write_leaves_output_unchanged(
    spark, tmp_path, monkeypatch, path
):
    def fail_mid_write(batches):
        for batch in batches:
            yield batch["path"][0].as_py(), ["one half"]
            raise OSError("made up for the test")

    write(spark, tmp_path, ("kept", 1, "whole"))
    monkeypatch.setattr(named_files, "_runs", fail_mid_write)
    with pytest.raises(PythonException, match="made up"):
        write(spark, tmp_path, (path, 1, "one half"), (path, 2, "the other"))
    assert contents(tmp_path) == {"kept": "whole\n"}


def test_rejects_output_dir_not_shared_with_executors(spark, tmp_path, monkeypatch):
    executor_location = LocalFileSystem(), str(tmp_path / "executor")
    monkeypatch.setattr(Folder, "arrow_location", lambda folder: executor_location)
    with pytest.raises(PythonException, match="not shared"):
        write(spark, tmp_path / "submitter", ("file", 1, "line"))
    assert contents(tmp_path) == {}
