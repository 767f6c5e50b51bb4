"""Test tick file loading: validation, reruns, failures between writes and the file watcher."""

import os
import random
import re
from contextlib import contextmanager
from itertools import pairwise

import pandas as pd
import pytest

from tests import plain
from tests.odd_rows import NEW_YEAR_MILLIS
from tests.support import make_dataframe
from tickframe.operators import admission
from tickframe.operators.admission import covering_ranges
from tickframe.operators.tick_files import parse_lines
from tickframe.schemas import FILE_LINES, LOADED_TICKS
from tickframe.sources import small_files
from tickframe.sources.listing import FileLoad
from tickframe.sources.tick_store import TickStore
from tickframe.streaming.loading import watch_tick_files

DAY_SECONDS = 86_400
# Each successive trade ID is seven seconds earlier, so this many IDs span just over a day.
IDS_PER_DAY = 12_400


class Stopped(Exception):
    """Raised to simulate the job being killed."""


@pytest.fixture
def store(spark, tmp_path):
    (tmp_path / "store é").mkdir()
    return TickStore(spark, str(tmp_path / "store é"))


@pytest.fixture
def deliver(store, tmp_path):
    def write_tick_file(path, ids, arrival):
        # An ID of None produces a deliberately truncated line.
        lines = [
            (
                "7,1.5"
                if i is None
                else f"{i},{i % 17},2,0,{NEW_YEAR_MILLIS - i * 7000},true,true"
            )
            for i in ids
        ]
        file = tmp_path / "store é" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text("".join(f"{line}\r\n" for line in lines))
        os.utime(file, (arrival, arrival))

    return write_tick_file


@pytest.fixture
def opened(monkeypatch):
    """Record the file paths in each batch passed to ``TickStore.read_lines``."""
    batches = []
    original_read_lines = TickStore.read_lines

    def spy_read_lines(store, paths):
        batches.append(list(paths))
        return original_read_lines(store, paths)

    monkeypatch.setattr(TickStore, "read_lines", spy_read_lines)
    return batches


@contextmanager
def stopped_at(monkeypatch, owner, method, table):
    """Patch ``method`` to raise ``Stopped`` for ``table`` and assert that the block raises it."""
    original_method = getattr(owner, method)

    def inject_failure(self, *args):
        if self.path.endswith(table):
            raise Stopped
        return original_method(self, *args)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(owner, method, inject_failure)
        yield


def collect_statuses(validation_df):
    return {row.file_path: row.status for row in validation_df.collect()}


def test_small_file_reader_matches_spark_text_reader(
    spark, store, tmp_path, monkeypatch
):
    def collect_lines(root):
        source = TickStore(spark, root)
        files_df = source.listing().selectExpr(
            "file_path", "size_bytes", "size_bytes AS turn"
        )
        lines_df = source.read_lines(FileLoad(files_df))
        return sorted(
            lines_df.selectExpr("file_path", "turn", "hex(line_text)").collect()
        )

    # Synthetic file contents; the last is deliberately invalid UTF-8.
    contents = [
        b"",
        b"\n",
        b"\xef\xbb\xbfa\r\n\r\nb\rc\n",
        b"a\x0b\x0c\xc2\x85\0b",
        b"\xff\n\rz",
    ]
    for i, content in enumerate(contents):
        (tmp_path / "store é" / f"A-trades-{i}.csv").write_bytes(content)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.lines.link./in", tmp_path.as_uri()
    )
    expected = collect_lines("viewfs://lines/in/store é")
    assert len(expected) == 9 and collect_lines(store.folder.path) == expected
    monkeypatch.setattr(small_files, "SMALL_BYTES", 4)
    assert collect_lines(store.folder.path) == expected


def test_outlier_id_does_not_shuffle_all_stored_keys(spark, monkeypatch):
    shuffled_row_counts = []
    original_repeats_per_file = admission._repeats_per_file

    def spy_repeats_per_file(ticks, stored_keys):
        shuffled_row_counts.append(stored_keys.count())
        return original_repeats_per_file(ticks, stored_keys)

    ids_by_file = {f"A-trades-{i}.csv": [i * 200, 90_000 + i] for i in range(101)}
    rows = [
        {"file_path": path, "line_text": f"{i},,,,,,"}
        for path in ids_by_file
        for i in ids_by_file[path]
    ]
    lines_df = parse_lines(
        make_dataframe(spark, FILE_LINES, rows).selectExpr("*", "0 AS turn")
    )
    stored_df = spark.range(20_000).selectExpr("'A' AS symbol", "id AS trade_id")
    monkeypatch.setattr(admission, "_repeats_per_file", spy_repeats_per_file)
    actual = collect_statuses(
        admission.validate_files(lines_df, lambda ranges: stored_df, "turn")
    )
    assert actual == dict.fromkeys(ids_by_file, "repeated_id") | {
        "A-trades-100.csv": "loaded"
    }
    assert shuffled_row_counts[0] < 2_000


def test_many_duplicates_do_not_reshuffle_all_ticks(spark, monkeypatch):
    dataframe_cls = type(spark.range(0))
    shuffled_row_counts = []
    original_group_by = dataframe_cls.groupBy

    def spy_group_by(df, *keys):
        if list(map(str, keys)) == ["symbol", "trade_id", "file_path"]:
            shuffled_row_counts.append(df.count())
        return original_group_by(df, *keys)

    ids_by_file = {
        f"A-trades-{i}.csv": range(i * 200, i * 200 + 200) for i in range(50)
    }
    ids_by_file |= {"A-trades-again.csv": range(200), "A-trades-twice.csv": [-1, -1]}
    rows = [
        {"file_path": path, "line_text": f"{i},,,,,,"}
        for path in ids_by_file
        for i in ids_by_file[path]
    ]
    lines_df = parse_lines(
        make_dataframe(spark, FILE_LINES, rows).selectExpr("*", "0 AS turn")
    )
    stored_df = make_dataframe(spark, LOADED_TICKS, [])
    monkeypatch.setattr(admission, "BROADCAST_ROWS", 100)
    monkeypatch.setattr(dataframe_cls, "groupBy", spy_group_by)
    actual = collect_statuses(
        admission.validate_files(lines_df, lambda ranges: stored_df, "turn")
    )
    assert actual == plain.classify_files(ids_by_file.items())
    assert shuffled_row_counts[0] < 2_000


@pytest.mark.parametrize("most", [1, 4, 100])
def test_covering_ranges_split_at_largest_gaps(spark, most):
    rng = random.Random(2)
    input_ranges = []
    expected = []
    for symbol in "ABC":
        lower_bounds = rng.choices(range(0, 300, 5), k=30)
        ranges = [(symbol, low, low + rng.randrange(8)) for low in lower_bounds]
        ids = sorted({i for _, low, high in ranges for i in range(low, high + 1)})
        gaps = sorted(
            (end - start, end, start) for end, start in pairwise(ids) if start > end + 1
        )
        bounds = sorted(
            [ids[0], ids[-1], *(bound for gap in gaps[: most - 1] for bound in gap[1:])]
        )
        input_ranges += ranges
        expected += [(symbol, *pair) for pair in zip(bounds[::2], bounds[1::2])]
    extreme_ranges = [("Z", bound, bound) for bound in (-(2**63), 2**63 - 1)]
    expected += extreme_ranges if most > 1 else [("Z", -(2**63), 2**63 - 1)]
    ranges_df = spark.createDataFrame(
        input_ranges + extreme_ranges, "symbol string, low long, high long"
    )
    assert sorted(covering_ranges(ranges_df, most).collect()) == expected
