"""Tests for reading bar files in varied layouts produced by Python's CSV writer."""

import csv
import random
from itertools import product

from tickframe.sources import small_files
from tickframe.sources.collector_files import read_bar_files, read_live_bars
from tickframe.sources.csv_files import Header, inspect_headers, read_by_name
from tickframe.sources.folders import Folder
from tickframe.sources.listing import BatchLimit, list_files

SELECTED_COLUMNS = ["timestamp", "human_time", "open_price"]
EDGE_CASE_FIELDS = [
    "",
    "",
    "x",
    "a,b",
    "\r",
    "a\r\nb",
    "a\n\nb,",
    '"',
    ',"\n",',
    "Open_price",
]


def write(path, records, line_end):
    with path.open("w", newline="") as file:
        for record in records:
            # A CRLF terminator makes the writer quote every field that contains CR or LF.
            csv.writer(file, lineterminator="\r\n").writerow(record)
            file.seek(file.tell() - 2)
            file.truncate()
            file.write(line_end)


def test_reads_columns_by_name_across_widths_line_endings_and_multiline_fields(
    spark, tmp_path
):
    rng, headers, expected = random.Random(2), {}, []
    layouts = product(
        [0, 1, 5, 13, 14, 70], ["\n", "\r\n", "\r"], [EDGE_CASE_FIELDS, [""]]
    )
    for i, (extra_cols, line_end, fillers) in enumerate(
        [*layouts, (1100, "\n", EDGE_CASE_FIELDS)]
    ):
        header = rng.sample(
            SELECTED_COLUMNS + rng.choices(fillers, k=extra_cols), extra_cols + 3
        )
        bars = [
            dict(zip(SELECTED_COLUMNS, (row, rng.choice(EDGE_CASE_FIELDS), i)))
            for row in (1, 2, 3)
        ]
        records = [
            [bar.get(name, rng.choice(fillers)) for name in header] for bar in bars
        ]
        write(tmp_path / f"{i}.csv", [header, *records], line_end)
        headers[f"{i}.csv"] = Header(extra_cols + 3, line_end)
        for row, text, price in map(dict.values, bars):
            expected.append((f"{i}.csv", row, row, text or None, price))

    assert inspect_headers(Folder(spark, str(tmp_path)), list(headers)) == headers
    bars, rejected = read_bar_files(spark, str(tmp_path), BatchLimit(files=20))
    assert sorted(
        bars.select("file_path", "record_no", *SELECTED_COLUMNS).collect()
    ) == sorted(expected)
    assert rejected.isEmpty()


def test_reads_live_bars_with_mixed_schemas(spark, tmp_path):
    assert read_live_bars(spark, str(tmp_path)).isEmpty()
    # torn.csv and the last line of new.csv are intentionally truncated.
    files = {
        "new.csv": "open_price,symbol,epoch_seconds,max_price\n3,B,60.5,4\n5,B",
        "old.csv": '\ufeff"timestamp",5" disk,volume_sum,open_price\r\n\r\n7,x,2,1\r\n',
        "other.csv": "price\n1\n",
        "torn.csv": 'timestamp,"open_price\n1,2\n',
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text, newline="")
    assert read_live_bars(spark, str(tmp_path), "A").orderBy(
        "open_price"
    ).collect() == [
        ("A", 7, None, 2, None, 1),
        ("B", 60.5, None, None, 4, 3),
        ("B", None, None, None, None, 5),
    ]


def test_small_file_reader_matches_spark_csv_reader(spark, tmp_path, monkeypatch):
    scanned_paths = set()
    original_scan_paths = Folder.scan_paths

    def spy_scan_paths(folder, paths):
        scanned_paths.update(paths)
        return original_scan_paths(folder, paths)

    rng, fields = random.Random(4), [
        *EDGE_CASE_FIELDS,
        " ",
        " x\t",
        "#",
        "\\",
        '\\"',
        "é\u2028",
    ]
    for i in range(60):
        header = rng.choices(
            SELECTED_COLUMNS * 4 + fields, k=rng.choice([2, 3, 8, 9, 17, 1100])
        )
        widths = [0, 1, 2, len(header), len(header), len(header) + 9]
        records = [rng.choices(fields, k=rng.choice(widths)) for _ in range(6)]
        write(tmp_path / f"{i}.csv", [header, *records], rng.choice(["\n", "\r\n"]))
    (tmp_path / "marked.csv").write_bytes(b'\xef\xbb\xbf"open_price"\n1\n')
    (tmp_path / "empty.csv").write_bytes(b"")
    # Synthetic files, most of them intentionally malformed.
    irregular_files = {
        "quote.csv": b'open_price\n"1"2\n',
        "torn.csv": b'open_price\n"1\n',
        "mixed.csv": b"open_price\n1\r\n",
        "latin.csv": b"open_price\n\xe9\n",
        "long.csv": b"open_price\n" + b"1" * 200_000 + b"\n",
        "_hidden.csv": b"open_price\n1\n",
    }
    for name, content in irregular_files.items():
        (tmp_path / name).write_bytes(content)
    folder = Folder(spark, str(tmp_path))
    monkeypatch.setattr(Folder, "scan_paths", spy_scan_paths)
    actual = sorted(
        read_by_name(folder, list_files(folder), SELECTED_COLUMNS).collect()
    )
    assert scanned_paths == set(irregular_files)
    monkeypatch.setattr(small_files, "SMALL_BYTES", -1)
    assert actual == sorted(
        read_by_name(folder, list_files(folder), SELECTED_COLUMNS).collect()
    )
