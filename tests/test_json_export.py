"""Test JSON dump conversion against Python's standard JSON and CSV readers."""

import csv
import json
from urllib.parse import unquote

import pandas as pd
import pytest
from pyspark.sql.functions import unix_micros

from tests.support import assert_same_rows
from tickframe.cli import main
from tickframe.jobs.bar_import import imported_bars_table
from tickframe.plans.live import convert_json_to_csv, import_bar_files


@pytest.fixture(scope="module")
def bodies(data_dir):
    return dict(
        pd.read_parquet(f"{data_dir}/json_files.parquet").itertuples(index=False)
    )


def parse_json_table(body):
    """Return the header and rows of a JSON dump, or None if it is invalid or not tabular."""
    try:
        # ``int`` rejects NaN and Infinity, which are not valid JSON.
        parsed = json.loads(body, parse_constant=int)
    except ValueError:
        return None
    records = parsed if isinstance(parsed, list) else [parsed]
    if not records or not all(isinstance(record, dict) for record in records):
        return None
    if any(record.keys() - records[0].keys() for record in records):
        return None
    return list(records[0]), [
        [record.get(name) for name in records[0]] for record in records
    ]


def test_converted_cells_match_json_values(result, bodies):
    cells = []
    for path, body in bodies.items():
        header, rows = parse_json_table(body) or ([], [])
        for record_no, row in enumerate(rows, start=1):
            for column_no, (name, value) in enumerate(zip(header, row), start=1):
                number = float(value) if isinstance(value, int | float) else None
                text = value if isinstance(value, str) and value else None
                cells.append((path, record_no, column_no, name, number, text))
    actual = result(convert_json_to_csv)
    expected = pd.DataFrame(cells, columns=actual.columns)
    assert_same_rows(
        actual, expected, ["file_path", "record_no", "column_no"], rtol=1e-15, atol=0
    )


def test_conversion_round_trips_and_reports_skipped_files(spark, tmp_path, bodies):
    for path, body in bodies.items():
        (tmp_path / "dumps" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "dumps" / path).write_text(body, encoding="utf-8")
    main(
        ["convert-json", "--dumps", f"{tmp_path}/dumps", "--output", f"{tmp_path}/out"],
        spark,
    )

    tables = {path: parse_json_table(body) for path, body in bodies.items()}
    skipped = pd.read_parquet(tmp_path / "out/skipped")
    assert set(skipped.file_path) == {path for path in tables if tables[path] is None}
    assert set(skipped.status) == {"empty", "unreadable", "extra_key"}

    csv_files = list(tmp_path.glob("out/csv/**/*.csv"))
    assert len(csv_files) == len(tables) - len(skipped)
    for file in csv_files:
        header, rows = tables[
            unquote(str(file.relative_to(tmp_path / "out/csv").with_suffix("")))
        ]
        with file.open(newline="", encoding="utf-8") as lines:
            actual_header, *actual_rows = csv.reader(lines)
        assert actual_header == (header or [""]) and len(actual_rows) == len(rows)
        for actual_row, row in zip(actual_rows, rows):
            for field, value in zip(actual_row, row):
                is_number = isinstance(value, int | float)
                assert (
                    float(field) == float(value)
                    if is_number
                    else field == (value or "")
                )


def test_imports_bars_from_converted_dumps(result, bodies):
    numeric_columns = {"timestamp": "epoch_seconds", "volume_sum": "total_volume"}
    numeric_columns |= {name: name for name in ("max_price", "open_price")}
    expected_dfs = []
    for path, body in bodies.items():
        header, rows = parse_json_table(body) or ([], [])
        if "open_price" in header:
            cells = pd.DataFrame(rows, columns=header).reindex(
                columns=[*numeric_columns, "human_time"]
            )
            bars = cells[list(numeric_columns)].apply(pd.to_numeric, errors="coerce")
            times = [
                time if isinstance(time, str) and time else None
                for time in cells.human_time
            ]
            bars = bars.rename(columns=numeric_columns).assign(
                file_path=path, record_no=bars.index + 1
            )
            expected_dfs.append(
                bars.assign(symbol=[None, *path.split("/")][-2], human_time=times)
            )
    assert_same_rows(
        result(import_bar_files),
        pd.concat(expected_dfs),
        ["file_path", "record_no"],
        rtol=1e-15,
    )


def test_bar_import_uses_per_file_headers_and_is_idempotent(spark, tmp_path):
    files = {
        "A/1.csv": "timestamp,human_time,volume_sum,max_price,open_price\n1.5,noon,2,4,3\n",
        "A/2.csv": "note," * 20
        + "open_price,timestamp\n"
        + '"x,\ny",' * 20
        + "1e1,1e15\nNaN\n",
        "B/other.csv": "timestamp,Open_price\n1,2\n",
        "B/empty.csv": "",
        "_old/.kept/C/1.csv": "open_price\n7\n",
    }
    for path, text in files.items():
        (tmp_path / "in" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / path).write_text(text)
    cli_args = [
        "import-bars",
        f"--live-bars={tmp_path}/in",
        f"--output={tmp_path}/bars",
    ]
    for _ in range(2):
        main([*cli_args, f"--refused={tmp_path}/refused"], spark)

    table = imported_bars_table(spark, f"{tmp_path}/bars")
    bars = table.read().withColumn("bar_time", unix_micros("bar_time"))
    assert table.last_batch() == 0 and sorted(bars.collect()) == [
        ("A/1.csv", 1, "A", 1.5, 1_500_000, "noon", 2, 4, 3),
        ("A/2.csv", 1, "A", 1e15, None, None, None, None, 10),
        ("A/2.csv", 2, "A", *[None] * 6),
        ("_old/.kept/C/1.csv", 1, "C", *[None] * 5, 7),
    ]
    rejection_reasons = dict(pd.read_parquet(tmp_path / "refused").values)
    assert rejection_reasons == {
        "B/other.csv": "no column open_price",
        "B/empty.csv": "no header",
    }
