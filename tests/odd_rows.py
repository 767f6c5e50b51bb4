"""Edge cases that are added to the sample tables. All of it is made up for the tests, and the
broken lines, payloads and dumps are broken on purpose."""

import json
import math
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tickframe.sources.dataset import TABLES

NEW_YEAR_MILLIS = 1_704_067_200_000
NEW_YEAR_MINUTE = NEW_YEAR_MILLIS // 60_000
FEED_START = datetime(2025, 3, 17, 20)


def write_dataset(sample_dir, output_dir):
    """Copy the sample tables to ``output_dir``, prepending their edge-case rows."""
    lines = _tick_lines()
    edge_case_rows = {
        "trades": _trades(),
        "stored_bars": _stored_bars(),
        "tick_lines": lines,
        "bucket_files": [
            {"file_path": path, "modified_at": FEED_START, "size_bytes": 1}
            for path in dict.fromkeys(line["file_path"] for line in lines)
        ],
        "feed_messages": _feed_messages(),
        "live_bars": _live_bars(),
        "json_files": _json_files(),
    }
    for name in TABLES:
        sample = pq.read_table(sample_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(edge_case_rows.get(name, []), sample.schema)
        pq.write_table(
            pa.concat_tables([edge_cases, sample]), output_dir / f"{name}.parquet"
        )


def make_bar(symbol, minute, close, volume=1.0, half_range=0.5):
    """Build a minute bar whose price range is centred on ``close``."""
    prices = {}
    if close is not None:
        prices = {
            "open_price": close + half_range / 2,
            "close_price": close,
            "max_price": close + half_range,
            "min_price": close - half_range,
            "price_range": 2 * half_range,
            "volatility_pct": half_range * volume / (1 + abs(close)),
        }
    return {
        "symbol": symbol,
        "timestamp_min": minute,
        "total_volume": volume,
        "quote_volume": volume * (3 + half_range),
        "trade_count": 1 + minute % 7,
        **prices,
    }


def _trades():
    times_and_prices = [
        (NEW_YEAR_MILLIS + 30_000, None),
        ((NEW_YEAR_MILLIS + 30_000) * 10**6 + 1, 2.0),
        (NEW_YEAR_MILLIS + 90_000, math.nan),
        ((NEW_YEAR_MILLIS + 90_000) * 10, math.inf),
        ((NEW_YEAR_MILLIS + 90_000) * 10**5 - 1, 0.0),
        (-1, 5.0),
        (-90_000, 6.0),
        (-(10**13) - 7, 7.0),
        (10**13 - 1, 8.0),
        (10**18 - 1, 8.5),
        (2**63 - 1, 9.0),
        (-(2**63), 10.0),
        (None, 11.0),
    ]
    ticks = [
        {
            "symbol": "ODDTIME",
            "trade_id": i,
            "trade_time": time,
            "price": price,
            "volume": 2.0,
        }
        for i, (time, price) in enumerate(times_and_prices)
    ]
    trade_ids = [-(2**63), -5, 0, 2**27 - 1, 2**27, 2**40, 2**63 - 1]
    return ticks + [
        {
            "symbol": "FLAT",
            "trade_id": id_,
            "trade_time": NEW_YEAR_MILLIS,
            "price": float(i),
        }
        for i, id_ in enumerate(trade_ids)
    ]


def _stored_bars():
    rng = np.random.default_rng(7)

    def random_walk(days):
        return (50 * np.exp(np.cumsum(rng.normal(0, 0.03, days)))).tolist()

    closes_by_symbol = {
        "FLAT": [0.1] * 230,
        "NOCLOSE": [None] * 12,
        "HOLES": [
            None,
            *random_walk(40),
            math.nan,
            math.inf,
            0.0,
            *random_walk(60),
            None,
        ],
        "Émoji 📈": random_walk(33),
        **{
            f"SHORT{days}": random_walk(days)
            for days in (2, 3, 4, 5, 6, 7, 12, 13, 29, 30)
        },
    }
    return [
        (
            make_bar(symbol, NEW_YEAR_MINUTE + 1440 * day, close)
            if symbol == "FLAT"
            else {
                **make_bar(
                    symbol,
                    NEW_YEAR_MINUTE + 1441 * day,
                    close,
                    *rng.uniform(0.5, 3, 2).tolist(),
                ),
                "trade_count": int(rng.integers(1, 500)),
            }
        )
        for symbol, closes in closes_by_symbol.items()
        for day, close in enumerate(closes)
    ]


def _tick_lines():
    valid_line = "1,2.5,1,2.5,1704067200000,true,false"
    files = {
        "GOOD1-trades-2021-03.csv": [
            " +2 , .5 , 1. , -1E+2 , -5 , TRUE , fAlSe ",
            "3,,,,,,",
            "",
            "-9223372036854775808,1e-999,0,0,0001704067200000,  ,true",
        ],
        "BAD-trades-.csv": [
            ",1,1,1,1,true,true",
            "9223372036854775808,1,1,1,1,true,true",
            "4,1e999,1,1,1,true,true",
            "5,NaN,1,1,1,true,true",
            "6,1d,1,1,1,true,true",
            '7,"1",1,1,1,true,true',
            "8,1,1,1,1.0,true,true",
            "9,1,1,1,1,yes,true",
            "10,\t1,1,1,1,true,true",
            "١,1,1,1,1,true,true",
            "11,1,1,1,99999999999999999999,true,true",
            f"{valid_line},",
            " ",
            valid_line,
        ],
        "_old/../a:b/[x]+50%/GOOD2-trades-{é}*.csv": [valid_line],
        "GOOD3-trades-x/notes.csv": [valid_line],
        "GOOD4-trades-2021-03.CSV": [valid_line],
    }
    return [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for path, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def _feed_messages():
    start_millis = 1_742_241_600_000

    def make_payload(*trades):
        records = [
            {"s": ' odd,"one"\n', "t": start_millis, **trade} for trade in trades
        ]
        return json.dumps({"type": "trade", "data": records})

    valid_payload = make_payload({"p": 9, "v": 9})
    payloads = [
        (0, make_payload({"v": 1}, {"p": 0, "v": 2}, {"p": -3, "c": []})),
        (1, valid_payload + " trailing"),
        (2, f"{valid_payload},{valid_payload}"),
        (3, f"[{valid_payload}]"),
        (4, valid_payload[:-1]),
        (5, valid_payload.replace('"type"', "'type'")),
        (6, '{"type":"trade","data":{"s":"X","p":1}}'),
        (7, "null"),
        (8, valid_payload + '],"x":[1'),
        (9, valid_payload + '],"envelope_closed":true} and more'),
        (59.999999, make_payload({"p": -4, "v": 1, "t": start_millis + 86_400_000})),
        (60, make_payload({"p": -5, "v": 1}, {"p": 6, "v": 1})),
        (120, make_payload({"p": 7, "v": 1})),
        (120.000001, make_payload({"p": 8, "v": 1}, {"p": 8.5, "t": None, "P": 1})),
    ]
    return [
        {
            "message_id": -i,
            "received_at": FEED_START + timedelta(seconds=offset),
            "payload": payload,
        }
        for i, (offset, payload) in enumerate(payloads, start=1)
    ]


def _live_bars():
    def make_live_bar(symbol, index, open_price, human_time):
        return {
            "symbol": symbol,
            "epoch_seconds": 1_750_000_000.000001 + 60.25 * index,
            "human_time": human_time,
            "volume_sum": 1.0,
            "max_price": 2.0,
            "open_price": open_price,
        }

    return [
        *[make_live_bar("COPIES", 0, 0.1, "")] * 100,
        *[make_live_bar("NOOPEN", i, math.nan, "2025-06-15 ") for i in range(51)],
        *[make_live_bar("LATEOPEN", i, i or None, None) for i in range(50)],
    ]


def _json_files():
    bodies = [
        '{"b": 1, "a": "1", "": "", "A": null, "x,\\"y": -2.5e3}',
        '[{"only": null}, {"only": " padded \\r\\n"}, {}]',
        '[{"a": 1}, {"a": 2, "b": 3}]',
        '[{"a": 1}, 2]',
        '[{"a": 1}, null]',
        '[{"a": 1}, "{\\"a\\": 1}"]',
        '[[{"a": 1}]]',
        '{"a": 1} {"a": 2}',
        '{"a": 1}, {"a": 2}',
        '[{"a": 1}]]',
        '{"k":1}],"z":[0',
        '{"k":1}],"values":[{"k":2}',
        '{"a": 1, "b": 2, "a": 3}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 123456789012345678901234567890123456789012, "b": 0.1234567890123456789}',
        "{}",
        "17",
        "null",
        "",
    ]
    return [
        {"file_path": f"odd/{i} é.json", "body": body} for i, body in enumerate(bodies)
    ]
