"""Small raw tables of edge-case rows. All data is synthetic, and much is deliberately malformed."""

import json
import math
from pathlib import Path

import numpy as np

from tests.support import append_parquet_file, day, arrival_time, month
from tidemark.sources import schemas

EDGE_CASE_STRINGS = [
    "",
    " ",
    '  "quoted", with\\ backslash\\',
    "two\nlines\r\nand a\rreturn\n",
    "#comment",
    "\\N",
    "null",
    '""',
    "\ttab\t",
    "\N{ZERO WIDTH NO-BREAK SPACE}\N{GRINNING FACE}",
    "nul\0inside",
]

SCHEMES = [
    (1, "Plain", "A", None),
    (2, None, "A", "R"),
    (3, "Reinvestment only", None, "B"),
    (4, "No ISIN", None, None),
    (5, "Empty ISIN", "", None),
    (6, "Other case", "a", None),
    (7, "Unnamed listing", "U", None),
    (8, "Never answered", "B", None),
    *[(20 + i, text, "B", text) for i, text in enumerate(EDGE_CASE_STRINGS)],
]
BROKER_FUNDS = [
    ("A", "House", "Older", "growth", "equity", "direct", "2024-01-01"),
    (
        "A",
        "\N{GRINNING FACE}",
        "Astral",
        "growth",
        "debt",
        "direct",
        " 2025-01-01 10:30:00 ",
    ),
    (
        "A",
        "\N{FULLWIDTH TILDE}",
        "Wins by code point",
        None,
        "debt",
        None,
        "2025-01-01",
    ),
    ("A", None, "Null house", "growth", "equity", "direct", "2025-01-01"),
    ("A", "A house", "No date", "growth", "equity", "direct", "2025-02-30"),
    ("", "", None, "", "", "", ""),
    ("B", "House", "Twice", "payout", None, "regular", "2025-1-1"),
    ("B", "House", "Twice", "payout", None, "regular", "2025-01-01T00:00"),
    ("U", None, None, "payout", "debt", "regular", "0000-00-00"),
    (None, None, None, None, None, None, None),
]
_PAGES = [
    '[{"schemeCode": 1, "schemeName": "Plain", "isinGrowth": "A"}, 7, null, "text", [{}], {}]',
    '[{"schemeCode": "2"}, {"schemeCode": 2.5}, {"SchemeCode": 3}, {"schemeCode": true}]',
    '[{"schemeCode": 99999999999999999999}, {"schemeCode": 4, "schemeName": ""}]',
    '\n [ {"schemeCode": 9, "schemeName": "b", "isinGrowth": "B"}, {"schemeCode": 9} ]\n',
    json.dumps(
        [
            {"schemeCode": 40 + i, "schemeName": t}
            for i, t in enumerate(EDGE_CASE_STRINGS)
        ]
    ),
    '[{"schemeCode": 10}, {"schemeCode": 1',
    '[{"schemeCode": 11}] trailing',
    '[{"schemeCode": 12}]]',
    '[{"schemeCode": 13}], []',
    "[{'schemeCode': 14}]",
    '{"schemeCode": 15}',
    "[]",
    "",
    None,
]
_QUOTES = [
    ("01-01-2022", "10", 1),
    ("1-1-2022", "9.5", 1),
    (" 03-01-2022 ", " 11.0 ", 1),
    ("03-01-2022", "N.A.", 5),
    ("04-01-2022", "12", 1),
    ("04-01-2022", "11.5", 2),
    ("29-02-2024", "0011.50", 1),
    ("31-12-2024", "11500", 9),
    ("01-01-2025", "11500000", 1),
    *[
        (text, "10", 1)
        for text in ("29-02-2023", "2022-01-05", "05-01-22", "05-01-2022\n")
    ],
    *[(text, "10", 1) for text in ("", None)],
    *[
        ("06-01-2022", text, 1)
        for text in (
            "0.0",
            "-1",
            "+1",
            "1e3",
            "1,000",
            ".5",
            "5.",
            "5d",
            "\t5",
            "NaN",
            "9" * 400,
        )
    ],
]


def _response_body(scheme_code: object, items: object) -> str:
    return json.dumps({"meta": {"scheme_code": scheme_code}, "data": items})


_ITEMS = [
    {"date": "31-12-2024", "nav": "1"},
    {"date": "04-01-2022", "nav": 13},
    {"date": "04-01-2022", "nav": "12.9"},
    {"date": " 3-1-2022", "nav": "11"},
    {"date": "31-12-2021", "nav": 1e-05},
    {"date": "30-12-2021", "nav": "1e-05"},
    {"date": "29-12-2021", "nav": True},
    {"date": "28-12-2021", "nav": -2},
    {"date": 20211227, "nav": {"value": 1}},
    {},
    None,
    "text",
    ['{"date": "01-01-2020"}'],
]
_RESPONSES = [
    (1, 3, 200, _response_body(1, _ITEMS)),
    (1, 4, 200, _response_body(1, _ITEMS)[:-1]),
    (2, 3, 200, _response_body(777, _ITEMS[:3])),
    (2, 3, 200, _response_body(2, [])),
    (4, 3, 200, _response_body(4, _ITEMS[:3])),
    (5, 3, 500, _response_body(5, _ITEMS)),
    (5, 4, None, None),
    (20, 3, 200, _response_body("20", _ITEMS)),
    (21, 3, 200, _response_body(21, _ITEMS[0])),
    (22, 3, 200, f"[{_response_body(22, _ITEMS)}]"),
    (23, 3, 200, _response_body(23, _ITEMS) + "}"),
    (24, 3, 200, "<html></html>"),
]
INSTRUMENTS = [
    (5, "ONE", "X", "X", "First listing"),
    (9, "ONE", "Y", "Y", None),
    (-3, "one", "", "X", ""),
    *[(100 + i, text, "X", "X", text) for i, text in enumerate(EDGE_CASE_STRINGS)],
]
_CANDLES = [
    (-53.5, 100.0, 1),
    (-44.25, 101.0, 1),
    (-29.51, 99.0, 0),
    (-29.5, 102.0, 1),
    (-29.5, math.nan, 2),
    (-5.5, 104.0, 1),
    (-5.5, 103.0, 2),
    (18.5, 105.0, 1),
    *[(-500, invalid_price, 1) for invalid_price in (None, 0.0, -1.0, math.inf)],
]
_CHUNKS = [
    {
        "date": ["2003-01-02", "2003-01-03", "2009-01-01"],
        "closing_value": [10, 11.5, 1.2e1],
    },
    {
        "date": ["2003-01-03", "2003-1-4", " 2003-01-05", None],
        "closing_value": [11, 1, 1, 1],
    },
    {
        "date": ["2003-01-06", "2003-01-07", "2003-01-08"],
        "closing_value": ["5", True, None],
    },
    {"date": ["2003-01-09"], "closing_value": [1, 2]},
    {"date": "2003-01-10", "closing_value": 1},
    {"date": []},
    None,
]


def _inflation_series() -> dict[int, dict[int, float | None]]:
    """Return inflation values keyed by series ID, then by month index."""
    rng = np.random.default_rng(1)

    def generate_random_walk(start: int, stop: int) -> dict[int, float]:
        level = (
            5
            + rng.normal(0, 0.3, stop - start).cumsum()
            + rng.normal(0, 0.2, stop - start)
        )
        return dict(zip(range(start, stop), level.round(2).tolist()))

    return {
        1: generate_random_walk(0, 152)
        | {0: None, 87: math.nan, 88: math.inf, 139: 0.0, 143: 0.0, 151: None},
        2: {
            i: value
            for i, value in generate_random_walk(90, 146).items()
            if not 100 < i < 106
        },
        3: dict.fromkeys(range(152), 0.1) | {50: None},
        4: dict.fromkeys(range(30)),
        5: {60: -1.5},
        6: generate_random_walk(130, 150) | {135: None},
        7: generate_random_walk(0, 100),
        8: {i: 0.25 * i for i in range(140)},
        9: generate_random_walk(100, 152),
    }


def write(data_dir: Path) -> str:
    """Write all raw tables to ``data_dir`` and return its path."""
    rng = np.random.default_rng(2)
    inflation_rows = [
        (series_id, f" {month(i).month}/01/{month(i).year}", value, arrival_time(i))
        for series_id, series in _inflation_series().items()
        for i, value in series.items()
    ]
    inflation_rows += [
        (1, text, 99.0, arrival_time(999))
        for text in ("3/15/2015", "13/1/2015", "Mar-15", None)
    ]
    inflation_rows += [
        (1, "4/1/2015", value, arrival_time(999)) for value in (-0.5, -0.7, None)
    ]
    food_inflation_rows = [
        (k, month(i), rng.normal(5), arrival_time(i))
        for k in (1, 2, 3, 8, 77)
        for i in range(12, 150)
    ]
    food_inflation_rows += [(9, month(i), 2.0, arrival_time(i)) for i in range(12, 152)]
    food_inflation_rows += [
        (1, month(141), 0.0, arrival_time(999)),
        (1, None, 1.0, arrival_time(1)),
    ]
    rate_rows = [
        (name, month(i).replace(day=d), rng.normal(70, 5), arrival_time(i))
        for name in ("crude", "fx", "Crude")
        for i in range(152)
        for d in (3, 17)
        if i != 40
    ]
    rate_rows += [
        ("policy", month(i).replace(day=1 + i % 2), 4 + i % 3.0, arrival_time(i))
        for i in range(5, 85, 7)
    ]
    rate_rows += [
        ("tbill", day("2022-01-04"), rate, arrival_time(1))
        for rate in (4.0, 5.0, math.nan, None)
    ]
    closes = [10.0, None, 11.0, 0.0, math.nan, 12.0, 12.5, 11.5]
    tables = {
        schemas.SCHEMES: SCHEMES,
        schemas.BROKER_FUNDS: BROKER_FUNDS,
        schemas.SCHEME_PAGES: [
            (i, arrival_time(1.000001), body) for i, body in enumerate(_PAGES)
        ],
        schemas.NAV_QUOTES: [
            *[
                (code, date, nav, arrival_time(hours))
                for code in (1, 1, 23)
                for date, nav, hours in _QUOTES
            ],
            (2, "01-01-2022", "5", arrival_time(1)),
            (3, None, None, arrival_time(1)),
        ],
        schemas.NAV_PAYLOADS: [
            (
                i,
                code,
                f"https://funds.example/mf/{code}",
                arrival_time(hours),
                status,
                body,
            )
            for i, (code, hours, status, body) in enumerate(_RESPONSES)
        ],
        schemas.INSTRUMENTS: INSTRUMENTS,
        schemas.CANDLES: [
            *[
                (token, arrival_time(event_hours), price, arrival_time(fetch_hours))
                for token in (5, 9, 103, 55)
                for event_hours, price, fetch_hours in _CANDLES
            ],
            (5, None, 1.0, arrival_time(1)),
        ],
        schemas.PRICE_CHUNKS: [
            (
                5,
                day("2001-01-01"),
                day(f"{2006 + 5 * (i > 4)}-01-01"),
                arrival_time(i),
                json.dumps(body),
            )
            for i, body in enumerate(_CHUNKS)
        ],
        schemas.WIDE_QUOTES: [
            (
                day(f"2022-01-0{i + 1}"),
                *[v for t in range(4) for v in (closes[i - t], None, None)],
            )
            for i in range(len(closes))
        ],
        schemas.INFLATION: inflation_rows,
        schemas.FOOD_INFLATION: food_inflation_rows,
        schemas.MARKET_RATES: rate_rows,
    }
    failed_response_body = json.dumps({"date": ["2002-02-02"], "closing_value": [1e6]})
    responses = [
        (*request, 200, body) for *request, body in tables[schemas.PRICE_CHUNKS]
    ]
    responses += [
        (*responses[0][:4], status, failed_response_body) for status in (500, None)
    ]
    tables[schemas.PRICE_PAYLOADS] = [
        (-i, *response) for i, response in enumerate(responses)
    ]
    for table, rows in tables.items():
        append_parquet_file(data_dir, table, rows)
    return str(data_dir)
