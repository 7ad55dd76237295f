"""Small input tables covering edge cases. All names, prices and malformed files are synthetic test data."""

import datetime as dt
import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from signalframe.sources.tables import SCHEMAS, table_path

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
LAST_DAY = dt.date(2024, 3, 20)
INVALID_PRICES = [None, math.nan, math.inf, -math.inf, 0.0, -3.5]
EDGE_CASE_SYMBOLS = [
    "",
    " PAD",
    "pad ",
    "007",
    "A/B",
    "X_Y",
    'Q"U,O',
    "TWO\r\nLINES",
    "ÉTÉ",
    "100%0A",
    "Date",
    "L" * 300,
]


def make_dates(n: int, step: int = 2, last: dt.date = LAST_DAY) -> list[dt.date]:
    return [last - dt.timedelta(days=step * offset) for offset in reversed(range(n))]


def walk(n: int, seed: int, start: float = 50.0, reversal: float = 0.4) -> list[float]:
    """Generate a random walk of prices, rounded to cents, with negatively autocorrelated returns."""
    shocks = np.random.default_rng(seed).standard_t(5, n) * 0.01
    returns = [0.0]
    for shock in shocks:
        returns.append(shock - reversal * returns[-1])
    return np.round(start * np.exp(np.cumsum(returns[1:])), 2).tolist()


def make_edge_case_series() -> dict[str, list[float]]:
    prices_with_outlier = walk(560, 5)
    prices_with_outlier[20] = 1e14
    return {
        "WALK": walk(420, 1),
        "BRK.B": walk(330, 2, start=3e8),
        "PENNY": walk(300, 3, start=1.0),
        "SPIKE": prices_with_outlier,
        "CONSTANT": [10.1] * 290,
        "SEESAW": [100.0, 101.0] * 145,
        "STAIRS": [round(20 + 0.01 * day, 2) for day in range(282)],
        "WEEKLY": [100.0002, 100.0002, 100.0002, 100.0001, 100.0] * 12,
        "DOUBLING": [2.0**day for day in range(20)],
        "LAST_JUMP": [5.0] * 12 + [6.0],
        **{
            f"ROWS_{n}": walk(n, 100 + n)
            for n in (1, 2, 4, 5, 6, 7, 8, 9, 10, 12, 181, 252, 253, 281)
        },
    }


def make_quote_rows() -> list[tuple]:
    rng, rows = np.random.default_rng(0), []

    def add_quote(symbol, day, close, days_late=0):
        published_at = dt.datetime.combine(day or LAST_DAY, dt.time(21)) + dt.timedelta(
            days=days_late
        )
        high = INVALID_PRICES[len(rows) % 6]
        volume = None if len(rows) % 9 == 0 else len(rows) * 10**9
        rows.append(
            (
                len(rows),
                symbol,
                day,
                high,
                1e-7,
                12345678.9,
                close,
                volume,
                close,
                published_at,
            )
        )

    for symbol, prices in make_edge_case_series().items():
        for day, price in zip(make_dates(len(prices)), prices):
            add_quote(symbol, day, price)
    for seed, symbol in enumerate([*EDGE_CASE_SYMBOLS, "UNLISTED"]):
        for day, price in zip(make_dates(45, step=20), walk(45, 200 + seed)):
            add_quote(symbol, day, price)
    for day, price in zip(make_dates(400, step=3), walk(400, 4)):
        add_quote("REVISED", day, price, days_late=int(rng.choice([0, 0, 0, 500])))
        for days_late in rng.choice([0, 1, 300, 700, 1100], rng.integers(4)):
            is_retracted = rng.random() < 0.15
            close = (
                INVALID_PRICES[rng.integers(6)]
                if is_retracted
                else round(price + rng.random(), 2)
            )
            add_quote("REVISED", day, close, int(days_late))
    for day, price in zip(make_dates(20, last=dt.date(2023, 6, 1)), walk(20, 6)):
        add_quote("LATE", day, price, days_late=400)
        add_quote("WITHDRAWN", day, price)
        add_quote("WITHDRAWN", day, None, days_late=400)
    for day in (dt.date(2014, 2, 27), dt.date(2024, 3, 1)):
        add_quote("OUTSIDE", day, 1.0)
    for day in (dt.date(2014, 2, 28), dt.date(2024, 2, 29)):
        add_quote("ON_THE_EDGE", day, math.nan)
    for symbol, day in [
        (None, LAST_DAY),
        (None, LAST_DAY),
        ("UNDATED", None),
        ("UNDATED", None),
        (None, None),
    ]:
        add_quote(symbol, day, 1.0)
    return rows


def make_eod_rows() -> list[tuple]:
    rows = [
        (symbol, day, price, f"own {symbol}")
        for symbol, prices in make_edge_case_series().items()
        for day, price in zip(make_dates(len(prices)), prices)
    ]
    for seed, symbol in enumerate([".IDX", "EUR=", "eur="]):
        for index, (day, price) in enumerate(
            zip(make_dates(340), walk(340, 300 + seed))
        ):
            if index % 61 != seed:
                rows.append(
                    (
                        symbol,
                        day,
                        INVALID_PRICES[index % 6] if index % 47 == 9 + seed else price,
                        "shared",
                    )
                )
    for index, (day, price) in enumerate(zip(make_dates(30), walk(30, 7))):
        rows += [("PRICED", day, price, "emptied"), ("UNPRICED", day, None, "emptied")]
        rows += [
            ("MOVER", day, price, "before" if index < 18 else "after"),
            ("STAYER", day, price + 1, "before"),
        ]
    return rows


def make_signal_rows() -> list[tuple]:
    rng, rows = np.random.default_rng(1), []
    for symbol in [
        "WALK",
        "PENNY",
        "CONSTANT",
        "STAIRS",
        "REVISED",
        "ROWS_1",
        "ROWS_2",
        "UNKNOWN",
        *EDGE_CASE_SYMBOLS,
    ]:
        for day in make_dates(60, step=1):
            stance = [-1, 0, 1, 1, None, 2][rng.integers(6)]
            rows += [
                (symbol, strategy, day, stance)
                for strategy in ("swing", "Swing", "réversion", "value,deep")
            ]
    for day in make_dates(90, step=1):
        rows += [
            ("STAIRS", "always long", day, 1),
            ("WALK", "returns", day, -1),
            ("SEESAW", "returns", day, 1),
        ]
    return rows


def make_forecast_rows() -> list[tuple]:
    probabilities = [
        0.0,
        0.5,
        1.0,
        0.2,
        0.7,
        0.500001,
        None,
        math.nan,
        -0.1,
        1.1,
        math.inf,
    ]
    return [
        (symbol, model, day, probabilities[(index + len(model)) % len(probabilities)])
        for symbol in ("PENNY", "EUR=", "CONSTANT", "ROWS_1", "UNKNOWN")
        for model in ("net", "Net ")
        for index, day in enumerate(make_dates(120, step=1))
    ]


def make_quote_file_rows() -> list[tuple]:
    header = "Date,High,Low,Open,Close,Volume,Adj Close,Name"
    dirty_lines = [
        header,
        "2024-01-02,2,1,1.5,1.75,1200,1.7,OTHER",
        "",
        "2024-01-03,+2.,.5,1e1,-3,1200.0,0,A",
        header,
        "2024-01-04,NaN,inf,#N/A,null,12.5,1e999,A",
        "2024-01-05, 2,2 ,1d,0x10,,Infinity,A",
        "2024-01-02,2,1,1.5,1.80,-7,1.7,A",
        "2024-02-30,2,1,1,1,1,1,A",
        "2024/01/08,2,1,1,1,1,1,A",
        "2024-1-9,2,1,1,1,1,1,A",
        "0000-01-01,2,1,1,1,1,1,A",
        "2024-01-10,2,1,1,1,1,1,A,extra",
        "2024-01-11,2,1,1,5,99999999999999999999,1,A",
        "2024-01-12,2,1",
    ]
    return [
        ("A_data.csv", "\n".join(dirty_lines)),
        ("A_B_data.csv", "Date,Close\n2024-01-02,91\n2024-01-04,92\n2024-01-20,93\n"),
        ("A_A_data.csv", "Date,Close\n2024-01-20,94\n"),
        (
            "BRK.B_data.csv",
            f"{BYTE_ORDER_MARK}Date,Name,Close\r\n2024-01-03,x,7\r\n\r\n2024-01-02,x,8\r\n",
        ),
        (".IDX_data.csv", "Close,Close,Date\n1,2,2024-01-02"),
        ("_data.csv", "Date,Close\n2024-01-02,3\n"),
        (
            'É, "a/b:c" 5%41+[x]_data.csv',
            "Date,Close\n2024-01-02,12345678.9\n2024-01-03,4\r5\n",
        ),
        ("UNPRICED_data.csv", "Date,Close\n2024-01-25,\n"),
        ("HEADER_data.csv", f"{header}\n"),
        ("NOCLOSE_data.csv", "Date,close\n2024-01-02,1\n"),
        ("BLANK_data.csv", "\nDate,Close\n2024-01-02,1\n"),
        ("PAGE_data.csv", "<html>Try again later</html>"),
        ("EMPTY_data.csv", ""),
        ("NULL_data.csv", None),
        ("UPPER_DATA.CSV", "Date,Close\n2024-01-02,1\n"),
        ("DRAFT_data.csv.tmp", None),
        ("archive.gz", "not compressed at all"),
    ]


def make_sheet_rows() -> list[tuple]:
    price_rows = zip(
        make_dates(300), walk(300, 8), walk(300, 9), [""] * 47 + walk(253, 10)
    )
    data_lines = [
        f"{day},{a},{'#N/A' if day.day == 5 else b},{c},2.5,,-1"
        for day, a, b, c in price_rows
    ]
    header = "Date,A,,A,Date,b"
    dirty_csv = "\n".join(
        [
            header,
            "2024-01-02,1,2,3,4,5",
            "2024-01-03,1,2",
            "",
            header,
            "2024-01-02,,7,8,inf,0",
            "2024-",
        ]
    )
    return [
        (
            "long.csv",
            "\r\n".join(
                [
                    f"{BYTE_ORDER_MARK},A.O,.IDX,LATE,PEG=,NONE,NEGATIVE",
                    *reversed(data_lines),
                    "",
                ]
            ),
        ),
        (
            "twin.csv",
            "\n".join(
                [
                    "Date,A.O",
                    *(
                        f"{day},{price}"
                        for day, price in zip(make_dates(300), walk(300, 8))
                    ),
                ]
            ),
        ),
        ("_dirty.txt", dirty_csv),
        ("dated header.csv", "2024-01-01,A\n2024-01-02,1\n"),
        ("dates.csv", "Date\n2024-01-02\n"),
        ("header.csv", "Date,A"),
        ("empty.csv", ""),
        ("null.csv", None),
    ]


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Convert rows to an Arrow table with the schema of input table ``name``."""
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    return pa.table(
        {
            col: pa.array([row[i] for row in rows], ARROW_TYPES[dtype])
            for i, (col, dtype) in enumerate(fields)
        }
    )


def write_edge_case_tables(data_dir: str) -> None:
    """Write all input tables in random row order, adding duplicates to the tables that allow them."""
    quotes = make_quote_rows()
    universe_symbols = sorted({row[1] for row in quotes} - {None, "UNLISTED"}) + [
        None,
        "UNKNOWN",
        "walk",
        "A, B\nC",
        " ",
    ]
    tables_allowing_duplicates = {
        "quotes": quotes,
        "universe": [(symbol,) for symbol in universe_symbols],
        "eod_prices": make_eod_rows(),
        "signals": make_signal_rows(),
        "forecasts": make_forecast_rows(),
    }
    tables = {
        name: rows + rows[::7] for name, rows in tables_allowing_duplicates.items()
    }
    for name, rows in {
        **tables,
        "quote_files": make_quote_file_rows(),
        "price_sheets": make_sheet_rows(),
    }.items():
        shuffled = make_arrow_table(name, rows).take(
            np.random.default_rng(2).permutation(len(rows))
        )
        pq.write_table(shuffled, table_path(data_dir, name))
