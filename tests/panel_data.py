"""A made-up market whose back-tests can go wrong: 120 eligible stocks, two markets, splits.

All companies are financial ones, which the quality filter exempts. Stocks trade
on few days, some of them rebalance dates. Some prices halve inside a holding
period, some on its last day, and some stocks appear late.
"""

from __future__ import annotations

import datetime
import random

from panelquant.operators.statements import FIELD_ACCOUNTS
from panelquant.sources.raw import RAW_SCHEMAS

CODES = [f"{n:06d}" for n in range(1, 121)]
DAYS = sorted([f"{y}{m:02d}28" for y in range(2019, 2024) for m in range(1, 13)] + ["20220331", "20220630", "20210331"])
SPLITS = {("000003", "20210628"), ("000007", "20220331"), ("000010", "20220331"), ("000021", "20220728"),
          ("000040", "20211128")}
LATE = {"000050": "20210428", "000051": "20220331"}


def closes() -> dict[str, dict[str, int]]:
    """Close of every stock on every day it trades."""
    rnd, out = random.Random(7), {}
    for code in CODES:
        price, out[code] = rnd.uniform(5e3, 5e4), {}
        for day in DAYS:
            price *= rnd.uniform(0.85, 1.19) * (0.5 if (code, day) in SPLITS else 1)
            if day >= LATE.get(code, ""):
                out[code][day] = round(price)
    return out


def write_panel(spark, folder: str) -> str:
    rnd = random.Random(8)

    def write(name, rows):
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")

    write("listing_raw", [("20231228", "A" + c, None, f"Company {c}", "KOSPI" if int(c) % 3 else "KOSDAQ", None, None)
                          for c in CODES])
    write("corp_codes", [("9" + c + "0", f"Company {c}", c, "20200101", "64110") for c in CODES])
    fetched = datetime.datetime(2024, 1, 1)
    write("daily_quotes", [(d, c, None, None, str(p), str(p), "0", "1000000", None, fetched)
                           for c, days in closes().items() for d, p in days.items()])
    lines, dividends = [], []
    for c in CODES:
        for year in range(2018, 2023):
            filing = f"{year + 1}0315{c}"
            for _, ids, names, types in FIELD_ACCOUNTS:
                amounts = [str(rnd.randint(10**8, 10**10)) for _ in range(3)]
                lines.append((filing, "9" + c + "0", c, str(year), "CFS", types[0], ids[0], names[0], *amounts, "KRW"))
            dividends.append((filing, "9" + c + "0", c, str(year), "주당 현금배당금(원)", "보통주",
                              str(rnd.randint(0, 900)), "-", "-", f"{year}-12-31"))
    write("statement_lines", lines)
    write("dividend_lines", dividends)
    write("fx_quotes", [("20231228", "USD", "dollar", "1,300", None, None)])
    return folder
