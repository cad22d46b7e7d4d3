"""Figures that later filings change, and profits averaged over years. All filings are made up."""

from __future__ import annotations

import datetime

from panelquant.operators.statements import restatements, smoothed_profits

LANDED = ("rcept_no string, stock_code string, bsns_year string, fs_div string, sj_div string, account_id string, "
          "account_nm string, thstrm_amount string, frmtrm_amount string, bfefrmtrm_amount string, currency string")


def _line(filing, year, *amounts, account="ifrs-full_Assets", name="", kind="BS", currency="KRW"):
    return (filing, "000001", year, "CFS", kind, account, name, *amounts, currency)


def test_restatements(spark):
    rows = [_line("20200315000001", "2019", "1,000", "900", "-"),
            _line("20200315000001", "2019", "1,000", "900", "-"),                       # a repeated line
            _line("20210315000001", "2020", "1,200", "1,100", "900"),                   # 2019 changed, 2018 stands
            _line("20210401000001", "2020", "1,200", " ", None),                        # says nothing about 2019
            _line("20220315000001", "2021", "1,500", "1,200", "1,000"),                 # 2019 changed back
            _line("badday00000001", "2020", "1,200", None, None, currency="USD"),       # another currency, no date
            _line("20200315000001", "2019", "-5", None, None, account="x", name="당기순이익", kind="IS"),
            _line("20210315000001", "2020", None, "5", None, account="x", name="당기순이익", kind="IS"),
            _line("20210315000001", "2020", None, "-5", None, account="x", name="당기순이익", kind="IS")]
    got = {(r["year"], r["field"], r["rcept_no"]): (r["known_date"], r["previous_rcept_no"], r["previous_amount"], r["amount"],
                                                    r["previous_currency"], r["currency"])
           for r in restatements(spark.createDataFrame(rows, LANDED)).collect()}
    day = datetime.date
    assert got == {
        (2019, "total_assets", "20210315000001"): (day(2021, 3, 15), "20200315000001", 1000, 1100, "KRW", "KRW"),
        (2019, "total_assets", "20220315000001"): (day(2022, 3, 15), "20210315000001", 1100, 1000, "KRW", "KRW"),
        (2020, "total_assets", "badday00000001"): (None, "20220315000001", 1200, 1200, "KRW", "USD"),
        (2019, "net_income", "20210315000001"): (day(2021, 3, 15), "20200315000001", -5, 5, "KRW", "KRW")}
    assert restatements(spark.createDataFrame([], LANDED)).count() == 0


def test_smoothed_profits(spark):
    rows = [("a", 2019, "CFS", "KRW", 10), ("a", 2020, "CFS", "KRW", 0), ("a", 2021, "OFS", "KRW", 99), ("a", 2022, "CFS", "KRW", -5),
            ("b", 2019, "CFS", "KRW", -1), ("b", 2020, "CFS", "KRW", -2), ("c", 2019, "CFS", "USD", 7), ("c", 2020, "CFS", "KRW", 9)]
    frame = spark.createDataFrame(rows, "stock_code string, year int, fs_div string, currency string, net_income long")
    got = {(r["stock_code"], r["year"]): r["net_income"] for r in smoothed_profits(frame).collect()}
    assert got == {("a", 2019): 10, ("a", 2020): 5, ("a", 2021): 99, ("a", 2022): -3, ("b", 2019): -1, ("b", 2020): -2,
                   ("c", 2019): 7, ("c", 2020): 9}
