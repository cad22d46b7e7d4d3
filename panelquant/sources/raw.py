"""Readers for the raw feed tables, each with an explicit schema.

Raw feeds arrive as Parquet with text columns exactly as delivered (numbers
with thousands separators, blanks, dashes). Schemas are fixed here so a file
with an all-null column or a missing optional column still reads the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelquant.sources.writers import table_exists

S = T.StringType()


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, S, True) for n in names]


RAW_SCHEMAS: dict[str, T.StructType] = {
    "listing_raw": T.StructType(_strings(
        "bas_dt", "srtn_cd", "isin_cd", "itms_nm", "mrkt_ctg", "corp_nm", "crno")),
    "corp_codes": T.StructType(_strings(
        "corp_code", "corp_name", "stock_code", "modify_date", "induty_code")),
    "daily_quotes": T.StructType(_strings(
        "bas_dt", "srtn_cd", "itms_nm", "mrkt_ctg", "clpr", "mkp", "flt_rt",
        "lstg_st_cnt", "mrkt_tot_amt") + [T.StructField("fetched_at", T.TimestampNTZType(), True)]),
    "statement_lines": T.StructType(_strings(
        "rcept_no", "corp_code", "stock_code", "bsns_year", "fs_div", "sj_div", "account_id",
        "account_nm", "thstrm_amount", "frmtrm_amount", "bfefrmtrm_amount", "currency")),
    "dividend_lines": T.StructType(_strings(
        "rcept_no", "corp_code", "stock_code", "bsns_year", "se", "stock_knd", "thstrm",
        "frmtrm", "lwfr", "stlm_dt")),
    "fx_quotes": T.StructType(_strings(
        "search_date", "cur_unit", "cur_nm", "deal_bas_r", "ttb", "tts")),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw feed table from ``data_dir`` with its fixed schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


class RawFeeds:
    """The six raw feeds of one data folder, read lazily.

    With ``partial``, a folder may lack tables; those have no rows.
    """

    def __init__(self, spark: SparkSession, data_dir: str, partial: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.partial = partial

    def has(self, name: str) -> bool:
        """Whether the folder holds rows of a table, or must hold it."""
        return not self.partial or table_exists(self.spark, table_path(self.data_dir, name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            if not self.has(name):
                df = self.spark.createDataFrame([], RAW_SCHEMAS[name])
            else:
                df = read_raw(self.spark, self.data_dir, name)
            setattr(self, name, df)
            return df
        raise AttributeError(name)
