"""Readers for the market tables, each with an explicit schema.

Schemas are declared rather than inferred: inference reads data twice, types a
``yyyy-MM`` label as a timestamp and a numeric column holding ``NA`` as text.
Every reader takes the folder that holds the tables; nothing here names a
location of its own.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

QUOTES_SCHEMA = T.StructType(
    [
        T.StructField("quote_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("obs_ts", T.TimestampNTZType()),
        T.StructField("price_text", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
    ]
)

PERIOD_PRICES_SCHEMA = T.StructType(
    [
        T.StructField("series_code", T.StringType()),
        T.StructField("period_label", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)

MEMBER_RETURNS_SCHEMA = T.StructType(
    [
        T.StructField("panel_code", T.StringType()),
        T.StructField("period_end", T.DateType()),
        T.StructField("member", T.StringType()),
        T.StructField("ret", T.DoubleType()),
    ]
)

CONSTITUENTS_SCHEMA = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("panel_code", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("sector", T.StringType()),
    ]
)

SCHEMAS = {
    "quotes": QUOTES_SCHEMA,
    "monthly_prices": PERIOD_PRICES_SCHEMA,
    "annual_prices": PERIOD_PRICES_SCHEMA,
    "member_returns": MEMBER_RETURNS_SCHEMA,
    "constituents": CONSTITUENTS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return posixpath.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "quotes")


def read_monthly_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "monthly_prices")


def read_annual_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "annual_prices")


def read_member_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "member_returns")


def read_constituents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "constituents")
