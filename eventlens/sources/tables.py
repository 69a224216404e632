"""Typed readers for the event tables.

Each table is one Parquet dataset under a data folder. Readers only open the files; Catalyst
prunes the columns and pushes the filters of whatever query is built on top into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Table name -> Spark schema as stored.
SCHEMAS = {
    "behavior_log": "seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, ts_s bigint",
    "ad_click_log": "seq bigint, user_id bigint, ad_id bigint, province string, city string, ts_s bigint",
    "sensor_readings": "seq bigint, id string, ts_ms bigint, vc int, arrival_time timestamp, reported_at string",
    "region_events": "seq bigint, province string, city string, ts_ms bigint",
    "token_lines": "seq bigint, arrival_time timestamp, value string",
    "raw_lines": "seq bigint, source string, arrival_time timestamp, line string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one event table; the schema is fixed, never inferred."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def behavior_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "behavior_log")


def ad_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_click_log")


def sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def region_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "region_events")


def token_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "token_lines")


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_lines")
