"""Ingestion jobs: raw feed lines (``raw_lines``) to typed tables plus a quarantine.

See :mod:`eventlens.sources.lines` for the parse rule. Each job reads the line table once; the
filter on ``source`` reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.sources import lines as L
from eventlens.sources.tables import raw_lines


def ingest_user_behavior_lines(spark: SparkSession, data_dir: str, fail_on_malformed: bool = False) -> DataFrame:
    """Typed page-log records from well-formed ``user_behavior`` lines."""
    return L.parse_feed(raw_lines(spark, data_dir), "user_behavior", fail_on_malformed)


def ingest_ad_click_lines(spark: SparkSession, data_dir: str, fail_on_malformed: bool = False) -> DataFrame:
    """Typed click records from well-formed ``ad_clicks`` lines."""
    return L.parse_feed(raw_lines(spark, data_dir), "ad_clicks", fail_on_malformed)


def ingest_sensor_lines(spark: SparkSession, data_dir: str, fail_on_malformed: bool = False) -> DataFrame:
    """Typed readings from well-formed ``sensors`` lines."""
    return L.parse_feed(raw_lines(spark, data_dir), "sensors", fail_on_malformed)


def ingest_sensor_lines_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor lines with wrong field counts replaced by the sentinel reading."""
    return L.parse_sensors_lenient(raw_lines(spark, data_dir))


def ingest_region_event_lines(spark: SparkSession, data_dir: str, fail_on_malformed: bool = False) -> DataFrame:
    """Typed place events from well-formed ``region_events`` lines."""
    return L.parse_feed(raw_lines(spark, data_dir), "region_events", fail_on_malformed)


def ingest_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: every line its feed rejects, with the reason."""
    return L.line_rejects(raw_lines(spark, data_dir))


# Oracles in DuckDB SQL over a view named raw_lines. Fields follow the feed split: trailing empty
# fields dropped; an integer field is an optional sign and ASCII digits within its type's range.
_FIELDS = """
SELECT seq, source, line,
       CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
FROM raw_lines
"""


def _int(expr: str, kind: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {kind}) END)"


_UB_OK = " AND ".join(f"{_int(f'f[{i}]', t)} IS NOT NULL" for i, t in ((1, "BIGINT"), (2, "BIGINT"), (3, "INTEGER"), (5, "BIGINT")))
_AD_OK = " AND ".join(f"{_int(f'f[{i}]', 'BIGINT')} IS NOT NULL" for i in (1, 2, 5))
_SE_OK = f"{_int('f[2]', 'BIGINT')} IS NOT NULL AND {_int('f[3]', 'INTEGER')} IS NOT NULL"
_RE_OK = f"{_int('f[3]', 'BIGINT')} IS NOT NULL"

INGEST_USER_BEHAVIOR_LINES_SQL = f"""
SELECT seq, {_int('f[1]', 'BIGINT')} AS user_id, {_int('f[2]', 'BIGINT')} AS item_id,
       {_int('f[3]', 'INTEGER')} AS category_id, f[4] AS behavior, {_int('f[5]', 'BIGINT')} AS ts_s
FROM ({_FIELDS}) WHERE source = 'user_behavior' AND len(f) >= 5 AND {_UB_OK}
"""

INGEST_AD_CLICK_LINES_SQL = f"""
SELECT seq, {_int('f[1]', 'BIGINT')} AS user_id, {_int('f[2]', 'BIGINT')} AS ad_id,
       f[3] AS province, f[4] AS city, {_int('f[5]', 'BIGINT')} AS ts_s
FROM ({_FIELDS}) WHERE source = 'ad_clicks' AND len(f) >= 5 AND {_AD_OK}
"""

INGEST_SENSOR_LINES_SQL = f"""
SELECT seq, f[1] AS id, {_int('f[2]', 'BIGINT')} AS ts_ms, {_int('f[3]', 'INTEGER')} AS vc
FROM ({_FIELDS}) WHERE source = 'sensors' AND len(f) >= 3 AND {_SE_OK}
"""

INGEST_SENSOR_LINES_LENIENT_SQL = f"""
SELECT seq,
       CASE WHEN len(f) = 3 THEN f[1] ELSE '0' END AS id,
       CASE WHEN len(f) = 3 THEN {_int('f[2]', 'BIGINT')} ELSE 2 END AS ts_ms,
       CASE WHEN len(f) = 3 THEN {_int('f[3]', 'INTEGER')} ELSE 2 END AS vc,
       len(f) <> 3 AS is_malformed
FROM ({_FIELDS}) WHERE source = 'sensors' AND (len(f) <> 3 OR ({_SE_OK}))
"""

INGEST_REGION_EVENT_LINES_SQL = f"""
SELECT seq, f[1] AS province, f[2] AS city, {_int('f[3]', 'BIGINT')} AS ts_ms
FROM ({_FIELDS}) WHERE source = 'region_events' AND len(f) >= 3 AND {_RE_OK}
"""

INGEST_LINE_REJECTS_SQL = f"""
SELECT seq, source, line, reason FROM (
  SELECT seq, source, line,
    CASE source
      WHEN 'user_behavior' THEN CASE WHEN len(f) < 5 THEN 'too_few_fields' WHEN NOT ({_UB_OK}) THEN 'bad_number' END
      WHEN 'ad_clicks' THEN CASE WHEN len(f) < 5 THEN 'too_few_fields' WHEN NOT ({_AD_OK}) THEN 'bad_number' END
      WHEN 'sensors' THEN CASE WHEN len(f) < 3 THEN 'too_few_fields' WHEN NOT ({_SE_OK}) THEN 'bad_number' END
      WHEN 'region_events' THEN CASE WHEN len(f) < 3 THEN 'too_few_fields' WHEN NOT ({_RE_OK}) THEN 'bad_number' END
      ELSE 'unknown_source' END AS reason
  FROM ({_FIELDS}))
WHERE reason IS NOT NULL
"""
