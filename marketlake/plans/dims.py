"""Dimension jobs: build and write the warehouse dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import dimensions
from marketlake.plans import inputs
from marketlake.session import prepare
from marketlake.sources import sinks
from marketlake.sources.tables import read_table


def dim_sku_snapshot(spark: SparkSession, data_dir: str, dt: str = "2024-03-03", out_dir: str | None = None) -> DataFrame:
    """Daily product snapshot written as partition ``dt`` (ORC, snappy); returns the written rows."""
    snap = dimensions.dim_sku(inputs.catalog_changes(spark, data_dir), dt)
    path = out_dir or sinks.job_folder(spark, "dim_sku")
    sinks.write_partitioned_orc(snap, path, "dt")
    return spark.read.orc(path).filter(f"dt = date'{dt}'").select(*snap.columns)


def dim_user_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """User versions with start and end dates, written partitioned by end date."""
    hist = dimensions.dim_user_history(inputs.db_changes(spark, data_dir))
    path = out_dir or sinks.job_folder(spark, "dim_user_history")
    sinks.write_partitioned_orc(hist.withColumn("dt", hist["end_date"]), path, "dt")
    return spark.read.orc(path).select(*hist.columns)


def dim_date(spark: SparkSession, data_dir: str, start: str = "2023-01-01", end: str = "2025-12-31") -> DataFrame:
    """Calendar dimension with holidays."""
    prepare(spark)
    return dimensions.dim_date(read_table(spark, data_dir, "holiday_days"), start, end)


def dim_province(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Province dimension, written unpartitioned (ORC, snappy)."""
    prov = dimensions.dim_province(inputs.catalog_changes(spark, data_dir))
    path = out_dir or sinks.job_folder(spark, "dim_province")
    prov.write.mode("overwrite").option("compression", "snappy").orc(path)
    return spark.read.orc(path)


def dim_coupon(spark: SparkSession, data_dir: str, dt: str = "2024-03-03", out_dir: str | None = None) -> DataFrame:
    """Coupon dimension; raw and decoded forms written under partition ``dt``."""
    catalog = inputs.catalog_changes(spark, data_dir)
    decoded = dimensions.dim_coupon(catalog)
    path = out_dir or sinks.job_folder(spark, "dim_coupon")
    sinks.write_raw_and_decoded(catalog, "coupon_info", decoded, path, dt)
    return spark.read.orc(f"{path}/decoded").filter(f"dt = date'{dt}'").select(*decoded.columns)


def dim_activity(spark: SparkSession, data_dir: str, dt: str = "2024-03-03", out_dir: str | None = None) -> DataFrame:
    """Promotion-rule dimension; raw and decoded forms written under partition ``dt``."""
    catalog = inputs.catalog_changes(spark, data_dir)
    decoded = dimensions.dim_activity(catalog)
    path = out_dir or sinks.job_folder(spark, "dim_activity")
    sinks.write_raw_and_decoded(catalog, "activity_rule", decoded, path, dt)
    return spark.read.orc(f"{path}/decoded").filter(f"dt = date'{dt}'").select(*decoded.columns)


# Reference SQL (DuckDB) for the calendar over ``holiday_days`` as a view.
DIM_DATE_SQL = """
SELECT strftime(d, '%Y-%m-%d') AS date_id, CAST(weekofyear(d) AS VARCHAR) AS week_id,
       CAST(isodow(d) AS VARCHAR) AS week_day, CAST(day(d) AS VARCHAR) AS day, CAST(month(d) AS VARCHAR) AS month,
       CAST(quarter(d) AS VARCHAR) AS quarter, CAST(year(d) AS VARCHAR) AS year,
       CASE WHEN isodow(d) <= 5 AND h.holiday_id IS NULL THEN '1' ELSE '0' END AS is_workday,
       CAST(h.holiday_id AS VARCHAR) AS holiday_id
FROM (SELECT CAST(range AS DATE) AS d FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 DAY)) t
LEFT JOIN (SELECT holiday_date, min(holiday_id) AS holiday_id FROM holiday_days GROUP BY holiday_date) h
  ON h.holiday_date = t.d
"""


# Reference SQL (DuckDB) for the province dimension over ``catalog_changes``:
# current rows are the latest valid change per id in (ts, offset) order;
# a delete removes the row.
_CURRENT_CATALOG_CTE = """
WITH c AS (
  SELECT change_offset, value FROM catalog_changes
  WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
), v AS (
  SELECT change_offset, json_extract_string(value, '$.table') AS tbl, json_extract_string(value, '$.type') AS typ,
         TRY_CAST(json_extract_string(value, '$.ts') AS BIGINT) AS ts, json_extract(value, '$.data') AS data
  FROM c
  WHERE json_type(value, '$.data') = 'OBJECT' AND json_extract_string(value, '$.table') <> ''
    AND json_extract_string(value, '$.type') IN ('insert', 'bootstrap-insert', 'update', 'delete')
), latest AS (
  SELECT tbl, json_extract_string(data, '$.id') AS id, typ, data,
         row_number() OVER (PARTITION BY tbl, json_extract_string(data, '$.id') ORDER BY ts DESC, change_offset DESC) AS rn
  FROM v WHERE json_extract_string(data, '$.id') IS NOT NULL
), cur AS (SELECT tbl, id, data FROM latest WHERE rn = 1 AND typ <> 'delete')
"""

DIM_PROVINCE_SQL = _CURRENT_CATALOG_CTE + """
SELECT p.id, json_extract_string(p.data, '$.name') AS province_name,
       json_extract_string(p.data, '$.area_code') AS area_code, json_extract_string(p.data, '$.iso_code') AS iso_code,
       json_extract_string(p.data, '$.iso_3166_2') AS iso_3166_2, json_extract_string(p.data, '$.region_id') AS region_id,
       json_extract_string(r.data, '$.region_name') AS region_name
FROM (SELECT * FROM cur WHERE tbl = 'base_province') p
LEFT JOIN (SELECT * FROM cur WHERE tbl = 'base_region') r ON json_extract_string(p.data, '$.region_id') = r.id
"""
