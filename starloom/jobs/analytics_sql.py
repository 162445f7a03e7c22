"""Reference SQL (DuckDB dialect) for the analytics jobs."""

from starloom.jobs.permits_sql import STAR_CTES, date_sql, missing_to_null_sql

FLEET_BY_COMPANY_MONTH_SQL = f"""
WITH {STAR_CTES}
SELECT f.ID_EMPRESA, t.ANIO, t.MES, CAST(count(DISTINCT f.ID_VEHICULO) AS BIGINT) AS vehicles,
  CAST(count(*) AS BIGINT) AS permit_rows
FROM fact f LEFT JOIN dim_time t ON f.ID_TIEMPO = t.ID_TIEMPO
GROUP BY f.ID_EMPRESA, t.ANIO, t.MES
"""

LATE_EXTRACT_FILES_SQL = f"""
WITH cut AS (
  SELECT source_file, max({date_sql(missing_to_null_sql('fecha_de_corte'))}) AS cut_date FROM permit_rows GROUP BY source_file)
SELECT f.file_path, f.modified_at, c.cut_date,
  CAST(date_diff('day', c.cut_date, CAST(f.modified_at AS DATE)) AS BIGINT) AS days_late
FROM extract_files f JOIN cut c ON c.source_file = f.file_path
WHERE date_diff('day', c.cut_date, CAST(f.modified_at AS DATE)) > 31
"""
