"""Reference SQL for the permit jobs, in DuckDB's dialect, over tables registered as
views under their names (``permit_rows``).

Each constant states what the Spark job of the same name returns, written
independently of the Spark code (plain GROUP BY, global ``row_number``,
``IS NOT DISTINCT FROM`` joins). Tests compare the two on small tables.
"""

from __future__ import annotations

# Text meaning "no value" in a workbook export.
_TOKENS = "('', 'N/A', 'NULL', 'nan', '#N/A', 'NA', 'NaN', 'None', 'n/a', 'null', '<NA>', '#NA', '#N/A N/A')"


def missing_to_null_sql(col: str) -> str:
    """SQL: the text cell, or NULL when it is a missing token."""
    return f"CASE WHEN {col} IN {_TOKENS} THEN NULL ELSE {col} END"


def _is_nan(col: str) -> str:
    # Compared as text: DuckDB folds isnan() to false from Parquet statistics.
    return f"lower(CAST({col} AS VARCHAR)) = 'nan'"


def _num(col: str) -> str:
    return f"CASE WHEN {_is_nan(col)} THEN NULL ELSE {col} END"


def _int(col: str) -> str:
    return f"CAST(CASE WHEN {_is_nan(col)} THEN NULL ELSE {col} END AS BIGINT)"


def date_sql(x: str) -> str:
    """SQL: the text parsed by the accepted date layouts, NULL when none gives a real date."""
    return (
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{8}}([.]0)?') "
        f"THEN CAST(try_strptime(substr({x}, 1, 8), '%Y%m%d') AS DATE) "
        f"WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN CAST(try_strptime({x}, '%Y-%m-%d %H:%M:%S') AS DATE) "
        f"WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({x}, '%m/%d/%Y') AS DATE) END"
    )


def _no_sentinel(x: str) -> str:
    return f"CASE WHEN {x} IN ('88881231', '88881231.0') THEN NULL ELSE {x} END"


CLEAN_PERMIT_ROWS_SQL = f"""
SELECT row_id,
  {missing_to_null_sql('ruc')} AS RUC, {missing_to_null_sql('razon_social')} AS RAZON_SOCIAL, {missing_to_null_sql('placa')} AS PLACA,
  {_int('anio_fab')} AS ANIO_FAB, {missing_to_null_sql('n_chasis')} AS N_CHASIS, {missing_to_null_sql('n_motor')} AS N_MOTOR,
  {missing_to_null_sql('marca')} AS MARCA, {missing_to_null_sql('tipo_servicio')} AS SERVICIO, {missing_to_null_sql('clase')} AS CLASE,
  {missing_to_null_sql('combustible')} AS COMBUSTIBLE,
  {date_sql(missing_to_null_sql('fecha_resolucion'))} AS FECHA_RESOLUCION,
  {date_sql(_no_sentinel(missing_to_null_sql('vigencia_hasta')))} AS VIGENCIA_HASTA,
  {date_sql(missing_to_null_sql('fecha_de_corte'))} AS FECHA_CORTE,
  {_int('n_ejes')} AS N_EJES, {_int('n_asientos')} AS N_ASIENTOS, {_int('n_llantas')} AS N_LLANTAS,
  {_num('carga_util')} AS CARGA_UTIL, {_num('p_seco')} AS P_SECO, {_num('p_bruto')} AS P_BRUTO,
  {_num('largo')} AS LARGO, {_num('ancho')} AS ANCHO, {_num('alto')} AS ALTO,
  {missing_to_null_sql('motivo_habilitac')} AS PERMISO_OPER
FROM permit_rows
"""

RENAME_RAW_HEADERS_SQL = """
SELECT row_id, source_file, ruc AS RUC, razon_social AS RAZON_SOCIAL, placa AS PLACA,
  anio_fab AS ANIO_FAB, n_chasis AS N_CHASIS, n_motor AS N_MOTOR, marca AS MARCA,
  tipo_servicio AS SERVICIO, clase AS CLASE, combustible AS COMBUSTIBLE,
  fecha_resolucion AS FECHA_RESOLUCION, vigencia_hasta AS VIGENCIA_HASTA,
  fecha_de_corte AS FECHA_CORTE, n_ejes AS N_EJES, n_asientos AS N_ASIENTOS,
  n_llantas AS N_LLANTAS, carga_util AS CARGA_UTIL, p_seco AS P_SECO, p_bruto AS P_BRUTO,
  largo AS LARGO, ancho AS ANCHO, alto AS ALTO, motivo_habilitac AS PERMISO_OPER
FROM permit_rows
"""

NULL_EXPIRY_SENTINEL_SQL = f"""
SELECT row_id, {_no_sentinel('vigencia_hasta')} AS VIGENCIA_HASTA FROM permit_rows
"""

PARSE_PERMIT_DATES_SQL = f"""
SELECT row_id, {date_sql('fecha_resolucion')} AS FECHA_RESOLUCION,
  {date_sql('vigencia_hasta')} AS VIGENCIA_HASTA, {date_sql('fecha_de_corte')} AS FECHA_CORTE
FROM permit_rows
"""

CAST_PERMIT_INTEGERS_SQL = f"""
SELECT row_id, {_int('anio_fab')} AS ANIO_FAB, {_int('n_ejes')} AS N_EJES,
  {_int('n_asientos')} AS N_ASIENTOS, {_int('n_llantas')} AS N_LLANTAS
FROM permit_rows
"""

# The five dimensions and the fact, as common table expressions over the clean rows
# (clean, dim_company, dim_vehicle, dim_specs, dim_fuel, dim_time, keyed, fact).
STAR_CTES = f"""
clean AS ({CLEAN_PERMIT_ROWS_SQL}),
dim_company AS (
  SELECT CAST(row_number() OVER (ORDER BY first_row) AS BIGINT) AS ID_EMPRESA, RUC, RAZON_SOCIAL
  FROM (SELECT RUC, RAZON_SOCIAL, min(row_id) AS first_row FROM clean GROUP BY RUC, RAZON_SOCIAL)),
dim_vehicle AS (
  SELECT CAST(row_number() OVER (ORDER BY m.first_row) AS BIGINT) AS ID_VEHICULO, m.PLACA,
    c.ANIO_FAB, c.N_CHASIS, c.N_MOTOR, c.MARCA, c.SERVICIO, c.CLASE
  FROM (SELECT PLACA, min(row_id) AS first_row FROM clean GROUP BY PLACA) m
  JOIN clean c ON c.row_id = m.first_row),
dim_specs AS (
  SELECT CAST(row_number() OVER (ORDER BY first_row) AS BIGINT) AS ID_CARACTERISTICAS_TECNICAS,
    N_ASIENTOS, N_LLANTAS, CARGA_UTIL, P_SECO, P_BRUTO, LARGO, ANCHO, ALTO
  FROM (SELECT N_ASIENTOS, N_LLANTAS, CARGA_UTIL, P_SECO, P_BRUTO, LARGO, ANCHO, ALTO,
          min(row_id) AS first_row
        FROM clean GROUP BY N_ASIENTOS, N_LLANTAS, CARGA_UTIL, P_SECO, P_BRUTO, LARGO, ANCHO, ALTO)),
dim_fuel AS (
  SELECT CAST(row_number() OVER (ORDER BY first_row) AS BIGINT) AS ID_COMBUSTIBLE, COMBUSTIBLE
  FROM (SELECT COMBUSTIBLE, min(row_id) AS first_row FROM clean
        WHERE COMBUSTIBLE IS NOT NULL GROUP BY COMBUSTIBLE)),
dim_time AS (
  SELECT CAST(row_number() OVER (ORDER BY first_row) AS BIGINT) AS ID_TIEMPO,
    FECHA_RESOLUCION, VIGENCIA_HASTA, FECHA_CORTE,
    CAST(year(FECHA_CORTE) AS BIGINT) AS ANIO, CAST(month(FECHA_CORTE) AS BIGINT) AS MES
  FROM (SELECT FECHA_RESOLUCION, VIGENCIA_HASTA, FECHA_CORTE, min(row_id) AS first_row
        FROM clean GROUP BY FECHA_RESOLUCION, VIGENCIA_HASTA, FECHA_CORTE)),
keyed AS (
  SELECT c.row_id, t.ID_TIEMPO, e.ID_EMPRESA, v.ID_VEHICULO, s.ID_CARACTERISTICAS_TECNICAS,
    f.ID_COMBUSTIBLE, c.PERMISO_OPER
  FROM clean c
  LEFT JOIN dim_company e ON c.RUC IS NOT DISTINCT FROM e.RUC
    AND c.RAZON_SOCIAL IS NOT DISTINCT FROM e.RAZON_SOCIAL
  LEFT JOIN dim_vehicle v ON c.PLACA IS NOT DISTINCT FROM v.PLACA
  LEFT JOIN dim_specs s ON c.N_ASIENTOS IS NOT DISTINCT FROM s.N_ASIENTOS
    AND c.N_LLANTAS IS NOT DISTINCT FROM s.N_LLANTAS AND c.CARGA_UTIL IS NOT DISTINCT FROM s.CARGA_UTIL
    AND c.P_SECO IS NOT DISTINCT FROM s.P_SECO AND c.P_BRUTO IS NOT DISTINCT FROM s.P_BRUTO
    AND c.LARGO IS NOT DISTINCT FROM s.LARGO AND c.ANCHO IS NOT DISTINCT FROM s.ANCHO
    AND c.ALTO IS NOT DISTINCT FROM s.ALTO
  LEFT JOIN dim_fuel f ON c.COMBUSTIBLE IS NOT DISTINCT FROM f.COMBUSTIBLE
  LEFT JOIN dim_time t ON c.FECHA_RESOLUCION IS NOT DISTINCT FROM t.FECHA_RESOLUCION
    AND c.VIGENCIA_HASTA IS NOT DISTINCT FROM t.VIGENCIA_HASTA
    AND c.FECHA_CORTE IS NOT DISTINCT FROM t.FECHA_CORTE),
fact AS (
  SELECT ID_TIEMPO, ID_EMPRESA, ID_VEHICULO, ID_CARACTERISTICAS_TECNICAS, ID_COMBUSTIBLE, PERMISO_OPER
  FROM keyed)
"""

FORMAT_PERMIT_DATES_SQL = f"""
WITH {STAR_CTES}
SELECT row_id, strftime(FECHA_RESOLUCION, '%Y-%m-%d') AS FECHA_RESOLUCION,
  strftime(VIGENCIA_HASTA, '%Y-%m-%d') AS VIGENCIA_HASTA, strftime(FECHA_CORTE, '%Y-%m-%d') AS FECHA_CORTE
FROM clean
"""

SNAPSHOT_YEAR_MONTH_SQL = f"""
WITH {STAR_CTES}
SELECT row_id, CAST(year(FECHA_CORTE) AS BIGINT) AS ANIO, CAST(month(FECHA_CORTE) AS BIGINT) AS MES
FROM clean
"""

DIM_COMPANY_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_company"
DIM_VEHICLE_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_vehicle"
DIM_SPECS_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_specs"
DIM_FUEL_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_fuel"
DIM_TIME_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_time"
FACT_VEHICLE_PERMIT_SQL = f"WITH {STAR_CTES} SELECT * FROM fact"

LOOKUP_COMPANY_KEY_SQL = f"WITH {STAR_CTES} SELECT row_id, ID_EMPRESA FROM keyed"
LOOKUP_SPECS_KEY_SQL = f"WITH {STAR_CTES} SELECT row_id, ID_CARACTERISTICAS_TECNICAS FROM keyed"
LOOKUP_FUEL_KEY_SQL = f"WITH {STAR_CTES} SELECT row_id, ID_COMBUSTIBLE FROM keyed"
LOOKUP_TIME_KEY_SQL = f"WITH {STAR_CTES} SELECT row_id, ID_TIEMPO FROM keyed"

LOOKUP_VEHICLE_ATTRIBUTES_SQL = f"""
WITH {STAR_CTES}
SELECT c.row_id, v.ID_VEHICULO, c.ANIO_FAB, c.MARCA, v.ANIO_FAB AS ANIO_FAB_y, v.MARCA AS MARCA_y
FROM clean c LEFT JOIN dim_vehicle v ON c.PLACA IS NOT DISTINCT FROM v.PLACA
"""

FACT_NULL_AUDIT_SQL = f"""
WITH {STAR_CTES},
counts AS (
  SELECT 'ID_TIEMPO' AS column_name, count(*) FILTER (WHERE ID_TIEMPO IS NULL) AS null_count FROM fact
  UNION ALL SELECT 'ID_EMPRESA', count(*) FILTER (WHERE ID_EMPRESA IS NULL) FROM fact
  UNION ALL SELECT 'ID_VEHICULO', count(*) FILTER (WHERE ID_VEHICULO IS NULL) FROM fact
  UNION ALL SELECT 'ID_CARACTERISTICAS_TECNICAS',
    count(*) FILTER (WHERE ID_CARACTERISTICAS_TECNICAS IS NULL) FROM fact
  UNION ALL SELECT 'ID_COMBUSTIBLE', count(*) FILTER (WHERE ID_COMBUSTIBLE IS NULL) FROM fact
  UNION ALL SELECT 'PERMISO_OPER', count(*) FILTER (WHERE PERMISO_OPER IS NULL) FROM fact)
SELECT column_name, CAST(null_count AS BIGINT) AS null_count FROM counts WHERE null_count > 0
"""

STAR_ROW_COUNTS_SQL = f"""
WITH {STAR_CTES}
SELECT 'SOURCE' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM permit_rows
UNION ALL SELECT 'DIM_EMPRESA', count(*) FROM dim_company
UNION ALL SELECT 'DIM_VEHICULO', count(*) FROM dim_vehicle
UNION ALL SELECT 'DIM_CARACTERISTICAS_TECNICAS', count(*) FROM dim_specs
UNION ALL SELECT 'DIM_COMBUSTIBLE', count(*) FROM dim_fuel
UNION ALL SELECT 'DIM_TIEMPO', count(*) FROM dim_time
UNION ALL SELECT 'HECHO_VEHICULO_CARGA', count(*) FROM fact
"""

FACT_NATURAL_KEYS_SQL = f"""
WITH {STAR_CTES}
SELECT RUC, RAZON_SOCIAL, PLACA, COMBUSTIBLE, FECHA_RESOLUCION, VIGENCIA_HASTA, FECHA_CORTE, PERMISO_OPER
FROM clean
"""

DISTINCT_MAKE_CLASS_SQL = f"""
WITH {STAR_CTES}
SELECT MARCA, CLASE, min(row_id) AS first_row FROM clean GROUP BY MARCA, CLASE
"""

FIRST_ROW_PER_CHASSIS_SQL = f"""
WITH {STAR_CTES}
SELECT c.N_CHASIS, c.row_id, c.PLACA, c.RUC, c.ANIO_FAB, c.MARCA
FROM (SELECT N_CHASIS, min(row_id) AS first_row FROM clean GROUP BY N_CHASIS) m
JOIN clean c ON c.row_id = m.first_row
"""

CHASSIS_SURROGATE_KEYS_SQL = f"""
WITH {STAR_CTES}
SELECT CAST(row_number() OVER (ORDER BY first_row) AS BIGINT) AS chassis_key, N_CHASIS, first_row
FROM (SELECT N_CHASIS, min(row_id) AS first_row FROM clean GROUP BY N_CHASIS)
"""

COMPANY_RESPELLINGS_SQL = f"""
WITH {STAR_CTES}
SELECT RUC, CAST(count(DISTINCT RAZON_SOCIAL) AS BIGINT) AS n_spellings,
  list_sort(list(DISTINCT RAZON_SOCIAL)) AS spellings
FROM clean WHERE RUC IS NOT NULL AND RAZON_SOCIAL IS NOT NULL
GROUP BY RUC HAVING count(DISTINCT RAZON_SOCIAL) >= 2
"""

PLATE_CONFLICTS_SQL = f"""
WITH {STAR_CTES},
p AS (SELECT * FROM clean WHERE PLACA IS NOT NULL),
firsts AS (
  SELECT p.PLACA, p.row_id AS first_row, p.ANIO_FAB, p.N_CHASIS, p.N_MOTOR, p.MARCA, p.SERVICIO, p.CLASE
  FROM p JOIN (SELECT PLACA, min(row_id) AS r FROM p GROUP BY PLACA) m ON p.row_id = m.r),
variants AS (
  SELECT PLACA, count(*) AS variants FROM (
    SELECT DISTINCT PLACA, ANIO_FAB, N_CHASIS, N_MOTOR, MARCA, SERVICIO, CLASE FROM p)
  GROUP BY PLACA)
SELECT v.PLACA, CAST(v.variants AS BIGINT) AS variants, f.first_row,
  CAST((SELECT count(*) FROM p WHERE p.PLACA = f.PLACA AND NOT (
      p.ANIO_FAB IS NOT DISTINCT FROM f.ANIO_FAB AND p.N_CHASIS IS NOT DISTINCT FROM f.N_CHASIS
      AND p.N_MOTOR IS NOT DISTINCT FROM f.N_MOTOR AND p.MARCA IS NOT DISTINCT FROM f.MARCA
      AND p.SERVICIO IS NOT DISTINCT FROM f.SERVICIO AND p.CLASE IS NOT DISTINCT FROM f.CLASE))
    AS BIGINT) AS dropped_rows
FROM variants v JOIN firsts f ON v.PLACA = f.PLACA
WHERE v.variants >= 2
"""

REPEATED_SHEET_ROWS_SQL = """
SELECT min(row_id) AS first_row, CAST(count(*) AS BIGINT) AS copies
FROM permit_rows
GROUP BY ruc, razon_social, placa, anio_fab, n_chasis, n_motor, marca, tipo_servicio, clase,
  combustible, fecha_resolucion, vigencia_hasta, fecha_de_corte, n_ejes, n_asientos, n_llantas,
  carga_util, p_seco, p_bruto, largo, ancho, alto, motivo_habilitac
HAVING count(*) >= 2
"""

BAD_DATE_CELLS_SQL = f"""
SELECT row_id, 'fecha_resolucion' AS column_name, fecha_resolucion AS raw_value FROM permit_rows
WHERE {missing_to_null_sql('fecha_resolucion')} IS NOT NULL AND {date_sql('fecha_resolucion')} IS NULL
UNION ALL
SELECT row_id, 'vigencia_hasta', vigencia_hasta FROM permit_rows
WHERE {_no_sentinel(missing_to_null_sql('vigencia_hasta'))} IS NOT NULL AND {date_sql('vigencia_hasta')} IS NULL
UNION ALL
SELECT row_id, 'fecha_de_corte', fecha_de_corte FROM permit_rows
WHERE {missing_to_null_sql('fecha_de_corte')} IS NOT NULL AND {date_sql('fecha_de_corte')} IS NULL
"""

_PROFILE_COLUMNS = (
    "RUC", "RAZON_SOCIAL", "PLACA", "ANIO_FAB", "N_CHASIS", "N_MOTOR", "MARCA", "SERVICIO", "CLASE",
    "COMBUSTIBLE", "FECHA_RESOLUCION", "VIGENCIA_HASTA", "FECHA_CORTE", "N_EJES", "N_ASIENTOS",
    "N_LLANTAS", "CARGA_UTIL", "P_SECO", "P_BRUTO", "LARGO", "ANCHO", "ALTO", "PERMISO_OPER",
)

EXTRACT_NULL_PROFILE_SQL = f"WITH {STAR_CTES} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM clean"
    for c in _PROFILE_COLUMNS
)


def _integrity(table: str, cte: str, id_col: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name,
  (SELECT CAST(count(*) AS BIGINT) FROM {cte}) AS members,
  (SELECT CAST(min({id_col}) AS BIGINT) FROM {cte}) AS min_id,
  (SELECT CAST(max({id_col}) AS BIGINT) FROM {cte}) AS max_id,
  (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM
     (SELECT count(*) AS n FROM {cte} GROUP BY {key}) WHERE n > 1) AS duplicate_keys,
  (SELECT CAST(count(*) AS BIGINT) FROM fact
     WHERE {id_col} IS NULL OR {id_col} NOT IN (SELECT {id_col} FROM {cte})) AS unmatched_fact_rows
"""


STAR_INTEGRITY_REPORT_SQL = f"WITH {STAR_CTES} " + " UNION ALL ".join([
    _integrity("DIM_EMPRESA", "dim_company", "ID_EMPRESA", "RUC, RAZON_SOCIAL"),
    _integrity("DIM_VEHICULO", "dim_vehicle", "ID_VEHICULO", "PLACA"),
    _integrity("DIM_CARACTERISTICAS_TECNICAS", "dim_specs", "ID_CARACTERISTICAS_TECNICAS",
               "N_ASIENTOS, N_LLANTAS, CARGA_UTIL, P_SECO, P_BRUTO, LARGO, ANCHO, ALTO"),
    _integrity("DIM_COMBUSTIBLE", "dim_fuel", "ID_COMBUSTIBLE", "COMBUSTIBLE"),
    _integrity("DIM_TIEMPO", "dim_time", "ID_TIEMPO", "FECHA_RESOLUCION, VIGENCIA_HASTA, FECHA_CORTE"),
])
