"""Reference SQL (DuckDB dialect) for the catalog and extract-file jobs, over tables
registered as views under their names."""

LIST_PUBLIC_TABLES_SQL = """
SELECT table_catalog, table_schema, table_name,
  CAST(row_number() OVER (PARTITION BY table_catalog ORDER BY table_name) AS BIGINT) AS position
FROM catalog_tables WHERE table_type = 'BASE TABLE' AND table_schema = 'public'
"""

TABLE_COLUMNS_SQL = """
SELECT table_catalog, column_name, data_type, is_nullable,
  CAST(row_number() OVER (PARTITION BY table_catalog ORDER BY ordinal_position) AS BIGINT) AS position
FROM catalog_columns WHERE table_schema = 'public' AND table_name = 'dim_vehiculo'
"""

SCHEMA_INVENTORY_SQL = """
SELECT t.table_catalog, t.table_schema || '.' || t.table_name AS table_key,
  coalesce((SELECT list({'column_name': c.column_name, 'data_type': c.data_type,
                         'is_nullable': c.is_nullable} ORDER BY c.ordinal_position)
            FROM catalog_columns c
            WHERE c.table_catalog = t.table_catalog AND c.table_schema = t.table_schema
              AND c.table_name = t.table_name), []) AS columns
FROM catalog_tables t WHERE t.table_type = 'BASE TABLE' AND t.table_schema = 'public'
"""

ORPHAN_CATALOG_COLUMNS_SQL = """
SELECT c.table_catalog, c.table_schema, c.table_name, CAST(count(*) AS BIGINT) AS n_columns
FROM catalog_columns c
WHERE NOT EXISTS (SELECT 1 FROM catalog_tables t WHERE t.table_catalog = c.table_catalog
                  AND t.table_schema = c.table_schema AND t.table_name = c.table_name)
GROUP BY c.table_catalog, c.table_schema, c.table_name
"""

# The six star tables and their columns, in report order.
_EXPECTED = """
SELECT * FROM (VALUES
  ('dim_empresa', ['id_empresa', 'ruc', 'razon_social']),
  ('dim_vehiculo', ['id_vehiculo', 'placa', 'anio_fab', 'n_chasis', 'n_motor', 'marca', 'servicio', 'clase']),
  ('dim_caracteristicas_tecnicas', ['id_caracteristicas_tecnicas', 'n_asientos', 'n_llantas',
     'carga_util', 'p_seco', 'p_bruto', 'largo', 'ancho', 'alto']),
  ('dim_combustible', ['id_combustible', 'combustible']),
  ('dim_tiempo', ['id_tiempo', 'fecha_resolucion', 'vigencia_hasta', 'fecha_corte', 'anio', 'mes']),
  ('hecho_vehiculo_carga', ['id_tiempo', 'id_empresa', 'id_vehiculo', 'id_caracteristicas_tecnicas',
     'id_combustible', 'permiso_oper'])
) AS e(table_name, expected)
"""

TARGET_SCHEMA_CHECK_SQL = f"""
WITH expected AS ({_EXPECTED}),
cats AS (SELECT DISTINCT table_catalog FROM catalog_tables),
wanted AS (SELECT cats.table_catalog, e.table_name, e.expected FROM cats, expected e),
present AS (SELECT DISTINCT table_catalog, table_name FROM catalog_tables
            WHERE table_type = 'BASE TABLE' AND table_schema = 'public'),
have AS (SELECT DISTINCT table_catalog, table_name, column_name FROM catalog_columns
         WHERE table_schema = 'public'),
wanted_cols AS (SELECT table_catalog, table_name, unnest(expected) AS col,
                  generate_subscripts(expected, 1) AS pos FROM wanted),
missing AS (
  SELECT w.table_catalog, w.table_name, list(w.col ORDER BY w.pos) AS missing
  FROM wanted_cols w LEFT JOIN have h ON h.table_catalog = w.table_catalog
    AND h.table_name = w.table_name AND h.column_name = w.col
  WHERE h.column_name IS NULL GROUP BY w.table_catalog, w.table_name)
SELECT w.table_catalog, w.table_name, (p.table_name IS NOT NULL) AS present,
  CASE WHEN p.table_name IS NULL THEN w.expected
       ELSE coalesce(m.missing, CAST([] AS VARCHAR[])) END AS missing_columns
FROM wanted w
LEFT JOIN present p ON p.table_catalog = w.table_catalog AND p.table_name = w.table_name
LEFT JOIN missing m ON m.table_catalog = w.table_catalog AND m.table_name = w.table_name
"""

FILE_LOAD_SUMMARY_SQL = """
SELECT f.file_path, f.modified_at, CAST(count(p.row_id) AS BIGINT) AS rows,
  min(p.row_id) AS first_row, max(p.row_id) AS last_row
FROM extract_files f LEFT JOIN permit_rows p ON p.source_file = f.file_path
GROUP BY f.file_path, f.modified_at
"""

CONFORM_FILE_HEADERS_SQL = """
WITH names AS (
  SELECT file_path, list_transform(header, lambda h: CASE replace(lower(h), ' ', '_')
      WHEN 'fecha_resolucion' THEN 'FECHA_RESOLUCION' WHEN 'vigencia_hasta' THEN 'VIGENCIA_HASTA'
      WHEN 'fecha_de_corte' THEN 'FECHA_CORTE' WHEN 'motivo_habilitac' THEN 'PERMISO_OPER'
      WHEN 'tipo_servicio' THEN 'SERVICIO' ELSE upper(replace(lower(h), ' ', '_')) END) AS names
  FROM extract_files),
m AS (
  SELECT file_path, list_filter(['RUC', 'RAZON_SOCIAL', 'PLACA', 'ANIO_FAB', 'N_CHASIS', 'N_MOTOR',
      'MARCA', 'SERVICIO', 'CLASE', 'COMBUSTIBLE', 'FECHA_RESOLUCION', 'VIGENCIA_HASTA', 'FECHA_CORTE',
      'N_ASIENTOS', 'N_LLANTAS', 'CARGA_UTIL', 'P_SECO', 'P_BRUTO', 'LARGO', 'ANCHO', 'ALTO',
      'PERMISO_OPER'], lambda r: NOT list_contains(names, r)) AS missing
  FROM names)
SELECT file_path, missing,
  len(list_filter(missing, lambda x: x NOT IN ('N_ASIENTOS', 'N_LLANTAS', 'CARGA_UTIL', 'P_SECO',
      'P_BRUTO', 'LARGO', 'ANCHO', 'ALTO'))) > 0 AS fatal
FROM m
"""
