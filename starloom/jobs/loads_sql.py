"""Reference SQL (DuckDB dialect) for the delimited export of the star.

Each star table row becomes one line: fields joined by tabs, null as ``\\N``, text
quoted (inner quotes doubled) only when it holds a tab, a quote, CR or LF, dates as
yyyy-MM-dd, numbers as plain decimals.
"""

from starloom.jobs.permits_sql import STAR_CTES


def _text(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN '\\N' WHEN regexp_matches({c}, '[\\t\"\\r\\n]') "
            f"THEN '\"' || replace({c}, '\"', '\"\"') || '\"' ELSE {c} END")


def _number(c: str) -> str:
    return f"coalesce(CAST({c} AS VARCHAR), '\\N')"


def _date(c: str) -> str:
    return f"coalesce(strftime({c}, '%Y-%m-%d'), '\\N')"


def _line(table: str, source: str, fields: list[tuple[str, str]]) -> str:
    render = {"t": _text, "n": _number, "d": _date}
    parts = " || chr(9) || ".join(render[kind](col) for col, kind in fields)
    return f"SELECT '{table}' AS table_name, {parts} AS line FROM {source}"


STAR_EXPORT_TSV_SQL = f"WITH {STAR_CTES} " + " UNION ALL ".join([
    _line("DIM_EMPRESA", "dim_company", [("ID_EMPRESA", "n"), ("RUC", "t"), ("RAZON_SOCIAL", "t")]),
    _line("DIM_VEHICULO", "dim_vehicle", [("ID_VEHICULO", "n"), ("PLACA", "t"), ("ANIO_FAB", "n"),
                                          ("N_CHASIS", "t"), ("N_MOTOR", "t"), ("MARCA", "t"),
                                          ("SERVICIO", "t"), ("CLASE", "t")]),
    _line("DIM_CARACTERISTICAS_TECNICAS", "dim_specs", [
        ("ID_CARACTERISTICAS_TECNICAS", "n"), ("N_ASIENTOS", "n"), ("N_LLANTAS", "n"), ("CARGA_UTIL", "n"),
        ("P_SECO", "n"), ("P_BRUTO", "n"), ("LARGO", "n"), ("ANCHO", "n"), ("ALTO", "n")]),
    _line("DIM_COMBUSTIBLE", "dim_fuel", [("ID_COMBUSTIBLE", "n"), ("COMBUSTIBLE", "t")]),
    _line("DIM_TIEMPO", "dim_time", [("ID_TIEMPO", "n"), ("FECHA_RESOLUCION", "d"), ("VIGENCIA_HASTA", "d"),
                                     ("FECHA_CORTE", "d"), ("ANIO", "n"), ("MES", "n")]),
    _line("HECHO_VEHICULO_CARGA", "fact", [("ID_TIEMPO", "n"), ("ID_EMPRESA", "n"), ("ID_VEHICULO", "n"),
                                           ("ID_CARACTERISTICAS_TECNICAS", "n"), ("ID_COMBUSTIBLE", "n"),
                                           ("PERMISO_OPER", "t")]),
])
