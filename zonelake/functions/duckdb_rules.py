"""The trusted rules written as DuckDB SQL, for reference queries in tests.

Each reference query states what a job returns in plain SQL over the same
tables (registered as views under their table names). The fragments here
restate the lenient parsing rules of ``zonelake.functions.rules`` in DuckDB's
dialect, so that the reference SQL does not depend on Spark's cast behaviour.
"""

from __future__ import annotations


def date_sql(col: str) -> str:
    """Lenient text-to-date rule (yyyy, yyyy-M, yyyy-M-d, optional time part)."""
    s = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    full = "(?s)^(\\d{4})-(\\d{1,2})-(\\d{1,2})([ T].*)?$"
    month = "^(\\d{4})-(\\d{1,2})$"
    year = "^(\\d{4})$"
    return (
        f"(CASE WHEN regexp_matches({s}, '{full}') THEN TRY_CAST("
        f"regexp_extract({s}, '{full}', 1) || '-' || lpad(regexp_extract({s}, '{full}', 2), 2, '0')"
        f" || '-' || lpad(regexp_extract({s}, '{full}', 3), 2, '0') AS DATE)"
        f" WHEN regexp_matches({s}, '{month}') THEN TRY_CAST("
        f"regexp_extract({s}, '{month}', 1) || '-' || lpad(regexp_extract({s}, '{month}', 2), 2, '0')"
        f" || '-01' AS DATE)"
        f" WHEN regexp_matches({s}, '{year}') THEN TRY_CAST({s} || '-01-01' AS DATE)"
        f" END)"
    )


def int_sql(col: str) -> str:
    """Lenient text-to-int rule (sign, digits, dropped fraction)."""
    return (f"(CASE WHEN regexp_matches({col}, '^\\s*[+-]?\\.\\d*\\s*$') THEN 0 ELSE "
            f"TRY_CAST(NULLIF(regexp_extract({col}, "
            f"'^\\s*([+-]?\\d+)(\\.\\d*)?\\s*$', 1), '') AS INTEGER) END)")


def dept_sql(col: str) -> str:
    """Lower-case, then strip outer U+0020 spaces."""
    return f"trim(lower({col}), ' ')"


# Ten-year band of an int age column e.
BAND_SQL = ("CASE WHEN e IS NULL THEN 'desconocida' WHEN e < 0 THEN 'invalida' WHEN e >= 90 THEN '90+' "
            "ELSE printf('%02d-%02d', e // 10 * 10, e // 10 * 10 + 9) END")

# Trusted rows against the latest snapshot (one CTE named trusted).
TRUSTED_LATEST_CTE = f"""
latest AS (
  SELECT * FROM municipios_snapshots
  WHERE date_ingesta = (SELECT max(date_ingesta) FROM municipios_snapshots)
),
trusted AS (
  SELECT CAST(r.codigo_dane_municipio AS VARCHAR) AS codigo_dane_municipio,
         {date_sql('r.fecha_notificacion')} AS fecha_notificacion,
         {dept_sql('r.nombre_departamento')} AS nombre_departamento,
         {int_sql('r.edad')} AS edad,
         r.recuperado, r.estado, r.sexo, r.tipo_contagio,
         r.fecha_diagnostico, r.fecha_recuperacion, r.fecha_muerte,
         m.nombre_municipio AS nombre_municipio_complementario,
         m.poblacion_total
  FROM casos_raw r
  LEFT JOIN latest m ON r.codigo_dane_municipio = CAST(m.cod_municipio AS VARCHAR)
)"""

# Trusted rows against every snapshot ever written.
TRUSTED_ALL_SNAPSHOTS_CTE = f"""
trusted AS (
  SELECT CAST(r.codigo_dane_municipio AS VARCHAR) AS codigo_dane_municipio,
         {date_sql('r.fecha_notificacion')} AS fecha_notificacion,
         {dept_sql('r.nombre_departamento')} AS nombre_departamento,
         {int_sql('r.edad')} AS edad,
         r.recuperado, r.estado, r.sexo, r.tipo_contagio,
         r.fecha_diagnostico, r.fecha_recuperacion, r.fecha_muerte,
         m.nombre_municipio AS nombre_municipio_complementario,
         m.poblacion_total
  FROM casos_raw r
  LEFT JOIN municipios_snapshots m ON r.codigo_dane_municipio = CAST(m.cod_municipio AS VARCHAR)
)"""

RECOVERY_DAYS_SQL = (f"CASE WHEN recuperado = 'Recuperado' THEN "
                     f"date_diff('day', {date_sql('fecha_diagnostico')}, "
                     f"{date_sql('fecha_recuperacion')}) END")
