"""Column names of the lake's datasets.

The names are the lake's output contract: downstream SQL tables and the JSON
API use them verbatim, so they stay in the feed's original (Spanish) wording.
"""

# The 23 fields of a delivered case CSV file, in file order.
RAW_FIELDS = [
    "fecha_reporte_web", "id_caso", "fecha_notificacion", "cod_divipola_depto",
    "nombre_departamento", "codigo_dane_municipio", "nombre_municipio", "edad",
    "unidad_medida_edad", "sexo", "tipo_contagio", "ubicacion_caso", "estado",
    "cod_iso_pais", "nombre_pais", "recuperado", "fecha_inicio_sintomas",
    "fecha_muerte", "fecha_diagnostico", "fecha_recuperacion",
    "tipo_recuperacion", "pertenencia_etnica", "nombre_grupo_etnico",
]

# The 24th field: the delivery date, either in the file or from its date=... folder.
DELIVERY_DATE = "columna_extra_date"
DELIVERED_FIELDS = RAW_FIELDS + [DELIVERY_DATE]

# Columns added when a file lands: its path, the line number and the landing time.
LANDING_COLUMNS = ["archivo", "fila", "llegada"]
RAW_CASE_COLUMNS = DELIVERED_FIELDS + LANDING_COLUMNS

# Date fields of a case, all delivered as text.
CASE_DATE_FIELDS = [
    "fecha_reporte_web", "fecha_notificacion", "fecha_inicio_sintomas",
    "fecha_diagnostico", "fecha_recuperacion", "fecha_muerte",
]

TRUSTED_COLUMNS = [
    "codigo_dane_municipio", "fecha_notificacion", "nombre_departamento", "edad",
    "recuperado", "estado", "sexo", "tipo_contagio", "fecha_diagnostico",
    "fecha_recuperacion", "fecha_muerte", "nombre_municipio_complementario",
    "poblacion_total",
]

# Those of them that come from the case row; the others come from the municipality.
TRUSTED_FACTS = TRUSTED_COLUMNS[:11]

TRUSTED_DDL = (
    "codigo_dane_municipio string, fecha_notificacion date, nombre_departamento string, "
    "edad int, recuperado string, estado string, sexo string, tipo_contagio string, "
    "fecha_diagnostico string, fecha_recuperacion string, fecha_muerte string, "
    "nombre_municipio_complementario string, poblacion_total bigint"
)

DEPARTMENT_SUMMARY_DDL = (
    "nombre_departamento string, total_casos_por_depto bigint, "
    "edad_promedio_depto double, dias_promedio_recuperacion double"
)
SEX_STATUS_DDL = "sexo string, estado string, total_casos bigint"

SNAPSHOT_PARTITION = "date_ingesta"

# Exact outcome values of the feed (case and spaces matter).
RECOVERED = "Recuperado"
DECEASED = "Fallecido"
ACTIVE = "Activo"

# Zone layout under a lake root.
TRUSTED_PATH = "trusted/casos_unificado"
REFINED_DEPARTMENT_PATH = "refined/resumen_analitico/resumen_departamental"
REFINED_SEX_STATUS_PATH = "refined/resumen_analitico/sexo_estado"
RAW_SNAPSHOTS_PATH = "raw/rds/municipios"
RAW_CASES_PATH = "raw/casos"

# Schema of landed raw case rows, for stream readers that cannot infer one.
RAW_CASE_DDL = ", ".join([f"{c} string" for c in DELIVERED_FIELDS]
                         + ["archivo string", "fila bigint", "llegada timestamp"])
